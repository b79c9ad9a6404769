"""Row-level derivations and account features on hand-checked rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recaudo.functions.bands import AGE_LABELS, AMOUNT_LABELS
from recaudo.operators import account, derive

from .rows import BOUNDARY, ledger, ledger_row


def _by_id(df, key="id_cxc"):
    return {r[key]: r for r in df.collect()}


def test_boundary_rows(spark):
    wide = _by_id(account.account_features(derive.derive_row_columns(ledger(spark, BOUNDARY))))
    expected = {
        # id: status, rate, days to pay, age, weekday, amount band, age band, speed band, loo paid, loo rate
        1: ("PAGADO", 1.0, 30, 30, 3, 1, 1, "1", 0.0, 0.125),
        2: ("PARCIAL", 0.25, 31, 31, 2, 2, 2, "2", 0.5, 0.5),
        3: ("PENDIENTE", 0.0, None, 60, 1, 2, 2, "SIN PAGO", 0.5, 0.625),
        4: ("PAGADO", 1.0, 0, 61, 0, 3, 3, "1", 1.0, 1.0),
        5: ("PAGADO", 1.0, 90, 90, 6, 3, 3, "3", 1.0, 1.0),
        6: ("PENDIENTE", 0.0, None, 91, 5, 4, 4, "SIN PAGO", None, None),
        7: ("PARCIAL", 0.0313, 180, 180, 0, 1, 4, "4", 0.0, 0.3333),
        8: ("PARCIAL", 0.3333, 181, 181, 6, 1, 5, "5", 0.0, 0.0313),
    }
    for i, (st, rate, dpay, age, wd, band, aband, speed, loo_p, loo_r) in expected.items():
        r = wide[i]
        assert r["estado_pago"] == st
        assert r["tasa_recuperacion"] == rate
        assert r["dias_creacion_a_pago"] == dpay
        assert r["antiguedad_dias"] == age
        assert r["dia_semana_creacion"] == wd
        assert r["rango_monto"] == AMOUNT_LABELS[band - 1]
        assert r["rango_antiguedad"] == AGE_LABELS[aband - 1]
        assert r["velocidad_pago"] == (speed if speed == "SIN PAGO" else AGE_LABELS[int(speed) - 1])
        assert r["pct_pagadas_cliente_loo"] == loo_p
        assert r["tasa_recuperacion_cliente_loo"] == loo_r
    a1, a4 = wide[1], wide[7]
    assert (a1["n_cxc_cliente"], float(a1["vlr_total_cliente"]), a1["tasa_recuperacion_cliente"],
            a1["pct_pagadas_cliente"]) == (3, 6999.98, 0.4167, 0.3333)
    assert (a4["n_cxc_cliente"], float(a4["vlr_total_cliente"]), a4["tasa_recuperacion_cliente"],
            a4["pct_pagadas_cliente"]) == (2, 332.0, 0.1823, 0.0)


def test_invalid_dates_decode_to_null(spark):
    rows = [ledger_row(1, 1, 100, 100, 0, 20250230, 20251015),   # 30 February
            ledger_row(2, 1, 100, 100, 0, 20250001, 20251015),   # month 00
            ledger_row(3, 1, 100, 100, 0, None, 20251015),
            ledger_row(4, 1, 100, 0, 100, 20251001, 20251015),   # unpaid: no payment date
            ledger_row(5, 1, 100, 100, 0, 20251101, 20251101)]   # created after the cut-off
    d = _by_id(derive.derive_row_columns(ledger(spark, rows)))
    assert d[1]["fecha_creacion"] is None and d[2]["fecha_creacion"] is None and d[3]["fecha_creacion"] is None
    assert d[1]["rango_antiguedad"] == AGE_LABELS[-1]
    assert d[4]["fecha_ultimo_pago"] is None and d[4]["velocidad_pago"] == "SIN PAGO"
    assert d[5]["antiguedad_dias"] == -1
    assert d[5]["fecha_corte"] == dt.date(2025, 10, 31)


def test_loo_equals_brute_force_self_join(spark, odd_dir):
    from recaudo.sources import readers
    rows = readers.read_receivables(spark, f"{odd_dir}/receivables.parquet")
    derived = derive.derive_row_columns(rows)
    fast = account.account_features(derived).select(
        "id_cxc", "pct_pagadas_cliente_loo", "tasa_recuperacion_cliente_loo")
    # Brute force: average over every other row of the same account (NULL accounts together).
    a = derived.select("id_cxc", "num_cta", "pagado_total", "tasa_recuperacion").alias("a")
    b = derived.select("id_cxc", "num_cta", "pagado_total", "tasa_recuperacion").alias("b")
    pairs = a.join(b, F.col("a.num_cta").eqNullSafe(F.col("b.num_cta")) & (F.col("a.id_cxc") != F.col("b.id_cxc")),
                   "left")
    slow = pairs.groupBy("a.id_cxc", "a.tasa_recuperacion").agg(
        F.sum("b.pagado_total").alias("sp"), F.count("b.id_cxc").alias("n"),
        F.sum(F.col("b.tasa_recuperacion").cast("decimal(18,4)")).alias("sr"))
    got = {r["id_cxc"]: r for r in fast.collect()}
    for r in slow.collect():
        g = got[r["id_cxc"]]
        if r["n"] == 0:
            assert g["pct_pagadas_cliente_loo"] is None and g["tasa_recuperacion_cliente_loo"] is None
            continue
        assert abs(g["pct_pagadas_cliente_loo"] - r["sp"] / r["n"]) <= 0.00005 + 1e-12
        if r["tasa_recuperacion"] is None:
            assert g["tasa_recuperacion_cliente_loo"] is None
        else:
            assert abs(g["tasa_recuperacion_cliente_loo"] - float(r["sr"] or 0) / r["n"]) <= 0.00005 + 1e-12


def test_integer_date_edges(spark):
    from recaudo.functions.dates import decode_yyyymmdd
    df = spark.createDataFrame([(1020101,), (202510011,), (-5,), (20240229,), (20250229,), (0,), (None,)],
                               "f int")
    got = [r[0] for r in df.select(decode_yyyymmdd(F.col("f"))).collect()]
    assert got == [dt.date(102, 1, 1), None, None, dt.date(2024, 2, 29), None, None, None]
