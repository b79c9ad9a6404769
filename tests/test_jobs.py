"""Stage jobs: stored outputs, gates, exports and failure modes."""

from __future__ import annotations

import datetime as dt
import glob
import os
from threading import Barrier

import pytest

from recaudo import queries
from recaudo.operators import derive
from recaudo.plans import backtest, catalog, ledger_stage
from recaudo.sources import readers, writers
from recaudo.sources.schema import SchemaMismatch

from .rows import ledger, ledger_row


def test_missing_and_mistyped_inputs(spark, scratch):
    with pytest.raises(readers.MissingInput):
        readers.read_ledger(spark, f"{scratch}/nothing_here.parquet")
    bad = spark.createDataFrame([(1, 2.5)], "source_row_id long, vlr_original double")
    writers.write_table(bad, f"{scratch}/bad")
    with pytest.raises(SchemaMismatch):
        readers.read_ledger(spark, f"{scratch}/bad")


def test_named_and_adhoc_queries(spark, small_dir, scratch):
    out = ledger_stage.run_ledger_stage(spark, f"{small_dir}/receivables.parquet", scratch)
    views = catalog.register_stage_views(spark, f"{small_dir}/receivables.parquet", out.wide_path,
                                         f"{small_dir}/payment_scores.parquet")
    dist = views.run_named("distribucion_estados")
    total = views.run_sql("SELECT sum(n_cxc) AS n FROM distribucion_estados").first()["n"]
    assert total == readers.read_receivables(spark, f"{small_dir}/receivables.parquet").count()
    assert dist.count() == 3
    n = views.run_sql("SELECT count(*) AS n FROM sabana_cxc").first()["n"]
    assert n == spark.read.parquet(out.wide_path).count()
    with pytest.raises(KeyError):
        views.run_named("no_such_query")


def test_export_summaries_counts_groups(spark, odd_dir, scratch):
    rows = readers.read_receivables(spark, f"{odd_dir}/receivables.parquet")
    out = {r["nombre"]: r["filas"] for r in ledger_stage.export_summaries(rows, scratch).collect()}
    pairs = rows.select("cod_trn", "descri_cod_trn").distinct().count()
    products = rows.select("cod_apli_prod", "descri_cod_apli_prod").distinct().count()
    assert out["metricas_por_transaccion"] == pairs
    assert out["metricas_por_producto"] == products
    assert out["distribucion_estados"] == 3
    assert out["metricas_por_rango_monto"] == 4


class Together(Exception):
    """Two parts of a job were at work at the same time."""


def test_backtest_fits_the_past_and_its_folds_side_by_side(spark, scratch, monkeypatch):
    meeting = Barrier(2, timeout=60)

    def fit(*_, **__):
        meeting.wait()
        raise Together

    monkeypatch.setattr(backtest.train, "cross_validate", lambda *_, **__: meeting.wait())
    monkeypatch.setattr(backtest.train, "fit_candidate", fit)
    rows = [ledger_row(1, 10, 100, 100, 0, 20251001, 20251015), ledger_row(2, 10, 50, 50, 0, 20251003, 20251020, cut=(2025, 11, 1))]
    derived = derive.derive_row_columns(readers.unique_receivables(ledger(spark, rows)))
    with pytest.raises(Together):
        backtest.backtest(derived, 2, scratch, dt.date(2025, 10, 31))
