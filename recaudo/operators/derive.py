"""Row-level derivations of the wide table.

Each function adds columns to a frame of ledger rows; ``derive_wide_columns``
applies them all in the wide table's column order.  They are pure projections,
so they fuse into one whole-stage-codegen span with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.functions import bands, dates, sqltext, status


def ledger_dates(df: DataFrame) -> DataFrame:
    """Adds ``fecha_creacion``, ``fecha_ultimo_pago`` and ``fecha_corte``."""
    return df.withColumns({
        "fecha_creacion": dates.creation_date(),
        "fecha_ultimo_pago": dates.last_payment_date(),
        "fecha_corte": dates.snapshot_date(),
    })


def receivable_status(df: DataFrame) -> DataFrame:
    """Adds status, label, any-payment flag and the rounded recovery rate."""
    return df.withColumns({
        "estado_pago": status.payment_status(),
        "pagado_total": status.paid_label(),
        "con_algun_pago": status.any_payment_flag(),
        "tasa_recuperacion": status.recovery_rate(),
    })


def receivable_timing(df: DataFrame) -> DataFrame:
    """Adds day differences and calendar parts; needs the three dates."""
    created = F.col("fecha_creacion")
    return df.withColumns({
        "dias_creacion_a_pago": F.datediff(F.col("fecha_ultimo_pago"), created),
        "antiguedad_dias": F.datediff(F.col("fecha_corte"), created),
        "periodo_creacion": F.date_format(created, "yyyy-MM"),
        "anio_creacion": F.year(created),
        "mes_creacion": F.month(created),
        "dia_semana_creacion": dates.weekday_sunday_zero(created),
    })


def receivable_bands(df: DataFrame) -> DataFrame:
    """Adds amount, age and payment-speed bands; needs the timing columns."""
    return df.withColumns({
        "rango_monto": bands.amount_band(),
        "rango_antiguedad": bands.age_band(),
        "velocidad_pago": bands.payment_speed_band(),
    })


def project_ledger(df: DataFrame) -> DataFrame:
    """Business columns with ``id_cxc`` and the two descriptions renamed; text columns may be absent."""
    texts = {"cod_apli_prod": "cod_apli_prod", "descri_cod_apli_prod": "producto", "descri_cod_trn": "tipo_transaccion"}
    return df.select(
        F.col("source_row_id").alias("id_cxc"),
        *[F.col(c).alias(name) for c, name in texts.items() if c in df.columns],
        "num_cta", "cod_trn",
        "vlr_original", "vlr_pagado", "vlr_pendiente_pago",
        "f_creacion", "f_ultimo_pago", "year", "month", "day",
    )


ROW_COLUMNS = [
    "id_cxc", "cod_apli_prod", "producto", "num_cta", "cod_trn", "tipo_transaccion",
    "vlr_original", "vlr_pagado", "vlr_pendiente_pago",
    "fecha_creacion", "fecha_ultimo_pago", "fecha_corte",
    "estado_pago", "pagado_total", "con_algun_pago", "tasa_recuperacion",
    "dias_creacion_a_pago", "antiguedad_dias", "periodo_creacion", "anio_creacion",
    "mes_creacion", "dia_semana_creacion", "rango_monto",
    "rango_antiguedad", "velocidad_pago",
]

HISTORY_COLUMNS = ["n_cxc_cliente", "vlr_total_cliente", "tasa_recuperacion_cliente",
                   "pct_pagadas_cliente"]

WIDE_COLUMNS = ROW_COLUMNS + HISTORY_COLUMNS


def derive_row_columns(receivables: DataFrame, keep_raw: bool = False) -> DataFrame:
    """All per-row wide-table columns (everything except account history).

    With ``keep_raw`` the raw integer dates and snapshot parts stay as extra
    trailing columns for audits.
    """
    df = project_ledger(receivables)
    df = receivable_bands(receivable_timing(receivable_status(ledger_dates(df))))
    extra = ["f_creacion", "f_ultimo_pago", "year", "month", "day"] if keep_raw else []
    return df.select(*[c for c in ROW_COLUMNS if c in df.columns], *extra)


# Reference SQL of the row-level queries, over the delivered tables.
LEDGER_DATES_SQL = sqltext.query(
    "SELECT source_row_id AS id_cxc, fc AS fecha_creacion, fp AS fecha_ultimo_pago, fk AS fecha_corte FROM e")

RECEIVABLE_STATUS_SQL = sqltext.query(
    "SELECT source_row_id AS id_cxc, st AS estado_pago, lbl AS pagado_total, anypay AS con_algun_pago, "
    "rate AS tasa_recuperacion FROM e")

RECEIVABLE_TIMING_SQL = sqltext.query(
    "SELECT source_row_id AS id_cxc, dpay AS dias_creacion_a_pago, age AS antiguedad_dias, "
    "strftime(fc, '%Y-%m') AS periodo_creacion, year(fc) AS anio_creacion, month(fc) AS mes_creacion, "
    "dayofweek(fc) AS dia_semana_creacion FROM e")

RECEIVABLE_BANDS_SQL = sqltext.query(
    f"SELECT source_row_id AS id_cxc, {sqltext.amount_band()} AS rango_monto, "
    f"{sqltext.age_band('age')} AS rango_antiguedad, "
    f"CASE WHEN dpay IS NULL THEN 'SIN PAGO' ELSE {sqltext.age_band('dpay')} END AS velocidad_pago FROM e")
