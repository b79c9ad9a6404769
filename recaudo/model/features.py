"""The model's input frame: label and ten predictors per receivable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.functions import sqltext

LABEL = "pagado_total"
NUMERIC = ["vlr_original_log", "antiguedad_dias", "n_cxc_cliente",
           "pct_pagadas_cliente_loo", "tasa_recuperacion_cliente_loo"]
CATEGORICAL = ["producto", "rango_monto", "mes_creacion", "dia_semana_creacion"]
HIGH_CARDINALITY = "tipo_transaccion"
ACCOUNT_FEATURES = ["n_cxc_cliente", "pct_pagadas_cliente_loo", "tasa_recuperacion_cliente_loo"]
FEATURE_COLUMNS = ["id_cxc", LABEL, *NUMERIC, *CATEGORICAL, HIGH_CARDINALITY]


def prepare_features(wide: DataFrame) -> DataFrame:
    """Features from wide-table rows that carry the leave-one-out columns.

    ``wide`` needs ``id_cxc, pagado_total, vlr_original, antiguedad_dias,
    n_cxc_cliente, pct_pagadas_cliente_loo, tasa_recuperacion_cliente_loo,
    producto, rango_monto, mes_creacion, dia_semana_creacion,
    tipo_transaccion``.  No outcome column (status, paid amount, rate) is
    used as a predictor.
    """
    billed = F.col("vlr_original").cast("double")
    return wide.select(
        "id_cxc",
        F.col(LABEL).cast("int").alias(LABEL),
        F.when(billed > -1, F.log1p(billed)).alias("vlr_original_log"),
        F.col("antiguedad_dias").cast("int").alias("antiguedad_dias"),
        F.col("n_cxc_cliente").cast("long").alias("n_cxc_cliente"),
        "pct_pagadas_cliente_loo", "tasa_recuperacion_cliente_loo",
        "producto", "rango_monto",
        F.col("mes_creacion").cast("string").alias("mes_creacion"),
        F.col("dia_semana_creacion").cast("string").alias("dia_semana_creacion"),
        HIGH_CARDINALITY,
    )


def row_features(derived: DataFrame) -> DataFrame:
    """The label and categories alone, which need no account history."""
    texts = [F.col(c).cast("string").alias(c) for c in CATEGORICAL]
    return derived.select("id_cxc", F.col(LABEL).cast("int").alias(LABEL), *texts, HIGH_CARDINALITY)


def _features_sql() -> str:
    return f"""
a AS (SELECT e.*, count(*) OVER w AS n, sum(q) OVER w AS sq, sum(lbl) OVER w AS sl
      FROM e WINDOW w AS (PARTITION BY num_cta)),
f AS (
  SELECT source_row_id AS id_cxc, lbl AS pagado_total,
         CASE WHEN vlr_original > -1 THEN ln(1 + CAST(vlr_original AS DOUBLE)) END AS vlr_original_log,
         age AS antiguedad_dias, n AS n_cxc_cliente,
         {sqltext.ratio('sl - lbl', 'n - 1', 4)} AS pct_pagadas_cliente_loo,
         CAST({sqltext.units('sq - q', 'n - 1', 0)} AS DOUBLE) / 10000.0 AS tasa_recuperacion_cliente_loo,
         descri_cod_apli_prod AS producto, {sqltext.amount_band()} AS rango_monto,
         CAST(month(fc) AS VARCHAR) AS mes_creacion, CAST(dayofweek(fc) AS VARCHAR) AS dia_semana_creacion,
         descri_cod_trn AS tipo_transaccion
  FROM a)"""


# Reference SQL: the feature frame over the delivered ledger.
FEATURES_CTE = _features_sql()
PREPARE_FEATURES_SQL = sqltext.query(FEATURES_CTE + "\nSELECT * FROM f")
