"""What collection works on: actions per receivable, accounts in default, and how far the scores can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recaudo.functions import dates, sqltext, status
from recaudo.operators.ranking import quantile_bucket, rank_within
from recaudo.operators.risk import valuation_columns, with_scores
from recaudo.session import checkpoint_root

#: Upper ends of the probability ranges that call for each action; higher probabilities get the last one.
ACTIONS = ((0.2, "estrategia_activa"), (0.6, "gestion_normal"))
LAST_ACTION, WITHOUT_SCORE = "recordatorio", "sin_score"


def collection_plan(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Every open receivable with its action and its place in that action's work list.

    The largest value at risk comes first; receivables without a score go by balance.
    Places are counted over ranges of value, so a long list is never sorted in one task.
    """
    p = F.col("prob_pago")
    action = F.when(p.isNull(), F.lit(WITHOUT_SCORE))
    for below, name in ACTIONS:
        action = action.when(p < below, F.lit(name))
    valued = with_scores(rows.filter(F.col("vlr_pendiente_pago") > 0), scores).select(
        F.col("source_row_id").alias("id_cxc"), "num_cta", "vlr_pendiente_pago", action.otherwise(F.lit(LAST_ACTION)).alias("accion"),
        valuation_columns()["valor_en_riesgo"].alias("valor_en_riesgo"))
    checkpoint_root(rows.sparkSession)
    # Read three times below: for the value ranges, their sizes and the places.
    valued = valued.withColumn("_key", F.coalesce("valor_en_riesgo", "vlr_pendiente_pago")).checkpoint(eager=True)
    ranges = max(2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = rank_within(quantile_bucket(valued, "_key", ranges, descending=True),
                         [F.desc("_key"), F.asc("id_cxc")], ["accion"], name="_place")
    return placed.select("id_cxc", "num_cta", "vlr_pendiente_pago", "accion", "valor_en_riesgo", (F.col("_place") + 1).alias("orden"))


def action_totals(plan: DataFrame) -> DataFrame:
    """Receivables, balance and value at risk per action."""
    return plan.groupBy("accion").agg(
        F.count(F.lit(1)).alias("n_cxc"), F.sum("vlr_pendiente_pago").alias("saldo"),
        F.sum("valor_en_riesgo").alias("valor_en_riesgo")).orderBy("accion")


def first_default_accounts(rows: DataFrame) -> DataFrame:
    """Per account, its first unpaid receivable's date, and what was billed and left open after that day.

    Rows are first added up per account and creation day, so an account of any size
    reaches the step that looks along its days as one row per day.
    """
    unpaid = F.coalesce(F.col("vlr_pendiente_pago") > 0, F.lit(False))
    days = (rows.withColumn("_day", dates.creation_date()).filter(F.col("num_cta").isNotNull() & F.col("_day").isNotNull())
            .groupBy("num_cta", "_day").agg(F.count(F.lit(1)).alias("_n"), F.count_if(unpaid).alias("_unpaid"),
                                            F.sum(F.when(unpaid, F.col("vlr_pendiente_pago"))).alias("_balance")))
    first = F.min(F.when(F.col("_unpaid") > 0, F.col("_day"))).over(Window.partitionBy("num_cta"))
    days = days.withColumn("fecha_primer_impago", first).filter(F.col("fecha_primer_impago").isNotNull())
    later = F.col("_day") > F.col("fecha_primer_impago")
    zero = F.lit(0)
    return days.groupBy("num_cta", "fecha_primer_impago").agg(
        F.sum(F.when(later, F.col("_n")).otherwise(zero)).alias("posteriores"),
        F.sum(F.when(later, F.col("_unpaid")).otherwise(zero)).alias("impagas_posteriores"),
        F.coalesce(F.sum(F.when(later, F.col("_balance"))), zero).cast("decimal(28,2)").alias("saldo_posterior"))


def score_calibration(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Mean predicted probability beside the share really paid, per tenth of the probability scale.

    A probability on an edge belongs to the higher tenth.  Edges are compared, not
    computed, so none of them is missed by a rounding error.
    """
    p = F.col("prob_pago")
    tenth = sum(((p >= edge / 10).cast("int") for edge in range(1, 10)), F.lit(1))
    return (with_scores(rows, scores).filter(p.isNotNull()).groupBy(tenth.alias("tramo"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(p).alias("prob_media"), F.avg(status.paid_label()).alias("tasa_pagada"))
            .orderBy("tramo"))


COLLECTION_PLAN_SQL = sqltext.query(f"""
v AS (
  SELECT source_row_id AS id_cxc, num_cta, vlr_pendiente_pago,
         CASE WHEN prob_pago IS NULL THEN 'sin_score' WHEN prob_pago < 0.2 THEN 'estrategia_activa'
              WHEN prob_pago < 0.6 THEN 'gestion_normal' ELSE 'recordatorio' END AS accion,
         {sqltext.money_round_even(f"(1 - {sqltext.prob()}) * vlr_pendiente_pago")} AS valor_en_riesgo
  FROM e LEFT JOIN s ON s.id_cxc = e.source_row_id WHERE vlr_pendiente_pago > 0)
SELECT *, row_number() OVER (PARTITION BY accion
         ORDER BY coalesce(valor_en_riesgo, vlr_pendiente_pago) DESC, id_cxc) AS orden
FROM v""", scores=True)

FIRST_DEFAULT_ACCOUNTS_SQL = sqltext.query("""
f AS (SELECT num_cta, min(fc) AS d FROM e WHERE num_cta IS NOT NULL AND vlr_pendiente_pago > 0 AND fc IS NOT NULL GROUP BY num_cta)
SELECT f.num_cta, f.d AS fecha_primer_impago, count(e.num_cta) AS posteriores,
       coalesce(count_if(vlr_pendiente_pago > 0), 0) AS impagas_posteriores,
       CAST(coalesce(sum(CASE WHEN vlr_pendiente_pago > 0 THEN vlr_pendiente_pago END), 0) AS DECIMAL(28,2)) AS saldo_posterior
FROM f LEFT JOIN e ON e.num_cta = f.num_cta AND e.fc > f.d GROUP BY f.num_cta, f.d""")

SCORE_CALIBRATION_SQL = sqltext.query("""
SELECT CAST(1 + len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda x: prob_pago >= CAST(x AS DOUBLE))) AS INTEGER) AS tramo,
       count(*) AS n, avg(prob_pago) AS prob_media, avg(lbl) AS tasa_pagada
FROM e JOIN s ON s.id_cxc = e.source_row_id WHERE prob_pago IS NOT NULL GROUP BY 1 ORDER BY 1""", scores=True)
