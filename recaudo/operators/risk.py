"""Valuation of open balances with payment probabilities.

Scores are joined to receivables on ``id_cxc = source_row_id``.  Both sides
grow with the ledger, so the join is a shuffle join; since the ledger is
deduplicated by id and scores are reduced to one per id, both sides arrive
hash-partitioned on the join key and Spark adds no further exchange.
Expected recovery and value at risk are exact decimal products rounded to
cents, halves to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recaudo.functions import bands, dates, sqltext, status
from recaudo.functions.exact import exact_probability, money_product, round_decimal


def with_scores(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Receivables left-joined to their current score (``prob_pago``)."""
    s = scores.select(F.col("id_cxc").alias("_sid"), "prob_pago")
    return rows.join(s, rows["source_row_id"] == s["_sid"], "left").drop("_sid")


def valuation_columns(p: str = "prob_pago", balance: str = "vlr_pendiente_pago") -> dict:
    return {
        "valor_esperado_recuperar": money_product(F.col(p), F.col(balance)),
        "valor_en_riesgo": money_product(F.lit(1).cast("decimal(1,0)") - exact_probability(F.col(p)),
                                         F.col(balance)),
    }


def _valued(rows: DataFrame, scores: DataFrame) -> DataFrame:
    return with_scores(rows, scores).withColumns(valuation_columns())


def open_exposure(rows: DataFrame, scores: DataFrame) -> DataFrame:
    v = _valued(rows.filter(F.col("vlr_pendiente_pago") > 0), scores)
    g = v.agg(F.count(F.lit(1)).alias("n_cxc"), F.sum("vlr_pendiente_pago").alias("saldo"),
              F.sum("valor_esperado_recuperar").alias("esperado"),
              F.sum("valor_en_riesgo").alias("riesgo"))
    def share(c):
        return F.when(F.col("saldo") != 0, F.col(c).cast("double") / F.col("saldo").cast("double"))

    return g.select("n_cxc", "saldo", "esperado", "riesgo",
                    share("esperado").alias("pct_esperado"), share("riesgo").alias("pct_riesgo"))


def expected_recovery_by_cohort(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Balance, expected recovery and value at risk of open receivables per creation month."""
    v = _valued(rows.filter(F.col("vlr_pendiente_pago") > 0), scores)
    month = F.date_format(dates.creation_date(), "yyyy-MM")
    g = v.groupBy(month.alias("periodo_creacion")).agg(
        F.count(F.lit(1)).alias("n_cxc"), F.sum("vlr_pendiente_pago").cast("decimal(28,2)").alias("saldo"),
        F.sum("valor_esperado_recuperar").cast("decimal(28,2)").alias("esperado"),
        F.sum("valor_en_riesgo").cast("decimal(28,2)").alias("riesgo"))
    share = F.col("riesgo").cast("double") / F.col("saldo").cast("double")
    return g.withColumn("pct_riesgo", share).orderBy(F.asc_nulls_last("periodo_creacion"))


def exposure_by_band(rows: DataFrame, scores: DataFrame) -> DataFrame:
    v = _valued(rows.filter(F.col("vlr_pendiente_pago") > 0), scores)
    g = v.groupBy(bands.probability_band().alias("banda_probabilidad")).agg(
        F.count(F.lit(1)).alias("n_cxc"), F.sum("vlr_pendiente_pago").alias("_saldo"),
        F.sum("valor_esperado_recuperar").alias("_esperado"))
    return g.select("banda_probabilidad", "n_cxc",
                    round_decimal(F.col("_saldo"), 0, half_even=True, out_type="decimal(28,0)").alias("saldo"),
                    round_decimal(F.col("_esperado"), 0, half_even=True, out_type="decimal(28,0)")
                    .alias("esperado")).orderBy("banda_probabilidad")


def risk_kpis(rows: DataFrame, scores: DataFrame, by_band: bool = True) -> DataFrame:
    """Balance, expected, at risk, share at risk and balance-weighted
    probability per probability band (or overall with ``by_band=False``)."""
    v = _valued(rows, scores).filter(F.col("prob_pago").isNotNull())
    b = F.col("vlr_pendiente_pago")
    band = bands.probability_band() if by_band else F.lit("TOTAL")
    g = v.groupBy(band.alias("banda_probabilidad")).agg(
        F.count(F.lit(1)).alias("n_cxc"), F.sum(b).alias("saldo"),
        F.sum("valor_esperado_recuperar").alias("esperado"), F.sum("valor_en_riesgo").alias("riesgo"),
        F.sum(exact_probability(F.col("prob_pago")) * b).alias("_pb"))
    ok = F.col("saldo") != 0
    return g.select("banda_probabilidad", "n_cxc", "saldo", "esperado", "riesgo",
                    F.when(ok, F.col("riesgo").cast("double") / F.col("saldo").cast("double")).alias("pct_riesgo"),
                    F.when(ok, F.col("_pb").cast("double") / F.col("saldo").cast("double")).alias("prob_ponderada")
                    ).orderBy("banda_probabilidad")


def collection_priority(rows: DataFrame, scores: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` open, scored receivables with the largest value at risk.

    A top-k (``TakeOrderedAndProject``): each partition keeps its own best
    ``k`` and only those reach the final merge.
    """
    v = (with_scores(rows.filter(F.col("vlr_pendiente_pago") > 0), scores)
         .filter(F.col("prob_pago").isNotNull())
         .withColumn("valor_en_riesgo", valuation_columns()["valor_en_riesgo"]))
    top = v.orderBy(F.desc("valor_en_riesgo"), F.asc("source_row_id")).limit(k)
    # The window below runs over at most k rows.
    w = Window.orderBy(F.desc("valor_en_riesgo"), F.asc("source_row_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rango"),
                      F.col("source_row_id").alias("id_cxc"), "num_cta", "vlr_pendiente_pago",
                      "prob_pago", "valor_en_riesgo").orderBy("rango")


def account_exposure(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Open balance, expected, at risk and lowest probability per account."""
    v = _valued(rows.filter(F.col("num_cta").isNotNull() & (F.col("vlr_pendiente_pago") > 0)), scores)
    return v.groupBy("num_cta").agg(
        F.count(F.lit(1)).alias("abiertas"), F.sum("vlr_pendiente_pago").alias("saldo"),
        F.sum("valor_esperado_recuperar").cast("decimal(28,2)").alias("esperado"),
        F.sum("valor_en_riesgo").cast("decimal(28,2)").alias("riesgo"),
        F.min("prob_pago").alias("prob_min"),
        F.count_if(F.col("prob_pago").isNull()).alias("sin_score")).orderBy("num_cta")


def check_all_scored(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Receivables and those without a usable score."""
    v = with_scores(rows, scores)
    return v.agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("prob_pago").isNull()).alias("sin_score"))


def labelled_scores(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Scored receivables with the fully-paid label ``y``; unscored rows dropped."""
    return (with_scores(rows, scores).filter(F.col("prob_pago").isNotNull())
            .select(F.col("source_row_id").alias("id_cxc"), "prob_pago", status.paid_label().alias("y")))


# Reference SQL of the valuation queries.
_J = """
j AS (SELECT e.*, s.prob_pago FROM e LEFT JOIN s ON s.id_cxc = e.source_row_id)"""
_ESP = sqltext.money_round_even(f"{sqltext.prob('prob_pago')} * CAST(vlr_pendiente_pago AS DECIMAL(18,2))")
_RIE = sqltext.money_round_even(f"(1 - {sqltext.prob('prob_pago')}) * CAST(vlr_pendiente_pago AS DECIMAL(18,2))")
_V = _J + f""",
v AS (SELECT j.*, {_ESP} AS esp, {_RIE} AS rie FROM j)"""

LOAD_PAYMENT_SCORES_SQL = "WITH" + sqltext.SCORES + "\nSELECT id_cxc, prob_pago, modelo, ts_score FROM s"

OPEN_EXPOSURE_SQL = sqltext.query(_V + """
SELECT count(*) AS n_cxc, sum(vlr_pendiente_pago) AS saldo, sum(esp) AS esperado, sum(rie) AS riesgo,
       CASE WHEN sum(vlr_pendiente_pago) <> 0 THEN CAST(sum(esp) AS DOUBLE) / CAST(sum(vlr_pendiente_pago) AS DOUBLE)
       END AS pct_esperado,
       CASE WHEN sum(vlr_pendiente_pago) <> 0 THEN CAST(sum(rie) AS DOUBLE) / CAST(sum(vlr_pendiente_pago) AS DOUBLE)
       END AS pct_riesgo
FROM v WHERE vlr_pendiente_pago > 0""", scores=True)

EXPOSURE_BY_BAND_SQL = sqltext.query(_V + f"""
SELECT {sqltext.probability_band()} AS banda_probabilidad, count(*) AS n_cxc,
       {sqltext.money_round_even('sum(vlr_pendiente_pago)', 0)} AS saldo,
       {sqltext.money_round_even('sum(esp)', 0)} AS esperado
FROM v WHERE vlr_pendiente_pago > 0 GROUP BY 1 ORDER BY 1""", scores=True)

RISK_KPIS_SQL = sqltext.query(_V + f"""
SELECT {sqltext.probability_band()} AS banda_probabilidad, count(*) AS n_cxc,
       sum(vlr_pendiente_pago) AS saldo, sum(esp) AS esperado, sum(rie) AS riesgo,
       CASE WHEN sum(vlr_pendiente_pago) <> 0 THEN CAST(sum(rie) AS DOUBLE) / CAST(sum(vlr_pendiente_pago) AS DOUBLE)
       END AS pct_riesgo,
       CASE WHEN sum(vlr_pendiente_pago) <> 0 THEN
         CAST(sum({sqltext.prob('prob_pago')} * vlr_pendiente_pago) AS DOUBLE) / CAST(sum(vlr_pendiente_pago) AS DOUBLE)
       END AS prob_ponderada
FROM v WHERE prob_pago IS NOT NULL GROUP BY 1 ORDER BY 1""", scores=True)

COLLECTION_PRIORITY_SQL = sqltext.query(_V + """
SELECT CAST(row_number() OVER (ORDER BY rie DESC, source_row_id) AS INTEGER) AS rango, source_row_id AS id_cxc,
       num_cta, vlr_pendiente_pago, prob_pago, rie AS valor_en_riesgo
FROM v WHERE vlr_pendiente_pago > 0 AND prob_pago IS NOT NULL
ORDER BY rie DESC, source_row_id LIMIT 100""", scores=True)

ACCOUNT_EXPOSURE_SQL = sqltext.query(_V + """
SELECT num_cta, count(*) AS abiertas, sum(vlr_pendiente_pago) AS saldo, sum(esp) AS esperado, sum(rie) AS riesgo,
       min(prob_pago) AS prob_min, count_if(prob_pago IS NULL) AS sin_score
FROM v WHERE num_cta IS NOT NULL AND vlr_pendiente_pago > 0 GROUP BY num_cta ORDER BY num_cta""", scores=True)

CHECK_ALL_SCORED_SQL = sqltext.query(_J + """
SELECT count(*) AS total, count_if(prob_pago IS NULL) AS sin_score FROM j""", scores=True)

_LAB = _J + """,
lab AS (SELECT prob_pago AS p, lbl AS y FROM j WHERE prob_pago IS NOT NULL),
ps AS (SELECT p, sum(y) AS pos, count(*) - sum(y) AS neg FROM lab GROUP BY p),
c AS (SELECT p, pos, neg,
             sum(pos) OVER (ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS poscum,
             sum(neg) OVER (ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS negcum FROM ps),
t AS (SELECT CAST(sum(pos) AS HUGEINT) AS pp, CAST(sum(neg) AS HUGEINT) AS nn,
             CAST(sum(CAST(pos AS HUGEINT) * (neg - 2 * negcum)) AS HUGEINT) AS a FROM c),
auc AS (SELECT pp + nn AS n, pp AS positivos,
               CASE WHEN pp > 0 AND nn > 0 THEN CAST(2 * nn * pp + a AS DOUBLE) / (2.0 * pp * nn) END AS auc FROM t),
cm AS (SELECT count_if(y = 0 AND p < 0.5) AS tn, count_if(y = 0 AND p >= 0.5) AS fp,
              count_if(y = 1 AND p < 0.5) AS fn, count_if(y = 1 AND p >= 0.5) AS tp,
              avg((p - y) * (p - y)) AS brier FROM lab)"""

CONFUSION_COUNTS_SQL = sqltext.query(_LAB + "\nSELECT tn, fp, fn, tp FROM cm", scores=True)

ROC_AUC_SQL = sqltext.query(_LAB + "\nSELECT CAST(n AS BIGINT) AS n, CAST(positivos AS BIGINT) AS positivos, auc FROM auc",
                            scores=True)

SCORE_METRICS_SQL = sqltext.query(_LAB + """
SELECT auc AS auc_roc,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
       CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) ELSE 0.0 END AS accuracy,
       coalesce(brier, 0.0) AS brier
FROM auc, cm""", scores=True)

ROC_CURVE_SQL = sqltext.query(_LAB + """,
tt AS (SELECT sum(pos) AS pp, sum(neg) AS nn FROM c)
SELECT * FROM (
  SELECT CAST(NULL AS DOUBLE) AS umbral, 0.0 AS fpr, 0.0 AS tpr
  UNION ALL
  SELECT p, CASE WHEN nn > 0 THEN negcum / nn END, CASE WHEN pp > 0 THEN poscum / pp END FROM c, tt)
ORDER BY umbral DESC NULLS FIRST""", scores=True)

SCORE_DENSITY_SQL = sqltext.query(_J + """,
lab AS (SELECT prob_pago AS p, lbl AS clase FROM j WHERE prob_pago IS NOT NULL),
rg AS (SELECT clase, min(p) AS lo, max(p) AS hi, count(*) AS m FROM lab GROUP BY clase),
c AS (SELECT lab.clase, CASE WHEN hi = lo THEN 1
             ELSE least(40, CAST(floor((p - lo) / ((hi - lo) / 40.0)) AS INTEGER) + 1) END AS bin, count(*) AS n
      FROM lab JOIN rg USING (clase) GROUP BY 1, 2),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 41))
SELECT CAST(rg.clase AS INTEGER) AS clase, bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 40.0) AS desde,
       lo + bins.bin * ((hi - lo) / 40.0) AS hasta, coalesce(n, 0) AS n,
       CASE WHEN hi > lo THEN coalesce(n, 0) / (m * ((hi - lo) / 40.0)) END AS densidad
FROM rg CROSS JOIN bins LEFT JOIN c ON c.clase = rg.clase AND c.bin = bins.bin ORDER BY 1, 2""", scores=True)


def score_version_drift(scores: DataFrame) -> DataFrame:
    """How scores moved between model versions, for ids scored by more than one.

    Per (id, version) the latest delivery counts (then the higher score).  The
    id's current version is the one delivered last; its previous version is
    the latest among the others.  One row per (previous, current) pair of
    versions: ids, mean absolute change, share of ids whose probability band
    changed, and share whose score went up.  All steps are aggregations keyed
    by id (map-side partial aggregation), never a window over an id's rows.
    """
    best = F.max(F.struct("ts_score", F.col("prob_pago").isNotNull().alias("_has"), "prob_pago"))
    per_version = scores.groupBy("id_cxc", "modelo").agg(best.alias("_b")).select(
        "id_cxc", "modelo", F.col("_b.ts_score").alias("ts"), F.col("_b.prob_pago").alias("p"))
    ranked = F.max(F.struct("ts", "p", "modelo"))
    current = per_version.groupBy("id_cxc").agg(ranked.alias("_cur"))
    c = current.select(F.col("id_cxc").alias("_id"), F.col("_cur.modelo").alias("modelo_actual"),
                       F.col("_cur.p").alias("p_actual"))
    others = per_version.join(c, per_version["id_cxc"] == c["_id"]).filter(F.col("modelo") != F.col("modelo_actual"))
    previous = others.groupBy("id_cxc", "modelo_actual", "p_actual").agg(ranked.alias("_prev")).select(
        "modelo_actual", "p_actual", F.col("_prev.modelo").alias("modelo_anterior"),
        F.col("_prev.p").alias("p_anterior"))
    both = previous.filter(F.col("p_actual").isNotNull() & F.col("p_anterior").isNotNull())
    changed = bands.probability_band(F.col("p_actual")) != bands.probability_band(F.col("p_anterior"))
    return (both.groupBy("modelo_anterior", "modelo_actual").agg(
        F.count(F.lit(1)).alias("ids"),
        F.avg(F.abs(F.col("p_actual") - F.col("p_anterior"))).alias("cambio_medio_abs"),
        (F.avg(changed.cast("int")) * 100).alias("pct_cambio_banda"),
        (F.avg((F.col("p_actual") > F.col("p_anterior")).cast("int")) * 100).alias("pct_sube"))
        .orderBy("modelo_anterior", "modelo_actual"))


SCORE_VERSION_DRIFT_SQL = f"""
WITH pv AS (
  SELECT id_cxc, modelo, ts_score AS ts, prob_pago AS p FROM (
    SELECT *, row_number() OVER (PARTITION BY id_cxc, modelo
      ORDER BY ts_score DESC, prob_pago DESC NULLS LAST) AS rn FROM payment_scores) WHERE rn = 1),
cur AS (
  SELECT id_cxc, modelo AS modelo_actual, p AS p_actual FROM (
    SELECT *, row_number() OVER (PARTITION BY id_cxc ORDER BY ts DESC, p DESC NULLS LAST, modelo DESC) AS rn
    FROM pv) WHERE rn = 1),
prev AS (
  SELECT id_cxc, modelo_actual, p_actual, modelo AS modelo_anterior, p AS p_anterior FROM (
    SELECT pv.*, cur.modelo_actual, cur.p_actual,
           row_number() OVER (PARTITION BY pv.id_cxc ORDER BY ts DESC, p DESC NULLS LAST, modelo DESC) AS rn
    FROM pv JOIN cur USING (id_cxc) WHERE pv.modelo <> cur.modelo_actual) WHERE rn = 1)
SELECT modelo_anterior, modelo_actual, count(*) AS ids, avg(abs(p_actual - p_anterior)) AS cambio_medio_abs,
       avg(CASE WHEN {sqltext.probability_band('p_actual')} <> {sqltext.probability_band('p_anterior')}
                THEN 1 ELSE 0 END) * 100 AS pct_cambio_banda,
       avg(CASE WHEN p_actual > p_anterior THEN 1 ELSE 0 END) * 100 AS pct_sube
FROM prev WHERE p_actual IS NOT NULL AND p_anterior IS NOT NULL
GROUP BY modelo_anterior, modelo_actual ORDER BY modelo_anterior, modelo_actual"""
