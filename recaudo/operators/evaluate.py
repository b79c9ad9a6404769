"""Evaluation of payment scores against the fully-paid label.

Inputs are frames with a score column and a 0/1 label column.  Everything is
computed from per-distinct-score class counts (a ``groupBy``), and the global
order the ROC needs is handled by ``running_totals``, so no step puts all
scores in one task.  AUC is exact: ties count one half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.operators.ranking import quantile_bucket, running_totals
from recaudo.session import checkpoint_root


def _per_score(scored: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    return scored.groupBy(*by, F.col(score).alias("s")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"))


def _cumulative(scored: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct score (within each group of ``by``): class counts, and counts at or above it.

    The per-score table is checkpointed to the shared checkpoint folder: it
    is read three times (quantile edges, bucket totals, running sums), and the
    scores behind it may come from an expensive model transform.
    """
    spark = scored.sparkSession
    checkpoint_root(spark)
    per = _per_score(scored, score, label, by).checkpoint(eager=True)
    buckets = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    per = quantile_bucket(per, "s", buckets, descending=True)
    return running_totals(per, [F.desc("s")], by, ["pos", "neg"])


def confusion_counts(scored: DataFrame, score: str = "prob_pago", label: str = "y",
                     threshold: float = 0.5) -> DataFrame:
    """TN, FP, FN, TP with predicted 1 when score >= threshold."""
    pred = F.col(score) >= F.lit(threshold)
    y = F.col(label) == 1
    return scored.agg(F.count_if(~y & ~pred).alias("tn"), F.count_if(~y & pred).alias("fp"),
                      F.count_if(y & ~pred).alias("fn"), F.count_if(y & pred).alias("tp"))


def grouped_auc(scored: DataFrame, by: Sequence[str], score: str = "prob_pago", label: str = "y") -> DataFrame:
    """Exact pairwise AUC of every group of ``by``, of which there are few, with n and the positive count.

    For each distinct score s: pos(s) * (negatives below s + neg(s) / 2),
    summed as exact integers and divided once.
    """
    cum = _cumulative(scored, score, label, by)
    totals = cum.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                  F.sum(F.col("pos").cast("decimal(38,0)") *
                                        (F.col("neg") - 2 * F.col("neg_cum"))).alias("_a"))
    # 2 * sum pos * (N - neg_cum + neg / 2) = 2 N P + sum pos * (neg - 2 neg_cum)
    twice = F.lit(2).cast("decimal(38,0)") * F.col("N") * F.col("P") + F.col("_a")
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 twice.cast("double") / (F.lit(2.0) * F.col("P").cast("double") * F.col("N").cast("double")))
    zero = F.lit(0).cast("long")
    return totals.select(*by, F.coalesce(F.col("P") + F.col("N"), zero).alias("n"),
                         F.coalesce("P", zero).alias("positivos"), auc.alias("auc"))


def roc_auc(scored: DataFrame, score: str = "prob_pago", label: str = "y") -> DataFrame:
    """Exact pairwise AUC of all rows, with n and the positive count."""
    return grouped_auc(scored, [], score, label)


def roc_curve(scored: DataFrame, score: str = "prob_pago", label: str = "y") -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, from the origin."""
    spark = scored.sparkSession
    cum = _cumulative(scored, score, label)
    totals = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pts = cum.crossJoin(F.broadcast(totals)).select(
        F.col("s").alias("umbral"),
        F.when(F.col("N") > 0, F.col("neg_cum") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("pos_cum") / F.col("P")).alias("tpr"))
    origin = spark.createDataFrame([(None, 0.0, 0.0)], "umbral double, fpr double, tpr double")
    return origin.unionByName(pts).orderBy(F.desc_nulls_first("umbral"))


def score_metrics(scored: DataFrame, score: str = "prob_pago", label: str = "y",
                  threshold: float = 0.5) -> DataFrame:
    """AUC, precision, recall, F1, accuracy and Brier; 0 on an empty denominator."""
    cm = confusion_counts(scored, score, label, threshold)
    brier = scored.agg(F.avg((F.col(score) - F.col(label)) ** 2).alias("brier"))
    auc = roc_auc(scored, score, label).select(F.coalesce("auc", F.lit(0.0)).alias("auc_roc"))

    def ratio(num, den):
        return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    return (auc.crossJoin(cm).crossJoin(brier).select(
        "auc_roc",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        F.coalesce(F.col("brier"), F.lit(0.0)).alias("brier")))


def score_density(scored: DataFrame, score: str = "prob_pago", label: str = "y",
                  bins: int = 40) -> DataFrame:
    """Density histogram of scores per class, each class over its own range."""
    spark = scored.sparkSession
    vals = scored.select(F.col(label).cast("int").alias("clase"), F.col(score).alias("p"))
    rng = vals.groupBy("clase").agg(F.min("p").alias("lo"), F.max("p").alias("hi"),
                                    F.count(F.lit(1)).alias("_m"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.floor((F.col("p") - F.col("lo")) / w) + 1).cast("int")))
    counts = vals.join(F.broadcast(rng), "clase").groupBy("clase", b.alias("bin")) \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    out = grid.join(counts, ["clase", "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
    return out.select(
        "clase", "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("desde"),
        (F.col("lo") + F.col("bin") * w).alias("hasta"),
        "n",
        F.when(F.col("hi") > F.col("lo"), F.col("n") / (F.col("_m") * w)).alias("densidad"),
    ).orderBy("clase", "bin")
