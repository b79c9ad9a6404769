"""Exact, interpolated quantiles without gathering a variable's values.

Spark's exact ``percentile`` merges a map of every distinct value into one
task.  Here the values are first counted per (variable, value) — a
distributed aggregation — and each distinct value gets the rank range it
covers from bucketed running totals (``running_totals``; buckets are
approximate-quantile ranges of each variable, so they are balanced).  Only
the two order statistics around each requested position are then looked up,
with a broadcast of the few (variable, quantile, rank) targets, and
interpolated linearly at position ``q * (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.operators.ranking import range_bucket, running_totals
from recaudo.session import checkpoint_root


def exact_quantiles(wide: DataFrame, columns: Sequence[str], qs: Sequence[float],
                    buckets: int | None = None) -> DataFrame:
    """(variable, q, value) for every column and quantile; NULLs skipped."""
    spark = wide.sparkSession
    checkpoint_root(spark)
    buckets = buckets or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("v")) for c in columns])).alias("p")
    ).select("p.*").filter(F.col("v").isNotNull())
    # One row per distinct value of each variable; reused by three steps.
    per = long.groupBy("variable", "v").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)

    # Bucket edges per variable from approximate quantiles of its distinct
    # values (at most ``buckets - 1`` numbers per variable reach the driver).
    probs = [i / buckets for i in range(1, buckets)]
    edge_rows = per.groupBy("variable").agg(F.percentile_approx("v", probs, 1000).alias("e")).collect()
    edges_of = {r["variable"]: (r["e"] or []) for r in edge_rows}
    edges = {c: sorted(set(edges_of.get(c, []))) for c in columns}
    ranked = running_totals(range_bucket(per, "variable", "v", edges), [F.col("v")], ["variable"], ["c"])
    ranked = ranked.select("variable", "v", (F.col("c_cum") - F.col("c")).alias("r0"),
                           (F.col("c_cum") - 1).alias("r1"))

    n = per.groupBy("variable").agg(F.sum("c").alias("n"))
    q_rows = spark.createDataFrame([(float(q),) for q in qs], "q double")
    pos = n.crossJoin(F.broadcast(q_rows)).withColumn("h", F.col("q") * (F.col("n") - 1))
    targets = pos.select(F.col("variable").alias("_tv"), F.col("q").alias("_tq"), F.col("h").alias("_th"),
                         F.floor("h").cast("long").alias("_klo"), F.ceil("h").cast("long").alias("_khi"))
    # At most 2 x variables x quantiles target rows: a bounded broadcast.
    t = F.broadcast(targets)

    def covering(rank_col: str) -> DataFrame:
        cond = ((F.col("variable") == F.col("_tv")) & (F.col(rank_col) >= F.col("r0"))
                & (F.col(rank_col) <= F.col("r1")))
        return ranked.join(t, cond)

    lo = covering("_klo").select("_tv", "_tq", "_th", "_klo", F.col("v").alias("v_lo"))
    hi = covering("_khi").select(F.col("_tv").alias("_hv"), F.col("_tq").alias("_hq"), F.col("v").alias("v_hi"))
    both = lo.join(hi, (F.col("_tv") == F.col("_hv")) & (F.col("_tq") == F.col("_hq")))
    value = F.col("v_lo") + (F.col("_th") - F.col("_klo")) * (F.col("v_hi") - F.col("v_lo"))
    return both.select(F.col("_tv").alias("variable"), F.col("_tq").alias("q"), value.alias("value"))
