"""Running totals in a global order, without a single-task window.

A window ordered over the whole frame (no partition key) runs in one task.
``running_totals`` instead needs a bucket column that never decreases along
the order (for example the top bits of a uniform hash, or the index of a
quantile range of a score).  It takes running sums inside each bucket with an
ordinary partitioned window, sums each bucket into a table with one row per
bucket (bounded by the number of buckets), turns that into offsets with a
window over those few rows, and adds each row's offset through a broadcast
join of that bounded table.  Every step is deterministic, so recomputing a
lost partition gives the same answer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HASH_BUCKET_BITS = 10


def hash_bucket(h: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash: monotone in the hash, and
    balanced because the hash is uniform."""
    return F.shiftright(h, 64 - bits)


def quantile_bucket(df: DataFrame, col: str, buckets: int, descending: bool = False,
                    rel_error: float = 1e-3) -> DataFrame:
    """Adds ``_bucket``: the index of the approximate-quantile range of ``col``
    (negated when ``descending``), so it never decreases along the order.
    Only the ``buckets - 1`` edges reach the driver."""
    probs = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(e for e in df.approxQuantile(col, probs, rel_error) if e is not None)) if probs else []
    if not edges:  # no value at all: one range
        return df.withColumn("_bucket", F.lit(0))
    splits = [float("-inf"), *edges, float("inf")]
    b = Bucketizer(splits=splits, inputCol="_bq_in", outputCol="_bq_out", handleInvalid="keep")
    out = b.transform(df.withColumn("_bq_in", F.col(col).cast("double")))
    idx = F.col("_bq_out").cast("int")
    return out.withColumn("_bucket", -idx if descending else idx).drop("_bq_in", "_bq_out")


def range_bucket(df: DataFrame, key: str, col: str, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Adds ``_bucket``: the range that ``col`` falls into among the ``edges`` of the row's ``key``.

    ``edges`` holds one ascending list per value of ``key``, of which there are
    few.  Each row takes one binary search, however many edges there are.
    """
    names = list(edges)
    inputs, outputs = ([f"_{side}_{i}" for i in range(len(names))] for side in ("in", "out"))
    inf = float("inf")
    out = df.withColumns({c: F.when(F.col(key) == name, F.col(col)).otherwise(F.lit(0.0))
                          for c, name in zip(inputs, names)})
    out = Bucketizer(splitsArray=[[-inf, *(edges[n] or [0.0]), inf] for n in names],
                     inputCols=inputs, outputCols=outputs, handleInvalid="keep").transform(out)
    own = F.coalesce(*[F.when(F.col(key) == name, F.col(c)) for c, name in zip(outputs, names)])
    return out.withColumn("_bucket", own.cast("int")).drop(*inputs, *outputs)


def running_totals(df: DataFrame, order: Sequence[Column], partition: Sequence[str],
                   values: Sequence[str], bucket: Column | None = None,
                   suffix: str = "_cum") -> DataFrame:
    """Adds ``<value><suffix>``: the sum of ``value`` over all rows of the same
    ``partition`` group that come at or before the row in ``order``.

    ``order`` must be a total order within a group (add a unique tie-break)
    and ``bucket`` (default: an existing ``_bucket`` column) must not decrease
    along it.  ``partition`` lists low-cardinality grouping columns (for
    example a class label); buckets split each group further, so a group is
    never one task.
    """
    part = list(partition)
    b = df.withColumn("_bucket", bucket) if bucket is not None else df
    inner = (Window.partitionBy(*part, "_bucket").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = b.withColumns({f"{v}_in": F.sum(v).over(inner) for v in values})
    totals = b.groupBy(*part, "_bucket").agg(*[F.sum(v).alias(f"{v}_tot") for v in values])
    before = (Window.partitionBy(*part).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*part, "_bucket", *[
        F.coalesce(F.sum(f"{v}_tot").over(before), F.lit(0)).alias(f"{v}_off") for v in values])
    joined = cum.join(F.broadcast(offsets), [*part, "_bucket"], "inner")
    out = joined.withColumns({f"{v}{suffix}": F.col(f"{v}_in") + F.col(f"{v}_off") for v in values})
    return out.drop("_bucket", *[f"{v}_in" for v in values], *[f"{v}_off" for v in values])


def rank_within(df: DataFrame, order: Sequence[Column], partition: Sequence[str],
                bucket: Column | None = None, name: str = "rank") -> DataFrame:
    """Adds a 0-based row number in ``order`` within each ``partition`` group."""
    out = running_totals(df.withColumn("_one", F.lit(1).cast("long")), order, partition,
                         ["_one"], bucket=bucket)
    return out.withColumn(name, F.col("_one_cum") - 1).drop("_one", "_one_cum")
