"""Seeded, stratified train/holdout split and cross-validation folds.

Rows are ordered within each label class by a seeded 64-bit hash of the id
(ties broken by the id), so the assignment depends only on the seed and the
id.  The order is taken with ``rank_within`` (range-partitioned running
counts), never with a window over a whole class.  The lowest
``round(share * m)`` ranks of a class with ``m`` rows form the holdout; the
remaining ranks are dealt round-robin into the folds, so fold sizes within a
class differ by at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.model.features import LABEL
from recaudo.operators.ranking import hash_bucket, rank_within


def assign_split(features: DataFrame, seed: int = 42, test_share: float = 0.2,
                 folds: int = 5) -> DataFrame:
    """Adds ``conjunto`` ('train'/'test') and ``fold`` (1..folds, NULL on test)."""
    keyed = features.withColumn("_h", F.xxhash64(F.lit(seed), F.col("id_cxc")))
    ranked = rank_within(keyed, [F.col("_h"), F.col("id_cxc")], [LABEL],
                         bucket=hash_bucket(F.col("_h")), name="_rank")
    sizes = features.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_m"))
    # round(test_share * m), halves up, from integers: floor((2 * share * m + 1) / 2)
    n_test = F.floor(F.col("_m") * F.lit(float(test_share)) + F.lit(0.5)).cast("long")
    sizes = sizes.withColumn("_n_test", n_test)
    joined = ranked.join(F.broadcast(sizes), LABEL)  # two rows: one per class
    is_test = F.col("_rank") < F.col("_n_test")
    return joined.withColumns({
        "conjunto": F.when(is_test, F.lit("test")).otherwise(F.lit("train")),
        "fold": F.when(~is_test, ((F.col("_rank") - F.col("_n_test")) % folds + 1).cast("int")),
    }).drop("_h", "_rank", "_m", "_n_test")


def inner_folds(df: DataFrame, seed: int, folds: int = 5, name: str = "_inner_fold") -> DataFrame:
    """Hash folds used for out-of-fold encoding inside one fit."""
    return df.withColumn(name, (F.pmod(F.xxhash64(F.lit(seed), F.col("id_cxc")), F.lit(folds)) + 1).cast("int"))
