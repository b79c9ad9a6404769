"""Joining per-key statistics back to rows when one key may be huge.

Per-key statistics (one row per key) are computed with ``groupBy``, whose
map-side partial aggregation already copes with a key that holds a third of
all rows.  Joining them back to the rows is where skew bites: a sort-merge
join sends every row of a hot key to one task.  ``attach_key_stats`` splits
the keys in two:

* hot keys, those holding at least ``total / max_hot_keys`` rows, can number at
  most ``max_hot_keys``; their statistics are broadcast, so their rows are
  joined where they already are, with no shuffle at all;
* every other key goes through an ordinary shuffle join, where no single key
  can hold more than ``total / max_hot_keys`` rows.

The broadcast side is bounded by construction, whatever the data size.
NULL keys are matched null-safely, so NULL forms one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_HOT_ROWS = 10_000
#: For updates that come one after the other: one task copes with a key of fewer rows, and
#: a table smaller than this gets a plain join, which Spark plans in half the time.
BATCH_HOT_ROWS = 1_000_000


def _null_safe_cond(keys: Sequence[str], renamed: Sequence[str]):
    cond = None
    for k, r in zip(keys, renamed):
        c = F.col(k).eqNullSafe(F.col(r))
        cond = c if cond is None else cond & c
    return cond


def hot_threshold(stats: DataFrame, count_col: str, max_hot_keys: int,
                  min_hot_rows: int = DEFAULT_MIN_HOT_ROWS) -> int:
    """Smallest key size treated as hot; at most ``max_hot_keys`` keys reach it."""
    total = stats.agg(F.sum(count_col)).first()[0] or 0
    return max(int(min_hot_rows), -(-int(total) // max(1, int(max_hot_keys))))


def attach_key_stats(rows: DataFrame, stats: DataFrame, keys: Sequence[str], count_col: str,
                     max_hot_keys: int | None = None,
                     min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
                     total_rows: int | None = None, keep_all: bool = False) -> DataFrame:
    """Join ``stats`` (unique per ``keys``, with a row count) to ``rows``; rows without any go unless ``keep_all``.

    Returns the columns of ``rows`` followed by the non-key columns of
    ``stats``.  ``total_rows`` is an upper bound of the rows counted in
    ``stats`` (for example the ledger's row count, a metadata-only count on
    Parquet); when it is not given, ``stats`` is aggregated once to get it.
    """
    keys = list(keys)
    spark = rows.sparkSession
    if max_hot_keys is None:
        max_hot_keys = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    if total_rows is None:
        threshold = hot_threshold(stats, count_col, max_hot_keys, min_hot_rows)
    else:
        threshold = max(int(min_hot_rows), -(-int(total_rows) // max(1, int(max_hot_keys))))
    stat_cols = [c for c in stats.columns if c not in keys]
    renamed = [f"_key_{i}" for i in range(len(keys))]
    # Fresh names for the statistics' keys keep the join unambiguous even
    # though ``stats`` was derived from ``rows``.
    stats = stats.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], *stat_cols)
    cond = _null_safe_cond(keys, renamed)

    how = "left" if keep_all else "inner"
    if total_rows is not None and total_rows < threshold:  # no key can be hot
        return rows.join(stats, cond, how).drop(*renamed)
    hot = stats.filter(F.col(count_col) >= threshold)
    cold = stats.filter(F.col(count_col) < threshold)

    hot_rows = rows.join(F.broadcast(hot), cond, "inner").drop(*renamed)
    cold_rows = rows.join(F.broadcast(hot.select(*renamed)), cond, "left_anti")
    joined_cold = cold_rows.join(cold, cond, how).drop(*renamed)
    return hot_rows.unionByName(joined_cold)
