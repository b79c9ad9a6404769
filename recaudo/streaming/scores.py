"""Merging score deliveries into the current-score table as they arrive.

The table is stored and merged by ``id_cxc``: a micro-batch rewrites only the
buckets its ids fall into.  The merge rule (latest ``ts_score``, then higher
``prob_pago``, NULL lowest) is a maximum, so late and repeated deliveries change
nothing that they should not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recaudo.sources import readers
from recaudo.sources.bucketed import BucketedTable
from recaudo.sources.schema import SCORES_SCHEMA
from recaudo.streaming.common import run_available


def _stored(spark: SparkSession, out_dir: str) -> BucketedTable:
    return BucketedTable(spark, f"{out_dir}/current", "id_cxc")


def start_score_upsert(spark: SparkSession, deliveries_dir: str, out_dir: str,
                       files_per_batch: int = 1):
    """Process every delivery file available now; returns the finished query."""
    stream = (spark.readStream.schema(SCORES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(deliveries_dir))
    table = _stored(spark, out_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = table.read(table.touched(batch))
        rows = batch if known is None else known.unionByName(batch)
        table.update(batch_id, readers.current_scores(rows))

    return run_available(stream, f"{out_dir}/_checkpoint", merge)


def current_score_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per id: the current score after everything merged so far."""
    return _stored(spark, out_dir).read()
