"""Readers for the ledger, score deliveries and the transaction catalog.

Parquet inputs are read with their stored schema and checked against the
declared one (so a wrong type stops the job instead of being silently cast);
CSV inputs are read with the declared schema.  A missing input is an error
that names it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.sources.schema import (CATALOG_SCHEMA, LEDGER_SCHEMA, SCORES_SCHEMA,
                                    check_schema)


class MissingInput(FileNotFoundError):
    """An input table or file does not exist."""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _read(spark: SparkSession, path: str, schema, name: str, fmt: str) -> DataFrame:
    if not path_exists(spark, path):
        raise MissingInput(f"{name} not found at {path}")
    if fmt == "csv":
        return (spark.read.schema(schema).option("header", True)
                .option("mode", "FAILFAST").csv(path))
    return check_schema(spark.read.parquet(path), schema, name)


def read_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The ledger as delivered, repeated deliveries included."""
    return _read(spark, path, LEDGER_SCHEMA, "receivables", fmt)


#: Text columns of the ledger.
TEXT_COLUMNS = ("cod_apli_prod", "descri_cod_apli_prod", "descri_cod_trn")


def unique_receivables(ledger: DataFrame, texts: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Each ``source_row_id`` once, with the text columns named in ``texts`` and all others.

    Rows sharing a ``source_row_id`` are identical copies, so any one is kept.
    This is one hash aggregate, i.e. one shuffle.  The fixed-width columns are
    carried with ``first`` so Catalyst prunes the ones the caller does not use.
    ``first`` over a text column would force a sort-based aggregate, so text
    columns ride along as grouping keys, which are never pruned: name only
    those needed.  Without any, the result is partitioned by id alone, and a
    join on the id needs no further shuffle of the ledger.
    """
    keys = ["source_row_id", *texts]
    rest = [c for c in ledger.columns if c not in keys and c not in TEXT_COLUMNS]
    # No repartition before the aggregate: map-side partial aggregation
    # collapses the copies of an id within each input partition, so even an
    # id delivered an enormous number of times never lands whole in one task.
    deduped = ledger.groupBy(*keys).agg(*[F.first(c).alias(c) for c in rest])
    return deduped.select(*[c for c in ledger.columns if c in keys or c in rest])


def with_row_id(ledger: DataFrame, key: str = "source_row_id", name: str = "id_cxc") -> DataFrame:
    """Adds the receivable id ``name``.

    A key supplied by the extraction is passed through.  Without one, ids come
    from ``monotonically_increasing_id``, which is only stable for one
    evaluation of the plan, so the frame must be written to storage before
    the ids are joined to anything.
    """
    if key in ledger.columns:
        return ledger.withColumn(name, F.col(key))
    return ledger.withColumn(name, F.monotonically_increasing_id())


def read_receivables(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The ledger with each receivable once."""
    return unique_receivables(read_ledger(spark, path, fmt))


def read_score_delivery(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A score delivery as delivered (possibly several rows per id)."""
    return _read(spark, path, SCORES_SCHEMA, "payment_scores", fmt)


def current_scores(scores: DataFrame) -> DataFrame:
    """One current score per ``id_cxc``.

    The latest ``ts_score`` wins; among rows sharing it the higher
    ``prob_pago`` wins, NULL lowest; identical copies collapse.  Written as a
    maximum over a struct, one aggregation instead of a window; its map-side
    partial aggregation keeps an id with very many deliveries from landing
    whole in one task.
    """
    best = F.max(F.struct(
        F.col("ts_score"),
        F.col("prob_pago").isNotNull().alias("_has_p"),
        F.col("prob_pago"),
        F.col("modelo"),
    ))
    return (scores.groupBy("id_cxc").agg(best.alias("_b"))
            .select("id_cxc",
                    F.col("_b.prob_pago").alias("prob_pago"),
                    F.col("_b.modelo").alias("modelo"),
                    F.col("_b.ts_score").alias("ts_score")))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, CATALOG_SCHEMA, "trn_catalog", "parquet")


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


__all__ = ["TEXT_COLUMNS", "MissingInput", "current_scores", "path_exists", "read_catalog", "read_ledger",
           "read_receivables", "read_score_delivery", "table_path", "unique_receivables"]
