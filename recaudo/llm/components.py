"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors share.

    It is ``spark.checkpoint.dir``; where that is unset, as in a local session,
    a folder in the SQL warehouse takes its place.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"


def saved(frame: DataFrame) -> DataFrame:
    """Written to the shared folder, so that lost executors cost nothing."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` (the smallest node it is connected to) from links ``a``, ``b``.

    Alternates two steps until nothing changes: link all larger neighbours of a
    node to its smallest one, then all smaller ones.  Every step keeps the
    components and shortens paths, so a few rounds suffice even for long chains.
    Nodes without a link to another do not appear.
    """

    def stars(pairs: DataFrame, larger: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = pairs.join(least.hint("merge"), "a")  # as large as the links: not for the driver
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger else joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        return moved.where("a <> b").distinct()

    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = saved(stars(stars(both, larger=True), larger=False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
