"""Work lists for collection: one CSV folder per action, its rows in the order to work them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.operators.collection import action_totals, collection_plan
from recaudo.sources import writers


def run_collection_plan(spark: SparkSession, rows: DataFrame, scores: DataFrame, out_dir: str) -> DataFrame:
    """Stores the plan, writes its work lists and a report of the totals per action, and returns the plan.

    A list's part files follow each other in order, so a long one needs no single writer.
    """
    writers.write_table(collection_plan(rows, scores), f"{out_dir}/plan")
    plan = spark.read.parquet(f"{out_dir}/plan")
    lists = plan.withColumn("_accion", F.col("accion")).repartitionByRange("accion", "orden").sortWithinPartitions("accion", "orden")
    lists.write.partitionBy("_accion").option("header", True).csv(f"{out_dir}/listas")
    writers.write_csv(action_totals(plan), f"{out_dir}/reports/acciones", single_file=True)
    return plan
