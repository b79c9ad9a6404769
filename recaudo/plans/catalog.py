"""Named and ad-hoc SQL over the stored stages.

The stored stages are exposed as temporary views: ``tabla1`` (the ledger as
delivered), ``sabana_cxc`` (the wide table), ``scores`` (current score per
receivable) and ``dataset_powerbi`` (wide table with its scores).  A named
query runs the library's operator for that name, registers the result as a
view of the same name and returns it, so later SQL can build on it; any other
statement runs as ad-hoc Spark SQL over the views.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recaudo.operators import quality, summaries
from recaudo.plans.publish_stage import scored_dataset
from recaudo.sources import readers


class StageViews:
    def __init__(self, spark: SparkSession, named: dict[str, Callable[[], DataFrame]]):
        self.spark = spark
        self.named = named

    def run_named(self, name: str) -> DataFrame:
        if name not in self.named:
            raise KeyError(f"unknown named query {name!r}; known: {sorted(self.named)}")
        self.named[name]().createOrReplaceTempView(name)
        return self.spark.table(name)

    def run_sql(self, statement: str) -> DataFrame:
        return self.spark.sql(statement)


def register_stage_views(spark: SparkSession, ledger_path: str, wide_path: str,
                         scores_path: str) -> StageViews:
    ledger = readers.read_ledger(spark, ledger_path)
    ledger.createOrReplaceTempView("tabla1")
    rows = readers.unique_receivables(ledger)
    wide = spark.read.parquet(wide_path)
    wide.createOrReplaceTempView("sabana_cxc")
    scores = readers.current_scores(readers.read_score_delivery(spark, scores_path))
    scores.createOrReplaceTempView("scores")
    scored_dataset(wide, scores).createOrReplaceTempView("dataset_powerbi")
    named = {
        "perfil_general": lambda: quality.portfolio_profile(rows),
        "calidad_datos": lambda: quality.quality_audit(rows),
        "particiones": lambda: quality.snapshot_counts(ledger),
        "metricas_por_transaccion": lambda: summaries.recovery_by_transaction(rows),
        "metricas_por_producto": lambda: summaries.recovery_by_product(rows),
        "metricas_por_rango_monto": lambda: summaries.recovery_by_amount_band(rows),
        "metricas_por_periodo": lambda: summaries.recovery_by_period(rows),
        "distribucion_estados": lambda: summaries.status_distribution(rows),
        "sabana_cxc": lambda: wide,
        "dataset_powerbi": lambda: spark.table("dataset_powerbi"),
    }
    return StageViews(spark, named)
