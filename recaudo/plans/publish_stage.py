"""Stage three: a score delivery joined to the wide table and published.

The delivery is read with its declared schema (a missing file stops the
stage), reduced to one current score per receivable and stored as a table.
The wide table is left-joined to it on ``id_cxc``; both sides grow with the
ledger, so this is a shuffle join (scores arrive already partitioned by id
from their aggregation).  The BI export is written only when every receivable
has a score, with identifier columns as text; otherwise a report holds the
number of receivables without one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.functions import bands
from recaudo.operators import quality
from recaudo.operators.risk import valuation_columns
from recaudo.sources import readers, writers

SCORE_COLUMNS = ["prob_pago", "valor_esperado_recuperar", "valor_en_riesgo", "banda_probabilidad"]
IDENTIFIERS = ["id_cxc", "cod_apli_prod", "num_cta", "cod_trn"]


@dataclass
class PublishOutput:
    dataset: DataFrame
    published: bool
    unscored: int
    scores_path: str


def scored_dataset(wide: DataFrame, scores: DataFrame) -> DataFrame:
    """Wide-table columns plus the four score columns, one row per wide row."""
    s = scores.select(F.col("id_cxc").alias("_sid"), "prob_pago")
    j = wide.join(s, wide["id_cxc"] == s["_sid"], "left").drop("_sid")
    return j.withColumns({**valuation_columns(), "banda_probabilidad": bands.probability_band()})


def bi_typing(dataset: DataFrame) -> DataFrame:
    """Identifier columns as text for the BI model."""
    return dataset.withColumns({c: F.col(c).cast("string") for c in IDENTIFIERS if c in dataset.columns})


def run_publish_stage(spark: SparkSession, wide: DataFrame, scores_path: str, out_dir: str,
                      scores_format: str = "parquet", on_unscored: str = "raise") -> PublishOutput:
    delivery = readers.read_score_delivery(spark, scores_path, scores_format)
    current_path = f"{out_dir}/current_scores"
    writers.write_table(readers.current_scores(delivery), current_path)
    current = spark.read.parquet(current_path)

    dataset = scored_dataset(wide, current)
    unscored = dataset.filter(F.col("prob_pago").isNull()).count()
    published = False
    if unscored:
        report = dataset.sparkSession.createDataFrame([(unscored,)], "n_sin_probabilidad long")
        writers.write_csv(report, f"{out_dir}/reports/sin_probabilidad", single_file=True)
        if on_unscored == "raise":
            raise quality.CheckFailed(f"{unscored} receivables have no payment score; nothing published")
    else:
        writers.write_csv(bi_typing(dataset), f"{out_dir}/exports/dataset_powerbi")
        published = True
        band_report = (dataset.filter(F.col("vlr_pendiente_pago") > 0).groupBy("banda_probabilidad")
                       .agg(F.count(F.lit(1)).alias("n_cxc"),
                            F.sum("vlr_pendiente_pago").alias("saldo"),
                            F.sum("valor_esperado_recuperar").alias("esperado"))
                       .orderBy("banda_probabilidad"))
        writers.write_csv(band_report, f"{out_dir}/reports/saldo_por_banda", single_file=True)
    return PublishOutput(dataset, published, unscored, current_path)

