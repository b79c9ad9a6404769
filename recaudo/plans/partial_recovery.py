"""How much more of each partly paid receivable will come in.

A ledger shows every receivable once, so no partly paid one can be followed to its
end.  The model therefore learns, over all receivables on which something was paid,
the share of the bill that was recovered, from what was known before any payment and
from the account's other receivables.  What that share leaves above the amount
already paid is the further recovery expected, never less than nothing and never
more than the balance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.functions.exact import money_product
from recaudo.model import train, trees
from recaudo.model.candidates import ModelSettings
from recaudo.model.features import prepare_features
from recaudo.model.split import assign_split
from recaudo.sources import writers

SHARE = "_share"


@dataclass
class PartialRecovery:
    expected: DataFrame
    holdout_error: float  # mean absolute error of the recovered share
    mean_error: float  # the same when the mean share is predicted for every receivable


def partial_recovery(wide: DataFrame, out_dir: str, settings: ModelSettings | None = None) -> PartialRecovery:
    """``wide`` holds each receivable once with row columns and account features.

    Receivables without a billed amount above zero or with a missing amount cannot
    state a share and take no part.
    """
    spark, s = wide.sparkSession, settings or ModelSettings()
    amounts = wide.filter((F.col("vlr_original") > 0) & (F.col("vlr_pagado") > 0)).select(
        F.col("id_cxc").alias("_id"), "num_cta", "vlr_original", "vlr_pagado", "vlr_pendiente_pago", "estado_pago",
        F.least(F.lit(1.0), F.col("vlr_pagado").cast("double") / F.col("vlr_original").cast("double")).alias(SHARE))
    rows = assign_split(prepare_features(wide), s.seed).drop("fold")
    writers.write_table(rows.join(amounts, F.col("id_cxc") == F.col("_id")).drop("_id"), f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    held_out = rows.filter("conjunto = 'test'")

    ready = train.prepare_fit(rows.filter("conjunto = 'train'"), s.seed * 100, label=SHARE)
    how = trees.Growth(s.boosting_depth, s.boosting_min_leaf, s.boosting_bins)
    packed = ready.rows.select(F.col("id_cxc").alias("id"), vector_to_array("features").alias("x"), F.col(SHARE).alias("y"))
    holdback = s.boosting_holdback_share if ready.n_rows > s.boosting_holdback_above else 0.0
    fitted = trees.boosted(packed, ready.n_rows, s.boosting_rounds, s.boosting_rate, how, s.seed, s.boosting_rows, holdback, logistic=False)
    model = PipelineModel(stages=[*ready.stages, trees.ensemble(fitted, "sum", "_predicted")])
    model.save(f"{out_dir}/model")

    share = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("_predicted")))
    mean = ready.rows.agg(F.avg(SHARE)).first()[0] or 0.0
    error, mean_error = model.transform(held_out).agg(F.avg(F.abs(share - F.col(SHARE))), F.avg(F.abs(F.lit(mean) - F.col(SHARE)))).first()
    partly = rows.filter((F.col("estado_pago") == "PARCIAL") & (F.col("vlr_pendiente_pago") > 0))
    more = F.greatest(F.lit(0), money_product(F.col("tasa_esperada"), F.col("vlr_original")) - F.col("vlr_pagado"))
    expected = model.transform(partly).withColumn("tasa_esperada", F.round(share, 4)).select(
        "id_cxc", "num_cta", "vlr_original", "vlr_pagado", "vlr_pendiente_pago", "tasa_esperada",
        F.least(more, F.col("vlr_pendiente_pago")).cast("decimal(18,2)").alias("recuperacion_adicional"))
    writers.write_table(expected, f"{out_dir}/expected")
    report = [("error_absoluto_medio", error), ("error_con_la_media", mean_error)]
    writers.write_csv(spark.createDataFrame(report, "medida string, valor double"), f"{out_dir}/reports/error", single_file=True)
    return PartialRecovery(spark.read.parquet(f"{out_dir}/expected"), error, mean_error)
