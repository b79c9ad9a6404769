"""Backtest of the payment model: fitted on the past only, judged on what came after.

Account features of later receivables come from their account's past receivables,
so nothing paid after the cut-off reaches a prediction.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.functions.exact import round_ratio, rounded_units
from recaudo.model import train
from recaudo.model.candidates import ModelSettings
from recaudo.model.features import LABEL, prepare_features
from recaudo.model.split import assign_split
from recaudo.operators import account, evaluate
from recaudo.operators.skew import attach_key_stats
from recaudo.sources import writers

BOOSTING = "gradient_boosting"


@dataclass
class Backtest:
    scores: DataFrame  # id_cxc, fecha_corte, pagado_total, prob_pago of every later receivable
    auc: float
    brier: float
    auc_past: float  # five-fold AUC over the past receivables
    refitted_model: str | None  # where the model refitted on all receivables lies, if quality had dropped


def later_features(past: DataFrame, later: DataFrame, total_rows: int) -> DataFrame:
    """Model features of ``later`` rows, with account features taken over ``past`` rows only."""
    stats = account.account_stats(account.with_account_inputs(past))
    joined = attach_key_stats(later, stats, [account.ACCOUNT], "n_cxc_cliente", total_rows=total_rows, keep_all=True)
    rate = rounded_units(F.col("_acct_rate_units"), F.col("_acct_rate_n"), 0)
    return prepare_features(joined.withColumns({
        "n_cxc_cliente": F.coalesce("n_cxc_cliente", F.lit(0)),
        "pct_pagadas_cliente_loo": round_ratio(F.col("_acct_labels"), F.col("n_cxc_cliente"), 4),
        "tasa_recuperacion_cliente_loo": rate.cast("double") / F.lit(10000.0)}))


def backtest(derived: DataFrame, total_rows: int, out_dir: str, cutoff: date, max_drop: float = 0.02,
             settings: ModelSettings | None = None) -> Backtest:
    """Fit on receivables up to ``cutoff``, score the later ones, and refit on all if the AUC fell by more than ``max_drop``.

    ``derived`` holds each receivable once with the wide table's row columns.
    Receivables without a real cut-off date belong to neither side.
    """
    spark, settings = derived.sparkSession, settings or ModelSettings()
    past, later = derived.filter(F.col("fecha_corte") <= F.lit(cutoff)), derived.filter(F.col("fecha_corte") > F.lit(cutoff))
    # Stored before any fit: the past with its folds, and the later rows with what they are scored by.
    writers.write_table(assign_split(prepare_features(account.account_features(past, total_rows=total_rows)), settings.seed,
                                     test_share=0.0), f"{out_dir}/past")
    dated = later_features(past, later, total_rows).join(later.select(F.col("id_cxc").alias("_id"), "fecha_corte"), F.col("id_cxc") == F.col("_id"))
    writers.write_table(dated.drop("_id"), f"{out_dir}/later")
    past_rows, later_rows = spark.read.parquet(f"{out_dir}/past"), spark.read.parquet(f"{out_dir}/later")

    # The fit on the whole past and those on its folds each keep one core busy for long, so they run side by side.
    with ThreadPoolExecutor(max_workers=1) as pool:
        comparing = pool.submit(train.cross_validate, past_rows, settings, f"{out_dir}/folds", candidates=[BOOSTING])
        model = train.fit_candidate(past_rows, BOOSTING, settings, inner_seed=settings.seed * 100)
        folds = comparing.result()
    writers.write_table(train.score(model, later_rows, ["id_cxc", "fecha_corte", LABEL]), f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")
    quality = evaluate.score_metrics(scores, "prob_pago", LABEL).first()
    auc_past = folds.agg(F.avg("auc")).first()[0]

    refitted = None
    if auc_past is not None and auc_past - quality["auc_roc"] > max_drop:
        writers.write_table(prepare_features(account.account_features(derived, total_rows=total_rows)), f"{out_dir}/all")
        refitted = f"{out_dir}/refitted_model"
        train.fit_candidate(spark.read.parquet(f"{out_dir}/all"), BOOSTING, settings, inner_seed=settings.seed * 100).save(refitted)
    report = [("auc_posterior", quality["auc_roc"]), ("brier_posterior", quality["brier"]), ("auc_cv_pasado", auc_past),
              ("reajustado", float(refitted is not None))]
    writers.write_csv(spark.createDataFrame(report, "medida string, valor double"), f"{out_dir}/reports/backtest", single_file=True)
    return Backtest(scores, quality["auc_roc"], quality["brier"], auc_past, refitted)
