"""Fitting, comparing and scoring the candidate models.

A fitted model is one ``PipelineModel``: scaler, one-hot and target-encoder
stages, the vector assembler and the classifier, so it saves and loads as a
unit.  While fitting, the training rows' own target encoding is replaced by an
out-of-fold one (inner hash folds), so no row's label reaches its own
encoding; rows scored later get the full training encoding from the saved
stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recaudo.model import encoders
from recaudo.model.candidates import CANDIDATES, ModelSettings, fit_classifier
from recaudo.model.features import CATEGORICAL, HIGH_CARDINALITY, LABEL, NUMERIC
from recaudo.model.split import inner_folds
from recaudo.operators import evaluate
from recaudo.sources import writers
from recaudo.sources.stored import finished, keep

TE_COLUMN = "tipo_transaccion__te"
INNER_FOLD = "_inner_fold"
ROWS_PER_PARTITION = 100_000


@dataclass
class FeatureSpec:
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC))
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL))
    high_cardinality: str = HIGH_CARDINALITY


def _oof_join(rows: DataFrame, table: DataFrame, col: str) -> DataFrame:
    cond = F.col(col).eqNullSafe(F.col("_cat")) & (F.col(INNER_FOLD) == F.col("_fold"))
    return rows.join(table, cond, "left").withColumnRenamed("_te", TE_COLUMN).drop("_cat", "_fold")


@dataclass
class FitRows:
    """Training rows as feature vectors, with the fitted stages that make such vectors of other rows."""

    stages: list
    rows: DataFrame  # id_cxc, features and the label, kept in storage
    n_rows: int


def prepare_fit(fit_rows: DataFrame, inner_seed: int, spec: FeatureSpec | None = None, label: str = LABEL) -> FitRows:
    """Fit the preprocessing once, for every candidate fitted on the same rows.

    The vectors are written by ``checkpoint``, dealt out by id into partitions of a
    size that suits a fit's many short jobs.
    """
    spec = spec or FeatureSpec()
    scaler = encoders.fit_scaler(fit_rows, spec.numeric)
    one_hot, oh_cols = encoders.fit_one_hot(fit_rows, spec.categorical)
    target = encoders.fit_target_encoder(fit_rows, spec.high_cardinality, label, TE_COLUMN)
    inputs = [f"{c}__z" for c in spec.numeric] + oh_cols + [TE_COLUMN]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")

    folded = inner_folds(fit_rows, inner_seed, name=INNER_FOLD)
    oof = encoders.out_of_fold_encoding(folded, spec.high_cardinality, label, INNER_FOLD)
    train = _oof_join(folded, oof, spec.high_cardinality)
    train = assembler.transform(one_hot.transform(scaler.transform(train)))
    n_rows = fit_rows.count()
    parts = max(1, -(-n_rows // ROWS_PER_PARTITION))
    train = train.select("id_cxc", "features", label).repartition(parts, "id_cxc").sortWithinPartitions("id_cxc")
    return FitRows([scaler, one_hot, target, assembler], train.checkpoint(eager=True), n_rows)


def fit_candidate(fit_rows: DataFrame | FitRows, name: str, settings: ModelSettings, inner_seed: int = 0,
                  spec: FeatureSpec | None = None) -> PipelineModel:
    """One classifier with its preprocessing, as a whole pipeline."""
    ready = fit_rows if isinstance(fit_rows, FitRows) else prepare_fit(fit_rows, inner_seed, spec)
    return PipelineModel(stages=[*ready.stages, fit_classifier(name, ready.rows, ready.n_rows, settings, LABEL)])


def score(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds the unrounded probability of full payment as ``prob_pago``."""
    keep = keep if keep is not None else rows.columns
    out = model.transform(rows)
    return out.select(*keep, vector_to_array("probability")[1].alias("prob_pago"))


def fold_auc(model: PipelineModel, rows: DataFrame) -> float | None:
    scored = score(model, rows, ["id_cxc", LABEL])
    return evaluate.roc_auc(scored, "prob_pago", LABEL).first()["auc"]


def cross_validate(train_rows: DataFrame, settings: ModelSettings, folder: str, folds: int = 5,
                   candidates: Sequence[str] = CANDIDATES, parallelism: int = 8) -> DataFrame:
    """(modelo, fold, auc): each candidate fitted (preprocessing included) on the other folds and scored on the fold.

    The scores of every fit are stored in ``folder``, so a run that stopped goes on
    with the fits still missing.  Fits are independent: up to ``parallelism`` of them
    are submitted at once from driver threads, and Spark's scheduler shares the
    cluster between their jobs.
    """
    spark = train_rows.sparkSession

    def fold(k: int) -> list[DataFrame]:
        places = {name: f"{folder}/{name}/{k}" for name in candidates}
        missing = [name for name in candidates if finished(spark, places[name]) is None]
        if missing:
            ready = prepare_fit(train_rows.filter(F.col("fold") != k), settings.seed * 100 + k)
            rows = PipelineModel(stages=ready.stages).transform(train_rows.filter(F.col("fold") == k))
            rows = rows.select("id_cxc", LABEL, "features").checkpoint(eager=True)

            def one(name: str) -> None:
                model = PipelineModel(stages=[fit_classifier(name, ready.rows, ready.n_rows, settings, LABEL)])
                keep(spark, places[name], lambda path: writers.write_table(score(model, rows, [LABEL]), path))

            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                list(pool.map(one, missing))
        return [spark.read.parquet(finished(spark, place)).withColumns({"modelo": F.lit(name), "fold": F.lit(k)})
                for name, place in places.items()]

    with ThreadPoolExecutor(max_workers=max(1, min(folds, parallelism))) as pool:
        scored = reduce(DataFrame.unionByName, chain.from_iterable(pool.map(fold, range(1, folds + 1))))
    return evaluate.grouped_auc(scored, ["modelo", "fold"], "prob_pago", LABEL)


def summarize_cv(aucs: DataFrame) -> DataFrame:
    """(modelo, auc_cv_media, auc_cv_desv, ganador) from fold AUCs."""
    g = aucs.groupBy("modelo").agg(F.avg("auc").alias("auc_cv_media"), F.stddev_pop("auc").alias("auc_cv_desv"))
    # A window over one row per candidate.
    best = F.row_number().over(Window.orderBy(F.desc("auc_cv_media"), F.asc("modelo")))
    return g.withColumn("ganador", best == 1).orderBy(F.desc("auc_cv_media"), "modelo")


def holdout_metrics(scored: DataFrame, threshold: float = 0.5) -> dict:
    """AUC, precision, recall, F1, accuracy, Brier and confusion counts."""
    m = evaluate.score_metrics(scored, "prob_pago", LABEL, threshold).first().asDict()
    c = evaluate.confusion_counts(scored, "prob_pago", LABEL, threshold).first().asDict()
    return {**m, **c}
