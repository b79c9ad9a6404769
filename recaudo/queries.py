"""Named queries over a data folder.

Each function takes a ``SparkSession`` and a folder holding the tables
(``receivables.parquet``, ``payment_scores.parquet``, ``trn_catalog.parquet``)
and returns a DataFrame.  They wire the readers to the operators; all logic
lives in the operator modules.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.model import encoders
from recaudo.model import features as model_features
from recaudo.model import split as model_split
from recaudo.operators import account, collection, derive, evaluate, risk, summaries
from recaudo.plans import backtest, catalog, collection_lists, ledger_stage, publish_stage
from recaudo.plans import partial_recovery as partial_recovery_model
from recaudo.session import checkpoint_root, kept_results, new_work_dir, stored_table
from recaudo.sources import readers, writers


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_ledger(spark, readers.table_path(data_dir, "receivables"))


def _rows(spark: SparkSession, data_dir: str, where=None, texts: Sequence[str] = ()) -> DataFrame:
    """Each receivable once, with only the text columns in ``texts``.  A row filter ``where`` is applied before the
    dedup shuffle (copies are identical, so filtering first gives the same
    rows) and is pushed to the Parquet scan."""
    ledger = _ledger(spark, data_dir)
    if where is not None:
        ledger = ledger.filter(where)
    return readers.unique_receivables(ledger, texts)


def _open():
    return F.col("vlr_pendiente_pago") > 0


def _paid_something():
    return F.col("vlr_pagado") > 0


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    delivery = readers.read_score_delivery(spark, readers.table_path(data_dir, "payment_scores"))
    return readers.current_scores(delivery)


def _row_count(spark: SparkSession, data_dir: str) -> int:
    # Parquet answers a bare count from file footers.
    return _ledger(spark, data_dir).count()


def _derived(spark: SparkSession, data_dir: str, texts: Sequence[str] = ()) -> DataFrame:
    return derive.derive_row_columns(_rows(spark, data_dir, texts=texts))


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table before any quarantine, without its text columns: row columns plus account history."""
    derived = _derived(spark, data_dir)
    return account.account_history(derived, total_rows=_row_count(spark, data_dir))


# -- row-level derivations ---------------------------------------------------

def ledger_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir).select("id_cxc", "fecha_creacion", "fecha_ultimo_pago", "fecha_corte")


def receivable_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir).select("id_cxc", "estado_pago", "pagado_total", "con_algun_pago",
                                            "tasa_recuperacion")


def receivable_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir).select("id_cxc", "dias_creacion_a_pago", "antiguedad_dias",
                                            "periodo_creacion", "anio_creacion", "mes_creacion",
                                            "dia_semana_creacion")


def receivable_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir).select("id_cxc", "rango_monto", "rango_antiguedad", "velocidad_pago")


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    out = account.account_history(rows, total_rows=_row_count(spark, data_dir))
    return out.select(F.col("source_row_id").alias("id_cxc"), *derive.HISTORY_COLUMNS)


def loo_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    out = account.account_features(rows, total_rows=_row_count(spark, data_dir))
    return out.select(F.col("source_row_id").alias("id_cxc"), "n_cxc_cliente",
                      "pct_pagadas_cliente_loo", "tasa_recuperacion_cliente_loo")


# -- audits and checks -------------------------------------------------------


# -- summaries ---------------------------------------------------------------

def recovery_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.recovery_by_transaction(_rows(spark, data_dir, texts=["descri_cod_trn"]))


def recovery_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.recovery_by_product(_rows(spark, data_dir, texts=["cod_apli_prod", "descri_cod_apli_prod"]))


def recovery_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.recovery_by_amount_band(_rows(spark, data_dir))


def recovery_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.recovery_by_period(_rows(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.status_distribution(_rows(spark, data_dir))


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.status_totals(_rows(spark, data_dir))


def amount_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.amount_band_rates(_rows(spark, data_dir))


def cohort_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.cohort_recovery(_rows(spark, data_dir))


def paid_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.paid_rate_by_age(_rows(spark, data_dir))


def label_base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.label_base_rate(_rows(spark, data_dir))


def top_outstanding_types(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    return summaries.top_outstanding_types(_rows(spark, data_dir, texts=["descri_cod_trn"]), top_n)


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.portfolio_kpis(_rows(spark, data_dir))


def product_amount_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.product_amount_matrix(_rows(spark, data_dir, texts=["descri_cod_apli_prod"]))


def account_segments(spark: SparkSession, data_dir: str, umbral: float = 0.1) -> DataFrame:
    return summaries.account_segments(_rows(spark, data_dir), umbral)


def transaction_spread(spark: SparkSession, data_dir: str, minimo: int = 100) -> DataFrame:
    return summaries.transaction_spread(_rows(spark, data_dir, texts=["descri_cod_trn"]), minimo)


def partial_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.partial_recovery(_rows(spark, data_dir, _paid_something()))


def status_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.status_by_snapshot(_rows(spark, data_dir))


# -- profiles ----------------------------------------------------------------


# -- scores ------------------------------------------------------------------

def load_payment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current score of every receivable, in place of those stored before."""
    path = stored_table(spark, "current_scores", data_dir)
    writers.write_table(_scores(spark, data_dir), path)
    return spark.read.parquet(path)


def open_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.open_exposure(_rows(spark, data_dir, _open()), _scores(spark, data_dir))


def exposure_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.exposure_by_band(_rows(spark, data_dir, _open()), _scores(spark, data_dir))


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_kpis(_rows(spark, data_dir), _scores(spark, data_dir))


def collection_priority(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return risk.collection_priority(_rows(spark, data_dir, _open()), _scores(spark, data_dir), k)


def account_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.account_exposure(_rows(spark, data_dir, _open() & F.col("num_cta").isNotNull()), _scores(spark, data_dir))


def collection_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collection_lists.run_collection_plan(spark, _rows(spark, data_dir, _open()), _scores(spark, data_dir),
                                                new_work_dir(spark, "collection_plan"))


def first_default_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return collection.first_default_accounts(_rows(spark, data_dir, F.col("num_cta").isNotNull()))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return collection.score_calibration(_rows(spark, data_dir), _scores(spark, data_dir))


def check_all_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.check_all_scored(_rows(spark, data_dir), _scores(spark, data_dir))


def score_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    delivery = readers.read_score_delivery(spark, readers.table_path(data_dir, "payment_scores"))
    return risk.score_version_drift(delivery)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.labelled_scores(_rows(spark, data_dir), _scores(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str, umbral: float = 0.5) -> DataFrame:
    return evaluate.confusion_counts(_labelled(spark, data_dir), threshold=umbral)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.roc_auc(_labelled(spark, data_dir))


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.score_metrics(_labelled(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.roc_curve(_labelled(spark, data_dir))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.score_density(_labelled(spark, data_dir))



# -- modelling ---------------------------------------------------------------

def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of every receivable (history over all receivables)."""
    wide = account.account_features(_derived(spark, data_dir, readers.TEXT_COLUMNS), total_rows=_row_count(spark, data_dir))
    return model_features.prepare_features(wide)


def _row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_features.row_features(_derived(spark, data_dir, readers.TEXT_COLUMNS))


def _ledger_version(spark: SparkSession, data_dir: str) -> str:
    """Changes with any file of the ledger, so that results kept in a session never go stale."""
    files = spark.read.parquet(readers.table_path(data_dir, "receivables")).select("_metadata.*").select(
        "file_path", "file_size", "file_modification_time").distinct()
    return str(files.agg(F.count("*"), F.sum(F.xxhash64("file_path", "file_size", "file_modification_time")
                                             .cast("decimal(38,0)"))).first())


def _fits_dir(spark: SparkSession, data_dir: str, rows: str) -> str:
    """Where fits over this version of the ledger are kept, for all queries that need one."""
    return kept_results(spark, f"fits_{rows}", f"{data_dir}:{_ledger_version(spark, data_dir)}")


def features_modelo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, status, amounts and predictors of every receivable, with its account's history."""
    wide = account.account_features(_derived(spark, data_dir, readers.TEXT_COLUMNS), total_rows=_row_count(spark, data_dir))
    whole = ["mes_creacion", "dia_semana_creacion", "antiguedad_dias"]
    return wide.select(
        "id_cxc", F.col("pagado_total").cast("int").alias("pagado_total"), "estado_pago", "vlr_original",
        "vlr_pendiente_pago", "producto", "tipo_transaccion", "cod_trn", "rango_monto",
        *[F.col(c).cast("int").alias(c) for c in whole], F.col("n_cxc_cliente").cast("long").alias("n_cxc_cliente"),
        "pct_pagadas_cliente_loo", "tasa_recuperacion_cliente_loo")


def recovery_by_account_segment(spark: SparkSession, data_dir: str, umbral: float = 0.1) -> DataFrame:
    return summaries.recovery_by_account_segment(_rows(spark, data_dir), umbral)


def expected_recovery_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.expected_recovery_by_cohort(_rows(spark, data_dir, _open()), _scores(spark, data_dir))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return model_split.assign_split(_row_features(spark, data_dir), seed).select("id_cxc", "pagado_total", "conjunto")


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    s = model_split.assign_split(_row_features(spark, data_dir), seed)
    return s.filter(F.col("conjunto") == "train").select("id_cxc", "pagado_total", "fold")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoders.scale_stats(_features(spark, data_dir), model_features.NUMERIC)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoders.one_hot_categories(_row_features(spark, data_dir), model_features.CATEGORICAL)


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoders.target_stats(_row_features(spark, data_dir), model_features.HIGH_CARDINALITY,
                                 model_features.LABEL)


def model_backtest_job(spark: SparkSession, data_dir: str, corte: str = "2025-10-31", caida: float = 0.02) -> DataFrame:
    derived = _derived(spark, data_dir, readers.TEXT_COLUMNS)
    return backtest.backtest(derived, _row_count(spark, data_dir), new_work_dir(spark, "backtest"),
                             date.fromisoformat(corte), caida).scores


def partial_recovery_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = account.account_features(_derived(spark, data_dir, readers.TEXT_COLUMNS), total_rows=_row_count(spark, data_dir))
    return partial_recovery_model.partial_recovery(wide, new_work_dir(spark, "partial_recovery")).expected


# -- stage jobs --------------------------------------------------------------

_STAGES: dict[tuple, object] = {}


def _memo(spark: SparkSession, key: tuple, make):
    k = (spark.sparkContext.applicationId, *key)
    if k not in _STAGES:
        _STAGES[k] = make()
    return _STAGES[k]


def _ledger_stage(spark: SparkSession, data_dir: str) -> ledger_stage.LedgerStageOutput:
    return _memo(spark, ("ledger", data_dir, _ledger_version(spark, data_dir)), lambda: ledger_stage.run_ledger_stage(
        spark, readers.table_path(data_dir, "receivables"), stored_table(spark, "ledger_stage", data_dir)))


def wide_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger_stage(spark, data_dir).checks


def export_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    # One persisted input for the five summaries: a reliable checkpoint in the
    # shared checkpoint folder cuts the dedup lineage.
    rows = _rows(spark, data_dir, texts=readers.TEXT_COLUMNS).checkpoint(eager=True)
    return ledger_stage.export_summaries(rows, new_work_dir(spark, "summaries"))


def bi_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored wide table with its current scores; rows in quarantine are not part of it."""
    wide = spark.read.parquet(_ledger_stage(spark, data_dir).wide_path)
    out = publish_stage.run_publish_stage(
        spark, wide, readers.table_path(data_dir, "payment_scores"),
        new_work_dir(spark, "publish_stage"), on_unscored="skip")
    return out.dataset.select("id_cxc", *publish_stage.SCORE_COLUMNS)


def query_views(spark: SparkSession, data_dir: str, name: str = "distribucion_estados") -> DataFrame:
    views = catalog.register_stage_views(spark, readers.table_path(data_dir, "receivables"),
                                         _ledger_stage(spark, data_dir).wide_path,
                                         readers.table_path(data_dir, "payment_scores"))
    return views.run_named(name)


__all__ = sorted(name for name, obj in list(globals().items())
                 if callable(obj) and not name.startswith("_") and getattr(obj, "__module__", "") == __name__)
