"""Stage one: ledger -> checked wide table, quarantine, exports and summaries.

Reads the ledger with its declared schema (a missing file or a mistyped
column stops the job), keeps each receivable once, derives the 29 wide-table
columns with account history, and stages that table once in Parquet so the
checks, the wide table, the quarantine and the five summaries all read the
same materialised rows instead of recomputing the dedup shuffle and the
account join.  Rows failing the rate or age check go to the quarantine with
the names of the checks they fail; the rest form the wide table, which is
checked again after it is written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.operators import account, derive, quality, summaries
from recaudo.sources import readers, writers

SUMMARY_FILES = {
    "metricas_por_transaccion": summaries.recovery_by_transaction,
    "metricas_por_producto": summaries.recovery_by_product,
    "metricas_por_rango_monto": summaries.recovery_by_amount_band,
    "metricas_por_periodo": summaries.recovery_by_period,
    "distribucion_estados": summaries.status_distribution,
}


@dataclass
class LedgerStageOutput:
    wide_path: str
    quarantine_path: str
    checks: DataFrame


def failed_checks() -> Column:
    """The row checks that a wide-table row fails, as an array of names."""
    return F.filter(F.array(
        F.when(F.coalesce(~F.col("tasa_recuperacion").between(0, 1), F.lit(True)), F.lit("rate_range")),
        F.when(F.coalesce(F.col("antiguedad_dias") < 0, F.lit(True)), F.lit("age_nonnegative"))),
        lambda c: c.isNotNull())


def checked_rows(ledger: DataFrame) -> DataFrame:
    """Every receivable once, with the wide-table columns, the raw ledger
    columns the summaries need, and the list of failed row checks."""
    rows = readers.unique_receivables(ledger)
    derived = derive.derive_row_columns(rows, keep_raw=True)
    wide = account.account_history(derived, total_rows=ledger.count())
    return wide.withColumn("chequeos_fallidos", failed_checks())


def as_ledger_columns(staged: DataFrame) -> DataFrame:
    """The staged rows under the ledger's own column names, for the summaries."""
    return staged.select(
        F.col("id_cxc").alias("source_row_id"), "cod_apli_prod",
        F.col("producto").alias("descri_cod_apli_prod"), "num_cta", "cod_trn",
        F.col("tipo_transaccion").alias("descri_cod_trn"), "vlr_original", "vlr_pagado",
        "vlr_pendiente_pago", "f_creacion", "f_ultimo_pago", "year", "month", "day")


def export_summaries(rows: DataFrame, out_dir: str, parallelism: int = 5) -> DataFrame:
    """Writes the five recovery summaries as single CSV files; returns
    (nombre, filas) with the data rows written per file.

    The five are independent jobs over the same input, submitted together so
    Spark can run them side by side.
    """
    spark = rows.sparkSession

    def one(item):
        name, build = item
        path = f"{out_dir}/{name}"
        writers.write_csv(build(rows), path, single_file=True)
        # Read back what was written; a summary has one row per group.
        return name, spark.read.option("header", True).csv(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(one, SUMMARY_FILES.items()))
    return spark.createDataFrame(counts, "nombre string, filas bigint")


def run_ledger_stage(spark: SparkSession, ledger_path: str, out_dir: str,
                     fmt: str = "parquet") -> LedgerStageOutput:
    ledger = readers.read_ledger(spark, ledger_path, fmt)
    staging = f"{out_dir}/_staging_checked_rows"
    writers.write_table(checked_rows(ledger), staging)
    staged = spark.read.parquet(staging)

    passing = staged.filter(F.size("chequeos_fallidos") == 0).select(*derive.WIDE_COLUMNS)
    wide_path = f"{out_dir}/wide_table"
    writers.write_table(passing, wide_path)
    quarantine = staged.filter(F.size("chequeos_fallidos") > 0).select(
        "id_cxc", F.explode("chequeos_fallidos").alias("chequeo"),
        "f_creacion", "vlr_original", "vlr_pagado", "vlr_pendiente_pago")
    quarantine_path = f"{out_dir}/quarantine"
    writers.write_table(quarantine, quarantine_path)

    wide = spark.read.parquet(wide_path)
    quality.gate(quality.stored_table_checks(wide), "stored wide table checks")

    raw = as_ledger_columns(staged)
    reports = {
        "portfolio_profile": quality.portfolio_profile(raw),
        "quality_audit": quality.quality_audit(raw),
        "snapshot_counts": quality.snapshot_counts(ledger),
    }
    # Exports and reports are independent jobs: run them side by side.
    tasks = [lambda: writers.write_csv(wide, f"{out_dir}/exports/wide_table"),
             lambda: export_summaries(raw, f"{out_dir}/exports")]
    tasks += [(lambda n=n, t=t: writers.write_csv(t, f"{out_dir}/reports/{n}", single_file=True))
              for n, t in reports.items()]
    with ThreadPoolExecutor(max_workers=4) as pool:
        for f in [pool.submit(t) for t in tasks]:
            f.result()

    g = staged.agg(
        F.count_if(F.array_contains("chequeos_fallidos", "rate_range")).alias("rate_range"),
        F.count_if(F.array_contains("chequeos_fallidos", "age_nonnegative")).alias("age_nonnegative"),
        (F.count(F.lit(1)) - F.countDistinct("id_cxc")).alias("unique_id"),
        F.count_if(~F.col("estado_pago").isin("PAGADO", "PARCIAL", "PENDIENTE")).alias("status_domain"),
        F.count_if(F.size("chequeos_fallidos") == 0).alias("written"))
    checks = g.unpivot([], ["unique_id", "rate_range", "status_domain", "age_nonnegative", "written"],
                       "chequeo", "n")
    checks = spark.createDataFrame(checks.collect(), "chequeo string, n bigint")
    writers.delete_own_folder(spark, staging)
    return LedgerStageOutput(wide_path, quarantine_path, checks)
