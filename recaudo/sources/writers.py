"""Writers used by every job: Parquet tables and CSV exports.

CSV exports carry a header, no index column, and a UTF-8 byte-order mark so
spreadsheet tools read accented names correctly.  Spark has no BOM option;
prefixing U+FEFF to the first header name puts the mark at the very start of
each part file (and Spark's own CSV reader strips it again).  Money columns
stay decimals, so they are written with exactly two decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, bom: bool = True) -> None:
    """Replace the CSV folder at ``path`` (part files, or one file for small tables)."""
    cols = df.columns
    out = df.select(*[F.col(f"`{c}`").alias((BOM + c) if (bom and i == 0) else c) for i, c in enumerate(cols)])
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("emptyValue", "").csv(path))


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back an export written by ``write_csv`` with a declared schema."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)
