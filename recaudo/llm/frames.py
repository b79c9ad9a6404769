"""Carry a table's other columns past a function that only looks at its text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .textarrays import Run, runs


def text_column(text_col: str) -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def other_columns(docs: DataFrame, text_col: str) -> Column:
    """All columns but the text in one, ``rest``, so that no name can clash."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(0)]).alias("rest")


def with_rest(blocked: DataFrame, new: str) -> StructType:
    """The schema of a block function that returns ``rest`` and the ``new`` columns."""
    return StructType([blocked.schema["rest"], *StructType.fromDDL(new)])


def unpacked(result: DataFrame, docs: DataFrame, text_col: str, new: list[str]) -> DataFrame:
    """The input's other columns again, and the ``new`` ones, which replace any of the same name."""
    taken = {c.lower() for c in new}
    old = [F.col("rest").getField(c).alias(c) for c in docs.columns if c != text_col and c.lower() not in taken]
    return result.select(*old, *new)


def map_texts(docs: DataFrame, text_col: str, new: str, judge: Callable[[Run, pa.Array], dict[str, pa.Array]], keep_text: bool = True) -> DataFrame:
    """Add the ``new`` columns, which ``judge`` computes for a run of documents at a time.

    ``judge`` gets the run and its Arrow column, with null as empty.  Without
    ``keep_text``, the text is left out of the result.
    """
    packed = docs.select(F.col(text_col).cast("binary").alias("text"), other_columns(docs, text_col))
    schema = with_rest(packed, new + ", text binary" * keep_text)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch["text"]
            text = given.fill_null(b"") if given.null_count else given
            for a, b, run in runs(text):
                columns = {"rest": batch["rest"][a:b]} | judge(run, text[a:b])
                yield pa.RecordBatch.from_pydict(columns | ({"text": given[a:b]} if keep_text else {}))

    out = packed.mapInArrow(per_task, schema)
    names = [f.name for f in StructType.fromDDL(new)]
    if keep_text:
        out, names = out.withColumn("text", F.col("text").cast("string")).withColumnRenamed("text", text_col), [text_col, *names]
    return unpacked(out, docs, text_col, names)
