"""Token ids of a corpus in files, in the order of the documents' ids.

A file holds the documents of one range of ids, as blocks of Simple-8b words
(``word_codes``) with the place of every document in its block.  Blocks are rows of a
Parquet table, so Spark writes and commits them wherever the corpus lies, and a lost
task leaves no half-written file.

Null texts count as empty; an empty text has only its end id.  Ids of documents must
be numbers.  Repeated rows are all kept, next to each other; documents without an id
come first.  Other columns are not stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .byte_pieces import encoder, starts_of
from .word_codes import pack, unpack

DOCS_PER_FILE = 5_000
BLOCK_BYTES = 1 << 20
PART = "file int, doc_id long, n_tokens long, words binary, escapes binary"
BLOCK = "file int, block int, doc_ids array<long>, n_tokens array<long>, n_words array<long>, n_escapes array<long>, words binary, escapes binary"


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int, text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids under ``path``, which must not exist."""
    n_files = max(1, -(-docs.count() // DOCS_PER_FILE))
    edges = np.array(docs.approxQuantile("doc_id", [i / n_files for i in range(1, n_files)], 0.1 / n_files) if n_files > 1 else [])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(definition, False).encode
        for batch in batches:
            for a in range(0, len(batch), 500):  # few texts at a time, to bound memory
                part = batch[a : a + 500]
                ids, lengths = encode_texts([text or "" for text in part["text"].to_pylist()])
                ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
                words, n_words, escapes = pack(ids, np.cumsum(lengths))
                at = starts_of(n_words)
                # Where escapes occur at all, each document's are found from its own words.
                n_escapes = [int((words[x:y] >> np.uint64(60) == 15).sum()) for x, y in zip(at, at[1:])] if len(escapes) else [0] * len(part)
                out = starts_of(np.array(n_escapes))
                doc_id = part["doc_id"]
                known = doc_id.fill_null(np.iinfo(np.int64).min).to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array(np.searchsorted(edges, known, side="right"), pa.int32()), "doc_id": doc_id, "n_tokens": lengths,
                    "words": [words[x:y].tobytes() for x, y in zip(at, at[1:])],
                    "escapes": [escapes[x:y].tobytes() for x, y in zip(out, out[1:])]})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, block, rows, size = None, 0, [], 0

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_pylist([{
                "file": file, "block": block, "doc_ids": columns[1], "n_tokens": columns[2], "n_words": [len(w) // 8 for w in columns[3]],
                "n_escapes": [len(e) // 8 for e in columns[4]], "words": b"".join(columns[3]), "escapes": b"".join(columns[4])}], schema)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (row[0] != file or size > BLOCK_BYTES):
                    yield flush()
                    block, rows, size = (block + 1 if row[0] == file else 0), [], 0
                file = row[0]
                rows.append(row)
                size += len(row[3]) + 24
        if rows:
            yield flush()

    lists = [(c, pa.list_(pa.int64())) for c in ("doc_ids", "n_tokens", "n_words", "n_escapes")]
    schema = pa.schema([("file", pa.int32()), ("block", pa.int32()), *lists, ("words", pa.binary()), ("escapes", pa.binary())])
    parts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(encode, PART)
    # The order within a file; equal ids are ordered by what they hold, so that a repeated task gives the same file.
    dealt = parts.repartition(n_files, "file").sortWithinPartitions("file", F.asc_nulls_first("doc_id"), "words")
    dealt.mapInArrow(join, BLOCK).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): ``start`` counts the ids of all documents before, ``ids`` are unsigned 32-bit numbers as bytes."""
    blocks = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["escapes"], np.uint64)).astype("<u4")
                at = starts_of(np.array(row["n_tokens"]))
                yield pa.RecordBatch.from_pydict({
                    "start": at[:-1] + row["before"], "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": np.diff(at),
                    "ids": [ids[a:b].tobytes() for a, b in zip(at, at[1:])]})

    # Blocks and files are few beside documents: the ids before each are summed up file by file.
    sizes = blocks.select("file", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    files = sizes.groupBy("file").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("before_file"))
    inside = F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    places = sizes.select("file", "block", F.coalesce(inside, F.lit(0)).alias("before_block")).join(files, "file")
    placed = blocks.join(places, ["file", "block"]).withColumn("before", F.col("before_file") + F.col("before_block"))
    return placed.select("before", "doc_ids", "n_tokens", "words", "escapes").mapInArrow(
        decode, "start long, doc_id long, n_tokens long, ids binary").select("doc_id", "start", "n_tokens", "ids")
