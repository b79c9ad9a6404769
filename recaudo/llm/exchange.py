"""Ask whether keys of one group of documents occur in others, by shuffle.

Documents are dealt into blocks of bounded size.  A block sends each distinct
64-bit key once, packed as raw bytes, to the bucket that the key's leading bits
name; a bucket sees the keys of all blocks, sorts them, and answers each block
with one bit per key.  A key that a third of all documents hold arrives once
per block, so no bucket grows with the size of a group of copies.

Blocks and buckets keep their size as the input grows; only their number grows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import other_columns, text_column

BLOCK_BYTES = 2 << 20
BUCKET_KEYS = 1 << 20

QUESTION = "bucket long, block long, step int, keys binary, extra binary"
ANSWER = "block long, step int, bucket long, flags binary"


def text_bytes(docs: DataFrame, text_col: str) -> int:
    """All bytes of the text column."""
    return docs.agg(F.sum(F.octet_length(F.col(text_col)).cast("long"))).first()[0] or 0


def in_blocks(docs: DataFrame, id_col: str, text_col: str, total: int) -> tuple[DataFrame, int]:
    """Columns ``block``, ``id``, ``text`` (binary), ``digest`` (of the text) and ``rest``, all other columns."""
    blocks = max(1, -(-total // BLOCK_BYTES))
    text = text_column(text_col)
    packed = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"), other_columns(docs, text_col))
    return packed.select(F.pmod(F.xxhash64("id", "digest"), F.lit(blocks)).alias("block"), "*"), blocks


def copies(blocked: DataFrame) -> DataFrame:
    """Answers of step 0: the digests of texts that occur more than once, for each block that has them.

    ``bucket`` is 1 in the block of the first copy (smallest id, null last).
    """
    order = F.struct(F.col("id").isNull(), "id", "block")
    by_block = blocked.select("block", "id", "digest").groupBy("digest", "block").agg(F.count("*").alias("n"), F.min(order).alias("o"))
    groups = by_block.groupBy("digest").agg(F.sum("n").alias("n"), F.min("o").alias("first")).where("n > 1")
    return by_block.select("digest", "block").join(groups, "digest").select(
        F.expr("block + 0").alias("block"), F.lit(0).alias("step"), (F.col("first.block") == F.col("block")).cast("long").alias("bucket"), F.col("digest").alias("flags")
    )


def first_copies(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Masks over the rows of a block: has a copy somewhere; is the first of its copies, or has none."""
    digest = table["digest"].combine_chunks()
    told = answers.filter(pc.equal(answers["step"], 0))
    known = pc.is_in(digest, value_set=told["flags"].combine_chunks()).to_numpy(zero_copy_only=False)
    here = pc.is_in(digest, value_set=told.filter(pc.equal(told["bucket"], 1))["flags"].combine_chunks()).to_numpy(zero_copy_only=False)
    first, seen = ~known, set()
    for i in np.flatnonzero(here):
        if (key := digest[i].as_py()) not in seen:
            seen.add(key)
            first[i] = True
    return known, first


def ordered(table: pa.Table) -> pa.Table:
    """The rows of a block in one fixed order, by id (null last) and text."""
    return table.take(pc.sort_indices(table, [("id", "ascending"), ("digest", "ascending")]))


def bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's keys begin in sorted ``keys``."""
    if buckets == 1:
        return np.array([0, len(keys)])
    edges = (-(-(np.arange(1, buckets, dtype=object) << 64) // buckets)).astype(np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def question(block: int, step: int, keys: np.ndarray, buckets: int, width: int = 8, extra: np.ndarray | None = None) -> pa.Table:
    """One row per bucket from sorted distinct ``keys``.

    Only the low ``width`` bytes travel.  A bucket holds about ``BUCKET_KEYS``
    keys at any input size, so five bytes answer wrongly once in a million:
    enough to pick candidates.  What decides a result travels in full.
    """
    at = bucket_bounds(keys, buckets)
    used = np.flatnonzero(np.diff(at))
    low = np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
    size = 0 if extra is None else extra.dtype.itemsize
    return pa.table({
        "bucket": pa.array(used, pa.int64()),
        "block": pa.array(np.full(len(used), block), pa.int64()),
        "step": pa.array(np.full(len(used), step), pa.int32()),
        "keys": pa.array([low[at[b] : at[b + 1]].tobytes() for b in used], pa.binary()),
        "extra": pa.array([extra[at[b] : at[b + 1]].tobytes() if size else None for b in used], pa.binary()),
    })


def unpack(keys: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a bucket one after the other, and how many came from each row."""
    parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, width) for x in keys]
    wide = np.zeros((sum(map(len, parts)), 8), np.uint8)
    if parts:
        np.concatenate(parts, out=wide[:, :width])
    return wide.view("<u8").ravel(), np.array([len(p) for p in parts], np.int64)


def answer(table: pa.Table, flags: np.ndarray, sizes: np.ndarray) -> pa.Table:
    parts = np.split(flags, np.cumsum(sizes)[:-1])
    return pa.table({
        "block": table["block"], "step": table["step"], "bucket": table["bucket"],
        "flags": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary()),
    })


def same_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorting order, and for each place in it whether the key before is the same."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order[1:]] == keys[order[:-1]]
    return order, same


def elsewhere(width: int) -> Callable[[pa.Table], pa.Table]:
    """Bucket function: does another block have the key?"""

    def judge(table: pa.Table) -> pa.Table:
        keys, sizes = unpack(table["keys"], width)
        order, same = same_keys(keys)
        flags = np.zeros(len(keys), bool)
        flags[order[same]] = True
        flags[order[:-1][same[1:]]] = True
        return answer(table, flags, sizes)

    return judge


def ask(questions: DataFrame, judge: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Bring the keys of each bucket together and answer every block."""
    return questions.groupBy("bucket").applyInArrow(judge, ANSWER)


def answered(answers: pa.Table, step: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The answers to sorted distinct ``keys``, as asked in :func:`question`."""
    at, out = bucket_bounds(keys, buckets), np.zeros(len(keys), bool)
    own = answers.filter(pc.equal(answers["step"], step))
    for b, flags in zip(own["bucket"].to_pylist(), own["flags"], strict=True):
        n = at[b + 1] - at[b]
        out[at[b] : at[b + 1]] = np.unpackbits(np.frombuffer(flags.as_buffer(), np.uint8), count=n)
    return out
