"""Near copies by SimHash: fingerprints that differ in few bits.

Two 64-bit fingerprints that differ in at most three bits are cut into two
segments; one of the segments then differs by at most one bit.  So every
fingerprint is indexed under each segment with each single bit left out, links
are found by equality of these signatures, and verified on all bits.

Equal fingerprints count once.  Fingerprints that share a signature but are too
many for one task are dealt out in parts, each pair of parts to a task.

All tables here grow with the documents, and signatures are far more than Spark
expects of their input, so joins ask for a merge: none goes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components, saved
from .frames import map_texts, text_column
from .textarrays import Run

MOST_BITS = 3
SHINGLE = 3
SEED = 42
#: Distinct fingerprints of one signature that a task compares at once.
PART = 4096
SMALL = 24
#: Distinct fingerprints that a task gives signatures to.
SPREAD = 20_000


def fingerprints(run: Run, text: pa.Array, shingle: int = SHINGLE) -> dict[str, pa.Array]:
    out = np.zeros(run.rows, np.uint64)
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    weights = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)
    for i, value in enumerate(text):
        words = value.as_buffer().to_pybytes().lower().split()  # bytes.lower touches A-Z only
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        n = max(1, len(words) - shingle + 1)
        starts = np.concatenate([[0], ends + 1])[:n].tolist()
        hashes = np.array([digest(joined[a:b]) for a, b in zip(starts, ends[-n:].tolist(), strict=True)], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        out[i] = weights[bits.sum(axis=0, dtype=np.int64) * 2 > n].sum(dtype=np.uint64)
    return {"fp": pa.array(out.view(np.int64))}


def _signatures(prints: DataFrame) -> DataFrame:
    """``key``: segment, bit left out, and the segment's other 31 bits."""
    at = prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("at"))
    segment = "shiftrightunsigned(fp, at div 32 * 32) & 4294967295 & ~shiftleft(1L, at % 32)"
    return at.select("fp", F.expr(f"shiftleft(cast(at as bigint), 32) | ({segment})").alias("key"))


def _first_shared(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Is ``at`` the first signature that two fingerprints with difference ``x`` share?

    Each link then comes from one signature only.
    """
    low, high = x & np.uint64(0xFFFFFFFF), x >> np.uint64(32)
    one = lambda s: (s & (s - np.uint64(1))) == 0
    place = lambda s: np.where(s == 0, 0, np.bitwise_count(s - np.uint64(1)) % 64)
    return at == np.where(one(low), place(low), 32 + place(high))


def _links(keys: np.ndarray, parts: np.ndarray, prints: np.ndarray, most: int) -> list[np.ndarray]:
    """Links within groups of equal ``keys`` and ``parts``: each pair of small groups, a spanning set of large ones."""
    found, at = [], keys >> 32
    prints = np.ascontiguousarray(prints).view(np.uint64)
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = (keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])
    group, cuts = np.cumsum(new[:-1]), np.flatnonzero(new)
    size = np.diff(cuts)
    in_small = np.repeat(size <= SMALL, size)
    for step in range(1, SMALL):
        i = np.flatnonzero((group[step:] == group[:-step]) & in_small[step:])
        if not len(i):
            break
        x = prints[i] ^ prints[i + step]
        i = i[(np.bitwise_count(x) <= most) & _first_shared(x, at[i])]
        found.append(np.stack([prints[i], prints[i + step]]))
    for a, n in zip(cuts[:-1][size > SMALL].tolist(), size[size > SMALL].tolist(), strict=True):
        own = np.sort(prints[a : a + n].view(np.int64)).view(np.uint64)
        label = np.arange(n)
        while True:  # each takes the least label among its neighbours, until none changes
            new = label.copy()
            for lo in range(0, n, 512):
                near = np.bitwise_count(own[lo : lo + 512, None] ^ own) <= most
                new[lo : lo + 512] = np.where(near, label, n).min(axis=1)
            new = new[new]
            if (new == label).all():
                break
            label = new
        moved = np.flatnonzero(label != np.arange(n))
        found.append(np.stack([own[moved], own[label[moved]]]))
    return found


def _compare(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links of a task's groups, which come sorted; a group may span batches."""
    held: list[np.ndarray] = []

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for pairs in _links(*rows, most) if rows.shape[1] else ():
            if pairs.shape[1]:
                yield pa.RecordBatch.from_pydict({"a": pa.array(pairs[0].view(np.int64)), "b": pa.array(pairs[1].view(np.int64))})

    for batch in batches:
        held.append(np.stack([batch[c].to_numpy() for c in ("key", "part", "fp")]))
        rows = np.concatenate(held, axis=1)
        last = np.flatnonzero(np.any(rows[:2] != rows[:2, -1:], axis=0))
        done = last[-1] + 1 if len(last) else 0
        yield from linked(rows[:, :done])
        held = [rows[:, done:]]
    if held:
        yield from linked(held[0])


def link_fingerprints(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` within ``most`` (3 at most) bits."""
    if most > 3:
        raise ValueError("two segments with one free bit each find up to 3 bits")
    tasks = max(1, prints.count() // SPREAD)  # each row becomes 64
    signatures = _signatures(prints.repartition(tasks, "fp"))
    shared = signatures.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART)
    own = F.pmod(F.xxhash64("fp"), parts)
    meets = signatures.join(shared.hint("merge"), "key").select("key", "fp", parts.alias("parts"), own.alias("own"))
    meets = meets.select("key", "fp", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    meets = meets.select("key", (F.least("own", "other") * 1000003 + F.greatest("own", "other")).alias("part"), "fp")
    return meets.repartition("key", "part").sortWithinPartitions("key", "part", "fp").mapInArrow(partial(_compare, most=most), "a long, b long")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, most_bits: int) -> DataFrame:
    """``id``, ``digest`` (of the text), ``fp`` and ``root``, which near copies share, for every row."""
    small = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text_column(text_col))).alias("digest"), F.col(text_col).alias("text"))
    marked = saved(map_texts(small, "text", "fp long", partial(fingerprints, shingle=shingle), keep_text=False))
    prints = saved(marked.select("fp").distinct())
    roots = components(link_fingerprints(prints, most_bits))
    return marked.join(roots.select(F.col("node").alias("fp"), "root").hint("merge"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """The SimHash of every document and the near copies it belongs with.

    A shingle is ``shingle`` consecutive words in lower case (A-Z), hashed by
    XXH64; a shorter text is one shingle.  A fingerprint bit is set if it is set
    in over half of the hashes.  Documents link at ``most_bits`` or fewer
    differing bits.  Returns the id, ``fingerprint`` (long) and ``component_id``,
    the smallest id that links lead to, for every row.

    Texts without words, null ones included, share fingerprint zero and link like
    any others.  Repeated rows are copies.  A component whose ids are all null has
    none.  An empty table gives an empty result.
    """
    grouped = _grouped(docs, id_col, text_col, shingle, most_bits)
    least = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    return grouped.join(least.hint("merge"), "root").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """One document of each component of :func:`near_copies`, with the input's columns.

    The one with the smallest id stays (null last; then the smallest digest of its
    text); rows that repeat both stay once.
    """
    grouped = _grouped(docs, id_col, text_col, shingle, most_bits)
    first = grouped.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("no"), "id", "digest")).alias("first"))
    first = first.select(F.col("first.id").alias("id"), F.col("first.digest").alias("digest"))
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.unhex(F.md5(text_column(text_col))).alias("digest"))
    kept = keyed.join(first.hint("merge"), keyed["digest"].eqNullSafe(first["digest"]) & keyed["id"].eqNullSafe(first["id"]), "left_semi")
    return kept.dropDuplicates(["id", "digest"]).select("row.*")
