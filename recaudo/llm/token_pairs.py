"""How two tokenizers cut the same texts: which ids of one stand for which ids of the other.

Places where tokens of both end cut a text into groups.  All ids of the one side
in a group are linked with all of the other, and a pair of ids counts in how many
documents it occurs linked.

Most groups hold one token of each side, with the same bytes.  For these an array
from the first vocabulary to the second says the partner, and each task counts them in
one array as long as the vocabulary.  Only the pairs of all other groups are counted
by a shuffle, each once per block of texts, and their totals go back to those blocks.

Texts that are null or empty, or that either side does not give back byte for byte,
have no tokens: zeros, and an empty ``groups``.  Repeated rows count as documents of
their own.  Other columns are not kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_pieces import encoder, starts_of, token_bytes
from .components import shared_folder

BLOCK_CHARS = 1 << 20
WIDE = np.uint16  # ids on storage; both vocabularies must fit


def piece_bytes(model: bytes) -> list[bytes]:
    """The bytes of every id of a SentencePiece model."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.get_piece_size())]


class Sides:
    """Both vocabularies, with the second's id of the same bytes for each id of the first (-1: none)."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = token_bytes(definition), piece_bytes(model)
        self.size_a, self.size_b = (np.array([len(t) for t in side]) for side in (self.a, self.b))
        # Byte pieces come first in a model, so a plain piece of the same bytes replaces them.
        place = {t: i for i, t in enumerate(self.b)}
        self.same = np.array([place.get(t, -1) for t in self.a])
        self.names = [f"{i}{sign}" for side, signs in ((self.a, ",|"), (self.b, ",;")) for sign in signs for i in range(len(side))]


@cache
def sides(definition: str, model: bytes) -> Sides:
    return Sides(definition, model)


@cache
def _pieces(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


class Groups:
    """The groups of a block of texts; ``n_a`` and ``n_b`` are the tokens of each text, of equal bytes on both sides."""

    def __init__(self, s: Sides, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray):
        self.s, self.a, self.b, self.n_a, self.n_b = s, a.astype(np.int64), b.astype(np.int64), n_a, n_b
        end_a, end_b = np.cumsum(s.size_a[self.a]), np.cumsum(s.size_b[self.b])
        ends = np.zeros((2, int(end_a[-1]) + 1 if len(end_a) else 1), bool)
        ends[0, end_a], ends[1, end_b] = True, True
        self.last_a, self.last_b = ends[1, end_a], ends[0, end_b]
        self.of_a, self.of_b = np.cumsum(self.last_a) - self.last_a, np.cumsum(self.last_b) - self.last_b
        self.text = np.repeat(np.arange(len(n_a)), n_a)[self.last_a]
        self.count_a, self.count_b = (np.bincount(of, minlength=len(self.text)) for of in (self.of_a, self.of_b))

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, pair, times) for every pair of ids linked in a text; a pair is a number made of both ids."""
        width, plain = len(self.s.b), (self.count_a == 1) & (self.count_b == 1)
        of = [self.text[plain]]
        pair = [self.a[plain[self.of_a]] * width + self.b[plain[self.of_b]]]
        times = [np.ones(len(pair[0]), np.int64)]
        # In other groups equal ids are put together first, so that long repetitions stay small.
        odd_a, odd_b = ~plain[self.of_a], ~plain[self.of_b]
        key_a, times_a = np.unique(self.of_a[odd_a] * len(self.s.a) + self.a[odd_a], return_counts=True)
        key_b, times_b = np.unique(self.of_b[odd_b] * width + self.b[odd_b], return_counts=True)
        group_a, group_b = key_a // len(self.s.a), key_b // width
        first, behind = np.searchsorted(group_b, group_a), np.searchsorted(group_b, group_a, side="right")
        left = np.repeat(np.arange(len(key_a)), behind - first)
        right = np.arange(len(left)) - np.repeat(starts_of(behind - first)[:-1] - first, behind - first)
        of.append(self.text[group_a[left]])
        pair.append(key_a[left] % len(self.s.a) * width + key_b[right] % width)
        times.append(times_a[left] * times_b[right])
        size = len(self.s.a) * width
        key = np.concatenate(of) * size + np.concatenate(pair)
        order = np.argsort(key, kind="stable")
        key, total = key[order], np.concatenate(times)[order]
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
        return key[new] // size, key[new] % size, np.add.reduceat(total, new) if len(new) else total

    def written(self) -> list[str]:
        """The groups of each text, like ``5,6|7;8|9``."""
        width_a, width_b = len(self.s.a), len(self.s.b)
        before_b, through_a = starts_of(self.count_b)[:-1], np.cumsum(self.count_a)
        name = np.empty(len(self.a) + len(self.b), np.int64)
        name[np.arange(len(self.a)) + before_b[self.of_a]] = self.a + width_a * self.last_a
        name[np.arange(len(self.b)) + through_a[self.of_b]] = 2 * width_a + self.b + width_b * self.last_b
        at = starts_of(self.n_a + self.n_b)
        return ["".join(map(self.s.names.__getitem__, name[x:y].tolist()))[:-1] for x, y in zip(at, at[1:])]


def _stored(frame: DataFrame) -> DataFrame:
    path = f"{shared_folder(frame.sparkSession)}/token-pairs-{uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def align_tokens(docs: DataFrame, definition: str, model: bytes, text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for each text behind a space.

    ``definition`` is the JSON of a byte-level tokenizer, ``model`` a SentencePiece model.
    ``n_best`` counts the links whose pair is the most frequent one of its first id,
    ``count_sum`` adds up the counts of all links.
    """
    spark, context = docs.sparkSession, docs.sparkSession.sparkContext
    shared = context.broadcast((definition, model))  # two tokenizer files
    block = "block string, doc_ids array<long>, n_a array<long>, n_b array<long>, a binary, b binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = sides(*shared.value)
        first, second = encoder(shared.value[0], True), _pieces(shared.value[1])
        for batch in batches:
            texts, ids = batch["text"], batch["doc_id"]
            block_of = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy()) // BLOCK_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(block_of)) + 1).tolist(), len(texts)]
            for x, y in zip(cuts, cuts[1:]):
                part = [t or "" for t in texts[x:y].to_pylist()]
                found, n_found = first.encode([" " + t for t in part])
                a, b = np.split(found, np.cumsum(n_found)[:-1]), second.encode(part, num_threads=1)
                for i, text in enumerate(part):
                    whole = (" " + text).encode()
                    if not text or b"".join(map(s.a.__getitem__, a[i].tolist())) != whole or b"".join(map(s.b.__getitem__, b[i])) != whole:
                        a[i], b[i] = found[:0], []
                yield pa.RecordBatch.from_pydict({
                    "block": [uuid4().hex], "doc_ids": [ids[x:y].to_pylist()], "n_a": [[len(i) for i in a]], "n_b": [[len(i) for i in b]],
                    "a": [np.concatenate(a).astype(WIDE).tobytes()], "b": [np.fromiter(chain.from_iterable(b), WIDE).tobytes()]},
                    pa.schema([("block", pa.string()), *[(c, pa.list_(pa.int64())) for c in ("doc_ids", "n_a", "n_b")], ("a", pa.binary()), ("b", pa.binary())]))

    def groups(row: dict) -> Groups:
        return Groups(sides(*shared.value), np.frombuffer(row["a"], WIDE), np.frombuffer(row["b"], WIDE), np.array(row["n_a"]), np.array(row["n_b"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = sides(*shared.value)
        same = np.zeros(len(s.a), np.int64)

        def rows(block: str | None, pair: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": pa.array([block] * len(pair), pa.string()), "pair": pair, "n": n})

        for batch in batches:
            for i in range(len(batch)):
                row = batch[i : i + 1].to_pylist()[0]
                _, pair, _ = groups(row).links()
                plain = s.same[pair // len(s.b)] == pair % len(s.b)
                same += np.bincount(pair[plain] // len(s.b), minlength=len(same))
                yield rows(row["block"], *np.unique(pair[~plain], return_counts=True))
        seen = np.flatnonzero(same)
        yield rows(None, seen * len(s.b) + s.same[seen], same[seen])

    blocks = _stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(encode, block))
    counts = _stored(blocks.mapInArrow(count, "block string, pair long, n long"))
    totals = _stored(counts.groupBy("pair").agg(F.sum("n").alias("total")))
    # Two arrays as long as the first vocabulary: the count of each id's same-bytes pair, and its highest count.
    s = sides(definition, model)
    same_total, highest = np.zeros(len(s.a), np.int64), np.zeros(len(s.a), np.int64)
    first_id = F.floor(F.col("pair") / len(s.b))
    best = totals.groupBy(first_id.alias("a")).agg(F.max("total").alias("n")).toArrow()
    highest[best["a"].to_numpy()] = best["n"].to_numpy()
    plain = counts.where("block is null").select("pair").distinct().join(totals, "pair").toArrow()
    same_total[plain["pair"].to_numpy() // len(s.b)] = plain["total"].to_numpy()
    known = context.broadcast((same_total, highest))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s, (same_total, highest) = sides(*shared.value), known.value
        for batch in batches:
            for i in range(len(batch)):
                one = batch[i : i + 1]
                pairs = one["pairs"].flatten()
                row, found = one.drop_columns(["pairs"]).to_pylist()[0], groups(one.drop_columns(["pairs"]).to_pylist()[0])
                text, pair, times = found.links()
                a = pair // len(s.b)
                plain = s.same[a] == pair % len(s.b)
                n = same_total[a]
                if len(pairs):
                    listed, total = pairs.field("pair").to_numpy(), pairs.field("total").to_numpy()
                    order = np.argsort(listed)
                    n[~plain] = total[order][np.searchsorted(listed[order], pair[~plain])]
                docs_here = len(row["doc_ids"])

                def per_text(of: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
                    return np.bincount(of, values, docs_here).astype(np.int64)

                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_a": found.n_a, "n_b": found.n_b, "n_groups": per_text(found.text),
                    "n_links": per_text(text, times), "n_best": per_text(text, times * (n == highest[a])), "count_sum": per_text(text, times * n),
                    "groups": found.written()})

    back = counts.where("block is not null").join(totals, "pair").groupBy("block").agg(F.collect_list(F.struct("pair", "total")).alias("pairs"))
    full = blocks.join(back, "block", "left").withColumn("pairs", F.coalesce("pairs", F.array().cast("array<struct<pair:bigint,total:bigint>>")))
    return full.mapInArrow(finish, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
