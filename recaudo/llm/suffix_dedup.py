"""Cut every byte that lies in a long string occurring more than once.

A suffix array would place equal suffixes side by side.  Ordering all suffixes
of a corpus needs far more memory than its text, so this is done block by
block with a difference cover: offsets ``COVER`` modulo ``PERIOD`` such that any
two positions meet in the cover after fewer than ``PERIOD`` steps.

1. Hashes of the strings at cover positions are looked up first, one bucket at a
   time.  Two equal strings of ``length`` bytes always hold a pair of equal cover
   samples.  These are a filter only and get no ranks: whether two strings are
   equal doesn't depend on the order of what follows them.
2. Only suffixes near a cover sample that repeats go on.  They are sorted by
   their first ``length`` bytes (as 64-bit fingerprints: only equality matters),
   again one bucket at a time, and neighbours that agree are repeats.

Whole-text copies count as one text in both steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import exchange as ex
from .frames import unpacked, with_rest
from .textarrays import BYTE_VALUES, Run, as_run, binary_array, prefix_sums, repeated, span_hash, whole_windows

#: A perfect difference set: every non-zero residue modulo 133 is the difference of exactly one pair.
PERIOD = 133
COVER = np.array([0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109])

LENGTH = 200


def cover_positions(run: Run, width: int) -> np.ndarray:
    """Positions of the cover in each document that have ``width`` bytes after them."""
    room = np.maximum(run.lengths() - width + 1, 0)
    longest = int(room.max(initial=0))
    pattern = (np.arange(0, longest, PERIOD)[:, None] + COVER).ravel()
    counts = np.searchsorted(pattern, room)
    first = np.cumsum(counts) - counts
    return pattern[np.arange(counts.sum()) - np.repeat(first, counts)] + np.repeat(run.at[:-1], counts)


def spans_mask(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Mask of the places in any ``[start, end)``."""
    return np.cumsum(np.bincount(starts, minlength=n + 1)[:n] - np.bincount(ends, minlength=n + 1)[:n]) > 0


class _Block:
    """The documents of a block that need comparing, with their cover samples."""

    def __init__(self, table: pa.Table, answers: pa.Table, length: int):
        self.table = ex.ordered(table)
        self.copied, first = ex.first_copies(self.table, answers)
        text = self.table["text"].combine_chunks()
        self.sizes = np.asarray(as_run(text).lengths())
        self.active = first | (self.sizes < length)
        self.run = as_run(text.filter(pa.array(self.active)))
        self.sums = prefix_sums(BYTE_VALUES[self.run.data])
        self.length, self.width = length, length - PERIOD + 1
        self.at = cover_positions(self.run, self.width)
        self.samples = span_hash(self.sums, self.at, self.at + self.width)

    def suffixes(self, answers: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts that a repeated cover sample supports, and the fingerprints of their strings."""
        keys, which = np.unique(self.samples, return_inverse=True)
        hit = self.at[repeated(self.samples) | ex.answered(answers, 1, keys, buckets)[which]]
        near = spans_mask(np.maximum(hit - PERIOD + 1, 0), hit + 1, len(self.run.data))
        starts = np.flatnonzero(near & whole_windows(self.run.at, self.length))
        return starts, span_hash(self.sums, starts, starts + self.length)


def _whole_characters(data: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Keep characters of which only some bytes would go."""
    head = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(head):
        return cut
    whole = np.logical_and.reduceat(cut, head)
    return np.repeat(whole, np.diff(np.append(head, len(data)))) if head[0] == 0 else cut


def _result(block: _Block, gone: np.ndarray) -> pa.Table:
    run, rows = block.run, block.active.nonzero()[0]
    left = np.concatenate([[0], np.cumsum(~gone)])[run.at]
    kept = binary_array(run.data[~gone], left)
    edge = np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))
    document = np.repeat(np.arange(run.rows), run.lengths())
    turn = run.at[(run.at > 0) & (run.at < len(gone))]
    cut_there = turn[gone[turn] & gone[turn - 1]]  # a removed run ends with its document
    starts = np.union1d(np.flatnonzero(edge == 1), cut_there)
    ends = np.union1d(np.flatnonzero(edge == -1), cut_there)
    owner = document[starts] if len(starts) else starts
    # Later copies of a text were not compared: all of each goes.
    dropped = np.flatnonzero(~block.active)
    owner = np.concatenate([rows[owner], dropped])
    order = np.argsort(owner, kind="stable")
    begin = np.concatenate([starts - run.at[document[starts]] if len(starts) else starts, np.zeros(len(dropped), np.int64)])[order]
    size = np.concatenate([ends - starts, block.sizes[dropped]])[order]
    spans = pa.StructArray.from_arrays([pa.array(begin, pa.int64()), pa.array(size, pa.int64())], ["start", "size"])
    place = np.full(len(block.sizes), -1)
    place[rows] = np.arange(len(rows))
    kept = kept.take(pa.array(place, pa.int64(), mask=place < 0)).fill_null(b"")
    removed = np.bincount(owner[order], weights=size, minlength=len(place)).astype(np.int64)
    return pa.table({
        "rest": block.table["rest"], "kept": kept, "n_bytes": pa.array(block.sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
        "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[order], np.arange(len(place) + 1)), pa.int32()), spans),
    })


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """Remove each byte of a ``length``-byte string that also starts anywhere else.

    All occurrences go, in the same document or another, and strings are judged
    on the input.  Returns the other input columns and ``kept`` (binary, the
    remaining bytes), ``n_bytes``, ``n_removed`` and ``spans`` (offset and size of
    each removed run); these replace input columns of the same name.  With
    ``whole_characters``, characters that would lose only some of their bytes
    stay, so ``kept`` is valid UTF-8 again.

    A null text counts as empty.  Repeated rows are documents of their own, so
    they are copies of each other.  An empty table gives an empty result.
    ``length`` must be at least ``PERIOD`` + 32.
    """
    if length < PERIOD + 32:
        raise ValueError(f"length must be at least {PERIOD + 32}")
    total = ex.text_bytes(docs, text_col)
    blocked, _ = ex.in_blocks(docs, id_col, text_col, total)
    by_sample = max(1, total * len(COVER) // PERIOD // ex.BUCKET_KEYS)
    by_suffix = max(1, total // 4 // ex.BUCKET_KEYS)

    def samples(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        return ex.question(key[0].as_py(), 1, np.unique(_Block(table, answers, length).samples), by_sample, width=5)

    def suffixes(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        _, strings = _Block(table, answers, length).suffixes(answers, by_sample)
        return ex.question(key[0].as_py(), 2, np.unique(strings), by_suffix)

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, answers, length)
        starts, strings = block.suffixes(answers, by_sample)
        keys, which = np.unique(strings, return_inverse=True)
        starts = starts[repeated(strings) | ex.answered(answers, 2, keys, by_suffix)[which]]
        run, n = block.run, len(block.run.data)
        gone = spans_mask(starts, starts + length, n)
        twin = np.flatnonzero((block.copied & (block.sizes >= length))[block.active])
        gone |= spans_mask(run.at[twin], run.at[twin + 1], n)
        if whole_characters:
            gone = _whole_characters(run.data, gone)
        return _result(block, gone)

    answers, docs_by = ex.copies(blocked), blocked.groupBy("block")
    for step, judge in ((samples, ex.elsewhere(5)), (suffixes, ex.elsewhere(8))):
        asked = docs_by.cogroup(answers.groupBy("block")).applyInArrow(step, ex.QUESTION)
        answers = answers.unionByName(ex.ask(asked, judge))
    out = docs_by.cogroup(answers.groupBy("block")).applyInArrow(cut, with_rest(blocked, "kept binary, n_bytes long, n_removed long, spans array<struct<start:long,size:long>>"))
    return unpacked(out, docs, text_col, ["kept", "n_bytes", "n_removed", "spans"])
