"""Remove passages of words that already appeared earlier in the corpus.

Every document is indexed at fixed places only: its non-overlapping blocks of
``window // 2`` words.  All rolling windows of that size probe the index.  A
repeat of ``window`` words always holds one whole indexed block, so every repeat
yields a hit; hits are then extended by comparing the full windows around them,
which together cover exactly the maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import exchange as ex
from .frames import unpacked, with_rest
from .suffix_dedup import spans_mask
from .textarrays import BYTE_VALUES, as_run, binary_array, covered, prefix_sums, repeated, window_hash

LAST = np.iinfo(np.int64).max


def _indexed_elsewhere(table: pa.Table) -> pa.Table:
    """Do two blocks hold the key, one of them at an indexed place?"""
    keys, sizes = ex.unpack(table["keys"], 5)
    indexed = np.concatenate([np.frombuffer(x.as_buffer(), bool) for x in table["extra"]])
    order, same = ex.same_keys(keys)
    group = np.cumsum(~same) - 1
    hit = (np.bincount(group) > 1) & (np.bincount(group, weights=indexed[order]) > 0)
    flags = np.empty(len(keys), bool)
    flags[order] = hit[group]
    return ex.answer(table, flags, sizes)


def _earlier(table: pa.Table) -> pa.Table:
    """Does the key occur in a document that comes before this block's first with it?"""
    keys, sizes = ex.unpack(table["keys"], 8)
    ids = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["extra"]])
    order = np.lexsort((np.repeat(table["block"].to_numpy(), sizes), ids, keys))
    flags = np.zeros(len(keys), bool)
    flags[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return ex.answer(table, flags, sizes)


class _Block:
    """The words of a block's documents that need comparing, in order of their ids."""

    def __init__(self, table: pa.Table, answers: pa.Table, window: int):
        self.table, self.window, self.part = ex.ordered(table), window, window // 2
        _, self.active = ex.first_copies(self.table, answers)
        self.run = as_run(self.table["text"])
        self.words = self.run.words()
        self.hashes = self.words.hashes(prefix_sums(BYTE_VALUES[self.run.data]))
        self.sums = prefix_sums(self.hashes)
        self.document = self.words.document()
        self.compared = self.active[self.document]

    def _starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        keys = window_hash(self.sums, length)
        starts = np.flatnonzero((self.words.windows(length) & self.compared)[: len(keys)])
        return starts, keys[starts]

    def probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts and keys of the rolling windows, the distinct keys, which of them each is, and which are indexed."""
        starts, probes = self._starts(self.part)
        keys, which = np.unique(probes, return_inverse=True)
        at_block = (starts - self.words.first[self.document[starts]]) % self.part == 0
        return starts, probes, keys, which, np.bincount(which[at_block], minlength=len(keys)) > 0

    def candidates(self, answers: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the full windows that hold a hit, and their keys."""
        starts, probes, keys, which, indexed = self.probes()
        hits = starts[ex.answered(answers, 1, keys, buckets)[which] | (repeated(probes) & indexed[which])]
        near = spans_mask(np.maximum(hits - self.window + self.part, 0), hits + 1, len(self.words))
        starts, keys = self._starts(self.window)
        return starts[near[starts]], keys[near[starts]]


def remove_seen(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Remove each word in a window of ``window`` words that also starts earlier.

    Earlier means in a document of smaller id, or further up in the same one;
    the first occurrence stays.  Windows are judged on the input.  Words are
    what stands between spaces, tabs and line ends, compared as they are.

    Returns the other input columns and ``kept`` (the remaining words, joined by
    one space), ``n_words`` and ``n_removed``; these replace input columns of the
    same name.  A null text has no words.  Null ids come last; rows that share an
    id come in a fixed order of their texts.  An empty table gives an empty result.
    """
    if window < 2 or window % 2:
        raise ValueError("window must be even")
    total = ex.text_bytes(docs, text_col)
    blocked, _ = ex.in_blocks(docs, id_col, text_col, total)
    buckets = max(1, total // 6 // ex.BUCKET_KEYS)

    def probe(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, keys, _, indexed = _Block(table, answers, window).probes()
        return ex.question(key[0].as_py(), 1, keys, buckets, width=5, extra=indexed)

    def extend(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, answers, window)
        starts, windows = block.candidates(answers, buckets)
        keys, first = np.unique(windows, return_index=True)
        ids = block.table["id"].fill_null(LAST).to_numpy()
        return ex.question(key[0].as_py(), 2, keys, buckets, extra=ids[block.document[starts[first]]])

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, answers, window)
        starts, windows = block.candidates(answers, buckets)
        keys, first, which = np.unique(windows, return_index=True, return_inverse=True)
        seen = ex.answered(answers, 2, keys, buckets)[which]
        seen |= first[which] != np.arange(len(starts))
        gone = covered(starts[seen], window, len(block.words))
        gone |= ~block.compared & (block.words.counts >= window)[block.document]
        return _result(block, gone)

    answers, docs_by = ex.copies(blocked), blocked.groupBy("block")
    for step, judge in ((probe, _indexed_elsewhere), (extend, _earlier)):
        asked = docs_by.cogroup(answers.groupBy("block")).applyInArrow(step, ex.QUESTION)
        answers = answers.unionByName(ex.ask(asked, judge))
    out = docs_by.cogroup(answers.groupBy("block")).applyInArrow(cut, with_rest(blocked, "kept binary, n_words long, n_removed long"))
    return unpacked(out.withColumn("kept", out["kept"].cast("string")), docs, text_col, ["kept", "n_words", "n_removed"])


def _result(block: _Block, gone: np.ndarray) -> pa.Table:
    words, document = block.words, block.document
    rows = len(words.counts)
    left = np.flatnonzero(~gone)
    size = words.ends[left] - words.starts[left] + 1  # with the space after it
    stop = np.cumsum(size)
    source = np.append(block.run.data, np.uint8(32))
    text = source[np.arange(stop[-1] if len(stop) else 0) + np.repeat(words.starts[left] - stop + size, size)]
    text[stop - 1] = 32
    last = np.zeros(len(left), bool)  # no space after a document's last word
    last[np.flatnonzero(np.diff(document[left], append=rows))] = True
    keep = np.ones(len(text), bool)
    keep[stop[last] - 1] = False
    at = np.concatenate([[0], np.cumsum(np.bincount(document[left], weights=size - last, minlength=rows))]).astype(np.int64)
    removed = np.bincount(document[gone], minlength=rows)
    return pa.table({
        "rest": block.table["rest"], "kept": binary_array(text[keep], at),
        "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
    })
