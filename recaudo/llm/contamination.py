"""Find benchmark passages in training documents by winnowing.

A window of ``WINDOW`` words is represented by the smallest hash of its k-grams,
k being half the window.  A passage shared by both sides has the same smallest
hash in each, so joining these few fingerprints misses no shared window.  Hits
are then extended: every window with a known fingerprint is compared in full.

An item shorter than the window is one window of its own length, and each
length that occurs among the items gets fingerprints of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import exchange as ex
from .frames import text_column, unpacked, with_rest
from .textarrays import BYTE_VALUES, Run, as_run, covered, prefix_sums, runs, window_hash

WINDOW = 10

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: All but digits, letters and what isn't ASCII.
SEPARATORS = np.array([b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F for b in range(256)])

QUESTION = f"{ex.QUESTION}, items array<string>"
ANSWER = f"{ex.ANSWER}, items array<array<string>>"
EXACT = 1000  # steps from here on ask for whole windows, below for fingerprints


class _Text:
    """The words of a run of texts, with fingerprints of all their windows."""

    def __init__(self, run: Run):
        run = Run(LOWER[run.data], run.at)
        self.words = run.words(SEPARATORS)
        self.sums = prefix_sums(self.words.hashes(prefix_sums(BYTE_VALUES[run.data])))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the windows of ``length`` words, and the fingerprint of each."""
        k = (length + 1) // 2
        grams = window_hash(self.sums, k)
        starts = np.flatnonzero(self.words.windows(length))
        n = max(0, len(grams) - length + k)
        least = grams[:n].copy()
        for i in range(1, length - k + 1):
            np.minimum(least, grams[i : i + n], out=least)
        return starts, least[starts]

    def exact(self, starts: np.ndarray, length: int) -> np.ndarray:
        return window_hash(self.sums, length)[starts]


def _asked(table: pa.Table, items: list | None = None) -> pa.Table:
    return table.append_column("items", pa.array(items if items is not None else [None] * len(table), pa.list_(pa.string())))


def _item_questions(items: DataFrame, id_col: str, text_col: str, buckets: int, exact: bool) -> DataFrame:
    """The items' windows, sent as from block -1."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, run in runs(batch["text"]):
                text, names = _Text(run), batch["id"].to_pylist()
                document, counts = text.words.document(), np.minimum(text.words.counts, WINDOW)
                for length in np.unique(counts[counts > 0]).tolist():
                    starts, prints = text.windows(length)
                    own = counts[document[starts]] == length
                    starts, prints = starts[own], prints[own]
                    if not exact:
                        yield from _asked(ex.question(-1, length, np.unique(prints), buckets, width=5)).to_batches()
                        continue
                    keys = text.exact(starts, length)
                    order = np.argsort(keys)
                    table = ex.question(-1, EXACT + length, keys[order], buckets)
                    at = np.cumsum([0, *(len(k.as_py()) // 8 for k in table["keys"])])
                    named = [names[a + i] for i in document[starts[order]]]
                    yield from _asked(table, [named[i:j] for i, j in zip(at[:-1], at[1:], strict=True)]).to_batches()

    return items.select(F.col(id_col).cast("string").alias("id"), text_column(text_col).alias("text")).mapInArrow(per_task, QUESTION)


def _among_items(width: int) -> callable:
    """Bucket function: is the key one of the items', and of which?"""

    def judge(table: pa.Table) -> pa.Table:
        from_items = pc.less(table["block"], 0)
        known, rest = table.filter(from_items), table.filter(pc.invert(from_items))
        keys, sizes = ex.unpack(rest["keys"], width)
        items, _ = ex.unpack(known["keys"], width)
        flags = np.isin(keys, items)
        names: dict[int, set] = {}
        if width == 8:
            for key, name in zip(items.tolist(), [x for row in known["items"].to_pylist() for x in row or ()], strict=True):
                names.setdefault(key, set()).add(name)
        at = np.cumsum(sizes) - sizes
        listed = [[sorted(n for n in names.get(k, ()) if n is not None) for k in keys[i : i + n][flags[i : i + n]].tolist()] for i, n in zip(at, sizes, strict=True)]
        out = ex.answer(rest, flags, sizes) if len(rest) else rest.select(["block", "step", "bucket", "keys"]).rename_columns(["block", "step", "bucket", "flags"])
        return out.append_column("items", pa.array(listed, pa.list_(pa.list_(pa.string()))))

    return judge


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Mark the words of each document that repeat ``WINDOW`` consecutive words of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower
    case.  Returns the input columns (the text only with ``keep_text``), with ``n_words``, ``n_hit`` (words inside
    any occurrence), ``items`` (sorted ids of the items found) and ``contaminated``,
    which replace input columns of the same name.

    Null and empty texts have no words, on either side, and a null text comes back empty.  Repeated items report
    their id once; items whose id is null count as hits but are not listed.  An
    empty benchmark leaves every document clean.
    """
    total = ex.text_bytes(docs, text_col)
    blocked, _ = ex.in_blocks(docs, id_col, text_col, total)
    words = items.select(text_column(item_text_col).alias("text")).mapInArrow(_item_lengths, "length int")
    lengths = sorted(r[0] for r in words.distinct().collect())  # WINDOW at most
    buckets = max(1, total // 12 // ex.BUCKET_KEYS)

    def fingerprints(key: tuple, table: pa.Table) -> pa.Table:
        text = _Text(as_run(ex.ordered(table)["text"]))
        return _asked(pa.concat_tables([ex.question(key[0].as_py(), n, np.unique(text.windows(n)[1]), buckets, width=5) for n in lengths] or [ex.question(0, 0, np.empty(0, np.uint64), 1)]))

    def candidates(text: _Text, answers: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
        starts, prints = text.windows(length)
        keys, which = np.unique(prints, return_inverse=True)
        starts = starts[ex.answered(answers, length, keys, buckets)[which]]
        return starts, text.exact(starts, length)

    def whole(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        text = _Text(as_run(ex.ordered(table)["text"]))
        return _asked(pa.concat_tables([ex.question(key[0].as_py(), EXACT + n, np.unique(candidates(text, answers, n)[1]), buckets) for n in lengths] or [ex.question(0, 0, np.empty(0, np.uint64), 1)]))

    def mark(_key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = ex.ordered(table)
        text = _Text(as_run(table["text"]))
        n, document = len(text.words), text.words.document()
        hit, found = np.zeros(n, bool), [set() for _ in range(len(table))]
        for length in lengths:
            starts, windows = candidates(text, answers, length)
            keys, which = np.unique(windows, return_inverse=True)
            flags = ex.answered(answers, EXACT + length, keys, buckets)
            told = answers.filter(pc.equal(answers["step"], EXACT + length)).sort_by("bucket")
            names = [x for row in told["items"].to_pylist() for x in row]
            number = np.cumsum(flags) - 1
            real = flags[which]
            hit |= covered(starts[real], length, n)
            for d, k in set(zip(document[starts[real]].tolist(), number[which[real]].tolist(), strict=True)):
                found[d].update(names[k])
        n_hit = np.bincount(document[hit], minlength=len(table))
        out = {
            "rest": table["rest"], "n_words": pa.array(text.words.counts, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
            "items": pa.array([sorted(x) for x in found], pa.list_(pa.string())), "contaminated": pa.array(n_hit > 0),
        }
        return pa.table(out | ({text_col: table["text"]} if keep_text else {}))

    docs_by, ask = blocked.groupBy("block"), lambda q, width: q.groupBy("bucket").applyInArrow(_among_items(width), ANSWER)
    answers = ask(docs_by.applyInArrow(fingerprints, QUESTION).unionByName(_item_questions(items, item_col, item_text_col, buckets, exact=False)), 5)
    asked = docs_by.cogroup(answers.groupBy("block")).applyInArrow(whole, QUESTION)
    answers = answers.unionByName(ask(asked.unionByName(_item_questions(items, item_col, item_text_col, buckets, exact=True)), 8))
    new = ["n_words", "n_hit", "items", "contaminated"] + [text_col] * keep_text
    schema = "n_words long, n_hit long, items array<string>, contaminated boolean" + f", `{text_col}` binary" * keep_text
    out = docs_by.cogroup(answers.groupBy("block")).applyInArrow(mark, with_rest(blocked, schema))
    if keep_text:
        out = out.withColumn(text_col, F.col(text_col).cast("string"))
    return unpacked(out, docs, text_col, new)


def _item_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.minimum(_Text(as_run(batch["text"])).words.counts, WINDOW)
        yield pa.RecordBatch.from_pydict({"length": pa.array(np.unique(counts[counts > 0]), pa.int32())})
