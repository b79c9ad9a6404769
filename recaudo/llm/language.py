"""Label the language of every span of a text.

A model holds, for each language, how likely each letter trigram is inside its
words.  The script of a word leaves only the languages written in it; trigrams
score these word by word; a Viterbi pass over the words, with a penalty for each
switch of language, turns the scores into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_texts, text_column
from .textarrays import Run, mix, runs

#: First code points of scripts, in order; 0 is whatever has no letters of its own.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"), (0x0700, "other"),
    (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD800, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF00, "latin"), (0x20000, "han"),
]
NAMES = sorted({name for _, name in SCRIPTS})

FEATURES = 1 << 16
#: Most documents of each language that the model is fitted on.
DOCS_PER_LANGUAGE = 4000
#: Log-likelihood that a switch of language costs.
SWITCH = 12.0
#: A language is written in a script if this share of its words is.
IN_SCRIPT = 0.01
RUN_BYTES = 4 << 20


@dataclass(frozen=True)
class Model:
    languages: list[str]
    trigrams: np.ndarray  #: log-probabilities, a row per feature, a column per language
    scripts: np.ndarray  #: may a language (column) be written in a script (row)?


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its lower case, or 0 if it is no letter, and its script."""
    lower = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            lower[i] = ord(c.lower()[0])
    starts = np.array([a for a, _ in SCRIPTS])
    script = np.array([NAMES.index(n) for _, n in SCRIPTS], np.uint8)[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]
    return lower, script


class _Words:
    """Runs of letters with their trigram features; ``start`` and ``end`` count code points in the run."""

    def __init__(self, run: Run):
        raw = run.data.tobytes()
        head = np.concatenate([[0], np.cumsum((run.data & 0xC0) != 0x80)])
        points = np.frombuffer(raw.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        if len(points) != head[-1]:  # not valid UTF-8: read it byte by byte
            points, head = run.data.astype(np.uint32), np.arange(len(raw) + 1)
        self.at = head[run.at]
        lower, script = _letters()
        letter = lower[points]
        inside = letter > 0
        before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
        before[self.at[self.at < len(inside)]] = False
        self.start = np.flatnonzero(inside & ~before)
        place = np.flatnonzero(inside)  # letters only from here on
        self.first = np.searchsorted(place, self.start)
        self.size = np.diff(np.append(self.first, len(place)))
        code = letter[place].astype(np.uint64)
        left, right = np.concatenate([[0], code[:-1]]).astype(np.uint64), np.concatenate([code[1:], [0]]).astype(np.uint64)
        left[self.first], right[self.first - 1] = 0, 0
        self.features = (mix((left << np.uint64(42)) | (code << np.uint64(21)) | right) & np.uint64(FEATURES - 1)).astype(np.int32)
        self.script = script[points[self.start]]
        self.of = np.searchsorted(self.start, self.at)  # words of document i: of[i]:of[i+1]


def _scores(words: _Words, model: Model) -> np.ndarray:
    """A row per word, a column per language."""
    if not len(words.start):
        return np.zeros((0, len(model.languages)), np.float32)
    scores = np.add.reduceat(model.trigrams[words.features], words.first, axis=0)
    allowed = model.scripts[words.script]
    allowed |= ~allowed.any(axis=1, keepdims=True)  # a script that no language uses tells nothing
    return np.where(allowed, scores, scores.min(axis=1, keepdims=True) - SWITCH)


def _viterbi(scores: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The best language of every word; all documents advance one word at a time."""
    counts, n = np.diff(of), scores.shape[1]
    full = np.flatnonzero(counts)
    total = np.add.reduceat(scores, of[full], axis=0) if len(full) else np.zeros((0, n))
    best = total.argmax(axis=1)
    path = np.repeat(best, counts[full]).astype(np.int16)
    # Where one language comes within the cost of a switch of the sum of all words' best, no switch pays.
    mixed = full[np.add.reduceat(scores.max(axis=1), of[full]) - total.max(axis=1) > SWITCH] if len(full) else full
    mixed = mixed[np.argsort(-counts[mixed], kind="stable")]
    if not len(mixed):
        return path
    first, length = of[mixed], counts[mixed]
    left = len(mixed) - np.searchsorted(length[::-1], np.arange(length[0]), side="right")  # documents that have a word t
    switched = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    value = scores[first].astype(np.float64)
    for t in range(1, int(length[0])):
        k = left[t]
        value = value[:k]
        row = first[:k] + t
        top = value.argmax(axis=1)
        jump = value[np.arange(k), top][:, None] - SWITCH
        switched[row], source[row] = value < jump, top
        value = np.maximum(value, jump) + scores[row]
        if k > (m := left[t + 1] if t + 1 < length[0] else 0):
            path[row[m:]] = value[m:].argmax(axis=1)
    one = length == 1
    path[first[one]] = scores[first[one]].argmax(axis=1)
    state = np.zeros(len(mixed), np.int16)
    for t in range(int(length[0]) - 1, -1, -1):
        k = left[t]
        row = first[:k] + t
        ends = length[:k] == t + 1
        state[:k] = np.where(ends, path[row], state[:k])
        path[row] = state[:k]
        if t:
            state[:k] = np.where(switched[row, state[:k]], source[row], state[:k])
    return path


def _label(run: Run, _text: pa.Array, model: Model) -> dict[str, pa.Array]:
    words = _Words(run)
    path = _viterbi(_scores(words, model), words.of)
    document = np.repeat(np.arange(run.rows), np.diff(words.of))
    letters = np.zeros((run.rows, len(model.languages)))
    np.add.at(letters, (document, path), words.size)
    total = letters.sum(axis=1)
    names = pa.array([*model.languages, "und"], pa.string())
    most = np.where(total > 0, letters.argmax(axis=1), len(model.languages))
    turn = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0))
    end = np.append(turn[1:], len(path))[: len(turn)] - 1
    base = words.at[document[turn]]
    spans = pa.StructArray.from_arrays([
        pa.array(words.start[turn] - base, pa.int64()), pa.array(words.start[end] + words.size[end] - base, pa.int64()), names.take(pa.array(path[turn], pa.int32())),
    ], ["start", "end", "lang"])
    return {
        "lang_pred": names.take(pa.array(most)), "score": pa.array(letters.max(axis=1) / np.maximum(total, 1)),
        "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(document[turn], np.arange(run.rows + 1)), pa.int32()), spans),
    }


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", docs_per_language: int = DOCS_PER_LANGUAGE) -> Model:
    """Fit the model on labelled documents, about ``docs_per_language`` of each language.

    The sample is drawn by a hash of the id.  Rows without a language are left out.
    """
    labelled = docs.where(F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((FEATURES, 0), np.float32), np.zeros((len(NAMES), 0), bool))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, docs_per_language / n))])[F.col(lang_col)]
    chosen = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
    number = F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, i)])[F.col(lang_col)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, scripts = np.zeros((len(languages), FEATURES), np.int32), np.zeros((len(languages), len(NAMES)), np.int32)
        for batch in batches:
            lang = batch["lang"].to_numpy()
            for a, b, run in runs(batch["text"]):
                words = _Words(run)
                of_word = np.repeat(lang[a:b], np.diff(words.of))
                for i in np.unique(lang[a:b]):
                    grams[i] += np.bincount(words.features[np.repeat(of_word == i, words.size)], minlength=FEATURES).astype(np.int32)
                    scripts[i] += np.bincount(words.script[of_word == i], minlength=len(NAMES)).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"grams": [grams.tobytes()], "scripts": [scripts.tobytes()]})

    sample = chosen.select(text_column(text_col).alias("text"), number.alias("lang")).repartition(6)  # bounded, so are the counts
    grams, scripts = np.zeros((len(languages), FEATURES)), np.zeros((len(languages), len(NAMES)))
    for row in sample.mapInArrow(count, "grams binary, scripts binary").toLocalIterator():
        grams += np.frombuffer(row.grams, np.int32).reshape(grams.shape)
        scripts += np.frombuffer(row.scripts, np.int32).reshape(scripts.shape)
    odds = np.log((grams + 0.1) / (grams.sum(axis=1, keepdims=True) + 0.1 * FEATURES))
    return Model(languages, np.ascontiguousarray(odds.T, np.float32), (scripts >= IN_SCRIPT * np.maximum(scripts.sum(axis=1, keepdims=True), 1)).T)


def identify(docs: DataFrame, model: Model, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to every document.

    ``spans`` lists start, end (in characters) and language of each stretch in one
    language; ``lang_pred`` has most letters in them and ``score`` is its share.
    They replace input columns of the same name.

    Texts without a letter, null ones included, are ``und`` with score 0; so is
    every text if the model knows no language.
    """
    new = "lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"
    if not model.languages:
        model = Model(["und"], np.zeros((FEATURES, 1), np.float32), np.ones((len(NAMES), 1), bool))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # under 1 MB for each four languages
    return map_texts(docs, text_col, new, lambda run, text: _label(run, text, shared.value), keep_text)
