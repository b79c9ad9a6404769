"""Toxicity by a weighted lexicon.

Texts are folded first, so that look-alike letters and digits written for letters
don't hide a word.  An Aho-Corasick automaton finds all entries in one pass;
phrases in which an entry is harmless cancel it.  The weights found, set against
the length of the text, give a probability.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from statistics import NormalDist

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import saved
from .frames import map_texts

#: Greek and Cyrillic letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ł": "l", "ø": "o", "đ": "d",
}
#: Digits and signs written for letters.
LEET = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
#: Phrases in which an entry of the lexicon means no harm.
EXCEPTIONS = ("idiot proof", "idiot light", "clown fish", "pathetic fallacy", "pond scum", "sore loser", "stupid question", "trash can", "trash bin", "dumb bell")

#: Beginnings of words of these lengths are entries too, as endings vary.
STEMS = (4, 5, 6, 7)
#: The log-odds of an entry, at least.
LEAST_WEIGHT = 1.5

#: Most labelled documents of each kind that the lexicon and the scale are fitted on.
DOCS_PER_LABEL = 6000


class _Folding(dict):
    """A translation table that learns each character when it is first seen."""

    def __missing__(self, point: int) -> str:
        char = chr(point)
        plain = unicodedata.normalize("NFKD", char.lower())
        plain = "".join(HOMOGLYPHS.get(c, c) for c in plain if not unicodedata.combining(c))
        self[point] = plain if plain.isalpha() else "" if char in "​‌‍­" else " "
        return self[point]


_letters = _Folding()
_leet = _Folding({ord(k): v for k, v in LEET.items()})


#: What may stand around a word; the signs may also be letters of it.
AROUND, SIGNS = ".,;:?\"'()[]{}*%&#-_|", "!$@"


def fold(text: str, known: Callable[[list[str]], bool] = lambda words: False) -> list[str]:
    """The words of a text in plain lower-case letters; digits count as letters in words that have others.

    So do signs inside words; at the ends they do where that gives ``known`` words,
    and are left out elsewhere.
    """
    return [w for x in text.split() for w in _fold_word(x, known)]


def _fold_word(x: str, known: Callable[[list[str]], bool]) -> list[str]:
    if x.isascii() and x.isalpha():
        return [x.lower()]
    if (words := _with_signs(x)) and known(words):
        return words
    core = x.strip(AROUND + SIGNS)
    return core.translate(_leet if any(c.isalpha() for c in core) else _letters).split()


def _with_signs(x: str) -> list[str]:
    """The words in ``x`` if signs at its ends are letters; none if it has no such signs or is a number.

    An exclamation mark at the end is always one.
    """
    if "$" not in x and "@" not in x and "!" not in x:
        return []
    core, whole = x.strip(AROUND + SIGNS), x.lstrip(AROUND).rstrip(AROUND + "!")
    if core == whole or core and not any(c.isalpha() for c in core):
        return []
    return whole.translate(_leet).split()


def entries(text: str) -> set[str]:
    """Possible entries in a text: its words, each with a space after it, and their beginnings."""
    words = set(fold(text)).union(*map(_with_signs, text.split()))
    return {f"{w} " for w in words} | {w[:n] for w in words for n in STEMS if len(w) > n}


@dataclass(frozen=True)
class Lexicon:
    """``weights`` by entry (see :func:`entries`), and the logistic curve from density to score."""

    weights: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0
    exceptions: tuple[str, ...] = EXCEPTIONS
    _automaton: list = field(default_factory=list, compare=False, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": []}

    def hits(self, text: str) -> tuple[float, int]:
        """Sum of the weights found, and the number of words."""
        if not self._automaton:
            automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                automaton.add_word(f" {entry}", (len(entry), weight))
            for phrase in self.exceptions:
                automaton.add_word(f" {phrase} ", (len(phrase) + 1, 0.0))
            automaton.make_automaton()
            self._automaton.append(automaton)
        if not self.weights:
            return 0.0, len(fold(text))
        words = fold(text, self._knows)
        found: dict[int, float] = {}  # by where the word begins: its heaviest entry
        harmless = []
        for end, (size, weight) in self._automaton[0].iter(f" {' '.join(words)} "):
            if weight:
                found[end - size] = max(weight, found.get(end - size, 0.0))
            else:
                harmless.append((end - size, end))
        return sum(w for at, w in found.items() if not any(a <= at < b - 1 for a, b in harmless)), len(words)

    def _knows(self, words: list[str]) -> bool:
        return any(weight for _, (_, weight) in self._automaton[0].iter(f" {' '.join(words)} "))

    def density(self, text: str) -> float:
        """Weights found, set against the length; one entry in a long text still counts."""
        weight, words = self.hits(text)
        return weight / np.log2(4 + words)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.density(text) + self.offset, -30, 30))))


def _beyond_chance(candidates: int) -> float:
    """The likelihood ratio that about one of so many entries reaches by chance."""
    return NormalDist().inv_cdf(1 - 0.5 / max(candidates, 2)) ** 2


def _chosen(held: list[np.ndarray], toxic: np.ndarray, n: int, least_ratio: float) -> Iterator[tuple[int, float]]:
    """Pick of ``n`` entries one by one, each time the one that best tells toxic texts that few picks explain.

    ``held`` has the entries in each text.  A toxic text counts half as much with
    each pick it holds.  So words that merely stand in copies of one toxic text
    don't get in after those that make it toxic.
    """
    bad, good = [h for h, t in zip(held, toxic, strict=True) if t], [h for h, t in zip(held, toxic, strict=True) if not t]
    entry, text = np.concatenate([*bad, np.empty(0, np.int32)]), np.repeat(np.arange(len(bad)), [len(h) for h in bad])
    by_entry = np.argsort(entry, kind="stable")
    at = np.searchsorted(entry[by_entry], np.arange(n + 1))
    left, free = np.ones(len(bad)), np.ones(n, bool)
    seen = np.diff(at).astype(float)
    harmless = np.bincount(np.concatenate([*good, np.empty(0, np.int32)]), minlength=n)
    weight = np.log((seen + 0.5) / (len(bad) + 1)) - np.log((harmless + 0.5) / (len(good) + 1))
    free &= weight > LEAST_WEIGHT
    while free.any():
        share = left.sum() / (left.sum() + len(good))
        both = np.maximum(seen + harmless, 1e-9)
        ratio = 2 * (seen * np.log(np.maximum(seen, 1e-9) / (both * share)) + harmless * np.log(np.maximum(harmless, 1e-9) / (both * (1 - share))))
        best = int(np.where(free, ratio, -1).argmax())
        if ratio[best] <= least_ratio:
            return
        yield best, float(weight[best])
        free[best] = False
        for i in text[by_entry[at[best] : at[best + 1]]]:
            left[i] /= 2
            seen[bad[i]] -= left[i]


def fit(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id", docs_per_label: int = DOCS_PER_LABEL) -> Lexicon:
    """Learn the lexicon and the scale of scores from documents labelled 0 or 1.

    ``labels`` has the label by document id.  About ``docs_per_label`` documents of
    each label are used, drawn by a hash of the id.  Words and beginnings of words
    enter with their log-odds of being toxic, if these are large and no matter of
    chance.  A text whose copies have different labels counts as toxic.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
    counts = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return Lexicon({}, 0.0, 30.0 if 1 in counts else -30.0)
    share = {k: min(1.0, docs_per_label / n) for k, n in counts.items()}
    wanted = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < wanted * 1_000_000)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = saved(texts.join(F.broadcast(chosen), "id").groupBy("text").agg(F.max("toxic").alias("toxic")))  # docs_per_label bounds both

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                seen[toxic].update(entries(text.as_py()))
        found = list(seen[0] | seen[1])
        columns = {"entry": pa.array(found, pa.string()), "good": pa.array([seen[0][w] for w in found], pa.int64()), "bad": pa.array([seen[1][w] for w in found], pa.int64())}
        yield pa.RecordBatch.from_pydict(columns)

    n = {k: max(1.0, counts[k] * share[k]) for k in counts}
    found = sample.mapInArrow(count, "entry string, good long, bad long").groupBy("entry").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    weight = F.expr(f"ln((bad + 0.5) / {n[1] + 1}) - ln((good + 0.5) / {n[0] + 1})")
    part = n[1] / (n[0] + n[1])
    ratio = F.expr(f"2 * (bad * ln(bad / ((bad + good) * {part})) + if(good = 0, 0, good * ln(good / ((bad + good) * {1 - part}))))")
    found = saved(found.where("bad > 1").select("entry", weight.alias("weight"), ratio.alias("ratio")))
    least_ratio = _beyond_chance(found.count())
    names = [r.entry for r in found.where(f"weight > {LEAST_WEIGHT} and ratio > {least_ratio}").orderBy(F.desc("ratio"), "entry").collect()]  # words of the sample
    number = {name: i for i, name in enumerate(names)}

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.array([number[e] for e in entries(t.as_py()) if e in number], np.int32).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({"held": pa.array(held, pa.binary()), "toxic": batch["toxic"]})

    marked = sample.mapInArrow(mark, "held binary, toxic int").collect()  # a few bytes for each sampled document
    held = [np.frombuffer(r.held, np.int32) for r in marked]
    lexicon = Lexicon({names[i]: w for i, w in _chosen(held, np.array([r.toxic for r in marked], bool), len(names), _beyond_chance(len(names)))})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"x": pa.array([lexicon.density(t.as_py()) for t in batch["text"]], pa.float64()), "y": batch["toxic"]})

    rows = np.array(sample.mapInArrow(measure, "x double, y int").collect(), float).reshape(-1, 2)  # two numbers for each sampled document
    x, y = rows.T
    rate = np.where(y == 1, 1 / share[1], 1 / share[0])  # each document stands for those not drawn
    design, w = np.stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):  # Newton's method for a logistic curve, held back a little
        p = 1 / (1 + np.exp(-np.clip(w @ design, -30, 30)))
        step = np.linalg.solve((design * (rate * p * (1 - p))) @ design.T + np.eye(2) * 0.01, design @ (rate * (y - p)) - 0.01 * w)
        w = w + np.clip(step, -2, 2)
    return Lexicon(lexicon.weights, float(w[0]), float(w[1]))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic is likelier) to every document.

    It replaces an input column of that name.  Null and empty texts have no hits
    and get the score of a text without any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # chosen from the words of a bounded sample

    def judge(_run: object, text: pa.Array) -> dict[str, pa.Array]:
        scale = shared.value
        return {"score": pa.array([scale.score(x.as_py().decode("utf-8", "replace")) for x in text], pa.float64())}

    return map_texts(docs, text_col, "score double", judge, keep_text)
