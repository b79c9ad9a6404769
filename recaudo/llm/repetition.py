"""Quality rules on repetition: how much of a text sits in duplicated lines and n-grams.

Rolling hashes over words give every n-gram of several lengths; n-grams found
twice in a document mark their words, and the characters of marked words are
measured against all characters of words.  Natural text stays near zero for long
n-grams, whereas boilerplate, spam and generator loops do not.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .frames import map_texts
from .textarrays import BYTE_VALUES, Run, covered, mix, prefix_sums, repeated, span_hash, window_hash

#: Largest share of a document's characters in duplicated n-grams, by words in the n-gram.
MOST_IN_NGRAMS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
#: Largest share of characters in lines that repeat an earlier line.
MOST_IN_LINES = 0.30

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the values of each group ``at[i]:at[i+1]``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[at])


def _lines(run: Run, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of each line that holds a word."""
    breaks = np.flatnonzero(run.data == 10)
    starts = np.sort(np.concatenate([run.at[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([run.at[1:], breaks]))
    used = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends = starts[used], ends[used]
    return starts, ends, np.searchsorted(run.at, starts, side="right") - 1


def judge(run: Run, _text: pa.Array) -> dict[str, pa.Array]:
    words = run.words()
    sums = prefix_sums(BYTE_VALUES[run.data])
    grams = prefix_sums(words.hashes(sums))
    owner = mix(words.document().astype(np.uint64) + np.uint64(1))
    characters = np.zeros(len(run.data) + 1, np.int64)
    np.cumsum((run.data & 0xC0) != 0x80, out=characters[1:])
    size = characters[words.ends] - characters[words.starts]
    word_chars = _sums(size, words.first)

    def in_repeats(length: int) -> np.ndarray:
        keys = window_hash(grams, length)
        starts = np.flatnonzero(words.windows(length)[: len(keys)])
        return covered(starts[repeated(keys[starts] ^ owner[starts])], length, len(words))

    starts, ends, document = _lines(run, words.starts)
    keys = span_hash(sums, starts, ends) ^ mix(document.astype(np.uint64) + np.uint64(1))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    line_chars = np.bincount(document[again], weights=(characters[ends] - characters[starts])[again], minlength=run.rows)

    n_words, n_repeat = words.counts, _sums(in_repeats(3), words.first)
    share = lambda x: x / np.maximum(word_chars, 1)
    in_ngrams = {n: share(_sums(size * in_repeats(n), words.first)) for n in MOST_IN_NGRAMS}
    in_lines = np.minimum(share(line_chars), 1)
    failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
    kept = ~failed & (in_lines <= MOST_IN_LINES)
    for n, most in MOST_IN_NGRAMS.items():
        kept &= in_ngrams[n] <= most
    counts = {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": _sums(SYMBOLS[run.data], run.at),
        "n_dup_lines": np.bincount(document[again], minlength=run.rows), "n_repeat_words": n_repeat,
    }
    return {k: pa.array(v, pa.int64()) for k, v in counts.items()} | {
        "base_failed": pa.array(failed), "kept": pa.array(kept), "in_lines": pa.array(in_lines, pa.float64()),
        "in_ngrams": pa.array(np.stack(list(in_ngrams.values()), axis=1).tolist(), pa.list_(pa.float64())),
    }


def repetition_rules(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Measure repetition in every document and say whether to keep it.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    3-word windows found twice), ``base_failed`` (under 50 words, or over half of
    them in such windows), ``kept``, ``in_lines`` and ``in_ngrams`` (shares of
    characters in repeated lines, and in duplicated n-grams of each length in
    ``MOST_IN_NGRAMS``).  They replace input columns of the same name.  Without
    ``keep_text``, the text is left out.

    A null or empty text has no words and fails.  Rows are judged one by one, so
    repeated rows get equal verdicts, and an empty table gives an empty result.
    """
    new = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, in_lines double, in_ngrams array<double>"
    return map_texts(docs, text_col, new, judge, keep_text)
