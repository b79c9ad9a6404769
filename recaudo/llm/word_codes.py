"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word, its selector, say how many numbers it holds and how
wide each is; the other 60 bits hold the numbers, the first one lowest.  A number of
more than 60 bits is an escape: its word only marks the place, and the number itself
lies in a list beside the words.  Texts end at word ends, so their words can be moved
on their own.  Both directions handle all words of a selector at once.
"""

from __future__ import annotations

import numpy as np

#: Numbers in a word, for each selector; the last two are a run of 240 zeros and an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 240, 1])
WIDTHS = np.array([60 // n for n in COUNTS[:14]] + [0, 0])
ZEROS, ESCAPE = 14, 15


def pack(numbers: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, number of words of each text, escapes); ``ends`` says where each text ends in ``numbers``."""
    n = len(numbers)
    numbers = numbers.astype(np.uint64)
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)  # numbers left in the text
    selector = np.full(n, ESCAPE, np.int8)
    # The widest of the next 1, 2, 3, ... numbers, each from two shorter stretches.
    # Bits of each number; rounding may add one to a very wide number, which then escapes.
    widest = np.frexp(numbers.astype(np.float64))[1].astype(np.uint8)
    length = 1
    for s in [*range(13, -1, -1), ZEROS]:
        while length < COUNTS[s]:
            step = min(length, int(COUNTS[s]) - length)
            widest, length = np.maximum(widest, np.append(widest[step:], np.full(min(n, step), 255, np.uint8))), length + step
        fits = (widest <= WIDTHS[s]) & (left >= COUNTS[s])
        if not fits.any():  # nor would more numbers of less width
            break
        selector[fits] = s
    follow, i, starts = (np.arange(n) + COUNTS[selector]).tolist(), 0, []
    while i < n:
        starts.append(i)
        i = follow[i]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in range(14):
        mine = np.flatnonzero(chosen == s)
        if len(mine):
            first, word = starts[mine], words[mine]
            for i in range(COUNTS[s]):
                word |= numbers[first + i] << np.uint64(i * WIDTHS[s])
            words[mine] = word
    per_text = np.diff(np.searchsorted(starts, ends), prepend=0)
    return words, per_text, numbers[starts[chosen == ESCAPE]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    numbers = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for s in range(14):
        mine = np.flatnonzero(selector == s)
        inside = np.arange(COUNTS[s])
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        numbers[(ends[mine] - COUNTS[s])[:, None] + inside] = (words[mine][:, None] >> (inside * WIDTHS[s]).astype(np.uint64)) & mask
    numbers[ends[selector == ESCAPE] - 1] = escapes
    return numbers
