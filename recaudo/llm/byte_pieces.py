"""Encoding with a byte-level BPE tokenizer, each distinct word once.

A token never spans the border from a visible character to white space, nor that from
a letter to a punctuation mark.  A text falls into chunks there that encode on their
own.  Chunks repeat, and a worker remembers their ids.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: White space, then letters up to a punctuation mark, or all that isn't white space.
#: Python counts four control characters as space that tokenizers don't.
CHUNK = re.compile(r"[^\S\x1c-\x1f]*(?:[0-9A-Za-zÀ-ÖØ-öø-ɏ]+(?=[!-/:-@\[-`{-~])|[\S\x1c-\x1f]+)|[^\S\x1c-\x1f]+")
REMEMBERED = 200_000  # chunks, and ten times as many ids


class ByteEncoder:
    def __init__(self, definition: str, plain_specials: bool):
        """``definition`` is the tokenizer's JSON; with ``plain_specials``, special tokens in a text are plain text."""
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.specials = [] if plain_specials else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.sizes = np.array([len(b) for b in token_bytes(definition)])
        self._forget()

    def _forget(self) -> None:
        """``known`` numbers the chunks; chunk ``i`` has the ids ``ids[at[i]:at[i + 1]]``."""
        self.known: dict[str, int] = {}
        self.ids, self.at = np.empty(0, np.int64), np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: list[str]) -> None:
        """Chunks that start with a space or line break are encoded as one text, whose ids are cut apart by their bytes."""
        joined, single = [], []
        for chunk in chunks:
            (joined if chunk[0] in " \n" and not chunk[-1].isspace() else single).append(chunk)
        ids, lengths = [self.ids], [np.diff(self.at)]
        for found in self._whole(single):
            ids.append(np.array(found, np.int64))
            lengths.append([len(found)])
        for a in range(0, len(joined), 2000):
            text = "".join(joined[a : a + 2000])
            found = np.array(self._whole([text])[0])
            ends = np.cumsum([len(c.encode()) for c in joined[a : a + 2000]])
            ids.append(found)
            lengths.append(np.diff(np.searchsorted(np.cumsum(self.sizes[found]), ends) + 1, prepend=0))
        self.known.update(zip(chain(single, joined), range(len(self.known), len(self.known) + len(chunks))))
        self.ids, self.at = np.concatenate(ids), starts_of(np.concatenate(lengths))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of ids of each text."""
        chunked = [CHUNK.findall(text) for text in texts]
        chunks = list(chain.from_iterable(chunked))
        new = set(chunks).difference(self.known)
        if new and max(len(self.known) + len(new), len(self.ids) // 10) > REMEMBERED:
            self._forget()
            new = set(chunks)
        if new:
            self._learn(list(new))
        number = np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))
        first, length = self.at[number], self.at[number + 1] - self.at[number]
        place = starts_of(length)
        ids = self.ids[np.arange(place[-1]) + np.repeat(first - place[:-1], length)]
        counts = np.diff(place[starts_of(np.array([len(c) for c in chunked], np.int64))])
        special = [i for i, text in enumerate(texts) if any(s in text for s in self.specials)]
        if special:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            self.tokenizer.encode_special_tokens = False
            for i, found in zip(special, self._whole([texts[i] for i in special])):
                parts[i], counts[i] = np.array(found, np.int64), len(found)
            self.tokenizer.encode_special_tokens = True
            ids = np.concatenate(parts)
        return ids, counts


@cache
def encoder(definition: str, plain_specials: bool) -> ByteEncoder:
    """One encoder per worker process, on the worker's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteEncoder(definition, plain_specials)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every id."""
    tokenizer, letters = Tokenizer.from_str(definition), _byte_letters()
    added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    vocabulary = tokenizer.get_vocab()
    entries = [b""] * (max(vocabulary.values()) + 1)
    for entry, i in vocabulary.items():
        entries[i] = added[i] if i in added else bytes(letters[c] for c in entry)
    return entries


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
