"""Sample SentencePiece segmentations without repeats, and decode them.

All ways to cut a text into pieces of the vocabulary form a lattice.  Drawing the
``samples`` best paths after adding Gumbel noise to every path's log-probability
gives distinct paths, as if drawn one by one without putting any back.  The noise
need not be drawn for each path: a search from the root knows the best noisy value
below every branch, so it visits the best branch first and stops when it has enough
(A* with an exact bound).

No piece crosses from a letter to a following space, so the lattice is a chain of
small ones, a unit each (a word with the spaces before it).  Units that occur often
are worked out once, and all documents of a run advance together.  Noise comes from
a hash of the row's key, so results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import other_columns, text_column, unpacked, with_rest
from .textarrays import BYTE_VALUES, Run, binary_array, mix, prefix_sums, runs, span_hash

END = 0xFF  # never a byte of UTF-8; stands after each unit
UNKNOWN = 8.0  # log-probability that a byte piece costs beyond the rarest piece
DRAWS = np.uint64(0x9E3779B97F4A7C15)


def _times(n: int) -> np.uint64:
    """``n * DRAWS`` modulo 2**64."""
    return np.uint64(n * int(DRAWS) % (1 << 64))


class Vocabulary:
    """Pieces as bytes, their log-probabilities, and a trie over them."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        plain = [i for i in range(n) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.bytes = [b""] * n
        scores = np.full(n, np.nan)
        for i in plain:
            self.bytes[i], scores[i] = sp.id_to_piece(i).replace("▁", " ").encode(), sp.get_score(i)
        if any(b" " in x.lstrip(b" ") for x in self.bytes):
            raise ValueError("pieces that span several words are not supported")
        self.byte_id = np.full(256, sp.unk_id(), np.int32)
        for i in range(n):
            if sp.is_byte(i):
                value = int(sp.id_to_piece(i)[3:5], 16)
                self.byte_id[value], self.bytes[i] = i, bytes([value])
        if np.nanmin(scores) < -1000:  # ranks of merges, not log-probabilities: take them to follow Zipf's law
            scores = -np.log(2 - scores)
            scores -= np.log(np.nansum(np.exp(scores)))
        self.scores = np.nan_to_num(scores, nan=np.nanmin(scores) - UNKNOWN)
        children: list[dict[int, int]] = [{}]
        ends = {}
        for i in plain:
            node = 0
            for b in self.bytes[i]:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                node = children[node][b]
            ends[node] = i
        inner = [k for k, c in enumerate(children) if c]
        row = np.zeros(len(children), np.int32)  # row 0 of the table leads nowhere
        row[inner] = np.arange(1, len(inner) + 1)
        self.next = np.zeros((len(inner) + 1, 256), np.int32)
        self.row, self.piece = row, np.full(len(children), -1, np.int32)
        self.piece[list(ends)] = list(ends.values())
        for k in inner:
            self.next[row[k], list(children[k])] = list(children[k].values())
        used = {b for i in plain if len(self.bytes[i]) > 1 for b in self.bytes[i]}
        self.alone = np.array([b < 0x80 and b not in used for b in range(256)])
        self.size = np.array([len(x) for x in self.bytes])
        self.at = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(self.bytes), np.uint8)


@cache
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def gathered(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``first[i]``, ``first[i] + 1``, ... of each range, one range after the other."""
    stop = np.cumsum(size)
    return np.arange(stop[-1] if len(stop) else 0) + np.repeat(first - stop + size, size)


class Lattice:
    """The lattices of distinct units: edges sorted by where they start, longest first.

    ``weight`` of an edge is the probability to take it from its start.
    """

    def __init__(self, vocab: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        size = ends - starts + 1
        self.start = np.cumsum(size) - size
        text = np.append(data, np.uint8(END))[gathered(starts, size)]
        last = self.start + size - 1
        text[last] = END
        n = len(text)
        head = (text & 0xC0) != 0x80
        head[self.start] = True
        place = np.flatnonzero(head & (text != END))
        character = np.append(np.flatnonzero(head), n)
        width = np.diff(character)[np.searchsorted(character, place)]
        single = np.zeros(n, bool)
        found, node, at, depth = [], np.zeros(len(place), np.int32), place, 0
        while len(at):
            node = vocab.next[vocab.row[node], text[at + depth]]
            on = node > 0
            node, at, width = node[on], at[on], width[on]
            depth += 1
            piece = vocab.piece[node]
            hit = piece >= 0
            single[at[hit & (width == depth)]] = True
            found.append((at[hit], np.full(hit.sum(), depth), piece[hit]))
        lone = ~np.repeat(single[character[:-1]], np.diff(character)) & (text != END)  # bytes of characters without a piece
        lone = np.flatnonzero(lone)
        found.insert(0, (lone, np.ones(len(lone), np.int64), vocab.byte_id[text[lone]]))
        begin, length, self.piece = (np.concatenate(x) for x in zip(*reversed(found), strict=True))
        order = np.argsort(begin, kind="stable")
        begin, self.piece = begin[order], self.piece[order].astype(np.int32)
        self.to = begin + length[order]
        self.first = np.searchsorted(begin, np.arange(n + 1))
        degree = np.diff(self.first)
        score = vocab.scores[self.piece]
        # From the end of each unit backwards: log of the summed probability of all ways to the end.
        rest = np.zeros(n)
        left = np.repeat(last, size) - np.arange(n)
        by_left = np.argsort(left.astype(np.uint16) if size.max(initial=0) < 65536 else left, kind="stable")
        cut = np.searchsorted(left[by_left], np.arange(1, size.max(initial=1) + 1))
        for a, b in zip(cut[:-1], cut[1:], strict=True):
            own = by_left[a:b]
            own = own[degree[own] > 0]
            if not len(own):
                continue
            total = np.full(len(own), -np.inf)
            for r in range(degree[own].max()):
                has = np.flatnonzero(degree[own] > r)
                edge = self.first[own[has]] + r
                total[has] = np.logaddexp(total[has], score[edge] + rest[self.to[edge]])
            rest[own] = total
        self.log = score + rest[self.to] - rest[begin]
        weight = np.exp(self.log)
        self.upto = weight  # summed over the edges of a node so far
        for r in range(1, degree.max(initial=0)):
            edge = self.first[:-1][degree > r] + r
            self.upto[edge] += self.upto[edge - 1]
        self.upto[self.first[1:][degree > 0] - 1] = 2.0  # the last edge takes what rounding leaves
        self.is_end = text == END

    def walk(self, unit: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Draw a path through each unit: number of edges, the edges unit by unit, and log-probabilities."""
        node, active, steps = self.start[unit], np.arange(len(unit)), []
        count, log = np.zeros(len(unit), np.int64), np.zeros(len(unit))
        while len(active):
            noise = (mix(seed[active] + _times(len(steps) + 1)) >> np.uint64(11)) * 2.0**-53
            edge = self.first[node]
            over = np.flatnonzero(noise > self.upto[edge])
            while len(over):
                edge[over] += 1
                over = over[noise[over] > self.upto[edge[over]]]
            steps.append((active, edge))
            log[active] += self.log[edge]
            count[active] += 1
            node = self.to[edge]
            on = ~self.is_end[node]
            node, active = node[on], active[on]
        first = np.cumsum(count) - count
        edges = np.empty(count.sum(), np.int64)
        for k, (who, edge) in enumerate(steps):
            edges[first[who] + k] = edge
        return count, edges, log

    def other(self, unit: int, taken: list[list[int]], noise: Iterator[float]) -> list[int]:
        """Draw a path through one unit that is none of those ``taken``."""
        node, path = self.start[unit], []
        while not self.is_end[node]:
            edges = range(self.first[node], self.first[node + 1])
            mass = np.array([np.exp(self.log[e]) - sum(np.exp(self.log[t].sum()) for t in taken if t[0] == e) for e in edges])
            for i, e in enumerate(edges):  # a branch whose only path is taken holds rounding errors only
                if any(len(t) == 1 and t[0] == e for t in taken):
                    mass[i] = 0.0
            mass = np.maximum(mass, 0)
            edge = edges[min(int(np.searchsorted(np.cumsum(mass), next(noise) * mass.sum(), side="right")), len(mass) - 1)]
            path.append(edge)
            taken = [t[1:] for t in taken if t[0] == edge and len(t) > 1]
            node = self.to[edge]
        return path


def _bounded(place: np.ndarray, bound: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Gumbel noise around ``place``, given that it stays below ``bound``."""
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        value = place - np.log(np.exp(place - bound) - np.log(noise))
    return np.where(np.isfinite(place), value, -np.inf)


def _uniform(seed: np.ndarray) -> np.ndarray:
    return ((mix(seed) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


class _Draw:
    """One sample of every document: paths of its units, and the best noisy value beside each unit."""

    def __init__(self, count: np.ndarray, edges: np.ndarray, log: np.ndarray):
        self.count, self.edges, self.log = count, edges, log
        self.first = np.cumsum(count) - count

    def path(self, i: int) -> list[int]:
        return self.edges[self.first[i] : self.first[i] + self.count[i]].tolist()


def sample(vocab: Vocabulary, run: Run, keys: np.ndarray, samples: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """``samples`` distinct segmentations of each document, best noisy value first.

    Returns for each sample its pieces and where each document's begin; then
    log-probabilities and inclusion probabilities, a row per sample.  A document
    with fewer segmentations has -inf for the rest.
    """
    rows = run.rows
    lengths = run.lengths() + (run.lengths() > 0)  # a space goes before every text
    at = np.concatenate([[0], np.cumsum(lengths)])
    data = np.full(at[-1], 32, np.uint8)
    full = np.flatnonzero(lengths)
    text = np.ones(len(data), bool)
    text[at[full]] = False
    data[text] = run.data
    space, alone = data == 32, vocab.alone[data]
    begins = np.zeros(len(data), bool)
    begins[1:] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
    begins[at[full]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    of = np.searchsorted(starts, at)
    _, index, unit = np.unique(span_hash(prefix_sums(BYTE_VALUES[data]), starts, ends), return_index=True, return_inverse=True)
    lattice = Lattice(vocab, data, starts[index], ends[index])
    document = np.repeat(np.arange(rows), np.diff(of))
    within = (np.arange(len(unit)) - of[document]).astype(np.uint64)
    seed = mix(mix(keys)[document] + within * DRAWS)

    draws, beside, logs = [], [], np.full((samples, rows), -np.inf)
    branch = np.full((samples, rows), -1)
    peers: list[list[tuple[int, ...]]] = []
    value = -np.log(-np.log(_uniform(keys ^ DRAWS)))
    for k in range(samples):
        own = mix(seed + _times(k << 40))
        if k == 0:
            draw, alive, cut = _Draw(*lattice.walk(unit, own)), np.ones(rows, bool), np.full(rows, -1)
            source = np.zeros(rows, np.int64)
            peers.append([(0,)] * rows)
        else:
            best = np.full((k, rows), -np.inf)
            for j in range(k):
                best[j, full] = np.maximum.reduceat(beside[j], of[full]) if len(full) else []
            source, value = best.argmax(axis=0), best.max(axis=0)
            alive, cut = np.isfinite(value), np.full(rows, -1)
            fresh = np.flatnonzero(alive[document])
            count, log = np.zeros(len(unit), np.int64), np.zeros(len(unit))
            parts: dict[int, list[int]] = {}
            joined: list[tuple[int, ...]] = [()] * rows
            for d in np.flatnonzero(alive).tolist():
                j = int(source[d])
                i = of[d] + int(beside[j][of[d] : of[d + 1]].argmax())
                same = peers[j][d] if branch[j, d] == i else (j,)
                noise = iter(lambda s=iter(range(1 << 30)), d=d, k=k: float(_uniform(np.array([keys[d]]) + _times((k << 20) + next(s)))[0]), None)
                parts[i] = lattice.other(int(unit[i]), [draws[m].path(i) for m in same], noise)
                beside[j][i] = -np.inf
                cut[d], joined[d] = i, (*same, k)
            peers.append(joined)
            branch[k] = cut
            # Before the branch the source's paths, after it new ones.
            later = fresh[fresh > cut[document[fresh]]]
            new_count, new_edges, new_log = lattice.walk(unit[later], own[later])
            count[later], log[later] = new_count, new_log
            earlier = fresh[fresh < cut[document[fresh]]]
            for j in range(k):
                mine = earlier[source[document[earlier]] == j]
                count[mine], log[mine] = draws[j].count[mine], draws[j].log[mine]
            for i, path in parts.items():
                count[i], log[i] = len(path), lattice.log[path].sum()
            draw = _Draw(count, np.empty(count.sum(), np.int64), log)
            draw.edges[gathered(draw.first[later], new_count)] = new_edges
            for j in range(k):
                mine = earlier[source[document[earlier]] == j]
                draw.edges[gathered(draw.first[mine], count[mine])] = draws[j].edges[gathered(draws[j].first[mine], count[mine])]
            for i, path in parts.items():
                draw.edges[draw.first[i] : draw.first[i] + len(path)] = path
        draws.append(draw)
        # In whole numbers, so that sums don't depend on what else is in the run.
        total = np.concatenate([[0], np.cumsum(np.round(draw.log * 2.0**32).astype(np.int64))])
        logs[k, alive] = (total[of[1:]] - total[of[:-1]])[alive] * 2.0**-32
        # The best noisy value of all paths that agree up to a unit and differ in it.
        before = (total[:-1] - total[of[document]]) * 2.0**-32
        with np.errstate(divide="ignore"):
            others = np.log(np.maximum(-np.expm1(np.minimum(draw.log, 0)), 0))
        others[draw.log > -1e-12] = -np.inf
        for d in np.flatnonzero(cut >= 0).tolist():
            i = cut[d]
            left = 1 - sum(np.exp(draws[m].log[i]) for m in peers[k][d])
            others[i] = np.log(left) if left > 1e-12 else -np.inf
        others[np.arange(len(unit)) < cut[document]] = -np.inf
        beside.append(np.where(alive[document], _bounded(before + others, value[document], _uniform(own ^ DRAWS)), -np.inf))
    limit = np.full(rows, -np.inf)
    for values in beside:
        limit[full] = np.maximum(limit[full], np.maximum.reduceat(values, of[full]) if len(full) else -np.inf)
    with np.errstate(over="ignore", invalid="ignore"):
        inclusion = np.where(np.isfinite(limit), -np.expm1(-np.exp(logs - limit)), 1.0)
    pieces = [(lattice.piece[x.edges], np.concatenate([[0], np.cumsum(x.count)])[of]) for x in draws]
    return pieces, logs, np.where(np.isfinite(logs), inclusion, 0.0)


def decoded(vocab: Vocabulary, pieces: np.ndarray, at: np.ndarray) -> Run:
    """The texts of piece lists ``pieces[at[i]:at[i+1]]``, without the space put before them."""
    size = vocab.size[pieces]
    data = vocab.data[gathered(vocab.at[pieces], size)]
    at = np.concatenate([[0], np.cumsum(size)])[at]
    lead = at[:-1][(np.diff(at) > 0)]
    lead = lead[data[lead] == 32]
    keep = np.ones(len(data), bool)
    keep[lead] = False
    return Run(data[keep], np.concatenate([[0], np.cumsum(keep)])[at])


def sample_pieces(docs: DataFrame, model: bytes, samples: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text in ``samples`` distinct ways, drawn by probability.

    ``model`` is the content of a SentencePiece model file.  Returns the other
    input columns and ``segmentations``, a list of ``pieces`` (ids), ``log_prob`` and
    ``inclusion`` (the chance to be among the samples), and ``restored``: whether each
    decodes to the text again.  They replace input columns of the same name.

    The id and the text seed the noise: repeated rows get equal samples.  Null and
    empty texts have one segmentation, without pieces.  A text with fewer
    segmentations than asked for returns all it has.
    """
    packed = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), text_column(text_col).alias("text"), other_columns(docs, text_col))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one vocabulary
    fields = "segmentations array<struct<pieces:array<int>,log_prob:double,inclusion:double>>, restored boolean"

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value)
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            for a, b, run in runs(batch["text"]):
                pieces, logs, inclusion = sample(vocab, run, keys[a:b], samples)
                restored = np.ones(run.rows, bool)
                original = binary_array(run.data, run.at)
                for k, (ids, at) in enumerate(pieces):
                    back = decoded(vocab, ids, at)
                    restored &= np.isinf(logs[k]) | np.asarray(pa.compute.equal(binary_array(back.data, back.at), original))
                exists = np.isfinite(logs).T.ravel()  # by document, then by sample
                lists = pa.concat_arrays([pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())) for ids, at in pieces])
                order = np.arange(samples * run.rows).reshape(samples, run.rows).T.ravel()[exists]
                each = pa.StructArray.from_arrays([lists.take(pa.array(order)), pa.array(logs.ravel()[order]), pa.array(inclusion.ravel()[order])], ["pieces", "log_prob", "inclusion"])
                at = np.concatenate([[0], np.cumsum(exists.reshape(run.rows, samples).sum(axis=1))])
                yield pa.RecordBatch.from_pydict({"rest": batch["rest"][a:b], "segmentations": pa.ListArray.from_arrays(pa.array(at, pa.int32()), each), "restored": pa.array(restored)})

    return unpacked(packed.mapInArrow(per_task, with_rest(packed, fields)), docs, text_col, ["segmentations", "restored"])


def decode_pieces(encoded: DataFrame, model: bytes, pieces_col: str = "pieces") -> DataFrame:
    """Replace a column of piece ids by ``text``; null gives an empty text."""
    packed = encoded.select(F.coalesce(F.col(pieces_col), F.array().cast("array<int>")).alias("pieces"), other_columns(encoded, pieces_col))
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value)
        for batch in batches:
            at = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(batch["pieces"]).to_numpy())])
            back = decoded(vocab, batch["pieces"].flatten().to_numpy(), at)
            yield pa.RecordBatch.from_pydict({"rest": batch["rest"], "text": binary_array(back.data, back.at)})

    out = packed.mapInArrow(per_task, with_rest(packed, "text binary"))
    return unpacked(out.withColumn("text", F.col("text").cast("string")), encoded, pieces_col, ["text"])
