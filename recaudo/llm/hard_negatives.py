"""Hard negatives: rows of another label that score almost as high as a true match.

Every anchor looks for its best rows of its own label, the positives, and then for
the best rows of other labels that score a little below each of them.  Both searches
are exact, and run alike:

* Anchors are grouped, and clustered by direction within a group; all other rows are
  dealt into parts.  Each part meets each group in one task, so no task holds more
  than ``PART`` rows and ``GROUP`` anchors, whatever their labels.
* For each cluster the part's rows are sorted once by the highest score that any
  member can reach, from the angle between row and centre less that between centre
  and farthest member.  Every member walks that list, and stops when the bound of
  what follows is below its fifth best row.
* The best rows of each part are merged into the best of all.

Scores are inner products of whole numbers, so ties are real; they go to the smaller
id.  Rows without a label or with a null or non-finite component take no part, nor do
empty vectors.  Vectors of different lengths count as if filled up with zeros.
Repeated rows are rows like any other, except that a row never matches its own id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .components import saved

PART, GROUP, STEP = 32_768, 16_384, 1_024
CLUSTER = 64  # anchors in a cluster, on average
ROW = "id long, label long, v array<long>"


def usable(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """(id, label, v) of the rows that take part, with components as whole numbers of 1/scale."""
    v = F.col(vector_col)
    whole = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    ok = F.col(label_col).isNotNull() & v.isNotNull() & (F.size(v) > 0) & ~F.coalesce(whole, F.lit(True))
    return rows.where(ok).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                 F.transform(v, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def _matrix(table: pa.Table, width: int = 0) -> np.ndarray:
    column = table["v"].combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _directions(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.sqrt((x * x).sum(axis=1))
    return x / np.maximum(size, 1e-300)[:, None], size


def cluster(x: np.ndarray, rounds: int = 5) -> np.ndarray:
    """The cluster of each row, by direction: a few rounds of spherical k-means from evenly spread rows."""
    unit, _ = _directions(x)
    centres = unit[np.linspace(0, len(x) - 1, max(1, len(x) // CLUSTER)).astype(int)]
    for _ in range(rounds):
        at = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, at, unit)
        centres = np.where(sums.any(axis=1)[:, None], _directions(sums)[0], centres)
    return (unit @ centres.T).argmax(axis=1)


def _first(slot: np.ndarray, other: np.ndarray, score: np.ndarray, keep: int) -> np.ndarray:
    """Places of the first ``keep`` rows of each slot, best first."""
    order = np.lexsort((other, -score, slot))
    s = slot[order]
    starts = np.flatnonzero(np.append(True, s[1:] != s[:-1])) if len(s) else np.empty(0, int)
    return order[np.arange(len(s)) - np.repeat(starts, np.diff(np.append(starts, len(s)))) < keep]


def walk(members: np.ndarray, ids: np.ndarray, labels: np.ndarray, slots: dict[str, np.ndarray], others: np.ndarray, other_ids: np.ndarray,
         other_labels: np.ndarray, same: bool, keep: int) -> tuple[np.ndarray, ...]:
    """(slot, row, score) of the ``keep`` best rows for every slot of one cluster.

    A slot is a search of the member ``of``, for rows that score from ``low`` to ``high``.
    """
    unit, size = _directions(members)
    centre = _directions(unit.sum(axis=0)[None])[0][0]
    spread = np.arccos(np.clip(unit @ centre, -1, 1)).max()
    direction, length = _directions(others)
    angle = np.arccos(np.clip(direction @ centre, -1, 1))
    bound = length * np.cos(np.maximum(0, angle - spread)) * (1 + 1e-9) + 1e-6
    # For a bound below zero the shortest member counts, not the longest.
    reach = np.where(bound > 0, size.max(), size.min()) * bound
    order = np.argsort(-reach, kind="stable")
    of, low, high = slots["of"], slots["low"], slots["high"]
    needed, active = low.copy(), np.arange(len(of))
    found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)]
    for a in range(0, len(order), STEP):
        active = active[(reach[order[a]] >= needed[active]) & (low[active] <= high[active])]
        if not len(active):
            break
        rows = order[a : a + STEP]
        walking, at = np.unique(of[active], return_inverse=True)
        score = members[walking] @ others[rows].T
        fits = (labels[walking][:, None] == other_labels[rows]) == same
        fits &= ids[walking][:, None] != other_ids[rows]
        score, fits = score[at], fits[at]
        fits &= (score >= needed[active][:, None]) & (score <= high[active][:, None])
        i, j = np.nonzero(fits)
        both = [np.concatenate(pair) for pair in zip(found, (active[i], rows[j], score[i, j].astype(np.int64)))]
        best = _first(both[0], other_ids[both[1]], both[2], keep)
        found = [column[best] for column in both]
        count = np.bincount(found[0], minlength=len(of))
        last = np.cumsum(count) - 1
        full = count >= keep
        needed[full] = found[2][last[full]]
    return tuple(found)


def _search(anchors: DataFrame, rows: DataFrame, parts: int, groups: int, same: bool, keep: int) -> DataFrame:
    """The best rows for every slot of every anchor: (anchor_id, rank_of, other_id, score), rank_of being the slot's place in ``bars``."""
    def meet(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.empty(0, np.int64)] * 4
        if len(left) and len(right):
            width = max(_matrix(left).shape[1], _matrix(right).shape[1])
            x, others = _matrix(left, width), _matrix(right, width)
            ids, labels, clusters = (left[c].to_numpy() for c in ("id", "label", "cluster"))
            other_ids, other_labels = right["id"].to_numpy(), right["label"].to_numpy()
            bars = left["bars"].combine_chunks()
            n_bars, bar = np.diff(bars.offsets.to_numpy()), bars.flatten().to_numpy(zero_copy_only=False).astype(float)
            of = np.repeat(np.arange(len(left)), n_bars)
            place = np.arange(len(of)) - np.repeat(np.cumsum(n_bars) - n_bars, n_bars)
            # At least 80 % of the bar; the first search has no bars but infinity.
            low = np.where(np.isinf(bar), -np.inf, np.ceil(np.where(np.isinf(bar), 0, bar) * 80 / 100 - 1e-9))
            results = []
            for c in np.unique(clusters):
                mine = np.flatnonzero(clusters == c)
                slots = np.flatnonzero(clusters[of] == c)
                local = {"of": np.searchsorted(mine, of[slots]), "low": low[slots], "high": bar[slots]}
                slot, row, score = walk(x[mine], ids[mine], labels[mine], local, others, other_ids, other_labels, same, keep)
                results.append((ids[of[slots[slot]]], place[slots[slot]], other_ids[row], score))
            out = [np.concatenate(column) for column in zip(*results)]
        return pa.table(dict(zip(("anchor_id", "rank_of", "other_id", "score"), (c.astype(np.int64) for c in out))))

    # Anchors go to every part, and a part's rows to every group of anchors: each pair meets once, in blocks of bounded size.
    left = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    met = left.groupBy("part", "group").cogroup(right.groupBy("part", "group")).applyInArrow(
        meet, "anchor_id long, rank_of long, other_id long, score long")
    best = Window.partitionBy("anchor_id", "rank_of").orderBy(F.desc("score"), "other_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        scale: int = 256, positives: int = 5, negatives: int = 5) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors that ``is_anchor`` picks.

    A negative scores from 80 % of the positive's score up to that score.
    """
    vectors = saved(usable(rows, id_col, vector_col, label_col, scale))
    anchors = saved(usable(rows.where(is_anchor), id_col, vector_col, label_col, scale))
    parts, groups = max(1, -(-vectors.count() // PART)), max(1, -(-anchors.count() // GROUP))

    def clustered(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        return table.append_column("cluster", pa.array(cluster(_matrix(table)), pa.int64()))

    anchors = anchors.withColumn("group", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(groups)).cast("int"))
    anchors = saved(anchors.groupBy("group").applyInArrow(clustered, f"{ROW}, group int, cluster long"))
    first = anchors.withColumn("bars", F.array(F.lit(float("inf"))))
    found = _search(first, vectors, parts, groups, True, positives)
    matches = saved(found.select("anchor_id", (F.col("rank") - 1).alias("rank_of"), F.col("other_id").alias("positive_id"),
                                 F.col("score").alias("positive_score")))
    bars = matches.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank_of", "positive_score"))), lambda s: s["positive_score"].cast("double")).alias("bars"))
    hard = _search(anchors.join(bars, "id"), vectors, parts, groups, False, negatives)
    return hard.join(matches, ["anchor_id", "rank_of"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
