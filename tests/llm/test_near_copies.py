"""SimHash links against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from recaudo.llm import simhash
from recaudo.llm.components import components
from tests.llm.texts import ROWS, SCHEMA


def connected(prints, most=3):
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= most and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    return {frozenset(p for p in prints if group[p] == g) for g in group.values()}


@pytest.mark.parametrize("part", [4096, 40], ids=["whole groups", "groups in parts"])
def test_links_connect_all_within_three_bits(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    pick = random.Random(3)
    centres = [pick.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(5))) for c in centres for _ in range(3)}
    prints |= {centres[0] ^ sum(1 << b for b in pick.sample(range(64), 2)) for _ in range(120)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    frame = spark.createDataFrame(signed, "fp long")
    roots = {r.node % 2**64: r.root % 2**64 for r in components(simhash.link_fingerprints(frame)).collect()}
    got = {frozenset(p for p in prints if roots.get(p, p) == g) for g in {roots.get(p, p) for p in prints}}
    assert got == connected(prints)


def test_chains_have_one_root(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(100, 99)}


def test_copies_and_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    rows = [(r.doc_id, r.component_id) for r in simhash.near_copies(docs).collect()]
    assert len(rows) == len(ROWS)
    assert {(2, 1), (7, 6), (8, 6), (None, 6), (9, 9)} <= set(rows)
    kept = [r.doc_id for r in simhash.one_of_each(docs).collect()]
    assert kept.count(9) == 1 and 2 not in kept and 7 not in kept and {1, 6} <= set(kept)
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_no_table_goes_through_the_driver(spark, capsys):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    prints = spark.createDataFrame([(0,), (1,)], "fp long")
    for frame in (simhash.link_fingerprints(prints), simhash.near_copies(docs), simhash.one_of_each(docs)):
        frame.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
