"""Operators on repeats against plain searches over all windows."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from recaudo.llm import contamination, exchange, repetition, suffix_dedup, window_dedup
from tests.llm.texts import PASSAGE, ROWS, SCHEMA, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=[4 << 20, 600], ids=["one block", "many blocks"])
def docs(request, spark, monkeypatch):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", request.param)
    return spark.createDataFrame(ROWS, SCHEMA)


def without_repeats(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[a : a + 200] for _, t in texts for a in range(len(t) - 199))
    for i, t in texts:
        gone = bytearray(len(t))
        for a in range(len(t) - 199):
            if seen[t[a : a + 200]] > 1:
                gone[a : a + 200] = b"\1" * 200
        yield i, bytes(c for c, g in zip(t, gone, strict=True) if not g), len(re.findall(b"\1+", gone)), sum(gone)


def test_repeated_bytes_go_everywhere(docs):
    got = suffix_dedup.remove_repeats(docs).collect()
    assert Counter((r.doc_id, bytes(r.kept), len(r.spans), r.n_removed) for r in got) == Counter(without_repeats(ROWS))


def test_whole_characters_leave_valid_text(docs):
    for row in suffix_dedup.remove_repeats(docs, whole_characters=True).collect():
        bytes(row.kept).decode()


def test_only_first_passage_stays(docs):
    rows = [r for r in ROWS if r[0] is not None]
    seen, want = set(), Counter()
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                gone |= set(range(a, a + 20))
            seen.add(window)
        want[i, " ".join(w for k, w in enumerate(words) if k not in gone), len(gone)] += 1
    got = window_dedup.remove_seen(docs.where("doc_id is not null")).collect()
    assert Counter((r.doc_id, r.kept, r.n_removed) for r in got) == want


def test_benchmark_items_are_found(spark, docs):
    items = [("long", "Before. " + PASSAGE.upper() + " after"), ("short", "ONE"), ("none", " ... "), ("null", None), (None, "unseen words here"), ("twin", PASSAGE)]
    got = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    found = {r.doc_id: (r["items"], r.contaminated) for r in got}
    assert len(got) == len(ROWS)
    assert found[3] == found[4] == found[5] == (["long", "twin"], True)
    assert found[9] == (["short"], True)
    assert found[1] == found[6] == found[15] == ([], False)
    assert next(r.n_hit for r in got if r.doc_id == 5) == 70


def test_repetition_counts(spark):
    rows = {r.doc_id: r for r in repetition.repetition_rules(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert rows[14].n_dup_lines == 3 and rows[14].n_repeat_words == 100 and not rows[14].kept
    assert rows[15].kept and not rows[15].base_failed
    assert rows[6].n_words == 0 and rows[6].base_failed


def test_empty_tables_and_clashing_names(spark):
    empty = spark.createDataFrame([], SCHEMA)
    named = spark.createDataFrame([(1, prose(2, 60), "a", 7, "b")], "doc_id long, text string, kept string, block int, rest string")
    for operator in (suffix_dedup.remove_repeats, window_dedup.remove_seen, repetition.repetition_rules):
        assert operator(empty).count() == 0
        row = operator(named).first()
        assert row.block == 7 and row.rest == "b" and row.kept != "a"
