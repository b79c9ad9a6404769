"""Token files, aligned tokenizers and hard negatives against plain versions of each, over small made-up rows."""

from __future__ import annotations

import os
from collections import Counter
from itertools import product

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recaudo.llm import hard_negatives, token_files, token_pairs, word_codes
from recaudo.llm.byte_pieces import token_bytes

TEXTS = ["The cat sat on the mat.", None, "", " ", "Überraschung!  it's 12345\n\n  end ", "a <|endoftext|> b", "=" * 3000, "The cat sat on the mat.",
         "x²!y aб,б_ é! 猫"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("set TOKENIZER_DIR to the folder with tokenizers")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def documents(spark, texts):
    return spark.createDataFrame([(i * 3, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, start string")


def test_words_of_any_numbers_round_trip():
    rng = np.random.default_rng(5)
    numbers = rng.integers(0, 2**62, 3000).astype(np.uint64) >> rng.integers(0, 62, 3000).astype(np.uint64)
    numbers[100:700], numbers[3] = 0, 2**64 - 1
    words, per_text, escapes = word_codes.pack(numbers, np.array([0, 7, 7, 1000, 3000]))
    assert (word_codes.unpack(words, escapes) == numbers).all() and per_text.sum() == len(words) and per_text[0] == per_text[2] == 0


def test_token_files_give_back_every_text(spark, files, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "DOCS_PER_FILE", 4)
    token_files.write_tokens(documents(spark, TEXTS).repartition(3), f"{scratch}/tokens", files[0], 0)
    got = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    tokenizer, at = Tokenizer.from_str(files[0]), 0
    for row, text in zip(got, TEXTS, strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(row["ids"], "<u4").tolist() == want and (row["start"], row["n_tokens"]) == (at, len(want))
        at += len(want)
    token_files.write_tokens(documents(spark, []), f"{scratch}/none", files[0], 0)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_aligned_tokens_equal_a_plain_count(spark, files):
    a_bytes, b_bytes = token_bytes(files[0]), token_pairs.piece_bytes(files[1])
    first, second = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    links, groups = [], []
    for text in TEXTS:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if any(b"".join(side[i] for i in ids) != (" " + (text or "")).encode() for side, ids in ((a_bytes, a), (b_bytes, b))):
            a = b = []
        ends = [np.cumsum([len(side[i]) for i in ids]).tolist() for side, ids in ((a_bytes, a), (b_bytes, b))]
        found, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
            found.append((a[i:x], b[j:y]))
            i, j = x, y
        groups.append(found)
        links.append(Counter(pair for left, right in found for pair in product(left, right)))
    total = Counter(pair for one in links for pair in one)
    best = {a: max(n for (x, _), n in total.items() if x == a) for a, _ in total}
    got = token_pairs.align_tokens(documents(spark, TEXTS), *files).orderBy("doc_id").collect()
    for row, found, linked in zip(got, groups, links, strict=True):
        assert row["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        assert (row["n_groups"], row["n_links"]) == (len(found), sum(linked.values()))
        assert row["n_best"] == sum(n for pair, n in linked.items() if total[pair] == best[pair[0]])
        assert row["count_sum"] == sum(n * total[pair] for pair, n in linked.items())
    assert token_pairs.align_tokens(documents(spark, []), *files).count() == 0


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    for name, value in {"PART": 50, "GROUP": 7, "STEP": 16, "CLUSTER": 3}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(11)
    x = rng.integers(-3, 9, (200, 4)) / 8  # few values, so that scores tie
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [float("nan")] * 4, 1), (902, [1.0, None, 0.0, 0.0], 1), (903, [1.0] * 4, None), (910, [], 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()}
    v, want = np.floor(x * 256).astype(int), set()
    for a in range(0, 200, 10):
        score = v @ v[a]
        order = np.lexsort((np.arange(200), -score))
        for p in [i for i in order if i != a and i % 3 == a % 3][:5]:
            hard = [i for i in order if i % 3 != a % 3 and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            want |= {(a, int(p), r, int(i), int(score[p]), int(score[i])) for r, i in enumerate(hard, 1)}
    assert got == want
    assert hard_negatives.mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0
