"""Exact rounding, the hot-key split join and global running totals."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from recaudo.functions.exact import money_product, round_ratio, rounded_units
from recaudo.operators.ranking import hash_bucket, range_bucket, rank_within, running_totals
from recaudo.operators.skew import attach_key_stats


def test_round_ratio_matches_decimal(spark):
    rng = random.Random(7)
    cases = [(1, 32), (-1, 32), (1, -32), (5, 1000), (-5, 1000), (0, 3), (7, 0)]
    cases += [(rng.randint(-10**9, 10**9), rng.choice([-1, 1]) * rng.randint(1, 10**7)) for _ in range(300)]
    df = spark.createDataFrame([(Decimal(a) / 100, Decimal(b) / 100) for a, b in cases],
                               "a decimal(18,2), b decimal(18,2)")
    got = df.select(round_ratio(F.col("a"), F.col("b"), 4).alias("up"),
                    round_ratio(F.col("a"), F.col("b"), 2, half_even=True, factor=100).alias("even")).collect()
    for (a, b), r in zip(cases, got):
        if b == 0:
            assert r["up"] is None and r["even"] is None
            continue
        x = Decimal(a) / Decimal(b)
        assert r["up"] == float(x.quantize(Decimal("0.0001"), ROUND_HALF_UP)), (a, b)
        assert r["even"] == float((x * 100).quantize(Decimal("0.01"), ROUND_HALF_EVEN)), (a, b)


def test_money_product_half_even(spark):
    df = spark.createDataFrame([(0.25, Decimal("750.00")), (0.5, Decimal("0.01")), (0.5, Decimal("0.03")),
                                (0.1799, Decimal("4701.00"))], "p double, b decimal(18,2)")
    got = [r[0] for r in df.select(money_product(F.col("p"), F.col("b"))).collect()]
    assert got == [Decimal("187.50"), Decimal("0.00"), Decimal("0.02"), Decimal("845.71")]


def test_hot_key_split_equals_plain_join(spark):
    rows = spark.createDataFrame(
        [(i, None if i % 17 == 0 else (0 if i < 600 else i % 40)) for i in range(1000)], "id long, k long")
    stats = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    split = attach_key_stats(rows, stats, ["k"], "n", max_hot_keys=4, min_hot_rows=1)
    got = sorted((r["id"], r["n"]) for r in split.collect())
    want = {}
    for r in rows.collect():
        want.setdefault(r["k"], []).append(r["id"])
    expected = sorted((i, len(ids)) for ids in want.values() for i in ids)
    assert got == expected


def test_running_totals_and_rank(spark):
    rng = random.Random(3)
    data = [(i, rng.randint(0, 1), rng.random()) for i in range(2000)]
    df = spark.createDataFrame(data, "id long, g int, s double").repartition(7)
    ranked = rank_within(df.withColumn("h", F.xxhash64(F.lit(1), "id")), [F.col("h"), F.col("id")], ["g"],
                         bucket=hash_bucket(F.col("h"), 4), name="r")
    by_group: dict[int, list] = {}
    for r in ranked.collect():
        by_group.setdefault(r["g"], []).append((r["h"], r["id"], r["r"]))
    for rows in by_group.values():
        rows.sort()
        assert [r[2] for r in rows] == list(range(len(rows)))
    cum = running_totals(df.withColumn("one", F.lit(1)), [F.desc("s"), F.col("id")], [], ["one"],
                         bucket=-F.floor(F.col("s") * 8).cast("int"))
    ordered = sorted(cum.collect(), key=lambda r: (-r["s"], r["id"]))
    assert [r["one_cum"] for r in ordered] == list(range(1, len(data) + 1))


def test_exact_quantiles_match_brute_force(spark):
    from recaudo.operators.quantiles import exact_quantiles
    rng = random.Random(11)
    a = [rng.choice([1.0, 2.0, 2.0, 5.5, 9.0]) for _ in range(501)]
    b = [rng.gauss(0, 1) if i % 7 else None for i in range(300)]
    rows = [(a[i] if i < len(a) else None, b[i] if i < len(b) else None) for i in range(max(len(a), len(b)))]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {(r["variable"], r["q"]): r["value"] for r in exact_quantiles(df, ["a", "b"], [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    for name, values in [("a", a), ("b", [v for v in b if v is not None])]:
        s = sorted(values)
        for q in [0.0, 0.25, 0.5, 0.9, 1.0]:
            h = q * (len(s) - 1)
            lo = int(h)
            hi = min(lo + 1, len(s) - 1)
            want = s[lo] + (h - lo) * (s[hi] - s[lo])
            assert abs(got[(name, q)] - want) < 1e-12, (name, q)


def test_range_bucket_follows_the_edges_of_each_key(spark):
    rows = spark.createDataFrame([("a", -5.0), ("a", 1.0), ("a", 2.5), ("b", 2.5), ("b", 100.0), ("c", -1.0), ("c", 7.0)],
                                 "k string, v double")
    got = range_bucket(rows, "k", "v", {"a": [1.0, 2.0], "b": [50.0], "c": []})
    assert [r["_bucket"] for r in got.orderBy("k", "v").collect()] == [0, 1, 2, 0, 1, 0, 1]


def test_rounding_compiles_to_short_methods(spark, capsys):
    # Java runs a method of over 8,000 bytes uncompiled, about ten times slower. A ratio leaves room for the rest of a query.
    rows = spark.range(5).select(*[F.col("id").cast("decimal(18,2)").alias(c) for c in ("paid", "billed")])
    rows.select(rounded_units(F.col("paid"), F.col("billed"), 4)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 4000
