"""Readers and writers: score reduction rules and CSV round trips."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

from recaudo.sources import readers, writers
from recaudo.sources.schema import SCORES_SCHEMA


def test_current_score_rules(spark):
    t1, t2 = dt.datetime(2025, 10, 28, 3), dt.datetime(2025, 11, 12, 4)
    rows = [
        (1, 0.40, "v1", t1), (1, 0.90, "v2", t2),            # later wins over higher
        (2, 0.30, "v2", t2), (2, 0.70, "v2", t2),            # same time: higher wins
        (3, None, "v2", t2), (3, 0.10, "v2", t2),            # NULL is lowest
        (4, None, "v2", t2),                                 # NULL kept when it is all there is
        (5, 0.55, "v2", t2), (5, 0.55, "v2", t2),            # identical copies collapse
    ]
    got = {r["id_cxc"]: (r["prob_pago"], r["modelo"])
           for r in readers.current_scores(spark.createDataFrame(rows, SCORES_SCHEMA)).collect()}
    assert got == {1: (0.90, "v2"), 2: (0.70, "v2"), 3: (0.10, "v2"), 4: (None, "v2"), 5: (0.55, "v2")}


def test_csv_round_trip_keeps_bom_decimals_and_accents(spark, scratch):
    df = spark.createDataFrame([(1, "COMISIÓN", Decimal("1059582206.50")), (2, None, Decimal("0.05"))],
                               "id long, name string, amount decimal(18,2)")
    path = f"{scratch}/export"
    writers.write_csv(df, path, single_file=True)
    [part] = glob.glob(f"{path}/part-*.csv")
    raw = open(part, "rb").read()
    assert raw.startswith(b"\xef\xbb\xbf")
    text = raw.decode("utf-8-sig")
    assert text.splitlines()[0] == "id,name,amount"
    assert "1059582206.50" in text and "COMISIÓN" in text
    back = writers.read_csv_export(spark, path, "id long, name string, amount decimal(18,2)")
    assert sorted(back.collect()) == sorted(df.collect())


def test_row_id_passes_a_supplied_key_or_generates_unique_ids(spark):
    from pyspark.sql import functions as F
    keyed = spark.createDataFrame([(7, "a"), (9, "b")], "source_row_id long, x string")
    assert [r["id_cxc"] for r in readers.with_row_id(keyed).orderBy("x").collect()] == [7, 9]
    unkeyed = spark.range(50).select(F.col("id").alias("x")).repartition(4)
    ids = [r["id_cxc"] for r in readers.with_row_id(unkeyed).collect()]
    assert len(set(ids)) == 50
