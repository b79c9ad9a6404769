"""Streaming jobs on small hand-made deliveries, run in two sittings."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from recaudo.sources import readers
from recaudo.sources.schema import SCORES_SCHEMA
from recaudo.streaming import scores as score_streams


def _deliver(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_score_upsert_in_two_sittings(spark, scratch):
    t1, t2, t3 = (dt.datetime(2025, 10, d, 3) for d in (20, 28, 29))
    first = [(1, 0.2, "v1", t1), (2, 0.5, "v1", t1), (2, 0.5, "v1", t1)]
    second = [(1, 0.9, "v2", t2), (2, 0.1, "v1", t1), (3, None, "v2", t3)]
    third = [(1, 0.3, "v2", t2), (3, 0.4, "v2", t3)]   # same time as stored: higher score wins
    out = f"{scratch}/out"
    _deliver(spark.createDataFrame(first, SCORES_SCHEMA), f"{scratch}/in/d1")
    score_streams.start_score_upsert(spark, f"{scratch}/in/*", out)
    _deliver(spark.createDataFrame(second, SCORES_SCHEMA), f"{scratch}/in/d2")
    _deliver(spark.createDataFrame(third, SCORES_SCHEMA), f"{scratch}/in/d3")
    score_streams.start_score_upsert(spark, f"{scratch}/in/*", out)
    got = {r["id_cxc"]: (r["prob_pago"], r["modelo"]) for r in score_streams.current_score_table(spark, out).collect()}
    batch = readers.current_scores(spark.createDataFrame(first + second + third, SCORES_SCHEMA))
    assert got == {r["id_cxc"]: (r["prob_pago"], r["modelo"]) for r in batch.collect()}
    assert got == {1: (0.9, "v2"), 2: (0.5, "v1"), 3: (0.4, "v2")}
