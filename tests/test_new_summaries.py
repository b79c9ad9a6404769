"""Segments, cohorts and the feature query against figures worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

from recaudo import queries
from recaudo.operators import risk, summaries


def test_segments_by_hand(spark):
    rows = [(1, "100", "100", "0"), (1, "50", "50", "0"), (2, "80", "0", "80"), (3, "10", "10", "0"), (3, "30", "0", "30"), (None, "9", "0", "9")]
    ledger = spark.createDataFrame([(a, D(b), D(c), D(d)) for a, b, c, d in rows],
                                   "num_cta long, vlr_original decimal(18,2), vlr_pagado decimal(18,2), vlr_pendiente_pago decimal(18,2)")
    got = {r.segmento: tuple(r)[1:] for r in summaries.recovery_by_account_segment(ledger).collect()}
    assert got == {
        "todo": (2, D(150), D(150), D(0), 100.0, 100.0),
        "casi_nada": (1, D(80), D(0), D(80), 0.0, 0.0),
        "mixto": (2, D(40), D(10), D(30), 25.0, 50.0),
    }


def test_cohorts_by_hand(spark):
    ledger = spark.createDataFrame([(1, 20250105, D(100)), (2, 20250120, D(300)), (3, 20250230, D(50)), (4, 20250105, D(0))],
                                   "source_row_id long, f_creacion int, vlr_pendiente_pago decimal(18,2)")
    scores = spark.createDataFrame([(1, 0.25), (3, 0.5)], "id_cxc long, prob_pago double")
    got = [tuple(r) for r in risk.expected_recovery_by_cohort(ledger, scores).collect()]
    assert got == [("2025-01", 2, D(400), D(25), D(75), 0.1875), (None, 1, D(50), D(25), D(25), 0.5)]


def test_cohorts_add_up_and_features_are_complete(spark, odd_dir):
    total = queries.open_exposure(spark, odd_dir).first()
    parts = queries.expected_recovery_by_cohort(spark, odd_dir).collect()
    for name in ("n_cxc", "saldo", "esperado", "riesgo"):
        assert sum(r[name] or 0 for r in parts) == total[name]
    features = queries.features_modelo(spark, odd_dir)
    assert len(features.columns) == 15 and features.count() == queries.receivable_status(spark, odd_dir).count()
