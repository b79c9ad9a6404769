"""Score evaluation on a case small enough to check by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from recaudo.functions.bands import PROBABILITY_LABELS, probability_band
from recaudo.operators import evaluate


def _case(spark):
    return spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.5, 1), (0.5, 0), (0.9, 1)],
                                 "prob_pago double, y int")


def test_metrics_case(spark):
    df = _case(spark)
    auc = evaluate.roc_auc(df).first()
    assert (auc["n"], auc["positivos"]) == (6, 3)
    assert abs(auc["auc"] - 7 / 9) < 1e-12
    cm = evaluate.confusion_counts(df).first().asDict()
    assert cm == {"tn": 2, "fp": 1, "fn": 1, "tp": 2}
    m = evaluate.score_metrics(df).first()
    assert round(m["brier"], 4) == 0.1733
    assert m["precision"] == 2 / 3 and m["recall"] == 2 / 3 and m["accuracy"] == 4 / 6


def test_roc_curve_is_monotone_and_ends_at_one(spark):
    pts = evaluate.roc_curve(_case(spark)).collect()
    assert pts[0]["umbral"] is None and (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0)
    assert [p["umbral"] for p in pts[1:]] == [0.9, 0.5, 0.4, 0.1]
    assert all(a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"] for a, b in zip(pts, pts[1:]))
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)


def test_auc_unchanged_by_increasing_transform(spark):
    df = _case(spark)
    a = evaluate.roc_auc(df).first()["auc"]
    b = evaluate.roc_auc(df.withColumn("prob_pago", F.col("prob_pago") ** 3)).first()["auc"]
    assert a == b


def test_density_integrates_to_one(spark):
    rows = evaluate.score_density(_case(spark)).collect()
    for clase in (0, 1):
        cls = [r for r in rows if r["clase"] == clase]
        assert len(cls) == 40
        total = sum(r["densidad"] * (r["hasta"] - r["desde"]) for r in cls)
        assert abs(total - 1) < 1e-9


def test_probability_bands(spark):
    df = spark.createDataFrame([(0.1999,), (0.2,), (0.4,), (0.6,), (0.8,), (None,)], "prob_pago double")
    got = [r[0] for r in df.select(probability_band()).collect()]
    assert got == [PROBABILITY_LABELS[i] for i in (0, 1, 2, 3, 4, 4)]


def test_overall_risk_measures_add_up_over_bands(spark, small_dir):
    from recaudo import queries as q
    from recaudo.operators import risk
    rows = q._rows(spark, small_dir)
    scores = q._scores(spark, small_dir)
    bands = risk.risk_kpis(rows, scores).collect()
    total = risk.risk_kpis(rows, scores, by_band=False).first()
    assert total["banda_probabilidad"] == "TOTAL"
    assert total["n_cxc"] == sum(b["n_cxc"] for b in bands)
    assert total["saldo"] == sum(b["saldo"] for b in bands)
    assert total["riesgo"] == sum(b["riesgo"] for b in bands)


def test_no_scored_row_and_one_class(spark):
    none = spark.createDataFrame([], "prob_pago double, y int")
    paid = spark.createDataFrame([(0.9, 1), (0.4, 1)], "prob_pago double, y int")
    assert tuple(evaluate.roc_auc(none).first()) == (0, 0, None)
    assert tuple(evaluate.roc_auc(paid).first()) == (2, 2, None)
    assert [tuple(r) for r in evaluate.roc_curve(none).collect()] == [(None, 0.0, 0.0)]
    assert [tuple(r) for r in evaluate.roc_curve(paid).collect()] == [(None, 0.0, 0.0), (0.9, None, 0.5), (0.4, None, 1.0)]
    assert tuple(evaluate.score_metrics(none).first()) == (0.0,) * 6
    assert evaluate.score_metrics(paid).first().auc_roc == 0.0
