"""Physical-plan properties the queries rely on at scale."""

from __future__ import annotations

import pytest

from recaudo import queries as q

PLAN_QUERIES = [
    "recovery_by_transaction", "recovery_by_product", "status_distribution",
     "account_history", "loo_account_features", "receivable_status",
    "open_exposure", "collection_priority", "account_exposure", "roc_auc", "roc_curve",
     "prepare_features", "stratified_split",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_evaluation(spark, small_dir, name):
    plan = _plan(getattr(q, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} evaluates Python rows: {node}"


def test_dedup_is_hash_based_and_scan_is_pruned(spark, small_dir):
    plan = _plan(q.recovery_by_transaction(spark, small_dir))
    assert "SortAggregate" not in plan
    assert "ts_carga" not in plan and "num_cta" not in plan


def test_account_history_has_no_account_window(spark, small_dir):
    plan = _plan(q.account_history(spark, small_dir))
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan


def test_score_join_reuses_the_partitioning_of_the_dedup(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(q.open_exposure(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One shuffle of the ledger and one of the scores, each for its own dedup.
    assert plan.count("hashpartitioning(source_row_id") == 1
    assert plan.count("hashpartitioning(id_cxc") == 1
