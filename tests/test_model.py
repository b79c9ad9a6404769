"""Modelling: split and folds, encoders, fitted candidates, save and reload.

Fits use small tree counts and round limits so the suite stays quick; the
procedure (split, out-of-fold encoding, assembly, scoring) is the one the
jobs run with the full sizes.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from recaudo.model import encoders, features, split, train
from recaudo.operators import account, derive
from recaudo.sources import readers


@pytest.fixture(scope="module")
def feats(spark, small_dir):
    rows = readers.read_receivables(spark, f"{small_dir}/receivables.parquet")
    f = features.prepare_features(account.account_features(derive.derive_row_columns(rows)))
    return split.assign_split(f, 42).persist()


def test_split_is_stratified_and_stable(spark, feats):
    counts = {(r["pagado_total"], r["conjunto"]): r["count"]
              for r in feats.groupBy("pagado_total", "conjunto").count().collect()}
    for y in (0, 1):
        m = counts.get((y, "train"), 0) + counts.get((y, "test"), 0)
        assert abs(counts.get((y, "test"), 0) - 0.2 * m) <= 1
    folds = feats.filter("conjunto = 'train'").groupBy("pagado_total", "fold").count().collect()
    for y in (0, 1):
        sizes = [r["count"] for r in folds if r["pagado_total"] == y]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    again = split.assign_split(feats.drop("conjunto", "fold").repartition(3), 42)
    a = {r["id_cxc"]: (r["conjunto"], r["fold"]) for r in feats.collect()}
    b = {r["id_cxc"]: (r["conjunto"], r["fold"]) for r in again.collect()}
    assert a == b
    other = split.assign_split(feats.drop("conjunto", "fold"), 7)
    c = {r["id_cxc"]: r["conjunto"] for r in other.collect()}
    assert c != {k: v[0] for k, v in a.items()}


def test_out_of_fold_encoding_excludes_own_fold(spark, feats):
    train_rows = feats.filter("conjunto = 'train'")
    oof = {(r["_cat"], r["_fold"]): r["_te"] for r in
           encoders.out_of_fold_encoding(train_rows, "tipo_transaccion", "pagado_total", "fold").collect()}
    for k in (1, 3):
        others = train_rows.filter(F.col("fold") != k)
        full = {r["tipo_transaccion"]: r["codificacion"] for r in
                encoders.target_stats(others, "tipo_transaccion", "pagado_total").collect()}
        mu = others.agg(F.avg("pagado_total")).first()[0]
        for (cat, fold), te in oof.items():
            if fold == k:
                assert abs(te - full.get(cat, mu)) < 1e-9
