"""Account history and leave-one-out account features.

The account is ``num_cta``, NULL forming one account, and its history spans
every snapshot.  Instead of an unordered window over the account (which puts a
whole account, possibly a third of the ledger, in one task), the statistics
are a ``groupBy`` with map-side partial aggregation, joined back through
``attach_key_stats``.  Rates are carried as exact integers of 1e-4 units, so the
leave-one-out features are "account total minus own value", never a self-join.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.functions import sqltext, status
from recaudo.functions.exact import round_ratio, rounded_units
from recaudo.operators.skew import attach_key_stats

ACCOUNT = "num_cta"
HISTORY = ["n_cxc_cliente", "vlr_total_cliente", "tasa_recuperacion_cliente", "pct_pagadas_cliente"]


def with_account_inputs(df: DataFrame) -> DataFrame:
    """Adds the per-row inputs of the account statistics."""
    return df.withColumns({
        "_label": status.paid_label(),
        "_rate_units": status.recovery_rate_units(),
    })


def account_stats(rows: DataFrame) -> DataFrame:
    """One row per account: row count, billed sum, rate sums and label sum."""
    return rows.groupBy(ACCOUNT).agg(
        F.count(F.lit(1)).alias("n_cxc_cliente"),
        F.sum("vlr_original").alias("vlr_total_cliente"),
        F.sum("_rate_units").alias("_acct_rate_units"),
        F.count("_rate_units").alias("_acct_rate_n"),
        F.sum("_label").alias("_acct_labels"),
    )


@cache  # every operation on a column is a call to Java
def _history_columns() -> dict:
    mean_rate = rounded_units(F.col("_acct_rate_units"), F.col("_acct_rate_n"), 0)
    return {
        "tasa_recuperacion_cliente": mean_rate.cast("double") / F.lit(10000.0),
        "pct_pagadas_cliente": round_ratio(F.col("_acct_labels"), F.col("n_cxc_cliente"), 4),
    }


@cache
def _loo_columns() -> dict:
    others = F.col("n_cxc_cliente") - F.lit(1)
    rate_units = rounded_units(F.col("_acct_rate_units") - F.col("_rate_units"), others, 0)
    return {
        "pct_pagadas_cliente_loo": round_ratio(F.col("_acct_labels") - F.col("_label"), others, 4),
        "tasa_recuperacion_cliente_loo": rate_units.cast("double") / F.lit(10000.0),
    }


def with_account_stats(rows: DataFrame, total_rows: int | None = None,
                       max_hot_keys: int | None = None, min_hot_rows: int | None = None
                       ) -> DataFrame:
    """Rows (ledger columns, each receivable once) with raw account statistics.

    ``total_rows`` is an upper bound of the row count (the ledger's delivered
    rows will do); see ``attach_key_stats``.
    """
    rows = with_account_inputs(rows)
    stats = account_stats(rows)
    kwargs = {"total_rows": total_rows, "max_hot_keys": max_hot_keys}
    if min_hot_rows is not None:
        kwargs["min_hot_rows"] = min_hot_rows
    return attach_key_stats(rows, stats, [ACCOUNT], "n_cxc_cliente", **kwargs)


def account_history(rows: DataFrame, **kw) -> DataFrame:
    """Adds ``n_cxc_cliente, vlr_total_cliente, tasa_recuperacion_cliente, pct_pagadas_cliente``."""
    base = rows.columns
    df = with_account_stats(rows, **kw).withColumns(_history_columns())
    return df.select(*base, *HISTORY)


def account_features(rows: DataFrame, **kw) -> DataFrame:
    """Adds both the account history and the two leave-one-out features."""
    base = rows.columns
    df = with_account_stats(rows, **kw).withColumns({**_history_columns(), **_loo_columns()})
    return df.select(*base, "n_cxc_cliente", "vlr_total_cliente", "tasa_recuperacion_cliente",
                     "pct_pagadas_cliente", "pct_pagadas_cliente_loo",
                     "tasa_recuperacion_cliente_loo")


_ACCOUNT_WINDOW = """
a AS (
  SELECT source_row_id, q, lbl, count(*) OVER w AS n, sum(vlr_original) OVER w AS vt,
         sum(q) OVER w AS sq, count(q) OVER w AS nq, sum(lbl) OVER w AS sl
  FROM e WINDOW w AS (PARTITION BY num_cta))"""

# Reference SQL: account history and leave-one-out features as plain windows.
ACCOUNT_HISTORY_SQL = sqltext.query(_ACCOUNT_WINDOW + f"""
SELECT source_row_id AS id_cxc, n AS n_cxc_cliente, vt AS vlr_total_cliente,
       CAST({sqltext.units('sq', 'nq', 0)} AS DOUBLE) / 10000.0 AS tasa_recuperacion_cliente,
       {sqltext.ratio('sl', 'n', 4)} AS pct_pagadas_cliente
FROM a""")

LOO_ACCOUNT_FEATURES_SQL = sqltext.query(_ACCOUNT_WINDOW + f"""
SELECT source_row_id AS id_cxc, n AS n_cxc_cliente,
       {sqltext.ratio('sl - lbl', 'n - 1', 4)} AS pct_pagadas_cliente_loo,
       CAST({sqltext.units('sq - q', 'n - 1', 0)} AS DOUBLE) / 10000.0 AS tasa_recuperacion_cliente_loo
FROM a""")
