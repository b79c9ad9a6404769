"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["receivables", "payment_scores", "trn_catalog"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, float) else f"{v:.6e}")
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) and math.isnan(fb):
            return True
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, con, sql: str, rel: float = 1e-9, ordered: bool = False) -> list[str]:
    """Return a list of differences (empty when equal as row sets)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    want_raw = res.fetchall()
    problems = []
    if dcols != cols:
        problems.append(f"columns differ: spark {cols} vs reference {dcols}")
        return problems
    want = [tuple(_norm(v) for v in r) for r in want_raw]
    if len(got) != len(want):
        problems.append(f"row count: spark {len(got)} vs reference {len(want)}")
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        bad = [c for c, a, b in zip(cols, g, w) if not _close(a, b, rel)]
        if bad:
            problems.append(f"row {i}: {bad}: spark {g} vs reference {w}")
            if len(problems) > 5:
                break
    return problems
