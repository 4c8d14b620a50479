"""Report queries against their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from colsift.plans import scans

TABLES = ("loan_observations", "feature_extract_csv", "selection_runs", "model_registry")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def multiset(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def test_dedupe_latest_load_matches_sql(spark, sf001):
    got = multiset(scans.dedupe_latest_load(spark, sf001).collect())
    want = multiset(duck(sf001).execute(scans.LATEST_LOAD_SQL).fetchall())
    assert got == want
