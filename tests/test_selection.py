"""End-to-end selection on a small made-up panel against a brute-force search.

The brute force fits every subset with NumPy, then walks the same rules
over that score table; the Spark search must take the same path.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import tempfile

import numpy as np
import pytest

from pyspark.sql import functions as F

from colsift.operators.search import SearchSettings, run_searches, start_subset
from colsift.plans import selection
from colsift.plans.prepared import grouped_data
from colsift.session import LONGEST_COMPILED_METHOD
from colsift.sources.config import Period, RunConfig
from colsift.sources.snapshots import StagedTable

CANDS = ("x1", "x2", "x3", "x4", "x5")


def make_panel(spark, folder):
    rng = np.random.default_rng(11)
    n = 4000
    dates = [dt.date(2021, 1, 1) + dt.timedelta(days=int(d)) for d in rng.integers(0, 700, n)]
    x = rng.normal(size=(n, 5))
    x[:, 3] = rng.integers(0, 2, n)
    eta = 0.3 + 1.2 * x[:, 0] - 0.8 * x[:, 1] + 0.4 * x[:, 3]
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    rows = []
    for i in range(n):
        vals = [float(v) for v in x[i]]
        vals[3] = int(vals[3])
        rows.append((3000000000 + i % 500, dates[i], "SEG" if i % 4 else "OTHER", *vals, int(y[i])))
    # odd rows: incomplete candidates and a missing label, dropped for every subset
    rows.append((1, dt.date(2021, 3, 1), "SEG", math.nan, 0.0, 0.0, 1, 0.0, 1))
    rows.append((2, dt.date(2021, 3, 1), "SEG", 0.0, None, 0.0, 1, 0.0, 0))
    rows.append((3, dt.date(2021, 3, 1), "SEG", 0.0, 0.0, -math.inf, 1, 0.0, 1))
    rows.append((4, dt.date(2021, 3, 1), "SEG", 0.0, 0.0, 0.0, 1, 0.0, None))
    schema = ("loannumber bigint, observation_dt date, hedgegroup string, x1 double, x2 double, "
              "x3 double, x4 int, x5 double, closed_flag int")
    df = spark.createDataFrame(rows, schema)
    df.write.parquet(os.path.join(folder, "loan_observations.parquet"))
    spark.createDataFrame([("SEG_ALL", "hedgegroup = 'SEG'", 1, None)],
                          "segment_name string, predicate string, is_active int, note string") \
        .write.parquet(os.path.join(folder, "segment_rules.parquet"))
    return [r for r in rows if r[2] == "SEG" and all(v is not None and math.isfinite(v) for v in r[3:8])
            and r[8] in (0, 1)]


def brute_scores(rows, train, test):
    arr = np.array([[*r[3:8], r[8]] for r in rows], dtype=float)
    d = np.array([r[1] for r in rows])
    tr = np.array([train.start <= v <= train.end for v in d])
    te = np.array([test.start <= v <= test.end for v in d])
    scores = {}
    for k in range(len(CANDS) + 1):
        for cols in itertools.combinations(range(len(CANDS)), k):
            a = np.column_stack([np.ones(tr.sum()), arr[tr][:, list(cols)]])
            w = np.zeros(a.shape[1])
            y = arr[tr][:, 5]
            for _ in range(100):
                p = 1 / (1 + np.exp(-a @ w))
                s = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]), a.T @ (y - p))
                w += s
                if np.max(np.abs(s)) < 1e-13:
                    break
            at = np.column_stack([np.ones(te.sum()), arr[te][:, list(cols)]])
            pt = 1 / (1 + np.exp(-at @ w))
            scores[frozenset(cols)] = float(np.mean((pt - arr[te][:, 5]) ** 2))
    return scores


@pytest.fixture(scope="module")
def panel_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = make_panel(spark, folder)
    return folder, rows


@pytest.mark.parametrize("initial,pinned", [(None, ()), (("x5",), ()), (None, ("x3",))])
def test_search_matches_brute_force(spark, panel_dir, initial, pinned):
    folder, rows = panel_dir
    train, test = Period(dt.date(2021, 1, 1), dt.date(2021, 12, 31)), Period(dt.date(2022, 1, 1), dt.date(2022, 12, 31))
    run = RunConfig("unit", "SEG_ALL", train, test, None, CANDS, pinned=pinned, initial=initial, seed=3)
    out = selection.run_selection(spark, folder, run, output_root=os.path.join(folder, "results"))
    scores = brute_scores(rows, train, test)
    settings = SearchSettings(CANDS, pinned=pinned, initial=initial, seed=3)
    expect = run_searches({0: settings}, lambda reqs: {(g, s): scores[s] for g, s, _ in reqs})[0]
    assert [t.subset for t in out.result.trace] == [t.subset for t in expect.trace]
    for got, want in zip(out.result.trace, expect.trace):
        assert got.score == pytest.approx(want.score, abs=1e-10)
    assert out.result.trace[0].subset == start_subset(settings)
    for t in out.result.trace:
        assert settings.pinned_idx <= t.subset


def test_overlap_and_unknown_names_are_rejected(spark, panel_dir):
    folder, _ = panel_dir
    p = Period(dt.date(2021, 1, 1), dt.date(2021, 12, 31))
    root = os.path.join(folder, "results")
    with pytest.raises(ValueError, match="overlap"):
        selection.run_selection(spark, folder, RunConfig("o", "SEG_ALL", p, p, None, CANDS), output_root=root)
    with pytest.raises(ValueError, match="unknown_candidate:X1"):
        selection.run_selection(spark, folder, RunConfig("u", "SEG_ALL", p, Period(dt.date(2022, 1, 1), dt.date(2022, 2, 1)),
                                                         None, ("X1", "x2")), output_root=root)
    assert any(n.startswith("error___") for n in os.listdir(root))


def test_resume_replays_persisted_rounds(spark, panel_dir):
    folder, _ = panel_dir
    train, test = Period(dt.date(2021, 1, 1), dt.date(2021, 12, 31)), Period(dt.date(2022, 1, 1), dt.date(2022, 12, 31))
    run = RunConfig("resume_unit", "SEG_ALL", train, test, None, CANDS, seed=5)
    root = os.path.join(folder, "results")
    first = selection.run_selection(spark, folder, run, output_root=root, resumable=True)
    calls = []
    original = selection.SubsetScorer.__call__

    def counting(self, requests):
        calls.extend(requests)
        return original(self, requests)
    selection.SubsetScorer.__call__ = counting
    try:
        again = selection.run_selection(spark, folder, run, output_root=root, resumable=True)
    finally:
        selection.SubsetScorer.__call__ = original
    assert calls == []
    assert again.result.trace_rows() == first.result.trace_rows()
    assert again.version == first.version and os.listdir(os.path.join(root, "resume_unit")).count("version=2") == 0


def test_rows_of_many_groups_are_staged_by_methods_that_the_jvm_compiles(spark, monkeypatch):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before, seen, write = spark.conf.get(limit), [], StagedTable.write

    def watched(table, df):
        seen.append(int(spark.conf.get(limit)))
        return write(table, df)

    monkeypatch.setattr(StagedTable, "write", watched)
    rows = spark.range(20).selectExpr("id % 4 AS x", "int(id % 2) AS closed_flag")
    with grouped_data(spark, rows, ["x"], [F.when(F.col("x") == k, 1) for k in range(4)], "many") as data:
        assert [data.count(0, k) for k in range(4)] == [(5, 0), (5, 5), (5, 0), (5, 5)]
    assert seen and max(seen) <= LONGEST_COMPILED_METHOD
    assert spark.conf.get(limit) == before
