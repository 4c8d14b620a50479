"""Segment and configuration reports on a small made-up data folder."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from colsift.plans import reports
from colsift.sources.config import Period, RunConfig
from colsift.plans.prepared import settings_problems

D = dt.date(2021, 1, 4)


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cands = ["a", "b", "c", "d"]
    rows = []
    for i in range(40):
        grp = "G1" if i % 2 else "G2"
        rows.append((3000000000 + i % 7, D + dt.timedelta(days=i), grp, float(i), 5.0, float(i), float(i % 3), i % 2))
    rows.append((1, D, "G1", float("nan"), 5.0, 1.0, 1.0, 1))      # incomplete: dropped
    rows.append((2, D, None, 1.0, 5.0, 1.0, 1.0, 0))               # NULL group: in no segment
    spark.createDataFrame(rows, "loannumber bigint, observation_dt date, hedgegroup string, "
                                "a double, b double, c double, d double, closed_flag int") \
        .write.parquet(os.path.join(root, "loan_observations.parquet"))
    rules = [("ONE", "hedgegroup = 'G1'", 1, None), ("BOTH", "hedgegroup IN ('G1', 'G2')", 1, None),
             ("ONE", "hedgegroup = 'G1'", 1, None), ("NONE", "hedgegroup = 'g1'", 1, None),
             ("BAD", "hedgegroup = = 'x'", 1, None), ("MISSING", "nosuch = 1 AND other = 2", 0, None),
             ("OFF", "hedgegroup = 'G2'", 0, None)]
    spark.createDataFrame(rules, "segment_name string, predicate string, is_active int, note string") \
        .write.parquet(os.path.join(root, "segment_rules.parquet"))
    runs = [("full", "BOTH", D, D + dt.timedelta(days=20), D + dt.timedelta(days=21), D + dt.timedelta(days=45),
             None, None, cands, [], None, 1, 3, 0.0005, False)]
    spark.createDataFrame(runs, "run_name string, segment_name string, train_start date, train_end date, "
                                "test_start date, test_end date, backtest_start date, backtest_end date, "
                                "candidates array<string>, pinned array<string>, initial array<string>, "
                                "seed bigint, patience int, min_improvement double, allow_overlap boolean") \
        .write.parquet(os.path.join(root, "selection_runs.parquet"))
    return root


def test_constant_and_duplicate_candidates(spark, folder):
    got = sorted(tuple(r) for r in reports.constant_and_collinear_candidates(spark, folder, "full").collect())
    assert ("BOTH", "b", "constant", None) in got
    assert ("BOTH", "c", "duplicate", "a") in got
    assert ("ONE", "c", "duplicate", "a") in got
    assert not any(r[1] == "d" for r in got)
    assert not any(r[0] == "NONE" for r in got)


def test_membership_counts_with_overlap_and_empty_segment(spark, folder):
    got = {r.segment_name: (r.n_rows, r.n_shared) for r in reports.segment_membership_counts(spark, folder).collect()}
    assert got["ONE"] == (21, 21)       # 20 G1 rows and one incomplete G1 row, all also in BOTH
    assert got["BOTH"] == (41, 21)
    assert got["NONE"] == (0, 0)
    assert "OFF" not in got
    assert got["BAD"] == (0, 0)          # an unparsable predicate matches nothing


def test_rule_validation(spark, folder):
    got = sorted(tuple(r) for r in reports.validate_segment_rules(spark, folder).collect())
    assert ("BAD", "parse_error") in got
    assert ("MISSING", "unknown_column:nosuch") in got and ("MISSING", "unknown_column:other") in got
    assert ("ONE", "repeated_name") in got
    assert ("NONE", "no_rows") in got
    assert not any(r[0] == "BOTH" for r in got)


def test_settings_problems():
    p = Period(D, D + dt.timedelta(days=10))
    run = RunConfig("r", "S", p, p, None, ("a", "A", "a"), pinned=("z",), initial=("y",),
                    backtest_raw=(D, None))
    got = settings_problems(run, ["a", "b"], {"T"})
    assert got == ["unknown_candidate:A", "pinned_not_candidate:z", "initial_not_candidate:y",
                   "overlap", "unknown_segment"]


def test_drift_matches_shares_counted_by_hand(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "loan_observations.parquet")).toPandas()
    end = D + dt.timedelta(days=20)
    want = {}
    for segment, groups in (("ONE", ["G1"]), ("BOTH", ["G1", "G2"])):
        own = rows[rows.hedgegroup.isin(groups)]
        train, later = own[own.observation_dt <= end], own[own.observation_dt > end]
        for name in "abcd":
            known = sorted(v for v in train[name] if math.isfinite(v))
            limits = {min(v for v in known if 10 * sum(u <= v for u in known) >= k * len(known)) for k in range(1, 10)}
            band = lambda v: sum(limit < v for limit in limits) if math.isfinite(v) else -1
            base = [band(v) for v in train[name]]
            for month, part in later.groupby(later.observation_dt.map(lambda d: d.replace(day=1))):
                now = [band(v) for v in part[name]]
                shares = [(max(now.count(b) / len(now), 1e-4), max(base.count(b) / len(base), 1e-4)) for b in range(-1, 10)]
                want[segment, name, month] = len(part), sum((s - t) * math.log(s / t) for s, t in shares)
    got = {(r.segment_name, r.candidate, r.obs_month): (r.n_rows, r.drift)
           for r in reports.candidate_drift_by_month(spark, folder, "full").collect()}
    assert got.keys() == want.keys() and len(want) == 16
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 for k in want)


def test_drift_reads_the_rows_once_after_the_limits(spark, folder):
    plan = reports.candidate_drift_by_month(spark, folder, "full")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
