"""Saved selections, replays, forecasts and comparisons on a small made-up panel."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import functions as F

from colsift.operators.logistic import FitResult
from colsift.operators.search import SearchResult, SearchSettings, TraceRow
from colsift.operators.selector import StepwiseSelector
from colsift.plans import reuse
from colsift.plans.selection import SegmentSelection, variable_selection_run
from colsift.sources.config import SegmentRule
from test_logistic import numpy_fit

CANDIDATES = ["a", "b", "c"]
PANEL = ("loannumber bigint, observation_dt date, load_ts timestamp, kind string, closed_flag int, "
         "loanlevel_score double, a double, b double, c int")
TRAIN, TEST = (dt.date(2021, 1, 1), dt.date(2021, 12, 31)), (dt.date(2022, 1, 1), dt.date(2022, 6, 30))


def day(quarters):
    return dt.date(2021 + quarters // 4, 3 * (quarters % 4) + 2, 3)


@pytest.fixture(scope="module")
def tables(spark):
    """Eight quarters of invented loans, of which the last has few labels."""
    rng = np.random.default_rng(12)
    rows = []
    for k in range(2400):
        q, (a, b), c = k % 8, rng.normal(size=2), int(rng.integers(0, 2))
        chance = 1 / (1 + math.exp(-(0.2 + (1.5 - 0.3 * q) * a + 0.2 * q * b)))
        label = None if q == 7 and k % 3 else int(rng.random() < chance)
        date = day(q)
        rows.append((k % 900, date, dt.datetime(date.year, date.month, 4), "xy"[k % 5 == 0], label, float(rng.random()),
                     None if k % 49 == 0 else float(a), math.nan if k % 71 == 0 else float(b), c))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    save = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    save(rows, PANEL, "loan_observations")
    save([("X", "kind = 'x'", 1, None), ("ALL", "kind IN ('x', 'y')", 1, None), ("NONE", "kind = 'z'", 1, None)],
         "segment_name string, predicate string, is_active int, note string", "segment_rules")
    save([("r", "X", *TRAIN, *TEST, None, None, CANDIDATES, [], None, 1, 3, 0.0005, False),
          ("all", "ALL", *TRAIN, *TEST, dt.date(2022, 7, 1), dt.date(2022, 9, 30), ["b", "a"], [], ["b"], 1, 3, 0.0005, False)],
         "run_name string, segment_name string, train_start date, train_end date, test_start date, test_end date, "
         "backtest_start date, backtest_end date, candidates array<string>, pinned array<string>, initial array<string>, "
         "seed bigint, patience int, min_improvement double, allow_overlap boolean", "selection_runs")
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    save([("X", 2, ["b"], old, None), ("X", 1, ["c", "a", "c"], new, None), ("ALL", 1, ["A"], new, None)],
         "segment_name string, model_version int, features array<string>, approved_ts timestamp, approved_by string",
         "model_registry")
    return folder, rows


def complete(rows, columns=CANDIDATES, kinds="x"):
    place = {"loanlevel_score": 5, "a": 6, "b": 7, "c": 8}
    return [r for r in rows if r[3] in kinds and r[4] is not None
            and all(r[place[c]] is not None and math.isfinite(r[place[c]]) for c in columns)]


def brier(train, judged, columns):
    at = [("a", "b", "c").index(c) + 6 for c in columns]
    x, y = (lambda part: np.array([[r[k] for k in at] for r in part], dtype=float).reshape(len(part), len(at))), (
        lambda part: np.array([r[4] for r in part], dtype=float))
    w = numpy_fit(x(train), y(train))
    return np.mean((1 / (1 + np.exp(-(w[0] + x(judged) @ w[1:]))) - y(judged)) ** 2)


def within(rows, period):
    return [r for r in rows if period[0] <= r[1] <= period[1]]


def test_a_saved_selection_scores_like_the_fitted_one(spark, tables):
    folder, rows = tables
    df = spark.read.parquet(f"{folder}/loan_observations.parquet").where("kind = 'x'")
    parts = df.where(F.col("observation_dt") <= TEST[1]).withColumn("validation", F.col("observation_dt") >= TEST[0])
    selector = StepwiseSelector(inputCols=CANDIDATES, labelCol="closed_flag", seed=1)
    first = VectorSlicer(inputCol="features", outputCol="first", indices=[0])
    fitted = Pipeline(stages=[selector, first]).fit(parts)
    trace = [(r.step, r.features, r.n_features, r.score) for r in variable_selection_run(spark, folder, "r").collect()]
    for got, want in zip(fitted.stages[0].trace_rows(), trace, strict=True):
        assert tuple(got[:3]) == want[:3] and got[3] == pytest.approx(want[3], abs=1e-12)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    fitted.write().save(path)
    loaded = PipelineModel.load(path)
    kept = loaded.stages[0].getInputCols()
    assert kept == trace[-1][1] and loaded.stages[0].trace_rows() == fitted.stages[0].trace_rows()
    both = fitted.transform(df).select("loannumber", "load_ts", F.col("probability").alias("one")).collect()
    bare = loaded.transform(df.select("loannumber", "load_ts", *kept)).collect()
    assert sorted((r.loannumber, r.load_ts, r.one or -1) for r in both) == sorted(
        (r.loannumber, r.load_ts, r.probability or -1) for r in bare)
    assert any(r.probability is None for r in bare) and all(len(r["first"]) == 1 for r in bare)
    later = reuse.save_and_apply_selection(spark, folder, "r").collect()
    usable = [r for r in rows if r[3] == "x" and r[1] > TEST[1]
              and all(math.isfinite(math.nan if r[6 + CANDIDATES.index(c)] is None else r[6 + CANDIDATES.index(c)]) for c in kept)]
    assert len(later) == len(usable) and all(0 < r.probability < 1 for r in later)


def test_a_selector_without_usable_rows_says_so(spark, tables):
    df = spark.read.parquet(f"{tables[0]}/loan_observations.parquet").withColumn("validation", F.lit(True))
    selector = StepwiseSelector(inputCols=["a"], labelCol="closed_flag")
    with pytest.raises(ValueError, match="training rows"):
        selector.fit(df)
    with pytest.raises(ValueError, match="unknown"):
        selector.fit(df.drop("a"))


def test_quarters_replayed_together_match_separate_runs(spark, tables):
    folder, rows = tables
    got = {r.quarter_start: r for r in reuse.walk_forward_selection(spark, folder, "r").collect()}
    assert sorted(got) == [dt.date(2022, 4, 1), dt.date(2022, 7, 1), dt.date(2022, 10, 1)]
    by_quarter = defaultdict(list)
    for r in complete(rows):
        by_quarter[(r[1].year - 2021) * 4 + (r[1].month - 1) // 3].append(r)
    first = got[dt.date(2022, 4, 1)].features
    for q in (5, 6, 7):
        r = got[dt.date(2022, 3 * (q - 4) + 1, 1)]
        train = sum((by_quarter[q - back] for back in (5, 4, 3, 2)), [])
        parts = spark.createDataFrame([(*x, False) for x in train] + [(*x, True) for x in by_quarter[q - 1]],
                                      PANEL + ", validation boolean")
        alone = StepwiseSelector(inputCols=CANDIDATES, labelCol="closed_flag", seed=1).fit(parts)
        assert r.features == alone.getInputCols() and r.n_rows == len(by_quarter[q])
        assert r.brier_new == pytest.approx(brier(train, by_quarter[q], r.features), abs=1e-10)
        assert r.brier_kept == pytest.approx(brier(train, by_quarter[q], first), abs=1e-10)


def test_open_loans_are_counted_once_and_scored_by_segment(spark):
    early, late = dt.datetime(2022, 1, 2), dt.datetime(2022, 1, 3)
    d1, d2 = dt.date(2022, 1, 1), dt.date(2022, 1, 2)
    row = lambda loan, date, load, label, a, kind="x": (loan, date, load, kind, label, 0.5, a, 0.0, 1)
    rows = [row(1, d1, early, None, 9.0), row(1, d2, early, 1, 9.0),                  # closed later
            row(2, d2, early, 0, 1.0), row(2, d2, late, None, 1.0), row(2, d2, late, None, 1.0),   # an exact repeat
            row(3, d2, late, None, 2.0), row(3, d2, late, None, 3.0), row(3, d2, late, 1, 4.0),    # other ties stay
            row(4, d1, early, None, None), row(5, d1, early, None, 0.0, "y")]
    df = spark.createDataFrame(rows, PANEL)
    result = SearchResult(SearchSettings(("a",)), [TraceRow(0, frozenset({0}), 0.1)])
    fit = FitResult(None, 9, 4, None, -1.0, [0.5], True, 1)
    segments = [SegmentSelection(SegmentRule("X", "kind = 'x'"), result, fit), SegmentSelection(SegmentRule("ALL", "true"), result, fit),
                SegmentSelection(SegmentRule("BAD", "no_column = 1"), error="no rows"),
                SegmentSelection(SegmentRule("Y", "kind = 'y'"), error="no rows")]
    got = {r.segment_name: r for r in reuse.closing_forecast(reuse.latest_open_rows(df), segments).collect()}
    chance = lambda *values: sum(1 / (1 + math.exp(1 - a / 2)) for a in values)
    assert [(r.n_open, r.n_scored) for r in got.values()] == [(4, 3), (5, 4), (0, 0), (1, 0)]
    assert got["X"].expected_closings == pytest.approx(chance(1, 2, 3)) and got["X"].expected_rate == pytest.approx(chance(1, 2, 3) / 3)
    assert got["ALL"].expected_closings == pytest.approx(chance(0, 1, 2, 3))
    assert got["Y"].expected_closings is got["Y"].expected_rate is None


def test_partner_features_are_judged_on_the_rows_that_have_them(spark, tables):
    folder, rows = tables
    rng = np.random.default_rng(13)
    side = {}
    for r in rows[::2]:
        side[r[0], r[1]] = [round(float(rng.normal()), 3)] * (1 + r[0] % 3) + [0.5] * (r[0] % 2)
    lines = [(str(loan), f"{day.month}-{day.day}-{day.year}", str(v), None, None, None) for (loan, day), vs in side.items() for v in vs]
    spark.createDataFrame(lines, "loannumber string, observation_dt string, rate_lock_spread string, market_rate_ratio string, "
                          "partner_referral string, source_note string").write.parquet(f"{folder}/feature_extract_csv.parquet")
    spark.createDataFrame([(k, "b", json.dumps({"loannumber": int(x[0]), "observation_dt": x[1], "benefit_amount": float(x[2])}))
                           for k, x in enumerate(lines)], "line_id bigint, batch_name string, line string").write.parquet(
        f"{folder}/feature_extract_json.parquet")
    got = {(r.feature, r.segment_name): r for r in reuse.new_feature_gain_by_segment(spark, folder, "r").collect()}
    assert len(got) == 9
    for segment, kinds in (("X", "x"), ("ALL", "xy")):
        joined = [(*r, v) for r in complete(rows, kinds=kinds) for v in side.get((r[0], r[1]), ())]
        train, test = within(joined, TRAIN), within(joined, TEST)
        fit = lambda at: numpy_fit(np.array([[r[k] for k in at] for r in train], dtype=float), np.array([r[4] for r in train]))
        score = lambda at, w: np.mean([(1 / (1 + math.exp(-(w[0] + sum(c * r[k] for c, k in zip(w[1:], at))))) - r[4]) ** 2 for r in test])
        for feature in ("rate_lock_spread", "benefit_amount"):
            r = got[feature, segment]
            assert (r.n_train, r.n_test) == (len(train), len(test))
            assert r.score_without == pytest.approx(score((6, 7, 8), fit((6, 7, 8))), abs=1e-10)
            assert r.score_with == pytest.approx(score((6, 7, 8, 9), fit((6, 7, 8, 9))), abs=1e-10)
    assert tuple(got["market_rate_ratio", "ALL"])[2:] == (0, 0, None, None)
    assert tuple(got["benefit_amount", "NONE"])[2:] == (0, 0, None, None)


def test_models_are_compared_on_equal_rows(spark, tables):
    folder, rows = tables
    got = {(r.run_name, r.model): r for r in reuse.compare_with_models_in_use(spark, folder).collect()}
    selected = variable_selection_run(spark, folder, "r").orderBy(F.desc("step")).first().features
    own = complete(rows, [*CANDIDATES, "loanlevel_score"])
    train, test = within(own, TRAIN), within(own, TEST)
    assert {r.n_rows for (run, _), r in got.items() if run == "r"} == {len(test)} and got["r", "in_use"].period == "test"
    assert got["r", "selected"].brier == pytest.approx(brier(train, test, selected), abs=1e-10)
    assert got["r", "approved"].brier == pytest.approx(brier(train, test, ["a", "c"]), abs=1e-10)
    assert got["r", "in_use"].brier == pytest.approx(np.mean([(r[5] - r[4]) ** 2 for r in test]), abs=1e-12)
    # The approved model of the other run names a column in the wrong case.
    judged = within(complete(rows, ["a", "b", "loanlevel_score"], "xy"), (dt.date(2022, 7, 1), dt.date(2022, 9, 30)))
    assert tuple(got["all", "approved"])[2:] == ("backtest", len(judged), None)
    assert got["all", "selected"].n_rows == got["all", "in_use"].n_rows == len(judged)
