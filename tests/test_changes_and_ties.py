"""Refreshing staged tables, resuming searches, ties, separated fits and odd extract lines."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from colsift.operators.logistic import BatchLogistic, FitTask, model_rows
from colsift.operators.metrics import rank_auc
from colsift.plans import models, reports, scans, selection
from colsift.sources.config import load_run
from colsift.sources.snapshots import StagedTable, get_as_of, refresh_partitions, set_as_of

DAYS = [dt.date(2021, 1, d) for d in range(1, 5)]


@pytest.fixture
def own_data(sf0001):
    """A copy of the small tables that a test may change."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("loan_observations", "segment_rules", "selection_runs"):
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_refresh_keeps_other_partitions_in_static_overwrite_mode(spark):
    rows = spark.createDataFrame([(k, d) for d in DAYS for k in range(3)], "k int, observation_dt date")
    name = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(name)
    spark.conf.set(name, "static")
    try:
        with StagedTable(spark, rows, "static") as table:
            now = rows.union(spark.createDataFrame([(9, DAYS[0])], rows.schema))
            changed = spark.createDataFrame([(DAYS[0],)], "observation_dt date")
            for _ in range(2):
                refresh_partitions(spark, table.name, now, changed)
                counts = {r.observation_dt: r["count"] for r in table.read().groupBy("observation_dt").count().collect()}
                assert counts == {DAYS[0]: 4, DAYS[1]: 3, DAYS[2]: 3, DAYS[3]: 3}
            assert spark.conf.get(name) == "static"
    finally:
        spark.conf.set(name, before)


def test_the_load_time_a_table_holds_is_read_back(spark):
    rows = spark.createDataFrame([(1, DAYS[0])], "k int, observation_dt date")
    with StagedTable(spark, rows, "mark") as table:
        assert get_as_of(spark, table.name) is None
        at = dt.datetime(2023, 6, 30, 5, tzinfo=dt.timezone(dt.timedelta(hours=2)))
        set_as_of(spark, table.name, at)
        assert get_as_of(spark, table.name) == at


def test_second_refresh_of_a_run_changes_nothing(spark, sf0001):
    early = scans.panel(spark, sf0001).where("load_ts <= timestamp'2022-06-30'")
    tables = scans.stage_run(spark, sf0001, "conf30_short", source=early)
    try:
        assert sum(scans.refresh_run_snapshots(spark, sf0001, "conf30_short", tables).values()) > 0
        assert sum(scans.refresh_run_snapshots(spark, sf0001, "conf30_short", tables).values()) == 0
    finally:
        for table in tables.values():
            table.release()


def test_changed_rule_or_panel_starts_a_fresh_search(spark, own_data, monkeypatch):
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    run = load_run(spark, own_data, "conf30_short")
    folder = lambda: selection.state_folder(spark, own_data, run, "brier")
    first = folder()
    assert folder() == first
    rules = spark.read.parquet(f"{own_data}/segment_rules.parquet").toPandas()
    rules["predicate"] = rules["predicate"] + " AND dti > 1"
    rules.to_parquet(f"{own_data}/segment_rules.parquet")
    second = folder()
    assert second != first
    panel = spark.read.parquet(f"{own_data}/loan_observations.parquet").toPandas().iloc[1:]
    panel.to_parquet(f"{own_data}/loan_observations.parquet", coerce_timestamps="us")
    spark.catalog.refreshByPath(own_data)
    assert folder() not in (first, second)


def test_a_stop_while_publishing_leaves_one_version(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = selection.SearchState(spark, f"{root}/state")
    trace = spark.createDataFrame([("r", 0)], "run_name string, step int")

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(selection, "write_results_json", stopped)
        with pytest.raises(KeyboardInterrupt):
            state.publish_once(trace, root, "r")
    assert [state.publish_once(trace, root, "r") for _ in range(3)] == [1, 1, 1]
    assert [d for d in os.listdir(f"{root}/r") if d.startswith("version=")] == ["version=1"]


def test_scores_that_differ_by_rounding_keep_their_order():
    assert models.ranks([0.2, 0.1 + 6e-17, 0.1, None, 0.05]) == [4, 2, 3, 5, 1]


def test_one_and_many_partitions_fit_alike_and_separated_fits_end(spark):
    rng = np.random.default_rng(3)
    x, noise = rng.normal(size=400), rng.normal(size=400)
    rows = [(0, 3, float(a > 0), float(a), float(b)) for a, b in zip(x, noise)]
    rows += [(1, 3, float(a + b > 0), float(a), float(b * b)) for a, b in zip(x, noise)]
    df = spark.createDataFrame(rows, "g int, r int, y double, a double, b double")
    df = model_rows(df, ["a", "b"], [F.when(F.col("g") == g, F.col("r")) for g in (0, 1)], "y")
    tasks = [FitTask(0, (0,)), FitTask(0, (1,)), FitTask(1, (0,)), FitTask(1, (0, 1))]
    one, many = ([r for r in BatchLogistic(df.repartition(n).cache(), ["a", "b"], n_groups=2).fit(tasks)] for n in (1, 40))
    for p, q in zip(one, many):
        assert p.converged and q.converged and abs(p.brier(1) - q.brier(1)) < 1e-9
    assert one[0].brier(1) < 1e-9


def test_auc_of_few_rows(spark):
    df = spark.range(4).select((F.col("id") / 4).alias("probability"), (F.col("id") % 2).alias("closed_flag"))
    # Positives at 0.25 and 0.75, negatives at 0 and 0.5: three of the four pairs are in order.
    assert rank_auc(df).first().auc == 0.75


def test_mean_squared_error_as_evaluator_gives_the_usual_search(spark, sf0001):
    mse = RegressionEvaluator(labelCol="label", predictionCol="probability", metricName="mse")
    want = selection.variable_selection_run(spark, sf0001).collect()
    got = selection.search_with_evaluator(spark, sf0001, evaluator=mse).collect()
    assert [(r.step, r.features) for r in got] == [(r.step, r.features) for r in want]
    assert all(abs(a.score - b.score) < 1e-9 for a, b in zip(got, want))


def test_models_ranked_together_and_one_by_one_give_the_same_search(spark, sf0001):
    got = selection.search_with_evaluator(spark, sf0001).collect()
    want = selection.search_with_evaluator(spark, sf0001, evaluator=BinaryClassificationEvaluator(numBins=0)).collect()
    assert [(r.step, r.features) for r in got] == [(r.step, r.features) for r in want]
    assert all(abs(a.score - b.score) < 1e-12 for a, b in zip(got, want))


def test_half_set_backtest_and_unusable_rule_are_reported(spark, own_data, sf0001):
    name = "feature_extract_csv.parquet"
    shutil.copyfile(os.path.join(sf0001, name), os.path.join(own_data, name))
    runs = spark.read.parquet(f"{own_data}/selection_runs.parquet").toPandas()
    runs = runs[runs["run_name"] == "conf30_short"]
    runs["backtest_start"], runs["backtest_end"] = dt.date(2023, 7, 1), None
    runs.to_parquet(f"{own_data}/selection_runs.parquet")
    rules = spark.read.parquet(f"{own_data}/segment_rules.parquet").toPandas()
    rules["predicate"] = "no_such_column = 1"
    rules.to_parquet(f"{own_data}/segment_rules.parquet")
    spark.catalog.refreshByPath(own_data)
    got = {r.problem for r in reports.validate_run_settings(spark, own_data).collect()}
    assert got == {"bad_period:backtest", "empty_train", "empty_test"}
