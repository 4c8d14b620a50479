"""Skew-aware join and rank metrics against brute-force versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from colsift.operators.joins import inner_join
from colsift.operators.metrics import auc_by_model, calibration_bands, rank_auc


def test_join_pairs_every_row_of_a_heavy_key(spark):
    left = [(1, 1, i) for i in range(300)] + [(k, 1, k) for k in range(2, 40)] + [(5, 1, 5)]
    right = [(1, 1, "a"), (1, 1, "b"), (5, 1, "c"), (99, 1, "z")]
    ldf = spark.createDataFrame(left, "k bigint, d int, v int")
    rdf = spark.createDataFrame(right, "k bigint, d int, w string")
    got = sorted(tuple(r) for r in inner_join(ldf, rdf, ["k", "d"]).collect())
    want = sorted((lk, ld, lv, rw) for (lk, ld, lv), (rk, rd, rw) in itertools.product(left, right)
                  if (lk, ld) == (rk, rd))
    assert got == want
    assert len(got) == 300 * 2 + 2 * 1


def test_rank_auc_matches_pair_count(spark):
    rng = np.random.default_rng(5)
    p = np.round(rng.random(400), 2)          # many ties
    y = (rng.random(400) < p).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(p, y)], "probability double, closed_flag int")
    got = rank_auc(df, range_rows=20).first()
    pos, neg = p[y == 1], p[y == 0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    assert got.n_pos == len(pos) and got.n_neg == len(neg)
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_rank_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(0.3, 1), (0.6, 1)], "probability double, closed_flag int")
    assert rank_auc(df).first().auc is None


def test_models_ranked_together_match_pair_counts(spark):
    random = np.random.default_rng(8)
    rows = [(m, float(random.integers(0, 50)) / 50, int(random.integers(0, 2))) for m in (0, 1) for _ in range(400)]
    df = spark.createDataFrame([*rows, (2, 0.5, 1)], "model int, rawPrediction double, label int")
    got = {r.model: r.auc for r in auc_by_model(df).collect()}
    for model in (0, 1):
        pos, neg = ([s for m, s, y in rows if m == model and y == label] for label in (1, 0))
        won = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
        assert abs(got[model] - won / (len(pos) * len(neg))) < 1e-12
    assert got[2] is None and len(got) == 3


def test_calibration_bands_put_one_in_the_top_band(spark):
    df = spark.createDataFrame([(1.0, 1), (0.95, 0), (0.05, 0)], "probability double, closed_flag int")
    got = {r.band: (r.n_rows, r.closed_rate) for r in calibration_bands(df).collect()}
    assert got == {9: (2, 0.5), 0: (1, 0.0)}


def test_scores_are_ranked_without_a_shuffle_of_single_rows(spark):
    """Tasks exchange lists of scores, so few rows are shuffled however many are ranked."""
    rows = spark.range(0, 40_000, 1, 4).selectExpr(
        "cast(id % 2 as int) model", "pmod(hash(id), 9973) / 9973 rawPrediction", "cast(pmod(hash(id, 1), 3) = 0 as int) label")
    got = {r.model: r.auc for r in auc_by_model(rows).collect()}
    for model in (0, 1):
        alone = rank_auc(rows.where(F.col("model") == model), "rawPrediction", "label", range_rows=1000).first().auc
        assert abs(got[model] - alone) < 1e-12
    plan = auc_by_model(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "scores" in plan
