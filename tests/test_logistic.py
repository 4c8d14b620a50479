"""Batched Newton fits against a plain NumPy Newton fit on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from colsift.operators.logistic import BLOCK_COL, BatchLogistic, FitTask, model_rows, packed_rows, probability, roles_in, unpacked
from pyspark.sql import functions as F


def numpy_fit(x, y):
    a = np.column_stack([np.ones(len(y)), x])
    w = np.zeros(a.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ w))
        step = np.linalg.lstsq(a.T @ (a * (p * (1 - p))[:, None]), a.T @ (y - p), rcond=None)[0]
        w += step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w


def in_groups(roles, groups=2):
    """Period bits for rows that belong to the one group in column ``g``."""
    return [F.when(F.col("g") == g, F.col(roles)) for g in range(groups)]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    n = 3000
    x1, x2, x3 = rng.normal(50, 10, n), rng.normal(0, 1, n), rng.integers(0, 2, n)
    eta = -2 + 0.04 * x1 - 0.7 * x2 + 0.8 * x3
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    grp = (np.arange(n) % 3 == 0).astype(int)         # two groups
    roles = np.where(np.arange(n) % 5 < 3, 1, 2)        # train 60%, test 40%
    roles[::17] = 3                                     # some rows in both periods
    pdf = [(int(g), int(r), int(t), float(a), float(b), int(c), 7.0, float(a))
           for g, r, t, a, b, c in zip(grp, roles, y, x1, x2, x3)]
    df = spark.createDataFrame(pdf, "g int, roles int, y int, x1 double, x2 double, x3 int, "
                                    "const double, dup double")
    data = model_rows(df, ["x1", "x2", "x3", "const", "dup"], in_groups("roles"), "y").cache()
    return data, np.array(pdf, dtype=float)


def test_matches_numpy_per_group_and_subset(rows):
    data, arr = rows
    batch = BatchLogistic(data, ["x1", "x2", "x3", "const", "dup"], n_groups=2)
    tasks = [FitTask(g, cols) for g in (0, 1) for cols in [(), (0,), (0, 1, 2), (1, 2)]]
    results = batch.fit(tasks)
    for task, res in zip(tasks, results):
        sel = arr[:, 0] == task.group
        train = sel & ((arr[:, 1].astype(int) & 1) > 0)
        test = sel & ((arr[:, 1].astype(int) & 2) > 0)
        xcols = [3 + c for c in task.cols]
        w = numpy_fit(arr[train][:, xcols], arr[train][:, 2])
        p = 1 / (1 + np.exp(-(w[0] + arr[test][:, xcols] @ w[1:])))
        brier = np.mean((p - arr[test][:, 2]) ** 2)
        assert res.converged
        assert res.brier(1) == pytest.approx(brier, abs=1e-11)
        assert res.intercept == pytest.approx(w[0], rel=1e-7, abs=1e-9)
        assert np.allclose(res.coefficients, w[1:], rtol=1e-7, atol=1e-9)
        assert res.period_n[1] == int(test.sum())


def test_constant_and_duplicate_columns_do_not_change_the_fit(rows):
    data, _ = rows
    batch = BatchLogistic(data, ["x1", "x2", "x3", "const", "dup"], n_groups=2)
    base, with_const, with_dup = batch.fit([FitTask(0, (0, 1)), FitTask(0, (0, 1, 3)),
                                            FitTask(0, (0, 1, 4))])
    assert with_const.coefficients[2] == 0.0
    assert with_const.brier(1) == pytest.approx(base.brier(1), abs=1e-12)
    assert with_dup.brier(1) == pytest.approx(base.brier(1), abs=1e-10)


def test_probability_expression_matches_fit(rows, spark):
    data, _ = rows
    batch = BatchLogistic(data, ["x1", "x2", "x3", "const", "dup"], n_groups=2)
    res = batch.fit([FitTask(0, (0, 1, 2))])[0]
    scored = (data.where(roles_in(0) % 4 >= 2)
                  .select(((probability(res.intercept, res.coefficients, ["x1", "x2", "x3"]) - F.col("_y")) ** 2)
                          .alias("se")).agg(F.avg("se")).first()[0])
    assert scored == pytest.approx(res.brier(1), abs=1e-12)


def test_one_class_group_gives_no_model(spark):
    df = spark.createDataFrame([(0, 1, 1.0, float(i)) for i in range(10)], "g int, r int, y double, x double")
    data = model_rows(df, ["x"], in_groups("r"), "y")
    res = BatchLogistic(data, ["x"], n_groups=2).fit([FitTask(0, (0,))])[0]
    assert not res.ok and res.brier(1) is None


def test_start_far_from_the_solution_does_not_lead_the_fit_astray(rows):
    data, _ = rows
    batch = BatchLogistic(data, ["x1", "x2", "x3", "const", "dup"], n_groups=2)
    plain, far = batch.fit([FitTask(0, (0, 1)), FitTask(0, (0, 1), start=(900.0, -400.0, 700.0))])
    assert far.converged and far.iterations < 15
    assert far.brier(1) == pytest.approx(plain.brier(1), abs=1e-10)


def test_separated_fit_ends_with_certain_predictions(spark):
    """``x = 1`` only with label 1, so its coefficient has no finite estimate."""
    rows = [(3, float(i % 3 == 0 or i % 10 == 0), float(i % 10 == 0)) for i in range(300)]
    data = model_rows(spark.createDataFrame(rows, "r int, y double, x double"), ["x"], F.col("r"), label_col="y")
    res = BatchLogistic(data.cache(), ["x"]).fit([FitTask(0, (0,))])[0]
    others = [y for _, y, x in rows if not x]
    share = sum(others) / len(others)
    assert res.converged and res.iterations < 20
    assert res.brier(1) == pytest.approx(share * (1 - share) * len(others) / len(rows), abs=1e-10)


def test_rows_shared_by_many_groups_fit_like_copies(spark):
    """Thirty overlapping groups need two columns of period bits."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 2))
    y = (rng.random(1500) < 1 / (1 + np.exp(-x[:, 0]))).astype(int)
    df = spark.createDataFrame([(k, int(t), float(a), float(b)) for k, (t, (a, b)) in enumerate(zip(y, x))],
                               "k int, y int, a double, b double")
    # Group g trains on the rows whose number leaves g or more, and is scored on the others.
    roles = [F.when(F.col("k") % 31 >= g, 1).otherwise(2) for g in range(30)]
    shared = BatchLogistic(model_rows(df, ["a", "b"], roles, "y").cache(), ["a", "b"], n_groups=30)
    results = shared.fit([FitTask(g, (0, 1)) for g in range(1, 30)])
    k = np.arange(1500) % 31
    for g, res in zip(range(1, 30), results):
        w = numpy_fit(x[k >= g], y[k >= g])
        p = 1 / (1 + np.exp(-(w[0] + x[k < g] @ w[1:])))
        assert res.period_n[:2] == [int((k >= g).sum()), int((k < g).sum())]
        assert res.brier(1) == pytest.approx(np.mean((p - y[k < g]) ** 2), abs=1e-10)


def test_weights_count_as_copies(spark):
    rng = np.random.default_rng(9)
    rows = [(1 + k % 2, float(rng.random() < 0.4), float(rng.normal()), int(rng.integers(0, 4))) for k in range(800)]
    df = spark.createDataFrame(rows, "r int, y double, x double, n int")
    copies = df.withColumn("copy", F.explode(F.expr("IF(n > 0, sequence(1, n), array())")))
    weighted = model_rows(df, ["x"], F.col("r"), "y", weight=F.col("n")).cache()
    one, other = (BatchLogistic(d, ["x"]).fit([FitTask(0, (0,))])[0]
                  for d in (weighted, model_rows(copies, ["x"], F.col("r"), "y").cache()))
    assert (one.n_train, one.period_n) == (other.n_train, other.period_n)
    assert one.intercept == pytest.approx(other.intercept, abs=1e-9) and one.brier(1) == pytest.approx(other.brier(1), abs=1e-12)


def test_blocks_keep_values_exactly_in_few_bytes(spark):
    """Each pass reads the blocks, so their size decides its time."""
    n = 20_000
    df = spark.range(n).select(F.lit(1).alias("r"), (F.col("id") % 2).alias("y"), (F.col("id") % 3).alias("flag"),
                               F.when(F.col("id") != 5, F.col("id") / 7).alias("exact"), (F.col("id") + 0.5).alias("short"))
    names = ["flag", "exact", "short"]
    blocks = packed_rows(model_rows(df.coalesce(1), names, F.col("r"), "y"), names).select(BLOCK_COL).toArrow()
    # Bits and the exact column take 8 bytes, the short one 4, label and flag 1 each.
    assert sum(len(b.as_py()) for b in blocks.column(0)) < 24 * n
    _, y, flag, exact, short = (np.concatenate(c) for c in zip(*unpacked(blocks.to_batches())))
    ids = np.arange(n)
    assert np.array_equal(y, ids % 2) and np.array_equal(flag, ids % 3) and np.array_equal(short, ids + 0.5)
    assert np.isnan(exact[5]) and np.array_equal(np.delete(exact, 5), np.delete(ids / 7, 5))


def test_models_near_a_fitted_one_start_close_to_their_optimum(rows):
    batch = BatchLogistic(rows[0], ["x1", "x2", "x3", "const", "dup"], n_groups=2)
    base = batch.fit([FitTask(0, (0, 1))])[0]
    near, passes = [(0, 1, 2), (1,)], batch.passes
    starts = batch.near_starts([(base, cols) for cols in near])
    assert batch.passes == passes + 1
    for start, fit in zip(starts, batch.fit([FitTask(0, cols) for cols in near])):
        assert np.max(np.abs(np.array(start) - fit.coef_std)) < 0.05


def test_last_passes_of_a_fit_take_the_earlier_hessian(rows, monkeypatch):
    wanted, evaluate = [], BatchLogistic._evaluate

    def noted(self, tasks):
        wanted.append(tasks[0][3])
        return evaluate(self, tasks)

    monkeypatch.setattr(BatchLogistic, "_evaluate", noted)
    assert BatchLogistic(rows[0], ["x1", "x2", "x3", "const", "dup"], n_groups=2).fit([FitTask(0, (0, 1, 2))])[0].converged
    assert wanted[0] and not wanted[-1]
