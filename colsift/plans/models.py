"""Model jobs on the standard setup: fit, predict, evaluate, score subsets.

The standard setup is the standard segment's rows with a 0/1 label and
every candidate of the standard run finite, cut into the standard train and
test periods.  Fits are unpenalized maximum-likelihood logistic regressions
with an intercept, made by ``BatchLogistic``; predictions are built-in
expressions on raw column values, so scoring stays in generated JVM code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsift.functions.columns import all_finite, is_binary_label, month_start
from colsift.operators.logistic import FitResult, FitTask, probability
from colsift.operators.metrics import brier_term, calibration_bands, rank_auc
from colsift.operators.prepare import DATE_COL, ENTITY_COL, LABEL_COL, LOAD_TS_COL, in_period
from colsift.operators.scoring import TEST, TRAIN
from colsift.operators.search import SearchSettings, neighbours
from colsift.plans.prepared import (
    STANDARD_FEATURES, STANDARD_SEGMENT, STANDARD_TEST, STANDARD_TRAIN, _rule, complete_rows,
    panel, run_data, segment_data, standard_candidates, standard_data)
from colsift.sources.config import load_run
from colsift.sources.snapshots import write_partitioned

KEYS3 = (ENTITY_COL, DATE_COL, LOAD_TS_COL)
DEFAULT_ASSEMBLE = ("creditscore", "dti", "ltv", "interestrate")
EXHAUSTIVE_CANDIDATES = ("creditscore", "dti", "ltv", "interestrate", "retentionclient",
                         "ispurchaseloan")


def _standard_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    cands = standard_candidates(spark, data_dir)
    rule = _rule(spark, data_dir, STANDARD_SEGMENT)
    return complete_rows(panel(spark, data_dir), rule, cands,
                         {"train": STANDARD_TRAIN, "test": STANDARD_TEST})


def _check_features(features: Sequence[str], candidates: Sequence[str]) -> tuple[int, ...]:
    bad = [f for f in features if f not in candidates]
    if bad:
        raise ValueError(f"features that are not standard candidates: {bad}")
    return tuple(candidates.index(f) for f in features)


def fit_standard(spark: SparkSession, data_dir: str,
                 features: Sequence[str] = STANDARD_FEATURES) -> tuple[FitResult, list[str]]:
    """Fit one model on the standard train rows; coefficients in ``features`` order."""
    with standard_data(spark, data_dir) as data:
        idx = _check_features(features, data.candidates)
        res = data.batch().fit([FitTask(0, tuple(sorted(idx)))])[0]
    if not res.ok:
        raise ValueError("the standard train set is empty or has one label class")
    order = sorted(idx)
    coef = dict(zip(order, res.coefficients))
    res.coefficients = [float(coef[i]) for i in idx]
    return res, list(features)


def assemble_features(spark: SparkSession, data_dir: str,
                      features: Sequence[str] = DEFAULT_ASSEMBLE) -> DataFrame:
    """Train rows with the listed columns packed as one double array, in list order."""
    rows = _standard_prepared(spark, data_dir).where(in_period(STANDARD_TRAIN))
    return rows.select(*KEYS3, F.array(*[F.col(f).cast("double") for f in features]).alias("features"))


def fit_logistic(spark: SparkSession, data_dir: str,
                 features: Sequence[str] = STANDARD_FEATURES) -> DataFrame:
    """Coefficients of the standard model: 'intercept' then each feature."""
    res, names = fit_standard(spark, data_dir, features)
    rows = [("intercept", res.intercept)] + list(zip(names, res.coefficients))
    return spark.createDataFrame(rows, "term string, coefficient double")


def predict_holdout(spark: SparkSession, data_dir: str,
                    features: Sequence[str] = STANDARD_FEATURES) -> DataFrame:
    """Each standard test row's fitted probability of closing."""
    res, names = fit_standard(spark, data_dir, features)
    test = _standard_prepared(spark, data_dir).where(in_period(STANDARD_TEST))
    return test.select(*KEYS3, LABEL_COL,
                       probability(res.intercept, res.coefficients, names).alias("probability"))


def evaluate_predictions(spark: SparkSession, data_dir: str,
                         features: Sequence[str] = STANDARD_FEATURES) -> DataFrame:
    """Test Brier score and log loss of the standard model, in one row.

    Both come from the fitting pass itself: the last Newton pass scores the
    test rows at the final coefficients.
    """
    res, _ = fit_standard(spark, data_dir, features)
    return spark.createDataFrame([(res.period_n[TEST], res.brier(TEST), res.log_loss(TEST))],
                                 "n_rows bigint, brier double, log_loss double")


def evaluate_auc(spark: SparkSession, data_dir: str,
                 features: Sequence[str] = STANDARD_FEATURES) -> DataFrame:
    """Exact area under the ROC curve of the standard model on the test rows."""
    return rank_auc(predict_holdout(spark, data_dir, features))


def calibration_by_decile(spark: SparkSession, data_dir: str,
                          features: Sequence[str] = STANDARD_FEATURES) -> DataFrame:
    """Predicted against observed closing rates in ten probability bands."""
    return calibration_bands(predict_holdout(spark, data_dir, features))


def score_drift_by_month(spark: SparkSession, data_dir: str,
                         features: Sequence[str] = STANDARD_FEATURES) -> DataFrame:
    """Monthly test Brier score of the standard model after its train period."""
    res, names = fit_standard(spark, data_dir, features)
    rule = _rule(spark, data_dir, STANDARD_SEGMENT)
    rows = (panel(spark, data_dir).where(F.expr(rule.predicate))
            .where(F.col(DATE_COL) > F.lit(STANDARD_TRAIN.end))
            .where(is_binary_label(LABEL_COL) & all_finite(names)))
    p = probability(res.intercept, res.coefficients, names)
    return (rows.groupBy(month_start(DATE_COL).alias("obs_month"))
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.avg(brier_term(p, F.col(LABEL_COL).cast("double"))).alias("brier")))


def scored_rows(spark: SparkSession, data_dir: str,
                features: Sequence[str] = STANDARD_FEATURES) -> DataFrame:
    """Every standard-segment row, labelled or not, with finite features, scored."""
    res, names = fit_standard(spark, data_dir, features)
    rule = _rule(spark, data_dir, STANDARD_SEGMENT)
    rows = panel(spark, data_dir).where(F.expr(rule.predicate)).where(all_finite(names))
    return rows.select(*KEYS3, probability(res.intercept, res.coefficients, names).alias("probability"))


def score_observations_with_model(spark: SparkSession, data_dir: str,
                                  table: str | None = None) -> DataFrame:
    """Publish the standard model's probabilities as a date-partitioned table."""
    from colsift.sources.snapshots import stage_database, unique_table_name
    name = table or f"{stage_database(spark)}.{unique_table_name('scored_observations')}"
    write_partitioned(scored_rows(spark, data_dir), name)
    return spark.table(name).select(*KEYS3, "probability")


def fit_logistic_by_segment(spark: SparkSession, data_dir: str,
                            features: Sequence[str] = STANDARD_FEATURES) -> DataFrame:
    """The standard model fitted in every active segment at once.

    All segments share each Newton pass; segments with no train rows or one
    label class give no rows.
    """
    cands = standard_candidates(spark, data_dir)
    data, rules = segment_data(spark, data_dir, cands,
                               {"train": STANDARD_TRAIN, "test": STANDARD_TEST}, stage=False)
    with data:
        idx = _check_features(features, cands)
        order = tuple(sorted(idx))
        results = data.batch().fit([FitTask(i, order) for i in range(len(rules))])
    rows = []
    for rule, res in zip(rules, results):
        if not res.ok:
            continue
        coef = dict(zip(order, res.coefficients))
        rows.append((rule.name, "intercept", res.intercept))
        rows += [(rule.name, cands[i], float(coef[i])) for i in idx]
    return spark.createDataFrame(rows, "segment_name string, term string, coefficient double")


def score_subset(spark: SparkSession, data_dir: str,
                 features: Sequence[str] = STANDARD_FEATURES) -> DataFrame:
    """Fit on train, Brier score on test, for one subset (empty: intercept only)."""
    with standard_data(spark, data_dir) as data:
        idx = _check_features(features, data.candidates)
        res = data.batch().fit([FitTask(0, tuple(sorted(idx)))])[0]
        n_train, _ = data.count(TRAIN)
        n_test, _ = data.count(TEST)
    return spark.createDataFrame([(list(features), len(features), n_train, n_test, res.brier(TEST))],
                                 "features array<string>, n_features int, n_train bigint, "
                                 "n_test bigint, score double")


def _score_many(data, subsets: Sequence[tuple[int, ...]], group: int = 0) -> list[float | None]:
    return [r.brier(TEST) for r in data.batch().fit([FitTask(group, tuple(sorted(s))) for s in subsets])]


def score_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty, each single candidate, and all candidates, scored in shared passes."""
    with standard_data(spark, data_dir) as data:
        d = len(data.candidates)
        subsets = [()] + [(i,) for i in range(d)] + [tuple(range(d))]
        scores = _score_many(data, subsets)
        cands = data.candidates
    rows = [(i, [cands[c] for c in s], sc) for i, (s, sc) in enumerate(zip(subsets, scores))]
    return spark.createDataFrame(rows, "subset_id int, features array<string>, score double")


def score_subsets_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The empty subset and each single candidate, scored in every active segment.

    Segments whose train or test set is empty or one-class get NULL scores.
    """
    cands = standard_candidates(spark, data_dir)
    data, rules = segment_data(spark, data_dir, cands,
                               {"train": STANDARD_TRAIN, "test": STANDARD_TEST}, stage=False)
    subsets = [()] + [(i,) for i in range(len(cands))]
    with data:
        usable = []
        for g in range(len(rules)):
            n_tr, pos = data.count(TRAIN, g)
            n_te, pos_te = data.count(TEST, g)
            if 0 < pos < n_tr and 0 < pos_te < n_te:
                usable.append(g)
        tasks = [FitTask(g, s) for g in usable for s in subsets]
        fits = dict(zip([(t.group, t.cols) for t in tasks], data.batch().fit(tasks))) if tasks else {}
    rows = []
    for g, rule in enumerate(rules):
        for s in subsets:
            res = fits.get((g, s))
            rows.append((rule.name, cands[s[0]] if s else None, res.brier(TEST) if res else None))
    return spark.createDataFrame(rows, "segment_name string, feature string, score double")


SCORE_TOLERANCE = SearchSettings.tie_tol


def ranks(scores: Sequence[float | None]) -> list[int]:
    """Ranks from 1, lowest score first.

    Scores within 1e-9 of the lowest left are equal and keep their order, so
    rounding noise cannot swap them.  Missing scores come last.
    """
    left = sorted((s, i) for i, s in enumerate(scores) if s is not None)
    order: list[int] = []
    while left:
        tied = [i for s, i in left if s <= left[0][0] + SCORE_TOLERANCE]
        order += sorted(tied)
        left = left[len(tied):]
    order += [i for i, s in enumerate(scores) if s is None]
    place = {i: r for r, i in enumerate(order, 1)}
    return [place[i] for i in range(len(scores))]


def univariate_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate alone against the intercept-only model, ranked by gain."""
    with standard_data(spark, data_dir) as data:
        d = len(data.candidates)
        scores = _score_many(data, [()] + [(i,) for i in range(d)])
        cands = data.candidates
    base = scores[0]
    gains = [(cands[i], scores[i + 1], None if scores[i + 1] is None else base - scores[i + 1], i)
             for i in range(d)]
    rank = ranks(scores[1:])
    return spark.createDataFrame([(c, s, g, rank[i]) for c, s, g, i in gains],
                                 "candidate string, score double, gain double, rank int")


def exhaustive_subset_scores(spark: SparkSession, data_dir: str,
                             candidates: Sequence[str] = EXHAUSTIVE_CANDIDATES) -> DataFrame:
    """Every subset of a short list scored in shared passes, with its rank."""
    with standard_data(spark, data_dir) as data:
        idx = _check_features(candidates, data.candidates)
        masks = list(range(1 << len(candidates)))
        subsets = [tuple(idx[i] for i in range(len(candidates)) if m >> i & 1) for m in masks]
        scores = _score_many(data, subsets)
    rank = ranks(scores)
    rows = [(m, [candidates[i] for i in range(len(candidates)) if m >> i & 1], scores[m], rank[m])
            for m in masks]
    return spark.createDataFrame(rows, "mask int, features array<string>, score double, rank int")


def rank_neighbours(spark: SparkSession, data_dir: str, run_name: str = "arm_warm") -> DataFrame:
    """Every one-toggle neighbour of a run's initial subset, scored and ranked."""
    run = load_run(spark, data_dir, run_name)
    settings = SearchSettings(tuple(run.candidates), tuple(run.pinned), run.initial)
    settings.validate()
    current = frozenset(run.candidates.index(n) for n in (run.initial or ()))
    with run_data(spark, data_dir, run, stage=False) as data:
        batch = data.batch()
        base = batch.fit([FitTask(0, tuple(sorted(current)))])[0]
        warm = tuple(base.coef_std) if base.ok else None
        nb = neighbours(settings, current)
        tasks = []
        for i, s in nb:
            cols = tuple(sorted(s))
            start = None
            if warm is not None:
                have = dict(zip(sorted(current), warm[1:]))
                start = tuple([warm[0]] + [have.get(c, 0.0) for c in cols])
            tasks.append(FitTask(0, cols, start))
        fits = batch.fit(tasks)
    cur = base.brier(TEST)
    scored = []
    for (i, s), res in zip(nb, fits):
        sc = res.brier(TEST)
        sc = sc if sc is not None and sc == sc and abs(sc) != float("inf") else None
        scored.append((run.candidates[i], "drop" if i in current else "add", sc,
                       None if sc is None or cur is None else sc - cur, i))
    rank = ranks([sc for _, _, sc, _, _ in scored])
    return spark.createDataFrame([(f, a, sc, dl, r) for (f, a, sc, dl, _), r in zip(scored, rank)],
                                 "feature string, action string, score double, delta double, rank int")
