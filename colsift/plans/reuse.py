"""Selections put to use: saved models, replays over past quarters, forecasts.

These jobs answer what comes after a selection: how to apply it to later rows,
whether selecting anew pays, and what the selected models say about open loans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from colsift.functions.columns import all_finite, is_finite
from colsift.operators.joins import inner_join
from colsift.operators.logistic import FitTask, column_brier, probability
from colsift.operators.prepare import (
    DATE_COL, ENTITY_COL, KEY_COLS, LABEL_COL, LOAD_TS_COL, complete_rows_condition, filter_segment, period_roles,
    predicate, split_periods, usable)
from colsift.operators.scoring import BACKTEST, ROLE_NAMES, TEST, TRAIN, SubsetScorer
from colsift.operators.search import run_searches
from colsift.operators.selector import StepwiseSelector
from colsift.plans.extracts import CSV_NUMERIC, clean_csv_extract, clean_json_extract
from colsift.plans.models import KEYS3
from colsift.plans.prepared import STANDARD_RUN, RunRejected, _rule, complete_rows, grouped_data, panel, settings_problems
from colsift.plans.selection import SegmentSelection, search_all_runs, selection_by_segment, settings_of
from colsift.session import checkpoint_root, unique_suffix
from colsift.sources.config import (
    Period, RunConfig, SegmentRule, latest_model, load_registry, load_run, load_runs, load_segment_rules)

# The panel's column with the probabilities of the model now in use.
SCORE_IN_USE = "loanlevel_score"

# Quarters of a replayed selection, counted back from the one it is judged on.
TRAIN_QUARTERS = (5, 4, 3, 2)
TEST_QUARTER = 1


def _checked(spark: SparkSession, data_dir: str, run: RunConfig) -> SegmentRule:
    """The run's segment rule, once its settings have been found usable."""
    df = panel(spark, data_dir)
    rule = _rule(spark, data_dir, run.segment_name)
    problems = settings_problems(run, df.columns) or ([] if usable(df, rule) else [f"bad_predicate:{rule.name}"])
    if problems:
        raise RunRejected(f"run {run.run_name}: " + ", ".join(problems))
    return rule


def selector_of(run: RunConfig) -> StepwiseSelector:
    """A run's search as a trainable stage for rows split by ``split_periods``."""
    return StepwiseSelector(
        inputCols=list(run.candidates), labelCol=LABEL_COL, validationIndicatorCol="is_test", seed=run.seed,
        pinned=list(run.pinned), initial=list(run.initial or ()), patience=run.patience, minImprovement=run.min_improvement)


def fit_and_save_selection(spark: SparkSession, data_dir: str, run: RunConfig, path: str) -> PipelineModel:
    """Search a run's columns, fit the final model on its train rows and save both under ``path``."""
    rule = _checked(spark, data_dir, run)
    periods = {"train": run.train, "test": run.test}
    rows = split_periods(complete_rows(panel(spark, data_dir), rule, run.candidates, periods), periods)
    rows = rows.select(*run.candidates, LABEL_COL, (F.col("period") == "test").alias("is_test"))
    fitted = Pipeline(stages=[selector_of(run)]).fit(rows)
    fitted.write().save(path)
    return fitted


def save_and_apply_selection(spark: SparkSession, data_dir: str, run_name: str = STANDARD_RUN,
                             path: str | None = None) -> DataFrame:
    """Save a run's selection as a model, load it and score the segment's rows after the test period.

    The model stays under ``path``, by default in a new folder of the shared
    checkpoint root. Rows with a missing or infinite selected column have no score
    and are left out.
    """
    run = load_run(spark, data_dir, run_name)
    path = path or f"{checkpoint_root(spark)}/colsift_models/{run_name}-{unique_suffix()}"
    fit_and_save_selection(spark, data_dir, run, path)
    loaded = PipelineModel.load(path)
    names = loaded.stages[0].getInputCols()
    later = (filter_segment(panel(spark, data_dir), _rule(spark, data_dir, run.segment_name))
             .where(F.col(DATE_COL) > F.lit(run.test.end)).where(all_finite(names)))
    return loaded.transform(later.select(*KEYS3, *names)).select(*KEYS3, "probability")


def _quarter(number: int) -> dt.date:
    """First day of a quarter numbered year * 4 + quarter - 1."""
    return dt.date(number // 4, number % 4 * 3 + 1, 1)


def walk_forward_selection(spark: SparkSession, data_dir: str, run_name: str = STANDARD_RUN) -> DataFrame:
    """Repeat a run's search each quarter on the rows known then, and judge it on that quarter.

    Each quarter's search trains on four quarters and is scored on the next; the quarter
    itself judges the new columns and those of the first search, both trained on
    the same rows. Quarters lacking complete rows in any of the six, or one label in
    training, are left out.

    A row takes part in up to six searches. It is stored once, and all searches
    advance together, so a round costs one set of passes whatever their number.
    """
    run = load_run(spark, data_dir, run_name)
    open_end = Period(dt.date.min, dt.date.max)
    rule = _checked(spark, data_dir, run.with_changes(train=open_end, test=open_end, allow_overlap=True))
    rows = complete_rows(panel(spark, data_dir), rule, run.candidates)
    number = F.year(DATE_COL) * 4 + F.quarter(DATE_COL) - 1
    labels = {r["q"]: (r["n"], r["pos"]) for r in rows.groupBy(number.alias("q")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(LABEL_COL).cast("long")).alias("pos")).collect()}
    judged = []
    for q in sorted(labels):
        if all(q - back in labels for back in (*TRAIN_QUARTERS, TEST_QUARTER)):
            n, pos = (sum(labels[q - back][k] for back in TRAIN_QUARTERS) for k in (0, 1))
            if 0 < pos < n:
                judged.append(q)
    schema = "quarter_start date, features array<string>, n_rows bigint, brier_new double, brier_kept double"
    if not judged:
        return spark.createDataFrame([], schema)
    roles = [F.when(number.between(q - max(TRAIN_QUARTERS), q - min(TRAIN_QUARTERS)), 1)
              .when(number == q - TEST_QUARTER, 2).when(number == q, 1 << BACKTEST) for q in judged]
    with grouped_data(spark, rows, run.candidates, roles, f"{run_name}_quarters") as data:
        scorer = SubsetScorer(data.batch(), group_ids={q: k for k, q in enumerate(judged)})
        results = run_searches({q: settings_of(run) for q in judged}, scorer)
        final = {q: results[q].trace[-1].subset for q in judged}
        kept = final[judged[0]]
        fits = scorer.fit([(q, subset, None) for q in judged for subset in (final[q], kept)])
    return spark.createDataFrame(
        [(_quarter(q), settings_of(run).features(final[q]), labels[q][0],
          fits[q, final[q]].brier(BACKTEST), fits[q, kept].brier(BACKTEST)) for q in judged], schema)


def latest_open_rows(df: DataFrame) -> DataFrame:
    """The latest rows of loans whose outcome is still unknown there.

    A loan's latest rows are those of its last date and, of these, its last load.
    Exact repeats count once; other rows that tie all stay. Only unlabelled
    rows are joined to the loans' last loads, never the whole panel.
    """
    last = df.groupBy(ENTITY_COL).agg(F.max(F.struct(DATE_COL, LOAD_TS_COL)).alias("last")).select(ENTITY_COL, "last.*")
    return df.where(F.col(LABEL_COL).isNull()).join(last, list(KEYS3), "left_semi").distinct()


def closing_forecast(rows: DataFrame, segments: Sequence[SegmentSelection]) -> DataFrame:
    """How many of ``rows`` each segment's model expects to close, all in one scan."""
    sums = []
    for segment in segments:
        member = F.coalesce(predicate(segment.rule), F.lit(False)) if usable(rows, segment.rule) else F.lit(False)
        scored, chance = F.lit(False), F.lit(None).cast("double")
        if not segment.error:
            scored = member & all_finite(segment.features)
            chance = F.when(scored, probability(segment.fit.intercept, segment.fit.coefficients, segment.features))
        sums.append(F.struct(F.lit(segment.rule.name).alias("segment_name"), F.count_if(member).alias("n_open"),
                             F.count_if(scored).alias("n_scored"), F.sum(chance).alias("expected_closings")))
    return (rows.agg(F.array(*sums).alias("segments")).select(F.inline("segments"))
            .withColumn("expected_rate", F.expr("expected_closings / nullif(n_scored, 0)")))


def open_loan_closing_forecast(spark: SparkSession, data_dir: str, run_name: str = STANDARD_RUN) -> DataFrame:
    """How many open loans will close, each segment scored by the model selected for it.

    A loan may be in several segments. Loans that lack one of the model's columns are
    open but not scored; a segment without a model scores none.
    """
    segments = selection_by_segment(spark, data_dir, run_name)
    return closing_forecast(latest_open_rows(panel(spark, data_dir)), segments)


def new_feature_gain_by_segment(spark: SparkSession, data_dir: str, run_name: str = STANDARD_RUN) -> DataFrame:
    """What each partner feature adds to every segment's model on all candidates.

    Both models, with and without the feature, use the panel rows that have it. Partner rows
    that repeat a key and its values become one row that weighs as much, and the models
    of all features and segments are fitted together.
    """
    run = load_run(spark, data_dir, run_name)
    df, rules = panel(spark, data_dir), load_segment_rules(spark, data_dir)
    periods = {"train": run.train, "test": run.test}
    base = complete_rows(df, None, run.candidates, periods)
    parts = []
    for side, names in ((clean_csv_extract(spark, data_dir).valid, CSV_NUMERIC),
                        (clean_json_extract(spark, data_dir).valid, ("benefit_amount",))):
        counted = side.groupBy(*KEY_COLS, *names).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(inner_join(base, counted, KEY_COLS))
    features = (*CSV_NUMERIC, "benefit_amount")
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True)
    pairs = [(feature, rule) for feature in features for rule in rules]
    roles = [F.when(predicate(rule) & is_finite(feature), period_roles(periods)) if usable(df, rule) else F.lit(0)
             for feature, rule in pairs]
    every = tuple(range(len(run.candidates)))
    with grouped_data(spark, rows, [*run.candidates, *features], roles, "partner", weight=F.col("_copies")) as data:
        tasks = [FitTask(g, cols) for g, (feature, _) in enumerate(pairs)
                 for cols in (every, (*every, len(every) + features.index(feature)))]
        fits = data.batch().fit(tasks)
        counts = [(data.count(TRAIN, g)[0], data.count(TEST, g)[0]) for g in range(len(pairs))]
    return spark.createDataFrame(
        [(feature, rule.name, *counts[g], fits[2 * g].brier(TEST), fits[2 * g + 1].brier(TEST))
         for g, (feature, rule) in enumerate(pairs)],
        "feature string, segment_name string, n_train bigint, n_test bigint, score_without double, score_with double")


def compare_with_models_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's new model against its segment's latest approved model and the score in use.

    All three are judged on the same rows: complete in the candidates, the approved
    columns and the score. The backtest period judges if the run has one, else the
    test period. An approved model that names anything but numeric panel columns cannot
    be fitted; it has no value and restricts no rows. All runs share one scan.
    """
    found = search_all_runs(spark, data_dir)
    runs = [run for run in load_runs(spark, data_dir).values() if not isinstance(found[run.run_name], str)]
    schema = "run_name string, model string, period string, n_rows bigint, brier double"
    if not runs:
        return spark.createDataFrame([], schema)
    df, registry = panel(spark, data_dir), load_registry(spark, data_dir)
    rules = {r.name: r for r in load_segment_rules(spark, data_dir)}
    numeric = {f.name for f in df.schema if isinstance(f.dataType, NumericType)}
    approved = {run.run_name: latest_model(registry, run.segment_name) for run in runs}
    old = {name: list(dict.fromkeys(model.features)) for name, model in approved.items() if model}
    fitted = {name: columns for name, columns in old.items() if numeric.issuperset(columns)}
    union = list(dict.fromkeys([SCORE_IN_USE, *(c for run in runs for c in (*run.candidates, *fitted.get(run.run_name, ())))]))
    roles = [F.when(predicate(rules[run.segment_name])
                    & complete_rows_condition([*run.candidates, *fitted.get(run.run_name, ()), SCORE_IN_USE]),
                    period_roles(run.periods())) for run in runs]
    with grouped_data(spark, df, union, roles, "compared") as data:
        new = {run.run_name: found[run.run_name].settings.features(found[run.run_name].trace[-1].subset) for run in runs}
        wanted = [(g, model, columns[run.run_name]) for g, run in enumerate(runs)
                  for model, columns in (("selected", new), ("approved", fitted)) if run.run_name in columns]
        results = data.batch().fit([FitTask(g, tuple(sorted(map(union.index, columns)))) for g, _, columns in wanted])
        role = [BACKTEST if run.backtest else TEST for run in runs]
        brier = {(g, model): result.brier(role[g]) for (g, model, _), result in zip(wanted, results)}
        in_use = {r["group"]: r["brier"] for r in column_brier(data.packed, union.index(SCORE_IN_USE), role).collect()}
        rows = []
        for g, run in enumerate(runs):
            n_train, positive = data.count(TRAIN, g)
            brier[g, "in_use"] = in_use.get(g) if 0 < positive < n_train else None
            rows += [(run.run_name, model, ROLE_NAMES[role[g]], data.count(role[g], g)[0], brier.get((g, model)))
                     for model in ("selected", "approved", "in_use") if model != "approved" or run.run_name in old]
    return spark.createDataFrame(rows, schema)
