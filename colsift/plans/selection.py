"""Column-selection jobs: configured runs, variants and per-segment searches.

``run_selection`` is the end-to-end job: validate a configured run, stage its
train, test and backtest rows, run the stepwise search with every round
fitted in shared passes, publish the trace as versioned JSON, and release
the staged tables (also after a failure, when a failure row is published
and the error re-raised).  The other functions are its variants.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsift.operators.joins import inner_join
from colsift.operators.logistic import FitResult, FitTask
from colsift.operators.prepare import (
    DATE_COL, ENTITY_COL, KEY_COLS, LABEL_COL, complete_rows_condition, period_roles, predicate, usable)
from colsift.operators.scoring import ROLE_NAMES, AreaUnderRoc, EvaluatorScorer, SubsetScorer
from colsift.operators.search import SearchResult, SearchSettings, run_searches
from colsift.plans.prepared import (
    STANDARD_RUN, STANDARD_SEGMENT, STANDARD_TEST, STANDARD_TRAIN, RunRejected, check_counts,
    grouped_data, panel, run_data, segment_data, settings_problems)
from colsift.session import checkpoint_root
from colsift.sources.config import (
    RunConfig, SegmentRule, latest_model, load_registry, load_run, load_runs, load_segment_rules)
from colsift.sources.results import is_complete, next_version, write_failure, write_results_json

TRACE_SCHEMA = "step int, features array<string>, n_features int, score double"
RUN_TRACE_SCHEMA = "run_name string, " + TRACE_SCHEMA


def results_root(spark: SparkSession) -> str:
    """Default folder for published traces: under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/colsift_results"


def settings_of(run: RunConfig) -> SearchSettings:
    return SearchSettings(candidates=tuple(run.candidates), pinned=tuple(run.pinned),
                          initial=run.initial, seed=run.seed, patience=run.patience,
                          min_improvement=run.min_improvement)


@dataclass
class SelectionOutcome:
    run: RunConfig
    result: SearchResult
    scorer: SubsetScorer | None = None
    version: int | None = None

    def trace_df(self, spark: SparkSession, with_run: bool = True) -> DataFrame:
        rows = self.result.trace_rows()
        if with_run:
            return spark.createDataFrame([(self.run.run_name, *r) for r in rows], RUN_TRACE_SCHEMA)
        return spark.createDataFrame(rows, TRACE_SCHEMA)

    @property
    def final_features(self) -> list[str]:
        return self.result.settings.features(self.result.trace[-1].subset)


class SearchState:
    """Persisted rounds of one search, so a stopped run can resume.

    Each scored round is written as its own small parquet folder (a new
    attempt folder per write, never overwritten); only folders whose write
    completed (a ``_SUCCESS`` marker) are read back.
    """

    SCHEMA = "round int, features array<string>, score double, trace_step int"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _done_folders(self, sub: str) -> list[str]:
        fs, root = self._fs(f"{self.folder}/{sub}")
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            path = st.getPath()
            if st.isDirectory() and fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                out.append(path.toString())
        return out

    def load(self, settings: SearchSettings) -> dict[frozenset, float | None]:
        folders = self._done_folders("rounds")
        if not folders:
            return {}
        rows = self.spark.read.schema(self.SCHEMA).parquet(*folders).collect()
        index = {n: i for i, n in enumerate(settings.candidates)}
        return {frozenset(index[f] for f in r["features"]): r["score"] for r in rows}

    def save_round(self, rnd: int, rows: list[tuple[list[str], float | None]], trace_step: int) -> None:
        from colsift.session import unique_suffix
        df = self.spark.createDataFrame([(rnd, f, s, trace_step) for f, s in rows], self.SCHEMA)
        df.coalesce(1).write.parquet(f"{self.folder}/rounds/round={rnd}-{unique_suffix()}")

    def publish_once(self, trace: DataFrame, root: str, name: str) -> int:
        """Publish the trace unless an earlier attempt did, also one that was stopped.

        The version is noted before it is written.  After a stop, a noted
        version that is complete counts as published.
        """
        from colsift.session import unique_suffix
        for folder in self._done_folders("versions"):
            version = self.spark.read.schema("version int").parquet(folder).first()[0]
            if is_complete(self.spark, root, name, version):
                return version
        version = next_version(self.spark, root, name)
        self.spark.createDataFrame([(version,)], "version int").coalesce(1).write.parquet(
            f"{self.folder}/versions/v-{unique_suffix()}")
        return write_results_json(self.spark, trace, root, name)


def input_identity(df: DataFrame) -> str:
    """Changes when any file behind ``df`` is added, removed or rewritten."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    count, total = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return f"{count}:{total}"


def state_folder(spark: SparkSession, data_dir: str, run: RunConfig, metric: str) -> str:
    """A per-run folder keyed by everything that shapes the search.

    That is the run's settings, its segment's predicate and the panel's files,
    so a changed rule or changed rows start a fresh search.  It lies under
    ``spark.checkpoint.dir``, the only folder a restarted application finds again.
    """
    if not spark.conf.get("spark.checkpoint.dir", None):
        raise RuntimeError("a resumable search needs spark.checkpoint.dir, which outlives the application")
    predicates = [r.predicate for r in load_segment_rules(spark, data_dir) if r.name == run.segment_name]
    blob = json.dumps([repr(run), metric, predicates, input_identity(panel(spark, data_dir))], default=str).encode()
    return f"{checkpoint_root(spark)}/colsift_search/{run.run_name}-{hashlib.md5(blob).hexdigest()[:12]}"


def run_selection(spark: SparkSession, data_dir: str, run: RunConfig, metric: str = "brier",
                  source: DataFrame | None = None, output_root: str | None = None,
                  publish: bool = True, resumable: bool = False, stage: bool = True,
                  evaluator: Evaluator | None = None, date_col: str = DATE_COL,
                  trace_name: str | None = None) -> SelectionOutcome:
    """Run one configured selection end to end (see the module docstring)."""
    output_root = output_root or results_root(spark)
    state = SearchState(spark, state_folder(spark, data_dir, run, metric)) if resumable else None
    try:
        with run_data(spark, data_dir, run, source=source, stage=stage, date_col=date_col) as data:
            settings = settings_of(run)
            scorer = (EvaluatorScorer(data.batch(), evaluator) if evaluator
                      else SubsetScorer(data.batch(), metric=metric))
            replay = {0: state.load(settings)} if state else None

            def persist(_g, rnd, new_rows, trace):
                if state is not None:
                    fresh = [(settings.features(s), sc) for s, sc in new_rows
                             if s not in (replay or {}).get(0, {})]
                    if fresh or rnd == 0:
                        state.save_round(rnd, fresh, len(trace) - 1)

            result = run_searches({0: settings}, scorer, replay=replay, on_round=persist)[0]
            if result.error:
                raise RunRejected(f"run {run.run_name}: {result.error}")
        outcome = SelectionOutcome(run, result, scorer)
        if publish:
            write = state.publish_once if state else partial(write_results_json, spark)
            outcome.version = write(outcome.trace_df(spark), output_root, trace_name or run.run_name)
        return outcome
    except Exception as exc:
        if publish:
            write_failure(spark, output_root, f"run {run.run_name}: {exc}")
        raise


# -- query jobs ------------------------------------------------------------

def variable_selection_run(spark: SparkSession, data_dir: str,
                           run_name: str = STANDARD_RUN) -> DataFrame:
    """Trace of one configured run: run_name, step, features, n_features, score."""
    run = load_run(spark, data_dir, run_name)
    return run_selection(spark, data_dir, run).trace_df(spark)


def search_with_evaluator(spark: SparkSession, data_dir: str, run_name: str = STANDARD_RUN,
                          evaluator: Evaluator | None = None) -> DataFrame:
    """A configured search scored by the caller's evaluator, by default the area under the ROC curve."""
    run = load_run(spark, data_dir, run_name)
    return run_selection(spark, data_dir, run, evaluator=evaluator or AreaUnderRoc()).trace_df(spark)


def variable_selection_from_catalog(spark: SparkSession, data_dir: str, table: str, key_col: str, date_col: str,
                                    label_col: str, run_name: str = STANDARD_RUN) -> DataFrame:
    """A configured run on a catalog table whose key, date and label have names of their own.

    Predicates and candidates use the table's names.  ``data_dir`` holds the
    configuration tables.
    """
    rows = spark.table(table)
    rows = rows.withColumns({ENTITY_COL: rows[key_col], DATE_COL: rows[date_col], LABEL_COL: rows[label_col]})
    run = load_run(spark, data_dir, run_name)
    return run_selection(spark, data_dir, run, source=rows, date_col=date_col).trace_df(spark)


def standard_search_run(spark: SparkSession, data_dir: str) -> RunConfig:
    """The standard search: standard segment, periods and candidates, seed 7."""
    base = load_run(spark, data_dir, STANDARD_RUN)
    return RunConfig(run_name="stepwise_select", segment_name=STANDARD_SEGMENT,
                     train=STANDARD_TRAIN, test=STANDARD_TEST, backtest=None,
                     candidates=base.candidates, pinned=(), initial=None, seed=7,
                     patience=3, min_improvement=0.0005, allow_overlap=False)


def stepwise_select(spark: SparkSession, data_dir: str, metric: str = "brier") -> DataFrame:
    """The standard search scored by test Brier score: step, features, n_features, score."""
    run = standard_search_run(spark, data_dir)
    if metric != "brier":
        run = run.with_changes(run_name=f"stepwise_select_{metric}")
    return run_selection(spark, data_dir, run, metric=metric, stage=False).trace_df(spark, with_run=False)


def stepwise_select_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard search scored by test log loss instead of Brier score."""
    return stepwise_select(spark, data_dir, metric="log_loss")


def stepwise_warm_start(spark: SparkSession, data_dir: str, run_name: str = "arm_warm") -> DataFrame:
    """A run started from its configured initial column list."""
    return variable_selection_run(spark, data_dir, run_name)


def stepwise_pinned(spark: SparkSession, data_dir: str, run_name: str = "gov30_patient") -> DataFrame:
    """A run with pinned columns that are always kept and never toggled."""
    return variable_selection_run(spark, data_dir, run_name)


def stepwise_multi_start(spark: SparkSession, data_dir: str, run_name: str = STANDARD_RUN,
                         seeds: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """One search per seed over the same rows, advanced in lock step.

    All seeds share the staged rows and the fit cache, so a subset that two
    starts reach is fitted once.
    """
    run = load_run(spark, data_dir, run_name)
    with run_data(spark, data_dir, run) as data:
        scorer = SubsetScorer(data.batch(), group_ids={s: 0 for s in seeds})
        groups = {s: SearchSettings(**{**settings_of(run).__dict__, "seed": int(s)}) for s in seeds}
        results = run_searches(groups, scorer)
    rows = [(int(s), *r) for s in seeds for r in results[s].trace_rows()]
    return spark.createDataFrame(rows, "seed bigint, " + TRACE_SCHEMA)


def search_scored_subsets(spark: SparkSession, data_dir: str, run_name: str = STANDARD_RUN) -> DataFrame:
    """Every subset a run's search scored, with its round and whether it was accepted."""
    run = load_run(spark, data_dir, run_name)
    out = run_selection(spark, data_dir, run, publish=False)
    rows = [(run.run_name, *r) for r in out.result.scored_rows()]
    return spark.createDataFrame(
        rows, "run_name string, round int, features array<string>, score double, accepted boolean")


def _refit(spark: SparkSession, data_dir: str, run: RunConfig, features: Sequence[str] | None):
    with run_data(spark, data_dir, run) as data:
        if features is None:
            features = run_selection(spark, data_dir, run, publish=False).final_features
        cols = tuple(sorted(run.candidates.index(f) for f in features))
        res = data.batch().fit([FitTask(0, cols)])[0]
    return res, [run.candidates[c] for c in cols]


def backtest_selected_subset(spark: SparkSession, data_dir: str, run_name: str = STANDARD_RUN) -> DataFrame:
    """The final subset refitted on train and scored on every period."""
    run = load_run(spark, data_dir, run_name)
    res, _ = _refit(spark, data_dir, run, None)
    rows = [(run.run_name, name, res.period_n[b], res.brier(b), res.log_loss(b))
            for b, name in enumerate(ROLE_NAMES) if name in run.periods()]
    return spark.createDataFrame(
        rows, "run_name string, period string, n_rows bigint, brier double, log_loss double")


def selected_model_coefficients(spark: SparkSession, data_dir: str, run_name: str = STANDARD_RUN,
                                features: Sequence[str] | None = None) -> DataFrame:
    """Coefficients (raw scale) of a refitted subset, by default the run's final one."""
    run = load_run(spark, data_dir, run_name)
    res, names = _refit(spark, data_dir, run, features)
    rows = [(run.run_name, "intercept", res.intercept)]
    rows += [(run.run_name, n, float(c)) for n, c in zip(names, res.coefficients)]
    return spark.createDataFrame(rows, "run_name string, term string, coefficient double")


def all_runs_data(spark: SparkSession, data_dir: str, runs: Sequence[RunConfig]):
    """Model rows of several runs at once, one group per run.

    Each run keeps its own segment, periods and complete-row filter. A row is
    read and stored once for all runs, and the candidate columns are the union
    of the runs' lists.
    """
    rules = {r.name: r for r in load_segment_rules(spark, data_dir)}
    union = list(dict.fromkeys(c for run in runs for c in run.candidates))
    roles = [F.when(predicate(rules[run.segment_name]) & complete_rows_condition(run.candidates),
                    period_roles(run.periods())) for run in runs]
    return grouped_data(spark, panel(spark, data_dir), union, roles, "runs"), union


def search_all_runs(spark: SparkSession, data_dir: str) -> dict[str, SearchResult | str]:
    """Search every configured run in lock step: its result, or its error text.

    All runs share one cached set of rows, so a round costs one set of passes
    whatever their number; each result equals that of the run alone.
    """
    rule_of = {r.name: r for r in load_segment_rules(spark, data_dir)}
    df = panel(spark, data_dir)
    out: dict[str, SearchResult | str] = {}
    valid = []
    for run in load_runs(spark, data_dir).values():
        problems = settings_problems(run, df.columns, set(rule_of))
        if not problems and not usable(df, rule_of[run.segment_name]):
            problems = [f"bad_predicate:{run.segment_name}"]
        out[run.run_name] = f"run {run.run_name}: " + ", ".join(problems)
        if not problems:
            valid.append(run)
    if not valid:
        return out
    data, union = all_runs_data(spark, data_dir, valid)
    with data:
        groups, ids, maps = {}, {}, {}
        for i, run in enumerate(valid):
            try:
                check_counts(data, f"run {run.run_name}", group=i)
            except RunRejected as exc:
                out[run.run_name] = str(exc)
                continue
            groups[run.run_name] = settings_of(run)
            ids[run.run_name] = i
            maps[run.run_name] = [union.index(c) for c in run.candidates]
        results = run_searches(groups, SubsetScorer(data.batch(), group_ids=ids, index_maps=maps)) if groups else {}
    for name, res in results.items():
        out[name] = f"run {name}: {res.error}" if res.error else res
    return out


def variable_selection_all_runs(spark: SparkSession, data_dir: str,
                                output_root: str | None = None) -> DataFrame:
    """Every configured run's trace, or one error row (step -1) for a run that cannot run.

    Each trace is published as JSON under its run name and each failure as a
    (msg, app_id) row.
    """
    output_root = output_root or results_root(spark)
    rows = []
    for name, res in search_all_runs(spark, data_dir).items():
        if isinstance(res, str):
            write_failure(spark, output_root, res)
            rows.append((name, -1, None, None, None, res))
            continue
        trace = [(name, *r) for r in res.trace_rows()]
        write_results_json(spark, spark.createDataFrame(trace, RUN_TRACE_SCHEMA), output_root, name)
        rows += [(*r, None) for r in trace]
    return spark.createDataFrame(rows, RUN_TRACE_SCHEMA + ", error string")


@dataclass
class SegmentSelection:
    """A segment's search and its final model, or why there is none."""
    rule: SegmentRule
    result: SearchResult | None = None
    fit: FitResult | None = None
    error: str | None = None

    @property
    def features(self) -> list[str]:
        return self.result.settings.features(self.result.trace[-1].subset)


def selection_by_segment(spark: SparkSession, data_dir: str, run_name: str = STANDARD_RUN,
                         output_root: str | None = None) -> list[SegmentSelection]:
    """One search per active segment with one run's settings, in lock step.

    Rows are tagged with every segment they match and fitted per segment in
    shared passes.
    """
    run = load_run(spark, data_dir, run_name)
    problems = settings_problems(run, panel(spark, data_dir).columns)
    if problems:
        raise RunRejected(f"run {run.run_name}: " + ", ".join(problems))
    output_root = output_root or results_root(spark)
    data, rules = segment_data(spark, data_dir, run.candidates, run.periods())
    out = [SegmentSelection(rule) for rule in rules]
    with data:
        groups = {}
        for i, segment in enumerate(out):
            try:
                check_counts(data, f"segment {segment.rule.name}", group=i)
                groups[i] = settings_of(run)
            except RunRejected as exc:
                segment.error = str(exc)
        scorer = SubsetScorer(data.batch())
        results = run_searches(groups, scorer) if groups else {}
    for i, res in results.items():
        if res.error:
            out[i].error = res.error
            continue
        out[i].result, out[i].fit = res, scorer.result(i, res.trace[-1].subset)
        name = out[i].rule.name
        trace = spark.createDataFrame([(name, *r) for r in res.trace_rows()], "segment_name string, " + TRACE_SCHEMA)
        write_results_json(spark, trace, output_root, f"{run.run_name}__{name}")
    return out


def variable_selection_by_segment(spark: SparkSession, data_dir: str,
                                  run_name: str = STANDARD_RUN) -> DataFrame:
    """Per-segment traces; a segment that cannot run gives one step -1 row."""
    rows = []
    for segment in selection_by_segment(spark, data_dir, run_name):
        traced = [(-1, None, None, None)] if segment.error else segment.result.trace_rows()
        rows += [(segment.rule.name, *r) for r in traced]
    return spark.createDataFrame(rows, "segment_name string, " + TRACE_SCHEMA)


def selection_summary_by_feature(spark: SparkSession, data_dir: str,
                                 run_name: str = STANDARD_RUN) -> DataFrame:
    """How often each candidate ends in a segment's final subset.

    Segments that could not run are not counted.
    """
    run = load_run(spark, data_dir, run_name)
    finals = [set(s.features) for s in selection_by_segment(spark, data_dir, run_name) if not s.error]
    n = len(finals)
    rows = []
    for c in run.candidates:
        k = sum(c in f for f in finals)
        rows.append((c, n, k, (k / n) if n else None))
    return spark.createDataFrame(
        rows, "candidate string, n_segments int, n_selected int, share double")


def warm_start_from_registry(spark: SparkSession, data_dir: str,
                             run_name: str = STANDARD_RUN) -> DataFrame:
    """A run started from the latest approved model of its segment."""
    run = load_run(spark, data_dir, run_name)
    model = latest_model(load_registry(spark, data_dir), run.segment_name)
    if model is None:
        raise RunRejected(f"no registered model for segment {run.segment_name!r}")
    names = list(dict.fromkeys(model.features))
    cols = set(panel(spark, data_dir).columns)
    unknown = [n for n in names if n not in cols]
    if unknown:
        raise RunRejected(f"registered model names that are not panel columns: {unknown}")
    cands = tuple(run.candidates) + tuple(n for n in names if n not in run.candidates)
    warm = run.with_changes(candidates=cands, initial=tuple(names))
    return run_selection(spark, data_dir, warm).trace_df(spark)


def variable_selection_with_new_features(spark: SparkSession, data_dir: str,
                                         run_name: str = "jumbo_new_features") -> DataFrame:
    """A run over the panel joined to cleaned partner CSV features.

    The join comes before the complete-row filter, so the new features are
    checked like the others; pinned new features stay in every subset.
    """
    from colsift.plans.extracts import clean_csv_extract
    run = load_run(spark, data_dir, run_name)
    side = clean_csv_extract(spark, data_dir).valid
    new = [c for c in side.columns if c not in KEY_COLS]
    joined = inner_join(panel(spark, data_dir), side.select(*KEY_COLS, *new), list(KEY_COLS))
    return run_selection(spark, data_dir, run, source=joined).trace_df(spark)


def variable_selection_resume(spark: SparkSession, data_dir: str,
                              run_name: str = STANDARD_RUN) -> DataFrame:
    """A run that persists every scored round and resumes where it stopped.

    Restarted after a stop, it replays the persisted rounds without refitting
    and publishes the final trace once.
    """
    run = load_run(spark, data_dir, run_name)
    return run_selection(spark, data_dir, run, resumable=True).trace_df(spark)
