"""Prepared model rows for a configured run, a standard setup or all segments.

The rows a model sees are: the segment's panel rows (predicate true, NULL
false) whose date lies in a period, with a 0/1 label and every candidate
finite.  Each period is staged as a date-partitioned table; the model rows
are the union of the staged periods, tagged with a period bit, and cached,
because every Newton pass of a search reads them again.

Jobs that fit many groups of rows at once (segments, runs, windows of time) scan
the panel once and keep each row once, whatever the number of groups it is in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colsift.operators.logistic import WEIGHT_COL, BatchLogistic, model_rows, packed_rows, period_counts
from colsift.operators.prepare import (
    DATE_COL, LABEL_COL, complete_rows_condition, filter_segment,
    in_period, period_roles, predicate, usable)
from colsift.operators.scoring import ROLE_NAMES
from colsift.session import compiled_methods
from colsift.sources.config import (
    PANEL, Period, RunConfig, SegmentRule, load_run, load_segment_rules, read_table)
from colsift.sources.snapshots import StagedTable, stage_many

# The standard setup used by the single-model reports: the conventional
# 30-year segment, an 18-month train period and the following 12 months.
STANDARD_SEGMENT = "CONF30_ALL"
STANDARD_RUN = "conf30_short"
STANDARD_TRAIN = Period(dt.date(2021, 1, 4), dt.date(2022, 6, 30))
STANDARD_TEST = Period(dt.date(2022, 7, 1), dt.date(2023, 6, 30))
STANDARD_FEATURES = ("creditscore", "dti", "ltv", "interestrate", "retentionclient")


class RunRejected(ValueError):
    """A run whose settings or data cannot give a valid search."""


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PANEL)


def settings_problems(run: RunConfig, columns: Sequence[str],
                      segment_names: set[str] | None = None) -> list[str]:
    """Problems visible from the settings alone (no data pass).

    A backtest period with only one date set is left out of the run, so it is
    no problem here.
    """
    problems = []
    have = set(columns)
    if not run.candidates:
        problems.append("no_candidates")
    for name in dict.fromkeys(run.candidates):
        if name not in have:
            problems.append(f"unknown_candidate:{name}")
    cands = set(run.candidates)
    for name in dict.fromkeys(run.pinned):
        if name not in cands:
            problems.append(f"pinned_not_candidate:{name}")
    for name in dict.fromkeys(run.initial or ()):
        if name not in cands:
            problems.append(f"initial_not_candidate:{name}")
    if run.train.start > run.train.end:
        problems.append("bad_period:train")
    if run.test.start > run.test.end:
        problems.append("bad_period:test")
    if run.backtest is not None and run.backtest.start > run.backtest.end:
        problems.append("bad_period:backtest")
    if run.train.overlap_days(run.test) > 0 and not run.allow_overlap:
        problems.append("overlap")
    if segment_names is not None and run.segment_name not in segment_names:
        problems.append("unknown_segment")
    return problems


def complete_rows(df: DataFrame, rule: SegmentRule | None, candidates: Sequence[str],
                  periods: dict[str, Period] | None = None) -> DataFrame:
    """Segment rows in any period with a 0/1 label and finite candidates."""
    if rule is not None:
        df = filter_segment(df, rule)
    if periods:
        cond = F.lit(False)
        for p in periods.values():
            cond = cond | in_period(p)
        df = df.where(cond)
    return df.where(complete_rows_condition(candidates))


@dataclass
class ModelData:
    """Model rows, their cached blocks and the staged tables behind them."""
    rows: DataFrame
    candidates: list[str]
    periods: dict[str, Period]
    staged: list[StagedTable] = field(default_factory=list)
    counts: dict[tuple[int, int], tuple[int, int]] = field(default_factory=dict)
    n_groups: int = 1
    packed: DataFrame | None = None

    def batch(self, **kw) -> BatchLogistic:
        return BatchLogistic(self.rows, self.candidates, n_groups=self.n_groups, packed=self.packed, **kw)

    def count(self, role: int, group: int = 0) -> tuple[int, int]:
        """(rows, positive labels) of a period (and group)."""
        return self.counts.get((group, role), (0, 0))

    def release(self) -> None:
        if self.packed is not None:
            self.packed.unpersist()
        for t in self.staged:
            t.release()
        self.staged = []

    def __enter__(self) -> "ModelData":
        return self

    def __exit__(self, *exc) -> None:
        self.release()


def cached_with_counts(data: ModelData) -> ModelData:
    """Cache the model rows in blocks, spread evenly over the tasks, and count them from the cache."""
    blocks = data.packed if data.packed is not None else packed_rows(data.rows, data.candidates).hint("rebalance")
    data.packed = blocks.cache()
    rows = period_counts(data.packed, data.n_groups, WEIGHT_COL in data.rows.columns).collect()
    counts: dict[tuple[int, int], list[int]] = {}
    for r in rows:
        for b in range(len(ROLE_NAMES)):
            if r["roles"] >> b & 1:
                c = counts.setdefault((r["group"], b), [0, 0])
                c[0] += int(r["n"])
                c[1] += int(r["pos"] or 0)
    data.counts = {k: (v[0], v[1]) for k, v in counts.items()}
    return data


def model_data(spark: SparkSession, prepared: DataFrame, candidates: Sequence[str],
               periods: dict[str, Period], prefix: str, stage: bool = True, date_col: str = DATE_COL) -> ModelData:
    """Stage each period of ``prepared`` (complete rows) and cache the union as model rows."""
    keep = list(dict.fromkeys([date_col, LABEL_COL, *candidates]))
    parts, staged = [], []
    sets = {name: prepared.where(in_period(periods[name], date_col)).select(*keep)
            for name in ROLE_NAMES if name in periods}
    try:
        if stage:
            tables = stage_many(spark, sets, prefix, partition_col=date_col)
            staged = list(tables.values())
            sets = {name: t.read() for name, t in tables.items()}
        for bit, name in enumerate(ROLE_NAMES):
            if name in sets:
                parts.append(model_rows(sets[name], candidates, F.lit(1 << bit)))
        return cached_with_counts(ModelData(reduce(DataFrame.unionByName, parts), list(candidates), dict(periods), staged))
    except BaseException:
        for t in staged:
            t.release()
        raise


def grouped_data(spark: SparkSession, df: DataFrame, candidates: Sequence[str], roles: Sequence[Column],
                 prefix: str, stage: bool = True, weight: Column | None = None) -> ModelData:
    """Model rows of many groups at once: one scan, and one stored copy of each row.

    ``roles`` has one expression for each group: the bits of the periods in which it
    has the row, 0 or NULL if in none.  Rows in no group are dropped.  A row's
    candidates need to be finite only for the groups that it is in.

    Rows are staged in blocks, as the fits read them. Nothing reads them by date, and a
    folder for each date would cost more than the rows.
    """
    rows = model_rows(df.where(reduce(or_, [F.coalesce(r, F.lit(0)) > 0 for r in roles])), candidates, roles, weight=weight)
    blocks = packed_rows(rows, candidates).hint("rebalance")
    staged = []
    try:
        with compiled_methods(spark):
            if stage:
                staged.append(StagedTable(spark, blocks, prefix, partition_col=None))
            return cached_with_counts(ModelData(rows, list(candidates), {}, staged, n_groups=len(roles),
                                                packed=staged[0].read() if stage else blocks))
    except BaseException:
        for t in staged:
            t.release()
        raise


def standard_candidates(spark: SparkSession, data_dir: str) -> list[str]:
    return list(load_run(spark, data_dir, STANDARD_RUN).candidates)


def standard_data(spark: SparkSession, data_dir: str, stage: bool = False) -> ModelData:
    """Model rows of the standard setup: the standard segment and periods,
    complete over the standard run's candidates."""
    cands = standard_candidates(spark, data_dir)
    rule = _rule(spark, data_dir, STANDARD_SEGMENT)
    periods = {"train": STANDARD_TRAIN, "test": STANDARD_TEST}
    prepared = complete_rows(panel(spark, data_dir), rule, cands, periods)
    return model_data(spark, prepared, cands, periods, "standard", stage=stage)


def _rule(spark: SparkSession, data_dir: str, name: str) -> SegmentRule:
    for r in load_segment_rules(spark, data_dir):
        if r.name == name:
            return r
    raise RunRejected(f"no active segment rule named {name!r}")


def run_data(spark: SparkSession, data_dir: str, run: RunConfig,
             source: DataFrame | None = None, stage: bool = True, date_col: str = DATE_COL) -> ModelData:
    """Validate a run, then stage and cache its model rows.

    Raises ``RunRejected`` for unknown or miscased candidates, pinned or
    initial names outside the candidates, bad or overlapping periods (unless
    ``allow_overlap``), an unknown segment, an empty train or test set, or a
    train set with one label class.  ``source`` replaces the panel (for
    example the panel joined to partner features).
    """
    df = source if source is not None else panel(spark, data_dir)
    rules = {r.name: r for r in load_segment_rules(spark, data_dir)}
    problems = settings_problems(run, df.columns, set(rules))
    if not problems and not usable(df, rules[run.segment_name]):
        problems = [f"bad_predicate:{run.segment_name}"]
    if problems:
        raise RunRejected(f"run {run.run_name}: " + ", ".join(problems))
    periods = run.periods()
    prepared = complete_rows(df, rules[run.segment_name], run.candidates, periods)
    data = model_data(spark, prepared, run.candidates, periods, run.run_name, stage=stage, date_col=date_col)
    try:
        check_counts(data, run.run_name)
    except BaseException:
        data.release()
        raise
    return data


def check_counts(data: ModelData, label: str, group: int = 0) -> None:
    n_train, pos_train = data.count(0, group)
    n_test, _ = data.count(1, group)
    if n_train == 0:
        raise RunRejected(f"{label}: empty train set")
    if n_test == 0:
        raise RunRejected(f"{label}: empty test set")
    if pos_train in (0, n_train):
        raise RunRejected(f"{label}: one label class in the train set")


def segment_data(spark: SparkSession, data_dir: str, candidates: Sequence[str],
                 periods: dict[str, Period], rules: Sequence[SegmentRule] | None = None,
                 stage: bool = True, source: DataFrame | None = None) -> tuple[ModelData, list[SegmentRule]]:
    """Model rows of every active segment at once; a group is a segment's place in the list.

    A panel row joins every segment whose predicate it satisfies. A predicate
    that does not parse or names unknown columns matches nothing.
    """
    rules = list(rules) if rules is not None else load_segment_rules(spark, data_dir)
    df = source if source is not None else panel(spark, data_dir)
    roles = [F.when(predicate(r), period_roles(periods)) if usable(df, r) else F.lit(0) for r in rules]
    return grouped_data(spark, complete_rows(df, None, candidates, periods), candidates, roles, "segments", stage), rules
