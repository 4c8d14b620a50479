"""Scan, projection, filter, period and staging jobs over the panel."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colsift.operators import prepare as prep
from colsift.operators.prepare import DATE_COL, ENTITY_COL, KEY_COLS, LABEL_COL, LOAD_TS_COL
from colsift.plans.prepared import (
    STANDARD_SEGMENT, STANDARD_TRAIN, STANDARD_RUN, _rule, complete_rows, panel)
from colsift.sources.config import Period, load_run
from colsift.sources.snapshots import StagedTable, scan_snapshot as read_snapshot

SCAN_COLUMNS = ("loannumber", "observation_dt", "load_ts", "closed_flag", "creditscore", "dti", "ltv")


def scan_segment_period(spark: SparkSession, data_dir: str, segment_name: str = STANDARD_SEGMENT,
                        lo: dt.date = STANDARD_TRAIN.start, hi: dt.date = STANDARD_TRAIN.end,
                        columns: Sequence[str] = SCAN_COLUMNS) -> DataFrame:
    """Chosen columns of one segment's rows in an inclusive date range.

    The date range and the predicate reach the parquet scan as pushed
    filters, and only the needed columns are read.
    """
    rule = _rule(spark, data_dir, segment_name)
    df = panel(spark, data_dir)
    prep.check_columns(df, columns)
    return (prep.filter_segment(df, rule)
                .where(prep.in_period(Period(lo, hi)))
                .select(*columns))


def filter_segment(spark: SparkSession, data_dir: str, segment_name: str = "ARM_35_SIGNOFF") -> DataFrame:
    """Panel rows satisfying a segment's predicate (exact text, NULL false)."""
    rule = _rule(spark, data_dir, segment_name)
    return prep.filter_segment(panel(spark, data_dir), rule).select(
        ENTITY_COL, DATE_COL, LOAD_TS_COL, "hedgegroup", "submodel", "status")


def project_features(spark: SparkSession, data_dir: str,
                     features: Sequence[str] = ("dti", "creditscore", "dti", "ltv"),
                     carried: Sequence[str] = ("loannumber", "observation_dt", "closed_flag", "dti")
                     ) -> DataFrame:
    """Features then carried columns, each name once at its first place."""
    return prep.project_features(panel(spark, data_dir), features, carried)


def split_periods(spark: SparkSession, data_dir: str, run_name: str = "conf30_overlap") -> DataFrame:
    """Every panel row once per period of a run that holds its date."""
    run = load_run(spark, data_dir, run_name)
    df = panel(spark, data_dir).select(ENTITY_COL, DATE_COL, LOAD_TS_COL)
    return prep.split_periods(df, run.periods()).select("period", ENTITY_COL, DATE_COL, LOAD_TS_COL)


def drop_incomplete(spark: SparkSession, data_dir: str, run_name: str = STANDARD_RUN) -> DataFrame:
    """Panel rows with every run candidate finite and a 0/1 label (keys and label)."""
    run = load_run(spark, data_dir, run_name)
    return prep.drop_incomplete(panel(spark, data_dir), run.candidates).select(
        ENTITY_COL, DATE_COL, LOAD_TS_COL, LABEL_COL)


PREVIEW_ORDER = ("loannumber", "observation_dt", "load_ts", "creditscore", "dti", "closed_flag")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` standard train rows in a fixed order (a top-n, no full sort)."""
    from colsift.plans.prepared import STANDARD_TEST, standard_candidates
    cands = standard_candidates(spark, data_dir)
    rule = _rule(spark, data_dir, STANDARD_SEGMENT)
    rows = complete_rows(panel(spark, data_dir), rule, cands,
                         {"train": STANDARD_TRAIN, "test": STANDARD_TEST})
    return (rows.where(prep.in_period(STANDARD_TRAIN))
                .select(*PREVIEW_ORDER)
                .orderBy(*[F.col(c).asc() for c in PREVIEW_ORDER]).limit(n))


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def stage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the default segment scan, twice under one name, and read it back.

    The second write overwrites the first, so the table holds one copy.  The
    rows read back are checkpointed before the table and its files are
    released, so the result outlives the snapshot.
    """
    rows = scan_segment_period(spark, data_dir)
    with StagedTable(spark, rows, "snapshot") as table:
        table.write(rows)
        back = _materialize(table.read(list(SCAN_COLUMNS)))
    return back


def scan_snapshot(spark: SparkSession, data_dir: str,
                  columns: Sequence[str] = ("loannumber", "observation_dt", "closed_flag", "dti"),
                  lo: dt.date = dt.date(2021, 6, 1), hi: dt.date = dt.date(2021, 12, 31)) -> DataFrame:
    """One subset's columns for a date range, read back from a staged snapshot.

    The range filters the partition column, so only partitions in range are
    listed and read.
    """
    rows = scan_segment_period(spark, data_dir)
    with StagedTable(spark, rows, "snapshot") as table:
        back = _materialize(read_snapshot(spark, table.name, columns, lo, hi))
    return back


def _run_rows(spark: SparkSession, data_dir: str, run_name: str,
              source: DataFrame | None = None) -> tuple[DataFrame, dict[str, Period]]:
    from colsift.plans.prepared import RunRejected, load_segment_rules, settings_problems
    run = load_run(spark, data_dir, run_name)
    rules = {r.name: r for r in load_segment_rules(spark, data_dir)}
    df = source if source is not None else panel(spark, data_dir)
    problems = settings_problems(run, df.columns, set(rules))
    if not problems and not prep.usable(df, rules[run.segment_name]):
        problems = [f"bad_predicate:{run.segment_name}"]
    if problems:
        raise RunRejected(f"run {run.run_name}: " + ", ".join(problems))
    return complete_rows(df, rules[run.segment_name], run.candidates, run.periods()), run.periods()


def stage_run(spark: SparkSession, data_dir: str, run_name: str,
              source: DataFrame | None = None) -> dict[str, StagedTable]:
    """Stage a run's complete rows per period under per-run names (overwrite on rerun).

    ``source`` replaces the panel, for example the panel as of an earlier load time.
    """
    from colsift.sources.snapshots import set_as_of, stage_many
    rows, periods = _run_rows(spark, data_dir, run_name, source)
    sets = {name: rows.where(prep.in_period(period)) for name, period in periods.items()}
    newest = (panel(spark, data_dir) if source is None else source).agg(F.max(LOAD_TS_COL)).first()[0]
    tables = stage_many(spark, sets, f"run_{run_name}",
                        names={name: f"run_{_slug(run_name)}_{name}" for name in sets})
    if newest is not None:
        for table in tables.values():
            set_as_of(spark, table.name, newest)
    return tables


def refresh_run_snapshots(spark: SparkSession, data_dir: str, run_name: str,
                          tables: dict[str, StagedTable]) -> dict[str, int]:
    """Bring a run's staged tables up to date with rows loaded since they were staged.

    Each table notes the latest load time it holds.  Only dates with rows
    loaded after it are rewritten, from the current panel; other partitions
    stay untouched.  The latest load time seen becomes the new mark, so a
    second refresh changes nothing.  Returns the number of rewritten dates
    per period.
    """
    from colsift.sources.snapshots import get_as_of, refresh_partitions, set_as_of
    rows, periods = _run_rows(spark, data_dir, run_name)
    df = panel(spark, data_dir)
    changed = {}
    for name, period in periods.items():
        as_of = get_as_of(spark, tables[name].name)
        fresh = df if as_of is None else df.where(F.col(LOAD_TS_COL) > F.lit(as_of))
        dates = fresh.where(prep.in_period(period)).select(DATE_COL).distinct()
        changed[name] = refresh_partitions(spark, tables[name].name,
                                           rows.where(prep.in_period(period)), dates)
    newest = df.agg(F.max(LOAD_TS_COL)).first()[0]
    for t in tables.values() if newest is not None else ():
        set_as_of(spark, t.name, newest)
    return changed


def _slug(name: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in name.lower())


def staged_counts(spark: SparkSession, tables: dict[str, StagedTable]) -> DataFrame:
    """Rows per period and date, counted in the written tables."""
    parts = [t.read([DATE_COL]).groupBy(DATE_COL).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("period"), DATE_COL, "n_rows")
             for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_run_snapshots(spark: SparkSession, data_dir: str, run_name: str = STANDARD_RUN) -> DataFrame:
    """Stage a run's periods as date-partitioned tables and report rows per date.

    The counts are materialized before the tables are released at the end.
    """
    tables = stage_run(spark, data_dir, run_name)
    try:
        return _materialize(staged_counts(spark, tables))
    finally:
        for t in tables.values():
            t.release()


def dedupe_latest_load(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The panel reduced to each key's latest load, exact repeats collapsed.

    One shuffle by key serves both steps: the latest load is a window over the
    key, and exact repeats, which share a key, collapse where they are.  The
    result is written as a date-partitioned table.
    """
    from colsift.sources.snapshots import stage_database, unique_table_name, write_partitioned
    df = panel(spark, data_dir)
    latest = F.max(LOAD_TS_COL).over(Window.partitionBy(*KEY_COLS))
    kept = df.withColumn("_latest", latest).where(F.col(LOAD_TS_COL) == F.col("_latest")).drop("_latest").distinct()
    name = table or f"{stage_database(spark)}.{unique_table_name('panel_latest_load')}"
    write_partitioned(kept, name)
    return spark.table(name).select(ENTITY_COL, DATE_COL, LOAD_TS_COL, "creditscore", "dti", LABEL_COL)


# -- reference SQL (DuckDB) for the jobs above ----------------------------------

PROJECTED_FEATURES_SQL = """
SELECT dti, creditscore, ltv, loannumber, observation_dt, closed_flag FROM loan_observations
"""

PERIOD_SPLIT_SQL = """
WITH r AS (SELECT * FROM selection_runs WHERE run_name = 'conf30_overlap')
SELECT 'train' AS period, l.loannumber, l.observation_dt, l.load_ts
FROM loan_observations l, r WHERE l.observation_dt BETWEEN r.train_start AND r.train_end
UNION ALL
SELECT 'test', l.loannumber, l.observation_dt, l.load_ts
FROM loan_observations l, r WHERE l.observation_dt BETWEEN r.test_start AND r.test_end
UNION ALL
SELECT 'backtest', l.loannumber, l.observation_dt, l.load_ts
FROM loan_observations l, r
WHERE r.backtest_start IS NOT NULL AND r.backtest_end IS NOT NULL
  AND l.observation_dt BETWEEN r.backtest_start AND r.backtest_end
"""

LATEST_LOAD_SQL = """
WITH latest AS (
  SELECT loannumber, observation_dt, max(load_ts) AS load_ts FROM loan_observations GROUP BY 1, 2)
SELECT loannumber, observation_dt, load_ts, creditscore, dti, closed_flag
FROM (SELECT DISTINCT l.* FROM loan_observations l JOIN latest USING (loannumber, observation_dt, load_ts))
"""
