"""Data-quality and configuration reports over the panel and its settings.

Reports that cover many runs, segments or candidates compute all their
counts in one scan with conditional aggregates, then unpivot the single
result row; per-key reports rely on partial aggregation, so a hot key costs
one row per task rather than one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colsift.functions.columns import all_finite, is_binary_label, is_finite, month_start, utc_date
from colsift.operators.joins import inner_join
from colsift.operators.logistic import periods_in, role_columns
from colsift.operators.metrics import running_totals
from colsift.operators.prepare import (
    DATE_COL, ENTITY_COL, KEY_COLS, LABEL_COL, LOAD_TS_COL, in_period, predicate, predicate_problems,
    tag_segments, usable)
from colsift.plans.extracts import clean_csv_extract
from colsift.plans.prepared import STANDARD_RUN, complete_rows, panel, settings_problems
from colsift.sources.config import (
    FEATURE_EXTRACT_CSV, SEGMENT_RULES, RunConfig, SegmentRule, collect_small, load_registry, load_run, load_runs,
    load_segment_rules, read_table)

FULL_RUN = "gov15_clean_full"


def _unpivot(row_df: DataFrame, entries: Sequence[tuple[str, dict[str, Column]]],
             schema: dict[str, str]) -> DataFrame:
    """Turn one aggregate row into one row per entry (name plus fields)."""
    structs = [F.struct(F.lit(name).alias("_name"), *[c.alias(k) for k, c in fields.items()])
               for name, fields in entries]
    out = row_df.select(F.inline(F.array(*structs)))
    return out.select(*[F.col(k).cast(t).alias(k) for k, t in schema.items()])


# -- panel reports --------------------------------------------------------

def candidate_null_profile(spark: SparkSession, data_dir: str, run_name: str = FULL_RUN) -> DataFrame:
    """NULL, NaN and infinite counts of every candidate, in one scan."""
    run = load_run(spark, data_dir, run_name)
    df = panel(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(run.candidates):
        x = F.col(c).cast("double")
        aggs += [F.count_if(F.col(c).isNull()).alias(f"null{i}"),
                 F.count_if(F.isnan(x)).alias(f"nan{i}"),
                 F.count_if(F.abs(x) == F.lit(float("inf"))).alias(f"inf{i}")]
    row = df.agg(*aggs)
    entries = [(c, {"n_rows": F.col("n"), "n_null": F.col(f"null{i}"), "n_nan": F.col(f"nan{i}"),
                    "n_inf": F.col(f"inf{i}"),
                    "n_incomplete": F.col(f"null{i}") + F.col(f"nan{i}") + F.col(f"inf{i}")})
               for i, c in enumerate(run.candidates)]
    return _unpivot(row, entries, {"_name": "string", "n_rows": "bigint", "n_null": "bigint",
                                   "n_nan": "bigint", "n_inf": "bigint", "n_incomplete": "bigint"}
                    ).withColumnRenamed("_name", "candidate")


def _run_train_rows(spark: SparkSession, data_dir: str, run: RunConfig) -> DataFrame:
    rules = {r.name: r for r in load_segment_rules(spark, data_dir)}
    rows = complete_rows(panel(spark, data_dir), rules[run.segment_name], run.candidates, run.periods())
    return rows.where(in_period(run.train))


def candidate_summary_stats(spark: SparkSession, data_dir: str, run_name: str = STANDARD_RUN) -> DataFrame:
    """Count, mean, sample spread and range of each candidate on the run's train rows."""
    run = load_run(spark, data_dir, run_name)
    rows = _run_train_rows(spark, data_dir, run)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(run.candidates):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = rows.agg(*aggs)
    entries = [(c, {"n": F.col("n"), "mean": F.col(f"m{i}"),
                    "stddev": F.when(F.col("n") >= 2, F.col(f"s{i}")),
                    "min": F.col(f"lo{i}"), "max": F.col(f"hi{i}")})
               for i, c in enumerate(run.candidates)]
    return _unpivot(row, entries, {"_name": "string", "n": "bigint", "mean": "double",
                                   "stddev": "double", "min": "double", "max": "double"}
                    ).withColumnRenamed("_name", "candidate")


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def candidate_quantiles_approx(spark: SparkSession, data_dir: str, run_name: str = STANDARD_RUN,
                               quantiles: Sequence[float] = QUANTILES,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of each candidate on the run's train rows.

    ``percentile_approx`` with ``accuracy`` keeps the rank error within
    n / accuracy, in one aggregation with bounded memory per task.
    """
    run = load_run(spark, data_dir, run_name)
    rows = _run_train_rows(spark, data_dir, run)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    row = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(f"q{i}")
                     for i, c in enumerate(run.candidates)])
    entries = [(c, {"q": F.lit(float(q)), "value": F.col(f"q{i}")[j]})
               for i, c in enumerate(run.candidates) for j, q in enumerate(quantiles)]
    return _unpivot(row, entries, {"_name": "string", "q": "double", "value": "double"}
                    ).withColumnRenamed("_name", "candidate")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on more than one row, with distinct-row and distinct-load counts.

    Distinct rows are counted with ``distinct`` (NULL equals NULL, NaN equals
    NaN there), which merges repeats on the map side.
    """
    df = panel(spark, data_dir)
    per_key = (df.groupBy(*KEY_COLS)
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_distinct(LOAD_TS_COL).alias("n_load_ts"))
                 .where(F.col("n_rows") > 1))
    distinct_rows = df.distinct().groupBy(*KEY_COLS).agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    return per_key.join(distinct_rows, list(KEY_COLS)).select(
        *KEY_COLS, "n_rows", "n_distinct_rows", "n_load_ts")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observation month: rows, late rows (loaded > 1 day after) and the worst delay."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    delay = F.datediff(utc_date(LOAD_TS_COL, tz), F.col(DATE_COL))
    return (panel(spark, data_dir)
            .groupBy(month_start(DATE_COL).alias("obs_month"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(delay > 1).alias("n_late"),
                 F.max(delay).cast("int").alias("max_delay_days")))


def top_loans_by_rows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k loans holding the most rows (ties to the smaller loan number)."""
    df = panel(spark, data_dir)
    total = df.count()
    per_loan = (df.groupBy(ENTITY_COL)
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.count_distinct(DATE_COL).alias("n_dates")))
    top = per_loan.orderBy(F.col("n_rows").desc(), F.col(ENTITY_COL).asc()).limit(k).collect()
    rows = [(r[ENTITY_COL], r["n_rows"], r["n_dates"], r["n_rows"] / total, i + 1)
            for i, r in enumerate(top)]
    return spark.createDataFrame(rows, "loannumber bigint, n_rows bigint, n_dates bigint, "
                                       "share double, rank int")


# -- segment reports ------------------------------------------------------

def _rules_df(spark: SparkSession, rules: Sequence[SegmentRule]) -> DataFrame:
    return spark.createDataFrame([(r.name, i) for i, r in enumerate(rules)],
                                 "segment_name string, _order int")


def segment_membership_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each active segment and how many of its rows other segments share."""
    rules = load_segment_rules(spark, data_dir)
    df = panel(spark, data_dir)
    n_match = F.lit(0)
    for r in rules:
        if usable(df, r):
            n_match = n_match + F.coalesce(predicate(r), F.lit(False)).cast("int")
    tagged = tag_segments(df.withColumn("_n_match", n_match), rules)
    counts = (tagged.groupBy("segment_name")
                    .agg(F.count(F.lit(1)).alias("n_rows"),
                         F.count_distinct(ENTITY_COL).alias("n_loans"),
                         F.count_if(F.col(LABEL_COL) == 1).alias("n_closed"),
                         F.count_if(F.col("_n_match") > 1).alias("n_shared")))
    return (_rules_df(spark, rules).join(counts, "segment_name", "left")
            .select("segment_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_rows", "n_loans", "n_closed", "n_shared")]))


def label_rate_by_segment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly row count, labelled count and closing rate of each active segment."""
    rules = load_segment_rules(spark, data_dir)
    tagged = tag_segments(panel(spark, data_dir), rules)
    return (tagged.groupBy("segment_name", month_start(DATE_COL).alias("obs_month"))
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.count(LABEL_COL).alias("n_labelled"),
                       F.avg(F.col(LABEL_COL).cast("double")).alias("closed_rate")))


def approx_distinct_loans_by_segment(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct loans per active segment (HyperLogLog++, bounded memory)."""
    rules = load_segment_rules(spark, data_dir)
    tagged = tag_segments(panel(spark, data_dir), rules)
    counts = tagged.groupBy("segment_name").agg(
        F.approx_count_distinct(ENTITY_COL, rsd).alias("n_loans_approx"))
    return (_rules_df(spark, rules).join(counts, "segment_name", "left")
            .select("segment_name", F.coalesce("n_loans_approx", F.lit(0)).cast("bigint")
                    .alias("n_loans_approx")))


def constant_and_collinear_candidates(spark: SparkSession, data_dir: str,
                                      run_name: str = FULL_RUN) -> DataFrame:
    """Candidates constant in a segment, or equal on every row to an earlier one.

    Two passes: the first takes each candidate's count, range and sum per
    segment; only pairs with the same signature can be copies, and the second
    pass checks just those pairs row by row.
    """
    run = load_run(spark, data_dir, run_name)
    rules = load_segment_rules(spark, data_dir)
    cands = list(run.candidates)
    rows = panel(spark, data_dir).where(all_finite(cands) & is_binary_label(LABEL_COL))
    tagged = tag_segments(rows, rules).cache()
    x = [F.col(c).cast("double") for c in cands]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(cands)):
        aggs += [F.min(x[i]).alias(f"lo{i}"), F.max(x[i]).alias(f"hi{i}"), F.sum(x[i]).alias(f"s{i}")]
    stats = {r["segment_name"]: r for r in tagged.groupBy("segment_name").agg(*aggs).collect()}
    pairs: dict[str, list[tuple[int, int]]] = {}
    for seg, r in stats.items():
        sig = [(r[f"lo{i}"], r[f"hi{i}"], r[f"s{i}"]) for i in range(len(cands))]
        pairs[seg] = [(i, j) for i in range(len(cands)) for j in range(i) if sig[i] == sig[j]]
    checks = sorted({p for ps in pairs.values() for p in ps})
    differs: dict[str, dict[tuple[int, int], int]] = {}
    if checks:
        found = tagged.groupBy("segment_name").agg(
            *[F.max((x[i] != x[j]).cast("int")).alias(f"d{i}_{j}") for i, j in checks]).collect()
        differs = {r["segment_name"]: {(i, j): r[f"d{i}_{j}"] for i, j in checks} for r in found}
    tagged.unpersist()
    out = []
    for rule in rules:
        r = stats.get(rule.name)
        if r is None or not r["n"]:
            continue
        for i, c in enumerate(cands):
            if r[f"lo{i}"] == r[f"hi{i}"]:
                out.append((rule.name, c, "constant", None))
            for j in range(i):
                if (i, j) in pairs[rule.name] and differs[rule.name][(i, j)] == 0:
                    out.append((rule.name, c, "duplicate", cands[j]))
                    break
    return spark.createDataFrame(out, "segment_name string, candidate string, issue string, other string")


def candidate_drift_by_month(spark: SparkSession, data_dir: str, run_name: str = FULL_RUN,
                             bands: int = 10, least_share: float = 0.0001) -> DataFrame:
    """How far each candidate has moved from the run's training period, per segment and later month.

    The limits between a candidate's bands are its exact quantiles on the segment's training rows. Missing
    and infinite values have a band of their own. ``drift`` is the population stability index: the
    sum over bands of (s - t) * ln(s / t), with s and t the band's shares of the month's and the
    training rows, each at least ``least_share``. All rows count, labelled or not.
    """
    run = load_run(spark, data_dir, run_name)
    df = panel(spark, data_dir)
    rules = load_segment_rules(spark, data_dir)
    trained = in_period(run.train)
    rows = df.where(trained | (F.col(DATE_COL) > F.lit(run.train.end)))
    values = F.array(*[F.struct(F.lit(i).alias("candidate"), F.col(c).cast("double").alias("value"))
                       for i, c in enumerate(run.candidates)])
    group = ["segment", "candidate"]

    counts = (tag_segments(rows.where(trained), rules, index_col="segment").select("segment", F.inline(values)).where(is_finite("value"))
              .groupBy(*group, "value").agg(F.count("*").alias("n")))
    placed = running_totals(counts, group, "value", "n", "below")
    sizes = placed.groupBy(*group).agg(F.sum("n").alias("size"))
    reached = (F.col("below") + F.col("n")) * bands
    limits = placed.join(sizes, group).groupBy(*group).agg(F.array_distinct(F.array(*[
        F.min(F.when(reached >= k * F.col("size"), F.col("value"))) for k in range(1, bands)])).alias("limits"))
    # One short row per segment and candidate, however long the panel.
    limits = {(r["segment"], r["candidate"]): r["limits"] for r in limits.collect()}

    month = F.when(trained, -1).otherwise(F.year(DATE_COL) * 12 + F.month(DATE_COL) - 1)
    counted = [f"band{b}" for b in range(bands + 1)]
    segments = role_columns([F.when(predicate(r), 1) if usable(df, r) else F.lit(0) for r in rules])
    found = (rows.select(*segments, month.alias("month"), *[F.col(c).cast("double") for c in run.candidates])
             .mapInArrow(_band_counts(limits, len(rules), len(run.candidates), bands),
                         "segment int, month int, candidate int, " + ", ".join(f"{c} bigint" for c in counted))
             .groupBy(*group, "month").agg(*[F.sum(c).alias(c) for c in counted])
             .withColumn("n_rows", sum((F.col(c) for c in counted[1:]), F.col(counted[0]))))
    base = F.max(F.when(F.col("month") == -1, F.struct("n_rows", *counted))).over(Window.partitionBy(*group))

    def moved(band: str) -> Column:
        s = F.greatest(F.col(band) / F.col("n_rows"), F.lit(least_share))
        t = F.greatest(F.col(f"base.{band}") / F.col("base.n_rows"), F.lit(least_share))
        return (s - t) * F.log(s / t)

    def name(names: Sequence[str], number: str) -> Column:
        return F.get(F.array(*map(F.lit, names)), F.col(number))

    drift = sum(map(moved, counted[1:]), moved(counted[0]))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return found.withColumn("base", base).where("month >= 0 AND base IS NOT NULL").select(
        name([r.name for r in rules], "segment").alias("segment_name"), name(run.candidates, "candidate").alias("candidate"),
        first_day.alias("obs_month"), "n_rows", drift.alias("drift"))


def _band_counts(limits: dict[tuple[int, int], list[float]], n_segments: int, n_candidates: int, bands: int):
    """Function for ``mapInArrow``: a task's rows by segment, month, candidate and band."""
    def run(batches):
        total: dict[tuple[int, int], np.ndarray] = {}
        for rb in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in rb.columns]
            month, values = columns[-n_candidates - 1], columns[-n_candidates:]
            for s in range(n_segments):
                own = np.flatnonzero(periods_in(columns, s))
                months, place = np.unique(month[own], return_inverse=True)
                found = np.empty((n_candidates, len(months), bands + 1), dtype=np.int64)
                for c, column in enumerate(values):
                    x = column[own].astype(np.float64)
                    band = np.where(np.isfinite(x), np.searchsorted(limits.get((s, c), []), x), bands)
                    found[c] = np.bincount(place * (bands + 1) + band, minlength=found[c].size).reshape(found[c].shape)
                for k, m in enumerate(months):
                    total[s, m] = total.get((s, m), 0) + found[:, k]
        for (s, m), found in total.items():
            fixed = [np.full(n_candidates, s), np.full(n_candidates, m), np.arange(n_candidates)]
            yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int32()) for x in fixed), *map(pa.array, found.T.copy())],
                                             names=["segment", "month", "candidate", *(f"band{b}" for b in range(bands + 1))])

    return run


# -- run reports (one scan for all runs) ----------------------------------

def _valid_runs(spark: SparkSession, data_dir: str) -> list[tuple[RunConfig, SegmentRule]]:
    """Runs whose candidates are all panel columns and whose segment is active."""
    cols = set(panel(spark, data_dir).columns)
    rules = {r.name: r for r in load_segment_rules(spark, data_dir)}
    df = panel(spark, data_dir)
    return [(run, rules[run.segment_name]) for run in load_runs(spark, data_dir).values()
            if run.segment_name in rules and run.candidates and all(c in cols for c in run.candidates)
            and usable(df, rules[run.segment_name])]


def _run_period_aggs(runs, measures) -> tuple[list[Column], list[tuple]]:
    aggs, keys = [], []
    for r_i, (run, rule) in enumerate(runs):
        base = F.coalesce(predicate(rule), F.lit(False)) & all_finite(run.candidates)
        for name, period in run.periods().items():
            cond = base & in_period(period)
            for m_name, m_cond in measures.items():
                aggs.append(F.count_if(cond & m_cond).alias(f"r{r_i}_{name}_{m_name}"))
            keys.append((r_i, run.run_name, name))
    return aggs, keys


def count_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows of every valid run and period, all counted in one scan."""
    runs = _valid_runs(spark, data_dir)
    aggs, keys = _run_period_aggs(runs, {"n": is_binary_label(LABEL_COL)})
    row = panel(spark, data_dir).agg(*aggs) if aggs else None
    entries = [(f"{rn}|{p}", {"run_name": F.lit(rn), "period": F.lit(p),
                              "n_rows": F.col(f"r{ri}_{p}_n")}) for ri, rn, p in keys]
    if row is None:
        return spark.createDataFrame([], "run_name string, period string, n_rows bigint")
    return _unpivot(row, entries, {"run_name": "string", "period": "string", "n_rows": "bigint"})


def period_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label classes and unlabelled rows of every valid run and period, in one scan."""
    runs = _valid_runs(spark, data_dir)
    y = F.col(LABEL_COL)
    aggs, keys = _run_period_aggs(runs, {"pos": y == 1, "neg": y == 0, "unl": y.isNull()})
    schema = {"run_name": "string", "period": "string", "n_pos": "bigint", "n_neg": "bigint",
              "n_unlabelled": "bigint"}
    if not aggs:
        return spark.createDataFrame([], ", ".join(f"{k} {v}" for k, v in schema.items()))
    row = panel(spark, data_dir).agg(*aggs)
    entries = [(f"{rn}|{p}", {"run_name": F.lit(rn), "period": F.lit(p),
                              "n_pos": F.col(f"r{ri}_{p}_pos"), "n_neg": F.col(f"r{ri}_{p}_neg"),
                              "n_unlabelled": F.col(f"r{ri}_{p}_unl")}) for ri, rn, p in keys]
    return _unpivot(row, entries, schema)


def train_test_overlap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days shared by each valid run's train and test periods and the complete rows in them."""
    runs = _valid_runs(spark, data_dir)
    aggs, meta = [], []
    for i, (run, rule) in enumerate(runs):
        lo, hi = max(run.train.start, run.test.start), min(run.train.end, run.test.end)
        days = run.train.overlap_days(run.test)
        cond = (F.coalesce(predicate(rule), F.lit(False)) & all_finite(run.candidates)
                & is_binary_label(LABEL_COL) & F.col(DATE_COL).between(F.lit(lo), F.lit(hi)))
        aggs.append((F.count_if(cond) if days > 0 else F.lit(0)).alias(f"r{i}"))
        meta.append((run.run_name, days))
    if not aggs:
        return spark.createDataFrame([], "run_name string, overlap_days int, n_rows bigint")
    row = panel(spark, data_dir).agg(*aggs)
    entries = [(rn, {"run_name": F.lit(rn), "overlap_days": F.lit(days), "n_rows": F.col(f"r{i}")})
               for i, (rn, days) in enumerate(meta)]
    return _unpivot(row, entries, {"run_name": "string", "overlap_days": "int", "n_rows": "bigint"})


# -- configuration checks -------------------------------------------------

def validate_segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of every segment rule: parse errors, unknown columns, repeats, no rows."""
    rows = collect_small(read_table(spark, data_dir, SEGMENT_RULES))
    df = panel(spark, data_dir)
    names = [r["segment_name"] for r in rows]
    problems: list[tuple[str, str]] = []
    countable: dict[str, str] = {}
    for r in rows:
        ok, unknown = predicate_problems(df, r["predicate"])
        if not ok and not unknown:
            problems.append((r["segment_name"], "parse_error"))
        for u in unknown:
            problems.append((r["segment_name"], f"unknown_column:{u}"))
        if names.count(r["segment_name"]) > 1:
            problems.append((r["segment_name"], "repeated_name"))
        if ok and not unknown and r["is_active"] == 1:
            countable.setdefault(r["segment_name"] + "\x00" + r["predicate"], r["predicate"])
    if countable:
        keys = list(countable)
        counts = df.agg(*[F.count_if(F.coalesce(F.expr(countable[k]), F.lit(False))).alias(f"c{i}")
                          for i, k in enumerate(keys)]).first()
        for i, k in enumerate(keys):
            if counts[f"c{i}"] == 0:
                problems.append((k.split("\x00")[0], "no_rows"))
    problems = list(dict.fromkeys(problems))
    return spark.createDataFrame(problems, "segment_name string, problem string")


def validate_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of every configured run, from its settings and from its rows.

    Runs on panel columns alone are counted in one scan.  Those that also name
    partner columns are counted on the panel joined with the cleaned extract.
    A segment whose predicate cannot be used has no rows.
    """
    df = panel(spark, data_dir)
    side = clean_csv_extract(spark, data_dir).valid
    extra = set(read_table(spark, data_dir, FEATURE_EXTRACT_CSV).columns) - set(KEY_COLS)
    known = set(df.columns) | extra
    rules = {r.name: r for r in load_segment_rules(spark, data_dir)}
    runs = list(load_runs(spark, data_dir).values())
    problems: list[tuple[str, str]] = []
    for run in runs:
        problems += [(run.run_name, p) for p in settings_problems(run, list(known), set(rules))]
        if run.backtest_raw.count(None) == 1:
            problems.append((run.run_name, "bad_period:backtest"))

    joined = inner_join(df, side, list(KEY_COLS))
    checked = [run for run in runs if run.segment_name in rules]
    for rows, own in ((df, [r for r in checked if not extra & set(r.candidates)]),
                      (joined, [r for r in checked if extra & set(r.candidates)])):
        aggs = []
        for i, run in enumerate(own):
            rule = rules[run.segment_name]
            base = ((F.coalesce(predicate(rule), F.lit(False)) if usable(df, rule) else F.lit(False))
                    & all_finite([c for c in dict.fromkeys(run.candidates) if c in rows.columns])
                    & is_binary_label(LABEL_COL))
            train = base & in_period(run.train)
            aggs += [F.count_if(train).alias(f"train{i}"),
                     F.count_if(train & (F.col(LABEL_COL) == 1)).alias(f"closed{i}"),
                     F.count_if(base & in_period(run.test)).alias(f"test{i}")]
        counts = rows.agg(*aggs).first() if aggs else None
        for i, run in enumerate(own):
            if counts[f"train{i}"] == 0:
                problems.append((run.run_name, "empty_train"))
            elif counts[f"closed{i}"] in (0, counts[f"train{i}"]):
                problems.append((run.run_name, "one_class_train"))
            if counts[f"test{i}"] == 0:
                problems.append((run.run_name, "empty_test"))
    return spark.createDataFrame(list(dict.fromkeys(problems)), "run_name string, problem string")


def registry_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of every registered model's feature list: unknown, repeated, empty."""
    cols = set(panel(spark, data_dir).columns)
    problems = []
    seen = set()
    for m in load_registry(spark, data_dir):
        key = (m.segment_name, m.model_version)
        if key in seen:
            continue
        seen.add(key)
        if not m.features:
            problems.append((*key, "empty"))
        for name in dict.fromkeys(m.features):
            if name not in cols:
                problems.append((*key, f"unknown_feature:{name}"))
            if m.features.count(name) > 1:
                problems.append((*key, f"repeated_feature:{name}"))
    return spark.createDataFrame(problems, "segment_name string, model_version int, problem string")


# -- reference SQL (DuckDB) for the reports above ------------------------------

LATE_ARRIVALS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', observation_dt) AS DATE) AS obs_month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', load_ts) AS DATE) - observation_dt > 1) AS n_late,
       CAST(max(CAST(timezone('UTC', load_ts) AS DATE) - observation_dt) AS INTEGER) AS max_delay_days
FROM loan_observations
GROUP BY 1
"""

TOP_LOANS_BY_ROWS_SQL = """
WITH per_loan AS (
  SELECT loannumber, count(*) AS n_rows, count(DISTINCT observation_dt) AS n_dates
  FROM loan_observations GROUP BY loannumber)
SELECT loannumber, n_rows, n_dates,
       n_rows / (SELECT count(*) FROM loan_observations) AS share,
       CAST(row_number() OVER (ORDER BY n_rows DESC, loannumber) AS INTEGER) AS rank
FROM per_loan
QUALIFY rank <= 10
"""

DUPLICATE_KEYS_SQL = """
WITH per_key AS (
  SELECT loannumber, observation_dt, count(*) AS n_rows, count(DISTINCT load_ts) AS n_load_ts
  FROM loan_observations GROUP BY 1, 2 HAVING count(*) > 1),
distinct_rows AS (
  SELECT loannumber, observation_dt, count(*) AS n_distinct_rows
  FROM (SELECT DISTINCT * FROM loan_observations) GROUP BY 1, 2)
SELECT p.loannumber, p.observation_dt, p.n_rows, d.n_distinct_rows, p.n_load_ts
FROM per_key p JOIN distinct_rows d USING (loannumber, observation_dt)
"""

REGISTRY_EMPTY_LISTS_SQL = """
SELECT DISTINCT segment_name, model_version, 'empty' AS problem
FROM model_registry WHERE len(features) = 0
"""
