"""Configuration tables: segment rules, selection runs and the model registry.

These tables are small and fixed in size (one row per rule, run or approved
model), so they are read to the driver to build query plans.  The panel itself never passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PANEL = "loan_observations"
SEGMENT_RULES = "segment_rules"
SELECTION_RUNS = "selection_runs"
MODEL_REGISTRY = "model_registry"
FEATURE_EXTRACT_CSV = "feature_extract_csv"
FEATURE_EXTRACT_JSON = "feature_extract_json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def collect_small(df: DataFrame) -> list:
    """A configuration table's rows in file order."""
    return (df.withColumn("_ordinal", F.monotonically_increasing_id())
              .orderBy("_ordinal").drop("_ordinal").collect())


@dataclass(frozen=True)
class SegmentRule:
    """A named row filter: a SQL boolean expression over panel columns."""
    name: str
    predicate: str


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""
    start: dt.date
    end: dt.date

    def days(self) -> int:
        return (self.end - self.start).days + 1

    def overlap_days(self, other: "Period") -> int:
        lo, hi = max(self.start, other.start), min(self.end, other.end)
        return max(0, (hi - lo).days + 1)


@dataclass(frozen=True)
class RunConfig:
    """One configured selection run."""
    run_name: str
    segment_name: str
    train: Period
    test: Period
    backtest: Period | None
    candidates: tuple[str, ...]
    pinned: tuple[str, ...] = ()
    initial: tuple[str, ...] | None = None
    seed: int = 0
    patience: int = 3
    min_improvement: float = 0.0005
    allow_overlap: bool = False
    # The raw backtest ends, kept to report a half-set backtest period.
    backtest_raw: tuple = field(default=(None, None), compare=False)

    def periods(self) -> dict[str, Period]:
        """Named periods with both ends set, in train, test, backtest order."""
        out = {"train": self.train, "test": self.test}
        if self.backtest is not None:
            out["backtest"] = self.backtest
        return out

    def with_changes(self, **changes) -> "RunConfig":
        return replace(self, **changes)


def load_segment_rules(spark: SparkSession, data_dir: str,
                       active_only: bool = True) -> list[SegmentRule]:
    """Rules in table order; a name's first row wins; inactive ones skipped."""
    rows = collect_small(read_table(spark, data_dir, SEGMENT_RULES))
    seen: dict[str, SegmentRule] = {}
    for r in rows:
        if active_only and r["is_active"] != 1:
            continue
        if r["segment_name"] not in seen:
            seen[r["segment_name"]] = SegmentRule(r["segment_name"], r["predicate"])
    return list(seen.values())


def segment_rule(spark: SparkSession, data_dir: str, name: str) -> SegmentRule:
    """The first active rule of a name; KeyError when there is none."""
    for rule in load_segment_rules(spark, data_dir):
        if rule.name == name:
            return rule
    raise KeyError(f"no active segment rule named {name!r}")


def _period(start, end) -> Period | None:
    if start is None or end is None:
        return None
    return Period(start, end)


def run_from_row(r) -> RunConfig:
    initial = r["initial"]
    return RunConfig(
        run_name=r["run_name"],
        segment_name=r["segment_name"],
        train=Period(r["train_start"], r["train_end"]),
        test=Period(r["test_start"], r["test_end"]),
        backtest=_period(r["backtest_start"], r["backtest_end"]),
        candidates=tuple(r["candidates"] or ()),
        pinned=tuple(r["pinned"] or ()),
        initial=None if initial is None else tuple(initial),
        seed=int(r["seed"]),
        patience=int(r["patience"]),
        min_improvement=float(r["min_improvement"]),
        allow_overlap=bool(r["allow_overlap"]),
        backtest_raw=(r["backtest_start"], r["backtest_end"]),
    )


def load_runs(spark: SparkSession, data_dir: str) -> dict[str, RunConfig]:
    """All configured runs by name, in table order."""
    rows = collect_small(read_table(spark, data_dir, SELECTION_RUNS))
    return {r["run_name"]: run_from_row(r) for r in rows}


def load_run(spark: SparkSession, data_dir: str, run_name: str) -> RunConfig:
    runs = load_runs(spark, data_dir)
    if run_name not in runs:
        raise KeyError(f"no selection run named {run_name!r}")
    return runs[run_name]


@dataclass(frozen=True)
class RegisteredModel:
    segment_name: str
    model_version: int
    features: tuple[str, ...]
    approved_ts: dt.datetime


def load_registry(spark: SparkSession, data_dir: str) -> list[RegisteredModel]:
    rows = collect_small(read_table(spark, data_dir, MODEL_REGISTRY))
    return [RegisteredModel(r["segment_name"], int(r["model_version"]),
                            tuple(r["features"] or ()), r["approved_ts"])
            for r in rows]


def latest_model(models: list[RegisteredModel], segment_name: str) -> RegisteredModel | None:
    """The latest approval of a segment; ties go to the higher version."""
    mine = [m for m in models if m.segment_name == segment_name]
    if not mine:
        return None
    return max(mine, key=lambda m: (m.approved_ts, m.model_version))
