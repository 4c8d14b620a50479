"""Staged snapshots: prepared sets written as date-partitioned tables.

A staged table cuts the lineage of a prepared set: later passes (a search
reads its train and test sets dozens of times) start from the written files
instead of re-running the scan, and survive the loss of executors.  Tables
are managed tables in a database under the shared ``spark.checkpoint.dir``,
so dropping one also deletes its files.

Writes go through a rebalance on the partition column: adaptive execution
coalesces small dates into one file and splits a hot date into several, so
no single task writes a skewed date alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsift.session import checkpoint_root, unique_suffix

STAGE_DATABASE = "colsift_stage"
AS_OF_PROPERTY = "colsift.as_of"


def stage_database(spark: SparkSession) -> str:
    """Create (once) and return the staging database under the checkpoint root."""
    location = f"{checkpoint_root(spark)}/{STAGE_DATABASE}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STAGE_DATABASE} LOCATION '{location}'")
    return STAGE_DATABASE


def _safe(name: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in name.lower())


def unique_table_name(prefix: str) -> str:
    return f"{_safe(prefix)}_{unique_suffix()}"


def write_partitioned(df: DataFrame, table: str, partition_col: str | None = "observation_dt") -> None:
    """Overwrite ``table`` with ``df``, one folder per partition value; without a partition column, as it is."""
    if partition_col is None:
        df.write.mode("overwrite").format("parquet").saveAsTable(table)
        return
    (df.hint("rebalance", partition_col)
       .write.mode("overwrite").format("parquet")
       .partitionBy(partition_col).saveAsTable(table))


class StagedTable:
    """A uniquely named, date-partitioned table released when the block ends.

    ``with StagedTable(spark, df, "train") as t: t.read()`` writes ``df``,
    yields the handle, and drops the table and its files on exit, also after
    an error.  ``write`` may be called again to overwrite it.
    """

    def __init__(self, spark: SparkSession, df: DataFrame | None, prefix: str,
                 partition_col: str | None = "observation_dt", name: str | None = None):
        self.spark = spark
        self.partition_col = partition_col
        self.name = f"{stage_database(spark)}.{name or unique_table_name(prefix)}"
        self._written = False
        if df is not None:
            self.write(df)

    def write(self, df: DataFrame) -> "StagedTable":
        write_partitioned(df, self.name, self.partition_col)
        self._written = True
        return self

    def read(self, columns: Sequence[str] | None = None,
             lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
        return scan_snapshot(self.spark, self.name, columns, lo, hi, self.partition_col)

    def release(self) -> None:
        if self._written:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self._written = False

    def __enter__(self) -> "StagedTable":
        return self

    def __exit__(self, *exc) -> None:
        self.release()


def scan_snapshot(spark: SparkSession, table: str, columns: Sequence[str] | None = None,
                  lo: dt.date | None = None, hi: dt.date | None = None,
                  partition_col: str = "observation_dt") -> DataFrame:
    """Columns of a staged table for an inclusive date range.

    The range is a filter on the partition column, so only the partitions in
    range are listed and read.
    """
    df = spark.table(table)
    if lo is not None:
        df = df.where(F.col(partition_col) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(partition_col) <= F.lit(hi))
    return df.select(*columns) if columns else df


def set_as_of(spark: SparkSession, table: str, as_of: dt.datetime) -> None:
    """Record, in UTC, up to which load time a staged table is complete."""
    text = as_of.astimezone(dt.timezone.utc).isoformat()
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{AS_OF_PROPERTY}' = '{text}')")


def get_as_of(spark: SparkSession, table: str) -> dt.datetime | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    for r in rows:
        if r["key"] == AS_OF_PROPERTY:
            return dt.datetime.fromisoformat(r["value"])
    return None


@contextmanager
def _dynamic_overwrite(spark: SparkSession):
    """Let overwriting inserts replace only the partitions they write.

    Inserts into a table follow the session's setting and no option of the
    writer; under Spark's default they would empty the whole table.
    """
    name = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(name)
    spark.conf.set(name, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def refresh_partitions(spark: SparkSession, table: str, current: DataFrame,
                       changed_dates: DataFrame, partition_col: str = "observation_dt") -> int:
    """Rewrite only the partitions whose dates appear in ``changed_dates``.

    ``current`` is the set as staging it now would produce.  Its rows on
    changed dates replace those partitions (dynamic partition overwrite);
    changed dates that now hold no rows are dropped; every other partition
    is left untouched.  Returns the number of changed dates.
    """
    dates = [r[0] for r in changed_dates.select(partition_col).distinct().collect()]
    if not dates:
        return 0
    fresh = current.join(F.broadcast(changed_dates.select(partition_col).distinct()),
                         partition_col, "left_semi")
    cols = spark.table(table).columns
    with _dynamic_overwrite(spark):
        (fresh.select(*cols).hint("rebalance", partition_col)
              .write.mode("overwrite").insertInto(table))
    present = {r[0] for r in fresh.select(partition_col).distinct().collect()}
    for d in dates:
        if d not in present:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION "
                      f"({partition_col} = DATE'{d.isoformat()}')")
    return len(dates)


def stage_many(spark: SparkSession, sets: Mapping[str, DataFrame], prefix: str,
               names: Mapping[str, str] | None = None,
               partition_col: str = "observation_dt") -> dict[str, StagedTable]:
    """Stage several sets at once, as concurrent Spark jobs.

    Writing a set is bound by per-file latency as much as by data, so the
    periods of a run are written side by side.  If any write fails, the
    tables already written are released before the error propagates.
    """
    names = names or {}
    out: dict[str, StagedTable] = {}
    errors = []

    def write(item):
        key, df = item
        try:
            out[key] = StagedTable(spark, df, f"{prefix}_{key}", partition_col, name=names.get(key))
        except BaseException as exc:
            errors.append(exc)

    with ThreadPoolExecutor(max_workers=max(1, len(sets))) as pool:
        list(pool.map(write, sets.items()))
    if errors:
        for t in out.values():
            t.release()
        raise errors[0]
    return {k: out[k] for k in sets}
