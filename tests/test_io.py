"""Staging, scanning back, versioned JSON, and the partner extract readers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from colsift.sources.results import read_results_json, write_results_json
from colsift.sources.snapshots import StagedTable, refresh_partitions, scan_snapshot


def rows(spark):
    data = [(1, dt.date(2021, 1, d % 5 + 1), float(d)) for d in range(20)] + [(1, dt.date(2021, 1, 1), 0.0)]
    return spark.createDataFrame(data, "k bigint, observation_dt date, v double")


def test_staged_table_overwrites_and_releases(spark):
    df = rows(spark)
    table = StagedTable(spark, df, "unit")
    table.write(df)
    assert table.read().count() == df.count()
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table.name}").where("col_name = 'Location'").first()[1]
    table.release()
    assert not spark.catalog.tableExists(table.name)
    assert not os.path.exists(location.replace("file:", ""))


def test_staged_table_released_after_error(spark):
    df = rows(spark)
    with pytest.raises(RuntimeError):
        with StagedTable(spark, df, "unit") as table:
            name = table.name
            raise RuntimeError("made up for the test")
    assert not spark.catalog.tableExists(name)


def test_scan_reads_only_partitions_in_range(spark):
    df = rows(spark)
    with StagedTable(spark, df, "unit") as table:
        out = scan_snapshot(spark, table.name, ["k", "v"], dt.date(2021, 1, 2), dt.date(2021, 1, 3))
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters" in plan and "observation_dt" in plan
        assert out.count() == df.where(F.col("observation_dt").between("2021-01-02", "2021-01-03")).count()


def test_refresh_rewrites_only_changed_dates(spark):
    old = rows(spark)
    with StagedTable(spark, old, "unit") as table:
        new = old.union(spark.createDataFrame([(2, dt.date(2021, 1, 2), 9.0)], old.schema))
        changed = spark.createDataFrame([(dt.date(2021, 1, 2),), (dt.date(2021, 1, 9),)], "observation_dt date")
        assert refresh_partitions(spark, table.name, new, changed) == 2
        got = sorted(tuple(r) for r in table.read(["k", "observation_dt", "v"]).collect())
        assert got == sorted(tuple(r) for r in new.collect())


def test_versioned_json_keeps_earlier_versions(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("ŁódŹ run", ["b", "a"])], "name string, cols array<string>")
    assert write_results_json(spark, df, root, "trace") == 1
    assert write_results_json(spark, df, root, "trace") == 2
    back = read_results_json(spark, root, "trace", "name string, cols array<string>, version int")
    assert sorted((r.version, r.name, tuple(r.cols)) for r in back.collect()) == [
        (1, "ŁódŹ run", ("b", "a")), (2, "ŁódŹ run", ("b", "a"))]
