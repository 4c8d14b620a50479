"""Publishing results as versioned JSON.

Each write under a name lands in a new ``<root>/<name>/version=<n>`` folder
and never touches an earlier one, so every version stays readable; reading
``<root>/<name>`` returns all versions with a ``version`` column.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION_DIR = re.compile(r"version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def existing_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    """Version numbers already written under ``root/name``."""
    fs, path = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        m = _VERSION_DIR.search(status.getPath().getName())
        if m and status.isDirectory():
            out.append(int(m.group(1)))
    return sorted(out)


def next_version(spark: SparkSession, root: str, name: str) -> int:
    """The number the next version written under ``root/name`` gets."""
    return (existing_versions(spark, root, name) or [0])[-1] + 1


def is_complete(spark: SparkSession, root: str, name: str, version: int) -> bool:
    """Whether a version was written to its end."""
    fs, path = _fs(spark, f"{root.rstrip('/')}/{name}/version={version}/_SUCCESS")
    return fs.exists(path)


def write_results_json(spark: SparkSession, df: DataFrame, root: str, name: str) -> int:
    """Write ``df`` as JSON under ``root/name`` as a new version; return it."""
    version = next_version(spark, root, name)
    df.write.mode("errorifexists").json(
        f"{root.rstrip('/')}/{name}/version={version}")
    return version


def read_results_json(spark: SparkSession, root: str, name: str,
                      schema: StructType | str | None = None) -> DataFrame:
    """All versions written under ``root/name``, with a ``version`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(f"{root.rstrip('/')}/{name}")


def write_failure(spark: SparkSession, root: str, message: str, name_prefix: str = "error___") -> str:
    """Record a failed job as one row (msg, app_id) under an error name."""
    app_id = spark.sparkContext.applicationId
    name = f"{name_prefix}{app_id}"
    row = spark.createDataFrame([(message, app_id)], "msg string, app_id string")
    write_results_json(spark, row, root, name)
    return name
