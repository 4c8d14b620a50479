"""Intermediate tables in the cluster's shared folder.

A staged table is written once and read by every later step, so losing an
executor costs at most the tasks it was running, never the work before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colsift.session import checkpoint_root, unique_suffix


def staged_path(spark: SparkSession, name: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``; nothing is created yet."""
    return f"{checkpoint_root(spark)}/{name}-{unique_suffix()}"


class Staged:
    """A table written in the shared folder, whose files can be deleted when it has served."""

    def __init__(self, df: DataFrame, name: str):
        self.spark, self.path = df.sparkSession, staged_path(df.sparkSession, name)
        df.write.option("compression", "zstd").parquet(self.path)
        self.table = self.spark.read.schema(df.schema).parquet(self.path)

    def delete(self) -> None:
        """Delete the files that this object wrote. What was worked out from them must be written by now."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the written table."""
    return Staged(df, name).table


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One of the Parquet tables in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or with underscores in front if ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
