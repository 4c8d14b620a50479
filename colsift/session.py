"""Session settings and the shared scratch folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that every job relies on.  Adaptive execution re-plans joins and
# aggregations from runtime sizes (checked broadcasts, skew splits, partition
# coalescing); the session time zone pins date arithmetic on timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# The JVM never compiles a method of more bytes than this; it interprets it, several times slower.
LONGEST_COMPILED_METHOD = 8000


def build_session(master: str | None = None, app_name: str = "colsift",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster pass ``master=None`` and let spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def compiled_methods(spark: SparkSession):
    """Have Spark split the code of what runs in the block into methods that the JVM compiles.

    By default it fuses a step's expressions into one method, which gets too long
    when a row is tested against the rules of many segments.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), LONGEST_COMPILED_METHOD)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def shuffle_partitions(spark: SparkSession, most: int):
    """Have what starts in the block shuffle into at most ``most`` partitions."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staged snapshots, search state and published results live under it, so
    that they survive the loss of any executor.  Raises when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (HDFS, S3, or a shared mount)")
    return root.rstrip("/")


def unique_suffix() -> str:
    """A short unique token for table and folder names made by one run."""
    return uuid.uuid4().hex[:16]
