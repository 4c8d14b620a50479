"""Structured Streaming over panel rows as they arrive.

* ``start_period_counts`` keeps per-date row and late-row counts.  The
  running counts live in the streaming state store under the checkpoint, so
  a restart neither loses nor double-counts rows; every micro-batch writes
  the dates it changed to its own batch folder (rewritten, not appended, if
  the batch is replayed), and ``read_period_counts`` takes each date's row
  from the latest batch.  Late rows count toward their own date however
  late, so no watermark drops them; the state holds one row per date.
* ``start_scoring`` scores arriving rows with a fixed fitted model through
  the file sink, whose commit log makes the appended table exactly-once
  across restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from colsift.functions.columns import all_finite, utc_date
from colsift.operators.logistic import probability
from colsift.operators.prepare import DATE_COL, ENTITY_COL, LOAD_TS_COL
from colsift.session import shuffle_partitions

BATCH_COL = "_batch"
#: Parts of the running counts. Every task of a micro-batch reports on all parts to the driver, so what
#: it is sent grows with their square, and one row per date needs few.
STATE_PARTITIONS = 16


def period_counts(stream: DataFrame, session_time_zone: str) -> DataFrame:
    """Running rows and late rows (loaded more than a day after) per date."""
    delay = F.datediff(utc_date(LOAD_TS_COL, session_time_zone), F.col(DATE_COL))
    return (stream.groupBy(DATE_COL)
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.count_if(delay > 1).alias("n_late")))


def start_period_counts(stream: DataFrame, output_path: str, checkpoint_path: str,
                        available_now: bool = True, processing_time: str | None = None,
                        state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Start the per-date count job; see the module docstring.

    A job that goes on from a checkpoint keeps the number of state partitions it was begun with.
    """
    spark = stream.sparkSession
    counts = period_counts(stream, spark.conf.get("spark.sql.session.timeZone"))
    out = output_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
              .write.mode("overwrite").parquet(f"{out}/{BATCH_COL}={batch_id}"))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
                    .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "10 seconds")
    with shuffle_partitions(spark, state_partitions):  # the query keeps a copy of the settings it starts with
        return writer.start()


def read_period_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The count table: each date's counts from the latest batch that changed it."""
    log = spark.read.parquet(output_path)
    latest = log.groupBy(DATE_COL).agg(F.max_by(F.struct("n_rows", "n_late"), BATCH_COL).alias("c"))
    return latest.select(DATE_COL, F.col("c.n_rows").cast("bigint").alias("n_rows"),
                         F.col("c.n_late").cast("bigint").alias("n_late"))


def scored_stream(stream: DataFrame, predicate: str, intercept: float,
                  coefficients: Sequence[float], features: Sequence[str]) -> DataFrame:
    """Segment rows with finite features and their fitted probability."""
    return (stream.where(F.expr(predicate)).where(all_finite(features))
                  .select(ENTITY_COL, DATE_COL, LOAD_TS_COL,
                          probability(intercept, coefficients, features).alias("probability")))


def start_scoring(stream: DataFrame, predicate: str, intercept: float,
                  coefficients: Sequence[float], features: Sequence[str],
                  output_path: str, checkpoint_path: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append scored rows to a parquet table exactly once (file sink)."""
    scored = scored_stream(stream, predicate, intercept, coefficients, features)
    writer = (scored.writeStream.format("parquet").outputMode("append")
                    .option("path", output_path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
