"""Positions in a global order, without sending a group's rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from colsift.llm.staging import fresh_name, staged

#: A table of up to this many short rows may be broadcast.
BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, with a broadcast hint only if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def ranked(df: DataFrame, group: str | None, order: list[str], rank: str) -> DataFrame:
    """Add ``rank``, each row's position from 0 in its group by ``order``.

    The rows are cut into sorted ranges of (group, order) and staged. A row's
    rank is its place within its range plus the rows of its group in earlier
    ranges, so a group that holds most of the table is still spread over all
    tasks. Nulls come first; rows that tie in all of ``order`` are ranked
    arbitrarily among themselves. ``group=None`` ranks the whole table.
    """
    keys = [*([group] if group else []), *order]
    place, part = fresh_name(df, "place"), fresh_name(df, "part")
    rows = staged(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn(place, F.monotonically_increasing_id())
                  .withColumn(part, F.shiftright(place, 33)), "ranked")
    own = [F.col(group).alias("of_group")] if group else [F.lit(None).alias("of_group")]
    starts = rows.groupBy(F.col(part).alias("of_part"), *own).agg(
        F.min(place).alias("first"), F.count("*").alias("n")).checkpoint()
    earlier = Window.partitionBy("of_group").orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    same = F.col(part) == F.col("of_part")
    if group:
        same = same & rows[group].eqNullSafe(F.col("of_group"))
    return (rows.join(broadcast_if_small(starts), same)
            .withColumn(rank, F.col(place) - F.col("first") + F.col("before"))
            .drop("of_part", "of_group", "first", "before", place, part))
