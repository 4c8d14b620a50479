"""Equi-joins of the panel with partner features.

The panel has pooled placeholder loans with many rows per date.  Even so, no
single (loan, date) key holds more than a sliver of the rows, so a shuffle on
the key is balanced; where a partition does come out large, adaptive execution
splits it while the join runs.  No pass over the data is spent on finding such
keys beforehand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colsift.functions.columns import is_finite


def inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``keys``.

    Unmatched rows vanish, and a key k times on one side and m times on the
    other gives k*m rows.
    """
    return left.join(right, list(keys), "inner")


def latest_values(rows: DataFrame, sources: Sequence[tuple[DataFrame, Sequence[str]]], entity: str, date: str) -> DataFrame:
    """Give every row the latest value of each feature dated up to its day.

    ``sources`` are tables with ``entity``, ``date`` and the features named. Each
    feature is looked up on its own; of several values on one day the greatest counts,
    and missing or infinite ones do not. Adds, for each feature, the value and its age in
    days (``<feature>_age``), both null if there is none. No row is dropped or repeated.

    Only one record for each entity and day is put in order, so an entity with a large
    share of the rows costs one task no more than there are days.
    """
    features = [f for _, names in sources for f in names]
    days = rows.select(entity, date).distinct()
    for source, names in sources:
        finite = [F.when(is_finite(f), F.col(f)).alias(f) for f in names]
        days = days.unionByName(source.select(entity, date, *finite), allowMissingColumns=True)
    days = days.groupBy(entity, date).agg(*[F.max(f).alias(f) for f in features])
    so_far = Window.partitionBy(entity).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = {f: F.last(F.when(F.col(f).isNotNull(), F.struct(F.col(date).alias("day"), F.col(f).alias("value"))),
                       ignorenulls=True).over(so_far) for f in features}
    days = days.select(entity, date, *[c.alias(f) for f, c in found.items()])
    dated = [c for f in features for c in (F.col(f"{f}.value").alias(f), F.datediff(date, f"{f}.day").alias(f"{f}_age"))]
    return rows.join(days.select(entity, date, *dated), [entity, date], "left")
