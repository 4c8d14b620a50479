"""Whitening of embeddings that fits and transforms each different vector once.

Vectors are rounded to whole multiples of a step, so that equal ones can be
grouped. The groups' sums and the product of their centred matrix are added up by
Spark; the driver sees one number for each pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from colsift.llm.staging import staged

#: A vector with more than this share of all rows is joined by broadcast; fewer than 1 / HOT can have that.
HOT = 1 / 1000
#: Beyond this size, sums of whole numbers are taken with Python's unbounded ones.
EXACT = 1 << 20
NUMBER = pa.decimal128(38, 0)
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def whole_steps(vector: Column, per_unit: int = 256) -> Column:
    """Each entry in whole steps, ``per_unit`` to one, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * per_unit))


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are numbers other than NaN and infinity."""
    good = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) != float("inf"))
    return F.coalesce(F.forall(vector, good), F.lit(False))


def _matrix(vectors: pa.ListArray, dims: int) -> np.ndarray:
    """A batch of vectors as rows; shorter ones end in zeros."""
    values, ends = np.asarray(vectors.values), np.asarray(vectors.offsets)
    values, sizes = values[ends[0]:ends[-1]], np.diff(ends)
    if (sizes == dims).all():
        return values.reshape(len(sizes), dims)
    rows = np.zeros((len(sizes), dims), dtype=values.dtype)
    rows[np.arange(dims) < sizes[:, None]] = values
    return rows


def _summed(rows: DataFrame, columns: list[str], add: Callable, kind: str) -> list:
    """Add up what ``add`` makes of each batch, an array of one length, over all rows."""
    sql, arrow = ("decimal(38,0)", NUMBER) if kind == "exact" else ("double", pa.float64())

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                sums = add(*batch.columns)
                total = sums if total is None else total + sums
        if total is not None:
            numbers = [Decimal(int(v)) for v in total] if kind == "exact" else total
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), type=pa.int32()), pa.array(numbers, type=arrow)], ["place", "part"])

    sums = rows.select(*columns).mapInArrow(partial, f"place int, part {sql}").groupBy("place").agg(F.sum("part"))
    return [total for _, total in sorted(sums.collect())]


def weighted_covariance(rows: DataFrame, vector: str, weight: str, mean: np.ndarray, total: float) -> np.ndarray:
    """Covariance of weighted vectors with a known mean and total weight, centred before multiplying."""
    dims = len(mean)

    def product(vectors: pa.ListArray, weights: pa.Array) -> np.ndarray:
        centred = _matrix(vectors, dims) - mean
        return (centred.T @ (centred * np.asarray(weights)[:, None])).ravel()

    return np.array(_summed(rows, [vector, weight], product, "double")).reshape(dims, dims) / total


def whitened(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", components: int = 4,
             by_count: bool = False, per_unit: int = 256) -> DataFrame:
    """Whiten embeddings along their main components.

    Vectors in whole steps (``whole_steps``) that are equal form one group. The mean and the
    covariance count each group once, or with ``by_count`` as often as it occurs.
    Components are the covariance's eigenvectors by falling eigenvalue, at most as
    many as there are dimensions.

    Returns one row for each vector and component: ``vec_id``, ``component`` (from
    1), ``n`` (the total weight), ``deviation`` (the squared distance from the mean,
    times ``n`` squared: exact, null if beyond a long), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (the largest
    difference between the whitened vectors' covariance and the identity).

    Vectors that are null or hold a null, NaN or infinite entry are left out.
    Repeated rows and rows without an id are kept. Vectors shorter than the longest
    count as ending in zeros. A component without variance, as of a single vector,
    has null in its last three columns. Other columns are ignored. No usable
    vectors give no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(is_finite(F.col(vector))).select(
        F.col(vec_id).alias("vec_id"), whole_steps(F.col(vector), per_unit).alias("x"))
    # Two 64-bit hashes stand for a vector where rows are joined to their group.
    keys = [F.xxhash64(F.lit(k), F.col("x")).alias(f"key{k}") for k in (1, 2)]
    groups = staged(rows.groupBy("x").agg(F.count("*").alias("copies")).select(
        "x", "copies", *keys, (F.col("copies") if by_count else F.lit(1).cast("long")).alias("weight")), "vectors")
    dims, n_rows, n = groups.agg(F.max(F.size("x")), F.sum("copies"), F.sum("weight")).first()
    if not dims:
        return spark.createDataFrame([], RESULT)

    def exact(x: np.ndarray) -> np.ndarray:
        return x.astype(object) if x.size and max(int(x.max()), -int(x.min())) >= EXACT else x

    def sums(xs: pa.ListArray, weights: pa.Array) -> np.ndarray:
        return (np.asarray(weights) @ exact(_matrix(xs, dims))).astype(object)

    total = [int(s) for s in _summed(groups, ["x", "weight"], sums, "exact")]
    mean = np.array([s / n for s in total])
    covariance = weighted_covariance(groups, "x", "weight", mean, n)
    values, vectors_of = np.linalg.eigh(covariance)
    first = np.argsort(-values, kind="stable")[:components]
    values, axes = values[first], vectors_of[:, first]
    varied = values > 1e-12 * max(np.trace(covariance), 1e-300)
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, values, 1)), 0)
    squared = sum(s * s for s in total)

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.array(total, dtype=object if max(map(abs, total)) * EXACT * dims >= 1 << 62 else np.int64)
        for batch in batches:
            steps = _matrix(batch.column(0), dims)
            x = exact(steps)
            square, product = (x * x).sum(axis=1).tolist(), (x @ centre).tolist()
            deviation = [n * n * int(a) - 2 * n * int(b) + squared for a, b in zip(square, product)]
            points = ((steps - mean) @ axes) * scale
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(points) + 1, dtype=np.int32) * points.shape[1]), pa.array(points.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([d if d < 1 << 63 else None for d in deviation], type=pa.int64()), lists],
                ["key1", "key2", "copies", "weight", "deviation", "points"])

    points = staged(groups.select("x", "key1", "key2", "copies", "weight").mapInArrow(
        transformed, "key1 long, key2 long, copies long, weight long, deviation long, points array<double>"), "whitened")
    centre = _summed(points, ["points", "weight"],
                     lambda p, w: np.asarray(w) @ _matrix(p, len(first)), "double")
    spread = weighted_covariance(points, "points", "weight", np.array(centre) / n, n)
    error = float(np.abs(spread - np.eye(len(first)))[np.ix_(varied, varied)].max(initial=0.0))

    # A vector that fills a large part of the table would be one task's work in a shuffled join.
    hot = F.col("copies") > n_rows * HOT
    keyed = rows.select("vec_id", *keys)
    found = keyed.join(F.broadcast(points.where(hot)), ["key1", "key2"]).unionByName(
        keyed.join(F.broadcast(points.where(hot).select("key1", "key2")), ["key1", "key2"], "left_anti")
        .join(points.where(~hot), ["key1", "key2"]))
    per_component = F.array(*[F.struct(
        F.lit(k + 1).alias("component"),
        (F.col("points")[k] if varied[k] else F.lit(None).cast("double")).alias("whitened"),
        F.lit(float(values[k] / np.trace(covariance)) if varied[k] else None).cast("double").alias("explained"),
        F.lit(error if varied[k] else None).cast("double").alias("identity_error")) for k in range(len(first))])
    return found.select("vec_id", "deviation", F.explode(per_component).alias("of")).select(
        "vec_id", "of.component", F.lit(int(n)).cast("long").alias("n"), "deviation", "of.whitened", "of.explained",
        "of.identity_error")
