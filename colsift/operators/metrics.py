"""Evaluation of predicted probabilities: Brier score, log loss, AUC, calibration.

Brier score and log loss are sums, so they are plain aggregations.  The area
under the ROC curve needs ranks; ``rank_auc`` computes it exactly without a
global sort in one task: rows collapse to one per distinct probability, the
distinct values are cut into ranges at approximate quantiles (a bounded
list), cumulative negative counts are taken within each range by a window
and offset by the totals of the ranges below.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark.ml.feature import Bucketizer

from colsift.operators.logistic import LOG_LOSS_EPS

# As in ``logistic``: workers need only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Models are ranked in so many ranges of scores, whose limits are found from one score in every few.
N_RANGES = 32
ROWS_PER_POINT = 500


def brier_term(p: Column, y: Column) -> Column:
    return (p - y) * (p - y)


def log_loss_term(p: Column, y: Column) -> Column:
    pc = F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
    return -(y * F.log(pc) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - pc))


def evaluate(df: DataFrame, prob_col: str = "probability", label_col: str = "closed_flag") -> DataFrame:
    """One row: n_rows, brier, log_loss (p clipped to [1e-15, 1 - 1e-15])."""
    p, y = F.col(prob_col), F.col(label_col).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.avg(brier_term(p, y)).alias("brier"),
                  F.avg(log_loss_term(p, y)).alias("log_loss"))


def rank_auc(df: DataFrame, prob_col: str = "probability", label_col: str = "closed_flag",
             range_rows: int = 100_000) -> DataFrame:
    """One row: n_pos, n_neg and the exact AUC (ties count one half).

    AUC = sum over distinct probabilities v of pos(v) * (neg below v +
    neg(v) / 2), divided by n_pos * n_neg; NULL when either count is 0.
    """
    y = F.col(label_col)
    dist = (df.groupBy(F.col(prob_col).alias("v"))
              .agg(F.count(F.when(y == 1, F.lit(1))).alias("pos"),
                   F.count(F.when(y == 0, F.lit(1))).alias("neg")))
    dist = dist.persist()
    n_ranges = dist.count() // range_rows + 2
    cuts = sorted(set(dist.approxQuantile("v", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges))) or [0.5]
    splits = [-float("inf")] + [float(c) for c in cuts] + [float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="v", outputCol="r",
                        handleInvalid="keep").transform(dist)
    totals = ranged.groupBy("r").agg(F.sum("neg").alias("rneg"))
    below = totals.withColumn(
        "neg_before_range",
        F.coalesce(F.sum("rneg").over(Window.orderBy("r").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    w = Window.partitionBy("r").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    inner = ranged.withColumn("neg_below_in_range", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    joined = inner.join(F.broadcast(below.select("r", "neg_before_range")), "r")
    u = F.col("pos").cast("double") * (F.col("neg_before_range") + F.col("neg_below_in_range") + F.col("neg") / 2.0)
    agg = joined.agg(F.sum("pos").cast("bigint").alias("n_pos"),
                     F.sum("neg").cast("bigint").alias("n_neg"),
                     F.sum(u).alias("u"))
    return agg.select(
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("u") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))


def running_totals(df: DataFrame, group: list[str], order: str, amount: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over the group's rows with a smaller ``order``.

    No two rows may share both. Rows are dealt out by ranges of group and order, so a group of
    any size is spread over many tasks; totals of a group's earlier ranges are added afterwards.
    """
    rows = df.repartitionByRange(*group, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = rows.groupBy(*group, "_range").agg(F.sum(amount).alias("_sum"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("_sum").over(before.partitionBy(*group).orderBy("_range")), F.lit(0))
    inside = F.coalesce(F.sum(amount).over(before.partitionBy(*group, "_range").orderBy(order)), F.lit(0))
    return (rows.withColumn("_inside", inside).join(sums.select(*group, "_range", earlier.alias("_earlier")), [*group, "_range"])
            .withColumn(total, F.col("_inside") + F.col("_earlier")).drop("_range", "_inside", "_earlier"))


def _by_model(batches):
    """The model, scores and labels of each model's rows in every Arrow batch."""
    for rb in batches:
        model, score, label = (c.to_numpy(zero_copy_only=False) for c in rb.columns)
        for one in np.unique(model):
            own = np.flatnonzero(model == one)
            yield one, score[own], label[own]


def _thinned(scored):
    """Function for ``mapInArrow``: one score in every few, to find where ranges of about equal size end."""
    def run(batches):
        for model, score, _ in scored(batches):
            kept = score[::ROWS_PER_POINT]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kept), model), pa.int64()), pa.array(kept)],
                                             names=["model", "score"])

    return run


def _runs(scored, cuts: dict[int, np.ndarray]):
    """Function for ``mapInArrow``: each model's different scores in each of its ranges, with rows of both labels."""
    def run(batches):
        for model, score, label in scored(batches):
            if not len(score):
                continue
            values, of = np.unique(score, return_inverse=True)
            place = np.searchsorted(cuts[model], values, side="right")
            ranges, first = np.unique(place, return_index=True)
            ends = pa.array(np.append(first, len(values)), pa.int32())
            found = (values, *(np.bincount(of, label == wanted, len(values)) for wanted in (1, 0)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ranges), model), pa.int64()), pa.array(ranges, pa.int64()),
                 *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in found)], names=["model", "range", "scores", "pos", "neg"])

    return run


def _ranked(runs: pa.Table) -> pa.Table:
    """Pairs won within one range of one model, and its rows of both labels."""
    scores, pos, neg = (pc.list_flatten(runs[name]).to_numpy() for name in ("scores", "pos", "neg"))
    values, of = np.unique(scores, return_inverse=True)
    pos, neg = (np.bincount(of, x, len(values)) for x in (pos, neg))
    won = np.sum(pos * (np.cumsum(neg) - neg / 2))
    return pa.table({"model": runs["model"][:1], "range": runs["range"][:1], "won": [won],
                     "pos": [int(pos.sum())], "neg": [int(neg.sum())]})


def auc_by_model(df: DataFrame, model: str = "model", score: str = "rawPrediction", label: str = "label") -> DataFrame:
    """The exact area under the ROC curve of every model at once; ties count one half.

    ``model`` is a whole number. One row per model: ``model`` and ``auc``, which is null if all its rows
    have the same label.
    """
    rows = df.select(F.col(model).cast("long").alias("model"), F.coalesce(F.col(score).cast("double"), F.lit(float("-inf"))).alias("score"),
                     F.col(label).cast("double").alias("label"))
    return auc_of_scores(rows, _by_model)


def auc_of_scores(rows: DataFrame, scored) -> DataFrame:
    """``auc_by_model`` for scores that ``scored`` works out from the Arrow batches of ``rows``.

    ``scored`` yields a model's number, scores and labels, any number of times for each. Its scores
    are cut into ranges of about equal size. Tasks send lists of different scores with
    their counts to each range, never single rows.
    """
    shares = [i / N_RANGES for i in range(1, N_RANGES)]
    cuts = {r["model"]: np.unique(r["cuts"]) for r in rows.mapInArrow(_thinned(scored), "model long, score double")
            .groupBy("model").agg(F.percentile_approx("score", shares, 1000).alias("cuts")).collect()}
    ranges = (rows.mapInArrow(_runs(scored, cuts), "model long, range long, scores array<double>, pos array<double>, neg array<double>")
              .groupBy("model", "range").applyInArrow(_ranked, "model long, range long, won double, pos long, neg long"))
    before = Window.partitionBy("model").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("neg").over(before), F.lit(0))
    pairs = F.sum("pos").cast("double") * F.sum("neg")
    return ranges.withColumn("won", F.col("won") + F.col("pos").cast("double") * earlier).groupBy("model").agg(
        F.when(pairs > 0, F.sum("won") / pairs).alias("auc"))


def calibration_bands(df: DataFrame, prob_col: str = "probability", label_col: str = "closed_flag",
                      n_bands: int = 10) -> DataFrame:
    """Per probability band floor(n * p) (1.0 in the top band): n_rows,
    mean_probability and closed_rate."""
    band = F.least(F.floor(F.col(prob_col) * n_bands), F.lit(n_bands - 1)).cast("int")
    return (df.groupBy(band.alias("band"))
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.avg(prob_col).alias("mean_probability"),
                   F.avg(F.col(label_col).cast("double")).alias("closed_rate")))
