"""Batched logistic regression: fit many column subsets in shared passes.

Fitting one MLlib model per subset costs a dozen Spark jobs per subset.  A
search round needs a fit for every neighbour of the current subset (up to 46
of them), and a per-segment search needs that for every segment.  Here all
(group, subset) models of a round are fitted together by Newton's method:

* one pass over the cached rows, packed in blocks, per Newton iteration; a ``mapInArrow`` task
  reduces its rows to partial sums per model (log-likelihood, gradient,
  Hessian upper triangle on train rows; row count, squared error and log
  loss on every scored period), one array each;
* the arrays of P partitions are added up in about sqrt(P) further tasks, and
  theirs on the driver, which so receives a few numbers per model, never rows;
* the driver solves one small linear system per model and sends the new
  coefficients into the next pass.  Models that converged leave the batch.

A row may belong to any number of groups (segments, runs, windows of time), and
in each to other periods.  It is stored once: every group has three bits of the
row's ``_roles`` columns, one for each period.  Rows may also carry a weight,
which counts as so many copies.

Features are standardized per group on the train rows (constant columns get
a zero coefficient); singular systems are solved by least squares, and a step
that lowers the likelihood is halved.  The unpenalized maximum likelihood
estimate is unique in prediction space whenever it exists, so scores do not
depend on how collinear columns share their weight.
"""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The partial-sum function runs in Python workers.  Shipping this module's
# functions by value means workers need only NumPy and PyArrow, not this
# package, whatever the deployment.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

ROLES_COL = "_roles"      # a prefix: _roles0 holds the first groups' period bits, _roles1 the next ones'
LABEL_COL = "_y"
WEIGHT_COL = "_weight"
BLOCK_COL = "_block"

# Periods of a group: bit 0 train; bits 1 and 2 are scored periods.
N_ROLES = 3
GROUPS_PER_COLUMN = 63 // N_ROLES

# Probabilities are clipped to this range inside the log loss.
LOG_LOSS_EPS = 1e-15

# After a step that moves no standardized coefficient by more than this, the Hessian hardly
# differs any more, so the next pass takes the last one. Gradients are always worked out anew.
SHORT_STEP = 0.003

# A longer first step away from a fitted model is not trusted: the fit starts from that model instead.
LONGEST_FIRST_STEP = 3.0

# Rows whose probabilities under all models of a group are worked out at once.
ROWS_AT_ONCE = 1024

_STATS_SCHEMA = "task int, sums array<double>"


@dataclass(frozen=True)
class FitTask:
    """One model to fit: a group of rows and a subset of candidate indices."""
    group: int
    cols: tuple[int, ...]
    start: tuple[float, ...] | None = None   # standardized coefficients, intercept first


@dataclass
class FitResult:
    task: FitTask
    n_train: int
    n_pos: int
    coef_std: np.ndarray | None           # intercept first, standardized scale
    intercept: float | None               # raw scale
    coefficients: np.ndarray | None       # raw scale, in task.cols order
    converged: bool
    iterations: int
    period_n: list[int] = field(default_factory=list)
    period_sse: list[float] = field(default_factory=list)
    period_log_loss: list[float] = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return self.coef_std is not None

    def brier(self, role: int) -> float | None:
        if not self.ok or self.period_n[role] == 0:
            return None
        return self.period_sse[role] / self.period_n[role]

    def log_loss(self, role: int) -> float | None:
        if not self.ok or self.period_n[role] == 0:
            return None
        return self.period_log_loss[role] / self.period_n[role]


@dataclass
class GroupScaling:
    n: int
    n_pos: int
    mean: np.ndarray
    inv_sd: np.ndarray      # 0 for constant columns
    sd: np.ndarray

    def plain_likelihood(self) -> float:
        """Log-likelihood of the intercept-only model, less a rounding margin."""
        share = self.n_pos / self.n
        return self.n * (share * math.log(share) + (1.0 - share) * math.log(1.0 - share) - 1e-9)


def _intercept_only(scaling: GroupScaling, k: int) -> np.ndarray:
    """Coefficients of a model of ``k`` terms that uses only the intercept."""
    w = np.zeros(k)
    w[0] = math.log(scaling.n_pos / (scaling.n - scaling.n_pos))
    return w


def _place(group: int) -> tuple[int, int]:
    """The column and the first bit of a group's periods."""
    return group // GROUPS_PER_COLUMN, group % GROUPS_PER_COLUMN * N_ROLES


def roles_in(group: int) -> Column:
    """The period bits of a row in one group; 0 if it does not belong to it."""
    column, bit = _place(group)
    return F.shiftright(F.col(f"{ROLES_COL}{column}"), bit).bitwiseAND((1 << N_ROLES) - 1).cast("int")


def role_columns(masks: Sequence[Column]) -> list[Column]:
    """Pack the period bits of all groups, one mask for each, into the ``_roles`` columns."""
    packed: dict[int, Column] = {}
    for group, mask in enumerate(masks):
        column, bit = _place(group)
        own = F.shiftleft(F.coalesce(mask, F.lit(0)).cast("long"), bit)
        packed[column] = packed[column].bitwiseOR(own) if column in packed else own
    return [bits.alias(f"{ROLES_COL}{column}") for column, bits in packed.items()]


def _role_columns_of(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c.startswith(ROLES_COL)]


def packed_rows(rows: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Rows shaped by ``model_rows``, in blocks that tasks read without converting each row.

    A block is an Arrow batch whose columns are as narrow as their values allow without
    loss, so flags take a byte. Its ``_roles`` columns tell which groups have rows in it.
    """
    bits = _role_columns_of(rows)
    carried = [*bits, LABEL_COL, *([WEIGHT_COL] if WEIGHT_COL in rows.columns else [])]
    schema = ", ".join([*(f"{c} bigint" for c in bits), f"{BLOCK_COL} binary"])
    return rows.select(*carried, *candidates).mapInArrow(_pack(len(bits)), schema)


def _narrow(values: np.ndarray) -> np.ndarray:
    for kind in (np.int8, np.float32):
        with np.errstate(all="ignore"):
            short = values.astype(kind)
        if np.array_equal(short, values):
            return short
    return values


def _pack(n_bits: int):
    def run(batches):
        for rb in batches:
            if rb.num_rows == 0:
                continue
            columns = [c.to_numpy(zero_copy_only=False) for c in rb.columns]
            block = pa.record_batch([pa.array(c if i < n_bits else _narrow(c)) for i, c in enumerate(columns)],
                                    names=[str(i) for i in range(len(columns))])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema) as writer:
                writer.write_batch(block)
            groups = [pa.array([np.bitwise_or.reduce(c)], pa.int64()) for c in columns[:n_bits]]
            yield pa.RecordBatch.from_arrays([*groups, pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                             names=[*(f"{ROLES_COL}{i}" for i in range(n_bits)), BLOCK_COL])

    return run


def unpacked(batches):
    """The columns of each block, in the order bits, label, weight if any, candidates."""
    for rb in batches:
        for block in rb.column(rb.num_columns - 1):
            for part in pa.ipc.open_stream(block.as_buffer()):
                yield [c.to_numpy(zero_copy_only=False) for c in part.columns]


def periods_in(columns: Sequence[np.ndarray], group: int) -> np.ndarray:
    """The period bits of a block's rows in one group."""
    column, bit = _place(group)
    return (columns[column] >> bit) & ((1 << N_ROLES) - 1)


def _period_counts(n_groups: int, n_bits: int, weighted: bool):
    """Function for ``mapInArrow``: rows and positive labels by group and period bits."""
    def run(batches):
        found = np.zeros((2, n_groups, 1 << N_ROLES))
        for columns in unpacked(batches):
            weight = columns[n_bits + 1].astype(np.float64) if weighted else np.ones(len(columns[0]))
            for g in range(n_groups):
                roles = periods_in(columns, g)
                found[0, g] += np.bincount(roles, weight, 1 << N_ROLES)
                found[1, g] += np.bincount(roles, weight * columns[n_bits], 1 << N_ROLES)
        group, roles = np.nonzero(found[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(group, pa.int32()), pa.array(roles, pa.int32()), *map(pa.array, found[:, group, roles])],
            names=["group", "roles", "n", "pos"])

    return run


def period_counts(packed: DataFrame, n_groups: int, weighted: bool = False) -> DataFrame:
    """Rows ``n`` and positive labels ``pos`` for each group and combination of its period bits."""
    counted = packed.select(BLOCK_COL).mapInArrow(
        _period_counts(n_groups, len(_role_columns_of(packed)), weighted), "group int, roles int, n double, pos double")
    return counted.where("roles > 0").groupBy("group", "roles").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))


def _squared_errors(column: int, roles: Sequence[int], n_bits: int):
    """Function for ``mapInArrow``: rows and squared errors of a column of probabilities, by group."""
    def run(batches):
        n, sse = np.zeros(len(roles)), np.zeros(len(roles))
        for columns in unpacked(batches):
            for g, role in enumerate(roles):
                own = np.flatnonzero(periods_in(columns, g) >> role & 1)
                n[g] += len(own)
                sse[g] += np.sum((columns[n_bits + 1 + column][own].astype(np.float64) - columns[n_bits][own]) ** 2)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(roles)), pa.int32()), pa.array(n), pa.array(sse)],
                                         names=["group", "n", "sse"])

    return run


def column_brier(packed: DataFrame, column: int, roles: Sequence[int]) -> DataFrame:
    """The Brier score of a candidate that holds probabilities, in one period of each group (``roles``).

    Rows must have no weights. A group without rows in its period has no score.
    """
    summed = packed.select(BLOCK_COL).mapInArrow(
        _squared_errors(column, roles, len(_role_columns_of(packed))), "group int, n double, sse double")
    return summed.groupBy("group").agg(F.expr("sum(sse) / nullif(sum(n), 0)").alias("brier"))


_SPREAD_SCHEMA = "g int, col int, n bigint, mean double, m2 double, lo double, hi double"


def _spreads(n_groups: int, n_bits: int, first: int):
    """Function for ``mapInArrow``: mean, spread and range of each column on a block's train rows of each group."""
    def run(batches):
        for columns in unpacked(batches):
            for g in range(n_groups):
                own = np.flatnonzero(periods_in(columns, g) & 1)
                if not len(own):
                    continue
                found = []
                with np.errstate(invalid="ignore"):  # columns that the group does not use may be infinite
                    for values in columns[first:]:
                        x = values[own].astype(np.float64)
                        mean = x.mean()
                        found.append((mean, np.sum((x - mean) ** 2), x.min(), x.max()))
                k = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(k, g), pa.int32()), pa.array(np.arange(k), pa.int32()), pa.array(np.full(k, len(own)), pa.int64()),
                     *map(pa.array, np.array(found).reshape(k, 4).T.copy())],
                    names=["g", "col", "n", "mean", "m2", "lo", "hi"])

    return run


def _partial_sums(spec: dict):
    """Per-partition function for ``mapInArrow``: partial sums per model.

    The models of a group are worked out together, on a few rows at a time that stay
    in the processor's cache.
    """
    tasks = spec["tasks"]                 # list of (group, cols ndarray, w ndarray, whether to add up the Hessian)
    means, inv_sds = spec["means"], spec["inv_sds"]
    n_bits, weighted = spec["role_columns"], spec["weighted"]
    first = n_bits + 1 + weighted
    by_group: dict[int, list[int]] = {}
    for t, (g, *_) in enumerate(tasks):
        by_group.setdefault(g, []).append(t)
    # Each group standardizes only the columns its models use; row 0 of its
    # standardized values is the intercept's.
    plans = {}
    for g, members in by_group.items():
        cols = np.array(sorted({int(c) for t in members for c in tasks[t][1]}), dtype=np.int64)
        places = [np.concatenate(([0], 1 + np.searchsorted(cols, tasks[t][1]))).astype(np.int64) for t in members]
        w = np.zeros((len(members), len(cols) + 1))
        for own, place, t in zip(w, places, members):
            own[place] = tasks[t][2]
        plans[g] = members, cols, places, w

    def run(batches):
        acc = {}
        for columns in unpacked(batches):
            for g, (members, cols, places, w) in plans.items():
                roles = periods_in(columns, g)
                train, others = np.flatnonzero(roles & 1), np.flatnonzero((roles != 0) & (roles & 1 == 0))
                rows, n_train = np.concatenate((train, others)), len(train)
                if not len(rows):
                    continue
                if g not in acc:
                    acc[g] = (np.zeros((len(members), 2 + 3 * N_ROLES)), np.zeros(w.shape),
                              [np.zeros((len(place), len(place))) for place in places])
                sums, gradients, hessians = acc[g]
                for at in range(0, len(rows), ROWS_AT_ONCE):
                    own = rows[at:at + ROWS_AT_ONCE]
                    nt = min(max(n_train - at, 0), len(own))
                    y = columns[n_bits][own].astype(np.float64)
                    weight = columns[n_bits + 1][own].astype(np.float64) if weighted else np.ones(len(own))
                    in_period = ((roles[own][:, None] >> np.arange(N_ROLES)) & 1) * weight[:, None]
                    z = np.ones((len(cols) + 1, len(own)))
                    for i, c in enumerate(cols):
                        z[i + 1] = columns[first + spec["used"][c]][own]
                    z[1:] -= means[g][cols][:, None]
                    z[1:] *= inv_sds[g][cols][:, None]
                    eta = w @ z
                    small = np.exp(-np.abs(eta))
                    p = 0.5 * (1.0 + np.tanh(0.5 * eta))
                    loss = np.log1p(small) + np.maximum(eta, 0.0) - y * eta
                    miss = y - p
                    sums[:, 0] -= loss[:, :nt] @ weight[:nt]
                    sums[:, 1] += weight[:nt].sum()
                    most = np.where(y > 0, -np.log(LOG_LOSS_EPS), -np.log1p(LOG_LOSS_EPS - 1.0))
                    sums[:, 2::3] += in_period.sum(axis=0)
                    sums[:, 3::3] += (miss * miss) @ in_period
                    sums[:, 4::3] += np.minimum(loss, most) @ in_period
                    if nt:
                        gradients += (miss[:, :nt] * weight[:nt]) @ z[:, :nt].T
                        spread = p[:, :nt] * (1.0 - p[:, :nt]) * weight[:nt]
                        for t, hessian, place, s in zip(members, hessians, places, spread):
                            if tasks[t][3]:
                                a = z[place, :nt]
                                hessian += (a * s) @ a.T
        out = {}
        for g, (sums, gradients, hessians) in acc.items():
            for t, place, own, gradient, hessian in zip(plans[g][0], plans[g][2], sums, gradients, hessians):
                out[t] = np.concatenate((own[:2], gradient[place], hessian[np.triu_indices(len(place))], own[2:]))
        yield _sums_batch(out)

    return run


def _sums_batch(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    """One row per model with all its partial sums."""
    return pa.RecordBatch.from_arrays(
        [pa.array(sums, type=pa.int32()), pa.array(sums.values(), type=pa.list_(pa.float64()))],
        names=["task", "sums"])


def _add_up(batches) -> dict[int, np.ndarray]:
    """Add the partial sums of each model over Arrow batches."""
    total: dict[int, np.ndarray] = {}
    for rb in batches:
        for task, sums in zip(rb.column(0).to_pylist(), rb.column(1)):
            own = sums.values.to_numpy()
            total[task] = total[task] + own if task in total else own.copy()
    return total


def _merged(batches):
    yield _sums_batch(_add_up(batches))


def _slopes(vec: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and Hessian (of the negative log-likelihood) from the sums of a model of ``k`` terms."""
    h = np.zeros((k, k))
    h[np.triu_indices(k)] = vec[2 + k:2 + k + k * (k + 1) // 2]
    return vec[2:2 + k], h + np.triu(h, 1).T


class BatchLogistic:
    """Fit and score many (group, subset) logistic models over shared rows.

    ``rows`` must be shaped by ``model_rows``: the period bits of ``n_groups``
    groups, a 0/1 double label, the candidate columns and, if wanted, a weight.
    Columns that none of a group's models use may be missing in its rows.
    Every Newton pass reads ``packed``, the same rows by ``packed_rows``, so pass it cached;
    without it, each pass packs ``rows`` anew.
    """

    def __init__(self, rows: DataFrame, candidates: Sequence[str], n_groups: int = 1,
                 tol: float = 1e-9, flat: float = 1e-13, packed: DataFrame | None = None):
        self.rows = rows
        self.packed = packed if packed is not None else packed_rows(rows, candidates)
        self.candidates = list(candidates)
        self.n_groups = n_groups
        self.weighted = WEIGHT_COL in rows.columns
        self.tol = tol
        self.flat = flat
        self._scaling: dict[int, GroupScaling] | None = None
        self._partitions: int | None = None
        self.passes = 0

    # -- standardization -------------------------------------------------
    def scaling(self) -> dict[int, GroupScaling]:
        """Per-group train-row count, label count, mean and spread (two jobs)."""
        if self._scaling is None:
            n_bits = len(_role_columns_of(self.packed))
            sizes: dict[int, list[int]] = {}
            for r in period_counts(self.packed, self.n_groups, self.weighted).where("roles % 2 = 1").collect():
                size = sizes.setdefault(r["group"], [0, 0])
                size[0], size[1] = size[0] + round(r["n"]), size[1] + round(r["pos"])
            d = len(self.candidates)
            out = {g: GroupScaling(n, pos, np.zeros(d), np.zeros(d), np.ones(d)) for g, (n, pos) in sizes.items()}
            total, n = F.sum(F.col("n") * F.col("mean")), F.sum("n")
            apart = F.sum(F.col("n") * F.col("mean") * F.col("mean")) - total * total / n
            found = (self.packed.select(BLOCK_COL)
                     .mapInArrow(_spreads(self.n_groups, n_bits, n_bits + 1 + self.weighted), _SPREAD_SCHEMA)
                     .groupBy("g", "col").agg((total / n).alias("mean"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                                              F.sqrt((F.sum("m2") + F.greatest(apart, F.lit(0.0))) / n).alias("sd")))
            for r in found.collect():
                if r["lo"] != r["hi"]:
                    sd = r["sd"] or r["hi"] - r["lo"]
                    out[r["g"]].sd[r["col"]], out[r["g"]].inv_sd[r["col"]] = sd, 1.0 / sd
                out[r["g"]].mean[r["col"]] = r["mean"]
            self._scaling = out
        return self._scaling

    # -- one pass --------------------------------------------------------
    def _evaluate(self, tasks: list[tuple[int, np.ndarray, np.ndarray, bool]]) -> dict[int, np.ndarray]:
        scaling = self.scaling()
        used = sorted({int(c) for _, cols, *_ in tasks for c in cols})
        remap = {c: i for i, c in enumerate(used)}
        n_groups = max(scaling) + 1 if scaling else 1
        means = np.zeros((n_groups, len(used)))
        inv_sds = np.zeros((n_groups, len(used)))
        for g, s in scaling.items():
            means[g] = s.mean[used] if used else 0.0
            inv_sds[g] = s.inv_sd[used] if used else 0.0
        local = [(g, np.array([remap[int(c)] for c in cols], dtype=np.int64), w, curved)
                 for g, cols, w, curved in tasks]
        bits = _role_columns_of(self.packed)
        spec = {"tasks": local, "used": used, "means": list(means), "inv_sds": list(inv_sds),
                "role_columns": len(bits), "weighted": self.weighted}
        groups = {g for g, *_ in tasks}
        data = self.packed
        if len(groups) < self.n_groups:
            wanted = [0] * len(bits)
            for column, bit in map(_place, groups):
                wanted[column] |= ((1 << N_ROLES) - 1) << bit
            data = data.where(reduce(or_, [F.col(c).bitwiseAND(F.lit(w)) != 0 for c, w in zip(bits, wanted) if w]))
        partials = data.select(BLOCK_COL).mapInArrow(_partial_sums(spec), _STATS_SCHEMA)
        tasks_between = math.isqrt(self._n_partitions() - 1) + 1
        sums = partials.repartition(tasks_between).mapInArrow(_merged, _STATS_SCHEMA).toArrow()
        self.passes += 1
        return _add_up(sums.to_batches())

    def _n_partitions(self) -> int:
        if self._partitions is None:
            self._partitions = max(1, self.packed.rdd.getNumPartitions())
        return self._partitions

    def near_starts(self, wanted: Sequence[tuple[FitResult, Sequence[int]]]) -> list[tuple[float, ...]]:
        """Starting coefficients for models whose columns differ little from a fitted model's.

        One pass evaluates each fitted model once, over the columns of all models near it.
        That gives the first Newton step of every one of them.
        """
        near: dict[int, tuple[FitResult, set[int]]] = {}
        for fitted, cols in wanted:
            near.setdefault(id(fitted), (fitted, set(fitted.task.cols)))[1].update(cols)
        batch, places = [], {}
        for number, (key, (fitted, union)) in enumerate(near.items()):
            cols = np.array(sorted(union), dtype=np.int64)
            w = np.zeros(len(cols) + 1)
            w[np.concatenate(([0], 1 + np.searchsorted(cols, fitted.task.cols))).astype(np.int64)] = fitted.coef_std
            batch.append((fitted.task.group, cols, w, True))
            places[key] = number
        stats = self._evaluate(batch)
        starts = []
        for fitted, own in wanted:
            _, cols, w, _ = batch[places[id(fitted)]]
            grad, h = _slopes(stats[places[id(fitted)]], len(w))
            kept = np.concatenate(([0], 1 + np.searchsorted(cols, own))).astype(np.int64)
            left = np.setdiff1d(np.arange(len(w)), kept)
            step = np.linalg.lstsq(h[np.ix_(kept, kept)], grad[kept] + h[np.ix_(kept, left)] @ w[left], rcond=1e-12)[0]
            near_enough = np.all(np.isfinite(step)) and np.max(np.abs(step)) < LONGEST_FIRST_STEP
            starts.append(tuple(map(float, w[kept] + step if near_enough else w[kept])))
        return starts

    # -- Newton driver ---------------------------------------------------
    def fit(self, tasks: Sequence[FitTask]) -> list[FitResult]:
        """Fit every task; results come back in task order."""
        scaling = self.scaling()
        results: list[FitResult | None] = [None] * len(tasks)
        state = {}
        for i, task in enumerate(tasks):
            s = scaling.get(task.group)
            if s is None or s.n == 0 or s.n_pos == 0 or s.n_pos == s.n:
                results[i] = FitResult(task, s.n if s else 0, s.n_pos if s else 0,
                                       None, None, None, False, 0)
                continue
            k = len(task.cols) + 1
            w = _intercept_only(s, k)
            if task.start is not None and len(task.start) == k:
                w = np.array(task.start, dtype=np.float64)
            state[i] = {"w": w, "acc": None, "ll": -math.inf, "stats": None,
                        "newton": None, "stretch": 1.0, "step": None, "halvings": 0, "iters": 0,
                        "curved": True, "h": None}
        active = list(state)
        while active:
            batch = [(tasks[i].group, np.array(tasks[i].cols, dtype=np.int64), state[i]["w"], state[i]["curved"])
                     for i in active]
            stats = self._evaluate(batch)
            still = []
            for j, i in enumerate(active):
                st = state[i]
                vec = stats.get(j)
                k = len(tasks[i].cols) + 1
                st["iters"] += 1
                if vec is None:
                    done = True
                elif st["iters"] == 1 and vec[0] < scaling[tasks[i].group].plain_likelihood():
                    # A start that is worse than no columns at all can lead
                    # Newton's method astray.
                    st["w"] = _intercept_only(scaling[tasks[i].group], k)
                    done = False
                else:
                    ll = vec[0]
                    limit = self.flat * vec[1]
                    if st["acc"] is None or ll >= st["ll"] - limit:
                        gain = ll - st["ll"]
                        st["acc"], st["ll"], st["stats"] = st["w"], ll, vec
                        st["halvings"] = 0
                        grad, h = _slopes(vec, k)
                        if st["curved"]:
                            st["h"] = h
                        else:
                            h = st["h"]
                        step = np.linalg.lstsq(h, grad, rcond=1e-12)[0]
                        # A separated fit runs off to infinity in equal Newton
                        # steps, so those are doubled from pass to pass.
                        last, st["newton"] = st["newton"], step
                        change = math.inf if last is None else np.linalg.norm(step - last)
                        steady = 20.0 * st["stretch"] * change < np.linalg.norm(step)
                        st["stretch"] = 2.0 * st["stretch"] if steady else 1.0
                        st["step"] = st["stretch"] * step
                        # Converged when the Newton step is negligible, or when
                        # neither the last nor the next step moves the mean
                        # likelihood of a row: under (quasi-)separation the
                        # coefficients of a separating column grow forever, but
                        # each step gains less, so fits end.
                        flat = gain < limit and float(grad @ step) < limit
                        done = (not np.all(np.isfinite(step))) or np.max(np.abs(step)) < self.tol or flat
                        st["curved"] = not np.max(np.abs(st["step"])) < SHORT_STEP
                        if not done:
                            st["w"] = st["acc"] + st["step"]
                    else:
                        stretched = st["stretch"] > 1.0
                        st["step"] = st["newton"] if stretched else st["step"] / 2.0
                        st["stretch"] = 1.0
                        st["halvings"] += 1
                        st["curved"] = True
                        st["w"] = st["acc"] + st["step"]
                        done = st["halvings"] > 40
                    st["converged"] = done and st["halvings"] <= 40 and vec is not None
                if done:
                    if not st["converged"]:
                        log.warning("the fit on columns %s of group %s did not converge",
                                    [self.candidates[c] for c in tasks[i].cols], tasks[i].group)
                    results[i] = self._result(tasks[i], st, scaling[tasks[i].group])
                else:
                    still.append(i)
            active = still
        return results

    def _result(self, task: FitTask, st: dict, s: GroupScaling) -> FitResult:
        vec = st["stats"]
        if vec is None:
            return FitResult(task, s.n, s.n_pos, None, None, None, False, st["iters"])
        w = st["acc"]
        cols = list(task.cols)
        inv = s.inv_sd[cols] if cols else np.zeros(0)
        coef = w[1:] * inv
        intercept = float(w[0] - np.sum(coef * s.mean[cols])) if cols else float(w[0])
        k = len(cols) + 1
        base = 2 + k + k * (k + 1) // 2
        ns, sse, lls = [], [], []
        for b in range(N_ROLES):
            ns.append(int(round(vec[base + 3 * b])))
            sse.append(float(vec[base + 3 * b + 1]))
            lls.append(float(vec[base + 3 * b + 2]))
        return FitResult(task, s.n, s.n_pos, w.copy(), intercept, coef,
                         bool(st.get("converged", False)), st["iters"], ns, sse, lls)


def model_rows(df: DataFrame, candidates: Sequence[str], roles: Column | Sequence[Column],
               label_col: str = "closed_flag", weight: Column | None = None,
               keep: Sequence[str] = ()) -> DataFrame:
    """Shape prepared rows for ``BatchLogistic``.

    ``roles`` is the period bit mask of the only group, or one mask for each
    group; ``keep`` names further columns to carry along.
    """
    masks = [roles] if isinstance(roles, Column) else roles
    return df.select(*role_columns(masks), F.col(label_col).cast("double").alias(LABEL_COL),
                     *([weight.cast("double").alias(WEIGHT_COL)] if weight is not None else []),
                     *[F.col(c).cast("double").alias(c) for c in candidates], *keep)


def probability(intercept: float, coefficients: Sequence[float],
                features: Sequence[str]) -> Column:
    """Fitted probability as a built-in expression on raw column values."""
    eta = F.lit(float(intercept))
    for c, name in zip(coefficients, features):
        eta = eta + F.lit(float(c)) * F.col(name).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
