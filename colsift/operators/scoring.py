"""Subset scoring: fit on the train period, score on a later period.

``SubsetScorer`` adapts ``BatchLogistic`` to the search: it fits a whole
round of (group, subset) requests in shared passes, warm-starts each
neighbour by a step from the fitted current subset, and caches every fit.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsift.operators.logistic import (
    BatchLogistic, FitResult, FitTask, periods_in, unpacked)
from colsift.operators.metrics import auc_by_model, auc_of_scores

METRICS = ("brier", "log_loss")

# Period bits of model rows: bit 0 train, bit 1 test, bit 2 backtest.
TRAIN, TEST, BACKTEST = 0, 1, 2
ROLE_NAMES = ("train", "test", "backtest")


def metric_value(result: FitResult, metric: str, role: int = TEST) -> float | None:
    if metric == "brier":
        return result.brier(role)
    if metric == "log_loss":
        return result.log_loss(role)
    raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")


class AreaUnderRoc(Evaluator):
    """The exact area under the ROC curve; ties count one half. Not a number if all labels are equal."""

    def _evaluate(self, dataset: DataFrame) -> float:
        return self.evaluate_models(dataset.withColumn("model", F.lit(0))).get(0, float("nan"))

    def evaluate_models(self, dataset: DataFrame) -> dict[int, float]:
        """The area for each value of the column ``model``, all ranked together."""
        return self._areas(auc_by_model(dataset))

    def evaluate_scores(self, rows: DataFrame, scored) -> dict[int, float]:
        """The same from scores that ``scored`` works out inside the tasks; see ``auc_of_scores``."""
        return self._areas(auc_of_scores(rows, scored))

    def _areas(self, found: DataFrame) -> dict[int, float]:
        return {r.model: float("nan") if r.auc is None else r.auc for r in found.collect()}

    def isLargerBetter(self) -> bool:
        return True


class SubsetScorer:
    """Score (group, subset) requests in one batch; lower is better."""

    def __init__(self, batch: BatchLogistic, group_ids: Mapping[Hashable, int] | None = None,
                 metric: str = "brier", role: int = TEST,
                 index_maps: Mapping[Hashable, Sequence[int]] | None = None):
        """``index_maps`` maps a search's candidate positions to the batch's
        candidate columns, for searches with their own candidate lists."""
        if metric not in METRICS:
            raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
        self.batch = batch
        self.group_ids = dict(group_ids) if group_ids is not None else None
        self.index_maps = dict(index_maps) if index_maps is not None else {}
        self.metric = metric
        self.role = role
        # Keyed by data group, so searches sharing rows share fits.
        self.fits: dict[tuple[int, frozenset], FitResult] = {}

    def _gid(self, g: Hashable) -> int:
        return int(g) if self.group_ids is None else self.group_ids[g]

    def _key(self, g: Hashable, subset: frozenset) -> tuple[int, frozenset]:
        m = self.index_maps.get(g)
        return self._gid(g), (frozenset(m[i] for i in subset) if m is not None else subset)

    def fit(self, requests: Sequence[tuple[Hashable, frozenset, frozenset | None]]):
        todo: dict[tuple[int, frozenset], tuple[int, frozenset] | None] = {}
        for g, subset, warm in requests:
            key = self._key(g, subset)
            if key not in self.fits:
                todo.setdefault(key, self._key(g, warm) if warm is not None else None)
        # Subsets that others start from are fitted before them.
        first = [key for key in dict.fromkeys(todo.values()) if key in todo]
        for keys in (first, [key for key in todo if key not in first]):
            near = [key for key in keys if todo[key] != key and todo[key] in self.fits and self.fits[todo[key]].ok]
            starts = dict(zip(near, self.batch.near_starts([(self.fits[todo[key]], sorted(key[1])) for key in near]))) if near else {}
            tasks = [FitTask(key[0], tuple(sorted(key[1])), starts.get(key)) for key in keys]
            self.fits.update(zip(keys, self.batch.fit(tasks)) if tasks else ())
        return {(g, s): self.fits[self._key(g, s)] for g, s, _ in requests}

    def result(self, g: Hashable, subset: frozenset) -> FitResult | None:
        return self.fits.get(self._key(g, subset))

    def __call__(self, requests):
        out = {}
        for key, res in self.fit(requests).items():
            value = metric_value(res, self.metric, self.role)
            out[key] = None if value is None or not np.isfinite(value) else float(value)
        return out


def _chances(models: dict[int, list[tuple]], role: int, weighted: bool):
    """Function of Arrow batches of blocks: number, probabilities and labels of each model's judged rows."""
    def run(batches):
        for rb in batches:
            n_bits = rb.num_columns - 1
            for columns in unpacked([rb]):
                for group, own in models.items():
                    judged = np.flatnonzero(periods_in(columns, group) >> role & 1)
                    label = columns[n_bits][judged].astype(np.float64)
                    for number, intercept, weights in own:
                        # Added up column by column: rows that are equal in a model's columns get exactly equal scores.
                        logit = np.full(len(judged), intercept)
                        for column, weight in weights:
                            logit += weight * columns[n_bits + 1 + weighted + column][judged].astype(np.float64)
                        yield number, 1 / (1 + np.exp(-np.clip(logit, -700, 700))), label

    return run


def _chance_rows(chances):
    """Function for ``mapInArrow``: a row for each model and judged row."""
    def run(batches):
        for number, chance, label in chances(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(label), number), pa.int32()), pa.array(label), pa.array(chance)],
                                             names=["model", "label", "probability"])

    return run


class EvaluatorScorer(SubsetScorer):
    """Score subsets by any Spark ML evaluator; lower is better here too.

    The models of a round are fitted together as usual. The evaluator then
    sees their scored rows with the columns ``label``, ``probability``,
    ``rawPrediction`` (the probability again) and ``prediction`` (0 or 1). If it has a
    method ``evaluate_models``, it judges all models of a round at once, told apart by the
    column ``model``, and returns a value for each; else it is called once per model. A method
    ``evaluate_scores`` does the same inside the tasks, from arrays of scores instead of rows.
    Values of which larger is better are negated.
    """

    def __init__(self, batch: BatchLogistic, evaluator: Evaluator, parallel: int = 8, **kw):
        super().__init__(batch, **kw)
        self.evaluator = evaluator
        self.parallel = parallel
        self.values: dict[tuple[int, frozenset], float | None] = {}

    def _chances(self, keys: Sequence[tuple[int, frozenset]]):
        """The scores of every model, numbered by its place in ``keys``, as a function of the blocks."""
        models: dict[int, list[tuple]] = {}
        for number, key in enumerate(keys):
            fit = self.fits[key]
            models.setdefault(key[0], []).append((number, float(fit.intercept), list(zip(fit.task.cols, map(float, fit.coefficients)))))
        return _chances(models, self.role, self.batch.weighted)

    def _scored(self, keys: Sequence[tuple[int, frozenset]]) -> DataFrame:
        """The judged rows of every model."""
        return (self.batch.packed.mapInArrow(_chance_rows(self._chances(keys)), "model int, label double, probability double")
                .withColumn("rawPrediction", F.col("probability"))
                .withColumn("prediction", (F.col("probability") >= 0.5).cast("double")))

    def _evaluated(self, keys: Sequence[tuple[int, frozenset]]) -> list[float]:
        if hasattr(self.evaluator, "evaluate_scores"):
            found = self.evaluator.evaluate_scores(self.batch.packed, self._chances(keys))
            return [found[number] for number in range(len(keys))]
        if hasattr(self.evaluator, "evaluate_models"):
            found = self.evaluator.evaluate_models(self._scored(keys))
            return [found[number] for number in range(len(keys))]
        with ThreadPoolExecutor(self.parallel) as pool:
            return list(pool.map(lambda key: self.evaluator.evaluate(self._scored([key])), keys))

    def __call__(self, requests):
        self.fit(requests)
        new = list({self._key(g, s): None for g, s, _ in requests if self._key(g, s) not in self.values})
        usable = [key for key in new if self.fits[key].ok and self.fits[key].period_n[self.role]]
        sign = -1 if self.evaluator.isLargerBetter() else 1
        self.values.update(dict.fromkeys(new))
        if usable:
            self.values.update((key, sign * value) for key, value in zip(usable, self._evaluated(usable)))
        found = {(g, s): self.values[self._key(g, s)] for g, s, _ in requests}
        return {k: None if v is None or not np.isfinite(v) else float(v) for k, v in found.items()}
