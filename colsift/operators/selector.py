"""The column search as a Spark ML stage that can be fitted, saved and combined.

``StepwiseSelector`` searches the columns of a logistic model; the fitted
``StepwiseSelectorModel`` holds the search's trace and the final model. It adds
the probability of label 1 and the selected columns as a vector, so it can be
used alone or in front of other stages of a ``Pipeline``.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCol, HasProbabilityCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsift.functions.columns import all_finite
from colsift.operators.logistic import BatchLogistic, model_rows, packed_rows, probability
from colsift.operators.prepare import check_columns, drop_incomplete
from colsift.operators.scoring import METRICS, TEST, TRAIN, SubsetScorer
from colsift.operators.search import SearchSettings, run_searches


class _Columns(HasInputCols, HasLabelCol, HasOutputCol, HasProbabilityCol):
    """Parameters that the selector hands on to its model."""


class StepwiseSelector(Estimator, _Columns, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Search the input columns that predict later rows best.

    ``inputCols`` are the candidates. Rows whose ``validationIndicatorCol`` is true
    score the subsets; the others (false or null) train their models. A row that serves as
    both must be there twice. Rows with a missing or infinite candidate, or without a
    0/1 label, are left out of both. ``pinned`` columns are always kept; ``initial``,
    unless empty, is where the search starts. The other settings are those of
    ``SearchSettings``.
    """

    validationIndicatorCol = Param(Params._dummy(), "validationIndicatorCol", "boolean column: true for rows that score subsets",
                                   TypeConverters.toString)
    pinned = Param(Params._dummy(), "pinned", "candidates that are always kept", TypeConverters.toListString)
    initial = Param(Params._dummy(), "initial", "candidates to start from; none: a seeded choice", TypeConverters.toListString)
    patience = Param(Params._dummy(), "patience", "steps over which the score must improve", TypeConverters.toInt)
    minImprovement = Param(Params._dummy(), "minImprovement", "least improvement over these steps", TypeConverters.toFloat)
    metric = Param(Params._dummy(), "metric", f"what to lower: {' or '.join(METRICS)}", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, labelCol="label", validationIndicatorCol="validation", outputCol="features",
                 probabilityCol="probability", seed=0, pinned=(), initial=(), patience=3, minImprovement=0.0005,
                 metric="brier"):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(labelCol="label", validationIndicatorCol="validation", outputCol="features",
                         probabilityCol="probability", seed=0, pinned=[], initial=[], patience=3, minImprovement=0.0005,
                         metric="brier")

    def _fit(self, dataset: DataFrame) -> StepwiseSelectorModel:
        get = self.getOrDefault
        settings = SearchSettings(
            candidates=tuple(self.getInputCols()), pinned=tuple(get("pinned")), initial=tuple(get("initial")) or None,
            seed=self.getSeed(), patience=get("patience"), min_improvement=get("minImprovement"))
        settings.validate()
        rows = drop_incomplete(dataset, settings.candidates, self.getLabelCol())
        role = F.when(F.col(get("validationIndicatorCol")), 1 << TEST).otherwise(1 << TRAIN)
        rows = model_rows(rows, settings.candidates, role, self.getLabelCol()).hint("rebalance")
        packed = packed_rows(rows, settings.candidates).cache()
        try:
            scorer = SubsetScorer(BatchLogistic(rows, settings.candidates, packed=packed), metric=get("metric"))
            result = run_searches({0: settings}, scorer)[0]
        finally:
            packed.unpersist()
        if result.error:
            raise ValueError(f"{result.error}: are there training rows of both labels, and validation rows?")
        fit = scorer.result(0, result.trace[-1].subset)
        model = StepwiseSelectorModel()
        model._set(inputCols=settings.features(result.trace[-1].subset), intercept=fit.intercept,
                   coefficients=[float(c) for c in fit.coefficients], trace=json.dumps(result.trace_rows()),
                   labelCol=self.getLabelCol(), outputCol=self.getOutputCol(), probabilityCol=self.getProbabilityCol())
        return model


class StepwiseSelectorModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """The selected columns (``inputCols``), the logistic model on them and the search's trace.

    ``transform`` needs only the selected columns. It keeps every row and column and adds
    the columns as a vector, missing values as NaN, and the probability of label 1,
    which is null where a selected column is missing or infinite.
    """

    intercept = Param(Params._dummy(), "intercept", "intercept of the final model", TypeConverters.toFloat)
    coefficients = Param(Params._dummy(), "coefficients", "coefficients of the selected columns", TypeConverters.toListFloat)
    trace = Param(Params._dummy(), "trace", "accepted subsets as JSON", TypeConverters.toString)

    def trace_rows(self) -> list[tuple[int, list[str], int, float]]:
        """Every accepted subset: step, columns, their number, score."""
        return [tuple(row) for row in json.loads(self.getOrDefault("trace"))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self.getInputCols()
        check_columns(dataset, names)
        chance = probability(self.getOrDefault("intercept"), self.getOrDefault("coefficients"), names)
        values = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in names]
        return dataset.withColumns({
            self.getOutputCol(): array_to_vector(F.array(*values).cast("array<double>")),
            self.getProbabilityCol(): F.when(all_finite(names), chance)})
