"""Shared utilities for supervised models: holdout split, logistic regression and evaluation reports."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, lit

from kithrank.functions.rows import alias_columns
from kithrank.sources.reports import publish_report
from kithrank.sources.scratch import snapshot

log = logging.getLogger(__name__)

_FOLDS = 5
_REGULARIZATION = 0.001
# Coefficients are rounded for reproducibility, since their last digits vary with task completion order.
_COEFFICIENT_DECIMALS = 4


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and the metrics comparing it with a simple baseline."""

    rows: DataFrame
    report: Mapping[str, float | None]


def publish_evaluation(
    model: str, rows: DataFrame, **report: float | None
) -> EvaluationResult:
    """Publish the evaluation report and return it with the predictions."""
    publish_report(rows.sparkSession, model, report)
    return EvaluationResult(rows, report)


def is_held_out(id_column: Column) -> Column:
    """Return whether an ID falls in the 20% holdout set."""
    return id_column % _FOLDS == 0


def fit_logistic_regression(
    training: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    increasing: bool = False,
) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over the same features.

    With ``increasing``, coefficients are constrained to be non-negative. If the training data contains only
    one class, skip fitting and return the Laplace-smoothed base rate.
    """
    examples = snapshot(
        training.select(
            *alias_columns(
                features=array(*features.values()), label=label.cast("double")
            )
        ),
        positives=count_if(col("label") > 0),
    )
    positives = examples.metrics["positives"]
    if positives in (0, examples.count):
        return lit((positives + 1) / (examples.count + 2))
    estimator = LogisticRegression(regParam=_REGULARIZATION, maxIter=30, tol=1e-5)
    if increasing:
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(features), [0.0] * len(features))
        )
    model = estimator.fit(
        examples.rows.withColumn("features", array_to_vector("features"))
    )
    examples.discard()
    coefficients = {
        name: round(float(coef), _COEFFICIENT_DECIMALS)
        for name, coef in zip(features, model.coefficients)
    }
    log.info("fitted on %d rows: %s", examples.count, coefficients)
    log_odds = round(model.intercept, _COEFFICIENT_DECIMALS) + sum(
        coefficients[name] * features[name] for name in features
    )
    return 1 / (1 + exp(-log_odds))
