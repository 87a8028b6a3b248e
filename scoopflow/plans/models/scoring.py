"""Evaluate predictions on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scoopflow.workspace import materialize_with_metrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringResult:
    """Scored rows and their evaluation metrics. A metric is None if it is undefined."""

    rows: DataFrame
    metrics: dict[str, float | None]


def evaluate(
    model: str, predictions: DataFrame, columns: list[str], **metrics: str
) -> ScoringResult:
    """Materialize ``predictions``, compute and log their metrics, and select ``columns``."""
    predictions, metric_values = materialize_with_metrics(predictions, **metrics)
    return log_metrics(model, predictions.select(columns), metric_values)


def log_metrics(
    model: str, predictions: DataFrame, metrics: dict[str, float | None]
) -> ScoringResult:
    """Log a model's metrics and return them with its predictions."""
    logger.info(
        "%s: %s", model, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return ScoringResult(predictions, metrics)


def rmse(actual: str, predicted: str) -> str:
    """Return a SQL aggregate expression for the root mean squared error."""
    return f"sqrt(avg(pow({actual} - {predicted}, 2)))"


def mae(actual: str, predicted: str) -> str:
    """Return a SQL aggregate expression for the mean absolute error."""
    return f"avg(abs({actual} - {predicted}))"
