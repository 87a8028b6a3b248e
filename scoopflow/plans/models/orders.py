"""Models that predict an order's lead time and cancellation probability when it is issued.

Both models use only branch, weekday, season and order size as features.
"""

from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from scoopflow.functions.sql import with_sql_columns, literal, summarize
from scoopflow.operators.ordered import exact_median
from scoopflow.plans.analytics.lines import filter_valid_lines
from scoopflow.plans.analytics.service import with_lead_time
from scoopflow.plans.models.scoring import ScoringResult, evaluate, mae, log_metrics
from scoopflow.workspace import materialize, materialize_with_metrics

IRLS_ITERATIONS = 2
# Cauchy loss scale as a multiple of the median absolute residual; 95% efficient on normal data.
CAUCHY_SCALE = 3.5

_CATEGORICAL_FEATURES = {
    "branch": "coalesce(STRING(id_suc), 'none')",
    "weekday": "STRING(weekday(DATE(fecha_emision)))",
}
_SEASON_ANGLE = "2 * pi() * dayofyear(DATE(fecha_emision)) / 365.25D"
_NUMERIC_FEATURES = {
    "season_sin": f"sin({_SEASON_ANGLE})",
    "season_cos": f"cos({_SEASON_ANGLE})",
    "log_lines": "log1p(coalesce(n_lines, 0))",
    "log_units": "log1p(coalesce(units, 0))",
}


def with_order_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the feature columns to orders that have an issue date."""
    order_sizes = summarize(
        filter_valid_lines(lines).groupBy("id_pedido"),
        n_lines="count(*)",
        units="sum(cantidad)",
    )
    return with_sql_columns(
        orders.join(order_sizes, "id_pedido", "left"),
        **_CATEGORICAL_FEATURES,
        **_NUMERIC_FEATURES,
    )


def lead_time_model(
    orders: DataFrame,
    lines: DataFrame,
    deliveries: DataFrame,
    cutoff: datetime,
    model_dir: str,
) -> ScoringResult:
    """Train on orders received before ``cutoff``, save the model, and score those issued since.

    The regression fits log hours with a robust loss, so it predicts the typical lead time and is
    not skewed by long delays or bad dates. With no training data, the prediction is 0.
    """
    labeled_orders = with_lead_time(orders, deliveries).where("hours IS NOT NULL")
    examples, metrics = materialize_with_metrics(
        with_order_features(labeled_orders, lines).selectExpr(
            "id_pedido",
            "hours AS actual_hours",
            "log1p(hours) AS label",
            f"fecha_recepcion < {literal(cutoff)} AS learnt",
            f"fecha_emision >= {literal(cutoff)} AS scored",
            *_CATEGORICAL_FEATURES,
            *_NUMERIC_FEATURES,
        ),
        n_learnt="count_if(learnt)",
    )
    median = exact_median(examples.where("learnt"), "actual_hours", "id_pedido") or 0.0
    predictions = with_sql_columns(examples.where("scored"), predicted_hours="0D")
    if metrics["n_learnt"]:
        _fit_robust_regression(examples.where("learnt"), f"log1p({median}D)").save(
            model_dir
        )
        predictions = predict_hours(examples.where("scored"), model_dir)
    return evaluate(
        "lead time",
        predictions.select("id_pedido", "actual_hours", "predicted_hours"),
        ["id_pedido", "actual_hours", "predicted_hours"],
        mae=mae("actual_hours", "predicted_hours"),
        mae_of_median=mae("actual_hours", f"{median}D"),
    )


def predict_hours(order_features: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_hours`` from a saved lead-time model."""
    predictions = PipelineModel.load(model_dir).transform(order_features)
    return with_sql_columns(
        predictions,
        predicted_hours="round(expm1(greatest(least(prediction, 30), 0)), 4)",
    )


def cancellation_model(
    orders: DataFrame, lines: DataFrame, cutoff: datetime, model_dir: str
) -> ScoringResult:
    """Train on closed orders issued before ``cutoff``, save the model, and score the later ones.

    ``auc`` is the ROC AUC: the fraction of (cancelled, delivered) order pairs ranked correctly.
    """
    closed_orders = orders.where(
        "fecha_emision IS NOT NULL AND estado IN ('cancelado', 'entregado')"
    )
    examples, metrics = materialize_with_metrics(
        with_order_features(closed_orders, lines).selectExpr(
            "id_pedido",
            "DOUBLE(estado = 'cancelado') AS label",
            f"fecha_emision < {literal(cutoff)} AS learnt",
            *_CATEGORICAL_FEATURES,
            *_NUMERIC_FEATURES,
        ),
        learnt_rate="coalesce(avg(IF(learnt, label, NULL)), 0)",
        scored_rate="coalesce(avg(IF(learnt, NULL, label)), 0)",
    )
    predictions = with_sql_columns(
        examples.where("NOT learnt"), chance=f"{metrics['learnt_rate']}D"
    )
    if 0 < metrics["learnt_rate"] < 1:
        regression = LogisticRegression(regParam=0.003, tol=1e-4, maxIter=50)
        _build_pipeline(regression).fit(examples.where("learnt")).save(model_dir)
        predictions = predict_cancellation_probability(predictions, model_dir)
    predictions = materialize(
        predictions.selectExpr("id_pedido", "label", "round(chance, 6) AS probability")
    )

    auc = None
    if 0 < metrics["scored_rate"] < 1:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        )
        auc = evaluator.evaluate(predictions)
    result = predictions.selectExpr(
        "id_pedido", "label = 1 AS cancelled", "probability"
    )
    return log_metrics("cancellation", result, {"auc": auc})


def predict_cancellation_probability(
    order_features: DataFrame, model_dir: str
) -> DataFrame:
    """Add ``chance``, the cancellation probability from a saved cancellation model."""
    predictions = PipelineModel.load(model_dir).transform(order_features)
    return predictions.withColumn(
        "chance", vector_to_array(predictions["probability"])[1]
    )


def _fit_robust_regression(
    examples: DataFrame, initial_prediction: str
) -> PipelineModel:
    """Fit iteratively reweighted least squares on all rows, down-weighting large residuals."""
    pipeline = _build_pipeline(
        LinearRegression(solver="normal", regParam=0.001, weightCol="weight")
    )
    predictions = with_sql_columns(examples, prediction=initial_prediction)
    for _ in range(IRLS_ITERATIONS):
        median_residual = summarize(
            predictions, error="approx_percentile(abs(label - prediction), 0.5)"
        ).first()
        # Round to two decimals: the approximate percentile's trailing digits vary with partitioning.
        scale = CAUCHY_SCALE * max(round(median_residual.error, 2), 0.01)
        weighted = with_sql_columns(
            predictions, weight=f"1 / (1 + pow((label - prediction) / {scale}D, 2))"
        )
        model = pipeline.fit(weighted.select(*examples.columns, "weight"))
        predictions = model.transform(examples)
    return model


def _build_pipeline(estimator: Estimator) -> Pipeline:
    index_columns = [f"{name}_index" for name in _CATEGORICAL_FEATURES]
    one_hot_columns = [f"{name}_flags" for name in _CATEGORICAL_FEATURES]
    stages = [
        StringIndexer(
            inputCols=list(_CATEGORICAL_FEATURES),
            outputCols=index_columns,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
        VectorAssembler(
            inputCols=[*one_hot_columns, *_NUMERIC_FEATURES], outputCol="features"
        ),
        estimator,
    ]
    return Pipeline(stages=stages)
