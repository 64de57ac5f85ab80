"""Predict ranking job runtime from historical run records and cluster configurations."""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    FeatureHasher,
    Interaction,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, percentile_approx

from linkloom.learning.holdout import TEST, TRAIN, role
from linkloom.operators.clusters import attach_launches
from linkloom.plans.scratch import materialize

PLAN_COLUMNS = (
    "total_lines",
    "num_iterations",
    "strategy",
    "num_workers",
    "worker_type",
)

# Runtime is a product of input size, iterations and machine effects, so the model is log-log.
# Startup overhead flattens the curve at small loads and masks machine effects. The soft-floor
# features capture this nonlinearity, and each worker type and strategy gets its own slope.
_WORKER_LOAD_EXPR = "double(total_lines) * num_iterations / num_workers"
_NUMERIC_FEATURES = {
    "log_load": f"log({_WORKER_LOAD_EXPR})",
    "log_iterations": "log(num_iterations)",
    "log_workers": "log(num_workers)",
    **{
        f"floor_{power}": f"log({_WORKER_LOAD_EXPR} + 1e{power})"
        for power in range(5, 10)
    },
}
_NUM_HASH_FEATURES = 256

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunTimeFit:
    """Predictions and the median relative error on the test set.

    ``predictions`` has the columns ``path, role, actual_seconds, predicted_seconds``.
    """

    predictions: DataFrame
    test_error: float | None


def train_run_time_model(
    runs: DataFrame, launches: DataFrame, model_path: str
) -> RunTimeFit:
    """Fit on the training runs, save the model to ``model_path`` and predict all runs.

    If the training set is empty, no model is saved and the predictions are null.
    """
    records = runs.withColumnRenamed("total_time_seconds", "actual_seconds").select(
        "path", "output_path", "total_lines", "num_iterations", "actual_seconds"
    )
    valid_runs = records.where(
        "actual_seconds > 0 AND total_lines > 0 AND num_iterations > 0"
    )
    runs_with_launches = attach_launches(valid_runs, launches)
    examples = materialize(runs_with_launches.withColumn("role", role("output_path")))
    training = examples.where(col("role") == TRAIN)
    if training.isEmpty():
        scored = examples.withColumn("predicted_seconds", lit(None).cast("double"))
    else:
        model = _build_pipeline().fit(
            training.withColumn("label", F.log("actual_seconds"))
        )
        model.write().overwrite().save(model_path)
        scored = _predict(model, examples)

    rel_error = F.abs(col("predicted_seconds") / col("actual_seconds") - 1)
    error = (
        scored.where(col("role") == TEST)
        .agg(percentile_approx(rel_error, 0.5))
        .first()[0]
    )
    log.info("median relative error on the test runs: %s", error)
    predictions = scored.select("path", "role", "actual_seconds", "predicted_seconds")
    return RunTimeFit(predictions, error)


def predict_run_time(planned_runs: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_seconds`` to runs with ``PLAN_COLUMNS``. Unseen categories are allowed."""
    return _predict(PipelineModel.load(model_path), planned_runs)


def _build_pipeline() -> Pipeline:
    numeric_sql = ", ".join(
        f"{sql} AS {name}" for name, sql in _NUMERIC_FEATURES.items()
    )
    categories = ["strategy", "worker_type"]
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {numeric_sql} FROM __THIS__"),
            FeatureHasher(
                inputCols=categories, outputCol="hashed", numFeatures=_NUM_HASH_FEATURES
            ),
            # Interaction requires named vector attributes, which only VectorAssembler provides.
            VectorAssembler(inputCols=["hashed"], outputCol="kinds"),
            Interaction(inputCols=["kinds", "log_load"], outputCol="slopes"),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, "kinds", "slopes"], outputCol="x"
            ),
            LinearRegression(featuresCol="x", solver="normal", regParam=1e-3),
        ]
    )


def _predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    seconds = exp("prediction").alias("predicted_seconds")
    return model.transform(df).select(*df.columns, seconds)
