"""Regression model for predicting copy duration.

A copy takes a fixed latency plus time proportional to its size, and server, direction and time of day scale
both. In log space those factors are additive, and the size term transitions from constant to linear. The model
is therefore a ridge regression of log duration on a few smooth hinge features of size, the server and direction,
and a cyclical encoding of time of day. It is solved with the normal equations, in one pass over the transfer log.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.functions.messages import extract_remote_server
from spoolway.operators.metrics import parse_transfers

_BREAKPOINT_BYTES = (10**4, 10**5, 10**6, 10**7, 10**8)
_TIME_OF_DAY_ANGLE = (
    f"(hour(finished_at) * 60 + minute(finished_at)) * {2 * math.pi / 1440}D"
)
_FEATURES = {
    **{f"beyond_{size}": f"log1p(file_size / {size})" for size in _BREAKPOINT_BYTES},
    "upload_share": "IF(outcome = 'upload', file_size / (file_size + 1e6), 0)",
    "day_sine": f"sin({_TIME_OF_DAY_ANGLE})",
    "day_cosine": f"cos({_TIME_OF_DAY_ANGLE})",
}
_NUM_HASHED_FEATURES = 256
_RIDGE_PENALTY = 1e-3


def get_successful_copies(transfer_log: DataFrame) -> DataFrame:
    """Return the deduplicated successful copies that have a valid duration, with the model's input columns."""
    return (
        parse_transfers(transfer_log.where("elapsed_ms >= 0"))
        .where("file_size IS NOT NULL")
        .select(
            "log_id",
            "finished_at",
            "outcome",
            extract_remote_server("message").alias("server"),
            "file_size",
            "elapsed_ms",
        )
        .distinct()
    )


def _with_features(copies: DataFrame) -> DataFrame:
    return copies.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
    )


def fit(copies: DataFrame) -> PipelineModel | None:
    """Fit the model on the output of ``get_successful_copies``. Return None if the input is empty."""
    if copies.isEmpty():
        return None
    input_cols = [*_FEATURES, "server", "outcome"]
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LinearRegression(
        labelCol="log_ms", regParam=_RIDGE_PENALTY, solver="normal"
    )
    training_data = _with_features(copies).selectExpr(
        "*", "log1p(elapsed_ms) AS log_ms"
    )
    return Pipeline(stages=[hasher, regression]).fit(training_data)


def predict(model: PipelineModel | None, copies: DataFrame) -> DataFrame:
    """Add a ``predicted_ms`` column, which is 0 if ``model`` is None."""
    if model is None:
        return copies.withColumn("predicted_ms", F.lit(0.0))
    predictions = model.transform(_with_features(copies))
    return predictions.selectExpr(
        *copies.columns, "expm1(least(greatest(prediction, 0), 50)) AS predicted_ms"
    )
