"""Predict an attempt's failure probability and run time from the features available when it starts."""

import math

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.clients import extract_client_id
from faultscope.functions.states import DONE, FAILED, RUNNING, in_state
from faultscope.operators.attempts import build_attempts
from faultscope.operators.history import (
    SIGNATURE_PARAMETER,
    pivot_parameters,
    get_task_details,
)
from faultscope.operators.joins import salted_join
from faultscope.operators.ordered import last_non_null, running_count

_PARAMETER_COLUMNS = {
    SIGNATURE_PARAMETER: "signature",
    "input_rows": "input_rows",
    "mode": "mode",
    "memory_gb": "memory_gb",
}
_TASK_FEATURES = [
    "name",
    "host",
    "client_id",
    "mode",
    "memory_gb",
    "has_input_size",
    "input_size",
]
_RETRY_FEATURES = ["last_failed", "tries", "tries_if_failed"]

# Feature hashing keeps the model size independent of name and host cardinality, and handles unseen values.
_HASH_BUCKETS = 2**15
_MAX_ITERATIONS = 30
# The input size feature is 0 at this row count and increases by 1 per order of magnitude.
_TYPICAL_INPUT_ROWS = 1e5


def _build_task_features(parameters: DataFrame, tasks: DataFrame) -> DataFrame:
    """Build the features known before each task runs. Missing and malformed values become null or 0."""
    task_details = get_task_details(tasks).join(
        pivot_parameters(parameters, _PARAMETER_COLUMNS), "task_id", "full"
    )
    input_rows = F.replace("input_rows", F.lit(",")).try_cast("double")
    is_valid_count = (input_rows >= 0) & (input_rows < math.inf)
    input_size = F.when(
        is_valid_count,
        (F.log1p(input_rows) - math.log1p(_TYPICAL_INPUT_ROWS)) / math.log(10),
    )
    return task_details.select(
        "task_id",
        "name",
        "host",
        extract_client_id(F.col("signature")).alias("client_id"),
        F.lower(F.trim("mode")).alias("mode"),
        "memory_gb",
        input_size.isNotNull().alias("has_input_size"),
        F.coalesce(input_size, F.lit(0.0)).alias("input_size"),
    )


def build_run_time_features(
    events: DataFrame, parameters: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Join each attempt with its task features."""
    return salted_join(
        build_attempts(events),
        _build_task_features(parameters, tasks),
        "task_id",
        "left",
        like=events,
    )


def build_failure_features(
    events: DataFrame, parameters: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Join each attempt with its task features, adding the attempt count and the previous attempt's outcome."""
    last_failed = last_non_null(F.when(in_state(DONE, FAILED), in_state(FAILED)))
    attempts = build_attempts(
        events, attempt=running_count(in_state(RUNNING)), last_failed=last_failed
    )
    features = salted_join(
        attempts,
        _build_task_features(parameters, tasks),
        "task_id",
        "left",
        like=events,
    )
    log_attempts = F.log1p("attempt")
    return features.withColumns(
        {
            "tries": log_attempts,
            "tries_if_failed": F.when(F.col("last_failed"), log_attempts).otherwise(0),
        }
    )


def _fit_linear_model(
    examples: DataFrame,
    label: Column,
    features: list[str],
    estimator_cls: type[Estimator],
    l2_penalty: float,
) -> PipelineModel | None:
    """Fit a linear model with L2 regularisation inversely proportional to the number of examples."""
    n_examples = examples.count()
    if n_examples == 0:
        return None
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    estimator = estimator_cls(
        regParam=l2_penalty / n_examples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, estimator]).fit(
        examples.select(*features, label.alias("label"))
    )


def fit_failure_model(features: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the finished attempts in ``features``, or return ``None`` if there are none."""
    outcome = F.col("outcome")
    finished = features.filter(outcome.isin(DONE, FAILED))
    return _fit_linear_model(
        finished,
        (outcome == FAILED).cast("double"),
        _TASK_FEATURES + _RETRY_FEATURES,
        LogisticRegression,
        5.0,
    )


def predict_failure(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add ``failure_probability``, defaulting to 0.5 if ``model`` is ``None``."""
    if model is None:
        return features.withColumn("failure_probability", F.lit(0.5))
    probability = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    return model.transform(features).select(
        *features.columns, probability.alias("failure_probability")
    )


def fit_run_time_model(features: DataFrame) -> PipelineModel | None:
    """Fit a regression of log-transformed run time on successful attempts, or return ``None`` if there are none."""
    return _fit_linear_model(
        features.filter(F.col("outcome") == DONE),
        F.log1p("seconds"),
        _TASK_FEATURES,
        LinearRegression,
        0.5,
    )


def predict_run_time(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, defaulting to 0 if ``model`` is ``None``."""
    if model is None:
        return features.withColumn("predicted_seconds", F.lit(0.0))
    seconds = F.expm1(F.greatest("prediction", F.lit(0.0)))
    return model.transform(features).select(
        *features.columns, seconds.alias("predicted_seconds")
    )
