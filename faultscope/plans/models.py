"""Jobs that train models on task history and logs.

Jobs that save a model under ``output_dir`` accept ``reuse_model`` to score with the saved model
instead of retraining.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions.states import DONE, FAILED
from faultscope.functions.times import start_of_day
from faultscope.models import (
    anomalies,
    attempts,
    causes,
    clusters,
    factors,
    forecast,
    templates,
)
from faultscope.models.storage import fit_or_load
from faultscope.operators.triage import union_log_sources
from faultscope.sinks.folders import materialize, resolve_output_folder
from faultscope.sources.schemas import HISTORY_TABLES, LINE_TABLES
from faultscope.sources.tables import read_history, read_rules, read_table, read_tables

# Default train/test cutoffs: models are trained on data before these dates and evaluated on later data.
ATTEMPT_CUTOFF = date(2025, 1, 1)
FORECAST_CUTOFF = date(2025, 3, 1)


def _split_at_cutoff(
    features: DataFrame, cut: date, *outcomes: str
) -> tuple[DataFrame, DataFrame]:
    """Split attempts matching ``outcomes`` into train (ended before ``cut``) and test (started on or after it)."""
    features = materialize(features.filter(F.col("outcome").isin(*outcomes)))
    cutoff_time = start_of_day(F.lit(cut))
    return features.filter(F.col("ended_at") < cutoff_time), features.filter(
        F.col("started_at") >= cutoff_time
    )


def run_failure_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cut: date = ATTEMPT_CUTOFF,
    reuse_model: bool = False,
) -> DataFrame:
    """Train a failure probability model on attempts before ``cut``, save it and score later attempts."""
    features = attempts.build_failure_features(
        *read_tables(spark, data_dir, *HISTORY_TABLES)
    )
    train_df, test_df = _split_at_cutoff(features, cut, DONE, FAILED)
    path = f"{resolve_output_folder(spark, output_dir)}/run_failure_model"
    model = fit_or_load(attempts.fit_failure_model, train_df, path, reuse=reuse_model)
    failed = (F.col("outcome") == FAILED).alias("failed")
    return attempts.predict_failure(model, test_df).select(
        "event_id", "task_id", failed, "failure_probability"
    )


def run_time_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cut: date = ATTEMPT_CUTOFF,
    reuse_model: bool = False,
) -> DataFrame:
    """Train a run-time model on successful attempts before ``cut``, save it and score later successful attempts."""
    features = attempts.build_run_time_features(
        *read_tables(spark, data_dir, *HISTORY_TABLES)
    )
    train_df, test_df = _split_at_cutoff(features, cut, DONE)
    path = f"{resolve_output_folder(spark, output_dir)}/run_time_model"
    model = fit_or_load(attempts.fit_run_time_model, train_df, path, reuse=reuse_model)
    return attempts.predict_run_time(model, test_df).select(
        "event_id", "task_id", "seconds", "predicted_seconds"
    )


def daily_failure_forecast(
    spark: SparkSession, data_dir: str, *, cut: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each client's daily failures for the four weeks from ``cut``, alongside the actual counts."""
    return forecast.forecast_failures(read_history(spark, data_dir), cut)


def host_task_failure_factors(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Fit a failure factor for each host and each task name to separate host effects from task effects."""
    return factors.fit_failure_factors(
        *read_tables(spark, data_dir, "task_events", "tasks"), iterations
    )


def error_cause_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    reuse_model: bool = False,
) -> DataFrame:
    """Train a classifier on 80% of the labeled Spark logs, save it and predict a cause for every log."""
    spark_lines, labels = read_tables(spark, data_dir, "spark_lines", "log_labels")
    dataset = materialize(
        causes.assign_train_test_split(
            materialize(causes.extract_log_terms(spark_lines)), labels
        )
    )
    path = f"{resolve_output_folder(spark, output_dir)}/error_cause_model"
    model = fit_or_load(
        causes.fit_cause_model,
        dataset.filter("role = 'train'"),
        path,
        reuse=reuse_model,
    )
    return causes.predict_cause(model, dataset).select(
        "file_path", "role", "reviewed_cause", "predicted_cause"
    )


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates from all log lines, with wildcards for numbers and variable tokens."""
    return templates.mine_templates(
        union_log_sources(*read_tables(spark, data_dir, *LINE_TABLES))
    )


def error_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the Spark errors that no cause rule matches, and propose a rule for each cluster."""
    return clusters.cluster_unclassified_errors(
        read_table(spark, data_dir, "spark_lines"), read_rules(spark, data_dir)
    )


def unusual_log_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline for each task's logs and flag anomalous logs, whether or not they contain errors."""
    return anomalies.score_log_anomalies(
        *read_tables(spark, data_dir, "script_lines", "tasks")
    )
