"""Match failed attempts in the scheduler history to the logs they wrote."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.paths import LOG_SUFFIX, extract_file_name
from faultscope.functions.rules import RuleSet
from faultscope.functions.times import floor_time, descending_time_key
from faultscope.operators.attempts import get_failed_attempts
from faultscope.operators.history import select_task_attribute
from faultscope.operators.joins import skew_join
from faultscope.operators.ordered import scan_groups, last_non_null
from faultscope.operators.triage import error_lines, first_lines, get_start_times
from faultscope.sinks.folders import materialize


def match_failed_attempt_logs(
    events: DataFrame, tasks: DataFrame, script_lines: DataFrame, rules: RuleSet
) -> DataFrame:
    """Match each failed attempt to the first log for its ``task_name`` started during it, with that log's first error.

    Log timestamps have second precision, so attempt start times are truncated to the second. A task name may have many
    attempts and logs, so this as-of join unions them and scans in descending time order to avoid a many-to-many join.
    """
    failures = materialize(
        skew_join(
            get_failed_attempts(events),
            select_task_attribute(tasks, "task_name"),
            "task_id",
            "left",
        )
    )
    attempt_keys = failures.filter("task_name IS NOT NULL").select(
        F.concat("task_name", F.lit(LOG_SUFFIX)).alias("log_name"),
        descending_time_key(
            floor_time(F.col("started_at"), timedelta(seconds=1))
        ).alias("age"),
        F.lit(True).alias("is_attempt"),
        "event_id",
    )
    logs = materialize(
        get_start_times(script_lines)
        .groupBy(
            extract_file_name(F.col("file_path")).alias("log_name"),
            descending_time_key(F.col("started_at")).alias("age"),
        )
        .agg(F.min(F.struct("started_at", "file_path")).alias("log"))
        .withColumns({"is_attempt": F.lit(False), "event_id": F.lit(0)})
    )
    combined = logs.unionByName(attempt_keys, allowMissingColumns=True)
    with_next_log = scan_groups(
        combined,
        ["log_name"],
        ["age", "is_attempt", "event_id"],
        next_log=last_non_null(F.col("log")),
    )
    matched = failures.join(
        with_next_log.filter("is_attempt").select("event_id", "next_log"),
        "event_id",
        "left",
    ).withColumn(
        "file_path",
        F.when(
            F.col("next_log.started_at") <= F.col("failed_at"),
            F.col("next_log.file_path"),
        ),
    )
    return skew_join(
        matched, first_lines(error_lines(script_lines, rules)), "file_path", "left"
    ).select(
        "event_id",
        "task_id",
        "started_at",
        "failed_at",
        F.col("file_path").alias("script_file_path"),
        F.col("line").alias("script_error_message"),
    )
