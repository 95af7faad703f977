"""Jobs that analyze event sequences: attempts, retries, run times, failure streaks and recoveries."""

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import attempts, estimates, timelines
from faultscope.sources.tables import read_history, read_table, read_tables


def task_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct individual attempts with their start time, end time and outcome."""
    return attempts.get_numbered_attempts(read_table(spark, data_dir, "task_events"))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retry outcomes per task name to distinguish flaky tasks from persistently failing ones."""
    return attempts.count_retry_outcomes(
        *read_tables(spark, data_dir, "task_events", "tasks")
    )


def run_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact run-time statistics per task name, separately for successes and failures."""
    return attempts.compute_run_time_statistics(
        *read_tables(spark, data_dir, "task_events", "tasks")
    )


def time_lost_to_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily machine time per client and how much of it was spent on failed attempts."""
    return attempts.compute_daily_machine_time(
        *read_tables(spark, data_dir, "task_events", "task_parameters")
    )


def failure_share_by_host_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of failed attempts by host load."""
    return attempts.compute_failure_share_by_load(
        *read_tables(spark, data_dir, "task_events", "tasks")
    )


def time_to_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next successful run of the same work after each failure, even under a new task ID."""
    return timelines.find_recoveries(
        *read_tables(spark, data_dir, "task_events", "tasks")
    )


def failure_streaks(
    spark: SparkSession, data_dir: str, *, min_failures: int = 3
) -> DataFrame:
    """Find streaks of consecutive failures per task name."""
    return timelines.find_failure_streaks(
        *read_tables(spark, data_dir, "task_events", "tasks"), min_failures
    )


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize task state transitions, including unexpected ones, and the time spent in each state."""
    return timelines.summarize_transitions(read_table(spark, data_dir, "task_events"))


def signature_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each execution: its time span, first failure and tasks that never recovered."""
    return timelines.summarize_executions(read_history(spark, data_dir))


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival delays to help choose the allowed lateness for reports."""
    return timelines.compute_lateness_profile(
        read_table(spark, data_dir, "task_events")
    )


def approx_queue_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-host quantiles of the time tasks spend queued before starting."""
    return estimates.estimate_queue_wait_quantiles(
        *read_tables(spark, data_dir, "task_events", "tasks")
    )
