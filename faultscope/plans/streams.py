"""Jobs that incrementally update a stored table and return it.

Rerunning a ``stream_*`` job with the same ``output_dir`` reads only new files. To update its table
continuously, start it from ``faultscope.streaming`` with a trigger interval. For an ``update_*`` job,
``data_dir`` holds one input batch (a delivery), and applying it is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators.audiences import parse_subscription_settings
from faultscope.operators.history import History
from faultscope.sinks.folders import resolve_output_folder
from faultscope.sources.schemas import LINE_TABLES
from faultscope.sources.tables import (
    read_history,
    read_rules,
    read_table,
    read_tables,
    stream_table,
)
from faultscope.streaming import events, hosts, logs
from faultscope.streaming.deliveries import DailyCounts, LastErrors


def _stream_history(spark: SparkSession, data_dir: str) -> History:
    parameters, tasks = read_tables(spark, data_dir, "task_parameters", "tasks")
    return History(stream_table(spark, data_dir, "task_events"), parameters, tasks)


def _stream_events_and_read_tasks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "task_events"), read_table(
        spark, data_dir, "tasks"
    )


def stream_event_landing(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the event stream exactly once, quarantining invalid events."""
    folder = f"{resolve_output_folder(spark, output_dir)}/event_landing"
    return events.land_events(
        stream_table(spark, data_dir, "task_events"), folder
    ).caught_up()


def stream_task_states(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain each task's current state and counts, handling late and duplicate events."""
    folder = f"{resolve_output_folder(spark, output_dir)}/task_states"
    return events.track_task_states(
        stream_table(spark, data_dir, "task_events"), folder
    ).caught_up()


def stream_overdue_runs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flag runs that report neither success nor failure within six hours."""
    folder = f"{resolve_output_folder(spark, output_dir)}/overdue_runs"
    return events.watch_overdue_runs(
        stream_table(spark, data_dir, "task_events"), folder
    ).caught_up()


def stream_subscription_failures(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Route each new failure once to every subscription with a matching client. No notifications are sent."""
    folder = f"{resolve_output_folder(spark, output_dir)}/subscription_failures"
    settings = parse_subscription_settings(read_table(spark, data_dir, "subscriptions"))
    return events.route_failures(
        _stream_history(spark, data_dir), settings, folder
    ).caught_up()


def stream_failure_ranking(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a ranking of host and client pairs by failure rate."""
    folder = f"{resolve_output_folder(spark, output_dir)}/failure_ranking"
    return hosts.rank_hosts_and_clients(
        _stream_history(spark, data_dir), folder
    ).caught_up()


def stream_host_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when at least half of a host's runs fail within a one-hour sliding window."""
    folder = f"{resolve_output_folder(spark, output_dir)}/host_alerts"
    return hosts.raise_host_alerts(
        *_stream_events_and_read_tasks(spark, data_dir), folder
    ).caught_up()


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Detect per-host failure bursts, which suggest an unhealthy host."""
    folder = f"{resolve_output_folder(spark, output_dir)}/failure_bursts"
    return hosts.detect_bursts(
        *_stream_events_and_read_tasks(spark, data_dir), folder
    ).caught_up()


def stream_log_triage(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Triage logs as they are written, using the script and Spark line streams."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_log_triage"
    script_lines, spark_lines = (
        stream_table(spark, data_dir, table) for table in LINE_TABLES
    )
    return logs.triage_log_streams(
        script_lines, spark_lines, read_rules(spark, data_dir), folder
    ).caught_up()


def stream_log_file_errors(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily error line counts by cause as new log files arrive."""
    folder = f"{resolve_output_folder(spark, output_dir)}/log_file_errors"
    files = stream_table(spark, data_dir, "log_files")
    return logs.count_file_errors(
        files, read_rules(spark, data_dir), folder
    ).caught_up()


def update_daily_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add a batch of events to the stored daily run and failure counts, skipping events already processed."""
    counts = DailyCounts(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_counts"
    )
    counts.apply(read_history(spark, data_dir))
    return counts.read()


def update_last_errors(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge a batch of Spark log lines into the stored table of each log's classified last error."""
    last_errors = LastErrors(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/last_errors",
        read_rules(spark, data_dir),
    )
    last_errors.apply(
        read_table(spark, data_dir, "spark_lines"), last_errors.next_delivery()
    )
    return last_errors.read()
