"""Group failures that are close in time into per-host bursts and cross-host incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultscope.functions.states import FAILED
from faultscope.functions.times import floor_time
from faultscope.operators.attempts import deduplicate_events
from faultscope.operators.graphs import connected_components
from faultscope.operators.history import select_task_attribute, get_task_signatures
from faultscope.operators.joins import salted_join, skew_join
from faultscope.sinks.folders import materialize

MAX_GAP = timedelta(minutes=30)


def sessionize_failures(
    failures: DataFrame, key: str, gap: timedelta, session_col: str = "spell"
) -> DataFrame:
    """Add a session ID shared by consecutive failures that have the same ``key`` and are at most ``gap`` apart.

    The ID is one of the session's event IDs, or null for a null key. Timestamps are bucketed into
    intervals of length ``gap``, so failures in the same bucket always share a session. The window then sorts
    only one row per bucket, which bounds its size by the time range however many failures a key has.
    """
    bucketed = failures.withColumn("cell", floor_time(F.col("ts"), gap))
    window = Window.partitionBy(key).orderBy("cell")
    continues_session = F.col("earliest") <= F.lag("latest").over(window) + F.lit(gap)
    bucket_sessions = (
        bucketed.filter(F.col(key).isNotNull())
        .groupBy(key, "cell")
        .agg(
            F.min("ts").alias("earliest"),
            F.max("ts").alias("latest"),
            F.min("event_id").alias("cell_id"),
        )
        .withColumn(
            "opens", F.when(continues_session, None).otherwise(F.col("cell_id"))
        )
        .select(
            key,
            "cell",
            F.last("opens", ignorenulls=True).over(window).alias(session_col),
        )
    )
    return skew_join(bucketed, bucket_sessions, [key, "cell"], "left").drop("cell")


def get_host_failures(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the deduplicated, timestamped FAILED events of tasks that have a ``host``."""
    return salted_join(
        deduplicate_events(events, FAILED),
        select_task_attribute(tasks, "host"),
        "task_id",
    ).drop("event_name")


def find_host_bursts(failures: DataFrame, gap: timedelta = MAX_GAP) -> DataFrame:
    """Aggregate deduplicated failures from ``get_host_failures`` into per-host sessions of any size."""
    return (
        sessionize_failures(failures, "host", gap)
        .groupBy("host", "spell")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("last_failed_at"),
            F.count("*").alias("failures"),
            F.count_distinct("task_id").alias("tasks"),
        )
        .drop("spell")
    )


def find_incidents(
    events: DataFrame, parameters: DataFrame, tasks: DataFrame, gap: timedelta = MAX_GAP
) -> DataFrame:
    """Group failures into connected components, linking those within ``gap`` that share a host or an execution.

    Each failure links its host session to its execution session, so the graph has at most one edge per failure.
    """
    task_attrs = select_task_attribute(tasks, "host").join(
        get_task_signatures(parameters).drop("client_id"), "task_id", "full"
    )
    failures = salted_join(
        deduplicate_events(events, FAILED), task_attrs, "task_id", "left"
    )
    failures = materialize(failures.select("event_id", "ts", "host", "signature"))
    sessions = [
        sessionize_failures(failures, key, gap, column)
        for key, column in (("host", "a"), ("signature", "b"))
    ]
    # Both session types use event IDs as their IDs. Sessions with the same ID share that event, so can share a node.
    failures = materialize(
        sessions[0].join(sessions[1].select("event_id", "b"), "event_id")
    )
    failure_nodes = failures.withColumn("node", F.coalesce("a", "b", "event_id"))
    return (
        skew_join(failure_nodes, connected_components(failures), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("incident"))
        .agg(
            F.min("event_id").alias("incident_id"),
            F.min("ts").alias("started_at"),
            F.max("ts").alias("last_failed_at"),
            F.count("*").alias("failures"),
            F.count_distinct("host").alias("hosts"),
            F.count_distinct("signature").alias("signatures"),
        )
        .drop("incident")
    )
