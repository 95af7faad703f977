"""Event sequence analysis: state transitions, failure streaks, recoveries, executions and late arrivals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.functions.states import DONE, FAILED, in_state
from faultscope.functions.times import descending_time_key, seconds_between
from faultscope.operators.attempts import EVENT_ORDER, deduplicate_events
from faultscope.operators.history import History, select_task_attribute
from faultscope.operators.joins import salted_join
from faultscope.operators.ordered import (
    scan_groups,
    last_non_null,
    running_count,
    running_max,
)
from faultscope.sinks.folders import materialize

# Lateness thresholds: zero, a minute, an hour, a day and a week.
WAIT_SECONDS = (0, 60, 3600, 86400, 604800)


def get_state_transitions(events: DataFrame) -> DataFrame:
    """Return ``from_state``, ``to_state`` and elapsed ``seconds`` for each pair of consecutive events of a task."""
    return (
        scan_groups(
            deduplicate_events(events),
            ["task_id"],
            EVENT_ORDER,
            look_ahead=["event_name", "ts"],
        )
        .filter(F.col("next_ts").isNotNull())
        .select(
            "task_id",
            F.col("event_name").alias("from_state"),
            F.col("next_event_name").alias("to_state"),
            seconds_between(F.col("ts"), F.col("next_ts")).alias("seconds"),
        )
    )


def summarize_transitions(events: DataFrame) -> DataFrame:
    """Summarize the frequency and duration of each state transition."""
    transition_count = F.count("*")
    return (
        get_state_transitions(events)
        .groupBy("from_state", "to_state")
        .agg(
            transition_count.alias("transitions"),
            (
                transition_count
                / F.sum(transition_count).over(Window.partitionBy("from_state"))
            ).alias("share"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def find_failure_streaks(
    events: DataFrame, tasks: DataFrame, min_failures: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_failures`` failures per task name with no success in between."""
    terminal_events = salted_join(
        deduplicate_events(events, DONE, FAILED),
        select_task_attribute(tasks, "name"),
        "task_id",
    )
    # Gaps and islands: failures in the same streak have the same number of preceding successes.
    success_count = running_count(in_state(DONE))
    scanned = scan_groups(
        materialize(terminal_events),
        ["name"],
        EVENT_ORDER,
        look_ahead=["event_name", "ts"],
        successes=success_count,
    )
    first_failure = F.min(F.struct(*EVENT_ORDER))
    return (
        scanned.filter(in_state(FAILED))
        .groupBy("name", "successes")
        .agg(
            first_failure["event_id"].alias("first_event_id"),
            first_failure["ts"].alias("started_at"),
            F.max("ts").alias("last_failed_at"),
            F.count("*").alias("failures"),
            F.count_distinct("task_id").alias("tasks"),
            F.max(F.when(F.col("next_event_name") == DONE, F.col("next_ts"))).alias(
                "recovered_at"
            ),
        )
        .filter(F.col("failures") >= min_failures)
        .drop("successes")
    )


def find_recoveries(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """For each failure, find the first strictly later success of the same logical task.

    A resubmitted task gets a new id but keeps its label (``task_name``), so the label identifies the
    logical task, falling back to the id when the label is null.
    """
    labelled_events = salted_join(
        deduplicate_events(events, DONE, FAILED),
        select_task_attribute(tasks, "task_name"),
        "task_id",
        "left",
    )
    task_key = F.coalesce(
        F.concat(F.lit("label "), "task_name"), F.concat(F.lit("id "), "task_id")
    )
    is_done = in_state(DONE).alias("is_done")
    terminal_events = materialize(
        labelled_events.select(
            "event_id", "task_id", "ts", task_key.alias("work"), is_done
        )
    )
    # In the reverse chronological scan, a failure sorts before a success with the same timestamp, so they don't match.
    events_with_age = terminal_events.withColumn(
        "age", descending_time_key(F.col("ts"))
    )
    next_success = last_non_null(F.when(F.col("is_done"), F.col("ts")))
    return (
        scan_groups(
            events_with_age,
            ["work"],
            ["age", "is_done", "event_id"],
            recovered_at=next_success,
        )
        .filter(~F.col("is_done"))
        .select(
            "event_id",
            "task_id",
            F.col("ts").alias("failed_at"),
            "recovered_at",
            seconds_between(F.col("ts"), F.col("recovered_at")).alias(
                "seconds_to_recover"
            ),
        )
    )


def summarize_executions(history: History) -> DataFrame:
    """Summarize each signature's time span, failure count, first failed task and number of unresolved tasks."""
    per_task = (
        history.scoped_events()
        .filter(F.col("ts").isNotNull())
        .groupBy("task_id")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count_if(in_state(FAILED)).alias("count_failed"),
            F.min(F.when(in_state(FAILED), F.struct(*EVENT_ORDER))).alias(
                "first_failure"
            ),
            F.max(
                F.when(in_state(DONE, FAILED), F.struct(*EVENT_ORDER, "event_name"))
            ).alias("last_end"),
        )
    )
    return (
        history.with_tasks(per_task)
        .groupBy("signature")
        .agg(
            F.count("*").alias("tasks"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("count_failed").alias("count_failed"),
            F.min_by("name", "first_failure").alias("first_failed_name"),
            F.min("first_failure.ts").alias("first_failed_at"),
            F.count_if(F.col("last_end.event_name") == FAILED).alias(
                "unresolved_tasks"
            ),
        )
    )


def compute_lateness_profile(
    events: DataFrame, thresholds: Sequence[int] = WAIT_SECONDS
) -> DataFrame:
    """Count events that lag the maximum event time seen so far by more than each threshold, in seconds."""
    timestamped_events = (
        events.filter(F.col("ts").isNotNull())
        .select("event_id", "ts", in_state(FAILED).alias("failed"))
        .distinct()
    )
    lateness = F.col("newest") - F.col("ts")

    def build_metrics(threshold: int) -> Column:
        is_late = lateness > F.lit(timedelta(seconds=threshold))
        return F.struct(
            F.lit(threshold).alias("wait_seconds"),
            F.count_if(is_late).alias("late_events"),
            F.count_if(is_late & F.col("failed")).alias("late_failures"),
            F.try_divide(F.count_if(is_late), F.count("*")).alias("late_share"),
        )

    return (
        scan_groups(
            timestamped_events, [], ["event_id"], newest=running_max(F.col("ts"))
        )
        .agg(F.array(*map(build_metrics, thresholds)).alias("profile"))
        .select(F.inline("profile"))
    )
