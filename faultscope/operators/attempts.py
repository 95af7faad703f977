"""Reconstruct task attempts from state changes and compute retry, run time and load metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.states import DONE, FAILED, RUNNING, in_state
from faultscope.functions.times import (
    day_of,
    exact_seconds_between,
    start_of_day,
    seconds_between,
)
from faultscope.operators.history import select_task_attribute, get_task_signatures
from faultscope.operators.joins import salted_join, skew_join
from faultscope.operators.ordered import Scan, scan_groups, running_count, running_sum
from faultscope.sinks.folders import materialize

UNFINISHED = "UNFINISHED"
EVENT_ORDER = ("ts", "event_id")


def deduplicate_events(events: DataFrame, *states: str) -> DataFrame:
    """Return distinct events with a non-null task, state and timestamp, filtered to ``states`` if any are given."""
    valid_events = events.select("event_id", "task_id", "event_name", "ts").filter(
        "task_id IS NOT NULL AND event_name IS NOT NULL AND ts IS NOT NULL"
    )
    return (
        valid_events.filter(in_state(*states)) if states else valid_events
    ).distinct()


def build_attempts(events: DataFrame, **scans: Scan) -> DataFrame:
    """Build one attempt per RUNNING event, ended by the task's next event if that is DONE or FAILED.

    Other states are ignored. ``scans`` add cumulative columns computed over each task's ordered events.
    """
    state_changes = deduplicate_events(events, RUNNING, DONE, FAILED)
    has_ended = F.col("next_event_name") != RUNNING
    ended_at = F.when(has_ended, F.col("next_ts"))
    return (
        scan_groups(
            state_changes,
            ["task_id"],
            EVENT_ORDER,
            look_ahead=["event_name", "ts"],
            **scans,
        )
        .filter(in_state(RUNNING))
        .select(
            "event_id",
            "task_id",
            *scans,
            F.col("ts").alias("started_at"),
            ended_at.alias("ended_at"),
            F.when(has_ended, F.col("next_event_name"))
            .otherwise(UNFINISHED)
            .alias("outcome"),
            seconds_between(F.col("ts"), ended_at).alias("seconds"),
        )
    )


def get_failed_attempts(events: DataFrame) -> DataFrame:
    """Return ``event_id``, ``task_id``, ``started_at`` and ``failed_at`` for each FAILED event that ends an attempt."""
    state_changes = deduplicate_events(events, RUNNING, DONE, FAILED)
    return (
        scan_groups(
            state_changes,
            ["task_id"],
            EVENT_ORDER,
            look_ahead=["event_id", "event_name", "ts"],
        )
        .filter(in_state(RUNNING) & (F.col("next_event_name") == FAILED))
        .selectExpr(
            "next_event_id AS event_id",
            "task_id",
            "ts AS started_at",
            "next_ts AS failed_at",
        )
    )


def get_numbered_attempts(events: DataFrame) -> DataFrame:
    """Return the output of ``build_attempts`` with an ``attempt`` number that starts at 1 for each task."""
    return build_attempts(events, attempt=running_count(in_state(RUNNING)))


def get_completed_attempts(events: DataFrame, task_attributes: DataFrame) -> DataFrame:
    """Return the attempts that succeeded or failed, inner-joined to ``task_attributes`` on ``task_id``."""
    return salted_join(
        build_attempts(events).filter(F.col("outcome") != UNFINISHED),
        task_attributes,
        "task_id",
        like=events,
    )


def count_retry_outcomes(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count the tasks per name that succeeded on the first attempt, after retries or never."""
    first_done = F.col("first_done")
    per_task = (
        get_numbered_attempts(events)
        .groupBy("task_id")
        .agg(
            F.count("*").alias("attempts"),
            F.min(F.when(F.col("outcome") == DONE, F.col("attempt"))).alias(
                "first_done"
            ),
        )
    )
    return (
        per_task.join(select_task_attribute(tasks, "name"), "task_id")
        .groupBy("name")
        .agg(
            F.count("*").alias("tasks"),
            F.sum("attempts").alias("attempts"),
            F.count_if(first_done == 1).alias("first_try"),
            F.count_if(first_done > 1).alias("after_retry"),
            F.count_if(first_done.isNull()).alias("never_done"),
            F.avg(first_done).alias("mean_attempts_to_done"),
        )
    )


def compute_exact_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``size``, ``mean``, ``maximum`` and the named, linearly interpolated quantiles of each group.

    Spark's built-in exact percentile holds a whole group in memory. This ranks the values with a sliced
    window and keeps only the two values that bracket each quantile. ``df`` is read several times.
    """
    value, size = F.col(value_col), F.col("size")
    group_stats = df.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.avg(value).alias("mean"),
        F.max(value).alias("maximum"),
    )
    cumulative_counts = scan_groups(
        df.groupBy(*keys, value_col).count(),
        keys,
        [value_col],
        reached=running_sum(F.col("count")),
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("reached") > rank, value))

    def interpolate_quantile(fraction: float) -> Column:
        rank = fraction * (size - 1)
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return (
        skew_join(cumulative_counts, materialize(group_stats), keys)
        .groupBy(*group_stats.columns)
        .agg(
            *(
                interpolate_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            )
        )
    )


def compute_run_time_statistics(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute the exact mean, median, 95th percentile and maximum run time per task name and outcome."""
    attempts = get_completed_attempts(events, select_task_attribute(tasks, "name"))
    run_times = materialize(attempts.select("name", "outcome", "seconds"))
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95}
    return compute_exact_distribution(
        run_times, ["name", "outcome"], "seconds", quantiles
    ).select(
        "name",
        "outcome",
        F.col("size").alias("attempts"),
        F.col("mean").alias("mean_seconds"),
        *quantiles,
        F.col("maximum").alias("max_seconds"),
    )


def compute_daily_machine_time(events: DataFrame, parameters: DataFrame) -> DataFrame:
    """Compute total run time and time lost to failed attempts, in seconds, per client and day."""
    clients = (
        get_task_signatures(parameters)
        .select("task_id", "client_id")
        .filter(F.col("client_id").isNotNull())
    )
    start = F.col("started_at")
    end = F.col("ended_at")
    day = F.col("day")
    overlap_seconds = exact_seconds_between(
        F.greatest(start, start_of_day(day)),
        F.least(end, start_of_day(F.date_add(day, 1))),
    )
    lost_seconds = F.when(F.col("outcome") == FAILED, F.col("on_day")).otherwise(0)
    return (
        get_completed_attempts(events, clients)
        .withColumn("day", F.explode(F.sequence(day_of(start), day_of(end))))
        .withColumn("on_day", overlap_seconds)
        .filter("on_day > 0")
        .groupBy("client_id", "day")
        .agg(
            F.sum("on_day").cast("double").alias("run_seconds"),
            F.sum(lost_seconds).cast("double").alias("lost_seconds"),
        )
    )


def compute_attempt_loads(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each completed attempt's ``host``, ``failed`` flag and ``load`` (other attempts running at its start).

    Load is computed from a per-host running sum of +1 for each start and -1 for each end, which avoids
    a self-join of the attempts.
    """
    attempts = get_completed_attempts(events, select_task_attribute(tasks, "host"))
    attempts = materialize(
        attempts.select(
            "host",
            "started_at",
            "ended_at",
            (F.col("outcome") == FAILED).alias("failed"),
        )
    )
    load_delta = (F.col("ended_at") > F.col("started_at")).cast("int")
    start = F.struct(
        F.col("started_at").alias("ts"), load_delta.alias("change"), F.col("failed")
    )
    end = F.struct(
        F.col("ended_at").alias("ts"),
        (-load_delta).alias("change"),
        F.lit(None).alias("failed"),
    )
    load_changes = attempts.select("host", F.inline(F.array(start, end)))
    return (
        scan_groups(
            load_changes, ["host"], ["ts"], running=running_sum(F.col("change"))
        )
        .filter(F.col("failed").isNotNull())
        .select("host", "failed", (F.col("running") - F.col("change")).alias("load"))
    )


def compute_failure_share_by_load(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute the fraction of attempts that failed per host and load bucket (0, 1, 2-3, 4-7 and so on)."""
    load = F.col("load")
    load_bucket = (
        F.when(load == 0, 0).otherwise(F.pow(2, F.length(F.bin(load)) - 1)).cast("long")
    )
    return (
        compute_attempt_loads(events, tasks)
        .groupBy("host", load_bucket.alias("load_band"))
        .agg(
            F.count("*").alias("attempts"),
            F.max(load).alias("peak_load"),
            F.avg(F.col("failed").cast("int")).alias("failure_share"),
        )
    )
