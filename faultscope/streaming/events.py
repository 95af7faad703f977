"""Streaming tables for event ingestion, failure routing, current task states and overdue runs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.states import (
    DONE,
    FAILED,
    RUNNING,
    count_runs_and_failures,
    in_state,
    sum_runs_and_failures,
)
from faultscope.functions.times import day_of, floor_time
from faultscope.operators.audiences import match_audience_clients
from faultscope.operators.history import History
from faultscope.operators.joins import skew_join
from faultscope.sinks.batches import AppendTable, KeyedTable
from faultscope.streaming.live import StreamingTable, for_each_batch

RUN_DEADLINE = timedelta(hours=6)


def land_events(
    events: DataFrame, folder: str, *, every: str | None = None
) -> StreamingTable:
    """Deduplicate events, writing valid ones to ``landed`` and invalid ones to ``quarantine`` with a ``problem``."""
    schema = "event_id bigint, task_id bigint, event_name string, ts timestamp_ntz, day date, problem string"
    landed = AppendTable(events.sparkSession, f"{folder}/landed", schema)
    quarantine = AppendTable(events.sparkSession, f"{folder}/quarantine", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        landed.append_unseen(batch_df.filter("problem IS NULL"), batch_id, "event_id")
        quarantine.append_unseen(
            batch_df.filter("problem IS NOT NULL"), batch_id, "event_id"
        )

    validation_error = F.coalesce(
        *(
            F.when(F.col(name).isNull(), f"no_{name}")
            for name in ("task_id", "event_name", "ts")
        )
    )
    validated_events = events.withColumns(
        {"day": day_of(F.col("ts")), "problem": validation_error}
    )
    return StreamingTable(
        for_each_batch(validated_events, process_batch, folder, every),
        lambda: landed.read().union(quarantine.read()),
    )


def route_failures(
    history: History, settings: DataFrame, folder: str, *, every: str | None = None
) -> StreamingTable:
    """Append one notification to ``outbox`` for each distinct failure and subscription matching its client.

    ``history.events`` must be a streaming DataFrame.
    """
    spark = history.events.sparkSession
    seen_failures = AppendTable(
        spark, f"{folder}/failures", "event_id bigint, task_id bigint, ts timestamp_ntz"
    )
    outbox = AppendTable(
        spark,
        f"{folder}/outbox",
        "subscription_id string, event_id bigint, ts timestamp_ntz, client_id string, name string, host string",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        failures = history.of_batch(
            seen_failures.append_unseen(batch_df, batch_id, "event_id")
        )
        audience_clients = match_audience_clients(
            settings, failures.clients(), history.scope.client_match
        )
        notifications = skew_join(
            failures.enriched_events(),
            audience_clients.select("client_id", "subscription_id"),
            "client_id",
        )
        outbox.append(
            notifications.select(
                "subscription_id", "event_id", "ts", "client_id", "name", "host"
            ),
            batch_id,
        )

    failure_events = (
        history.scoped_events()
        .filter(in_state(FAILED))
        .select("event_id", "task_id", "ts")
    )
    return StreamingTable(
        for_each_batch(failure_events, process_batch, folder, every), outbox.read
    )


def track_task_states(
    events: DataFrame, folder: str, *, every: str | None = None
) -> StreamingTable:
    """Maintain ``task_states``: each task's latest state by event time, first-seen time, and run and failure counts."""
    spark = events.sparkSession
    # Duplicates only affect the counts, so only counted events need to be stored for deduplication.
    counted_events = AppendTable(spark, f"{folder}/counted", events.schema.toDDL())
    states = KeyedTable(
        spark,
        f"{folder}/task_states",
        "task_id bigint, state string, state_at timestamp_ntz, first_seen_at timestamp_ntz, "
        "count_runs bigint, count_failed bigint, state_event_id bigint",
        keys=["task_id"],
    )
    is_counted = in_state(RUNNING, FAILED)

    def aggregate_by_task(df: DataFrame, count_exprs: list[Column]) -> DataFrame:
        latest_state = F.max(F.struct("state_at", "state_event_id", "state")).alias(
            "newest"
        )
        tasks = df.groupBy("task_id").agg(
            latest_state, F.min("first_seen_at").alias("first_seen_at"), *count_exprs
        )
        return tasks.select("*", "newest.*").drop("newest")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = counted_events.append_unseen(
            batch_df.filter(is_counted), batch_id, "event_id"
        ).union(batch_df.filter(~is_counted))
        state_updates = new_events.selectExpr(
            "*",
            "event_name AS state",
            "ts AS state_at",
            "ts AS first_seen_at",
            "event_id AS state_event_id",
        )
        states.merge(
            aggregate_by_task(state_updates, count_runs_and_failures()),
            batch_id,
            lambda df: aggregate_by_task(df, sum_runs_and_failures()),
        )

    valid_events = events.dropna(subset=["task_id", "event_name", "ts"])
    return StreamingTable(
        for_each_batch(valid_events, process_batch, folder, every),
        lambda: states.read().drop("state_event_id"),
    )


def _get_nearby_ends(end_events: DataFrame, timeout: timedelta) -> DataFrame:
    """Return each task's last end time in each ``timeout``-sized time bucket and its first in the next bucket.

    These determine whether any run starting in the bucket ended on time, avoiding a join to individual end events.
    """
    ts = F.col("ts")
    bucket = floor_time(F.col("ts"), timeout)
    null_value = F.lit(None)

    def build_entry(bucket: Column, last_end: Column, next_end: Column) -> Column:
        return F.struct(
            bucket.alias("cell"), last_end.alias("last_end"), next_end.alias("next_end")
        )

    entries = F.array(
        build_entry(bucket, ts, null_value),
        build_entry(bucket - F.lit(timeout), null_value, ts),
    )
    return _merge_nearby_ends(end_events.select("task_id", F.inline(entries)))


def _merge_nearby_ends(entries: DataFrame) -> DataFrame:
    return entries.groupBy("task_id", "cell").agg(
        F.max("last_end").alias("last_end"), F.min("next_end").alias("next_end")
    )


def watch_overdue_runs(
    events: DataFrame,
    folder: str,
    *,
    timeout: timedelta = RUN_DEADLINE,
    every: str | None = None,
) -> StreamingTable:
    """Track runs whose task has no end event within ``timeout``, once event time has passed the deadline.

    ``open_runs`` stores every run without an on-time end event and flags those past their deadline. An
    end event closes its matching runs whenever it arrives, even if it arrives before their start events.
    """
    spark = events.sparkSession
    run_schema = "event_id bigint, task_id bigint, started_at timestamp_ntz, deadline timestamp_ntz"
    open_runs = KeyedTable(
        spark,
        f"{folder}/open_runs",
        f"{run_schema}, is_overdue boolean",
        keys=["event_id"],
    )
    end_schema = "task_id bigint, cell timestamp_ntz, last_end timestamp_ntz, next_end timestamp_ntz, day date"
    end_times = AppendTable(spark, f"{folder}/ends", end_schema)
    time_ranges = AppendTable(
        spark, f"{folder}/spans", "first_day date, now timestamp_ntz"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest_bucket = floor_time(F.min("ts"), timeout) - F.lit(timeout)
        max_event_time = F.greatest(
            F.max("ts"),
            time_ranges.read(time_ranges.batches()[-1:]).select("now").scalar(),
        )
        time_range = time_ranges.append(
            batch_df.agg(
                day_of(earliest_bucket).alias("first_day"), max_event_time.alias("now")
            ),
            batch_id,
        )

        batch_df = batch_df.filter(F.col("task_id").isNotNull())
        new_end_times = _get_nearby_ends(
            batch_df.filter(in_state(DONE, FAILED)), timeout
        )
        end_times.append(
            new_end_times.withColumn("day", day_of(F.col("cell"))), batch_id
        )
        # Prune earlier days from the scan, since they have no new runs or end events.
        candidate_end_times = _merge_nearby_ends(
            end_times.read().filter(F.col("day") >= time_range.first().first_day)
        )

        existing_runs = open_runs.read()
        new_runs = batch_df.filter(in_state(RUNNING)).select(
            "event_id",
            "task_id",
            F.col("ts").alias("started_at"),
            (F.col("ts") + F.lit(timeout)).alias("deadline"),
        )
        runs = (
            existing_runs.drop("is_overdue")
            .unionByName(new_runs)
            .withColumn("cell", floor_time(F.col("started_at"), timeout))
        )
        still_open = (
            skew_join(runs, candidate_end_times, ["task_id", "cell"], "left")
            .filter("(last_end >= started_at OR next_end <= deadline) IS NOT TRUE")
            .select(
                *new_runs.columns,
                (F.col("deadline") < time_range.select("now").scalar()).alias(
                    "is_overdue"
                ),
            )
            .distinct()
        )
        open_runs.upsert(still_open, batch_id, replacing=existing_runs)

    query = for_each_batch(
        events.filter(F.col("ts").isNotNull()), process_batch, folder, every
    )
    return StreamingTable(
        query, lambda: open_runs.read().filter("is_overdue").drop("is_overdue")
    )
