"""Streaming tables for host rankings, failure rate alerts and failure bursts.

Each micro-batch is aggregated per task before the join to tasks, and only the affected results are
recomputed. The stream itself is stateless, so micro-batches use adaptive query execution like any batch job.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.states import failure_rate, sum_runs_and_failures
from faultscope.functions.times import day_of, floor_time
from faultscope.operators.history import History
from faultscope.operators.incidents import MAX_GAP, find_host_bursts, get_host_failures
from faultscope.operators.joins import skew_join
from faultscope.operators.rates import MIN_RUNS, TOP_K, rank_groups
from faultscope.operators.trends import count_host_runs
from faultscope.sinks.batches import AppendTable, KeyedTable
from faultscope.streaming.live import StreamingTable, for_each_batch

_COUNTS_SCHEMA = "count_runs bigint, count_failed bigint"


def _make_count_aggregator(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*keys).agg(*sum_runs_and_failures())


def rank_hosts_and_clients(
    history: History,
    state_dir: str,
    *,
    min_runs: int = MIN_RUNS,
    top_k: int = TOP_K,
    every: str | None = None,
) -> StreamingTable:
    """Publish an updated ranking of (host, client) pairs after each micro-batch of ``history.events``.

    Each ranking is appended to ``rankings`` as a separate batch. Readers get the latest complete batch,
    so they never see a partial ranking.
    """
    spark = history.events.sparkSession
    keys = ["host", "client_id"]
    totals = KeyedTable(
        spark,
        f"{state_dir}/totals",
        f"host string, client_id string, {_COUNTS_SCHEMA}",
        keys,
    )
    rankings = AppendTable(
        spark,
        f"{state_dir}/rankings",
        "rank int, host string, client_id string, count_runs bigint, failure_rate double",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sum_counts = _make_count_aggregator(*keys)
        totals.merge(
            sum_counts(history.of_batch(batch_df).run_counts().dropna(subset=keys)),
            batch_id,
            sum_counts,
        )
        rankings.append(
            rank_groups(totals.read(), keys, min_runs=min_runs, top_k=top_k), batch_id
        )

    query = for_each_batch(history.events, process_batch, state_dir, every)
    return StreamingTable(query, lambda: rankings.read(rankings.batches()[-1:]))


def raise_host_alerts(
    events: DataFrame,
    tasks: DataFrame,
    state_dir: str,
    *,
    slide: timedelta = timedelta(minutes=15),
    slides_per_window: int = 4,
    min_runs: int = MIN_RUNS,
    min_rate: float = 0.5,
    every: str | None = None,
) -> StreamingTable:
    """Maintain ``alerts``: sliding windows where a host reaches ``min_runs`` runs and a ``min_rate`` failure rate.

    Counts are stored per slide interval, under the start day of each window containing that interval. A
    micro-batch recomputes only the affected (host, day) pairs and retracts alerts that no longer apply.
    """
    spark = events.sparkSession
    keys = ["host", "day", "slide_start"]
    counts = KeyedTable(
        spark,
        f"{state_dir}/counts",
        f"host string, day date, slide_start timestamp_ntz, {_COUNTS_SCHEMA}",
        keys,
    )
    alerts = KeyedTable(
        spark,
        f"{state_dir}/alerts",
        f"host string, day date, window_start timestamp_ntz, {_COUNTS_SCHEMA}, failure_rate double",
        keys=["host", "day", "window_start"],
    )
    window_starts = [
        F.col("slide_start") - F.lit(slide * offset)
        for offset in range(slides_per_window)
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = count_host_runs(
            batch_df, tasks, slide_start=floor_time(F.col("ts"), slide)
        )
        days = F.array_distinct(F.array(*map(day_of, window_starts)))
        counts.merge(
            batch_counts.withColumn("day", F.explode(days)),
            batch_id,
            _make_count_aggregator(*keys),
        )
        changed_keys = counts.changed_by(batch_id).select("host", "day").distinct()
        updated_alerts = (
            counts.read(matching=changed_keys)
            .withColumn("window_start", F.explode(F.array(*window_starts)))
            .filter(day_of(F.col("window_start")) == F.col("day"))
            .transform(_make_count_aggregator("host", "day", "window_start"))
            .select("*", failure_rate())
            .filter(
                (F.col("count_runs") >= min_runs) & (F.col("failure_rate") >= min_rate)
            )
        )
        alerts.upsert(
            updated_alerts, batch_id, replacing=alerts.read(matching=changed_keys)
        )

    return StreamingTable(
        for_each_batch(events, process_batch, state_dir, every),
        lambda: alerts.read().drop("day"),
    )


def detect_bursts(
    events: DataFrame,
    tasks: DataFrame,
    state_dir: str,
    *,
    gap: timedelta = MAX_GAP,
    min_failures: int = 3,
    every: str | None = None,
) -> StreamingTable:
    """Maintain per-host bursts of at least ``min_failures`` failures, each within ``gap`` of the previous one.

    The ``spells`` table also stores shorter bursts, since late-arriving failures may extend or merge them.
    A micro-batch recomputes the bursts within ``gap`` of its failures' time range and deletes superseded rows.
    """
    spark = events.sparkSession
    failures = AppendTable(
        spark,
        f"{state_dir}/failures",
        "event_id bigint, task_id bigint, ts timestamp_ntz, host string, day date",
    )
    bursts = KeyedTable(
        spark,
        f"{state_dir}/spells",
        "host string, started_at timestamp_ntz, last_failed_at timestamp_ntz, failures bigint, tasks bigint",
        keys=["host", "started_at"],
    )

    def get_host_time_bounds(intervals: DataFrame) -> DataFrame:
        return (
            intervals.toDF("host", "since", "until")
            .groupBy("host")
            .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_failures = failures.append(
            get_host_failures(batch_df, tasks).withColumn("day", day_of(F.col("ts"))),
            batch_id,
        )
        if bursts.last_batch() is None:
            bursts.upsert(find_host_bursts(new_failures, gap), batch_id)
            return
        batch_bounds = get_host_time_bounds(
            new_failures.select(
                "host", F.col("ts") - F.lit(gap), F.col("ts") + F.lit(gap)
            )
        )
        first_day = batch_bounds.agg(day_of(F.min("since"))).first()[0]
        recent_bursts = bursts.read_where(day_of(F.col("last_failed_at")) >= first_day)
        stale_bursts = skew_join(recent_bursts, batch_bounds, "host").filter(
            "last_failed_at >= since AND started_at <= until"
        )
        recompute_bounds = get_host_time_bounds(
            batch_bounds.union(
                stale_bursts.select("host", "started_at", "last_failed_at")
            )
        )
        recent_failures = failures.read().filter(
            F.col("day") >= recompute_bounds.agg(day_of(F.min("since"))).first()[0]
        )
        affected = (
            skew_join(recent_failures, recompute_bounds, "host")
            .filter("ts BETWEEN since AND until")
            .select(*new_failures.columns)
        )
        bursts.upsert(
            find_host_bursts(affected.distinct(), gap), batch_id, replacing=stale_bursts
        )

    query = for_each_batch(events, process_batch, state_dir, every)
    return StreamingTable(
        query, lambda: bursts.read().filter(F.col("failures") >= min_failures)
    )
