"""Daily and monthly failure rate trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.functions.states import (
    FAILED,
    RUNNING,
    count_runs_and_failures,
    failure_rate,
    in_state,
    sum_runs_and_failures,
)
from faultscope.functions.times import (
    day_of,
    start_of_day,
    format_month,
    start_of_month,
)
from faultscope.operators.history import History, select_task_attribute
from faultscope.operators.joins import skew_join
from faultscope.operators.rates import MIN_RUNS, TOP_K, rank_groups

DAILY_COUNT_KEYS = ("day", "name", "client_id")


def compute_daily_counts(history: History) -> DataFrame:
    """Compute ``count_runs`` and ``count_failed`` per day, task name and client."""
    counts = history.run_counts(day=day_of(F.col("ts"))).filter(
        F.col("day").isNotNull()
    )
    return counts.groupBy(*DAILY_COUNT_KEYS).agg(*sum_runs_and_failures())


def compute_rolling_rankings(
    history: History, *, months: int = 3, min_runs: int = MIN_RUNS, top_k: int = TOP_K
) -> DataFrame:
    """Compute the task name ranking that a report run on the first of each month, ``as_of``, would show.

    Events are aggregated once per month, then each month is exploded into the ``months`` rolling periods
    that contain it. Events after 00:00 on a month's last day are excluded from the period ending with that month.
    """
    ts, as_of = F.col("ts"), F.col("as_of")
    monthly_counts = (
        history.run_counts(
            month=start_of_month(ts),
            after_cut=ts > start_of_day(F.last_day(day_of(ts))),
        )
        .filter(F.col("month").isNotNull())
        .groupBy("name", "month", "after_cut")
        .agg(*sum_runs_and_failures())
    )
    month_offset = F.explode(F.lit(list(range(1, months + 1))))
    period_counts = (
        monthly_counts.withColumn("months_later", month_offset)
        .filter(~F.col("after_cut") | (F.col("months_later") > 1))
        .withColumn("as_of", F.add_months("month", "months_later"))
    )
    name_window = Window.partitionBy("name").orderBy(as_of)
    ranked_previous_month = F.lag(as_of).over(name_window) == F.add_months(as_of, -1)
    ranked = rank_groups(
        period_counts, ["name"], per=["as_of"], min_runs=min_runs, top_k=top_k
    )
    return ranked.withColumn(
        "previous_rank", F.when(ranked_previous_month, F.lag("rank").over(name_window))
    )


def find_rate_regressions(history: History, *, min_runs: int = MIN_RUNS) -> DataFrame:
    """Find month-over-month failure rate increases for each task name.

    ``score`` is the increase in standard errors (a z-score), using the pooled rate of both months.
    """
    name_window = Window.partitionBy("name").orderBy("month")
    runs = F.col("count_runs")
    previous_runs = F.col("previous.count_runs")
    rate = F.col("failure_rate")
    previous_rate = F.col("previous.failure_rate")
    pooled_rate = (F.col("count_failed") + F.col("previous.count_failed")) / (
        runs + previous_runs
    )
    return (
        history.run_counts(month=start_of_month(F.col("ts")))
        .filter(F.col("month").isNotNull())
        .groupBy("name", "month")
        .agg(*sum_runs_and_failures())
        .filter(runs >= min_runs)
        .select("*", failure_rate())
        .withColumn(
            "previous",
            F.lag(F.struct("month", "count_runs", "count_failed", "failure_rate")).over(
                name_window
            ),
        )
        .filter(
            (F.add_months("previous.month", 1) == F.col("month"))
            & (rate > previous_rate)
        )
        .select(
            "name",
            format_month(F.col("month")).alias("yearmo"),
            runs,
            rate,
            previous_runs.alias("previous_runs"),
            previous_rate.alias("previous_rate"),
            (
                (rate - previous_rate)
                / F.sqrt(pooled_rate * (1 / runs + 1 / previous_runs))
            ).alias("score"),
        )
    )


def count_host_runs(
    events: DataFrame, tasks: DataFrame, **time_key: Column
) -> DataFrame:
    """Compute ``count_runs`` and ``count_failed`` per host and the event-time expression named in ``time_key``."""
    timestamped_events = events.filter(
        in_state(RUNNING, FAILED) & F.col("ts").isNotNull()
    ).withColumns(time_key)
    per_task = timestamped_events.groupBy("task_id", *time_key).agg(
        *count_runs_and_failures()
    )
    counts_with_host = skew_join(
        per_task, select_task_attribute(tasks, "host"), "task_id"
    )
    return counts_with_host.groupBy("host", *time_key).agg(*sum_runs_and_failures())


def compute_trailing_host_rates(
    events: DataFrame, tasks: DataFrame, days: int = 7
) -> DataFrame:
    """Compute each host's counts and rate over the trailing ``days``, daily from its first to its last active day."""
    host_window = Window.partitionBy("host").orderBy("day")
    trailing_window = host_window.rowsBetween(1 - days, 0)

    def trailing_sum(name: str) -> Column:
        daily_count = F.when(
            F.col("day") == F.col("active_day"), F.col(name)
        ).otherwise(0)
        return F.sum(daily_count).over(trailing_window).alias(name)

    return (
        count_host_runs(events, tasks, day=day_of(F.col("ts")))
        .withColumn(
            "quiet_until",
            F.coalesce(F.date_sub(F.lead("day").over(host_window), 1), "day"),
        )
        .withColumnRenamed("day", "active_day")
        .withColumn("day", F.explode(F.sequence("active_day", "quiet_until")))
        .select("host", "day", trailing_sum("count_runs"), trailing_sum("count_failed"))
        .select("*", failure_rate())
    )
