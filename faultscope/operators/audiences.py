"""Build reports for multiple audiences in a single pass over the history.

An audience is a subscription or a one-off request: a row with an id, ``date_start``, ``date_end`` and
``client_patterns``. Audiences may overlap, and an event is counted at most once per audience.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.clients import ClientMatch, are_valid_patterns, matches_client
from faultscope.functions.display import report_title
from faultscope.functions.states import failure_rate, sum_runs_and_failures
from faultscope.functions.text import split_list
from faultscope.functions.times import (
    EndMode,
    parse_iso_date,
    period_end,
    to_period_bucket,
    period_start,
    within_period,
)
from faultscope.operators.history import History, Scope
from faultscope.operators.joins import skew_join
from faultscope.operators.rates import (
    MIN_RUNS,
    REPORT_LEVELS,
    TOP_K,
    Levels,
    get_level_keys,
    rank_aggregates,
    aggregate_levels,
)
from faultscope.session import get_shuffle_partitions

VALID = "ok"


def parse_subscription_settings(subscriptions: DataFrame, months: int = 3) -> DataFrame:
    """Parse subscriptions into typed settings. Each period covers the ``months`` full months before ``as_of``."""
    return subscriptions.select(
        "subscription_id",
        period_start(F.col("as_of"), months).alias("date_start"),
        period_end(F.col("as_of")).alias("date_end"),
        split_list(F.col("prefixes")).alias("client_patterns"),
        split_list(F.col("recipients")).alias("recipient_list"),
    )


def request_status() -> Column:
    """Validate a request's raw options and return ``ok`` or the error code for the first invalid one."""

    def is_invalid_date(name: str) -> Column:
        return (F.col(name) != "") & parse_iso_date(F.col(name)).isNull()

    return (
        F.when(is_invalid_date("date_start"), "bad_start")
        .when(is_invalid_date("date_end"), "bad_end")
        .when(~are_valid_patterns(split_list(F.col("prefixes"))), "bad_prefixes")
        .otherwise(VALID)
    )


def parse_request_settings(requests: DataFrame) -> DataFrame:
    """Return the ``status`` of each one-off request and, if it is valid, its typed settings and title."""
    start = parse_iso_date(F.col("date_start"))
    end = parse_iso_date(F.col("date_end"))
    patterns = split_list(F.col("prefixes"))
    settings = {
        "date_start": start,
        "date_end": end,
        "client_patterns": patterns,
        "recipient_list": split_list(F.col("cc_list")),
        "title": report_title(start, end, patterns),
    }
    is_valid = F.col("status") == VALID
    return requests.withColumn("status", request_status()).select(
        "request_id",
        "status",
        *(F.when(is_valid, value).alias(name) for name, value in settings.items())
    )


def match_audience_clients(
    audiences: DataFrame, clients: DataFrame, client_match: ClientMatch = "regex"
) -> DataFrame:
    """Return one row per audience and matching ``client_id``. Audiences with an invalid regex match no clients.

    Patterns are evaluated per distinct client instead of per event. Audiences are hashed into buckets and clients
    are replicated to every bucket, so Spark can use a broadcast join for small inputs and a shuffle join otherwise.
    """
    patterns = F.col("client_patterns")
    num_buckets = get_shuffle_partitions(audiences.sparkSession)
    if client_match == "regex":
        audiences = audiences.filter(are_valid_patterns(patterns))
    replicated_clients = clients.select(
        "client_id",
        F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias("block"),
    )
    is_match = matches_client(F.col("client_id"), patterns, client_match)
    return replicated_clients.join(
        audiences, (F.col("block") == F.pmod(F.hash(patterns), num_buckets)) & is_match
    ).drop("block")


def join_to_audiences(
    df: DataFrame,
    audience_clients: DataFrame,
    ts: Column,
    end_mode: EndMode = "midnight",
) -> DataFrame:
    """Join ``df`` to the output of ``match_audience_clients`` by client, keeping rows within each audience's period."""
    in_period = within_period(ts, F.col("date_start"), F.col("date_end"), end_mode)
    return skew_join(df, audience_clients, "client_id").filter(in_period)


def _filter_to_periods(
    history: History, audiences: DataFrame, end_mode: EndMode
) -> History:
    """Restrict the history to the audiences' overall date range, filtering events at read time."""

    def aggregate_bound(bound_col: str, agg_func: Callable[[str], Column]) -> Column:
        return F.when(F.count(bound_col) == F.count("*"), agg_func(bound_col))

    start, end = audiences.agg(
        aggregate_bound("date_start", F.min), aggregate_bound("date_end", F.max)
    ).first()
    return replace(
        history,
        events=Scope(start, end, end_mode=end_mode).events_within(history.events),
    )


def _aggregate_by_audience(
    history: History, audiences: DataFrame, levels: Levels, audience_cols: Sequence[str]
) -> DataFrame:
    """Compute ``aggregate_levels`` per audience, using the end mode and client match mode of the history's scope.

    Counts are pre-aggregated by level, client and day, so only the aggregates are replicated per audience.
    """
    scope = history.scope
    counts = _filter_to_periods(history, audiences, scope.end_mode).run_counts(
        moment=to_period_bucket(F.col("ts"))
    )
    daily_counts = aggregate_levels(
        counts.withColumn("client", F.col("client_id")), levels, ["client", "moment"]
    )
    audience_clients = match_audience_clients(
        audiences, history.clients(), scope.client_match
    )
    return (
        skew_join(
            daily_counts,
            audience_clients.withColumnRenamed("client_id", "client"),
            "client",
        )
        .filter(
            within_period(
                F.col("moment"), F.col("date_start"), F.col("date_end"), scope.end_mode
            )
        )
        .groupBy(*audience_cols, "level", *get_level_keys(levels))
        .agg(*sum_runs_and_failures())
    )


def build_audience_reports(
    history: History,
    audiences: DataFrame,
    audience_cols: Sequence[str],
    *,
    min_runs: int = MIN_RUNS,
    top_k: int = TOP_K
) -> DataFrame:
    """Build the five-level failure report for each audience, keeping ``audience_cols`` in the output."""
    aggregates = _aggregate_by_audience(
        history, audiences, REPORT_LEVELS, audience_cols
    )
    return rank_aggregates(
        aggregates, REPORT_LEVELS, per=audience_cols, min_runs=min_runs, top_k=top_k
    )


def compute_audience_rates(
    history: History,
    audiences: DataFrame,
    audience_cols: Sequence[str],
    keys: Sequence[str],
    min_runs: int = MIN_RUNS,
) -> DataFrame:
    """Compute the run count and failure rate per audience and ``keys``, for groups with at least ``min_runs`` runs."""
    aggregates = _aggregate_by_audience(
        history, audiences, {"_".join(keys): keys}, audience_cols
    )
    return aggregates.filter(F.col("count_runs") >= min_runs).select(
        *audience_cols, *keys, "count_runs", failure_rate()
    )


def compute_subscription_coverage(history: History, settings: DataFrame) -> DataFrame:
    """List each subscription's clients, showing the effects of regex matching and the midnight cutoff.

    ``is_prefix`` is false where a pattern matched only inside the id or as a regular expression.
    ``cut_off_events`` counts the events on the period's last day that the midnight cutoff excludes.
    """
    time_bucket = F.col("moment")
    events = _filter_to_periods(history, settings, "whole_day").scoped_events()
    counts = (
        history.with_tasks(
            events.groupBy(
                "task_id", to_period_bucket(F.col("ts")).alias("moment")
            ).count()
        )
        .groupBy("client_id", "moment")
        .agg(F.sum("count").alias("events"))
    )
    audience_clients = match_audience_clients(settings, history.clients()).withColumn(
        "is_prefix",
        matches_client(F.col("client_id"), F.col("client_patterns"), "prefix"),
    )
    is_reported = within_period(
        time_bucket, F.col("date_start"), F.col("date_end"), "midnight"
    )
    return (
        join_to_audiences(counts, audience_clients, time_bucket, "whole_day")
        .groupBy("subscription_id", "client_id", "is_prefix")
        .agg(
            F.sum(F.when(is_reported, F.col("events")).otherwise(0)).alias(
                "reported_events"
            ),
            F.sum(F.when(is_reported, 0).otherwise(F.col("events"))).alias(
                "cut_off_events"
            ),
        )
    )
