"""Event counts and failure rankings at any granularity.

Keys may be task columns (``name``, ``host``, ``task_name``, ``signature``, ``client_id``) or calendar
fields (``hour``, ``dayofweek``, ``yearmo``), or any other column of the task or event table. Events are
counted, not tasks, so each retry counts separately.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.states import (
    FAILED,
    KNOWN_STATES,
    RUNNING,
    failure_rate,
    in_state,
    sum_runs_and_failures,
)
from faultscope.functions.text import any_of
from faultscope.functions.times import calendar_fields
from faultscope.operators.history import History, get_task_details
from faultscope.operators.ordered import top_per_group

Levels = Mapping[str, Sequence[str]]

MIN_RUNS = 10
TOP_K = 30

# The sections of the standard report, in order, and their grouping keys.
REPORT_LEVELS: Levels = {
    "name": ("name",),
    "host": ("host",),
    "host_client_id": ("host", "client_id"),
    "client_id": ("client_id",),
    "pipeline_signature": ("signature",),
}
# The sections of the calendar report.
CALENDAR_LEVELS: Levels = {
    "hour": ("hour",),
    "dayofweek": ("dayofweek",),
    "yearmo": ("yearmo",),
    "yearmo_client_id": ("yearmo", "client_id"),
    "yearmo_hour": ("yearmo", "hour"),
    "yearmo_name": ("yearmo", "name"),
}


def get_level_keys(levels: Levels) -> list[str]:
    """Return the distinct grouping keys across all levels."""
    return list(dict.fromkeys(key for keys in levels.values() for key in keys))


def _resolve_event_keys(history: History, keys: Sequence[str]) -> dict[str, Column]:
    """Map event-level ``keys`` to columns, skipping task-level keys. Raise ``ValueError`` for invalid keys."""
    if "event_name" in keys:
        raise ValueError("event_name is what gets counted and can't be a grouping key")
    event_columns = {
        name: F.col(name) for name in history.events.columns if name != "task_id"
    }
    event_columns |= calendar_fields(F.col("ts"))
    unknown_keys = set(keys) - {
        *event_columns,
        *get_task_details(history.tasks).columns,
        "signature",
        "client_id",
    }
    if unknown_keys:
        raise ValueError(f"the history has no column {', '.join(sorted(unknown_keys))}")
    return {key: event_columns[key] for key in keys if key in event_columns}


def _prepare_events_for_grouping(
    history: History, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the period's events with a non-null state, and the keys to pre-aggregate by before the task join."""
    event_keys = _resolve_event_keys(history, keys)
    events = (
        history.scoped_events()
        .filter(F.col("event_name").isNotNull())
        .withColumns(event_keys)
    )
    return events, ["task_id", *event_keys]


def _any_key_is_null(keys: Sequence[str]) -> Column:
    return any_of([F.col(key).isNull() for key in keys])


def event_counts(history: History, keys: Sequence[str]) -> DataFrame:
    """Count ``events`` by ``keys`` and ``event_name``, excluding groups with a null in either."""
    events, pre_agg_keys = _prepare_events_for_grouping(history, keys)
    counts = history.with_tasks(events.groupBy(*pre_agg_keys, "event_name").count())
    return (
        counts.filter(~_any_key_is_null(keys))
        .groupBy(*keys, "event_name")
        .agg(F.sum("count").alias("events"))
    )


def state_counts(history: History, keys: Sequence[str]) -> DataFrame:
    """Count events by ``keys``, with a column per known state, one for ``other`` states and the ``failure_rate``."""
    state_conditions = {state.lower(): in_state(state) for state in KNOWN_STATES} | {
        "other": ~in_state(*KNOWN_STATES)
    }
    events, pre_agg_keys = _prepare_events_for_grouping(history, keys)
    counts = events.groupBy(*pre_agg_keys).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in state_conditions.items()
        )
    )
    return (
        history.with_tasks(counts)
        .filter(~_any_key_is_null(keys))
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in state_conditions))
        .withColumn("failure_rate", F.try_divide("failed", "running"))
    )


def aggregate_levels(
    counts: DataFrame, levels: Levels, per: Sequence[str] = ()
) -> DataFrame:
    """Sum ``count_runs`` and ``count_failed`` for each value of ``per`` at every ``level``, in one pass.

    Groups with a null key are excluded, and keys that a level doesn't use are null in its rows.
    """
    keys = get_level_keys(levels)
    if len(set(map(frozenset, levels.values()))) < len(levels):
        raise ValueError("two levels have the same keys")

    def is_level(level_keys: Sequence[str]) -> Column:
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        )
        return F.col("grouping") == grouping_id

    level = F.coalesce(
        *(
            F.when(is_level(level_keys) & ~_any_key_is_null(level_keys), label)
            for label, level_keys in levels.items()
        )
    )
    return (
        counts.groupingSets(
            [[*per, *level_keys] for level_keys in levels.values()], *per, *keys
        )
        .agg(F.grouping_id().alias("grouping"), *sum_runs_and_failures())
        .select(*per, level.alias("level"), *keys, "count_runs", "count_failed")
        .filter(F.col("level").isNotNull())
    )


def rank_aggregates(
    aggregates: DataFrame,
    levels: Levels,
    *,
    per: Sequence[str] = (),
    min_runs: int = MIN_RUNS,
    top_k: int = TOP_K,
) -> DataFrame:
    """Rank the groups returned by ``aggregate_levels`` by failure rate.

    There is one ranking for each ``level`` and value of ``per``. It holds the ``top_k`` highest rates among
    groups with at least ``min_runs`` runs; ties are broken by run count descending, then keys ascending.
    """
    groups = aggregates.filter(F.col("count_runs") >= min_runs).select(
        "*", failure_rate()
    )
    tiebreakers = [
        F.when(F.col("level") == label, F.col(key))
        for label, level_keys in levels.items()
        for key in level_keys
    ]
    ranked = top_per_group(
        groups,
        [*per, "level"],
        [F.desc("failure_rate"), F.desc("count_runs"), *tiebreakers],
        top_k,
    )
    return ranked.select(
        *per, "level", "rank", *get_level_keys(levels), "count_runs", "failure_rate"
    )


def rank_levels(
    counts: DataFrame,
    levels: Levels,
    *,
    per: Sequence[str] = (),
    min_runs: int = MIN_RUNS,
    top_k: int = TOP_K,
) -> DataFrame:
    """Aggregate and rank the groups of every level, from rows with ``count_runs`` and ``count_failed``."""
    return rank_aggregates(
        aggregate_levels(counts, levels, per),
        levels,
        per=per,
        min_runs=min_runs,
        top_k=top_k,
    )


def rank_groups(
    counts: DataFrame,
    keys: Sequence[str],
    *,
    per: Sequence[str] = (),
    min_runs: int = MIN_RUNS,
    top_k: int = TOP_K,
) -> DataFrame:
    """Apply ``rank_levels`` to the single level defined by ``keys``."""
    return rank_levels(
        counts, {"_".join(keys): keys}, per=per, min_runs=min_runs, top_k=top_k
    ).drop("level")


def _get_ranking_counts(
    history: History, keys: Sequence[str], min_runs: int
) -> DataFrame:
    # Groups with no RUNNING or FAILED events can only be ranked when there is no minimum run count.
    return history.run_counts(
        states=(RUNNING, FAILED) if min_runs > 0 else None,
        **_resolve_event_keys(history, keys),
    )


def failure_rates(
    history: History,
    keys: Sequence[str],
    *,
    min_runs: int = MIN_RUNS,
    top_k: int = TOP_K,
) -> DataFrame:
    """Return the groups with the highest failure rates: ``rank``, the keys, ``count_runs`` and ``failure_rate``."""
    return rank_groups(
        _get_ranking_counts(history, keys, min_runs),
        keys,
        min_runs=min_runs,
        top_k=top_k,
    )


def build_failure_report(
    history: History,
    levels: Levels = REPORT_LEVELS,
    *,
    min_runs: int = MIN_RUNS,
    top_k: int = TOP_K,
) -> DataFrame:
    """Compute ``failure_rates`` for several levels at once, identified by the ``level`` column."""
    return rank_levels(
        _get_ranking_counts(history, get_level_keys(levels), min_runs),
        levels,
        min_runs=min_runs,
        top_k=top_k,
    )


def failure_rate_rollup(history: History, keys: Sequence[str]) -> DataFrame:
    """Compute counts and rates with subtotals. ``depth`` is the number of ``keys`` a row is grouped by.

    Null keys form their own groups, so each depth sums to the grand total, which is present even for empty input.
    """
    counts = (
        history.run_counts(**_resolve_event_keys(history, keys))
        .groupBy(*keys)
        .agg(*sum_runs_and_failures())
    )
    zero_counts = counts.sparkSession.sql("SELECT 0L AS count_runs, 0L AS count_failed")
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            (len(keys) - F.bit_count(F.grouping_id())).alias("depth"),
            *sum_runs_and_failures(),
        )
        .filter("depth = 0 OR count_runs + count_failed > 0")
        .select("depth", *keys, "count_runs", "count_failed", failure_rate())
    )
