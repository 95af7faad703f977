"""Test history scope filters and failure-rate ranking against hand-computed results."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from faultscope.operators import rates
from faultscope.operators.history import pivot_parameters
from faultscope.sources.tables import read_history
from tests.support import (
    IN_SCOPE_SIGNATURE,
    assert_same_rows,
    parse_ts,
    collect_sorted_column,
    make_df,
    make_history,
    collect_rows,
)

NOON = parse_ts("2024-02-01 12:00")
ONE_TASK = {1: ("load", "h", IN_SCOPE_SIGNATURE)}


def make_run_events(task_id, n_runs, n_failures):
    return [(task_id, "RUNNING", NOON)] * n_runs + [
        (task_id, "FAILED", NOON)
    ] * n_failures


def get_in_scope_task_ids(spark, tasks, **scope):
    history = make_history(
        spark, tasks, [(task_id, "RUNNING", NOON) for task_id in [*tasks, 99]], **scope
    )
    return collect_sorted_column(history.enriched_events(), "task_id")


@pytest.mark.parametrize(
    ("end_mode", "kept"), [("midnight", [2, 3]), ("whole_day", [2, 3, 4])]
)
def test_date_range_boundaries(spark, end_mode, kept):
    timestamps = [
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2024-03-31",
        "2024-03-31 00:00:00.000001",
        "2024-04-01",
    ]
    events = [
        *((1, "RUNNING", parse_ts(ts)) for ts in timestamps),
        (1, "RUNNING", None),
    ]
    date_range = {"date_start": date(2024, 1, 1), "date_end": date(2024, 3, 31)}
    history = make_history(spark, ONE_TASK, events, **date_range, end_mode=end_mode)
    assert collect_sorted_column(history.scoped_events(), "event_id") == kept


@pytest.mark.parametrize(
    ("patterns", "client_match", "kept"),
    [
        (["2001"], "regex", [1, 2]),
        (["2001"], "prefix", [1]),
        ([], "prefix", [1, 2, 3]),
        (["aaa", "C$"], "regex", [3]),
    ],
)
def test_client_patterns(spark, patterns, client_match, kept):
    clients = {1: "2001AAA", 2: "92001FF", 3: "3002CCC"}
    tasks = {
        task_id: ("load", "h", f"{client}_5_support_files")
        for task_id, client in clients.items()
    }
    assert (
        get_in_scope_task_ids(
            spark, tasks, client_patterns=patterns, client_match=client_match
        )
        == kept
    )


@pytest.mark.parametrize(
    ("scope", "kept"),
    [
        ({}, [1, 5, 6]),
        ({"markers": ["SCRATCH"]}, [2]),
        ({"markers": None}, [1, 2, 3, 5, 6]),
        ({"excluded_name_prefixes": None}, [1, 4, 5, 6, 7]),
        ({"markers": None, "excluded_name_prefixes": None}, [1, 2, 3, 4, 5, 6, 7, 99]),
    ],
)
def test_markers_and_excluded_names(spark, scope, kept):
    tasks = {
        1: ("load", "h", "2001AAA_5-SUPPORT_FILES"),
        2: ("load", "h", "2001AAA_scratch"),
        3: ("load", "h", None),
        4: ("client.load", "h", IN_SCOPE_SIGNATURE),
        5: ("Client.load", "h", IN_SCOPE_SIGNATURE),
        6: ("clientXload", "h", IN_SCOPE_SIGNATURE),
        7: (None, "h", IN_SCOPE_SIGNATURE),
    }
    assert get_in_scope_task_ids(spark, tasks, **scope) == kept


def test_report_raises_on_conflicting_signatures(spark):
    history = make_history(spark, ONE_TASK, make_run_events(1, 10, 1))
    conflicting_df = make_df(
        spark, "task_parameters", [(1, "pipeline_signature", "3002CCC_scratch")]
    )
    with pytest.raises(
        Exception, match="task 1 has different values for pipeline_signature"
    ):
        rates.build_failure_report(
            replace(history, parameters=history.parameters.union(conflicting_df))
        ).collect()


def test_pivot_ignores_conflicts_in_unselected_parameters(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "b", "1"), (1, "b", "2"), (2, "a", None)]
    parameters_df = make_df(spark, "task_parameters", rows)
    assert_same_rows(
        pivot_parameters(parameters_df, {"a": "first"}), [(1, "x"), (2, None)]
    )


def test_extra_columns_pass_through_and_can_be_grouping_keys(spark):
    history = make_history(spark, ONE_TASK, make_run_events(1, 10, 2))
    events_df = history.events.withColumn("pool", F.lit("p"))
    tasks_df = history.tasks.withColumn("team", F.lit("t"))
    history = replace(history, events=events_df, tasks=tasks_df)
    assert collect_rows(rates.failure_rates(history, ["team", "pool"])) == [
        (1, "t", "p", 10, 0.2)
    ]


def test_ranking_applies_sort_order_min_runs_and_top_k(spark):
    tasks = {
        task_id: (name, "h", IN_SCOPE_SIGNATURE)
        for task_id, name in enumerate(["b", "a", "c", "few", "over", "z"], 1)
    }
    events = (
        make_run_events(1, 10, 5)
        + make_run_events(2, 10, 5)
        + make_run_events(3, 20, 10)
        + make_run_events(4, 9, 9)
        + make_run_events(5, 10, 12)
        + make_run_events(6, 10, 5)
    )
    ranking_df = rates.failure_rates(
        make_history(spark, tasks, events + [(5, "DONE", NOON)]), ["name"], top_k=4
    )
    assert_same_rows(
        ranking_df,
        [(1, "over", 10, 1.2), (2, "c", 20, 0.5), (3, "a", 10, 0.5), (4, "b", 10, 0.5)],
    )


def test_groups_without_runs_rank_last(spark):
    tasks = {
        task_id: (name, "h", IN_SCOPE_SIGNATURE)
        for task_id, name in enumerate("abc", 1)
    }
    history = make_history(
        spark,
        tasks,
        make_run_events(1, 0, 3) + [(2, "PENDING", NOON)] + make_run_events(3, 2, 0),
    )
    ranking_df = rates.failure_rates(history, ["name"], min_runs=0)
    assert_same_rows(
        ranking_df, [(1, "c", 2, 0.0), (2, "a", 0, None), (3, "b", 0, None)]
    )


def test_task_with_null_host_is_counted_at_other_levels(spark):
    report_df = rates.build_failure_report(
        make_history(
            spark, {1: ("load", None, IN_SCOPE_SIGNATURE)}, make_run_events(1, 10, 1)
        )
    )
    assert collect_sorted_column(report_df, "level") == [
        "client_id",
        "name",
        "pipeline_signature",
    ]


@pytest.mark.parametrize(
    "operator",
    [
        rates.failure_rates,
        rates.event_counts,
        rates.state_counts,
        rates.failure_rate_rollup,
    ],
)
def test_event_name_is_rejected_as_grouping_key(spark, operator):
    with pytest.raises(ValueError, match="event_name"):
        operator(make_history(spark, ONE_TASK, []), ["name", "event_name"])


def test_single_pass_report_matches_per_level_rates(spark, data_root):
    history = read_history(spark, data_root / "sf0.001")
    levels = {
        "yearmo_hour": ("yearmo", "hour"),
        "hour": ("hour",),
        "host_client_id": ("host", "client_id"),
    }
    report_rows = rates.build_failure_report(history, levels, min_runs=3).collect()
    for level, keys in levels.items():
        level_df = rates.failure_rates(history, keys, min_runs=3)
        assert_same_rows(
            level_df,
            [
                tuple(row[name] for name in level_df.columns)
                for row in report_rows
                if row.level == level
            ],
        )


@pytest.mark.parametrize("n_events", [1, 300_000])
def test_batch_of_any_size_raises_only_on_conflicts_in_its_own_tasks(spark, n_events):
    signatures = [
        (task_id, "pipeline_signature", value)
        for task_id, value in ((-1, "one"), (-1, "two"), (0, IN_SCOPE_SIGNATURE))
    ]
    history = make_history(spark, {0: ("load", "h", None), -1: ("load", "h", None)}, [])
    history = replace(history, parameters=make_df(spark, "task_parameters", signatures))

    def collect_batch_task_ids(first_task_id: int) -> list[tuple]:
        events_df = spark.range(first_task_id, n_events).toDF("task_id")
        return collect_rows(
            history.of_batch(events_df).scoped_tasks().select("task_id")
        )

    assert collect_batch_task_ids(0) == [(0,)]
    with pytest.raises(Exception, match="different values"):
        collect_batch_task_ids(-1)
