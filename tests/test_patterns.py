"""Test that pattern mining avoids combinatorial explosion on tasks with many parameters or executions with many tasks."""

from dataclasses import replace

from faultscope.operators.patterns import find_cofailing_pairs, find_risky_traits
from tests.support import IN_SCOPE_SIGNATURE, assert_same_rows, make_df, make_history


def test_frequent_healthy_task_with_many_parameters_adds_no_combinations(spark):
    events = [(1, "RUNNING", None)] * 90 + [
        (2, "RUNNING", None),
        (2, "FAILED", None),
    ] * 10
    history = make_history(
        spark,
        {1: ("poll", None, IN_SCOPE_SIGNATURE), 2: ("load", None, IN_SCOPE_SIGNATURE)},
        events,
    )
    extra_parameters_df = make_df(
        spark, "task_parameters", [(1, f"option{index}", "on") for index in range(5000)]
    )
    assert_same_rows(
        find_risky_traits(
            replace(history, parameters=history.parameters.union(extra_parameters_df))
        ),
        [
            ("name=load", "", "", 10, 1.0),
            ("client_id=2001AAA", "name=load", "", 10, 1.0),
        ],
    )


def test_fully_failed_execution_is_counted_without_enumerating_all_pairs(spark):
    tasks = {
        task_id: (f"n{task_id}", None, IN_SCOPE_SIGNATURE) for task_id in range(30_000)
    }
    tasks |= {
        -1: ("n1", None, f"{IN_SCOPE_SIGNATURE}b"),
        -2: ("n2", None, f"{IN_SCOPE_SIGNATURE}b"),
    }
    history = make_history(
        spark, tasks, [(task_id, "FAILED", None) for task_id in tasks]
    )
    assert_same_rows(find_cofailing_pairs(history), [("n1", "n2", 2, 2, 2, 1.0)])
