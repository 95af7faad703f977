"""Tests that compare job output with hand-computed results, derived independently of the SQL statements."""

from datetime import date

import pytest

from faultscope.plans import attempts, logs
from tests.awkward import LINK, SETTINGS
from tests.support import (
    IN_SCOPE_SIGNATURE,
    add_rows,
    assert_same_rows,
    parse_ts,
    collect_rows,
    run_concurrently,
)

TRACEBACK = "Traceback (most recent call last):"
LAST_ERROR = "2024-02-30 10:00:00 fetch error"
FETCH_FAILURE = "Fetch failure while reading to or from disk"


def march_ts(day: int, time: str):
    return parse_ts(f"2024-03-{day} {time}")


def make_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Build (path, position, line) rows, reversed and duplicated, with positions in increments of 10."""
    return [
        (path, 10 * pos, line)
        for path, lines in files.items()
        for pos, line in enumerate(lines, 1)
    ][::-1] * 2


SCRIPTS = {
    "link after": ["error first", f"{LINK}S:/shared", "error second"],
    "link on the line": [f"{LINK}S:/clean", f"error! {LINK}S:/shared"],
    "relinked": [f"{LINK}S:/clean", f"{LINK}S:\\shared", "an Exception"],
    "clean log": [f"{LINK}S:/clean", "error"],
    "missing log": [f"{LINK}S:/with space", "error"],
    "sound": [f"{LINK}S:/unused", "error: failed with return code 0"],
    "traced": [
        TRACEBACK,
        "  File a",
        "    code",
        "  File b",
        "KeyError: k: v",
        TRACEBACK,
        TRACEBACK,
        " x",
        "Stop",
    ],
    "1/a.log": ["2024-03-30 09:59:59 before the attempt", "error early"],
    "3/a.log": ["no stamp", "2024-03-30 10:00:00 in the attempt's first second"],
    "4/a.log": ["2024-03-30 10:00:00 tie", "error tie"],
    "2/a.log": ["2024-03-30 10:03:00 in its last moment", "error last"],
}
SPARK_LOGS = {
    "S:/shared": [
        "preface",
        "2024-03-30 10:00:00 ERROR a",
        "Caused by: x",
        "Caused by: y",
        LAST_ERROR,
    ],
    "S:/clean": ["2024-03-30 10:00:00"],
    "S:/unused": ["error"],
}
EVENTS = [
    (1, 1, "PENDING", march_ts(30, "09:59:00.5")),
    (2, 1, "RUNNING", march_ts(30, "10:00:00.5")),
    (3, 1, "FAILED", march_ts(30, "10:01")),
    (4, 1, "RUNNING", march_ts(30, "10:01")),
    (5, 1, "RUNNING", march_ts(30, "10:02")),
    (6, 1, "FAILED", march_ts(30, "10:03")),
    (7, 1, "FAILED", march_ts(30, "10:04")),
    (8, 2, "RUNNING", march_ts(30, "23:59")),
    (9, 2, "DONE", march_ts(31, "00:02")),
    (10, 9, "RUNNING", march_ts(30, "12:00")),
    (11, 9, "FAILED", march_ts(30, "12:00")),
]
TABLES = SETTINGS | {
    "script_lines": make_line_rows(SCRIPTS),
    "spark_lines": make_line_rows(SPARK_LOGS),
    "task_events": EVENTS[::-1] * 2,
    "tasks": [(1, "a", "load", "h"), (2, "a", "load", "h")],
    "task_parameters": [
        (task_id, "pipeline_signature", IN_SCOPE_SIGNATURE) for task_id in (1, 2)
    ],
}
FIRST_ERRORS = [
    ("link on the line", 20, f"error! {LINK}S:/shared", "S:/shared"),
    ("relinked", 30, "an Exception", "S:\\shared"),
    ("link after", 10, "error first", None),
    ("clean log", 20, "error", "S:/clean"),
    ("missing log", 20, "error", "space"),
    ("traced", 50, "KeyError: k: v", None),
    ("1/a.log", 20, "error early", None),
    ("4/a.log", 20, "error tie", None),
    ("2/a.log", 20, "error last", None),
]
EXPECTED = {
    logs.script_first_errors: FIRST_ERRORS,
    logs.log_triage: [
        *(
            (line, LAST_ERROR, FETCH_FAILURE, path, link)
            for path, _, line, link in FIRST_ERRORS[:2]
        ),
        *((line, None, None, path, link) for path, _, line, link in FIRST_ERRORS[2:]),
    ],
    logs.linked_spark_errors: [("S:/shared", 50, LAST_ERROR, "Shuffle", 2)],
    logs.script_tracebacks: [
        ("traced", 10, 2, "  File b", "KeyError", "k: v"),
        ("traced", 60, 0, None, None, None),
        ("traced", 70, 0, None, "Stop", None),
    ],
    logs.spark_log_records: [
        (
            "S:/shared",
            20,
            march_ts(30, "10:00"),
            "ERROR",
            4,
            "\n".join(SPARK_LOGS["S:/shared"][1:]),
            "y",
        ),
        ("S:/clean", 10, march_ts(30, "10:00"), None, 1, "2024-03-30 10:00:00", None),
    ],
    logs.failed_attempt_logs: [
        (3, 1, march_ts(30, "10:00:00.5"), march_ts(30, "10:01"), "3/a.log", None),
        (6, 1, march_ts(30, "10:02"), march_ts(30, "10:03"), "2/a.log", "error last"),
        (11, 9, march_ts(30, "12:00"), march_ts(30, "12:00"), None, None),
    ],
    attempts.task_attempts: [
        (2, 1, 1, march_ts(30, "10:00:00.5"), march_ts(30, "10:01"), "FAILED", 59.5),
        (4, 1, 2, march_ts(30, "10:01"), None, "UNFINISHED", None),
        (5, 1, 3, march_ts(30, "10:02"), march_ts(30, "10:03"), "FAILED", 60.0),
        (8, 2, 1, march_ts(30, "23:59"), march_ts(31, "00:02"), "DONE", 180.0),
        (10, 9, 1, march_ts(30, "12:00"), march_ts(30, "12:00"), "FAILED", 0.0),
    ],
    attempts.retry_outcomes: [("load", 2, 4, 1, 0, 1, 1.0)],
    attempts.run_time_percentiles: [
        ("load", "FAILED", 2, 59.75, 59.75, 59.975, 60.0),
        ("load", "DONE", 1, 180.0, 180.0, 180.0, 180.0),
    ],
    attempts.time_lost_to_failures: [
        ("2001AAA", date(2024, 3, 30), 179.5, 119.5),
        ("2001AAA", date(2024, 3, 31), 120.0, 0.0),
    ],
    attempts.time_to_recovery: [
        (3, 1, march_ts(30, "10:01"), march_ts(31, "00:02"), 50_460.0),
        (6, 1, march_ts(30, "10:03"), march_ts(31, "00:02"), 50_340.0),
        (7, 1, march_ts(30, "10:04"), march_ts(31, "00:02"), 50_280.0),
        (11, 9, march_ts(30, "12:00"), None, None),
    ],
    attempts.failure_streaks: [
        (
            "load",
            3,
            march_ts(30, "10:01"),
            march_ts(30, "10:04"),
            3,
            1,
            march_ts(31, "00:02"),
        )
    ],
    attempts.state_transitions: [
        ("PENDING", "RUNNING", 1, 1.0, 60.0, 60.0),
        ("RUNNING", "FAILED", 3, 0.6, 119.5 / 3, 60.0),
        ("RUNNING", "RUNNING", 1, 0.2, 60.0, 60.0),
        ("RUNNING", "DONE", 1, 0.2, 180.0, 180.0),
        ("FAILED", "RUNNING", 1, 0.5, 0.0, 0.0),
        ("FAILED", "FAILED", 1, 0.5, 60.0, 60.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = add_rows(tmp_path_factory.mktemp("worked"), TABLES)
    return run_concurrently(lambda job: collect_rows(job(spark, data_dir)), EXPECTED)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_computed_rows(job, results):
    assert_same_rows(results[job].result(), EXPECTED[job])


@pytest.fixture
def ten_runs(tmp_path):
    """Create a dataset with ten runs for client 92001FF in March and a failure at noon on March 31."""
    tables = {
        "tasks": [(1, "a", "load", None)],
        "task_parameters": [(1, "pipeline_signature", "92001FF_5_support_files")],
        "task_events": [
            *((n, 1, "RUNNING", march_ts(15, "12:00")) for n in range(10)),
            (10, 1, "FAILED", march_ts(31, "12:00")),
        ],
        "subscriptions": [
            ("007", "2001", None, date(2024, 4, 1)),
            ("7", "2001", None, date(2024, 4, 20)),
            ("true prefix", "920", None, date(2024, 4, 20)),
        ],
        "report_requests": [
            (1, "2024-03-01", None, "2001~x", "a@mail.example~b@mail.example"),
            (2, "", "2024-02-29", None, "a@mail.example"),
            (3, None, None, None, None),
            (4, "2024-02-30", None, None, "a@mail.example"),
        ],
    }
    return add_rows(tmp_path, tables)
