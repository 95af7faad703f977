"""Small input tables covering edge cases: nulls, duplicates, ties, gaps and one heavily skewed key.

All names, addresses and log lines, including the malformed ones, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

LINK = "Redirecting Spark logging to "

# Month and period boundaries, and daylight saving time transitions in New York.
_DAYS = [
    (2024, 1, 1),
    (2024, 2, 29),
    (2024, 3, 10),
    (2024, 3, 31),
    (2024, 9, 30),
    (2024, 11, 3),
    (2025, 3, 2),
]
_STATES = (
    ["RUNNING"] * 8
    + ["FAILED"] * 4
    + ["DONE"] * 3
    + ["PENDING"] * 3
    + ["DISABLED", "failed", "RUNNING ", None]
)
_NAMES = ["a.Load"] * 3 + [
    "a.load",
    "b.Join",
    "b.Join ",
    "é.Sort",
    "client.Own",
    "Client.Own",
    "clientXown",
    None,
]
_HOSTS = ["h1", "h1", "h1", "H1", "h2", "", None]
_SIGNATURES = [
    *["2001AAA_5-Support_Files_r1"] * 3,
    "2001AAA_5_SUPPORT_FILES_r2",
    "92001FF_5-support_files",
    "3002ÅRK_5_support_files",
    "🧪trial_5-Support_Files",
    "2001AAA_scratch",
    "",
    None,
]
_SPARK_LOGS = [f"S:/spark/app{number}.txt" for number in range(14)]
_TEXTS = [
    "step finished",
    "step finished",
    "",
    "0 errors found",
    "ValueError: row 17: bad é",
    "KeyError",
    "FetchFailedException: block 3",
    "java.lang.OutOfMemoryError: heap",
    "IOException: connection was forcibly closed",
    "Error in fetch: connection was forcibly closed",
    "error: child failed with return code 1",
    "ERROR: The process ended",
    "error: the process ended",
    "100% error-free",
    "WARNING: low disk",
    "note: division by zero",
    "Caused by: java.io.EOFException",
    "Traceback (most recent call last):",
    "Traceback (most recent call last):",
    '  File "job.py", line 4, in run',
    '  File "lib.py", line 9, in load',
    "    rows = load()",
    "\tat grid.Step.run(Step.java:3)",
]
_MALFORMED_TIMESTAMPS = [
    "2024-02-30 10:00:00 ",
    "0000-00-00 10:00:00 ",
    "2024-03-01 24:00:00 ",
    "2024-03-01 10:1",
]
_FOLDERS = [
    "S:/work/2001AAA/p/02_Logs",
    "S:/work/2001AAA/p/02_Logs/deep er/02_Logs",
    "S:/work/92001FF/a+b%/02_Logs/_hidden",
    "S:/work/3002ÅRK/p/02_logs",
    "S:/work/3002ÅRK/q/02_Logs",
]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a coarse-grained timestamp, so that ties and gaps of exactly 30 minutes or six hours are common."""
    offset = timedelta(minutes=15 * rng.choice([0, 0, *range(-3, 12), 24, 25]))
    return (
        datetime(*rng.choice(_DAYS))
        + offset
        + timedelta(microseconds=rng.choice([0, 0, 0, 1]))
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * 20
    rng.shuffle(rows)
    return rows


def _generate_history(rng: random.Random) -> dict[str, list[tuple]]:
    tasks = [(1, "job1", "a.Load", "h1")]
    parameters = [(1, "pipeline_signature", _SIGNATURES[0])]
    for task_id in range(2, 70):
        if task_id < 66:
            label = rng.choice(
                [f"job{task_id}", f"job{task_id % 9}", f"job{task_id}", None]
            )
            tasks.append((task_id, label, rng.choice(_NAMES), rng.choice(_HOSTS)))
        choices = {
            "pipeline_signature": _SIGNATURES,
            "Pipeline_Signature": _SIGNATURES,
            "mode": ["full", "delta", "", None],
            "input_rows": ["100", "12,500", "n/a", "1e400", "-4", "NaN"],
        }
        parameters += [
            (task_id, name, rng.choice(values))
            for name, values in choices.items()
            if rng.random() < 0.9
        ]
    events = []
    for i in range(2500):
        event_task_id = (
            rng.choice([1, rng.randrange(2, 72), rng.randrange(2, 72)])
            if rng.random() < 0.98
            else None
        )
        state = (
            "FAILED"
            if event_task_id and event_task_id % 5 == 0 and rng.random() < 0.4
            else rng.choice(_STATES)
        )
        events.append(
            (
                i * 7 - 300,
                event_task_id,
                state,
                _random_timestamp(rng) if rng.random() < 0.97 else None,
            )
        )
    parameters = _with_duplicates(rng, parameters)
    events = _with_duplicates(rng, events)
    return {"tasks": tasks, "task_parameters": parameters, "task_events": events}


def _generate_log_lines(
    rng: random.Random, n_lines: int, link_probability: float
) -> list[str]:
    lines = []
    for _ in range(n_lines):
        text = rng.choice(_TEXTS)
        if rng.random() < link_probability:
            edge_case_targets = [
                "S:/spark/error.txt",
                "S:/my logs/a.txt",
                "S:/a ",
                "D:/a",
            ]
            target = rng.choice([_SPARK_LOGS[0], *_SPARK_LOGS, *edge_case_targets])
            text = LINK + rng.choice([target, target, target.replace("/", "\\")])
        timestamp = rng.choice(
            [
                "",
                "",
                "",
                *(
                    f"{_random_timestamp(rng):%Y-%m-%d %H:%M:%S}{suffix}"
                    for suffix in (" ", ",5|")
                ),
            ]
        )
        lines.append(
            (rng.choice(_MALFORMED_TIMESTAMPS) if rng.random() < 0.05 else timestamp)
            + text
        )
    return lines


def _generate_line_table(rng: random.Random, logs: dict[str, list[str]]) -> list[tuple]:
    rows = []
    for path, lines in logs.items():
        positions = sorted(rng.sample(range(-5, 3 * len(lines)), len(lines)))
        rows += [(path, pos, line) for pos, line in zip(positions, lines)]
    return _with_duplicates(rng, rows)


def _generate_raw_file(rng: random.Random, lines: list[str]) -> bytes | None:
    text = "".join(
        line + rng.choice(["\n", "\r\n", "\r"]) for line in lines
    ) + rng.choice(["", "tail\x0b\x85error"])
    encoded = [
        text.encode(encoding) for encoding in ("utf-8", "utf-8", "utf-8-sig", "latin-1")
    ]
    return rng.choice([*encoded, *encoded, b"", b"\n", None])


def _generate_log_tables(rng: random.Random) -> dict[str, list[tuple]]:
    names = [
        *(f"job{number}.log" for number in range(1, 40)),
        "_a.log",
        ".a.log",
        ".log",
        "a.LOG",
        "job2",
        "a.log.1",
    ]
    paths = [
        *(f"{rng.choice(_FOLDERS)}/{name}" for name in names),
        "job3.log",
        "S:/job4.log",
    ]
    script_logs = {
        path: _generate_log_lines(
            rng, 300 if path == paths[0] else rng.randrange(1, 14), 0.25
        )
        for path in paths
    }
    spark_logs = {
        path: _generate_log_lines(
            rng, 200 if path == _SPARK_LOGS[0] else rng.randrange(1, 9), 0.2
        )
        for path in _SPARK_LOGS
    }
    return {
        "script_lines": _generate_line_table(rng, script_logs),
        "spark_lines": _generate_line_table(rng, spark_logs),
        "log_files": [
            (path, _random_timestamp(rng), _generate_raw_file(rng, lines))
            for path, lines in (script_logs | spark_logs).items()
        ],
        "log_labels": [
            (path, rng.choice(["memory", "disk", None]))
            for path in [*_SPARK_LOGS[:11], "S:/gone.txt"]
        ],
    }


SETTINGS = {
    "subscriptions": [
        ("007", "2001~AAA~2001", "a@mail.example~b@mail.example", date(2024, 4, 1)),
        ("7", "^3002", None, date(2024, 4, 30)),
        ("all", None, "", date(2024, 3, 15)),
        ("east/west é", "200.~FF$", "a@mail.example", date(2024, 10, 1)),
        ("", "3002~", "a@mail.example", date(2024, 12, 31)),
        ("broken", "2001~(", "a@mail.example", date(2024, 12, 1)),
        ("early", " 2001", "a@mail.example", date(2023, 1, 1)),
    ],
    "report_requests": [
        (1, None, None, None, "a@mail.example"),
        (2, "2024-01-01", "2024-03-31", "2001~3002", "a@mail.example~"),
        (3, "", "2024-02-29", "", None),
        (4, "2024-09-30", "2024-07-01", "3002", "a@mail.example"),
        (5, "2024-02-30", "soon", "(", "a@mail.example"),
        (6, "2024-01-01", "2024-4-1", None, None),
        (7, None, None, "2001~(", "a@mail.example"),
        (8, "2024-01-01\n", None, None, None),
        (9, "0001-01-01", "9999-12-31", "^9999", None),
    ],
    "workspaces": [
        ("S:/work/2001AAA/p",),
        ("S:\\work\\2001AAA\\p\\",),
        ("S:/work/2001AAA/p/02_Logs/deep er//",),
        ("S:/work/92001FF/a+b%",),
        ("S:/work/3002ÅRK/p",),
        ("S:/work/2001AAA",),
        ("S:/nowhere",),
    ],
    "log_rules": [
        (9, "cause", "fetch", "Shuffle"),
        (1, "indicator", "error", "Error"),
        (2, "indicator", "exception", "Exception"),
        (3, "indicator", "WARNING:", "Dormant"),
        (4, "false_alarm", "return code", "Exit notice"),
        (5, "false_alarm", "100% error-", "Clean"),
        (6, "cause", "connection", "Network"),
        (7, "cause", "Memory", "Dormant"),
        (8, "cause", "bl.ck", "Unused"),
    ],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    return _generate_history(rng) | _generate_log_tables(rng) | SETTINGS
