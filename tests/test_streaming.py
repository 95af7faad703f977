"""Tests that live tables converge to the batch result regardless of micro-batch boundaries and restarts."""

import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from faultscope.cli import discover_jobs
from faultscope.functions.rules import BUILT_IN_RULES
from faultscope.operators.trends import compute_daily_counts
from faultscope.plans import streams
from faultscope.plans.sql import load_statements
from faultscope.sinks.batches import AppendTable
from faultscope.sources.tables import read_history, stream_table
from faultscope.streaming.deliveries import DailyCounts, LastErrors
from faultscope.streaming.events import track_task_states
from tests.awkward import LINK, SETTINGS, generate_edge_case_tables
from tests.support import (
    add_rows,
    assert_same_rows,
    parse_ts,
    make_df,
    collect_rows,
    run_sql,
    run_concurrently,
)

STREAM_JOBS = [name for name in discover_jobs() if name.startswith("stream_")]
STREAM_TABLES = ("task_events", "script_lines", "spark_lines", "log_files")


@pytest.fixture(scope="module")
def fed_with_stops(spark, tmp_path_factory):
    """Run each job over three input batches, injecting a failure after each table write in the second batch."""
    tables = generate_edge_case_tables(seed=2)
    interrupted_paths = set()
    original_append = AppendTable.append
    job_dirs = {job: tmp_path_factory.mktemp(job) for job in STREAM_JOBS}

    def append_with_injected_failure(table, df, batch_id, *suffix):
        result = original_append(table, df, batch_id, *suffix)
        if batch_id == 1 and table.path not in interrupted_paths:
            interrupted_paths.add(table.path)
            raise RuntimeError("planned stop")
        return result

    def run_with_restarts(job):
        while True:
            try:
                return discover_jobs()[job](
                    spark, str(job_dirs[job]), output_dir=job_dirs[job] / "output"
                )
            except Exception as error:
                if "planned stop" not in str(error):
                    raise

    def run_batches(job):
        add_rows(
            job_dirs[job],
            {
                table: rows
                for table, rows in tables.items()
                if table not in STREAM_TABLES
            },
        )
        for batch_index in range(3):
            add_rows(
                job_dirs[job],
                {table: tables[table][batch_index::3] for table in STREAM_TABLES},
            )
            result_df = run_with_restarts(job)
        return job_dirs[job], collect_rows(result_df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "append", append_with_injected_failure)
        return run_concurrently(run_batches, STREAM_JOBS)


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_streaming_result_matches_sql_across_batches_and_restarts(job, fed_with_stops):
    data_dir, rows = fed_with_stops[job].result()
    assert rows
    assert_same_rows(rows, run_sql(data_dir, load_statements()[job])[1])


def run_after_each_delivery(job, spark, data_dir, *batches):
    output_dir = data_dir / "output"
    return [
        sorted(
            collect_rows(job(spark, add_rows(data_dir, tables), output_dir=output_dir))
        )
        for tables in batches
    ]


def test_late_failure_merges_two_bursts(spark, tmp_path):
    def make_failure_batch(*times):
        return {
            "task_events": [
                (
                    int(time.replace(":", "")),
                    1,
                    "FAILED",
                    parse_ts(f"2024-01-01 {time}"),
                )
                for time in times
            ]
        }

    first_batch = make_failure_batch(
        "01:00", "01:30", "02:00", "03:00", "03:10", "03:40"
    ) | {"tasks": [(1, "a", "load", "h")]}
    initial_bursts, merged_bursts = run_after_each_delivery(
        streams.stream_failure_bursts,
        spark,
        tmp_path,
        first_batch,
        make_failure_batch("02:30", "03:00"),
    )
    assert [burst[3] for burst in initial_bursts] == [3, 3]
    assert merged_bursts == [
        ("h", parse_ts("2024-01-01 01:00"), parse_ts("2024-01-01 03:40"), 7, 1)
    ]


def test_late_runs_retract_alert_across_midnight(spark, tmp_path):
    events = [
        (
            event_id,
            1,
            "RUNNING" if event_id < 10 else "FAILED",
            parse_ts("2024-01-01 23:50"),
        )
        for event_id in range(15)
    ]
    first_batch = {"task_events": events, "tasks": [(1, "a", "load", "h")]}
    late_batch = {"task_events": [(20, 1, "RUNNING", parse_ts("2024-01-02 00:00"))]}
    initial_alerts, remaining_alerts = run_after_each_delivery(
        streams.stream_host_alerts, spark, tmp_path, first_batch, late_batch
    )
    assert len(initial_alerts) == 4
    assert remaining_alerts == [("h", parse_ts("2024-01-01 23:00"), 10, 5, 0.5)]


def test_run_becomes_overdue_as_event_time_advances_and_clears_on_late_completion(
    spark, tmp_path
):
    start = parse_ts("2024-01-01 05:00")
    deadline = parse_ts("2024-01-01 11:00")
    batches = [
        [(1, 1, "RUNNING", start), (2, 2, "DONE", deadline)],
        [(3, None, None, parse_ts("2024-02-01")), (4, 2, "RUNNING", start)],
        [(5, 1, "DONE", deadline)],
    ]
    results = run_after_each_delivery(
        streams.stream_overdue_runs,
        spark,
        tmp_path,
        *({"task_events": rows} for rows in batches),
    )
    assert results == [[], [(1, 1, start, deadline)], []]


def test_late_spark_line_updates_triage(spark, tmp_path):
    first_batch = SETTINGS | {
        "script_lines": [("a", 1, LINK + "S:\\k"), ("a", 2, "error")],
        "spark_lines": [],
    }
    late_batch = {"spark_lines": [("S:/k", 1, "fetch error")]}
    assert run_after_each_delivery(
        streams.stream_log_triage, spark, tmp_path, first_batch, late_batch
    ) == [
        [("error", None, None, "a", "S:\\k")],
        [("error", "fetch error", "Shuffle", "a", "S:\\k")],
    ]


def test_live_table_with_trigger_interval_tracks_initially_empty_source(
    spark, tmp_path
):
    (tmp_path / "task_events.parquet").mkdir()
    live_table = track_task_states(
        stream_table(spark, tmp_path, "task_events"),
        str(tmp_path / "output"),
        every="1 second",
    )
    try:
        assert collect_rows(live_table.read()) == []
        event_time = parse_ts("2024-01-01")
        new_events_df = make_df(spark, "task_events", [(1, 7, "RUNNING", event_time)])
        new_events_df.write.mode("append").parquet(f"{tmp_path}/task_events.parquet")
        deadline = time.monotonic() + 120
        while (
            not (rows := collect_rows(live_table.read()))
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    finally:
        live_table.query.stop()
    assert rows == [(7, "RUNNING", event_time, event_time, 1, 0)]


def test_daily_counts_skip_already_merged_events(spark, tmp_path):
    tables = generate_edge_case_tables()
    history = read_history(spark, add_rows(tmp_path, tables))
    for min_id, max_id in [(-300, -1), (-300, -1), (-100, 9000), (5, 6), (9001, 10**6)]:
        table = DailyCounts(spark, str(tmp_path / "counts"))
        table.apply(
            replace(
                history,
                events=history.events.filter(F.col("event_id").between(min_id, max_id)),
            )
        )
    assert table.merged_through() == max(event[0] for event in tables["task_events"])
    assert_same_rows(table.read(), collect_rows(compute_daily_counts(history)))


def test_late_line_with_lower_position_does_not_replace_last_error(spark, tmp_path):
    batches = [
        [("a", 5, "error five"), ("b", 1, "error one")],
        [("a", 2, "error two"), ("b", 3, "fetch error"), ("b", 4, "ok")],
    ]
    table = LastErrors(spark, str(tmp_path), BUILT_IN_RULES)
    for batch_id in (0, 1, 0, 1):
        table.apply(make_df(spark, "spark_lines", batches[batch_id]), batch_id)
    assert_same_rows(
        table.read().drop("description"),
        [("a", 5, "error five"), ("b", 3, "fetch error")],
    )


@pytest.mark.parametrize(
    "job", [streams.update_daily_counts, streams.update_last_errors]
)
def test_update_is_idempotent(spark, tmp_path, job):
    first_result, second_result = run_after_each_delivery(
        job, spark, tmp_path, generate_edge_case_tables(), {}
    )
    assert first_result and first_result == second_result
