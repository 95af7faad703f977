"""Test physical plan properties: data pruning, scan counts and skew handling."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from faultscope.functions.rules import BUILT_IN_RULES
from faultscope.operators import rates
from faultscope.operators.history import Scope
from faultscope.operators.joins import salted_join, skew_join
from faultscope.operators.log_links import compute_error_fatality
from faultscope.operators.log_structure import parse_log_records
from faultscope.plans import attempts, log_files, logs, streams
from faultscope.sources.schemas import LINE_TABLES
from faultscope.sources.tables import read_history
from tests.awkward import LINK, SETTINGS
from tests.support import (
    add_rows,
    assert_same_rows,
    parse_ts,
    collect_sorted_column,
    capture_executed_nodes,
    make_lines_df,
    collect_rows,
    settings,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_file_scans(table: str, plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def assert_no_python_or_cartesian_nodes(plan: str) -> None:
    assert not re.search("Python|MapInArrow|CartesianProduct|NestedLoopJoin", plan)


def test_report_scans_events_once_with_predicate_pushdown(spark, data_root):
    history = read_history(
        spark, data_root / "sf0.001", Scope(date(2024, 1, 1), date(2024, 3, 31))
    )
    plan = get_final_plan(rates.build_failure_report(history))
    [scan] = find_file_scans("task_events", plan)
    assert all(
        predicate in scan
        for predicate in (
            "GreaterThanOrEqual(ts",
            "LessThanOrEqual(ts",
            "In(event_name",
        )
    )
    assert "event_id" not in scan
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert_no_python_or_cartesian_nodes(plan)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (logs.log_triage, LINE_TABLES),
    ],
)
def test_job_scans_each_large_table_once(spark, data_root, job, tables):
    with settings(spark, NO_BROADCAST):
        nodes = capture_executed_nodes(
            spark, lambda: job(spark, data_root / "sf0.001").collect()
        )
    plans = "\n".join(node for node, row_count in nodes if row_count)
    assert [len(find_file_scans(table, plans)) for table in tables] == [1] * len(tables)


def test_raw_file_triage_explodes_only_scripts_and_linked_logs_without_shuffling_content(
    spark, tmp_path
):
    files = [
        ("S:/w/02_Logs/a.log", f"{LINK}S:/k0\nerror"),
        *((f"S:/k{n}", "fine\n" * 99 + "error") for n in range(50)),
    ]
    data_dir = add_rows(
        tmp_path,
        {
            "log_files": [
                (path, parse_ts("2024-01-01"), text.encode()) for path, text in files
            ]
        },
    )
    with settings(spark, NO_BROADCAST):
        nodes = capture_executed_nodes(
            spark,
            lambda: log_files.workspace_log_triage(
                spark, data_dir, roots=("S:/w",), rules=BUILT_IN_RULES
            ),
        )
    assert sorted(
        row_count for node, row_count in nodes if node.startswith("Generate posexplode")
    ) == [2, 100]
    filter_joins = [
        node
        for node, _ in nodes
        if re.match(r"\w+Join .*(workspace|wanted_cell)", node)
    ]
    assert len(filter_joins) == 2 and all(
        node.startswith("BroadcastHashJoin") for node in filter_joins
    )


def test_error_fatality_avoids_join_explosion_on_heavily_linked_logs(spark):
    words = [
        str(n).translate(str.maketrans("0123456789", "abcdefghij")) for n in range(900)
    ]
    script_logs = {
        f"s{n}": [f"{LINK}S:/{log}" for log in ("one", "two", n // 2)]
        + ["error"] * (n < 200)
        for n in range(600)
    }
    templates = {n: [words[3 * n]] for n in range(300)} | {
        "one": words[:600],
        "two": words[300:],
        0: ["own"],
    }
    spark_logs = {
        f"S:/{log}": [f"error {word}" for word in log_words]
        for log, log_words in templates.items()
    }
    tables = (make_lines_df(spark, script_logs), make_lines_df(spark, spark_logs))
    result_rows = []
    nodes = capture_executed_nodes(
        spark,
        lambda: result_rows.extend(
            collect_rows(compute_error_fatality(*tables, BUILT_IN_RULES))
        ),
    )
    assert max(row_count for _, row_count in nodes) < 5000
    assert Counter(row[2:4] for row in result_rows) == {(600, 200): 900, (2, 2): 1}


def test_lines_preceding_first_timestamp_are_dropped_before_windowing(spark):
    lines_without_ts, records = ["text"] * 20_000, []
    lines_df = make_lines_df(
        spark,
        {
            "none": lines_without_ts,
            "late": [*lines_without_ts, "2024-01-01 00:00:00 INFO a", "b"],
        },
    )
    nodes = capture_executed_nodes(
        spark, lambda: records.extend(parse_log_records(lines_df).collect())
    )
    assert [(row.file_path, row.pos, row.line_count) for row in records] == [
        ("late", 20_001, 2)
    ]
    assert max(row_count for node, row_count in nodes if "Aggregate" in node) < 100


def test_stream_task_states_uses_no_python_udfs_or_state_store(spark, data_root):
    nodes = capture_executed_nodes(
        spark, lambda: streams.stream_task_states(spark, data_root / "sf0.001")
    )
    assert nodes and not re.search(
        "MapInArrow|EvalPython|StateStore|StreamingDeduplicate", str(nodes)
    )


def test_small_streaming_triage_batch_scans_few_stored_rows(spark, tmp_path):
    def run_batch(tables: dict):
        return streams.stream_log_triage(
            spark, add_rows(tmp_path, tables), output_dir=tmp_path / "stored"
        )

    script_rows = [
        (f"s{n}", pos, line)
        for n in range(20_000)
        for pos, line in enumerate([f"{LINK}S:/k{n}", "error"])
    ]
    with settings(spark, {"parquet.page.row.count.limit": "100"}):
        run_batch(
            SETTINGS
            | {
                "script_lines": script_rows,
                "spark_lines": [(f"S:/k{n}", 1, "error") for n in range(20_000)],
            }
        )
    late_batch = {
        "script_lines": [("s5", -1, "early error")],
        "spark_lines": [("S:/k7", 2, "fetch error")],
    }
    nodes = capture_executed_nodes(spark, lambda: run_batch(late_batch))
    assert (
        0
        < sum(
            row_count
            for node, row_count in nodes
            if node.startswith("FileScan") and "/stored/" in node
        )
        < 8000
    )
    changed_df = run_batch({}).filter(
        "script_error_message != 'error' OR spark_error_message != 'error'"
    )
    assert collect_sorted_column(changed_df, "script_file_path") == ["s5", "s7"]


@pytest.mark.parametrize(
    "job", [attempts.task_attempts, attempts.late_event_profile, logs.script_tracebacks]
)
def test_row_level_windows_are_sliced(spark, data_root, job):
    plan = get_final_plan(job(spark, data_root / "sf0.001"))
    windows = [line for line in plan.splitlines() if "- Window [" in line]
    assert windows and all("slice_number" in window for window in windows)
    assert_no_python_or_cartesian_nodes(plan)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, NO_BROADCAST | small_partition_conf):
        left_df = spark.range(200_000, numPartitions=8).selectExpr(
            "IF(id % 4 = 0, id, 1) AS key", "xxhash64(id) AS value"
        )
        right_df = (
            spark.range(200_000).groupBy((F.col("id") % 500).alias("key")).count()
        )
        plan = get_final_plan(
            skew_join(left_df, right_df, "key")
            .groupBy("key")
            .agg(F.max("value"), F.max("count"))
        )
    assert "skew=true" in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_regular_join(spark, how):
    left_df = spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    right_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(left_df, right_df, "key", how)
        assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key", how)))
        hot_key_df = joined_df.withColumn("partition", F.spark_partition_id()).filter(
            "key = 7"
        )
        assert (
            max(collect_sorted_column(hot_key_df.groupBy("partition").count(), "count"))
            < 8_000
        )
