"""Helpers for building input tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultscope.operators.history import History, Scope
from faultscope.plans.sql import load_shared_view
from faultscope.sources.schemas import SCHEMAS

IN_SCOPE_SIGNATURE = "2001AAA_5-Support_Files_r1"


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is an input table name or a DDL string."""
    resolved_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(resolved_schema, rows), resolved_schema
    )


def make_history(
    spark: SparkSession, tasks: Mapping[int, tuple], events: Iterable[tuple], **scope
) -> History:
    """Build a History from ``{id: (name, host, signature)}`` tasks and (task id, state, time) events."""
    signatures = [
        (task_id, "pipeline_signature", task[2])
        for task_id, task in tasks.items()
        if task[2]
    ]
    return History(
        make_df(
            spark,
            "task_events",
            [(event_id, *event) for event_id, event in enumerate(events, 1)],
        ),
        make_df(spark, "task_parameters", signatures),
        make_df(
            spark,
            "tasks",
            [
                (task_id, f"label{task_id}", *task[:2])
                for task_id, task in tasks.items()
            ],
        ),
        Scope(**scope),
    )


def make_lines_df(spark: SparkSession, files: Mapping[str, Iterable[str]]) -> DataFrame:
    """Create a DataFrame with one row per line from a ``{path: lines}`` mapping."""
    rows = [
        (path, line_number, line)
        for path, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return make_df(spark, "script_lines", rows)


def add_rows(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Append the given rows to each table in ``data_dir`` as one new Parquet part file."""
    for table, rows in tables.items():
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(SCHEMAS[table], rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def collect_sorted_column(df: DataFrame, column: str) -> list:
    return sorted(row[0] for row in collect_rows(df.select(column)))


def run_sql(data_dir: str | Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE TABLE {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    relation = connection.sql(statement)
    return list(relation.columns), relation.fetchall()


def query_shared_view(
    data_dir: str | Path, view: str, columns: str = "*", clauses: str = ""
) -> list[tuple]:
    """Query a shared SQL view and return the resulting rows."""
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({load_shared_view(view)}) {clauses}"
    )[1]


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected_rows = sorted(expected, key=sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run ``func`` on each case in a thread pool. Small jobs spend most of their time waiting, so this saves minutes."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def capture_executed_nodes(
    spark: SparkSession, action: Callable[[], object]
) -> list[tuple[str, int]]:
    """Run ``action`` and return the description and output row count of each node in the plans it executed."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_query() -> int:
        spark.range(1).collect()
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_execution_id = run_marker_query()
    action()
    nodes = []
    for execution_id in range(start_execution_id + 1, run_marker_query()):
        if status_store.execution(execution_id).isEmpty():
            continue
        entries = status_store.executionMetrics(execution_id).mkString("|").split("|")
        metric_values = dict(entry.split(" -> ", 1) for entry in entries if entry)
        for node in as_list(status_store.planGraph(execution_id).allNodes()):
            accumulator_ids = [
                metric.accumulatorId()
                for metric in as_list(node.metrics())
                if metric.name() == "number of output rows"
            ]
            nodes.append(
                (
                    node.desc(),
                    sum(
                        int(metric_values.get(str(acc_id), "0").replace(",", ""))
                        for acc_id in accumulator_ids
                    ),
                )
            )
    return nodes


def reference_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> list[set]:
    """Return the connected components of the graph, computed by naive set merging."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return list({id(members): members for members in components.values()}.values())
