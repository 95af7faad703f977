"""Readers for input tables stored at ``<data_dir>/<table>.parquet`` as a single Parquet file or a folder."""

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from faultscope.functions.rules import RuleSet
from faultscope.operators.history import EVENT_MONTH, HISTORY_COLUMNS, History, Scope
from faultscope.sinks.folders import is_complete, is_file
from faultscope.sources.schemas import SCHEMAS, require_columns

MAX_RULES = 10_000


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def _read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a table using schema inference, or return ``None`` if the folder has no data files."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def read_table(
    spark: SparkSession, data_dir: str, table: str, optional: Collection[str] = ()
) -> DataFrame:
    """Validate and read a table's required columns, plus any ``optional`` columns that are present.

    A folder without data files is treated as an empty table only if it has a success marker. Otherwise it is
    rejected as an interrupted write, which would silently produce empty reports.
    """
    path = table_path(data_dir, table)
    df = _read_with_inferred_schema(spark, path)
    inferred_schema = StructType() if df is None else df.schema
    if df is not None:
        require_columns(table, inferred_schema.names)
    elif not is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no finished table")
    schema = StructType(
        [
            *SCHEMAS[table],
            *(field for field in inferred_schema if field.name in optional),
        ]
    )
    # Reuse the DataFrame when possible to avoid listing the files again.
    return (
        df
        if inferred_schema == schema
        else spark.read.schema(schema).parquet(path).select(*schema.names)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read each of ``tables`` with ``read_table``."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, *, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, processing files regardless of their age."""
    path = table_path(data_dir, table)
    schema = SCHEMAS[table]
    static_df = _read_with_inferred_schema(spark, path)
    require_columns(table, schema.names if static_df is None else static_df.columns)
    if is_file(spark, path):
        # The streaming file source rejects a path to a single file but accepts a glob that matches it.
        path = path.removesuffix("parquet") + "{parquet}"
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(path).select(*schema.names)


def read_history(
    spark: SparkSession,
    data_dir: str,
    scope: Scope | None = None,
    keys: Collection[str] = (),
) -> History:
    """Read the three scheduler tables, taking site-specific ``keys`` from events if present, otherwise from tasks."""
    extra_columns = set(keys) - set(HISTORY_COLUMNS)
    events = read_table(
        spark, data_dir, "task_events", optional={EVENT_MONTH, *extra_columns}
    )
    tasks = read_table(
        spark, data_dir, "tasks", optional=extra_columns - {"id", *events.columns}
    )
    return History(
        events, read_table(spark, data_dir, "task_parameters"), tasks, scope or Scope()
    )


def collect_rules(log_rules: DataFrame) -> list[Row]:
    """Collect the rules in ``rule_id`` order. The count is limited because rules are embedded in the query plan."""
    rules = log_rules.orderBy("rule_id").limit(MAX_RULES + 1).collect()
    if len(rules) > MAX_RULES:
        raise ValueError(f"a rule set may have at most {MAX_RULES} rules")
    return rules


def read_rules(spark: SparkSession, data_dir: str) -> RuleSet:
    """Read the site-specific log rules."""
    rules = collect_rules(read_table(spark, data_dir, "log_rules"))
    return RuleSet(
        indicators=tuple(rule.pattern for rule in rules if rule.kind == "indicator"),
        false_alarms=tuple(
            rule.pattern for rule in rules if rule.kind == "false_alarm"
        ),
        causes=tuple(
            (rule.pattern, rule.label) for rule in rules if rule.kind == "cause"
        ),
    )
