"""Required schemas for the input tables. Extra columns are allowed but not read."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "task_events": _table(event_id=_ID, task_id=_ID, event_name=_TEXT, ts=_TIME),
    "task_parameters": _table(task_id=_ID, name=_TEXT, value=_TEXT),
    "tasks": _table(id=_ID, task_id=_TEXT, name=_TEXT, host=_TEXT),
    "script_lines": _table(file_path=_TEXT, pos=_ID, line=_TEXT),
    "spark_lines": _table(file_path=_TEXT, pos=_ID, line=_TEXT),
    "log_files": _table(file_path=_TEXT, modified_at=_TIME, content=BinaryType()),
    "log_labels": _table(file_path=_TEXT, cause=_TEXT),
    "log_rules": _table(rule_id=_ID, kind=_TEXT, pattern=_TEXT, label=_TEXT),
    "subscriptions": _table(
        subscription_id=_TEXT, prefixes=_TEXT, recipients=_TEXT, as_of=DateType()
    ),
    "report_requests": _table(
        request_id=_ID, date_start=_TEXT, date_end=_TEXT, prefixes=_TEXT, cc_list=_TEXT
    ),
    "workspaces": _table(root_path=_TEXT),
}

HISTORY_TABLES = ("task_events", "task_parameters", "tasks")
LINE_TABLES = ("script_lines", "spark_lines")


class SchemaError(ValueError):
    """Raised when an input table is missing required columns."""


def require_columns(table: str, columns: Iterable[str]) -> None:
    """Raise ``SchemaError`` for missing required columns, which Spark would otherwise fill with nulls."""
    present = {name.lower() for name in columns}
    missing = [name for name in SCHEMAS[table].fieldNames() if name not in present]
    if missing:
        raise SchemaError(f"table {table} lacks the columns {', '.join(missing)}")
