"""Join the scheduler's event, parameter and task tables into a history filtered to the reporting scope."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.clients import ClientMatch, extract_client_id, matches_client
from faultscope.functions.states import (
    FAILED,
    RUNNING,
    count_runs_and_failures,
    in_state,
)
from faultscope.functions.text import contains_any, starts_with_any
from faultscope.functions.times import (
    EndMode,
    calendar_fields,
    start_of_month,
    within_period,
)
from faultscope.operators.joins import broadcast_if_small, salted_join

# The parameter that identifies the execution a task belongs to.
SIGNATURE_PARAMETER = "pipeline_signature"
# Signature substrings that mark an execution as in scope for reports.
SCOPE_MARKERS = ("5-support_files", "5_support_files")
# Tasks with these name prefixes run a client's own code and are excluded from reports.
EXCLUDED_NAME_PREFIXES = ("client.",)
# The optional partition column of an event table: the first day of the month of ``ts``.
EVENT_MONTH = "event_month"
# The event columns present in every history.
HISTORY_COLUMNS = (
    *("event_id", "task_id", "event_name", "ts"),
    *(
        "signature",
        "task_name",
        "name",
        "host",
        "hour",
        "dayofweek",
        "client_id",
        "yearmo",
    ),
)


def _date_literal(day: date | None) -> Column:
    return F.lit(day.isoformat() if day else None).cast("date")


@dataclass(frozen=True)
class Scope:
    """Filters that select the history to report on. A ``None`` or empty setting disables its filter."""

    date_start: date | None = None
    date_end: date | None = None
    client_patterns: Sequence[str] | None = None
    end_mode: EndMode = "midnight"
    client_match: ClientMatch = "regex"
    markers: Sequence[str] | None = SCOPE_MARKERS
    excluded_name_prefixes: Sequence[str] | None = EXCLUDED_NAME_PREFIXES

    def covers_time(self, ts: Column) -> Column:
        """Return whether a timestamp falls within the reporting period."""
        return within_period(
            ts,
            _date_literal(self.date_start),
            _date_literal(self.date_end),
            self.end_mode,
        )

    def events_within(self, events: DataFrame) -> DataFrame:
        """Filter events to the reporting period.

        Spark can't push predicates on timestamps without a time zone down to Parquet, but partition
        pruning still applies when the events are partitioned by month.
        """
        if EVENT_MONTH in events.columns and self.date_start:
            events = events.filter(
                F.col(EVENT_MONTH) >= start_of_month(_date_literal(self.date_start))
            )
        if EVENT_MONTH in events.columns and self.date_end:
            events = events.filter(F.col(EVENT_MONTH) <= _date_literal(self.date_end))
        return events.filter(self.covers_time(F.col("ts")))

    def covers_signature(self, signature: Column) -> Column:
        """Return whether a signature contains any of the markers, ignoring case."""
        if not self.markers:
            return F.lit(True)
        return contains_any(
            F.lower(signature), (marker.lower() for marker in self.markers)
        )

    def covers_name(self, name: Column) -> Column:
        """Return whether a task name has none of the excluded prefixes."""
        return ~starts_with_any(name, self.excluded_name_prefixes or ())

    def covers_client(self, client_id: Column) -> Column:
        """Return whether a client ID matches the client patterns."""
        if not self.client_patterns:
            return F.lit(True)
        return matches_client(
            client_id, F.lit(list(self.client_patterns)), self.client_match
        )

    @property
    def needs_signature(self) -> bool:
        """Whether a task without a signature is out of scope."""
        return bool(self.markers or self.client_patterns)

    @property
    def needs_name(self) -> bool:
        """Whether a task without a name is out of scope."""
        return bool(self.excluded_name_prefixes)


@dataclass(frozen=True)
class History:
    """The scheduler's tables and the scope used to filter them.

    The tables are kept separate so that operators can pre-aggregate events by task before joining.
    This shrinks the join and avoids skew from tasks with many events.
    """

    events: DataFrame
    parameters: DataFrame
    tasks: DataFrame
    scope: Scope = field(default_factory=Scope)

    def of_batch(self, events: DataFrame) -> "History":
        """Return the history for one batch of events, with only the parameters and details of their tasks.

        If the batch has few tasks, their IDs are broadcast to filter the other two tables during the
        scan, so that a small batch doesn't trigger a shuffle of the full tables.
        """
        task_ids = broadcast_if_small(events.select("task_id").distinct())
        parameters = self.parameters.join(task_ids, "task_id", "left_semi")
        return History(
            events,
            parameters,
            self.tasks.join(task_ids.toDF("id"), "id", "left_semi"),
            self.scope,
        )

    def scoped_events(self) -> DataFrame:
        """Return the events in the reporting period, without applying task filters."""
        return self.scope.events_within(self.events)

    def scoped_tasks(self) -> DataFrame:
        """Return one row per task in scope: ``task_id``, its details, ``signature`` and ``client_id``."""
        scope = self.scope
        how = "inner" if scope.needs_signature and scope.needs_name else "full"
        return (
            get_task_details(self.tasks)
            .join(get_task_signatures(self.parameters), "task_id", how)
            .filter(scope.covers_name(F.col("name")))
            .filter(
                scope.covers_signature(F.col("signature"))
                & scope.covers_client(F.col("client_id"))
            )
        )

    def with_tasks(self, task_aggregates: DataFrame) -> DataFrame:
        """Add task columns to rows that were aggregated by ``task_id``, and keep those in scope."""
        return task_aggregates.join(self.scoped_tasks(), "task_id", self._join_type())

    def enriched_events(self) -> DataFrame:
        """Return the events in scope with task columns and calendar fields. Duplicates are preserved."""
        events = salted_join(
            self.scoped_events(), self.scoped_tasks(), "task_id", self._join_type()
        )
        return events.withColumns(calendar_fields(F.col("ts")))

    def run_counts(
        self, *, states: Sequence[str] | None = (RUNNING, FAILED), **event_keys: Column
    ) -> DataFrame:
        """Compute ``count_runs`` and ``count_failed`` per task in scope and ``event_keys``, with task columns.

        Only events in ``states`` are read; ``None`` includes every non-null state.
        """
        state_filter = in_state(*states) if states else F.col("event_name").isNotNull()
        keys = [key.alias(name) for name, key in event_keys.items()]
        counts = (
            self.scoped_events()
            .filter(state_filter)
            .groupBy("task_id", *keys)
            .agg(*count_runs_and_failures())
        )
        return self.with_tasks(counts)

    def clients(self) -> DataFrame:
        """Return each distinct ``client_id`` that has an execution, regardless of scope.

        This uses the same signatures as ``scoped_tasks``, so a plan with both scans the parameters once.
        """
        return (
            get_task_signatures(self.parameters).select("client_id").dropna().distinct()
        )

    def _join_type(self) -> str:
        return (
            "inner" if self.scope.needs_signature or self.scope.needs_name else "left"
        )


def get_task_details(tasks: DataFrame) -> DataFrame:
    """Rename the task label to ``task_name`` and ``id`` to ``task_id``, the join key of the other two tables."""
    return tasks.withColumnRenamed("task_id", "task_name").withColumnRenamed(
        "id", "task_id"
    )


def select_task_attribute(tasks: DataFrame, column: str) -> DataFrame:
    """Select ``task_id`` and ``column`` from the task details, dropping rows where ``column`` is null."""
    return (
        get_task_details(tasks)
        .select("task_id", column)
        .filter(F.col(column).isNotNull())
    )


def pivot_parameters(parameters: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot the requested parameters to one row per task. ``columns`` maps parameter names to column names.

    Tasks with none of the parameters are omitted, and duplicates are removed. Conflicting values for a task
    and parameter fail the job, because picking either could silently misattribute the task's events.
    """

    def get_unique_value(name: str) -> Column:
        value = F.when(F.col("name") == name, F.col("value"))
        error_message = F.concat(
            F.lit("task "), F.col("task_id"), F.lit(f" has different values for {name}")
        )
        return F.when(
            F.min(value) != F.max(value), F.raise_error(error_message)
        ).otherwise(F.max(value))

    return (
        parameters.filter(F.col("name").isin(*columns) & F.col("task_id").isNotNull())
        .groupBy("task_id")
        .agg(
            *(get_unique_value(name).alias(column) for name, column in columns.items())
        )
    )


def get_task_signatures(parameters: DataFrame) -> DataFrame:
    """Return ``task_id``, ``signature`` and ``client_id`` for each task that has the signature parameter."""
    signatures = pivot_parameters(parameters, {SIGNATURE_PARAMETER: "signature"})
    return signatures.withColumn("client_id", extract_client_id(F.col("signature")))
