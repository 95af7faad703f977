"""Task states reported by the scheduler, and related aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PENDING = "PENDING"
RUNNING = "RUNNING"
DONE = "DONE"
FAILED = "FAILED"
DISABLED = "DISABLED"

KNOWN_STATES = (PENDING, RUNNING, DONE, FAILED, DISABLED)


def in_state(*states: str) -> Column:
    """Check whether ``event_name`` exactly matches one of ``states``."""
    return F.col("event_name").isin(*states)


def count_runs_and_failures() -> list[Column]:
    """Return aggregate expressions that compute ``count_runs`` and ``count_failed`` from events."""
    return [
        F.count_if(in_state(RUNNING)).alias("count_runs"),
        F.count_if(in_state(FAILED)).alias("count_failed"),
    ]


def sum_runs_and_failures() -> list[Column]:
    """Return aggregate expressions that roll up ``count_runs`` and ``count_failed`` from finer-grained groups."""
    return [
        F.sum("count_runs").alias("count_runs"),
        F.sum("count_failed").alias("count_failed"),
    ]


def failure_rate() -> Column:
    """Return failures per run, or null if there are no runs. Can exceed 1 if failures are reported without a run."""
    return F.try_divide("count_failed", "count_runs").alias("failure_rate")
