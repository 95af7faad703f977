"""Persistent tables that are updated incrementally, so that each input batch is processed only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions.rules import RuleSet
from faultscope.functions.states import sum_runs_and_failures
from faultscope.operators.history import History
from faultscope.operators.trends import DAILY_COUNT_KEYS, compute_daily_counts
from faultscope.operators.triage import get_last_errors
from faultscope.sinks.batches import KeyedTable


class DailyCounts:
    """Run and failure counts per day, task name and client, built from batches with increasing ``event_id``.

    Each batch uses its maximum event ID as the batch ID. The counts and the high-water mark are
    therefore committed atomically and stay consistent if the job is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "day date, name string, client_id string, count_runs bigint, count_failed bigint"
        self._table = KeyedTable(spark, path, schema, DAILY_COUNT_KEYS)

    def merged_through(self) -> int | None:
        """Return the highest event ID processed so far, if any."""
        return self._table.last_batch()

    def apply(self, batch: History) -> None:
        """Merge the batch's events above the high-water mark into the counts for their event dates."""
        high_water_mark = self.merged_through()
        events = (
            batch.events
            if high_water_mark is None
            else batch.events.filter(F.col("event_id") > high_water_mark)
        )
        max_event_id = events.agg(F.max("event_id")).first()[0]
        if max_event_id is not None:
            self._table.merge(
                compute_daily_counts(batch.of_batch(events)),
                max_event_id,
                lambda df: df.groupBy(*DAILY_COUNT_KEYS).agg(*sum_runs_and_failures()),
            )

    def read(self) -> DataFrame:
        """Read the current counts."""
        return self._table.read()


class LastErrors:
    """The last error in each Spark log and its classification, built from numbered batches of unordered lines."""

    def __init__(self, spark: SparkSession, path: str, rules: RuleSet):
        schema = "file_path string, pos bigint, message string, description string"
        self._table = KeyedTable(spark, path, schema, ["file_path"])
        self._rules = rules

    def next_delivery(self) -> int:
        """Return the ID following the last committed batch, which is where processing resumes after a restart."""
        last_batch_id = self._table.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Merge a batch unless it is already committed. Batch IDs are assigned in arrival order.

        A file's stored error is replaced only by one with a higher ``pos``.
        """

        def keep_last_error(df: DataFrame) -> DataFrame:
            last_error = F.max(F.struct("pos", "message", "description"))
            return (
                df.groupBy("file_path")
                .agg(last_error.alias("error"))
                .select("file_path", "error.*")
            )

        self._table.merge(
            get_last_errors(lines, self._rules), batch_id, keep_last_error
        )

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows for files that had an error in the batch."""
        return self._table.changed_by(batch_id)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read each file's last error, optionally filtered to the ``file_path`` values in ``matching``."""
        return self._table.read(matching)
