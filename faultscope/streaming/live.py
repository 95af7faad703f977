"""Helpers for starting streaming queries and reading the tables they maintain."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and a ``read`` function that returns its current result."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def caught_up(self) -> DataFrame:
        """Await termination and return the result. Only queries without a trigger interval stop on their own."""
        self.query.awaitTermination()
        return self.read()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch``.

    The last batch may be replayed after a restart. With a ``trigger_interval`` such as ``"1 minute"``, the
    query polls for input. Without one, it processes the available data and stops, which suits scheduled jobs.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{state_dir}/progress").start()
