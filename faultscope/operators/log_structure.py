"""Extract multiline structures from logs: error context, Python tracebacks and Spark log records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultscope.functions.lines import stamp_of
from faultscope.functions.rules import RuleSet
from faultscope.operators.joins import broadcast_if_small, skew_join
from faultscope.operators.ordered import (
    SLICE,
    scan_groups,
    with_slice_number,
    last_non_null,
    top_per_group,
)
from faultscope.operators.triage import error_lines
from faultscope.sinks.folders import materialize

# Markers for the start of a Python traceback, a traceback frame and the cause of a Java exception.
TRACEBACK_HEADER = "Traceback (most recent call last):"
FRAME_PREFIX = "  File "
CAUSE_PREFIX = "Caused by: "


def _get_positions_near_first_error(
    lines: DataFrame, rules: RuleSet, context_size: int
) -> DataFrame:
    """Return ``file_path``, ``pos`` and ``distance`` for lines within ``context_size`` of each file's first error.

    Positions may have gaps, so the existing ones have to be looked up. They are aggregated into bitmaps
    of 64 positions per row, which removes duplicates and avoids shuffling the line text.
    """
    pos, block = F.col("pos"), F.col("block")
    bitmaps = lines.groupBy("file_path", F.shiftright(pos, 6).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(pos & 63))")).alias("present")
    )
    first_errors = (
        error_lines(lines, rules)
        .groupBy("file_path")
        .agg(F.min(pos).alias("error_pos"))
    )
    positions = (
        skew_join(bitmaps, first_errors, "file_path")
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.getbit("present", "bit") == 1)
        .withColumn("pos", block * 64 + F.col("bit"))
        .select("file_path", pos, (pos < F.col("error_pos")).alias("is_before"))
    )
    is_before = F.col("is_before")
    rank = F.col("rank")
    nearest_first = F.when(is_before, F.bitwise_not(pos)).otherwise(pos)
    return (
        top_per_group(
            positions, ["file_path", "is_before"], [nearest_first], context_size + 1
        )
        .select(
            "file_path",
            pos,
            F.when(is_before, -rank).otherwise(rank - 1).alias("distance"),
        )
        .filter(F.col("distance") >= -context_size)
    )


def get_first_error_context(
    lines: DataFrame, rules: RuleSet, context_size: int = 3
) -> DataFrame:
    """Return each file's first error and ``context_size`` lines on either side, with a signed ``distance`` in lines."""
    positions = materialize(_get_positions_near_first_error(lines, rules, context_size))
    context = (
        skew_join(lines, positions, ["file_path", "pos"])
        .select("file_path", "pos", "distance", "line")
        .distinct()
    )
    return context.withColumn("is_error", rules.is_error(F.col("line")))


def extract_tracebacks(lines: DataFrame) -> DataFrame:
    """Return one row per Python traceback with its frame count, innermost frame, and exception type and message."""
    line = F.col("line")
    next_line = F.col("next_line")
    # The most recent unindented line determines which traceback, if any, a line belongs to.
    header = F.when(
        ~line.startswith(" "),
        F.struct("pos", (line == TRACEBACK_HEADER).alias("is_opener")),
    )
    with_headers = scan_groups(
        lines.distinct(),
        ["file_path"],
        ["pos"],
        look_ahead=["line"],
        head=last_non_null(header),
    )
    traceback_lines = with_headers.filter("head.is_opener")
    frame_pos = F.when(line.startswith(FRAME_PREFIX), F.col("pos"))
    exception_parts = F.split(
        F.max(
            F.when(
                ~next_line.startswith(" ") & (next_line != TRACEBACK_HEADER), next_line
            )
        ),
        ": ",
        2,
    )
    return traceback_lines.groupBy("file_path", F.col("head.pos").alias("pos")).agg(
        F.count(frame_pos).cast("int").alias("frames"),
        F.max_by(line, frame_pos).alias("last_frame"),
        F.get(exception_parts, 0).alias("exception_type"),
        F.get(exception_parts, 1).alias("exception_message"),
    )


def _drop_lines_before_first_timestamp(lines: DataFrame) -> DataFrame:
    """Drop the lines before each file's first timestamp. The lookup holds only the few files with such lines."""
    timestamped_pos = F.when(stamp_of(F.col("line")).isNotNull(), F.col("pos"))
    files_with_preamble = materialize(
        lines.groupBy("file_path")
        .agg(
            F.min("pos").alias("first_pos"), F.min(timestamped_pos).alias("stamped_pos")
        )
        .filter("first_pos IS DISTINCT FROM stamped_pos")
    )
    joined = skew_join(
        lines, broadcast_if_small(files_with_preamble), "file_path", "left"
    )
    return joined.filter("first_pos IS NULL OR pos >= stamped_pos").select(
        *lines.columns
    )


def parse_log_records(lines: DataFrame) -> DataFrame:
    """Group each timestamped Spark log line and its continuation lines, such as a stack trace, into one record.

    Long files are sliced only at timestamped lines, so no record spans two slices. The aggregation can
    then reuse the window's partitioning, which avoids another shuffle of the text.
    """
    timestamp = stamp_of(F.col("line"))
    window = (
        Window.partitionBy("file_path", SLICE)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    record_lines = F.col("lines.line")
    causes = F.filter(record_lines, lambda line: line.startswith(CAUSE_PREFIX))
    return (
        with_slice_number(
            _drop_lines_before_first_timestamp(lines).distinct(),
            ["file_path"],
            ["pos"],
            starting_at=timestamp.isNotNull(),
        )
        .withColumn("stamp", timestamp)
        .withColumn(
            "record_pos",
            F.max(F.when(F.col("stamp").isNotNull(), F.col("pos"))).over(window),
        )
        .filter(F.col("record_pos").isNotNull())
        .groupBy("file_path", SLICE, "record_pos")
        .agg(
            F.max("stamp").alias("logged_at"),
            F.sort_array(F.collect_list(F.struct("pos", "line"))).alias("lines"),
        )
        .select(
            "file_path",
            F.col("record_pos").alias("pos"),
            "logged_at",
            F.get(F.split(record_lines[0], " ", 4), 2).alias("level"),
            F.size("lines").alias("line_count"),
            F.array_join(record_lines, "\n").alias("record_text"),
            F.substr(
                F.try_element_at(causes, F.lit(-1)), F.lit(len(CAUSE_PREFIX) + 1)
            ).alias("root_cause"),
        )
    )
