"""Triage script failures by joining each script's first error to the last error in its linked Spark log.

Line tables have the columns ``file_path``, ``pos`` and ``line``. Rows are unordered and may be duplicated.
First and last lines are found by aggregation, so each task shuffles one row per file regardless of file size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.lines import stamp_of
from faultscope.functions.paths import normalize_slashes
from faultscope.functions.rules import RuleSet
from faultscope.operators.joins import salted_join, skew_join
from faultscope.operators.ordered import scan_groups, last_non_null, running_count
from faultscope.sinks.folders import materialize


def union_log_sources(script_rows: DataFrame, spark_rows: DataFrame) -> DataFrame:
    """Union script and Spark log rows, adding a leading ``source`` column to identify their origin."""
    script_rows = script_rows.select(F.lit("script").alias("source"), "*")
    return script_rows.unionByName(
        spark_rows.select(F.lit("spark").alias("source"), "*")
    )


def _with_lowercase_line(lines: DataFrame) -> DataFrame:
    # Use a generator to lowercase each line once; otherwise a filter would re-evaluate it for every indicator.
    line_variants = F.inline(
        F.array(F.struct(F.col("line"), F.lower("line").alias("lowered")))
    )
    return lines.select(
        *(name for name in lines.columns if name != "line"), line_variants
    )


def error_lines(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the lines that match the error rules, without deduplicating."""
    return (
        _with_lowercase_line(lines)
        .filter(rules.is_error(F.col("line"), F.col("lowered")))
        .select(*lines.columns)
    )


def filter_error_or_link_lines(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return error and link lines, the only lines needed for triage."""
    is_error_or_link = rules.is_error(F.col("line"), F.col("lowered")) | F.col(
        "line"
    ).contains(rules.link_marker)
    return _with_lowercase_line(lines).filter(is_error_or_link).select(*lines.columns)


def extract_links(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return ``file_path``, ``pos`` and the unnormalized ``spark_logfile`` path for each line with a link."""
    links = lines.filter(F.col("line").contains(rules.link_marker))
    return links.select(
        "file_path", "pos", rules.link(F.col("line")).alias("spark_logfile")
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """Return the line with the lowest ``pos`` in each file."""
    return (
        lines.groupBy("file_path")
        .agg(F.min(F.struct("pos", "line")).alias("kept"))
        .select("file_path", "kept.*")
    )


def get_last_lines(lines: DataFrame) -> DataFrame:
    """Return the line with the highest ``pos`` in each file."""
    return (
        lines.groupBy("file_path")
        .agg(F.max(F.struct("pos", "line")).alias("kept"))
        .select("file_path", "kept.*")
    )


def get_start_times(lines: DataFrame) -> DataFrame:
    """Return each file's first timestamp by position as ``started_at``, omitting files without timestamps."""
    timestamps = lines.select(
        "file_path", "pos", stamp_of(F.col("line")).alias("stamp")
    )
    first_timestamp = F.min_by(
        "stamp", F.when(F.col("stamp").isNotNull(), F.col("pos"))
    )
    return (
        timestamps.groupBy("file_path")
        .agg(first_timestamp.alias("started_at"))
        .dropna()
    )


def classify_errors(errors: DataFrame, rules: RuleSet) -> DataFrame:
    """Rename ``line`` to ``message`` and add its rule-based classification as ``description``."""
    return errors.withColumnRenamed("line", "message").withColumn(
        "description", rules.describe(F.col("message"))
    )


def get_last_errors(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return ``file_path``, ``pos``, ``message`` and ``description`` for each log's last error, if any."""
    return classify_errors(get_last_lines(error_lines(lines, rules)), rules)


def with_active_link(errors: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``spark_logfile`` from the latest link at or before each error. Expects one error per file."""
    active_links = (
        skew_join(
            links,
            errors.select("file_path", F.col("pos").alias("error_pos")),
            "file_path",
        )
        .filter("pos <= error_pos")
        .groupBy("file_path")
        .agg(F.max_by("spark_logfile", "pos").alias("spark_logfile"))
    )
    return errors.join(active_links, "file_path", "left")


def get_first_errors(script_lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each script log's first error, if any, with the ``spark_logfile`` active at that line."""
    relevant_lines = materialize(filter_error_or_link_lines(script_lines, rules))
    return with_active_link(
        first_lines(error_lines(relevant_lines, rules)),
        extract_links(relevant_lines, rules),
    )


def get_linked_errors(script_errors: DataFrame, spark_errors: DataFrame) -> DataFrame:
    """Return each ``spark_errors`` row linked from ``script_errors`` once, with a ``failing_scripts`` count."""
    scripts_by_log = script_errors.groupBy(
        normalize_slashes(F.col("spark_logfile")).alias("file_path")
    )
    return spark_errors.join(
        scripts_by_log.agg(F.count("*").alias("failing_scripts")), "file_path"
    )


def join_linked_errors(script_errors: DataFrame, spark_errors: DataFrame) -> DataFrame:
    """Left join each script's first error to the last error in its linked Spark log."""
    keyed_script_errors = script_errors.withColumn(
        "spark_path", normalize_slashes(F.col("spark_logfile"))
    )
    keyed_spark_errors = spark_errors.select(
        F.col("file_path").alias("spark_path"), "message", "description"
    )
    return skew_join(
        keyed_script_errors, keyed_spark_errors, "spark_path", "left"
    ).select(
        F.col("line").alias("script_error_message"),
        F.col("message").alias("spark_error_message"),
        F.col("description").alias("spark_error_description"),
        F.col("file_path").alias("script_file_path"),
        "spark_logfile",
    )


def triage_logs(
    script_lines: DataFrame, spark_lines: DataFrame, rules: RuleSet
) -> DataFrame:
    """Return one row per failing script log. Spark error columns are null if the Spark log is missing or error-free."""
    return join_linked_errors(
        get_first_errors(script_lines, rules), get_last_errors(spark_lines, rules)
    )


def find_flagged_files(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the deduplicated match count and first matching line for each file flagged by the rules."""
    return (
        error_lines(lines, rules)
        .distinct()
        .groupBy("file_path")
        .agg(
            F.count("*").alias("flagged_lines"),
            F.min("pos").alias("first_pos"),
            F.min_by("line", "pos").alias("first_line"),
        )
    )


def get_file_outcomes(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each ``file_path`` with an ``is_failing`` flag indicating whether it contains an error line."""
    return lines.groupBy("file_path").agg(
        F.bool_or(rules.is_error(F.col("line"))).alias("is_failing")
    )


def get_errors_with_links(script_lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return every script error with its sequence number within the file and the link active at that line."""
    link_path = rules.link(F.col("line"))
    is_error = F.col("is_error")
    link = F.when(
        link_path.isNotNull(),
        F.struct(link_path.alias("spark_logfile"), F.col("pos").alias("link_pos")),
    )
    relevant_lines = (
        filter_error_or_link_lines(script_lines, rules)
        .distinct()
        .withColumn("is_error", rules.is_error(F.col("line")))
    )
    return (
        scan_groups(
            relevant_lines,
            ["file_path"],
            ["pos"],
            error_number=running_count(is_error),
            link=last_non_null(link),
        )
        .filter(is_error)
        .select("file_path", "pos", "error_number", "line", "link.*")
    )


def get_timestamped_errors(
    lines: DataFrame, rules: RuleSet, file_keys: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Return distinct error lines with ``logged_at`` forward-filled per file, or null before the first timestamp."""
    line_col = F.col("line")
    # Null out the text of non-error lines to reduce shuffle size.
    error_text = F.when(rules.is_error(line_col), line_col).alias("line")
    projected = lines.select(
        *file_keys, "pos", error_text, stamp_of(line_col).alias("stamp")
    )
    timestamped = scan_groups(
        projected.distinct(),
        file_keys,
        ["pos"],
        logged_at=last_non_null(F.col("stamp")),
    )
    return timestamped.filter(line_col.isNotNull()).drop("stamp")


def _get_timestamped_failures(script_lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each failing script's active link and ``failed_at``, the last timestamp at or before its first error."""
    failures = materialize(
        get_first_errors(script_lines, rules)
        .drop("line")
        .withColumnRenamed("pos", "error_pos")
    )
    timestamps = script_lines.select(
        "file_path", "pos", stamp_of(F.col("line")).alias("stamp")
    )
    candidate_pos = F.when(
        F.col("stamp").isNotNull() & (F.col("pos") <= F.col("error_pos")), F.col("pos")
    )
    return (
        salted_join(timestamps, failures, "file_path", like=timestamps.drop("stamp"))
        .groupBy("file_path", "spark_logfile")
        .agg(F.max_by("stamp", candidate_pos).alias("failed_at"))
    )


def find_errors_before_failures(
    script_lines: DataFrame, spark_lines: DataFrame, rules: RuleSet
) -> DataFrame:
    """As-of join each failing script to the latest error in its Spark log at or before the failure time.

    A shared Spark log keeps growing after a script fails, so its final error may be unrelated.
    Failures and errors are unioned and forward-filled in time order to avoid a many-to-many join.
    """
    failures = materialize(_get_timestamped_failures(script_lines, rules))
    has_lookup_keys = (
        F.col("spark_logfile").isNotNull() & F.col("failed_at").isNotNull()
    )
    failure_events = failures.filter(has_lookup_keys).select(
        normalize_slashes(F.col("spark_logfile")).alias("file_path"),
        F.col("failed_at").alias("logged_at"),
        F.lit(True).alias("is_script"),
        F.xxhash64("file_path").alias("pos"),
        F.col("file_path").alias("script"),
    )
    errors = materialize(
        get_timestamped_errors(spark_lines, rules).dropna()
    ).withColumn("is_script", F.lit(False))
    error = F.struct(
        F.col("logged_at").alias("spark_error_at"),
        F.col("line").alias("spark_error_message"),
    )
    matches = scan_groups(
        errors.unionByName(failure_events, allowMissingColumns=True),
        ["file_path"],
        ["logged_at", "is_script", "pos"],
        error=last_non_null(F.when(~F.col("is_script"), error)),
    )
    matches = matches.filter("is_script").select(
        F.col("script").alias("file_path"), "error"
    )
    return failures.join(matches, "file_path", "left").select(
        F.col("file_path").alias("script_file_path"),
        "failed_at",
        "spark_logfile",
        "error.*",
    )
