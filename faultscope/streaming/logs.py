"""Streaming tables for triaging logs as they are written and counting daily errors in new files."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.paths import normalize_slashes
from faultscope.functions.rules import RuleSet
from faultscope.operators.log_files import count_daily_file_errors
from faultscope.operators.triage import (
    error_lines,
    first_lines,
    union_log_sources,
    extract_links,
    filter_error_or_link_lines,
    join_linked_errors,
    with_active_link,
)
from faultscope.sinks.batches import KeyedTable, held
from faultscope.streaming.deliveries import LastErrors
from faultscope.streaming.live import StreamingTable, for_each_batch


def triage_log_streams(
    script_lines: DataFrame,
    spark_lines: DataFrame,
    rules: RuleSet,
    state_dir: str,
    *,
    every: str | None = None,
) -> StreamingTable:
    """Maintain the ``triage`` table from two streams of log lines that may arrive out of order.

    Only links, each script's first error and each Spark log's last error are stored. A micro-batch
    recomputes the scripts for which any of these changed, so late data in either stream corrects earlier rows.
    Links are indexed both by script and by Spark log, so that every lookup is by key.
    """
    spark = script_lines.sparkSession
    first_errors = KeyedTable(
        spark,
        f"{state_dir}/first_errors",
        "file_path string, pos bigint, line string",
        keys=["file_path"],
    )
    links = KeyedTable(
        spark,
        f"{state_dir}/links",
        "file_path string, pos bigint, spark_logfile string",
        keys=["file_path", "pos"],
    )
    reverse_links = KeyedTable(
        spark,
        f"{state_dir}/users",
        "spark_path string, file_path string",
        ["spark_path", "file_path"],
    )
    last_errors = LastErrors(spark, f"{state_dir}/last_errors", rules)
    triage = KeyedTable(
        spark,
        f"{state_dir}/triage",
        "script_error_message string, spark_error_message string, spark_error_description string, "
        "script_file_path string, spark_logfile string",
        keys=["script_file_path"],
    )
    spark_path = normalize_slashes(F.col("spark_logfile"))

    def get_affected_scripts(batch_id: int) -> DataFrame:
        dependent_scripts = reverse_links.read(
            matching=last_errors.changed_by(batch_id).selectExpr(
                "file_path AS spark_path"
            )
        )
        changed_dfs = (
            dependent_scripts,
            links.changed_by(batch_id),
            first_errors.changed_by(batch_id),
        )
        return reduce(
            DataFrame.union, (df.select("file_path") for df in changed_dfs)
        ).distinct()

    def recompute_triage(batch_id: int) -> None:
        with held(get_affected_scripts(batch_id)) as scripts:
            with held(
                with_active_link(first_errors.read(scripts), links.read(scripts))
            ) as script_errors:
                linked_logs = script_errors.select(
                    spark_path.alias("file_path")
                ).distinct()
                triage.upsert(
                    join_linked_errors(script_errors, last_errors.read(linked_logs)),
                    batch_id,
                )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(
            filter_error_or_link_lines(batch_df.filter("source = 'script'"), rules)
        ) as error_or_link_lines:
            first_errors.merge(
                first_lines(error_lines(error_or_link_lines, rules)),
                batch_id,
                first_lines,
            )
            links.upsert(extract_links(error_or_link_lines, rules).distinct(), batch_id)
        reverse_links.upsert(
            links.changed_by(batch_id)
            .select(spark_path.alias("spark_path"), "file_path")
            .distinct(),
            batch_id,
        )
        last_errors.apply(batch_df.filter("source = 'spark'"), batch_id)
        if triage.last_batch() is None:
            triage.upsert(
                join_linked_errors(
                    with_active_link(first_errors.read(), links.read()),
                    last_errors.read(),
                ),
                batch_id,
            )
        else:
            recompute_triage(batch_id)

    return StreamingTable(
        for_each_batch(
            union_log_sources(script_lines, spark_lines),
            process_batch,
            state_dir,
            every,
        ),
        triage.read,
    )


def count_file_errors(
    files: DataFrame, rules: RuleSet, state_dir: str, *, every: str | None = None
) -> StreamingTable:
    """Maintain ``daily_errors`` from a stream of whole files. Each file is in one batch, so counts are additive."""
    keys = ["day", "description"]
    schema = "day date, description string, error_lines bigint, files bigint"
    counts = KeyedTable(files.sparkSession, f"{state_dir}/daily_errors", schema, keys)

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("error_lines").alias("error_lines"), F.sum("files").alias("files")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts.merge(count_daily_file_errors(batch_df, rules), batch_id, sum_counts)

    return StreamingTable(
        for_each_batch(files, process_batch, state_dir, every), counts.read
    )
