"""Match raw log files to workspaces and split them into lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.lines import detect_encoding, decode_lines
from faultscope.functions.paths import (
    LOG_FOLDER,
    normalize_root_path,
    enclosing_workspaces,
    is_log_file,
)
from faultscope.functions.rules import RuleSet
from faultscope.functions.times import day_of
from faultscope.operators.joins import broadcast_if_small, skew_join
from faultscope.operators.triage import error_lines


def split_chunks_into_lines(
    chunks: DataFrame, line_offset: Column, *extra_cols: str
) -> DataFrame:
    """Decode the binary ``content`` of file chunks into numbered lines, keeping ``encoding`` and ``extra_cols``."""
    lines = F.posexplode(decode_lines(F.col("content"), F.col("encoding"))).alias(
        "index", "line"
    )
    pos = line_offset.cast("long") + F.col("index") + 1
    return chunks.select("*", lines).select(
        "file_path", pos.alias("pos"), "line", "encoding", *extra_cols
    )


def split_files_into_lines(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Split whole files into numbered lines, decoding each file as UTF-8 if valid and as Latin-1 otherwise."""
    return split_chunks_into_lines(
        files.withColumn("encoding", detect_encoding(F.col("content"))),
        F.lit(0),
        *extra_cols,
    )


def deduplicate_workspaces(workspaces: DataFrame) -> DataFrame:
    """Deduplicate workspaces by normalized path, counting the occurrences of each as ``listings``."""
    return workspaces.groupBy(
        normalize_root_path(F.col("root_path")).alias("workspace")
    ).agg(F.count("*").alias("listings"))


def get_log_folders(workspaces: DataFrame) -> DataFrame:
    """Return the script log ``folder`` of each listed workspace."""
    return deduplicate_workspaces(workspaces).select(
        F.concat("workspace", F.lit(f"/{LOG_FOLDER}")).alias("folder")
    )


def match_files_to_workspaces(files: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Join each file to every listed workspace whose log folder contains it, at any depth."""
    candidates = files.withColumn(
        "workspace", F.explode(enclosing_workspaces(F.col("file_path")))
    )
    return skew_join(
        candidates,
        broadcast_if_small(deduplicate_workspaces(workspaces), bounded_by=workspaces),
        "workspace",
    )


def find_script_logs(files: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Select script logs by file name and match them to their workspaces."""
    return match_files_to_workspaces(
        files.filter(is_log_file(F.col("file_path"))), workspaces
    )


def list_script_logs(files: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Return one row per script log: its outermost workspace, matching listing count, size and modification time."""
    outermost_workspace = F.left("file_path", F.min(F.length("workspace")))
    return (
        find_script_logs(
            files.select("file_path", "size_bytes", "modified_at"), workspaces
        )
        .groupBy("file_path", "size_bytes", "modified_at")
        .agg(
            outermost_workspace.alias("workspace"), F.sum("listings").alias("listings")
        )
        .select("file_path", "workspace", "listings", "size_bytes", "modified_at")
    )


def summarize_workspace_errors(
    script_lines: DataFrame, workspaces: DataFrame, rules: RuleSet
) -> DataFrame:
    """Count logs, failing logs and distinct error lines for every listed workspace."""
    error_pos = F.when(rules.is_error(F.col("line")), F.col("pos"))
    files = script_lines.groupBy("file_path").agg(
        F.count_distinct(error_pos).alias("error_lines")
    )
    counts = (
        match_files_to_workspaces(files, workspaces)
        .groupBy("workspace")
        .agg(
            F.count("*").alias("logs"),
            F.count_if(F.col("error_lines") > 0).alias("failing_logs"),
            F.sum("error_lines").alias("error_lines"),
        )
    )
    return (
        deduplicate_workspaces(workspaces)
        .select("workspace")
        .join(counts, "workspace", "left")
        .fillna(0)
        .withColumn("failing_share", F.try_divide("failing_logs", "logs"))
    )


def count_daily_file_errors(files: DataFrame, rules: RuleSet) -> DataFrame:
    """Count error lines and the files containing them, by file modification date and ``description``."""
    return (
        error_lines(split_files_into_lines(files, "modified_at"), rules)
        .groupBy(
            day_of(F.col("modified_at")).alias("day"),
            rules.describe(F.col("line")).alias("description"),
        )
        .agg(
            F.count("*").alias("error_lines"),
            F.count_distinct("file_path").alias("files"),
        )
    )
