"""Jobs that process raw log files.

Input comes from the ``log_files`` table, or from the directory tree at ``log_tree`` if set. ``shown_as`` is
the alias for the tree's root used in links and in the workspace list, such as ``S:``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions.paths import normalize_slashes, is_log_file
from faultscope.functions.rules import RuleSet
from faultscope.operators import log_files, triage
from faultscope.operators.joins import broadcast_if_small
from faultscope.sinks.batches import AppendTable
from faultscope.sinks.folders import materialize, resolve_output_folder
from faultscope.sinks.tables import replace_table
from faultscope.sources.log_store import LogStore, LogTable, LogTree
from faultscope.sources.tables import read_rules, read_table


def _open_store(
    spark: SparkSession, data_dir: str, log_tree: str | None, shown_as: str | None
) -> LogStore:
    return (
        LogTree(spark, log_tree, shown_as)
        if log_tree
        else LogTable(read_table(spark, data_dir, "log_files"))
    )


def log_file_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    log_tree: str | None = None,
    shown_as: str | None = None,
) -> DataFrame:
    """Recursively list the script logs in the log folders of all configured workspaces."""
    workspaces = read_table(spark, data_dir, "workspaces")
    store = _open_store(spark, data_dir, log_tree, shown_as)
    files = store.files(log_files.get_log_folders(workspaces)).filter(
        is_log_file(F.col("file_path"))
    )
    return log_files.list_script_logs(store.probed(files), workspaces)


def workspace_log_triage(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    log_tree: str | None = None,
    shown_as: str | None = None,
    roots: tuple[str, ...] | None = None,
    rules: RuleSet | None = None,
) -> DataFrame:
    """Triage all workspace script logs directly from the raw files and publish the results.

    ``roots`` and ``rules`` override the ``workspaces`` and ``log_rules`` tables. Files other than script logs are read
    only if a failing script links to them. Unreadable files are skipped and, with ``log_tree``, recorded in a table.
    """
    rules = rules or read_rules(spark, data_dir)
    if roots is None:
        workspaces = read_table(spark, data_dir, "workspaces")
    else:
        workspaces = spark.createDataFrame(
            [(root,) for root in roots], "root_path string"
        )
    store = _open_store(spark, data_dir, log_tree, shown_as)
    folder = resolve_output_folder(spark, output_dir)

    files = store.files(log_files.get_log_folders(workspaces))
    script_logs = store.read(log_files.find_script_logs(files, workspaces))
    script_errors = triage.get_first_errors(script_logs.lines, rules)
    linked_logs = store.read(
        store.named(script_errors.select(normalize_slashes(F.col("spark_logfile"))))
    )
    if log_tree:
        inaccessible = files.filter("size_bytes IS NULL").select(
            *script_logs.unreadable.columns
        )
        skipped = (
            inaccessible.union(script_logs.unreadable)
            .union(linked_logs.unreadable)
            .distinct()
        )
        replace_table(skipped, f"{folder}/skipped_log_files")
    triaged = triage.join_linked_errors(
        script_errors, triage.get_last_errors(linked_logs.lines, rules)
    )
    return replace_table(triaged, f"{folder}/workspace_log_triage")


def log_file_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    log_tree: str | None = None,
    shown_as: str | None = None,
) -> DataFrame:
    """Incrementally ingest new log files as numbered lines and record the unreadable files.

    Each run appends atomically, so every file is ingested exactly once even after an interruption.
    Files that produced no lines are retried on the next run.
    """
    folder = resolve_output_folder(spark, output_dir)
    landing_table = AppendTable(
        spark,
        f"{folder}/log_lines",
        "file_path string, pos bigint, line string, encoding string",
    )
    store = _open_store(spark, data_dir, log_tree, shown_as)
    files = store.files()
    batch_count = len(landing_table.batches())
    if batch_count:
        new_paths = files.select("file_path").join(
            landing_table.read().filter("pos = 1"), "file_path", "left_anti"
        )
        files = files.join(
            broadcast_if_small(materialize(new_paths)), "file_path", "left_semi"
        )
    read_result = store.read(files)
    replace_table(read_result.unreadable, f"{folder}/unreadable_log_files")
    landing_table.append(read_result.lines, batch_count)
    return landing_table.read()
