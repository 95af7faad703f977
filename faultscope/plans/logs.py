"""Jobs that analyze the line tables of script logs and Spark logs.

Jobs use the site-specific rules in the ``log_rules`` table unless documented as using the built-in rules.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from faultscope.functions.rules import BUILT_IN_RULES
from faultscope.operators import (
    attempt_logs,
    estimates,
    log_links,
    log_structure,
    log_summaries,
    similarity,
    triage,
)
from faultscope.operators.audiences import parse_subscription_settings
from faultscope.operators.log_files import summarize_workspace_errors
from faultscope.sinks.folders import resolve_output_folder
from faultscope.sinks.tables import replace_table
from faultscope.sources.schemas import LINE_TABLES
from faultscope.sources.tables import collect_rules, read_rules, read_table, read_tables


def _read_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.union_log_sources(*read_tables(spark, data_dir, *LINE_TABLES))


def log_triage(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    fold_indicators: bool = False,
    fold_causes: bool = False,
) -> DataFrame:
    """Publish each failing script's first error with the classified last error of its Spark log.

    Uses the built-in rules. The ``fold_*`` options enable case folding so rules with uppercase letters can match.
    """
    rules = BUILT_IN_RULES.folded(indicators=fold_indicators, causes=fold_causes)
    triaged = triage.triage_logs(*read_tables(spark, data_dir, *LINE_TABLES), rules)
    return replace_table(
        triaged, f"{resolve_output_folder(spark, output_dir)}/log_triage"
    )


def script_first_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each failing script's first error and the Spark log active at that line, without reading that log."""
    return triage.get_first_errors(
        read_table(spark, data_dir, "script_lines"), read_rules(spark, data_dir)
    )


def linked_spark_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct Spark logs used by failing scripts, each with its classified last error."""
    spark_errors = triage.get_last_errors(
        read_table(spark, data_dir, "spark_lines"), read_rules(spark, data_dir)
    )
    return triage.get_linked_errors(script_first_errors(spark, data_dir), spark_errors)


def log_error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct error lines in script and Spark logs, using the built-in rules."""
    return triage.error_lines(
        _read_all_lines(spark, data_dir), BUILT_IN_RULES
    ).distinct()


def script_warnings_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find script logs with errors, warnings or suspicious notes, using all built-in indicators case-insensitively."""
    return triage.find_flagged_files(
        read_table(spark, data_dir, "script_lines"), BUILT_IN_RULES.folded()
    )


def spark_error_classes_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each Spark log's last error, using all built-in cause rules case-insensitively."""
    rules = replace(read_rules(spark, data_dir), causes=BUILT_IN_RULES.folded().causes)
    return triage.get_last_errors(
        read_table(spark, data_dir, "spark_lines"), rules
    ).drop("pos")


def error_lines_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every script error with the Spark log that was active when it was logged."""
    return triage.get_errors_with_links(
        read_table(spark, data_dir, "script_lines"), read_rules(spark, data_dir)
    )


def spark_error_before_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest Spark error as of each script failure, since later errors in a shared log may be unrelated."""
    return triage.find_errors_before_failures(
        *read_tables(spark, data_dir, *LINE_TABLES), read_rules(spark, data_dir)
    )


def first_error_context(
    spark: SparkSession, data_dir: str, *, reach: int = 3
) -> DataFrame:
    """Extract the context lines around each script log's first error."""
    script_lines = read_table(spark, data_dir, "script_lines")
    return log_structure.get_first_error_context(
        script_lines, read_rules(spark, data_dir), reach
    )


def script_tracebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tracebacks from script logs, with their exception and innermost frame."""
    return log_structure.extract_tracebacks(read_table(spark, data_dir, "script_lines"))


def spark_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Spark logs into records, merging each stack trace into its parent entry."""
    return log_structure.parse_log_records(read_table(spark, data_dir, "spark_lines"))


def log_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the links from scripts to Spark logs for missing, error-free, shared and unused targets."""
    return log_links.audit_links(
        *read_tables(spark, data_dir, *LINE_TABLES), read_rules(spark, data_dir)
    )


def spark_error_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate of scripts that encounter each type of Spark error."""
    return log_links.compute_error_fatality(
        *read_tables(spark, data_dir, *LINE_TABLES), read_rules(spark, data_dir)
    )


def linked_log_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group script logs that share Spark sessions, directly or transitively, using the built-in rules."""
    return log_links.find_linked_groups(
        read_table(spark, data_dir, "script_lines"), BUILT_IN_RULES
    )


def spark_log_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve Spark log rollover chains to find each session's final error."""
    return log_links.resolve_rollover_chains(
        read_table(spark, data_dir, "spark_lines"), read_rules(spark, data_dir)
    )


def error_template_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of error templates, with their prevalence and when they were seen."""
    return log_summaries.build_template_catalog(
        _read_all_lines(spark, data_dir), read_rules(spark, data_dir)
    )


def approx_frequent_errors(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent error templates across all logs, with approximate counts."""
    return estimates.find_frequent_error_templates(
        _read_all_lines(spark, data_dir), read_rules(spark, data_dir), min_share
    )


def log_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule coverage to find unused rules and rules that never match because they contain uppercase letters."""
    rules = collect_rules(read_table(spark, data_dir, "log_rules"))
    return log_summaries.compute_rule_coverage(_read_all_lines(spark, data_dir), rules)


def failure_causes_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing script logs by task name and cause."""
    script_lines, spark_lines, tasks = read_tables(
        spark, data_dir, *LINE_TABLES, "tasks"
    )
    triaged = triage.triage_logs(script_lines, spark_lines, read_rules(spark, data_dir))
    return log_summaries.count_causes_by_task(triaged, tasks)


def failed_attempt_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed attempt to its log and that log's first error."""
    tables = read_tables(spark, data_dir, "task_events", "tasks", "script_lines")
    return attempt_logs.match_failed_attempt_logs(*tables, read_rules(spark, data_dir))


def log_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failures with no logged error, and logged errors with no failure in the scheduler history."""
    tables = read_tables(spark, data_dir, "script_lines", "task_events", "tasks")
    return log_summaries.reconcile_with_history(*tables, read_rules(spark, data_dir))


def workspace_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count script logs, failing logs and error lines for each configured workspace."""
    return summarize_workspace_errors(
        *read_tables(spark, data_dir, "script_lines", "workspaces"),
        read_rules(spark, data_dir),
    )


def subscription_error_digest(
    spark: SparkSession, data_dir: str, *, top_k: int = 10
) -> DataFrame:
    """List the most common first errors for each subscription's clients and reporting period."""
    script_lines, subscriptions = read_tables(
        spark, data_dir, "script_lines", "subscriptions"
    )
    settings = parse_subscription_settings(subscriptions)
    return log_summaries.build_error_digest(
        script_lines, settings, read_rules(spark, data_dir), top_k
    )


def similar_failing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbor, by error similarity, of each Spark log that contains errors."""
    return similarity.find_nearest_logs(
        read_table(spark, data_dir, "spark_lines"), read_rules(spark, data_dir)
    )


def triage_review_sample(
    spark: SparkSession, data_dir: str, *, per_class: int = 20, seed: int = 0
) -> DataFrame:
    """Sample Spark logs, stratified by error class, for manual review of the rules."""
    spark_lines = read_table(spark, data_dir, "spark_lines")
    return log_summaries.sample_logs_for_review(
        spark_lines, read_rules(spark, data_dir), per_class=per_class, seed=seed
    )
