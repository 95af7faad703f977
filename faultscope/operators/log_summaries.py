"""Summarize log collections by template, rule, task and audience."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from faultscope.functions.lines import mask_digits
from faultscope.functions.paths import (
    LOG_SUFFIX,
    extract_client_folder,
    extract_task_label,
)
from faultscope.functions.rules import RuleSet
from faultscope.functions.states import FAILED, in_state
from faultscope.operators.audiences import match_audience_clients, join_to_audiences
from faultscope.operators.history import select_task_attribute
from faultscope.operators.joins import skew_join
from faultscope.operators.ordered import top_per_group
from faultscope.operators.triage import (
    error_lines,
    get_file_outcomes,
    first_lines,
    get_last_errors,
    get_start_times,
    get_timestamped_errors,
)
from faultscope.sinks.folders import materialize


def build_template_catalog(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return line and file counts, first and last seen times, and an example per ``source`` and error template."""
    per_file = (
        get_timestamped_errors(lines, rules, ["source", "file_path"])
        .groupBy("source", mask_digits(F.col("line")).alias("template"), "file_path")
        .agg(
            F.count("*").alias("error_lines"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
            F.min("line").alias("example"),
        )
    )
    return per_file.groupBy("source", "template").agg(
        F.sum("error_lines").alias("error_lines"),
        F.count("*").alias("files"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example"),
    )


def compute_rule_coverage(lines: DataFrame, rules: Sequence[Row]) -> DataFrame:
    """For each row of the rule table, count its matches as written and the lines it would match ignoring case.

    A rule with ``folded_lines`` but no ``matched_lines`` fails to match only because of a case mismatch.
    """
    records = [
        rule.asDict()
        | {"folded": rule.pattern.lower(), "is_ascii": rule.pattern.isascii()}
        for rule in rules
    ]
    rule_schema = "struct<rule_id: bigint, kind: string, pattern: string, folded: string, is_ascii: boolean>"
    exploded_rules = F.inline(
        F.from_json(F.lit(json.dumps(records)), f"array<{rule_schema}>")
    )

    lower_line = F.col("lowered")
    is_match = (
        F.when(F.col("kind") == "false_alarm", F.col("line"))
        .otherwise(lower_line)
        .contains(F.col("pattern"))
    )
    counts = (
        lines.withColumn("lowered", F.lower("line"))
        .select("*", exploded_rules)
        .withColumns(
            {
                "as_written": is_match,
                "in_any_case": lower_line.contains(F.col("folded")),
            }
        )
        # An ASCII pattern that matches as written also matches case-insensitively, so one search can rule out both.
        .filter("in_any_case OR (NOT is_ascii AND as_written)")
        .select("rule_id", "source", "file_path", "pos", "as_written", "in_any_case")
        .distinct()
        .groupBy("rule_id", "source", "file_path")
        .agg(
            F.count_if("as_written").alias("matched_lines"),
            F.count_if("in_any_case").alias("folded_lines"),
        )
        .groupBy("rule_id")
        .agg(
            F.sum("matched_lines").alias("matched_lines"),
            F.count_if(F.col("matched_lines") > 0).alias("matched_files"),
            F.sum("folded_lines").alias("folded_lines"),
        )
    )
    all_rules = (
        lines.sparkSession.range(1).select(exploded_rules).drop("folded", "is_ascii")
    )
    return all_rules.join(counts, "rule_id", "left").fillna(0)


def count_causes_by_task(triage: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count the failing script ``logs`` in the triage results by task name and cause."""
    path = F.col("script_file_path")
    cause = F.when(F.col("spark_logfile").isNull(), "No link").otherwise(
        F.coalesce("spark_error_description", F.lit("No Spark error"))
    )
    task_logs = triage.filter(path.endswith(LOG_SUFFIX))
    per_label = task_logs.groupBy(
        extract_task_label(path).alias("label"), cause.alias("cause")
    ).count()
    task_names = (
        tasks.select(F.col("task_id").alias("label"), "name").dropna().distinct()
    )
    return (
        skew_join(task_names, per_label, "label")
        .groupBy("name", "cause")
        .agg(F.sum("count").alias("logs"))
    )


def reconcile_with_history(
    script_lines: DataFrame, events: DataFrame, tasks: DataFrame, rules: RuleSet
) -> DataFrame:
    """For each task label with logs, check whether the logs and the scheduler agree on its failure status."""
    log_counts = (
        get_file_outcomes(script_lines, rules)
        .groupBy(extract_task_label(F.col("file_path")).alias("label"))
        .agg(F.count("*").alias("logs"), F.count_if("is_failing").alias("failing_logs"))
    )
    per_task = (
        events.filter(in_state(FAILED))
        .groupBy("task_id")
        .agg(F.count_distinct("event_id").alias("failures"))
    )
    scheduler_failures = (
        select_task_attribute(tasks, "task_name")
        .join(per_task, "task_id", "left")
        .groupBy(F.col("task_name").alias("label"))
        .agg(F.coalesce(F.sum("failures"), F.lit(0)).alias("failures"))
    )
    has_failures = F.col("failures") > 0
    has_errors = F.col("failing_logs") > 0
    verdict = (
        F.when(F.col("failures").isNull(), "unknown_task")
        .when(has_failures & ~has_errors, "silent_failure")
        .when(has_errors & ~has_failures, "unreported_error")
        .otherwise("agree")
    )
    return (
        log_counts.join(scheduler_failures, "label", "left")
        .withColumn("verdict", verdict)
        .fillna(0)
    )


def build_error_digest(
    script_lines: DataFrame, settings: DataFrame, rules: RuleSet, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` first-error templates in the logs for each subscription's clients and period.

    A log's client is extracted from its path, and its start time is its first timestamp.
    """
    failing_logs = materialize(
        first_lines(error_lines(script_lines, rules))
        .join(get_start_times(script_lines), "file_path")
        .select(
            extract_client_folder(F.col("file_path")).alias("client_id"),
            "started_at",
            mask_digits(F.col("line")).alias("template"),
        )
        .dropna()
    )
    audience_clients = match_audience_clients(
        settings, failing_logs.select("client_id").distinct()
    )
    counts = (
        join_to_audiences(failing_logs, audience_clients, F.col("started_at"))
        .groupBy("subscription_id", "template")
        .agg(F.count("*").alias("logs"))
    )
    ranked = top_per_group(
        counts, ["subscription_id"], [F.desc("logs"), "template"], top_k
    )
    return ranked.select("subscription_id", "rank", "template", "logs")


def sample_logs_for_review(
    spark_lines: DataFrame, rules: RuleSet, *, per_class: int = 20, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of up to ``per_class`` Spark logs per last-error description, with class sizes.

    Files are ranked by a seeded hash of their path, so sampling is uniform per class and independent of row order.
    """
    errors = materialize(get_last_errors(spark_lines, rules))
    sampled = top_per_group(
        errors,
        ["description"],
        [F.xxhash64(F.lit(seed), "file_path"), "file_path"],
        per_class,
    )
    class_sizes = errors.groupBy("description").agg(F.count("*").alias("class_logs"))
    return sampled.join(class_sizes, "description").select(
        "file_path", "description", "message", "class_logs"
    )
