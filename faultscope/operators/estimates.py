"""Approximate aggregations using bounded-size sketches that are built per partition and then merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.lines import mask_digits
from faultscope.functions.rules import RuleSet
from faultscope.functions.states import PENDING, RUNNING
from faultscope.functions.times import format_month, start_of_month
from faultscope.operators.history import History, select_task_attribute
from faultscope.operators.joins import salted_join
from faultscope.operators.timelines import get_state_transitions
from faultscope.operators.triage import error_lines

# 2 ** 15 registers give a standard error of 0.6% and use at most 32 KB.
_SKETCH_BITS = 15
# The count error, as a fraction of all lines, is at most 3.5 divided by this value (under 0.1%).
_TRACKED_TEMPLATES = 4096
# Sketches are first merged into this many groups, so no single Spark task merges those of every input partition.
_MERGE_GROUPS = 512


def monthly_task_sketches(history: History) -> DataFrame:
    """Build HyperLogLog sketches of the task ids that ran and of those that failed, per client and month."""

    def build_sketch(count_col: str) -> Column:
        return F.hll_sketch_agg(
            F.when(F.col(count_col) > 0, F.col("task_id")), _SKETCH_BITS
        )

    return (
        history.run_counts(month=start_of_month(F.col("ts")))
        .filter(F.col("month").isNotNull())
        .groupBy("client_id", format_month(F.col("month")).alias("yearmo"))
        .agg(
            build_sketch("count_runs").alias("run_sketch"),
            build_sketch("count_failed").alias("failed_sketch"),
        )
    )


def merge_monthly_sketches(
    sketches: DataFrame,
    label: str,
    start_month: str | None = None,
    end_month: str | None = None,
) -> DataFrame:
    """Merge each client's sketches from ``start_month`` through ``end_month``, setting ``yearmo`` to ``label``."""
    yearmo = F.col("yearmo")
    return (
        sketches.filter(yearmo.between(start_month or yearmo, end_month or yearmo))
        .groupBy("client_id", F.lit(label).alias("yearmo"))
        .agg(
            *(
                F.hll_union_agg(name).alias(name)
                for name in ("run_sketch", "failed_sketch")
            )
        )
    )


def estimate_distinct_tasks(sketches: DataFrame) -> DataFrame:
    """Estimate distinct task counts from the run and failure sketches."""
    return sketches.select(
        "client_id",
        "yearmo",
        F.hll_sketch_estimate("run_sketch").alias("tasks_run"),
        F.hll_sketch_estimate("failed_sketch").alias("tasks_failed"),
    )


def estimate_queue_wait_quantiles(
    events: DataFrame, tasks: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate queue wait quantiles per host from direct PENDING to RUNNING transitions."""
    waits = get_state_transitions(events).filter(
        (F.col("from_state") == PENDING) & (F.col("to_state") == RUNNING)
    )
    waits = waits.select("task_id", "seconds")
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    estimates = F.percentile_approx(
        "seconds", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        salted_join(waits, select_task_attribute(tasks, "host"), "task_id", like=events)
        .groupBy("host")
        .agg(
            F.count("*").alias("waits"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles))
        )
    )


def find_frequent_error_templates(
    lines: DataFrame, rules: RuleSet, min_share: float = 0.01
) -> DataFrame:
    """Find templates that account for at least ``min_share`` of error lines, in one pass without shuffling lines.

    The threshold is set 25% below ``min_share`` so that underestimated counts don't cause false negatives.
    """
    threshold = 0.75 * min_share
    max_items_tracked = F.lit(max(_TRACKED_TEMPLATES, int(40 / min_share)))
    sketch = F.call_function(
        "approx_top_k_accumulate", mask_digits(F.col("line")), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_templates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / threshold))
    )
    return (
        error_lines(lines, rules)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("lines"))
        # Group by a constant: a global aggregation fails on empty partitions, which have no sketches to merge.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("lines").alias("total_lines"))
        .select(
            F.inline(top_templates).alias("template", "estimated_lines"), "total_lines"
        )
        .filter(F.col("estimated_lines") >= threshold * F.col("total_lines"))
    )
