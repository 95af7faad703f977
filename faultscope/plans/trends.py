"""Jobs that analyze failure trends over time, failure hotspots and common causes."""

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import estimates, incidents, patterns, rates, trends
from faultscope.sinks.folders import resolve_output_folder
from faultscope.sinks.tables import replace_table
from faultscope.sources.tables import read_history, read_tables


def report_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the rolling three-month ranking of task names for every month, with each name's prior-month rank."""
    rankings = trends.compute_rolling_rankings(read_history(spark, data_dir))
    return replace_table(
        rankings, f"{resolve_output_folder(spark, output_dir)}/report_backfill"
    )


def failure_rate_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: tuple[str, ...] = ("client_id", "host", "name"),
) -> DataFrame:
    """Compute a failure rate rollup over ``keys``, including subtotals and the grand total."""
    return rates.failure_rate_rollup(read_history(spark, data_dir), keys)


def failure_rate_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find task names whose failure rate rose month over month, and score the significance of each increase."""
    return trends.find_rate_regressions(read_history(spark, data_dir))


def rolling_host_failure_rates(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Compute each host's failure rate over a trailing window, as a daily time series without gaps."""
    return trends.compute_trailing_host_rates(
        *read_tables(spark, data_dir, "task_events", "tasks"), days
    )


def client_failure_pareto(
    spark: SparkSession, data_dir: str, *, share: float = 0.8
) -> DataFrame:
    """List the top task names that together account for ``share`` of each client's failures."""
    return patterns.compute_failure_pareto(read_history(spark, data_dir), share)


def risky_trait_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of name, host, client and parameters with at least twice the baseline failure rate."""
    return patterns.find_risky_traits(read_history(spark, data_dir))


def cofailing_task_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of task names that fail in the same executions."""
    return patterns.find_cofailing_pairs(read_history(spark, data_dir))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures into incidents across hosts and executions, so that each outage is counted once."""
    return incidents.find_incidents(
        *read_tables(spark, data_dir, "task_events", "task_parameters", "tasks")
    )


def approx_failing_tasks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate each client's distinct task counts, per month and overall."""
    path = f"{resolve_output_folder(spark, output_dir)}/monthly_task_sketches"
    monthly_sketches = replace_table(
        estimates.monthly_task_sketches(read_history(spark, data_dir)), path
    )
    return estimates.estimate_distinct_tasks(
        monthly_sketches.unionByName(
            estimates.merge_monthly_sketches(monthly_sketches, "all")
        )
    )
