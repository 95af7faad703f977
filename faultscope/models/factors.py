"""Failure factors that distinguish unreliable hosts from hosts that run failure-prone tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.functions.states import (
    FAILED,
    RUNNING,
    count_runs_and_failures,
    in_state,
    sum_runs_and_failures,
)
from faultscope.operators.history import get_task_details
from faultscope.sinks.folders import materialize

_CHECKPOINT_INTERVAL = 5


def _refit_factor(kind: str, other_kind: str, prior: int) -> Column:
    """Return the ratio of observed to expected failures per ``kind``, holding the ``other_kind`` factors fixed."""
    window = Window.partitionBy(kind)
    expected_failures = F.sum(F.col("count_runs") * F.col(f"{other_kind}_factor")).over(
        window
    )
    return (prior + F.sum("count_failed").over(window)) / (prior + expected_failures)


def fit_failure_factors(
    events: DataFrame, tasks: DataFrame, iterations: int = 20
) -> DataFrame:
    """Fit ``failures = runs * name factor * host factor`` by alternately updating name and host factors.

    The name factor is the task name's failure rate on a typical host. The host factor is the ratio of
    observed to expected failures on that host, smoothed with a prior of one observed and one expected
    failure to keep hosts with few runs near 1. Events are pre-aggregated to one row per name and host.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    pairs = (
        events.filter(in_state(RUNNING, FAILED))
        .groupBy("task_id")
        .agg(*count_runs_and_failures())
        .join(get_task_details(tasks).dropna(subset=["name", "host"]), "task_id")
        .groupBy("name", "host")
        .agg(*sum_runs_and_failures())
        .filter("count_runs > 0")
        .withColumn("host_factor", F.lit(1.0))
    )
    name_factor = _refit_factor("name", "host", prior=0)
    host_factor = _refit_factor("host", "name", prior=1)
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            pairs = materialize(pairs)
        pairs = pairs.withColumn("name_factor", name_factor).withColumn(
            "host_factor", host_factor
        )

    factor_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(kind).alias("member"),
            F.col(f"{kind}_factor").alias("factor"),
        )
        for kind in ("name", "host")
    ]
    return (
        pairs.select("count_runs", "count_failed", F.inline(F.array(*factor_structs)))
        .groupBy("kind", "member")
        .agg(*sum_runs_and_failures(), F.max("factor").alias("factor"))
    )
