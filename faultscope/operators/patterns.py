"""Failure patterns: Pareto analysis, high-risk trait combinations and co-failing task names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultscope.functions.states import FAILED, failure_rate, sum_runs_and_failures
from faultscope.operators.history import SIGNATURE_PARAMETER, History
from faultscope.operators.joins import skew_join
from faultscope.operators.rates import MIN_RUNS
from faultscope.session import get_shuffle_partitions
from faultscope.sinks.folders import materialize

_TRAIT_COLUMNS = ("name", "host", "client_id")


def compute_failure_pareto(history: History, share: float = 0.8) -> DataFrame:
    """Return each client's top task names by failure count, until their cumulative share reaches ``share``."""
    client_window = Window.partitionBy("client_id")
    rank_window = client_window.orderBy(F.desc("count_failed"), "name")
    failure_count = F.col("count_failed")
    return (
        history.run_counts(states=[FAILED])
        .groupBy("client_id", "name")
        .agg(F.sum(failure_count).alias("count_failed"))
        .withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "so_far": F.sum(failure_count).over(rank_window),
                "total": F.sum(failure_count).over(client_window),
            }
        )
        .filter((F.col("so_far") - failure_count) / F.col("total") < share)
        .select(
            "client_id",
            "rank",
            "name",
            failure_count,
            (F.col("so_far") / F.col("total")).alias("cumulative_share"),
        )
    )


def _explode_task_traits(counts: DataFrame, parameters: DataFrame) -> DataFrame:
    """Return one row per ``trait`` of each task in ``counts``, with the task's run and failure counts."""
    task_count_columns = ["task_id", "count_runs", "count_failed"]
    attribute_traits = F.array(
        *(F.concat(F.lit(f"{column}="), column) for column in _TRAIT_COLUMNS)
    )
    parameter_traits = (
        parameters.filter(F.col("name") != SIGNATURE_PARAMETER)
        .select(
            "task_id", F.concat(F.lit("p."), "name", F.lit("="), "value").alias("trait")
        )
        .transform(skew_join, counts.select(*task_count_columns), "task_id")
    )
    return (
        counts.select(*task_count_columns, F.explode(attribute_traits).alias("trait"))
        .unionByName(parameter_traits)
        .dropna()
    )


def find_risky_traits(
    history: History,
    *,
    max_traits: int = 3,
    min_runs: int = MIN_RUNS,
    one_run_in: int = 1000,
    factor: float = 2.0,
) -> DataFrame:
    """Find combinations of task traits whose failure rate is at least ``factor`` times the overall rate.

    A trait is a task's name, host, client or the value of one of its parameters. A combination's minimum
    support is ``min_runs`` runs and ``1 / one_run_in`` of all runs. It can't have more runs than any of
    its traits, nor a rate above the highest among its tasks, so traits that miss either threshold are
    pruned before combinations are generated.
    """
    counts = materialize(
        history.run_counts().select(
            "task_id", "count_runs", "count_failed", *_TRAIT_COLUMNS
        )
    )
    total_runs, total_failures = counts.agg(*sum_runs_and_failures()).fillna(0).first()
    has_min_support = (F.col("count_runs") >= min_runs) & (
        F.col("count_runs") * one_run_in >= total_runs
    )
    rate_threshold = factor * (total_failures / max(total_runs, 1))
    has_risky_task = F.bool_or(
        F.coalesce(failure_rate() >= rate_threshold, F.lit(True))
    ).alias("has_risky_task")

    # At worst, duplicate parameter rows let a rare trait survive pruning; traits are deduplicated per task below.
    traits = _explode_task_traits(counts, history.parameters)
    per_trait = traits.groupBy("trait").agg(*sum_runs_and_failures(), has_risky_task)
    candidate_traits = per_trait.filter(
        has_min_support & F.col("has_risky_task")
    ).select("trait")
    combinations = (
        skew_join(traits, materialize(candidate_traits), "trait")
        .groupBy("task_id", "count_runs", "count_failed")
        .agg(F.sort_array(F.collect_set("trait")).alias("remaining"))
    )
    trait_columns = [f"trait_{number}" for number in range(1, max_traits + 1)]
    for column in trait_columns:
        # After the first trait, an empty string means "no further trait" and ends the combination.
        choices = (
            F.col("remaining")
            if column == trait_columns[0]
            else F.array_append("remaining", "")
        )
        combinations = combinations.select(
            "*", F.posexplode(choices).alias("place", column)
        )
        remaining_traits = F.slice("remaining", F.col("place") + 2, F.size("remaining"))
        combinations = combinations.withColumn("remaining", remaining_traits).drop(
            "place"
        )
        if column == trait_columns[0]:
            # Pre-aggregate rows that expand identically, and spread tasks with many traits across partitions.
            repartitioned = combinations.repartition(
                get_shuffle_partitions(counts.sparkSession), column, "remaining"
            )
            combinations = repartitioned.groupBy(column, "remaining").agg(
                *sum_runs_and_failures()
            )
    return (
        combinations.groupBy(*trait_columns)
        .agg(*sum_runs_and_failures())
        .select(*trait_columns, "count_runs", failure_rate())
        .filter(has_min_support & (F.col("failure_rate") >= rate_threshold))
    )


def find_cofailing_pairs(history: History) -> DataFrame:
    """Find pairs of task names that failed together in at least two executions, with their ``lift``.

    Executions are ordered by width (the number of names that failed in them), and each name's widest
    is excluded from the self-join. Two names that share two executions still match in one that neither
    excludes, so an execution in which everything failed is never expanded into pairs. Of the two
    excluded executions only the narrower can be shared, which a single lookup checks.
    """
    failures = materialize(
        history.run_counts(states=[FAILED]).select("signature", "name").distinct()
    )
    widths = failures.groupBy("signature").agg(F.count("*").alias("width"))
    failures = materialize(
        skew_join(failures, widths, "signature").select(
            "name", F.struct("width", "signature").alias("execution")
        )
    )
    name_stats = failures.groupBy("name").agg(
        F.count("*").alias("signatures"), F.max("execution").alias("widest")
    )
    candidate_failures = skew_join(
        failures.filter("execution.width > 1"), name_stats, "name"
    ).filter("execution < widest")

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("name", "signatures", "widest")}
        )

    execution_names = candidate_failures.select("execution.signature", "name")
    pairs = (
        skew_join(
            add_suffix(execution_names, "a"),
            add_suffix(execution_names, "b"),
            "signature",
        )
        .filter("name_a < name_b")
        .groupBy("name_a", "name_b")
        .agg(F.count("*").alias("met"))
    )
    pairs = skew_join(
        skew_join(pairs, add_suffix(name_stats, "a"), "name_a"),
        add_suffix(name_stats, "b"),
        "name_b",
    ).withColumns(
        {
            "execution": F.least("widest_a", "widest_b"),
            "name": F.when(
                F.col("widest_a") < F.col("widest_b"), F.col("name_b")
            ).otherwise(F.col("name_a")),
        }
    )
    execution_count = widths.agg(F.count("*")).scalar().cast("double")
    lift = (
        F.col("together")
        * execution_count
        / (F.col("signatures_a").cast("double") * F.col("signatures_b"))
    )
    return (
        skew_join(
            pairs, failures.withColumn("also", F.lit(1)), ["name", "execution"], "left"
        )
        .withColumn("together", F.col("met") + F.coalesce("also", F.lit(0)))
        .filter("together >= 2")
        .select(
            "name_a",
            "name_b",
            "together",
            "signatures_a",
            "signatures_b",
            lift.alias("lift"),
        )
    )
