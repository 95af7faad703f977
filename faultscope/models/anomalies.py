"""Detect anomalous script logs by comparing them with other logs for the same task name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.paths import extract_task_label
from faultscope.models.templates import learn_templates, extract_line_shape
from faultscope.operators.joins import skew_join
from faultscope.sinks.folders import materialize

# Smoothing pseudo-count: the global prior has the same weight as this many of a task's own logs.
_PRIOR_LOGS = 10
# A message is expected for a task if it appears in the task's other logs with at least this probability.
_EXPECTED_PROBABILITY = 0.95
# Floor on the standard deviation of ln(length), so differences within about 10% are never significant.
_MIN_LENGTH_SPREAD = 0.1
# A logger belongs to the module of the same name if at least this share of the logs it writes to are that module's.
_MIN_OWNERSHIP_SHARE = 0.8


def _smoothed_mean(
    peer_sum: Column, peer_count: Column, global_mean: Column | float
) -> Column:
    """Compute the mean over a task's other logs, shrunk towards the global mean for small samples."""
    return (peer_sum + _PRIOR_LOGS * global_mean) / (peer_count + _PRIOR_LOGS)


def _aggregate_by_shape(script_lines: DataFrame) -> DataFrame:
    """Compute the count of ``lines``, first ``pos`` and ``last_pos`` per file and ``shape``."""
    return script_lines.groupBy(
        "file_path", extract_line_shape(F.col("line")).alias("shape")
    ).agg(
        F.count_distinct("pos").alias("lines"),
        F.min("pos").alias("pos"),
        F.max("pos").alias("last_pos"),
    )


def _aggregate_by_template(shapes: DataFrame) -> DataFrame:
    """Roll up the per-shape aggregates by file and learned ``template``."""
    templates = materialize(learn_templates(shapes.select("shape").distinct()))
    return (
        skew_join(shapes, templates, "shape")
        .groupBy("file_path", "template")
        .agg(
            F.sum("lines").alias("lines"),
            F.min("pos").alias("pos"),
            F.max("last_pos").alias("last_pos"),
        )
    )


def _find_foreign_modules(shapes: DataFrame) -> DataFrame:
    """Return one ``foreign_module`` for each file with ``time|logger|level|text`` lines from another module."""
    logger = F.regexp_extract("shape", r"\A[^|]*\|([^|]+)\|", 1).alias("logger")
    is_own_module = F.col("logger") == F.substring_index(
        extract_task_label(F.col("file_path")), ".", 1
    )
    file_loggers = shapes.select("file_path", logger).distinct()
    module_loggers = (
        file_loggers.groupBy("logger")
        .agg(F.avg(is_own_module.cast("int")).alias("share"))
        .filter(F.col("share") >= _MIN_OWNERSHIP_SHARE)
    )
    foreign_loggers = skew_join(
        file_loggers.filter(~is_own_module), module_loggers, "logger"
    )
    return foreign_loggers.groupBy("file_path").agg(
        F.min("logger").alias("foreign_module")
    )


def _summarise_files(messages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each file's ``end`` position, ``lines``, ``size`` (ln of lines), task ``name`` and its hash, ``kind``."""
    task_names = tasks.groupBy(F.col("task_id").alias("label")).agg(
        F.min("name").alias("name")
    )
    files = messages.groupBy("file_path").agg(
        F.sum("lines").alias("lines"), F.max("last_pos").alias("end")
    )
    joined = skew_join(
        files.withColumn("label", extract_task_label(F.col("file_path"))),
        task_names,
        "label",
        "left",
    )
    return joined.withColumns(
        {"size": F.log("lines"), "kind": F.xxhash64("name")}
    ).drop("label")


def _estimate_template_probabilities(
    messages: DataFrame, kind_stats: DataFrame, total_logs: int
) -> DataFrame:
    """Estimate ``chance``, the smoothed leave-one-out probability that a log of a ``kind`` contains a ``template``."""
    template_counts = messages.groupBy("kind", "template").agg(
        F.count("*").alias("holders")
    )
    global_rates = template_counts.groupBy("template").agg(
        ((F.sum("holders") - 0.5) / total_logs).alias("overall")
    )
    probability = _smoothed_mean(
        F.col("holders") - 1, F.col("logs") - 1, F.col("overall")
    )
    return (
        template_counts.transform(skew_join, global_rates, "template")
        .transform(skew_join, kind_stats, "kind")
        .select("kind", "template", probability.alias("chance"))
    )


def _score_repeats_and_endings(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each file's ``repeat_score`` and ``ending_chance`` relative to other logs with the same messages."""
    file_messages = skew_join(
        messages, files.selectExpr("file_path", "lines AS length", "end"), "file_path"
    )
    line_share = F.col("lines") / F.col("length")
    is_last = (F.col("last_pos") == F.col("end")).cast("int")
    template_stats = file_messages.groupBy("template").agg(
        (F.count("*") - 1).alias("others"),
        F.sum(line_share).alias("shares"),
        F.sum(is_last).alias("endings"),
    )
    observed = F.col("lines")
    expected = (
        (F.col("shares") - line_share + 1) / (F.col("others") + 1) * F.col("length")
    )
    poisson_llr = F.when(
        observed > expected,
        observed * F.log(observed / expected) - (observed - expected),
    ).otherwise(0)
    ending_probability = F.when(
        is_last == 1, (F.col("endings") - 0.5) / (F.col("others") + 1)
    )
    return (
        skew_join(file_messages, template_stats, "template")
        .groupBy("file_path")
        .agg(
            F.max(poisson_llr).alias("repeat_score"),
            F.max(ending_probability).alias("ending_chance"),
        )
    )


def score_log_anomalies(
    script_lines: DataFrame,
    tasks: DataFrame,
    *,
    max_chance: float = 0.002,
    max_length_score: float = 4.0,
    max_repeat_score: float = 15.0,
    max_ending_chance: float = 0.004,
) -> DataFrame:
    """Score each script log against other logs with the same task name, without using error rules.

    ``score`` is the negative log probability of the log's least likely message, ``rarest_template``.
    ``length_score`` is the z-score of ln(line count), and ``missing_messages`` counts the messages that are
    absent from this log but present in nearly all its peers. ``repeat_score`` is the Poisson log-likelihood ratio
    of its most overrepresented message. ``ending_chance`` is the fraction of logs containing its last message that
    also end with it. ``foreign_module`` names another module whose lines appear in the log. ``reason`` is the first
    of these checks to flag the log. Each log is excluded from its own baseline, and logs of unknown tasks are
    compared with each other.
    """
    shapes = materialize(_aggregate_by_shape(script_lines))
    messages = materialize(_aggregate_by_template(shapes))
    files = materialize(_summarise_files(messages, tasks))
    size = F.col("size")
    signals = _score_repeats_and_endings(messages, files).join(
        _find_foreign_modules(shapes), "file_path", "left"
    )
    messages = skew_join(messages, files.select("file_path", "kind"), "file_path")
    total_logs, mean_size, mean_square = (
        files.agg(F.count("*"), F.avg(size), F.avg(size * size)).fillna(0).first()
    )
    kind_stats = files.groupBy("kind").agg(
        F.count("*").alias("logs"),
        F.sum(size).alias("sizes"),
        F.sum(size**2).alias("squares"),
    )

    template_probs = materialize(
        _estimate_template_probabilities(messages, kind_stats, total_logs)
    )
    expected_count = F.count_if(F.col("chance") >= _EXPECTED_PROBABILITY)
    kind_stats = kind_stats.join(
        template_probs.groupBy("kind").agg(expected_count.alias("expected")), "kind"
    )
    message_stats = (
        skew_join(messages, template_probs, ["kind", "template"])
        .groupBy("file_path")
        .agg(
            F.min(F.struct("chance", "pos", "template")).alias("rarest"),
            F.count("*").alias("messages"),
            expected_count.alias("present"),
        )
    )

    expected_size = _smoothed_mean(F.col("sizes") - size, F.col("logs") - 1, mean_size)
    variance = (
        _smoothed_mean(F.col("squares") - size**2, F.col("logs") - 1, mean_square)
        - expected_size**2
    )
    length_score = (size - expected_size) / F.sqrt(
        F.greatest(variance, F.lit(_MIN_LENGTH_SPREAD**2))
    )
    missing_count = F.col("expected") - F.col("present")
    # Bonferroni correction: a log with more messages is more likely to contain a rare one by chance.
    reason = (
        F.when(F.col("rarest.chance") * F.col("messages") <= max_chance, "rare_message")
        .when(F.abs(length_score) >= max_length_score, "unusual_length")
        .when(missing_count > 0, "missing_message")
        .when(F.col("repeat_score") >= max_repeat_score, "repeated_message")
        .when(F.col("ending_chance") <= max_ending_chance, "sudden_end")
        .when(F.col("foreign_module").isNotNull(), "foreign_module")
    )
    return skew_join(
        files.join(message_stats, "file_path").join(signals, "file_path"),
        kind_stats,
        "kind",
    ).select(
        "file_path",
        "name",
        "lines",
        (-F.log("rarest.chance")).alias("score"),
        F.col("rarest.pos").alias("rarest_pos"),
        F.col("rarest.template").alias("rarest_template"),
        length_score.alias("length_score"),
        missing_count.alias("missing_messages"),
        "repeat_score",
        "ending_chance",
        "foreign_module",
        reason.isNotNull().alias("is_unusual"),
        reason.alias("reason"),
    )
