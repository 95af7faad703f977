"""Cluster errors that match no cause rule, and propose a rule pattern for each cluster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.rules import RuleSet
from faultscope.models.templates import (
    extract_literal_segments,
    learn_templates,
    extract_line_shape,
)
from faultscope.operators.joins import skew_join
from faultscope.operators.log_structure import CAUSE_PREFIX
from faultscope.operators.triage import error_lines
from faultscope.sinks.folders import materialize


def _longest_string(texts: Column) -> Column:
    return F.array_max(
        F.transform(texts, lambda text: F.struct(F.length(text), text.alias("text")))
    )["text"]


def _words(text: Column) -> Column:
    return F.array_distinct(F.split(text, r"\P{L}+"))


def cluster_unclassified_errors(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Group unclassified error lines by learned template, returning each cluster's size and an example.

    ``proposed_pattern`` is the template's longest literal segment, so it matches every line in the cluster. It is
    lowercased as cause rules require. ``other_lines`` counts the error lines outside the cluster that also
    contain the pattern as whole words; a lower count means less risk of false positives.
    """
    line = F.col("line")
    # Strip the cause prefix so an exception clusters the same way whether it is thrown directly or chained.
    shape = extract_line_shape(F.regexp_replace(line, rf"\A{CAUSE_PREFIX}", ""))
    errors = materialize(
        error_lines(lines, rules)
        .distinct()
        .withColumns({"shape": shape, "is_explained": rules.cause(line).isNotNull()})
    )
    shapes = materialize(
        learn_templates(errors.groupBy("shape").agg(F.count("*").alias("lines")))
    )
    pattern = F.lower(
        _longest_string(
            F.transform(
                extract_literal_segments(F.col("template")),
                lambda segment: F.trim(segment),
            )
        )
    )
    clusters = materialize(
        skew_join(errors.filter("NOT is_explained"), shapes, "shape")
        .groupBy("template")
        .agg(
            F.count("*").alias("error_lines"),
            F.count_distinct("file_path").alias("files"),
            F.min(line).alias("example"),
            pattern.alias("proposed_pattern"),
        )
    )

    # Use each pattern's longest word as the join key, so it is only tested against shapes containing that word.
    patterns = clusters.select(
        "proposed_pattern",
        _longest_string(_words(F.col("proposed_pattern"))).alias("word"),
    ).distinct()
    shape_words = shapes.select(F.lower("shape").alias("wording"), "lines")
    shape_words = shape_words.withColumn("word", F.explode(_words(F.col("wording"))))
    match_counts = (
        skew_join(shape_words, patterns, "word")
        .filter(F.col("wording").contains(F.col("proposed_pattern")))
        .groupBy("proposed_pattern")
        .agg(F.sum("lines").alias("matched_lines"))
    )
    other_lines = F.greatest(F.col("matched_lines") - F.col("error_lines"), F.lit(0))
    return clusters.join(match_counts, "proposed_pattern", "left").select(
        F.xxhash64("template").alias("cluster_id"),
        *clusters.columns,
        other_lines.alias("other_lines"),
    )
