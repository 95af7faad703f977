"""Mine message templates from log lines by separating variable words from literal text.

Lines are first normalized to shapes by masking their numbers. The remaining steps run once per
distinct shape:

1. A position where many distinct words occur in the same context is a slot. Words seen in a slot are
   treated as variables, such as table and column names.
2. Shapes that differ only in variable words form a family. Variable words are learned from all messages,
   so this also groups messages that are too rare for their own slots to be detected.
3. A position where every shape in a family has the same word is restored to literal text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.lines import LINK_MARKER
from faultscope.operators.joins import skew_join
from faultscope.sinks.folders import materialize

WILDCARD = "<*>"

# Replaces each number in a shape. It is unambiguous because no other digits remain after masking.
_NUMBER_PLACEHOLDER = "0"
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
# Absolute paths, words containing digits (such as ids) and variable-length lists are always treated as variables.
# A path continues past a space if the next word also has a slash, and a link's path extends to the end of the line.
_PATH_PATTERN = rf"(?<={LINK_MARKER[:-1]}).++|(?<!\S)(?:[A-Za-z]:)?[\\/]\S++(?: [^\s\\/:]++[\\/]\S*+)*+"
_WORD_WITH_NUMBER_PATTERN = (
    rf"(?<!{_WORD_CHAR_PATTERN})[\p{{L}}_]*+{_NUMBER_PLACEHOLDER}{_WORD_CHAR_PATTERN}*+"
)
_LIST_PATTERN = r"(?<![\p{L}\p{N}_.])[\p{L}\p{N}_.]++(?:, [\p{L}\p{N}_.]++){2,}+"
_CONTEXT_OFFSETS = (-2, -1, 1, 2)


def extract_line_shape(line: Column) -> Column:
    """Replace each number in the line with a placeholder."""
    return F.regexp_replace(line, "[0-9]+", _NUMBER_PLACEHOLDER)


def _tokenize_shapes(shapes: DataFrame) -> DataFrame:
    """Tokenize each shape into ``words`` and ``gaps``, the separators before, between and after them."""
    text = F.regexp_replace(
        "shape",
        f"{_PATH_PATTERN}|{_LIST_PATTERN}|{_WORD_WITH_NUMBER_PATTERN}",
        _NUMBER_PLACEHOLDER,
    )
    words = F.regexp_extract_all(text, F.lit(f"{_WORD_CHAR_PATTERN}+"), 0)
    separators = F.split(text, f"{_WORD_CHAR_PATTERN}+")
    return shapes.withColumns(
        {"shape_id": F.xxhash64("shape"), "words": words, "gaps": separators}
    )


def _explode_words(tokenized: DataFrame) -> DataFrame:
    return tokenized.select("*", F.posexplode("words").alias("place", "word"))


def _find_variable_words(tokenized: DataFrame, min_distinct_words: int) -> DataFrame:
    """Return each distinct ``word`` that occurs in a slot."""
    neighbours = [
        F.get("words", F.col("place") + offset) for offset in _CONTEXT_OFFSETS
    ]
    context_words = (
        _explode_words(tokenized.withColumn("layout", F.xxhash64("gaps")))
        .filter(F.col("word") != _NUMBER_PLACEHOLDER)
        .select(F.xxhash64("layout", "place", *neighbours).alias("context"), "word")
        .distinct()
    )
    slots = (
        context_words.groupBy("context")
        .count()
        .filter(F.col("count") >= min_distinct_words)
    )
    return skew_join(context_words, slots, "context").select("word").distinct()


def _with_family_key(tokenized: DataFrame, variable_words: DataFrame) -> DataFrame:
    """Add a ``family`` key shared by shapes that differ only in ``variable_words``."""
    occurrences = skew_join(
        _explode_words(tokenized).select("shape_id", "word"), variable_words, "word"
    )
    shape_variables = occurrences.groupBy("shape_id").agg(
        F.collect_set("word").alias("values")
    )
    masked_words = F.transform(
        "words",
        lambda word: F.when(
            F.array_contains("values", word), _NUMBER_PLACEHOLDER
        ).otherwise(word),
    )
    return (
        tokenized.join(shape_variables, "shape_id", "left")
        .withColumn("family", F.xxhash64("gaps", masked_words))
        .drop("values")
    )


def _find_consensus_words(family_shapes: DataFrame) -> DataFrame:
    """Return an ``agreed`` array per ``family``: the common word at each position, or a wildcard where it varies."""
    is_literal = (F.min("word") == F.max("word")) & (
        F.min("word") != _NUMBER_PLACEHOLDER
    )
    return (
        _explode_words(family_shapes)
        .groupBy("family", "place")
        .agg(F.when(is_literal, F.min("word")).otherwise(WILDCARD).alias("word"))
        .groupBy("family")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "agreed"
            )
        )
    )


def learn_templates(shapes: DataFrame, min_distinct_words: int = 4) -> DataFrame:
    """Add the ``template`` for each row's ``shape``. A slot requires at least ``min_distinct_words`` distinct words."""
    tokenized = materialize(_tokenize_shapes(shapes))
    family_shapes = materialize(
        _with_family_key(
            tokenized, materialize(_find_variable_words(tokenized, min_distinct_words))
        )
    )
    segments = F.zip_with(
        "gaps",
        F.coalesce("agreed", F.array()),
        lambda separator, word: F.concat_ws("", separator, word),
    )
    template = F.array_join(segments, "").alias("template")
    return skew_join(
        family_shapes, _find_consensus_words(family_shapes), "family", "left"
    ).select(*shapes.columns, template)


def mine_templates(lines: DataFrame) -> DataFrame:
    """Count distinct lines, shapes and wildcards per ``source`` and learned template, and include an example line."""
    # Shapes often share a prefix, so using a hash as the first key avoids most string comparisons in the sort.
    shapes = (
        lines.distinct()
        .withColumn("shape", extract_line_shape(F.col("line")))
        .groupBy(F.xxhash64("shape").alias("fingerprint"), "source", "shape")
        .agg(F.count("*").alias("lines"), F.min("line").alias("example"))
    )
    return (
        learn_templates(shapes)
        .groupBy("source", "template")
        .agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("variants"),
            (F.size(extract_literal_segments(F.col("template"))) - 1).alias(
                "variables"
            ),
            F.min("example").alias("example"),
        )
    )


def extract_literal_segments(template: Column) -> Column:
    """Split a template on its wildcards into an array of literal segments."""
    return F.split(template, rf"\Q{WILDCARD}\E")
