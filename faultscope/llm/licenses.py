"""Detect licence notices in text using a positional inverted index of their rarest words.

Each notice word is weighted by its inverse document frequency (IDF) in the corpus. Only the highest-weighted words are
looked up, and each posting yields a candidate notice and start position. Candidates are verified by their key phrases
and scored on the words found at the expected relative positions. Matching runs in the JVM and never shuffles text.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.llm.columns import (
    add_derived_columns,
    ascii_lower,
    materialize_columns,
    typed_literal,
    find_all_matches,
    sanitized_text,
)
from faultscope.llm.license_notices import NOTICES, Notice

LICENSE_COLUMNS = (
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
    "labels",
    "score",
    "notices",
)
MIN_COVERAGE = 0.6

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words may deviate from their expected position by one for every this many words in the notice.
_WORDS_PER_SLACK = 4
_TEMPLATES_TYPE = (
    "array<struct<label: string, is_base: boolean, slack: int, key_phrases: array<string>, total: bigint,"
    " postings: array<struct<word: string, position: int, weight: bigint>>>>"
)
_INDEX_TYPE = "map<string, array<struct<template: int, position: bigint>>>"


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    *,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add or overwrite ``LICENSE_COLUMNS`` on each row.

    A notice matches when its key phrases are present and the words near their expected positions make up at least
    ``min_coverage`` of its weight. The ``notices`` column lists each match's ``start`` (zero-based word position),
    ``label`` and ``coverage``. ``labels`` concatenates the distinct labels, and ``score`` is the maximum coverage.
    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe base phrase matches only. Only A to Z are
    lower-cased, and only non-alphanumeric ASCII characters delimit words.

    Rows with no match, including null or empty texts, get empty labels, a score of 0 and null positions.
    Texts are not truncated. Rows are scanned independently, so ids may be null or duplicated, and empty input
    produces empty output. Duplicate rows each count towards the document frequencies.
    """
    weights = _compute_idf_weights(
        docs,
        sorted(
            {word for notice in notices for word in _tokenize_phrase(notice.wording)}
        ),
    )
    templates = [_build_template(notice, weights) for notice in notices]
    index = _build_rare_word_index(templates, min_coverage)
    return add_derived_columns(
        docs,
        lambda df: _summarise_notices(
            _with_notices(df, templates, index, min_coverage)
        ),
        LICENSE_COLUMNS,
    )


def _tokenize_phrase(phrase: str) -> list[str]:
    return re.findall(_WORD_PATTERN, phrase.encode().lower().decode())


def _compute_idf_weights(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Return the smoothed IDF of each vocabulary word over all documents, scaled by 1000 and rounded."""
    doc_terms = F.array_intersect(
        find_all_matches(ascii_lower(sanitized_text()), _WORD_PATTERN),
        typed_literal(vocabulary, "array<string>"),
    )
    # Words are never empty, so the empty string serves as a sentinel for counting documents.
    doc_freqs = dict(
        docs.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_docs = doc_freqs.get("", 0)
    return {
        word: round(1000 * (1 + math.log((n_docs + 1) / (doc_freqs.get(word, 0) + 1))))
        for word in vocabulary
    }


def _build_template(notice: Notice, weights: dict[str, int]) -> dict:
    words = _tokenize_phrase(notice.wording)
    if not words:
        raise ValueError(f"a notice of {notice.label} has no words")
    return {
        "label": notice.label,
        "is_base": not notice.key_phrases,
        "slack": len(words) // _WORDS_PER_SLACK if notice.key_phrases else 0,
        "key_phrases": [
            f" {' '.join(_tokenize_phrase(phrase))} "
            for phrase in notice.key_phrases or [notice.wording]
        ],
        "total": sum(weights[word] for word in words),
        "postings": [
            {"word": word, "position": pos, "weight": weights[word]}
            for pos, word in enumerate(words)
        ],
    }


def _build_rare_word_index(
    templates: list[dict], min_coverage: float
) -> dict[str, list[dict]]:
    """Build an inverted index of each template's highest-weighted words.

    Words are indexed until the remaining weight is below the match threshold, so every match contains an indexed word.
    """
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        remaining_weight = template["total"]
        required_weight = (
            remaining_weight if template["is_base"] else min_coverage * remaining_weight
        )
        for posting in sorted(
            template["postings"], key=lambda posting: -posting["weight"]
        ):
            if remaining_weight >= required_weight:
                index[posting["word"]].append(
                    {"template": template_id, "position": posting["position"]}
                )
                remaining_weight -= posting["weight"]
    return index


def _with_notices(
    df: DataFrame, templates: list[dict], index: dict[str, list], min_coverage: float
) -> DataFrame:
    templates_col = typed_literal(templates, _TEMPLATES_TYPE)
    index_col = typed_literal(index, _INDEX_TYPE)
    words = F.col("words")

    # Pack each candidate into one long for deduplication, since Spark would compare structs pairwise.
    def generate_candidates(pos: Column) -> Column:
        return F.transform(
            index_col[words[pos]],
            lambda posting: F.shiftleft(pos - posting.position, 32) + posting.template,
        )

    def unpack_candidate(candidate: Column) -> Column:
        template_id = candidate.bitwiseAND(0xFFFFFFFF)
        start = F.shiftright(candidate, 32)
        return F.struct(
            template_id.cast("int").alias("template"), start.cast("int").alias("start")
        )

    def has_key_phrases(candidate: Column) -> Column:
        template = templates_col[candidate.template]
        window_start = F.greatest(candidate.start - template.slack, F.lit(0))
        window_words = F.slice(
            words,
            window_start + 1,
            candidate.start + F.size(template.postings) + template.slack - window_start,
        )
        return F.forall(
            template.key_phrases,
            F.concat_ws(" ", F.lit(""), window_words, F.lit("")).contains,
        )

    def score_candidate(candidate: Column) -> Column:
        template = templates_col[candidate.template]

        def add_matched_weight(acc: Column, posting: Column) -> Column:
            expected_pos = candidate.start + posting.position
            allowed_positions = F.sequence(
                expected_pos - template.slack, expected_pos + template.slack
            )
            is_match = F.exists(
                allowed_positions, lambda pos: F.get(words, pos) == posting.word
            )
            return acc + F.when(is_match, posting.weight).otherwise(0)

        coverage = (
            F.aggregate(template.postings, F.lit(0).cast("long"), add_matched_weight)
            / template.total
        )
        fields = {
            "start": F.greatest(candidate.start, F.lit(0)),
            "label": template.label,
            "coverage": coverage,
            "is_base": template.is_base,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    df = materialize_columns(
        df, words=find_all_matches(ascii_lower("text"), _WORD_PATTERN)
    )
    rare_word_positions = F.filter(
        F.sequence(F.lit(0), F.size(words)),
        lambda pos: F.get(words, pos).isin(list(index)),
    )
    candidates = F.array_distinct(
        F.flatten(F.transform(rare_word_positions, generate_candidates))
    )
    verified_candidates = F.filter(
        F.transform(candidates, unpack_candidate), has_key_phrases
    )
    matches = F.filter(
        F.transform(verified_candidates, score_candidate),
        lambda notice: notice.coverage >= min_coverage,
    )
    return materialize_columns(df, notices=F.sort_array(matches))


def _summarise_notices(df: DataFrame) -> DataFrame:
    def concat_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices.label)), ",")

    notices = F.col("notices")
    base_notices = F.filter(notices, lambda notice: notice.is_base)
    return df.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "n_base": F.size(base_notices).cast("long"),
            "first_word": F.array_min(base_notices.start).cast("long"),
            "last_word": F.array_max(base_notices.start).cast("long"),
            "base_labels": concat_labels(base_notices),
            "labels": concat_labels(notices),
            "score": F.coalesce(F.array_max(notices.coverage), F.lit(0.0)),
        }
    )
