"""Quality rules: plain counts of a text, and how much more its n-grams resemble trusted text than the raw corpus.

The score is the importance weight of Xie et al., "Data selection for language models via importance resampling"
(2023), taken per n-gram and compared with a threshold instead of being sampled by. No step leaves the JVM.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.llm.columns import (
    WHITESPACE_TOKEN_PATTERN,
    add_derived_columns,
    materialize_columns,
    typed_literal,
    find_all_matches,
    sanitized_text,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Nats per n-gram. Text like the trusted one scores about 0 or a little more.
MIN_SCORE = -0.25
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = ("base_failed", "kept", "score")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_TOKEN_PATTERN = r"[^\p{Punct}\s]+|\p{Punct}+"
_PRIOR_COUNT = 10


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, *, bucket_bits: int = 14
) -> list[float]:
    """For each hash bucket of unigrams and bigrams, the log of its share in ``trusted`` over its share in ``raw``.

    Runs of punctuation are tokens too. Both sides are counted in full, and only the ``2 ** bucket_bits`` totals leave
    the executors. A bucket's trusted count is weighed against the count that the raw share would lead to, with a few
    added to both. Sparse buckets thus say little, and without trusted text every log ratio is 0.
    """
    trusted_counts = _count_ngram_buckets(trusted, bucket_bits)
    raw_counts = _count_ngram_buckets(raw, bucket_bits)
    scale = sum(trusted_counts) / max(sum(raw_counts), 1)
    pairs = zip(trusted_counts, raw_counts)
    return [
        math.log((found + _PRIOR_COUNT) / (usual * scale + _PRIOR_COUNT))
        for found, usual in pairs
    ]


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[float], *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``COUNTS`` and ``VERDICT`` to each row, in place of any columns of those names.

    Words are separated by ASCII white space, and ``word_chars`` counts their code points. ``n_dup_lines`` counts
    lines that hold a word and equal an earlier line, and ``n_repeat_words`` the words in three-word windows that
    occur more than once. A text of under 50 words, or with over half of them repeated, has ``base_failed``. Any
    other is ``kept`` if its ``score``, the mean log ratio of its n-grams, is ``min_score`` or more.

    A null text is empty: its counts and score are 0, and it fails. Texts are read to their end. Rows are judged one
    by one, so ids may be null or repeated, equal texts fare alike and an empty table stays empty.
    """
    return add_derived_columns(
        docs,
        lambda rows: _with_verdict(rows, log_ratios, min_score),
        (*COUNT_COLUMNS, *VERDICT_COLUMNS),
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: Sequence[float], *, min_score: float = MIN_SCORE
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with the columns that they came with."""
    return add_derived_columns(
        docs, lambda rows: _with_verdict(rows, log_ratios, min_score).filter("kept"), ()
    )


def _with_verdict(
    rows: DataFrame, log_ratios: Sequence[float], min_score: float
) -> DataFrame:
    weights = typed_literal([round(ratio, 5) for ratio in log_ratios], "array<double>")

    def weight_of(token: Column, following: Column) -> Column:
        unigram, bigram = _hash_ngram_buckets(
            token, following, len(log_ratios).bit_length() - 1
        )
        return weights[unigram] + weights[bigram]

    rows = materialize_columns(
        _with_tokens(_with_counts(rows)), hashes=F.transform("tokens", F.crc32)
    )
    rows = materialize_columns(
        rows,
        next_hashes=F.slice(
            F.array_append("hashes", F.lit(0).cast("long")), 2, F.size("hashes")
        ),
    )
    total = F.aggregate(
        F.zip_with("hashes", "next_hashes", weight_of),
        F.lit(0.0),
        lambda so_far, one: so_far + one,
    )
    rows = materialize_columns(
        rows,
        score=total / F.greatest(2 * F.size("hashes"), F.lit(1)),
        base_failed=F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
    )
    return rows.withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= min_score)
    )


def _with_tokens(rows: DataFrame) -> DataFrame:
    return materialize_columns(
        rows, tokens=find_all_matches("text", _TOKEN_PATTERN).cast("array<binary>")
    )


def _hash_ngram_buckets(token: Column, following: Column, bits: int) -> list[Column]:
    """The buckets of a token alone and with the next, from their CRC-32, the cheapest hash within a lambda.

    The last token of a text is followed by an empty one, whose CRC-32 is 0.
    """
    bigram = F.shiftright(token, 32 - bits).bitwiseXOR(following)
    return [hashed.bitwiseAND(2**bits - 1) for hashed in (token, bigram)]


def _count_ngram_buckets(docs: DataFrame, bits: int) -> list[int]:
    tokens = _with_tokens(docs.select(sanitized_text().alias("text"))).select(
        "tokens", F.posexplode("tokens")
    )
    buckets = _hash_ngram_buckets(
        F.crc32("col"), F.expr("nvl(crc32(get(tokens, pos + 1)), 0)"), bits
    )
    counts = dict(
        tokens.select(F.explode(F.array(*buckets)).alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )
    return [counts.get(bucket, 0) for bucket in range(2**bits)]


def _with_counts(rows: DataFrame) -> DataFrame:
    rows = materialize_columns(
        _with_repeated_trigrams(
            materialize_columns(
                rows, words=find_all_matches("text", WHITESPACE_TOKEN_PATTERN)
            )
        ),
        lines=F.filter(
            F.split("text", "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
        ),
        covered=F.flatten(
            F.transform("repeated", lambda start: F.array(start, start + 1, start + 2))
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct("covered")),
    }
    return materialize_columns(
        rows, **{name: count.cast("long") for name, count in counts.items()}
    )


def _with_repeated_trigrams(rows: DataFrame) -> DataFrame:
    """Add ``repeated``, the starts of the three-word windows that occur more than once. A start may be listed twice.

    Numbers sort far faster than strings. So a window is sorted as a hash with its start in the lower half, and
    neighbours with one hash are compared. Only in a text where two of them differ are they sorted by their words.
    """

    def start_of(key: Column) -> Column:
        return key.bitwiseAND(0xFFFFFFFF).cast("int")

    def window_at(start: Column) -> Column:
        return F.slice("words", start + 1, 3)

    def alike(
        ordered: str,
        are_alike: Callable[[Column, Column], Column],
        start: Callable[[Column], Column],
    ) -> Column:
        def starts_if_alike(one: Column, other: Column) -> Column:
            return F.when(are_alike(one, other), F.array(start(one), start(other)))

        return F.array_compact(
            F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), starts_if_alike)
        )

    hashed = F.expr(
        "transform(slice(words, 1, greatest(size(words) - 2, 0)),"
        " (word, n) -> shiftleft(xxhash64(word, get(words, n + 1), get(words, n + 2)), 32) | n)"
    )
    rows = materialize_columns(
        materialize_columns(rows, hashed=hashed), by_hash=F.sort_array("hashed")
    )
    rows = materialize_columns(
        rows,
        twins=alike(
            "by_hash",
            lambda one, other: F.shiftright(one.bitwiseXOR(other), 32) == 0,
            start_of,
        ),
    )

    has_collision = F.exists(
        "twins", lambda pair: window_at(pair[0]) != window_at(pair[1])
    )
    suspects = F.array_distinct(F.flatten("twins"))
    spelled_out = F.transform(
        suspects,
        lambda start: F.struct(window_at(start).alias("words"), start.alias("start")),
    )
    rows = materialize_columns(
        rows, by_words=F.when(has_collision, F.sort_array(spelled_out))
    )
    true_twins = alike(
        "by_words",
        lambda one, other: one.words == other.words,
        lambda window: window.start,
    )
    return materialize_columns(
        rows, repeated=F.flatten(F.coalesce(true_twins, "twins"))
    )
