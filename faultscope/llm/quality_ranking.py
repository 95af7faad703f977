"""A quality score learned from pairwise document preferences, with a quantile-based cutoff.

In the Bradley-Terry model (1952), the log odds that one document is preferred to another equal the difference of
their strengths. Strength is linear in the text features, so fitting the model reduces to logistic regression on
feature differences with no intercept.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.llm.columns import (
    add_derived_columns,
    limit_arrow_batch_size,
    map_texts,
)
from faultscope.llm.texts import (
    to_list_array,
    code_points,
    flatten_lists,
    hash_words,
    offsets_to_parent_indices,
    splitmix64,
)
from faultscope.operators.joins import skew_join

# One bucket per ASCII character, plus one for all non-ASCII characters.
_CHARACTER_BUCKETS = 129
_WORD_BUCKETS = 64
N_FEATURES = _CHARACTER_BUCKETS + _WORD_BUCKETS + 5

_NEWTON_STEPS = 50
_PAIRS_PER_BLOCK = 2048
# Strengths are quantized and clipped to a fixed range, so their exact histogram has a bounded size.
_STEPS_PER_UNIT = 1000
_MAX_STRENGTH = 100


def build_preference_pairs(
    labels: DataFrame, *, max_per_label: int = 6_000, opponents: int = 8
) -> DataFrame:
    """Pair documents with ``label`` 1 (``winner_id``) against documents with label 0 (``loser_id``).

    At most ``max_per_label`` documents per label are sampled by hash, and each appears in about ``opponents`` pairs
    or more. Rows with a null id or label are ignored. The result is empty unless both labels are present.
    """

    def sample_indexed_ids(label: int, role: str) -> DataFrame:
        sort_keys = (F.xxhash64("doc_id"), F.col("doc_id"))
        ids = (
            labels.filter(F.col("label") == label).select("doc_id").dropna().distinct()
        )
        index = F.row_number().over(Window.orderBy(*sort_keys)) - 1
        return (
            ids.orderBy(*sort_keys)
            .limit(max_per_label)
            .select(F.col("doc_id").alias(f"{role}_id"), index.alias(role))
        )

    winners = sample_indexed_ids(1, "winner")
    losers = sample_indexed_ids(0, "loser")
    n_winners = max(winners.count(), 1)
    n_losers = max(losers.count(), 1)
    pair_indices = labels.sparkSession.range(
        opponents * max(n_winners, n_losers)
    ).select(
        (F.col("id") % n_winners).alias("winner"),
        F.pmod(F.xxhash64("id"), F.lit(n_losers)).alias("loser"),
    )
    return (
        pair_indices.join(winners, "winner")
        .join(losers, "loser")
        .select("winner_id", "loser_id")
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = 50_000,
    penalty: float = 1e-5,
) -> list[float]:
    """Fit Bradley-Terry feature weights to the (``winner_id``, ``loser_id``) pairs in ``preferences``.

    At most ``max_pairs`` pairs are sampled by hash, and only their documents' features are collected to the driver.
    Pairs with an unknown or null id are ignored. If several texts share an id, one is chosen deterministically.
    All weights are 0 if there are no pairs.
    """
    id_columns = ("winner_id", "loser_id")
    pairs = (
        preferences.select(*id_columns)
        .dropna()
        .orderBy(F.xxhash64(*id_columns), *id_columns)
        .limit(max_pairs)
        .toArrow()
    )
    sampled_ids = (
        docs.sparkSession.createDataFrame(pairs)
        .select(F.explode(F.array(*id_columns)).alias("doc_id"))
        .distinct()
    )
    limit_arrow_batch_size(docs)
    feature_table = (
        docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .select(
            "doc_id",
            map_texts(_extract_feature_lists, "array<float>").alias("features"),
        )
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    features = flatten_lists(feature_table["features"].combine_chunks())[0].reshape(
        -1, N_FEATURES
    )
    index_by_id = {
        doc_id: index
        for index, doc_id in enumerate(feature_table["doc_id"].to_pylist())
    }
    pair_indices = np.array(
        [
            [index_by_id.get(doc_id, -1) for doc_id in pairs[column].to_pylist()]
            for column in id_columns
        ],
        int,
    )
    return _fit_pairwise_logistic(
        features, pair_indices.T[(pair_indices >= 0).all(axis=0)], penalty
    ).tolist()


def with_strengths(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``strength`` column, replacing any existing column of that name.

    Strength depends only on the full text, so identical texts tie and ids may be null or duplicated. A null or
    empty text has strength 0. An empty input produces an empty output.
    """

    def compute_strengths(texts: pa.Array) -> pa.Array:
        strengths = np.clip(
            (_extract_features(texts) * weights).sum(axis=1),
            -_MAX_STRENGTH,
            _MAX_STRENGTH,
        )
        return pa.array(np.rint(strengths * _STEPS_PER_UNIT) / _STEPS_PER_UNIT)

    limit_arrow_batch_size(docs)
    return add_derived_columns(
        docs,
        lambda df: df.withColumn("strength", map_texts(compute_strengths, "double")),
        ["strength"],
    )


def tune_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all ``ranked`` rows to drop that minimizes misclassifications, or 0 without labels.

    Ties are broken by choosing the cutoff closest to the midpoint of the lowest and highest optimal cutoffs.
    """
    doc_votes = labels.groupBy("doc_id").agg(
        F.avg(2 * F.col("label") - 1).alias("vote")
    )
    ranked_votes = skew_join(
        ranked.select("doc_id", "strength"), doc_votes, "doc_id", "left"
    )
    cutoffs, rows_below, votes_below = _compute_candidate_cutoffs(
        ranked_votes, F.count("*"), F.coalesce(F.sum(F.signum("vote")), F.lit(0))
    )
    if not votes_below.any():
        return 0.0
    best_indices = np.flatnonzero(votes_below == votes_below.min())
    mid_index = best_indices[
        np.argmin(
            abs(
                cutoffs[best_indices]
                - (cutoffs[best_indices[0]] + cutoffs[best_indices[-1]]) / 2
            )
        )
    ]
    return float(rows_below[mid_index] / rows_below[-1])


def apply_quantile_cutoff(
    ranked: DataFrame, quantile: float, *, score_at_cut: float = 0.5
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``kept`` flag that is false for the bottom ``quantile`` of rows by strength.

    The quantile is exact, and tied rows that straddle it are all kept. The score is the probability of being
    preferred to a reference document, calibrated so that a row at the cutoff scores ``score_at_cut``.
    ``ranked`` is scanned twice.
    """
    cutoffs, rows_below = _compute_candidate_cutoffs(ranked, F.count("*"))
    cutoff = float(
        cutoffs[
            np.searchsorted(rows_below, round(quantile * rows_below[-1]), "right") - 1
        ]
    )
    log_odds = F.col("strength") - cutoff + math.log(score_at_cut / (1 - score_at_cut))
    return ranked.withColumns(
        {"score": 1 / (1 + F.exp(-log_odds)), "kept": F.col("strength") > cutoff}
    )


def _compute_candidate_cutoffs(
    ranked: DataFrame, *aggregates: Column
) -> list[np.ndarray]:
    """Return cutoffs below, between and above the distinct strengths, and the cumulative ``aggregates`` below each."""
    histogram = (
        ranked.groupBy("strength").agg(*aggregates).toArrow().sort_by("strength")
    )
    strengths, *columns = (column.to_numpy() for column in histogram.columns)
    bounds = (
        np.concatenate([strengths[:1] - 1, strengths, strengths[-1:] + 1])
        if len(strengths)
        else np.zeros(2)
    )
    return [
        (bounds[:-1] + bounds[1:]) / 2,
        *(np.insert(np.cumsum(column), 0, 0) for column in columns),
    ]


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text.

    Features are the square roots of the character, word bucket and repetition frequencies, followed by the
    log-scaled word count and characters per word.
    """

    def bucket_frequencies(
        buckets: np.ndarray, offsets: np.ndarray, n_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            offsets_to_parent_indices(offsets) * n_buckets + buckets.astype(np.int64),
            minlength=len(texts) * n_buckets,
        )
        return counts.reshape(-1, n_buckets) / np.maximum(np.diff(offsets), 1)[:, None]

    chars, char_offsets = code_points(texts)
    word_hashes, word_offsets = hash_words(texts)
    n_words = np.diff(word_offsets)
    repeats_previous = (word_hashes == np.roll(word_hashes, 1)) & (
        np.diff(offsets_to_parent_indices(word_offsets), prepend=-1) == 0
    )
    return np.column_stack(
        [
            np.sqrt(
                bucket_frequencies(
                    np.minimum(chars, _CHARACTER_BUCKETS - 1),
                    char_offsets,
                    _CHARACTER_BUCKETS,
                )
            ),
            np.sqrt(
                bucket_frequencies(
                    word_hashes % _WORD_BUCKETS, word_offsets, _WORD_BUCKETS
                )
            ),
            np.sqrt(bucket_frequencies(repeats_previous, word_offsets, 2)),
            np.sqrt(
                _count_repeated_trigrams(word_hashes, word_offsets)
                / np.maximum(n_words, 1)
            ),
            np.log1p(n_words) / 10,
            np.log1p(np.diff(char_offsets) / np.maximum(n_words, 1)) / 2,
        ]
    )


def _count_repeated_trigrams(
    word_hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the word trigrams in each text that repeat an earlier one. Each hash's high bits hold the text index."""
    text_indices = offsets_to_parent_indices(offsets).astype(np.uint64)
    index_bits = len(offsets).bit_length()
    trigrams = (
        splitmix64(word_hashes[:-2] + 3 * word_hashes[1:-1] + 9 * word_hashes[2:])
        >> index_bits
    ) | (text_indices[2:] << 64 - index_bits)
    trigrams = np.sort(trigrams[text_indices[:-2] == text_indices[2:]])
    duplicates = trigrams[1:][trigrams[1:] == trigrams[:-1]]
    return np.bincount(
        (duplicates >> 64 - index_bits).astype(np.int64), minlength=len(offsets) - 1
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        _extract_features(texts).astype(np.float32).ravel(),
        N_FEATURES * np.arange(len(texts) + 1),
    )


def _fit_pairwise_logistic(
    features: np.ndarray, pairs: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize the mean pairwise logistic loss with an L2 penalty, using Newton's method."""
    weights = np.zeros(N_FEATURES)
    for _ in range(_NEWTON_STEPS):
        gradient = penalty * weights
        hessian = penalty * np.eye(N_FEATURES)
        for start in range(0, len(pairs), _PAIRS_PER_BLOCK):
            winners, losers = pairs[start : start + _PAIRS_PER_BLOCK].T
            feature_diffs = (features[winners] - features[losers]).astype(float)
            misrank_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
            gradient -= feature_diffs.T @ misrank_prob / len(pairs)
            hessian += (
                (feature_diffs.T * (misrank_prob * (1 - misrank_prob)))
                @ feature_diffs
                / len(pairs)
            )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if abs(step).max() < 1e-6:
            break
    return weights
