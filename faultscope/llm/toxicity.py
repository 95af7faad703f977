"""Toxicity classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

Unlabelled text is toxic at a known rate, the class prior. The risk on non-toxic text can therefore be estimated as
the loss on unlabelled text minus the prior-weighted loss on toxic text. Overfitting drives this estimate negative,
so it is clamped at zero (Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017).
The model is linear in binary features for term presence and repetition, so an insult has the same weight at any
text length. Terms are words and word prefixes, which generalise to word forms not seen in training.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.llm.columns import (
    add_derived_columns,
    typed_literal,
    limit_arrow_batch_size,
    map_texts,
    text_digest,
)
from faultscope.llm.samples import sample_by_hash
from faultscope.llm.texts import (
    to_list_array,
    flatten_lists,
    hash_words_and_stems,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from faultscope.operators.joins import skew_join
from faultscope.sinks.folders import materialize

THRESHOLD = 0.3

_STEM_LENGTHS = range(3, 8)
# Bit set on a term's hash to form the feature for that term occurring more than once.
_REPEATED_TERM_FLAG = 1
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3
_DROPOUT = 0.5
_PRIOR_MARGIN = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose log odds are ``bias`` plus the ``weights`` of the hashed ``terms`` present in a text."""

    terms: tuple[int, ...]
    weights: tuple[float, ...]
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return a toxicity score from 0 to 1 for each text."""
        hashes, offsets = _hash_terms(texts)
        terms = np.array(self.terms, np.int64)
        in_vocab = pc.is_in(
            hashes, value_set=pa.array(terms & ~_REPEATED_TERM_FLAG)
        ).to_numpy(zero_copy_only=False)
        features, offsets = flatten_lists(
            _build_term_sets(
                hashes[in_vocab], np.searchsorted(np.flatnonzero(in_vocab), offsets)
            )
        )
        weights = (
            pa.array(self.weights, pa.float64())
            .take(pc.index_in(features, value_set=pa.array(terms)))
            .fill_null(0)
        )
        return pa.array(
            _sigmoid(
                self.bias
                + np.bincount(
                    offsets_to_parent_indices(offsets), weights.to_numpy(), len(texts)
                )
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    prior: float | None = None,
    max_positives: int = 5_000,
    max_unlabelled: int = 15_000,
    max_terms: int = 1024,
    min_evidence: float = 10.0,
    sparsity: float = 0.4,
) -> ToxicityModel:
    """Fit a model using documents with ``label`` 1 as positives and all documents as the unlabelled set.

    Other labels are only used to estimate ``prior`` when it is omitted. The estimate is the toxic fraction of the
    labelled texts, or of all texts if only toxic ones are labelled. Training uses at most ``max_positives`` and
    ``max_unlabelled`` untruncated texts, sampled by hash. Texts are deduplicated so that a heavily duplicated one
    isn't mistaken for a pattern. The features are the ``max_terms`` terms most significantly overrepresented in toxic
    texts, with a likelihood-ratio statistic of at least ``min_evidence``. Each weight's L1 penalty is ``sparsity``
    times the fraction of texts containing the term, divided by that statistic.

    Null ids and labels are ignored, and a text is toxic if any row labels it so. Without positive examples or
    informative terms, every text gets the same score, which is below ``THRESHOLD``.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    labelled = skew_join(
        docs.select("doc_id", text_digest().alias("digest")),
        doc_labels,
        "doc_id",
        "left",
    )
    text_labels = materialize(
        labelled.groupBy("digest").agg(F.max("label").alias("label"))
    )
    if prior is None:
        denominator = F.when(F.min("label") == 0, F.count("label")).otherwise(
            F.count("*")
        )
        prior = (
            text_labels.agg(F.try_divide(F.sum("label"), denominator)).first()[0] or 0
        )
    prior = min(max(prior, _PRIOR_MARGIN), 1 - _PRIOR_MARGIN)

    sample = _sample_training_data(docs, text_labels, max_positives, max_unlabelled)
    term_scores = _select_informative_terms(sample, max_terms, min_evidence)
    terms = sorted(term_scores)
    features = F.array_intersect("terms", typed_literal(terms, "array<bigint>")).alias(
        "terms"
    )
    table = (
        sample.select("digest", "is_positive", "is_unlabelled", features)
        .toArrow()
        .sort_by("digest")
    )
    hashes, offsets = flatten_lists(table["terms"].combine_chunks())
    is_positive, is_unlabelled = (
        table[name].to_numpy() for name in ("is_positive", "is_unlabelled")
    )
    l1_coefs = np.array([sparsity / term_scores[term] for term in terms])
    rows = offsets_to_parent_indices(offsets)
    cols = np.searchsorted(terms, hashes)
    weights, bias = _minimise_risk(
        rows, cols, is_positive, is_unlabelled, prior, l1_coefs
    )
    return ToxicityModel(
        tuple(np.compress(weights > 0, terms).tolist()),
        tuple(weights[weights > 0].tolist()),
        bias,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, replacing any existing column of that name.

    The score depends only on the full text, so identical texts score the same and ids may be null or duplicated.
    Null or empty text gets the lowest possible score. Empty input produces empty output.
    """
    limit_arrow_batch_size(docs)
    return add_derived_columns(
        docs,
        lambda df: df.withColumn("score", map_texts(model.scores, "double")),
        ["score"],
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, preserving the input schema."""
    limit_arrow_batch_size(docs)
    return docs.filter(map_texts(model.scores, "double") < threshold)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each word and its strictly shorter stems, with per-text offsets."""
    hashes, offsets = hash_words_and_stems(texts, _STEM_LENGTHS)
    is_term = hashes != hashes[0]
    is_term[0] = True
    return (
        hashes.T[is_term.T].view(np.int64) & ~_REPEATED_TERM_FLAG,
        lengths_to_offsets(is_term.sum(axis=0))[offsets],
    )


def _build_term_sets(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each text's distinct terms, plus a repetition feature for each term that occurs more than once."""
    term_counts = (
        np.unique(text_hashes, return_counts=True)
        for text_hashes in np.split(hashes, offsets[1:-1])
    )
    term_sets = [
        np.concatenate([terms, terms[counts > 1] | _REPEATED_TERM_FLAG])
        for terms, counts in term_counts
    ]
    return to_list_array(
        np.concatenate(term_sets),
        lengths_to_offsets([len(term_set) for term_set in term_sets]),
    )


def _sample_training_data(
    docs: DataFrame, text_labels: DataFrame, max_positives: int, max_unlabelled: int
) -> DataFrame:
    """Sample positive and unlabelled texts, returning each text's distinct ``terms`` and sample membership flags."""
    positives = sample_by_hash(
        text_labels.filter("label = 1").select("digest"), max_positives
    )
    unlabelled = sample_by_hash(text_labels.select("digest"), max_unlabelled)
    digests = positives.selectExpr("digest", "true AS is_positive").join(
        unlabelled.selectExpr("digest", "true AS is_unlabelled"), "digest", "full"
    )
    sampled_docs = docs.select(text_digest().alias("digest"), "text").join(
        F.broadcast(digests.fillna(False)), "digest"
    )
    limit_arrow_batch_size(docs)
    terms = map_texts(
        lambda texts: _build_term_sets(*_hash_terms(texts)), "array<bigint>"
    )
    return materialize(
        sampled_docs.dropDuplicates(["digest"]).withColumn("terms", terms).drop("text")
    )


def _select_informative_terms(
    sample: DataFrame, max_terms: int, min_evidence: float
) -> dict[int, float]:
    """Return the terms most significantly overrepresented in toxic texts, mapped to their G-test statistics."""
    # Long texts contain more terms by chance, so use the larger of the per-text and per-term positive rates.
    is_positive = F.col("is_positive").cast("int")
    n_terms = F.size("terms")
    base_rate = sample.agg(
        F.greatest(
            F.avg(is_positive),
            F.try_divide(F.sum(is_positive * n_terms), F.sum(n_terms)),
        )
    ).first()[0]

    def g_component(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    n_toxic = F.sum(is_positive)
    n_texts = F.count("*")
    expected = n_texts * (base_rate or 0.0)
    g_stat = F.when(
        n_toxic > expected,
        g_component(n_toxic, expected)
        + g_component(n_texts - n_toxic, n_texts - expected),
    )
    terms = (
        sample.withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(g_stat.alias("evidence"))
    )
    top_terms = (
        terms.filter(F.col("evidence") >= min_evidence)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    return dict(top_terms.collect())


def _minimise_risk(
    rows: np.ndarray,
    cols: np.ndarray,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    l1_coefs: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias to the sparse binary matrix with ones at ``(rows, cols)``.

    Uses Adam with a sigmoid loss. The loss is bounded, which limits the impact of an inaccurate prior. Each step
    applies feature dropout, so a term is learned even if it always co-occurs with another.
    """
    initial_score = min(prior, THRESHOLD / 2)
    params = np.append(
        np.zeros(len(l1_coefs)), math.log(initial_score / (1 - initial_score))
    )
    pos_weights = prior * is_positive / max(is_positive.sum(), 1)
    unlabelled_weights = is_unlabelled / max(is_unlabelled.sum(), 1)
    neg_weights = unlabelled_weights - pos_weights
    penalties = (
        l1_coefs
        * np.bincount(cols, unlabelled_weights[rows], len(l1_coefs))
        * (1 - _DROPOUT)
    )
    first_moment = 0
    second_moment = 0
    rng = np.random.default_rng(0)
    for step in range(1, _TRAINING_STEPS + 1 if len(l1_coefs) else 0):
        keep_mask = rng.random(len(rows)) >= _DROPOUT
        scores = _sigmoid(
            params[-1] + np.bincount(rows, params[cols] * keep_mask, len(is_positive))
        )
        neg_risk = neg_weights @ scores
        logit_grads = (
            (neg_weights * (neg_risk >= 0) - pos_weights) * scores * (1 - scores)
        )
        gradient = np.append(
            np.bincount(cols, logit_grads[rows] * keep_mask, len(l1_coefs)) + penalties,
            logit_grads.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
