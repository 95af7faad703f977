"""Jobs that each apply one operator to a whole corpus and return per-document results.

See each operator for how it handles nulls, duplicate rows and empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm import (
    bpe,
    decontamination,
    licenses,
    quality_ranking,
    quality_rules,
    simhash,
    toxicity,
)
from faultscope.llm.fixity import audit_replicas
from faultscope.llm.sharding import BUCKET_BYTES, write_shards
from faultscope.llm.tables import (
    Fold,
    read_corpus_table,
    read_labels,
    resolve_tokenizer_path,
)
from faultscope.llm.token_store import read_tokens, write_tokens
from faultscope.operators.joins import broadcast_if_small, approx_semi_join
from faultscope.sinks.folders import materialize, resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
QUALITY_FOLD = Fold(divisor=5, remainder=0)
TOXICITY_FOLD = Fold(divisor=4, remainder=2)
QUALITY_THRESHOLD = 0.3


def fit_quality_log_ratios(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> list[float]:
    """Fit the quality log ratios on ``docs``, using the documents labelled high quality as the reference set."""
    positive_ids = (
        read_labels(spark, data_dir, "quality")
        .filter("label = 1")
        .select("doc_id")
        .distinct()
    )
    candidate_docs = approx_semi_join(
        docs.select("doc_id", "text"), "doc_id", positive_ids
    )
    return quality_rules.fit_log_ratios(
        candidate_docs.join(broadcast_if_small(positive_ids), "doc_id", "left_semi"),
        docs,
    )


def fit_toxicity_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on ``docs``, excluding labels in the held-out fold."""
    return toxicity.fit_toxicity(
        docs, read_labels(spark, data_dir, "toxic", without=TOXICITY_FOLD)
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, min_score: float = quality_rules.MIN_SCORE
) -> DataFrame:
    """Count low-quality signals per document, and mark as kept those whose n-grams resemble the reference set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality_rules.evaluate_quality(
        docs, fit_quality_log_ratios(spark, docs, data_dir), min_score=min_score
    ).drop("text")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the overlapping spans and matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontamination.mark_contamination(docs, benchmark).drop("text")


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read them back and return each one's offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    folder = f"{resolve_output_folder(spark, output_dir)}/tokens"
    write_tokens(
        docs,
        folder,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=end_id,
    )
    tokens_df = read_tokens(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, quantile: float | None = None
) -> DataFrame:
    """Rank documents with a trained quality model and reject the bottom ``quantile`` (tuned on labels by default)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_labels(spark, data_dir, "quality", without=QUALITY_FOLD)
    weights = quality_ranking.fit_ranker(
        docs, quality_ranking.build_preference_pairs(labels)
    )
    ranked_df = materialize(quality_ranking.with_strengths(docs, weights).drop("text"))
    if quantile is None:
        quantile = quality_ranking.tune_quantile(ranked_df, labels)
    scored_df = quality_ranking.apply_quantile_cutoff(
        ranked_df, quantile, score_at_cut=QUALITY_THRESHOLD
    )
    return scored_df.select(
        *_prediction_columns(QUALITY_FOLD, QUALITY_THRESHOLD), "kept", "strength"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences that it declares."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents")).drop(
        "text", "notices"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the confirmed toxic documents and score every document for toxicity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = toxicity.score_toxicity(
        docs, fit_toxicity_classifier(spark, docs, data_dir)
    )
    return scored_df.select(*_prediction_columns(TOXICITY_FOLD, toxicity.THRESHOLD))


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    shards: int = 40,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all documents in random order to shards with equal row counts, and return each one's shard and slot."""
    docs = read_corpus_table(spark, data_dir, "documents", all_columns=True)
    folder = f"{resolve_output_folder(spark, output_dir)}/shards"
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(
        docs, folder, shards=shards, seed=seed, bucket_bytes=bucket_bytes
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component of near-duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def fixity_audit(spark: SparkSession, data_dir: str, *, replica: str) -> DataFrame:
    """Compare the web archive in ``data_dir`` with its ``replica`` and report where they differ."""
    return audit_replicas(spark, data_dir, replica)


def _prediction_columns(fold: Fold, threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        fold.holds_out().alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
