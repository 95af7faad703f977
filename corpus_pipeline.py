"""Prepare training tokens: filter out toxic, low-quality, duplicate and contaminated documents, then tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory, which also contains ``labels``
and ``benchmark``. All stages but the last only filter rows and preserve extra columns, regardless of their names.
Every stage processes texts without truncation, treats null text as empty, accepts null ids and returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm import bpe, decontamination, jobs, quality_rules, simhash, toxicity
from faultscope.llm.columns import sanitized_text
from faultscope.llm.tables import read_corpus_table, resolve_tokenizer_path
from faultscope.sinks.folders import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus and labels in ``sf_dir``.

    Null and empty texts are kept. Identical texts are either all kept or all dropped.
    """
    model = jobs.fit_toxicity_classifier(
        spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir
    )
    return toxicity.drop_toxic(docs, model)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to those labelled as high quality.

    Null and empty texts are dropped as too short. Identical texts are either all kept or all dropped.
    """
    return quality_rules.drop_low_quality(
        docs, jobs.fit_quality_log_ratios(spark, docs, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row per group of exact or near duplicates, including duplicate rows.

    The row with the smallest id is kept, with nulls sorted last. Null and empty texts form a single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Identical texts are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, its token count and whether the ids decode back to its text.

    Null and empty texts produce no tokens. Duplicate rows are preserved and extra columns are dropped.
    """
    return bpe.encode_documents(
        docs, resolve_tokenizer_path(jobs.BYTE_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == sanitized_text()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to a new table under ``output_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents", all_columns=True)
    output_path = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs
