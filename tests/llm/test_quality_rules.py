import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from faultscope.llm import jobs
from faultscope.llm.quality_rules import (
    COUNT_COLUMNS,
    MIN_SCORE,
    VERDICT_COLUMNS,
    drop_low_quality,
    fit_log_ratios,
    evaluate_quality,
)
from tests.llm.support import (
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import assert_same_rows

NEUTRAL = [0.0] * 8


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = (
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return len(words), *counts, len(words) < 50 or 2 * len(repeated) > len(words)


def test_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "c\n", "A\t", "#|<> ", "é ", "\n", "ab"]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(150))))
        for n in range(200)
    ]
    verdicts = evaluate_quality(documents(spark, rows), NEUTRAL).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_same_rows(
        verdicts, [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    ids_by_hash = spark.range(300_000).groupBy(
        F.expr("xxhash64(string(id), 'x', 'y') & 4294967295")
    )
    id_a, id_b = (
        ids_by_hash.agg(F.collect_list("id").alias("ids"))
        .where("size(ids) = 2")
        .first()
        .ids
    )
    texts = [f"{id_a} x y {id_b} x y", f"{id_a} x y a {id_b} x y b {id_a} x y"]
    assert collect_by_id(
        evaluate_quality(documents(spark, enumerate(texts)), NEUTRAL), "n_repeat_words"
    ) == {0: 0, 1: 6}


def test_base_rules_at_boundary_values(spark):
    def make_distinct_words(start: int, count: int) -> str:
        return " ".join(f"w{n}" for n in range(start, start + count))

    half_repeated = f"{make_distinct_words(0, 25)} {make_distinct_words(100, 50)} {make_distinct_words(0, 25)}"
    texts = [
        make_distinct_words(0, 49),
        make_distinct_words(0, 50),
        half_repeated,
        half_repeated.replace("w100 ", ""),
        None,
    ]
    kept_by_id = collect_by_id(
        evaluate_quality(documents(spark, enumerate(texts)), NEUTRAL), "kept"
    )
    assert kept_by_id == {0: False, 1: True, 2: True, 3: False, 4: False}


def test_score_is_the_mean_log_ratio(spark):
    def hash_to_buckets(text: str) -> list[int]:
        hashes = [
            zlib.crc32(token.encode()) for token in re.findall(r"\w+|[#!,]+", text)
        ]
        return [
            value % 64
            for token_hash, next_hash in pairwise([*hashes, 0])
            for value in (token_hash, token_hash >> 26 ^ next_hash)
        ]

    texts = ["a b, c a b", "b c d", "x## y!! x##", ""]
    trusted_counts, raw_counts = (
        Counter(bucket for text in corpus for bucket in hash_to_buckets(text))
        for corpus in (texts[:2], texts)
    )

    def log_ratio(bucket: int) -> float:
        return math.log(
            (trusted_counts[bucket] + 10)
            / (trusted_counts.total() * raw_counts[bucket] / raw_counts.total() + 10)
        )

    docs = documents(spark, enumerate(texts))
    scores = collect_by_id(
        evaluate_quality(
            docs, fit_log_ratios(docs.where("doc_id < 2"), docs, bucket_bits=6)
        ),
        "score",
    )
    ratios_per_doc = [list(map(log_ratio, hash_to_buckets(text))) for text in texts]
    assert scores == pytest.approx(
        {
            n: sum(ratios) / max(len(ratios), 1)
            for n, ratios in enumerate(ratios_per_doc)
        },
        abs=1e-4,
    )


def test_sample_corpus_verdicts_match_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    verdicts = jobs.quality_verdicts(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    outcomes = Counter(
        (row["quality"], row["kept"])
        for row in collect_dicts(verdicts)
        if not row["base_failed"]
    )
    assert outcomes.keys() == {(1, True), (0, False)}


def test_scores_keep_margin_from_threshold_with_small_trusted_set(spark, data_root):
    verdicts = jobs.quality_verdicts(spark, data_root / "sf0.001").where(
        "NOT base_failed"
    )
    assert verdicts.where(F.abs(F.col("score") - MIN_SCORE) < 0.1).isEmpty()


def test_drops_low_quality_and_keeps_unlabelled_prose(spark):
    low_quality_rows = [
        (n, generate_text(n).replace(" ", "### ")) for n in range(200, 220)
    ]
    docs = documents(
        spark, [(n, generate_text(n)) for n in range(200)] + low_quality_rows
    )
    filtered = drop_low_quality(docs, fit_log_ratios(docs.where("doc_id < 80"), docs))
    assert sorted(collect_by_id(filtered, "text")) == list(range(200))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(filtered))


def test_empty_trusted_set_yields_zero_log_ratios(spark):
    docs = documents(spark, [(1, generate_text(1)), (2, None)])
    assert set(fit_log_ratios(docs.limit(0), docs)) == {0.0}


def test_empty_table_and_clashing_columns(spark):
    empty_docs = documents(spark, [])
    assert (
        evaluate_quality(empty_docs, fit_log_ratios(empty_docs, empty_docs)).count()
        == 0
    )
    docs = with_clashing_columns(documents(spark, [(1, generate_text(1))]))
    assert_input_columns_preserved(
        evaluate_quality(docs, NEUTRAL), [*COUNT_COLUMNS, *VERDICT_COLUMNS]
    )
    assert_input_columns_preserved(drop_low_quality(docs, NEUTRAL))
