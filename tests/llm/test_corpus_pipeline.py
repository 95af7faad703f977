from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from faultscope.llm import jobs
from faultscope.llm.tables import resolve_tokenizer_path
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, run_concurrently

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_ITEM = generate_text(9000, 25)


def write_corpus(spark, corpus_dir: Path, docs, labels, benchmark_items=()) -> str:
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean = [(n, generate_text(n)) for n in range(100, 400)]
    # "grompf" is a synthetic stand-in for a toxic word.
    toxic = [(n, f"{generate_text(n)} grompf") for n in range(400, 460)]
    low_quality = [(n, generate_text(n).replace(" ", "### ")) for n in range(500, 530)]
    too_short = [
        row for row in make_edge_case_rows() if len((row[1] or "").split()) < 50
    ]
    duplicates = [
        (600, generate_text(100)),
        (601, generate_text(101).replace(" ", "\n")),
    ]
    contaminated = [(700, f"{generate_text(700)} {BENCHMARK_ITEM}")]
    rows = (
        clean + toxic + low_quality + duplicates + contaminated + make_edge_case_rows()
    )
    labels = [(n, 1, int(n >= 400)) for n in range(100, 460, 2)] + [
        (None, 1, 1),
        (100, 1, 0),
        (101, None, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        docs,
        make_df(spark, LABELS_SCHEMA, labels),
        [(1, BENCHMARK_ITEM), (None, None)],
    )

    tokens = corpus_pipeline.run_pipeline(
        spark, corpus_dir, output_dir=f"{corpus_dir}/out"
    )
    dropped_by_stage = [
        toxic,
        low_quality + too_short,
        [*duplicates, (50, generate_text(2)), (51, generate_text(2))],
        contaminated,
    ]
    for (name, _), dropped_rows in zip(corpus_pipeline.STAGES, dropped_by_stage):
        for row in dropped_rows:
            rows.remove(row)
        stage_df = spark.read.parquet(f"{corpus_dir}/out/{name}")
        assert_input_columns_preserved(stage_df)
        assert_same_rows(stage_df.select("doc_id", "text"), rows)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    id_lists = [tokenizer.encode(text).ids for _, text in rows]
    assert_same_rows(
        tokens,
        [
            (doc_id, len(token_ids), token_ids, True)
            for (doc_id, _), token_ids in zip(rows, id_lists)
        ],
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows())).withColumn(
        "lang", F.lit(None).cast("string")
    )
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        docs,
        make_df(spark, LABELS_SCHEMA, [(50, 1, 0), (None, None, None)]),
        [(1, BENCHMARK_ITEM)],
    )
    stages = dict(corpus_pipeline.STAGES)
    results = run_concurrently(
        lambda name: [
            row[:2] for row in collect_rows(stages[name](spark, docs, corpus_dir))
        ],
        stages,
    )

    dropped_duplicates = [
        (1, ""),
        make_edge_case_rows()[2],
        (None, None),
        (51, generate_text(2)),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    expected = {
        "toxicity": make_edge_case_rows(),
        "quality_rules": [
            row for row in make_edge_case_rows() if len(row[1] or "") > 200
        ],
        "near_duplicates": set(make_edge_case_rows()) - set(dropped_duplicates),
        "decontamination": make_edge_case_rows(),
        "bpe": [
            (doc_id, len(tokenizer.encode(text or "")))
            for doc_id, text in make_edge_case_rows()
        ],
    }
    for name in stages:
        assert_same_rows(results[name].result(), expected[name])


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert corpus_pipeline.run_pipeline(spark, corpus_dir).count() == 0


@pytest.mark.parametrize(
    ("job", "fold"),
    [
        (jobs.quality_scores, jobs.QUALITY_FOLD),
        (jobs.toxicity_scores, jobs.TOXICITY_FOLD),
    ],
)
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, data_root, tmp_path, job, fold
):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
        for table in ("documents", "labels")
    )
    flipped_labels = {
        name: F.when(fold.holds_out(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    modified_dir = write_corpus(
        spark,
        tmp_path,
        docs.select("doc_id", "text").repartition(5),
        labels.withColumns(flipped_labels),
    )
    scores = run_concurrently(
        lambda corpus_dir: collect_rows(job(spark, corpus_dir)),
        [modified_dir, f"{data_root}/sf0.001"],
    )
    assert_same_rows(*(future.result() for future in scores.values()))
