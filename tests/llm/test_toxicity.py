import pytest
from pyspark.sql import functions as F

from faultscope.llm import jobs
from faultscope.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic insults used as test data.
INSULTS = ("grompf", "blargh", "snerk")


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus in which every fifth document is toxic."""
    return documents(
        spark,
        [
            (n, generate_text(n) + f" {INSULTS[n % 3]}" * (n % 5 == 0))
            for n in range(1000)
        ],
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_toxicity(
        corpus,
        make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(0, 300, 5)]),
        prior=0.2,
    )


def test_positive_only_labels_detect_unlabelled_toxic_documents(corpus, model):
    scores = collect_by_id(score_toxicity(corpus, model), "score")
    assert sorted(
        doc_id for doc_id, score in scores.items() if score >= THRESHOLD
    ) == list(range(0, 1000, 5))


def test_held_out_recall_is_high_and_false_positive_rate_is_low(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (
        jobs.toxicity_scores(spark, data_dir).filter("held_out").join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        collect_rows(held_out.groupBy("toxic").agg(F.avg("predicted")))
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.02


def test_fit_is_invariant_to_partitioning_and_duplicates(spark, corpus, model):
    duplicates = corpus.filter("doc_id = 5").withColumn(
        "doc_id", F.explode(F.sequence(F.lit(2000), F.lit(2500)))
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, 1) for n in [*range(0, 300, 5), *range(2000, 2500), 5, None]]
        + [(10, None)],
    )
    assert (
        fit_toxicity(
            with_clashing_columns(corpus.union(duplicates)).repartition(7),
            labels,
            prior=0.2,
        )
        == model
    )


def test_keeps_edge_case_rows_and_detects_insults_at_any_position(spark, model):
    toxic_rows = [
        (None, "GROMPF!"),
        (1, f"{generate_text(8, 100_000)} snerk"),
        (2, "you blarghing one"),
    ]
    docs = documents(spark, make_edge_case_rows() + toxic_rows)
    assert_same_rows(drop_toxic(docs, model), make_edge_case_rows())
    rows = collect_dicts(score_toxicity(docs, model))
    assert {row["score"] for row in rows if not row["text"]} == {
        min(row["score"] for row in rows)
    }


@pytest.mark.parametrize("labels", [[], [(3, 1)], [(3, 1), (4, 0)]])
def test_drops_no_rows_with_insufficient_labels(spark, labels):
    docs = documents(spark, make_edge_case_rows())
    assert_same_rows(
        drop_toxic(docs, fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))),
        make_edge_case_rows(),
    )


def test_empty_table_and_clashing_columns(spark, model):
    empty_docs = documents(spark, [])
    assert (
        score_toxicity(
            empty_docs,
            fit_toxicity(empty_docs, make_df(spark, LABELS_SCHEMA, [(1, 1)])),
        ).collect()
        == []
    )
    docs = with_clashing_columns(documents(spark, [(1, "a")]))
    assert_input_columns_preserved(score_toxicity(docs, model), ["score"])
    assert_input_columns_preserved(drop_toxic(docs, model))
