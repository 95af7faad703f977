import pytest
from pyspark.sql import functions as F

from faultscope.llm import jobs
from faultscope.llm.quality_ranking import (
    N_FEATURES,
    apply_quantile_cutoff,
    fit_ranker,
    build_preference_pairs,
    tune_quantile,
    with_strengths,
)
from tests.llm.support import (
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import make_df, collect_rows

LABELS_SCHEMA = "doc_id long, label int"
RANKED_SCHEMA = "doc_id long, strength double"


def test_held_out_recall_is_high_for_both_classes(spark, data_root):
    data_dir = data_root / "sf0.01"
    scored = jobs.quality_scores(spark, data_dir)
    assert (
        scored.filter("score BETWEEN 0 AND 1 AND kept = (predicted = 1)").count()
        == 1000
    )
    held_out = scored.filter("held_out").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    recalls = collect_rows(
        held_out.groupBy("quality").agg(F.avg(F.expr("int(predicted = quality)")))
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) >= 0.9


def test_ranker_trained_on_adjacent_grades_orders_unseen_documents(spark):
    def generate_graded_text(seed: int) -> str:
        return " ".join(
            word + "!" * (i % 4 < seed % 4)
            for i, word in enumerate(generate_text(seed).split())
        )

    docs = documents(spark, [(n, generate_graded_text(n)) for n in range(240)])
    preferences = make_df(
        spark,
        "winner_id long, loser_id long",
        [(n, n + 1) for n in range(200) if n % 4 < 3],
    )
    strengths = collect_by_id(
        with_strengths(docs.filter("doc_id >= 200"), fit_ranker(docs, preferences)),
        "strength",
    )
    grades = [n % 4 for n in sorted(strengths, key=strengths.get, reverse=True)]
    assert sum(map(int.__eq__, grades, sorted(grades))) >= 34


def test_preference_pairs_are_capped_and_prefer_positive_labels(spark):
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, n % 2) for n in range(500)] + [(None, 1), (1, 1), (7, None)],
    )
    pairs = collect_rows(build_preference_pairs(labels, max_per_label=20, opponents=3))
    assert len(pairs) == 60 and {
        (winner % 2, loser % 2) for winner, loser in pairs
    } == {(1, 0)}
    assert build_preference_pairs(labels.filter("label = 1")).count() == 0


@pytest.mark.parametrize(
    ("quantile", "n_dropped"), [(0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (1, 10)]
)
def test_quantile_cutoff_is_exact_and_keeps_ties(spark, quantile, n_dropped):
    ranked = make_df(
        spark,
        RANKED_SCHEMA,
        enumerate([-3.0, -2.0, 0.0, 0.0, 0.0, 0.001, 2.0, 3.0, 4.0, 100.0]),
    )
    rows = sorted(
        collect_dicts(apply_quantile_cutoff(ranked, quantile, score_at_cut=0.3)),
        key=lambda row: row["doc_id"],
    )
    expected = [n >= n_dropped for n in range(10)]
    assert (
        [row["kept"] for row in rows]
        == [row["score"] >= 0.3 for row in rows]
        == expected
    )


def test_tuned_quantile_is_midway_between_classes(spark):
    ranked = make_df(spark, RANKED_SCHEMA, [(n, float(n)) for n in range(10)])
    assert (
        tune_quantile(ranked, make_df(spark, LABELS_SCHEMA, [(1, 0), (6, 1), (9, 1)]))
        == 0.4
    )
    assert tune_quantile(ranked, make_df(spark, LABELS_SCHEMA, [])) == 0


def test_scores_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(0, 0), (12, 0), (50, 1), (51, 1), (51, 1), (None, 1), (3, None), (999, 0)],
    )
    ranked = with_strengths(docs, fit_ranker(docs, build_preference_pairs(labels)))
    rows = collect_dicts(apply_quantile_cutoff(ranked, tune_quantile(ranked, labels)))
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert {row["strength"] for row in rows if not row["text"]} == {0}
    assert len({row["score"] for row in rows if row["text"] == generate_text(2)}) == 1


def test_empty_table_and_clashing_columns(spark):
    empty_docs = documents(spark, [])
    empty_labels = make_df(spark, LABELS_SCHEMA, [])
    weights = fit_ranker(empty_docs, build_preference_pairs(empty_labels))
    assert weights == [0] * N_FEATURES
    ranked = with_strengths(empty_docs, weights)
    assert (
        apply_quantile_cutoff(ranked, tune_quantile(ranked, empty_labels)).collect()
        == []
    )
    assert_input_columns_preserved(
        with_strengths(with_clashing_columns(documents(spark, [(1, "a")])), weights),
        ["strength"],
    )
