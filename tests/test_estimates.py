"""Test that approximate jobs stay within their stated error bounds of the exact results."""

import random
from collections import Counter

import pytest

from faultscope.functions.rules import BUILT_IN_RULES
from faultscope.operators.estimates import (
    merge_monthly_sketches,
    estimate_distinct_tasks,
    find_frequent_error_templates,
)
from faultscope.operators.log_summaries import sample_logs_for_review
from faultscope.operators.similarity import find_nearest_logs
from faultscope.plans import attempts, logs, trends
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_rows,
    assert_same_rows,
    make_lines_df,
    collect_rows,
    query_shared_view,
    settings,
)


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "awkward":
        return add_rows(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())
    return str(data_root / request.param)


def test_distinct_task_estimates_are_within_five_percent(spark, data_dir, tmp_path):
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(
            trends.approx_failing_tasks(spark, data_dir, output_dir=tmp_path)
        )
    }
    exact = {
        row[:2]: row[2:] for row in query_shared_view(data_dir, "distinct_task_counts")
    }
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[key] == pytest.approx(counts, rel=0.05)
        for key, counts in exact.items()
    )

    sketches = spark.read.parquet(str(tmp_path / "monthly_task_sketches"))
    march_estimates = estimate_distinct_tasks(
        merge_monthly_sketches(sketches, "2024-03", "2024-03", "2024-03")
    )
    assert {row[:2] for row in collect_rows(march_estimates)} == {
        key for key in exact if key[1] == "2024-03"
    }


def test_wait_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    waits_by_host = dict(query_shared_view(data_dir, "sorted_queue_waits"))
    rows = collect_rows(attempts.approx_queue_wait_quantiles(spark, data_dir))
    assert {host: count for host, count, *_ in rows} == {
        host: len(waits) for host, waits in waits_by_host.items()
    }
    for host, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(int((quantile - 0.005) * count), 1)
            max_rank = min(int((quantile + 0.005) * count + 1), count)
            assert (
                waits_by_host[host][min_rank - 1]
                <= estimate
                <= waits_by_host[host][max_rank - 1]
            )


def test_finds_all_frequent_templates_and_excludes_rare_ones(spark, data_dir):
    exact = dict(query_shared_view(data_dir, "error_template_counts"))
    total = sum(exact.values())
    rows = collect_rows(logs.approx_frequent_errors(spark, data_dir))
    assert {row[0] for row in rows} >= {
        template for template, count in exact.items() if count >= 0.01 * total
    }
    for template, estimate, total_lines in rows:
        assert total_lines == total
        assert exact[template] >= 0.005 * total >= abs(estimate - exact[template])


def test_finds_frequent_template_when_cardinality_exceeds_sketch_capacity(spark):
    word_expr = "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 250 = 1 THEN 'seldom' ELSE id::string END"
    line_expr = (
        f"'error ' || translate({word_expr}, '0123456789', 'ABCDEFGHIJ') AS line"
    )
    lines = spark.range(200_000, numPartitions=9).selectExpr(line_expr)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        [(template, estimate, total)] = collect_rows(
            find_frequent_error_templates(lines, BUILT_IN_RULES)
        )
    assert (template, total) == ("error often", 200_000)
    assert abs(estimate - 2000) <= 0.001 * total


def compute_similarity_gaps(profiles: dict[str, set], rows: list[tuple]) -> list[float]:
    """Assert the exact invariants, then return each neighbour's Jaccard similarity gap to the true nearest neighbour."""

    def jaccard(left, right):
        return len(profiles[left] & profiles[right]) / len(
            profiles[left] | profiles[right]
        )

    max_similarity = {
        path: max(jaccard(path, other) for other in profiles if other != path)
        for path in profiles
    }
    assert sorted(row[0] for row in rows) == sorted(
        path for path in profiles if max_similarity[path] > 0
    )
    for path, neighbour, similarity in rows:
        assert neighbour != path
        assert similarity == pytest.approx(jaccard(path, neighbour))
        assert max_similarity[path] < 1 or similarity == 1
    return [max_similarity[path] - similarity for path, _, similarity in rows]


def find_neighbours(spark, profiles: dict[str, set]) -> list[tuple]:
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    files = {
        path: [
            f"error {run} {str(template).translate(digits_to_letters)}"
            for template in templates
            for run in (1, 22)
        ]
        for path, templates in profiles.items()
    }
    return collect_rows(
        find_nearest_logs(
            make_lines_df(spark, files | {"clean": ["fine"]}), BUILT_IN_RULES
        )
    )


def test_nearest_neighbours_are_exact_for_small_profiles(spark):
    rng = random.Random(5)
    profiles = {
        f"f{n}": set(rng.sample(range(40), rng.randrange(1, 11))) for n in range(150)
    }
    profiles |= {f"copy{n}": {1, 2} for n in range(80)} | {"alone": {99}}
    assert (
        max(compute_similarity_gaps(profiles, find_neighbours(spark, profiles))) < 1e-9
    )


def test_most_nearest_neighbours_are_within_tolerance_for_large_profiles(spark):
    rng = random.Random(6)
    clusters = [rng.sample(range(400), rng.randrange(10, 70)) for _ in range(15)]
    profiles = {
        f"f{n}": {template for template in rng.choice(clusters) if rng.random() < 0.7}
        | {rng.randrange(400)}
        for n in range(150)
    }
    profiles |= {"huge": set(range(300, 900)), "small": {899}}
    exceeds_tolerance = [
        gap > 0.1
        for gap in compute_similarity_gaps(profiles, find_neighbours(spark, profiles))
    ]
    assert sum(exceeds_tolerance) <= 0.1 * len(exceeds_tolerance)


def test_most_nearest_neighbours_are_within_tolerance_for_sample_logs(spark, data_root):
    data_dir = data_root / "sf0.01"
    template_rows = query_shared_view(
        data_dir,
        "errors",
        "file_path, list(template)",
        "WHERE source = 'spark' GROUP BY ALL",
    )
    profiles = {path: set(templates) for path, templates in template_rows}
    gaps = compute_similarity_gaps(
        profiles, collect_rows(logs.similar_failing_logs(spark, data_dir))
    )
    assert sum(gap > 0.1 for gap in gaps) <= 0.01 * len(gaps)


def test_sample_is_stratified_deterministic_and_unbiased_by_log_length(spark):
    files = {f"long{n}": ["error"] * 30 for n in range(100)} | {
        f"short{n}": ["error"] for n in range(100)
    }
    lines = make_lines_df(
        spark, files | {"rare": ["error", "fetch error"], "clean": ["fine"]}
    )
    sample = collect_rows(sample_logs_for_review(lines, BUILT_IN_RULES, per_class=60))
    assert Counter(row[2:] for row in sample) == {
        ("error", 200): 60,
        ("fetch error", 1): 1,
    }
    assert 18 <= sum(row[0].startswith("long") for row in sample) <= 42
    assert_same_rows(
        sample_logs_for_review(
            lines.union(lines).repartition(5), BUILT_IN_RULES, per_class=60
        ),
        sample,
    )
    assert set(
        collect_rows(
            sample_logs_for_review(lines, BUILT_IN_RULES, per_class=60, seed=1)
        )
    ) != set(sample)
