import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from faultscope.llm import jobs
from faultscope.llm.hamming_trie import iter_close_pairs, hamming_self_join
from faultscope.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_fingerprints,
)
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    reference_connected_components,
    collect_rows,
)


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def reference_pairs(fingerprints, max_distance: int) -> set:
    return {
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def reference_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints, canonical_ids = [
        fingerprint for _, fingerprint in doc_fingerprints
    ], {}
    for component in reference_connected_components(
        fingerprints, reference_pairs(fingerprints, 2)
    ):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in component and doc_id is not None
        ]
        canonical_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return [
        (doc_id, fingerprint, canonical_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def generate_skewed_fingerprints() -> list[int]:
    """Generate random walks that flip 1-3 bits per step, plus a cluster (about a third of all values) sharing a long prefix."""
    rng = random.Random(0)
    fingerprints = {0, 1 << 63, 2**64 - 1, 2**63 - 1}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(10):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 3))
            )
            fingerprints.add(fingerprint)
    return sorted(
        fingerprints | {0xABCDEF << 40 | rng.getrandbits(12) for _ in range(200)}
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_trie_traversal_finds_each_close_pair_once(distance):
    fingerprints = np.array(generate_skewed_fingerprints(), np.uint64)
    actual = [
        pair
        for a, b in iter_close_pairs(fingerprints, fingerprints, distance)
        for pair in zip(a.tolist(), b.tolist())
    ]
    assert sorted(actual) == sorted(
        reference_pairs(generate_skewed_fingerprints(), distance)
    )


@pytest.mark.parametrize("node_size", [8, 300])
def test_splitting_oversized_nodes_preserves_all_pairs(spark, node_size):
    signed_fingerprints = (
        np.array(generate_skewed_fingerprints(), np.uint64).view(np.int64).tolist()
    )
    edges = hamming_self_join(
        make_df(spark, "fingerprint long", zip(signed_fingerprints)),
        2,
        node_size=node_size,
    )
    assert sorted((a % 2**64, b % 2**64) for a, b in collect_rows(edges)) == sorted(
        reference_pairs(generate_skewed_fingerprints(), 2)
    )


def test_spanning_forest_preserves_components_with_fewer_edges(spark):
    fingerprints = [*range(256), *(0xFFF << 40 | low_bits for low_bits in range(64))]
    edges = collect_rows(
        hamming_self_join(
            make_df(spark, "fingerprint long", zip(fingerprints)), 2, spanning=True
        )
    )
    assert len(edges) == len(fingerprints) - 2 and sorted(
        map(len, reference_connected_components(fingerprints, edges))
    ) == [64, 256]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference(spark, size):
    actual = collect_rows(
        with_fingerprints(documents(spark, make_edge_case_rows()), size)
    )
    assert [fingerprint % 2**64 for _, _, fingerprint in actual] == [
        reference_fingerprint(text, size) for _, text, _ in actual
    ]


def test_groups_match_reference_for_edit_chains_and_edge_case_rows(spark):
    words = generate_text(7, 1500).split()
    rows = make_edge_case_rows()
    for step in range(80):
        words[step * 17] = "edited"
        rows.append((1000 - step, " ".join(words)))
    actual = collect_rows(
        find_near_duplicate_groups(
            with_clashing_columns(documents(spark, rows)), node_size=30
        )
    )
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, canonical_id)
            for doc_id, fingerprint, canonical_id in actual
        ],
        reference_groups(rows),
    )


def test_sample_corpus_matches_brute_force_reference(spark, data_root):
    table = pq.read_table(data_root / "sf0.01/documents.parquet")
    groups = reference_groups(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in groups
    ]
    assert_same_rows(jobs.near_duplicates(spark, data_root / "sf0.01"), expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    expected = [
        (1, generate_text(1)),
        (1, generate_text(2)),
        (None, generate_text(3)),
        (9, generate_text(4)),
        (5, None),
        (6, generate_text(5, 3000)),
    ]
    duplicates = [
        (1, generate_text(1)),
        (2, generate_text(1).upper()),
        (None, generate_text(3)),
        (None, generate_text(4)),
        (7, " "),
        (8, generate_text(5, 3001)),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(documents(spark, duplicates + expected))
    )
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)
    assert_input_columns_preserved(deduplicated)


def test_empty_table(spark):
    empty_docs = documents(spark, [])
    assert (
        find_near_duplicate_groups(empty_docs).collect()
        == drop_near_duplicates(empty_docs).collect()
        == []
    )
