import random
import re

import pytest

from faultscope.llm import decontamination
from faultscope.llm.decontamination import (
    CONTAMINATION_COLUMNS,
    OverlapRule,
    drop_contaminated,
    mark_contamination,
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
from tests.support import assert_same_rows, make_df

BENCHMARK_ITEM = generate_text(900, 20)


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", items)


def reference_overlaps(text: str, items: dict[int, str]) -> tuple[set, set]:
    """Return the overlapping word positions and matched item IDs, using brute-force n-gram comparison."""
    words = re.findall(r"\w+", text.lower())
    covered_positions = set()
    matched_ids = set()
    for item_id, item in items.items():
        item_words = item.split()
        width, max_mismatches = (
            (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
        )
        for start in range(len(words) - width + 1 if width >= 8 else 0):
            window = words[start : start + width]
            if any(
                sum(map(str.__ne__, window, item_words[i : i + width]))
                <= max_mismatches
                for i in range(len(item_words) - width + 1)
            ):
                covered_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return covered_positions, matched_ids


@pytest.mark.parametrize("filter_bits", [1 << 27, 256])
def test_overlaps_match_brute_force_reference(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(1)
    items = {
        n: generate_text(500 + n, length)
        for n, length in enumerate([5, 8, 12, 13, 14, 30, 150])
    }
    texts = {}
    for n in range(70):
        passage = items[n % len(items)].split()
        doc_words = generate_text(n, rng.randrange(140)).split()
        for _ in range(rng.randrange(1 + len(passage) // 4)):
            passage[rng.randrange(len(passage))] = "replaced"
        insert_pos = rng.randrange(len(doc_words) + 1)
        texts[n] = " ".join(
            [
                *doc_words[:insert_pos],
                ", ".join(passage).upper(),
                *doc_words[insert_pos:],
            ]
        )

    marked = collect_dicts(
        mark_contamination(
            documents(spark, texts.items()), make_benchmark_df(spark, items.items())
        )
    )
    assert (
        len(marked) == len(texts)
        and 30 < sum(row["contaminated"] for row in marked) < 60
    )
    for row in marked:
        covered_positions, matched_ids = reference_overlaps(row["text"], items)
        assert {
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        } == covered_positions
        assert [row[name] for name in CONTAMINATION_COLUMNS[:3]] == [
            bool(matched_ids),
            len(covered_positions),
            sorted(matched_ids),
        ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("########",))


def test_overlaps_do_not_cross_document_boundaries(spark):
    words = BENCHMARK_ITEM.split()
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(1, " ".join(words[:10])), (2, " ".join(words[10:]))],
    ).coalesce(1)
    assert collect_by_id(
        mark_contamination(docs, make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])),
        "contaminated",
    ) == {1: False, 2: False}


def test_edge_case_rows_in_documents_and_benchmark(spark):
    contaminated = [
        (7, f"{generate_text(5, 100_000)} {BENCHMARK_ITEM}"),
        (None, BENCHMARK_ITEM),
        (50, BENCHMARK_ITEM),
        (50, BENCHMARK_ITEM),
    ]
    docs = documents(spark, make_edge_case_rows() + contaminated)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (None, BENCHMARK_ITEM),
            (3, BENCHMARK_ITEM),
            (3, BENCHMARK_ITEM),
            (4, None),
            (5, ""),
        ],
    )
    expected = [(*row, False, []) for row in make_edge_case_rows()] + [
        (*row, True, [3]) for row in contaminated
    ]
    assert_same_rows(
        mark_contamination(docs, benchmark_df).select(
            "doc_id", "text", "contaminated", "item_ids"
        ),
        expected,
    )
    assert_same_rows(drop_contaminated(docs, benchmark_df), make_edge_case_rows())


def test_empty_tables_and_clashing_columns(spark):
    assert (
        mark_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
        ).count()
        == 0
    )
    docs = with_clashing_columns(documents(spark, [(1, BENCHMARK_ITEM)]))
    assert_input_columns_preserved(
        mark_contamination(docs, make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])),
        CONTAMINATION_COLUMNS,
    )
    assert_input_columns_preserved(
        drop_contaminated(docs, make_benchmark_df(spark, []))
    )
