"""Test sliced window functions against a sequential Python scan of each group."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from faultscope.operators.ordered import (
    SLICE,
    SLICE_ROWS_SETTING,
    scan_groups,
    with_slice_number,
    last_non_null,
    running_max,
    running_sum,
)
from tests.support import assert_same_rows, make_df, collect_rows, settings


@pytest.mark.parametrize(
    ("slice_rows", "keys"), [(1, ["key"]), (20, ["key"]), (10**9, ["key"]), (5, [])]
)
def test_scan_results_are_independent_of_slice_boundaries(spark, slice_rows, keys):
    rng = random.Random(slice_rows)
    positions = [*rng.sample(range(-(10**12), 10**12), 600), -(2**63), 2**63 - 1]
    sparse_marks = [None] * 30 + ["x", "y"]
    rows = [
        (rng.choice("aaabcdefgh"), pos, rng.randrange(-5, 9), rng.choice(sparse_marks))
        for pos in positions
    ]
    expected = []
    get_group_key = (lambda row: row[0]) if keys else (lambda row: "")
    for _, group in groupby(
        sorted(rows, key=lambda row: (get_group_key(row), row[1])), get_group_key
    ):
        group = list(group)
        for index, row in enumerate(group):
            amounts = [frame_row[2] for frame_row in group[: index + 1]]
            marks = [
                None,
                *(frame_row[3] for frame_row in group[: index + 1] if frame_row[3]),
            ]
            next_row = group[index + 1] if index + 1 < len(group) else [None] * 4
            expected.append(
                (*row, next_row[1], next_row[3], sum(amounts), max(amounts), marks[-1])
            )

    with settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        scanned_df = scan_groups(
            make_df(spark, "key string, pos bigint, amount bigint, mark string", rows),
            keys,
            ["pos"],
            look_ahead=["pos", "mark"],
            total=running_sum(F.col("amount")),
            peak=running_max(F.col("amount")),
            last_mark=last_non_null(F.col("mark")),
        )
    assert_same_rows(scanned_df, expected)


def test_running_sum_includes_ties(spark):
    rows = [(pos // 3, 1) for pos in range(90)]
    totals_df = scan_groups(
        make_df(spark, "pos int, amount int", rows),
        [],
        ["pos"],
        total=running_sum(F.col("amount")),
    )
    assert_same_rows(totals_df, [(pos, 1, 3 * pos + 3) for pos, _ in rows])


def test_large_group_is_sliced_even_with_identical_timestamps(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "0 AS ts", "id"
    )
    slice_sizes_df = (
        with_slice_number(df, ["key"], ["ts", "id"], starting_at=F.lit(True))
        .groupBy("key", SLICE)
        .count()
    )
    [(max_slice_rows, total_rows)] = collect_rows(
        slice_sizes_df.agg(F.max("count"), F.sum("count"))
    )
    assert total_rows == 60_000
    assert max_slice_rows < 4_000
