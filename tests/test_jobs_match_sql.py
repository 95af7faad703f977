"""Test that every job with a reference SQL statement matches DuckDB's result for that statement."""

from itertools import product

import pytest

from faultscope.cli import discover_jobs
from faultscope.plans.sql import load_statements
from faultscope.sources.schemas import SCHEMAS
from tests.awkward import SETTINGS, generate_edge_case_tables
from tests.support import (
    add_rows,
    assert_same_rows,
    collect_rows,
    run_sql,
    run_concurrently,
)

STATEMENTS = load_statements()
CASES = list(product(STATEMENTS, ["sample", "awkward", "empty"]))


@pytest.fixture(scope="module")
def data_dirs(data_root, tmp_path_factory):
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": add_rows(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": add_rows(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []) | SETTINGS
        ),
    }


@pytest.fixture(scope="module")
def results(spark, data_dirs, request):
    def run_case(case):
        job, dataset = case
        result_df = discover_jobs()[job](spark, data_dirs[dataset])
        return result_df.columns, collect_rows(result_df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return run_concurrently(
        run_case, [(params["job"], params["tables"]) for params in selected_params]
    )


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_job_matches_reference_sql(job, tables, data_dirs, results):
    columns, rows = results[job, tables].result()
    expected_columns, expected_rows = run_sql(data_dirs[tables], STATEMENTS[job])
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
