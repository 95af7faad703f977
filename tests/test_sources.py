"""Tests for reading tables, the database and directory trees."""

import os
from datetime import UTC
from functools import partial

import pytest
from faultscope.functions.rules import BUILT_IN_RULES
from faultscope.operators.log_files import split_files_into_lines
from faultscope.plans import log_files
from faultscope.plans.sql import load_statements
from faultscope.sources.log_store import LogTree
from faultscope.sources.schemas import SCHEMAS, SchemaError
from faultscope.sources.tables import read_table, stream_table
from tests.awkward import LINK, generate_edge_case_tables
from tests.support import (
    add_rows,
    assert_same_rows,
    parse_ts,
    collect_sorted_column,
    make_df,
    collect_rows,
    run_sql,
)

# Dummy credential for tests only.
PASSWORD = "not-a-real-password"

EVENTS = [
    (1, 41, "RUNNING ", parse_ts("2024-03-10 02:30:00.000001")),
    (1, 41, "RUNNING ", parse_ts("2024-03-10 02:30:00.000001")),
    (2, None, None, None),
    *((10**12 + number, 42, "", parse_ts("2024-11-03 01:30")) for number in range(9)),
]
PARAMETERS = [(41, "options", "é🧪\n" * 3000), (41, "mode", None)]


@pytest.mark.parametrize("reader", [read_table, stream_table])
def test_missing_columns_raise_schema_error(spark, tmp_path, reader):
    spark.range(1).write.parquet(str(tmp_path / "tasks.parquet"))
    with pytest.raises(SchemaError, match="task_id, name, host"):
        reader(spark, tmp_path, "tasks")


def test_read_table_rejects_incomplete_write(spark, tmp_path):
    (tmp_path / "tasks.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no finished table"):
        read_table(spark, tmp_path, "tasks")


def test_extra_columns_and_narrower_types_are_allowed(spark, tmp_path):
    source_df = make_df(
        spark,
        "line string, extra int, pos int, file_path string",
        [("text", 0, 1, "a.log")],
    )
    source_df.write.parquet(str(tmp_path / "script_lines.parquet"))
    result_df = read_table(spark, tmp_path, "script_lines")
    assert result_df.schema == SCHEMAS["script_lines"]
    assert collect_rows(result_df) == [("a.log", 1, "text")]


@pytest.fixture(scope="module")
def share(tmp_path_factory):
    """Write the same files to a ``log_files`` table and a directory tree; return the data directory and tree root."""
    tables = generate_edge_case_tables()
    tree_root = tmp_path_factory.mktemp("share")
    tables["log_files"] = [
        row
        for row in tables["log_files"]
        if row[0].startswith("S:/") and row[2] is not None
    ]
    for path, modified_at, content in tables["log_files"]:
        local_path = tree_root / path.removeprefix("S:/")
        local_path.parent.mkdir(parents=True, exist_ok=True)
        local_path.write_bytes(content)
        mtime_ns = (
            int(modified_at.replace(tzinfo=UTC).timestamp()) * 10**9
            + modified_at.microsecond * 1000
        )
        os.utime(local_path, ns=(mtime_ns, mtime_ns))
    return add_rows(tmp_path_factory.mktemp("tables"), tables), str(tree_root)


@pytest.mark.parametrize(
    "job",
    [
        log_files.log_file_discovery,
        log_files.log_file_landing,
        log_files.workspace_log_triage,
    ],
)
def test_log_tree_results_match_sql_on_log_files_table(spark, share, job):
    data_dir, tree_root = share
    expected = run_sql(data_dir, load_statements()[job.__name__])[1]
    assert expected
    assert_same_rows(job(spark, data_dir, log_tree=tree_root, shown_as="S:"), expected)


def test_log_tree_triage_needs_no_tables_and_does_not_follow_links_outside_root(
    spark, tmp_path
):
    log_dir = tmp_path / "share" / "w" / "02_Logs"
    log_dir.mkdir(parents=True)
    (tmp_path / "outside.txt").write_text("error outside")
    (log_dir / "_a.log").write_text(f"{LINK}S:/../outside.txt\nValueError")
    roots = ("S:/w", "S:\\w\\", "S:/gone")
    triage_df = log_files.workspace_log_triage(
        spark,
        tmp_path,
        log_tree=tmp_path / "share",
        shown_as="S:",
        roots=roots,
        rules=BUILT_IN_RULES,
    )
    assert collect_rows(triage_df) == [
        ("ValueError", None, None, "S:/w/02_Logs/_a.log", "S:/../outside.txt")
    ]


@pytest.mark.parametrize("piece_bytes", [1, 7, 9000])
def test_chunked_read_matches_whole_file_read(spark, tmp_path, piece_bytes):
    mixed_content = "a\r\n\r\né€\r\rb\n\nlast".encode()
    files = {"mixed": mixed_content, "late latin": mixed_content + b"\n\xe9\r\n"}
    if piece_bytes > 1:
        files["long lines"] = b"x" * 17190 + b"\r\n" + b"y" * 9000 + b"\rz"
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    tree = LogTree(spark, str(tmp_path), "S:", piece_bytes)
    expected_df = split_files_into_lines(
        make_df(
            spark,
            "log_files",
            [(f"S:/{name}", None, content) for name, content in files.items()],
        )
    )
    assert_same_rows(tree.read(tree.files()).lines, collect_rows(expected_df))


@pytest.mark.parametrize("piece_bytes", [4, 9000])
def test_files_deleted_or_truncated_after_listing_are_quarantined(
    spark, tmp_path, monkeypatch, piece_bytes
):
    share_dir = tmp_path / "share"
    share_dir.mkdir()
    for name in ("sound", "gone", "shortened"):
        (share_dir / name).write_text("one\ntwo\nthree\n")

    class MutatingLogTree(LogTree):
        def read(self, listing):
            (share_dir / "gone").unlink()
            (share_dir / "shortened").write_text("one\ntwo\n")
            return super().read(listing)

    monkeypatch.setattr(
        log_files, "LogTree", partial(MutatingLogTree, piece_bytes=piece_bytes)
    )
    landed_df = log_files.log_file_landing(
        spark, tmp_path, output_dir=tmp_path, log_tree=share_dir, shown_as="S:"
    )
    assert collect_sorted_column(landed_df, "file_path") == ["S:/sound"] * 3
    assert collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/unreadable_log_files"), "file_path"
    ) == ["S:/gone", "S:/shortened"]


def test_invalid_paths_are_recorded_as_skipped_without_failing_job(spark, tmp_path):
    log_dir = tmp_path / "share" / "w" / "02_Logs"
    overlong_path = f"S:/{'long' * 100}"
    (log_dir / os.fsdecode(b"\xe9t\xe9")).mkdir(parents=True)
    for name in (b"a.log", b"caf\xe9.log", b"stray \xff.txt"):
        (log_dir / os.fsdecode(name)).write_text(f"{LINK}{overlong_path}\nValueError")
    options = {
        "log_tree": tmp_path / "share",
        "shown_as": "S:",
        "roots": ("S:/w",),
        "rules": BUILT_IN_RULES,
    }
    triage_df = log_files.workspace_log_triage(
        spark, tmp_path, output_dir=tmp_path, **options
    )
    assert collect_sorted_column(triage_df, "script_file_path") == [
        "S:/w/02_Logs/a.log"
    ]
    skipped_paths = collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/skipped_log_files"), "file_path"
    )
    assert skipped_paths == [
        overlong_path,
        *(f"S:/w/02_Logs/{name}" for name in ("café.log", "stray ÿ.txt", "été")),
    ]


def test_listing_raises_for_existing_but_unlistable_directory(spark, tmp_path):
    (tmp_path / "circle").symlink_to(tmp_path / "circle")
    (tmp_path / "file").write_text("no folder")
    tree = LogTree(spark, str(tmp_path), "S:")
    assert tree.files(
        make_df(
            spark, "folder string", [("S:/missing",), ("S:/file",), ("S:/file/below",)]
        )
    ).isEmpty()
    with pytest.raises(Exception, match="circle"):
        tree.files(make_df(spark, "folder string", [("S:/circle",)]))


def test_landing_ingests_new_files_once_and_records_unreadable_files(spark, tmp_path):
    modified_at = parse_ts("2024-01-01")
    output_dir = tmp_path / "output"
    data_dir = add_rows(
        tmp_path,
        {
            "log_files": [
                ("a", modified_at, b"one\ntwo"),
                ("locked", modified_at, None),
                ("empty", modified_at, b""),
            ]
        },
    )
    log_files.log_file_landing(spark, data_dir, output_dir=output_dir)
    add_rows(tmp_path, {"log_files": [("b", modified_at, b"\xe9")]})
    assert_same_rows(
        log_files.log_file_landing(spark, data_dir, output_dir=output_dir),
        [("a", 1, "one", "utf-8"), ("a", 2, "two", "utf-8"), ("b", 1, "é", "latin-1")],
    )
    assert collect_rows(
        spark.read.parquet(str(output_dir / "unreadable_log_files"))
    ) == [("locked", modified_at)]
