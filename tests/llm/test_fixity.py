import gzip
import random
from pathlib import Path

import pyarrow as pa
import pytest

from faultscope.llm.fixity import (
    audit_replicas,
    compare_merkle_trees,
    read_tree_level,
    write_merkle_trees,
)
from faultscope.llm.warc import scan_spans, write_warc
from tests.llm.support import make_edge_case_rows, collect_dicts, with_clashing_columns
from tests.support import assert_same_rows, make_df

PAGES_SCHEMA = "page_id long, url string, html string"
CRAWLED_AT = "2025-01-31T12:00:00Z"
LOCATION_COLUMNS = ("file", "verdict", "offset", "in_primary", "in_replica")


def read_spans(content: bytes) -> list:
    return list(scan_spans(pa.BufferReader(content)))


def write_archive(archive_dir: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (archive_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / f"{name}.warc.gz").write_bytes(content)
    return str(archive_dir)


def corrupt_bytes(content: bytes, *offsets: int) -> bytes:
    """Return a copy with the bytes at ``offsets`` inverted to simulate corruption."""
    corrupted = bytearray(content)
    for offset in offsets:
        corrupted[offset] ^= 0xFF
    return bytes(corrupted)


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory) -> bytes:
    """Return a valid WARC file of 200 records that spans several byte ranges."""
    archive_dir = tmp_path_factory.mktemp("sound")
    rows = [
        (n, f"https://site.example/{n}", random.Random(n).randbytes(1500).hex())
        for n in range(200)
    ]
    (row,) = write_warc(
        make_df(spark, PAGES_SCHEMA, rows).coalesce(1),
        str(archive_dir),
        crawled_at=CRAWLED_AT,
    ).collect()
    return (archive_dir / row.file).read_bytes()


def test_edge_case_pages_round_trip(spark, tmp_path):
    urls = [None, "", "https://site.example/é b\r\nWARC-Type: forged"]
    rows = [
        (page_id, urls[n % 3], html)
        for n, (page_id, html) in enumerate(make_edge_case_rows())
    ] * 2
    files = write_warc(
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows)),
        str(tmp_path),
        crawled_at=CRAWLED_AT,
    )
    blocks, target_uris = [], set()
    for row in files.collect():
        content = (tmp_path / row.file).read_bytes()
        for offset, length, headers in read_spans(content):
            blocks.append(
                gzip.decompress(content[offset : offset + length])
                .partition(b"\r\n\r\n")[2][:-4]
                .decode()
            )
            target_uris.add(headers["warc-target-uri"])
    assert sorted(blocks) == sorted(html or "" for _, _, html in rows)
    assert target_uris == {
        "about:blank",
        "https://site.example/%C3%A9%20b%0D%0AWARC-Type:%20forged",
    }
    assert {
        row["verdict"]
        for row in collect_dicts(audit_replicas(spark, str(tmp_path), str(tmp_path)))
    } == {"identical"}


def test_spans_cover_every_byte_despite_corruption(sound):
    content = sound[: read_spans(sound)[3].offset]
    for offset in range(0, len(content), 13):
        spans = read_spans(corrupt_bytes(content, offset))
        assert [span[:2] for span in spans] == [
            span[:2] for span in read_spans(content)
        ]


def test_audit_locates_each_type_of_corruption(spark, tmp_path, sound):
    offsets = [span.offset for span in read_spans(sound)]
    first_record = sound[: offsets[1]]
    primary = dict.fromkeys(["same", "deep/flips", "cut", "longer", "stamp"], sound)
    primary |= {
        "own fault": corrupt_bytes(sound, offsets[9] + 50),
        "lost": first_record,
    }
    replica = {
        "same": sound,
        "deep/flips": corrupt_bytes(sound, 0, offsets[120] + 99, offsets[121] + 99),
        "cut": sound[: offsets[198] + 10],
        "longer": sound + b"stray",
        # The timestamp in a gzip member's header is not covered by a checksum.
        "stamp": corrupt_bytes(sound, offsets[50] + 4),
        "own fault": sound,
        "added": first_record,
    }
    audit_df = audit_replicas(
        spark,
        write_archive(tmp_path / "a", primary),
        write_archive(tmp_path / "b %41", replica),
    )
    expected = [
        ("same", "identical", None, None, None),
        ("deep/flips", "different", 0, "sound", "unreadable"),
        ("deep/flips", "different", offsets[120], "sound", "unreadable"),
        ("deep/flips", "different", offsets[121], "sound", "absent"),
        ("cut", "different", offsets[198], "sound", "unreadable"),
        ("cut", "different", offsets[199], "sound", "absent"),
        ("longer", "different", len(sound), "absent", "unreadable"),
        ("stamp", "different", offsets[50], "sound", "sound"),
        ("own fault", "different", offsets[9], "unreadable", "sound"),
        ("lost", "primary only", 0, "sound", "absent"),
        ("added", "replica only", 0, "absent", "sound"),
    ]
    assert_same_rows(
        audit_df.select(*LOCATION_COLUMNS),
        [(f"{name}.warc.gz", *rest) for name, *rest in expected],
    )
    assert (
        audit_df.filter("file = 'own fault.warc.gz'").first().target_uri
        == "https://site.example/9"
    )


def test_merkle_comparison_skips_matching_subtrees(spark, tmp_path, sound):
    variants = {
        "a": sound,
        "b": corrupt_bytes(sound, 30),
        "c": corrupt_bytes(sound, 30, len(sound) - 30),
    }
    for name, content in variants.items():
        write_merkle_trees(
            spark,
            write_archive(tmp_path / name, {"one": content}),
            f"{tmp_path}/{name}-trees",
        )
    # Combine c's leaves with b's upper levels, so that c's second corrupt byte is below a matching node.
    for level in range(5):
        nodes = read_tree_level(
            spark, f"{tmp_path}/{'b' if level else 'c'}-trees", level
        )
        nodes.write.parquet(f"{tmp_path}/grafted/level={level}")
    assert (
        compare_merkle_trees(
            spark, f"{tmp_path}/a-trees", f"{tmp_path}/c-trees"
        ).count()
        == 2
    )
    assert [
        row.offset
        for row in compare_merkle_trees(
            spark, f"{tmp_path}/a-trees", f"{tmp_path}/grafted"
        ).collect()
    ] == [0]


def test_empty_archives(spark, tmp_path):
    assert (
        write_warc(
            make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "a"), crawled_at=CRAWLED_AT
        ).count()
        == 0
    )
    assert (
        audit_replicas(
            spark, str(tmp_path / "a"), write_archive(tmp_path / "b", {"empty": b""})
        ).count()
        == 0
    )
