import random
import re

from faultscope.llm.license_notices import NOTICES, Notice
from faultscope.llm.licenses import LICENSE_COLUMNS, scan_licenses
from tests.llm.support import (
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import assert_same_rows

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_base_signals(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrases_match_brute_force_reference(spark):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "cc_by",
        "General\nPublic",
        "license",
        "licenseé",
        "ALL rights",
        "reserved.",
        "x",
        "ÉCC",
    ]
    rows = make_edge_case_rows() + [
        (100 + n, " ".join(rng.choices(fragments, k=rng.randrange(30))))
        for n in range(300)
    ]
    rows += [
        (98, "cc by " * 30_000),
        (99, f"{generate_text(9, 100_000)} all rights reserved"),
    ]
    result_df = scan_licenses(documents(spark, rows)).select(
        "doc_id", *LICENSE_COLUMNS[:5]
    )
    assert_same_rows(
        result_df, [(doc_id, *reference_base_signals(text)) for doc_id, text in rows]
    )


def test_detects_every_notice_at_correct_position(spark):
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 7)} {notice.wording} {generate_text(n, 9)}")
            for n, notice in enumerate(NOTICES)
        ],
    )
    for row in collect_dicts(scan_licenses(docs)):
        matches = {
            (notice["start"], notice["label"], notice["coverage"])
            for notice in row["notices"]
        }
        assert (7, NOTICES[row["doc_id"]].label, 1.0) in matches and row["score"] == 1


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    expected = {
        "Released under the MIT License.": "mit",
        "She went to MIT, and later got her license under the table.": "",
        "Licensed to you under the Apache License (Version 2.0)": "apache-2.0",
        "Apache License, Version 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 1.1": "",
        "version apache 2 licensed 0 the under license": "",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Permission is hereby granted, free of charge, to any entity receiving a copy of this software": "mit",
        "Permission is hereby granted, for a charge, to any person obtaining a copy of this software and files": "",
    }
    docs = documents(
        spark, [*enumerate(expected), *((None, "under the") for _ in range(50))]
    )
    labels = collect_by_id(scan_licenses(docs), "labels")
    assert {text: labels[n] for n, text in enumerate(expected)} == expected


def test_rare_corpus_words_have_higher_weight(spark):
    notice = Notice("own", "common usual key rare scarce", ("key",))
    rows = [
        (1, "common usual key x y"),
        (2, "x y key rare scarce"),
        *((None, "common usual") for _ in range(50)),
    ]
    assert collect_by_id(scan_licenses(documents(spark, rows), [notice]), "labels") == {
        1: "",
        2: "own",
        None: "",
    }


def test_empty_table_and_clashing_columns(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    result_df = scan_licenses(with_clashing_columns(documents(spark, [(1, None)])))
    assert_input_columns_preserved(result_df, LICENSE_COLUMNS)
    assert_same_rows(
        result_df.select(*LICENSE_COLUMNS), [(0, 0, None, None, "", "", 0.0, [])]
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
