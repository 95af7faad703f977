import hashlib
import json
import random
import string
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from faultscope.llm import jobs
from faultscope.llm.bpe import BytePairCodec, decode_documents, encode_documents
from faultscope.llm.tables import resolve_tokenizer_path
from tests.llm.support import (
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path) -> BytePairCodec:
    return BytePairCodec(json.loads(Path(path).read_bytes()))


def assert_matches_reference_tokenizer(codec, tokenizer, texts):
    encoded = codec.encode(pa.array(texts))
    for text, ids, expected in zip(
        texts,
        encoded.to_pylist(),
        tokenizer.encode_batch(texts, add_special_tokens=False),
    ):
        assert ids == expected.ids, repr(text[:200])
    assert codec.decode(encoded).to_pylist() == texts


def test_random_text_encoding_matches_reference(codec, library):
    rng = random.Random(0)
    fragments = [
        *"  '''\n\t \x1fstmdrevlaaS10.!é語🧪",
        "'re",
        "'ll",
        "<|endoftext|>",
        "<|",
        "|>",
        " the",
        "====",
    ]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)
        ]
        assert_matches_reference_tokenizer(codec, library, texts)


def test_unicode_tokenization_matches_reference(codec, library):
    characters = [
        chr(codepoint)
        for codepoint in range(0, sys.maxunicode, 7)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [
        "".join(f"{char}'s" for char in characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    assert_matches_reference_tokenizer(codec, library, texts)


def test_very_long_words_and_empty_texts_match_reference(codec, library):
    long_words = [
        "".join(random.Random(0).choices(letters, k=100_000))
        for letters in ("ACGT", string.ascii_lowercase)
    ]
    assert_matches_reference_tokenizer(
        codec, library, ["a" * 50_001, *long_words, "=" * 999]
    )
    assert_matches_reference_tokenizer(codec, library, ["", ""])


def test_partial_utf8_decoding_matches_reference(codec, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=rng.randrange(9))
        for _ in range(3000)
    ]
    assert codec.decode(pa.array(id_lists)).to_pylist() == library.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            documents(spark, []), resolve_tokenizer_path(jobs.WORD_TOKENIZER)
        )


def test_edge_case_rows_round_trip(spark, path, library):
    expected = [
        (doc_id, text, library.encode(text or "").ids, text or "")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        decode_documents(
            encode_documents(documents(spark, make_edge_case_rows()), path), path
        ),
        expected,
    )


def test_decode_skips_null_arrays_and_invalid_ids(spark, path):
    encoded = make_df(
        spark,
        "doc_id long, token_ids array<int>",
        [(1, None), (2, []), (3, [64, None, -5, 65])],
    )
    assert collect_by_id(decode_documents(encoded, path), "decoded") == {
        1: "",
        2: "",
        3: "ab",
    }


def test_sample_corpus_digests_match_reference(spark, data_root, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = pq.read_table(
        data_root / "sf0.001/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    assert_same_rows(
        jobs.bpe_round_trip(spark, data_root / "sf0.001"),
        [build_expected_row(**row) for row in rows],
    )


def test_empty_table_and_clashing_columns(spark, path):
    assert (
        decode_documents(encode_documents(documents(spark, []), path), path).collect()
        == []
    )
    assert_input_columns_preserved(
        encode_documents(with_clashing_columns(documents(spark, [(1, "a")])), path),
        ["token_ids"],
    )
