import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from faultscope.llm import jobs
from faultscope.llm.tables import resolve_tokenizer_path
from faultscope.llm.token_files import (
    TokenFile,
    TokenWriter,
    bits_per_token,
    pack,
    unpack,
)
from faultscope.llm.token_store import read_token_range, read_tokens, write_tokens
from faultscope.llm.word_cache import WordCache
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("width", [1, 3, 8, 13, 16, 17, 31, 32])
def test_bit_packing_is_dense_and_round_trips(width):
    token_ids = np.append(
        np.random.default_rng(width).integers(0, 1 << width, 100), (1 << width) - 1
    )
    packed = pack(token_ids, width)
    assert packed == sum(
        int(token_id) << width * n for n, token_id in enumerate(token_ids)
    ).to_bytes(-(-101 * width // 8), "little")
    assert unpack(packed, width, len(token_ids)).tolist() == token_ids.tolist()


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [bits_per_token(vocab_size) for vocab_size in (1, 2, 3, 65_536, 65_537)] == [
        1,
        1,
        2,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="fit"):
        pack(np.array([8]), 3)


def test_token_file_supports_arbitrary_range_reads():
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream, width=5, block_tokens=7)
    writer.add(pa.array([None, 4]), pa.array([list(range(10)), []]))
    writer.add(pa.array([9]), pa.array([list(range(10, 30))]))
    assert writer.finish() == (3, 30)
    buffer = stream.getvalue()
    token_file = TokenFile(pa.BufferReader(buffer))
    assert (token_file.doc_ids.to_pylist(), token_file.doc_offsets.tolist()) == (
        [None, 4, 9],
        [0, 10, 10, 30],
    )
    for start in range(31):
        for end in range(start, 31):
            assert token_file.read(start, end).tolist() == list(range(start, end))
    with pytest.raises(IndexError):
        token_file.read(0, 31)
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(buffer[:-1]))


def test_word_cache_encodes_only_cache_misses():
    encoder_calls = []

    def encode_words(words):
        encoder_calls.append(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in encoder_calls[-1]], pa.list_(pa.int32())
        )

    cache = WordCache(encode_words, capacity=3)
    for words in (["a", "bb", "a"], ["c", "a", "d"], ["d", "bb"]):
        assert cache.encode(pa.array([words]))[0].as_py() == list(
            "".join(words).encode()
        )
    assert encoder_calls == [["a", "bb"], ["c", "d"], ["bb"]]


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_edge_case_rows_are_stored_in_order_and_match_reference_tokenizer(
    spark, tmp_path, name
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    store_dir = str(tmp_path / "a store")
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    assert (
        write_tokens(
            docs, store_dir, resolve_tokenizer_path(name), end_id=2, block_tokens=100
        ).count()
        > 1
    )

    rows = sorted(
        collect_dicts(read_tokens(spark, store_dir)), key=lambda row: row["start"]
    )
    tokens_per_doc = [np.frombuffer(row["ids"], "<u4").tolist() for row in rows]
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        [(row["doc_id"], token_ids) for row, token_ids in zip(rows, tokens_per_doc)],
        expected,
    )
    assert [row["doc_id"] for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
    ]
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(map(len, tokens_per_doc[:-1])),
    ]
    token_stream = [token_id for token_ids in tokens_per_doc for token_id in token_ids]
    assert (
        read_token_range(spark, store_dir, 150, len(token_stream) - 150).tolist()
        == token_stream[150:-150]
    )


def test_sample_corpus_matches_reference_tokenizer(spark, data_root):
    table = pq.read_table(data_root / "sf0.001/documents.parquet").sort_by("doc_id")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    tokens_per_doc = [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(
            table["text"].to_pylist(), add_special_tokens=False
        )
    ]
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in tokens_per_doc]
    expected = zip(
        table["doc_id"].to_pylist(),
        [0, *accumulate(map(len, tokens_per_doc))],
        map(len, tokens_per_doc),
        checksums,
    )
    assert_same_rows(jobs.packed_tokens(spark, data_root / "sf0.001"), expected)


def test_empty_table_writes_empty_store_and_overwrite_is_rejected(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "store"),
        resolve_tokenizer_path(jobs.WORD_TOKENIZER),
    )
    write_tokens(*args, end_id=2)
    assert read_tokens(spark, str(tmp_path / "store")).count() == 0
    with pytest.raises(FileExistsError):
        write_tokens(*args, end_id=2)
