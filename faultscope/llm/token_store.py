"""Store a corpus as a single token id stream in bit-packed files, with a manifest of each file's start offset."""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultscope.llm.columns import limit_arrow_batch_size, sanitized_text
from faultscope.llm.files import create_file, resolve_output_folder, open_file
from faultscope.llm.texts import (
    BATCH_BYTES,
    to_list_array,
    by_slab,
    flatten_lists,
    iter_text_chunks,
)
from faultscope.llm.token_files import (
    BLOCK_TOKENS,
    TokenFile,
    TokenWriter,
    bits_per_token,
)
from faultscope.llm.word_cache import WordCache
from faultscope.session import get_shuffle_partitions
from faultscope.sinks.folders import qualify_path

_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long"
_ID_LIST_TYPE = pa.list_(pa.int32())

# Tokenizer steps known to process whitespace-separated words independently.
_REGEX_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_CACHEABLE_PRE_TOKENIZERS = (
    _REGEX_PRE_TOKENIZER,
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
)
_CACHEABLE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SEPARATOR = "\x00"
_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 1_000_000


class _Encoder:
    """Wrapper for a ``tokenizers`` tokenizer that caches ids per word if the tokenizer discards whitespace."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._encode_each([_WORD_SEPARATOR])[0].as_py()
        use_word_cache = (
            _supports_word_cache(json.loads(definition)) and len(self._divider) == 1
        )
        self._cache = (
            WordCache(self._encode_words, _WORD_CACHE_SIZE) if use_word_cache else None
        )

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each text, followed by ``end_id``."""
        if self._cache:
            encoded = self._cache.encode(pc.ascii_split_whitespace(texts))
        else:
            encoded = by_slab(lambda chunk: self._encode_each(chunk.to_pylist()), texts)
        ids, offsets = flatten_lists(encoded)
        return to_list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in joined batches to amortise call overhead, then split the ids on the separator token."""
        encoded = [pa.array([], _ID_LIST_TYPE)]
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            ids, _ = flatten_lists(
                self._encode_each([f" {_WORD_SEPARATOR} ".join(["", *batch, ""])])
            )
            sep_indices = np.flatnonzero(ids == self._divider[0])
            if len(sep_indices) == len(batch) + 1:
                encoded.append(
                    to_list_array(
                        np.delete(ids, sep_indices),
                        sep_indices - np.arange(len(sep_indices)),
                    )
                )
            else:
                encoded.append(self._encode_each(list(batch)))
        return pa.concat_arrays(encoded)


def _supports_word_cache(definition: dict) -> bool:
    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    splitter, *remaining_steps = get_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [None]
    return (
        all(
            step in _CACHEABLE_NORMALIZERS
            for step in get_steps(definition["normalizer"], "normalizers")
        )
        and splitter in _CACHEABLE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    Each range partition becomes one file. The manifest is written last and returned. It has one row per ``file``
    with its ``n_docs``, ``n_tokens`` and ``start`` offset in the token stream.

    A null or empty text is stored as just the end id, and texts are never truncated. Null ids sort first. Rows with
    duplicate ids are all stored, ordered by text hash. Other columns are ignored. Empty input produces an empty
    manifest.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, folder)
    limit_arrow_batch_size(docs)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    bit_width = bits_per_token(max(end_id, *tokenizer.get_vocab().values()) + 1)
    definition = spark.sparkContext.broadcast(tokenizer.to_str())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_name = f"tokens-{TaskContext.get().partitionId():08d}.bin"
        encoder = _load_encoder(definition.value)
        with create_file(f"{folder}/{file_name}") as stream:
            writer = TokenWriter(stream, bit_width, block_tokens)
            for batch in chain([first_batch], batches):
                for row_offset, texts in iter_text_chunks(batch["text"], BATCH_BYTES):
                    writer.add(
                        batch["doc_id"].slice(row_offset, len(texts)),
                        encoder.encode(texts, end_id),
                    )
            n_docs, n_tokens = writer.finish()
        yield pa.record_batch(
            {"file": [file_name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
        )

    # The source partition id lets a range boundary fall between duplicate rows, which are interchangeable.
    sort_keys = ("doc_id", "text_hash", "origin")
    files = (
        docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    files.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token store's manifest, with one row per file."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` offset in the token stream, ``n_tokens`` and ``ids``.

    ``ids`` is a binary value of little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    folder = qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                for doc_ids, offsets, ids in TokenFile(file).documents():
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": [
                                doc_tokens.tobytes()
                                for doc_tokens in np.split(
                                    ids, offsets[1:-1] - offsets[0]
                                )
                            ],
                        }
                    )

    manifest = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    return manifest.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> np.ndarray:
    """Read the token ids at stream offsets ``[start, end)``, such as one training sample."""
    entries = read_manifest(spark, folder).filter(
        (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
    )
    chunks = [np.empty(0, "<u4")]
    for entry in entries.orderBy("start").collect():
        with open_file(f"{qualify_path(spark, folder)}/{entry.file}") as file:
            chunks.append(
                TokenFile(file).read(
                    max(start - entry.start, 0), min(end - entry.start, entry.n_tokens)
                )
            )
    return np.concatenate(chunks)
