"""Byte-level BPE in NumPy, using the vocabulary and merges from a ``tokenizer.json``.

The symbols of a batch's distinct words are stored in one flat array. Each iteration merges the lowest-ranked pair in
every word. Ranks are looked up by binary search over the sorted keys of all mergeable pairs.
"""

import json
import re
import sys
from functools import cache, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from faultscope.llm.columns import (
    add_derived_columns,
    limit_arrow_batch_size,
    map_texts,
)
from faultscope.llm.texts import (
    BATCH_BYTES,
    to_list_array,
    by_slab,
    code_points,
    list_offsets,
    lengths_to_offsets,
    iter_chunk_ranges,
    utf8_bytes,
)
from faultscope.llm.word_cache import WordCache

# Contraction suffixes that are split off as separate words, including the apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to their own code point in the vocabulary. The rest map, in order, to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_WORD_CACHE_SIZE = 400_000
_DECODE_BATCH_SIZE = 1 << 17
_NO_MERGE = np.iinfo(np.int32).max


class BytePairCodec:
    """Batch BPE encoder and decoder. Rejects definitions with a normalizer or an unsupported pre-tokenizer."""

    def __init__(self, definition: dict) -> None:
        _validate_byte_level_bpe(definition)
        vocabulary = definition["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        ]
        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        left_ids, right_ids, self._merged = (
            np.array(merge_rules, np.int32).reshape(-1, 3).T
        )
        _validate_merge_order(left_ids, right_ids, self._merged)
        keys = _pack_pair_keys(left_ids, right_ids)
        sort_order = np.argsort(keys, kind="stable")
        # Prepend a sentinel smaller than every key, so the binary search always yields a valid index.
        self._keys = np.insert(keys[sort_order], 0, -1)
        self._ranks = np.insert(sort_order.astype(np.int32), 0, _NO_MERGE)

        char_to_byte = _build_char_to_byte_map()
        self._byte_ids = np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in (vocabulary | self._added).items()
        }
        # The last entry is an empty placeholder for unknown ids.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )
        self._may_join = np.zeros((256, 256), bool)
        for left, right in {
            pair
            for token_bytes in id_to_bytes.values()
            for pair in pairwise(token_bytes)
        }:
            self._may_join[left, right] = True
        self._cache = WordCache(partial(by_slab, self._encode_words), _WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Added tokens map directly to their ids."""
        return self._cache.encode(by_slab(self._split, texts))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped and invalid UTF-8 is replaced with U+FFFD."""
        chunks = (
            token_ids[start:end]
            for start, end in iter_chunk_ranges(
                list_offsets(token_ids), _DECODE_BATCH_SIZE
            )
        )
        return pa.concat_arrays(
            [self._decode(chunk) for chunk in chunks] or [pa.array([], pa.string())]
        )

    def _decode(self, token_ids: pa.ListArray) -> pa.Array:
        unk_id = len(self._spellings) - 1
        ids = token_ids.flatten().fill_null(unk_id).to_numpy()
        data, token_offsets = utf8_bytes(
            self._spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        bounds = token_offsets[list_offsets(token_ids)]
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in pairwise(bounds)
            ],
            pa.string(),
        )

    def _split(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(texts)
        bounds = _find_word_boundaries(texts, self._added_tokens_in(data, offsets))
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        return to_list_array(words.cast(pa.string()), np.searchsorted(bounds, offsets))

    def _added_tokens_in(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte spans of added tokens, preferring the longest match at each position."""
        tokens = sorted(
            (token.encode() for token in self._added), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, tokens)) or b"(?!)")
        spans = [
            m.span()
            for start, end in pairwise(offsets.tolist())
            for m in pattern.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(words)
        merged_ids = to_list_array(*self._merge(data, offsets))
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], merged_ids.type
        )
        added_indices = (
            pc.index_in(words, value_set=pa.array(self._added.keys(), words.type))
            .fill_null(-1)
            .to_numpy()
        )
        take_indices = np.where(
            added_indices < 0, np.arange(len(words)), len(words) + added_indices
        )
        return pa.concat_arrays([merged_ids, added_ids]).take(take_indices)

    def _merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to the bytes of non-empty words and return their token ids and offsets.

        Words are split between bytes that are never adjacent in any token, which saves thousands of iterations on very
        long words. ``ranks`` holds the merge rank of each symbol paired with the next. Fully merged words are removed
        from the working arrays, and their symbols are written to the result at their starting byte ``positions``.
        """
        is_start = ~self._may_join[np.roll(data, 1), data]
        is_start[offsets[:-1]] = True
        symbols = self._byte_ids[data]
        result = np.full(len(data), -1, np.int32)
        positions = np.arange(len(data), dtype=np.int32)
        word_ids = np.cumsum(is_start, dtype=np.int32)
        ranks = self._ranks_at(positions, symbols, word_ids)
        while len(symbols):
            word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(symbols)),
            )
            active = min_ranks != _NO_MERGE
            result[positions[~active]] = symbols[~active]

            merge_indices = _drop_overlapping_merges(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            ranks[merge_indices], active[merge_indices + 1] = -1, False
            symbols = symbols[active]
            ranks = ranks[active]
            positions = positions[active]
            word_ids = word_ids[active]

            new_symbol_indices = np.flatnonzero(ranks < 0)
            stale_indices = np.concatenate(
                [new_symbol_indices, new_symbol_indices[new_symbol_indices > 0] - 1]
            )
            ranks[stale_indices] = self._ranks_at(stale_indices, symbols, word_ids)
        return result[result >= 0], lengths_to_offsets(result >= 0)[offsets]

    def _ranks_at(
        self, left_idx: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        keys = _pack_pair_keys(symbols[left_idx], symbols[right_idx])
        key_idx = np.searchsorted(self._keys, keys, "right") - 1
        is_pair = (
            (self._keys[key_idx] == keys)
            & (word_ids[left_idx] == word_ids[right_idx])
            & (left_idx != right_idx)
        )
        return np.where(is_pair, self._ranks[key_idx], _NO_MERGE)


def encode_documents(
    docs: DataFrame, tokenizer_file: str, *, with_decoded: bool = False
) -> DataFrame:
    """Add or replace the ``token_ids`` column and, if ``with_decoded`` is set, the ``decoded`` text column.

    The ids match the ``tokenizers`` library's output without special tokens, truncation or padding. Null and empty
    texts produce no tokens, and texts are never truncated. Rows are encoded independently, so document ids may be
    null or duplicated, and empty input yields an empty DataFrame.
    """
    definition = _broadcast_tokenizer_definition(docs.sparkSession, tokenizer_file)
    limit_arrow_batch_size(docs)
    columns = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if with_decoded else {}
    )

    def encode(texts: pa.Array) -> pa.Array:
        codec = _load_codec(definition.value)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)] if with_decoded else [ids], list(columns)
        )

    encoded = map_texts(
        encode, ", ".join(map(" ".join, columns.items())), slab_bytes=BATCH_BYTES
    )
    return add_derived_columns(
        docs,
        lambda df: df.withColumn("encoded", encoded).select("*", "encoded.*"),
        list(columns),
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from ``token_ids``, including special tokens.

    A null or empty array decodes to an empty string. Null and unknown ids are skipped.
    """
    definition = _broadcast_tokenizer_definition(
        encoded_df.sparkSession, tokenizer_file
    )
    limit_arrow_batch_size(encoded_df)

    def decode(token_ids: pa.Array) -> pa.Array:
        return _load_codec(definition.value).decode(token_ids)

    return encoded_df.withColumn("decoded", F.arrow_udf(decode, "string")("token_ids"))


def _broadcast_tokenizer_definition(
    spark: SparkSession, tokenizer_file: str
) -> Broadcast:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_byte_level_bpe(json.loads(definition))
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> BytePairCodec:
    return BytePairCodec(json.loads(definition))


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        definition["normalizer"]
        or (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE is supported")


def _validate_merge_order(
    left_ids: np.ndarray, right_ids: np.ndarray, merged_ids: np.ndarray
) -> None:
    """Raise if a merge uses a token produced by a later merge.

    Each iteration merges all occurrences of a pair at once, which is only correct if no merge creates a
    lower-ranked pair.
    """
    ranks = np.arange(len(merged_ids))
    creation_ranks = np.full(
        max(ids.max(initial=0) for ids in (left_ids, right_ids, merged_ids)) + 1, -1
    )
    np.maximum.at(creation_ranks, merged_ids, ranks)
    if (np.maximum(creation_ranks[left_ids], creation_ranks[right_ids]) > ranks).any():
        raise ValueError("a merge uses a token that a later merge makes")


def _build_char_to_byte_map() -> dict[str, int]:
    remapped = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(cp): byte for cp, byte in enumerate(remapped, 256)
    }


def _pack_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _drop_overlapping_merges(merge_indices: np.ndarray) -> np.ndarray:
    """Keep every other index in each consecutive run (as in ``aaaa``), starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(merge_indices, prepend=-2) > 1, merge_indices, 0)
    )
    return merge_indices[(merge_indices - run_starts) % 2 == 0]


def _find_word_boundaries(texts: pa.Array, added_token_spans: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the end offset of the last word.

    A word is a span in ``added_token_spans``, a contraction, a run of whitespace, or a run of letters, of numbers or
    of other characters with one optional leading space. Whitespace followed by a word is split before its last
    character.
    """
    data, _ = utf8_bytes(texts)
    char_codes, text_offsets = code_points(texts)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    added_token_spans = np.searchsorted(byte_offsets, added_token_spans)
    # Pad because contraction matching looks ahead up to three characters past the end.
    char_codes = np.pad(char_codes, (0, 3))
    is_boundary = np.zeros(len(char_codes), bool)
    is_boundary[text_offsets] = is_boundary[added_token_spans] = True

    char_classes = _build_char_class_table().take(char_codes)
    is_last_space = (
        (char_classes[:-1] == _SPACE) & (char_classes[1:] != _SPACE) & ~is_boundary[1:]
    )
    is_start = is_boundary.copy()
    is_start[:-1] |= is_last_space
    is_start[1:] |= (char_classes[:-1] != char_classes[1:]) & (
        char_codes[:-1] != ord(" ")
    )

    apostrophes = np.flatnonzero(is_start & (char_codes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (char_codes[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    for start, end in added_token_spans:
        is_start[start + 1 : end] = False
    return byte_offsets[is_start[: len(byte_offsets)]]


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Classes vary between Unicode versions, so they are taken from the ``tokenizers`` library.
    """
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for plane in np.arange(len(char_classes), dtype="<u4").reshape(-1, 1 << 16):
        characters = plane.tobytes().decode("utf-32-le", "ignore")
        for char_class, pattern in (
            (_LETTER, r"\p{L}"),
            (_NUMBER, r"\p{N}"),
            (_SPACE, r"\s"),
        ):
            matching_chars = normalizers.Replace(
                Regex(f"[^{pattern}]+"), ""
            ).normalize_str(characters)
            char_classes[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = (
                char_class
            )
    return char_classes
