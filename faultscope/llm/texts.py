"""Text batches as flat NumPy arrays, where text ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks receive texts in batches and process them in chunks whose arrays fit in the CPU cache.
BATCH_BYTES = 1 << 22
CHUNK_BYTES = 1 << 18

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Iterate over ``(start, end)`` ranges of whole segments, each covering about ``chunk_size`` values."""
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(offsets) - 1])


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_index, chunk)`` for slices of ``texts`` of about ``chunk_bytes`` bytes each."""
    for start, end in iter_chunk_ranges(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), chunk_bytes
    ):
        yield start, texts[start:end]


def by_slab(compute: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``compute`` to ``texts`` in chunks to keep its intermediate arrays small, and concatenate the results."""
    return pa.concat_arrays(
        [compute(chunk) for _, chunk in iter_text_chunks(texts)] or [compute(texts)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of an Arrow list array, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric Arrow list array."""
    return lists.flatten().to_numpy(), list_offsets(lists)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of ``texts``, and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of ``texts`` and their offsets."""
    concatenated = str(utf8_bytes(texts)[0], "utf-8")
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values, so that each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive 64-bit word hashes and offsets. A word is a run of letters, marks and digits."""
    (hashes,), offsets = hash_words_and_stems(texts, ())
    return hashes, offsets


def hash_words_and_stems(
    texts: pa.Array, stem_lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash words as in ``hash_words``, adding a row of stem (prefix) hashes for each length in ``stem_lengths``.

    A stem hashes differently from a full word with the same spelling, and a word too short to truncate keeps its
    full-word hash. The hash is a polynomial rolling hash over the characters. One prefix sum covers the whole batch,
    weighting each character by the power of the base for its position. Each word's range sum is then divided by the
    power at its start.
    """
    chars, offsets = code_points(texts)
    lowercased = _build_lowercase_table().take(chars)
    is_word_char = lowercased != 0
    continues_word = np.zeros(len(lowercased) + 1, bool)
    continues_word[1:-1] = is_word_char[:-1] & is_word_char[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1

    powers, inverse_powers = _compute_hash_powers(
        max(len(chars), CHUNK_BYTES).bit_length()
    )
    prefix_sums = np.insert(np.cumsum(lowercased * powers[: len(lowercased)]), 0, 0)
    span_ends = np.array(
        [ends, *(np.minimum(starts + length, ends) for length in stem_lengths)]
    )
    truncation_flags = (span_ends < ends).astype(np.uint64) << 48
    return splitmix64(
        (prefix_sums[span_ends] - prefix_sums[starts]) * inverse_powers[starts]
        + truncation_flags
    ), np.searchsorted(starts, offsets)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or to 0 for word separators."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
            for char in characters
        ),
        np.uint32,
    )


@lru_cache(maxsize=1)
def _compute_hash_powers(bits: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    ]
