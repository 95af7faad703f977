"""A bit-packed file format that stores token ids at the minimum bit width for their vocabulary.

All numbers are little-endian. The file layout is:

- blocks of ``block_tokens`` token ids each (the last may be shorter). Each id takes ``width`` bits, least
  significant bit first, and each block is padded to a byte boundary;
- the byte offset of each block, followed by the end offset of the last, as int64;
- the token offset of each document, followed by the total token count, as int64;
- the document ids, as int64, followed by a null mask with one byte per document (1 if its id is null);
- the trailer: width, block_tokens, block count, document count and magic bytes.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from faultscope.llm.texts import flatten_lists, lengths_to_offsets, iter_chunk_ranges

BLOCK_TOKENS = 1 << 14

_MAGIC = b"BITTOK01"
_TRAILER = struct.Struct("<IIQQ8s")


def bits_per_token(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below ``vocabulary_size``."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each. Raise ``ValueError`` if an id does not fit."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << width:
        raise ValueError(f"an id doesn't fit in {width} bits")
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(
        -1, 32
    )
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from ``data``, extracting each from the 64-bit word at its byte offset."""
    word_view = np.ndarray((len(data) + 1,), "<u8", data + bytes(8), strides=(1,))
    bit_offsets = np.arange(count, dtype=np.int64) * width
    words = word_view[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
    return (words & ((1 << width) - 1)).astype("<u4")


class TokenWriter:
    """Writes documents to a stream in input order, buffering only the index and a partial block of token ids."""

    def __init__(
        self, stream: pa.NativeFile, width: int, block_tokens: int = BLOCK_TOKENS
    ) -> None:
        self._stream = stream
        self._width = width
        self._block_tokens = block_tokens
        self._pending = np.empty(0, np.int32)
        self._block_sizes: list[int] = []
        self._doc_ids = [pa.array([], pa.int64())]
        self._lengths = [np.empty(0, np.int64)]

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        """Append documents."""
        ids, offsets = flatten_lists(token_ids)
        self._doc_ids.append(pa.array(doc_ids.to_pylist(), pa.int64()))
        self._lengths.append(np.diff(offsets))
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._block_tokens:
            self._write_block()

    def finish(self) -> tuple[int, int]:
        """Flush buffered tokens, write the index and trailer, and return the document and token counts."""
        if len(self._pending):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        for index_values in (
            lengths_to_offsets(self._block_sizes),
            doc_offsets,
            doc_ids.fill_null(0).to_numpy(),
        ):
            self._stream.write(index_values.astype("<i8").tobytes())
        self._stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        self._stream.write(
            _TRAILER.pack(
                self._width,
                self._block_tokens,
                len(self._block_sizes),
                len(doc_ids),
                _MAGIC,
            )
        )
        return len(doc_ids), int(doc_offsets[-1])

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_tokens])
        self._block_sizes.append(self._stream.write(pack(block, self._width)))


class TokenFile:
    """Random-access reader for an open token file. Document ``n`` spans ``doc_offsets[n]:doc_offsets[n + 1]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_start = max(file.size() - _TRAILER.size, 0)
        trailer = file.read_at(_TRAILER.size, trailer_start)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("this is no complete file of packed tokens")
        self.width, self._block_tokens, n_blocks, n_docs, _ = _TRAILER.unpack(trailer)
        n_values = n_blocks + 1 + 2 * n_docs + 1
        index = file.read_at(
            8 * n_values + n_docs, trailer_start - 8 * n_values - n_docs
        )
        index_values = np.frombuffer(index, "<i8", n_values)
        self._block_offsets, self.doc_offsets, doc_ids = np.split(
            index_values, [n_blocks + 1, n_values - n_docs]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * n_values)
        )
        self._file = file

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.doc_offsets[-1]:
            raise IndexError(f"the file has no ids from {start} to {end}")
        start_block = start // self._block_tokens
        end_block = -(-end // self._block_tokens)
        byte_offsets = self._block_offsets[start_block : end_block + 1].tolist()
        data = self._file.read_at(byte_offsets[-1] - byte_offsets[0], byte_offsets[0])
        blocks = [np.empty(0, "<u4")]
        for block_index, start_byte, end_byte in zip(
            range(start_block, end_block), byte_offsets, byte_offsets[1:]
        ):
            count = min(self._block_tokens, end - block_index * self._block_tokens)
            blocks.append(
                unpack(
                    data[start_byte - byte_offsets[0] : end_byte - byte_offsets[0]],
                    self.width,
                    count,
                )
            )
        return np.concatenate(blocks)[start - start_block * self._block_tokens :]

    def documents(
        self, batch_tokens: int = 1 << 21
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield all documents in batches of (document ids, file-level token offsets, token ids)."""
        for start, end in iter_chunk_ranges(self.doc_offsets, batch_tokens):
            offsets = self.doc_offsets[start : end + 1]
            yield self.doc_ids[start:end], offsets, self.read(
                int(offsets[0]), int(offsets[-1])
            )
