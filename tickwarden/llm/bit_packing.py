"""Token file format: fixed-width, bit-packed token ids stored in independently readable blocks.

    blocks   `block_ids` ids each (the last may hold fewer), least significant bit first, padded to whole bytes
    index    int64: document ids, token bounds of the documents, and byte offsets of the blocks
    footer   bits per id, ids per block, number of documents, number of blocks, magic bytes

All numbers are little-endian. The index follows the data, so a file can be written in one pass to any storage.
"""

import struct
from math import gcd
from typing import BinaryIO

import numpy as np

from tickwarden.llm import ragged
from tickwarden.llm.encoding import ID_TYPE

MAGIC = b"TOKBITS1"
BLOCK_IDS = 4096
_FOOTER = struct.Struct("<IIQQ8s")
_INDEX_TYPE = np.dtype("<i8")


def bits_for(max_id: int) -> int:
    """Return the minimum bit width needed to store ids up to `max_id`."""
    return max(max_id.bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack the ids using `bits` bits each. Supports widths of 1 to 32 bits."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"id {ids.max()} doesn't fit in {bits} bits")
    n_lanes, n_words = _alignment_period(bits)
    values = np.pad(ids, (0, -len(ids) % n_lanes)).reshape(-1, n_lanes)
    packed = np.zeros((len(values), n_words), "<u8")
    for lane in range(n_lanes):
        word, shift = divmod(lane * bits, 64)
        value = values[:, lane].astype(np.uint64)
        packed[:, word] |= value << shift
        if shift + bits > 64:
            packed[:, word + 1] |= value >> (64 - shift)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first `count` ids from bit-packed data."""
    n_lanes, n_words = _alignment_period(bits)
    packed = np.frombuffer(data + bytes(-len(data) % (8 * n_words)), "<u8").reshape(
        -1, n_words
    )
    values = np.empty((len(packed), n_lanes), ID_TYPE)
    for lane in range(n_lanes):
        word, shift = divmod(lane * bits, 64)
        value = packed[:, word] >> shift
        if shift + bits > 64:
            value |= packed[:, word + 1] << (64 - shift)
        values[:, lane] = value & (2**bits - 1)
    return values.ravel()[:count]


def _alignment_period(bits: int) -> tuple[int, int]:
    """Return the number of ids and of 64-bit words after which ids realign with a word boundary."""
    divisor = gcd(bits, 64)
    return 64 // divisor, bits // divisor


class TokenWriter:
    """Appends documents, in ascending order of id, to an open file."""

    def __init__(self, file: BinaryIO, bits: int, block_ids: int = BLOCK_IDS) -> None:
        if block_ids % 8:
            raise ValueError(
                "a block must hold a multiple of 8 ids to end at a whole byte"
            )
        self._file = file
        self._bits = bits
        self._block_ids = block_ids
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self._waiting = np.zeros(0, ID_TYPE)
        self.n_tokens = 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Append documents, writing full blocks and buffering the remaining ids."""
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(np.diff(bounds))
        self.n_tokens += len(ids)
        buffered = np.concatenate([self._waiting, ids])
        flush_count = len(buffered) - len(buffered) % self._block_ids
        self._file.write(pack(buffered[:flush_count], self._bits))
        self._waiting = buffered[flush_count:].copy()

    def finish(self) -> np.ndarray:
        """Write the last block, the index and the footer, and return the file's document ids."""
        self._file.write(pack(self._waiting, self._bits))
        doc_ids = np.concatenate(self._doc_ids)
        block_bounds = np.append(
            np.arange(0, self.n_tokens, self._block_ids), self.n_tokens
        )
        offsets = (block_bounds * self._bits + 7) // 8
        index = np.concatenate(
            [doc_ids, ragged.lengths_to_bounds(np.concatenate(self._lengths)), offsets]
        )
        self._file.write(index.astype(_INDEX_TYPE).tobytes())
        self._file.write(
            _FOOTER.pack(
                self._bits, self._block_ids, len(doc_ids), len(offsets) - 1, MAGIC
            )
        )
        return doc_ids


class TokenReader:
    """Random-access reader for an open token file. It needs no Spark session, so a training loop can use it."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        footer_offset = file.seek(0, 2) - _FOOTER.size
        footer = self._read(max(footer_offset, 0), _FOOTER.size)
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        self.bits, self._block_ids, n_docs, n_blocks, _ = _FOOTER.unpack(footer)
        index_size = (2 * n_docs + n_blocks + 2) * _INDEX_TYPE.itemsize
        index = np.frombuffer(
            self._read(footer_offset - index_size, index_size), _INDEX_TYPE
        )
        self.doc_ids, self.bounds, self._offsets = np.split(
            index, [n_docs, 2 * n_docs + 1]
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions `[start, end)`, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"tokens {start} to {end} of {self.bounds[-1]}")
        start_block = start // self._block_ids
        end_block = -(-end // self._block_ids)
        data = self._read(
            self._offsets[start_block],
            self._offsets[end_block] - self._offsets[start_block],
        )
        token_offset = start_block * self._block_ids
        return unpack(data, self.bits, end - token_offset)[start - token_offset :]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of one document."""
        position = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[position : position + 1]:
            raise KeyError(doc_id)
        return self.tokens(self.bounds[position], self.bounds[position + 1])

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(int(offset))
        return self._file.read(int(size))
