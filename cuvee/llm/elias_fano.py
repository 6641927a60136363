"""Elias-Fano encoding of sorted integers in near-minimal space (Elias 1974, Fano 1971).

For n values up to u, the low log2(u / n) bits are stored verbatim. The high bits are encoded in
unary: value i sets bit (high part + i). Reading value i means selecting the i-th set bit, and a
small index of cumulative popcounts limits that to scanning one block. In total, each value takes
less than log2(u / n) + 2.5 bits.
"""

import struct
from dataclasses import dataclass

import numpy as np

_BLOCK_BITS = 256

# Header fields: value count, high-bit block count, low-bit width, first value.
_HEADER = "<IIIq"
_HEADER_BYTES = struct.calcsize(_HEADER)


@dataclass(frozen=True)
class EliasFano:
    size: int
    first: int
    low_width: int
    low_bits: np.ndarray
    high_blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of fewer than 2**32 signed 64-bit integers."""
        values = np.asarray(values, np.int64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must be in ascending order")
        size = len(values)
        first, span = (
            (int(values[0]), int(values[-1]) - int(values[0])) if size else (0, 0)
        )
        offsets = (values - first).view(np.uint64)
        low_width = max((span // max(size, 1)).bit_length() - 1, 0)

        offset_bytes = offsets.astype("<u8").view(np.uint8).reshape(size, 8)
        low = np.unpackbits(offset_bytes, axis=1, count=low_width, bitorder="little")[
            :, ::-1
        ]
        high = np.zeros(
            (((span >> low_width) + size) // _BLOCK_BITS + 1, _BLOCK_BITS), np.uint8
        )
        high.ravel()[(offsets >> low_width).astype(np.int64) + np.arange(size)] = 1
        popcounts = high.sum(axis=1)
        ones_before = (popcounts.cumsum() - popcounts).astype("<u4")
        return cls(
            size,
            first,
            low_width,
            np.packbits(low),
            np.packbits(high, axis=1),
            ones_before,
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given 0-based ranks without decoding the rest."""
        ranks = np.asarray(ranks, np.int64)
        if ((ranks < 0) | (ranks >= self.size)).any():
            raise IndexError(f"The sequence has {self.size} values")
        block = self.ones_before.searchsorted(ranks.astype(np.uint32), side="right") - 1
        cum_popcounts = np.unpackbits(self.high_blocks[block], axis=1).cumsum(
            axis=1, dtype=np.int16
        )
        bit_offset = (
            cum_popcounts > (ranks - self.ones_before[block])[:, None]
        ).argmax(axis=1)
        values = block * _BLOCK_BITS + bit_offset - ranks
        for bit in ranks * self.low_width + np.arange(self.low_width)[:, None]:
            values = values << 1 | self.low_bits[bit >> 3] >> (7 - (bit & 7)) & 1
        return values + self.first

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER, self.size, len(self.ones_before), self.low_width, self.first
        )
        parts = (self.ones_before, self.high_blocks, self.low_bits)
        return header + b"".join(part.tobytes() for part in parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        size, n_blocks, low_width, first = struct.unpack_from(_HEADER, data)
        ones_before = np.frombuffer(data, "<u4", n_blocks, _HEADER_BYTES)
        bits = np.frombuffer(data, np.uint8, offset=_HEADER_BYTES + ones_before.nbytes)
        high, low = np.split(bits, [n_blocks * _BLOCK_BITS // 8])
        return cls(size, first, low_width, low, high.reshape(n_blocks, -1), ones_before)
