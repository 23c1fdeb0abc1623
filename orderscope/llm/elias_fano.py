"""Elias-Fano coding of a sorted sequence: near-minimal space with direct access."""

from __future__ import annotations

import numpy as np

#: The positions of the set bits of every byte value, lowest bit first, padded with zeros.
ONES_IN_BYTE = np.array([([b for b in range(8) if byte >> b & 1] + [0] * 8)[:8] for byte in range(256)], dtype=np.int64)

#: Set bits are counted through every so many bytes; inside, they are counted when asked for.
STRETCH = 32


def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """``(low_bits, low, high)`` of non-decreasing numbers >= 0.

    The lowest ``low_bits`` bits of each value are stored as they are. The rest are stored
    as a bit set: value ``i`` sets bit ``(value >> low_bits) + i``. With ``n`` values up to
    ``u`` this takes about ``2 + log2(u / n)`` bits each.
    """
    values = np.asarray(values, dtype=np.int64)
    if not len(values):
        return 0, b"", b""
    low_bits = max(0, int(np.log2(max(1, values[-1] // len(values)))))
    bits = (values[:, None] >> np.arange(low_bits)) & 1
    ones = (values >> low_bits) + np.arange(len(values))
    high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
    high[ones] = 1
    return (
        low_bits,
        np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes(),
        np.packbits(high, bitorder="little").tobytes(),
    )


class Sequence:
    """Reads values of an encoded sequence by position, without decoding the others.

    Beside the code itself it keeps one 32-bit count for each 32 bytes of the bit set.
    """

    def __init__(self, low_bits: int, low: bytes, high: bytes) -> None:
        self.low_bits = low_bits
        self.low = np.frombuffer(low, dtype=np.uint8)
        self.high = np.frombuffer(high + bytes(-len(high) % STRETCH), dtype=np.uint8).reshape(-1, STRETCH)
        self.ones_through = np.cumsum(np.bitwise_count(self.high).sum(axis=1), dtype=np.uint32)

    def __len__(self) -> int:
        return int(self.ones_through[-1]) if len(self.ones_through) else 0

    def select(self, positions: np.ndarray) -> np.ndarray:
        """The values at ``positions``."""
        positions = np.asarray(positions, dtype=np.int64)
        stretch = np.searchsorted(self.ones_through, positions, side="right")
        counts = np.bitwise_count(self.high[stretch])
        through = np.cumsum(counts, axis=1, dtype=np.uint16)
        left = positions - self.ones_through[stretch] + through[:, -1]  # set bits of the stretch before this one
        inside = (through <= left[:, None]).sum(axis=1)
        rows = np.arange(len(positions))
        left -= through[rows, inside] - counts[rows, inside]
        byte = stretch * STRETCH + inside
        high = byte * 8 + ONES_IN_BYTE[self.high[stretch, inside], left] - positions
        at = positions[:, None] * self.low_bits + np.arange(self.low_bits)
        low = ((self.low[at >> 3].astype(np.int64) >> (at & 7)) & 1) << np.arange(self.low_bits)
        return (high << self.low_bits) + low.sum(axis=1)
