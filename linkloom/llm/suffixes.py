"""Suffix arrays and bit vectors with rank support, shared by both text indexes."""

import numpy as np

from linkloom.llm.arrays import is_run_start, sizes_to_offsets, stable_argsort


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order.

    The last symbol must be the only 0. Uses prefix doubling: each round sorts the suffixes that
    are still tied by twice as many symbols.
    """
    size = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = max(1, min(size, (63 - size.bit_length()) // symbol_bits))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]
    suffix_array = np.empty(size, np.int32)
    rank = np.empty(size, np.int32)
    rows = tied = np.arange(size, dtype=np.int32)
    while len(rows):
        order = stable_argsort(keys)
        tied = tied[order]
        is_group_start = is_run_start(keys[order])
        suffix_array[rows] = tied
        rank[tied] = np.maximum.accumulate(rows * is_group_start)
        unresolved = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        rows, tied = rows[unresolved], tied[unresolved]
        keys = np.cumsum(is_group_start[unresolved]) * size + rank[prefix_length:][tied]
        prefix_length *= 2
    return suffix_array


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ) > 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position. A position may equal the vector's length."""
        word_index = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & low_mask
        )
