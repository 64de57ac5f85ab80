"""An FM-index over integer symbols with batched phrase search and locate operations.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Claude,
Navarro and Ordóñez, "The Wavelet Matrix" (2015).
"""

import numpy as np

from linkloom.llm.suffixes import BitVector, build_suffix_array

SAMPLE_RATE = 16


class WaveletTree:
    """A wavelet tree in matrix layout, with one bit vector per level, least significant bit first.

    Each level stably partitions zeros before ones, so the symbols are sorted after the last level.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[BitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            is_one = (symbols & 1 << level) > 0
            zeros = symbols.compress(~is_one)
            ones = symbols.compress(is_one)
            self._levels.append((BitVector(is_one), len(zeros)))
            symbols = np.concatenate([zeros, ones])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        If ``symbols`` is omitted, use the symbol stored at each position.
        """
        for level, (bits, num_zeros) in enumerate(self._levels):
            is_one = bits[positions] if symbols is None else (symbols & 1 << level) > 0
            ones_before = bits.rank(positions)
            positions = np.where(
                is_one, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive integer symbols, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        self._rows = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        is_sampled = suffix_array % sample_rate == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the first row and match count of each ``symbols[start:end]`` by backward search."""
        bounds = np.repeat([[0], [self._rows]], len(starts), axis=1)
        active, steps = np.flatnonzero(starts < ends), 0
        while len(active):
            steps += 1
            low, high = self._transform.sorted_rank(
                bounds[:, active], symbols[ends[active] - steps]
            )
            bounds[:, active] = low, high
            active = active[(low < high) & (starts[active] < ends[active] - steps)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._is_sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
