"""A run-length Burrows-Wheeler (BWT) index that samples the suffix array only at run boundaries.

See Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space" (2018), and
Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome References" (2021).
"""

import numpy as np

from linkloom.llm.arrays import is_run_start, sizes_to_offsets, ranges, stable_argsort
from linkloom.llm.suffixes import BitVector, build_suffix_array
from linkloom.llm.text import ByteStringArray

_SEPARATOR, _FIRST_BYTE = 1, 2
_SYMBOLS_PER_WORD = 4


class RunIndex:
    """An r-index of concatenated byte strings. Positions include a separator after each string."""

    def __init__(self, texts: ByteStringArray):
        self._sizes = texts.sizes
        symbols = np.insert(_symbols(texts), texts.offsets[1:], _SEPARATOR)
        padded = np.append(symbols, np.zeros(_SYMBOLS_PER_WORD, np.uint16))
        symbols = padded[: len(symbols) + 1]
        self._word_at = np.ndarray(
            len(symbols), "<u8", padded, strides=(padded.itemsize,)
        )
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        run_start_mask = is_run_start(bwt)
        self._opens_run = BitVector(run_start_mask)
        self._first_row = np.flatnonzero(run_start_mask)
        self._lengths = np.diff(self._first_row, append=len(symbols))
        self._symbol = bwt[self._first_row]
        self._first_sample = suffix_array[self._first_row]
        self._last_sample = suffix_array[self._first_row + self._lengths - 1]
        # A stable sort by symbol puts the runs in LF-mapping order.
        self._by_symbol = stable_argsort(self._symbol)
        self._keys = (
            self._symbol[self._by_symbol].astype(np.int64) * self.runs + self._by_symbol
        )
        self._step = -self._first_row
        self._step[self._by_symbol] += sizes_to_offsets(self._lengths[self._by_symbol])[
            :-1
        ]

    @property
    def runs(self) -> int:
        """The number of runs in the BWT, which barely grows when text is repeated."""
        return len(self._symbol)

    def matching_statistics(
        self, queries: ByteStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and a position of the longest match starting at each query byte.

        All queries are processed together by backward search. A match is extended while the run
        at the query's row has the next byte. On a mismatch, the query jumps to the nearest boundary
        of a run with that byte, whose suffix array sample determines the remaining match length.
        """
        symbols = _symbols(queries)
        lengths, positions = np.zeros((2, len(symbols)), np.int32)
        longest_first = np.argsort(-queries.sizes)
        cursor = queries.offsets[1:][longest_first]
        row, length = np.zeros((2, len(queries)), np.int64)
        pos = np.full(len(queries), self._first_sample[0], np.int64)
        for n_active in len(queries) - np.cumsum(np.bincount(queries.sizes))[:-1]:
            cursor = cursor[:n_active] - 1
            row = row[:n_active]
            length = length[:n_active]
            pos = pos[:n_active]
            symbol = symbols[cursor]
            run = self._opens_run.rank(row + 1) - 1
            mismatch = np.flatnonzero(self._symbol[run] != symbol)
            run[mismatch], row[mismatch], pos[mismatch], length[mismatch] = (
                self._nearest_run(
                    symbol[mismatch], run[mismatch], pos[mismatch], length[mismatch]
                )
            )
            row = row + self._step[run]
            pos = pos - 1
            length = length + 1
            pos[pos < 0] = len(self._word_at) - 1
            lengths[cursor], positions[cursor] = length, pos
        return lengths, positions

    def least_holder(self, values: np.ndarray, window: int) -> np.ndarray:
        """For each position, return the minimum of ``values`` over texts containing its window.

        A run's first suffix follows the previous run's last suffix in the suffix array. Advancing
        both through the text keeps them adjacent until the next sampled position. Following these
        predecessor links while they share ``window`` symbols leads from any occurrence to the
        first one in sorted order.
        """
        size = len(self._word_at)
        sample = self._first_sample[1:]
        predecessor = self._last_sample[:-1]
        sorted_samples = np.append(np.sort(self._first_sample), size)
        lcp = self._common_length(sample, predecessor, np.full(len(sample), window))
        sample = sample[lcp == window]
        predecessor = predecessor[lcp == window]
        gap = sorted_samples[np.searchsorted(sorted_samples, sample, "right")] - sample
        count = self._common_length(sample, predecessor, gap + window - 1) - window + 1
        linked = ranges(sample, count)
        root = np.arange(size)
        root[linked] = ranges(predecessor, count)
        active = linked
        while len(active := active[root[active] != root[root[active]]]):
            root[active] = root[root[active]]
        min_values = np.append(np.repeat(values, self._sizes + 1), 0)
        np.minimum.at(min_values, root[linked], min_values[linked])
        min_values[linked] = min_values[root[linked]]
        return min_values

    def _nearest_run(
        self, symbol: np.ndarray, run: np.ndarray, pos: np.ndarray, length: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the run, row, position and match length to resume from after a mismatch.

        Of the nearest rows above and below with ``symbol``, picks the one with the longer match.
        The length is -1 if the index lacks the symbol, so the match is empty after the next step.
        """
        key_index = np.searchsorted(
            self._keys, symbol.astype(np.int64) * self.runs + run
        )
        above, below = candidates = self._by_symbol.take(
            [key_index - 1, key_index], mode="clip"
        )
        samples = np.stack([self._last_sample[above], self._first_sample[below]])
        lcp = self._common_length(samples.ravel(), np.tile(pos, 2), np.tile(length, 2))
        is_valid = (self._symbol[candidates] == symbol) & [
            key_index > 0,
            key_index < self.runs,
        ]
        lcp = np.where(is_valid, lcp.reshape(2, -1), -1)
        use_above = lcp[0] >= lcp[1]
        run = np.where(use_above, above, below)
        row = self._first_row[run] + use_above * (self._lengths[run] - 1)
        return run, row, np.where(use_above, *samples), np.where(use_above, *lcp)

    def _common_length(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, up to ``limit``."""
        length = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limit > 0)
        offset = 0
        while len(active):
            diff = (
                self._word_at[left[active] + offset]
                ^ self._word_at[right[active] + offset]
            )
            length[active] += np.bitwise_count(~diff & (diff - 1)) >> 4
            offset += _SYMBOLS_PER_WORD
            active = active[diff == 0]
            active = active[limit[active] > offset]
        return np.minimum(length, limit)


def _symbols(texts: ByteStringArray) -> np.ndarray:
    return texts.data.astype("<u2") + _FIRST_BYTE
