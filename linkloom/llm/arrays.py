"""NumPy helpers for variable-length sequences stored in one flat array and delimited by offsets."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence index of every position in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sequence_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the sequence index of each of the given positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers, several times faster for small keys."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = np.left_shift(keys, index_bits, dtype=np.int64, casting="unsafe")
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, their first-occurrence indices and the inverse indices.

    Equivalent to ``np.unique``, but faster for uniformly distributed 64-bit values. Sorting by the
    leading bits orders nearly all of them, which leaves little work for the final merge sort.
    """
    order = stable_argsort(hashes >> (len(hashes).bit_length() + 1))
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        exact_order = np.argsort(sorted_hashes, kind="stable")
        order = order.take(exact_order)
        sorted_hashes = sorted_hashes.take(exact_order)
    is_first = is_run_start(sorted_hashes)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    run_starts = np.flatnonzero(is_first)
    return sorted_hashes.take(run_starts), order.take(run_starts), inverse


def balanced_ranges(offsets: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split the sequences into similarly sized index ranges of up to ``target_size`` elements.

    Sequences are never split, so a range may exceed the target by its last sequence. Together the
    ranges cover every sequence.
    """
    num_sequences = len(offsets) - 1
    total_size = int(offsets[-1])
    num_ranges = max(1, -(-total_size // target_size))
    split_points = np.searchsorted(
        offsets, np.arange(1, num_ranges) * (total_size / num_ranges)
    )
    return list(pairwise(sorted({0, *split_points.tolist(), num_sequences})))


def build_list_array(
    parent_indices: np.ndarray, num_lists: int, values: pa.Array
) -> pa.Array:
    """Build an Arrow array of ``num_lists`` lists from values sorted by parent list index."""
    offsets = sizes_to_offsets(np.bincount(parent_indices, minlength=num_lists))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Spans:
    """Sorted, maximal, half-open position ranges that never cross a sequence boundary."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    offsets: np.ndarray

    @classmethod
    def merge(cls, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> Self:
        """Merge overlapping or adjacent non-empty ranges within each sequence."""
        # Sorting starts and ends independently does not change which positions are covered.
        starts, ends = np.sort(starts), np.sort(ends)
        seq_ids = sequence_ids_at(offsets, starts)
        is_start = is_run_start(seq_ids)
        is_start[1:] |= starts[1:] > ends[:-1]
        return cls(
            starts[is_start], ends[np.roll(is_start, -1)], seq_ids[is_start], offsets
        )

    @classmethod
    def where(cls, mask: np.ndarray, offsets: np.ndarray) -> Self:
        """Build spans from the runs of true values in ``mask``."""
        starts, ends = find_marked_runs(mask, offsets)
        return cls(starts, ends, sequence_ids_at(offsets, starts), offsets)

    def covered(self) -> np.ndarray:
        """Count the positions covered by spans in each sequence."""
        sizes = np.bincount(self.owner, self.ends - self.starts, len(self.offsets) - 1)
        return sizes.astype(np.int64)

    def to_arrow(self) -> pa.Array:
        """Return each sequence's spans, relative to its start, as a ``SPANS_SCHEMA`` array."""
        base = self.offsets[self.owner]
        spans = build_struct_array(start=self.starts - base, end=self.ends - base)
        return build_list_array(self.owner, len(self.offsets) - 1, spans)


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of true values, split at sequence boundaries."""
    continues = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues[1:-1])
    continues[offsets] = False
    return (
        np.flatnonzero(mask > continues[:-1]),
        np.flatnonzero(mask > continues[1:]) + 1,
    )
