"""Bit-sliced Hamming distance search that compares a fingerprint with 64 others at once."""

import numpy as np

from linkloom.llm.arrays import balanced_ranges, sizes_to_offsets, sequence_ids, ranges

_WORD_BITS = 64
_ALL_ONES = ~np.uint64(0)
_PLANES_PER_CHECK = 8
_BLOCKS_PER_BATCH = 1 << 15


def find_hamming_components(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component.

    Two fingerprints are linked if they share a bucket and differ in at most ``radius`` bits.
    Matching pairs are merged batch by batch, so they are never all in memory at once.
    """
    planes = to_bit_planes(fingerprints)
    probes = np.arange(len(fingerprints))
    bucket_starts = bucket_offsets[sequence_ids(bucket_offsets)]
    # Compare each probe with the 64-fingerprint blocks that contain earlier members of its bucket.
    block_counts = np.where(
        probes > bucket_starts,
        (probes - 1) // _WORD_BITS - bucket_starts // _WORD_BITS + 1,
        0,
    )
    roots = probes.copy()
    for start, end in balanced_ranges(
        sizes_to_offsets(block_counts), _BLOCKS_PER_BATCH
    ):
        probe_ids = np.repeat(probes[start:end], block_counts[start:end])
        block_ids = ranges(
            bucket_starts[start:end] // _WORD_BITS, block_counts[start:end]
        )
        lane_masks = _low_bits_mask(
            probe_ids - block_ids * _WORD_BITS
        ) & ~_low_bits_mask(bucket_starts[probe_ids] - block_ids * _WORD_BITS)
        probe_ids, block_ids, match_masks = _find_lanes_within_radius(
            planes, fingerprints, probe_ids, block_ids, lane_masks, radius
        )
        pair_ids, lane_ids = np.nonzero(_unpack_bits(match_masks))
        roots = _union_components(
            roots, probe_ids[pair_ids], block_ids[pair_ids] * _WORD_BITS + lane_ids
        )
    return roots


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes.

    Bit ``j`` of ``planes[b, i]`` is bit ``b`` of fingerprint ``64i + j``.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _WORD_BITS))
    packed = np.packbits(_unpack_bits(padded), axis=0, bitorder="little")
    return np.ascontiguousarray(packed.T).view("<u8")


def _find_lanes_within_radius(
    planes: np.ndarray,
    fingerprints: np.ndarray,
    probe_ids: np.ndarray,
    block_ids: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (probe, block) pairs with lanes within ``radius``, and bitmasks of those lanes.

    Each lane has a vertical counter, stored as one bit in each of several words and initialized to
    overflow once the distance exceeds ``radius``. A pair is pruned when all its lanes overflow.
    """
    counter_bits = max(1, radius.bit_length())
    initial_count = (1 << counter_bits) - 1 - radius
    counter = np.array(
        [
            np.full(len(probe_ids), _ALL_ONES * (initial_count >> i & 1))
            for i in range(counter_bits)
        ]
    )
    for first_bit in range(0, _WORD_BITS, _PLANES_PER_CHECK):
        probe_values = fingerprints[probe_ids]
        for bit in range(first_bit, first_bit + _PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[b][block_ids] ^ (probe_values >> b & 1) * _ALL_ONES
                for b in (bit, bit + 1)
            )
            # A carry-save adder adds two planes with a single carry propagation.
            partial_sum = diff_a ^ diff_b
            carry = diff_a & diff_b | partial_sum & counter[0]
            counter[0] ^= partial_sum
            for counter_plane in counter[1:]:
                counter_plane ^= carry
                carry &= ~counter_plane
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        probe_ids, block_ids, lane_masks, counter = (
            probe_ids[active],
            block_ids[active],
            lane_masks[active],
            counter[:, active],
        )
    return probe_ids, block_ids, lane_masks


def _low_bits_mask(num_bits: np.ndarray) -> np.ndarray:
    return np.where(
        num_bits >= _WORD_BITS,
        _ALL_ONES,
        (1 << num_bits.clip(0, _WORD_BITS - 1).astype(np.uint64)) - 1,
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, _WORD_BITS
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each pair, compressing all paths to the component's lowest index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
