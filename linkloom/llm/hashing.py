"""Vectorized 64-bit hashing of short byte strings and sliding windows."""

import numpy as np
import xxhash

SEED = 42

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5

_STRIPE_BYTES = 32


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` with XXH64, matching Spark's ``xxhash64`` read as unsigned."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    tail_sizes = np.where(sizes < _STRIPE_BYTES, sizes, 0).astype(np.uint8)
    hashes = sizes.astype(np.uint64) + (_P5 + SEED)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        active = np.flatnonzero(tail_sizes >= offset + 8)
        lane = _rotate_left(uint64_view[starts[active] + offset] * _P2, 31) * _P1
        hashes[active] = _rotate_left(hashes[active] ^ lane, 27) * _P1 + _P4
    active = np.flatnonzero((tail_sizes & 4) > 0)
    lane = (uint64_view[ends[active] - (tail_sizes[active] & 7)] & 0xFFFFFFFF) * _P1
    hashes[active] = _rotate_left(hashes[active] ^ lane, 23) * _P2 + _P3
    for remaining in (3, 2, 1):
        active = np.flatnonzero((tail_sizes & 3) >= remaining)
        lane = data[ends[active] - remaining].astype(np.uint64) * _P5
        hashes[active] = _rotate_left(hashes[active] ^ lane, 11) * _P1
    hashes = mix64(hashes)
    long_indices = np.flatnonzero(sizes >= _STRIPE_BYTES)
    view = memoryview(padded)
    bounds = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    digests = (xxhash.xxh64_intdigest(view[start:end], SEED) for start, end in bounds)
    hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche, a bijection in which each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 33
    mixed *= _P2
    mixed ^= mixed >> 29
    mixed *= _P3
    mixed ^= mixed >> 32
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix64(first * _P1 + second + _P4)


def window_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` symbols by repeatedly doubling the window."""
    if len(symbols) < window_size:
        return np.empty(0, np.uint64)
    hashes = symbol_hashes = mix64(symbols.astype(np.uint64) + _P5)
    current_size = 1
    for bit in f"{window_size:b}"[1:]:
        hashes = (
            hashes[:-current_size] * pow(_P1, current_size, 1 << 64)
            + hashes[current_size:]
        )
        current_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * _P1 + symbol_hashes[current_size:]
            current_size += 1
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
