"""Text batches stored as one contiguous UTF-8 buffer, with words represented as byte ranges."""

import re
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from linkloom.llm.arrays import (
    Spans,
    find_marked_runs,
    sizes_to_offsets,
    sequence_ids,
    ranges,
    segmented_sum,
)
from linkloom.llm.hashing import xxh64


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches ``pattern`` and 0 otherwise."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_BLANK_BYTES = byte_class(rb"[^\x20\x09-\x0D]")
# Digits, a-z and all non-ASCII bytes; intended for lowercased text.
ALPHANUMERIC_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class ByteStringArray:
    """Concatenated byte strings, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self, dtype: pa.DataType = pa.large_binary()) -> pa.Array:
        """Convert to an Arrow array of type ``large_binary`` or ``large_string``."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(dtype, len(self), buffers)

    def take(self, indices: np.ndarray) -> Self:
        """Select the texts at ``indices``, in the given order."""
        return self.of(self.to_arrow().take(indices))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Copy arbitrary ranges of ``data`` into a new array, with one text per range."""
        # Arrow copies every second one of these ranges and never reads those in between.
        bounds = np.empty(2 * len(starts) + 2, np.int64)
        bounds[0], bounds[1:-1:2], bounds[2:-1:2], bounds[-1] = (
            0,
            starts,
            ends,
            len(self.data),
        )
        return ByteStringArray(self.data, bounds).take(np.arange(1, 2 * len(starts), 2))

    def numbered(self) -> tuple[np.ndarray, Self]:
        """Dictionary-encode the texts, returning their codes and the dictionary."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), self.of(encoded.dictionary)

    def lower(self) -> Self:
        """Return the texts with ASCII letters lowercased."""
        return ByteStringArray(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def is_in(self, byte_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.tobytes().translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a ``byte_class``."""
        return segmented_sum(self.is_in(byte_table), self.offsets)

    def words(self, byte_table: bytes = NON_BLANK_BYTES) -> "Words":
        """Tokenize the texts into maximal runs of bytes in a ``byte_class``."""
        starts, ends = find_marked_runs(self.is_in(byte_table), self.offsets)
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, spans: Spans) -> Self:
        """Return the texts with the given byte spans removed."""
        remaining = self.slices(
            np.append(0, spans.ends), np.append(spans.starts, len(self.data))
        )
        return ByteStringArray(
            remaining.data, sizes_to_offsets(self.sizes - spans.covered())
        )


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``texts.data``; the words of text ``i`` start at ``offsets[i]``."""

    texts: ByteStringArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return sequence_ids(self.offsets)

    def spelled(self) -> ByteStringArray:
        """Return each word as a separate byte string."""
        return self.texts.slices(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each word."""
        return xxh64(self.texts.data, self.starts, self.ends)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and exclusive end of each shingle of ``size`` words.

        A shorter text yields a single shingle, or none if it has no words.
        """
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        ids = np.repeat(np.arange(len(counts)), counts)
        starts = ranges(self.offsets[:-1], counts)
        return ids, starts, np.minimum(starts + size, self.offsets[ids + 1])

    def spaced(self) -> Self:
        """Return the same words in normalized texts, each word followed by exactly one space."""
        padded = ByteStringArray(
            np.append(self.texts.data, np.uint8(0)), self.texts.offsets
        )
        tokens = padded.slices(self.starts, self.ends + 1)
        data = tokens.data.copy()
        ends = tokens.offsets[1:] - 1
        data[ends] = ord(" ")
        texts = ByteStringArray(data, tokens.offsets[self.offsets])
        return Words(texts, tokens.offsets[:-1], ends, self.offsets)

    def without(self, spans: Spans) -> ByteStringArray:
        """Return the texts with the given word spans and their trailing separators removed."""
        next_word_starts = np.append(self.starts, len(self.texts.data))[spans.ends]
        ends = np.minimum(next_word_starts, self.texts.offsets[spans.owner + 1])
        byte_spans = Spans(
            self.starts[spans.starts], ends, spans.owner, self.texts.offsets
        )
        return self.texts.without(byte_spans)
