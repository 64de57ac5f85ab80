"""Per-document text metrics shared by the quality rules and the quality model."""

from collections.abc import Callable
from functools import cached_property
from typing import Self

import numpy as np

from linkloom.llm.arrays import Spans, is_run_start, run_offsets, segmented_sum
from linkloom.llm.hashing import window_hashes
from linkloom.llm.text import ByteStringArray, Words, byte_class

REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3

_WORD_CHARACTER = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_WITHIN_LINE = byte_class(rb"[^\n]")
_LETTER = byte_class(rb"[A-Za-z\xC3-\xFF]")


class TextMetrics:
    """Lazily computed and cached ``TEXT_METRICS`` for a batch of texts, accessed by name."""

    def __init__(
        self, texts: ByteStringArray, known: dict[str, np.ndarray] | None = None
    ):
        self.texts = texts
        self._known = known or {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = TEXT_METRICS[name](self)
        return self._known[name]

    def ratio(self, numerator: str, denominator: str) -> np.ndarray:
        """Divide one metric by another, treating a zero denominator as 1."""
        return self[numerator] / np.maximum(self[denominator], 1)

    def take(self, indices: np.ndarray) -> Self:
        """Return the metrics for the texts at ``indices``, preserving cached metric values."""
        cached = {name: values[indices] for name, values in self._known.items()}
        return TextMetrics(self.texts.take(indices), cached)

    @cached_property
    def words(self) -> Words:
        """The words of each text, split on ASCII whitespace."""
        return self.texts.words()

    @cached_property
    def lines(self) -> Words:
        """The non-blank lines of each text."""
        lines = self.texts.words(_WITHIN_LINE)
        first, last = np.searchsorted(self.words.starts, [lines.starts, lines.ends])
        starts = lines.starts[first < last]
        ends = lines.ends[first < last]
        return Words(
            self.texts, starts, ends, np.searchsorted(starts, self.texts.offsets)
        )

    @cached_property
    def word_keys(self) -> np.ndarray:
        """An integer key per word, shared only by identical words in the same text."""
        return _keys_within_text(self.words)


def _keys_within_text(segments: Words) -> np.ndarray:
    return segments.owner << 32 | segments.spelled().numbered()[0]


def _make_byte_counter(char_class: bytes) -> Callable[[TextMetrics], np.ndarray]:
    return lambda measures: measures.texts.count(char_class)


def _count_duplicate_lines(measures: TextMetrics) -> np.ndarray:
    return segmented_sum(
        ~is_run_start(np.sort(_keys_within_text(measures.lines))),
        measures.lines.offsets,
    )


def _count_repeated_words(measures: TextMetrics) -> np.ndarray:
    # A window that crosses a text boundary has keys from both texts, so it is never a duplicate.
    hashes = window_hashes(measures.word_keys, REPEAT_WINDOW)
    order = np.argsort(hashes)
    is_first = is_run_start(hashes[order])
    repeated = order[~(is_first & np.roll(is_first, -1))]
    return Spans.merge(
        repeated, repeated + REPEAT_WINDOW, measures.words.offsets
    ).covered()


def _top_word_count(measures: TextMetrics) -> np.ndarray:
    keys = np.sort(measures.word_keys)
    runs = run_offsets(keys)
    max_counts = np.zeros(len(measures.texts), np.int64)
    np.maximum.at(max_counts, keys[runs[:-1]] >> 32, np.diff(runs))
    return max_counts


TEXT_METRICS: dict[str, Callable[[TextMetrics], np.ndarray]] = {
    "n_words": lambda m: m.words.counts,
    "n_short_words": lambda m: segmented_sum(
        m.words.sizes <= SHORT_WORD_BYTES, m.words.offsets
    ),
    "n_distinct_words": lambda m: segmented_sum(
        is_run_start(np.sort(m.word_keys)), m.words.offsets
    ),
    # Occurrences of the most frequent word.
    "top_word_count": _top_word_count,
    # Words identical to the preceding word.
    "n_echoes": lambda m: segmented_sum(~is_run_start(m.word_keys), m.words.offsets),
    # Words covered by duplicate n-grams (n = ``REPEAT_WINDOW``), including the first occurrence.
    "n_repeat_words": _count_repeated_words,
    # Code points in words.
    "word_chars": _make_byte_counter(_WORD_CHARACTER),
    # A-Z, a-z and all code points at or above U+00C0.
    "n_letters": _make_byte_counter(_LETTER),
    "n_capitals": _make_byte_counter(byte_class(rb"[A-Z]")),
    "n_digits": _make_byte_counter(byte_class(rb"[0-9]")),
    "n_symbols": _make_byte_counter(byte_class(rb"[#*$%&|<>]")),
    "n_stops": _make_byte_counter(byte_class(rb"[.,;:?]")),
    "n_exclamations": _make_byte_counter(byte_class(rb"!")),
    "n_lines": lambda m: m.lines.counts,
    # Non-blank lines that duplicate an earlier line.
    "n_dup_lines": _count_duplicate_lines,
}
