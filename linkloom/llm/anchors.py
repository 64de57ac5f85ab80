"""Find duplicate windows in a corpus by partitioning on anchors selected by winnowing.

A window's anchor (minimizer) is its n-gram with the smallest hash. It depends only on the window's
content, so identical windows have identical anchors and no duplicate is missed. Consecutive windows
usually share an anchor; the text they cover is a segment. Anchors are first counted across the
corpus, and only segments with a repeated anchor are shuffled, by that anchor, for comparison.

Two measures prevent skew from frequent passages. Identical segments are deduplicated before each
shuffle, keeping the earliest. If an anchor has more than ``CROWDED`` segments, each of its windows
becomes a separate segment and its own anchor, which distributes distinct windows across tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkloom.llm.arrays import (
    Spans,
    balanced_ranges,
    is_run_start,
    find_marked_runs,
    sizes_to_offsets,
    sequence_ids_at,
    ranges,
    run_offsets,
    stable_argsort,
)
from linkloom.llm.blocks import Block, Corpus
from linkloom.llm.hashing import mix64, window_hashes
from linkloom.llm.parcels import ShuffleStage, Inbox, pack, build_records
from linkloom.llm.text import ByteStringArray

CROWDED = 1 << 14

_WINDOWS_PER_TILE = 1 << 15
_PIECES_PER_PARCEL_BATCH = 1 << 17
_PIECES_PER_COMPARISON = 1 << 13

# A seed describes a segment: anchor hash, first symbol index, window count and anchor offset.
_SEED_FIELDS = [
    ("key", np.uint64),
    ("first", np.int64),
    ("windows", np.int32),
    ("lead", np.int32),
]
_SEED = np.dtype(_SEED_FIELDS)
# Seed fields plus the block address, document tag, offset in the document and size in bytes.
_PIECE = np.dtype(
    [
        *_SEED_FIELDS,
        ("block", np.int64),
        ("doc", np.int64),
        ("start", np.int32),
        ("size", np.int32),
    ]
)
_REPEAT = np.dtype([("first", np.int64), ("windows", np.int32)])


@dataclass(frozen=True)
class SymbolSequences:
    """A block's documents as word or byte sequences, delimited by ``offsets``.

    Identical symbols have equal ``values``. ``spell`` returns the exact text of symbol ranges.
    """

    values: np.ndarray
    offsets: np.ndarray
    spell: Callable[[np.ndarray, np.ndarray], ByteStringArray]


@dataclass(frozen=True)
class Segments:
    """Segment records and their texts. ``segments[name]`` returns a field of the records."""

    records: np.ndarray
    texts: ByteStringArray

    def __len__(self) -> int:
        return len(self.records)

    def __getitem__(self, field: str) -> np.ndarray:
        return self.records[field]

    def take(self, indices: np.ndarray) -> Self:
        """Return the segments at ``indices``, in the given order."""
        return Segments(self.records.take(indices), self.texts.take(indices))

    def ages(self, shift: np.ndarray | int = 0) -> np.ndarray:
        """Return dense ranks by document, then by start plus ``shift``; 0 is the earliest."""
        start = self["start"] + shift
        order = np.lexsort((start, self["doc"]))
        ranks = np.empty(len(self), np.int64)
        ranks[order] = (
            np.cumsum(is_run_start(self["doc"][order]) | is_run_start(start[order])) - 1
        )
        return ranks

    def originals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each text's first occurrence and whether it is strictly earlier."""
        text_ids, distinct = self.texts.numbered()
        ranks = self.ages()
        earliest = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(earliest, text_ids, ranks * len(self) + np.arange(len(self)))
        original = earliest[text_ids] % max(len(self), 1)
        return original, ranks[original] < ranks


class RepeatSearch(Protocol):
    """Strategy that defines duplicate windows and detects them among co-located segments."""

    window: int
    anchor: int
    # Whether an earlier occurrence in the same document makes a window a duplicate.
    within_documents: bool

    def symbols(self, texts: ByteStringArray) -> SymbolSequences:
        """Tokenize ``texts`` into the symbols that make up windows."""

    def repeated_windows(self, segments: Segments) -> np.ndarray:
        """Flag windows that also occur in an earlier segment. Input must be sorted by key."""


def find_repeats(corpus: Corpus, search: RepeatSearch) -> Callable[[Block], Spans]:
    """Find windows that also occur earlier in the corpus, with documents ordered by tag.

    Returns a function for later passes that maps a block to the maximal symbol spans covered by
    duplicate windows. Hashes are used only for partitioning; segment texts are compared exactly.
    """
    if not 1 <= search.anchor <= search.window:
        raise ValueError(
            f"need 1 <= anchor <= window, got {search.anchor} and {search.window}"
        )
    selector = partial(
        _SegmentSelection,
        search,
        corpus.tally(partial(_count_anchors, search)),
        CROWDED,
    )
    first_hop, *remaining_hops = corpus.hops
    messages = corpus.send(
        lambda block: (
            _pack_segments(first_hop, block.address, batch) for batch in selector(block)
        )
    )
    partial_results = []
    for hop in remaining_hops:
        stage_output = corpus.hold(
            corpus.exchange(messages, partial(_deduplicate_and_forward, hop))
        )
        partial_results.append(stage_output.where("text IS NULL"))
        messages = stage_output.where("text IS NOT NULL")
    final_results = corpus.exchange(messages, partial(_compare_segments, search))
    topic = corpus.deliver(reduce(DataFrame.union, partial_results, final_results))
    return lambda block: selector(block).spans(block.inbox.records(_REPEAT, topic)[0])


def winnow(
    values: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> np.ndarray:
    """Split sequences into segments and return their seeds. Each window is in exactly one."""
    sizes = np.diff(offsets)
    window_counts = np.maximum(sizes - window + 1, 0)
    run_lengths = np.column_stack([window_counts, sizes - window_counts]).ravel()
    crosses_boundary = np.repeat(np.tile([False, True], len(sizes)), run_lengths)
    positions = np.arange(_WINDOWS_PER_TILE + window, dtype=np.uint64)
    sentinel = ~np.uint64(0)
    seeds = [np.empty(0, _SEED)]
    for tile in range(0, len(values) - window + 1, _WINDOWS_PER_TILE):
        hashes = window_hashes(
            values[tile : tile + _WINDOWS_PER_TILE + window - 1], anchor
        )
        # Pack the position into the low 32 bits so the minimum also gives the anchor's position.
        minima = _sliding_minimum(
            hashes >> 32 << 32 | positions[: len(hashes)], window - anchor + 1
        )
        minima[crosses_boundary[tile : tile + len(minima)]] = sentinel
        runs = run_offsets(minima)
        is_valid = minima[runs[:-1]] != sentinel
        first = runs[:-1][is_valid]
        count = np.diff(runs)[is_valid]
        anchor_pos = (minima[first] & 0xFFFFFFFF).astype(np.int64)
        key = mix64(hashes[anchor_pos])
        seeds.append(
            build_records(
                _SEED,
                key=key,
                first=tile + first,
                windows=count,
                lead=anchor_pos - first,
            )
        )
    return np.concatenate(seeds)


class _SegmentSelection:
    """Selects a block's segments to shuffle and propagates their results to local duplicates."""

    def __init__(
        self,
        search: RepeatSearch,
        anchor_totals: int,
        skew_threshold: int,
        block: Block,
    ):
        self._search, self._block = search, block
        self._symbols = symbols = search.symbols(block.texts)
        self._copies: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        seeds = winnow(symbols.values, symbols.offsets, search.window, search.anchor)
        _, anchor_ids = np.unique(seeds["key"], return_inverse=True)
        totals = block.totals(anchor_totals)["total"][anchor_ids]
        regular = self._without_copies(
            seeds.compress((totals > 1) & (totals <= skew_threshold))
        )
        skewed = self._without_copies(seeds.compress(totals > skew_threshold))
        self._seeds = np.concatenate(
            [regular, self._without_copies(self._windows_of(skewed))]
        )

    def __iter__(self) -> Iterator[Segments]:
        return map(self._pieces, _batch_seeds(self._seeds))

    def spans(self, repeats: np.ndarray) -> Spans:
        """Return the spans of repeated windows in shuffled segments and their local duplicates."""
        offsets = self._symbols.offsets
        repeated = np.zeros(offsets[-1], bool)
        repeated[ranges(repeats["first"], repeats["windows"])] = True
        for copies, originals, is_later in reversed(self._copies):
            windows = copies["windows"]
            inherited = repeated[ranges(originals, windows)]
            repeated[ranges(copies["first"], windows)] = inherited | np.repeat(
                is_later, windows
            )
        starts, ends = find_marked_runs(repeated, offsets)
        return Spans.merge(starts, ends + self._search.window - 1, offsets)

    def _pieces(self, seeds: np.ndarray) -> Segments:
        first = seeds["first"]
        offsets = self._symbols.offsets
        texts = self._symbols.spell(
            first, first + seeds["windows"] + self._search.window - 1
        )
        doc = sequence_ids_at(offsets, first)
        records = build_records(
            _PIECE,
            **{name: seeds[name] for name in _SEED.names},
            block=self._block.address,
            doc=self._block.tags[doc],
            start=first - offsets[doc] if self._search.within_documents else 0,
            size=texts.sizes,
        )
        return Segments(records, texts)

    def _without_copies(self, seeds: np.ndarray) -> np.ndarray:
        deduplicated = [seeds[:0]]
        for batch in _batch_seeds(seeds):
            original, is_later = self._pieces(batch).originals()
            is_duplicate = original != np.arange(len(batch))
            originals = batch["first"][original[is_duplicate]]
            self._copies.append(
                (batch.compress(is_duplicate), originals, is_later[is_duplicate])
            )
            deduplicated.append(batch.compress(~is_duplicate))
        return np.concatenate(deduplicated)

    def _windows_of(self, seeds: np.ndarray) -> np.ndarray:
        window = self._search.window
        sizes = seeds["windows"] + window - 1
        positions = ranges(seeds["first"], sizes)
        window_seeds = winnow(
            self._symbols.values[positions], sizes_to_offsets(sizes), window, window
        )
        window_seeds["first"] = positions[window_seeds["first"]]
        return window_seeds


def _count_anchors(search: RepeatSearch, block: Block) -> tuple[np.ndarray, np.ndarray]:
    symbols = search.symbols(block.texts)
    seeds = winnow(symbols.values, symbols.offsets, search.window, search.anchor)
    return np.unique(seeds["key"], return_counts=True)


def _deduplicate_and_forward(
    hop: ShuffleStage, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    """Report duplicates of earlier segments in this inbox as repeats, and forward the rest."""
    segments = _unpack_segments(inbox)
    _, is_later = segments.originals()
    yield _pack_repeats(
        inbox.address, segments, np.repeat(is_later, segments["windows"])
    )
    yield _pack_segments(hop, inbox.address, segments.take(np.flatnonzero(~is_later)))


def _compare_segments(search: RepeatSearch, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    segments = _unpack_segments(inbox)
    segments = segments.take(np.argsort(segments["key"]))
    key_offsets = run_offsets(segments["key"])
    repeat_masks = [
        search.repeated_windows(
            segments.take(np.arange(key_offsets[first], key_offsets[last]))
        )
        for first, last in balanced_ranges(key_offsets, _PIECES_PER_COMPARISON)
    ]
    yield _pack_repeats(inbox.address, segments, np.concatenate(repeat_masks))


def _pack_segments(
    hop: ShuffleStage, sender: int, segments: Segments
) -> pa.RecordBatch:
    receivers = hop.receivers(sender, segments["key"])
    order = stable_argsort(receivers)
    segments = segments.take(order)
    return pack(sender, receivers[order], segments.records, segments.texts)


def _unpack_segments(inbox: Inbox) -> Segments:
    records, _ = inbox.records(_PIECE)
    return Segments(
        records, ByteStringArray(inbox.text(), sizes_to_offsets(records["size"]))
    )


def _pack_repeats(
    sender: int, segments: Segments, repeated: np.ndarray
) -> pa.RecordBatch:
    runs = Spans.where(repeated, sizes_to_offsets(segments["windows"]))
    first = segments["first"][runs.owner] + runs.starts - runs.offsets[runs.owner]
    blocks = segments["block"][runs.owner]
    order = np.lexsort((first, blocks))
    repeats = build_records(_REPEAT, first=first, windows=runs.ends - runs.starts)
    return pack(sender, blocks[order], repeats.take(order))


def _batch_seeds(seeds: np.ndarray) -> Iterator[np.ndarray]:
    batch_size = _PIECES_PER_PARCEL_BATCH
    return (
        seeds[start : start + batch_size] for start in range(0, len(seeds), batch_size)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
