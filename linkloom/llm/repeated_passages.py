"""Passage deduplication, using bidirectional seed-and-extend matching on winnowed anchors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkloom.llm.anchors import Segments, SymbolSequences, find_repeats
from linkloom.llm.arrays import (
    SPANS_SCHEMA,
    is_run_start,
    sizes_to_offsets,
    run_offsets,
    stable_argsort,
)
from linkloom.llm.blocks import Block, Corpus
from linkloom.llm.columns import with_precedence
from linkloom.llm.text import ByteStringArray

MIN_WORDS = 20


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove passages of ``min_words`` or more words that also occur earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by id, then
    by starting word. Passages are matched against the original input, so the first occurrence of
    each is kept. ``anchor_words`` (default: a third of ``min_words``) affects only performance:
    longer anchors mean more anchors to count, but fewer chance matches.

    Replaces the text column with the deduplicated text, preserving whitespace, and adds
    ``n_words``, ``n_removed`` and ``removed_spans``, the maximal repeats as half-open word ranges
    of the input.

    Null text counts as zero words and stays null; long texts are not truncated. Ids may have any
    orderable type; null ids sort last and tie with each other. Rows with the same id and text tie
    at every word, so they get identical results and are not deduplicated against each other.
    Existing columns with the output names are overwritten, and empty input produces empty output.
    """
    search = SeedAndExtend(min_words, anchor_words or max(1, min_words // 3))
    ranked, precedence = with_precedence(docs, doc_id, text)
    corpus = Corpus(ranked, text, col(precedence))
    get_duplicate_spans = find_repeats(corpus, search)

    def deduplicate_block(block: Block) -> list:
        words = block.texts.words()
        spans = get_duplicate_spans(block)
        clean = words.without(spans).to_arrow(pa.large_string())
        clean = pc.if_else(block.text_column.is_valid(), clean, None)
        return [clean, words.counts, spans.covered(), spans.to_arrow()]

    schema = (
        f"`{text}` string, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}"
    )
    return corpus.rewrite(deduplicate_block, schema).drop(precedence)


@dataclass(frozen=True)
class SeedAndExtend:
    """Finds repeats of ``window`` words by extending the matches of equal anchors."""

    window: int
    anchor: int
    within_documents = True

    def symbols(self, texts: ByteStringArray) -> SymbolSequences:
        """Return words as symbols, with whitespace normalized so it does not affect matching."""
        words = texts.words().spaced()

        def slice_words(starts: np.ndarray, ends: np.ndarray) -> ByteStringArray:
            return words.texts.slices(words.starts[starts], words.ends[ends - 1])

        return SymbolSequences(words.hashes(), words.offsets, slice_words)

    def repeated_windows(self, segments: Segments) -> np.ndarray:
        """Flag duplicate windows by extending all seeds of each anchor together.

        Two seeds match over ``window`` words if, for some number ``left``, they agree on that
        many words before the anchor and on the rest from the anchor on. Matching seeds form an
        equivalence class, in which all but the earliest are duplicates. Seed pairs are never
        enumerated.
        """
        words = segments.texts.words()
        word_codes = words.spelled().numbered()[0]
        n_left = segments["lead"]
        n_right = words.counts - n_left
        seed = words.offsets[:-1] + n_left
        anchor_ids = np.cumsum(is_run_start(segments["key"]))
        max_left = self.window - self.anchor
        left_ext = _Extension(
            anchor_ids, word_codes, seed, -1 - np.arange(max_left), n_left
        )
        right_ext = _Extension(
            anchor_ids, word_codes, seed, np.arange(self.window), n_right
        )
        ranks = segments.ages(shift=n_left)
        window_offsets = sizes_to_offsets(segments["windows"])
        duplicate_mask = np.zeros(window_offsets[-1], bool)
        for left in range(max_left + 1):
            right = self.window - left
            seeds = np.flatnonzero((n_left >= left) & (n_right >= right))
            keys = (
                left_ext.classes(left)[seeds] * len(segments)
                + right_ext.classes(right)[seeds]
            )
            order = stable_argsort(keys)
            seeds = seeds[order]
            class_offsets = run_offsets(keys[order])
            min_ranks = np.minimum.reduceat(ranks[seeds], class_offsets[:-1])
            duplicates = seeds[
                ranks[seeds] > np.repeat(min_ranks, np.diff(class_offsets))
            ]
            duplicate_mask[window_offsets[duplicates] + n_left[duplicates] - left] = (
                True
            )
        return duplicate_mask


class _Extension:
    """Match lengths, in words, between the seeds of each anchor in one direction.

    Seeds are sorted by their context: the words at the relative ``offsets``, up to each seed's
    entry in ``limits``. The longest common prefix (LCP) of any two is then the minimum LCP of the
    adjacent pairs between them, so only adjacent pairs are compared.
    """

    def __init__(
        self,
        anchor_ids: np.ndarray,
        word_codes: np.ndarray,
        seed: np.ndarray,
        offsets: np.ndarray,
        limits: np.ndarray,
    ):
        sort_keys = np.full((len(seed), len(offsets) + 2), -1, np.int32)
        sort_keys[:, 0] = anchor_ids
        context = word_codes.take(seed[:, None] + offsets, mode="clip")
        np.copyto(
            sort_keys[:, 1:-1], context, where=np.arange(len(offsets)) < limits[:, None]
        )
        self._order = np.argsort(
            sort_keys.view(f"S{sort_keys[0].nbytes}").ravel(), kind="stable"
        )
        sort_keys = sort_keys[self._order]
        matches_previous = (sort_keys[1:] == sort_keys[:-1]) & (sort_keys[1:] >= 0)
        self._reach = np.append(-1, matches_previous.argmin(axis=1) - 1)

    def classes(self, n_words: int) -> np.ndarray:
        """Return each seed's equivalence class id, shared by seeds that match over ``n_words``."""
        class_ids = np.empty(len(self._order), np.int64)
        class_ids[self._order] = np.cumsum(self._reach < n_words) - 1
        return class_ids
