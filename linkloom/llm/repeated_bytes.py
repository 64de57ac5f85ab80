"""Cross-document substring deduplication, using matching statistics on run-length BWT indexes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkloom.llm.anchors import Segments, SymbolSequences, find_repeats
from linkloom.llm.arrays import (
    SPANS_SCHEMA,
    Spans,
    sizes_to_offsets,
    ranges,
    run_offsets,
)
from linkloom.llm.blocks import Block, Corpus
from linkloom.llm.columns import MAX_ID, with_precedence
from linkloom.llm.run_index import RunIndex
from linkloom.llm.text import ByteStringArray, byte_class

MIN_BYTES = 50

_UTF8_CONTINUATION = byte_class(rb"[\x80-\xBF]")
_MAX_CONTINUATION_BYTES = 3


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    anchor_bytes: int | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove substrings of ``min_bytes`` or more that also occur in a document with a smaller id.

    Substrings are matched against the original input, never span documents, and may repeat within
    the first document that contains them. The index is sharded by content, so equal substrings
    share a shard. ``anchor_bytes`` (default: half of ``min_bytes``) affects only performance.

    Replaces the text column with the deduplicated text, and adds ``n_bytes``, ``n_removed`` and
    ``removed_spans``, the maximal removed runs as half-open byte ranges of the input. Removal is
    byte-exact for binary columns. For string columns, spans are expanded to character boundaries
    so the text remains valid UTF-8.

    Null text counts as zero bytes and stays null; long texts are not truncated. Ids may have any
    orderable type, and null ids sort last. Rows with equal ids, including null ids, are not
    deduplicated against each other. Existing columns with the output names are overwritten, and
    empty input produces empty output.
    """
    extra_fields = ["n_bytes long", "n_removed long", f"removed_spans {SPANS_SCHEMA}"]
    return _remove_repeats(docs, min_bytes, anchor_bytes, doc_id, text, extra_fields)


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate as ``remove_repeated_bytes`` does, without adding any columns."""
    return _remove_repeats(docs, min_bytes, None, doc_id, text, [])


def _remove_repeats(
    docs: DataFrame,
    window: int,
    anchor: int | None,
    doc_id: str,
    text: str,
    fields: list[str],
) -> DataFrame:
    search = RunIndexSearch(window, anchor or max(1, window // 2))
    is_binary = docs.select(text).dtypes[0][1] == "binary"
    ranked, precedence = with_precedence(docs, doc_id, text)
    corpus = Corpus(ranked, text, col(precedence))
    get_duplicate_spans = find_repeats(corpus, search)

    def deduplicate_block(block: Block) -> list:
        texts = block.texts
        spans = get_duplicate_spans(block)
        spans = spans if is_binary else _expand_to_char_boundaries(texts, spans)
        clean = texts.without(spans).to_arrow(
            pa.large_binary() if is_binary else pa.large_string()
        )
        clean = pc.if_else(block.text_column.is_valid(), clean, None)
        return (
            [clean, texts.sizes, spans.covered(), spans.to_arrow()]
            if fields
            else [clean]
        )

    dtype = "binary" if is_binary else "string"
    return corpus.rewrite(
        deduplicate_block, ", ".join([f"`{text}` {dtype}", *fields])
    ).drop(precedence)


@dataclass(frozen=True)
class RunIndexSearch:
    """Finds repeats of ``window`` bytes by querying segments against an index of earlier ones."""

    window: int
    anchor: int
    within_documents = False

    def symbols(self, texts: ByteStringArray) -> SymbolSequences:
        """Return the raw bytes as symbols."""
        return SymbolSequences(texts.data, texts.offsets, texts.slices)

    def repeated_windows(self, segments: Segments) -> np.ndarray:
        """Flag the windows that have a full-length match in a document with a smaller id.

        For each anchor, the last document need not be indexed because it precedes no other, and
        the first need not be queried because it has no earlier document to duplicate.
        """
        doc_ids = segments["doc"]
        anchor_offsets = run_offsets(segments["key"])
        first_id, last_id = (
            np.repeat(
                ufunc.reduceat(doc_ids, anchor_offsets[:-1]), np.diff(anchor_offsets)
            )
            for ufunc in (np.minimum, np.maximum)
        )
        sources = np.flatnonzero(doc_ids < last_id)
        targets = np.flatnonzero(doc_ids > first_id)

        source_codes, indexed_texts = segments.texts.take(sources).numbered()
        min_doc_ids = np.full(len(indexed_texts), MAX_ID)
        np.minimum.at(min_doc_ids, source_codes, doc_ids[sources])
        index = RunIndex(indexed_texts)
        target_codes, queries = segments.texts.take(targets).numbered()
        lengths, positions = index.matching_statistics(queries)

        counts = segments["windows"][targets]
        window_offsets = sizes_to_offsets(segments["windows"])
        starts = ranges(queries.offsets[target_codes], counts)
        min_ids = index.least_holder(min_doc_ids, self.window)[positions[starts]]
        is_dup = (lengths[starts] >= self.window) & (
            min_ids < np.repeat(doc_ids[targets], counts)
        )
        duplicate_mask = np.zeros(window_offsets[-1], bool)
        duplicate_mask[ranges(window_offsets[targets], counts)] = is_dup
        return duplicate_mask


def _expand_to_char_boundaries(texts: ByteStringArray, spans: Spans) -> Spans:
    """Expand byte spans to UTF-8 character boundaries."""
    is_continuation = np.append(texts.is_in(_UTF8_CONTINUATION), False)
    is_continuation[texts.offsets] = False
    starts, ends = spans.starts, spans.ends
    for _ in range(_MAX_CONTINUATION_BYTES):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return Spans.merge(starts, ends, texts.offsets)
