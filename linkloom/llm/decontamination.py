"""Detect and remove benchmark passages in training texts using one FM-index per shard.

A shard is a few megabytes of documents in read order, so the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from linkloom.llm.arrays import (
    SPANS_SCHEMA,
    Spans,
    balanced_ranges,
    build_list_array,
    sizes_to_offsets,
    sequence_ids_at,
    ranges,
    build_struct_array,
)
from linkloom.llm.columns import make_text_udf, unique_column_name, with_struct_fields
from linkloom.llm.fm_index import FMIndex
from linkloom.llm.text import ALPHANUMERIC_BYTES, ByteStringArray, Words
from linkloom.plans.scratch import RollingCheckpoint

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
SHARD_BYTES = 2 << 20
BENCHMARK_PART_BYTES = 8 << 20

_BENCHMARK_SLOTS = 1 << 16
_SEPARATOR, _FIRST_WORD = 1, 2
_FINDINGS = (
    f"struct<n_words: long, n_hit: long, hit_spans: {SPANS_SCHEMA}, item_ids: array<string>,"
    " remainder: string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    text: str = "text",
) -> DataFrame:
    """Remove every ``benchmark`` n-gram match from each text and add contamination metrics.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters and digits, with
    A-Z lowercased. An n-gram is ``window_words`` consecutive words of an item, or the whole item
    if it is shorter. Adds ``n_words``; ``n_hit``, the number of matched words; ``hit_spans``, their
    maximal half-open ranges; ``item_ids``, the matched ids as sorted strings; and ``contaminated``,
    which is true if there is a match and at least ``contaminated_percent`` percent of words match.

    The benchmark is measured and broadcast. If it exceeds ``BENCHMARK_PART_BYTES``, it is split
    into parts of that size, each requiring one pass over the documents.

    A null text has no words and stays null. Each row is searched independently and in full,
    regardless of length. Items without words are ignored, items that share an id count as one, and
    items with a null id are matched but not listed. Output columns replace existing columns of the
    same name. Empty input produces empty output, and an empty benchmark matches nothing.
    """
    df, findings_col = _with_findings(docs, benchmark, window_words, text)
    findings = col(findings_col)
    results = struct(
        coalesce(findings["remainder"], text).alias(text),
        *(
            findings[name].alias(name)
            for name in ("n_words", "n_hit", "hit_spans", "item_ids")
        ),
        expr(_is_contaminated_expr(findings_col, contaminated_percent)).alias(
            "contaminated"
        ),
    )
    return with_struct_fields(df, results).drop(findings_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    text: str = "text",
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags and remove matches from the rest.

    The output has the same columns as ``docs``. Documents without a match are unchanged.
    """
    df, findings_col = _with_findings(docs, benchmark, window_words, text)
    filtered_df = df.where(
        f"NOT ({_is_contaminated_expr(findings_col, contaminated_percent)})"
    )
    return filtered_df.withColumn(
        text, coalesce(col(findings_col)["remainder"], text)
    ).drop(findings_col)


@dataclass(frozen=True)
class BenchmarkNgrams:
    """Benchmark n-grams stored as ranges of ``words``, an array of indices into ``vocabulary``."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    item: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> Self:
        """Extract n-grams from a table with ``item_id`` and ``text`` columns."""
        words = (
            ByteStringArray.of(items["text"].combine_chunks())
            .lower()
            .words(ALPHANUMERIC_BYTES)
        )
        word_ids, vocabulary = words.spelled().numbered()
        item_indices, starts, ends = words.shingles(window_words)
        item_ids = items["item_id"].combine_chunks().cast(pa.string())
        return cls(
            vocabulary.to_arrow(), word_ids, starts, ends, item_indices, item_ids
        )

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """Return the starts and ends of all matches in a shard, and the ``doc, item_id`` pairs."""
        word_ids, vocabulary = words.spelled().numbered()
        index = FMIndex(
            np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _SEPARATOR)
        )
        shard_word_ids = pc.index_in(self.vocabulary, vocabulary.to_arrow())
        symbols = shard_word_ids.fill_null(-1).to_numpy()[self.words]
        oov_prefix_sum = sizes_to_offsets(symbols < 0)
        candidates = np.flatnonzero(
            oov_prefix_sum[self.starts] == oov_prefix_sum[self.ends]
        )
        starts = self.starts[candidates]
        ends = self.ends[candidates]
        first_rows, match_counts = index.search(symbols + _FIRST_WORD, starts, ends)

        # Identical n-grams share the same index rows, so deduplicate to locate them only once.
        matches = np.column_stack([first_rows, match_counts, ends - starts])[
            match_counts > 0
        ]
        phrases, inverse = np.unique(matches, axis=0, return_inverse=True)
        phrase_indices = np.repeat(np.arange(len(phrases)), phrases[:, 1])
        positions = index.locate(ranges(phrases[:, 0], phrases[:, 1]))
        doc_indices = sequence_ids_at(sizes_to_offsets(words.counts + 1), positions)

        item_phrases, item_indices = _distinct_pairs(
            inverse, self.item[candidates[match_counts > 0]]
        )
        matched_docs, matched_phrases = _distinct_pairs(doc_indices, phrase_indices)
        item_starts, item_ends = np.searchsorted(
            item_phrases, [matched_phrases, matched_phrases + 1]
        )
        item_counts = item_ends - item_starts
        matched_docs, item_indices = _distinct_pairs(
            matched_docs.repeat(item_counts),
            item_indices[ranges(item_starts, item_counts)],
        )
        pairs = pa.table(
            {"doc": matched_docs, "item_id": self.item_ids.take(item_indices)}
        )
        return (
            positions - doc_indices,
            positions - doc_indices + phrases[phrase_indices, 2],
            pairs,
        )


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, window_words: int, text: str
) -> tuple[DataFrame, str]:
    """Add a ``_FINDINGS`` column for the whole benchmark; return the DataFrame and column name."""
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, got {window_words}")
    spark = docs.sparkSession
    findings_col = unique_column_name(docs, "findings")
    df = docs.withColumn(findings_col, lit(None).cast(_FINDINGS))
    checkpointer = RollingCheckpoint()
    for part_index, items in enumerate(_shard_benchmark(benchmark)):
        df = checkpointer.store(df) if part_index else df
        # Broadcast only the arrays, since executors may not be able to import the class.
        phrases = spark.sparkContext.broadcast(
            vars(BenchmarkNgrams.of(items, window_words))
        )
        search_udf = make_text_udf(
            partial(_search_shard, phrases), _FINDINGS, SHARD_BYTES
        )
        df = with_struct_fields(
            df, struct(search_udf(text, findings_col).alias(findings_col))
        )
    return df, findings_col


def _shard_benchmark(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more parts of up to roughly ``BENCHMARK_PART_BYTES``."""
    items_df = benchmark.select(col("item_id").cast("string"), "text").distinct()
    bucket = pmod(xxhash64("item_id", "text"), lit(_BENCHMARK_SLOTS))
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 8
    bucket_bytes = np.zeros(_BENCHMARK_SLOTS, np.int64)
    for bucket_id, total_bytes in (
        items_df.groupBy(bucket).agg(F.sum(item_bytes)).collect()
    ):
        bucket_bytes[bucket_id] = total_bytes
    for start, end in balanced_ranges(
        sizes_to_offsets(bucket_bytes), BENCHMARK_PART_BYTES
    ):
        yield items_df.where(bucket.between(start, end - 1)).toArrow()


def _search_shard(
    phrases: Broadcast, texts: ByteStringArray, earlier: pa.Array
) -> pa.Array:
    """Search a shard for one benchmark part and merge in the findings from earlier parts."""
    words = texts.lower().words(ALPHANUMERIC_BYTES)
    starts, ends, pairs = BenchmarkNgrams(**phrases.value).find(words)

    old_spans, old_items = (
        pc.struct_field(earlier, name) for name in ("hit_spans", "item_ids")
    )
    base = words.offsets[pc.list_parent_indices(old_spans).to_numpy()]
    old_starts, old_ends = (
        base + bound.to_numpy() for bound in old_spans.flatten().flatten()
    )
    spans = Spans.merge(
        np.append(starts, old_starts), np.append(ends, old_ends), words.offsets
    )
    old_pairs = pa.table(
        [pc.list_parent_indices(old_items), old_items.flatten()], pairs.schema
    )
    pairs = pa.concat_tables([pairs, old_pairs]).drop_null()
    pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
    pairs = pairs.sort_by([("doc", "ascending"), ("item_id", "ascending")])

    cleaned_texts = replace(words, texts=texts).without(spans)
    return build_struct_array(
        n_words=words.counts,
        n_hit=spans.covered(),
        hit_spans=spans.to_arrow(),
        item_ids=build_list_array(
            pairs["doc"].to_numpy(), len(texts), pairs["item_id"].combine_chunks()
        ),
        # Return null for unchanged texts to avoid serializing them back to the JVM.
        remainder=pc.if_else(
            spans.covered() > 0, cleaned_texts.to_arrow(pa.large_string()), None
        ),
    )


def _distinct_pairs(
    one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(one.astype(np.int64) << 32 | other), 1 << 32)


def _is_contaminated_expr(findings_col: str, min_percent: int) -> str:
    return f"{findings_col}.n_hit > 0 AND 100 * {findings_col}.n_hit >= {min_percent} * {findings_col}.n_words"
