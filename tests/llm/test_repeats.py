"""Tests for removing repeated passages and byte sequences, using synthetic text."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from linkloom.llm import anchors
from linkloom.llm.blocks import Corpus
from linkloom.llm.parcels import PARCEL, pack
from linkloom.llm.repeated_bytes import remove_repeated_bytes, deduplicate_substrings
from linkloom.llm.repeated_passages import SeedAndExtend, remove_repeated_passages
from linkloom.sources.tables import create_empty_table
from tests.llm import plain
from tests.llm.samples import (
    assert_input_preserved,
    make_edge_case_docs,
    create_docs_df,
    generate_text,
    with_passthrough_columns,
)
from tests.support import assert_same_rows, collect_by_key, rows_of, table


def assert_passages_cut(spark, docs, size, anchor=None):
    result = remove_repeated_passages(create_docs_df(spark, docs), size, anchor)
    tokenized_docs = [(doc_id, plain.blank_split(text)) for doc_id, text in docs]
    expected = []
    for (doc_id, words), removed in zip(
        tokenized_docs, plain.find_repeated_positions(tokenized_docs, size, True)
    ):
        remaining = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected.append(
            (
                doc_id,
                remaining,
                len(words),
                len(removed),
                plain.positions_to_spans(removed),
            )
        )
    actual = [
        (row[0], " ".join(plain.blank_split(row[1])), *row[2:])
        for row in rows_of(result)
    ]
    assert_same_rows(actual, expected)


def assert_bytes_cut(spark, docs, size, anchor=None):
    binary_df = create_docs_df(spark, docs).withColumn(
        "text", col("text").cast("binary")
    )
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = []
    for (doc_id, data), (_, text), removed in zip(
        encoded_docs, docs, plain.find_repeated_positions(encoded_docs, size, False)
    ):
        remaining = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        remaining = None if text is None else remaining
        expected.append(
            (
                doc_id,
                remaining,
                len(data),
                len(removed),
                plain.positions_to_spans(removed),
            )
        )
    assert_same_rows(rows_of(remove_repeated_bytes(binary_df, size, anchor)), expected)


@pytest.mark.parametrize(("size", "anchor"), [(20, None), (6, 1), (1, 1)])
def test_removes_repeated_passages_from_edge_case_docs(spark, size, anchor):
    assert_passages_cut(spark, make_edge_case_docs(), size, anchor)


@pytest.mark.parametrize(("size", "anchor"), [(50, None), (13, 2), (1, 1)])
def test_removes_repeated_bytes_from_edge_case_docs(spark, size, anchor):
    assert_bytes_cut(spark, make_edge_case_docs(), size, anchor)


@pytest.mark.parametrize(
    ("check", "size"), [(assert_passages_cut, 9), (assert_bytes_cut, 22)]
)
def test_large_corpus_code_paths_match_reference(spark, as_if_vast, check, size):
    check(spark, make_edge_case_docs(), size)


@pytest.mark.parametrize(
    ("check", "size"), [(assert_passages_cut, 20), (assert_bytes_cut, 50)]
)
def test_very_long_documents_are_fully_scanned(spark, check, size):
    suffix = generate_text(1, 25)
    docs = [
        (1, f"{generate_text(0, 40_000)} {suffix}"),
        (2, suffix),
        (3, "x" * 300_000),
    ]
    check(spark, [*docs, (4, "x " * 150_000), (5, "x" * 60)], size)


def test_hot_anchor_is_split_into_bounded_groups(spark, monkeypatch):
    class GroupSizeCheckingMatcher(SeedAndExtend):
        def repeated_windows(self, segments):
            keys = segments["key"].tolist()
            assert max(map(keys.count, set(keys))) <= 50
            return SeedAndExtend.repeated_windows(self, segments)

    monkeypatch.setattr(anchors, "CROWDED", 50)
    docs = create_docs_df(
        spark, [(n, f"before{n} {generate_text(0, 19)} after{n}") for n in range(600)]
    )
    anchors.find_repeats(
        Corpus(docs, "text", col("doc_id")), GroupSizeCheckingMatcher(20, 6)
    )


def test_blocks_are_evenly_partitioned_when_input_is_skewed(spark, as_if_vast):
    def emit_partition_id(block):
        yield pack(
            block.address, np.array([TaskContext.get().partitionId()]), np.zeros(1)
        )

    skewed_df = spark.range(17, numPartitions=17).selectExpr(
        "explode(sequence(1, IF(id = 0, 8, 1)))"
    )
    corpus = Corpus(skewed_df.selectExpr("repeat('x', 2000) AS text"), "text", lit(0))
    corpus.deliver(create_empty_table(spark, PARCEL))
    blocks_per_partition = collect_by_key(
        corpus.send(emit_partition_id).groupBy("receiver").count()
    )
    assert list(blocks_per_partition.values()) == [6] * 4


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [(1, "a b c"), (2, " x\n\na  b\tc y\n"), (3, "z a b c\n"), (4, None)]
    result = remove_repeated_passages(create_docs_df(spark, docs), 3).select(
        "doc_id", "text"
    )
    assert collect_by_key(result) == {1: "a b c", 2: " x\n\ny\n", 3: "z ", 4: None}


def test_byte_removal_respects_utf8_character_boundaries(spark):
    # On each side of the shared text, the two-byte characters differ in only one byte.
    docs = create_docs_df(spark, [(1, "é shared é"), (2, "x© shared èy")])
    assert collect_by_key(remove_repeated_bytes(docs, 8))[2] == (
        "xy",
        14,
        12,
        ((1, 13),),
    )
    assert collect_by_key(deduplicate_substrings(docs, 8)) == {1: "é shared é", 2: "xy"}


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_preserves_passthrough_columns_and_handles_empty_input(spark, remove):
    docs = with_passthrough_columns(
        create_docs_df(spark, make_edge_case_docs()), "N_Removed"
    )
    result = remove(docs)
    assert_input_preserved(result, docs, "text", "N_Removed")
    assert dict(result.dtypes)["n_removed"] == "bigint"
    empty_result = remove(docs.limit(0))
    assert empty_result.dtypes == result.dtypes and rows_of(empty_result) == []


@pytest.mark.parametrize(
    ("remove", "kind", "rising"),
    [
        (remove_repeated_passages, "string", ["10", "9", "https://b.example"]),
        (remove_repeated_bytes, "double", [1.25, 1.5, 1e300]),
    ],
)
def test_non_integer_ids_use_native_sort_order(spark, as_if_huge, remove, kind, rising):
    first_id, second_id, third_id = rising
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    retained_rows = [
        (first_id, text_a),
        (second_id, text_b),
        *[(None, generate_text(3, 30))] * 5,
    ]
    duplicate_rows = [(second_id, text_a), (third_id, text_b), (None, text_a)]
    docs = table(
        spark, [*duplicate_rows, *retained_rows], f"doc_id {kind}, text string"
    )
    docs = with_passthrough_columns(docs, "id", "rank", "precedence")
    result = remove(docs)
    assert_input_preserved(result, docs, "text")
    expected = [*retained_rows, *((doc_id, "") for doc_id, _ in duplicate_rows)]
    assert_same_rows(rows_of(result.select("doc_id", "text")), expected)


def test_rejects_anchor_larger_than_window(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(create_docs_df(spark, []), 5, 6)
