"""Tests for SimHash near-duplicate clustering, using synthetic text and fingerprints."""

import random
from itertools import combinations

import pytest

from linkloom.llm import simhash
from tests.llm import plain
from tests.llm.samples import (
    assert_input_preserved,
    make_edge_case_docs,
    create_docs_df,
    generate_text,
    with_passthrough_columns,
)
from tests.support import assert_same_rows, collect_by_key, rows_of, table


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def create_fingerprints_df(spark, fingerprints):
    return table(
        spark, enumerate(map(signed, fingerprints)), "doc_id bigint, fingerprint bigint"
    )


def expected_clusters(fingerprints, radius=3):
    clusters = plain.cluster_by_hamming_distance(fingerprints, radius)
    min_doc_ids = {
        clusters[value]: doc_id
        for doc_id, value in reversed(list(enumerate(fingerprints)))
    }
    return {
        doc_id: min_doc_ids[clusters[value]]
        for doc_id, value in enumerate(fingerprints)
    }


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_reference(spark, size):
    docs = [
        *make_edge_case_docs(),
        (7, "Two words"),
        (8, "w" * 100_000),
        (9, generate_text(9, 70_000)),
    ]
    result = create_docs_df(spark, docs).select("doc_id", simhash.simhash("text", size))
    expected = [
        (doc_id, signed(plain.compute_simhash(text, size))) for doc_id, text in docs
    ]
    assert_same_rows(rows_of(result), expected)


def test_splitting_oversized_buckets_preserves_clusters(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 64)
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    variable_bits = [63, 0, *rng.sample(range(1, 63), 26)]
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, 5))
        for _ in range(900)
    ]
    fingerprints += [centre] * 400 + [rng.getrandbits(64) for _ in range(100)]
    expected = expected_clusters(fingerprints)
    assert 150 < len(set(expected.values())) < 900
    clusters_df = simhash.group_near_duplicates(
        create_fingerprints_df(spark, fingerprints)
    )
    assert collect_by_key(clusters_df.drop("fingerprint")) == expected


@pytest.mark.parametrize("radius", [0, 3])
def test_clustering_is_transitive_within_hamming_radius(spark, radius):
    fingerprints = [
        (1 << num_bits) - 1 for num_bits in (*range(30, -1, -3), 34, 37, 37, 64)
    ]
    clusters_df = simhash.group_near_duplicates(
        create_fingerprints_df(spark, fingerprints), radius
    )
    assert collect_by_key(clusters_df.drop("fingerprint")) == expected_clusters(
        fingerprints, radius
    )


def test_spanning_edge_count_is_linear_in_cluster_size(spark):
    fingerprints = [1 << i | 1 << j for i, j in combinations(range(40), 2)]
    edges = simhash.build_spanning_edges(create_fingerprints_df(spark, fingerprints))
    assert len(fingerprints) - 1 <= edges.count() < 4 * len(fingerprints)
    assert max(collect_by_key(edges.groupBy("dst").count()).values()) <= 64


def test_clusters_rows_with_null_id_or_fingerprint(spark):
    rows = [(None, -1), (None, -1), (4, None), (6, 1), (6, 1), (None, 3), (6, 0xFF00)]
    docs = with_passthrough_columns(
        table(spark, rows, "doc_id bigint, fingerprint bigint"), "component_id"
    )
    clusters_df = simhash.group_near_duplicates(docs)
    assert_input_preserved(clusters_df, docs, "component_id")
    expected = [
        (*row, component_id)
        for row, component_id in zip(rows, [None, None, 4, 4, 4, 4, 6])
    ]
    assert_same_rows(
        rows_of(clusters_df.select("doc_id", "fingerprint", "component_id")), expected
    )
    assert rows_of(simhash.group_near_duplicates(docs.limit(0))) == []


def test_preserves_columns_with_duplicate_names(spark):
    docs = create_fingerprints_df(spark, [7, 6]).selectExpr(
        "1 AS twin", "*", "2 AS twin"
    )
    clusters_df = simhash.group_near_duplicates(docs)
    assert clusters_df.columns == [*docs.columns, "component_id"]
    assert sorted(clusters_df.collect()) == [(1, 0, 7, 2, 0), (1, 1, 6, 2, 0)]


def test_deduplication_keeps_one_row_per_cluster(spark, as_if_huge):
    long_text = generate_text(7, 5000)
    docs = [*make_edge_case_docs(), (401, long_text), (400, f"{long_text} more")]
    clusters = plain.cluster_by_hamming_distance(
        [plain.compute_simhash(text) for _, text in docs], 3
    )
    docs_descending = sorted(
        docs, key=lambda doc: (doc[0] is None, doc[0] or 0), reverse=True
    )
    expected = {
        clusters[plain.compute_simhash(text)]: doc_id
        for doc_id, text in docs_descending
    }
    source_df = with_passthrough_columns(create_docs_df(spark, docs), "fingerprint")
    deduplicated_df = simhash.drop_near_duplicates(source_df)
    actual = [
        (clusters[plain.compute_simhash(row[1])], row[0])
        for row in rows_of(deduplicated_df)
    ]
    assert deduplicated_df.columns == source_df.columns and 401 not in expected.values()
    assert_same_rows(actual, expected.items())
