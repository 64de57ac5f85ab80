"""Tests for the built-in text queries on shared tables, using Python references and held-out labels."""

import os
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from html import unescape
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest

from linkloom.llm import queries
from linkloom.sources.tables import get_table_path
from tests.llm import plain
from tests.support import assert_same_rows, get_data_dir, queries_with_sql, rows_of

SQL_BY_QUERY = queries_with_sql(queries)
EXPECTED_SCHEMAS = {
    queries.repeated_passages: "n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.license_report: (
        "n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,"
        "labels:string,score:double"
    ),
    queries.quality_scores: "held_out:boolean,score:double,predicted:int",
    queries.near_duplicate_groups: "fingerprint:string,component_id:bigint",
    queries.repeated_bytes: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.contamination_report: (
        "n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    queries.quality_verdicts: (
        "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    queries.page_texts: "url:string,text:string,n_chars:bigint",
    queries.source_mixture: (
        "source:string,lang:string,topic:bigint,n_tokens:bigint,probability:double,sampled:boolean"
    ),
    queries.language_scores: (
        "held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,base_score:double,"
        "score:double,perplexity:double"
    ),
}


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        get_table_path(folder, table_name), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    if request.param == "odd" and not os.path.isdir(get_data_dir("odd")):
        pytest.skip("the data folder has no tables with odd rows")
    return get_data_dir(request.param)


@pytest.fixture(scope="module")
def docs(folder):
    return read_table_rows(folder, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def result_of(spark, folder):
    """Run all queries concurrently and validate each schema, excluding the leading ID column."""

    def run_query(query):
        result_df = query(spark, folder)
        assert (
            result_df.schema.simpleString().partition(":bigint,")[2]
            == EXPECTED_SCHEMAS[query] + ">"
        )
        return rows_of(result_df)

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in EXPECTED_SCHEMAS}
        yield lambda query: futures[query].result()


def test_repeated_passages(result_of, docs):
    tokenized_docs = [(doc_id, plain.blank_split(text)) for doc_id, text in docs]
    expected = [
        (
            doc_id,
            len(words),
            len(removed_positions),
            digest(
                " ".join(w for n, w in enumerate(words) if n not in removed_positions)
            ),
        )
        for (doc_id, words), removed_positions in zip(
            tokenized_docs, plain.find_repeated_positions(tokenized_docs, 20, True)
        )
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same_rows(result_of(queries.repeated_passages), expected)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(result_of, folder, query):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(get_table_path(folder, table_name)).create_view(
            table_name
        )
    assert_same_rows(result_of(query), connection.sql(SQL_BY_QUERY[query]).fetchall())


def test_repeated_bytes(result_of, docs):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = []
    for (doc_id, doc_bytes), removed_positions in zip(
        encoded_docs, plain.find_repeated_positions(encoded_docs, 50, False)
    ):
        remaining_bytes = bytes(
            byte
            for position, byte in enumerate(doc_bytes)
            if position not in removed_positions
        )
        expected.append(
            (
                doc_id,
                len(doc_bytes),
                len(removed_positions),
                len(plain.positions_to_spans(removed_positions)),
                digest(remaining_bytes),
            )
        )
    assert_same_rows(result_of(queries.repeated_bytes), expected)


def test_license_report(result_of, docs):
    label_by_phrase = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    expected = []
    for doc_id, text in docs:
        words = plain.alphanumeric_split(text)
        matches = [
            (start, label_by_phrase[" ".join(window)])
            for window_size in (2, 3)
            for start, window in enumerate(plain.sliding_windows(words, window_size))
            if " ".join(window) in label_by_phrase
        ]
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        match_stats = len(matches), min(starts, default=None), max(starts, default=None)
        expected.append((doc_id, len(words), *match_stats, ",".join(sorted(labels))))
    rows = result_of(queries.license_report)
    assert_same_rows([row[:6] for row in rows], expected)
    for *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0
    assert any("cc-by-nc" in row[6] for row in rows)


def test_quality_scores_predict_held_out_labels(result_of, folder, docs):
    labels = dict(read_table_rows(folder, "labels", "doc_id", "quality"))
    rows = result_of(queries.quality_scores)
    assert len(rows) == len(docs)
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    confusion_matrix = Counter(
        (labels[row[0]], row[3]) for row in rows if row[1] and row[0] in labels
    )
    assert (
        confusion_matrix[1, 1] >= 19 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 4 * confusion_matrix[0, 1]
    )
    assert confusion_matrix[0, 0] > 0


def test_near_duplicate_groups(result_of, docs):
    fingerprints = {doc_id: plain.compute_simhash(text) for doc_id, text in docs}
    cluster_by_fingerprint = plain.cluster_by_hamming_distance(
        list(fingerprints.values()), 3
    )
    min_id_by_cluster = {
        cluster_by_fingerprint[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min_id_by_cluster[cluster_by_fingerprint[fingerprint]],
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert len(min_id_by_cluster) < len(fingerprints)
    assert_same_rows(result_of(queries.near_duplicate_groups), expected)


def test_contamination_report(result_of, folder, docs):
    items = read_table_rows(folder, "benchmark", "item_id", "text")
    expected = []
    matches = plain.find_benchmark_matches([text for _, text in docs], items, 13)
    for (doc_id, text), (hit_positions, item_ids) in zip(docs, matches):
        n_words = len(plain.alphanumeric_split(text))
        is_contaminated = len(hit_positions) > 0 and 20 * len(hit_positions) >= n_words
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest(",".join(item_ids)),
                is_contaminated,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(result_of(queries.contamination_report), expected)


def test_quality_verdicts(result_of, folder, docs):
    labels = dict(read_table_rows(folder, "labels", "doc_id", "quality"))
    rows = result_of(queries.quality_verdicts)
    expected = [(doc_id, *plain.base_measures(text)) for doc_id, text in docs]
    assert_same_rows([row[:6] for row in rows], expected)
    for _, n_words, _, _, _, n_repeat_words, base_failed, kept in rows:
        assert base_failed == (n_words < 20 or 100 * n_repeat_words > 30 * n_words)
        assert not (base_failed and kept)
    confusion_matrix = Counter(
        (labels[row[0]], row[7]) for row in rows if row[0] in labels and not row[6]
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
    )


def test_page_texts_preserve_all_visible_characters(result_of, folder):
    invisible_pattern = r"<head>.*?</head>|<script>.*?</script>|<!--.*?-->|<[^>]*>"
    texts = {page_id: text for page_id, _, text, _ in result_of(queries.page_texts)}
    for page_id, html in read_table_rows(folder, "pages", "page_id", "html"):
        html_with_bullets = (html or "").replace("<li>", "-")
        visible_text = unescape(
            re.sub(invisible_pattern, "", html_with_bullets, flags=re.DOTALL)
        )
        assert "".join(texts[page_id].split()) == "".join(visible_text.split())


def test_source_mixture_matches_all_three_marginals(result_of, docs):
    rows = result_of(queries.source_mixture)
    token_counts = [(doc_id, len(plain.blank_split(text))) for doc_id, text in docs]
    assert_same_rows([(row[0], row[4]) for row in rows], token_counts)
    for dimension in (1, 2, 3):
        available_tokens, expected_tokens = Counter(), Counter()
        for row in rows:
            available_tokens[row[dimension]] += row[4]
            expected_tokens[row[dimension]] += row[4] * row[5]
        scale = max(
            expected_tokens[category] / n_tokens**0.5
            for category, n_tokens in available_tokens.items()
        )
        targets = {
            category: min(n_tokens, scale * n_tokens**0.5)
            for category, n_tokens in available_tokens.items()
        }
        assert expected_tokens.total() == pytest.approx(
            available_tokens.total() / 2, rel=1e-4
        )
        assert expected_tokens == pytest.approx(targets, rel=1e-3)
    assert sum(row[6] for row in rows) == pytest.approx(
        sum(row[5] for row in rows), rel=0.1
    )


def test_language_scores(result_of, docs):
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs}
    reference_model = plain.BackoffModel(
        [text for doc_id, text in docs if not held_out[doc_id]], 3, 1, 1
    )
    expected = [
        (doc_id, held_out[doc_id], *reference_model.describe(text))
        for doc_id, text in docs
    ]
    rows = result_of(queries.language_scores)
    assert_same_rows([row[:7] for row in rows], expected)
    assert sum(row[6] for row in rows if row[1]) > sum(row[5] for row in rows if row[1])
