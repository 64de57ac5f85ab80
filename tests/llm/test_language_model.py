"""Tests comparing the backoff automaton with a recursive reference model on synthetic texts."""

import random
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from linkloom.llm import blocks
from linkloom.llm.language_model import NgramConfig, _Ngrams, score_language
from linkloom.llm.text import ByteStringArray
from linkloom.plans.metering import metered
from tests.llm import plain
from tests.llm.samples import (
    assert_input_preserved,
    make_edge_case_docs,
    create_docs_df,
    generate_text,
    with_passthrough_columns,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    rows_of,
    table,
)


def assert_scores_match_reference(spark, docs, *model_params):
    result_df = score_language(
        create_docs_df(spark, docs), col("doc_id") % 4 != 0, NgramConfig(*model_params)
    )
    reference_model = plain.BackoffModel(
        [text for doc_id, text in docs if doc_id and doc_id % 4], *model_params
    )
    reference_rows = [(*doc, *reference_model.describe(doc[1])) for doc in docs]
    assert_same_rows(
        rows_of(result_df),
        [(*row, 10 ** (-row[-1] / row[2])) for row in reference_rows],
    )


@pytest.mark.parametrize("shape", [(1, 1, 1), (2, 1, 1), (5, 2, 3)])
def test_edge_case_rows_match_reference_across_ngram_orders(spark, shape):
    assert_scores_match_reference(spark, make_edge_case_docs(), *shape)


def test_scores_match_reference_on_large_input_code_path(spark, as_if_vast):
    assert_scores_match_reference(spark, make_edge_case_docs(), 3, 2, 4)


def test_default_config_learns_singleton_ngrams(spark, as_if_vast):
    passage = "seven herons waded past the old mill"
    scored_df = score_language(
        create_docs_df(spark, [(0, passage), (1, passage)]), col("doc_id") == 1
    )
    *_, base_score, score = plain.BackoffModel([passage], 3, 1, 1).describe(passage)
    assert score > base_score
    assert collect_by_key(scored_df.select("doc_id", "score")) == pytest.approx(
        {0: score, 1: score}
    )


def test_singleton_contexts_are_excluded_from_global_aggregation():
    texts = ByteStringArray.of(pa.array(["a b c a b d e"]))
    totals = []
    block = SimpleNamespace(
        texts=texts, tags=np.array([True]), totals=totals.__getitem__
    )
    for length in range(3):
        _, counts = _Ngrams(block, NgramConfig(), tuple(range(length))).next_counts()
        totals.append({"total": counts, "leads": np.ones(len(counts), bool)})
    _, masses = _Ngrams(block, NgramConfig(), (0, 1, 2)).arc_masses()
    n_tokens, vocab_size, *repeated_context_masses = masses
    assert (n_tokens, vocab_size, sorted(repeated_context_masses)) == (8, 6, [2, 2, 5])


def test_ngram_id_assignment_avoids_indirect_sort_of_all_tokens(monkeypatch):
    sort_spies = {
        name: Mock(wraps=getattr(np, name)) for name in ("unique", "argsort", "lexsort")
    }
    for name, spy in sort_spies.items():
        monkeypatch.setattr(np, name, spy)
    text, totals = generate_text(1, 2000), []
    texts = ByteStringArray.of(pa.array([text]))
    block = SimpleNamespace(
        texts=texts, tags=np.array([True]), totals=totals.__getitem__
    )
    for length in range(3):
        _, counts = _Ngrams(block, NgramConfig(), tuple(range(length))).next_counts()
        totals.append({"total": counts, "leads": np.ones(len(counts), bool)})
    ngrams = _Ngrams(block, NgramConfig(), (0, 1, 2))
    automaton, n_tokens = ngrams.automaton(ngrams.arc_masses()[1])
    *_, expected_score = plain.BackoffModel([text], 3, 1, 1).describe(text)
    assert automaton.read(ngrams.labels, ngrams.end).sum() == pytest.approx(
        expected_score
    )
    assert all(
        len(call.args[0]) < n_tokens
        for spy in sort_spies.values()
        for call in spy.mock_calls
    )


def test_documents_are_shuffled_once_across_all_passes(spark):
    # Incompressible payloads simulate long texts and dominate the shuffle size over the few n-grams.
    payload_bytes, n_rows = 100_000, 8
    docs = [
        (generate_text(n, 20), random.Random(n).randbytes(payload_bytes))
        for n in range(n_rows)
    ]
    with metered(spark) as usage:
        scored_df = score_language(table(spark, docs, "text string, payload binary"))
        assert len(rows_of(scored_df)) == n_rows
    assert payload_bytes * n_rows < usage.shuffled_bytes < 1.5 * payload_bytes * n_rows
    assert scored_df.sparkSession is spark and "Exchange" not in get_physical_plan(
        scored_df
    )


def test_unpruned_model_scores_null_and_duplicate_rows_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    assert_scores_match_reference(spark, make_edge_case_docs(), 3, 1, 1)


def test_long_text_is_not_truncated(spark):
    assert_scores_match_reference(
        spark, [(1, generate_text(1, 100_000)), (4, generate_text(2, 1000))], 3, 2, 10
    )


def test_reference_probabilities_sum_to_one():
    model = plain.BackoffModel([text for _, text in make_edge_case_docs()], 3, 2, 4)
    tokens = [*model.after[()], "unknown token"]
    for context in [*list(model.after)[:200], ("never", "seen")]:
        assert sum(
            model.probability(context, token) for token in tokens
        ) == pytest.approx(1)


def test_word_order_affects_score_but_not_base_score(spark):
    sentence = "the small dog chased a red ball"
    docs = [
        (0, sentence),
        (1, " ".join(reversed(sentence.split()))),
        *[(2, sentence)] * 20,
    ]
    scored_df = score_language(create_docs_df(spark, docs), col("doc_id") == 2).where(
        "doc_id < 2"
    )
    original_scores, reversed_scores = collect_by_key(
        scored_df.select("doc_id", "base_score", "score")
    ).values()
    assert original_scores[0] == pytest.approx(reversed_scores[0])
    assert original_scores[1] > original_scores[0] > reversed_scores[1]


def test_preserves_columns_with_empty_training_set_or_input(spark):
    docs_df = with_passthrough_columns(
        create_docs_df(spark, make_edge_case_docs()), "score"
    )
    bigram_config = NgramConfig(2)
    untrained_df = score_language(docs_df, lit(False), bigram_config)
    assert_input_preserved(untrained_df, docs_df, "score")
    assert set(rows_of(untrained_df.select("n_known", "train_tokens", "score"))) == {
        (0, 0, 0.0)
    }
    empty_df = score_language(docs_df.limit(0), model=bigram_config)
    assert empty_df.dtypes == untrained_df.dtypes and rows_of(empty_df) == []
