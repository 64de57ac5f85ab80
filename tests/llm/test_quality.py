"""Tests for the quality rules and quality model, using synthetic high- and low-quality texts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import quality_rules as rules
from linkloom.llm.boosting import BoostingParams, fit_forest
from linkloom.llm.measures import TextMetrics
from linkloom.llm.quality_model import fit_quality_model, score_quality
from tests.llm import plain
from tests.llm.samples import (
    assert_input_preserved,
    make_edge_case_docs,
    create_docs_df,
    generate_text,
    make_texts,
    with_passthrough_columns,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    rows_of,
    table,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SNIPPETS = st.sampled_from(["a ", "a ", "é#\n", "\n", "\r"])
TEXT_BY_REJECTION_REASON = {
    None: generate_text(0, 20),
    "too_few_words": generate_text(0, 19),
    "repeated_phrases": f"{generate_text(0, 16)} {generate_text(1, 70)} {generate_text(0, 16)}",
    "repeated_lines": "".join(
        f"{generate_text(n, 12)}\nmenu\nhome\n" for n in range(9)
    ),
    "stuttering": "".join(f"word{n} " * 5 for n in range(9)),
    "symbols": generate_text(0, 60).replace(" ", "# "),
    "shouting": generate_text(0, 60).upper(),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "short_words": generate_text(0, 60, list("abcdefgh")),
    "long_words": " ".join(generate_text(n, 9).replace(" ", "") for n in range(30)),
}


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.lists(SNIPPETS).map("".join)))
def test_text_metrics_match_reference(texts):
    texts = [*texts, *texts, "a " * 9, "a " * 8, "a " * 8]
    metrics = TextMetrics(make_texts(*texts))
    assert list(zip(*(metrics[name] for name in BASE_METRIC_COLUMNS))) == list(
        map(plain.base_measures, texts)
    )


@pytest.mark.parametrize("step", [1, -1])
def test_each_defect_is_rejected_by_expected_rule_in_either_order(step):
    results = rules.run_cascade(
        rules.DEFAULT_RULES[::step], (), make_texts(*TEXT_BY_REJECTION_REASON.values())
    )
    assert results.to_pylist() == [
        {"kept": not reason, "rejected_by": reason}
        for reason in TEXT_BY_REJECTION_REASON
    ]


def test_rejected_texts_skip_remaining_rules():
    batch_sizes = []

    def spy_predicate(metrics):
        batch_sizes.append(len(metrics.texts))
        return metrics["n_words"] > 3

    cascade = [
        rules.QualityRule("short", lambda m: m["n_words"] < 2),
        rules.QualityRule("long", spy_predicate),
    ]
    results = rules.run_cascade(cascade, (), make_texts("a", "a b", None, "a b c d"))
    assert results.field("rejected_by").to_pylist() == ["short", None, "short", "long"]
    assert batch_sizes == [2]


def test_orders_rules_by_marginal_rejections_per_cost():
    # Rule 2 ranks second in isolation, but only rejects texts that rule 1 already rejects.
    assert rules.order_rules_by_efficiency(
        [10, 1, 2], {0b110: 40, 0b001: 50, 0: 900}
    ) == [1, 0, 2]


def test_plan_cascade_orders_rules_by_profiling_documents(spark):
    def expensive_predicate(metrics):
        np.sort(np.random.default_rng(0).random(1_000_000))
        return metrics["n_words"] % 2 == 0

    cascade = [
        rules.QualityRule("idle", lambda m: m["n_words"] < 0),
        rules.QualityRule("costly", expensive_predicate),
        rules.QualityRule("cheap", lambda m: m["n_words"] % 3 == 0),
    ]
    docs_df = create_docs_df(
        spark, [(n_words, generate_text(0, n_words)) for n_words in range(200)]
    )
    assert rules.plan_cascade(docs_df, cascade, sample_rows=100) == cascade[::-1]


def test_rules_handle_edge_case_rows(spark):
    rows = [
        *make_edge_case_docs(),
        (6, f"{generate_text(0, 200_000)} {generate_text(0, 8)}"),
    ]
    docs_df = with_passthrough_columns(create_docs_df(spark, rows), "kept", "n_words")
    evaluated_df = rules.apply_quality_rules(docs_df, report=BASE_METRIC_COLUMNS)
    assert_input_preserved(evaluated_df, docs_df, "kept", "n_words")
    expected = [(doc_id, *plain.base_measures(text)) for doc_id, text in rows]
    assert_same_rows(
        rows_of(evaluated_df.select("doc_id", *BASE_METRIC_COLUMNS)), expected
    )
    assert get_physical_plan(evaluated_df.where("kept")).count("ArrowEvalPython") == 1
    accepted_df = rules.drop_rejected(docs_df)
    assert (
        accepted_df.dtypes == docs_df.dtypes
        and accepted_df.where("text IS NULL OR text = ''").isEmpty()
    )
    assert_input_preserved(evaluated_df.where("kept"), accepted_df, "kept", "n_words")
    assert rows_of(rules.apply_quality_rules(docs_df.limit(0))) == []


def test_boosting_generalizes_feature_interaction_to_held_out_rows():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = (features[:, 0] > 0.5) ^ (np.abs(features[:, 2]) < 0.5)
    forest = fit_forest(features[:4000], labels[:4000].astype(float))
    assert ((forest.predict(features[4000:]) > 0.5) == labels[4000:]).mean() > 0.97


def test_flattened_tree_predictions_match_per_tree_traversal():
    features = np.random.default_rng(1).integers(0, 5, (300, 3)).astype(float)
    forest = fit_forest(
        features, features.sum(axis=1) % 2, BoostingParams(trees=7, depth=3)
    )
    for row, prediction in zip(features, forest.predict(features)):
        margin = forest.prior
        for feature, threshold, leaves in zip(
            forest.feature, forest.threshold, forest.leaf_value
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaves[node - len(feature)]
        assert prediction == pytest.approx(1 / (1 + np.exp(-margin)))


def test_training_handles_edge_case_labels_and_respects_max_rows(spark):
    rows = [
        (n, generate_text(n, 50) if n % 2 else generate_text(n, 50).upper())
        for n in range(1000, 1300)
    ]
    label_rows = [(n, n % 2) for n in range(1000, 1200)]
    label_rows += [(1000, 0), (1001, 0), (None, 1), (0, None), (1, 7), (99_999, 1)]
    rows += [*make_edge_case_docs(), (1301, generate_text(0, 200_000))]
    docs_df = with_passthrough_columns(
        create_docs_df(spark, rows), "score", "quality", "id", "label"
    )
    labels_df = table(spark, label_rows, "doc_id bigint, quality int")
    model = fit_quality_model(docs_df, labels_df, max_rows=120)
    scored_df = score_quality(docs_df, model)
    assert_input_preserved(scored_df, docs_df, "score")
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(rows)
    held_out_scores = collect_by_key(
        scored_df.where("doc_id BETWEEN 1200 AND 1301").select("doc_id", "score")
    )
    assert all(round(score) == doc_id % 2 for doc_id, score in held_out_scores.items())
    repartitioned_model = fit_quality_model(
        docs_df.repartition(3), labels_df.repartition(2), max_rows=120
    )
    assert np.array_equal(repartitioned_model.leaf_value, model.leaf_value)
    assert abs(
        fit_quality_model(docs_df, labels_df, max_rows=1).prior
    ) == pytest.approx(np.log(2))


def test_unmatched_labels_do_not_count_toward_max_rows(spark):
    docs_df = create_docs_df(
        spark, [(n, generate_text(n, 30 + 30 * (n % 2))) for n in range(100)]
    )
    labels_df = spark.range(50_000).selectExpr("id AS doc_id", "id % 2 AS quality")
    model = fit_quality_model(docs_df, labels_df, max_rows=100)
    matched_labels_model = fit_quality_model(
        docs_df, labels_df.where("doc_id < 100"), max_rows=100
    )
    assert np.array_equal(model.leaf_value, matched_labels_model.leaf_value)
    assert score_quality(docs_df, model).where("round(score) != doc_id % 2").isEmpty()


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = create_docs_df(spark, make_edge_case_docs())
    labels_df = table(spark, [], "doc_id bigint, quality int")
    model = fit_quality_model(docs_df.limit(0), labels_df)
    assert set(rows_of(score_quality(docs_df, model).select("score"))) == {(0.5,)}
    assert rows_of(score_quality(docs_df.limit(0), model)) == []
