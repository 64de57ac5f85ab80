"""Tests for sampling a corpus to match target token shares."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from linkloom.errors import ConvergenceError
from linkloom.llm import mixing
from linkloom.llm.mixing import (
    Marginal,
    fit_mixture,
    mix_to_targets,
    rake,
    with_tokens_and_topic,
)
from tests.llm.samples import (
    assert_input_preserved,
    make_edge_case_docs,
    create_docs_df,
    generate_text,
    with_passthrough_columns,
)
from tests.support import assert_same_rows, collect_by_key, get_physical_plan, rows_of

TARGET_MARGINALS = [
    Marginal("source", {"web": 2, "books": 1, None: 1}),
    Marginal("lang", {"en": 0.7, "fr": 0.3}),
    Marginal("topic", {"0": 1, "1": 1}),
]


@pytest.fixture
def corpus(spark):
    """Return a corpus skewed toward one source, with correlated source, language and topic."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' END AS source",
        "CASE WHEN id % 7 = 0 THEN 'de' WHEN id % 7 + id % 10 < 10 THEN 'en' ELSE 'fr' END AS lang",
        "int(id % 11 < id % 10) AS topic",
        "10 + id % 13 * 20 AS n_tokens",
    )


def compute_token_shares(df, group_col, token_col):
    totals = collect_by_key(df.groupBy(group_col).agg(F.sum(token_col)))
    return {
        category: n_tokens / sum(totals.values())
        for category, n_tokens in totals.items()
        if n_tokens
    }


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([40.0, 10, 20, 30])
    codes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    (row_factors, column_factors), _ = rake(
        tokens, codes, [np.array([5.0, 15]), np.array([10.0, 10])]
    )
    fitted = (tokens * row_factors[codes[0]] * column_factors[codes[1]]).reshape(2, 2)
    assert [*fitted.sum(axis=1), *fitted.sum(axis=0)] == pytest.approx(
        [5, 15, 10, 10], rel=1e-5
    )
    assert fitted[0, 0] * fitted[1, 1] / fitted[0, 1] / fitted[1, 0] == pytest.approx(6)


def test_sample_matches_all_target_marginals(corpus):
    mixed_df = mix_to_targets(corpus, TARGET_MARGINALS, token_share=0.4, strict=True)
    target_shares = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25},
        "lang": {"en": 0.7, "fr": 0.3},
        "topic": {0: 0.5, 1: 0.5},
    }
    for column, target in target_shares.items():
        weighted_shares = compute_token_shares(
            mixed_df, column, expr("n_tokens * probability")
        )
        assert weighted_shares == pytest.approx(target, abs=1e-5)
        assert compute_token_shares(
            mixed_df.where("sampled"), column, "n_tokens"
        ) == pytest.approx(target, abs=0.01)
    assert compute_token_shares(mixed_df, "sampled", "n_tokens")[True] == pytest.approx(
        0.4, abs=0.01
    )
    assert "Exchange" not in get_physical_plan(mixed_df)


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    def sample_doc_ids(docs_df, seed):
        return rows_of(
            mix_to_targets(docs_df, TARGET_MARGINALS, 0.1, seed)
            .where("sampled")
            .select("doc_id")
        )

    assert (
        sample_doc_ids(corpus, 1)
        == sample_doc_ids(corpus.repartition(7), 1)
        != sample_doc_ids(corpus, 2)
    )


def test_category_smaller_than_target_is_fully_sampled(corpus):
    infeasible_marginals = [Marginal("source", {"books": 1, None: 1})]
    mixture = fit_mixture(corpus, infeasible_marginals, token_share=0.8)
    assert mixture.error == pytest.approx(0.25, abs=0.01)
    assert rows_of(
        corpus.where("source = 'books'").agg(F.min(mixture.probability()))
    ) == [(1.0,)]
    with pytest.raises(ConvergenceError):
        fit_mixture(corpus, infeasible_marginals, token_share=0.8, strict=True)


def test_min_share_pools_rare_categories(corpus):
    long_tail_df = corpus.withColumn(
        "source", coalesce("source", col("doc_id").cast("string"))
    )
    pooled_marginal = Marginal("source", exponent=0, min_share=0.005)
    (fitted,) = fit_mixture(long_tail_df, [pooled_marginal], 0.3).marginals
    assert fitted.categories == ["books", "web"]
    assert fitted.expected_tokens / fitted.expected_tokens.sum() == pytest.approx(
        [1 / 3] * 3
    )


@pytest.mark.parametrize("small", [133, 134, 1000])
def test_long_tail_sources_get_individual_targets(spark, small):
    docs_df = spark.range(3 * small).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "if(id % 3 = 0, 'hot', string(id div 3)) AS source",
        "'en' AS lang",
        "0 AS topic",
        "10 AS n_tokens",
    )
    weights = {"hot": small**0.5} | {
        str(source_id): 2**0.5 for source_id in range(small)
    }
    target_shares = {
        source: weight / sum(weights.values()) for source, weight in weights.items()
    }
    mixed_df = mix_to_targets(docs_df, strict=True)
    assert compute_token_shares(
        mixed_df, "source", expr("n_tokens * probability")
    ) == pytest.approx(target_shares)


@pytest.mark.parametrize(
    "marginals, token_share",
    [
        ([Marginal("source"), Marginal("lang", {"0": 3, None: 2})], 0.05),
        ([Marginal("source")], 0.8),
        ([Marginal("source", min_share=0.005)], 0.5),
        ([Marginal("source", {"hot": 5, "": 1, "absent": 1})], 0.2),
    ],
)
def test_distributed_raking_matches_in_memory_raking(
    spark, as_if_huge, monkeypatch, marginals, token_share
):
    docs_df = spark.range(900).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 30 THEN ''"
        " WHEN id > 60 THEN string(id div 6) END AS source",
        "id % 2 AS lang",
        "if(id < 890, 10 + id % 7, 0) AS n_tokens",
    )
    docs_df = with_passthrough_columns(
        docs_df, "probability", "factor", "digest", "product", "dimension_0"
    )
    in_memory_mixture = fit_mixture(docs_df, marginals, token_share)
    monkeypatch.setattr(mixing, "ARRAY_CELLS", 0)
    distributed_mixture = fit_mixture(docs_df, marginals, token_share)
    assert all(
        isinstance(marginal, mixing.DistributedMarginal)
        for marginal in distributed_mixture.marginals
    )
    assert distributed_mixture.error == pytest.approx(in_memory_mixture.error, abs=1e-9)
    weighted_df = distributed_mixture.with_probability(docs_df, ["doc_id"])
    assert_input_preserved(weighted_df, docs_df, "probability")
    expected = rows_of(docs_df.select("doc_id", in_memory_mixture.probability()))
    assert_same_rows(rows_of(weighted_df.select("doc_id", "probability")), expected)


def test_texts_with_same_dominant_word_share_a_topic(spark):
    docs = [
        (n, f"{generate_text(n, 20)} {'Volcano, volcano! ' * 9}") for n in range(20)
    ]
    result_df = with_tokens_and_topic(create_docs_df(spark, docs)).select(
        "n_tokens", "topic"
    )
    assert [n_tokens for n_tokens, _ in set(rows_of(result_df))] == [38]


def test_mixing_handles_edge_case_rows(spark):
    category_columns = {
        "source": expr("nullif(doc_id % 3, 0)"),
        "lang": lit(None).cast("string"),
    }
    docs_df = create_docs_df(
        spark, [*make_edge_case_docs(), (7, generate_text(0, 200_000))]
    ).withColumns(category_columns)
    docs_df = with_passthrough_columns(
        docs_df, "topic", "sampled", "tokens", "dimension_0"
    )
    mixed_df = mix_to_targets(with_tokens_and_topic(docs_df))
    assert_input_preserved(mixed_df, docs_df, "topic", "sampled")
    valid_df = mixed_df.where("probability BETWEEN 0 AND 1 AND sampled IS NOT NULL")
    assert valid_df.count() == docs_df.count()
    assert mixed_df.agg(F.max("n_tokens")).first()[0] == 200_000
    null_text_df = mix_to_targets(with_tokens_and_topic(docs_df.where("text IS NULL")))
    assert (
        rows_of(null_text_df.select("n_tokens", "topic", "sampled"))
        == [(0, 0, True)] * 2
    )
    assert rows_of(mix_to_targets(with_tokens_and_topic(docs_df.limit(0)))) == []
