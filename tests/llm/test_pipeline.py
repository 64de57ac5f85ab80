"""Tests for the corpus pipeline, using synthetic documents with known defects."""

import pytest

import corpus_pipeline
from linkloom.plans.scratch import materialize
from tests.llm.samples import generate_text, with_passthrough_columns
from tests.support import collect_by_key, rows_of, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(100, 160)} | {
    160: generate_text(160, 100_000)
}
PASSAGE = generate_text(1, 60)
TEST_ITEM = generate_text(2, 30)
DIRTY_DOCS = [
    (1, None),
    (2, ""),
    (3, "spam " * 100),
    (4, f"{generate_text(4, 50)}.{PASSAGE}"),
    (5, f"{generate_text(5, 50)}!{PASSAGE}"),
    (6, PASSAGE),
    (7, f"{generate_text(7, 100)} {TEST_ITEM}"),
    (100, CLEAN_DOCS[100]),
    (200, CLEAN_DOCS[101]),
    (201, f"{CLEAN_DOCS[160]} postscript"),
    (None, generate_text(8, 80)),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = table(spark, [(1, TEST_ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def create_corpus_df(spark, docs):
    lang_source_pairs = [("en", "web"), ("en", "web"), ("fr", None), (None, "books")]
    rows = [
        (*doc, *lang_source_pairs[n % 4], doc[1] and len(doc[1]) or None)
        for n, doc in enumerate(docs)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = create_corpus_df(spark, [*CLEAN_DOCS.items(), *DIRTY_DOCS])
    docs_df = input_df = with_passthrough_columns(
        docs_df, "kept", "fingerprint", "n_removed", "n_hit", "topic"
    )
    remaining_ids = [doc_id for doc_id, _ in [*CLEAN_DOCS.items(), *DIRTY_DOCS]]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([1, 2, 3], [100, 200, 201], [6], [7])
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == input_df.dtypes and docs_df.count() == len(
            remaining_ids
        )
        assert {row.doc_id for row in docs_df.select("doc_id").collect()} == set(
            remaining_ids
        )
    expected = CLEAN_DOCS | {
        4: DIRTY_DOCS[3][1],
        5: f"{generate_text(5, 50)}!",
        None: generate_text(8, 80),
    }
    expected_with_lengths = {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }
    assert (
        collect_by_key(docs_df.select("doc_id", "text", "n_chars"))
        == expected_with_lengths
    )

    sampled = collect_by_key(
        corpus_pipeline.draw_mixture(spark, docs_df, folder).select("doc_id", "text")
    )
    assert sampled and sampled.items() <= expected.items()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_preserves_columns_with_duplicate_names(spark, folder, name):
    docs_df = create_corpus_df(spark, list(CLEAN_DOCS.items())[:20])
    docs_df = docs_df.selectExpr("*", "1 AS twin", "2 AS twin", "3 AS TWIN")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    n_columns = len(docs_df.columns)
    assert result_df.columns[:n_columns] == docs_df.columns
    assert {row[n_columns - 3 : n_columns] for row in result_df.collect()} == {
        (1, 2, 3)
    }


@pytest.mark.parametrize("size", [0, 60])
def test_pipeline_samples_about_half_of_clean_corpus(spark, folder, size):
    create_corpus_df(spark, list(CLEAN_DOCS.items())[:size]).write.parquet(
        f"{folder}/documents.parquet"
    )
    corpus_pipeline.main(["--input", folder, "--output", f"{folder}/drawn"])
    sampled = rows_of(spark.read.parquet(f"{folder}/drawn").select("doc_id", "text"))
    assert (
        set(sampled) <= CLEAN_DOCS.items() and 0.3 * size <= len(sampled) <= 0.7 * size
    )
