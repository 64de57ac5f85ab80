"""Tests for benchmark decontamination, using synthetic documents and benchmark items."""

import pytest

from linkloom.llm import decontamination
from linkloom.llm.decontamination import decontaminate, find_contamination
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

BENCHMARK_ITEMS = [
    (10, generate_text(1, 30).replace(" ", ", ")),
    (9, generate_text(1, 20)),
    (9, generate_text(3, 14)),
    (9, generate_text(3, 14)),
    (None, generate_text(4, 25)),
    (2, "ONE!"),
    (3, "la la"),
    (4, "a b a b b a a b"),
    (5, None),
    (6, "?!"),
    (7, "words that no document has"),
    (8, generate_text(77, 13)),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, "item_id bigint, text string")


def assert_contamination_matches_reference(spark, docs, items=BENCHMARK_ITEMS):
    result_df = find_contamination(
        create_docs_df(spark, docs), create_benchmark_df(spark, items)
    )
    matches = plain.find_benchmark_matches([text for _, text in docs], items, 13)
    expected = []
    for (doc_id, text), (hit_positions, item_ids) in zip(docs, matches):
        words = plain.alphanumeric_split(text)
        remaining_text = " ".join(
            word for position, word in enumerate(words) if position not in hit_positions
        )
        is_contaminated = len(hit_positions) > 0 and 20 * len(hit_positions) >= len(
            words
        )
        expected.append(
            (
                doc_id,
                remaining_text,
                len(words),
                len(hit_positions),
                plain.positions_to_spans(hit_positions),
                (*item_ids,),
                is_contaminated,
            )
        )
    rows = rows_of(result_df)
    actual = [
        (row[0], " ".join(plain.alphanumeric_split(row[1])), *row[2:]) for row in rows
    ]
    assert_same_rows(actual, expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_edge_case_docs_and_items_match_reference(spark):
    assert_contamination_matches_reference(spark, make_edge_case_docs())


def test_sharded_benchmark_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_PART_BYTES", 300)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 700)
    assert_contamination_matches_reference(spark, make_edge_case_docs())


def test_matches_at_end_of_long_document_but_not_across_documents(spark):
    words = generate_text(77, 13).split()
    split_item_docs = [(2, " ".join(words[:6])), (3, " ".join(words[6:]))] * 4
    assert_contamination_matches_reference(
        spark,
        [(1, f"{generate_text(0, 300_000)} {generate_text(77, 13)}"), *split_item_docs],
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], BENCHMARK_ITEMS), (make_edge_case_docs(), [])]
)
def test_empty_tables(spark, docs, items):
    assert_contamination_matches_reference(spark, docs, items)


def test_drops_contaminated_docs_and_removes_matches_below_threshold(spark):
    docs = [
        (1, "Its Secret " + "x " * 19),
        (2, "Secret " + "x " * 19),
        (3, " Clean! "),
        (4, None),
    ]
    clean_df = decontaminate(
        create_docs_df(spark, docs), create_benchmark_df(spark, [(1, "secret")])
    )
    assert collect_by_key(clean_df) == {1: "Its " + "x " * 19, 3: " Clean! ", 4: None}


def test_preserves_passthrough_columns(spark):
    docs_df = with_passthrough_columns(
        create_docs_df(spark, make_edge_case_docs()), "n_hit", "item_id", "remainder"
    )
    assert_input_preserved(
        find_contamination(docs_df, create_benchmark_df(spark)),
        docs_df,
        "text",
        "n_hit",
    )
    assert decontaminate(docs_df, create_benchmark_df(spark)).dtypes == docs_df.dtypes
