"""Tests for parsing dump lines. The malformed lines used here are synthetic."""

from itertools import pairwise

import pytest

from linkloom.operators import triples
from linkloom.operators.redirects import apply_redirects, resolve_redirects
from tests.support import (
    collect_by_key,
    create_edges_df,
    create_lines_df,
    get_physical_plan,
    rows_of,
)

# Maps each input line to the expected output of the unanchored, anchored and token parsers.
CASES = {
    "<x/A> <L> <x/B> .": ("A B", "A B", "<x/A> <x/B>"),
    "<x/A>\t<L>  <x/B>.": ("A B", "A B", "<x/A> <x/B>."),
    "  <x/A> <L> <x/B> .": ("A B", None, "<x/A> <x/B>"),
    "# <x/A> <L> <x/B> .": ("A B", None, None),
    "<x/A> <x/other> <x/B> .": (None, None, "<x/A> <x/B>"),
    '<x/A> <L> "text"@en .': (None, None, None),
    "_:b <L> <x/B> .": (None, None, None),
    "<x/A> <L> <x/B/> .": (None, None, "<x/A> <x/B/>"),
    "<x/A> <L> <x/AC/DC> .": ("A DC", "A DC", "<x/A> <x/AC/DC>"),
    "<x/A> <L> <y/A> <x/graph> .": ("A A", "A A", "<x/A> <y/A>"),
    "<x/A><L><x/B> .": (None, None, None),
    "<x/A>\xa0<L>\xa0<x/B> .": (None, None, None),
    "<x/A> <L> <x/B": (None, None, "<x/A> <x/B"),
    "<<😀> <L> <<é> .": ("<😀 <é", "<😀 <é", "<<😀> <<é>"),
    "<x/A> <x/other> <x/B> . <x/C> <L> <x/D> .": (None, None, "<x/A> <x/B>"),
    f'<x/A> <p> "{"long " * 20_000}" . <x/C> <L> <x/D> .': ("C D", None, None),
}


@pytest.mark.parametrize(
    ("column", "parse"),
    [
        (0, lambda lines_df: triples.extract_links(lines_df, "L")),
        (1, lambda lines_df: triples.extract_links(lines_df, "L", anchored=True)),
        (2, triples.extract_uri_pairs),
    ],
    ids=["searching", "anchored", "tokens"],
)
def test_each_parser_extracts_expected_links(spark, column, parse):
    actual_df = parse(create_lines_df(spark, {"dump": list(CASES)})).selectExpr(
        "pos", "src || ' ' || dst"
    )
    expected = {
        pos: case[column] for pos, case in enumerate(CASES.values(), 1) if case[column]
    }
    assert collect_by_key(actual_df) == expected


def test_regex_is_evaluated_once_per_line(spark, tmp_path):
    (tmp_path / "dump.ttl").write_text("<a> <L> <b> .\n")
    edges_df = triples.extract_edges(spark.read.text(str(tmp_path)), "L")
    assert get_physical_plan(edges_df).count("regexp_extract") == 1


def test_validation_reports_first_empty_stage(spark):
    files = {
        "prose": ["hello", ""],
        "other": ["<a> <p> <b> ."],
        "nameless": ["<a/> <L> <b> ."],
        "good": ["<x/a> <L> <b> .", "<y/a> <L> <b> .", "<a> <p> <b> .", "#"],
    }
    assert collect_by_key(
        triples.validate_input(create_lines_df(spark, files), "L", ["file"])
    ) == {
        "prose": (2, 0, 0, 0, "no_triples"),
        "other": (1, 1, 0, 0, "no_links"),
        "nameless": (1, 1, 1, 0, "no_edges"),
        "good": (4, 3, 2, 1, "ok"),
    }


def test_every_dropped_line_has_a_reason(spark):
    reasons = {
        "# <a> <L> <b>": None,
        "# <a> <l> <b>": "other_predicate",
        "<a> <L> <b/>": "empty_name",
        " \t\x0b": "blank",
        "\xa0": "no_triple",
        "# note": "comment",
        " # note": "no_triple",
    }
    explained_df = triples.explain_lines(
        create_lines_df(spark, {"dump": list(reasons)}), "L"
    )
    assert collect_by_key(explained_df.select("value", "reason")) == reasons


def test_redirects_resolve_to_final_target_or_null_on_cycle(spark, as_if_huge):
    chain = [f"step{index}" for index in range(71)]
    cycle_edges = [("self", "self"), ("x", "y"), ("y", "z"), ("z", "x"), ("into", "x")]
    fan_in_edges = [(f"alias{index}", "step68") for index in range(30)]
    redirects = [
        *pairwise(chain),
        *cycle_edges,
        *fan_in_edges,
        ("two", "b"),
        ("two", "a"),
    ]
    assert collect_by_key(resolve_redirects(create_edges_df(spark, redirects))) == {
        **{alias: ("step70", 70 - index) for index, alias in enumerate(chain[:-1])},
        **{alias: (None, None) for alias, _ in cycle_edges},
        **{alias: ("step70", 3) for alias, _ in fan_in_edges},
        "two": ("a", 1),
    }


def test_apply_redirects_deduplicates_edges_and_keeps_new_self_loops(spark, as_if_huge):
    resolved_df = resolve_redirects(
        create_edges_df(spark, [("old", "new"), ("loop", "loop")])
    )
    edges_df = create_edges_df(
        spark, [("a", "old"), ("a", "new"), ("new", "old"), ("loop", "old")]
    )
    redirected_df = apply_redirects(edges_df, resolved_df)
    assert rows_of(redirected_df) == [("a", "new"), ("loop", "new"), ("new", "new")]
