"""Tests for HTML-to-text rendering, using synthetic pages that include malformed markup."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.html_text import extract_text, render_html
from tests.llm.samples import assert_input_preserved, with_passthrough_columns
from tests.support import rows_of, table

HTML_CASES = {
    "blocks": (
        "<h1>Title</h1>a <b>b</b><i>c</i>\n d<div>e</div><div><p>f</div>",
        "Title\n\na bc d\ne\n\nf",
    ),
    "line breaks": ("<br>a<br>b<BR/><br>c</br>d<br>", "a\nb\n\nc\nd"),
    "implied paragraphs": ("<p hidden>a<p>b<div>c</div>d</p>e", "b\n\nc\nd\n\ne"),
    "implied head": ("<head><title>a</title><meta charset=x><p>b", "b"),
    "implied items": ("<ul><li hidden>a<li>b<li><p>c</ul>d", "- b\n\n- c\n\nd"),
    "nested lists": (
        "<ol start=9><li>a<br>b<li>c<ul><li>d</ul><li value=2>e<li>f</ol>",
        "9. a\n   b\n10. c\n    - d\n2. e\n3. f",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "preformatted": ("a<pre>\n x  y\n\n<b> z</b></pre>", "a\n\n x  y\n\n z"),
    "entities": (
        "&lt;a&gt; &amp;amp; &copy &#x1F600; a&nbsp;&nbsp;b",
        "<a> &amp; © 😀 a  b",
    ),
    "raw text": ('<script>"</p><p>x"</script><style>a{}</STYLE>b<!-- <p>c -->d', "bd"),
    "stray brackets": ("1 < 2 <a title=\"a>b\" x='>'>c</a> <3 <?php ?>", "1 < 2 c <3"),
    "cut off": ("a<p class='x", "a"),
    "hidden": (
        '<p style="DISPLAY: none">a<p class=hidden>b<template><p>c</template><dialog>d</dialog>',
        "b",
    ),
    "visibility": (
        '<p style="visibility:hidden">a<b style="visibility:visible">b</b>',
        "b",
    ),
    "style sheet": (
        "<p class='x ad'>a<p id=top>b<p class=ad style=display:block>c<p class=paper>d"
        "<style>.ad, p#top {display:none} @media print {.paper {display:none}}</style>",
        "c\n\nd",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open>c</details>",
        "a\nc",
    ),
    "misnested": ("<b hidden><p>a</b></p>b<span><div>c</span>d</div>e", "b\ncd\ne"),
    "implied cells": (
        "<table><caption>T<th>name<th>n<tr><td>日本語<td>1<tr><td><td>22</table>x",
        "T\nname    n\n日本語  1\n        22\n\nx",
    ),
    "spanning cells": (
        "<table><tr><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>",
        "a  bb  c\n   d   e\nf      g",
    ),
    "cells of many lines": (
        "<table><td>a<br>bbb<td><table><td>c<td>d<tr><td>e</table></table>",
        "a    c  d\nbbb  e",
    ),
    "outside cells": (
        "<table><tfoot><td>z<tbody>a<tr><b>b</b><td>c</table><td>d",
        "ab\n\nc\nz\n\nd",
    ),
}

VISIBLE_TAGS = (
    "p div ul ol li dd table tr td th caption tbody b a h1 pre br select option".split()
)
MARKUP = st.sampled_from(
    [f"<{slash}{tag}>" for tag in VISIBLE_TAGS for slash in ("", "/")]
)


@pytest.mark.parametrize("name", HTML_CASES)
def test_renders_expected_text(name):
    html, expected = HTML_CASES[name]
    assert render_html(html) == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=600)
@given(st.lists(MARKUP | MARKUP | st.just("word"), min_size=15, max_size=60))
def test_arbitrary_nesting_does_not_drop_or_duplicate_text(fragments):
    assert render_html("".join(fragments)).count("word") == fragments.count("word")


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<ul><li>x", "<table><td>x", "<b>x</i>", "<tr><td rowspan=99999>x"],
)
def test_deep_nesting_preserves_text_with_bounded_output_size(unit):
    text = render_html("<table><td>" + unit * 10_000)
    assert text.count("x") == 10_000 and len(text) < 300 * 10_000


def test_extract_text_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>a"),
        (2, "<p>a"),
        (3, "<p>a" * 200_000 + "<p>end"),
    ]
    pages_df = with_passthrough_columns(
        table(spark, rows, "page_id bigint, html string"), "text"
    )
    extracted_df = extract_text(pages_df)
    assert_input_preserved(extracted_df, pages_df, "text")
    expected = ["", "", "a", "a", "a\n\n" * 200_000 + "end"]
    assert rows_of(extracted_df.select("text")) == [(text,) for text in expected]
    assert rows_of(extract_text(pages_df.limit(0))) == []


@pytest.mark.parametrize(
    ("styles", "body", "expected"),
    [
        (".off{display:none} .on{display:block}", '<p class="on off">a', "a"),
        (".on{display:block} .off{display:none}", '<p class="off on">a', ""),
        (
            "#top{display:block} p.off{display:none}",
            "<p id=top class=off>a<p class=off>b",
            "a",
        ),
        (".off{display:none !important}", '<p class=off style="display:block">a', ""),
        (
            "p{display:block!important} p{display:none}",
            '<p style="display:none">a',
            "a",
        ),
        ("span{display:block}", "<span>a <b>b</b></span><span>c</span>", "a b\nc"),
        ("", '<span style="display:flex">a <b>b</b></span>c', "a b\nc"),
        (
            "li{display:inline-block}",
            "<ul><li>Home<li>News</ul>text",
            "Home News\n\ntext",
        ),
        (
            ".code{white-space:pre-wrap}",
            "<div class=code>if a:\n  <b>b</b></div>",
            "if a:\n  b",
        ),
        ("", '<pre style="white-space:normal">a\n  b</pre>', "a b"),
    ],
)
def test_css_cascade_determines_layout(styles, body, expected):
    assert render_html(f"<style>{styles}</style>{body}") == expected
