"""Tests for license scanning, using synthetic documents and synthetic edits to public notices."""

import pytest

from linkloom.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from linkloom.llm.licenses import MIN_COVERAGE, SLACK, LicenseIndex, scan_licenses
from tests.llm import plain
from tests.llm.samples import (
    assert_input_preserved,
    create_docs_df,
    generate_text,
    make_texts,
    with_passthrough_columns,
)
from tests.support import rows_of

LICENSE_INDEX = LicenseIndex(TEMPLATES, MIN_COVERAGE, SLACK)
MIT_LICENSE_TEXT = NOTICES[0].text


def find_license_matches(*texts: str) -> list[list[tuple]]:
    matches_per_text = (
        LICENSE_INDEX.scan(make_texts(*texts)).field("licenses").to_pylist()
    )
    return [
        [tuple(match.values())[1:] for match in matches] for matches in matches_per_text
    ]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.name)
def test_finds_every_occurrence_of_each_template(template):
    n_words = len(plain.alphanumeric_split(template.text))
    score = 1.0 if template.key_phrases else 0.5
    (matches,) = find_license_matches(
        f"{template.text.upper()}\n{generate_text(0, 30)}\n/* {template.text} */"
    )
    expected = [
        (template.name, start, start + n_words, score) for start in (0, n_words + 30)
    ]
    assert [match for match in matches if match[0] == template.name] == expected


def test_edited_notice_gets_partial_match_score():
    edited_notice = MIT_LICENSE_TEXT.replace(
        "any person", "any natural or legal person"
    ).replace("associated ", "")
    [[(template_name, _, _, score)]] = find_license_matches(edited_notice)
    assert template_name == "mit notice" and 0.9 < score < 1


def test_key_phrases_are_mandatory():
    assert find_license_matches(
        MIT_LICENSE_TEXT.replace("hereby", "not"),
        MIT_LICENSE_TEXT.replace("without", "with"),
    ) == [[], []]


def test_reordered_or_scattered_words_do_not_match():
    scattered_text = (
        f"permission is hereby granted {generate_text(0, 22)} without restriction"
    )
    reversed_text = " ".join(reversed(MIT_LICENSE_TEXT.split()))
    assert (
        find_license_matches(
            reversed_text, scattered_text, "license mit", "mit x license"
        )
        == [[]] * 4
    )


def test_matches_do_not_span_documents():
    assert (
        find_license_matches(
            "the mit", "license", MIT_LICENSE_TEXT[:110], MIT_LICENSE_TEXT[110:]
        )
        == [[]] * 4
    )


def test_finds_consecutive_mentions():
    assert [match[1] for match in find_license_matches("MIT License " * 3)[0]] == [
        0,
        2,
        4,
    ]


def test_rejects_key_phrase_missing_from_template():
    with pytest.raises(ValueError):
        LicenseIndex(
            [LicenseTemplate("own", "use it freely", ("sell it",))], MIN_COVERAGE, SLACK
        )


def test_scan_licenses_handles_edge_case_rows(spark):
    rows = [(None, None), (1, ""), (2, "mit-license"), (2, "mit-license")]
    rows.append((3, f"{generate_text(0, 200_000)} All rights reserved."))
    docs_df = with_passthrough_columns(create_docs_df(spark, rows), "score", "licenses")
    scanned_df = scan_licenses(docs_df)
    assert_input_preserved(scanned_df, docs_df, "score", "licenses")
    assert rows_of(scanned_df.select("n_words", "score", "licenses.label")) == [
        *[(0, 0.0, ())] * 2,
        *[(2, 0.5, ("mit",))] * 2,
        (200_003, 0.5, ("all-rights-reserved",)),
    ]
    assert rows_of(scan_licenses(docs_df.limit(0))) == []
