"""Column expressions for parsing triple dump lines. Only ASCII whitespace is recognised."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    regexp_extract,
    size,
    split,
    substring_index,
    when,
)

# DBpedia predicates for page links and redirects.
LINK_PREDICATE = "http://dbpedia.org/ontology/wikiPageWikiLink"
REDIRECT_PREDICATE = "http://dbpedia.org/ontology/wikiPageRedirects"

# Patterns for a triple of IRIs and for a continuation line (an indented predicate and object).
TRIPLE_PATTERN = r"<([^>]+)>\s+<([^>]+)>\s+<([^>]+)>"
CONTINUATION_PATTERN = r"\A\s+<([^>]+)>\s+<([^>]+)>\s*[;.]\s*\z"


def split_terms(text: Column) -> Column:
    """Split the text after each of its first three terms, keeping their opening brackets."""
    return split(text, ">", 4)


def starts_with_simple_triple(tokens: Column) -> Column:
    """Return whether ``split_terms`` output starts with three terms separated by single spaces.

    If so, they form the line's first triple. This fast path skips the regex for nearly all lines.
    """
    is_simple = size(tokens) == 4
    for index, prefix in enumerate(("<", " <", " <")):
        token = get(tokens, index)
        is_simple &= token.startswith(prefix) & (token != prefix)
    return is_simple


def extract_first_triple(line: Column, anchored: bool = False) -> Column:
    """Return the line's first triple, or ``''``. If ``anchored``, match only at the line start."""
    return regexp_extract(
        line, rf"\A{TRIPLE_PATTERN}" if anchored else TRIPLE_PATTERN, 0
    )


def get_term(tokens: Column, index: int) -> Column:
    """Return the ``split_terms`` term at 0-based ``index`` without brackets; ``''`` if missing."""
    return coalesce(get(split(get(tokens, index), "<", 2), 1), lit(""))


def local_name(iri: Column | str) -> Column:
    """Return the text after the last ``/``: ``DC`` for ``.../AC/DC``, ``''`` for ``.../AC/``."""
    return substring_index(iri, "/", -1)


def subject_of(line: Column) -> Column:
    """Return the first token without outer brackets; null unless the line starts with ``<``."""
    return when(
        line.startswith("<"), btrim(regexp_extract(line, r"\A\S+", 0), lit("<>"))
    )


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or whitespace. The prefix check usually skips the regex."""
    return ~line.startswith("<") & ~line.rlike(r"\S")


def is_comment(line: Column) -> Column:
    """Return whether the line starts with ``#``."""
    return line.startswith("#")
