"""Parse dump lines into links and report which lines are dropped at each stage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    size,
    struct,
    substring,
    when,
)

from linkloom.functions.evaluation import evaluate_once
from linkloom.functions.numbers import total
from linkloom.functions.triples import (
    LINK_PREDICATE,
    extract_first_triple,
    is_blank,
    is_comment,
    local_name,
    starts_with_simple_triple,
    split_terms,
    get_term,
)
from linkloom.operators.edges import (
    deduplicate_edges,
    drop_empty_endpoints,
    has_both_endpoints,
)
from linkloom.plans.ordering import take_top_k_per_group

TERMS = ("src_full", "pred_full", "dst_full")

# Possible parsing outcomes for a line, in stage order.
NO_TRIPLE = "no_triple"
OTHER_PREDICATE = "other_predicate"
EMPTY_NAME = "empty_name"
LINK = "link"


def parse_triples(lines: DataFrame, anchored: bool = False) -> DataFrame:
    """Parse each line's first triple into the ``TERMS`` columns, all ``''`` if there is none.

    Indented and commented-out triples also match by default. The ``anchored`` column flags
    triples at the start of a line; pass ``anchored=True`` to match only those.
    """
    value, tokens = col("value"), col("_pieces")
    fallback_tokens = split_terms(extract_first_triple(value, anchored))
    tokenized = lines.withColumn("_pieces", split_terms(value)).withColumn(
        "_pieces",
        evaluate_once(
            when(starts_with_simple_triple(tokens), tokens).otherwise(fallback_tokens)
        ),
    )
    terms = {name: get_term(tokens, index) for index, name in enumerate(TERMS)}
    is_anchored = (size(tokens) > 1) & value.startswith(array_join(tokens, ">"))
    return tokenized.withColumns({**terms, "anchored": is_anchored}).drop("_pieces")


def filter_valid_triples(triples: DataFrame) -> DataFrame:
    """Keep the parsed lines that contain a triple."""
    return triples.where(col("src_full") != "")


def filter_predicate(triples: DataFrame, predicate: str = LINK_PREDICATE) -> DataFrame:
    """Keep the triples that match ``predicate`` exactly."""
    return triples.where(col("pred_full") == predicate)


def add_local_names(triples: DataFrame) -> DataFrame:
    """Add subject and object local names as ``src`` and ``dst``, merging across namespaces."""
    return triples.withColumns(
        {"src": local_name("src_full"), "dst": local_name("dst_full")}
    )


def extract_links(
    lines: DataFrame, predicate: str = LINK_PREDICATE, anchored: bool = False
) -> DataFrame:
    """Return the link lines with non-empty ``src`` and ``dst`` added, keeping duplicates."""
    links = add_local_names(filter_predicate(parse_triples(lines, anchored), predicate))
    with_endpoints = links.select(
        *lines.columns, evaluate_once(struct("src", "dst")).alias("_link")
    )
    return drop_empty_endpoints(with_endpoints.select(*lines.columns, "_link.*"))


def extract_edges(
    lines: DataFrame, predicate: str = LINK_PREDICATE, anchored: bool = False
) -> DataFrame:
    """Extract the distinct ``src, dst`` edges from a dump, keeping self-loops."""
    return deduplicate_edges(extract_links(lines, predicate, anchored))


def classify_lines(
    lines: DataFrame, predicate: str = LINK_PREDICATE, anchored: bool = False
) -> DataFrame:
    """Add each line's ``outcome``, plus ``src`` and ``dst`` (null unless it is a ``LINK``)."""
    outcome = (
        when(col("pred_full") == "", NO_TRIPLE)
        .when(col("pred_full") != predicate, OTHER_PREDICATE)
        .when(has_both_endpoints(), LINK)
        .otherwise(EMPTY_NAME)
    )
    classified = add_local_names(parse_triples(lines, anchored)).withColumn(
        "outcome", outcome
    )
    endpoints = (
        when(col("outcome") == LINK, col(name)).alias(name) for name in ("src", "dst")
    )
    return classified.select(*lines.columns, "outcome", *endpoints)


def tally_lines(
    lines: DataFrame,
    predicate: str = LINK_PREDICATE,
    anchored: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count lines per edge and per rejection outcome, returning ``outcome, src, dst, mentions``.

    This yields both the graph and exact counts for every parsing stage in one scan of the dump.
    """
    classified = classify_lines(lines, predicate, anchored)
    return classified.groupBy(*by, "outcome", "src", "dst").agg(
        F.count("*").alias("mentions")
    )


def tallied_edges(tally: DataFrame) -> DataFrame:
    """Return ``src, dst, mentions`` for the edges in ``tally_lines`` output."""
    return tally.where(col("outcome") == LINK).select("src", "dst", "mentions")


def line_count_aggregates() -> dict[str, Column]:
    """Return aggregates that count total, parsed and predicate-matching lines in a tally."""
    outcome = col("outcome")
    return {
        "total_lines": total("mentions"),
        "parsed_lines": total("mentions", outcome != NO_TRIPLE),
        "wikilink_lines": total("mentions", outcome.isin(EMPTY_NAME, LINK)),
    }


def stage_count_aggregates() -> dict[str, Column]:
    """Return ``line_count_aggregates`` plus an aggregate that counts the edges in a tally."""
    return {**line_count_aggregates(), "num_links": count_if(col("outcome") == LINK)}


def ingest_counts(lines: DataFrame, predicate: str = LINK_PREDICATE) -> DataFrame:
    """Return one row with the line count after each parsing stage, without shuffling the lines."""
    classified = classify_lines(lines, predicate).withColumn("mentions", lit(1))
    return classified.agg(
        *(count.alias(name) for name, count in line_count_aggregates().items())
    )


def validate_input(
    lines: DataFrame, predicate: str = LINK_PREDICATE, by: Sequence[str] = ()
) -> DataFrame:
    """Return stage counts, overall or per ``by`` group; ``status`` names the first empty stage."""
    counts = (count.alias(name) for name, count in stage_count_aggregates().items())
    status = (
        when(col("parsed_lines") == 0, "no_triples")
        .when(col("wikilink_lines") == 0, "no_links")
        .when(col("num_links") == 0, "no_edges")
        .otherwise("ok")
    )
    tally = tally_lines(lines, predicate, by=by)
    return tally.groupBy(*by).agg(*counts).withColumn("status", status)


def explain_lines(lines: DataFrame, predicate: str = LINK_PREDICATE) -> DataFrame:
    """Add each line's rejection ``reason``, which is null for lines that produce a link."""
    outcome, value = col("outcome"), col("value")
    reason = (
        when(outcome == LINK, None)
        .when(outcome != NO_TRIPLE, outcome)
        .when(is_blank(value), "blank")
        .when(is_comment(value), "comment")
        .otherwise(NO_TRIPLE)
    )
    return classify_lines(lines, predicate).select(
        *lines.columns, reason.alias("reason")
    )


def extract_uri_pairs(lines: DataFrame) -> DataFrame:
    """Extract the first and third tokens, including brackets, where both start with ``<``.

    This fast, lenient parser accepts any predicate and does not require closing brackets.
    """
    return (
        lines.withColumn(
            "_tokens", evaluate_once(regexp_extract_all("value", lit(r"\S+"), 0))
        )
        .withColumns({"src": get("_tokens", 0), "dst": get("_tokens", 2)})
        .where(col("src").startswith("<") & col("dst").startswith("<"))
        .drop("value", "_tokens")
    )


def distinct_predicates(triples: DataFrame) -> DataFrame:
    """Count ``lines`` per predicate, most frequent first, to help diagnose an empty graph."""
    counts = (
        filter_valid_triples(triples)
        .groupBy("pred_full")
        .agg(F.count("*").alias("lines"))
    )
    return counts.sort(desc("lines"), "pred_full")


def predicate_census(triples: DataFrame) -> DataFrame:
    """Count ``lines`` and distinct ``subjects`` and ``objects`` per predicate."""
    return (
        filter_valid_triples(triples)
        .groupBy("pred_full")
        .agg(
            F.count("*").alias("lines"),
            count_distinct("src_full").alias("subjects"),
            count_distinct("dst_full").alias("objects"),
        )
    )


def short_name_collisions(triples: DataFrame) -> DataFrame:
    """Find page names shared by multiple IRIs, along with the most frequent IRI for each."""
    mentions = triples.select(explode(array("src_full", "dst_full")).alias("iri"))
    return (
        mentions.groupBy("iri")
        .agg(F.count("*").alias("mentions"))
        .groupBy(local_name("iri").alias("node"))
        .agg(
            F.count("*").alias("iris"),
            F.sum("mentions").alias("mentions"),
            F.min(struct(-col("mentions"), "iri"))["iri"].alias("main_iri"),
        )
        .where((col("node") != "") & (col("iris") > 1))
    )


def preview(lines: DataFrame, n: int = 5, width: int = 100) -> DataFrame:
    """Return the first ``n`` lines of each file as ``head``, truncated to ``width`` characters."""
    truncated = lines.select(
        "file",
        "pos",
        substring("value", 1, width).alias("head"),
        (length("value") > width).alias("cut"),
    )
    return take_top_k_per_group(truncated, ["file"], ["pos"], n).drop("position")
