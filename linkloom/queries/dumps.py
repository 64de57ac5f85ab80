"""Queries that parse, validate and profile a triple dump, including data lost before ranking."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.load import quarantine_job
from linkloom.operators import redirects, subjects, triples
from linkloom.plans.scratch import scratch_path
from linkloom.queries import sql_parts as sql
from linkloom.queries.inputs import load_dump_edges, dump_lines
from linkloom.sources.tables import WIKI_LINK_PREDICATE, WIKI_REDIRECT_PREDICATE

_LINE_COUNTS = f"""
count(*) AS total_lines, count(*) FILTER (pred_full <> '') AS parsed_lines,
count(*) FILTER (pred_full = '{WIKI_LINK_PREDICATE}') AS wikilink_lines"""
_STATUS = f"""{_LINE_COUNTS},
count(DISTINCT (src, dst)) FILTER (pred_full = '{WIKI_LINK_PREDICATE}' AND src <> '' AND dst <> '')
    AS num_links,
CASE 0 WHEN parsed_lines THEN 'no_triples' WHEN wikilink_lines THEN 'no_links'
       WHEN num_links THEN 'no_edges' ELSE 'ok' END AS status"""


def parse_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first triple on each line and flag whether it is anchored at the line start."""
    return triples.filter_valid_triples(
        triples.parse_triples(dump_lines(spark, data_dir))
    ).drop("value")


PARSE_TRIPLES_SQL = f"""WITH {sql.build_dump_graph_ctes()}
SELECT file, pos, src_full, pred_full, dst_full, regexp_matches(value, '^{sql.TRIPLE_PATTERN}') AS anchored
FROM triples WHERE src_full <> ''"""


def parse_triples_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse triples anchored at the line start, skipping indented and commented-out ones."""
    parsed = triples.parse_triples(dump_lines(spark, data_dir), anchored=True)
    return triples.filter_valid_triples(parsed).drop("value", "anchored")


PARSE_TRIPLES_ANCHORED_SQL = f"""WITH {sql.build_dump_graph_ctes(anchored=True)}
SELECT file, pos, src_full, pred_full, dst_full FROM triples WHERE src_full <> ''"""


def extract_uri_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subject and object tokens of each statement, regardless of predicate."""
    return triples.extract_uri_pairs(dump_lines(spark, data_dir))


EXTRACT_URI_PAIRS_SQL = f"""
SELECT file, pos, tokens[1] AS src, tokens[3] AS dst
FROM (SELECT *, regexp_extract_all(value, '{sql.NON_WHITESPACE_PATTERN}+') AS tokens FROM dump_lines)
WHERE starts_with(src, '<') AND starts_with(dst, '<')"""


def extract_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dump's link graph as distinct pairs of page names."""
    return load_dump_edges(spark, data_dir)


EXTRACT_EDGES_SQL = f"WITH {sql.build_dump_graph_ctes()} SELECT * FROM edges"


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dump's total lines, lines with a triple and lines with a link."""
    return triples.ingest_counts(dump_lines(spark, data_dir), WIKI_LINK_PREDICATE)


INGEST_COUNTS_SQL = (
    f"WITH {sql.build_dump_graph_ctes()} SELECT {_LINE_COUNTS} FROM triples"
)


def validate_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the full dump can be ranked, or which parsing stage yields no rows."""
    return triples.validate_input(dump_lines(spark, data_dir), WIKI_LINK_PREDICATE)


VALIDATE_INPUT_SQL = f"WITH {sql.build_dump_graph_ctes()} SELECT {_STATUS} FROM triples"


def validate_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows after each parsing stage to catch bad files before a costly run."""
    return triples.validate_input(
        dump_lines(spark, data_dir), WIKI_LINK_PREDICATE, by=["file"]
    )


VALIDATE_DUMP_FILES_SQL = f"""WITH {sql.build_dump_graph_ctes()}
SELECT file, {_STATUS} FROM triples GROUP BY file"""


def predicate_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile predicate usage to help choose the link predicate or debug an empty graph."""
    return triples.predicate_census(triples.parse_triples(dump_lines(spark, data_dir)))


PREDICATE_CENSUS_SQL = f"""WITH {sql.build_dump_graph_ctes()}
SELECT pred_full, count(*) AS lines, count(DISTINCT src_full) AS subjects,
       count(DISTINCT dst_full) AS objects
FROM triples WHERE pred_full <> '' GROUP BY pred_full"""


def distinct_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List predicates by descending frequency, as the ranking job does when it finds no links."""
    return triples.distinct_predicates(
        triples.parse_triples(dump_lines(spark, data_dir))
    )


DISTINCT_PREDICATES_SQL = f"""WITH {sql.build_dump_graph_ctes()}
SELECT pred_full, count(*) AS lines FROM triples WHERE pred_full <> '' GROUP BY pred_full"""


def preview_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines of each file, truncated, to help diagnose format problems."""
    return triples.preview(dump_lines(spark, data_dir))


PREVIEW_DUMP_FILES_SQL = """
SELECT file, pos, left(value, 100) AS head, length(value) > 100 AS cut FROM dump_lines
QUALIFY row_number() OVER (PARTITION BY file ORDER BY pos) <= 5"""


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that yield no link, with a rejection reason, and read the table back."""
    return quarantine_job(
        dump_lines(spark, data_dir),
        scratch_path(spark, "quarantine"),
        WIKI_LINK_PREDICATE,
    )


QUARANTINE_LINES_SQL = f"""WITH {sql.build_dump_graph_ctes()}
SELECT file, pos, value,
       CASE WHEN pred_full = '{WIKI_LINK_PREDICATE}' THEN 'empty_name'
            WHEN pred_full <> '' THEN 'other_predicate'
            WHEN NOT regexp_matches(value, '{sql.NON_WHITESPACE_PATTERN}') THEN 'blank'
            WHEN starts_with(value, '#') THEN 'comment' ELSE 'no_triple' END AS reason
FROM triples ANTI JOIN links USING (file, pos)"""


def short_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page names shared by multiple IRIs, which are merged into one node when ranked."""
    parsed = triples.parse_triples(dump_lines(spark, data_dir))
    return triples.short_name_collisions(
        triples.filter_predicate(parsed, WIKI_LINK_PREDICATE)
    )


SHORT_NAME_COLLISIONS_SQL = f"""WITH {sql.build_dump_graph_ctes()},
uses AS (
    SELECT node, iri, count(*) AS n
    FROM (SELECT unnest([src, dst]) AS node, unnest([src_full, dst_full]) AS iri
          FROM triples WHERE pred_full = '{WIKI_LINK_PREDICATE}')
    WHERE node <> '' GROUP BY ALL)
SELECT node, count(*) AS iris, sum(n)::BIGINT AS mentions,
       first(iri ORDER BY n DESC, iri) AS main_iri
FROM uses GROUP BY node HAVING iris > 1"""


def attach_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's subject, forward-filled over continuation lines in files of any size."""
    return subjects.attach_subject(dump_lines(spark, data_dir)).drop("value")


ATTACH_SUBJECT_SQL = (
    f"WITH {sql.RECORDS_CTE} SELECT file, pos, subject, record_pos FROM records"
)


def continuation_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract triples from multi-line records where the subject is on an earlier line."""
    return subjects.extract_continuation_triples(dump_lines(spark, data_dir))


_CONTINUATION = "^{0}+<([^>]+)>{0}+<([^>]+)>{0}*[;.]{0}*$".format(
    sql.WHITESPACE_PATTERN
)
CONTINUATION_TRIPLES_SQL = f"""WITH {sql.RECORDS_CTE}
SELECT file, pos, subject AS src_full, regexp_extract(value, '{_CONTINUATION}', 1) AS pred_full,
       regexp_extract(value, '{_CONTINUATION}', 2) AS dst_full
FROM records WHERE pred_full <> ''"""


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final redirect target and hop count for each alias."""
    redirect_links = triples.extract_links(
        dump_lines(spark, data_dir), WIKI_REDIRECT_PREDICATE
    )
    return redirects.resolve_redirects(redirect_links)


RESOLVE_REDIRECTS_SQL = f"""WITH RECURSIVE {sql.build_dump_graph_ctes()}, {sql.REDIRECTS_CTE}
SELECT alias, target, hops FROM aliases LEFT JOIN chains USING (alias)"""
