"""Queries that expose each intermediate step of the jobs, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.functions import hashing, paths, ranks
from linkloom.functions import triples as terms
from linkloom.functions.numbers import is_finite
from linkloom.operators import edges, pagerank, rank_stats, sampling, subjects, triples
from linkloom.plans.scratch import scratch_path
from linkloom.queries import sql_parts as sql
from linkloom.queries.inputs import dump_lines, load_link_edges, load_rank_rows
from linkloom.sources import rankings
from linkloom.sources.tables import WIKI_LINK_PREDICATE, read_table

_GRAPH = f"{sql.LINK_EDGES_CTE}, {sql.build_degrees_cte()}"
_FIRST_STEP = f"""{_GRAPH},
starts AS (SELECT *, {sql.WARM_START_EXPR} AS rank FROM degrees n),
ranked AS (SELECT src, dst, out_degree, rank FROM edges JOIN starts ON node = src),
received AS (SELECT dst AS node, sum(rank / out_degree) AS mass FROM ranked GROUP BY dst),
restored AS (SELECT node, coalesce(mass, 0) AS mass FROM degrees LEFT JOIN received USING (node))"""
_STORED = "stored AS (SELECT * FROM stored_ranks WHERE node <> '' AND isfinite(rank))"


def drop_comment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop comments and blank lines from the dump."""
    return subjects.drop_comment_lines(dump_lines(spark, data_dir))


DROP_COMMENT_LINES_SQL = f"""
SELECT * FROM dump_lines
WHERE NOT starts_with(value, '#') AND regexp_matches(value, '{sql.NON_WHITESPACE_PATTERN}')"""


def subject_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the explicit subject of each dump line, or null if it has none."""
    subject = terms.subject_of(col("value")).alias("subject")
    return dump_lines(spark, data_dir).select("file", "pos", subject)


SUBJECT_OF_SQL = f"""
SELECT file, pos, CASE WHEN starts_with(value, '<')
                       THEN trim(regexp_extract(value, '^{sql.NON_WHITESPACE_PATTERN}+'), '<>') END AS subject
FROM dump_lines"""


def md5_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each subject into one of 100 buckets. An N% sample includes the buckets below N."""
    subjects_df = (
        subjects.attach_explicit_subject(dump_lines(spark, data_dir))
        .select("subject")
        .distinct()
    )
    return subjects_df.withColumn(
        "bucket", hashing.md5_bucket("subject", sampling.PERCENT_BUCKETS)
    )


MD5_BUCKET_SQL = f"WITH {sql.RECORDS_CTE} SELECT DISTINCT subject, bucket FROM records"


def sample_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines in the 10% sample, with the subject used as the sampling key."""
    records = subjects.attach_subject(dump_lines(spark, data_dir))
    return sampling.sample_by_subject(records).select("file", "pos", "subject")


SAMPLE_BY_SUBJECT_SQL = f"""WITH {sql.RECORDS_CTE}
SELECT file, pos, subject FROM records WHERE bucket < 10"""


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a shard to every line that has a subject, without sampling."""
    records = subjects.attach_subject(dump_lines(spark, data_dir))
    return sampling.assign_shards(records).select("file", "pos", "shard")


ASSIGN_SHARDS_SQL = f"WITH {sql.RECORDS_CTE} SELECT file, pos, shard FROM records"


def filter_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link triples with their full source and destination IRIs."""
    links = triples.filter_predicate(
        triples.parse_triples(dump_lines(spark, data_dir)), WIKI_LINK_PREDICATE
    )
    return links.select("file", "pos", "src_full", "dst_full")


FILTER_PREDICATE_SQL = f"""WITH {sql.build_dump_graph_ctes()}
SELECT file, pos, src_full, dst_full FROM triples WHERE pred_full = '{WIKI_LINK_PREDICATE}'"""


def local_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link triples with endpoint IRIs shortened to page names, which may be empty."""
    return triples.add_local_names(filter_predicate(spark, data_dir)).drop(
        "src_full", "dst_full"
    )


LOCAL_NAME_SQL = f"""WITH {sql.build_dump_graph_ctes()}
SELECT file, pos, src, dst FROM triples WHERE pred_full = '{WIKI_LINK_PREDICATE}'"""


def drop_empty_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop link pairs with a null or empty endpoint, keeping duplicates."""
    return edges.drop_empty_endpoints(read_table(spark, data_dir, "link_pairs"))


DROP_EMPTY_ENDPOINTS_SQL = (
    "SELECT src, dst FROM link_pairs WHERE src <> '' AND dst <> ''"
)


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated edges built from the link pairs."""
    return load_link_edges(spark, data_dir)


DISTINCT_EDGES_SQL = f"WITH {sql.LINK_EDGES_CTE} SELECT * FROM edges"


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that are the source or destination of an edge."""
    return edges.get_vertices(drop_empty_endpoints(spark, data_dir))


VERTICES_SQL = f"WITH {_GRAPH} SELECT node FROM degrees"


def init_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's degrees and initial rank: its stored rank if finite, otherwise 1."""
    stored_ranks = read_table(spark, data_dir, "stored_ranks")
    return pagerank.init_ranks(
        edges.compute_node_degrees(load_link_edges(spark, data_dir)), stored_ranks
    )


INIT_RANKS_SQL = f"WITH {_FIRST_STEP} SELECT * FROM starts"


def attach_source_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge with the out-degree and initial rank of its source."""
    return pagerank.attach_source_rank(
        load_link_edges(spark, data_dir), init_ranks(spark, data_dir)
    )


ATTACH_SOURCE_RANK_SQL = f"WITH {_FIRST_STEP} SELECT * FROM ranked"


def contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's rank contribution in the first iteration."""
    return pagerank.compute_contributions(attach_source_rank(spark, data_dir))


CONTRIBUTIONS_SQL = (
    f"WITH {_FIRST_STEP} SELECT src, dst, rank / out_degree AS contrib FROM ranked"
)


def sum_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the first iteration's contributions by destination page."""
    return pagerank.sum_contributions(contributions(spark, data_dir))


SUM_CONTRIBUTIONS_SQL = f"WITH {_FIRST_STEP} SELECT * FROM received"


def restore_unlinked_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page's incoming mass in the first iteration, or 0 if it has no in-links."""
    incoming_mass = sum_contributions(spark, data_dir)
    return pagerank.restore_unlinked_nodes(vertices(spark, data_dir), incoming_mass)


RESTORE_UNLINKED_NODES_SQL = f"WITH {_FIRST_STEP} SELECT * FROM restored"


def damp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's rank by applying the damping factor to its incoming mass."""
    rank = ranks.apply_damping(col("mass")).alias("rank")
    return restore_unlinked_nodes(spark, data_dir).select("node", rank)


DAMP_SQL = f"WITH {_FIRST_STEP} SELECT node, 0.15 + 0.85 * mass AS rank FROM restored"


def sort_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored ranks in descending order."""
    return pagerank.sort_ranks(_load_stored_ranks(spark, data_dir))


SORT_RANKS_SQL = f"WITH {_STORED} SELECT * FROM stored ORDER BY {sql.RANK_DESC_ORDER}"


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages by stored rank, in the format a run logs."""
    return pagerank.top_k(_load_stored_ranks(spark, data_dir), 10)


TOP_K_SQL = f"WITH {_STORED} {sql.build_top_ranks_query(10, 'stored')}"


def write_top_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 100 pages by stored rank to CSV and read them back."""
    path = scratch_path(spark, "top")
    rankings.write_top_ranks(_load_stored_ranks(spark, data_dir), path)
    return rankings.read_written_ranks(spark, path)


WRITE_TOP_RANKS_SQL = f"{SORT_RANKS_SQL} LIMIT 100"


def run_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the configuration name from the path of each file in ``run_files``."""
    files = read_table(spark, data_dir, "run_files")
    return files.select("path", paths.run_group("path").alias("config"))


RUN_GROUP_SQL = f"SELECT path, {sql.CONFIG_EXPR} AS config FROM run_files"


def pool_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the exported and stored rankings so one report can cover them all."""
    source_columns = {"path": lit("stored_ranks"), "config": lit("stored")}
    stored_ranks = _load_stored_ranks(spark, data_dir).withColumns(source_columns)
    return rank_stats.pool_ranks(load_rank_rows(spark, data_dir), stored_ranks)


POOL_RANKS_SQL = f"""WITH {sql.RANK_ROWS_CTE}, {_STORED}
SELECT path, config, node, rank FROM rank_rows
UNION ALL SELECT 'stored_ranks', 'stored', node, rank FROM stored"""


def _load_stored_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_ranks = read_table(spark, data_dir, "stored_ranks")
    return stored_ranks.where((col("node") != "") & is_finite("rank"))
