"""Sampling and sharding queries: shard contents, sample fidelity and cross-shard edges."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import sample
from linkloom.jobs.layout import vertex_cut_job
from linkloom.operators import placement, sampling
from linkloom.operators.pagerank import pagerank_by_group
from linkloom.operators.triples import extract_links
from linkloom.plans.scratch import scratch_path
from linkloom.queries import sql_parts as sql
from linkloom.queries.inputs import dump_lines, get_dump_table, load_link_edges
from linkloom.sources.dumps import read_shards
from linkloom.sources.tables import WIKI_LINK_PREDICATE

SHARD_PART_BYTES = 32 << 20

_SHARDS = "(SELECT range::INTEGER AS shard FROM range(10))"


def sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of subjects to ten shards and return the lines in each shard."""
    return sample.sample_job(
        spark, get_dump_table(data_dir), scratch_path(spark, "shards")
    ).lines


SAMPLE_JOB_SQL = f"WITH {sql.RECORDS_CTE} SELECT file, pos, shard, value FROM records WHERE bucket < 10"


def write_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full dump to ten text shards and read them back with line numbers.

    Shards are written as ordered part files so a large shard or subject can span multiple tasks.
    """
    output_path = scratch_path(spark, "shards")
    sample.sample_job(
        spark,
        get_dump_table(data_dir),
        output_path,
        rate=1.0,
        part_bytes=SHARD_PART_BYTES,
    )
    return read_shards(spark, output_path)


WRITE_SHARDS_SQL = f"""WITH {sql.RECORDS_CTE}
SELECT shard, row_number() OVER (PARTITION BY shard ORDER BY file, pos) AS line, value
FROM records"""


def sample_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of the dump a 10% sample covers, without writing the sample."""
    return sampling.compute_sample_stats(dump_lines(spark, data_dir))


SAMPLE_STATS_SQL = f"""WITH {sql.RECORDS_CTE}
SELECT *, 100.0::DOUBLE * sampled_subjects / nullif(total_lines, 0) AS subjects_per_100_lines
FROM (SELECT (SELECT count(*) FROM dump_lines) AS total_lines, count(DISTINCT subject) AS subjects,
             count(DISTINCT subject) FILTER (bucket < 10) AS sampled_subjects,
             count(*) FILTER (bucket < 10) AS sampled_lines
      FROM records)"""


def shard_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each of the ten sample shards and its largest subject to detect skew."""
    return sampling.compute_shard_sizes(
        sampling.sample_lines(dump_lines(spark, data_dir))
    )


SHARD_SIZES_SQL = f"""WITH {sql.RECORDS_CTE}
SELECT shard, coalesce(sum(n), 0)::BIGINT AS lines, count(subject) AS subjects,
       coalesce(sum(size), 0)::BIGINT AS bytes, coalesce(max(n), 0) AS largest_subject_lines
FROM {_SHARDS} LEFT JOIN (
    SELECT shard, subject, count(*) AS n, sum(strlen(value) + 1) AS size
    FROM records WHERE bucket < 10 GROUP BY ALL) USING (shard)
GROUP BY shard"""


def sample_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute graph sizes at 10, 25, 50 and 100% sample rates to help choose one within budget."""
    return sampling.sample_rate_sweep(
        dump_lines(spark, data_dir), (10, 25, 50, 100), WIKI_LINK_PREDICATE
    )


SAMPLE_RATE_SWEEP_SQL = f"""WITH {sql.RECORDS_CTE}, {sql.build_dump_graph_ctes("records")}
SELECT p AS "percent",
       (SELECT count(DISTINCT subject) FROM records WHERE bucket < p) AS subjects,
       (SELECT count(*) FROM records WHERE bucket < p) AS lines,
       (SELECT count(DISTINCT (src, dst)) FROM links WHERE bucket < p) AS num_links,
       (SELECT count(DISTINCT node) FROM (SELECT bucket, unnest([src, dst]) AS node FROM links)
        WHERE bucket < p) AS num_nodes
FROM (VALUES (10), (25), (50), (100)) percents(p)"""


def sample_rank_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely ranks from the 10, 25 and 50% samples match those from the full dump."""
    return sampling.sample_rank_fidelity(
        dump_lines(spark, data_dir), (10, 25, 50), WIKI_LINK_PREDICATE
    )


SAMPLE_RANK_FIDELITY_SQL = f"""WITH {sql.RECORDS_CTE}, {sql.build_dump_graph_ctes()}, {sql.build_pagerank_ctes()},
percents(p) AS (VALUES (10), (25), (50)),
sampled AS (
    SELECT DISTINCT p, src, dst
    FROM links JOIN records USING (file, pos) JOIN percents ON bucket < p),
{sql.build_pagerank_ctes("sampled", "parts", graph="p")},
compared AS (
    SELECT s.graph AS p, ln(s.rank) AS x, ln(w.rank) AS y, s.place <= 100 AND w.place <= 100 AS top
    FROM (SELECT *, row_number() OVER (PARTITION BY graph ORDER BY {sql.RANK_DESC_ORDER}) AS place
          FROM parts) s
    JOIN (SELECT *, row_number() OVER (ORDER BY {sql.RANK_DESC_ORDER}) AS place
          FROM ranks) w USING (node))
SELECT p AS "percent", count(x) AS nodes, (count(*) FILTER (top))::INTEGER AS top100_shared,
       CASE WHEN least(stddev_pop(x), stddev_pop(y)) > 1e-12 THEN corr(x, y) END AS correlation
FROM percents LEFT JOIN compared USING (p) GROUP BY p"""


def rank_each_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each of the ten sample shards as an independent graph in a single PageRank loop."""
    links = extract_links(
        sampling.sample_lines(dump_lines(spark, data_dir)), WIKI_LINK_PREDICATE
    )
    return pagerank_by_group(links.select("shard", "src", "dst").distinct(), "shard")


RANK_EACH_SHARD_SQL = f"""WITH {sql.RECORDS_CTE}, {sql.build_dump_graph_ctes("records")},
sampled AS (SELECT DISTINCT shard, src, dst FROM links WHERE bucket < 10),
{sql.build_pagerank_ctes("sampled", graph="shard")}
SELECT graph AS shard, node, rank FROM ranks"""


def shard_node_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replicated nodes in each of ten shards when edges are partitioned by source."""
    return placement.shard_node_replication(
        load_link_edges(spark, data_dir), sampling.SHARDS
    )


SHARD_NODE_REPLICATION_SQL = f"""WITH {sql.LINK_EDGES_CTE}, {sql.build_degrees_cte()},
ends AS (SELECT {sql.md5_mod("src", 10)} AS shard, unnest([src, dst]) AS node FROM edges)
SELECT *, sum(nodes) OVER () / nullif((SELECT count(*) FROM degrees), 0) AS replication
FROM (SELECT shard, count(node) // 2 AS edges, count(DISTINCT node) AS nodes,
             count(DISTINCT node) FILTER ({sql.md5_mod("node", 10)} <> shard) AS mirrors
      FROM {_SHARDS} LEFT JOIN ends USING (shard) GROUP BY shard)"""


def shard_link_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges between each pair of the ten hash shards to measure partition locality."""
    return placement.shard_link_traffic(
        load_link_edges(spark, data_dir), sampling.SHARDS
    )


SHARD_LINK_TRAFFIC_SQL = f"""WITH {sql.LINK_EDGES_CTE}
SELECT (range // 10)::INTEGER AS src_shard, (range % 10)::INTEGER AS dst_shard,
       count(dst) AS edges, count(DISTINCT dst) AS targets
FROM range(100) LEFT JOIN edges ON range = 10 * {sql.md5_mod("src", 10)} + {sql.md5_mod("dst", 10)}
GROUP BY range"""


def balanced_vertex_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition edges into 16 balanced shards, with each node in at most seven shards."""
    return vertex_cut_job(load_link_edges(spark, data_dir), scratch_path(spark, "cut"))
