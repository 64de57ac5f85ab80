"""Queries for PageRank, related centrality measures and rank diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.jobs.rank import RANKS_DIR, export_job
from linkloom.jobs.resume import resumable_rank_job
from linkloom.operators import pagerank as ranking
from linkloom.operators import rank_insights, rank_variants
from linkloom.operators.edges import build_weighted_edges
from linkloom.operators.redirects import apply_redirects
from linkloom.plans.scratch import scratch_path
from linkloom.queries import sql_parts as sql
from linkloom.queries.dumps import resolve_redirects
from linkloom.queries.inputs import load_dump_edges, load_link_edges
from linkloom.sources.rankings import read_ranks_in_order
from linkloom.sources.tables import read_table

_LINK_RANKS = (
    f"{sql.LINK_EDGES_CTE}, {sql.build_degrees_cte()}, {sql.build_pagerank_ctes()}"
)


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's top 100 pages by PageRank."""
    return ranking.find_top_ranked_pages(load_dump_edges(spark, data_dir), 100)


TOP_RANKED_PAGES_SQL = f"WITH {sql.build_dump_graph_ctes()}, {sql.build_pagerank_ctes()} {sql.build_top_ranks_query(100)}"


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations, letting Spark plan the joins."""
    return ranking.pagerank(load_link_edges(spark, data_dir))


PAGERANK_SQL = f"WITH {_LINK_RANKS} SELECT node, rank FROM ranks"


def pagerank_copartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations, partitioning the graph once to avoid reshuffling it."""
    return ranking.pagerank_copartitioned(load_link_edges(spark, data_dir))


PAGERANK_COPARTITIONED_SQL = PAGERANK_SQL


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one PageRank iteration on the stored ranks and report each page's incoming rank mass."""
    stored_ranks = read_table(spark, data_dir, "stored_ranks")
    return ranking.run_pagerank_step(load_link_edges(spark, data_dir), stored_ranks)


RANK_STEP_SQL = f"""WITH {sql.LINK_EDGES_CTE},
{sql.build_pagerank_ctes(iterations=1, start=sql.WARM_START_EXPR, update="mass")}
SELECT node, ranks_0.rank AS old_rank, ranks.rank AS mass, 0.15 + 0.85 * mass AS rank
FROM ranks_0 JOIN ranks USING (node)"""


def rank_job_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the ranking job after four iterations and resume it, as on preemptible instances."""
    output_path = scratch_path(spark, "ranking")
    resumable_rank_job(load_link_edges(spark, data_dir), output_path, stop_after=4)
    progress = resumable_rank_job(load_link_edges(spark, data_dir), output_path)
    return progress.ranks.withColumn("resumed_after", lit(progress.resumed_after))


RANK_JOB_RESUME_SQL = (
    f"WITH {_LINK_RANKS} SELECT node, rank, 4 AS resumed_after FROM ranks"
)


def export_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored ranks to CSV and read them back with each page's position in the output."""
    output_path = scratch_path(spark, "export")
    export_job(read_table(spark, data_dir, "stored_ranks"), output_path)
    return read_ranks_in_order(spark, f"{output_path}/{RANKS_DIR}")


EXPORT_RANKS_SQL = """
SELECT node, rank, row_number() OVER (ORDER BY rank DESC, node) AS position
FROM stored_ranks WHERE node <> '' AND isfinite(rank)"""


def rank_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rank deltas per iteration to check whether ten iterations are enough to converge."""
    return rank_insights.trace_convergence(load_link_edges(spark, data_dir))


RANK_CONVERGENCE_TRACE_SQL = f"WITH {_LINK_RANKS}" + " UNION ALL ".join(f"""
SELECT {iteration} AS iteration, sum(b.rank) AS rank_sum, sum(abs(b.rank - a.rank)) AS total_change,
       max(abs(b.rank - a.rank)) AS max_change, sum(if(out_degree = 0, a.rank, 0)) AS dangling_rank
FROM ranks_{iteration - 1} a JOIN ranks_{iteration} b USING (node) JOIN degrees USING (node)
HAVING count(*) > 0""" for iteration in range(1, 11))


def rank_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iterate PageRank until every rank is within 0.05% of its converged value."""
    return rank_variants.rank_until_converged(load_link_edges(spark, data_dir)).ranks


def rank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalized PageRank, with ranks as probabilities that sum to 1."""
    return rank_variants.rank_normalized(load_link_edges(spark, data_dir))


_SIZE = "(SELECT count(*) FROM degrees)"
_LOST = "(SELECT sum(if(out_degree = 0, rank, 0)) FROM {previous} JOIN degrees USING (node))"
_REDISTRIBUTED = f"0.15::DOUBLE / {_SIZE} + 0.85 * (mass + {_LOST} / {_SIZE})"
RANK_NORMALIZED_SQL = f"""WITH {sql.LINK_EDGES_CTE}, {sql.build_degrees_cte()},
{sql.build_pagerank_ctes(start=f"1 / {_SIZE}", update=_REDISTRIBUTED)}
SELECT node, rank FROM ranks"""


def rank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank with each edge weighted by its mention count."""
    return rank_variants.rank_weighted(
        build_weighted_edges(read_table(spark, data_dir, "link_pairs"))
    )


RANK_WEIGHTED_SQL = f"""
WITH edges AS (
    SELECT src, dst, count(*) AS mentions
    FROM link_pairs WHERE src <> '' AND dst <> '' GROUP BY ALL),
{sql.build_pagerank_ctes(weight="mentions")}
SELECT node, rank FROM ranks"""


def rank_damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank at four damping factors for sensitivity analysis."""
    return rank_variants.rank_damping_sweep(
        load_link_edges(spark, data_dir), (50, 70, 85, 95)
    )


RANK_DAMPING_SWEEP_SQL = f"""WITH {sql.LINK_EDGES_CTE},
copies AS (SELECT *, unnest([50, 70, 85, 95]) AS damping FROM edges),
{sql.build_pagerank_ctes("copies", graph="damping", update="1 - graph / 100 + graph / 100 * mass")}
SELECT graph AS damping_percent, node, rank FROM ranks"""


def rank_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank for each topic, using its labelled pages as the seed set."""
    topic_labels = read_table(spark, data_dir, "page_topics")
    return rank_variants.rank_by_topic(load_link_edges(spark, data_dir), topic_labels)


_SEED = "EXISTS(SELECT 1 FROM page_topics t WHERE t.node = n.node AND topic = n.graph)::INTEGER"
RANK_BY_TOPIC_SQL = f"""WITH {sql.LINK_EDGES_CTE},
copies AS (
    SELECT *, unnest((SELECT list(DISTINCT topic) FROM page_topics WHERE topic <> '')) AS topic
    FROM edges),
{sql.build_pagerank_ctes("copies", graph="topic", start=_SEED, update=f"0.15 * {_SEED} + 0.85 * mass")}
SELECT graph AS topic, node, rank FROM ranks WHERE rank > 0"""


def rank_with_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dump after resolving redirects, so a page's rank is not split across aliases."""
    edges = apply_redirects(
        load_dump_edges(spark, data_dir), resolve_redirects(spark, data_dir)
    )
    return ranking.pagerank_copartitioned(edges)


RANK_WITH_REDIRECTS_SQL = f"""WITH RECURSIVE {sql.build_dump_graph_ctes()}, {sql.REDIRECTS_CTE},
rewired AS (
    SELECT DISTINCT coalesce(a.target, e.src) AS src, coalesce(b.target, e.dst) AS dst
    FROM edges e LEFT JOIN chains a ON a.alias = e.src LEFT JOIN chains b ON b.alias = e.dst),
{sql.build_pagerank_ctes("rewired")}
SELECT node, rank FROM ranks"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each page."""
    return rank_variants.hubs_and_authorities(load_link_edges(spark, data_dir))


_MUTUAL_SCORING = ",".join(
    f"""
authority_{iteration + 1} AS MATERIALIZED (
    SELECT dst, sum(hub) / sum(sum(hub)) OVER () AS authority
    FROM edges JOIN hub_{iteration} USING (src) GROUP BY dst),
hub_{iteration + 1} AS MATERIALIZED (
    SELECT src, sum(authority) / sum(sum(authority)) OVER () AS hub
    FROM edges JOIN authority_{iteration + 1} USING (dst) GROUP BY src)"""
    for iteration in range(10)
)
HUBS_AND_AUTHORITIES_SQL = f"""WITH {sql.LINK_EDGES_CTE}, {sql.build_degrees_cte()},
hub_0 AS (SELECT node AS src, 1::DOUBLE AS hub FROM degrees), {_MUTUAL_SCORING}
SELECT node, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM degrees LEFT JOIN hub_10 ON src = node LEFT JOIN authority_10 ON dst = node"""


def rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five inbound links that contribute the most rank to each of the top 100 pages."""
    return rank_insights.rank_contributors(load_link_edges(spark, data_dir))


RANK_CONTRIBUTORS_SQL = f"""WITH {_LINK_RANKS}, best AS ({sql.build_top_ranks_query(100)}),
received AS (
    SELECT best.node, src, 0.85 * giver.rank / out_degree AS contribution,
           contribution / best.rank AS share
    FROM best JOIN edges ON dst = best.node
    JOIN ranks_9 giver ON giver.node = src JOIN degrees ON degrees.node = src)
SELECT node,
       (row_number() OVER (PARTITION BY node ORDER BY round(contribution, 9) DESC, src))::INTEGER
           AS place,
       src, contribution, share
FROM received QUALIFY place <= 5"""


def category_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pages by rank in each category, with the category's total rank."""
    return rank_insights.category_top_pages(load_link_edges(spark, data_dir))


CATEGORY_TOP_PAGES_SQL = f"""WITH {_LINK_RANKS}
SELECT dst AS category,
       (row_number() OVER (PARTITION BY dst ORDER BY {sql.RANK_DESC_ORDER}))::INTEGER AS position,
       node, rank, count(*) OVER (PARTITION BY dst) AS members,
       sum(rank) OVER (PARTITION BY dst) AS total_rank
FROM edges JOIN ranks ON node = src
WHERE starts_with(dst, 'Category:') AND NOT starts_with(src, 'Category:') QUALIFY position <= 3"""


def rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rank sinks: closed cycles that accumulate rank, inflating their pages' scores."""
    return rank_insights.rank_traps(load_link_edges(spark, data_dir))
