"""Queries on the link graph and its PageRank after applying a change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from linkloom.functions.numbers import utc_floor
from linkloom.jobs.changes import LinkTable, history_job, warm_refresh_job
from linkloom.operators import rank_insights
from linkloom.operators.changes import apply_changes
from linkloom.plans.scratch import scratch_path
from linkloom.queries import sql_parts as sql
from linkloom.queries.inputs import link_changes, load_link_edges
from linkloom.sources.tables import read_table

_EDITED_GRAPH = f"{sql.LINK_EDGES_CTE}, {sql.CHANGES_CTE}, {sql.EDITED_EDGES_CTE}"


def merge_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge table after merging the change feed in two batches, split by log date."""
    path = scratch_path(spark, "links")
    changes = link_changes(spark, data_dir)
    day = unix_seconds(utc_floor("logged_at", timedelta(days=1)))
    midpoint = changes.agg((F.min(day) + F.max(day)) / 2).first()[0]
    LinkTable(spark, path).start_from(load_link_edges(spark, data_dir))
    for batch_filter in (day <= midpoint, day > midpoint):
        LinkTable(spark, path).merge(changes.where(batch_filter))
    return LinkTable(spark, path).edges()


MERGE_LINK_CHANGES_SQL = f"""WITH {_EDITED_GRAPH}
SELECT src, dst, change_id AS last_change_id FROM edited_edges"""


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's validity periods (SCD Type 2) for point-in-time queries on the graph."""
    edges = load_link_edges(spark, data_dir)
    changes = link_changes(spark, data_dir)
    return history_job(edges, changes, scratch_path(spark, "history"))


LINK_HISTORY_SQL = f"""WITH {sql.LINK_EDGES_CTE}, {sql.CHANGES_CTE},
flips AS (
    SELECT * FROM (SELECT src, dst, op, changed_at, change_id FROM changes
                   UNION ALL SELECT src, dst, 'add', NULL, NULL FROM edges)
    QUALIFY op <> lag(op, 1, 'remove')
        OVER (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id))
SELECT src, dst, ((row_number() OVER link + 1) // 2)::INTEGER AS period,
       changed_at AS valid_from, lead(changed_at) OVER link AS valid_to
FROM flips WINDOW link AS (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY op = 'add'"""


def rank_warm_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five PageRank iterations on the updated graph, warm-started from the stored ranks."""
    edges = load_link_edges(spark, data_dir)
    changes = link_changes(spark, data_dir)
    stored_ranks = read_table(spark, data_dir, "stored_ranks")
    return warm_refresh_job(edges, changes, stored_ranks, scratch_path(spark, "ranks"))


RANK_WARM_REFRESH_SQL = f"""WITH {_EDITED_GRAPH},
{sql.build_pagerank_ctes("edited_edges", iterations=5, start=sql.WARM_START_EXPR)}
SELECT node, rank FROM ranks"""


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 pages with the largest absolute rank change after applying the change feed."""
    edges = load_link_edges(spark, data_dir)
    return rank_insights.rank_movers(
        edges, apply_changes(edges, link_changes(spark, data_dir))
    )


RANK_MOVERS_SQL = f"""WITH {_EDITED_GRAPH},
{sql.build_pagerank_ctes(name="earlier")}, {sql.build_pagerank_ctes("edited_edges", "later")}
SELECT (row_number() OVER (ORDER BY round(abs(change), 9) DESC, node))::INTEGER AS position, *
FROM (SELECT node, earlier.rank AS old_rank, later.rank AS new_rank,
             coalesce(new_rank, 0) - coalesce(old_rank, 0) AS change
      FROM earlier FULL JOIN later USING (node))
QUALIFY position <= 100"""
