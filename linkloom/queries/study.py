"""End-to-end experiments on the dump, where each job reads the previous job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.errors import EmptyInputError
from linkloom.jobs import study
from linkloom.jobs.rank import RANKS_DIR, RankOptions
from linkloom.plans.scratch import scratch_path
from linkloom.queries import sql_parts as sql
from linkloom.queries.inputs import get_dump_table
from linkloom.sources.rankings import RANKS_SCHEMA, read_written_ranks
from linkloom.sources.tables import WIKI_LINK_PREDICATE, create_empty_table

SETUPS = {
    "searching": RankOptions(predicate=WIKI_LINK_PREDICATE, copartitioned=False),
    "anchored": RankOptions(
        predicate=WIKI_LINK_PREDICATE, anchored=True, single_file=True
    ),
}

_FINDINGS_SCHEMA = (
    "config string, runs bigint, nodes_mean double, nodes_std double, links_mean double,"
    " links_std double, timed_iterations bigint, top_node string, top_rank double"
)
_FIRST_SHARD = "(SELECT * FROM records WHERE bucket = 0)"


def sample_shard_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard trial: sample and shard the dump, then rank only shard 0."""
    output_path = scratch_path(spark, "trial")
    try:
        study.trial_job(
            spark,
            get_dump_table(data_dir),
            output_path,
            RankOptions(predicate=WIKI_LINK_PREDICATE),
        )
    except EmptyInputError:
        return create_empty_table(spark, RANKS_SCHEMA)
    return read_written_ranks(spark, f"{output_path}/{RANKS_DIR}")


SAMPLE_SHARD_RANK_JOB_SQL = f"""WITH {sql.RECORDS_CTE}, {sql.build_dump_graph_ctes(_FIRST_SHARD)}, {sql.build_pagerank_ctes()}
SELECT node, rank FROM ranks"""


def study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shard 0 three times per configuration and summarize the resulting report."""
    empty_df = create_empty_table(spark, _FINDINGS_SCHEMA)
    dump = get_dump_table(data_dir)
    output_path = scratch_path(spark, "study")
    try:
        report = study.study_job(spark, dump, output_path, SETUPS)
    except EmptyInputError:
        return empty_df
    iteration_counts = (
        report["iteration_stats"]
        .groupBy("config")
        .agg(F.sum("runs").alias("timed_iterations"))
    )
    top_pages = report["top_pages"].where("position = 1")
    top_nodes = top_pages.selectExpr("config", "node AS top_node", "rank AS top_rank")
    return (
        report["summary"]
        .join(iteration_counts, "config")
        .join(top_nodes, "config")
        .select(empty_df.columns)
    )


STUDY_JOB_SQL = f"WITH {sql.RECORDS_CTE}" + " UNION ALL ".join(f"""
SELECT * FROM (
    WITH {sql.build_dump_graph_ctes(_FIRST_SHARD, options.anchored)}, {sql.build_pagerank_ctes()}
    SELECT '{name}' AS config, 3::BIGINT AS runs,
           (SELECT count(*) FROM ranks)::DOUBLE AS nodes_mean, 0::DOUBLE AS nodes_std,
           (SELECT count(*) FROM edges)::DOUBLE AS links_mean, 0::DOUBLE AS links_std,
           30::BIGINT AS timed_iterations, node AS top_node, rank AS top_rank
    FROM ({sql.build_top_ranks_query(1)}))""" for name, options in SETUPS.items())
