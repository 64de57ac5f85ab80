"""Jobs that optimize a graph's storage layout for downstream processing."""

import logging

from pyspark.sql import DataFrame

from linkloom.operators.edges import encode_edges, assign_node_ids
from linkloom.operators.placement import balanced_vertex_cut, summarize_placement
from linkloom.plans.scratch import materialize
from linkloom.sources.tables import overwrite_table

log = logging.getLogger(__name__)


def encode_job(edges: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``dictionary/`` and ``edges/`` (id pairs); return the edges with names and ids."""
    edges = materialize(edges)
    dictionary_df = overwrite_table(assign_node_ids(edges), f"{output_path}/dictionary")
    encoded_df = encode_edges(edges, dictionary_df)
    overwrite_table(encoded_df.select("src_id", "dst_id"), f"{output_path}/edges")
    return encoded_df


def vertex_cut_job(edges: DataFrame, output_path: str, shards: int = 16) -> DataFrame:
    """Overwrite ``edges/`` with balanced shard partitions and ``shards/`` with their sizes."""
    sharded_df = overwrite_table(
        balanced_vertex_cut(edges, shards), f"{output_path}/edges", "shard"
    )
    summary_df = overwrite_table(
        summarize_placement(sharded_df, shards), f"{output_path}/shards"
    )
    shard_stats = sorted(summary_df.collect())
    log.info("edges per shard: %s", [row.edges for row in shard_stats])
    log.info("mean copies per node: %s", shard_stats[0].replication)
    return sharded_df
