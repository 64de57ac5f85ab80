"""Checkpointed PageRank job that can be interrupted and resumed with the same arguments."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from linkloom.errors import CheckpointMismatchError
from linkloom.functions.ranks import DAMPING, ITERATIONS
from linkloom.jobs.rank import RANKS_DIR
from linkloom.operators.graph import Graph, open_graph
from linkloom.operators.pagerank import RANKING_WIDTH, RankLoop
from linkloom.sources.batches import BatchFolders
from linkloom.sources.tables import overwrite_table

_STATE_SCHEMA = "id bigint, out_degree bigint, rank double"
_MANIFEST_SCHEMA = "edges bigint, fingerprint bigint, iterations int, damping double"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankProgress:
    """Iterations completed before and after this run, and the final ranks (None until finished)."""

    resumed_after: int
    completed: int
    ranks: DataFrame | None


def resumable_rank_job(
    edges: DataFrame,
    output_path: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    stop_after: int | None = None,
) -> RankProgress:
    """Run PageRank, checkpointing iterations to ``progress/`` and writing the result to ``ranks/``.

    Resumes from the last complete iteration and recomputes a partially written one. Raises
    ``CheckpointMismatchError`` if the checkpoint was created with different edges or parameters.
    ``stop_after`` ends the run once that iteration is saved, so it can fit a machine's lifetime.
    """
    with open_graph(edges, width=RANKING_WIDTH) as graph:
        spark = graph.workspace.spark
        _ensure_manifest(graph, output_path, iterations, damping)
        checkpoints = BatchFolders(spark, f"{output_path}/progress", _STATE_SCHEMA)
        resumed_after = completed = max(checkpoints.last_number(), 0)
        log.info("%d of %d iterations are already done", resumed_after, iterations)

        loop = RankLoop.copartitioned(graph, damping)
        state = checkpoints.read_last() if resumed_after else loop.start
        while completed < (
            iterations if stop_after is None else min(iterations, stop_after)
        ):
            completed += 1
            checkpoints.write(completed, loop.step(state))
            state = checkpoints.read([completed])
        if completed < iterations:
            return RankProgress(resumed_after, completed, None)
        ranks = overwrite_table(loop.finish(state), f"{output_path}/{RANKS_DIR}")
        return RankProgress(resumed_after, completed, ranks)


def _ensure_manifest(
    graph: Graph, output_path: str, iterations: int, damping: float
) -> None:
    """Write the manifest if missing; otherwise check that it matches the edges and parameters."""
    run_metadata = graph.edges.agg(
        count("*").alias("edges"),
        bit_xor(xxhash64("src", "dst")).alias("fingerprint"),
        lit(iterations).alias("iterations"),
        lit(float(damping)).alias("damping"),
    )
    manifest = BatchFolders(
        graph.workspace.spark, f"{output_path}/manifest", _MANIFEST_SCHEMA
    )
    stored = manifest.read_last().first()
    if stored is None:
        manifest.write(0, run_metadata)
    elif stored != (current := run_metadata.first()):
        raise CheckpointMismatchError(
            f"{output_path} holds progress for {stored.asDict()}, not for {current.asDict()}"
        )
