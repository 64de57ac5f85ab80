"""The ranking job: from a triple dump to ``ranks/``, ``top100/`` and ``metadata.json``."""

import logging
import statistics
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
    substring,
)

from linkloom.errors import EmptyInputError
from linkloom.functions.numbers import is_finite
from linkloom.functions.ranks import DAMPING, ITERATIONS, base_rank
from linkloom.functions.triples import LINK_PREDICATE
from linkloom.operators import triples
from linkloom.operators.graph import Graph
from linkloom.operators.pagerank import RANKING_WIDTH, RankLoop, top_k
from linkloom.plans.parallel import run_concurrently
from linkloom.plans.workspace import Workspace
from linkloom.sources.dumps import Dump, estimate_lines, read_lines
from linkloom.sources.rankings import read_written_ranks, write_ranks, write_top_ranks
from linkloom.sources.results import (
    RUN_RECORD_SCHEMA,
    read_run_record,
    write_run_record,
)

# Output paths, relative to the run's output directory.
RANKS_DIR = "ranks"
TOP_RANKS_DIR = "top100"
RUN_RECORD_FILE = "metadata.json"

RUN_RECORD_TOP_N = 10
MAX_PREDICATES_SHOWN = 20
TIME_DECIMALS = 2
RANK_DECIMALS = 6

# Memory footprint of a line-count row, which holds two page names, relative to an id-encoded edge.
_COUNTER_WIDTH = 6

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankOptions:
    """Options for parsing, ranking and exporting a dump.

    ``anchored`` only matches triples at the start of a line. ``copartitioned`` selects one of the
    two strategies in ``operators.pagerank``. ``single_file`` writes all ranks to one CSV file.
    """

    iterations: int = ITERATIONS
    damping: float = DAMPING
    predicate: str = LINK_PREDICATE
    anchored: bool = False
    copartitioned: bool = True
    single_file: bool = False

    def __post_init__(self) -> None:
        """Validate the options before any data is read."""
        base_rank(self.damping)
        if self.iterations < 0:
            raise ValueError(
                f"the number of iterations cannot be negative, got {self.iterations}"
            )


def rank_job(
    spark: SparkSession,
    dump: Dump,
    output_path: str,
    options: RankOptions = RankOptions(),
) -> Row:
    """Rank the pages in ``dump``, overwrite the outputs and return the run record.

    The dump is scanned once. If it has no edges, ``EmptyInputError`` reports the first empty stage
    and nothing is written. Timings include execution, not just building the query plans.
    """
    start_time = time.perf_counter()
    with Workspace(spark) as workspace:
        lines = read_lines(workspace.spark, dump)
        workspace.size_for(estimate_lines(lines), _COUNTER_WIDTH)
        line_counts_df = triples.tally_lines(lines, options.predicate, options.anchored)
        line_counts_df, stage_counts = workspace.store(
            line_counts_df, **triples.stage_count_aggregates()
        )
        log.info("read %s: %s", dump, stage_counts)
        _require_edges(stage_counts, lines, options)

        workspace.size_for(stage_counts["num_links"], RANKING_WIDTH)
        edges = triples.tallied_edges(line_counts_df).drop("mentions")
        graph = Graph.from_names(workspace, edges)
        if options.copartitioned:
            loop = RankLoop.copartitioned(graph, options.damping)
        else:
            loop = RankLoop.planned(graph, options.damping)
        ranks, iteration_times = loop.run_timed(options.iterations)

    run_concurrently(
        spark,
        lambda: write_ranks(ranks, f"{output_path}/{RANKS_DIR}", options.single_file),
        lambda: write_top_ranks(ranks, f"{output_path}/{TOP_RANKS_DIR}"),
    )
    metadata = {
        "input_path": str(dump),
        "output_path": output_path,
        "num_nodes": graph.num_nodes,
        "nodes_with_outlinks": graph.num_sources,
        **stage_counts,
    }
    top_ranks = read_written_ranks(spark, f"{output_path}/{TOP_RANKS_DIR}")
    record_df = build_run_record(
        metadata, iteration_times, time.perf_counter() - start_time, top_ranks
    )
    write_run_record(record_df, f"{output_path}/{RUN_RECORD_FILE}")

    run_record = read_run_record(spark, f"{output_path}/{RUN_RECORD_FILE}").first()
    for position, page in enumerate(run_record.top_10, start=1):
        log.info("%2d. %s: %.6f", position, page.node, page.rank)
    return run_record


def build_run_record(
    metadata: Mapping[str, str | int],
    iteration_times: Sequence[float],
    total_time: float,
    ranks: DataFrame,
) -> DataFrame:
    """Build a one-row ``RUN_RECORD_SCHEMA`` DataFrame. Timings are averaged before rounding."""
    mean_time = (
        round(statistics.fmean(iteration_times), TIME_DECIMALS)
        if iteration_times
        else None
    )
    values = {
        **metadata,
        "num_iterations": len(iteration_times),
        "total_time_seconds": round(total_time, TIME_DECIMALS),
        "avg_iteration_time_seconds": mean_time,
        "iteration_times": [
            round(seconds, TIME_DECIMALS) for seconds in iteration_times
        ],
    }
    page = struct("node", F.round("rank", RANK_DECIMALS).alias("rank")).alias("page")
    sorted_pages = sort_array(collect_list(struct("position", page)))["page"]
    columns = {name: lit(values.get(name)) for name in RUN_RECORD_SCHEMA.names} | {
        "top_10": sorted_pages
    }
    fields = (
        columns[field.name].cast(field.dataType).alias(field.name)
        for field in RUN_RECORD_SCHEMA
    )
    return top_k(ranks, RUN_RECORD_TOP_N).agg(*fields)


def export_job(ranks: DataFrame, output_path: str) -> None:
    """Overwrite ``ranks/`` and ``top100/`` with the rows that have a node name and a finite rank.

    Stored ranks incur no new floating-point error, so they are sorted by their exact values.
    """
    valid_df = ranks.where((col("node") != "") & is_finite("rank"))
    sort_keys = [desc("rank"), asc("node")]
    write_ranks(valid_df, f"{output_path}/{RANKS_DIR}", order=sort_keys)
    write_top_ranks(valid_df, f"{output_path}/{TOP_RANKS_DIR}", order=sort_keys)


def _require_edges(
    stage_counts: Mapping[str, int], lines: DataFrame, options: RankOptions
) -> None:
    if not stage_counts["parsed_lines"]:
        sample_lines = [
            row[0] for row in lines.select(substring("value", 1, 100)).take(5)
        ]
        raise EmptyInputError(
            "triples", f"{stage_counts['total_lines']} lines, such as {sample_lines}"
        )
    if not stage_counts["wikilink_lines"]:
        predicates_df = triples.distinct_predicates(
            triples.parse_triples(lines, options.anchored)
        )
        top_predicates = dict(predicates_df.take(MAX_PREDICATES_SHOWN))
        raise EmptyInputError(
            "links", f"no triple has {options.predicate}; most have {top_predicates}"
        )
    if not stage_counts["num_links"]:
        raise EmptyInputError(
            "edges", f"all {stage_counts['wikilink_lines']} links lack a page name"
        )
