"""Jobs that load a dump into tables so that downstream jobs do not have to reparse it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnull

from linkloom.errors import LinkloomError
from linkloom.functions.triples import LINK_PREDICATE, REDIRECT_PREDICATE
from linkloom.operators import sketches, triples
from linkloom.operators.edges import compute_node_degrees
from linkloom.operators.redirects import resolve_redirects
from linkloom.plans.scratch import run_with_metrics
from linkloom.sources.batches import UpsertTable
from linkloom.sources.dumps import Dump, read_lines
from linkloom.sources.tables import overwrite_table

log = logging.getLogger(__name__)


def edge_load_job(
    spark: SparkSession, dump: Dump, output_path: str, predicate: str = LINK_PREDICATE
) -> tuple[DataFrame, dict[str, int]]:
    """Overwrite ``edges/`` and ``nodes/``; return the edges and the line count after each stage."""

    def write_edges(line_counts_df: DataFrame) -> DataFrame:
        return overwrite_table(
            triples.tallied_edges(line_counts_df), f"{output_path}/edges"
        )

    line_counts_df = triples.tally_lines(read_lines(spark, dump), predicate)
    edges, stage_counts = run_with_metrics(
        line_counts_df, write_edges, triples.stage_count_aggregates()
    )
    overwrite_table(compute_node_degrees(edges), f"{output_path}/nodes")
    log.info("loaded %s: %s", dump, stage_counts)
    return edges, stage_counts


def redirect_job(
    spark: SparkSession,
    dump: Dump,
    output_path: str,
    predicate: str = REDIRECT_PREDICATE,
) -> DataFrame:
    """Overwrite ``output_path`` with the dump's resolved redirects (``alias, target, hops``)."""
    redirects = triples.extract_links(read_lines(spark, dump), predicate)
    return overwrite_table(resolve_redirects(redirects), output_path)


def quarantine_job(
    lines: DataFrame, output_path: str, predicate: str = LINK_PREDICATE
) -> DataFrame:
    """Overwrite ``output_path`` with the lines that yield no link, partitioned by ``reason``.

    Fails if the valid and rejected counts do not reconcile with an independent input count.
    """

    def write_rejected(classified_df: DataFrame) -> DataFrame:
        return overwrite_table(
            classified_df.dropna(subset="reason"), output_path, "reason"
        )

    classified_df = triples.explain_lines(lines, predicate)
    rejected_df, metrics = run_with_metrics(
        classified_df, write_rejected, {"kept": count_if(isnull("reason"))}
    )
    valid_count = metrics["kept"]
    rejected_count = rejected_df.count()
    input_count = lines.count()
    if valid_count + rejected_count != input_count:
        raise LinkloomError(
            f"{valid_count} kept and {rejected_count} rejected lines do not add up to {input_count}"
        )
    log.info(
        "%d of %d lines are in quarantine under %s",
        rejected_count,
        input_count,
        output_path,
    )
    return rejected_df


def sketch_job(
    lines: DataFrame, table_path: str, predicate: str = LINK_PREDICATE
) -> DataFrame:
    """Upsert a sketch per file in ``lines`` and estimate the graph size from all stored sketches.

    Pass only new or changed files, each in full; other files are not rescanned.
    """
    table = UpsertTable(
        lines.sparkSession, table_path, sketches.FILE_SKETCH_SCHEMA, ["file"]
    )
    table.upsert(sketches.sketch_files(lines, predicate))
    return sketches.estimate_graph_counts(table.read())
