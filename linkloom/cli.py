"""Rank, sample and analyse link graphs on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkloom.errors import LinkloomError
from linkloom.functions.paths import folder_group, result_group, run_group
from linkloom.functions.ranks import DAMPING, ITERATIONS
from linkloom.functions.triples import LINK_PREDICATE, REDIRECT_PREDICATE
from linkloom.jobs import (
    changes,
    compare,
    layout,
    load,
    rank,
    report,
    resume,
    sample,
    study,
)
from linkloom.operators.edges import deduplicate_edges
from linkloom.operators.run_records import list_result_files
from linkloom.operators.sampling import SAMPLE_RATE, SHARDS
from linkloom.queries.catalog import discover_queries
from linkloom.session import build_session
from linkloom.sources.dumps import Dump, LineTable, read_named_lines, read_ordered_lines
from linkloom.sources.results import read_paths
from linkloom.sources.tables import SCHEMAS, create_empty_table, overwrite_table
from linkloom.streaming.base import FileFeed
from linkloom.streaming.changes import (
    LinkActivityJob,
    LinkUpsertJob,
    RankRefreshJob,
    TrendingTargetsJob,
)
from linkloom.streaming.dumps import EdgeExtractionJob, ShardSamplingJob
from linkloom.streaming.runs import RunSummaryJob

Arguments = argparse.Namespace

_CONFIG_RULES = {"auto": result_group, "name": run_group, "folder": folder_group}
_STREAM_FACTORIES = {
    "edges": lambda spark, args: EdgeExtractionJob(spark, args.output, args.predicate),
    "shards": lambda spark, args: ShardSamplingJob(
        spark, args.output, args.rate, args.shards
    ),
    "run-summary": lambda spark, args: RunSummaryJob(
        spark, args.output, _CONFIG_RULES[args.group_by]
    ),
    "link-upserts": lambda spark, args: LinkUpsertJob(spark, args.output),
    "link-activity": lambda spark, args: LinkActivityJob(spark, args.output),
    "trending": lambda spark, args: TrendingTargetsJob(spark, args.output),
    "rank-refresh": lambda spark, args: RankRefreshJob(
        spark, args.output, _edges(spark, args.edges)
    ),
}

log = logging.getLogger("linkloom")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"linkloom {args.command}"),
            args,
        )
    except LinkloomError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_rank(spark: SparkSession, args: Arguments) -> None:
    """Rank the pages of a triple dump; write ranks/, top100/ and metadata.json."""
    rank.rank_job(spark, _resolve_dump(args), args.output, _build_rank_options(args))


def _run_sample(spark: SparkSession, args: Arguments) -> None:
    """Sample a dump deterministically by subject and write it as text shards."""
    sample_args = args.rate, args.shards, not args.single_line, args.part_bytes
    sample.sample_job(spark, _resolve_dump(args), args.output, *sample_args)


def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Compare the run records and rankings in a results directory."""
    tables = report.report_job(
        spark, args.input, args.output, _CONFIG_RULES[args.group_by]
    )
    tables["summary_text"].sort("config").show(truncate=False)


def _run_files(spark: SparkSession, args: Arguments) -> None:
    """List run record and ranking files by configuration, without reading their contents."""
    overwrite_table(list_result_files(read_paths(spark, args.input)), args.output)


def _run_trial(spark: SparkSession, args: Arguments) -> None:
    """Sample a dump and rank its first shard."""
    study.trial_job(
        spark,
        _resolve_dump(args),
        args.output,
        _build_rank_options(args),
        args.rate,
        args.shards,
    )


def _run_study(spark: SparkSession, args: Arguments) -> None:
    """Benchmark both ranking strategies on one shard of a dump and report the results."""
    strategy_options = compare.build_strategy_options(_build_rank_options(args))
    tables = study.study_job(
        spark,
        _resolve_dump(args),
        args.output,
        strategy_options,
        args.repeats,
        args.rate,
        args.shards,
    )
    tables["summary_text"].sort("config").show(truncate=False)


def _run_compare(spark: SparkSession, args: Arguments) -> None:
    """Rank a full dump with both strategies and compare their runtime and resource usage."""
    comparison_df = compare.compare_strategies_job(
        spark, _resolve_dump(args), args.output, _build_rank_options(args)
    )
    comparison_df.drop("iteration_times").sort("strategy").show(truncate=False)


def _run_load(spark: SparkSession, args: Arguments) -> None:
    """Load a dump's link graph into edge and node tables."""
    load.edge_load_job(spark, _resolve_dump(args), args.output, args.predicate)


def _run_quarantine(spark: SparkSession, args: Arguments) -> None:
    """Quarantine dump lines that yield no link, partitioned by rejection reason."""
    load.quarantine_job(
        read_ordered_lines(spark, _resolve_dump(args)), args.output, args.predicate
    )


def _run_redirects(spark: SparkSession, args: Arguments) -> None:
    """Resolve a dump's redirect chains and write each alias with its final target."""
    load.redirect_job(spark, _resolve_dump(args), args.output, args.predicate)


def _run_sketch(spark: SparkSession, args: Arguments) -> None:
    """Upsert a sketch for each dump file and estimate the size of the full graph."""
    estimates_df = load.sketch_job(
        read_named_lines(spark, _resolve_dump(args)), args.output, args.predicate
    )
    estimates_df.where("scope = 'all'").show()


def _run_resume(spark: SparkSession, args: Arguments) -> None:
    """Rank an edge table, resuming from any iterations checkpointed in the output directory."""
    edges = _edges(spark, args.input)
    resume.resumable_rank_job(
        edges, args.output, args.iterations, args.damping, args.stop_after
    )


def _run_export(spark: SparkSession, args: Arguments) -> None:
    """Export a ranking table and its top 100 as CSV."""
    rank.export_job(_table(spark, args.input, "stored_ranks"), args.output)


def _run_encode(spark: SparkSession, args: Arguments) -> None:
    """Dictionary-encode an edge table with dense ids; write the id pairs and the dictionary."""
    layout.encode_job(_edges(spark, args.input), args.output)


def _run_vertex_cut(spark: SparkSession, args: Arguments) -> None:
    """Partition an edge table into balanced shards; the shard count must be a perfect square."""
    layout.vertex_cut_job(_edges(spark, args.input), args.output, args.shards)


def _run_merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a table of link changes into a stored link table."""
    table = changes.LinkTable(spark, args.output)
    if args.edges:
        table.start_from(_edges(spark, args.edges))
    table.merge(_table(spark, args.input, "link_changes"))


def _run_history(spark: SparkSession, args: Arguments) -> None:
    """Write the validity intervals of each link, derived from a table of link changes."""
    changes_df = _table(spark, args.input, "link_changes")
    changes.history_job(_edges(spark, args.edges), changes_df, args.output)


def _run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh a stored ranking from a table of link changes with a few warm-start iterations."""
    changes_df = _table(spark, args.input, "link_changes")
    stored_ranks = _table(spark, args.ranks, "stored_ranks")
    changes.warm_refresh_job(
        _edges(spark, args.edges), changes_df, stored_ranks, args.output
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    feed = FileFeed(args.input, args.format, args.files_per_batch, args.interval)
    _STREAM_FACTORIES[args.job](spark, args).run(feed)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query against a data directory and write the result."""
    overwrite_table(discover_queries()[args.name](spark, args.input), args.output).show(
        truncate=False
    )


def _resolve_dump(args: Arguments) -> Dump:
    return LineTable(args.input) if args.format == "parquet" else args.input


def _build_rank_options(args: Arguments) -> rank.RankOptions:
    return rank.RankOptions(
        iterations=args.iterations,
        damping=args.damping,
        predicate=args.predicate,
        anchored=args.anchored,
        copartitioned=args.strategy == "copartitioned",
        single_file=args.single_file,
    )


def _table(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[schema_name]).parquet(path)


def _edges(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return create_empty_table(spark, SCHEMAS["link_pairs"])
    return deduplicate_edges(_table(spark, path, "link_pairs"))


def _build_parser() -> argparse.ArgumentParser:
    (
        path_opts,
        dump_opts,
        parse_opts,
        iteration_opts,
        rank_opts,
        sample_opts,
        edge_opts,
        group_opts,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(8))
    path_opts.add_argument(
        "--input", required=True, help="file, folder or glob to read"
    )
    path_opts.add_argument("--output", required=True, help="folder to write")
    dump_opts.add_argument(
        "--format", choices=("text", "parquet"), default="text", help="of the dump"
    )
    parse_opts.add_argument(
        "--predicate", default=LINK_PREDICATE, help="IRI that states a link"
    )
    iteration_opts.add_argument("--iterations", type=int, default=ITERATIONS)
    iteration_opts.add_argument("--damping", type=float, default=DAMPING)
    rank_opts.add_argument(
        "--anchored", action="store_true", help="only triples that open a line"
    )
    rank_opts.add_argument(
        "--single-file", action="store_true", help="all ranks in one CSV file"
    )
    strategies = ("copartitioned", "planned")
    rank_opts.add_argument("--strategy", choices=strategies, default=strategies[0])
    sample_opts.add_argument(
        "--rate", type=float, default=SAMPLE_RATE, help="share of subjects"
    )
    sample_opts.add_argument("--shards", type=int, default=SHARDS)
    edge_opts.add_argument(
        "--edges", help="table of the links before any change; default: none"
    )
    group_opts.add_argument(
        "--group-by",
        choices=_CONFIG_RULES,
        default="auto",
        help="what names a configuration",
    )

    parser = argparse.ArgumentParser(prog="linkloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, parents=[path_opts, *parents], help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("rank", _run_rank, dump_opts, parse_opts, iteration_opts, rank_opts)
    sample_parser = add_command("sample", _run_sample, dump_opts, sample_opts)
    sample_parser.add_argument(
        "--single-line", action="store_true", help="no line continues another"
    )
    sample_parser.add_argument(
        "--part-bytes", type=int, help="write a shard as parts of about this size"
    )
    add_command("report", _run_report, group_opts)
    add_command("files", _run_files)
    add_command(
        "trial",
        _run_trial,
        dump_opts,
        parse_opts,
        iteration_opts,
        rank_opts,
        sample_opts,
    )
    add_command(
        "study",
        _run_study,
        dump_opts,
        parse_opts,
        iteration_opts,
        rank_opts,
        sample_opts,
    ).add_argument("--repeats", type=int, default=3)
    add_command(
        "compare", _run_compare, dump_opts, parse_opts, iteration_opts, rank_opts
    )
    add_command("load", _run_load, dump_opts, parse_opts)
    add_command("quarantine", _run_quarantine, dump_opts, parse_opts)
    add_command("redirects", _run_redirects, dump_opts).add_argument(
        "--predicate", default=REDIRECT_PREDICATE
    )
    add_command("sketch", _run_sketch, dump_opts, parse_opts)
    add_command("resume", _run_resume, iteration_opts).add_argument(
        "--stop-after", type=int, help="end this start after that iteration"
    )
    add_command("export", _run_export)
    add_command("encode", _run_encode)
    add_command("cut", _run_vertex_cut).add_argument("--shards", type=int, default=16)
    add_command("merge", _run_merge, edge_opts)
    add_command("history", _run_history, edge_opts)
    add_command("refresh", _run_refresh, edge_opts).add_argument(
        "--ranks", required=True, help="stored ranking"
    )
    stream_parser = add_command(
        "stream", _run_stream, parse_opts, sample_opts, edge_opts, group_opts
    )
    stream_parser.add_argument("job", choices=_STREAM_FACTORIES)
    stream_parser.add_argument(
        "--format", default="parquet", help="format of the arriving files"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    add_command("query", _run_query).add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser
