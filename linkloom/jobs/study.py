"""Jobs that chain sampling, ranking and reporting through intermediate files."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.functions import when

from linkloom.errors import EmptyInputError
from linkloom.functions.paths import folder_group, run_folder
from linkloom.jobs.rank import RankOptions, rank_job
from linkloom.jobs.report import Tables, report_job
from linkloom.jobs.sample import sample_job
from linkloom.operators.sampling import SAMPLE_RATE, SHARDS
from linkloom.sources.dumps import Dump, list_shard_folders

log = logging.getLogger(__name__)


def trial_job(
    spark: SparkSession,
    dump: Dump,
    output_path: str,
    options: RankOptions = RankOptions(),
    rate: float = SAMPLE_RATE,
    shards: int = SHARDS,
    shard: int = 0,
) -> Row:
    """Run a cheap trial: sample to ``shards/``, rank one shard and return the run record."""
    shard_path = _sample_one_shard(spark, dump, output_path, rate, shards, shard)
    return rank_job(spark, shard_path, output_path, options)


def study_job(
    spark: SparkSession,
    dump: Dump,
    output_path: str,
    setups: Mapping[str, RankOptions],
    repeats: int = 3,
    rate: float = SAMPLE_RATE,
    shards: int = SHARDS,
    shard: int = 0,
) -> Tables:
    """Rank one shard ``repeats`` times with each of ``setups``, then write a comparison report.

    Runs are written to ``runs/SETUP/run_N`` and the report to ``report/``. Setups run sequentially
    in round-robin order to avoid cluster warm-up bias. The report excludes setups that produce no
    edges and stale output from earlier studies under ``runs/``.
    """
    shard_path = _sample_one_shard(spark, dump, output_path, rate, shards, shard)
    active_setups, completed_runs = dict(setups), []
    for run in range(1, repeats + 1):
        for name, options in list(active_setups.items()):
            try:
                rank_job(
                    spark, shard_path, f"{output_path}/runs/{name}/run_{run}", options
                )
                completed_runs.append(f"{name}/run_{run}")
            except EmptyInputError as exc:
                del active_setups[name]
                if not active_setups:
                    raise
                log.warning("%s is left out: %s", name, exc)

    def get_setup_name(path: Column) -> Column:
        return when(run_folder(path).isin(completed_runs), folder_group(path))

    return report_job(
        spark, f"{output_path}/runs", f"{output_path}/report", get_setup_name
    )


def _sample_one_shard(
    spark: SparkSession,
    dump: Dump,
    output_path: str,
    rate: float,
    shards: int,
    shard: int,
) -> str:
    sample = sample_job(spark, dump, f"{output_path}/shards", rate, shards)
    if not sample.shard_lines.get(shard):
        raise EmptyInputError("lines", f"shard {shard} of the sample is empty")
    return list_shard_folders(spark, f"{output_path}/shards")[shard]
