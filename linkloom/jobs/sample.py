"""Sampling job: sample an ordered dump into text shards, keeping each subject's lines together."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, octet_length

from linkloom.functions.numbers import total
from linkloom.operators.sampling import (
    SAMPLE_RATE,
    SHARDS,
    is_sampled,
    sample_lines,
    compute_shard_sizes,
)
from linkloom.operators.subjects import prefilter_records
from linkloom.plans.parallel import run_concurrently
from linkloom.plans.scratch import materialize, run_with_metrics
from linkloom.sources.dumps import Dump, LineTable, read_ordered_lines, write_shards

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SampleResult:
    """The written lines (``file, pos, shard, value``) and sampling statistics."""

    lines: DataFrame
    total_lines: int
    sampled_subjects: int
    shard_lines: dict[int, int]

    @property
    def subjects_per_100_lines(self) -> float | None:
        """Sampled subjects per 100 input lines, including comments; None for empty input."""
        return (
            100 * self.sampled_subjects / self.total_lines if self.total_lines else None
        )


def sample_job(
    spark: SparkSession,
    dump: Dump,
    output_path: str,
    rate: float = SAMPLE_RATE,
    shards: int = SHARDS,
    multiline: bool = True,
    part_bytes: int | None = None,
) -> SampleResult:
    """Sample ``dump`` and overwrite ``output_path`` with the resulting shards.

    The dump is scanned once; subsequent storage and shuffle costs scale with the sample size.
    Each shard is one file or, if ``part_bytes`` is set, ordered part files of about that size. See
    ``sampling.sample_lines`` for ``multiline``.
    """
    scan_observation = Observation()

    def prefilter(
        lines: DataFrame, group_cols: Sequence[str], position_col: str
    ) -> DataFrame:
        observed = lines.observe(scan_observation, count("*").alias("lines"))
        return prefilter_records(
            observed, group_cols, position_col, partial(is_sampled, rate=rate)
        )

    # Prefiltering a table at a 100% sample rate would only copy it.
    skip_prefilter = rate == 1 and isinstance(dump, LineTable)
    lines = read_ordered_lines(spark, dump, thin=None if skip_prefilter else prefilter)
    size_metric = {"bytes": total(octet_length("value") + 1)}
    records, metrics = run_with_metrics(
        sample_lines(lines, rate, shards, multiline), materialize, size_metric
    )
    num_parts = metrics["bytes"] // part_bytes + 1 if part_bytes else None
    shard_sizes, _ = run_concurrently(
        spark,
        lambda: sorted(compute_shard_sizes(records, shards).collect()),
        lambda: write_shards(records, output_path, shards, num_parts),
    )
    sample = SampleResult(
        records.select("file", "pos", "shard", "value"),
        lines.count() if skip_prefilter else scan_observation.get["lines"],
        sum(size.subjects for size in shard_sizes),
        {size.shard: size.lines for size in shard_sizes},
    )
    log.info(
        "%d lines, %d sampled subjects (%s per 100 lines); lines per shard: %s",
        sample.total_lines,
        sample.sampled_subjects,
        sample.subjects_per_100_lines,
        sample.shard_lines,
    )
    return sample
