"""Stage count and shuffle write metrics for a block of Spark jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    """Resources used by a set of jobs. Fields are None if any job's metrics are unavailable."""

    stages: int | None = None
    shuffled_bytes: int | None = None


@contextmanager
def metered(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Measure the jobs started in the ``with`` block. The yielded usage is populated on exit."""
    context = spark.sparkContext
    tag = f"linkloom-{uuid.uuid4().hex}"
    usage = ResourceUsage()
    context.addJobTag(tag)
    try:
        # Sentinel job: Spark evicts the oldest jobs first, so if it is retained, later ones are too.
        spark.range(1).collect()
        sentinel_job_ids = _get_job_ids_for_tag(spark, tag)
        yield usage
    finally:
        context.removeJobTag(tag)
    job_ids = _get_job_ids_for_tag(spark, tag)
    if not sentinel_job_ids or not sentinel_job_ids <= job_ids:
        return
    with suppress(Py4JError, PySparkException):
        tracker = context.statusTracker()
        store = context._jsc.sc().statusStore()
        bytes_by_stage = {}
        for job_id in job_ids:
            stage_ids = set(tracker.getJobInfo(job_id).stageIds)
            # Skipped stages are evicted first regardless of age; only executed stages are required.
            for stage_id in filter(tracker.getStageInfo, stage_ids):
                if (stage := store.lastStageAttempt(stage_id)).numCompleteTasks():
                    bytes_by_stage[stage_id] = stage.shuffleWriteBytes()
            if (
                len(stage_ids & bytes_by_stage.keys())
                < store.job(job_id).numCompletedStages()
            ):
                return
        usage.stages, usage.shuffled_bytes = len(bytes_by_stage), sum(
            bytes_by_stage.values()
        )


def _get_job_ids_for_tag(spark: SparkSession, tag: str) -> set[int]:
    context = spark.sparkContext._jsc.sc()
    with suppress(Py4JError):
        context.listenerBus().waitUntilEmpty()
        return set(context.statusTracker().getJobIdsForTag(tag))
    return set()
