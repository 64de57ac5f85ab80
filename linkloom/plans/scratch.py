"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import os
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkloom.errors import MissingCheckpointDirError
from linkloom.sources.filesystem import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_SCRATCH_ENV_VAR = "LINKLOOM_SCRATCH"

# This codec compresses names and text lines much better than Parquet's default.
SCRATCH_CODEC = "zstd"

Metrics = dict[str, Any]

# Scratch folders created by the step that ``RollingCheckpoint.advance`` is running in this thread.
_step_folders: ContextVar[list["ScratchFolder"]] = ContextVar("step_folders")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which ``checkpoint()`` then uses as well.

    Only a session on a single machine may name one by ``LINKLOOM_SCRATCH`` instead.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not root and context.master.startswith("local"):
        root = os.environ.get(LOCAL_SCRATCH_ENV_VAR)
    if not root:
        raise MissingCheckpointDirError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            f" (on a single machine, the environment variable {LOCAL_SCRATCH_ENV_VAR} will do)"
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


class ScratchFolder:
    """A uniquely named temporary directory, deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.path = (
            f"{get_checkpoint_root(spark)}/linkloom-{purpose}-{uuid.uuid4().hex}"
        )
        self._filesystem, self._location = resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)
        _step_folders.get([]).append(self)

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path for temporary output that is deleted on application exit."""
    return f"{ScratchFolder(spark, purpose).path}/{purpose}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``reader`` if given."""
    reader = reader or rows.sparkSession
    path = scratch_path(reader, "table")
    rows.write.parquet(path, compression=SCRATCH_CODEC)
    return reader.read.schema(rows.schema).parquet(path)


def get_positional_column_names(rows: DataFrame) -> list[str]:
    """Return unique column names that are safe to write even if a join left duplicate names."""
    return [f"c{index}" for index in range(len(rows.columns))]


class RollingCheckpoint:
    """A chain of scratch tables, each derived from the previous one. Only the latest is kept."""

    def __init__(self):
        self._folder: ScratchFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the table returned by the previous call."""
        spark, previous = rows.sparkSession, self._folder
        self._folder = ScratchFolder(spark, "stage")
        path = f"{self._folder.path}/table"
        table = rows.toDF(*get_positional_column_names(rows))
        table.write.parquet(path)
        if previous:
            previous.discard()
        return spark.read.schema(table.schema).parquet(path).toDF(*rows.columns)

    def advance(self, step: Callable[..., DataFrame], *args: Any) -> DataFrame:
        """Run ``step``, ``store`` its result and delete the scratch tables that it created."""
        token = _step_folders.set(folders := [])
        try:
            rows = step(*args)
        finally:
            _step_folders.reset(token)
        materialized = self.store(rows)
        for folder in folders:
            folder.discard()
        return materialized


def checkpoint(rows: DataFrame, /, **aggregates: Column) -> tuple[DataFrame, Metrics]:
    """Truncate lineage with a reliable checkpoint, computing ``aggregates`` in the same pass."""
    get_checkpoint_root(rows.sparkSession)
    return run_with_metrics(rows, lambda df: df.checkpoint(), aggregates)


def ensure_checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for cheap reuse, unless the logical plan is already a leaf node."""
    if rows._jdf.queryExecution().logical().children().isEmpty():
        return rows
    return checkpoint(rows)[0]


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with the same partitioning on every read, without materializing them.

    Spark otherwise recomputes file splits for each query, based on the cores available at the
    time. Lineage is preserved, so a lost task is simply rerun.
    """
    spark = rows.sparkSession
    pinned_jdf = spark._jsparkSession.createDataFrame(
        rows._jdf.rdd(), rows._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], Any], aggregates: dict[str, Column]
) -> tuple[Any, Metrics]:
    """Run ``action`` on ``rows``; return its result and ``aggregates`` observed in the same pass."""
    if not aggregates:
        return action(rows), {}
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    result = action(rows.observe(observation, *metric_exprs))
    return result, observation.get
