"""Append-only Parquet tables of numbered batches that stay readable if a write is interrupted.

A batch is committed once Spark writes its ``_SUCCESS`` marker, and is immutable from then on.
Partial writes are therefore invisible and replays are idempotent. Concurrent writers are not
supported.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from linkloom.plans.scratch import Metrics, run_with_metrics
from linkloom.sources.filesystem import list_child_names, is_committed
from linkloom.sources.tables import create_empty_table

BATCHES_PER_SNAPSHOT = 32


class BatchFolders:
    """A Parquet table stored as ``batch=N`` partition directories under one path."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def folder(self, number: int) -> str:
        """Return the directory of batch ``number``."""
        return f"{self._path}/batch={number}"

    def numbers(self, after: int = -1) -> list[int]:
        """Return the committed batch numbers greater than ``after``, in ascending order."""
        return [n for n in self._started() if n > after and self._is_complete(n)]

    def last_number(self) -> int:
        """Return the latest committed batch number, or -1 if there is none."""
        return next((n for n in reversed(self._started()) if self._is_complete(n)), -1)

    def write(self, number: int, rows: DataFrame) -> None:
        """Write batch ``number`` unless it is already committed."""
        if not self._is_complete(number):
            rows.write.mode("overwrite").parquet(self.folder(number))

    def write_measured(
        self,
        number: int,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        aggregates: dict[str, Column],
    ) -> Metrics:
        """Write ``transform(rows)`` and return ``aggregates`` over ``rows`` from the same pass.

        All ``rows`` are scanned once, even if the batch is already committed.
        """
        if self._is_complete(number):
            agg_columns = (
                aggregate.alias(name) for name, aggregate in aggregates.items()
            )
            return rows.agg(*agg_columns).collect()[0].asDict()
        return run_with_metrics(
            rows, lambda df: self.write(number, transform(df)), aggregates
        )[1]

    def write_counts(self, number: int, counts: Metrics) -> None:
        """Write batch ``number`` as one row with a ``bigint`` column for each of ``counts``."""
        columns = (
            lit(count).cast("bigint").alias(name) for name, count in counts.items()
        )
        self.write(number, self._spark.range(1, numPartitions=1).select(*columns))

    def read(self, batch_numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed ones by default, with a ``batch`` column."""
        batch_paths = [
            self.folder(n)
            for n in (self.numbers() if batch_numbers is None else batch_numbers)
        ]
        schema = f"{self._schema}, batch bigint"
        if not batch_paths:
            return create_empty_table(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*batch_paths)
        )

    def read_last(self) -> DataFrame:
        """Read the latest committed batch, for tables where each batch is a full snapshot."""
        latest_batch = self.last_number()
        return self.read([latest_batch] if latest_batch >= 0 else []).drop("batch")

    def _started(self) -> list[int]:
        names = list_child_names(self._spark, self._path)
        return sorted(
            int(name[len("batch=") :]) for name in names if name.startswith("batch=")
        )

    def _is_complete(self, number: int) -> bool:
        return is_committed(self._spark, self.folder(number))


class UpsertTable:
    """A merge-on-read table with the latest row per key, by the ``newest`` columns, then by batch.

    An upsert writes only its own rows. Every ``BATCHES_PER_SNAPSHOT`` batches, the updates are
    compacted into a snapshot, so a read never opens more directories than that. Older directories
    are then unused and may be expired by the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest: Sequence[str] = (),
    ):
        self._updates = BatchFolders(spark, f"{path}/updates", schema)
        self._snapshots = BatchFolders(spark, f"{path}/snapshots", schema)
        self._keys = list(keys)
        self._newest = list(newest)

    def next_number(self) -> int:
        """Return the batch number following the last committed upsert, or 0 for a new table."""
        return max(self._updates.last_number(), self._snapshots.last_number()) + 1

    def upsert(self, rows: DataFrame, number: int | None = None) -> None:
        """Upsert ``rows`` as the next batch, or as batch ``number`` unless already committed."""
        self._updates.write(self.next_number() if number is None else number, rows)
        pending_batches = self._updates.numbers(after=self._snapshots.last_number())
        if len(pending_batches) >= BATCHES_PER_SNAPSHOT:
            self._snapshots.write(pending_batches[-1], self.read())

    def read(self) -> DataFrame:
        """Return the latest row per key. Key filters are pushed down to the Parquet scans."""
        snapshot_number = self._snapshots.last_number()
        versions = self._updates.read(self._updates.numbers(after=snapshot_number))
        if snapshot_number >= 0:
            versions = versions.unionByName(self._snapshots.read([snapshot_number]))
        order_columns = [*self._newest, "batch"]
        value_columns = [
            name for name in versions.columns if name not in self._keys + order_columns
        ]
        latest_df = versions.groupBy(*self._keys).agg(
            F.max(struct(*order_columns, *value_columns)).alias("row")
        )
        return latest_df.select(*self._keys, "row.*").select(
            *versions.drop("batch").columns
        )
