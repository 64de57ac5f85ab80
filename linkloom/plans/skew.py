"""Joins for skewed data, where one key may account for a large share of all rows."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from linkloom.functions.hashing import hash_bucket
from linkloom.functions.numbers import total
from linkloom.plans.scratch import checkpoint

SALT = "_salt"
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 4096
MAX_BROADCAST_BYTES = 16 << 20

_SIGHTINGS_PER_HOT_KEY = 200


@dataclass(frozen=True)
class HotKeys:
    """A table's most frequent keys, as a mapping from key hash to number of salt buckets.

    Salting changes partitioning but not which rows match, so a join is correct for any set of hot
    keys. A key outside the top ``MAX_HOT_KEYS`` has under 0.025% of the rows. Bucket counts scale
    with each key's row count, so there are at most a few dozen buckets per partition in total.
    """

    slices: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.slices)

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], threshold: int | None = None
    ) -> Self:
        """Sample for keys that would skew a partition, or that exceed about ``threshold`` rows."""
        threshold = threshold or hot_key_threshold(
            rows.count(), _get_shuffle_partitions(rows)
        )
        fraction = min(1.0, _SIGHTINGS_PER_HOT_KEY / threshold)
        grouped_sample = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys)
        key_counts = grouped_sample.agg((F.count("*") / fraction).alias("_rows"))
        return cls.from_sizes(key_counts, keys, "_rows", threshold)

    @classmethod
    def from_sizes(
        cls,
        key_counts: DataFrame,
        keys: Sequence[str],
        size: str,
        threshold: int | None = None,
    ) -> Self:
        """Select hot keys from a table with one row per key and its count in column ``size``."""
        partitions = _get_shuffle_partitions(key_counts)
        threshold = threshold or hot_key_threshold(
            key_counts.agg(total(size)).first()[0], partitions
        )
        hot_keys = key_counts.where(col(size) > threshold).select(xxhash64(*keys), size)
        top_keys = hot_keys.orderBy(desc(size)).limit(MAX_HOT_KEYS).collect()
        skew_ratios = {
            key: min(count / threshold, partitions) for key, count in top_keys
        }
        return cls(
            {
                key: 8 << math.ceil(math.log2(ratio))
                for key, ratio in skew_ratios.items()
            }
        )

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return _is_key_hash_in(keys, self.slices) if self else lit(False)

    def split(
        self, rows: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Salt the rows of each hot key by hashing the ``by`` columns (default: all columns)."""
        salt = hash_bucket(self._slices_of(keys), *(by or rows.columns)).cast("int")
        return rows.withColumn(SALT, when(self.holds(keys), salt).otherwise(0))

    def replicate(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate hot-key rows once per salt value, to join with rows salted by ``split``."""
        max_salt = when(self.holds(keys), self._slices_of(keys) - 1).otherwise(0)
        return rows.withColumn(SALT, explode(sequence(lit(0), max_salt)))

    def join(
        self,
        skewed: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``skewed`` with ``lookup``, salting hot keys. Supports inner, left, semi and anti."""
        if not self:
            return skewed.join(lookup, list(keys), how)
        lookup = lookup.withColumns(
            {key: col(key).cast(skewed.schema[key].dataType) for key in keys}
        )
        joined = self.split(skewed, keys, by).join(
            self.replicate(lookup, keys), [*keys, SALT], how
        )
        return joined.drop(SALT)

    def _slices_of(self, keys: Sequence[str]) -> Column:
        """Return the salt bucket count for each row's key.

        Counts are powers of two, so a few set lookups cover all of them.
        """
        num_buckets = lit(1)
        for count in set(self.slices.values()):
            hashes = (
                key for key, key_buckets in self.slices.items() if key_buckets == count
            )
            num_buckets = when(_is_key_hash_in(keys, hashes), count).otherwise(
                num_buckets
            )
        return num_buckets


def lookup_join(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join a potentially ``skewed`` table with a ``lookup`` table that has few rows per key.

    ``lookup`` is checkpointed first and broadcast if its size is within ``broadcast_bytes``. If it
    is larger, or broadcasts are disabled, the hot keys of ``skewed`` are salted using the ``by``
    columns (default: all). A plain join is used if ``max_rows``, an upper bound on the row count
    of ``skewed``, is too small for skew to matter.
    """
    if _can_skip_skew_detection(max_rows):
        return skewed.join(lookup, list(keys), how)
    if lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1":
        lookup, metrics = checkpoint(
            lookup, bytes=total(sum(map(_estimate_column_bytes, lookup.schema)))
        )
        if metrics["bytes"] <= broadcast_bytes:
            return skewed.join(broadcast(lookup), list(keys), how)
    return HotKeys.find(skewed, keys).join(skewed, lookup, keys, how, by)


def explode_range(
    rows: DataFrame,
    name: str,
    length: str,
    keys: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Repeat each row ``length`` times, with a zero-based index in column ``name``.

    ``length`` is a SQL expression that must be positive. Long ranges are split into chunks, which
    are repartitioned by ``keys`` and chunk start before being exploded. The shuffle is skipped if
    ``max_rows``, an upper bound on the output row count, is too small for skew to matter.
    """
    chunks = rows.withColumn("_last", expr(f"bigint({length}) - 1"))
    chunks = chunks.selectExpr(
        "*", f"explode(sequence(0L, _last, {HOT_KEY_ROWS}L)) AS _first"
    )
    if not _can_skip_skew_detection(max_rows):
        chunks = chunks.repartition(*keys, "_first")
    index_expr = f"explode(sequence(_first, least(_first + {HOT_KEY_ROWS - 1}, _last))) AS {name}"
    return chunks.selectExpr(*rows.columns, index_expr)


def hot_key_threshold(rows: int, partitions: int) -> int:
    """Return the row count above which a single key noticeably slows down its task."""
    return max(HOT_KEY_ROWS, rows // (2 * partitions))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _is_key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    return expr(f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, hashes))})")


def _can_skip_skew_detection(max_rows: int | None) -> bool:
    """Return whether processing all rows in one task would be faster than detecting hot keys."""
    return max_rows is not None and max_rows <= 5 * HOT_KEY_ROWS


def _estimate_column_bytes(column: StructField) -> Column:
    if isinstance(column.dataType, StringType | BinaryType):
        payload_bytes = octet_length(column.name)
    elif isinstance(column.dataType, AtomicType):
        payload_bytes = lit(0)
    else:
        payload_bytes = octet_length(to_json(column.name))
    return coalesce(payload_bytes.cast("bigint"), lit(0)) + 8
