"""Shuffle billions of small records as compressed arrays instead of one row per record.

A parcel is a Spark row that batches all records from one sender to one receiver. ``groupBy``
gathers the parcels for each receiver. Shuffles on a 64-bit key use enough stages to limit fan-in
and fan-out to ``MAX_FAN``. This keeps parcels large at any corpus size, and hot keys shared by all
senders are partially aggregated at each stage.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.llm.arrays import run_offsets
from linkloom.llm.text import ByteStringArray

MAX_FAN = 4096

PARCEL = "receiver long, sender long, topic long, records binary, text binary"

# Enough candidates that each partition almost certainly gets a key; any without one stays empty.
_CANDIDATES_PER_KEY = 32


@dataclass(frozen=True)
class ShuffleStage:
    """A shuffle stage with one receiver per combination of key range and sender group.

    Receivers are numbered by range, then by group. The final stage has a single group, so all
    records with the same key reach the same receiver.
    """

    ranges: int
    groups: int

    def receivers(self, sender: int, keys: np.ndarray) -> np.ndarray:
        """Map a sender's uniformly distributed keys to receiver IDs, preserving key order."""
        key_range = ((keys >> 32) * self.ranges >> 32).astype(np.int64)
        return key_range * self.groups + sender % self.groups


def plan_shuffle_stages(num_senders: int) -> list[ShuffleStage]:
    """Plan the fewest stages that co-locate equal keys, with about ``num_senders`` receivers each."""
    num_stages = next(n for n in count(1) if MAX_FAN**n >= num_senders)
    fan_out = next(n for n in count(1) if n**num_stages >= num_senders)
    return [
        ShuffleStage(fan_out**stage, fan_out ** (num_stages - stage))
        for stage in range(1, num_stages + 1)
    ]


def build_records(kind: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array of dtype ``kind``; the first of ``fields`` sets its length."""
    records = np.empty(len(next(iter(fields.values()))), kind)
    for name in kind.names:
        records[name] = fields[name]
    return records


def pack(
    sender: int,
    receivers: np.ndarray,
    records: np.ndarray,
    texts: ByteStringArray | None = None,
    topic: int = 0,
) -> pa.RecordBatch:
    """Compress records and any texts into one parcel per receiver. ``receivers`` must be sorted."""
    if (receivers[1:] < receivers[:-1]).any():
        raise ValueError("records must be sorted by their receiver")
    compress = zstandard.ZstdCompressor(level=1).compress
    runs = run_offsets(receivers)
    # Transpose into byte planes to improve compression, since most byte positions barely vary.
    record_bytes = records.view(np.uint8).reshape(len(records), records.itemsize)
    record_payloads = [
        compress(np.ascontiguousarray(record_bytes[start:end].T))
        for start, end in pairwise(runs)
    ]
    text_payloads = [None] * len(record_payloads)
    if texts is not None:
        text_payloads = [
            compress(texts.data[start:end])
            for start, end in pairwise(texts.offsets[runs])
        ]
    return pa.record_batch(
        {
            "receiver": receivers[runs[:-1]],
            "sender": np.full(len(record_payloads), sender),
            "topic": np.full(len(record_payloads), topic),
            "records": pa.array(record_payloads, pa.binary()),
            "text": pa.array(text_payloads, pa.binary()),
        }
    )


class Inbox:
    """The parcels for one receiver, read in sender order."""

    def __init__(self, parcels: pa.Table):
        self.address: int = parcels["receiver"][0].as_py()
        self._parcels = parcels

    def on(self, topic: int) -> pa.Table:
        """Return the parcels for ``topic``, sorted by sender."""
        return self._parcels.filter(pc.equal(self._parcels["topic"], topic)).sort_by(
            "sender"
        )

    def records(self, kind: np.dtype, topic: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the decoded records for ``topic`` and the sender ID of each."""
        parcels = self.on(topic)
        chunks = [
            chunk.reshape(kind.itemsize, -1).T.copy()
            for chunk in _decompress_payloads(parcels["records"])
        ]
        record_bytes = np.concatenate([np.empty((0, kind.itemsize), np.uint8), *chunks])
        sizes = np.array([len(chunk) for chunk in chunks], np.int64)
        return record_bytes.ravel().view(kind), np.repeat(
            parcels["sender"].to_numpy(), sizes
        )

    def text(self, topic: int = 0) -> np.ndarray:
        """Return the concatenated text bytes for ``topic``, in record order."""
        return np.concatenate(
            [np.empty(0, np.uint8), *_decompress_payloads(self.on(topic)["text"])]
        )


InboxHandler = Callable[[Inbox], Iterable[pa.RecordBatch]]


def shuffle_and_process(
    parcels: DataFrame,
    handler: InboxHandler,
    tasks: int,
    output_schema: str | StructType = PARCEL,
) -> DataFrame:
    """Shuffle parcels by receiver and return the rows that ``handler`` produces for each.

    Receivers are few and evenly loaded, so they are assigned round-robin to ``tasks`` partitions.
    Hash partitioning would cause skew, giving some tasks several times the average load.
    """
    assigned = parcels.selectExpr("*", f"int(receiver % {tasks}) AS task")
    return process_inboxes(
        assigned.repartitionById(tasks, "task"), handler, output_schema
    )


def process_inboxes(
    parcels: DataFrame, handler: InboxHandler, output_schema: str | StructType
) -> DataFrame:
    """Apply ``handler`` to each receiver's parcels, given input partitioned by ``task``."""

    def apply_handler(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from handler(Inbox(pa.Table.from_batches(list(batches))))

    return parcels.groupBy("task", "receiver").applyInArrow(
        apply_handler, output_schema
    )


def find_partition_keys(spark: SparkSession, tasks: int) -> list[int]:
    """Find a key for each of ``tasks`` hash partitions, so that hashing can emulate round-robin."""
    candidates = spark.range(_CANDIDATES_PER_KEY * tasks, numPartitions=1)
    partitions = candidates.selectExpr(
        "id", f"pmod(hash(id), {tasks}) AS task"
    ).groupBy("task")
    return sorted(key for _, key in partitions.min("id").collect())


def _decompress_payloads(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (
        np.frombuffer(decompress(payload), np.uint8) for payload in column.to_pylist()
    )
