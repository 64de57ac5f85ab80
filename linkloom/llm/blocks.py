"""Equal-sized document blocks for operators that compare every text against the whole corpus.

These operators run in several passes. In each pass, a block aggregates its own texts and sends the
results as parcels; the replies are available in the next pass. A corpus position is just a block
and an offset, which avoids joining on document ids that may be null, duplicated or skewed.
Blocks and replies are stored as tables in the shared checkpoint folder and survive executor loss.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from linkloom.llm.arrays import (
    balanced_ranges,
    sequence_ids,
    run_offsets,
    segmented_sum,
)
from linkloom.llm.parcels import (
    PARCEL,
    InboxHandler,
    ShuffleStage,
    Inbox,
    process_inboxes,
    pack,
    find_partition_keys,
    plan_shuffle_stages,
    shuffle_and_process,
    build_records,
)
from linkloom.llm.text import ByteStringArray
from linkloom.plans.scratch import ScratchFolder, checkpoint, run_with_metrics
from linkloom.session import bind_to_session, create_isolated_session

BLOCK_BYTES = 4 << 20
MAX_BLOCKS_PER_TASK = 256

_ROWS_TOPIC = -1
_COUNTS_TOPIC = 0
_TOTALS_TOPIC = 1
_REQUESTS_TOPIC = 2
_BLOCK = "number long, records binary"
_COUNT = np.dtype([("key", np.uint64), ("count", np.int64)])
_TOTAL = np.dtype([("total", np.int64), ("leads", bool)])
# The sender that requested a key from a relay, and the key's delta-encoded index.
_REQUEST = np.dtype([("sender", np.int64), ("step", np.int32)])

_PASS_SETTINGS = {
    # Every pass materializes a table, after which its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Parcels are few, large and already compressed; small row groups limit reader memory usage.
_PARCEL_FILES = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


class Block:
    """A batch of complete documents and the replies it received in earlier passes."""

    def __init__(self, inbox: Inbox, text_column: int):
        self.inbox, self.address = inbox, inbox.address
        stream = inbox.on(_ROWS_TOPIC)["records"][0].as_buffer()
        self.rows = pa.ipc.open_stream(stream).read_next_batch()
        self.text_column: pa.Array = self.rows[text_column]

    @cached_property
    def texts(self) -> ByteStringArray:
        """The text of each document."""
        return ByteStringArray.of(self.text_column)

    @cached_property
    def tags(self) -> np.ndarray:
        """The value of the corpus's ``tag`` for each document."""
        return self.rows.columns[-1].to_numpy(zero_copy_only=False)

    def totals(self, topic: int) -> np.ndarray:
        """Return the ``Corpus.tally`` result for each key that this block contributed.

        ``total`` is the corpus-wide sum. ``leads`` is true in exactly one block per key.
        """
        return self.inbox.records(_TOTAL, topic)[0]


class Corpus:
    """The rows of ``docs`` stored as blocks, with a non-null ``tag`` value for each row."""

    def __init__(self, docs: DataFrame, text: str, tag: Column):
        self._owner = docs.sparkSession
        self._schema = docs.schema
        self._text_column = [name.lower() for name in docs.columns].index(text.lower())
        self._spark = create_isolated_session(self._owner, _PASS_SETTINGS)
        self._replies: list[DataFrame] = []
        self._in_transit: list[ScratchFolder] = []
        self._folder = ScratchFolder(self._owner, "corpus")
        rows = docs.select("*", tag).toDF(
            *(f"c{n}" for n in range(len(docs.columns) + 1))
        )
        split_fn = partial(_split_into_blocks, self._text_column, BLOCK_BYTES)
        blocks = rows.mapInArrow(split_fn, _BLOCK).withColumn(
            "split", spark_partition_id()
        )
        aggs = {"blocks": F.count("*"), "last": F.max("number")}
        self._blocks, metrics = run_with_metrics(
            blocks, partial(self._store, folder=self._folder), aggs
        )
        num_receivers = max(
            metrics["blocks"], self._owner.sparkContext.defaultParallelism
        )
        num_partitions = int(self._owner.conf.get("spark.sql.shuffle.partitions"))
        self._tasks = max(
            min(num_partitions, num_receivers), num_receivers // MAX_BLOCKS_PER_TASK
        )
        self.hops = plan_shuffle_stages(num_receivers)
        # Addresses are partitioned by modulo. A stride that is not coprime with the moduli would
        # cluster the first blocks of all splits, causing skew when a few splits are much longer.
        strides = count((metrics["last"] or 0) + 1)
        moduli = self._tasks * self.hops[0].groups
        self._stride = next(
            stride for stride in strides if math.gcd(stride, moduli) == 1
        )

    def send(self, emit: Callable[[Block], Iterable[pa.RecordBatch]]) -> DataFrame:
        """Apply ``emit`` to every block and return the resulting parcels."""
        return self._each_block(self._spark, emit, PARCEL)

    def exchange(self, parcels: DataFrame, handle: InboxHandler) -> DataFrame:
        """Shuffle ``parcels`` by receiver; return the parcels ``handle`` emits for each inbox."""
        return shuffle_and_process(parcels, handle, self._tasks)

    def hold(self, parcels: DataFrame) -> DataFrame:
        """Materialize intermediate parcels that are read twice, until the next ``deliver`` call."""
        self._in_transit.append(ScratchFolder(self._owner, "parcels"))
        return self._spark.read.schema(PARCEL).parquet(
            self._store(parcels, self._in_transit[-1])
        )

    def deliver(self, replies: DataFrame) -> int:
        """Store replies for the blocks and return the topic that later passes read them from."""
        self._replies.append(self._keep(replies, topic=len(self._replies)))
        while self._in_transit:
            self._in_transit.pop().discard()
        return len(self._replies) - 1

    def tally(self, count_fn: Callable[[Block], tuple[np.ndarray, np.ndarray]]) -> int:
        """Sum counts by key across the corpus and return the topic to pass to ``Block.totals``.

        ``count_fn`` returns a block's distinct 64-bit hashes in ascending order, and an integer
        for each.
        """
        hop = self.hops[0]
        count_parcels = self.send(
            lambda block: [_pack_counts(hop, block.address, *count_fn(block))]
        )
        return self.deliver(self._totals(count_parcels, self.hops[1:]))

    def rewrite(
        self, compute_fn: Callable[[Block], Sequence], fields_ddl: str
    ) -> DataFrame:
        """Return the documents with the ``fields_ddl`` columns added or replaced by ``compute_fn``."""
        outputs = list(enumerate(self._schema))
        for source_idx, field in enumerate(
            StructType.fromDDL(fields_ddl), len(self._schema)
        ):
            matches = [
                n
                for n, (_, existing) in enumerate(outputs)
                if _same_name(existing, field)
            ]
            for output_idx in matches:
                outputs[output_idx] = source_idx, field
            outputs += [] if matches else [(source_idx, field)]
        positional_fields = [
            StructField(f"c{n}", field.dataType) for n, (_, field) in enumerate(outputs)
        ]
        arrow_types = [to_arrow_type(field.dataType) for field in positional_fields]

        def rewrite_block(block: Block) -> Iterator[pa.RecordBatch]:
            columns = [*block.rows.columns[:-1], *map(pa.array, compute_fn(block))]
            selected = [
                columns[idx].cast(dtype)
                for (idx, _), dtype in zip(outputs, arrow_types)
            ]
            yield pa.record_batch(selected, [field.name for field in positional_fields])

        rows = self._each_block(
            self._owner, rewrite_block, StructType(positional_fields)
        )
        return rows.toDF(*(field.name for _, field in outputs))

    def _totals(
        self, count_parcels: DataFrame, hops: Sequence[ShuffleStage]
    ) -> DataFrame:
        """Aggregate counts through ``hops`` and route the totals back along the same path."""
        if not hops:
            return self.exchange(count_parcels, _reply_with_totals)
        relayed = self.hold(
            self.exchange(count_parcels, partial(_forward_counts, hops[0]))
        )
        is_request = col("topic") == _REQUESTS_TOPIC
        totals = self.hold(self._totals(relayed.where(~is_request), hops[1:]))
        return self.exchange(relayed.where(is_request).union(totals), _relay_totals)

    def _store(self, rows: DataFrame, folder: ScratchFolder | None = None) -> str:
        folder = folder or ScratchFolder(self._owner, "corpus")
        path = f"{folder.path}/table"
        rows.write.options(**_PARCEL_FILES).parquet(path)
        return path

    def _keep(self, replies: DataFrame, topic: int) -> DataFrame:
        stored = self._spark.read.schema(PARCEL).parquet(self._store(replies))
        return stored.withColumn("topic", lit(topic))

    def _block_parcels(self, spark: SparkSession) -> DataFrame:
        stored = spark.read.schema(f"{_BLOCK}, split int").parquet(self._blocks)
        address = f"split * {self._stride}L + number AS receiver"
        return stored.selectExpr(
            address,
            "0L AS sender",
            f"{_ROWS_TOPIC}L AS topic",
            "records",
            "binary(null) AS text",
        )

    def _with_replies(
        self, spark: SparkSession, handle: InboxHandler, returns: str | StructType
    ) -> DataFrame:
        parcels = reduce(DataFrame.union, self._replies, self._block_parcels(spark))
        return shuffle_and_process(parcels, handle, self._tasks, returns)

    def _each_block(
        self,
        spark: SparkSession,
        emit: Callable[[Block], Iterable[pa.RecordBatch]],
        returns: str | StructType,
    ) -> DataFrame:
        text_column = self._text_column

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from emit(
                        Block(Inbox(pa.table(batch.slice(row, 1))), text_column)
                    )

        if not self._replies:
            return self._block_parcels(spark).mapInArrow(process_partition, returns)
        return self._with_replies(
            spark, lambda inbox: emit(Block(inbox, text_column)), returns
        )


class PartitionedCorpus(Corpus):
    """A corpus optimized for many passes: each block and reply is shuffled only once.

    Blocks and replies are checkpointed with the same hash partitioning, which their union
    preserves. The first ``deliver`` call relocates the blocks, so it must consume all parcels
    sent before it.
    """

    def __init__(self, docs: DataFrame, text: str, tag: Column):
        super().__init__(docs, text, tag)
        # Checkpointing an adaptive (AQE) plan loses its output partitioning.
        self._spark.conf.set("spark.sql.adaptive.enabled", "false")
        keys = find_partition_keys(self._spark, self._tasks)
        self._task = expr(f"array({', '.join(map(str, keys))})[receiver % {len(keys)}]")

    def _keep(self, replies: DataFrame, topic: int) -> DataFrame:
        replies = replies.withColumn("topic", lit(topic).cast("long"))
        if self._replies:
            return checkpoint(self._dealt(replies))[0]
        # Checkpoints are streamed 100 rows at a time; sorting spreads out the large rows.
        partitioned = self._dealt(replies.union(self._block_parcels(self._spark)))
        checkpointed, _ = checkpoint(partitioned.sortWithinPartitions("receiver"))
        self._folder.discard()
        return checkpointed

    def _dealt(self, parcels: DataFrame) -> DataFrame:
        keyed = parcels.withColumn("task", self._task.cast("long"))
        return keyed.repartition(self._tasks, "task")

    def _with_replies(
        self, spark: SparkSession, handle: InboxHandler, returns: str | StructType
    ) -> DataFrame:
        return process_inboxes(
            bind_to_session(reduce(DataFrame.union, self._replies), spark),
            handle,
            returns,
        )


def _same_name(one: StructField, other: StructField) -> bool:
    return one.name.lower() == other.name.lower()


def _split_into_blocks(
    text_column: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    block_numbers = count()
    for batch in batches:
        for start, end in balanced_ranges(
            ByteStringArray.of(batch[text_column]).offsets, block_bytes
        ):
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, batch.schema, options=options) as writer:
                writer.write_batch(batch[start:end])
            serialized = stream.getvalue().to_pybytes()
            yield pa.record_batch(
                {"number": [next(block_numbers)], "records": [serialized]}
            )


def _pack_counts(
    hop: ShuffleStage, sender: int, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    records = build_records(_COUNT, key=keys, count=counts)
    return pack(sender, hop.receivers(sender, keys), records, topic=_COUNTS_TOPIC)


def _pack_totals(
    sender: int, totals: np.ndarray, requesters: np.ndarray, key_indices: np.ndarray
) -> pa.RecordBatch:
    """Pack the total for each requested key. Only a key's last requester can have ``leads`` set."""
    last_request_indices = np.zeros(len(totals), np.int64)
    np.maximum.at(last_request_indices, key_indices, np.arange(len(key_indices)))
    replies = build_records(_TOTAL, total=totals["total"][key_indices], leads=False)
    replies["leads"][last_request_indices] = totals["leads"]
    return pack(sender, requesters, replies, topic=_TOTALS_TOPIC)


def _sum_by_key(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, their sums, and each record's key index."""
    order = np.argsort(counts["key"])
    keys = counts["key"][order]
    key_indices = np.empty(len(counts), np.int64)
    offsets = run_offsets(keys)
    key_indices[order] = sequence_ids(offsets)
    return (
        keys[offsets[:-1]],
        segmented_sum(counts["count"][order], offsets),
        key_indices,
    )


def _forward_counts(hop: ShuffleStage, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Forward partial sums to the next stage and record each key's requesters for the reply.

    Each sender's keys are ascending, so a delta-encoded request takes one or two bytes instead of
    the eight needed for its key.
    """
    counts, requesters = inbox.records(_COUNT, _COUNTS_TOPIC)
    keys, subtotals, key_indices = _sum_by_key(counts)
    yield _pack_counts(hop, inbox.address, keys, subtotals)
    requests = build_records(
        _REQUEST, sender=requesters, step=np.diff(key_indices, prepend=0)
    )
    yield pack(
        inbox.address,
        np.full_like(requesters, inbox.address),
        requests,
        topic=_REQUESTS_TOPIC,
    )


def _reply_with_totals(inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Send each requester its totals from the final stage, where a key's counts are co-located."""
    counts, requesters = inbox.records(_COUNT, _COUNTS_TOPIC)
    _, totals, key_indices = _sum_by_key(counts)
    yield _pack_totals(
        inbox.address,
        build_records(_TOTAL, total=totals, leads=True),
        requesters,
        key_indices,
    )


def _relay_totals(inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Reply to a relay's recorded requests with the totals received from the next stage."""
    requests, _ = inbox.records(_REQUEST, _REQUESTS_TOPIC)
    totals, _ = inbox.records(_TOTAL, _TOTALS_TOPIC)
    yield _pack_totals(
        inbox.address, totals, requests["sender"], np.cumsum(requests["step"])
    )
