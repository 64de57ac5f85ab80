"""Near-duplicate detection with SimHash fingerprints.

Fingerprints within Hamming distance ``r`` match on at least one of any ``r + 1`` disjoint bit
masks, so only fingerprints in the same bucket of a mask need to be compared. A bucket too large for
one task is split recursively in the same way, on the bits that still vary among its members. No
match is missed, regardless of the size of the corpus or of a near-duplicate group.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from linkloom.llm.arrays import (
    is_run_start,
    sequence_ids_at,
    run_offsets,
    stable_argsort,
)
from linkloom.llm.bit_slices import find_hamming_components
from linkloom.llm.columns import make_text_udf, unique_column_name
from linkloom.llm.hashing import xxh64
from linkloom.llm.text import ByteStringArray
from linkloom.operators.components import label_weak_components
from linkloom.operators.graph import open_graph
from linkloom.plans.scratch import materialize, get_positional_column_names
from linkloom.plans.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_ROWS = 4096

_CHILDREN = 16
_BUCKET = ("mask", "bits")
_BITS_OF_NIBBLE = np.arange(16)[:, None] >> np.arange(4) & 1


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a long.

    Shingles are n-grams of whitespace-separated words, ASCII-lowercased and joined by single
    spaces, duplicates included; a shorter text is one shingle. A bit is 1 if it is set in the XXH64
    of more than half of the shingles. Null text and text without words have the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def group_near_duplicates(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    fingerprint: str = "fingerprint",
) -> DataFrame:
    """Add ``component_id``, the smallest id in each row's connected component of near-duplicates.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``. ``docs``
    must have a column computed by ``simhash``, in which null counts as 0, so all texts without
    words form one group. Rows with null or duplicate ids are linked like any others, and a group
    with only null ids has a null ``component_id``. An existing column of that name is overwritten,
    and empty input produces empty output. The rows are materialized once, so drop the text column
    first if it is no longer needed.
    """
    rows = _with_representatives(docs, col(fingerprint), max_distance, doc_id)
    temp_column = unique_column_name(docs, "leader")
    grouped = rows.select("doc.*", "leader.id").toDF(*docs.columns, temp_column)
    return grouped.withColumn("component_id", col(temp_column)).drop(temp_column)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, of each group that ``group_near_duplicates`` would form.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by read order.
    """
    rows = _with_representatives(
        docs, simhash(text, shingle_words), max_distance, doc_id
    )
    return rows.where("own.row = leader.row").select("doc.*").toDF(*docs.columns)


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``src, dst`` edges spanning each component of distinct near-duplicate fingerprints.

    Connectivity is the same as with all pairs within ``max_distance``, but only a few edges are
    emitted per row of ``fingerprints``, regardless of how many neighbours it has.
    """
    n_masks = max_distance + 1
    if not 1 < 2**n_masks <= BUCKET_ROWS:
        raise ValueError(
            f"buckets of {BUCKET_ROWS} rows cannot serve the distance {max_distance}"
        )
    masks = array(*(lit(mask).cast("long") for mask in _initial_masks(n_masks)))
    pending = fingerprints.withColumn("masks", masks)
    finalized = []
    while True:
        members = pending.select("fingerprint", explode("masks").alias("mask"))
        members = members.withColumn("bits", expr("fingerprint & mask"))
        bucket_stats = members.groupBy(*_BUCKET).agg(
            count("*").alias("size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
        )
        oversized = bucket_stats.where(col("size") > BUCKET_ROWS)
        split_masks = materialize(
            oversized.select(*_BUCKET, _refine_masks(n_masks).alias("masks"))
        )
        if split_masks.isEmpty():
            break
        members = materialize(lookup_join(members, split_masks, _BUCKET, "left"))
        finalized.append(members.where("masks IS NULL").drop("masks"))
        pending = members.where("masks IS NOT NULL")
    return (
        reduce(DataFrame.unionByName, finalized, members)
        .repartition(*_BUCKET)
        .sortWithinPartitions(*_BUCKET, "fingerprint")
        .mapInArrow(partial(_link_buckets, max_distance), "src long, dst long")
        .distinct()
    )


def _with_representatives(
    docs: DataFrame, fingerprint: Column, max_distance: int, doc_id: str
) -> DataFrame:
    """Return each row as ``doc``, with its row key (``own``) and group minimum key (``leader``)."""
    row_key = struct(
        isnull(doc_id).alias("unnamed"),
        col(doc_id).alias("id"),
        monotonically_increasing_id().alias("row"),
    )
    join_key = coalesce(fingerprint, lit(0))
    fields = get_positional_column_names(docs)
    rows = docs.select("*", join_key, row_key).toDF(*fields, "fingerprint", "own")
    rows = materialize(rows.select(struct(*fields).alias("doc"), "fingerprint", "own"))
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("own").alias("first"), count("*").alias("copies")
        )
    )
    with open_graph(build_spanning_edges(distinct_fingerprints, max_distance)) as graph:
        labels = graph.publish(label_weak_components(graph), "label").toDF(
            "fingerprint", "label"
        )
    labelled = distinct_fingerprints.join(labels, "fingerprint", "left")
    duplicates = materialize(labelled.where("copies > 1 OR label IS NOT NULL"))
    representatives = duplicates.groupBy("label").agg(F.min("first").alias("leader"))
    lookup = lookup_join(duplicates, representatives, ["label"], "left")
    lookup = lookup.select("fingerprint", coalesce("leader", "first").alias("leader"))
    joined = lookup_join(rows, lookup, ["fingerprint"], "left", by=["own"])
    return joined.withColumn("leader", coalesce("leader", "own"))


def _compute_fingerprints(shingle_words: int, texts: ByteStringArray) -> pa.Array:
    words = texts.lower().words().spaced()
    text_ids, starts, ends = words.shingles(shingle_words)
    shingle_counts = np.bincount(text_ids, minlength=len(texts))
    hashes = xxh64(words.texts.data, words.starts[starts], words.ends[ends - 1]).view(
        np.int64
    )
    fingerprints = np.zeros(len(texts), np.int64)
    bin_offsets = 16 * text_ids
    for shift in range(0, 64, 4):
        nibble_counts = np.bincount(
            bin_offsets + (hashes >> shift & 15), minlength=16 * len(texts)
        )
        majority = (
            2 * (nibble_counts.reshape(-1, 16) @ _BITS_OF_NIBBLE)
            > shingle_counts[:, None]
        )
        fingerprints |= majority @ [1, 2, 4, 8] << shift
    return pa.array(fingerprints)


def _initial_masks(n_masks: int) -> list[int]:
    """Distribute all 64 bits round-robin across ``n_masks`` signed masks."""
    return [int((1 << np.arange(i, 64, n_masks)).sum()) for i in range(n_masks)]


def _refine_masks(n_masks: int) -> Column:
    """Extend ``mask`` into ``n_masks`` masks by distributing the ``varying`` bits round-robin."""
    mask_index = f"bit_count(varying & ~shiftleft(-1L, bit)) % {n_masks}"
    merge = f"(finer, bit) -> finer | if({mask_index} = part, varying & shiftleft(1L, bit), 0L)"
    return expr(
        f"transform(sequence(0, {n_masks - 1}), part -> aggregate(sequence(0, 63), mask, {merge}))"
    )


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a shallow spanning tree for each component in each bucket of a sorted partition.

    A star would give the same connectivity, but would create a high-degree vertex.
    """
    for members, bucket_offsets in _rebatch_by_bucket(batches):
        fingerprints = members["fingerprint"].to_numpy()
        root = find_hamming_components(
            fingerprints.view(np.uint64), bucket_offsets, radius
        )
        order = stable_argsort(root)
        fingerprints = fingerprints[order]
        tree_offsets = run_offsets(root[order])
        child = np.flatnonzero(~is_run_start(root[order]))
        tree_start = tree_offsets[sequence_ids_at(tree_offsets, child)]
        parent = tree_start + (child - tree_start - 1) // _CHILDREN
        yield pa.record_batch({"src": fingerprints[child], "dst": fingerprints[parent]})


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign batches to bucket boundaries and yield each with its bucket offsets."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        is_start = is_run_start(rows["mask"].to_numpy()) | is_run_start(
            rows["bits"].to_numpy()
        )
        bucket_offsets = np.flatnonzero(is_start)
        yield rows[: bucket_offsets[-1]], bucket_offsets
        carryover = [rows[bucket_offsets[-1] :]]
    for rows in carryover:
        yield rows, np.array([0, len(rows)])
