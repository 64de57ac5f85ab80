"""Group an ordered dump into records: a line starting with ``<`` plus its continuation lines."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, when

from linkloom.functions.evaluation import evaluate_once
from linkloom.functions.triples import (
    CONTINUATION_PATTERN,
    is_blank,
    is_comment,
    split_terms,
    subject_of,
    get_term,
)
from linkloom.plans.ordering import BORROWED, OrderedBlocks

# Placeholder line with an empty subject. Its record is excluded from every sample.
_NO_RECORD_SENTINEL = "<>"


def drop_comment_lines(lines: DataFrame) -> DataFrame:
    """Drop comments and blank lines, which are not part of any record."""
    return lines.where(~is_comment(col("value")) & ~is_blank(col("value")))


def attach_subject(
    lines: DataFrame, subject_filter: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Add ``subject`` and the record's start position ``record_pos`` to ``file, pos, value`` rows.

    Subjects are forward-filled within each file, across comments and gaps. Lines with a missing or
    empty subject are dropped, as are records that fail ``subject_filter``. Their text is nulled
    before the shuffle whenever the line alone shows that it will be dropped.
    """
    value, subject = col("value"), col("subject")
    blocks = OrderedBlocks.by_position(drop_comment_lines(lines), ["file"], "pos")
    with_subject = blocks.with_predecessor(value.startswith("<")).withColumn(
        "subject", subject_of(value)
    )
    if subject_filter is not None:
        with_subject = with_subject.withColumn(
            "subject", when(~subject_filter(subject), "").otherwise(subject)
        )
    pruned = with_subject.withColumn("value", when(~subject.eqNullSafe(""), value))
    record_cols = {
        "subject": last(subject, ignorenulls=True).over(blocks.so_far),
        "record_pos": F.max(when(subject.isNotNull(), col("pos"))).over(blocks.so_far),
    }
    record_lines = pruned.withColumns(record_cols).where(
        ~col(BORROWED) & (subject != "")
    )
    return record_lines.select(*lines.columns, *record_cols)


def prefilter_records(
    lines: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    subject_filter: Callable[[Column], Column],
) -> DataFrame:
    """Drop most lines of records that fail ``subject_filter``, in one pass without a shuffle.

    Each run of rejected lines, consecutive by ``position_col`` within ``group_cols``, collapses to
    one sentinel line with an empty subject. The last line before a position gap or a group or batch
    boundary is also kept. Records that pass the filter are preserved regardless of input order.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_consecutive = np.append(False, np.diff(batch[position_col]) == 1)
            for name in group_cols:
                is_consecutive[1:] &= np.asarray(
                    pc.equal(batch[name][1:], batch[name][:-1])
                )
            starts_segment = (
                np.asarray(pc.starts_with(batch["value"], "<")) | ~is_consecutive
            )
            segment_start_idx = np.maximum.accumulate(
                np.arange(len(batch)) * starts_segment
            )
            is_rejected = np.asarray(pc.equal(batch["value"], _NO_RECORD_SENTINEL))[
                segment_start_idx
            ]
            yield batch.filter(
                ~(
                    is_rejected
                    & np.roll(is_rejected, 1)
                    & is_consecutive
                    & np.roll(is_consecutive, -1)
                )
            )

    value = coalesce("value", lit(""))
    masked_value = when(
        ~subject_filter(col("_subject")), _NO_RECORD_SENTINEL
    ).otherwise(value)
    masked_lines = lines.withColumn("_subject", subject_of(value)).withColumn(
        "value", masked_value
    )
    return masked_lines.drop("_subject").mapInArrow(filter_batches, lines.schema)


def attach_explicit_subject(lines: DataFrame) -> DataFrame:
    """Add ``subject`` to lines with an explicit one and drop the rest, with no sort or shuffle."""
    with_subject = lines.withColumn("subject", evaluate_once(subject_of(col("value"))))
    return with_subject.where(col("subject") != "")


def extract_continuation_triples(lines: DataFrame) -> DataFrame:
    """Extract triples whose subject is on an earlier line, which a line-by-line parser misses."""
    value = col("value")
    candidate_lines = lines.where(
        value.startswith("<") | value.rlike(CONTINUATION_PATTERN)
    )
    return (
        attach_subject(candidate_lines)
        .where(col("pos") != col("record_pos"))
        .select(
            "file",
            "pos",
            col("subject").alias("src_full"),
            get_term(split_terms(value), 0).alias("pred_full"),
            get_term(split_terms(value), 1).alias("dst_full"),
        )
    )
