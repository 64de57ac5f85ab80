"""Helpers for exposing vectorized text functions as Spark columns."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    xxhash64,
)
from pyspark.sql.types import IntegralType, NullType

from linkloom.llm.arrays import balanced_ranges
from linkloom.llm.text import ByteStringArray
from linkloom.plans.ordering import number_rows
from linkloom.plans.scratch import get_positional_column_names
from linkloom.plans.skew import lookup_join

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 19

MAX_ID = (1 << 63) - 1


def make_text_udf(
    compute: Callable[..., pa.Array], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``compute(texts, *other_columns)`` on size-limited batches."""

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *other_columns = columns
        results = [
            compute(
                ByteStringArray.of(texts[start:end]),
                *(column[start:end] for column in other_columns)
            )
            for start, end in balanced_ranges(
                ByteStringArray.of(texts).offsets, batch_bytes
            )
            or [(0, 0)]
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "fields")
    # The generator blocks predicate pushdown, which would evaluate the struct a second time.
    df = df.select("*", explode(array(struct)).alias(temp_col))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_precedence(
    docs: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, str]:
    """Add a long sort key in id order, nulls last, and return the DataFrame and the column name.

    Integer ids are used directly. Ids of other types, such as URLs, are ranked by a parallel sort
    and joined back, which can cost an extra shuffle of the texts.
    """
    positional_cols = get_positional_column_names(docs)
    precedence_col = unique_column_name(docs, "precedence")
    df = docs.select("*", id_col, xxhash64(text_col)).toDF(
        *positional_cols, "id", "digest"
    )
    if isinstance(df.schema["id"].dataType, IntegralType | NullType):
        df = df.withColumn("rank", col("id").cast("long"))
    else:
        ranks_df = number_rows(
            df.select("id").where("id IS NOT NULL").distinct(), ["id"], "rank"
        )
        df = lookup_join(df, ranks_df, ["id"], "left", by=["digest"])
    return (
        df.select(*positional_cols, coalesce("rank", lit(MAX_ID))).toDF(
            *docs.columns, precedence_col
        ),
        precedence_col,
    )
