"""Parse the ``path, pos, value`` lines of CSV files with differing layouts into typed rank rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    count_if,
    get,
    size,
    struct,
    transform,
    when,
)

from linkloom.functions.csv_text import split_csv_line, unquote
from linkloom.functions.evaluation import evaluate_once
from linkloom.functions.numbers import parse_number
from linkloom.functions.paths import ConfigRule, run_group
from linkloom.plans.skew import lookup_join

LAYOUT_HEADER = "header"
LAYOUT_HEADERLESS = "headerless"
LAYOUT_REJECTED = "rejected"
LAYOUT_EMPTY = "empty"


def parse_rank_lines(
    lines: DataFrame, config_rule: ConfigRule = run_group
) -> DataFrame:
    """Parse each line of the ``.csv`` files into ``node`` and ``rank``, with its file's ``layout``.

    A first line containing the fields ``node`` and ``rank`` is a header. If it instead has two
    fields and the second is numeric, the file is headerless. Other files are rejected. ``is_good``
    marks lines with the same field count as the first line, a non-empty node and a finite rank.
    Files for which ``config_rule`` returns null are skipped.
    """
    csv_lines = lines.where(col("path").endswith(".csv"))
    layouts = _detect_layouts(csv_lines).withColumn("config", config_rule(col("path")))
    is_header = (col("layout") == LAYOUT_HEADER) & (col("pos") == col("first_pos"))
    matches_layout = (col("layout") != LAYOUT_REJECTED) & (
        size("fields") == col("width")
    )
    is_valid = matches_layout & (col("row.node") != "") & col("row.rank").isNotNull()
    return (
        lookup_join(csv_lines, layouts.dropna(subset="config"), ["path"])
        .withColumn("fields", split_csv_line(col("value")))
        .withColumns(
            {name: unquote(get("fields", f"{name}_field")) for name in ("node", "rank")}
        )
        .withColumn(
            "row",
            evaluate_once(struct("node", parse_number(col("rank")).alias("rank"))),
        )
        .withColumns({"is_header": is_header, "is_good": is_valid})
        .select("path", "pos", "config", "layout", "row.*", "is_header", "is_good")
    )


def get_valid_rank_rows(parsed: DataFrame) -> DataFrame:
    """Return ``path, pos, config, node, rank`` for the valid lines, keeping duplicates."""
    return parsed.where("is_good").select("path", "pos", "config", "node", "rank")


def validate_rank_files(parsed: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return each file's ``layout`` and its ``good_rows`` and ``bad_rows``, excluding the header.

    Files in ``paths`` that have no lines are reported with the layout ``empty``.
    """
    file_stats = parsed.groupBy("path", "layout").agg(
        count_if("is_good").alias("good_rows"),
        count_if(~col("is_good") & ~col("is_header")).alias("bad_rows"),
    )
    return (
        file_stats
        if paths is None
        else file_stats.join(paths, "path", "full").fillna(LAYOUT_EMPTY).fillna(0)
    )


def _detect_layouts(csv_lines: DataFrame) -> DataFrame:
    """Infer each file's layout, field count and field indexes from its first line."""
    first_positions = csv_lines.groupBy("path").agg(F.min("pos").alias("pos"))
    first_lines = lookup_join(csv_lines, first_positions, ["path", "pos"]).withColumn(
        "names", transform(split_csv_line(col("value")), unquote)
    )
    names = col("names")
    has_header = array_contains(names, "node") & array_contains(names, "rank")
    is_data = (size(names) == 2) & parse_number(get(names, 1)).isNotNull()
    field_indexes = (
        when(has_header, array_position(names, name).cast("int") - 1)
        .otherwise(default_index)
        .alias(f"{name}_field")
        for default_index, name in enumerate(("node", "rank"))
    )
    return first_lines.select(
        "path",
        col("pos").alias("first_pos"),
        when(has_header, LAYOUT_HEADER)
        .when(is_data, LAYOUT_HEADERLESS)
        .otherwise(LAYOUT_REJECTED)
        .alias("layout"),
        size(names).alias("width"),
        *field_indexes,
    )
