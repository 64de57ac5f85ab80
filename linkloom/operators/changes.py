"""Apply a change feed of link events that may be late, duplicated or out of order.

The latest valid change to a link, ordered by ``changed_at`` and then ``change_id``, determines
whether it exists. The result is unaffected by arrival order or duplicates.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit, max_by, struct, when

from linkloom.operators.edges import has_both_endpoints
from linkloom.plans.ordering import BORROWED, OrderedBlocks
from linkloom.plans.scratch import materialize

LINK_KEY = ["src", "dst"]
CHANGE_ORDER = ["changed_at", "change_id"]
LINK_STATE_SCHEMA = (
    "src string, dst string, present boolean, change_id bigint, changed_at timestamp"
)


def is_valid_change() -> Column:
    """Return whether a change is an add or remove with both endpoints set. Never null."""
    return coalesce(col("op").isin("add", "remove") & has_both_endpoints(), lit(False))


def changes_to_link_states(changes: DataFrame) -> DataFrame:
    """Convert each valid change to the resulting link state."""
    present = (col("op") == "add").alias("present")
    return changes.where(is_valid_change()).select(
        *LINK_KEY, present, "change_id", "changed_at"
    )


def build_initial_link_states(edges: DataFrame) -> DataFrame:
    """Build link states for the initial snapshot. Their null timestamps sort before any change."""
    return edges.selectExpr(
        *LINK_KEY,
        "true AS present",
        "bigint(NULL) AS change_id",
        "timestamp(NULL) AS changed_at"
    )


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the edges that exist after applying all ``changes``."""
    latest_present = max_by("present", struct(*CHANGE_ORDER)).alias("present")
    latest_states = (
        changes_to_link_states(changes).groupBy(*LINK_KEY).agg(latest_present)
    )
    merged = edges.select(*LINK_KEY).join(latest_states, LINK_KEY, "full")
    return merged.where("present IS NOT FALSE").drop("present")


def build_link_history(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 link history with ``src, dst, period, valid_from, valid_to``.

    A null ``valid_from`` means the link is in the initial ``edges``; a null ``valid_to`` means it
    still exists. Adding an existing link or removing a missing one is a no-op. Only links with
    changes are sorted, in blocks of bounded size.
    """
    change_states = changes_to_link_states(changes)
    present = col("present")
    changed_keys = change_states.select(*LINK_KEY, lit(True).alias("edited")).distinct()
    initial = materialize(edges.join(changed_keys, LINK_KEY, "left"))
    events = change_states.distinct().unionByName(
        build_initial_link_states(initial.where("edited"))
    )

    timeline = OrderedBlocks.by_sorting(events, LINK_KEY, CHANGE_ORDER)
    transitions = (
        timeline.with_predecessor(lit(True))
        .withColumn("was_present", lag(present, default=False).over(timeline.in_order))
        .where(~col(BORROWED) & (present != col("was_present")))
    )
    periods = (
        replace(timeline, rows=transitions)
        .numbered("flip")
        .groupBy(*LINK_KEY, expr("int((flip + 1) div 2) AS period"))
        .agg(
            F.max(when(present, col("changed_at"))).alias("valid_from"),
            F.max(when(~present, col("changed_at"))).alias("valid_to"),
        )
    )
    unchanged = initial.where("edited IS NULL").select(
        *LINK_KEY, lit(1).alias("period")
    )
    return periods.unionByName(unchanged, allowMissingColumns=True)


def get_edges_as_of(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the edges in a link history at ``as_of``, including changes made at that time."""
    started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    not_ended = col("valid_to").isNull() | (col("valid_to") > as_of)
    return history.where(started & not_ended).select(*LINK_KEY)
