"""Resolve redirect chains and rewrite edges to point to the final target pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from linkloom.plans.scratch import materialize
from linkloom.plans.skew import HotKeys, lookup_join
from linkloom.plans.workspace import Workspace


def resolve_redirects(redirects: DataFrame) -> DataFrame:
    """Resolve ``src, dst`` redirects to their final targets, returning ``alias, target, hops``.

    ``target`` and ``hops`` are null for chains that lead into a cycle. An alias with multiple
    targets uses the one whose name sorts first. Pointer jumping makes the iteration count
    logarithmic in the longest chain's length. Iteration stops once a pass resolves no new chains,
    since all remaining chains must then lead into a cycle.
    """
    is_unresolved = col("open")
    initial_chains = (
        redirects.groupBy(col("src").alias("alias"))
        .agg(F.min("dst").alias("target"))
        .withColumns({"hops": lit(1).cast("bigint"), "open": lit(True)})
    )
    update_cols = (
        coalesce("next.target", "target").alias("target"),
        (col("hops") + coalesce("next.hops", lit(0))).alias("hops"),
        coalesce("next.open", lit(False)).alias("open"),
    )
    with Workspace(redirects.sparkSession) as workspace:
        chains, metrics = workspace.store(initial_chains, open=count("*"))
        workspace.size_for(metrics["open"])
        prev_count = None
        while metrics["open"] not in (0, prev_count):
            prev_count = metrics["open"]
            next_hops = chains.select(
                col("alias").alias("target"),
                struct("target", "hops", "open").alias("next"),
            )
            joined = lookup_join(
                chains.where(is_unresolved),
                next_hops,
                ["target"],
                "left",
                max_rows=prev_count,
            )
            updated = chains.where(~is_unresolved).unionByName(
                joined.select("alias", *update_cols)
            )
            chains, metrics = workspace.store(updated, open=count_if(is_unresolved))
        return workspace.publish(
            chains.select(
                "alias",
                when(~is_unresolved, col("target")).alias("target"),
                when(~is_unresolved, col("hops").cast("int")).alias("hops"),
            )
        )


def apply_redirects(edges: DataFrame, resolved_redirects: DataFrame) -> DataFrame:
    """Replace aliases at both endpoints and deduplicate the edges, keeping unresolved aliases."""
    materialized = redirected = materialize(edges.select("src", "dst"))
    for endpoint in ("src", "dst"):
        targets = resolved_redirects.select(col("alias").alias(endpoint), "target")
        joined = HotKeys.find(materialized, [endpoint]).join(
            redirected, targets, [endpoint], "left"
        )
        redirected = joined.withColumn(endpoint, coalesce("target", endpoint)).drop(
            "target"
        )
    return redirected.select("src", "dst").distinct()
