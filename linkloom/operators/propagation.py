"""Minimum-value propagation along arcs, shared by connected components and shortest paths."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from linkloom.operators.graph import PartitionedArcs, receiver
from linkloom.plans.scratch import checkpoint

HOPS_PER_SWEEP = 4

# Most link graphs converge within this many sweeps; only deeper ones incur the cost of shortcuts.
PLAIN_SWEEPS = 5


class MinPropagation:
    """Sets each state column of a node to the minimum of ``message_exprs`` over its incoming arcs.

    ``arcs`` must include a self-loop on every node to carry its current value. Only nodes whose
    ``changed`` flag is set send along the other arcs, so message volume drops near convergence.
    """

    def __init__(self, arcs: PartitionedArcs, message_exprs: Mapping[str, Column]):
        is_self_loop = col("src") == col("dst")
        self._arcs = arcs
        self._is_news = col("changed") | is_self_loop
        self._receiver = receiver()
        self._aggregates = [
            *(F.min(expr).alias(name) for name, expr in message_exprs.items()),
            *(
                F.min(when(is_self_loop, col(name))).alias(f"old_{name}")
                for name in message_exprs
            ),
        ]
        changed_flags = (
            ~col(name).eqNullSafe(col(f"old_{name}")) for name in message_exprs
        )
        self._state = [
            "id",
            *message_exprs,
            reduce(or_, changed_flags).alias("changed"),
        ]

    def sweep(self, state: DataFrame) -> tuple[DataFrame, bool]:
        """Run ``HOPS_PER_SWEEP`` hops; return the checkpointed state and whether it converged."""
        for _ in range(HOPS_PER_SWEEP):
            messages = self._arcs.send(state).where(self._is_news)
            state = (
                messages.groupBy(self._receiver)
                .agg(*self._aggregates)
                .select(*self._state)
            )
        state, metrics = checkpoint(state, changed=count_if("changed"))
        return state, metrics["changed"] == 0
