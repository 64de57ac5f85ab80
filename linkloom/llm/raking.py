"""Distributed iterative proportional fitting (raking), for tables too large for one machine.

The cell table has a non-null category column for each dimension, followed by ``tokens``. Each
dimension table has one row per ``category``, with its available tokens (``stock``) and ``target``.
"""

from collections.abc import Sequence
from functools import reduce
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, when

from linkloom.plans.scratch import RollingCheckpoint, materialize
from linkloom.plans.skew import lookup_join

TOLERANCE = 1e-6
MAX_ITERATIONS = 2000
MAX_FACTOR = 1e12


def rake_tables(cells: DataFrame, dimensions: Sequence[DataFrame]) -> list[DataFrame]:
    """Return each dimension table with its fitted ``factor`` and ``expected`` token count."""
    dims = cells.columns[:-1]
    checkpoint = RollingCheckpoint()
    available = col("stock")
    target = col("target")
    expected = col("expected")
    feasible_targets = list(map(within_stock, dimensions))
    budget = feasible_targets[0].agg(F.sum(target)).first()[0] or 0.0
    initial = when((available > 0) & (available <= target), MAX_FACTOR).otherwise(1.0)
    adjustment = when(expected > 0, target / expected).otherwise(1.0)
    updated = least(col("factor") * adjustment, lit(MAX_FACTOR))
    for dim, table in zip(dims, feasible_targets):
        cells = checkpoint.store(
            _with_factors(cells, dim, table.withColumn("factor", initial))
        )
    for _ in range(MAX_ITERATIONS):
        totals = reduce(DataFrame.union, (_totals(cells, dims, dim) for dim in dims))
        if (
            totals.agg(F.max(F.abs(expected - target))).first()[0] or 0
        ) <= TOLERANCE * budget / 2:
            break
        for dim in dims:
            factors = _totals(cells, dims, dim).withColumn("factor", updated)
            cells = checkpoint.store(_with_factors(cells, dim, factors))
    fitted = (
        table.join(_totals(cells, dims, dim).drop("target"), "category", "left")
        for dim, table in zip(dims, dimensions)
    )
    return [
        materialize(table.fillna({"expected": 0.0, "factor": 1.0})) for table in fitted
    ]


def within_stock(table: DataFrame) -> DataFrame:
    """Cap targets at the available tokens and redistribute the excess proportionally."""
    available = col("stock")
    target = col("target")
    scale, prev_n_capped = 1.0, 0
    while True:
        is_capped = target * scale >= available
        n_capped, remaining_budget, uncapped_target = table.agg(
            count_if(is_capped),
            F.sum(when(is_capped, target - available).otherwise(target)),
            F.sum(when(~is_capped, target)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_target:
            return table.withColumn("target", least(target * scale, available))
        scale = max(scale, remaining_budget / uncapped_target)
        prev_n_capped = n_capped


def _with_factors(cells: DataFrame, dim: str, table: DataFrame) -> DataFrame:
    """Join one dimension's target and factor from ``table`` onto ``cells``."""
    dim_columns = f"{dim}_target", f"{dim}_factor"
    factors = table.select("category", "target", "factor").toDF(dim, *dim_columns)
    return lookup_join(cells.drop(*dim_columns), factors, [dim])


def _totals(cells: DataFrame, dims: Sequence[str], group_dim: str) -> DataFrame:
    probability = least(prod(col(f"{dim}_factor") for dim in dims), lit(1.0))
    return cells.groupBy(col(group_dim).alias("category")).agg(
        F.max(f"{group_dim}_target").alias("target"),
        F.max(f"{group_dim}_factor").alias("factor"),
        F.sum(col("tokens") * probability).alias("expected"),
    )
