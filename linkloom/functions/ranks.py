"""Column expressions shared by all ranking algorithms."""

from pyspark.sql import Column
from pyspark.sql.functions import asc, coalesce, col, lit, rint

# PageRank defaults: damping factor, initial rank per page and number of iterations.
DAMPING = 0.85
INITIAL_RANK = 1.0
ITERATIONS = 10

# Scores that are equal when rounded to this many decimal places are treated as ties.
TIE_DECIMALS = 9


def base_rank(damping: float = DAMPING) -> float:
    """Return the rank of a page with no in-links, rounded because ``1 - 0.85 != 0.15``."""
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    return round(1 - damping, 15)


def apply_damping(
    mass: Column, damping: float = DAMPING, base: Column | float | None = None
) -> Column:
    """Compute a page's next rank from its incoming rank ``mass`` (null if it has no in-links)."""
    base = base_rank(damping) if base is None else base
    return coalesce(mass, lit(0.0)) * damping + base


def rank_sort_keys(
    score: Column | str = "rank", name_col: str = "node"
) -> list[Column]:
    """Return sort keys: score descending (rounded so float error cannot break ties), then name."""
    score = col(score) if isinstance(score, str) else score
    return [rint(score * 10**TIE_DECIMALS).desc(), asc(name_col)]
