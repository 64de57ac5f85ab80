"""Sample a training mixture that jointly meets target token shares by source, language and topic.

Token counts are aggregated by cell, a combination of one category per dimension. Iterative
proportional fitting (raking) then scales the cells, one dimension at a time, until all marginal
totals match their targets. A cell's scale factor is the sampling probability of its documents.

Raking runs on in-memory arrays for small cell counts and on DataFrames for large ones. Both paths
use the same algorithm and produce the same result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from linkloom.errors import ConvergenceError
from linkloom.llm.arrays import build_struct_array
from linkloom.llm.columns import make_text_udf, unique_column_name, with_struct_fields
from linkloom.llm.raking import (
    MAX_FACTOR,
    MAX_ITERATIONS,
    TOLERANCE,
    rake_tables,
    within_stock,
)
from linkloom.llm.text import ALPHANUMERIC_BYTES, ByteStringArray
from linkloom.plans.scratch import materialize, get_positional_column_names
from linkloom.plans.skew import lookup_join

TOPICS = 8
TOKEN_SHARE = 0.5
# Limits on cells raked in memory, and on factors per dimension inlined in the plan as literals.
ARRAY_CELLS = 200_000
LITERAL_CATEGORIES = 200

_CONTENT_WORD_BYTES = 5
# Category keys are prefixed so that the "other" bucket can have a distinct, non-null join key.
_MARK, _POOL = "=", ""


@dataclass(frozen=True)
class Marginal:
    """The target token distribution over the categories of a column.

    ``weights`` maps categories, as strings, to relative weights. The ``None`` key covers all other
    categories, which are excluded if it is absent. Without ``weights``, a category's weight is its
    current share raised to ``exponent``: 1 preserves the distribution and 0 makes it uniform. Every
    category, including null, then has its own target. If ``min_share`` is set, categories below it
    are instead grouped with null in an "other" bucket, so that rare labels are not overweighted.
    """

    column: str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    min_share: float = 0.0

    def __post_init__(self):
        weights = list((self.weights or {None: 1}).values())
        if min(weights) < 0 or sum(weights) <= 0 or self.min_share < 0:
            raise ValueError(
                f"need weights from 0 up, not all 0, and min_share from 0 up: {self}"
            )


DEFAULT_MARGINALS = (Marginal("source"), Marginal("lang"), Marginal("topic"))


@dataclass(frozen=True)
class FittedMarginal:
    """A fitted mixture dimension. Arrays align with ``categories``, plus a final "other" bucket."""

    column: str
    categories: list[str]
    target_tokens: np.ndarray
    expected_tokens: np.ndarray
    factors: np.ndarray

    def miss_and_budget(self) -> tuple[float, float]:
        """Return the maximum absolute deviation from a target, and the sum of the targets."""
        return (
            abs(self.expected_tokens - self.target_tokens).max(),
            self.target_tokens.sum(),
        )

    def factor(self, label: str) -> Column:
        """Look up the factor for the category in the ``label`` column, using only literals."""
        return lit(self.factors.tolist())[_category_index(label, self.categories)]

    def with_factor(self, rows: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
        """Replace the categories in the ``label`` column with their factors."""
        if len(self.categories) <= LITERAL_CATEGORIES:
            return rows.withColumn(label, self.factor(label))
        table = pa.table({"category": _keys(self.categories), "factor": self.factors})
        distributed = DistributedMarginal(
            self.column, rows.sparkSession.createDataFrame(table)
        )
        return distributed.with_factor(rows, label, by)


@dataclass(frozen=True)
class DistributedMarginal:
    """A fitted mixture dimension of any cardinality, backed by a DataFrame from ``rake_tables``."""

    column: str
    table: DataFrame

    def miss_and_budget(self) -> tuple[float, float]:
        """Return the maximum absolute deviation from a target, and the sum of the targets."""
        return tuple(
            self.table.selectExpr("max(abs(expected - target))", "sum(target)").first()
        )

    def with_factor(self, rows: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
        """Replace categories in the ``label`` column with factors, salting the join on ``by``."""
        other_row = self.table.where(col("category") == _POOL).first()
        factors = self.table.select(col("category").alias(label), "factor")
        rows = lookup_join(
            rows.withColumn(label, _category_key(label)),
            factors,
            [label],
            "left",
            by=by,
        )
        factor = coalesce("factor", lit(other_row["factor"] if other_row else 1.0))
        return rows.withColumn(label, factor).drop("factor")


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. Sampling probability is the product of category factors, capped at 1."""

    marginals: Sequence[FittedMarginal | DistributedMarginal]

    @property
    def error(self) -> float:
        """The maximum absolute deviation from a target, as a fraction of the token budget."""
        errors, budgets = zip(
            *(marginal.miss_and_budget() for marginal in self.marginals)
        )
        return max(errors) / (budgets[0] or 1)

    def probability(self) -> Column:
        """Build the sampling probability expression from literals, for low-cardinality mixtures."""
        if any(
            isinstance(marginal, DistributedMarginal) for marginal in self.marginals
        ):
            raise ValueError(
                "these factors are tables: attach them by with_probability"
            )
        return least(
            prod(marginal.factor(marginal.column) for marginal in self.marginals),
            lit(1.0),
        )

    def with_probability(self, docs: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Add or replace the ``probability`` column, for a mixture of any size.

        Low-cardinality dimensions need no join. High-cardinality ones use a lookup join, salted on
        ``id_columns`` to spread the rows of skewed categories across tasks.
        """
        fields = get_positional_column_names(docs)
        names = _dimension_columns(self.marginals)
        labels = (col(marginal.column).cast("string") for marginal in self.marginals)
        rows = docs.select("*", *labels, xxhash64(*id_columns)).toDF(
            *fields, *names, "digest"
        )
        for marginal, name in zip(self.marginals, names):
            rows = marginal.with_factor(rows, name, ["digest"])
        temp_column = unique_column_name(docs, "product")
        product = least(prod(map(col, names)), lit(1.0))
        rows = rows.select(*fields, product).toDF(*docs.columns, temp_column)
        return rows.withColumn("probability", col(temp_column)).drop(temp_column)


def with_tokens_and_topic(
    docs: DataFrame, topics: int = TOPICS, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` (whitespace-delimited word count) and a ``topic`` for unlabeled texts.

    Longer words are hashed into ``topics`` buckets. A text's topic is its most frequent bucket,
    with ties going to the lowest index, so texts dominated by the same words share a topic.
    Null and empty texts get 0 tokens and topic 0.
    """
    profile_udf = make_text_udf(
        partial(_tokens_and_topic, topics), "n_tokens long, topic long"
    )
    return with_struct_fields(docs, profile_udf(text))


def fit_mixture(
    docs: DataFrame,
    marginals: Sequence[Marginal] = DEFAULT_MARGINALS,
    token_share: float = TOKEN_SHARE,
    strict: bool = False,
    tokens: str = "n_tokens",
) -> Mixture:
    """Fit ``docs`` to ``marginals`` by raking, with a budget of ``token_share`` of all tokens.

    Sampling is without replacement, so targets may be infeasible. An undersized category is then
    included in full, its shortfall is redistributed to the others, and ``Mixture.error`` reports
    the deviation. With ``strict``, this raises ``ConvergenceError``. Null and negative token counts
    are treated as 0. If there are no tokens at all, every document is kept.
    """
    if not 0 < token_share <= 1:
        raise ValueError(
            f"token_share must be above 0 and at most 1, got {token_share}"
        )
    names = _dimension_columns(marginals)
    labels = (
        col(marginal.column).cast("string").alias(name)
        for marginal, name in zip(marginals, names)
    )
    token_count = greatest(col(tokens).cast("double"), lit(0.0))
    token_totals = materialize(
        docs.groupBy(*labels).agg(F.sum(token_count).alias("tokens"))
    )
    total = token_totals.agg(F.sum("tokens")).first()[0] or 0.0
    categories = [
        _select_categories(marginal, token_totals, name, total)
        for marginal, name in zip(marginals, names)
    ]
    cells = token_totals.groupBy(*map(_category_key, names, categories)).agg(
        F.sum("tokens")
    )
    cells = materialize(cells.toDF(*names, "tokens"))
    fit = _fit_arrays if cells.count() <= ARRAY_CELLS else _fit_tables
    mixture = Mixture(fit(cells, marginals, token_share * total))
    if strict and mixture.error > TOLERANCE:
        raise ConvergenceError(
            f"a target is missed by {mixture.error:.2%} of the token budget"
        )
    return mixture


def mix_to_targets(
    docs: DataFrame,
    marginals: Sequence[Marginal] = DEFAULT_MARGINALS,
    token_share: float = TOKEN_SHARE,
    seed: int = 0,
    strict: bool = False,
    id_columns: Sequence[str] = ("doc_id", "text"),
    tokens: str = "n_tokens",
) -> DataFrame:
    """Add each document's sampling ``probability`` from ``fit_mixture``, and a ``sampled`` flag.

    Sampling uses a hash of ``seed`` and ``id_columns``, which may contain nulls. It is
    deterministic across runs and retries, and duplicate rows get the same outcome. Documents with
    no tokens are sampled like any other in their cell. Existing output columns are overwritten,
    and empty input produces empty output.
    """
    mixture = fit_mixture(docs, marginals, token_share, strict, tokens)
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), *id_columns), 11) / float(
        1 << 53
    )
    weighted = mixture.with_probability(docs, id_columns)
    return weighted.withColumn("sampled", uniform_draw < col("probability"))


def rake(
    tokens: np.ndarray, codes: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Rake cells by category ``codes``, returning each dimension's factors and expected tokens."""
    available = [
        np.bincount(code, tokens, len(target)) for code, target in zip(codes, targets)
    ]
    targets = list(map(_cap_and_redistribute, targets, available))
    factors = [
        np.where((0 < a) & (a <= t), MAX_FACTOR, 1.0)
        for a, t in zip(available, targets)
    ]

    def compute_totals() -> list[np.ndarray]:
        scale = np.prod([factor[code] for factor, code in zip(factors, codes)], axis=0)
        expected = tokens * np.minimum(scale, 1)
        return [
            np.bincount(code, expected, len(target))
            for code, target in zip(codes, targets)
        ]

    for _ in range(MAX_ITERATIONS):
        errors = (
            np.abs(total - target).max()
            for total, target in zip(compute_totals(), targets)
        )
        if max(errors) <= TOLERANCE * targets[0].sum() / 2:
            break
        for dim, (factor, target) in enumerate(zip(factors, targets)):
            total = compute_totals()[dim]
            factor *= np.divide(
                target, total, out=np.ones(len(target)), where=total > 0
            )
            np.minimum(factor, MAX_FACTOR, out=factor)
    return factors, compute_totals()


def _fit_arrays(
    cells: DataFrame, marginals: Sequence[Marginal], budget: float
) -> list[FittedMarginal]:
    sort_keys = [(name, "ascending") for name in _dimension_columns(marginals)]
    *labels, token_totals = cells.toArrow().sort_by(sort_keys).columns
    tokens = token_totals.to_numpy()
    categories = []
    codes = []
    targets = []
    for marginal, label in zip(marginals, labels):
        observed_keys = sorted(set(label.unique().to_pylist()) - {_POOL})
        dim_categories = (
            _named_categories(marginal)
            if marginal.weights
            else [key.removeprefix(_MARK) for key in observed_keys]
        )
        code = pc.index_in(
            label, pa.array(_keys(dim_categories), label.type)
        ).to_numpy()
        categories.append(dim_categories)
        codes.append(code)
        targets.append(
            _compute_targets(
                budget,
                marginal,
                dim_categories,
                np.bincount(code, tokens, len(dim_categories) + 1),
            )
        )
    factors, expected = rake(tokens, codes, targets)
    columns = (marginal.column for marginal in marginals)
    return list(map(FittedMarginal, columns, categories, targets, expected, factors))


def _fit_tables(
    cells: DataFrame, marginals: Sequence[Marginal], budget: float
) -> list[DistributedMarginal]:
    targets = list(
        map(
            partial(_build_target_table, cells, budget),
            marginals,
            _dimension_columns(marginals),
        )
    )
    columns = (marginal.column for marginal in marginals)
    return list(map(DistributedMarginal, columns, rake_tables(cells, targets)))


def _build_target_table(
    cells: DataFrame, budget: float, marginal: Marginal, name: str
) -> DataFrame:
    """Return a DataFrame of ``category``, ``stock`` (available tokens) and ``target``.

    Equivalent to ``_compute_targets``, without collecting the categories to the driver.
    """
    table = cells.groupBy(col(name).alias("category")).agg(
        F.sum("tokens").alias("stock")
    )
    if marginal.weights:
        categories = _named_categories(marginal)
        weights = [
            float(marginal.weights.get(category, 0)) for category in (*categories, None)
        ]
        weight_table = pa.table({"category": _keys(categories), "weight": weights})
        table = table.join(
            cells.sparkSession.createDataFrame(weight_table), "category", "right"
        )
    else:
        available = col("stock")
        table = table.withColumn(
            "weight", when(available > 0, available**marginal.exponent)
        )
    table = materialize(table.fillna(0.0))
    target = budget * col("weight") / (table.agg(F.sum("weight")).first()[0] or 1)
    table = table.select("category", "stock", target.alias("target"))
    return table if marginal.weights else within_stock(table)


def _dimension_columns(marginals: Sequence) -> list[str]:
    return [f"dimension_{dim}" for dim in range(len(marginals))]


def _named_categories(marginal: Marginal) -> list[str]:
    return [category for category in marginal.weights if category is not None]


def _category_key(label: str, categories: list[str] | None = None) -> Column:
    """Return the join key for a row's category.

    Nulls map to the "other" bucket, as do values outside ``categories`` if it is given.
    """
    has_own_key = (
        col(label).isNotNull() if categories is None else col(label).isin(categories)
    )
    return when(has_own_key, concat(lit(_MARK), label)).otherwise(_POOL)


def _keys(categories: list[str]) -> list[str]:
    return [*(_MARK + category for category in categories), _POOL]


def _select_categories(
    marginal: Marginal, token_totals: DataFrame, name: str, total: float
) -> list[str] | None:
    """Return the categories that get their own target, or None if all of them do."""
    if marginal.weights:
        return _named_categories(marginal)
    if not marginal.min_share:
        return None
    category_totals = (
        token_totals.dropna(subset=name)
        .groupBy(name)
        .agg(F.sum("tokens").alias("tokens"))
    )
    eligible = category_totals.where(
        (col("tokens") >= marginal.min_share * total) & (col("tokens") > 0)
    )
    return sorted(row[name] for row in eligible.collect())


def _category_index(column: str, categories: list[str]) -> Column:
    """Return the zero-based index of a row's category, with the "other" bucket last."""
    position = array_position(
        lit(categories).cast("array<string>"), col(column).cast("string")
    )
    return when(position > 0, position - 1).otherwise(len(categories)).cast("int")


def _compute_targets(
    budget: float, marginal: Marginal, categories: list[str], stock: np.ndarray
) -> np.ndarray:
    if marginal.weights:
        weights = np.array(
            [marginal.weights.get(name, 0) for name in (*categories, None)]
        )
        return budget * weights / weights.sum()
    weights = np.where(stock > 0, stock**marginal.exponent, 0)
    return _cap_and_redistribute(budget * weights / (weights.sum() or 1), stock)


def _cap_and_redistribute(target: np.ndarray, stock: np.ndarray) -> np.ndarray:
    """Cap targets at the available tokens and redistribute the excess proportionally."""
    budget = target.sum()
    while (target > stock).any():
        has_capacity = target < stock
        scale = (budget - stock[~has_capacity].sum()) / (
            target[has_capacity].sum() or 1
        )
        target = np.where(has_capacity, target * scale, stock)
    return target


def _tokens_and_topic(topics: int, texts: ByteStringArray) -> pa.Array:
    words = texts.lower().words(ALPHANUMERIC_BYTES)
    buckets = words.owner * topics + (words.hashes() % topics).astype(np.int64)
    topic_counts = np.bincount(
        buckets, words.sizes >= _CONTENT_WORD_BYTES, len(texts) * topics
    )
    return build_struct_array(
        n_tokens=texts.words().counts,
        topic=topic_counts.reshape(-1, topics).argmax(axis=1),
    )
