"""Heuristic quality rules, run as a cascade that short-circuits on a document's first failure.

Rule order affects cost, but never which documents pass. It is chosen by profiling every rule on a
sample, then greedily selecting the rule that rejects the most remaining documents per second.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkloom.llm.arrays import balanced_ranges, build_struct_array
from linkloom.llm.columns import BATCH_BYTES, make_text_udf, with_struct_fields
from linkloom.llm.measures import TEXT_METRICS, TextMetrics
from linkloom.llm.text import ByteStringArray

SAMPLE_ROWS = 4000
MAX_RULES = 63

_PROFILE_SCHEMA = "failed long, seconds array<double>"
_RESULT_SCHEMA = "kept boolean, rejected_by string"


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that maps a batch's text metrics to a mask of texts to reject."""

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


DEFAULT_RULES = (
    QualityRule("too_few_words", lambda m: m["n_words"] < 20),
    QualityRule(
        "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]
    ),
    QualityRule("repeated_lines", lambda m: m.ratio("n_dup_lines", "n_lines") > 0.5),
    QualityRule("stuttering", lambda m: m.ratio("n_echoes", "n_words") > 0.4),
    QualityRule("symbols", lambda m: m.ratio("n_symbols", "n_words") > 0.25),
    QualityRule("shouting", lambda m: m.ratio("n_capitals", "n_letters") > 0.5),
    QualityRule("few_letters", lambda m: m.ratio("n_letters", "word_chars") < 0.5),
    QualityRule("short_words", lambda m: m.ratio("word_chars", "n_words") < 2),
    QualityRule("long_words", lambda m: m.ratio("word_chars", "n_words") > 20),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
    text: str = "text",
) -> DataFrame:
    """Add the metrics listed in ``report``, followed by ``kept`` and ``rejected_by``.

    A document is kept if no rule rejects it. ``rejected_by`` is the first failing rule, or null;
    if several would fail, it depends on the profiled rule order. Reported metrics are computed for
    all documents, and other metrics only for documents that reach a rule that needs them. ``docs``
    is also scanned for the profiling sample, so it should be materialized.

    All metrics are 0 for null and empty texts, so the default rules reject them. Each row is
    evaluated on its full text, regardless of other columns or duplicate rows. Existing output
    columns are overwritten, and empty input produces empty output.
    """
    if unknown := set(report) - TEXT_METRICS.keys():
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    cascade = plan_cascade(docs, rules, sample_rows, text, known=report)
    fields = [*(f"{name} long" for name in report), _RESULT_SCHEMA]
    cascade_udf = make_text_udf(
        partial(run_cascade, cascade, report), ", ".join(fields)
    )
    return with_struct_fields(docs, cascade_udf(text))


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` would keep, unchanged."""
    evaluate_rules = partial(
        run_cascade, plan_cascade(docs, rules, sample_rows, text), ()
    )
    return docs.where(make_text_udf(evaluate_rules, _RESULT_SCHEMA)(text)["kept"])


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    sample_rows: int = SAMPLE_ROWS,
    text: str = "text",
    known: Sequence[str] = (),
) -> list[QualityRule]:
    """Order ``rules`` to reduce cost, by profiling about ``sample_rows`` random documents.

    Metrics in ``known`` are computed regardless, so they do not count toward a rule's cost.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"a cascade takes 1 to {MAX_RULES} rules, got {len(rules)}")
    sample = docs.select(text).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    profile = sample.mapInArrow(partial(_profile_rules, rules, known), _PROFILE_SCHEMA)
    seconds = [F.sum(col("seconds")[rule_idx]) for rule_idx in range(len(rules))]
    outcomes = profile.groupBy("failed").agg(F.count("*"), *seconds).collect()
    costs = [
        sum(outcome[2 + rule_idx] for outcome in outcomes)
        for rule_idx in range(len(rules))
    ]
    order = order_rules_by_efficiency(
        costs, {outcome[0]: outcome[1] for outcome in outcomes}
    )
    return [rules[rule_idx] for rule_idx in order]


def order_rules_by_efficiency(
    costs: Sequence[float], outcomes: Mapping[int, int]
) -> list[int]:
    """Rank rule indices by rejections per unit cost, ignoring documents rejected by earlier rules.

    ``outcomes`` maps each bitmask of failed rules to its document count.
    """

    def score_rule(rule_idx: int) -> tuple[float, float]:
        rejected = sum(
            count for mask, count in outcomes.items() if mask >> rule_idx & 1
        )
        return rejected / max(costs[rule_idx], 1e-9), -costs[rule_idx]

    order: list[int] = []
    while len(order) < len(costs):
        best = max(
            (rule_idx for rule_idx in range(len(costs)) if rule_idx not in order),
            key=score_rule,
        )
        outcomes = {
            mask: count for mask, count in outcomes.items() if not mask >> best & 1
        }
        order.append(best)
    return order


def run_cascade(
    rules: Sequence[QualityRule], report: Sequence[str], texts: ByteStringArray
) -> pa.Array:
    """Evaluate a batch, applying each rule only to the texts that passed all earlier rules."""
    metrics = TextMetrics(texts)
    reported = {name: metrics[name] for name in report}
    failed_rule_idx = np.full(len(texts), len(rules))
    remaining = np.arange(len(texts))
    for rule_idx, rule in enumerate(rules):
        rejected = rule.rejects(metrics)
        if rejected.any():
            failed_rule_idx[remaining[rejected]] = rule_idx
            remaining, metrics = remaining[~rejected], metrics.take(
                np.flatnonzero(~rejected)
            )
    names = pa.array([*(rule.name for rule in rules), None])
    return build_struct_array(
        **reported,
        kept=failed_rule_idx == len(rules),
        rejected_by=names.take(failed_rule_idx),
    )


def _profile_rules(
    rules: Sequence[QualityRule],
    known: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's bitmask of failed rules and its amortized CPU time per rule."""
    for batch in batches:
        for start, end in balanced_ranges(
            ByteStringArray.of(batch[0]).offsets, BATCH_BYTES
        ):
            texts = ByteStringArray.of(batch[0][start:end])
            metrics, failed_mask, seconds = (
                TextMetrics(texts),
                np.zeros(len(texts), np.int64),
                [],
            )
            precomputed = {name: metrics[name] for name in known}
            for rule_idx, rule in enumerate(rules):
                start_time = time.process_time()
                failed_mask |= (
                    rule.rejects(TextMetrics(texts, dict(precomputed))).astype(np.int64)
                    << rule_idx
                )
                seconds.append((time.process_time() - start_time) / len(texts))
            yield pa.record_batch(
                {"failed": failed_mask, "seconds": [seconds] * len(texts)}
            )
