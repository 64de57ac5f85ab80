"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage consumes the full output of the previous one and is checkpointed to Parquet before the
next starts, so losing an executor only recomputes the current stage. Earlier scratch tables are
then deleted, so peak storage is determined by the largest stage.

Every stage can also run standalone on arbitrary rows. Null text is treated as empty, long text is
not truncated, null ids sort last, and empty input gives empty output. Extra columns pass through
unchanged, regardless of name, unless a stage documents that it overwrites them.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from linkloom.llm.decontamination import decontaminate
from linkloom.llm.mixing import mix_to_targets, with_tokens_and_topic
from linkloom.llm.quality_rules import drop_rejected
from linkloom.llm.queries import read_text_table
from linkloom.llm.repeated_bytes import deduplicate_substrings
from linkloom.llm.simhash import drop_near_duplicates
from linkloom.plans.scratch import RollingCheckpoint
from linkloom.session import build_session


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_rejected(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Ties on id keep the first row read. All documents with no words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document; drop documents left blank.

    Rows with the same id are not deduplicated against each other. Recomputes ``n_chars``.
    """
    return _recompute_char_count(
        deduplicate_substrings(docs).where(col("text").rlike(r"\S"))
    )


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop benchmark-contaminated documents and remove benchmark passages from the rest.

    Documents with no words are kept, and duplicates get the same result. Recomputes ``n_chars``.
    """
    return _recompute_char_count(
        decontaminate(docs, read_text_table(spark, sf_dir, "benchmark"))
    )


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics.

    Adds or overwrites ``n_tokens``, ``topic`` and the sampling ``probability``. Each source and
    language, including null, has its own target. Duplicate rows share one sampling decision.
    """
    return mix_to_targets(with_tokens_and_topic(docs)).where("sampled").drop("sampled")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", remove_test_items),
    ("source_mixing", draw_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_text_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage, spark, docs, sf_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the drawn documents"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    run(spark, args.input).write.parquet(args.output)


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    main()
