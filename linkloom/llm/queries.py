"""Queries that run each text operator on a data directory, with one summary row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from linkloom.llm.decontamination import find_contamination
from linkloom.llm.html_text import extract_text
from linkloom.llm.language_model import score_language
from linkloom.llm.licenses import scan_licenses
from linkloom.llm.mixing import mix_to_targets, with_tokens_and_topic
from linkloom.llm.quality_model import fit_quality_model, score_quality
from linkloom.llm.quality_rules import apply_quality_rules
from linkloom.llm.repeated_bytes import remove_repeated_bytes
from linkloom.llm.repeated_passages import remove_repeated_passages
from linkloom.llm.simhash import group_near_duplicates, simhash
from linkloom.sources.tables import get_table_path

# The three licence mentions that the report also counts separately.
BASE_MENTIONS = ("mit license", "apache license", "general public license")
GOOD_FROM_SCORE = 0.3


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``benchmark``, ``labels`` or ``pages`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that duplicate an earlier 20-word passage, and hash the remaining words."""
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir))
    words = trim(regexp_replace(coalesce("text", lit("")), r"[\t-\r]\s*| \s+", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(words, 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS whole
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, whole AND rank() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS later
    FROM windows
), kept AS (
    SELECT * FROM repeats
    QUALIFY NOT bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
"""


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document and the positions of the three most common."""
    base_matches = F.filter(
        "licenses", lambda match: match["template"].isin(*BASE_MENTIONS)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        _format_distinct_names(base_matches["label"]).alias("base_labels"),
        _format_distinct_names(col("licenses.label")).alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model with one of five folds held out, then score every document."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_text_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= GOOD_FROM_SCORE).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    fingerprints = _read_documents(spark, data_dir).select(
        "doc_id", simhash().alias("fingerprint")
    )
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return group_near_duplicates(fingerprints).withColumn(
        "fingerprint", hex_fingerprint
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in 50-byte substrings shared with an earlier document, and hash the rest."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text", col("text").cast("binary")
    )
    return remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2(coalesce("text", lit(b"")), 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matching items."""
    benchmark = read_text_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_format_distinct_names(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, is_item
    FROM (SELECT *, false AS is_item FROM documents
          UNION ALL BY NAME SELECT *, true AS is_item FROM benchmark)
), phrases AS (
    SELECT item_id, size, words[start : start + size - 1] AS phrase
    FROM (SELECT *, least(len(words), 13) AS size, unnest(range(1, len(words) - size + 2)) AS start
          FROM texts WHERE is_item AND len(words) > 0)
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[n : n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM phrases)) AS size
          FROM texts WHERE NOT is_item)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM windows JOIN phrases USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, a too-short-or-repetitive flag and a keep flag."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return apply_quality_rules(_read_documents(spark, data_dir), report=metrics).select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every web page."""
    pages = extract_text(read_text_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and outcomes for a rebalanced mixture of half the tokens."""
    docs = with_tokens_and_topic(read_text_table(spark, data_dir, "documents"))
    return mix_to_targets(docs).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on six of seven folds."""
    held_out = _in_fold(2, of=7)
    return score_language(_read_documents(spark, data_dir), train_on=~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to this fold. A null id yields null and is in no fold."""
    return crc32(col("doc_id").cast("string")) % of == fold


def _format_distinct_names(names: Column) -> Column:
    return array_join(array_sort(array_distinct(names)), ",")
