"""Document quality scoring with gradient-boosted trees trained on text metrics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from linkloom.llm.boosting import BoostingParams, Forest, fit_forest
from linkloom.llm.columns import make_text_udf
from linkloom.llm.measures import TextMetrics
from linkloom.llm.text import ByteStringArray

MAX_TRAINING_ROWS = 50_000

# (numerator, denominator) metric pairs, used as features alongside the word count.
RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_short_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("top_word_count", "n_words"),
    ("n_echoes", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_symbols", "n_words"),
    ("n_stops", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_letters", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_words", "n_lines"),
    ("n_dup_lines", "n_lines"),
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> Forest:
    """Train a model to predict the binary ``label`` column of ``labels`` from document text alone.

    At most ``max_rows`` labeled documents are sampled by a hash of their ID. This bounds the size
    of both the label broadcast and the training feature matrix.

    Nulls, labels other than 0 and 1, and labels with no matching document are dropped before
    sampling. Multiple labels for a document are averaged, and duplicate rows count once.
    If there are no valid labels, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.select(col(doc_id).alias("id"), col(label).cast("double").alias("label"))
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(docs.select(col(doc_id).alias("id")).distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    features_udf = make_text_udf(_feature_lists, "array<double>")
    examples = (
        docs.select(col(doc_id).alias("id"), col(text).alias("text"))
        .join(broadcast(sampled_labels), "id")
        .select("id", features_udf("text").alias("features"), "label")
        .distinct()
        .orderBy(xxhash64("id", "features"), "id")
        .limit(max_rows)
        .toArrow()
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return fit_forest(
        features.reshape(-1, 1 + len(RATIO_FEATURES)),
        examples["label"].to_numpy(),
        params,
    )


def score_quality(docs: DataFrame, model: Forest, text: str = "text") -> DataFrame:
    """Add ``score``, the predicted probability of label 1 based on the full text.

    Null and empty texts are scored with all features set to 0. Identical texts get identical
    scores. An existing ``score`` column is overwritten, and empty input produces empty output.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(model.predict(extract_text_features(texts))), "double"
    )
    return docs.withColumn("score", score_udf(text))


def extract_text_features(texts: ByteStringArray) -> np.ndarray:
    """Return a feature matrix with one row per text: the word count, then ``RATIO_FEATURES``."""
    metrics = TextMetrics(texts)
    return np.column_stack(
        [metrics["n_words"], *(metrics.ratio(*pair) for pair in RATIO_FEATURES)]
    )


def _feature_lists(texts: ByteStringArray) -> pa.Array:
    features = extract_text_features(texts)
    offsets = np.arange(len(features) + 1, dtype=np.int32) * features.shape[1]
    return pa.ListArray.from_arrays(offsets, features.ravel())
