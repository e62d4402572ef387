"""Train a text quality classifier on labeled documents and use it to score a corpus.

The model is fitted on features from a bounded sample. Scoring is a single pass with no shuffle, and each score depends
only on the document's text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.llm.additive_model import AdditiveModel, fit_additive_model
from fundmill.llm.frames import doc_id, apply_text_udf
from fundmill.llm.ragged import Ragged
from fundmill.llm.text_features import FEATURES, extract_text_features

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.7


def _extract_feature_array(texts: pa.Array) -> pa.Array:
    return Ragged(
        extract_text_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    ).to_arrow()


def _sample_labels(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Return the mean `label` for each of up to `size` documents, sampled deterministically by a hash of `doc_id`."""
    mean_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(docs.select(doc_id()), "doc_id", "semi")
    sample_key = F.pmod(F.xxhash64("doc_id"), 2**53) / 2**53
    # Filter before the limit so that tasks emit about 2 * `size` rows in total, rather than `size` rows each.
    return (
        matched_labels.where(sample_key < 2 * size / max(matched_labels.count(), 1))
        .orderBy(sample_key, "doc_id")
        .limit(size)
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit a model on up to `max_training_rows` documents labeled 0 or 1 in `labels` (`doc_id`, `quality`).

    Other label values, null ids and ids with no matching document are ignored. Multiple labels for a document are
    averaged, and duplicate documents count once. If there are no usable labels, the model scores every text 0.5.
    """
    sample = F.broadcast(_sample_labels(docs, labels, max_training_rows))
    features = apply_text_udf(_extract_feature_array, "binary").alias("features")
    examples = (
        docs.select(doc_id(), "text")
        .join(sample, "doc_id")
        .select("doc_id", features, "label")
        .distinct()
    )
    table = examples.orderBy("doc_id", "features").limit(max_training_rows).toArrow()
    feature_matrix = Ragged.from_arrow(
        table["features"].combine_chunks(), "f4"
    ).values.reshape(-1, len(FEATURES))
    return fit_additive_model(feature_matrix, np.asarray(table["label"], np.float64))


def _predict_quality(model: AdditiveModel) -> Column:
    return apply_text_udf(
        lambda texts: pa.array(model.predict(extract_text_features(texts))), "double"
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1: the probability that its full text would be labeled high quality.

    Returns one row per input row, including duplicates and rows with a null `doc_id`, so empty input produces no rows.
    Identical texts get the same score, and null text is scored as empty. Other columns are ignored regardless of name.
    """
    return docs.select(doc_id(), _predict_quality(model).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows scoring at least `min_score`, unchanged. All rows are kept if the model had no training data."""
    return (
        docs.where(_predict_quality(model) >= min_score)
        if model.training_rows
        else docs
    )
