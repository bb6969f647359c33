"""An interpretable quality classifier based on lookup tables over simple text features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from warchest.llm.additive_model import AdditiveModel
from warchest.llm.batches import make_text_udf
from warchest.llm.expressions import uniform_draw, valid_text_or_empty
from warchest.llm.text_features import FEATURES, extract_text_features
from warchest.sources.files import materialize

SAMPLE_ROWS = 50_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = SAMPLE_ROWS,
    num_pairs: int = 8,
) -> AdditiveModel:
    """Fit a model of ``labels.quality`` on ``docs`` text, joined on ``doc_id``, with ``num_pairs`` interaction terms.

    At most ``sample_rows`` labelled rows are sampled by hash. Their features, not texts, are collected to the driver.
    Labels other than 0 and 1, null IDs and labels without a document are ignored, and duplicate labels count once.
    Unless both classes are present, every text gets the same score: the smoothed positive rate, or 0.5 with no labels.
    """
    labels = (
        labels.select("doc_id", col("quality").cast("double"))
        .filter("quality IN (0, 1)")
        .distinct()
    )
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
        "draw", uniform_draw("doc_id")
    )
    labels = materialize(labels, "quality-labels")
    # Downsample first so that each task does not contribute its own top ``sample_rows`` candidates.
    candidates = labels.filter(labels.draw * labels.count() <= 2 * sample_rows + 100)
    sampled_labels = candidates.orderBy("draw", "quality").limit(sample_rows)

    features = make_text_udf(_extract_feature_lists, "ARRAY<DOUBLE>")(
        valid_text_or_empty()
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = materialize(
        sample.select("draw", "quality", features.alias("features")), "quality-sample"
    )
    table = sample.orderBy("draw", "quality", "features").limit(sample_rows).toArrow()
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(feature_matrix, table["quality"].to_numpy(), num_pairs)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1: the probability of label 1, based only on the full text.

    Null is scored as empty text, whose features are all 0. Identical texts get identical scores. Empty input returns no
    rows. An existing ``score`` column is overwritten.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "DOUBLE",
    )
    return docs.withColumn("score", score_udf(valid_text_or_empty()))


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    values = extract_text_features(texts).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, len(FEATURES), dtype=np.int32), values
    )
