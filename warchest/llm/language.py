"""Compression-based language identification: pick the language whose PPM model encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, octet_length

from warchest.llm.batches import slice_by_bytes, make_text_udf
from warchest.llm.expressions import uniform_draw, valid_text_or_empty
from warchest.llm.frames import expand_struct
from warchest.llm.ppm import MAX_ORDER, ContextTree, text_code_lengths, iter_text_grams

UNDETERMINED = "und"
SAMPLE_BYTES = 8 << 20

# Each text is encoded once per language, so a label column with more distinct values is rejected as a likely mistake.
MAX_LANGUAGES = 2000


class LanguageModel:
    """One PPM context tree per language, built from ``count_grams`` output, which can be persisted as a table."""

    def __init__(self, counts: DataFrame) -> None:
        table = counts.toArrow()
        self.order = pc.max(table["order"]).as_py() or 0
        self.languages = sorted(table["lang"].unique().to_pylist())
        groups = (
            table.filter(pc.field("lang") == language) for language in self.languages
        )
        self.trees = [
            ContextTree(group["gram"].to_numpy(), group["count"].to_numpy(), self.order)
            for group in groups
        ]

    def prediction(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``bits``. ``text`` must not be null."""
        return make_text_udf(
            self._predict, "lang_pred STRING, score DOUBLE, bits DOUBLE"
        )(text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        uncompressed_bits = 8.0 * pc.binary_length(texts).to_numpy()
        bits = np.column_stack(
            [text_code_lengths(texts, self.trees, self.order), uncompressed_bits]
        )
        classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        best = np.where(
            classifiable,
            bits[:, : max(1, len(self.languages))].argmin(axis=1),
            len(self.languages),
        )
        likelihoods = np.exp2(bits.min(axis=1, keepdims=True) - bits)
        rows = np.arange(len(texts))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        scores = classifiable * likelihoods[rows, best] / likelihoods.sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels, scores, bits[rows, best]], ["lang_pred", "score", "bits"]
        )


def count_grams(
    labelled_docs: DataFrame, *, order: int = 4, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Count how often each byte follows each ``order``-byte context, per ``lang``, in a sample of whole texts.

    ``sample_bytes`` is split equally across languages, and texts are sampled in hash order until each quota is reached.
    This bounds the size of the counts, and therefore the model, regardless of corpus size. Rows without a language or
    text are ignored, and duplicate rows are counted once.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}")
    sample = _sample_per_language(labelled_docs, sample_bytes)
    counts = sample.mapInArrow(
        partial(_count_batch_grams, order=order),
        "lang STRING, gram BIGINT, count BIGINT",
    )
    return (
        counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("order", lit(order))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language that encodes the full text in the fewest ``bits``, and its ``score``.

    The score is the posterior probability over all languages plus an uncompressed baseline of eight bits per byte, so
    it is near 0 for a text unlike any known language. Null texts, texts without letters, and all texts under a model
    with no languages get ``und`` with score 0. Ties are broken by language sort order, and identical texts get
    identical results. Empty input returns no rows. Existing columns with the output names are overwritten.
    """
    return expand_struct(docs, model.prediction(valid_text_or_empty()))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score above ``min_score``, unchanged.

    A model with no languages cannot score texts, so in that case every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(valid_text_or_empty().rlike(r"\p{L}"))
    return docs.filter(model.prediction(valid_text_or_empty()).score > min_score)


def _sample_per_language(labelled_docs: DataFrame, sample_bytes: int) -> DataFrame:
    valid_docs = labelled_docs.filter("lang IS NOT NULL AND text != ''").select(
        col("lang").cast("string"),
        valid_text_or_empty().alias("text"),
        octet_length("text").alias("bytes"),
        uniform_draw("doc_id", "text").alias("draw"),
    )
    totals = valid_docs.groupBy("lang").agg(
        F.sum("bytes").alias("total"), F.min("draw").alias("first_draw")
    )
    totals = totals.limit(MAX_LANGUAGES + 1).toArrow()
    if totals.num_rows > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    quota = sample_bytes / max(1, totals.num_rows)
    # Downsample to twice the quota and deduplicate first, so the window below never processes a large language in full.
    sampled = valid_docs.join(
        broadcast(labelled_docs.sparkSession.createDataFrame(totals)), "lang"
    )
    sampled = sampled.filter(
        col("draw") <= greatest("first_draw", 2 * quota / col("total"))
    ).distinct()
    window = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = sampled.withColumn(
        "before", F.sum("bytes").over(window) - col("bytes")
    )
    return cumulative.filter(col("before") < quota).select("lang", "text")


def _count_batch_grams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in slice_by_bytes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for grams, _ in iter_text_grams(texts, order):
                    distinct, counts = np.unique(grams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "gram": distinct,
                            "count": counts,
                        }
                    )
