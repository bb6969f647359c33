"""Reports that apply each operator, with its production settings, to the tables in a corpus directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``benchmark.parquet`` (item_id, text) and
``labels.parquet`` (doc_id, quality). Every report has one row per document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from warchest.llm.decontamination import find_contamination
from warchest.llm.expressions import valid_text_or_empty, word_count
from warchest.llm.identifiers import PERSONAL_IDENTIFIERS
from warchest.llm.imatch import build_lexicon, fingerprint_documents
from warchest.llm.jaccard import jaccard_join
from warchest.llm.language import LanguageModel, count_grams, identify_languages
from warchest.llm.mixing import count_repeats, assign_round_robin_weights, plan_mix
from warchest.llm.quality import fit_quality_model, score_quality
from warchest.llm.sanitisation import TERM_KIND, sanitise
from warchest.llm.sharding import pack_shards
from warchest.llm.tokens import count_tokens
from warchest.sources.files import materialize

NUM_SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
QUALITY_CUTOFF = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of documents that are excluded from training and used for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def best_fit_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by bytes, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    )
    return pack_shards(docs, shards=NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def minhash_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and hash the matched item IDs."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def ppm_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, LanguageModel(count_grams(docs.filter(~held_out())))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    return count_tokens(read_table(spark, data_dir, "documents"), TOKENIZER).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return fingerprint_documents(docs, build_lexicon(docs)).select(
        "doc_id", "fingerprint"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a hash of the identifier spans, and all redacted spans."""
    kinds = [identifier.kind for identifier in PERSONAL_IDENTIFIERS]

    def format_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return transform(
            matching_spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    def serialise_spans(selected_kinds: Sequence[str]) -> Column:
        return concat_ws(",", *map(format_spans, selected_kinds))

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(format_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialise_spans(kinds), 256).alias("base_sha256"),
        serialise_spans([*kinds, TERM_KIND]).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs,
        fit_quality_model(
            docs, read_table(spark, data_dir, "labels").filter(~held_out())
        ),
    )
    predicted = (scored.score >= QUALITY_CUTOFF).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    derived_columns = {
        "size": word_count(valid_text_or_empty()),
        "text_hash": xxhash64("text"),
    }
    sizes = materialize(
        docs.withColumns(derived_columns).select("doc_id", "source", *derived_columns),
        "word-counts",
    )
    plan = plan_mix(
        sizes,
        assign_round_robin_weights(sizes, SOURCE_WEIGHTS),
        size=sizes.size,
        identity=["doc_id", "text_hash"],
    )
    return count_repeats(sizes, plan).selectExpr(
        "doc_id", "size", "source_size", "target", "size * repeats AS taken"
    )
