"""Build training shards from raw documents: language filtering, deduplication, decontamination, mixing and sharding.

Each stage consumes the previous stage's output. Results are written to shared storage as Parquet and read back, so
losing an executor only reruns tasks of the current stage. The previous intermediate table is then released.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warchest.llm.decontamination import drop_contaminated
from warchest.llm.jaccard import drop_near_duplicates
from warchest.llm.language import LanguageModel, count_grams, filter_by_language_score
from warchest.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from warchest.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, held_out, read_table
from warchest.llm.sharding import pack_shards
from warchest.sources.files import IterationMaterializer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not confidently match a corpus language.

    The model is trained on rows with a ``lang`` label. If there are none, every text containing a letter is kept.
    """
    return filter_by_language_score(
        docs, LanguageModel(count_grams(docs.filter(~held_out())))
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping one row per cluster (lowest ``doc_id``)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their ``doc_id``."""
    return mix_sources(
        docs, plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns. Copies of a document share a shard but get distinct slots."""
    return pack_shards(docs, shards=NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the sharded result. Empty input yields no rows."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = IterationMaterializer("corpus")
    for _, stage in STAGES:
        docs = materializer.advance(stage(spark, docs, sf_dir))
    return docs
