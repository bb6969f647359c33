"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

Very common and very rare terms carry little signal, so only terms within an inverse document frequency (IDF) range
are used. The sorted term list is hashed once in full and once for each of several random subsets of the lexicon.
An edit only changes the hashes of subsets that contain the edited terms. Uses only built-in SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    lit,
    log,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from warchest.functions.literals import is_in
from warchest.llm.expressions import (
    distinct_terms,
    let,
    uniform_draw,
    valid_text_or_empty,
)
from warchest.llm.frames import join_on_key, hash_key, temp_column_name
from warchest.operators.joins import balanced_join
from warchest.sources.files import materialize

# Keep terms that appear in 0.1% to 10% of documents.
IDF_RANGE = (math.log(10), math.log(1000))

# Fraction of the lexicon sampled into each subset of a draw. Large subsets suit short texts and small ones long texts.
LEXICON_SAMPLE_RATES = (1 / 16, 1 / 32, 1 / 64, 1 / 128, 1 / 256, 1 / 512)

# Lexicons up to this size are inlined in the query plan as a set to avoid a shuffle. Larger ones are joined.
INLINE_TERMS = 100_000

_SEPARATOR = ":"


def build_lexicon(
    docs: DataFrame, idf_range: tuple[float, float] = IDF_RANGE
) -> DataFrame:
    """Return the 64-bit ``term`` hash and ``idf``, ln(rows / rows with the term), of each term within ``idf_range``.

    All rows are counted, including null texts and duplicates. The lexicon size is bounded by exp(max IDF) times the
    mean number of distinct terms per text, so it does not grow indefinitely with the corpus.
    """
    doc_freqs = (
        docs.select(explode(_term_hashes()).alias("term")).groupBy("term").count()
    )
    lexicon = doc_freqs.select("term", log(docs.count() / col("count")).alias("idf"))
    min_idf, max_idf = idf_range
    # The tolerance prevents rounding errors from excluding terms exactly on a boundary.
    return materialize(
        lexicon.filter(col("idf").between(min_idf - 1e-12, max_idf + 1e-12)), "lexicon"
    )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    *,
    draws: int = 8,
    sample_rates: Sequence[float] = LEXICON_SAMPLE_RATES,
) -> DataFrame:
    """Add a ``fingerprint`` column of colon-separated hexadecimal hashes, computed from the full text.

    The first hash is 64 bits and covers all of the text's terms that are in ``lexicon``. Each of the ``draws`` then
    samples disjoint random subsets of the lexicon at ``sample_rates``. Each subset contributes a 32-bit hash of the
    matching terms, or an empty string if there are none. A text with no lexicon terms is hashed verbatim, so it only
    matches exact duplicates.

    Null is treated as empty text, and identical texts get identical fingerprints. Empty input returns no rows. An
    existing ``fingerprint`` column is overwritten.
    """
    terms_col = temp_column_name()
    bounds = [0, *accumulate(sample_rates)]
    if bounds[-1] > 1:
        raise ValueError(
            "The subsets of one draw cannot hold more than the whole lexicon"
        )

    def sample_terms(terms: Column, seed: Column, low: float, high: float) -> Column:
        return F.filter(
            terms,
            lambda term: (uniform_draw(term, seed) < high)
            & (uniform_draw(term, seed) >= low),
        )

    def hash_terms(terms: Column) -> Column:
        return when(
            size(terms) > 0, F.hex(F.hash(terms).bitwiseAND(0xFFFFFFFF))
        ).otherwise("")

    def hash_subsets(terms: Column, seed: Column) -> Column:
        return let(
            sample_terms(terms, seed, 0, bounds[-1]),
            lambda sample: array(
                *(
                    let(sample_terms(sample, seed, *span), hash_terms)
                    for span in pairwise(bounds)
                )
            ),
        )

    def build_fingerprint(terms: Column) -> Column:
        full_hash = F.hex(
            when(size(terms) > 0, xxhash64(terms)).otherwise(
                xxhash64(valid_text_or_empty())
            )
        )
        subset_hashes = transform(
            lit(list(range(draws))), lambda seed: hash_subsets(terms, seed)
        )
        return concat_ws(_SEPARATOR, full_hash, flatten(subset_hashes))

    terms = sort_array(coalesce(terms_col, array()))
    return (
        _with_lexicon_terms(docs, terms_col, lexicon)
        .withColumn("fingerprint", let(terms, build_fingerprint))
        .drop(terms_col)
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction (0 to 1) of matching hashes in two fingerprints, ignoring positions empty in both."""
    pairs = arrays_zip(
        split(first, _SEPARATOR).alias("first"),
        split(second, _SEPARATOR).alias("second"),
    )
    return let(
        F.filter(pairs, lambda pair: concat(pair.first, pair.second) != ""),
        lambda valid: try_divide(
            size(F.filter(valid, lambda pair: pair.first == pair.second)), size(valid)
        ),
    )


def _term_hashes() -> Column:
    return transform(distinct_terms(valid_text_or_empty()), lambda term: xxhash64(term))


def _with_lexicon_terms(docs: DataFrame, name: str, lexicon: DataFrame) -> DataFrame:
    """Add an array column ``name`` with each document's distinct term hashes that appear in ``lexicon``."""
    lexicon_terms = (
        lexicon.select("term").limit(INLINE_TERMS + 1).toArrow()["term"].to_pylist()
    )
    if len(lexicon_terms) <= INLINE_TERMS:
        filtered_terms = expr(f"filter({name}, term -> {is_in('term', lexicon_terms)})")
        return docs.withColumn(name, _term_hashes()).withColumn(name, filtered_terms)
    # Compute the key first: in the same select as explode, the full text would be rehashed for every term.
    terms = docs.select(hash_key("text").alias("key"), "text").select(
        "key", explode(_term_hashes()).alias("term")
    )
    matched = balanced_join(terms, lexicon.select("term"), ["term"], "left_semi")
    return join_on_key(
        docs,
        hash_key("text"),
        matched.groupBy("key").agg(collect_set("term").alias(name)),
        "left",
    )
