"""Redact personal identifiers and the terms that could disclose them (Sánchez and Batet, 2016).

Each distinct identifier is a protected entity ``c`` with information content ``IC(c) = -log p(c)``. A term ``t``
discloses ``PMI(c; t) = log(p(c, t) / (p(c) p(t)))`` of that, and is risky once this reaches ``IC(c) / alpha``. All
probabilities are fractions of the total corpus row count. Only built-in SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    inline,
    isnull,
    least,
    length,
    lit,
    log,
    lower,
    repeat,
    sort_array,
    substring,
    transform,
    upper,
    when,
)

from warchest.llm.expressions import (
    TERM_SEPARATOR_PATTERN,
    TERM_PATTERN,
    distinct_terms,
    let,
    record,
    valid_text_or_empty,
)
from warchest.llm.frames import join_on_key, hash_key
from warchest.llm.identifiers import (
    PERSONAL_IDENTIFIERS,
    IdentifierPattern,
    find_identifiers,
)
from warchest.llm.sieve import bloom_prefilter
from warchest.llm.spans import matches, replace_spans
from warchest.operators.joins import balanced_join, shuffled_join
from warchest.operators.rows import aggregate
from warchest.sources.files import materialize

TERM_KIND = "term"
REMOVED = "[REMOVED]"

# The common-term list is capped in term count and term length, so it is safe to broadcast for any corpus size.
COMMON_TERMS, COMMON_TERM_BYTES = 50_000, 32
# Only terms in at least this fraction of rows are ranked for that list, so the sort does not grow with the corpus.
COMMON_TERM_FRACTION = 1e-4

# Matches mentions of an entity that appears in only one distinct text.
_SINGLE_TEXT_ENTITY_CONDITION = "copies = entity_rows"

# Terms are located one passage at a time, so no single row holds every term of a long text.
_PASSAGE_PATTERN = f"{TERM_PATTERN}(?:{TERM_SEPARATOR_PATTERN}{TERM_PATTERN}){{0,255}}+"


def first_letters(term: Column) -> Column:
    """Generalise a term to a three-character prefix, e.g. ``941*`` for a postal code; null if its length is <= 3."""
    return when(length(term) > 3, concat(substring(term, 1, 3), lit("*")))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for which identifiers to protect and how aggressively to redact related terms.

    ``alpha`` must be at least 1. At 1, only terms that fully determine an entity are risky; higher values flag more.
    A term co-occurs with an entity if one text contains both, at any distance. One co-occurrence is enough by default,
    since a rare name in a letter can re-identify the address in it; raise ``min_texts`` to require more distinct texts.
    ``generalise`` maps a lowercase term to a broader term, or to null.

    A risky term is redacted in the texts that mention its entity. If ``everywhere`` is set, it is also redacted in all
    other texts once the pair co-occurs in ``min_texts_elsewhere`` distinct texts. This threshold exists because a
    single text makes all its rare words risky, which says nothing about unrelated texts that use them.
    """

    identifiers: Sequence[IdentifierPattern] = PERSONAL_IDENTIFIERS
    alpha: float = 1.25
    min_texts: int = 1
    generalise: Callable[[Column], Column] = first_letters
    everywhere: bool = True
    min_texts_elsewhere: int = 2


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return ``docs`` with the ``spans`` to redact and the ``sanitised`` text.

    Spans have ``start``, ``end``, ``kind`` and ``replacement``, and are sorted by start. An identifier is replaced by
    its kind, e.g. ``[EMAIL]``. A risky term (kind ``term``) is replaced by its generalisation if that is safe, and is
    removed otherwise.

    A text with nothing to redact, whether null, empty or long, has no spans and is unchanged. Duplicate rows each count
    towards the probabilities, but count as one distinct text and get identical results. The disclosure threshold is
    inclusive. Empty input returns no rows, and existing ``spans`` and ``sanitised`` columns are overwritten.
    """
    if policy.alpha < 1 or not policy.identifiers:
        raise ValueError(
            "A policy needs an alpha of at least 1 and something to protect"
        )
    identifier_matches = find_identifiers(valid_text_or_empty(), policy.identifiers)
    texts = docs.select(
        hash_key("text").alias("key"),
        valid_text_or_empty().alias("text"),
        identifier_matches.alias("found"),
    )
    texts = texts.filter("size(found) > 0")
    texts = aggregate(
        texts, ["key"], text="first(text)", found="first(found)", copies="count(*)"
    )
    texts = materialize(texts, "identified-texts")

    total_rows = docs.count()
    candidates = materialize(
        _build_entity_term_pairs(docs, texts, total_rows, policy), "candidate-terms"
    )
    risky_terms = materialize(
        _find_risky_terms(candidates, total_rows, policy), "risky-terms"
    )
    risky_terms = materialize(
        _with_safe_generalisation(risky_terms, policy), "broader-terms"
    )
    global_terms = materialize(
        _find_global_risky_terms(risky_terms, policy), "established-terms"
    )
    replacements = materialize(
        _build_replacements(texts, candidates, risky_terms, global_terms),
        "replacements",
    )
    pii_text_spans = texts.select("key", "found").join(
        _find_term_spans(_mask_identifiers(texts), replacements, ["key", "term"]),
        "key",
        "left",
    )
    redactions = pii_text_spans.unionByName(
        _find_global_term_spans(docs, texts, global_terms), allowMissingColumns=True
    )
    identifier_spans = coalesce(transform("found", _identifier_span), array())
    spans = sort_array(concat(identifier_spans, coalesce("term_spans", array())))
    docs = join_on_key(
        docs, hash_key("text"), redactions.select("key", spans.alias("spans")), "left"
    )
    sanitised = replace_spans(
        valid_text_or_empty(), col("spans"), lambda span: span.replacement
    )
    sanitised = when(isnull("spans"), col("text")).otherwise(sanitised)
    return docs.drop("sanitised").withColumns(
        {"spans": coalesce("spans", array()), "sanitised": sanitised}
    )


def _entity_key(span: Column) -> Column:
    return concat_ws(":", span.kind, lower(span.value))


def _with_generalisations(terms: Column, policy: SanitisationPolicy) -> Column:
    return let(
        terms,
        lambda bound_terms: array_union(
            bound_terms, transform(bound_terms, lambda term: policy.generalise(term))
        ),
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per text ``key`` and ``entity``, with the row counts ``copies`` and ``entity_rows``.

    Entities found in exactly the same texts have the same risky terms, so only one representative is kept. This avoids
    a cross product of entities and terms for texts such as long address lists.
    """
    entity = explode(array_distinct(transform("found", _entity_key)))
    mentions = texts.select("key", "copies", entity.alias("entity"))
    signature_aggs = {
        "entity_rows": "sum(copies)",
        "high": "bit_xor(key.high)",
        "low": "bit_xor(key.low)",
    }
    entities = aggregate(
        aggregate(mentions, ["entity"], **signature_aggs),
        list(signature_aggs),
        entity="min(entity)",
    )
    return balanced_join(mentions, entities.select("entity", "entity_rows"), ["entity"])


def _is_risky(together: Column, total_rows: int, policy: SanitisationPolicy) -> Column:
    """Check whether an entity-term pair that co-occurs in ``together`` rows reaches the PMI disclosure threshold."""
    information_content = log(total_rows / col("entity_rows"))
    pmi = information_content + log(together / col("term_rows"))
    return (pmi > 0) & (pmi >= information_content / policy.alpha)


def _build_entity_term_pairs(
    docs: DataFrame, texts: DataFrame, total_rows: int, policy: SanitisationPolicy
) -> DataFrame:
    """Pair each mention with every ``term`` or generalisation in its text, adding the document frequency ``term_rows``.

    A pair is pruned only if the term is so common that it would be safe even if every row with the entity contained it.
    That cutoff rises with the entity's row count, so terms above the cutoff for a text's most frequent entity are never
    paired. Terms absent from ``texts`` need no count and are prefiltered before the shuffle.
    """
    term = explode(
        _with_generalisations(distinct_terms(valid_text_or_empty()), policy)
    ).alias("term")
    relevant_terms = bloom_prefilter(docs.select(term), texts.select(term), ["term"])
    frequencies = materialize(
        aggregate(relevant_terms, ["term"], term_rows="count(*)"), "term-counts"
    )
    mentions = materialize(_extract_mentions(texts), "mentions")
    # Round up so that borderline cases are decided by the exact check below.
    max_term_rows = f"ceil({total_rows} * pow(max(entity_rows) / {total_rows or 1}, {1 / policy.alpha}D))"
    texts = shuffled_join(
        texts.select("key", "text"),
        aggregate(mentions, ["key"], most_rows=max_term_rows),
        ["key"],
    )
    terms = _drop_common_terms(
        texts.select("key", "most_rows", term), frequencies, total_rows
    )
    terms = shuffled_join(terms, frequencies, ["term"])
    pairs = shuffled_join(
        terms.filter("term_rows <= most_rows").drop("most_rows"), mentions, ["key"]
    )
    return pairs.filter(
        _is_risky(least("entity_rows", "term_rows"), total_rows, policy)
    )


def _drop_common_terms(
    terms: DataFrame, frequencies: DataFrame, total_rows: int
) -> DataFrame:
    """Drop the most common terms, which make up most of any text, where their frequency exceeds ``most_rows``."""
    common = frequencies.filter(
        f"term_rows >= {int(total_rows * COMMON_TERM_FRACTION)} AND octet_length(term) <= {COMMON_TERM_BYTES}"
    )
    common = (
        common.orderBy(desc("term_rows"), "term")
        .limit(COMMON_TERMS)
        .withColumnRenamed("term", "common")
    )
    return terms.join(
        broadcast(common), expr("term = common AND term_rows > most_rows"), "left_anti"
    )


def _find_risky_terms(
    candidates: DataFrame, total_rows: int, policy: SanitisationPolicy
) -> DataFrame:
    """Return each ``entity`` with every ``term`` or generalisation that reaches its disclosure threshold.

    Most entities occur in only one text. Their pairs skip aggregation and keep that text's ``key``; it is null for the
    other pairs.
    """
    pair_columns = ["entity", "term", "entity_rows", "term_rows"]
    single_text_pairs = candidates.filter(_SINGLE_TEXT_ENTITY_CONDITION).selectExpr(
        *pair_columns, "copies AS together", "1L AS texts", "key"
    )
    multi_text_pairs = aggregate(
        candidates.filter(f"NOT {_SINGLE_TEXT_ENTITY_CONDITION}"),
        pair_columns,
        together="sum(copies)",
        texts="count(*)",
    )
    pairs = single_text_pairs.unionByName(multi_text_pairs, allowMissingColumns=True)
    is_risky = (pairs.texts >= policy.min_texts) & _is_risky(
        pairs.together, total_rows, policy
    )
    return pairs.filter(is_risky).select("key", "entity", "term", "texts")


def _with_safe_generalisation(
    risky_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Add each term's generalisation as ``broader``, or null if it is also risky for that entity."""
    risky_lookup = risky_terms.selectExpr(
        "entity", "term AS broader", "true AS risky_too"
    )
    risky_terms = risky_terms.withColumn(
        "broader", policy.generalise(risky_terms.term).cast("string")
    )
    risky_terms = balanced_join(
        risky_terms,
        bloom_prefilter(risky_lookup, risky_terms, ["broader"]),
        ["entity", "broader"],
        "left",
    )
    return risky_terms.selectExpr(
        "key", "entity", "term", "texts", "if(risky_too, NULL, broader) AS broader"
    )


def _merge_generalisations(risky_terms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate to one row per ``by``, setting ``broader`` to null unless it is safe for every entity in the group."""
    return aggregate(
        risky_terms, by, broader="if(count(broader) = count(*), min(broader), NULL)"
    )


def _find_global_risky_terms(
    risky_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each ``term`` to redact across the whole corpus, with its safe ``broader`` term or null."""
    return _merge_generalisations(
        risky_terms.filter(
            lit(policy.everywhere) & (risky_terms.texts >= policy.min_texts_elsewhere)
        ),
        ["term"],
    )


def _join_with_prefilter(
    terms: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join ``terms`` to ``lookup``. Few terms match, so a Bloom filter is applied before the shuffle."""
    return shuffled_join(bloom_prefilter(terms, lookup, join_keys), lookup, join_keys)


def _find_texts_with_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each row of ``terms`` to the ``key`` of every text that contains its ``term``."""
    return _join_with_prefilter(
        texts.select("key", explode(distinct_terms(texts.text)).alias("term")),
        terms,
        ["term"],
    )


def _find_global_term_spans(
    docs: DataFrame, texts: DataFrame, global_terms: DataFrame
) -> DataFrame:
    """Return the ``key`` and ``term_spans`` of each text that contains one of ``global_terms`` but no identifier.

    These texts can make up most of the corpus, so they are searched map-side and never shuffled or materialized.
    """
    corpus = docs.select(
        hash_key("text").alias("key"), valid_text_or_empty().alias("text")
    )
    keys = (
        _find_texts_with_terms(corpus, global_terms)
        .select("key")
        .distinct()
        .join(texts, "key", "left_anti")
    )
    keys = materialize(keys, "exposed-keys")
    return _find_term_spans(
        bloom_prefilter(corpus, keys, ["key"]), global_terms, ["term"]
    ).join(keys, "key")


def _build_replacements(
    texts: DataFrame,
    candidates: DataFrame,
    risky_terms: DataFrame,
    global_terms: DataFrame,
) -> DataFrame:
    """Return one row per text ``key`` and risky ``term``, with its safe ``broader`` term or null."""
    multi_text_pairs = candidates.filter(f"NOT {_SINGLE_TEXT_ENTITY_CONDITION}")
    columns = ["key", "term", "broader"]
    multi_text_pairs = balanced_join(
        multi_text_pairs,
        risky_terms.filter("key IS NULL").drop("key"),
        ["entity", "term"],
    )
    local_terms = (
        risky_terms.filter("key IS NOT NULL")
        .select(*columns)
        .unionByName(multi_text_pairs.select(*columns))
    )
    return _merge_generalisations(
        local_terms.unionByName(_find_texts_with_terms(texts, global_terms)),
        ["key", "term"],
    )


def _mask_identifiers(texts: DataFrame) -> DataFrame:
    """Return each ``key`` and ``text`` with identifiers replaced by spaces, preserving character offsets."""
    masked_text = replace_spans(
        texts.text, texts.found, lambda span: repeat(lit(" "), span.end - span.start)
    )
    return texts.select("key", masked_text.alias("text"))


def _find_term_spans(
    texts: DataFrame, replacements: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Collect all occurrences of the terms to replace as ``term_spans`` per ``key``. Duplicate texts are allowed."""
    passage = explode(
        let(texts.text, lambda bound_text: matches(bound_text, _PASSAGE_PATTERN))
    )
    passages = texts.select("key", passage.alias("passage"))
    terms = passages.select(
        "key",
        col("passage.start").alias("at"),
        inline(matches(col("passage.value"), TERM_PATTERN)),
    )
    terms = terms.selectExpr(
        "key", "at + start AS start", "at + end AS end", "lower(value) AS term"
    )
    span = f"struct(start, end, '{TERM_KIND}' AS kind, coalesce(broader, '{REMOVED}') AS replacement)"
    return aggregate(
        _join_with_prefilter(terms, replacements, join_keys),
        ["key"],
        term_spans=f"collect_set({span})",
    )


def _identifier_span(span: Column) -> Column:
    label = concat(lit("["), upper(span.kind), lit("]"))
    return record(start=span.start, end=span.end, kind=span.kind, replacement=label)
