"""Exact set overlap and text similarity joins that avoid an all-pairs comparison.

Both use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with elements ordered by ascending frequency, two sets
with sufficient overlap must share one of their rarer elements, so frequent elements never generate candidate pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from warchest.operators.joins import balanced_join, shuffled_join
from warchest.operators.rows import aggregate
from warchest.sources.files import materialize

# Items that share a join key are salted into tiles of about this size, to spread pair generation across tasks.
TILE_SIZE = 256


def find_overlapping_sets(members: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Find all set pairs ``a < b`` within a scope that share two or more elements, with ``shared`` and ``jaccard``.

    ``members`` has the ``scope`` columns, ``item`` (the set ID) and ``element``; duplicates are ignored. Each set uses
    the join strategy with the lower measured cost: joining on single elements or, if it has a small number of
    high-frequency elements, joining on element pairs.
    """
    members = materialize(members.distinct(), "members")
    element_counts = aggregate(members, [*scope, "element"], holders="count(*)").filter(
        "holders > 1"
    )
    shared = materialize(
        balanced_join(members, element_counts, ["element", *scope]), "shared-members"
    )
    sets = aggregate(
        shared,
        [*scope, "item"],
        last="max(struct(holders, element))",
        element_pairs="double(count(*)) * (count(*) - 1) / 2",
        cost="sum(holders - 1) - max(holders - 1)",
    )
    sets = materialize(sets.filter("element_pairs > 0"), "sets")
    pair_index = materialize(_element_pairs(shared, sets, scope), "element-pairs")
    sets = balanced_join(
        sets,
        pair_index.selectExpr(*scope, "item", "true AS keyed").distinct(),
        ["item", *scope],
        "left",
    )

    # Two sets with n elements in common match on n (n - 1) / 2 element pairs.
    pair_matches = _join_candidate_pairs(
        pair_index, pair_index, ["both", *scope]
    ).filter("a < b")
    overlaps_by_pair = aggregate(
        pair_matches,
        [*scope, "a", "b"],
        shared="bigint(round((1 + sqrt(1 + 8 * count(*))) / 2))",
    )
    pairs = overlaps_by_pair.unionByName(_overlaps_by_element(shared, sets, scope))
    sizes = aggregate(members, [*scope, "item"], size="count(*)")
    for side in "ab":
        pairs = balanced_join(
            pairs, sizes.toDF(*scope, side, f"size_{side}"), [side, *scope]
        )
    return pairs.selectExpr(
        *scope, "a", "b", "shared", "shared / (size_a + size_b - shared) AS jaccard"
    )


def find_similar_texts(
    texts: DataFrame, scope: Sequence[str], threshold: float
) -> DataFrame:
    """Find all text pairs ``a < b`` within a scope whose trigram Jaccard ``similarity`` is at least ``threshold``.

    ``texts`` has the ``scope`` columns and ``item``, with no duplicate rows. The first two trigrams a similar pair
    shares lie within a short, rarest-first prefix of both texts. The join keys are therefore pairs of prefix trigrams,
    which are far more selective than single trigrams; the position of the second bounds the remaining overlap.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("The threshold must be above 0.5 and at most 1")
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def meets_threshold(shared: str) -> str:
        return f"({shared}) * {numerator + denominator}L >= (size_a + size_b) * {numerator}L"

    grams = texts.selectExpr(*scope, "item", f"explode({trigrams('item')}) AS gram")
    grams_with_counts = shuffled_join(
        grams, aggregate(grams, [*scope, "gram"], texts="count(*)"), ["gram", *scope]
    )
    rarest_first = "sort_array(collect_list(struct(texts, gram))).gram"
    sorted_grams = aggregate(
        grams_with_counts, [*scope, "item"], size="count(*)", grams=rarest_first
    )
    prefix_length = (
        f"int(least(size, size * {denominator - numerator} DIV {denominator} + 2))"
    )
    keys = (
        sorted_grams.selectExpr(
            "*", f"explode(sequence(int(least(size, 2)), {prefix_length})) AS second"
        )
        .selectExpr("*", "explode(slice(grams, 1, greatest(second - 1, 1))) AS first")
        .selectExpr(
            *scope,
            "item",
            "size",
            "second",
            "xxhash64(first, element_at(grams, second)) AS key",
        )
    )
    keys = materialize(keys, "trigram-keys")
    # The shorter text of a pair tolerates fewer unmatched trigrams, so it is indexed by an even shorter prefix.
    in_index_prefix = (
        f"(2 + size - second) * {numerator + denominator}L >= 2 * size * {numerator}L"
    )
    key_counts = aggregate(
        keys, [*scope, "key"], holders=f"count_if({in_index_prefix})", texts="count(*)"
    )
    keys = materialize(
        shuffled_join(
            keys, key_counts.filter("holders > 0 AND texts > 1"), ["key", *scope]
        ),
        "contested",
    )
    candidates = (
        _join_candidate_pairs(
            keys, keys.filter(in_index_prefix), ["key", *scope], "size", "second"
        )
        .filter(meets_threshold("2 + least(size_a - second_a, size_b - second_b)"))
        .filter("size_b < size_a OR size_b = size_a AND b < a")
    )
    # Each candidate is verified once, after the aggregation. If the count were nullable, Catalyst would infer a null
    # check from the filter below and push a copy of the whole verification expression into the join.
    verified = aggregate(
        candidates,
        [*scope, "a", "b"],
        size_a="max(size_a)",
        size_b="max(size_b)",
        shared=f"coalesce(size(array_intersect({trigrams('a')}, {trigrams('b')})), 0)",
    )
    similarity = "shared / (size_a + size_b - shared) AS similarity"
    similar_pairs = verified.filter(meets_threshold("shared"))
    return similar_pairs.selectExpr(
        *scope, "least(a, b) AS a", "greatest(a, b) AS b", similarity
    )


def pairs_within_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all pairs ``a < b`` of ``item`` values that share ``keys``. Large groups are split across tasks."""
    sizes = aggregate(df, keys, holders="count(*)").filter("holders > 1")
    members = shuffled_join(df, sizes, keys)
    return _join_candidate_pairs(members, members, keys).filter("a < b")


def trigrams(text: str) -> str:
    """Build a SQL expression for the distinct trigrams (three consecutive code points) in ``text``."""
    return f"array_distinct(regexp_extract_all({text}, '(?s)(?=(...)).'))"


def _element_pairs(
    shared: DataFrame, sets: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return all element pairs (``both``) of the sets where joining on pairs yields fewer rows than on elements."""
    set_keys = ["item", *scope]
    eligible = balanced_join(
        shared, sets.filter("element_pairs < cost"), set_keys
    ).select(*set_keys, "element", "cost")
    pairs = balanced_join(
        eligible, eligible.selectExpr(*set_keys, "element AS other"), set_keys
    ).filter("element < other")
    pairs = materialize(
        pairs.selectExpr(*set_keys, "cost", "struct(element, other) AS both"),
        "all-element-pairs",
    )
    pairs = balanced_join(
        pairs, aggregate(pairs, [*scope, "both"], holders="count(*)"), ["both", *scope]
    )
    selected_sets = aggregate(
        pairs, set_keys, saving="max(cost) - sum(holders)"
    ).filter("saving > 0")
    return balanced_join(pairs, selected_sets, set_keys, "left_semi").drop("cost")


def _overlaps_by_element(
    shared: DataFrame, sets: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Compute the overlaps in which at least one set is not ``keyed`` by its element pairs.

    Each set's prefix excludes its most frequent element, so an element present in every set generates no candidates.
    Only the rarer of a pair's two excluded elements can be in both sets, which is checked with a single lookup.
    """
    prefixes = balanced_join(shared, sets, ["item", *scope]).filter(
        "element != last.element"
    )
    candidates = _join_candidate_pairs(
        prefixes.filter("keyed IS NULL"), prefixes, ["element", *scope], "last", "keyed"
    )
    pairs = aggregate(
        candidates.filter("a < b OR keyed_b"),
        [
            *scope,
            "a",
            "b",
            "least(last_a, last_b).element AS element",
            "if(last_a < last_b, b, a) AS item",
        ],
        met="count(*)",
    )
    pairs = balanced_join(pairs, shared, ["element", "item", *scope], "left")
    overlap_expr = "met + int(holders IS NOT NULL) AS shared"
    return pairs.selectExpr(
        *scope, "least(a, b) AS a", "greatest(a, b) AS b", overlap_expr
    ).filter("shared >= 2")


def _join_candidate_pairs(
    probe_df: DataFrame,
    index_df: DataFrame,
    keys: Sequence[str],
    *passthrough_cols: str,
) -> DataFrame:
    """Pair each ``item`` in ``probe_df`` (as ``a``) with each one in ``index_df`` (as ``b``) with the same ``keys``.

    On both sides, ``holders`` is an upper bound on the number of indexed items for the key.
    """
    num_tiles = f"ceil(holders / {TILE_SIZE})"
    # The join fans out, so set the partition count explicitly: adaptive coalescing only considers the input size.
    num_partitions = int(probe_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_join_side(df: DataFrame, alias: str, tile_expr: str) -> DataFrame:
        columns = [
            f"{tile_expr} AS tile",
            f"item AS {alias}",
            *(f"{column} AS {column}_{alias}" for column in passthrough_cols),
        ]
        return df.selectExpr(*keys, *columns).repartition(num_partitions, *keys, "tile")

    replicated_df = salt_join_side(
        probe_df, "a", f"explode(sequence(0L, {num_tiles} - 1))"
    )
    return replicated_df.join(
        salt_join_side(index_df, "b", f"pmod(xxhash64(item), {num_tiles})").hint(
            "merge"
        ),
        [*keys, "tile"],
    )
