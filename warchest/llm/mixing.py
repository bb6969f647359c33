"""Mix sources to target weights using hash-threshold sampling, without sorting any documents.

Each source is repeated for as many full epochs as its target allows. The remainder is filled with documents whose hash
is below a threshold. A histogram of tokens by hash bucket locates the bucket containing the threshold, and only that
bucket is refined further. Since the hash is the same for every budget, a smaller mix is a subset of each larger one.
The implementation uses only built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from warchest.llm.expressions import valid_text_or_empty, word_count
from warchest.llm.frames import join_on_key, hash_key, temp_column_name, expand_struct
from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate, union_all
from warchest.sources.files import materialize

# Three levels of 4,096 buckets resolve 69 billion hash values, so the last boundary bucket holds about one document.
BUCKET_BITS = 12
HISTOGRAM_LEVELS = 3

# Tables with one narrow row per source are broadcast up to this many rows. Larger ones use a shuffle join.
BROADCAST_ROWS = 200_000

# Inputs to the sampling hash. Including the text distinguishes documents with missing or duplicate ids.
IDENTITY_COLUMNS = ("doc_id", "text")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    size: Column | None = None,
    identity: Sequence[str] = IDENTITY_COLUMNS,
    seed: int = 0,
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and hash ``threshold`` for each ``budget`` and ``source``.

    A budget is a fraction of the total ``size`` (word count by default) of all documents. It is allocated to sources in
    proportion to their ``weight`` in ``weights``. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources by weight. The threshold is chosen to get closest to the target, so
    the error is at most half a document.

    Null is treated as a separate source. Sources without a positive weight get no allocation, and multiple weights for
    a source are summed. A null text or size counts as 0. Rows that match on all ``identity`` columns are treated as one
    document and are included or excluded together. Empty input yields an empty plan, and the plan is deterministic.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError(
            "Give budgets that are not negative and allow at least one epoch"
        )
    size = greatest(
        (word_count(valid_text_or_empty()) if size is None else size).cast("long"),
        lit(0),
    )
    sample_hash = _sampling_hash(lit(seed), identity)
    doc_sizes = materialize(
        docs.select("source", sample_hash.alias("draw"), size.alias("size")),
        "mix-sizes",
    )

    weights = aggregate(
        weights.filter("weight > 0"), ["source"], weight="double(sum(weight))"
    )
    sources = aggregate(doc_sizes, ["source"], source_size="sum(size)")
    sources = materialize(
        balanced_join(sources, weights, ["source"], "left", nulls_match=True),
        "mix-sources",
    )
    count, total = sources.agg(F.count("*"), F.sum("source_size")).first()
    plan = union_all(
        _allocate_budget(sources, budget, total or 0, max_epochs)
        for budget in sorted(set(budgets))
    )
    plan = plan.withColumn("key", hash_key("source"))

    remainders = plan.selectExpr(
        "budget", "key", "target - epochs * source_size AS wanted"
    ).filter("wanted > 0")
    doc_sizes = doc_sizes.select(hash_key("source").alias("key"), "draw", "size")
    plan = plan.join(
        _compute_hash_thresholds(doc_sizes, remainders, count * len(budgets)),
        ["budget", "key"],
        "left",
    )
    columns = [
        "budget",
        "source",
        "source_size",
        "target",
        "epochs",
        "coalesce(threshold, 0) AS threshold",
    ]
    sampling_params = {"seed": lit(seed), "identity": lit(list(identity))}
    return materialize(
        plan.selectExpr(*columns).withColumns(sampling_params), "mix-plan"
    )


def count_repeats(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Add each document's number of ``repeats`` in the mix, along with its source's ``source_size`` and ``target``.

    Documents whose source is missing from ``plan`` get zero repeats. Existing columns with these names are overwritten.
    """
    allocation_col = temp_column_name()
    return expand_struct(
        _with_allocation(docs, allocation_col, plan, budget), col(allocation_col)
    ).drop(allocation_col)


def mix_sources(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated the number of times computed by ``count_repeats``."""
    allocation_col = temp_column_name()
    repeats = explode(array_repeat(lit(0), col(allocation_col).repeats))
    return (
        _with_allocation(docs, allocation_col, plan, budget)
        .withColumn(allocation_col, repeats)
        .drop(allocation_col)
    )


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    # The sort is distributed. Only the per-partition counts go through the unpartitioned window.
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    sorted_sources = sorted_sources.withColumns(
        {"part": spark_partition_id(), "number": monotonically_increasing_id()}
    )
    sorted_sources = materialize(sorted_sources, "mix-source-order")
    partition_stats = aggregate(
        sorted_sources, ["part"], sources="count(*)", first_number="min(number)"
    )
    offsets = partition_stats.selectExpr(
        "part", "sum(sources) OVER (ORDER BY part) - sources - first_number AS shift"
    )
    weight = get(lit(list(cycle)), expr(f"int((number + shift) % {len(cycle)})"))
    return sorted_sources.join(offsets, "part").select("source", weight.alias("weight"))


def _sampling_hash(seed: Column, identity: Sequence[str] = IDENTITY_COLUMNS) -> Column:
    return shiftrightunsigned(
        xxhash64(seed, *identity), 64 - HISTOGRAM_LEVELS * BUCKET_BITS
    )


def _broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    return broadcast(df) if count <= BROADCAST_ROWS else df


def _allocate_budget(
    sources: DataFrame, budget: float, total: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from sources capped at ``max_epochs``."""
    size_cap = col("source_size") * max_epochs
    tokens_per_weight = 0.0
    prev_capped_count = None
    while True:
        is_capped = col("weight") * tokens_per_weight >= size_cap
        stats = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, size_cap)),
            F.sum(when(~is_capped, col("weight"))),
        )
        capped_count, capped_tokens, uncapped_weight = stats.first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        tokens_per_weight = max(
            tokens_per_weight, (budget * total - (capped_tokens or 0)) / uncapped_weight
        )
        prev_capped_count = capped_count
    target = least(coalesce("weight", lit(0.0)) * tokens_per_weight, size_cap)
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0)).cast("int")
    return sources.withColumns(
        {"budget": lit(float(budget)), "target": target, "epochs": epochs}
    )


def _compute_hash_thresholds(
    doc_sizes: DataFrame, remainders: DataFrame, count: int
) -> DataFrame:
    """Find the hash thresholds whose sample sizes best match ``remainders``, for up to ``count`` budget-source pairs."""
    boundaries = remainders.withColumn("bucket", lit(0).cast("long"))
    for level in range(1, HISTOGRAM_LEVELS + 1):
        bucket_expr = f"shiftright(draw, {(HISTOGRAM_LEVELS - level) * BUCKET_BITS})"
        histogram = aggregate(
            doc_sizes, ["key", f"{bucket_expr} AS part"], tokens="sum(size)"
        )
        histogram = histogram.withColumn("bucket", shiftright("part", BUCKET_BITS))
        sub_buckets = histogram.join(
            _broadcast_if_small(boundaries.drop("tokens"), count), ["key", "bucket"]
        )
        preceding_tokens = expr(
            "sum(tokens) OVER (PARTITION BY budget, key ORDER BY part) - tokens"
        )
        sub_buckets = sub_buckets.withColumn(
            "wanted", sub_buckets.wanted - preceding_tokens
        )
        boundary_expr = "max(struct(part AS bucket, wanted, tokens))"
        boundaries = aggregate(
            sub_buckets.filter("wanted >= 0"), ["budget", "key"], last=boundary_expr
        )
        boundaries = boundaries.select("budget", "key", "last.*")
        if level < HISTOGRAM_LEVELS:
            boundaries = materialize(boundaries, "mix-boundaries")
            boundary_keys = _broadcast_if_small(
                boundaries.select("key", "bucket"), count
            )
            doc_sizes = doc_sizes.withColumn("bucket", expr(bucket_expr)).join(
                boundary_keys, ["key", "bucket"], "left_semi"
            )
            doc_sizes = materialize(doc_sizes.drop("bucket"), "mix-boundary-rows")
    return boundaries.selectExpr(
        "budget", "key", "bucket + int(2 * wanted >= tokens) AS threshold"
    )


def _with_allocation(
    docs: DataFrame, name: str, plan: DataFrame, budget: float
) -> DataFrame:
    """Add a struct column ``name`` to ``docs`` with the fields ``source_size``, ``target`` and ``repeats``."""
    plan_row_count, budget_row_count, identity = plan.agg(
        F.count("*"), count_if(plan.budget == budget), F.max("identity")
    ).first()
    if plan_row_count and not budget_row_count:
        raise ValueError(f"The plan has no budget {budget}")
    plan_struct = struct("source_size", "target", "epochs", "threshold", "seed")
    plan = plan.filter(plan.budget == budget).select(
        hash_key("source").alias("key"), plan_struct.alias(name)
    )
    docs = join_on_key(
        docs, hash_key("source"), _broadcast_if_small(plan, budget_row_count), "left"
    )
    source_plan = col(name)
    repeats = coalesce(
        source_plan.epochs
        + (
            _sampling_hash(source_plan.seed, identity or ()) < source_plan.threshold
        ).cast("int"),
        lit(0),
    )
    allocation = struct(
        source_plan.source_size.alias("source_size"),
        source_plan.target.alias("target"),
        repeats.alias("repeats"),
    )
    return docs.withColumn(name, allocation)
