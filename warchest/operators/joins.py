"""Joins that are robust to skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from warchest.functions.money import total
from warchest.operators.rows import aggregate

Dimension = tuple[DataFrame, Sequence[str]]


def balanced_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner or left (outer, semi, anti) equi-join whose hot keys adaptive query execution can always split.

    Spark broadcasts a side that is small enough and otherwise splits skewed shuffle partitions. Splitting only applies
    when both sides are shuffled for the join itself: a side that was just grouped by the join keys reuses its
    partitioning, leaving a hot key in a single task. Null-safe equality hashes differently from the plain keys, which
    prevents that reuse. Null keys still do not match unless ``nulls_match`` is set.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [f"{key} <=> {alias}" for key, alias in key_aliases.items()]
    if not nulls_match:
        conditions += [
            f"{key} IS NOT NULL AND {alias} IS NOT NULL"
            for key, alias in key_aliases.items()
        ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def shuffled_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``balanced_join`` as a sort-merge join, never a broadcast. Use it when both sides grow with the input.

    Spark estimates size from the compressed source files and ignores the rows added by ``explode``, so a few
    megabytes of Parquet can become a gigabyte-sized broadcast hash table.
    """
    return balanced_join(left_df, right_df.hint("merge"), keys, how)


def join_dimensions(fact_df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Inner-join ``fact_df`` to each (table, keys) dimension in order. Duplicate dimension keys multiply rows."""
    for dim_df, keys in dimensions:
        fact_df = balanced_join(fact_df, dim_df, keys)
    return fact_df


def sum_by_dimensions(
    fact_df: DataFrame,
    dimensions: Sequence[Dimension],
    amount_column: str,
    group_by: Sequence[str],
) -> DataFrame:
    """Sum ``amount_column`` by ``group_by`` over ``join_dimensions(fact_df, dimensions)`` without building the full join.

    Catalyst does not push aggregations below joins. Facts are therefore pre-aggregated to the required grain before
    each join, so a high-volume committee is shuffled as one row per task. Duplicate dimension rows become a multiplier.
    """
    amount_expr = amount_column
    for index, (dim_df, keys) in enumerate(dimensions):
        required_columns = {
            *group_by,
            *(
                key
                for _, remaining_keys in dimensions[index:]
                for key in remaining_keys
            ),
        }
        grain = [column for column in fact_df.columns if column in required_columns]
        attributes = [column for column in dim_df.columns if column in required_columns]
        fact_df = aggregate(fact_df, grain, **{amount_column: total(amount_expr)})
        if set(grain) == set(keys):
            dim_df, amount_expr = dim_df.select(*attributes), amount_column
        else:
            dim_df, amount_expr = (
                aggregate(dim_df, attributes, _copies="count(*)"),
                f"{amount_column} * _copies",
            )
        fact_df = balanced_join(fact_df, dim_df, keys)
    return aggregate(fact_df, group_by, **{amount_column: total(amount_expr)})
