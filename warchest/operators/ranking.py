"""Sorting, top-N, ranking and exact percentiles for monetary amounts, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, row_number

from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate

# Amounts are ranked within buckets of this many dollars. A bucket holds at most 100,000 distinct amounts, and a group
# would have to total a quadrillion dollars to occupy two million buckets.
BUCKET_WIDTH_DOLLARS = 1000


def _descending_sort_keys(amount_col: str, tiebreakers: Sequence[str]) -> list[Column]:
    return [desc_nulls_last(amount_col), *map(asc_nulls_last, tiebreakers)]


def sort_by_amount_desc(
    df: DataFrame, amount_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Sort by ``amount_col`` descending, then ``tiebreakers`` ascending, with nulls last in each."""
    return df.orderBy(*_descending_sort_keys(amount_col, tiebreakers))


def top_n(
    df: DataFrame, n: int, amount_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows of ``sort_by_amount_desc``. Each task keeps its local top N, avoiding a full sort."""
    return sort_by_amount_desc(df, amount_col, tiebreakers).limit(n)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    n: int,
    amount_col: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``. Each task shuffles only its local top N per group."""
    window = Window.partitionBy(*group_cols).orderBy(
        *_descending_sort_keys(amount_col, tiebreakers)
    )
    return df.withColumn("place", row_number().over(window)).filter(
        f"place <= {int(n)}"
    )


def rank_amounts(
    df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null amount, with its rank statistics within the group.

    ``rows_above`` counts the group's rows with a greater amount, ``group_rows`` counts those with a non-null amount,
    and ``group_max`` is the maximum. Equal amounts are pre-aggregated. One window then runs over the amounts in a
    bucket and another over the bucket totals in a group, so window partitions stay small regardless of group size.
    """
    counts = aggregate(
        df.filter(f"{amount_col} IS NOT NULL"),
        [*group_cols, amount_col],
        copies="count(*)",
    )
    counts = counts.selectExpr(
        "*", f"floor({amount_col} / {BUCKET_WIDTH_DOLLARS}) AS band"
    )
    bucket_keys = [*group_cols, "band"]
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    buckets = aggregate(
        counts, bucket_keys, band_rows="sum(copies)", band_max=f"max({amount_col})"
    ).selectExpr(
        *bucket_keys,
        f"sum(band_rows) OVER ({partition_clause} ORDER BY band DESC) - band_rows AS above_band",
        f"sum(band_rows) OVER ({partition_clause}) AS group_rows",
        f"max(band_max) OVER ({partition_clause}) AS group_max",
    )
    above_in_bucket = f"sum(copies) OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY {amount_col} DESC) - copies"
    return balanced_join(counts, buckets, bucket_keys, nulls_match=True).selectExpr(
        *group_cols,
        amount_col,
        f"above_band + {above_in_bucket} AS rows_above",
        "group_rows",
        "group_max",
    )


def discrete_percentile(
    df: DataFrame, amount_col: str, quantile: float, output_col: str
) -> DataFrame:
    """Return one row with the smallest amount whose cumulative distribution reaches ``quantile``, ignoring nulls.

    Unlike Spark's ``percentile_disc``, this preserves the decimal type and never collects all values in one task.
    """
    at_or_above = rank_amounts(df, [], amount_col).filter(
        f"group_rows - rows_above >= {quantile}BD * group_rows"
    )
    return aggregate(at_or_above, [], **{output_col: f"min({amount_col})"})
