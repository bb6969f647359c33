"""General-purpose DataFrame helpers for unions, aggregations, projections and filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from warchest.functions.literals import Scalar, literal
from warchest.functions.money import TOTAL_TYPE


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate(df: DataFrame, by: Sequence[str], **measures: str) -> DataFrame:
    """Group by the ``by`` expressions and compute a column for each named aggregate expression."""
    return df.groupBy(*map(expr, by)).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def with_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace a column for each named SQL expression."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def filter_without_pushdown(
    df: DataFrame, condition: str, columns: Sequence[str]
) -> DataFrame:
    """Filter on ``condition`` and select ``columns``, using a generator to block predicate pushdown.

    Pushdown hurts when it duplicates an expensive expression or prevents a shuffle from being reused.
    """
    return df.selectExpr(
        f"inline(if({condition}, array(struct({', '.join(columns)})), NULL))"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Scalar]], schema: str
) -> DataFrame:
    """Create a small DataFrame of job metadata from SQL literals, so no Python worker is needed."""
    structs = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS ARRAY<STRUCT<{schema}>>))"
    )


def control_totals(
    spark: SparkSession,
    tables: Mapping[tuple[str, ...], tuple[DataFrame, str | None]],
    label_cols: Sequence[str],
    amount_type: str = TOTAL_TYPE,
) -> DataFrame:
    """Compute ``row_count`` and total ``amount`` for several tables, including empty ones, in one aggregation.

    ``tables`` maps each tuple of ``label_cols`` values to a table and its amount column, if it has one.
    """
    dfs = [
        create_literal_df(
            spark, tables, ", ".join(f"{label} STRING" for label in label_cols)
        )
    ]
    for label_values, (df, amount_col) in tables.items():
        label_exprs = (
            f"{literal(value)} AS {label}"
            for label, value in zip(label_cols, label_values, strict=True)
        )
        dfs.append(
            df.selectExpr(
                *label_exprs,
                "1 AS present",
                f"CAST({amount_col or 'NULL'} AS {amount_type}) AS amount",
            )
        )
    return aggregate(
        union_all(dfs),
        label_cols,
        row_count="count(present)",
        amount=f"CAST(sum(amount) AS {amount_type})",
    )
