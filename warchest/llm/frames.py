"""Helpers for adding result columns to a DataFrame while preserving its other columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from warchest.functions.fingerprints import fingerprint
from warchest.operators.joins import balanced_join


def hash_key(*columns: str) -> Column:
    """Return a 128-bit hash of ``columns``. It is never null, so it is safe to use as a join key."""
    # Match the type the key has after a Parquet round trip. Casting inside a join would cause a second shuffle.
    return expr(fingerprint(columns)).cast("STRUCT<high: BIGINT, low: BIGINT>")


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column of the same name."""
    temp_column = temp_column_name()
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {name: col(temp_column)[name] for name in df.schema[temp_column].dataType.names}
    ).drop(temp_column)


def join_on_key(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, matching the ``key`` expression against the lookup's ``key`` column.

    The lookup's other columns are added, replacing any of the same name. Spark can split skewed keys in this join.
    """
    key_column = temp_column_name()
    keyed_df = df.withColumn(key_column, key).drop(*lookup_df.drop("key").columns)
    return balanced_join(
        keyed_df,
        lookup_df.withColumnRenamed("key", key_column),
        [key_column],
        how,
        nulls_match=True,
    ).drop(key_column)
