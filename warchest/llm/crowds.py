"""Skew handling for hot keys: rows duplicated so often that hash partitioning cannot spread them across tasks.

Examples include a file that was loaded a million times, or empty texts with no id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from warchest.llm.frames import temp_column_name
from warchest.operators.joins import balanced_join
from warchest.sources.files import materialize

# A duplicated key is hot when its rows exceed this many bytes, counting text plus ``ROW_OVERHEAD_BYTES`` per row.
CROWD_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64

# Broadcast up to this many hot keys. Larger sets are shuffled and rely on AQE to split the skewed partitions.
MAX_BROADCAST_KEYS = 500_000


def split_hot_keys(
    df: DataFrame, key: Column, key_counts: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows that are safe to shuffle on ``key`` and hot-key rows (``None`` if no key is hot).

    ``key_counts`` holds each ``key`` with its row count (``copies``) and the size of one row (``bytes``). Every row
    appears unchanged in exactly one of the two results. Hot keys require a second scan of ``df``.
    """
    key_column = temp_column_name()
    hot_keys = key_counts.filter(
        f"copies > 1 AND copies * (bytes + {ROW_OVERHEAD_BYTES}) > {CROWD_BYTES}"
    )
    if not (num_hot_keys := hot_keys.count()):
        return df, None
    keyed_df, hot_keys = df.withColumn(key_column, key), materialize(
        hot_keys.selectExpr(f"key AS {key_column}"), "crowded-keys"
    )
    hot_keys = broadcast(hot_keys) if num_hot_keys <= MAX_BROADCAST_KEYS else hot_keys
    regular_df, hot_df = (
        balanced_join(keyed_df, hot_keys, [key_column], how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    return regular_df.drop(key_column), hot_df.drop(key_column)
