"""Pack documents into shards with best-fit decreasing bin packing, never splitting a group.

Spark computes the size of each group and builds a histogram of the sizes. The packing depends only on that histogram
and is returned as runs such as "groups 0 to 70 of size 512 go to shard 3". Spark then numbers the groups of each size
and joins them to their run.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from warchest.llm.bin_packing import Run, best_fit_decreasing, find_min_capacity
from warchest.llm.crowds import split_hot_keys
from warchest.llm.frames import hash_key, temp_column_name
from warchest.operators.joins import balanced_join
from warchest.sources.files import materialize

RECORD_OVERHEAD = 16

# Group sizes are rounded up to this many significant bits: exact below 64 KiB, and within 1 part in 32,768 above.
# This keeps the histogram under 1.7 million rows for any corpus size.
SIZE_BITS = 16

# Number of salt buckets used to number the rows of one size or one shard in parallel.
LANES = 1024

# Runs are joined in pages of this many groups, so that a common size is spread across many tasks.
PAGE_GROUPS = 256


def pack_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group_by: str = "text",
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` within the shard. Shards and slots are contiguous from 0.

    Pass either ``capacity`` (bytes per shard) to keep the shard count low, or the number of ``shards`` to fill evenly.
    Rows with the same ``group_by`` value share a shard, and a group that exceeds the capacity gets its own shard.
    If there are fewer groups than ``shards``, the last shards are empty.

    Size is the text's UTF-8 byte length (0 for null) plus ``RECORD_OVERHEAD``. Null is a valid group key and ID. Ties
    are broken by hash, and duplicate rows get consecutive slots. Empty input returns no rows, and existing ``size``,
    ``shard`` and ``slot`` columns are overwritten. The result does not depend on how ``docs`` is partitioned.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    size = coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD
    row_key = hash_key("doc_id", "text", group_by)
    rows = docs.groupBy(
        row_key.alias("row"), hash_key(group_by).alias("group"), size.alias("size")
    )
    rows = materialize(rows.agg(count("*").alias("copies")), "shard-rows")

    groups = rows.groupBy("group").agg(F.sum(rows.size * rows.copies).alias("size"))
    groups = materialize(
        groups.withColumn("size", _round_up_size(groups.size)), "shard-groups"
    )
    assignments = balanced_join(
        rows, _assign_groups_to_shards(groups, capacity, shards), ["group"]
    ).drop("group")
    slots = _with_running_offset(
        materialize(assignments, "shard-members"), "shard", "row", col("copies")
    )

    key = temp_column_name()
    slots = slots.select(
        col("row").alias(key), "size", "shard", col("number").alias("slot")
    )
    docs = docs.withColumn(key, row_key).drop("size", "shard", "slot")
    regular_docs, hot_key_docs = split_hot_keys(
        docs, col(key), rows.selectExpr("row AS key", "copies", "size AS bytes")
    )
    packed = _assign_slots(regular_docs, slots, [key])
    return (
        packed
        if hot_key_docs is None
        else packed.union(_assign_slots_salted(hot_key_docs, slots, key))
    )


def write_shards(packed: DataFrame, path: str) -> None:
    """Write the result of ``pack_shards`` to the new directory ``path``: one Parquet file per shard, in slot order."""
    packed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _round_up_size(size: Column) -> Column:
    step = call_function(
        "shiftleft",
        lit(1).cast("long"),
        greatest(length(F.bin(size)) - SIZE_BITS, lit(0)),
    )
    return size + pmod(-size, step)


def _assign_groups_to_shards(
    groups: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Assign each ``group`` to a ``shard`` based on its ``size``."""
    size_counts = dict(groups.groupBy("size").count().collect())
    runs = [
        run._asdict()
        for run in best_fit_decreasing(
            size_counts, capacity or find_min_capacity(size_counts, shards)
        )
    ]
    runs = pa.Table.from_pylist(runs, pa.schema(dict.fromkeys(Run._fields, pa.int64())))
    pages = f"explode(sequence(first DIV {PAGE_GROUPS}, (end - 1) DIV {PAGE_GROUPS})) AS page"
    runs = groups.sparkSession.createDataFrame(runs).selectExpr("*", pages)
    numbered_groups = _with_running_offset(groups, "size", "group", lit(1)).selectExpr(
        "*", f"number DIV {PAGE_GROUPS} AS page"
    )
    assignments = numbered_groups.join(runs, ["size", "page"]).filter(
        "first <= number AND number < end"
    )
    return assignments.selectExpr("group", "int(shard) AS shard")


def _assign_slots(docs: DataFrame, slots: DataFrame, join_keys: list[str]) -> DataFrame:
    """Assign consecutive slots to rows with the same ``join_keys``, starting from their entry in ``slots``."""
    duplicate_index = (
        row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)) - 1
    )
    return (
        docs.join(slots, join_keys)
        .withColumn("slot", col("slot") + duplicate_index)
        .drop(*join_keys)
    )


def _assign_slots_salted(
    hot_key_docs: DataFrame, slots: DataFrame, key: str
) -> DataFrame:
    """Run ``_assign_slots`` on salted hot keys. Salts are materialized so that retried tasks see the same values."""
    salt_col = temp_column_name()
    salt = pmod(xxhash64(monotonically_increasing_id()), lit(LANES))
    hot_key_docs = materialize(hot_key_docs.withColumn(salt_col, salt), "shard-crowds")
    buckets = hot_key_docs.groupBy(key, salt_col).count().join(slots, key)
    first_slot = expr(
        f"slot + sum(count) OVER (PARTITION BY {key} ORDER BY {salt_col}) - count"
    )
    return _assign_slots(
        hot_key_docs,
        buckets.withColumn("slot", first_slot).drop("count"),
        [key, salt_col],
    )


def _with_running_offset(
    df: DataFrame, group_col: str, id_col: str, width: Column
) -> DataFrame:
    """Add ``number``, the exclusive prefix sum of ``width`` over rows with the same ``group_col``.

    One window runs within each salt bucket and another over the bucket totals, so no window partition has to hold a
    whole group.
    """
    df = df.withColumns({"lane": pmod(xxhash64(id_col), lit(LANES)), "width": width})

    def sum_preceding(partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("width").over(window) - col("width")

    buckets = df.groupBy(group_col, "lane").agg(F.sum("width").alias("width"))
    buckets = buckets.select(
        group_col, "lane", sum_preceding([group_col], "lane").alias("lane_start")
    )
    offset = col("lane_start") + sum_preceding([group_col, "lane"], id_col)
    return (
        df.join(buckets, [group_col, "lane"])
        .withColumn("number", offset)
        .drop("lane", "lane_start", "width")
    )
