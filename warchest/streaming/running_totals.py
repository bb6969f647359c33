"""Persistent running totals whose update cost scales with the batch size rather than the table size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from warchest.operators.rows import aggregate
from warchest.sources.warehouse import Warehouse

EPOCH_BATCHES = 64


class RunningTotals:
    """Maintains sums of ``measures_ddl`` grouped by ``keys_ddl`` in the table ``name``. Null is a valid key value.

    Each batch writes partial sums to its own ``batch_id`` partition, and readers aggregate the partitions. The first
    batch of each epoch writes compacted totals instead, so readers need only the latest epoch. All but the last two
    epochs may be archived.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, keys_ddl: str, measures_ddl: str
    ) -> None:
        self._schema = f"{keys_ddl}, {measures_ddl}"
        self._table = warehouse.table(
            name, f"{self._schema}, epoch BIGINT, batch_id BIGINT", "epoch", "batch_id"
        )
        self._keys = StructType.fromDDL(keys_ddl).names
        self._measures = StructType.fromDDL(measures_ddl)

    def add(self, sums_df: DataFrame, batch_id: int) -> None:
        """Add a batch's partial sums. Reusing a ``batch_id`` overwrites that batch's previous sums."""
        epoch, batch_offset = divmod(batch_id, EPOCH_BATCHES)
        if epoch and not batch_offset:
            sums_df = self._added_up(self._parts(epoch - 1).unionByName(sums_df))
        self._table.replace(
            sums_df.selectExpr("*", f"{epoch}L AS epoch", f"{batch_id}L AS batch_id"),
            [[epoch, batch_id]],
        )

    def read(self) -> DataFrame:
        """Return the totals as of the last stored batch. A total is null if all of its inputs are null."""
        return self._added_up(
            self._parts(max(map(int, self._table.partition_values()), default=0))
        )

    def _parts(self, epoch: int) -> DataFrame:
        folder = (self._table.folder / f"epoch={epoch}").make()
        return folder.spark.read.schema(self._schema).parquet(
            folder.path, recursiveFileLookup=True
        )

    def _added_up(self, partial_sums_df: DataFrame) -> DataFrame:
        sum_exprs = {
            field.name: f"CAST(sum({field.name}) AS {field.dataType.simpleString()})"
            for field in self._measures
        }
        return aggregate(partial_sums_df, self._keys, **sum_exprs)
