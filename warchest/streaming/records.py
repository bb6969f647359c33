"""Streaming jobs that write records with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from warchest.datasets import Dataset, select_datasets
from warchest.functions.fingerprints import fingerprint
from warchest.functions.money import total
from warchest.functions.text import is_nonblank_line
from warchest.ingest.loading import (
    IS_LOADED,
    IS_REJECTED,
    OUTCOME,
    select_control_metrics,
)
from warchest.operators.records import parse_records
from warchest.operators.rows import (
    aggregate,
    create_literal_df,
    union_all,
    with_columns,
)
from warchest.runs import run_concurrently
from warchest.sources.downloads import DOWNLOAD_COLUMNS, filter_lines_by_datasets
from warchest.sources.inputs import TableFolder, open_tables
from warchest.sources.table import Table
from warchest.sources.warehouse import Warehouse, record_schema
from warchest.streaming.replay import DEFAULT_NUM_BATCHES, Sink, replay

_CONTRIBUTIONS_DATASET = "individual_contributions"
_BLANK_LINES_SCHEMA = (
    "dataset STRING, cycle_year INT, run_date DATE, blank_lines BIGINT, batch_id BIGINT"
)
# The two halves of the content hash. Spark sorts two numeric columns much faster than one struct.
_CONTENT_HASH_COLUMNS = ["high", "low"]
# The planner's estimate for a source of unknown size is in the exabytes.
_UNKNOWN_SIZE_BYTES = 1 << 50


def stream_line_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Iterable[str | Dataset] | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream raw lines into typed tables under ``<output>/live/records`` and return control totals per download."""
    warehouse = Warehouse(spark, output)
    tables = TableFolder(spark, data_dir)
    selected_datasets = select_datasets(datasets)
    sink = make_typed_records_sink(selected_datasets, warehouse)
    replay(
        tables.location("bulk_lines"),
        tables.lines().schema,
        sink,
        warehouse,
        "lines",
        deliveries,
    )
    metric_dfs = [
        select_control_metrics(_record_table(warehouse, dataset).read(), dataset)
        for dataset in selected_datasets
    ]
    return aggregate(
        union_all([*metric_dfs, _blank_line_table(warehouse).read()]),
        DOWNLOAD_COLUMNS,
        loaded_rows=f"count_if({IS_LOADED})",
        rejected_rows=f"count_if({IS_REJECTED})",
        skipped_lines="coalesce(sum(blank_lines), 0)",
        amount=total("amount", where=IS_LOADED),
    )


def stream_dedup_contributions(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream the gifts from people into ``<output>/live/distinct_contributions``, leaving out every repeated row."""
    warehouse = Warehouse(spark, output)
    tables = open_tables(spark, data_dir)
    schema = tables.dataset(_CONTRIBUTIONS_DATASET).schema
    replay(
        tables.location(_CONTRIBUTIONS_DATASET),
        schema,
        make_distinct_contributions_sink(warehouse),
        warehouse,
        "distinct_contributions",
        deliveries,
    )
    deduplicated_df = _distinct_contribution_table(warehouse, schema).read()
    return deduplicated_df.select(
        *"sub_id cycle_year cmte_id tran_id name transaction_dt transaction_amt".split()
    )


def make_typed_records_sink(datasets: Sequence[Dataset], warehouse: Warehouse) -> Sink:
    """Create a sink that parses raw lines into one typed table per dataset, with rejects under ``outcome=rejected``.

    Writes are idempotent: each batch overwrites its own ``batch_id`` partitions, so a replay adds no duplicates.
    """
    tables = {dataset.name: _record_table(warehouse, dataset) for dataset in datasets}
    blank_counts_table = _blank_line_table(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = (
            filter_lines_by_datasets(batch_df, datasets)
            .selectExpr("*", f"{batch_id}L AS batch_id")
            .persist()
        )

        def write_dataset(dataset: Dataset) -> None:
            records_df = parse_records(
                batch_df.filter(f"dataset = '{dataset.name}'"), dataset
            )
            tables[dataset.name].replace(records_df.selectExpr("*", OUTCOME))

        try:
            downloads = _count_blank_lines_by_download(batch_df)
            if blank_counts := [
                (*download, batch_id) for download in downloads if download.blank_lines
            ]:
                blank_counts_table.replace(
                    create_literal_df(
                        warehouse.spark, blank_counts, _BLANK_LINES_SCHEMA
                    )
                )
            batch_dataset_names = {download.dataset for download in downloads}
            run_concurrently(
                warehouse.spark,
                write_dataset,
                [
                    dataset
                    for dataset in datasets
                    if dataset.name in batch_dataset_names
                ],
            )
        finally:
            batch_df.unpersist()

    return write_batch


def make_distinct_contributions_sink(warehouse: Warehouse) -> Sink:
    """Create a sink that appends only new rows, deduplicating against all previous batches with no time limit.

    Each batch is written in one pass, and duplicates within it are combined before the shuffle. Only the content
    hashes of existing rows are read. Once those are larger than the batch, they are semi-joined to it first, so that
    a small batch shuffles only the matching hashes.
    """

    def write_batch(contributions_df: DataFrame, batch_id: int) -> None:
        table = _distinct_contribution_table(warehouse, contributions_df.schema)
        existing_hashes_df = (
            table.read().filter(f"batch_id < {batch_id}").select("content.*")
        )
        # Grouping by content hash would save a shuffle, but a task would then sort all duplicates of a row in memory.
        batch_df = contributions_df.distinct().selectExpr(
            "*", f"{fingerprint(contributions_df.columns)} AS content"
        )
        batch_df = batch_df.select(*contributions_df.columns, "content.*")
        try:
            if _estimate_size_bytes(existing_hashes_df) > _estimate_size_bytes(
                contributions_df
            ):
                # The count materializes the cache, which gives the planner the actual size of the batch.
                if not batch_df.persist().count():
                    return
                existing_hashes_df = existing_hashes_df.join(
                    batch_df, _CONTENT_HASH_COLUMNS, "left_semi"
                )
            # The existing hashes grow with the table, so force a sort-merge join instead of a broadcast.
            seen_df = existing_hashes_df.selectExpr("*", "true AS seen").hint("merge")
            # Spark would push an anti join below the aggregation, sending all duplicates of a row to one task.
            new_rows_df = batch_df.join(seen_df, _CONTENT_HASH_COLUMNS, "left").filter(
                "seen IS NULL"
            )
            table.replace(
                new_rows_df.selectExpr(
                    "*", "struct(high, low) AS content", f"{batch_id}L AS batch_id"
                )
            )
        finally:
            batch_df.unpersist()

    return write_batch


def _count_blank_lines_by_download(lines: DataFrame) -> list[Row]:
    """Collect the ``blank_lines`` count of each download, with at most one row per dataset, cycle and run date."""
    counts_df = aggregate(
        lines,
        DOWNLOAD_COLUMNS,
        blank_lines=f"count_if(NOT {is_nonblank_line('raw_line')})",
    )
    # Collect dates as strings, since Spark supports years after 9999 and Python does not.
    return with_columns(counts_df, run_date="CAST(run_date AS STRING)").collect()


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df`` without scanning it, or 0 if the size is unknown."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes if size_bytes < _UNKNOWN_SIZE_BYTES else 0


def _distinct_contribution_table(
    warehouse: Warehouse, contribution_schema: StructType
) -> Table:
    schema = f"{contribution_schema.toNullable().toDDL()}, content STRUCT<high: BIGINT, low: BIGINT>, batch_id BIGINT"
    return warehouse.table("live/distinct_contributions", schema, "batch_id")


def _record_table(warehouse: Warehouse, dataset: Dataset) -> Table:
    schema = (
        f"{record_schema(dataset)}, cycle_year INT, outcome STRING, batch_id BIGINT"
    )
    return warehouse.table(
        f"live/records/{dataset.name}", schema, "outcome", "batch_id"
    )


def _blank_line_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live/blank_lines", _BLANK_LINES_SCHEMA, "batch_id")
