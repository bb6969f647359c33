"""Staging and raw table writes shared by all ingest jobs, and post-load control totals."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from warchest.datasets import Dataset
from warchest.functions.dates import election_cycle
from warchest.operators.rows import union_all
from warchest.sources.downloads import FINAL_SNAPSHOT, Download
from warchest.sources.warehouse import LOADED, REJECTED, Warehouse

OUTCOME = f"if(rejection IS NULL, '{LOADED}', '{REJECTED}') AS outcome"
IS_LOADED = f"outcome = '{LOADED}'"
IS_REJECTED = f"outcome = '{REJECTED}'"


def stage_records(
    warehouse: Warehouse,
    dataset: Dataset,
    records_df: DataFrame,
    downloads: Sequence[Download],
) -> DataFrame:
    """Overwrite the snapshot partitions of ``downloads`` with their parsed records and return the staged rows."""
    table = warehouse.staged(dataset).create_if_absent()
    snapshot_expr = f"if(cycle_year < {election_cycle('run_date')}, '{FINAL_SNAPSHOT}', CAST(run_date AS STRING))"
    partitions = [(download.cycle_year, download.snapshot) for download in downloads]
    table.replace(
        records_df.selectExpr("*", f"{snapshot_expr} AS snapshot"), partitions
    )
    return read_staged_records(warehouse, dataset, downloads)


def read_staged_records(
    warehouse: Warehouse, dataset: Dataset, downloads: Sequence[Download]
) -> DataFrame:
    """Read the staged snapshot partitions of ``downloads``."""
    predicates = (
        f"cycle_year = {download.cycle_year} AND snapshot = '{download.snapshot}'"
        for download in downloads
    )
    return warehouse.staged(dataset).read().filter(" OR ".join(predicates))


def load_records(
    warehouse: Warehouse, dataset: Dataset, records_df: DataFrame, cycles: Sequence[int]
) -> None:
    """Overwrite ``cycles`` in a raw table and its quarantine with parsed records, clearing cycles that have none."""
    table = warehouse.raw(dataset).create_if_absent()
    if cycles:
        table.replace(
            records_df.selectExpr("*", OUTCOME),
            itertools.product([LOADED, REJECTED], cycles),
        )


def select_control_metrics(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Select the per-record metrics used for control totals, with the same schema for every dataset."""
    non_null_count_expr = " + ".join(
        f"int({column} IS NOT NULL)" for column in dataset.columns
    )
    return df.selectExpr(
        f"'{dataset.name}' AS dataset",
        *"cycle_year run_date archive_id outcome".split(),
        f"{non_null_count_expr} AS filled_values",
        f"CAST({dataset.amount or 'NULL'} AS DECIMAL(14,2)) AS amount",
    )


def read_raw_control_metrics(
    warehouse: Warehouse, datasets: Iterable[Dataset]
) -> DataFrame:
    """Apply ``select_control_metrics`` to the raw tables and quarantines of ``datasets`` and union the results."""
    return union_all(
        select_control_metrics(
            warehouse.raw(dataset).create_if_absent().read(), dataset
        )
        for dataset in datasets
    )
