"""Stage and load downloads that have already been unzipped into lines.

The ``ingest_*`` jobs load the latest download of each cycle and return the stored raw table. Dates are parsed as
``MMddyyyy``; ``extra_date_formats`` adds fixed-width patterns such as ``MM/dd/yyyy``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from warchest.datasets import SUMMARY_DATASETS, Dataset, select_datasets
from warchest.functions.literals import literal, is_in
from warchest.functions.money import TOTAL_TYPE, total
from warchest.ingest.loading import load_records, stage_records, read_staged_records
from warchest.operators.records import parse_records
from warchest.operators.rows import aggregate, create_literal_df, union_all
from warchest.runs import run_concurrently
from warchest.sources.downloads import (
    Download,
    build_download_predicate,
    group_by_run_date,
    filter_lines_by_datasets,
    list_downloads,
    get_latest_downloads,
    filter_downloads_by_dataset,
    read_text_lines,
    sorted_into_folders,
)
from warchest.sources.inputs import TableFolder
from warchest.sources.warehouse import Warehouse

_LOAD_LEDGER_SCHEMA = f"table_rows BIGINT, amount {TOTAL_TYPE}, dataset STRING, cycle_year INT, loaded_from DATE"


def ingest_newest(
    spark: SparkSession,
    data_dir: str,
    datasets: Iterable[str | Dataset],
    extra_date_formats: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Load the latest download of each cycle of ``datasets``. Multiple datasets are returned as one wide table."""
    warehouse = Warehouse(spark, output)
    selected_datasets = select_datasets(datasets)
    lines_df = filter_lines_by_datasets(
        TableFolder(spark, data_dir).lines(), selected_datasets
    )
    downloads = get_latest_downloads(list_downloads(lines_df))

    def load_dataset(dataset: Dataset) -> None:
        dataset_downloads = filter_downloads_by_dataset(downloads, dataset)
        records_df = parse_records(
            lines_df.filter(build_download_predicate(dataset_downloads)),
            dataset,
            extra_date_formats,
        )
        load_records(
            warehouse,
            dataset,
            records_df,
            [download.cycle_year for download in dataset_downloads],
        )

    run_concurrently(spark, load_dataset, selected_datasets)
    loaded_df = union_all(
        warehouse.loaded(dataset).selectExpr("*", f"'{dataset.name}' AS dataset")
        for dataset in selected_datasets
    )
    columns = dict.fromkeys(
        column for dataset in selected_datasets for column in dataset.columns
    )
    return loaded_df.selectExpr(
        "line_id",
        *(["dataset"] if len(selected_datasets) > 1 else []),
        *columns,
        "cycle_year",
    )


def ingest_individual_contributions(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_date_formats: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Load the latest individual contribution files."""
    return ingest_newest(
        spark, data_dir, ["individual_contributions"], extra_date_formats, output
    )


def ingest_committee_money(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_date_formats: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Load the latest files of committee contributions to candidates and transactions between committees."""
    datasets = ["committee_contributions", "committee_transactions"]
    return ingest_newest(spark, data_dir, datasets, extra_date_formats, output)


def ingest_operating_expenditures(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_date_formats: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Load the latest expenditure files. Many dates contain slashes and parse as null without an extra format."""
    return ingest_newest(
        spark, data_dir, ["operating_expenditures"], extra_date_formats, output
    )


def ingest_candidate_master(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the latest candidate master file for each cycle."""
    return ingest_newest(spark, data_dir, ["candidate_master"], output=output)


def ingest_committee_master(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the latest committee master file for each cycle."""
    return ingest_newest(spark, data_dir, ["committee_master"], output=output)


def ingest_cand_comm_linkage(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the latest candidate-committee linkage file for each cycle."""
    return ingest_newest(spark, data_dir, ["cand_comm_linkage"], output=output)


def ingest_financial_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_date_formats: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Load the latest self-reported financial summaries for candidates, campaigns and committees."""
    return ingest_newest(spark, data_dir, SUMMARY_DATASETS, extra_date_formats, output)


def ingest_text_files(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str | Dataset,
    cycle: int,
    run_date: date | None = None,
    extra_date_formats: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Overwrite one cycle of a raw table with the unzipped files in ``data_dir`` and return its stored rows."""
    warehouse = Warehouse(spark, output)
    (selected_dataset,) = select_datasets([dataset])
    metadata_exprs = [
        f"{int(cycle)} AS cycle_year",
        f"{literal(run_date or date.today())} AS run_date",
    ]
    lines_df = read_text_lines(spark, data_dir).selectExpr("*", *metadata_exprs)
    load_records(
        warehouse,
        selected_dataset,
        parse_records(lines_df, selected_dataset, extra_date_formats),
        [cycle],
    )
    return (
        warehouse.loaded(selected_dataset)
        .filter(is_in("cycle_year", [cycle]))
        .select(*selected_dataset.columns, "cycle_year")
    )


def stage_cycle_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Iterable[str | Dataset] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Stage downloads as typed Parquet snapshots and return the record and filer counts of each snapshot.

    Past cycles get one final snapshot; other cycles get one per run date. No records are rejected at this stage. A
    download is skipped if it is already staged in ``output`` or superseded by a later one for the same snapshot.
    """
    warehouse = Warehouse(spark, output)
    selected_datasets = select_datasets(datasets)
    progress = warehouse.progress("stage_cycle_snapshots")
    lines_df = filter_lines_by_datasets(
        TableFolder(spark, data_dir).lines(), selected_datasets
    )
    downloads = list_downloads(lines_df)
    snapshot_keys = {(*download[:2], download.snapshot) for download in downloads}
    latest = get_latest_downloads(
        sorted([*downloads, *map(Download.of_step, progress)]),
        slot=lambda download: download.snapshot,
    )
    latest = [
        download
        for download in latest
        if (*download[:2], download.snapshot) in snapshot_keys
    ]
    if pending := [download for download in latest if download.step not in progress]:
        lines_df = sorted_into_folders(
            lines_df.filter(build_download_predicate(pending)), "dataset"
        )

    def stage_dataset(dataset: Dataset) -> DataFrame:
        if batch := filter_downloads_by_dataset(pending, dataset):
            stage_records(
                warehouse,
                dataset,
                parse_records(
                    lines_df.filter(build_download_predicate(batch)), dataset
                ),
                batch,
            )
            for download in batch:
                progress.finish(download.step)
        staged_df = read_staged_records(
            warehouse, dataset, filter_downloads_by_dataset(latest, dataset)
        )
        metric_exprs = ["1 AS record", f"{dataset.columns[0]} AS filer"]
        return staged_df.selectExpr(
            f"'{dataset.name}' AS dataset",
            "cycle_year",
            "snapshot",
            "run_date",
            *metric_exprs,
        )

    staged_dfs = run_concurrently(
        spark,
        stage_dataset,
        [
            dataset
            for dataset in selected_datasets
            if filter_downloads_by_dataset(latest, dataset)
        ],
    )
    snapshots_df = create_literal_df(
        spark,
        [
            (
                download.dataset,
                download.cycle_year,
                download.snapshot,
                download.run_date,
            )
            for download in latest
        ],
        "dataset STRING, cycle_year INT, snapshot STRING, run_date DATE",
    )
    placeholders_df = snapshots_df.selectExpr(
        "*", "int(NULL) AS record", "string(NULL) AS filer"
    )
    return aggregate(
        union_all([placeholders_df, *staged_dfs]),
        snapshots_df.columns,
        records="count(record)",
        filers="count(DISTINCT filer)",
    )


def load_cycle_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Iterable[str | Dataset] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load unprocessed downloads into ``output`` in order and return each cycle's metrics as of each run date.

    The publisher updates and deletes records in place, so a download overwrites its whole cycle, even when empty.
    Each load records that cycle's metrics in ``ledgers/loads``. A download that arrives after a newer one is loaded
    into scratch space to compute its metrics and does not modify the table. Datasets are processed independently.
    """
    warehouse = Warehouse(spark, output)
    selected_datasets = select_datasets(datasets)
    ledger = warehouse.table(
        "ledgers/loads", _LOAD_LEDGER_SCHEMA, "dataset", "cycle_year", "loaded_from"
    )
    progress = warehouse.progress("load_cycle_refresh")
    high_watermarks = {
        download[:2]: download.run_date
        for download in sorted(map(Download.of_step, progress))
    }
    lines_df = filter_lines_by_datasets(
        TableFolder(spark, data_dir).lines(), selected_datasets
    )
    if pending := [
        download
        for download in list_downloads(lines_df)
        if download.step not in progress
    ]:
        lines_df = sorted_into_folders(
            lines_df.filter(build_download_predicate(pending)), "dataset", "run_date"
        )

    def load_downloads(
        target: Warehouse, dataset: Dataset, downloads: Sequence[Download]
    ) -> None:
        records_df = parse_records(lines_df, dataset)
        for run_date, batch in group_by_run_date(downloads).items():
            cycles = [download.cycle_year for download in batch]
            load_records(
                target,
                dataset,
                records_df.filter(build_download_predicate(batch)),
                cycles,
            )
            metrics_df = _compute_cycle_metrics(target, dataset, cycles)
            ledger.replace(
                metrics_df.selectExpr("*", f"{literal(run_date)} AS loaded_from")
            )
            for download in batch:
                progress.finish(download.step)

    def refresh_dataset(dataset: Dataset) -> None:
        downloads = filter_downloads_by_dataset(pending, dataset)
        if late_downloads := [
            download
            for download in downloads
            if download.run_date < high_watermarks.get(download[:2], date.min)
        ]:
            load_downloads(Warehouse(spark), dataset, late_downloads)
        if new_downloads := [
            download for download in downloads if download not in late_downloads
        ]:
            load_downloads(warehouse, dataset, new_downloads)

    run_concurrently(spark, refresh_dataset, selected_datasets)
    return _forward_fill_loads(
        filter_lines_by_datasets(ledger.read(), selected_datasets)
    )


def _compute_cycle_metrics(
    warehouse: Warehouse, dataset: Dataset, cycles: Sequence[int]
) -> DataFrame:
    """Compute the row count and total amount stored in a raw table for each of ``cycles``."""
    loaded_df = warehouse.loaded(dataset).filter(is_in("cycle_year", cycles))
    loaded_df = loaded_df.selectExpr(
        "cycle_year", "1 AS present", f"{dataset.amount or 'int(NULL)'} AS amount"
    )
    all_cycles_df = union_all(
        [loaded_df, create_literal_df(warehouse.spark, zip(cycles), "cycle_year INT")]
    )
    group_keys = [f"{literal(dataset.name)} AS dataset", "cycle_year"]
    return aggregate(
        all_cycles_df, group_keys, table_rows="count(present)", amount=total("amount")
    )


def _forward_fill_loads(loads_df: DataFrame) -> DataFrame:
    """Forward-fill each load across run dates until the next load of the same dataset and cycle."""
    (max_run_date,) = aggregate(loads_df, [], last_day="max(loaded_from)").first()
    next_load_expr = (
        "lead(loaded_from) OVER (PARTITION BY dataset, cycle_year ORDER BY loaded_from)"
    )
    intervals_df = loads_df.selectExpr(
        "*",
        f"coalesce(date_sub({next_load_expr}, 1), {literal(max_run_date)}) AS held_until",
    )
    daily_df = intervals_df.selectExpr(
        "*", "explode(sequence(loaded_from, held_until)) AS run_date"
    )
    daily_df = daily_df.join(
        loads_df.selectExpr("loaded_from AS run_date"), "run_date", "left_semi"
    )
    return daily_df.select(
        "run_date", "dataset", "cycle_year", "loaded_from", "table_rows", "amount"
    )
