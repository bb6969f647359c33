"""Change data capture across downloads, and incremental updates of derived tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from warchest.datasets import DATASETS, Dataset
from warchest.functions.fingerprints import fingerprint
from warchest.functions.literals import literal, is_in
from warchest.operators.changes import (
    deduplicate_filings,
    detect_changes,
    latest_per_key,
    versions,
)
from warchest.operators.lookups import Codebooks
from warchest.operators.records import parse_valid_records, parse_records
from warchest.operators.rows import create_literal_df, union_all
from warchest.plans import marts
from warchest.sources.downloads import (
    Download,
    build_download_predicate,
    group_by_run_date,
    filter_lines_by_datasets,
    list_downloads,
    get_latest_downloads,
)
from warchest.sources.files import materialize
from warchest.sources.inputs import TableFolder, open_tables
from warchest.sources.table import Table
from warchest.sources.warehouse import Warehouse

_CONTRIBUTIONS = DATASETS["individual_contributions"]
_COMMITTEES = DATASETS["committee_master"]
_TRACKED_COMMITTEE_FIELDS = ["cmte_nm", "tres_nm", "cmte_dsgn", "cmte_tp", "cand_id"]

_MERGED_SCHEMA = f"{_CONTRIBUTIONS.exact_schema}, line_id BIGINT, first_seen DATE, last_seen DATE, withdrawn BOOLEAN, cycle_year INT"
_UNMERGED_SCHEMA = f"{_CONTRIBUTIONS.exact_schema}, line_id BIGINT, reason STRING, cycle_year INT, run_date DATE"
_STATE_MART_SCHEMA = "state STRING, sum_indiv_contr DECIMAL(24,2), cycle_year INT"


def download_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributions added, changed or removed between consecutive downloads of each cycle."""
    records, downloads = _read_records_and_downloads(spark, data_dir, _CONTRIBUTIONS)
    records = records.selectExpr(
        "*", f"{fingerprint(_CONTRIBUTIONS.columns)} AS content"
    )
    history = versions(
        records,
        _build_download_calendar(spark, downloads),
        "sub_id",
        ["content", "transaction_amt"],
    )
    is_initial_download = build_download_predicate(
        get_latest_downloads(reversed(downloads))
    )
    return (
        detect_changes(history, "sub_id", "transaction_amt")
        .selectExpr("*", f"'{_CONTRIBUTIONS.name}' AS dataset")
        .filter(f"NOT ({is_initial_download})")
        .selectExpr(
            "cycle_year",
            "run_date",
            "sub_id",
            "change_type",
            "old_value AS old_amt",
            "new_value AS new_amt",
        )
    )


def committee_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each committee's name, treasurer, designation, type and candidate.

    The table depends only on the set of downloads, so reprocessing a download is idempotent.
    """
    records, downloads = _read_records_and_downloads(spark, data_dir, _COMMITTEES)
    history = versions(
        records,
        _build_download_calendar(spark, downloads),
        "cmte_id",
        _TRACKED_COMMITTEE_FIELDS,
    )
    return Warehouse(spark, output).publish(history, "history/committees")


def contribution_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert pending downloads by cycle and ``sub_id``, flagging contributions that no longer appear as withdrawn.

    The raw table drops a withdrawn contribution on the next load; ``<output>/merged/individual_contributions`` keeps it
    as a soft delete. Rejected records and those with a null key go to ``<output>/quarantine/unmerged_contributions``.
    """
    warehouse = Warehouse(spark, output)
    merged = warehouse.table(
        f"merged/{_CONTRIBUTIONS.name}", _MERGED_SCHEMA, "cycle_year"
    )
    quarantine = warehouse.table(
        "quarantine/unmerged_contributions", _UNMERGED_SCHEMA, "cycle_year", "run_date"
    )
    progress = warehouse.progress("contribution_upsert")
    lines = filter_lines_by_datasets(
        TableFolder(spark, data_dir).lines(), [_CONTRIBUTIONS]
    )

    # A crash during a partition swap leaves that cycle missing, in which case all its downloads are merged again.
    existing_cycles = set(map(int, merged.partition_values()))
    completed = {
        download
        for download in map(Download.of_step, progress)
        if download.cycle_year in existing_cycles
    }
    if pending := [
        download for download in list_downloads(lines) if download not in completed
    ]:
        records = materialize(
            parse_records(
                lines.filter(build_download_predicate(pending)), _CONTRIBUTIONS
            ),
            "parsed",
        )
        invalid_records = records.filter("rejection IS NOT NULL OR sub_id IS NULL")
        quarantine.replace(
            invalid_records.selectExpr(
                "*", "coalesce(rejection.reason, 'no_key') AS reason"
            )
        )
        for downloads in group_by_run_date(pending).values():
            known_downloads = sorted([*map(Download.of_step, progress), *downloads])
            cycles = [download.cycle_year for download in downloads]
            latest_run_dates = {
                download.cycle_year: download.run_date
                for download in known_downloads
                if download.cycle_year in cycles
            }
            valid_records = records.filter(build_download_predicate(downloads)).filter(
                "rejection IS NULL AND sub_id IS NOT NULL"
            )
            merge_contributions(merged, valid_records, latest_run_dates)
            for download in downloads:
                progress.finish(download.step)
    output_columns = "cycle_year sub_id cmte_id name transaction_dt transaction_amt first_seen last_seen withdrawn"
    return merged.read().select(*output_columns.split())


def merge_contributions(
    table: Table, records: DataFrame, latest_run_dates: dict[int, date]
) -> None:
    """Upsert keyed ``records`` into the cycle partitions of ``table`` listed in ``latest_run_dates``.

    The merge uses only min and max aggregates, so it is idempotent and independent of download order.
    """
    existing = (
        table.read().filter(is_in("cycle_year", latest_run_dates)).drop("withdrawn")
    )
    incoming = records.selectExpr(
        "*", "run_date AS first_seen", "run_date AS last_seen"
    ).select(*existing.columns)
    merged = latest_per_key(
        union_all([existing, incoming]),
        ["sub_id", "cycle_year"],
        ["last_seen", "line_id"],
        first_seen="min(first_seen)",
    )
    run_date_cases = " ".join(
        f"WHEN {cycle} THEN {literal(run_date)}"
        for cycle, run_date in latest_run_dates.items()
    )
    table.replace(
        merged.selectExpr(
            "*", f"last_seen < CASE cycle_year {run_date_cases} END AS withdrawn"
        )
    )


def state_mart_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the per-cycle state mart, and return its snapshot as of each run date.

    Only cycles with a new download are overwritten. New lines are read once and aggregated to at most 51 rows per
    download, so the cost of each daily step is independent of input volume.
    """
    warehouse = Warehouse(spark, output)
    mart = warehouse.table(
        "marts/agg_indiv_contr_by_state_per_cycle", _STATE_MART_SCHEMA, "cycle_year"
    )
    history = warehouse.table(
        "history/state_totals", f"{_STATE_MART_SCHEMA}, run_date DATE", "run_date"
    )
    progress = warehouse.progress("state_mart_refresh")
    tables = TableFolder(spark, data_dir)
    watermarks = {
        download.cycle_year: download.run_date
        for download in sorted(map(Download.of_step, progress))
    }
    lines = filter_lines_by_datasets(tables.lines(), [_CONTRIBUTIONS])

    if pending := [
        item
        for item in list_downloads(lines)
        if item.run_date > watermarks.get(item.cycle_year, date.min)
    ]:
        records = parse_valid_records(
            lines.filter(build_download_predicate(pending)), _CONTRIBUTIONS
        )
        decoded = Codebooks(tables.codebook_entries()).decode(
            records, "rpt_tp", "transaction_tp"
        )
        totals = materialize(
            marts.state_totals(decoded, also_by=["dataset", "run_date"]), "state-totals"
        )
        for run_date, downloads in group_by_run_date(pending).items():
            mart.replace(
                totals.filter(build_download_predicate(downloads)),
                [[download.cycle_year] for download in downloads],
            )
            history.replace(
                mart.read().selectExpr("*", f"{literal(run_date)} AS run_date"),
                [[run_date]],
            )
            for download in downloads:
                progress.finish(download.step)
    return history.read().select("run_date", "cycle_year", "state", "sum_indiv_contr")


def latest_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate individual contributions to their latest filing. The marts instead sum all copies and amendments."""
    contributions = open_tables(spark, data_dir).dataset(_CONTRIBUTIONS.name)
    output_columns = "cycle_year cmte_id tran_id sub_id file_num amndt_ind name transaction_dt transaction_amt".split()
    return deduplicate_filings(contributions, output_columns).select(
        *output_columns, "versions"
    )


def _read_records_and_downloads(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> tuple[DataFrame, list[Download]]:
    lines = filter_lines_by_datasets(TableFolder(spark, data_dir).lines(), [dataset])
    return parse_valid_records(lines, dataset), list_downloads(lines)


def _build_download_calendar(
    spark: SparkSession, downloads: Sequence[Download]
) -> DataFrame:
    next_run_dates: dict[int, date] = {}
    rows = []
    for download in reversed(downloads):
        rows.append(
            (
                download.cycle_year,
                download.run_date,
                next_run_dates.get(download.cycle_year),
            )
        )
        next_run_dates[download.cycle_year] = download.run_date
    return create_literal_df(
        spark, rows, "cycle_year INT, run_date DATE, next_run_date DATE"
    )
