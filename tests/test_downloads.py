from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_result,
    make_line,
    collect_multiset,
    settings,
    write_tables,
)
from warchest.datasets import DATASETS
from warchest.ingest import (
    audits,
    audits_sql,
    changes,
    changes_sql,
    downloads,
    downloads_sql,
)
from warchest.ingest.loading import load_records
from warchest.operators.records import parse_records
from warchest.sources.inputs import TableFolder
from warchest.sources.warehouse import Warehouse

CONTRIBUTIONS = "individual_contributions"
AUGUST = date(2024, 8, 1)
DECEMBER = date(2024, 12, 1)
MARCH = date(2025, 3, 1)
JUNE = date(2025, 6, 1)

JOB_SQL = {
    downloads.ingest_individual_contributions: downloads_sql.LATEST_INDIVIDUAL_CONTRIBUTIONS,
    downloads.ingest_committee_money: downloads_sql.LATEST_COMMITTEE_TRANSACTIONS,
    downloads.ingest_operating_expenditures: downloads_sql.LATEST_OPERATING_EXPENDITURES,
    downloads.ingest_candidate_master: downloads_sql.LATEST_CANDIDATES,
    downloads.ingest_committee_master: downloads_sql.LATEST_COMMITTEES,
    downloads.ingest_cand_comm_linkage: downloads_sql.LATEST_LINKAGES,
    downloads.ingest_financial_summaries: downloads_sql.LATEST_SUMMARIES,
    downloads.stage_cycle_snapshots: downloads_sql.SNAPSHOT_CONTENTS,
    downloads.load_cycle_refresh: downloads_sql.CYCLE_CONTENTS_BY_DAY,
    audits.line_repair_cleanup: audits_sql.LINE_SHAPES,
    audits.load_rejected_rows: audits_sql.REJECTED_RECORDS,
    audits.cast_loss_audit: audits_sql.CAST_LOSSES,
    changes.download_diff: changes_sql.CHANGED_CONTRIBUTIONS,
    changes.contribution_upsert: changes_sql.MERGED_CONTRIBUTIONS,
    changes.committee_history: changes_sql.COMMITTEE_VERSIONS,
    changes.state_mart_refresh: changes_sql.STATE_TOTALS_BY_DAY,
    changes.latest_amendments: changes_sql.CURRENT_CONTRIBUTIONS,
}


@pytest.mark.parametrize("job", JOB_SQL)
def test_job_matches_reference_sql(job, result, rough_tables):
    assert_matches_sql(result, JOB_SQL[job], rough_tables)


def make_download(run_date, *raw_lines, cycle=2024, dataset=CONTRIBUTIONS):
    return [
        {"dataset": dataset, "cycle_year": cycle, "run_date": run_date, "raw_line": raw}
        for raw in raw_lines
    ]


def gift(sub_id="", amount="", state="CA", **values):
    return make_line(
        CONTRIBUTIONS,
        sub_id=sub_id,
        transaction_amt=amount,
        state=state,
        rpt_tp="K1",
        transaction_tp="14",
        **values,
    )


def test_staging_is_idempotent_and_overwrites_only_target_snapshot(
    spark, tmp_path, output
):
    initial_lines = make_download(
        AUGUST, gift(cmte_id="C1"), gift(cmte_id="C" * 20), gift()
    ) + make_download(MARCH, gift(cmte_id="C1"))
    tables = write_tables(
        tmp_path / "a",
        bulk_lines=initial_lines + make_download(AUGUST, b"x", dataset="notes"),
    )
    for _ in range(2):
        staged_df = downloads.stage_cycle_snapshots(spark, tables, output=output)
        assert collect_multiset(staged_df) == to_multiset(
            [CONTRIBUTIONS, 2024, "2024-08-01", AUGUST, 3, 2],
            [CONTRIBUTIONS, 2024, "final", MARCH, 1, 1],
        )

    blank_tables = write_tables(tmp_path / "b", bulk_lines=make_download(JUNE, b" "))
    staged_df = downloads.stage_cycle_snapshots(spark, blank_tables, output=output)
    assert collect_multiset(staged_df) == to_multiset(
        [CONTRIBUTIONS, 2024, "final", JUNE, 0, 0]
    )
    assert collect_multiset(
        Warehouse(spark, output).staged(DATASETS[CONTRIBUTIONS]).read(), "snapshot"
    ) == {("2024-08-01",): 3}


def test_cycle_refresh_is_idempotent_and_empty_download_clears_cycle(
    spark, tmp_path, output
):
    lines = make_download(AUGUST, gift(amount=1), cycle=2022) + make_download(
        AUGUST, gift(amount=2), gift(state="CAL")
    )
    tables = write_tables(tmp_path, bulk_lines=lines + make_download(DECEMBER, b"''\r"))
    for _ in range(2):
        assert collect_multiset(
            downloads.load_cycle_refresh(
                spark, tables, datasets=[CONTRIBUTIONS], output=output
            )
        ) == to_multiset(
            [AUGUST, CONTRIBUTIONS, 2022, AUGUST, 1, 1],
            [AUGUST, CONTRIBUTIONS, 2024, AUGUST, 1, 2],
            [DECEMBER, CONTRIBUTIONS, 2022, AUGUST, 1, 1],
            [DECEMBER, CONTRIBUTIONS, 2024, DECEMBER, 0, None],
        )


@pytest.mark.parametrize(
    "job", [downloads.load_cycle_refresh, downloads.stage_cycle_snapshots]
)
def test_daily_job_is_incremental_and_never_overwrites_newer_data(
    spark, tmp_path, output, monkeypatch, job
):
    original_copy = downloads.sorted_into_folders
    row_counts = []

    def copy_spy(lines, *columns):
        row_counts.append(lines.count())
        return original_copy(lines, *columns)

    monkeypatch.setattr(downloads, "sorted_into_folders", copy_spy)
    batches = [
        make_download(AUGUST, *[gift(1, 1)] * 3),
        [],
        make_download(JUNE, gift(1, 4), gift(2, 4)),
    ]
    batches.append(make_download(MARCH, gift(1, 2)))
    for day in range(len(batches)):
        tables = write_tables(
            tmp_path / str(day), bulk_lines=sum(batches[: day + 1], [])
        )
        assert_matches_sql(
            collect_result(job(spark, tables, datasets=[CONTRIBUTIONS], output=output)),
            JOB_SQL[job],
            tables,
        )
    assert row_counts == ([3, 2, 1] if job is downloads.load_cycle_refresh else [3, 2])
    if job is downloads.load_cycle_refresh:
        assert collect_multiset(
            Warehouse(spark, output).dataset(CONTRIBUTIONS), "transaction_amt"
        ) == {(4,): 2}


def test_failed_load_preserves_existing_rows(spark, tmp_path, output):
    tables = write_tables(
        tmp_path, bulk_lines=make_download(AUGUST, gift(1, 5), gift(2, 6))
    )
    downloads.ingest_individual_contributions(spark, tables, output=output)
    warehouse = Warehouse(spark, output)
    records_df = parse_records(
        TableFolder(spark, tables).lines(), DATASETS[CONTRIBUTIONS]
    )
    failing_df = records_df.selectExpr(
        "* EXCEPT (name)", "if(sub_id = 2, raise_error('disk full'), 'new') AS name"
    )
    with pytest.raises(Exception, match="disk full"):
        load_records(warehouse, DATASETS[CONTRIBUTIONS], failing_df, [2024])
    assert collect_multiset(
        warehouse.dataset(CONTRIBUTIONS), "name", "transaction_amt"
    ) == to_multiset([None, 5], [None, 6])


def test_unzipped_files_load_like_downloads(spark, tmp_path):
    # The invalid UTF-8 byte is synthetic test data.
    (tmp_path / "part.txt").write_bytes(
        b"C\xff1" + gift(1, 5, name="A\rB") + b"\r\n\r\n" + gift(2, "1e13")
    )
    loaded_df = downloads.ingest_text_files(
        spark, str(tmp_path), dataset=CONTRIBUTIONS, cycle=2022
    )
    assert collect_multiset(
        loaded_df, "cmte_id", "name", "sub_id", "cycle_year"
    ) == to_multiset(["C1", "A\rB", 1, 2022])


def test_quarantine_preserves_raw_bytes(spark, tmp_path, output):
    # The extraneous bytes are synthetic test data.
    rejected_line = b"\xff'" + gift(1, "1e13", state="CAL") + b"\r"
    tables = write_tables(
        tmp_path, bulk_lines=make_download(AUGUST, rejected_line, gift(2, "abc"), b"")
    )
    rejected_df = audits.load_rejected_rows(spark, tables, output=output)
    assert collect_multiset(rejected_df) == to_multiset(
        [1, CONTRIBUTIONS, 2024, AUGUST, "state", "CAL", "width", 2]
    )
    assert collect_multiset(
        Warehouse(spark, output).read("quarantine/records"), "raw_line"
    ) == to_multiset([rejected_line])


def test_cleaned_text_is_written_per_download_in_line_order(spark, tmp_path, output):
    lines = [
        row | {"line_id": -index}
        for index, row in enumerate(make_download(AUGUST, b"'c'", b"", "é,|".encode()))
    ]
    audits.line_repair_cleanup(
        spark,
        write_tables(tmp_path, bulk_lines=lines + make_download(MARCH, b"d")),
        output=output,
    )
    (file,) = Path(output).glob(
        f"cleaned_lines/dataset={CONTRIBUTIONS}/cycle_year=2024/run_date={AUGUST}/*.txt"
    )
    assert file.read_bytes() == "é|\n\nc\n".encode()


def test_large_download_preserves_line_order_across_files(spark, tmp_path, output):
    partition_exprs = [
        f"'{CONTRIBUTIONS}' AS dataset",
        "2024 AS cycle_year",
        f"DATE '{AUGUST}' AS run_date",
    ]
    unordered_df = spark.range(400_000).selectExpr("id * 7919 % 400000 AS line_id")
    lines_df = unordered_df.selectExpr(
        "*", *partition_exprs, "binary(string(line_id)) AS raw_line"
    )
    lines_df.coalesce(2).write.parquet(str(tmp_path / "in/bulk_lines.parquet"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        audits.line_repair_cleanup(spark, str(tmp_path / "in"), output=output)
    files = sorted(Path(output).rglob("*.txt"))
    assert len(files) > 1 and [
        int(text) for file in files for text in file.read_text().split()
    ] == list(range(400_000))


CONTRIBUTION_DOWNLOADS = [
    make_download(
        AUGUST, gift(1, 9), gift(1, 10), gift(2, 20), gift(3, 30), gift("", 1)
    ),
    make_download(
        DECEMBER,
        gift(1, "10.0"),
        gift(2, 20, city="NEW"),
        gift(3, 30, state="CAL"),
        gift(4),
    ),
    make_download(MARCH, b""),
    make_download(JUNE, gift(1, 11, state="TX")),
]


def test_download_diff_reports_added_changed_and_removed_rows(spark, tmp_path):
    diff_df = changes.download_diff(
        spark, write_tables(tmp_path, bulk_lines=sum(CONTRIBUTION_DOWNLOADS, []))
    )
    assert collect_multiset(diff_df.drop("cycle_year")) == to_multiset(
        [DECEMBER, 2, "changed", 20, 20],
        [DECEMBER, 3, "removed", 30, None],
        [DECEMBER, 4, "added", None, None],
        [MARCH, 1, "removed", 10, None],
        [MARCH, 2, "removed", 20, None],
        [MARCH, 4, "removed", None, None],
        [JUNE, 1, "added", None, 11],
    )


def test_upsert_resumes_after_failure_and_handles_replays_and_late_downloads(
    spark, tmp_path, output, monkeypatch
):
    original_merge = changes.merge_contributions
    watermarks = []

    def fail_after_second_merge(table, records, latest_run_dates):
        original_merge(table, records, latest_run_dates)
        watermarks.append(latest_run_dates[2024])
        if len(watermarks) == 2:
            raise OSError("lost before the merge was recorded")

    monkeypatch.setattr(changes, "merge_contributions", fail_after_second_merge)
    partial_tables = write_tables(
        tmp_path / "a", bulk_lines=sum(CONTRIBUTION_DOWNLOADS[1:], [])
    )
    with pytest.raises(OSError):
        changes.contribution_upsert(spark, partial_tables, output=output)
    changes.contribution_upsert(spark, partial_tables, output=output)
    assert watermarks == [DECEMBER, MARCH, MARCH, JUNE]

    full_tables = write_tables(
        tmp_path / "b", bulk_lines=sum(CONTRIBUTION_DOWNLOADS, [])
    )
    merged_df = changes.contribution_upsert(spark, full_tables, output=output)
    assert len(watermarks) == 5
    assert collect_multiset(
        merged_df, "sub_id", "transaction_amt", "first_seen", "last_seen", "withdrawn"
    ) == to_multiset(
        [1, 11, AUGUST, JUNE, False],
        [2, 20, AUGUST, DECEMBER, True],
        [3, 30, AUGUST, AUGUST, True],
        [4, None, DECEMBER, DECEMBER, True],
    )
    quarantined_df = spark.read.parquet(f"{output}/quarantine/unmerged_contributions")
    assert collect_multiset(quarantined_df, "run_date", "reason") == to_multiset(
        [AUGUST, "no_key"], [DECEMBER, "width"]
    )

    rows_before_delete = collect_multiset(merged_df)
    shutil.rmtree(Path(output, "merged", CONTRIBUTIONS, "cycle_year=2024"))
    assert (
        collect_multiset(changes.contribution_upsert(spark, full_tables, output=output))
        == rows_before_delete
    )


def test_committee_reappearing_unchanged_starts_new_version(spark, tmp_path):
    def make_snapshot(run_date, *names):
        raw_lines = [
            make_line(
                "committee_master", cmte_id="C1", cmte_nm=name, cmte_city=run_date
            )
            for name in names
        ]
        return make_download(run_date, b"", *raw_lines, dataset="committee_master")

    lines = (
        make_snapshot(AUGUST, "OLD", "")
        + make_snapshot(DECEMBER, "")
        + make_snapshot(MARCH)
        + make_snapshot(JUNE, "", "")
    )
    history_df = changes.committee_history(
        spark, write_tables(tmp_path, bulk_lines=lines)
    )
    assert collect_multiset(
        history_df, "valid_from", "valid_to", "cmte_nm"
    ) == to_multiset([AUGUST, MARCH, None], [JUNE, None, None])


def test_state_mart_refresh_drops_stale_states_and_preserves_other_cycles(
    spark, tmp_path, output
):
    initial_lines = make_download(AUGUST, gift(1, 1), cycle=2022) + make_download(
        AUGUST, gift(1, 2)
    )
    changes.state_mart_refresh(
        spark, write_tables(tmp_path / "a", bulk_lines=initial_lines), output=output
    )
    partition_2022 = Path(
        output, "marts/agg_indiv_contr_by_state_per_cycle/cycle_year=2022"
    )
    files = set(partition_2022.iterdir())

    all_lines = (
        initial_lines
        + make_download(DECEMBER, gift(1, 3, state="TX"))
        + make_download(MARCH, gift(1, 3, state="PR"))
    )
    history_df = changes.state_mart_refresh(
        spark, write_tables(tmp_path / "b", bulk_lines=all_lines), output=output
    )
    assert collect_multiset(history_df) == to_multiset(
        *([day, 2022, "CA", 1] for day in (AUGUST, DECEMBER, MARCH)),
        [AUGUST, 2024, "CA", 2],
        [DECEMBER, 2024, "TX", 3],
    )
    assert set(partition_2022.iterdir()) == files


def test_latest_amendments_keeps_only_latest_filing_per_contribution(spark, tmp_path):
    filings = [("A", None, 1), ("A", 1, 2), ("A", 2, 3), ("A", 2, 3), ("A", 2, 4)]
    filings += [("B", None, 5), (None, 1, 6), (None, 2, 7)]
    rows = [
        {"tran_id": tran_id, "file_num": file_num, "sub_id": sub_id}
        for tran_id, file_num, sub_id in filings
    ]
    latest_df = changes.latest_amendments(
        spark, write_tables(tmp_path, individual_contributions=rows)
    )
    assert collect_multiset(latest_df, "sub_id", "versions") == to_multiset(
        [3, 4], [4, 4], [5, 1], [6, 1], [7, 1]
    )
