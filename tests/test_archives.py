from __future__ import annotations

import io
import zipfile
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.brute_force import (
    read_archive_lines,
    parse_archive_path,
    parse_line,
    repaired,
    table_rows,
)
from tests.support import (
    to_multiset,
    duckdb_rows,
    make_line,
    collect_multiset,
    write_tables,
    make_zip,
)
from warchest.datasets import DATASETS
from warchest.ingest import archives, loading
from warchest.plans import dashboards_sql
from warchest.sources import unzip
from warchest.sources.warehouse import Warehouse

GIFTS = "individual_contributions"
LINKS = "cand_comm_linkage"


def gifts(*amounts):
    return make_zip(
        {
            "rows.txt": b"\n".join(
                make_line(GIFTS, transaction_amt=amount) for amount in amounts
            )
        }
    )


def write_archive_table(directory, files):
    return write_tables(
        directory,
        bulk_archives=[
            {"archive_path": path, "zip_bytes": files[path]} for path in files
        ],
    )


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def sample_archives(sample_tables):
    """Return each sample archive with its lines and, if it maps to a dataset, its loaded records and rejected count."""
    archive_rows = table_rows(sample_tables, "bulk_archives")
    for archive in archive_rows:
        lines, target = read_archive_lines(archive["zip_bytes"]), parse_archive_path(
            archive["archive_path"]
        )
        records = [
            record
            for *_, raw in lines or ()
            if target and (record := parse_line(raw, target[0]))
        ]
        loaded = [values for values, errors in records if not errors]
        archive.update(
            lines=lines,
            target=target,
            loaded=loaded,
            rejected=len(records) - len(loaded),
        )
    return archive_rows


def test_member_scan_matches_brute_force(spark, sample_tables, sample_archives, output):
    expected = [
        (a["archive_id"], name, n, repaired(raw))
        for a in sample_archives
        for name, n, raw in a["lines"] or ()
    ]
    assert collect_multiset(
        archives.zip_member_scan(spark, sample_tables, output=output)
    ) == to_multiset(*expected)
    unreadable_df = Warehouse(spark, output).read("unzipped/unreadable_archives")
    assert collect_multiset(unreadable_df, "archive_id") == to_multiset(
        *([a["archive_id"]] for a in sample_archives if a["lines"] is None)
    )


def test_control_totals_match_brute_force(spark, sample_tables, sample_archives):
    expected = []
    for dataset, cycle in {archive["target"] for archive in sample_archives} - {None}:
        cycle_archives = [
            archive
            for archive in sample_archives
            if archive["target"] == (dataset, cycle)
        ]
        rows = [row for archive in cycle_archives for row in archive["loaded"]]
        amounts = [
            row[dataset.amount] for row in rows if row.get(dataset.amount) is not None
        ]
        counts = (
            len(cycle_archives),
            sum(a["lines"] is None for a in cycle_archives),
            len(rows),
            sum(a["rejected"] for a in cycle_archives),
        )
        non_null_count = sum(
            value is not None for row in rows for value in row.values()
        )
        expected.append(
            (
                dataset.name,
                cycle,
                *counts,
                non_null_count,
                sum(amounts) if amounts else None,
            )
        )
    assert collect_multiset(archives.bulk_ingest(spark, sample_tables)) == to_multiset(
        *expected
    )


def test_backfill_ledger_matches_brute_force_and_rerun_writes_nothing(
    spark, sample_tables, sample_archives, output
):
    def get_expected_status(archive):
        return (
            "ignored"
            if not archive["target"]
            else "unreadable" if archive["lines"] is None else "loaded"
        )

    expected = to_multiset(
        *(
            (a["archive_id"], get_expected_status(a), len(a["loaded"]), a["rejected"])
            for a in sample_archives
        )
    )
    assert (
        collect_multiset(
            archives.bulk_ingest_restart(spark, sample_tables, output=output)
        )
        == expected
    )
    mtimes_before = get_file_mtimes(output)
    assert (
        collect_multiset(
            archives.bulk_ingest_restart(spark, sample_tables, output=output)
        )
        == expected
    )
    assert get_file_mtimes(output) == mtimes_before


def test_archives_to_dashboard_matches_sql_ranking_of_loaded_records(
    spark, sample_tables, sample_archives, tmp_path
):
    loaded = {
        name: [
            row
            for a in sample_archives
            if a["target"] == (DATASETS[name], 2024)
            for row in a["loaded"]
        ]
        for name in (GIFTS, LINKS, "candidate_master")
    }
    loaded[GIFTS] = [row | {"sub_id": None, "file_num": None} for row in loaded[GIFTS]]
    tables = write_tables(
        tmp_path, codebooks=table_rows(sample_tables, "codebooks"), **loaded
    )
    _, expected = duckdb_rows(dashboards_sql.TOP_RECIPIENTS, tables)
    assert len(expected) == 10
    assert (
        list(map(tuple, archives.archives_to_dashboard(spark, sample_tables).collect()))
        == expected
    )


def test_bulk_ingest_handles_corrupt_and_misnamed_archives(spark, tmp_path, output):
    # Synthetic corrupt archives.
    valid_zip = make_zip(
        {"a.txt": b"fine\n", "b.txt": b"spoiled\n"}, zipfile.ZIP_STORED
    )
    bad_checksum = valid_zip.replace(b"spoiled", b"SPOILED")
    oversized_field_line = make_line(GIFTS, state="CAL") + b"\xff"
    members = {
        "a.txt": b"C1\r\n\r\nC2",
        "empty.txt": b"",
        "old/a.txt": b"C3\n",
        "b.txt": oversized_field_line + b"\n",
    }
    files = {
        "vol 1%/2024/indiv24.zip": make_zip(members),
        "vol2/2024/indiv24.zip": bad_checksum,
        "vol3/2024/indiv24.zip": gifts(1)[:-9],
        "vol4/2024/indiv24.zip": b"",
        "vol5/2024/indiv24.zip": b"PK",
        "vol4/2026/indiv26.zip": gifts(5, "x"),
        "vol4/2022/pas222.zip": b"<html>Busy</html>",
        "vol4/2024/indiv22.zip": gifts(1),
        "vol4/2024/notes24.zip": gifts(1),
    }
    for path, content in files.items():
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_bytes(content)
    totals_df = archives.bulk_ingest(
        spark, str(tmp_path / "in"), run_date=date(2025, 3, 1), output=output
    )
    assert collect_multiset(totals_df) == to_multiset(
        [GIFTS, 2024, 5, 4, 2, 1, 2, None],
        [GIFTS, 2026, 1, 0, 2, 0, 1, 5],
        ["committee_contributions", 2022, 1, 1, 0, 0, 0, None],
    )
    assert collect_multiset(
        archives.bulk_ingest(spark, write_archive_table(tmp_path / "table", files))
    ) == collect_multiset(totals_df)
    rejected_df = Warehouse(spark, output).rejected(DATASETS[GIFTS])
    assert collect_multiset(
        rejected_df, "member", "line_id", "field_name", "raw_line"
    ) == to_multiset(["b.txt", 1, "state", oversized_field_line])
    staged_dir = Path(output, "staged", GIFTS)
    assert {
        str(path.relative_to(staged_dir))
        for path in staged_dir.glob("cycle_year=*/snapshot=*")
    } == {
        "cycle_year=2024/snapshot=final",
        "cycle_year=2026/snapshot=2025-03-01",
    }


def test_reload_overwrites_only_selected_cycles(spark, tmp_path, output):
    paths = ["v/2022/indiv22.zip", "v/2024/indiv24.zip"]
    archives.bulk_ingest(
        spark,
        write_archive_table(tmp_path / "a", dict.fromkeys(paths, gifts(1, "1e13"))),
        output=output,
    )
    updated_tables = write_archive_table(tmp_path / "b", dict.fromkeys(paths, gifts(2)))
    archives.bulk_ingest(
        spark, updated_tables, datasets=[GIFTS], cycles=[2024], output=output
    )
    warehouse = Warehouse(spark, output)
    assert collect_multiset(
        warehouse.dataset(GIFTS), "cycle_year", "transaction_amt"
    ) == to_multiset([2022, 1], [2024, 2])
    assert collect_multiset(
        warehouse.rejected(DATASETS[GIFTS]), "cycle_year"
    ) == to_multiset([2022])


def test_failed_cycle_is_retried_once_isolated_and_resumed_on_restart(
    spark, tmp_path, output, monkeypatch
):
    linkage_zip = make_zip({"rows.txt": make_line(LINKS, cand_id="H1")})
    files = {"v/2022/ccl22.zip": linkage_zip, "v/2024/ccl24.zip": linkage_zip}
    tables = write_archive_table(
        tmp_path / "in",
        files | {"v/2022/indiv22.zip": gifts(1), "v/2024/indiv24.zip": gifts(1, 2)},
    )
    attempts = Counter()
    failing_batches = {(LINKS, 2022)}

    def fail_after_writing(warehouse, dataset, records, cycles):
        batches = {(dataset.name, cycle) for cycle in cycles}
        attempts.update(batches)
        loading.load_records(warehouse, dataset, records, cycles)
        if batches & failing_batches:
            raise OSError("storage is away")

    monkeypatch.setattr(archives, "load_records", fail_after_writing)
    with pytest.raises(OSError):
        archives.bulk_ingest_restart(spark, tables, output=output)
    assert attempts == {
        (LINKS, 2022): 2,
        (LINKS, 2024): 2,
        (GIFTS, 2022): 1,
        (GIFTS, 2024): 1,
    }

    attempts.clear()
    failing_batches.clear()
    ledger_df = archives.bulk_ingest_restart(spark, tables, output=output)
    assert attempts == {(LINKS, 2022): 1}
    assert collect_multiset(ledger_df, "archive_id", "loaded_rows") == to_multiset(
        [1, 1], [2, 1], [3, 1], [4, 2]
    )


def test_new_volume_triggers_reload_of_completed_cycle(spark, tmp_path, output):
    files = {"v1/2024/indiv24.zip": gifts(1)}
    archives.bulk_ingest_restart(
        spark,
        write_archive_table(tmp_path / "a", files),
        datasets=[GIFTS],
        output=output,
    )
    updated_tables = write_archive_table(
        tmp_path / "b", files | {"v2/2024/indiv24.zip": gifts(1, 2)}
    )
    ledger_df = archives.bulk_ingest_restart(
        spark, updated_tables, datasets=[GIFTS], output=output
    )
    assert collect_multiset(ledger_df) == to_multiset(
        [1, "loaded", 1, 0], [2, "loaded", 2, 0]
    )


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_member_is_read_once_in_bounded_blocks_and_corruption_yields_error_row(method):
    class CountingStream(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            self.taken += len(data := super().read(size))
            return data

    lines = [
        b"" if number % 7 == 0 else b"line %d" % number for number in range(1, 50_000)
    ]
    content = bytearray(make_zip({"big.txt": b"\n".join(lines) + b"\n"}, method))

    blocks = list(unzip.read_archive_blocks(stream := CountingStream(content)))
    assert stream.taken < 1.1 * len(content)
    assert max(len(block["block"]) for block in blocks) < unzip.BLOCK_BYTES + 20
    numbered_lines = [
        pair
        for block in blocks
        for pair in enumerate(block["block"].split(b"\n"), block["first_line"])
    ]
    assert numbered_lines == list(enumerate(lines, 1))

    # Flip one byte to simulate corruption.
    content[len(content) * 3 // 4] ^= 0xFF
    assert list(list(unzip.read_archive_blocks(io.BytesIO(content)))[-1]) == ["error"]


def test_oversized_line_marks_archive_unreadable(monkeypatch):
    monkeypatch.setattr(unzip, "MAX_LINE_BYTES", 100_000)
    (row,) = unzip.read_archive_blocks(
        io.BytesIO(make_zip({"endless.txt": b"x" * 1_000_000}))
    )
    assert "a line of more than 100000 bytes" in row["error"]


def test_storage_error_propagates_instead_of_marking_archive_unreadable():
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            raise TimeoutError("storage is away")

    with pytest.raises(TimeoutError):
        list(unzip.read_archive_blocks(FailingStream(gifts(1))))
