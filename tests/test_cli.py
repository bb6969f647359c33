from __future__ import annotations

import pytest

from tests.support import (
    to_multiset,
    make_line,
    collect_multiset,
    write_tables,
    make_zip,
)
from warchest import cli
from warchest.datasets import DATASETS
from warchest.sources.warehouse import Warehouse


def test_cli_lists_every_job_in_help_and_parses_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
    args = cli.build_parser().parse_args(
        "bulk_ingest in --cycles 2022 2024 --run-date 2025-03-01".split()
    )
    assert (args.cycles, args.run_date.month) == ([2022, 2024], 3)


def test_end_to_end_from_archives_to_dashboard(spark, tmp_path, output, capsys):
    codes = {
        "parties": "HBR",
        "committee_types": "H",
        "report_types": "K1",
        "transaction_types": "24E",
    }
    values = {
        "cand_id": "H1",
        "cand_name": "ROE, JAN",
        "cand_pty_affiliation": "HBR",
        "cand_office": "H",
    }
    values |= {
        "cand_office_st": "CA",
        "cmte_id": "C1",
        "cmte_tp": "H",
        "rpt_tp": "K1",
        "transaction_tp": "24E",
    }
    values |= {
        "amndt_ind": "N",
        "state": "CA",
        "transaction_amt": 250,
        "sub_id": 10**19 - 1,
        "linkage_id": 1,
    }
    tables = write_tables(
        tmp_path / "in",
        bulk_archives=[
            {
                "archive_path": f"v/2024/{dataset.file_code}24.zip",
                "zip_bytes": make_zip({"a.txt": make_line(name, **values)}),
            }
            for name, dataset in DATASETS.items()
        ],
        metadata_files=[
            {
                "kind": "codebook_csv",
                "subject": name,
                "body": f"code|description\n{code}|Label",
            }
            for name, code in codes.items()
        ],
    )
    cli.main(["bulk_ingest", tables, "--output", output])
    cli.main(["codebook_load", tables, "--output", output])
    cli.main(
        [
            "warehouse_daily_build",
            output,
            "--output",
            output,
            "--save",
            str(tmp_path / "report"),
        ]
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "report")), "row_count"
    ) == {(1,): 12}
    warehouse = Warehouse(spark, output)
    assert collect_multiset(warehouse.read("quality/source_checks"), "failures") == {
        (0,): 44
    }
    assert collect_multiset(
        warehouse.read("marts/fct_committee_contributions", "cycles-2024"), "sub_id"
    ) == to_multiset([10**19 - 1])

    sql_command = [
        "run_sql",
        "--statement",
        "SELECT * FROM AGG_INDIV_CONTR_BY_CAND JOIN stg_candidates USING (cand_name)",
    ]
    for command in (
        ["top_ten_recipients_of_indiv_contr"],
        ["stream_candidate_totals"],
        sql_command,
    ):
        capsys.readouterr()
        cli.main([*command, output])
        stdout = capsys.readouterr().out
        assert "ROE, JAN" in stdout and "250.00" in stdout
