from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests.brute_force import parse_csv_records, documents, table_rows
from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_multiset,
    write_tables,
)
from warchest.datasets import DATASETS, Field
from warchest.quality import (
    attrition,
    attrition_sql,
    drift,
    marts,
    marts_sql,
    reconciliation,
    reconciliation_sql,
    sources,
    sources_sql,
)
from warchest.sources.warehouse import Warehouse

CHECK_SQL = {
    sources.source_quality_report: sources_sql.SOURCE_CHECK_FAILURES,
    sources.check_unique: sources_sql.DUPLICATE_KEYS,
    sources.check_not_null: sources_sql.NULL_PROFILE,
    sources.check_relationships: sources_sql.ORPHAN_VALUES,
    sources.check_accepted_values: sources_sql.UNACCEPTED_VALUES,
    sources.election_cycle_audit: sources_sql.FILING_TIMING,
    marts.mart_quality_report: marts_sql.MART_CHECK_FAILURES,
    marts.mart_check_failures: marts_sql.CANDIDATE_PROBLEMS,
    reconciliation.candidate_summary_reconciliation: reconciliation_sql.CANDIDATE_SUMMARY_GAPS,
    reconciliation.pac_summary_reconciliation: reconciliation_sql.COMMITTEE_SUMMARY_GAPS,
    reconciliation.memo_itemization_check: reconciliation_sql.ITEMISED_PAYMENTS,
    attrition.mart_row_attrition: attrition_sql.ROW_OUTCOMES,
    attrition.candidate_net_receipts: attrition_sql.GROSS_TO_NET_RECEIPTS,
}


@pytest.mark.parametrize("job", CHECK_SQL)
def test_check_matches_reference_sql(job, result, rough_tables):
    assert_matches_sql(result, CHECK_SQL[job], rough_tables)


def test_source_checks_detect_violations_only_in_selected_cycle(spark, tmp_path):
    prior_cycle = {"cycle_year": 2022}
    data_dir = write_tables(
        tmp_path,
        individual_contributions=[prior_cycle | {"sub_id": 1}] * 3
        + [prior_cycle | {"rpt_tp": "k1"}, {"sub_id": 1}],
        cand_comm_linkage=[prior_cycle | {"linkage_id": 1}],
        candidate_master=[{}],
        committee_master=[prior_cycle],
    )
    assert collect_multiset(
        sources.source_quality_report(spark, data_dir), "failures"
    ) == {(0,): 44}
    assert collect_multiset(
        sources.source_quality_report(spark, data_dir, cycle=2022).filter(
            "failures > 0"
        )
    ) == to_multiset(
        ["individual_contributions", "sub_id", "unique", 1],
        ["individual_contributions", "sub_id", "not_null", 1],
        ["individual_contributions", "rpt_tp", "relationships", 1],
        ["cand_comm_linkage", "cand_id", "relationships", 1],
    )


def test_missing_table_yields_null_only_for_dependent_checks(spark, tmp_path):
    data_dir = write_tables(tmp_path, cand_comm_linkage=[{"linkage_id": 1}])
    Path(data_dir, "candidate_master.parquet").unlink()
    report_df = sources.source_quality_report(spark, data_dir)
    assert report_df.count() == 44
    assert collect_multiset(
        report_df.filter("failures IS DISTINCT FROM 0")
    ) == to_multiset(
        ["candidate_master", "cand_id", "unique", None],
        ["candidate_master", "cand_id", "not_null", None],
        ["candidate_master", "cand_pty_affiliation", "relationships", None],
        ["cand_comm_linkage", "cand_id", "relationships", None],
        ["cand_comm_linkage", "cmte_id", "relationships", 1],
    )


def test_unique_check_variants_distinguish_nulls_from_empty_strings(spark, tmp_path):
    variants = [
        {"city": "A"},
        {"employer": "A"},
        {"city": "A", "employer": ""},
        {"city": "A"},
    ]
    data_dir = write_tables(
        tmp_path,
        individual_contributions=[row | {"sub_id": 2**63 - 1} for row in variants],
    )
    assert collect_multiset(sources.check_unique(spark, data_dir)) == to_multiset(
        ["individual_contributions", 2024, str(2**63 - 1), 4, 3]
    )


def test_rows_with_null_keys_are_saved_for_review(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, cand_comm_linkage=[{"linkage_id": 1}, {"cand_id": "H9"}]
    )
    sources.check_not_null(spark, data_dir, output=output)
    (row,) = Warehouse(spark, output).read("quality/keyless_rows").collect()
    assert (row.table_name, json.loads(row.record)) == (
        "cand_comm_linkage",
        {"cand_id": "H9", "cmte_id": "C1"},
    )


@pytest.mark.parametrize(
    ("register", "unregistered"), [(["A"], 1), (["A", None], 0), ([], 3)]
)
def test_mart_checks_detect_violations(spark, register, unregistered):
    mart_df = spark.createDataFrame(
        [
            ("A", "Harbor", "House", Decimal(1)),
            ("A", None, "X", Decimal(-1)),
            ("B", "Harbor", "X", None),
            (None, "Harbor", "Y", Decimal(1)),
            (None, "Harbor", None, Decimal(1)),
        ],
        "cand_name STRING, party STRING, cand_office STRING, total_contributions DECIMAL(24,2)",
    )
    report_df = marts.check_candidate_totals(
        mart_df,
        spark.createDataFrame([[name] for name in register], "cand_name STRING"),
    )
    assert collect_multiset(report_df.drop("table_name")) == to_multiset(
        ["cand_name", "not_null", 2],
        ["party", "not_null", 1],
        ["total_contributions", "not_null", 1],
        ["cand_name", "unique", 1],
        ["cand_name", "duplicates", 2],
        ["cand_office", "accepted_values", 2],
        ["cand_name", "valid_candidates", unregistered],
        ["total_contributions", "nonnegative", 1],
    )


def get_latest_records(data_dir, kind, delimiter):
    versions = sorted(
        documents(data_dir, kind),
        key=lambda file: (file["fetched_at"], file["file_id"]),
    )
    return {
        file["subject"]: records
        for file in versions
        if (records := parse_csv_records(file["body"], delimiter))
    }


def test_codebook_drift_matches_brute_force(spark, sample_tables):
    expected = []
    for codebook, records in get_latest_records(
        sample_tables, "codebook_csv", "|"
    ).items():
        entries = [
            row
            for row in table_rows(sample_tables, "codebooks")
            if row["codebook"] == codebook
        ]
        in_use = {row["code"]: row["description"] for row in entries}
        published = {code: label or None for code, label in reversed(records) if code}
        for code in {code for code, _ in in_use.items() ^ published.items()}:
            change = (
                "added"
                if code not in in_use
                else "relabelled" if code in published else "removed"
            )
            expected.append(
                (codebook, code, change, in_use.get(code), published.get(code))
            )
    assert collect_multiset(drift.codebook_drift(spark, sample_tables)) == to_multiset(
        *expected
    )


def test_dictionary_drift_matches_brute_force(spark, sample_tables):
    expected = set()
    for name, records in get_latest_records(
        sample_tables, "dictionary_csv", ","
    ).items():
        named_records = [
            (pos, record)
            for pos, record in enumerate(records)
            if record[0] not in ("", "NULL", "null")
        ]
        published = {
            record[0]: (pos, Field.declared(*record))
            for pos, record in reversed(named_records)
        }
        expected |= {
            (name, field.name)
            for _, field in set(published.values())
            ^ set(enumerate(DATASETS[name].fields))
        }
    assert collect_multiset(
        drift.dictionary_drift(spark, sample_tables), "dataset", "field_name"
    ) == to_multiset(*expected)


def test_dictionary_drift_reports_each_change_type(spark, tmp_path):
    fields = [
        "CAND_ID,VARCHAR2(9)",
        'CAND_ELECTION_YR,"Number (5,1)"',
        "FEC_ELECTION_YR,NUMBER(4)",
        "NOTE,CLOB",
    ]
    fields += ["CMTE_TP,VARCHAR(1)", "CMTE_ID,VARCHAR(9)", "LINKAGE_ID,NUMBER(12)"]
    body = "\n".join(["attribute,data_type", *fields])
    dictionary = {
        "kind": "dictionary_csv",
        "subject": "cand_comm_linkage",
        "body": body,
    }
    data_dir = write_tables(tmp_path, metadata_files=[dictionary])
    assert collect_multiset(
        drift.dictionary_drift(spark, data_dir).drop("dataset")
    ) == to_multiset(
        ["cand_election_yr", "retyped", 2, 2, "number(4)", "number(5,1)"],
        ["note", "added", None, 4, None, "text"],
        ["cmte_id", "moved", 4, 6, "text(9)", "text(9)"],
        ["cmte_dsgn", "removed", 6, None, "text(1)", None],
    )
