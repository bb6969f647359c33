from __future__ import annotations

import itertools
import json
from dataclasses import replace
from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_result,
    collect_multiset,
    write_tables,
)
from warchest.datasets import DATASETS
from warchest.ingest import exchange, exchange_sql
from warchest.sources.warehouse import Warehouse

JOB_SQL = {
    exchange.load_by_name: exchange_sql.ROWS_MATCHED_BY_NAME,
    exchange.csv_export_import: exchange_sql.REIMPORTED_EXPENDITURES,
}


@pytest.mark.parametrize("job", JOB_SQL)
def test_job_matches_reference_sql(job, result, rough_tables):
    assert_matches_sql(result, JOB_SQL[job], rough_tables)


@pytest.mark.parametrize("delimiter", [",", "|"])
def test_csv_round_trip_handles_special_characters(spark, tmp_path, delimiter):
    # Synthetic strings covering CSV edge cases.
    characters = ' ,|"\\\n\r\t#é\0\N{BYTE ORDER MARK}'
    texts = [
        "".join(text)
        for length in range(4)
        for text in itertools.product(characters, repeat=length)
    ]
    rows = [
        dict.fromkeys(["cmte_id", "name", "back_ref_tran_id"], text)
        for text in [*texts, "NULL", "Null", " null"]
    ]
    rows += [
        {"transaction_dt": day, "sub_id": 2**63 - 1, "transaction_amt": "-0.01"}
        for day in (date.min, date.max)
    ]
    tables = write_tables(tmp_path, operating_expenditures=rows)
    reimported_df = exchange.csv_export_import(spark, tables, delimiter=delimiter)
    assert_matches_sql(
        collect_result(reimported_df), exchange_sql.REIMPORTED_EXPENDITURES, tables
    )


def test_columns_match_case_insensitively_and_schema_changes_are_rejected(
    spark, output
):
    warehouse = Warehouse(spark, output)
    target = DATASETS["cand_comm_linkage"]
    rows = [(2024, "x", "H1"), (2024, "x", "H" * 10)]
    staged_df = spark.createDataFrame(
        rows, "CYCLE_YEAR INT, extra STRING, Cand_Id STRING"
    )
    for _ in range(2):
        loaded_df = exchange.load_matching_columns(
            warehouse, target, {"odd": staged_df}
        )
        assert collect_multiset(loaded_df) == to_multiset(
            ["odd", "H1", *[None] * 6, 2024]
        )
    rejected_df = spark.read.parquet(
        f"{output}/combined/cand_comm_linkage/outcome=rejected"
    )
    assert collect_multiset(rejected_df, "CAND_ID") == to_multiset(["H" * 10])
    with pytest.raises(ValueError, match="was created as"):
        exchange.load_matching_columns(
            warehouse, replace(target, fields=target.fields[:2]), {"odd": staged_df}
        )


def test_id_overflowing_bigint_is_quarantined_without_precision_loss(spark, output):
    staged_df = spark.sql(
        f"SELECT 2024 AS cycle_year, explode(array({2**63 - 1}BD, {10**19 - 1}BD)) AS sub_id"
    )
    target = DATASETS["committee_contributions"]
    loaded_df = exchange.load_matching_columns(
        Warehouse(spark, output), target, {"raw": staged_df}
    )
    assert collect_multiset(loaded_df, "sub_id") == to_multiset([2**63 - 1])
    (rejected_row,) = spark.read.parquet(
        f"{output}/combined/committee_contributions/outcome=rejected"
    ).collect()
    assert json.loads(rejected_row.original) == {
        "cycle_year": 2024,
        "sub_id": 10**19 - 1,
    }
