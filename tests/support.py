"""Helpers for building small input tables and comparing Spark results with DuckDB or expected rows."""

from __future__ import annotations

import io
import random
import uuid
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from warchest.datasets import DATASETS, SUMMARY_DATASETS, Field

Result = tuple[list[str], list[tuple]]

# All codes, people and committees in the tests are fictional.
CODEBOOK_ROWS = [
    ("parties", "HBR", "Harbor Party"),
    ("parties", "NA", "Northern 'Almanac' ${env:HOME} \\"),
    ("committee_types", "H", "House campaign"),
    ("report_types", "K1", "First quarter"),
    *(
        ("transaction_types", code, f"Type {code}")
        for code in ("14", "18B", "24A", "24E", "24F", "24K", "24N", "25B")
    ),
]

_TRANSACTION = {
    "cmte_id": "C1",
    "amndt_ind": "N",
    "rpt_tp": "K1",
    "state": "CA",
    "transaction_amt": 100,
}
_DEFAULTS = {
    "individual_contributions": {
        **_TRANSACTION,
        "transaction_tp": "14",
        "name": "DOE, ANN",
        "zip_code": "90001",
    },
    "committee_contributions": {
        **_TRANSACTION,
        "transaction_tp": "24K",
        "cand_id": "H1",
    },
    "committee_transactions": {
        **_TRANSACTION,
        "transaction_tp": "25B",
        "other_id": "C2",
    },
    "operating_expenditures": _TRANSACTION,
    "candidate_master": {
        "cand_id": "H1",
        "cand_name": "ROE, JAN",
        "cand_pty_affiliation": "HBR",
        "cand_office": "H",
        "cand_office_st": "CA",
        "cand_office_district": "12",
    },
    "committee_master": {
        "cmte_id": "C1",
        "cmte_nm": "FRIENDS OF ROE",
        "cmte_tp": "H",
        "cand_id": "H1",
    },
    "cand_comm_linkage": {"cand_id": "H1", "cmte_id": "C1"},
}


def _arrow_type(field: Field) -> pa.DataType:
    primitive_types = {
        "STRING": pa.string(),
        "DATE": pa.date32(),
        "INT": pa.int32(),
        "BIGINT": pa.int64(),
    }
    return primitive_types.get(field.compact_type) or pa.decimal128(
        field.size, field.scale
    )


def _columns(*datasets: str) -> dict[str, pa.DataType]:
    return {
        field.name: _arrow_type(field)
        for name in datasets
        for field in DATASETS[name].fields
    }


_CYCLE = {"cycle_year": pa.int32()}
SCHEMAS = {
    **{
        name: pa.schema(_columns(name) | _CYCLE)
        for name in DATASETS
        if name not in SUMMARY_DATASETS
    },
    "financial_summaries": pa.schema(
        {"dataset": pa.string()} | _columns(*SUMMARY_DATASETS) | _CYCLE
    ),
    "codebooks": pa.schema(
        dict.fromkeys(["codebook", "code", "description"], pa.string())
    ),
    "bulk_lines": pa.schema(
        {
            "line_id": pa.int64(),
            "dataset": pa.string(),
            **_CYCLE,
            "run_date": pa.date32(),
            "raw_line": pa.binary(),
        }
    ),
    "bulk_archives": pa.schema(
        {
            "archive_id": pa.int64(),
            "archive_path": pa.string(),
            "fetched_at": pa.timestamp("us"),
        }
        | {"zip_bytes": pa.binary()}
    ),
    "metadata_files": pa.schema(
        {
            "file_id": pa.int64(),
            "kind": pa.string(),
            "subject": pa.string(),
            "fetched_at": pa.timestamp("us"),
        }
        | {"body": pa.string()}
    ),
}


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir``. Each supplied row overrides a valid default row for the 2024 cycle."""
    data_dir.mkdir(parents=True, exist_ok=True)
    tables.setdefault(
        "codebooks",
        [dict(zip(SCHEMAS["codebooks"].names, row)) for row in CODEBOOK_ROWS],
    )
    for name, schema in SCHEMAS.items():
        rows = []
        for row_id, overrides in enumerate(tables.get(name, ()), 1):
            row = dict.fromkeys(["line_id", "archive_id", "file_id"], row_id)
            row |= {
                "cycle_year": 2024,
                "run_date": date(2024, 8, 1),
                "fetched_at": datetime(2024, 8, 1),
            }
            row |= _DEFAULTS.get(name, {}) | dict(overrides)
            decimal_columns = [
                field.name for field in schema if pa.types.is_decimal(field.type)
            ]
            rows.append(
                row
                | {
                    col: Decimal(str(row[col]))
                    for col in decimal_columns
                    if row.get(col) is not None
                }
            )
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_dirty_tables(source: Path, target: Path) -> str:
    """Copy the input tables, injecting random nulls, duplicate rows, key conflicts, and committee and donor skew."""
    rng = random.Random(7)
    for name, schema in SCHEMAS.items():
        rows = pq.read_table(source / f"{name}.parquet").to_pylist()
        if name in DATASETS or name == "financial_summaries":
            fields = [
                column
                for column in schema.names
                if column not in ("cycle_year", "dataset")
            ]
            rows += [
                row | {rng.choice(fields): None}
                for row in rng.sample(rows, len(rows) // 10)
            ]
            rows += rng.sample(rows, len(rows) // 20)
            if "transaction_amt" in fields:
                hot_row = next(row for row in rows if row["cycle_year"] == 2024)
                for skew_keys in (["cmte_id"], ["name", "zip_code"]):
                    rows = [
                        (
                            row | {key: hot_row[key] for key in skew_keys}
                            if rng.random() < 0.2
                            else row
                        )
                        for row in rows
                    ]
        pq.write_table(pa.Table.from_pylist(rows, schema), target / f"{name}.parquet")
    return str(target)


def make_line(dataset: str, **values: object) -> bytes:
    """Build a raw pipe-delimited line for ``dataset``, leaving unspecified fields empty."""
    return "|".join(
        str(values.get(column, "")) for column in DATASETS[dataset].columns
    ).encode()


def make_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect ``df`` as a multiset of tuples, selecting only ``columns`` if given."""
    return to_multiset(*(df.select(*columns) if columns else df).collect())


def to_multiset(*rows: Iterable) -> Counter:
    return Counter(
        tuple(
            float(f"{item:.12g}") if isinstance(item, float) else item for item in row
        )
        for row in rows
    )


def duckdb_rows(sql: str, data_dir: str) -> Result:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_result(df: DataFrame) -> Result:
    return df.columns, list(map(tuple, df.collect()))


def assert_matches_sql(result: Result, sql: str, data_dir: str) -> None:
    columns, rows = duckdb_rows(sql, data_dir)
    assert result[0] == columns, f"{result[0]} instead of {columns}"
    assert rows, "the comparison needs rows to mean anything"
    actual = to_multiset(*result[1])
    expected = to_multiset(*rows)
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution (AQE)."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


class Stage(NamedTuple):
    rows_read: int
    rows_shuffled: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[Stage]]:
    """Yield a list that is populated on exit with metrics for the stages executed inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Ignore stages missing from the status store: long-running sessions evict skipped stages first.
    for stage in map(
        store.lastStageAttempt, filter(tracker.getStageInfo, sorted(stage_ids))
    ):
        if stage.numCompleteTasks():
            stages.append(Stage(stage.inputRecords(), stage.shuffleWriteRecords()))
