"""Data quality checks for keys, codes and relationships in the raw tables. Failures are returned as rows, not raised.

Each check pre-aggregates a table to counts per value, so only those counts are shuffled and joined.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from warchest import codes
from warchest.codes import CODEBOOKS, CODED_FIELDS, DEFAULT_CYCLES
from warchest.datasets import DATASETS, TRANSACTION_DATASETS
from warchest.functions.dates import election_cycle
from warchest.functions.fingerprints import fingerprint
from warchest.functions.literals import null_if_in, is_in
from warchest.functions.money import total
from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate, create_literal_df, union_all
from warchest.sources.files import materialize
from warchest.sources.inputs import RawTables, open_tables
from warchest.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# For each dataset, maps each foreign key field to the codebook or master table it references.
FOREIGN_KEYS = {
    name: {
        field: CODED_FIELDS[field] for field in dataset.columns if field in CODED_FIELDS
    }
    for name, dataset in DATASETS.items()
}
FOREIGN_KEYS["cand_comm_linkage"].update(
    cand_id="candidate_master", cmte_id="committee_master"
)

# Coded fields that the models decode from a fixed list instead of a codebook.
ACCEPTED_VALUES = {
    "candidate_master": {"cand_office": codes.OFFICES, "cand_ici": codes.INCUMBENCY},
    "committee_master": {
        "cmte_dsgn": codes.DESIGNATIONS,
        "org_tp": codes.SPONSOR_KINDS,
    },
    **{name: {"amndt_ind": codes.AMENDMENT_STATUS} for name in TRANSACTION_DATASETS},
}

CHECK_KEY_COLUMNS = ["table_name", "column_name", "check_name"]
_CHECK_SCHEMA = (
    "table_name STRING, column_name STRING, check_name STRING, failures BIGINT"
)


def source_quality_report(
    spark: SparkSession, data_dir: str, *, cycle: int = DEFAULT_CYCLES[-1]
) -> DataFrame:
    """Return failure counts for all 44 key and relationship checks on one cycle's raw tables and the codebooks."""
    return source_checks(spark, open_tables(spark, data_dir), [cycle])


def source_checks(
    spark: SparkSession, tables: RawTables, cycles: Iterable[int] | None
) -> DataFrame:
    """Return one result row per declared check. Keys and relationships are validated within each cycle.

    ``failures`` is null for a check that could not run because a table is missing; the others still run.
    """
    codebook_entries = _try_read(tables.codebook_entries)
    cycle_filter = "true" if cycles is None else is_in("cycle_year", cycles)
    raw_datasets = {name: _try_read(partial(tables.dataset, name)) for name in DATASETS}
    datasets = {
        name: df.filter(cycle_filter)
        for name, df in raw_datasets.items()
        if df is not None
    }
    available_tables = {*datasets, *(CODEBOOKS if codebook_entries is not None else ())}

    primary_keys = {
        **{name: dataset.key for name, dataset in DATASETS.items()},
        **dict.fromkeys(CODEBOOKS, "code"),
    }
    declared_checks = [
        (name, key, check, {name})
        for name, key in primary_keys.items()
        for check in ("unique", "not_null")
    ]
    declared_checks += [
        (name, field, "relationships", {name, parent})
        for name in FOREIGN_KEYS
        for field, parent in FOREIGN_KEYS[name].items()
    ]
    default_results = [
        (*check, 0 if required_tables <= available_tables else None)
        for *check, required_tables in declared_checks
    ]
    result_dfs = [create_literal_df(spark, default_results, _CHECK_SCHEMA)]
    if available_tables:
        result_dfs.append(_key_failures(datasets, codebook_entries))
    if any(
        check == "relationships" and required_tables <= available_tables
        for _, _, check, required_tables in declared_checks
    ):
        orphans = find_orphans(datasets, codebook_entries)
        result_dfs.append(
            orphans.selectExpr(
                *CHECK_KEY_COLUMNS[:2],
                "'relationships' AS check_name",
                "row_count AS failures",
            )
        )
    return aggregate(union_all(result_dfs), CHECK_KEY_COLUMNS, failures="sum(failures)")


def find_orphans(
    datasets: Mapping[str, DataFrame], codebook_entries: DataFrame | None
) -> DataFrame:
    """Return the non-null codes and IDs missing from their codebook, or from their master table for the same cycle."""
    available_tables = {*datasets, *(CODEBOOKS if codebook_entries is not None else ())}
    foreign_key_dfs, parent_key_dfs = [], []
    if codebook_entries is not None:
        parent_key_dfs.append(
            codebook_entries.selectExpr(
                "codebook AS parent", "0 AS scope", "code AS orphan_value"
            )
        )
    for name, df in datasets.items():
        stack_args = [
            f"'{field}', '{parent}', {'0' if parent in CODEBOOKS else 'cycle_year'}, {field}"
            for field, parent in FOREIGN_KEYS[name].items()
            if parent in available_tables
        ]
        if stack_args:
            stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, parent, scope, orphan_value)"
            foreign_key_dfs.append(
                df.selectExpr(f"'{name}' AS table_name", "cycle_year", stack_expr)
            )
        if any(name in fields.values() for fields in FOREIGN_KEYS.values()):
            key = DATASETS[name].key
            parent_key_dfs.append(
                df.selectExpr(
                    f"'{name}' AS parent",
                    "cycle_year AS scope",
                    f"{key} AS orphan_value",
                )
            )
    foreign_key_values = union_all(foreign_key_dfs).filter("orphan_value IS NOT NULL")
    counts = aggregate(
        foreign_key_values, foreign_key_values.columns, row_count="count(*)"
    )
    orphans = balanced_join(
        counts,
        union_all(parent_key_dfs).distinct(),
        ["orphan_value", "parent", "scope"],
        "left_anti",
    )
    return orphans.drop("parent", "scope")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphaned codes and IDs in every dataset and cycle. The models silently drop these rows."""
    tables = open_tables(spark, data_dir)
    return find_orphans(
        {name: tables.dataset(name) for name in DATASETS}, tables.codebook_entries()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys within each cycle. One variant means exact duplicates; more mean conflicting records.

    A first pass over only the key columns finds the duplicate keys, which are usually few enough to broadcast. Only
    their rows are then compared in full.
    """
    tables = open_tables(spark, data_dir)
    records = union_all(
        tables.dataset(name).selectExpr(
            *_key_columns(name), f"{fingerprint(dataset.columns)} AS variant"
        )
        for name, dataset in DATASETS.items()
    )
    join_keys = ["key_value", "cycle_year", "table_name"]
    duplicate_keys = materialize(
        aggregate(records, join_keys, copies="count(key_value)").filter("copies > 1"),
        "repeated-keys",
    )
    group_by = ["table_name", "cycle_year", "key_value", "copies"]
    return aggregate(
        balanced_join(records, duplicate_keys, join_keys),
        group_by,
        variants="count(DISTINCT variant)",
    )


def check_not_null(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count the nulls in every declared field by dataset and cycle, and save the rows with a null key.

    Those rows are written to ``<output>/quality/keyless_rows``, each serialized as JSON because the schemas differ.
    """
    tables = open_tables(spark, data_dir)
    null_key_dfs, profile_dfs = [], []
    for name, dataset in DATASETS.items():
        df = tables.dataset(name)
        record_expr = f"to_json(struct({', '.join(dataset.columns)})) AS record"
        null_key_dfs.append(
            df.filter(f"{dataset.key} IS NULL").selectExpr(
                f"'{name}' AS table_name", "cycle_year", record_expr
            )
        )
        field_structs = ", ".join(
            f"named_struct('column_name', '{field}', 'is_key', {field == dataset.key}, 'filled', count({field}))"
            for field in dataset.columns
        )
        group_by = [f"'{name}' AS table_name", "cycle_year"]
        profile_dfs.append(
            aggregate(
                df, group_by, row_count="count(*)", fields=f"array({field_structs})"
            )
        )
    Warehouse(spark, output).publish(
        union_all(null_key_dfs).hint("rebalance"), "quality/keyless_rows"
    )
    return (
        union_all(profile_dfs)
        .selectExpr("table_name", "cycle_year", "row_count", "inline(fields)")
        .selectExpr(
            "table_name",
            "cycle_year",
            "column_name",
            "is_key",
            "row_count",
            "row_count - filled AS null_rows",
        )
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the office, incumbency, designation, sponsor and amendment codes that the models have no label for."""
    tables = open_tables(spark, data_dir)
    unpivoted_dfs = []
    for name, fields in ACCEPTED_VALUES.items():
        stack_args = [
            f"'{field}', {null_if_in(field, accepted)}"
            for field, accepted in fields.items()
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, bad_value)"
        unpivoted_dfs.append(
            tables.dataset(name).selectExpr(f"'{name}' AS table_name", stack_expr)
        )
    invalid_values = union_all(unpivoted_dfs).filter("bad_value IS NOT NULL")
    return aggregate(
        invalid_values, ["table_name", "column_name", "bad_value"], row_count="count(*)"
    )


def election_cycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction's filing cycle with the cycle of its date to detect late filings and mistyped dates."""
    tables = open_tables(spark, data_dir)
    transactions = union_all(
        tables.dataset(name).selectExpr(
            f"'{name}' AS table_name",
            "cycle_year",
            f"{election_cycle('transaction_dt')} AS date_cycle",
            "transaction_amt",
        )
        for name in TRANSACTION_DATASETS
    )
    group_by = ["table_name", "cycle_year", "date_cycle"]
    timing_expr = """CASE WHEN date_cycle < cycle_year THEN 'before' WHEN date_cycle = cycle_year THEN 'within'
                     WHEN date_cycle > cycle_year THEN 'after' ELSE 'undated' END AS timing"""
    totals = aggregate(
        transactions, group_by, row_count="count(*)", amount=total("transaction_amt")
    )
    return totals.selectExpr(*group_by, timing_expr, "row_count", "amount")


def _key_columns(name: str) -> list[str]:
    return [
        f"'{name}' AS table_name",
        "cycle_year",
        f"CAST({DATASETS[name].key} AS STRING) AS key_value",
    ]


def _key_failures(
    datasets: Mapping[str, DataFrame], codebook_entries: DataFrame | None
) -> DataFrame:
    keys = [
        df.selectExpr(*_key_columns(name), f"'{DATASETS[name].key}' AS column_name")
        for name, df in datasets.items()
    ]
    if codebook_entries is not None:
        keys.append(
            codebook_entries.selectExpr(
                "codebook AS table_name", "code AS key_value", "'code' AS column_name"
            )
        )
    keys = union_all(keys)
    key_counts = aggregate(keys, keys.columns, copies="count(*)")
    failures = aggregate(
        key_counts,
        CHECK_KEY_COLUMNS[:2],
        repeated="count_if(key_value IS NOT NULL AND copies > 1)",
        missing="sum(if(key_value IS NULL, copies, 0))",
    )
    stack_expr = (
        "stack(2, 'unique', repeated, 'not_null', missing) AS (check_name, failures)"
    )
    return failures.selectExpr(*CHECK_KEY_COLUMNS[:2], stack_expr)


def _try_read(read_table: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        return read_table()
    except AnalysisException as error:
        log.warning(
            "Skipping the checks of a table that cannot be read: %s", error.getMessage()
        )
        return None
