"""DuckDB reference queries for the raw table quality checks. Tests compare the Spark results against them."""

from __future__ import annotations

from collections.abc import Iterable

from warchest.codes import CODEBOOKS, CODED_FIELDS
from warchest.datasets import DATASETS, SUMMARY_DATASETS, TRANSACTION_DATASETS


def _source_subquery(name: str) -> str:
    source = (
        f"financial_summaries WHERE dataset = '{name}'"
        if name in SUMMARY_DATASETS
        else name
    )
    return f"(SELECT {', '.join(DATASETS[name].columns)}, cycle_year FROM {source})"


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


_FOREIGN_KEY_CHECKS = [
    (
        name,
        field,
        f"codebooks p WHERE p.codebook = '{CODED_FIELDS[field]}' AND p.code = t.{field}",
    )
    for name, dataset in DATASETS.items()
    for field in dataset.columns
    if field in CODED_FIELDS
] + [
    (
        "cand_comm_linkage",
        field,
        f"{master_table} p WHERE p.cycle_year = t.cycle_year AND p.{field} = t.{field}",
    )
    for field, master_table in (
        ("cand_id", "candidate_master"),
        ("cmte_id", "committee_master"),
    )
]

_PRIMARY_KEY_CHECKS = [
    (name, dataset.key, f"{_source_subquery(name)} WHERE cycle_year = 2024")
    for name, dataset in DATASETS.items()
] + [(name, "code", f"codebooks WHERE codebook = '{name}'") for name in CODEBOOKS]

ORPHAN_VALUES = _union_all(
    f"""SELECT '{name}' AS table_name, cycle_year, '{field}' AS column_name, {field} AS orphan_value,
               count(*) AS row_count
        FROM {_source_subquery(name)} t WHERE {field} IS NOT NULL AND NOT EXISTS (FROM {parent}) GROUP BY cycle_year, {field}"""
    for name, field, parent in _FOREIGN_KEY_CHECKS
)

SOURCE_CHECK_FAILURES = _union_all(
    [
        *(
            f"""SELECT '{name}' AS table_name, '{key}' AS column_name, 'unique' AS check_name, count(*) AS failures
                FROM (SELECT {key} FROM {source} GROUP BY {key} HAVING count({key}) > 1)"""
            for name, key, source in _PRIMARY_KEY_CHECKS
        ),
        *(
            f"SELECT '{name}', '{key}', 'not_null', count(*) FROM {source} AND {key} IS NULL"
            for name, key, source in _PRIMARY_KEY_CHECKS
        ),
        *(
            f"""SELECT '{name}', '{field}', 'relationships', count({field})
                FROM {_source_subquery(name)} t WHERE cycle_year = 2024 AND NOT EXISTS (FROM {parent})"""
            for name, field, parent in _FOREIGN_KEY_CHECKS
        ),
    ]
)

DUPLICATE_KEYS = _union_all(
    f"""SELECT '{name}' AS table_name, cycle_year, {dataset.key}::VARCHAR AS key_value, count(*) AS copies,
               count(DISTINCT t) AS variants
        FROM {_source_subquery(name)} t GROUP BY cycle_year, {dataset.key} HAVING count({dataset.key}) > 1"""
    for name, dataset in DATASETS.items()
)

NULL_PROFILE = _union_all(
    f"""SELECT '{name}' AS table_name, cycle_year, column_name, column_name = '{dataset.key}' AS is_key,
               count(*) AS row_count, count(*) FILTER (is_null) AS null_rows
        FROM (SELECT cycle_year, unnest({dataset.columns}) AS column_name,
                     unnest([{", ".join(f"{field} IS NULL" for field in dataset.columns)}]) AS is_null
              FROM {_source_subquery(name)})
        GROUP BY cycle_year, column_name"""
    for name, dataset in DATASETS.items()
)

UNACCEPTED_VALUES = _union_all(
    f"""SELECT '{name}' AS table_name, '{field}' AS column_name, {field} AS bad_value, count(*) AS row_count
        FROM {name} WHERE {field} NOT IN {tuple(accepted_codes)} GROUP BY {field}"""
    for name, field, accepted_codes in (
        ("candidate_master", "cand_office", "HSP"),
        ("candidate_master", "cand_ici", "ICO"),
        ("committee_master", "cmte_dsgn", "ABDJPU"),
        ("committee_master", "org_tp", "CLTVW"),
        *((name, "amndt_ind", "NAT") for name in TRANSACTION_DATASETS),
    )
)

FILING_TIMING = _union_all(f"""SELECT '{name}' AS table_name, cycle_year, date_cycle,
               coalesce(['before', 'within', 'after'][sign(date_cycle - cycle_year) + 2], 'undated') AS timing,
               count(*) AS row_count, sum(transaction_amt)::DECIMAL(24,2) AS amount
        FROM (SELECT *, (2 * ceil(year(transaction_dt) / 2))::INTEGER AS date_cycle FROM {name})
        GROUP BY cycle_year, date_cycle""" for name in TRANSACTION_DATASETS)
