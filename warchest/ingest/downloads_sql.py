"""DuckDB reference queries for staging and loading downloads. Tests compare the Spark jobs against them."""

from __future__ import annotations

from warchest.datasets import DATASETS, SUMMARY_DATASETS, Field

CLEANED_LINES = rf"""
SELECT *, regexp_replace(replace(regexp_replace(valid, '\r$', ''), ',|', '|'), '["'']', '', 'g') AS cleaned
FROM (SELECT *, replace(decode(raw_line, 'ignore'), chr(65533), '') AS valid
      FROM bulk_lines WHERE dataset IN {tuple(DATASETS)})
"""
SPLIT_LINES = f"SELECT *, string_split(cleaned, '|') AS f FROM ({CLEANED_LINES}) WHERE trim(cleaned, ' ') <> ''"
DOWNLOADS = f"SELECT DISTINCT dataset, cycle_year, run_date FROM bulk_lines WHERE dataset IN {tuple(DATASETS)}"


def is_valid_number(expr: str) -> str:
    return rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"


def cast_field(expr: str, field: Field) -> str:
    if field.parse_as == "number":
        return f"CASE WHEN {is_valid_number(expr)} THEN try_cast({expr} AS {field.exact_type}) END"
    if field.parse_as == "date":
        matches_date_format = (
            rf"regexp_full_match({expr}, '\d{{8}}') AND {expr} NOT LIKE '%0000'"
        )
        return f"CASE WHEN {matches_date_format} THEN try_strptime({expr}, '%m%d%Y')::DATE END"
    return f"nullif({expr}, '')"


def parsed(name: str) -> str:
    """Build a query for a dataset's typed records, each with its ``amount`` and any width or precision violations."""
    select_exprs, violation_exprs = [], []
    for position, field in enumerate(DATASETS[name].fields, 1):
        expr = f"f[{position}]"
        select_exprs.append(f"{cast_field(expr, field)} AS {field.name}")
        if field.parse_as == "text":
            violation_exprs.append(
                f"CASE WHEN length({expr}) > {field.size} THEN ['{field.name}', {expr}, 'width'] END"
            )
        elif field.parse_as == "number":
            is_overflow = f"{is_valid_number(expr)} AND {field.name} IS NULL"
            violation_exprs.append(
                f"CASE WHEN {is_overflow} THEN ['{field.name}', {expr}, 'precision'] END"
            )
    return f"""
    SELECT * EXCLUDE (f), {DATASETS[name].amount or "NULL"}::DECIMAL(14,2) AS amount,
           [fault FOR fault IN [{", ".join(violation_exprs)}] IF fault IS NOT NULL] AS faults
    FROM (SELECT line_id, dataset, cycle_year, run_date, f, {", ".join(select_exprs)}
          FROM ({SPLIT_LINES}) WHERE dataset = '{name}')
    """


PARSED_LINES = " UNION ALL ".join(
    f"SELECT line_id, dataset, cycle_year, run_date, amount, faults FROM ({parsed(name)})"
    for name in DATASETS
)


def _latest_download_sql(*names: str) -> str:
    columns = dict.fromkeys(
        column for name in names for column in DATASETS[name].columns
    )
    return f"""
    SELECT line_id, {"dataset," if len(names) > 1 else ""} {", ".join(columns)}, cycle_year
    FROM ({" UNION ALL BY NAME ".join(map(parsed, names))})
    NATURAL JOIN (SELECT dataset, cycle_year, max(run_date) AS run_date FROM bulk_lines GROUP BY ALL)
    WHERE len(faults) = 0
    """


LATEST_INDIVIDUAL_CONTRIBUTIONS = _latest_download_sql("individual_contributions")
LATEST_COMMITTEE_TRANSACTIONS = _latest_download_sql(
    "committee_contributions", "committee_transactions"
)
LATEST_OPERATING_EXPENDITURES = _latest_download_sql("operating_expenditures")
LATEST_CANDIDATES = _latest_download_sql("candidate_master")
LATEST_COMMITTEES = _latest_download_sql("committee_master")
LATEST_LINKAGES = _latest_download_sql("cand_comm_linkage")
LATEST_SUMMARIES = _latest_download_sql(*SUMMARY_DATASETS)

SNAPSHOT_CONTENTS = f"""
SELECT dataset, cycle_year, snapshot, run_date, count(line_id) AS records, count(DISTINCT nullif(f[1], '')) AS filers
FROM (SELECT dataset, cycle_year, max(run_date) AS run_date,
             if(cycle_year < 2 * ceil(year(run_date) / 2), 'final', run_date::VARCHAR) AS snapshot
      FROM ({DOWNLOADS}) GROUP BY ALL)
LEFT JOIN ({SPLIT_LINES}) USING (dataset, cycle_year, run_date)
GROUP BY ALL
"""

CYCLE_CONTENTS_BY_DAY = f"""
WITH downloads AS ({DOWNLOADS}),
held AS (
    SELECT today, dataset, cycle_year, max(run_date) AS run_date
    FROM (SELECT DISTINCT run_date AS today FROM downloads) JOIN downloads ON run_date <= today GROUP BY ALL
)
SELECT today AS run_date, dataset, cycle_year, held.run_date AS loaded_from, count(line_id) AS table_rows,
       sum(amount)::DECIMAL(24,2) AS amount
FROM held LEFT JOIN (FROM ({PARSED_LINES}) WHERE len(faults) = 0) USING (dataset, cycle_year, run_date)
GROUP BY ALL
"""
