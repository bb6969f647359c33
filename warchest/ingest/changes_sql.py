"""DuckDB reference queries for change tracking, used by the tests to validate the Spark jobs."""

from __future__ import annotations

from warchest.datasets import DATASETS
from warchest.ingest.downloads_sql import DOWNLOADS, parsed
from warchest.plans.models_sql import IN_STATES, decoded_transactions_sql


def _keyed_downloads_ctes(dataset_name: str) -> str:
    key = DATASETS[dataset_name].key
    return f"""
    calendar AS (
        SELECT cycle_year, run_date, row_number() OVER (PARTITION BY cycle_year ORDER BY run_date) AS n
        FROM ({DOWNLOADS}) WHERE dataset = '{dataset_name}'
    ),
    keyed AS (
        SELECT *, row({", ".join(DATASETS[dataset_name].columns)}) AS record
        FROM ({parsed(dataset_name)}) JOIN calendar USING (cycle_year, run_date)
        WHERE len(faults) = 0 AND {key} IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY cycle_year, run_date, {key})
    )"""


def _latest_versions_sql(table: str) -> str:
    return f"""
    SELECT *, count(*) OVER filed AS versions
    FROM (SELECT *, if(cmte_id IS NULL OR tran_id IS NULL, row_number() OVER (), 0) AS alone
          FROM (SELECT DISTINCT * FROM {table}))
    WINDOW filed AS (PARTITION BY cycle_year, cmte_id, tran_id, alone)
    QUALIFY file_num IS NOT DISTINCT FROM max(file_num) OVER filed
    """


CHANGED_CONTRIBUTIONS = f"""
WITH {_keyed_downloads_ctes("individual_contributions")}
SELECT cycle_year, calendar.run_date, sub_id,
       CASE WHEN b.line_id IS NULL THEN 'added' WHEN a.line_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       b.transaction_amt AS old_amt, a.transaction_amt AS new_amt
FROM (SELECT * REPLACE (n + 1 AS n) FROM keyed) b
FULL JOIN keyed a USING (cycle_year, sub_id, n) JOIN calendar USING (cycle_year, n)
WHERE n > 1 AND a.record IS DISTINCT FROM b.record
"""

MERGED_CONTRIBUTIONS = f"""
WITH {_keyed_downloads_ctes("individual_contributions")}
SELECT cycle_year, sub_id, cmte_id, name, transaction_dt, transaction_amt, min(run_date) OVER gift AS first_seen,
       run_date AS last_seen, n < downloads AS withdrawn
FROM keyed JOIN (SELECT cycle_year, max(n) AS downloads FROM calendar GROUP BY ALL) USING (cycle_year)
WINDOW gift AS (PARTITION BY cycle_year, sub_id) QUALIFY n = max(n) OVER gift
"""

_TRACKED_COLUMNS = "cmte_nm, tres_nm, cmte_dsgn, cmte_tp, cand_id"
COMMITTEE_VERSIONS = f"""
WITH {_keyed_downloads_ctes("committee_master")},
runs AS (
    SELECT cycle_year, cmte_id, {_TRACKED_COLUMNS}, island, min(run_date) AS valid_from, max(n) + 1 AS n
    FROM (SELECT *, n - row_number() OVER (PARTITION BY cycle_year, cmte_id, {_TRACKED_COLUMNS} ORDER BY n) AS island
          FROM keyed)
    GROUP BY ALL
)
SELECT cycle_year, cmte_id, valid_from, run_date AS valid_to, {_TRACKED_COLUMNS}
FROM runs LEFT JOIN calendar USING (cycle_year, n)
"""

STATE_TOTALS_BY_DAY = f"""
WITH downloads AS (FROM ({DOWNLOADS}) WHERE dataset = 'individual_contributions'),
held AS (
    SELECT today, cycle_year, max(run_date) AS run_date
    FROM (SELECT DISTINCT run_date AS today FROM downloads) JOIN downloads ON run_date <= today GROUP BY ALL
),
gifts AS ({parsed("individual_contributions")})
SELECT today AS run_date, cycle_year, state, sum(transaction_amt)::DECIMAL(24,2) AS sum_indiv_contr
FROM held JOIN {decoded_transactions_sql("gifts", "len(faults) = 0")} USING (cycle_year, run_date)
WHERE state {IN_STATES} GROUP BY ALL
"""

LATEST_CONTRIBUTION_VERSIONS = _latest_versions_sql("individual_contributions")
LATEST_EXPENDITURE_VERSIONS = _latest_versions_sql("operating_expenditures")

CURRENT_CONTRIBUTIONS = f"""
SELECT cycle_year, cmte_id, tran_id, sub_id, file_num, amndt_ind, name, transaction_dt, transaction_amt, versions
FROM ({LATEST_CONTRIBUTION_VERSIONS})
"""
