"""DuckDB reference queries for the spending analytics, used in tests to validate the Spark results."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from warchest.ingest.changes_sql import (
    LATEST_EXPENDITURE_VERSIONS,
    LATEST_CONTRIBUTION_VERSIONS,
)

_NORMALIZED_NAME = f"trim(regexp_replace(translate(name, '{ascii_lowercase}', '{ascii_uppercase}'), ' +', ' ', 'g'), ' ')"

SIMILAR_PAYEES = f"""
WITH forms AS (
    SELECT DISTINCT state, name, {_NORMALIZED_NAME} AS form FROM operating_expenditures
),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY state, name) AS size
    FROM (SELECT DISTINCT state, name, substr(form, unnest(range(1, length(form) - 1)), 3) AS gram FROM forms)
)
SELECT state, a.name AS name_a, b.name AS name_b, count(*) / (min(a.size) + min(b.size) - count(*)) AS similarity
FROM grams a JOIN grams b USING (state, gram)
WHERE a.name < b.name GROUP BY ALL HAVING similarity >= 0.8
"""

MONTHLY_BURN = f"""
WITH flows AS (
    SELECT cycle_year, cmte_id, transaction_dt, memo_cd, transaction_amt AS raised, 0 AS spent
    FROM ({LATEST_CONTRIBUTION_VERSIONS})
    UNION ALL SELECT cycle_year, cmte_id, transaction_dt, memo_cd, 0, transaction_amt FROM ({LATEST_EXPENDITURE_VERSIONS})
)
SELECT *, (sum(raised - spent) OVER so_far)::DECIMAL(24,2) AS balance,
       if(sum(raised) OVER so_far > 0, (sum(spent) OVER so_far)::DOUBLE / (sum(raised) OVER so_far)::DOUBLE, NULL)
           AS burn_rate
FROM (SELECT cycle_year, cmte_id, date_trunc('month', transaction_dt)::DATE AS month_start,
             coalesce(sum(raised), 0)::DECIMAL(24,2) AS raised, coalesce(sum(spent), 0)::DECIMAL(24,2) AS spent
      FROM flows WHERE cmte_id IS NOT NULL AND transaction_dt IS NOT NULL AND memo_cd IS DISTINCT FROM 'X' GROUP BY ALL)
WINDOW so_far AS (PARTITION BY cycle_year, cmte_id ORDER BY month_start)
"""

COMMON_VENDORS = f"""
WITH own AS (SELECT DISTINCT cycle_year, cmte_id, cand_id FROM committee_master),
campaign AS (
    SELECT cycle_year, cand_id, {_NORMALIZED_NAME} AS vendor, transaction_dt AS campaign_day, transaction_amt
    FROM operating_expenditures JOIN own USING (cycle_year, cmte_id)
),
outside AS (
    SELECT cycle_year, cand_id, cmte_id AS spender_id, {_NORMALIZED_NAME} AS vendor, transaction_dt, transaction_amt
    FROM committee_contributions ANTI JOIN own USING (cycle_year, cmte_id, cand_id)
    WHERE cmte_id IS NOT NULL AND transaction_tp IN ('24E', '24F') AND vendor <> ''
)
FROM (SELECT cycle_year, cand_id, spender_id, vendor, sum(transaction_amt)::DECIMAL(24,2) AS outside_amt
      FROM outside GROUP BY ALL)
NATURAL JOIN (SELECT cycle_year, cand_id, vendor, sum(transaction_amt)::DECIMAL(24,2) AS campaign_amt
              FROM campaign GROUP BY ALL)
NATURAL JOIN (SELECT cycle_year, cand_id, spender_id, vendor, min(abs(transaction_dt - campaign_day))::INT AS gap_days
              FROM outside JOIN campaign USING (cycle_year, cand_id, vendor) GROUP BY ALL)
"""
