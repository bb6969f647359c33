"""DuckDB reference queries for the donor analytics, used in tests to validate the Spark results."""

from __future__ import annotations

from warchest.codes import CONTRIBUTION_LIMITS
from warchest.ingest.changes_sql import LATEST_CONTRIBUTION_VERSIONS

_DONOR_CTES = """
gave AS (
    SELECT DISTINCT cycle_year, cmte_id, [name, zip_code[:5]] AS donor FROM individual_contributions
    WHERE name IS NOT NULL AND zip_code IS NOT NULL AND cmte_id IS NOT NULL AND transaction_amt > 0
),
sizes AS (SELECT cycle_year, cmte_id, count(*) AS size FROM gave GROUP BY ALL)
"""

RETAINED_DONORS = f"""
WITH {_DONOR_CTES},
counts AS (
    SELECT cycle_year, cmte_id, count(*) AS donors, count(*) FILTER (earlier = cycle_year - 2) AS retained,
           count(*) FILTER (earlier IS NULL) AS first_time
    FROM (SELECT *, lag(cycle_year) OVER (PARTITION BY cmte_id, donor ORDER BY cycle_year) AS earlier FROM gave)
    GROUP BY ALL
)
SELECT c.*, coalesce(size, 0) - retained AS lapsed
FROM counts c LEFT JOIN sizes s ON s.cmte_id = c.cmte_id AND s.cycle_year = c.cycle_year - 2
"""

SHARED_DONORS = f"""
WITH {_DONOR_CTES}, sized AS (FROM gave JOIN sizes USING (cycle_year, cmte_id))
SELECT cycle_year, a.cmte_id AS cmte_a, b.cmte_id AS cmte_b, count(*) AS shared_donors,
       count(*) / (min(a.size) + min(b.size) - count(*)) AS jaccard
FROM sized a JOIN sized b USING (cycle_year, donor)
WHERE a.cmte_id < b.cmte_id GROUP BY ALL HAVING count(*) >= 2
"""

DONOR_MIX = f"""
SELECT cycle_year, cmte_id, count(*) AS donors, sum(given)::DECIMAL(24,2) AS raised,
       count(*) FILTER (given <= 200) AS small_donors,
       sum(if(given <= 200, given, 0))::DECIMAL(24,2) AS from_small_donors,
       max(given)::DECIMAL(24,2) AS from_largest_donor,
       sum(given)::DOUBLE * sum(given)::DOUBLE / sum(given * given)::DOUBLE AS effective_donors
FROM (SELECT cycle_year, cmte_id, name, zip_code[:5], sum(transaction_amt) AS given FROM ({LATEST_CONTRIBUTION_VERSIONS})
      WHERE name IS NOT NULL AND zip_code IS NOT NULL AND cmte_id IS NOT NULL AND memo_cd IS DISTINCT FROM 'X'
      GROUP BY ALL HAVING given > 0)
GROUP BY ALL
"""

OVER_LIMIT_CONTRIBUTIONS = f"""
SELECT cycle_year, cmte_id, transaction_pgi AS election, name, zip_code[:5] AS zip5, count(*) AS gifts,
       sum(transaction_amt)::DECIMAL(24,2) AS total, (sum(transaction_amt) - min(dollars))::DECIMAL(24,2) AS excess,
       cycle_year <> since AS limit_assumed
FROM ({LATEST_CONTRIBUTION_VERSIONS})
ASOF JOIN (VALUES {", ".join(map(str, CONTRIBUTION_LIMITS.items()))}) limits(since, dollars) ON cycle_year >= since
SEMI JOIN (FROM committee_master WHERE cmte_dsgn IN ('P', 'A')) USING (cycle_year, cmte_id)
WHERE name IS NOT NULL AND zip_code IS NOT NULL AND transaction_pgi IS NOT NULL AND memo_cd IS DISTINCT FROM 'X'
GROUP BY ALL HAVING excess > 0
"""
