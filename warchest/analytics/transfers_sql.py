"""DuckDB reference queries for the transfer analytics, used in tests to validate the Spark results."""

from __future__ import annotations

_COMMITTEE_TRANSFERS = "committee_transactions WHERE cmte_id LIKE 'C%' AND other_id LIKE 'C%' AND cmte_id <> other_id"

MATCHED_PAYMENTS = """
SELECT sub_id, cycle_year, payer_id, payee_id, transaction_dt, transaction_amt, count(lag) AS receipts,
       first(lag ORDER BY abs(lag), lag)::INTEGER AS lag_days
FROM (SELECT p.*, r.transaction_dt - p.transaction_dt AS lag
      FROM (SELECT *, cmte_id AS payer_id, other_id AS payee_id, row_number() OVER () AS payment
            FROM committee_transactions WHERE transaction_tp LIKE '2%') p
      LEFT JOIN (FROM committee_transactions WHERE transaction_tp LIKE '1%') r
        ON r.cmte_id = payee_id AND r.other_id = payer_id AND r.transaction_amt = p.transaction_amt
       AND abs(r.transaction_dt - p.transaction_dt) <= 30)
GROUP BY payment, sub_id, cycle_year, payer_id, payee_id, transaction_dt, transaction_amt
"""

COMMITTEE_NETWORKS = f"""
WITH RECURSIVE
ties AS (SELECT cmte_id AS a, other_id AS b FROM {_COMMITTEE_TRANSFERS} UNION SELECT other_id, cmte_id FROM {_COMMITTEE_TRANSFERS}),
reach(cmte_id, root) AS (
    SELECT a, a FROM ties GROUP BY a HAVING a < min(b) UNION SELECT b, root FROM reach JOIN ties ON a = cmte_id
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size
FROM (SELECT cmte_id, min(root) AS network_id FROM reach GROUP BY ALL)
"""

CORPORATE_TRANSFER_PATHS = f"""
WITH RECURSIVE
payments AS (
    SELECT DISTINCT cmte_id AS payer, other_id AS payee
    FROM {_COMMITTEE_TRANSFERS} AND transaction_tp LIKE '2%' AND transaction_amt > 0
),
trails(cmte_id, hops, source_id) USING KEY (cmte_id) AS (
    SELECT DISTINCT cmte_id, 0, cmte_id FROM committee_master WHERE org_tp = 'C' AND cmte_id IS NOT NULL
    UNION ALL
    SELECT payee, min(hops) + 1, min(source_id) FROM trails JOIN payments ON payer = cmte_id
    WHERE payee NOT IN (SELECT cmte_id FROM recurring.trails) GROUP BY payee
)
FROM trails
"""
