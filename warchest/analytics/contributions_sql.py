"""Reference DuckDB SQL for the exact contribution totals, used by the tests to validate the Spark results."""

from __future__ import annotations

from warchest.plans.models_sql import IN_STATES, decoded_transactions_sql

CONTRIBUTION_CUBE = f"""
SELECT cycle_year, state, transaction_type, count(*) AS row_count, sum(transaction_amt)::DECIMAL(24,2) AS total
FROM {decoded_transactions_sql("individual_contributions", f"state {IN_STATES}")}
GROUP BY CUBE (cycle_year, state, transaction_type) HAVING count(*) > 0
"""

RUNNING_RECEIPTS = """
SELECT *, (sum(day_total) OVER (days RANGE INTERVAL 29 DAYS PRECEDING))::DECIMAL(24,2) AS trailing_total,
       (sum(day_total) OVER days)::DECIMAL(24,2) AS running_total
FROM (SELECT cycle_year, cmte_id, transaction_dt, sum(transaction_amt)::DECIMAL(24,2) AS day_total
      FROM individual_contributions GROUP BY ALL)
WHERE cmte_id IS NOT NULL AND transaction_dt IS NOT NULL AND day_total IS NOT NULL
WINDOW days AS (PARTITION BY cycle_year, cmte_id ORDER BY transaction_dt)
"""
