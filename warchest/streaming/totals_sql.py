"""DuckDB reference queries that the tests use to validate the streaming totals after all rows are processed."""

from __future__ import annotations

from warchest.plans.models_sql import IN_STATES, decoded_transactions_sql

STATE_TOTALS_PER_CYCLE = f"""
SELECT cycle_year, state, count(*) AS row_count, sum(transaction_amt)::DECIMAL(24,2) AS sum_indiv_contr
FROM {decoded_transactions_sql("individual_contributions", f"state {IN_STATES}")} GROUP BY ALL
"""

OUTSIDE_SPENDING_BY_WEEK = """
SELECT cand_id, date_trunc('week', transaction_dt)::DATE AS week_start, count(*) AS row_count,
       coalesce(sum(transaction_amt) FILTER (transaction_tp IN ('24E', '24F')), 0)::DECIMAL(24,2) AS spent_for,
       coalesce(sum(transaction_amt) FILTER (transaction_tp IN ('24A', '24N')), 0)::DECIMAL(24,2) AS spent_against
FROM committee_contributions
WHERE cand_id IS NOT NULL AND transaction_dt IS NOT NULL AND transaction_tp IN ('24E', '24F', '24A', '24N')
GROUP BY ALL
"""
