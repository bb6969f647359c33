"""Reference DuckDB SQL for the candidate analytics, used by the tests to validate the Spark results."""

from __future__ import annotations

from warchest.plans.models_sql import CANDIDATE_TOTALS, FCT_COMMITTEE_CONTRIBUTIONS


def sum_for_row(table: str, condition: str) -> str:
    """Build a correlated subquery summing matching amounts in the cycle of outer row ``r``, defaulting to zero."""
    return f"""(SELECT coalesce(sum(transaction_amt), 0)::DECIMAL(24,2) FROM {table} t
                WHERE t.cycle_year = r.cycle_year AND {condition})"""


def sum_for_candidate(table: str, linkage_table: str) -> str:
    join_sql = f"(FROM {table} JOIN (SELECT DISTINCT cycle_year, cmte_id, cand_id FROM {linkage_table}) USING (cycle_year, cmte_id))"
    return sum_for_row(join_sql, "t.cand_id = r.cand_id")


CANDIDATE_FINANCES = f"""
SELECT *, {sum_for_candidate("individual_contributions", "cand_comm_linkage")} AS raised,
       {sum_for_candidate("operating_expenditures", "committee_master")} AS spent,
       {sum_for_row("committee_contributions", "t.cand_id = r.cand_id AND transaction_tp IN ('24E', '24F')")}
           AS outside_for,
       {sum_for_row("committee_contributions", "t.cand_id = r.cand_id AND transaction_tp IN ('24A', '24N')")}
           AS outside_against
FROM (SELECT cycle_year, cand_id, min(cand_name) AS cand_name
      FROM candidate_master WHERE cand_id IS NOT NULL GROUP BY ALL) r
"""

TOP_CONTRIBUTORS_PER_CANDIDATE = f"""
SELECT cand_recipient,
       (row_number() OVER (PARTITION BY cand_recipient ORDER BY total DESC NULLS LAST, cmte_name NULLS LAST))::INTEGER
           AS place,
       cmte_name, total
FROM (SELECT cand_recipient, cmte_name, sum(transaction_amt)::DECIMAL(24,2) AS total
      FROM ({FCT_COMMITTEE_CONTRIBUTIONS}) WHERE transaction_tp_code NOT IN ('24A', '24N') GROUP BY ALL)
QUALIFY place <= 10
"""

COMMITTEE_CONTRIBUTIONS_BY_QUARTER = f"""
SELECT cand_recipient, date_trunc('quarter', transaction_dt)::DATE AS quarter_start,
       (sum(transaction_amt) FILTER (transaction_tp_code IN ('24E', '24F')))::DECIMAL(24,2) AS total_for,
       (sum(transaction_amt) FILTER (transaction_tp_code IN ('24A', '24N')))::DECIMAL(24,2) AS total_against,
       (sum(transaction_amt) FILTER (transaction_tp_code NOT IN ('24E', '24F', '24A', '24N')))::DECIMAL(24,2)
           AS total_other
FROM ({FCT_COMMITTEE_CONTRIBUTIONS}) GROUP BY ALL
"""

RACE_STANDINGS = f"""
SELECT cand_office, cand_office_st, cand_office_district, cand_name, party, total_contributions,
       (rank() OVER race)::INTEGER AS place,
       (max(total_contributions) OVER race - total_contributions)::DECIMAL(24,2) AS behind_leader
FROM ({CANDIDATE_TOTALS}) WHERE total_contributions IS NOT NULL
WINDOW race AS (PARTITION BY cand_office, cand_office_st, cand_office_district ORDER BY total_contributions DESC)
"""
