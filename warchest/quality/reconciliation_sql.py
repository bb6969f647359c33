"""DuckDB reference queries for the reconciliations. Tests compare the Spark results against them."""

from __future__ import annotations

from warchest.analytics.candidates_sql import sum_for_candidate, sum_for_row
from warchest.ingest.changes_sql import LATEST_EXPENDITURE_VERSIONS

_CASH_GAP = "(coh_bop + ttl_receipts - ttl_disb - coh_cop)::DECIMAL(24,2) AS cash_gap"

CANDIDATE_SUMMARY_GAPS = f"""
SELECT dataset, cycle_year, cand_id, ttl_indiv_contrib AS reported, itemized,
       (ttl_indiv_contrib - itemized)::DECIMAL(24,2) AS itemized_gap, {_CASH_GAP}
FROM (SELECT *, {sum_for_candidate("individual_contributions", "cand_comm_linkage")} AS itemized
      FROM financial_summaries r WHERE dataset IN ('candidate_summary', 'congressional_campaigns'))
"""

COMMITTEE_SUMMARY_GAPS = f"""
SELECT cycle_year, cmte_id, itemized_gifts, itemized_outside,
       (indv_contrib - itemized_gifts)::DECIMAL(24,2) AS gift_gap,
       (ind_exp - itemized_outside)::DECIMAL(24,2) AS outside_gap, {_CASH_GAP}
FROM (SELECT *, {sum_for_row("individual_contributions", "t.cmte_id = r.cmte_id")} AS itemized_gifts,
             {sum_for_row("committee_contributions", "t.cmte_id = r.cmte_id AND transaction_tp IN ('24A', '24E')")}
                 AS itemized_outside
      FROM financial_summaries r WHERE dataset = 'pac_summary')
"""

ITEMISED_PAYMENTS = f"""
WITH standing AS ({LATEST_EXPENDITURE_VERSIONS}),
memos AS (
    SELECT cycle_year, cmte_id, back_ref_tran_id AS payment_id, count(*) AS memo_rows,
           sum(transaction_amt)::DECIMAL(24,2) AS itemized
    FROM standing WHERE memo_cd = 'X' AND cmte_id IS NOT NULL AND back_ref_tran_id IS NOT NULL GROUP BY ALL
),
payments AS (
    SELECT cycle_year, cmte_id, tran_id AS payment_id, count(*) AS filed, sum(transaction_amt)::DECIMAL(24,2) AS paid
    FROM standing WHERE memo_cd IS DISTINCT FROM 'X' GROUP BY ALL
)
SELECT cycle_year, cmte_id, payment_id, paid, memo_rows, itemized,
       CASE WHEN filed IS NULL THEN 'orphaned' WHEN itemized > paid THEN 'exceeds' ELSE 'within' END AS status
FROM memos LEFT JOIN payments USING (cycle_year, cmte_id, payment_id)
"""
