"""DuckDB reference queries for the attrition audits. Tests compare the Spark results against them."""

from __future__ import annotations

from warchest.ingest.changes_sql import LATEST_CONTRIBUTION_VERSIONS
from warchest.plans.models_sql import (
    IN_STATES,
    IN_STATES_OR_US,
    STAGED_CANDIDATES,
    STAGED_COMMITTEES,
)

_REPORT_TYPE_FILTER = {
    "unlisted_report_type": "rpt_tp IN (SELECT code FROM codebooks WHERE codebook = 'report_types')"
}
_CODE_FILTERS = _REPORT_TYPE_FILTER | {
    "unlisted_transaction_type": "transaction_tp IN (SELECT code FROM codebooks WHERE codebook = 'transaction_types')"
}
_DOMESTIC_COMMITTEE_FILTERS = {
    "other_state": f"state {IN_STATES_OR_US}",
    "no_committee": "cmte_id IN (SELECT cmte_id FROM committees)",
}
_HAS_LINKED_CANDIDATE = f"""cmte_id IN (SELECT cmte_id FROM cand_comm_linkage JOIN candidates USING (cand_id)
                          WHERE cycle_year = 2024 AND cand_office IN ('H', 'S', 'P')
                            AND cand_office_st {IN_STATES_OR_US})"""


def _row_outcomes_sql(mart: str, table: str, **conditions: str) -> str:
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in conditions.items()
    )
    return f"""SELECT '{mart}' AS mart, CASE {when_clauses} ELSE 'kept' END AS fate, transaction_amt
               FROM {table} WHERE cycle_year = 2024"""


_OUTCOME_QUERIES = (
    _row_outcomes_sql(
        "agg_indiv_contr_by_cand",
        "individual_contributions",
        **_CODE_FILTERS,
        no_candidate=_HAS_LINKED_CANDIDATE,
    ),
    _row_outcomes_sql(
        "agg_indiv_contr_by_state",
        "individual_contributions",
        **_CODE_FILTERS,
        other_state=f"state {IN_STATES}",
    ),
    _row_outcomes_sql(
        "agg_oper_exp_by_comm",
        "operating_expenditures",
        **_REPORT_TYPE_FILTER,
        **_DOMESTIC_COMMITTEE_FILTERS,
    ),
    _row_outcomes_sql(
        "agg_oper_exp_by_cand",
        "operating_expenditures",
        **_REPORT_TYPE_FILTER,
        **_DOMESTIC_COMMITTEE_FILTERS,
        no_candidate="cmte_id IN (SELECT cmte_id FROM committees JOIN candidates USING (cand_id))",
    ),
    _row_outcomes_sql(
        "fct_committee_contributions",
        "committee_contributions",
        **_CODE_FILTERS,
        terminated_or_no_status="amndt_ind NOT IN ('T', 'Termination')",
        **_DOMESTIC_COMMITTEE_FILTERS,
        no_candidate="cand_id IN (SELECT cand_id FROM candidates)",
    ),
)

ROW_OUTCOMES = f"""
WITH candidates AS ({STAGED_CANDIDATES}), committees AS ({STAGED_COMMITTEES})
SELECT mart, fate, count(*) AS row_count, sum(transaction_amt)::DECIMAL(24,2) AS amount
FROM ({" UNION ALL ".join(_OUTCOME_QUERIES)}) GROUP BY ALL
"""

GROSS_TO_NET_RECEIPTS = f"""
WITH entries AS (
    SELECT cycle_year, cand_id FROM candidate_master
    WHERE cand_pty_affiliation IN (SELECT code FROM codebooks WHERE codebook = 'parties')
      AND cand_office IN ('H', 'S', 'P') AND cand_office_st {IN_STATES_OR_US}
),
links AS (SELECT cycle_year, cmte_id, cand_id FROM cand_comm_linkage SEMI JOIN entries USING (cycle_year, cand_id)),
once AS (SELECT DISTINCT * FROM links),
filed AS (FROM individual_contributions WHERE {" AND ".join(_CODE_FILTERS.values())}),
standing AS (FROM ({LATEST_CONTRIBUTION_VERSIONS}) JOIN once USING (cycle_year, cmte_id) WHERE {" AND ".join(_CODE_FILTERS.values())}),
steps AS (
    SELECT cycle_year, cand_id, 0 AS step, transaction_amt FROM filed NATURAL JOIN links NATURAL JOIN entries
    UNION ALL SELECT cycle_year, cand_id, 1, transaction_amt FROM filed NATURAL JOIN links
    UNION ALL SELECT cycle_year, cand_id, 2, transaction_amt FROM filed NATURAL JOIN once
    UNION ALL SELECT cycle_year, cand_id, 3, transaction_amt FROM standing
    UNION ALL SELECT cycle_year, cand_id, 4, transaction_amt FROM standing WHERE memo_cd IS DISTINCT FROM 'X'
),
sums AS (
    SELECT cycle_year, cand_id,
           {", ".join(f"coalesce(sum(transaction_amt) FILTER (step = {n}), 0) AS s{n}" for n in range(5))}
    FROM steps GROUP BY ALL
)
SELECT cycle_year, cand_id, s0::DECIMAL(24,2) AS gross, (s0 - s1)::DECIMAL(24,2) AS repeated_candidates,
       (s1 - s2)::DECIMAL(24,2) AS repeated_links, (s2 - s3)::DECIMAL(24,2) AS refiled_rows,
       (s3 - s4)::DECIMAL(24,2) AS memo_rows, s4::DECIMAL(24,2) AS net
FROM sums
"""
