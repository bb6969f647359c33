"""Reference DuckDB SQL for each model over the input tables. Tests compare the Spark results against these queries."""

from __future__ import annotations

from warchest.codes import STATES

IN_STATES = f"IN {STATES}"
IN_STATES_OR_US = f"IN {(*STATES, 'US')}"


def _join_codebooks_sql(
    table: str, cycle_filter: str, **lookups: tuple[str, str]
) -> str:
    """Build SQL that inner-joins ``table`` to codebooks. ``lookups`` maps each label to (codebook, code column)."""
    label_exprs = ", ".join(f"by_{label}.description AS {label}" for label in lookups)
    joins = " ".join(
        f"JOIN codebooks by_{label} ON by_{label}.codebook = '{codebook}' AND by_{label}.code = t.{code_column}"
        for label, (codebook, code_column) in lookups.items()
    )
    return f"(SELECT t.*, {label_exprs} FROM {table} t {joins} WHERE {cycle_filter})"


def decoded_transactions_sql(
    table: str, cycle_filter: str = "cycle_year = 2024"
) -> str:
    return _join_codebooks_sql(
        table,
        cycle_filter,
        report_type=("report_types", "rpt_tp"),
        transaction_type=("transaction_types", "transaction_tp"),
    )


def _candidate_totals_sql(cycle_filter: str, within_cycle: bool = False) -> str:
    cycle_key = "cycle_year," if within_cycle else ""
    return f"""
    SELECT {cycle_key} cand_name, party, cand_office_st,
           CASE c.cand_office WHEN 'H' THEN 'House' WHEN 'S' THEN 'Senate' ELSE 'President' END AS cand_office,
           cand_office_st || c.cand_office_district AS cand_office_district,
           sum(transaction_amt)::DECIMAL(24,2) AS total_contributions
    FROM {decoded_transactions_sql("individual_contributions", cycle_filter)} g
    JOIN (FROM cand_comm_linkage WHERE {cycle_filter}) l USING ({cycle_key} cmte_id)
    JOIN {_join_codebooks_sql("candidate_master", cycle_filter, party=("parties", "cand_pty_affiliation"))} c USING ({cycle_key} cand_id)
    WHERE c.cand_office IN ('H', 'S', 'P') AND cand_office_st {IN_STATES_OR_US}
    GROUP BY ALL
    """


_AMENDMENT_LABEL = "CASE amndt_ind WHEN 'N' THEN 'New' WHEN 'A' THEN 'Amendment' WHEN 'T' THEN 'Termination' END"
_AMENDMENT_STATUS = f"coalesce({_AMENDMENT_LABEL}, amndt_ind) AS amndt_ind"

STAGED_CANDIDATES = f"""
SELECT cand_id, cand_name, party, cand_election_yr, cand_office_st, cand_office, cand_city, cand_st,
       cand_office_st || cand_office_district AS cand_office_district,
       CASE cand_ici WHEN 'I' THEN 'Incumbent' WHEN 'C' THEN 'Challenger' WHEN 'O' THEN 'Open' END AS cand_ici,
       cand_status
FROM {_join_codebooks_sql("candidate_master", "cycle_year = 2024", party=("parties", "cand_pty_affiliation"))}
"""

STAGED_COMMITTEES = f"""
SELECT cmte_id, cmte_nm, cmte_city, cmte_zip, connected_org_nm, cand_id, committee_type,
       (SELECT description FROM codebooks WHERE codebook = 'parties' AND code = cmte_pty_affiliation) AS party,
       CASE cmte_dsgn WHEN 'A' THEN 'Authorized by Candidate' WHEN 'B' THEN 'Lobbyist/Registrant PAC'
                      WHEN 'D' THEN 'Leadership PAC' WHEN 'J' THEN 'Joint Fundrasier'
                      WHEN 'P' THEN 'Principal Campaign Committee of Candidate' WHEN 'U' THEN 'Unauthorized'
                      ELSE cmte_dsgn END AS cmte_dsgn,
       CASE org_tp WHEN 'C' THEN 'Corporation' WHEN 'L' THEN 'Membership Organization'
                   WHEN 'T' THEN 'Trade Association' WHEN 'V' THEN 'Cooperative'
                   WHEN 'W' THEN 'Corporation Without Capital Stock' ELSE org_tp END AS org_tp
FROM {_join_codebooks_sql("committee_master", "cycle_year = 2024", committee_type=("committee_types", "cmte_tp"))}
"""

STAGED_INDIVIDUAL_CONTRIBUTIONS = f"""
SELECT sub_id, cmte_id, report_type, transaction_pgi, transaction_type, entity_tp, name, city, state,
       zip_code[:5] AS zip_code, employer, occupation, transaction_dt, transaction_amt, {_AMENDMENT_LABEL} AS amndt_ind
FROM {decoded_transactions_sql("individual_contributions")}
"""

STAGED_COMMITTEE_CONTRIBUTIONS = f"""
SELECT sub_id, cmte_id, transaction_pgi, entity_tp, cand_id, name, city, state, zip_code, employer, occupation,
       report_type, transaction_tp, transaction_type, transaction_dt, transaction_amt, other_id, {_AMENDMENT_STATUS}
FROM {decoded_transactions_sql("committee_contributions")}
"""

STAGED_COMMITTEE_TRANSACTIONS = f"""
SELECT sub_id, report_type, transaction_type, cmte_id, transaction_pgi, entity_tp, name, city, state, zip_code,
       employer, occupation, transaction_dt, transaction_amt, other_id, memo_text, {_AMENDMENT_STATUS}
FROM {decoded_transactions_sql("committee_transactions")}
"""

STAGED_OPERATING_EXPENDITURES = f"""
SELECT sub_id, cmte_id, rpt_yr, report_type, name, city, state, zip_code, transaction_amt, transaction_dt,
       category_desc, purpose, memo_text, {_AMENDMENT_STATUS}
FROM {_join_codebooks_sql("operating_expenditures", "cycle_year = 2024", report_type=("report_types", "rpt_tp"))}
"""

CANDIDATE_TOTALS = _candidate_totals_sql("cycle_year = 2024")
CANDIDATE_TOTALS_OF_POOLED_CYCLES = _candidate_totals_sql("true")
CANDIDATE_TOTALS_PER_CYCLE = _candidate_totals_sql("true", within_cycle=True)

STATE_TOTALS = f"""
SELECT state, sum(transaction_amt)::DECIMAL(24,2) AS sum_indiv_contr
FROM ({STAGED_INDIVIDUAL_CONTRIBUTIONS}) WHERE state {IN_STATES} GROUP BY ALL
"""

COMMITTEE_SPENDING = f"""
SELECT sub_id, cmte_id, cmte_nm AS cmte_name, name, city, state, purpose, category_desc, transaction_amt, transaction_dt
FROM ({STAGED_OPERATING_EXPENDITURES}) e JOIN ({STAGED_COMMITTEES}) m USING (cmte_id)
WHERE state {IN_STATES_OR_US}
"""

CANDIDATE_SPENDING = f"""
SELECT sub_id, cmte_id, cmte_nm AS cmte_name, cand_name, name AS entity_name, city, state, purpose, category_desc,
       transaction_amt, transaction_dt
FROM ({STAGED_OPERATING_EXPENDITURES}) e
JOIN ({STAGED_COMMITTEES}) m USING (cmte_id) JOIN ({STAGED_CANDIDATES}) c USING (cand_id)
WHERE state {IN_STATES_OR_US}
"""

CATEGORY_TOTALS = f"""
SELECT coalesce(category_desc, 'Other') AS category, sum(transaction_amt)::DECIMAL(24,2) AS transaction_amt
FROM ({COMMITTEE_SPENDING}) GROUP BY ALL
"""

FCT_COMMITTEE_CONTRIBUTIONS = f"""
SELECT sub_id, cmte_id, cmte_nm AS cmte_name, amndt_ind, report_type, transaction_tp AS transaction_tp_code,
       transaction_type, cand_name AS cand_recipient, city AS cand_city, state AS cand_state,
       zip_code AS cand_zip_code, transaction_dt, transaction_amt
FROM ({STAGED_COMMITTEE_CONTRIBUTIONS}) t
JOIN ({STAGED_CANDIDATES}) c USING (cand_id) JOIN ({STAGED_COMMITTEES}) m USING (cmte_id)
WHERE amndt_ind <> 'Termination' AND state {IN_STATES_OR_US}
"""

MODEL_CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{"view" if model.startswith("stg_") else "table"}' AS materialized,
               count(*) AS row_count, sum({amount_column})::DECIMAL(24,2) AS amount FROM ({sql})"""
    for model, sql, amount_column in (
        ("stg_candidates", STAGED_CANDIDATES, "NULL"),
        ("stg_committees", STAGED_COMMITTEES, "NULL"),
        (
            "stg_individual_contributions",
            STAGED_INDIVIDUAL_CONTRIBUTIONS,
            "transaction_amt",
        ),
        (
            "stg_committee_contributions",
            STAGED_COMMITTEE_CONTRIBUTIONS,
            "transaction_amt",
        ),
        (
            "stg_committee_transactions",
            STAGED_COMMITTEE_TRANSACTIONS,
            "transaction_amt",
        ),
        (
            "stg_operating_expenditures",
            STAGED_OPERATING_EXPENDITURES,
            "transaction_amt",
        ),
        ("agg_indiv_contr_by_cand", CANDIDATE_TOTALS, "total_contributions"),
        ("agg_indiv_contr_by_state", STATE_TOTALS, "sum_indiv_contr"),
        ("agg_oper_exp_by_comm", COMMITTEE_SPENDING, "transaction_amt"),
        ("agg_oper_exp_by_cand", CANDIDATE_SPENDING, "transaction_amt"),
        ("agg_oper_exp_categories", CATEGORY_TOTALS, "transaction_amt"),
        ("fct_committee_contributions", FCT_COMMITTEE_CONTRIBUTIONS, "transaction_amt"),
    )
)
