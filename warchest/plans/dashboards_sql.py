"""Reference DuckDB SQL for each dashboard card. Tests compare the Spark results against these queries."""

from __future__ import annotations

from warchest.plans.models_sql import (
    CANDIDATE_SPENDING,
    CANDIDATE_TOTALS,
    CATEGORY_TOTALS,
    FCT_COMMITTEE_CONTRIBUTIONS,
    COMMITTEE_SPENDING,
    STAGED_INDIVIDUAL_CONTRIBUTIONS,
    STATE_TOTALS,
)

_TOTAL_SPENT = "sum(transaction_amt)::DECIMAL(24,2)"


def _raised_by_sql(group_by: str) -> str:
    return f"SELECT sum(total_contributions)::DECIMAL(24,2) AS total, {group_by} FROM ({CANDIDATE_TOTALS}) GROUP BY ALL"


def _spent_by_sql(model_sql: str, group_by: str, condition: str = "true") -> str:
    return f"SELECT {_TOTAL_SPENT} AS total, {group_by} FROM ({model_sql}) WHERE {condition} GROUP BY ALL"


def _order_by_total_sql(totals_sql: str, *tiebreakers: str) -> str:
    return f"FROM ({totals_sql}) ORDER BY total DESC NULLS LAST, {', '.join(f'{column} NULLS LAST' for column in tiebreakers)}"


def _outside_spending_sql(transaction_codes: str) -> str:
    totals_sql = _spent_by_sql(
        FCT_COMMITTEE_CONTRIBUTIONS,
        "cand_recipient",
        f"transaction_tp_code IN ({transaction_codes})",
    )
    return f"SELECT cand_recipient, total FROM ({totals_sql})"


def _top_supporters_sql(candidate_filter: str) -> str:
    totals_sql = _spent_by_sql(
        FCT_COMMITTEE_CONTRIBUTIONS,
        "cmte_name",
        f"transaction_tp_code NOT IN ('24A', '24N') AND {candidate_filter}",
    )
    return f"{_order_by_total_sql(totals_sql, 'cmte_name')} LIMIT 10"


_CANDIDATE_COLUMNS = ("cand_name", "cand_office", "cand_office_st", "party")

MEAN_RAISED = f"""
SELECT sum(total_contributions)::DOUBLE / count(total_contributions) AS average FROM ({CANDIDATE_TOTALS})
"""
MEDIAN_RAISED = f"""
SELECT min(total_contributions) AS median
FROM (SELECT total_contributions, cume_dist() OVER (ORDER BY total_contributions) AS share
      FROM ({CANDIDATE_TOTALS}) WHERE total_contributions IS NOT NULL)
WHERE share >= 0.5
"""
LEADING_CANDIDATES = f"""
SELECT {", ".join(_CANDIDATE_COLUMNS)}, total {_order_by_total_sql(_raised_by_sql(", ".join(_CANDIDATE_COLUMNS)), *_CANDIDATE_COLUMNS)} LIMIT 100
"""
RAISED_BY_OFFICE = _raised_by_sql("cand_office")
RAISED_BY_PARTY = _raised_by_sql("party")
GIVEN_BY_STATE = f"SELECT sum_indiv_contr AS total, state FROM ({STATE_TOTALS})"
TOP_DONORS = f"""
SELECT total AS total_amt, name {_order_by_total_sql(_spent_by_sql(STAGED_INDIVIDUAL_CONTRIBUTIONS, "name"), "name")} LIMIT 10
"""
TOP_RECIPIENTS = (
    f"{_order_by_total_sql(_raised_by_sql('cand_name[:20] AS name'), 'name')} LIMIT 10"
)

SPENT_BY_CATEGORY = f"SELECT transaction_amt AS total, category FROM ({CATEGORY_TOTALS}) WHERE category <> 'Other'"
SPENT_BY_PAYEE = _order_by_total_sql(
    _spent_by_sql(CANDIDATE_SPENDING, "entity_name, purpose"), "entity_name", "purpose"
)
SPENT_BY_STATE = f"SELECT state, {_TOTAL_SPENT} AS total FROM ({CANDIDATE_SPENDING}) WHERE state <> 'US' GROUP BY ALL"
TOP_SPENDING_CANDIDATES = f"{_order_by_total_sql(_spent_by_sql(CANDIDATE_SPENDING, 'cand_name'), 'cand_name')} LIMIT 10"
TOP_SPENDING_COMMITTEES = f"{_order_by_total_sql(_spent_by_sql(COMMITTEE_SPENDING, 'cmte_name'), 'cmte_name')} LIMIT 10"

RECIPIENT_NAMES = f"SELECT DISTINCT cand_recipient FROM ({FCT_COMMITTEE_CONTRIBUTIONS})"
TOP_SUPPORTERS = _top_supporters_sql("true")
TOP_SUPPORTERS_OF_PRESIDENTIAL_CANDIDATES = _top_supporters_sql(
    "cand_recipient IN (SELECT cand_name FROM candidate_master WHERE cycle_year = 2024 AND cand_office = 'P')"
)
SPENT_FOR_CANDIDATES = _outside_spending_sql("'24E', '24F'")
SPENT_AGAINST_CANDIDATES = _outside_spending_sql("'24A', '24N'")

CARD_CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{card}' AS card, '{dashboard}' AS dashboard, count(*) AS row_count, sum({amount_column})::DOUBLE AS amount
        FROM ({sql})"""
    for dashboard, cards in {
        "individual_contributions": (
            ("avg_indiv_contr_tot_among_cand", MEAN_RAISED, "average"),
            ("median_indiv_contr_tot_among_cand", MEDIAN_RAISED, "median"),
            ("indiv_contr_by_cand_table", LEADING_CANDIDATES, "total"),
            ("indiv_contr_by_office", RAISED_BY_OFFICE, "total"),
            ("indiv_contr_by_party", RAISED_BY_PARTY, "total"),
            ("indiv_contr_by_state", GIVEN_BY_STATE, "total"),
            ("top_ten_donors", TOP_DONORS, "total_amt"),
            ("top_ten_recipients_of_indiv_contr", TOP_RECIPIENTS, "total"),
        ),
        "operating_expenditures": (
            ("oper_exp_by_category", SPENT_BY_CATEGORY, "total"),
            ("oper_exp_by_entity_table", SPENT_BY_PAYEE, "total"),
            ("oper_exp_by_state", SPENT_BY_STATE, "total"),
            ("top_ten_oper_exp_by_cand", TOP_SPENDING_CANDIDATES, "total"),
            ("top_ten_oper_exp_by_cmte", TOP_SPENDING_COMMITTEES, "total"),
        ),
        "committee_contributions": (
            ("candidate_name", RECIPIENT_NAMES, "NULL"),
            ("top_contributors", TOP_SUPPORTERS, "total"),
            ("total_comm_contr_to_cand", SPENT_FOR_CANDIDATES, "total"),
            ("total_comm_contr_against_cand", SPENT_AGAINST_CANDIDATES, "total"),
        ),
    }.items()
    for card, sql, amount_column in cards
)

_MEAN_IN_CENTS = f"""
SELECT sign(cents) * ((2 * abs(cents) + totals) // (2 * totals)) * 0.01 AS total
FROM (SELECT sum(total_contributions * 100)::HUGEINT AS cents, count(total_contributions) AS totals
      FROM ({CANDIDATE_TOTALS}))
"""

CARD_ROWS_PER_CYCLE = " UNION ALL ".join(
    f"""SELECT {cycle} AS cycle_year, '{card}' AS card,
               {", ".join(f"([{label_columns}]::VARCHAR[])[{i}] AS label_{i}" for i in range(1, 5))},
               total::DECIMAL(24,2) AS amount
        FROM ({sql.replace("cycle_year = 2024", f"cycle_year = {cycle}")})"""
    for cycle in (2020, 2022, 2024)
    for card, sql, label_columns in (
        ("avg_indiv_contr_tot_among_cand", _MEAN_IN_CENTS, ""),
        (
            "median_indiv_contr_tot_among_cand",
            f"SELECT median AS total FROM ({MEDIAN_RAISED})",
            "",
        ),
        (
            "indiv_contr_by_cand_table",
            LEADING_CANDIDATES,
            ", ".join(_CANDIDATE_COLUMNS),
        ),
        ("indiv_contr_by_office", RAISED_BY_OFFICE, "cand_office"),
        ("indiv_contr_by_party", RAISED_BY_PARTY, "party"),
        ("indiv_contr_by_state", GIVEN_BY_STATE, "state"),
        ("top_ten_recipients_of_indiv_contr", TOP_RECIPIENTS, "name"),
        ("oper_exp_by_category", SPENT_BY_CATEGORY, "category"),
        ("oper_exp_by_entity_table", SPENT_BY_PAYEE, "entity_name, purpose"),
        ("oper_exp_by_state", SPENT_BY_STATE, "state"),
        ("top_ten_oper_exp_by_cand", TOP_SPENDING_CANDIDATES, "cand_name"),
        ("top_ten_oper_exp_by_cmte", TOP_SPENDING_COMMITTEES, "cmte_name"),
        (
            "candidate_name",
            f"SELECT *, NULL AS total FROM ({RECIPIENT_NAMES})",
            "cand_recipient",
        ),
        ("top_contributors", TOP_SUPPORTERS, "cmte_name"),
        ("total_comm_contr_to_cand", SPENT_FOR_CANDIDATES, "cand_recipient"),
        ("total_comm_contr_against_cand", SPENT_AGAINST_CANDIDATES, "cand_recipient"),
    )
)
