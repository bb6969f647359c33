"""Queries for the seventeen dashboard cards, each computed from a single model.

Rankings put null totals last and break ties by their group keys, so the order is deterministic across refreshes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from warchest.codes import OPPOSE_TRANSACTION_TYPES, SUPPORT_TRANSACTION_TYPES, STATES
from warchest.functions.literals import is_in
from warchest.functions.money import total
from warchest.operators.joins import balanced_join
from warchest.operators.ranking import discrete_percentile, sort_by_amount_desc, top_n
from warchest.operators.rows import aggregate
from warchest.plans.marts import UNCATEGORISED

Selection = Iterable[str] | DataFrame | None

# Maximum number of characters of a candidate's name that fit in the chart.
SHORT_NAME_LENGTH = 20


def filter_by_selection(df: DataFrame, column: str, selection: Selection) -> DataFrame:
    """Keep rows whose ``column`` is in ``selection``: a list, a one-column DataFrame of any size, or None for all."""
    if selection is None:
        return df
    if isinstance(selection, DataFrame):
        return balanced_join(
            df, selection.toDF(column).distinct(), [column], "left_semi"
        )
    return df.filter(
        is_in(column, [selection] if isinstance(selection, str) else selection)
    )


def _sum_by(df: DataFrame, amount_col: str, *group_cols: str) -> DataFrame:
    return aggregate(df, group_cols, total=total(amount_col)).select(
        "total", *group_cols
    )


def _top_ten_totals(df: DataFrame, amount_col: str, group_col: str) -> DataFrame:
    return top_n(_sum_by(df, amount_col, group_col), 10, "total", [group_col])


def mean_raised(candidate_totals: DataFrame) -> DataFrame:
    """Return the mean of the non-null totals, as a double because a decimal average keeps only six decimal places."""
    mean_expr = "try_divide(CAST(sum(total_contributions) AS DOUBLE), count(total_contributions))"
    return aggregate(candidate_totals, [], average=mean_expr)


def median_raised(candidate_totals: DataFrame) -> DataFrame:
    """Return the lower median of the non-null totals."""
    return discrete_percentile(candidate_totals, "total_contributions", 0.5, "median")


def leading_candidates(candidate_totals: DataFrame) -> DataFrame:
    """Return the top 100 candidates by total contributions, summed across districts."""
    group_cols = ["cand_name", "cand_office", "cand_office_st", "party"]
    return top_n(
        aggregate(candidate_totals, group_cols, total=total("total_contributions")),
        100,
        "total",
        group_cols,
    )


def raised_by_office(candidate_totals: DataFrame) -> DataFrame:
    """Sum candidate totals by office."""
    return _sum_by(candidate_totals, "total_contributions", "cand_office")


def raised_by_party(candidate_totals: DataFrame) -> DataFrame:
    """Sum candidate totals by party label, combining codes that share a label."""
    return _sum_by(candidate_totals, "total_contributions", "party")


def given_by_state(state_totals: DataFrame) -> DataFrame:
    """Return contribution totals by state, in the schema the map chart expects."""
    return _sum_by(state_totals, "sum_indiv_contr", "state")


def top_donors(contributions: DataFrame) -> DataFrame:
    """Return the top ten donors by total amount, grouped by exact name across all states."""
    return _top_ten_totals(contributions, "transaction_amt", "name").withColumnRenamed(
        "total", "total_amt"
    )


def top_recipients(candidate_totals: DataFrame) -> DataFrame:
    """Return the top ten totals by truncated candidate name; names that match after truncation are combined."""
    truncated_df = candidate_totals.selectExpr(
        f"left(cand_name, {SHORT_NAME_LENGTH}) AS name", "total_contributions"
    )
    return _top_ten_totals(truncated_df, "total_contributions", "name")


def spent_by_category(category_totals: DataFrame) -> DataFrame:
    """Sum spending by category, excluding uncategorised spending."""
    return _sum_by(
        category_totals.filter(f"category != '{UNCATEGORISED}'"),
        "transaction_amt",
        "category",
    )


def spent_by_payee(candidate_spending: DataFrame) -> DataFrame:
    """Sum spending by payee and purpose, ordered by descending total with a range-partitioned sort."""
    group_cols = ["entity_name", "purpose"]
    return sort_by_amount_desc(
        _sum_by(candidate_spending, "transaction_amt", *group_cols), "total", group_cols
    )


def spent_by_state(candidate_spending: DataFrame) -> DataFrame:
    """Sum spending by payee state, excluding payments coded at the national level."""
    return aggregate(
        candidate_spending.filter(is_in("state", STATES)),
        ["state"],
        total=total("transaction_amt"),
    )


def top_spending_candidates(candidate_spending: DataFrame) -> DataFrame:
    """Return the top ten candidate names by total spending."""
    return _top_ten_totals(candidate_spending, "transaction_amt", "cand_name")


def top_spending_committees(committee_spending: DataFrame) -> DataFrame:
    """Return the top ten committee names by total spending."""
    return _top_ten_totals(committee_spending, "transaction_amt", "cmte_name")


def recipient_names(committee_money: DataFrame) -> DataFrame:
    """Return the distinct names of recipient candidates."""
    return committee_money.select("cand_recipient").distinct()


def exclude_opposition(committee_money: DataFrame) -> DataFrame:
    """Filter out opposition spending. Unlike ``spent_for``, this includes direct contributions."""
    return committee_money.filter(
        f"NOT {is_in('transaction_tp_code', OPPOSE_TRANSACTION_TYPES)}"
    )


def top_supporters(committee_money: DataFrame) -> DataFrame:
    """Return the top ten committee names by total amount, excluding opposition spending."""
    return _top_ten_totals(
        exclude_opposition(committee_money), "transaction_amt", "cmte_name"
    )


def spent_for(committee_money: DataFrame) -> DataFrame:
    """Sum independent expenditures and communication costs in favour of each candidate."""
    return _outside_spending(committee_money, SUPPORT_TRANSACTION_TYPES)


def spent_against(committee_money: DataFrame) -> DataFrame:
    """Sum independent expenditures and communication costs against each candidate."""
    return _outside_spending(committee_money, OPPOSE_TRANSACTION_TYPES)


def _outside_spending(
    committee_money: DataFrame, transaction_types: Sequence[str]
) -> DataFrame:
    spending = committee_money.filter(is_in("transaction_tp_code", transaction_types))
    return aggregate(spending, ["cand_recipient"], total=total("transaction_amt"))


@dataclass(frozen=True)
class Card:
    """A dashboard card. For a row-level mart, ``grain`` lists the non-amount columns that ``compute`` reads."""

    compute: Callable[[DataFrame], DataFrame]
    model: str
    grain: Sequence[str] = ()


_COMMITTEE_CONTRIBUTIONS_MART = "fct_committee_contributions"

DASHBOARDS = {
    "individual_contributions": {
        "avg_indiv_contr_tot_among_cand": Card(mean_raised, "agg_indiv_contr_by_cand"),
        "median_indiv_contr_tot_among_cand": Card(
            median_raised, "agg_indiv_contr_by_cand"
        ),
        "indiv_contr_by_cand_table": Card(
            leading_candidates, "agg_indiv_contr_by_cand"
        ),
        "indiv_contr_by_office": Card(raised_by_office, "agg_indiv_contr_by_cand"),
        "indiv_contr_by_party": Card(raised_by_party, "agg_indiv_contr_by_cand"),
        "indiv_contr_by_state": Card(given_by_state, "agg_indiv_contr_by_state"),
        "top_ten_donors": Card(top_donors, "stg_individual_contributions"),
        "top_ten_recipients_of_indiv_contr": Card(
            top_recipients, "agg_indiv_contr_by_cand"
        ),
    },
    "operating_expenditures": {
        "oper_exp_by_category": Card(spent_by_category, "agg_oper_exp_categories"),
        "oper_exp_by_entity_table": Card(
            spent_by_payee, "agg_oper_exp_by_cand", ["entity_name", "purpose"]
        ),
        "oper_exp_by_state": Card(spent_by_state, "agg_oper_exp_by_cand", ["state"]),
        "top_ten_oper_exp_by_cand": Card(
            top_spending_candidates, "agg_oper_exp_by_cand", ["cand_name"]
        ),
        "top_ten_oper_exp_by_cmte": Card(
            top_spending_committees, "agg_oper_exp_by_comm", ["cmte_name"]
        ),
    },
    "committee_contributions": {
        "candidate_name": Card(
            recipient_names, _COMMITTEE_CONTRIBUTIONS_MART, ["cand_recipient"]
        ),
        "top_contributors": Card(
            top_supporters,
            _COMMITTEE_CONTRIBUTIONS_MART,
            ["cmte_name", "transaction_tp_code"],
        ),
        "total_comm_contr_to_cand": Card(
            spent_for,
            _COMMITTEE_CONTRIBUTIONS_MART,
            ["cand_recipient", "transaction_tp_code"],
        ),
        "total_comm_contr_against_cand": Card(
            spent_against,
            _COMMITTEE_CONTRIBUTIONS_MART,
            ["cand_recipient", "transaction_tp_code"],
        ),
    },
}
CARDS = {name: card for cards in DASHBOARDS.values() for name, card in cards.items()}
