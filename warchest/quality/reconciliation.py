"""Reconcile filers' self-reported totals against their itemized transactions.

Small contributions need not be itemized, so a positive gap is expected. A negative gap or any cash gap is an anomaly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warchest.analytics.candidates import sum_by_candidate
from warchest.codes import INDEPENDENT_EXPENDITURES, IS_MEMO
from warchest.functions.literals import is_in
from warchest.functions.money import cast_total, total_or_zero, total
from warchest.operators.changes import deduplicate_filings
from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate, union_all
from warchest.sources.inputs import open_tables

_CASH_GAP = f"{cast_total('coh_bop + ttl_receipts - ttl_disb - coh_cop')} AS cash_gap"


def candidate_summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each candidate summary against itemized individual contributions and check its cash balance."""
    read_dataset = open_tables(spark, data_dir).dataset
    summaries = union_all(
        read_dataset(name).selectExpr("*", f"'{name}' AS dataset")
        for name in ("candidate_summary", "congressional_campaigns")
    )
    itemized_totals = sum_by_candidate(
        read_dataset("individual_contributions"),
        read_dataset("cand_comm_linkage"),
        "gifts",
    )
    return balanced_join(
        summaries, itemized_totals, ["cand_id", "cycle_year"], "left"
    ).selectExpr(
        "dataset",
        "cycle_year",
        "cand_id",
        "ttl_indiv_contrib AS reported",
        f"{total_or_zero('gifts')} AS itemized",
        f"{_gap('ttl_indiv_contrib', 'gifts')} AS itemized_gap",
        _CASH_GAP,
    )


def pac_summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each PAC summary against itemized contributions and independent expenditures; check its cash balance."""
    read_dataset = open_tables(spark, data_dir).dataset
    committee_keys = ["cmte_id", "cycle_year"]
    independent_expenditures = read_dataset("committee_contributions").filter(
        is_in("transaction_tp", INDEPENDENT_EXPENDITURES)
    )
    transactions = union_all(
        [
            read_dataset("individual_contributions").selectExpr(
                *committee_keys, "transaction_amt AS gift"
            ),
            independent_expenditures.selectExpr(
                *committee_keys, "transaction_amt AS spent"
            ),
        ]
    )
    itemized_totals = aggregate(
        transactions, committee_keys, gifts=total("gift"), outside=total("spent")
    )
    return balanced_join(
        read_dataset("pac_summary"), itemized_totals, committee_keys, "left"
    ).selectExpr(
        "cycle_year",
        "cmte_id",
        f"{total_or_zero('gifts')} AS itemized_gifts",
        f"{total_or_zero('outside')} AS itemized_outside",
        f"{_gap('indv_contrib', 'gifts')} AS gift_gap",
        f"{_gap('ind_exp', 'outside')} AS outside_gap",
        _CASH_GAP,
    )


def memo_itemization_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the memo rows that itemize an expenditure, such as a credit card bill, against their parent payment.

    Both sides use the latest filed version. ``status`` is ``orphaned`` if the committee filed no such payment in the
    cycle, ``exceeds`` if the memo total is greater than the payment, and ``within`` otherwise.
    """
    expenditures = open_tables(spark, data_dir).dataset("operating_expenditures")
    latest_expenditures = deduplicate_filings(
        expenditures, ["transaction_amt", "memo_cd", "back_ref_tran_id"]
    )
    payments = aggregate(
        latest_expenditures,
        [
            "cycle_year",
            "cmte_id",
            f"if({IS_MEMO}, back_ref_tran_id, tran_id) AS payment_id",
        ],
        payment_rows=f"count_if(NOT {IS_MEMO})",
        paid=total("transaction_amt", where=f"NOT {IS_MEMO}"),
        memo_rows=f"count_if({IS_MEMO})",
        itemized=total("transaction_amt", where=IS_MEMO),
    )
    status_expr = "if(payment_rows = 0, 'orphaned', if(itemized > paid, 'exceeds', 'within')) AS status"
    itemized_payments = payments.filter(
        "memo_rows > 0 AND cmte_id IS NOT NULL AND payment_id IS NOT NULL"
    )
    return itemized_payments.selectExpr("* EXCEPT (payment_rows)", status_expr)


def _gap(reported: str, itemized: str) -> str:
    return cast_total(f"{reported} - {total_or_zero(itemized)}")
