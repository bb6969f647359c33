"""Reconciliation and network analysis of transfers between committees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warchest.functions.literals import is_in
from warchest.operators.graphs import (
    connected_components,
    find_nearest_sources,
    page_rank,
)
from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate
from warchest.sources.files import materialize
from warchest.sources.inputs import open_tables

# Transaction types starting with 2 are the filing committee's disbursements; those starting with 1 are its receipts.
_PAID = "startswith(transaction_tp, '2')"
_RECEIVED = "startswith(transaction_tp, '1')"
# Committee IDs start with C. Exclude rows where the counterparty is a candidate or the filer itself.
_BETWEEN_COMMITTEES = (
    "startswith(cmte_id, 'C') AND startswith(other_id, 'C') AND cmte_id != other_id"
)


def transfer_reconciliation(
    spark: SparkSession, data_dir: str, *, within_days: int = 30
) -> DataFrame:
    """Count the matching receipts for each payment and report the lag in days to the nearest one.

    A receipt matches if it has the same payer, payee and amount and is dated at most ``within_days`` from the payment.
    The range join uses date bins: each bin collects the daily counts of all receipts in range of it, so its array size
    is bounded by the date range. Each payment joins to at most one row, however many transfers two committees make.
    """
    transactions = _read_transactions(spark, data_dir)
    date_bin = (
        f"floor((unix_date(transaction_dt) + {{}}) / {2 * within_days + 1})".format
    )
    payments = transactions.filter(_PAID).selectExpr(
        "sub_id",
        "cycle_year",
        "cmte_id AS payer_id",
        "other_id AS payee_id",
        "transaction_dt",
        "transaction_amt",
    )
    daily_receipts = aggregate(
        transactions.filter(_RECEIVED),
        [
            "other_id AS payer_id",
            "cmte_id AS payee_id",
            "transaction_amt",
            "transaction_dt",
        ],
        copies="count(*)",
    )
    overlapping_bins = f"explode(array_distinct(array({date_bin(-within_days)}, {date_bin(within_days)}))) AS period"
    join_keys = ["payer_id", "payee_id", "transaction_amt", "period"]
    binned_receipts = aggregate(
        daily_receipts.selectExpr("*", overlapping_bins),
        join_keys,
        days="collect_list(struct(transaction_dt AS dt, copies))",
    )

    lags = """transform(coalesce(days, array()), day -> named_struct(
        'distance', abs(datediff(day.dt, transaction_dt)), 'lag', datediff(day.dt, transaction_dt), 'copies', day.copies
    ))"""
    return (
        balanced_join(
            payments.selectExpr("*", f"{date_bin(0)} AS period"),
            binned_receipts,
            join_keys,
            "left",
        )
        .selectExpr(
            "*", f"filter({lags}, day -> day.distance <= {within_days}) AS matches"
        )
        .selectExpr(
            *payments.columns,
            "aggregate(matches, 0L, (so_far, day) -> so_far + day.copies) AS receipts",
            "array_min(matches).lag AS lag_days",
        )
    )


def committee_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group committees into connected components of the transaction graph, each labeled by its minimum committee ID."""
    edges = (
        _read_transactions(spark, data_dir)
        .filter(_BETWEEN_COMMITTEES)
        .selectExpr("cmte_id AS src", "other_id AS dst")
    )
    members = materialize(connected_components(edges), "networks")
    networks = aggregate(
        members, ["component"], network_id="min(node)", network_size="count(*)"
    )
    return balanced_join(members, networks, ["component"]).selectExpr(
        "node AS cmte_id", "network_id", "network_size"
    )


def committee_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score committees by direct and indirect inflows using amount-weighted PageRank, accurate to within 1%."""
    return page_rank(
        materialize(_get_committee_payments(spark, data_dir), "payments")
    ).toDF("cmte_id", "score")


def money_trail_hops(
    spark: SparkSession, data_dir: str, *, sponsor_kind: str = "C"
) -> DataFrame:
    """Find each committee's nearest source committee in the payment graph and the hop count from it.

    Sources are the committees whose sponsor type is ``sponsor_kind`` (corporations by default).
    """
    committees = open_tables(spark, data_dir).dataset("committee_master")
    sources = committees.filter(
        f"{is_in('org_tp', [sponsor_kind])} AND cmte_id IS NOT NULL"
    )
    nearest_sources = find_nearest_sources(
        _get_committee_payments(spark, data_dir), sources.selectExpr("cmte_id AS node")
    )
    return nearest_sources.toDF("cmte_id", "hops", "source_id")


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).dataset("committee_transactions")


def _get_committee_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments by payer and payee committee. Use only the payer's reports, since both sides file most transfers."""
    payments = _read_transactions(spark, data_dir).filter(
        f"{_PAID} AND transaction_amt > 0 AND {_BETWEEN_COMMITTEES}"
    )
    return aggregate(
        payments, ["cmte_id AS src", "other_id AS dst"], weight="sum(transaction_amt)"
    )
