"""Committee spending analytics: payee name matching, burn rate and shared vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warchest.codes import IS_MEMO, SUPPORT_TRANSACTION_TYPES
from warchest.functions.literals import is_in
from warchest.functions.money import cast_total, total_or_zero, total
from warchest.functions.text import ascii_upper
from warchest.operators.changes import deduplicate_filings
from warchest.operators.joins import balanced_join, shuffled_join
from warchest.operators.rows import aggregate, union_all
from warchest.operators.set_joins import pairs_within_groups, find_similar_texts
from warchest.sources.files import materialize
from warchest.sources.inputs import open_tables

# Payee name with ASCII letters upper-cased and extra spaces removed.
_NORMALIZED_NAME = f"trim(regexp_replace({ascii_upper('name')}, ' +', ' '))"


def similar_payee_names(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Find all pairs of near-duplicate payee names within each state.

    This catches typos and suffixes that split one vendor across dashboard rows. Similarity is the Jaccard index of the
    names' trigrams, ignoring ASCII case and extra spaces. Normalized names are deduplicated before comparison.
    """
    payments = open_tables(spark, data_dir).dataset("operating_expenditures")
    normalized_name = f"{_NORMALIZED_NAME} AS form"
    names = (
        payments.filter("state IS NOT NULL")
        .select("state", "name")
        .distinct()
        .selectExpr("*", normalized_name)
    )
    names = materialize(names, "payees").filter("length(form) >= 3")
    pairs = find_similar_texts(
        names.selectExpr("state", "form AS item").distinct(), ["state"], threshold
    )
    for side in "ab":
        pairs = shuffled_join(
            pairs, names.toDF("state", f"name_{side}", side), [side, "state"]
        )
    exact_matches = pairs_within_groups(
        names.withColumnRenamed("name", "item"), ["form", "state"]
    )
    exact_matches = exact_matches.selectExpr(
        "state", "a AS name_a", "b AS name_b", "1D AS similarity"
    )
    return union_all([pairs, exact_matches]).selectExpr(
        "state",
        "least(name_a, name_b) AS name_a",
        "greatest(name_a, name_b) AS name_b",
        "similarity",
    )


def committee_burn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each committee's monthly individual contributions with its operating expenditures.

    ``balance`` is the running difference within the cycle, and ``burn_rate`` is cumulative dollars spent per dollar
    raised. Transactions are deduplicated to their latest version and memo rows are excluded. Refunds are netted
    against the month they are dated in.
    """
    read_dataset = open_tables(spark, data_dir).dataset
    cash_flows = union_all(
        deduplicate_filings(
            read_dataset(dataset), ["transaction_dt", "transaction_amt", "memo_cd"]
        )
        .filter(f"cmte_id IS NOT NULL AND transaction_dt IS NOT NULL AND NOT {IS_MEMO}")
        .selectExpr(
            "*",
            "trunc(transaction_dt, 'MONTH') AS month_start",
            f"transaction_amt AS {amount_column}",
        )
        for dataset, amount_column in (
            ("individual_contributions", "raised"),
            ("operating_expenditures", "spent"),
        )
    )
    group_keys = ["cycle_year", "cmte_id", "month_start"]
    running_sum = (
        "sum({}) OVER (PARTITION BY cycle_year, cmte_id ORDER BY month_start)".format
    )
    return aggregate(
        cash_flows,
        group_keys,
        raised=total_or_zero(total("raised")),
        spent=total_or_zero(total("spent")),
    ).selectExpr(
        "*",
        f"{cast_total(running_sum('raised - spent'))} AS balance",
        f"if({running_sum('raised')} > 0, double({running_sum('spent')}) / double({running_sum('raised')}), NULL) AS burn_rate",
    )


def shared_vendor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors paid in the same cycle by a candidate's committees and an outside spender supporting the candidate.

    ``gap_days`` is the minimum gap between a campaign payment and an outside payment. Payments are aggregated by day,
    and window functions find each vendor's nearest campaign payment date, which avoids a pairwise join of payments.
    """
    read_dataset = open_tables(spark, data_dir).dataset
    committee_keys = ["cmte_id", "cycle_year"]
    vendor_keys = ["cycle_year", "cand_id", "vendor"]

    def sum_daily_payments(payments: DataFrame, *extra_keys: str) -> DataFrame:
        group_keys = [
            *committee_keys,
            *extra_keys,
            f"{_NORMALIZED_NAME} AS vendor",
            "transaction_dt AS day",
        ]
        return aggregate(
            payments.filter("cmte_id IS NOT NULL AND trim(name) != ''"),
            group_keys,
            paid=total("transaction_amt"),
        )

    candidate_committees = (
        read_dataset("committee_master")
        .filter("cand_id IS NOT NULL")
        .select(*committee_keys, "cand_id")
        .distinct()
    )
    support_payments = read_dataset("committee_contributions").filter(
        f"cand_id IS NOT NULL AND {is_in('transaction_tp', SUPPORT_TRANSACTION_TYPES)}"
    )
    outside_payments = balanced_join(
        sum_daily_payments(support_payments, "cand_id"),
        candidate_committees,
        candidate_committees.columns,
        "left_anti",
    )
    outside_payments = materialize(outside_payments, "outside-payments")
    campaign_payments = balanced_join(
        sum_daily_payments(read_dataset("operating_expenditures")),
        candidate_committees,
        committee_keys,
    )

    vendor_days = union_all(
        [campaign_payments, outside_payments.select(*vendor_keys, "day")]
    )
    vendor_days = aggregate(
        vendor_days,
        [*vendor_keys, "day"],
        paid=total("paid"),
        campaign_rows="count(cmte_id)",
    )
    vendor_window = f"PARTITION BY {', '.join(vendor_keys)}"
    campaign_day = "if(campaign_rows > 0, day, NULL)"
    days_since_previous = (
        f"datediff(day, max({campaign_day}) OVER ({vendor_window} ORDER BY day))"
    )
    days_until_next = (
        f"datediff(min({campaign_day}) OVER ({vendor_window} ORDER BY day DESC), day)"
    )
    vendor_days = vendor_days.selectExpr(
        *vendor_keys,
        "day",
        f"least({days_since_previous}, {days_until_next}) AS gap",
        f"sum(paid) OVER ({vendor_window}) AS campaign_paid",
        f"sum(campaign_rows) OVER ({vendor_window}) > 0 AS shared",
    )
    return aggregate(
        balanced_join(
            outside_payments,
            vendor_days.filter("shared"),
            [*vendor_keys, "day"],
            nulls_match=True,
        ),
        ["cycle_year", "cand_id", "cmte_id AS spender_id", "vendor"],
        outside_amt=total("paid"),
        campaign_amt=cast_total("max(campaign_paid)"),
        gap_days="min(gap)",
    )
