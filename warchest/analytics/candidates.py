"""Candidate analytics: financial summaries, top contributors and rankings within each race."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warchest.codes import (
    DEFAULT_CYCLES,
    OPPOSE_TRANSACTION_TYPES,
    SUPPORT_TRANSACTION_TYPES,
)
from warchest.functions.dates import quarter_start
from warchest.functions.literals import is_in
from warchest.functions.money import cast_total, total_or_zero, total
from warchest.operators.joins import balanced_join, sum_by_dimensions
from warchest.operators.ranking import rank_amounts, top_n_per_group
from warchest.operators.rows import aggregate, union_all, with_columns
from warchest.plans.cards import exclude_opposition
from warchest.plans.models import Cycles, ModelCatalog
from warchest.sources.files import materialize
from warchest.sources.inputs import open_tables

_RACE_KEY = ["cand_office", "cand_office_st", "cand_office_district"]


def sum_by_candidate(
    transactions_df: DataFrame, linkage_df: DataFrame, output_col: str
) -> DataFrame:
    """Sum amounts by ``cycle_year`` and ``cand_id``, deduplicating the committee links in ``linkage_df`` first."""
    committees_df = (
        linkage_df.select("cycle_year", "cmte_id", "cand_id")
        .filter("cand_id IS NOT NULL")
        .distinct()
    )
    group_cols = ["cycle_year", "cand_id"]
    return sum_by_dimensions(
        transactions_df,
        [(committees_df, ["cmte_id", "cycle_year"])],
        "transaction_amt",
        group_cols,
    ).toDF(*group_cols, output_col)


def candidate_finance_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts, expenditures and outside spending (for and against) per registered candidate and cycle.

    Unlike the marts, this groups by candidate ID, and duplicate linkage or master rows do not inflate the totals.
    """
    read_dataset = open_tables(spark, data_dir).dataset
    outside_spending_df = read_dataset("committee_contributions").filter(
        is_in("transaction_tp", SUPPORT_TRANSACTION_TYPES + OPPOSE_TRANSACTION_TYPES)
    )
    metrics_df = union_all(
        [
            read_dataset("candidate_master").selectExpr(
                "cycle_year", "cand_id", "cand_name", "true AS registered"
            ),
            sum_by_candidate(
                read_dataset("individual_contributions"),
                read_dataset("cand_comm_linkage"),
                "raised",
            ),
            sum_by_candidate(
                read_dataset("operating_expenditures"),
                read_dataset("committee_master"),
                "spent",
            ),
            aggregate(
                outside_spending_df,
                ["cycle_year", "cand_id", "transaction_tp"],
                outside=total("transaction_amt"),
            ),
        ]
    )
    overview_df = aggregate(
        metrics_df.filter("cand_id IS NOT NULL"),
        ["cycle_year", "cand_id"],
        registered="bool_or(registered)",
        cand_name="min(cand_name)",
        raised=total_or_zero(total("raised")),
        spent=total_or_zero(total("spent")),
        outside_for=total_or_zero(
            total("outside", where=is_in("transaction_tp", SUPPORT_TRANSACTION_TYPES))
        ),
        outside_against=total_or_zero(
            total("outside", where=is_in("transaction_tp", OPPOSE_TRANSACTION_TYPES))
        ),
    )
    return overview_df.filter("registered").drop("registered")


def top_contributors_per_candidate(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Return each candidate's top ten supporting committees, avoiding one dashboard query per candidate."""
    group_cols = ["cand_recipient", "cmte_name"]
    contributions_df = ModelCatalog.open(spark, data_dir, cycles).at_grain(
        "fct_committee_contributions", [*group_cols, "transaction_tp_code"]
    )
    totals_df = aggregate(
        exclude_opposition(contributions_df), group_cols, total=total("transaction_amt")
    )
    ranked_df = top_n_per_group(
        totals_df, ["cand_recipient"], 10, "total", ["cmte_name"]
    )
    return ranked_df.select("cand_recipient", "place", "cmte_name", "total")


def quarterly_committee_money(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Sum committee spending per candidate and quarter, split into support, opposition and other contributions."""
    models = ModelCatalog.open(spark, data_dir, cycles)
    source_table = "committee_contributions"
    models = models.reading(
        source_table,
        with_columns(
            models[source_table], transaction_dt=quarter_start("transaction_dt")
        ),
    )
    type_col = "transaction_tp_code"
    return aggregate(
        models.at_grain(
            "fct_committee_contributions",
            ["cand_recipient", "transaction_dt", type_col],
        ),
        ["cand_recipient", "transaction_dt AS quarter_start"],
        total_for=total(
            "transaction_amt", where=is_in(type_col, SUPPORT_TRANSACTION_TYPES)
        ),
        total_against=total(
            "transaction_amt", where=is_in(type_col, OPPOSE_TRANSACTION_TYPES)
        ),
        total_other=total(
            "transaction_amt",
            where=f"NOT {is_in(type_col, SUPPORT_TRANSACTION_TYPES + OPPOSE_TRANSACTION_TYPES)}",
        ),
    )


def race_standings(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Rank candidates in each race by individual contributions, with the gap to the leader. Ties share a rank."""
    totals_df = materialize(
        ModelCatalog.open(spark, data_dir, cycles)["agg_indiv_contr_by_cand"],
        "candidate-totals",
    )
    ranks_df = rank_amounts(totals_df, _RACE_KEY, "total_contributions")
    return balanced_join(
        totals_df, ranks_df, [*_RACE_KEY, "total_contributions"], nulls_match=True
    ).selectExpr(
        *_RACE_KEY,
        "cand_name",
        "party",
        "total_contributions",
        "int(rows_above + 1) AS place",
        f"{cast_total('group_max - total_contributions')} AS behind_leader",
    )
