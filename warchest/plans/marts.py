"""Transformations that build the six marts from the staging models.

Joins do not deduplicate, so a duplicate linkage or master row fans out rows and inflates totals. Inputs that have
``cycle_year`` are joined and aggregated within each cycle.

The three row-level marts also accept ``by``. They then return only the sum of ``transaction_amt`` grouped by ``by``,
pre-aggregated before the joins, which is all a dashboard needs and shuffles far less data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from warchest.codes import AMENDMENT_STATUS, DOMESTIC_STATE_CODES, OFFICES, STATES
from warchest.functions.literals import label_or_null, is_in
from warchest.functions.money import total
from warchest.operators.joins import Dimension, join_dimensions, sum_by_dimensions
from warchest.operators.rows import aggregate, with_columns
from warchest.plans.staging import cycle_columns

CANDIDATE_KEY = [
    "cand_name",
    "party",
    "cand_office_st",
    "cand_office",
    "cand_office_district",
]
UNCATEGORISED = "Other"


def federal_candidates(candidates: DataFrame) -> DataFrame:
    """Filter to House, Senate and presidential candidates outside the territories, and decode the office."""
    federal_df = candidates.filter(
        f"{is_in('cand_office', OFFICES)} AND {is_in('cand_office_st', DOMESTIC_STATE_CODES)}"
    )
    return with_columns(federal_df, cand_office=label_or_null("cand_office", OFFICES))


def candidate_totals(
    contributions: DataFrame, links: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Sum individual contributions to each candidate's linked committees.

    A committee linked to two candidates counts in full for both. Candidates with the same ``CANDIDATE_KEY`` are merged.
    """
    cycle_keys = cycle_columns(contributions)
    dimensions = [
        (links, [*cycle_keys, "cmte_id"]),
        (federal_candidates(candidates), [*cycle_keys, "cand_id"]),
    ]
    totals = sum_by_dimensions(
        contributions, dimensions, "transaction_amt", [*cycle_keys, *CANDIDATE_KEY]
    )
    return totals.withColumnRenamed("transaction_amt", "total_contributions")


def state_totals(contributions: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Sum individual contributions by donor state."""
    group_by = [*also_by, *cycle_columns(contributions), "state"]
    return aggregate(
        contributions.filter(is_in("state", STATES)),
        group_by,
        sum_indiv_contr=total("transaction_amt"),
    )


def committee_spending(
    expenditures: DataFrame, committees: DataFrame, by: Sequence[str] | None = None
) -> DataFrame:
    """Return domestic expenditures with the name of the committee that made them."""
    columns = "sub_id cmte_id cmte_name name city state purpose category_desc transaction_amt transaction_dt"
    return _build_fact_mart(
        expenditures.filter(is_in("state", DOMESTIC_STATE_CODES)),
        [_committee_dimension(committees)],
        columns,
        by,
    )


def candidate_spending(
    expenditures: DataFrame,
    committees: DataFrame,
    candidates: DataFrame,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Return domestic expenditures of committees assigned to a candidate in the committee master."""
    facts = expenditures.filter(is_in("state", DOMESTIC_STATE_CODES)).withColumnRenamed(
        "name", "entity_name"
    )
    dimensions = [
        _committee_dimension(committees, "cand_id"),
        _candidate_dimension(candidates, "cand_name"),
    ]
    columns = """sub_id cmte_id cmte_name cand_name entity_name city state purpose category_desc
                 transaction_amt transaction_dt"""
    return _build_fact_mart(facts, dimensions, columns, by)


def category_totals(spending: DataFrame) -> DataFrame:
    """Sum ``committee_spending`` by category. Null categories are grouped with rows filed as ``Other``."""
    category_expr = f"coalesce(category_desc, '{UNCATEGORISED}') AS category"
    return aggregate(
        spending,
        [*cycle_columns(spending), category_expr],
        transaction_amt=total("transaction_amt"),
    )


def committee_money(
    contributions: DataFrame,
    candidates: DataFrame,
    committees: DataFrame,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Return domestic committee contributions to, and spending for or against, known candidates.

    Terminations and rows with a null amendment status are excluded. The ``cand_`` address columns hold the
    transaction's address, not the candidate's.
    """
    facts = contributions.filter(
        f"amndt_ind != '{AMENDMENT_STATUS['T']}' AND {is_in('state', DOMESTIC_STATE_CODES)}"
    )
    address_renames = {
        column: f"cand_{column}" for column in ("city", "state", "zip_code")
    }
    facts = facts.withColumnsRenamed(
        {**address_renames, "transaction_tp": "transaction_tp_code"}
    )
    dimensions = [
        _candidate_dimension(candidates, "cand_recipient"),
        _committee_dimension(committees),
    ]
    columns = """sub_id cmte_id cmte_name amndt_ind report_type transaction_tp_code transaction_type cand_recipient
                 cand_city cand_state cand_zip_code transaction_dt transaction_amt"""
    return _build_fact_mart(facts, dimensions, columns, by)


def _committee_dimension(committees: DataFrame, *extra_columns: str) -> Dimension:
    join_keys = ["cmte_id", *cycle_columns(committees)]
    return (
        committees.selectExpr(*join_keys, "cmte_nm AS cmte_name", *extra_columns),
        join_keys,
    )


def _candidate_dimension(candidates: DataFrame, name_alias: str) -> Dimension:
    join_keys = ["cand_id", *cycle_columns(candidates)]
    return candidates.selectExpr(*join_keys, f"cand_name AS {name_alias}"), join_keys


def _build_fact_mart(
    facts: DataFrame,
    dimensions: list[Dimension],
    columns: str,
    by: Sequence[str] | None,
) -> DataFrame:
    if by is None:
        return join_dimensions(facts, dimensions).selectExpr(
            *cycle_columns(facts), *columns.split()
        )
    return sum_by_dimensions(
        facts, dimensions, "transaction_amt", [*cycle_columns(facts), *by]
    )
