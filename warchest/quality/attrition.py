"""Audits of the amounts that the mart definitions silently drop or double-count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from warchest.codes import (
    AMENDMENT_STATUS,
    DEFAULT_CYCLES,
    DOMESTIC_STATE_CODES,
    IS_MEMO,
    STATES,
)
from warchest.functions.literals import is_in
from warchest.functions.money import total_or_zero, total
from warchest.operators.changes import deduplicate_filings
from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate, union_all, with_columns
from warchest.plans.marts import federal_candidates
from warchest.plans.models import Cycles, ModelCatalog


def mart_row_attrition(
    spark: SparkSession, data_dir: str, *, cycles: Cycles = DEFAULT_CYCLES
) -> DataFrame:
    """Report the raw row counts and amounts each transaction mart keeps or drops, grouped by first drop reason."""
    models = ModelCatalog.open(spark, data_dir, cycles)

    def decode_dataset(dataset: str, *fields: str) -> DataFrame:
        return models.codebooks.decode(
            models[dataset], "rpt_tp", *fields, keep_unlisted=True
        )

    def get_linked_committee_ids(links: DataFrame, candidates: DataFrame) -> DataFrame:
        return balanced_join(
            links, candidates.select("cand_id").distinct(), ["cand_id"]
        ).select("cmte_id")

    contributions = decode_dataset("individual_contributions", "transaction_tp")
    expenditures = decode_dataset("operating_expenditures")
    candidates = models["stg_candidates"]
    committees = models["stg_committees"]
    report_filter = {"unlisted_report_type": "report_type IS NOT NULL"}
    code_filters = {
        **report_filter,
        "unlisted_transaction_type": "transaction_type IS NOT NULL",
    }
    domestic_filter = {"other_state": is_in("state", DOMESTIC_STATE_CODES)}
    status_filter = {
        "terminated_or_no_status": f"NOT {is_in('amndt_ind', ['T', AMENDMENT_STATUS['T']])}"
    }
    committee_lookup = {"no_committee": committees.select("cmte_id")}
    linked_committee_ids = get_linked_committee_ids(
        models["cand_comm_linkage"], federal_candidates(candidates)
    )
    outcomes_by_mart = {
        "agg_indiv_contr_by_cand": _count_by_outcome(
            contributions, code_filters, {"no_candidate": linked_committee_ids}
        ),
        "agg_indiv_contr_by_state": _count_by_outcome(
            contributions, {**code_filters, "other_state": is_in("state", STATES)}, {}
        ),
        "agg_oper_exp_by_comm": _count_by_outcome(
            expenditures, report_filter | domestic_filter, committee_lookup
        ),
        "agg_oper_exp_by_cand": _count_by_outcome(
            expenditures,
            report_filter | domestic_filter,
            {
                **committee_lookup,
                "no_candidate": get_linked_committee_ids(committees, candidates),
            },
        ),
        "fct_committee_contributions": _count_by_outcome(
            decode_dataset("committee_contributions", "transaction_tp"),
            code_filters | status_filter | domestic_filter,
            {**committee_lookup, "no_candidate": candidates.select("cand_id")},
        ),
    }
    outcomes = union_all(
        df.selectExpr(f"'{mart}' AS mart", "*") for mart, df in outcomes_by_mart.items()
    )
    group_by = ["mart", "coalesce(fate, 'kept') AS fate"]
    return aggregate(
        outcomes, group_by, row_count="sum(row_count)", amount=total("amount")
    )


def candidate_net_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each candidate's gross total in the candidate mart to deduplicated net receipts, per cycle.

    ``gross`` is the candidate's total in that mart, with its filters applied and its duplicates included. It equals
    ``net`` plus ``repeated_candidates`` (duplicates in the candidate master), ``repeated_links``, ``refiled_rows``
    (duplicates and superseded versions) and ``memo_rows``, which only itemize amounts reported elsewhere.
    """
    models = ModelCatalog.open(spark, data_dir, None, per_cycle=True)
    committee_keys = ["cmte_id", "cycle_year"]
    candidate_keys = ["cycle_year", "cand_id"]
    code_columns = ["rpt_tp", "transaction_tp"]
    latest_contributions = deduplicate_filings(
        models["individual_contributions"],
        [*code_columns, "transaction_amt", "memo_cd"],
    )
    amounts = union_all(
        [
            models["stg_individual_contributions"].selectExpr(
                *committee_keys, "transaction_amt AS filed"
            ),
            models.codebooks.decode(latest_contributions, *code_columns).selectExpr(
                *committee_keys,
                "transaction_amt AS standing",
                f"if({IS_MEMO}, transaction_amt, 0) AS memo",
            ),
        ]
    )
    committee_totals = aggregate(
        amounts,
        committee_keys,
        **{name: total_or_zero(total(name)) for name in ("filed", "standing", "memo")},
    )
    link_counts = aggregate(
        models["cand_comm_linkage"], [*committee_keys, "cand_id"], links="count(*)"
    )
    candidate_counts = aggregate(
        federal_candidates(models["stg_candidates"]), candidate_keys, entries="count(*)"
    )
    return aggregate(
        balanced_join(
            balanced_join(link_counts, committee_totals, committee_keys),
            candidate_counts,
            candidate_keys,
        ),
        candidate_keys,
        gross=total("filed * (links * entries)"),
        repeated_candidates=total("filed * (links * (entries - 1))"),
        repeated_links=total("filed * (links - 1)"),
        refiled_rows=total("filed - standing"),
        memo_rows=total("memo"),
        net=total("standing - memo"),
    )


def _count_by_outcome(
    df: DataFrame, conditions: Mapping[str, str], id_lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows by outcome (``fate``): the first failed condition, otherwise the first ID lookup with no match."""
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in conditions.items()
    )
    join_keys = sorted({lookup_df.columns[0] for lookup_df in id_lookups.values()})
    group_by = [*join_keys, f"CASE {when_clauses} END AS fate"]
    counts = aggregate(
        df, group_by, row_count="count(*)", amount=total("transaction_amt")
    )
    for reason, lookup_df in id_lookups.items():
        counts = balanced_join(
            counts,
            lookup_df.distinct().selectExpr("*", "true AS known"),
            lookup_df.columns,
            "left",
        )
        counts = with_columns(
            counts, fate=f"coalesce(fate, if(known, NULL, '{reason}'))"
        ).drop("known")
    return counts.select("fate", "row_count", "amount")
