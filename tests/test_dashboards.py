from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_sql,
    to_multiset,
    duckdb_rows,
    collect_multiset,
    write_tables,
)
from warchest.functions.money import mean_rounded_to_cents
from warchest.plans import dashboards, dashboards_sql, publish
from warchest.plans.models import ModelCatalog
from warchest.sources.warehouse import Warehouse

UNORDERED_CARD_SQL = {
    dashboards.avg_indiv_contr_tot_among_cand: dashboards_sql.MEAN_RAISED,
    dashboards.median_indiv_contr_tot_among_cand: dashboards_sql.MEDIAN_RAISED,
    dashboards.indiv_contr_by_office: dashboards_sql.RAISED_BY_OFFICE,
    dashboards.indiv_contr_by_party: dashboards_sql.RAISED_BY_PARTY,
    dashboards.indiv_contr_by_state: dashboards_sql.GIVEN_BY_STATE,
    dashboards.oper_exp_by_category: dashboards_sql.SPENT_BY_CATEGORY,
    dashboards.oper_exp_by_state: dashboards_sql.SPENT_BY_STATE,
    dashboards.candidate_name: dashboards_sql.RECIPIENT_NAMES,
    dashboards.total_comm_contr_to_cand: dashboards_sql.SPENT_FOR_CANDIDATES,
    dashboards.total_comm_contr_against_cand: dashboards_sql.SPENT_AGAINST_CANDIDATES,
    dashboards.dashboard_refresh: dashboards_sql.CARD_CONTROL_TOTALS,
    dashboards.cards_from_stored_marts: dashboards_sql.CARD_ROWS_PER_CYCLE,
}
RANKED_CARD_SQL = {
    dashboards.indiv_contr_by_cand_table: dashboards_sql.LEADING_CANDIDATES,
    dashboards.top_ten_donors: dashboards_sql.TOP_DONORS,
    dashboards.top_ten_recipients_of_indiv_contr: dashboards_sql.TOP_RECIPIENTS,
    dashboards.oper_exp_by_entity_table: dashboards_sql.SPENT_BY_PAYEE,
    dashboards.top_ten_oper_exp_by_cand: dashboards_sql.TOP_SPENDING_CANDIDATES,
    dashboards.top_ten_oper_exp_by_cmte: dashboards_sql.TOP_SPENDING_COMMITTEES,
    dashboards.top_contributors: dashboards_sql.TOP_SUPPORTERS,
    dashboards.top_contributors_for_selection: dashboards_sql.TOP_SUPPORTERS_OF_PRESIDENTIAL_CANDIDATES,
}


@pytest.mark.parametrize("job", UNORDERED_CARD_SQL)
def test_card_matches_reference_sql(job, result, rough_tables):
    assert_matches_sql(result, UNORDERED_CARD_SQL[job], rough_tables)


@pytest.mark.parametrize("job", RANKED_CARD_SQL)
def test_ranked_card_matches_reference_sql_in_order(job, result, rough_tables):
    assert result == duckdb_rows(RANKED_CARD_SQL[job], rough_tables)


def write_candidate_totals(directory, totals):
    ids = [{"cand_id": f"H{i}", "cmte_id": f"C{i}"} for i in range(len(totals))]
    return write_tables(
        directory,
        candidate_master=[id_ | {"cand_name": name} for id_, name in zip(ids, totals)],
        cand_comm_linkage=ids,
        individual_contributions=[
            id_ | {"transaction_amt": total} for id_, total in zip(ids, totals.values())
        ],
    )


def test_median_is_not_interpolated(spark, tmp_path):
    tables = write_candidate_totals(
        tmp_path, {"A": 1, "B": 2, "C": 3, "D": 10, "E": None}
    )
    assert collect_multiset(
        dashboards.median_indiv_contr_tot_among_cand(spark, tables)
    ) == to_multiset([2])
    assert collect_multiset(
        dashboards.avg_indiv_contr_tot_among_cand(spark, tables)
    ) == to_multiset([4.0])


def test_ranking_groups_by_truncated_name_and_breaks_ties_by_name_nulls_last(
    spark, tmp_path
):
    same_prefix_totals = {"É" * 20 + "A": 3, "É" * 20 + "B": 3}
    tables = write_candidate_totals(
        tmp_path,
        same_prefix_totals | {None: 5, "0": None} | dict.fromkeys("JIHGFEDCBA", 5),
    )
    names = [
        row.name
        for row in dashboards.top_ten_recipients_of_indiv_contr(spark, tables).collect()
    ]
    assert names == ["É" * 20, *"ABCDEFGHI"]


def test_committee_cards_apply_candidate_filter(spark, tmp_path):
    rows = [
        {"transaction_tp": code, "transaction_amt": amount}
        for code, amount in (("24K", 100), ("24E", 20))
    ]
    tables = write_tables(
        tmp_path,
        committee_contributions=[
            *rows,
            {"transaction_tp": "24A", "transaction_amt": 3},
            {"cand_id": "H2"},
        ],
        candidate_master=[
            {"cand_name": "O'HARA"},
            {"cand_id": "H2", "cand_name": "OTHER"},
        ],
        committee_master=[{}],
    )
    filters = {"candidates": ["O'HARA", "NOBODY"]}
    assert collect_multiset(
        dashboards.candidate_name(spark, tables, **filters)
    ) == to_multiset(["O'HARA"])
    assert collect_multiset(
        dashboards.top_contributors(spark, tables, **filters), "total"
    ) == to_multiset([120])
    assert collect_multiset(
        dashboards.top_contributors_for_selection(spark, tables, **filters), "total"
    ) == to_multiset([120])
    assert collect_multiset(
        dashboards.total_comm_contr_to_cand(spark, tables, **filters), "total"
    ) == to_multiset([20])
    assert collect_multiset(
        dashboards.total_comm_contr_against_cand(spark, tables, **filters), "total"
    ) == to_multiset([3])
    assert dashboards.top_contributors(spark, tables, candidates=[]).isEmpty()

    models = ModelCatalog.open(spark, tables, [2024])
    selections = (["OTHER"], ["O'HARA"], None)
    totals = [
        dashboards.plan_card(models, "top_contributors", names).first().total
        for names in selections
    ]
    assert totals == [100, 120, 220]


def test_refresh_overwrites_stored_cards_even_with_empty_results(
    spark, tmp_path, output
):
    dashboards.dashboard_refresh(
        spark, write_candidate_totals(tmp_path / "a", {"A": 7}), output=output
    )
    card_path = "dashboards/individual_contributions/indiv_contr_by_office"
    assert collect_multiset(Warehouse(spark, output).read(card_path)) == to_multiset(
        [7, "House"]
    )
    report_df = dashboards.dashboard_refresh(
        spark, write_tables(tmp_path / "b"), output=output
    )
    assert collect_multiset(report_df, "row_count", "amount") == {
        (0, None): 15,
        (1, None): 2,
    }
    assert Warehouse(spark, output).read(card_path).isEmpty()


def test_cards_read_only_stored_mart_for_requested_cycles(spark, tmp_path, output):
    cycle_rows = [{"cycle_year": 2022}, {"cycle_year": 2024}]
    tables = write_tables(
        tmp_path / "in",
        committee_contributions=[
            *cycle_rows,
            {},
            {"cand_id": "H2", "transaction_amt": 7},
        ],
        candidate_master=[*cycle_rows, {"cand_id": "H2", "cand_name": "OTHER"}],
        committee_master=cycle_rows,
    )
    for cycle in (2022, 2024):
        publish.fct_committee_contributions(
            spark, tables, cycles=[cycle], output=output
        )
    for cycle, candidates, total in (
        (2022, None, 100),
        (2024, None, 207),
        (2024, ["OTHER"], 7),
    ):
        card = dashboards.top_contributors(
            spark, output, cycles=[cycle], candidates=candidates
        )
        assert collect_multiset(card, "total") == to_multiset([total])
        assert all(
            f"marts/fct_committee_contributions/edition=cycles-{cycle}/" in file
            for file in card.inputFiles()
        )
        stored_card_df = dashboards.query_stored_card(
            spark,
            output,
            card="top_contributors",
            cycles=[cycle],
            candidates=candidates,
        )
        assert collect_multiset(stored_card_df) == collect_multiset(card)
    for card, cycles in (
        ("top_contributors", [2022, 2024]),
        ("indiv_contr_by_party", [2024]),
    ):
        with pytest.raises(ValueError, match="has no mart"):
            dashboards.query_stored_card(spark, output, card=card, cycles=cycles)


def test_run_sql_ignores_marts_stored_for_other_cycles(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        individual_contributions=[{}, {"cycle_year": 2020, "transaction_amt": 3}],
    )
    publish.agg_indiv_contr_by_state(spark, tables, output=tables)
    for cycle, total, source in (
        (2024, 100, "/marts/"),
        (2020, 3, "/individual_contributions"),
    ):
        result_df = publish.run_sql(
            spark, tables, statement="TABLE agg_indiv_contr_by_state", cycles=[cycle]
        )
        assert collect_multiset(result_df) == to_multiset(["CA", total]) and all(
            source in file for file in result_df.inputFiles()
        )


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("0.03", 2, "0.02"),
        ("-0.03", 2, "-0.02"),
        ("499.99", 100_000, "0"),
        (f"{10**21}.01", 1, f"{10**21}.01"),
    ],
)
def test_mean_rounds_half_away_from_zero_without_double_rounding(
    spark, total, count, mean
):
    amounts_df = spark.range(count).selectExpr(
        f"CAST(if(id = 0, {total}BD, 0) AS DECIMAL(24,2)) AS amount"
    )
    assert amounts_df.selectExpr(mean_rounded_to_cents("amount")).first()[0] == Decimal(
        mean
    )
