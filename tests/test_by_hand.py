"""Test analyses and audits on small inputs against hand-computed results."""

from __future__ import annotations

from datetime import date

from tests.support import to_multiset, make_line, collect_multiset, write_tables
from warchest.analytics import candidates, contributions, donors, spending
from warchest.ingest import audits
from warchest.plans import publish
from warchest.quality import attrition, marts, reconciliation, sources

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
APRIL = date(2024, 4, 1)
CASH = {"coh_bop": 10, "ttl_receipts": 100, "ttl_disb": 30, "coh_cop": 75}


def make_transaction(amount, day=None, **values):
    return {"transaction_amt": amount, "transaction_dt": day, **values}


def make_amendments(*amounts, **values):
    return [
        make_transaction(amount, tran_id="T1", file_num=file_num, **values)
        for file_num, amount in enumerate(amounts)
    ]


def test_net_receipts_reconcile_with_mart_total(spark, tmp_path):
    rows = [
        make_transaction(100),
        make_transaction(7000, rpt_tp="??"),
        *make_amendments(30, 20),
        make_transaction(4, memo_cd="X"),
    ]
    tables = write_tables(
        tmp_path,
        individual_contributions=rows,
        candidate_master=[{}, {}, {}, {"cand_id": "H2", "cand_pty_affiliation": "???"}],
        cand_comm_linkage=[{}, {}, {"cand_id": "H2"}, {"cand_id": "H9"}],
    )
    assert collect_multiset(
        attrition.candidate_net_receipts(spark, tables)
    ) == to_multiset([2024, "H1", 924, 616, 154, 30, 4, 120])
    assert collect_multiset(
        publish.agg_indiv_contr_by_cand(spark, tables), "total_contributions"
    ) == to_multiset([924])


def test_attrition_assigns_first_matching_drop_reason(spark, tmp_path):
    rows = [
        make_transaction(1),
        make_transaction(2, rpt_tp=None, state="PR"),
        make_transaction(4, state="PR"),
        make_transaction(8, cmte_id="C9"),
    ]
    tables = write_tables(
        tmp_path,
        individual_contributions=rows,
        operating_expenditures=[
            make_transaction(16, cmte_id="C2"),
            make_transaction(32, cmte_id=None),
        ],
        committee_contributions=[
            make_transaction(64, amndt_ind="T"),
            make_transaction(128, cand_id="H9"),
            make_transaction(None),
        ],
        candidate_master=[{}, {}],
        committee_master=[{}, {"cmte_id": "C2", "cand_id": None}],
        cand_comm_linkage=[{}, {}],
    )
    assert collect_multiset(attrition.mart_row_attrition(spark, tables)) == to_multiset(
        ["agg_indiv_contr_by_cand", "kept", 2, 5],
        ["agg_indiv_contr_by_cand", "unlisted_report_type", 1, 2],
        ["agg_indiv_contr_by_cand", "no_candidate", 1, 8],
        ["agg_indiv_contr_by_state", "kept", 2, 9],
        ["agg_indiv_contr_by_state", "unlisted_report_type", 1, 2],
        ["agg_indiv_contr_by_state", "other_state", 1, 4],
        ["agg_oper_exp_by_comm", "kept", 1, 16],
        ["agg_oper_exp_by_comm", "no_committee", 1, 32],
        ["agg_oper_exp_by_cand", "no_candidate", 1, 16],
        ["agg_oper_exp_by_cand", "no_committee", 1, 32],
        ["fct_committee_contributions", "kept", 1, None],
        ["fct_committee_contributions", "terminated_or_no_status", 1, 64],
        ["fct_committee_contributions", "no_candidate", 1, 128],
    )


def test_donor_mix_deduplicates_amendments_and_nets_refunds(spark, tmp_path):
    rows = [
        *make_amendments(150, 150, name="SMALL"),
        make_transaction(900, name="SMALL", memo_cd="X"),
    ]
    rows += [
        make_transaction(500, name="LARGE"),
        make_transaction(-200, name="LARGE"),
        make_transaction(50, name="GONE"),
        make_transaction(-50, name="GONE"),
    ]
    result_df = donors.committee_donor_mix(
        spark, write_tables(tmp_path, individual_contributions=rows)
    )
    assert collect_multiset(result_df) == to_multiset(
        [2024, "C1", 2, 450, 1, 150, 300, 1.8]
    )


def test_burn_rate_deduplicates_amended_and_repeated_rows(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        individual_contributions=[
            *make_amendments(150, 150, day=date(2024, 2, 9)),
            make_transaction(5, APRIL, memo_cd="X"),
            make_transaction(5),
        ],
        operating_expenditures=[make_transaction(30, date(2024, 1, 31))] * 2
        + make_amendments(999, 45, day=APRIL),
    )
    assert collect_multiset(
        spending.committee_burn_rate(spark, tables).drop("cycle_year", "cmte_id")
    ) == to_multiset(
        [JANUARY, 0, 30, -30, None],
        [FEBRUARY, 150, 0, 120, 0.2],
        [APRIL, 0, 45, 75, 0.5],
    )


def test_contribution_limit_applies_to_every_cycle(spark, tmp_path):
    cycles = [{"cycle_year": cycle} for cycle in (1970, 2008, 2028)]
    tables = write_tables(
        tmp_path,
        individual_contributions=[
            cycle | make_transaction(1_000_000, transaction_pgi="P") for cycle in cycles
        ],
        committee_master=[cycle | {"cmte_dsgn": "P"} for cycle in cycles],
    )
    columns = ["cycle_year", "excess", "limit_assumed"]
    expected_past_cycles = [[1970, 999_000, True], [2008, 997_700, False]]
    assert collect_multiset(
        donors.excess_contributions(spark, tables), *columns
    ) == to_multiset(*expected_past_cycles, [2028, 996_500, True])
    custom_limit_df = donors.excess_contributions(spark, tables, limits={2028: 4000})
    assert collect_multiset(custom_limit_df, *columns) == to_multiset(
        *expected_past_cycles, [2028, 996_000, False]
    )


def test_memo_rows_are_reconciled_against_parent_payment(spark, tmp_path):
    def make_memo(amount, parent_tran_id):
        return make_transaction(amount, memo_cd="X", back_ref_tran_id=parent_tran_id)

    rows = [
        *make_amendments(500, 100),
        make_memo(60, "T1"),
        make_memo(50, "T1"),
        make_transaction(80, tran_id="T2"),
        make_memo(80, "T2"),
        make_memo(9, "T3"),
    ]
    result_df = reconciliation.memo_itemization_check(
        spark, write_tables(tmp_path, operating_expenditures=rows)
    )
    assert collect_multiset(result_df.drop("cycle_year", "cmte_id")) == to_multiset(
        ["T1", 100, 2, 110, "exceeds"],
        ["T2", 80, 1, 80, "within"],
        ["T3", None, 1, 9, "orphaned"],
    )


def test_duplicate_linkage_and_master_rows_do_not_fan_out_finance_overview(
    spark, tmp_path
):
    outside_spending = [
        make_transaction(amount, transaction_tp=code)
        for amount, code in ((1, "24E"), (2, "24F"), (4, "24N"), (8, "24K"))
    ]
    tables = write_tables(
        tmp_path,
        individual_contributions=[{}, {}, {"cycle_year": 2022}],
        operating_expenditures=[make_transaction(30), make_transaction(None)],
        committee_contributions=outside_spending,
        candidate_master=[
            {},
            {"cand_name": "ROE, J"},
            {"cand_id": "H2", "cand_name": None},
        ],
        **dict.fromkeys(["committee_master", "cand_comm_linkage"], [{}, {}]),
    )
    assert collect_multiset(
        candidates.candidate_finance_overview(spark, tables)
    ) == to_multiset(
        [2024, "H1", "ROE, J", 200, 30, 3, 4], [2024, "H2", None, 0, 0, 0, 0]
    )


def test_committee_contributions_are_aggregated_by_quarter(spark, tmp_path):
    rows = [
        make_transaction(1, date(2024, 3, 31), transaction_tp="24E"),
        make_transaction(2, JANUARY),
        make_transaction(8),
    ]
    rows += [
        make_transaction(4, APRIL, transaction_tp="24A"),
        make_transaction(16, APRIL, amndt_ind="T"),
    ]
    tables = write_tables(
        tmp_path,
        committee_contributions=rows,
        candidate_master=[{}],
        committee_master=[{}],
    )
    assert collect_multiset(
        candidates.quarterly_committee_money(spark, tables).drop("cand_recipient")
    ) == to_multiset(
        [JANUARY, 1, None, 2], [APRIL, None, 4, None], [None, None, None, 8]
    )


def test_every_rollup_grouping_set_sums_to_grand_total(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        individual_contributions=[
            make_transaction(1),
            make_transaction(2, state="TX"),
            make_transaction(4, state="PR"),
        ],
    )
    state_totals = [("CA", 1, 1), ("TX", 1, 2), (None, 2, 3)]
    cycle_type_keys = [(2024, "Type 14"), (2024, None), (None, "Type 14"), (None, None)]
    assert collect_multiset(
        contributions.contribution_rollup(spark, tables)
    ) == to_multiset(
        *(
            [cycle, state, transaction_type, *totals]
            for cycle, transaction_type in cycle_type_keys
            for state, *totals in state_totals
        )
    )


def test_trailing_total_uses_thirty_calendar_day_window(spark, tmp_path):
    rows = [
        make_transaction(1, JANUARY),
        make_transaction(1, JANUARY),
        make_transaction(4, date(2024, 1, 30)),
        make_transaction(-8, date(2024, 1, 31)),
        make_transaction(9),
    ]
    result_df = contributions.cumulative_fundraising(
        spark, write_tables(tmp_path, individual_contributions=rows)
    )
    assert collect_multiset(
        result_df, "day_total", "trailing_total", "running_total"
    ) == to_multiset([2, 2, 2], [4, 6, 6], [-8, -4, -2])


def test_donor_who_skips_a_cycle_is_neither_retained_nor_new(spark, tmp_path):
    donors_by_cycle = {2020: "AB", 2022: "AC", 2024: "AABD"}
    rows = [
        {"cycle_year": cycle, "name": name}
        for cycle, names in donors_by_cycle.items()
        for name in names
    ]
    rows.append(make_transaction(-5, name="C"))
    result_df = donors.donor_retention(
        spark, write_tables(tmp_path, individual_contributions=rows)
    )
    assert collect_multiset(result_df.drop("cmte_id")) == to_multiset(
        [2020, 2, 0, 2, 0], [2022, 2, 1, 1, 1], [2024, 3, 1, 1, 1]
    )


def test_candidate_summaries_are_reconciled_against_contributions(spark, tmp_path):
    summaries = [
        CASH
        | {"dataset": "candidate_summary", "cand_id": "H1", "ttl_indiv_contrib": 250}
    ]
    summaries.append({"dataset": "congressional_campaigns", "coh_bop": 1})
    tables = write_tables(
        tmp_path,
        financial_summaries=summaries,
        individual_contributions=[{}, {}],
        cand_comm_linkage=[{}, {}],
    )
    assert collect_multiset(
        reconciliation.candidate_summary_reconciliation(spark, tables)
    ) == to_multiset(
        ["candidate_summary", 2024, "H1", 250, 200, 50, 5],
        ["congressional_campaigns", 2024, None, None, 0, None, None],
    )


def test_committee_summaries_are_reconciled_against_transactions(spark, tmp_path):
    outside_spending = [
        make_transaction(amount, transaction_tp=code)
        for amount, code in ((1, "24E"), (2, "24A"), (4, "24F"))
    ]
    summary = CASH | {
        "dataset": "pac_summary",
        "cmte_id": "C1",
        "indv_contrib": 90,
        "ind_exp": 10,
    }
    tables = write_tables(
        tmp_path,
        financial_summaries=[summary, summary | {"cycle_year": 2022, "ind_exp": None}],
        individual_contributions=[{}],
        committee_contributions=outside_spending,
    )
    assert collect_multiset(
        reconciliation.pac_summary_reconciliation(spark, tables)
    ) == to_multiset([2024, "C1", 100, 3, -10, 7, 5], [2022, "C1", 0, 0, 90, None, 5])


def test_cycle_audit_classifies_dates_as_before_within_or_after(spark, tmp_path):
    rows = [
        make_transaction(1, date(2022, 12, 31)),
        make_transaction(2, date(2023, 1, 1)),
        make_transaction(4, APRIL),
        make_transaction(8, date(2025, 1, 1)),
    ]
    tables = write_tables(
        tmp_path,
        individual_contributions=rows,
        operating_expenditures=[make_transaction(None)],
    )
    assert collect_multiset(
        sources.election_cycle_audit(spark, tables).drop("table_name", "cycle_year")
    ) == to_multiset(
        [2022, "before", 1, 1],
        [2024, "within", 2, 6],
        [2026, "after", 1, 8],
        [None, "undated", 1, None],
    )


def test_only_exact_codes_and_nulls_are_accepted(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        candidate_master=[
            {"cand_office": "h"},
            {"cand_office": "h", "cycle_year": 2022},
            {"cand_office": None},
        ],
        committee_master=[{"cmte_dsgn": "P", "org_tp": "M"}],
        committee_transactions=[{"amndt_ind": "N "}, {}],
    )
    assert collect_multiset(
        sources.check_accepted_values(spark, tables)
    ) == to_multiset(
        ["candidate_master", "cand_office", "h", 2],
        ["committee_master", "org_tp", "M", 1],
        ["committee_transactions", "amndt_ind", "N ", 1],
    )


def test_candidate_mart_checks_report_duplicates_nulls_and_negative_totals(
    spark, tmp_path
):
    cases = [
        ("TWIN", "CA", 5),
        ("TWIN", "TX", -5),
        (None, "CA", None),
        ("FINE", "CA", 0),
    ]
    ids = [{"cand_id": f"H{i}", "cmte_id": f"C{i}"} for i in range(len(cases))]
    tables = write_tables(
        tmp_path,
        candidate_master=[
            id_ | {"cand_name": case[0], "cand_office_st": case[1]}
            for id_, case in zip(ids, cases)
        ],
        cand_comm_linkage=ids,
        individual_contributions=[
            id_ | make_transaction(amount) for id_, (_, _, amount) in zip(ids, cases)
        ],
    )
    assert collect_multiset(
        marts.mart_check_failures(spark, tables),
        "problem",
        "cand_name",
        "total_contributions",
    ) == to_multiset(
        ["duplicate_name", "TWIN", 5],
        ["duplicate_name", "TWIN", -5],
        ["negative_total", "TWIN", -5],
        ["null_name", None, None],
        ["null_total", None, None],
    )


def test_cast_loss_audit_counts_lost_recoverable_and_oversized_values(spark, tmp_path):
    values = [
        ("01312024", "+.5"),
        ("02302024", "$50"),
        ("01/31/2024", "1e12"),
        ("1/31/2024", ""),
    ]
    raw_lines = [
        make_line(
            "individual_contributions", transaction_dt=day, transaction_amt=amount
        )
        for day, amount in values
    ]
    lines = [
        {"dataset": "individual_contributions", "raw_line": raw}
        for raw in [*raw_lines, b" "]
    ]
    assert collect_multiset(
        audits.cast_loss_audit(spark, write_tables(tmp_path, bulk_lines=lines)).drop(
            "dataset"
        )
    ) == to_multiset(
        ["transaction_dt", 4, 3, 1, 0],
        ["transaction_amt", 3, 1, 0, 1],
        ["file_num", 0, 0, 0, 0],
        ["sub_id", 0, 0, 0, 0],
    )


def test_shared_vendor_links_report_days_to_nearest_campaign_payment(spark, tmp_path):
    def make_expenditure(amount, day, name, cmte_id="C7", code="24E"):
        return make_transaction(
            amount, day, name=name, cmte_id=cmte_id, transaction_tp=code
        )

    campaign_spending = [
        make_transaction(1, JANUARY, name="Ad  Shop "),
        make_transaction(2, APRIL, name="AD SHOP", cmte_id="C2"),
    ]
    campaign_spending += [
        make_transaction(4, name="AD SHOP"),
        make_transaction(None, name="PRINT"),
        make_transaction(8, APRIL, name=" "),
    ]
    outside_spending = [
        make_expenditure(10, FEBRUARY, "ad shop"),
        make_expenditure(20, date(2024, 3, 29), "AD SHOP"),
    ]
    outside_spending += [
        make_expenditure(40, None, "AD SHOP"),
        make_expenditure(5, APRIL, "AD SHOP", "C8"),
    ]
    outside_spending += [
        make_expenditure(6, APRIL, "PRINT"),
        make_expenditure(7, APRIL, " "),
    ]
    outside_spending += [
        make_expenditure(9, APRIL, "AD SHOP", "C2"),
        make_expenditure(9, APRIL, "AD SHOP", code="24A"),
        make_expenditure(9, APRIL, "ELSE"),
    ]
    tables = write_tables(
        tmp_path,
        operating_expenditures=campaign_spending,
        committee_contributions=outside_spending,
        committee_master=[{}, {}, {"cmte_id": "C2"}],
    )
    assert collect_multiset(
        spending.shared_vendor_links(spark, tables).drop("cycle_year", "cand_id")
    ) == to_multiset(
        ["C7", "AD SHOP", 70, 7, 3],
        ["C8", "AD SHOP", 5, 7, 0],
        ["C7", "PRINT", 6, None, None],
    )
