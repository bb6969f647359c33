from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_multiset,
    write_tables,
)
from warchest.operators.lookups import Codebooks
from warchest.plans import build, models_sql, publish, staging
from warchest.plans.models import ModelCatalog
from warchest.sources.inputs import TableFolder
from warchest.sources.warehouse import Warehouse

MODEL_SQL = {
    publish.stg_candidates: models_sql.STAGED_CANDIDATES,
    publish.stg_committees: models_sql.STAGED_COMMITTEES,
    publish.stg_individual_contributions: models_sql.STAGED_INDIVIDUAL_CONTRIBUTIONS,
    publish.stg_committee_contributions: models_sql.STAGED_COMMITTEE_CONTRIBUTIONS,
    publish.stg_committee_transactions: models_sql.STAGED_COMMITTEE_TRANSACTIONS,
    publish.stg_operating_expenditures: models_sql.STAGED_OPERATING_EXPENDITURES,
    publish.agg_indiv_contr_by_cand: models_sql.CANDIDATE_TOTALS,
    publish.agg_indiv_contr_by_state: models_sql.STATE_TOTALS,
    publish.agg_oper_exp_by_comm: models_sql.COMMITTEE_SPENDING,
    publish.agg_oper_exp_by_cand: models_sql.CANDIDATE_SPENDING,
    publish.agg_oper_exp_categories: models_sql.CATEGORY_TOTALS,
    publish.fct_committee_contributions: models_sql.FCT_COMMITTEE_CONTRIBUTIONS,
    publish.agg_indiv_contr_by_cand_all_cycles: models_sql.CANDIDATE_TOTALS_OF_POOLED_CYCLES,
    publish.agg_indiv_contr_by_cand_per_cycle: models_sql.CANDIDATE_TOTALS_PER_CYCLE,
    build.warehouse_daily_build: models_sql.MODEL_CONTROL_TOTALS,
}


@pytest.mark.parametrize("job", MODEL_SQL)
def test_model_matches_reference_sql(job, result, rough_tables):
    assert_matches_sql(result, MODEL_SQL[job], rough_tables)


@pytest.fixture
def one_of_each(tmp_path):
    table_names = """individual_contributions committee_contributions committee_transactions operating_expenditures
               candidate_master committee_master cand_comm_linkage"""
    return write_tables(tmp_path / "in", **dict.fromkeys(table_names.split(), [{}]))


def test_unknown_party_drops_candidate_but_keeps_committee(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        candidate_master=[
            {"cand_pty_affiliation": code} for code in ("NA", "hbr", "HBR ", None)
        ],
        committee_master=[
            {"cmte_pty_affiliation": "ZZZ", "cmte_dsgn": "X", "org_tp": "C"},
            {"cmte_tp": "?"},
        ],
    )
    assert collect_multiset(
        publish.stg_candidates(spark, tables), "party"
    ) == to_multiset(["Northern 'Almanac' ${env:HOME} \\"])
    publish.stg_committees(spark, tables)
    assert collect_multiset(
        spark.sql("SELECT party, cmte_dsgn, org_tp FROM stg_committees")
    ) == to_multiset([None, "X", "Corporation"])


def test_unknown_amendment_code_is_nulled_only_for_individual_contributions(
    spark, tmp_path
):
    rows = [{"amndt_ind": "X", "zip_code": "021381234"}]
    tables = write_tables(
        tmp_path, individual_contributions=rows, committee_transactions=rows
    )
    assert collect_multiset(
        publish.stg_individual_contributions(spark, tables), "amndt_ind", "zip_code"
    ) == to_multiset([None, "02138"])
    transactions_df = publish.stg_committee_transactions(spark, tables)
    assert collect_multiset(transactions_df, "amndt_ind", "zip_code") == to_multiset(
        ["X", "021381234"]
    )


def test_large_codebooks_fall_back_to_join_with_same_result(spark, rough_tables):
    tables = TableFolder(spark, rough_tables)
    master_df = tables.dataset("committee_master")
    inlined_df = staging.committees(master_df, Codebooks(tables.codebook_entries()))
    joined_df = staging.committees(
        master_df, Codebooks(tables.codebook_entries(), inline_entries=3)
    )
    assert (
        "Join Inner" not in inlined_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert "Join Inner" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_multiset(joined_df) == collect_multiset(inlined_df)


def test_empty_codebooks_produce_no_staged_candidates(spark, tmp_path):
    assert publish.stg_candidates(
        spark, write_tables(tmp_path, candidate_master=[{}], codebooks=[])
    ).isEmpty()


def test_candidate_totals_fan_out_on_shared_committees_and_duplicate_linkages(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path,
        individual_contributions=[
            {},
            {"cmte_id": None},
            {"cmte_id": "C3", "transaction_amt": None},
        ],
        candidate_master=[
            {},
            {"cand_id": "H2", "cand_name": "B"},
            {"cand_id": "H3", "cand_name": None},
        ],
        cand_comm_linkage=[
            {},
            {},
            {"cand_id": "H2"},
            {"cmte_id": None},
            {"cand_id": "H3", "cmte_id": "C3"},
        ],
    )
    totals_df = publish.agg_indiv_contr_by_cand(spark, tables)
    assert collect_multiset(
        totals_df, "cand_name", "total_contributions"
    ) == to_multiset(["ROE, JAN", 200], ["B", 100], [None, None])


def test_joins_fan_out_for_pooled_cycles_but_not_per_cycle(spark, tmp_path):
    cycle_rows = [{"cycle_year": 2022}, {"cycle_year": 2024}]
    tables = write_tables(
        tmp_path,
        individual_contributions=[{}],
        operating_expenditures=[{}],
        **dict.fromkeys(
            ["candidate_master", "committee_master", "cand_comm_linkage"], cycle_rows
        ),
    )
    pooled_models = ModelCatalog.open(spark, tables, [2022, 2024])
    per_cycle_models = ModelCatalog.open(spark, tables, [2022, 2024], per_cycle=True)
    assert collect_multiset(
        pooled_models["agg_indiv_contr_by_cand"], "total_contributions"
    ) == to_multiset([400])
    assert collect_multiset(
        per_cycle_models["agg_indiv_contr_by_cand"], "cycle_year", "total_contributions"
    ) == to_multiset([2024, 100])
    assert (
        pooled_models["agg_oper_exp_by_cand"].count(),
        per_cycle_models["agg_oper_exp_by_cand"].count(),
    ) == (4, 1)
    assert collect_multiset(per_cycle_models["agg_oper_exp_categories"]) == to_multiset(
        [2024, "Other", 100]
    )


def test_rebuilding_one_candidate_mart_cycle_preserves_other_cycles(
    spark, tmp_path, output
):
    cycle_rows = [{"cycle_year": 2022}, {"cycle_year": 2024}]
    dimensions = {"candidate_master": cycle_rows, "cand_comm_linkage": cycle_rows}
    publish.agg_indiv_contr_by_cand_per_cycle(
        spark,
        write_tables(tmp_path / "a", individual_contributions=cycle_rows, **dimensions),
        output=output,
    )
    tables_without_contributions = write_tables(tmp_path / "b", **dimensions)
    mart_df = publish.agg_indiv_contr_by_cand_per_cycle(
        spark, tables_without_contributions, cycles=[2024], output=output
    )
    assert collect_multiset(
        mart_df, "cycle_year", "total_contributions"
    ) == to_multiset([2022, 100])
    assert publish.agg_indiv_contr_by_cand_per_cycle(
        spark, tables_without_contributions, output=output
    ).isEmpty()


def test_committee_contributions_exclude_terminations_and_null_amendment_codes(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path,
        committee_contributions=[
            {"amndt_ind": code} for code in ("N", "T", "Termination", "X", None)
        ],
        candidate_master=[{}],
        committee_master=[{}],
    )
    assert collect_multiset(
        publish.fct_committee_contributions(spark, tables), "amndt_ind"
    ) == to_multiset(["New"], ["X"])


def test_selected_model_is_built_with_upstream_dependencies(spark, one_of_each, output):
    report_df = build.warehouse_daily_build(
        spark, one_of_each, model_names=["agg_oper_exp_categories"], output=output
    )
    assert collect_multiset(report_df) == to_multiset(
        ["stg_committees", "view", 1, None],
        ["stg_operating_expenditures", "view", 1, 100],
        ["agg_oper_exp_by_comm", "table", 1, 100],
        ["agg_oper_exp_categories", "table", 1, 100],
    )
    warehouse = Warehouse(spark, output)
    assert (
        warehouse.read("quality/source_checks").count(),
        warehouse.read("quality/mart_checks").count(),
    ) == (44, 2)
    with pytest.raises(ValueError, match="Unknown models"):
        build.resolve_dependencies(["agg_nothing"])


def test_build_retries_once_resumes_after_failure_and_rebuilds_after_success(
    spark, one_of_each, output, monkeypatch
):
    attempts = []
    remaining_failures = {"agg_oper_exp_by_comm": 1, "agg_oper_exp_categories": 2}

    def flaky_publish_mart(models, name, warehouse):
        attempts.append(name)
        if remaining_failures[name]:
            remaining_failures[name] -= 1
            raise OSError("storage is away")
        return publish.publish_mart(models, name, warehouse)

    def run_build():
        attempts.clear()
        return build.warehouse_daily_build(
            spark,
            one_of_each,
            model_names=["agg_oper_exp_categories"],
            run_date=date(2024, 9, 1),
            output=output,
        )

    monkeypatch.setattr(build, "publish_mart", flaky_publish_mart)
    with pytest.raises(OSError):
        run_build()
    assert attempts == ["agg_oper_exp_by_comm"] * 2 + ["agg_oper_exp_categories"] * 2
    assert not Path(output, "marts/agg_oper_exp_categories").exists()
    resumed_report = collect_multiset(run_build())
    assert attempts == ["agg_oper_exp_categories"]
    assert collect_multiset(run_build()) == resumed_report
    assert attempts == ["agg_oper_exp_by_comm", "agg_oper_exp_categories"]
