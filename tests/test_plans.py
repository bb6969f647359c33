"""Tests for physical plan and storage layer properties that matter on a cluster."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    to_multiset,
    final_plan,
    make_line,
    collect_multiset,
    settings,
    write_tables,
)
from warchest.analytics import candidates, contributions, donors
from warchest.ingest import changes, downloads
from warchest.plans import dashboards
from warchest.plans.models import ModelCatalog
from warchest.sources.files import IterationMaterializer, ScratchFolder, materialize
from warchest.sources.warehouse import Warehouse

CONTRIBUTIONS = "individual_contributions"
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def find_table_scans(table, plan):
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


def test_candidate_mart_prunes_columns_and_pushes_down_filters(spark, sample_tables):
    (scan,) = find_table_scans(
        CONTRIBUTIONS,
        final_plan(dashboards.top_ten_recipients_of_indiv_contr(spark, sample_tables)),
    )
    read_columns = re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])
    assert read_columns == [
        "cmte_id",
        "rpt_tp",
        "transaction_tp",
        "transaction_amt",
        "cycle_year",
    ]
    assert all(
        predicate in scan
        for predicate in ("EqualTo(cycle_year,2024)", "In(rpt_tp", "In(transaction_tp")
    )


@pytest.mark.parametrize(
    "job",
    [
        dashboards.median_indiv_contr_tot_among_cand,
        changes.latest_amendments,
        donors.excess_contributions,
        contributions.approx_distinct_donors,
        contributions.contribution_rollup,
    ],
)
def test_largest_table_is_scanned_once_without_python_udfs_or_cross_joins(
    spark, sample_tables, job
):
    plan = final_plan(job(spark, sample_tables))
    assert len(find_table_scans(CONTRIBUTIONS, plan)) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "mart", ["agg_indiv_contr_by_cand", "fct_committee_contributions"]
)
def test_marts_do_not_force_broadcast_joins(spark, rough_tables, mart):
    expected = collect_multiset(ModelCatalog.open(spark, rough_tables, [2024])[mart])
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        shuffled_df = ModelCatalog.open(spark, rough_tables, [2024])[mart]
        assert "Broadcast" not in final_plan(shuffled_df)
        assert collect_multiset(shuffled_df) == expected


def test_top_n_per_candidate_applies_limit_before_shuffle(spark, sample_tables):
    plan = final_plan(candidates.top_contributors_per_candidate(spark, sample_tables))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_duplicate_join_keys_multiply_totals_without_row_explosion(spark, tmp_path):
    # A row-level join would produce 27 billion rows.
    table_names = [
        CONTRIBUTIONS,
        "committee_contributions",
        "cand_comm_linkage",
        "candidate_master",
        "committee_master",
    ]
    data_dir = write_tables(tmp_path, **dict.fromkeys(table_names, [{}] * 3000))
    assert collect_multiset(
        dashboards.indiv_contr_by_office(spark, data_dir), "total"
    ) == to_multiset([100 * 3000**3])
    assert collect_multiset(
        dashboards.top_contributors(spark, data_dir), "total"
    ) == to_multiset([100 * 3000**3])


def test_warehouse_models_prune_partitions_by_cycle(spark, tmp_path, output):
    lines = [
        {
            "dataset": CONTRIBUTIONS,
            "cycle_year": cycle,
            "raw_line": make_line(CONTRIBUTIONS, sub_id=cycle),
        }
        for cycle in (2022, 2024)
    ]
    downloads.ingest_individual_contributions(
        spark, write_tables(tmp_path / "in", bulk_lines=lines), output=output
    )
    (scan,) = find_table_scans(
        CONTRIBUTIONS,
        final_plan(ModelCatalog.open(spark, output, [2024])[CONTRIBUTIONS]),
    )
    assert re.search(r"PartitionFilters: \[[^]]*= loaded[^]]*= 2024", scan)


def test_failed_rebuild_leaves_published_table_readable(spark, output):
    warehouse = Warehouse(spark, output)
    warehouse.publish(spark.range(3), "numbers")
    with pytest.raises(Exception, match="disk full"):
        warehouse.publish(
            spark.range(50).selectExpr(
                "if(id = 40, raise_error('disk full'), id) AS id"
            ),
            "numbers",
        )
    assert collect_multiset(warehouse.read("numbers")) == to_multiset([0], [1], [2])


def test_iteration_materializer_keeps_only_latest_state(spark):
    materializer = IterationMaterializer("test")
    first_df = materializer.advance(spark.range(0, 3, 1, 1))
    (file,) = first_df.inputFiles()
    assert collect_multiset(
        materializer.advance(first_df.filter("id > 0"))
    ) == to_multiset([1], [2])
    assert not Path(file.removeprefix("file:")).exists()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1), "test").inputFiles()
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()[5:]
    ) in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchFolder(SimpleNamespace(conf={}, sparkContext=context), "test")
