from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_result,
    make_line,
    collect_multiset,
    settings,
    stages_run,
    write_tables,
)
from warchest.datasets import DATASETS
from warchest.plans import models_sql
from warchest.plans.models import ModelCatalog
from warchest.sources.inputs import TableFolder
from warchest.sources.warehouse import Warehouse
from warchest.streaming import records, records_sql, running_totals, totals, totals_sql
from warchest.streaming.replay import replay, start, read_parquet_stream

CONTRIBUTIONS = "individual_contributions"

STREAM_SQL = {
    records.stream_line_ingest: records_sql.LINE_OUTCOMES,
    records.stream_dedup_contributions: records_sql.DISTINCT_CONTRIBUTIONS,
    totals.stream_state_totals: totals_sql.STATE_TOTALS_PER_CYCLE,
    totals.stream_candidate_totals: models_sql.CANDIDATE_TOTALS,
    totals.stream_weekly_outside_spending: totals_sql.OUTSIDE_SPENDING_BY_WEEK,
}


def list_commits(output):
    return sorted(Path(output).glob("streams/*/checkpoint/commits/[0-9]*"))


def convert_table_to_folder(data_dir, name):
    """Convert a single-file table to a directory containing that file, so more files can be appended."""
    table_path = Path(data_dir, f"{name}.parquet")
    file = table_path.rename(table_path.with_name("0.parquet"))
    table_path.mkdir()
    file.rename(table_path / file.name)
    return table_path


@pytest.mark.parametrize("job", STREAM_SQL)
def test_stream_matches_reference_sql_after_multiple_batches(
    spark, rough_tables, output, job
):
    assert_matches_sql(
        collect_result(job(spark, rough_tables, output=output)),
        STREAM_SQL[job],
        rough_tables,
    )
    assert len(list_commits(output)) == 3


@pytest.mark.parametrize("job", STREAM_SQL)
def test_reprocessing_uncommitted_batch_is_idempotent(spark, tmp_path, output, job):
    raw_lines = [
        make_line(CONTRIBUTIONS, transaction_amt=5),
        make_line(CONTRIBUTIONS, state="CAL"),
        b" ",
    ] * 4
    data_dir = write_tables(
        tmp_path / "in",
        bulk_lines=[{"dataset": CONTRIBUTIONS, "raw_line": raw} for raw in raw_lines],
        individual_contributions=[{"sub_id": i // 2} for i in range(12)],
        committee_contributions=[
            {"transaction_tp": "24E", "transaction_dt": date(2024, 1, 1)}
        ]
        * 12,
        candidate_master=[{}, {"cand_name": None}],
        cand_comm_linkage=[{}],
    )
    options = {"datasets": [CONTRIBUTIONS]} if job is records.stream_line_ingest else {}
    job(spark, data_dir, deliveries=2, output=output, **options)
    last_commit = list_commits(output)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    assert_matches_sql(
        collect_result(job(spark, data_dir, output=output, **options)),
        STREAM_SQL[job],
        data_dir,
    )
    assert len(list_commits(output)) == 2


def test_late_filing_updates_weekly_total_despite_far_future_event(
    spark, tmp_path, output
):
    def make_expenditure(code, day, amount):
        return {
            "transaction_tp": code,
            "transaction_dt": day,
            "transaction_amt": amount,
        }

    initial_rows = [
        make_expenditure("24E", date(2024, 1, 7), 5),
        make_expenditure("24F", date(2032, 1, 5), None),
    ]
    data_dir = write_tables(tmp_path / "a", committee_contributions=initial_rows)
    source_dir = convert_table_to_folder(data_dir, "committee_contributions")
    totals.stream_weekly_outside_spending(spark, data_dir, deliveries=1, output=output)
    late_dir = write_tables(
        tmp_path / "b",
        committee_contributions=[make_expenditure("24A", date(2024, 1, 1), 7)],
    )
    shutil.copy(f"{late_dir}/committee_contributions.parquet", source_dir)
    weekly_df = totals.stream_weekly_outside_spending(spark, data_dir, output=output)
    assert collect_multiset(weekly_df) == to_multiset(
        ["H1", date(2024, 1, 1), 2, 5, 7], ["H1", date(2032, 1, 5), 1, 0, 0]
    )


def test_multi_file_table_is_streamed_without_copying_data(spark, tmp_path, output):
    source = TableFolder(
        spark, write_tables(tmp_path / "one", individual_contributions=[{}] * 20)
    )
    data_dir = str(tmp_path / "many")
    source.codebook_entries().write.parquet(f"{data_dir}/codebooks.parquet")
    for total_rows in (20, 40):
        writer = (
            source.dataset(CONTRIBUTIONS)
            .write.option("maxRecordsPerFile", 1)
            .partitionBy("cycle_year")
        )
        writer.parquet(f"{data_dir}/{CONTRIBUTIONS}.parquet", mode="append")
        totals_df = totals.stream_state_totals(
            spark, data_dir, deliveries=2, output=output
        )
        assert collect_multiset(totals_df) == to_multiset(
            [2024, "CA", total_rows, total_rows * 100]
        )
    assert len(list_commits(output)) == 4
    assert all(
        "state" not in pq.read_schema(file).names
        for file in Path(output, "streams").rglob("*.parquet")
    )


@pytest.mark.parametrize("files", [1, 16, 17])
def test_stream_ingests_new_files_and_rejects_rewritten_source(
    spark, tmp_path, output, files
):
    data_dir = write_tables(tmp_path / "in", individual_contributions=[{}])
    source_dir = convert_table_to_folder(data_dir, CONTRIBUTIONS)
    for file_count in (files, files + 5):
        for i in range(len(list(source_dir.iterdir())), file_count):
            shutil.copy(source_dir / "0.parquet", source_dir / f"{i} [50%].parquet")
        totals_df = totals.stream_state_totals(
            spark, data_dir, deliveries=2, output=output
        )
        assert collect_multiset(totals_df, "row_count") == to_multiset([file_count])
    (source_dir / "0.parquet").rename(source_dir / "rewritten.parquet")
    with pytest.raises(ValueError, match="0.parquet was changed or removed"):
        totals.stream_state_totals(spark, data_dir, output=output)
    assert collect_multiset(
        totals.live_state_totals(Warehouse(spark, output)).read(), "row_count"
    ) == to_multiset([files + 5])


def test_interrupted_replay_resumes_with_remaining_batches(spark, tmp_path, output):
    tables = TableFolder(
        spark,
        write_tables(
            tmp_path, individual_contributions=[{"sub_id": n} for n in range(7)]
        ),
    )
    ids_by_batch, failing_batch_ids = {}, {1}

    def sink(batch_df, batch_id):
        if batch_id in failing_batch_ids:
            failing_batch_ids.clear()
            raise OSError("storage is away")
        ids_by_batch[batch_id] = [row.sub_id for row in batch_df.collect()]

    replay_args = (
        tables.location(CONTRIBUTIONS),
        "sub_id BIGINT",
        sink,
        Warehouse(spark, output),
        "ids",
    )
    with pytest.raises(Exception, match="storage is away"):
        replay(*replay_args)
    replay(*replay_args)
    assert ids_by_batch == {0: [0, 3, 6], 1: [1, 4], 2: [2, 5]}


def test_running_totals_write_deltas_and_periodic_snapshots(spark, output, monkeypatch):
    monkeypatch.setattr(running_totals, "EPOCH_BATCHES", 3)
    table = running_totals.RunningTotals(
        Warehouse(spark, output), "sums", "key BIGINT", "amount BIGINT"
    )
    for batch_id, num_keys in [
        (0, 100_000),
        (1, 40),
        (1, 40),
        (2, 0),
        (3, 40),
        (3, 40),
        (4, 2),
    ]:
        table.add(
            spark.range(num_keys).selectExpr(
                "nullif(id, 0) AS key", "if(id = 1, NULL, 1L) AS amount"
            ),
            batch_id,
        )
    batch_counts_df = spark.read.parquet(f"{output}/sums").groupBy("batch_id").count()
    assert dict(batch_counts_df.collect()) == {0: 100_000, 1: 40, 3: 100_000, 4: 2}
    assert dict(table.read().groupBy("amount").count().collect()) == {
        4: 1,
        None: 1,
        3: 38,
        1: 99_960,
    }


def test_running_stream_publishes_after_each_new_file(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path / "in",
        individual_contributions=[{}],
        candidate_master=[{}],
        cand_comm_linkage=[{}],
    )
    models = ModelCatalog.open(spark, data_dir, [2024])
    warehouse = Warehouse(spark, output)
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    stream_df = read_parquet_stream(
        spark, str(landing_dir), models.tables.dataset(CONTRIBUTIONS).schema
    )
    query = start(
        stream_df,
        totals.candidate_totals(models, warehouse),
        warehouse,
        "candidate_totals",
    )
    try:
        for file_count in (1, 2):
            (landing_dir / f"{file_count}.parquet").hardlink_to(
                f"{data_dir}/{CONTRIBUTIONS}.parquet"
            )
            # Wait twice: the first call can return based on a listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_multiset(
                totals.live_candidate_totals(warehouse).read(), "total_contributions"
            ) == to_multiset([100 * file_count])
    finally:
        query.stop()


def make_contributions(spark, folder, sub_ids):
    data_dir = write_tables(
        folder, individual_contributions=[{"sub_id": sub_id} for sub_id in sub_ids]
    )
    return TableFolder(spark, data_dir).dataset(CONTRIBUTIONS)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_batch_is_read_once_and_deduplicated_before_shuffle(
    spark, tmp_path, output, broadcast_limit
):
    sink = records.make_distinct_contributions_sink(Warehouse(spark, output))
    sink(make_contributions(spark, tmp_path / "a", range(300)), 0)
    batch_df = make_contributions(
        spark, tmp_path / "b", [*range(200, 700), *[699] * 1000]
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ), stages_run(spark) as stages:
        sink(batch_df, 1)
    read_and_shuffled = sorted(
        (stage.rows_read, stage.rows_shuffled) for stage in stages
    )
    assert read_and_shuffled == [(0, 0), (0, 500), (300, 300), (1500, 500)]
    assert collect_multiset(
        spark.read.parquet(f"{output}/live/distinct_contributions"), "sub_id"
    ) == to_multiset(*zip(range(700)))


def test_deduplicating_small_batch_does_not_shuffle_large_history(
    spark, tmp_path, output
):
    sink = records.make_distinct_contributions_sink(Warehouse(spark, output))
    sink(make_contributions(spark, tmp_path / "a", range(20_000)), 0)
    batch_df = make_contributions(spark, tmp_path / "b", [5, -1, -1])
    with stages_run(spark) as stages:
        sink(batch_df, 1)
    assert sum(stage.rows_shuffled for stage in stages) < 100
    stored_df = spark.read.parquet(f"{output}/live/distinct_contributions")
    assert collect_multiset(stored_df.filter("batch_id = 1"), "sub_id") == to_multiset(
        [-1]
    )


def test_deduplication_uses_null_safe_equality_on_all_columns(spark, tmp_path, output):
    # Synthetic contributions.
    null_row = dict.fromkeys(
        "cmte_id amndt_ind rpt_tp state transaction_amt transaction_tp name zip_code".split()
    )
    variants = [
        {},
        {"employer": ""},
        {"employer": "X"},
        {"employer": "x"},
        {"occupation": "X"},
        {"cycle_year": 2022},
    ]
    contributions = [null_row, *({"sub_id": 1, **overrides} for overrides in variants)]
    sink = records.make_distinct_contributions_sink(Warehouse(spark, output))
    for batch_id, rows in enumerate(
        [[], contributions[:3] * 2, [], contributions * 2, contributions]
    ):
        batch_df = TableFolder(
            spark, write_tables(tmp_path / str(batch_id), individual_contributions=rows)
        ).dataset(CONTRIBUTIONS)
        sink(batch_df, batch_id)
    stored_df = spark.read.parquet(f"{output}/live/distinct_contributions")
    assert collect_multiset(stored_df, *batch_df.columns) == collect_multiset(batch_df)
    assert dict(stored_df.groupBy("batch_id").count().collect()) == {1: 3, 3: 4}


def test_raw_line_batch_is_profiled_in_one_pass(spark, tmp_path, output):
    raw_lines = [
        {"dataset": CONTRIBUTIONS, "raw_line": raw}
        for raw in (make_line(CONTRIBUTIONS), b" ")
    ]
    batch_df = TableFolder(
        spark, write_tables(tmp_path / "in", bulk_lines=raw_lines)
    ).lines()
    sink = records.make_typed_records_sink(
        list(DATASETS.values()), Warehouse(spark, output)
    )
    with stages_run(spark) as stages:
        sink(batch_df, 0)
    # One stage caches the batch, one profiles it, and one parses its only dataset.
    assert sum(stage.rows_read > 0 for stage in stages) == 3


def test_ingest_counts_line_outcomes_for_edge_case_downloads(spark, tmp_path, output):
    # All lines are synthetic, including the corrupted one. Epoch day 3,000,000 is in the year 10183.
    run_date = date(2024, 8, 1)
    far_future_day = 3_000_000
    valid_line = make_line(CONTRIBUTIONS, transaction_amt=5)
    downloads = {
        (CONTRIBUTIONS, 2024, run_date): [
            valid_line,
            valid_line,
            make_line(CONTRIBUTIONS, state="CAL", transaction_amt=7),
        ],
        (CONTRIBUTIONS, 2022, run_date): [b"", b" '\xff\r", b""],
        (CONTRIBUTIONS, None, None): [valid_line, b" ", None],
        (CONTRIBUTIONS, 2020, far_future_day): [b" "],
        (CONTRIBUTIONS, 2018, run_date): [None],
        ("unknown", 2024, run_date): [valid_line, b" "],
        (None, 2024, run_date): [valid_line, b" "],
    }
    columns = ["dataset", "cycle_year", "run_date", "raw_line"]
    lines = [
        dict(zip(columns, [*key, raw]), line_id=1)
        for key, raw_lines in downloads.items()
        for raw in raw_lines
    ]
    data_dir = write_tables(tmp_path / "in", bulk_lines=lines)
    outcomes_df = records.stream_line_ingest(
        spark, data_dir, datasets=[CONTRIBUTIONS], deliveries=2, output=output
    )
    assert collect_multiset(
        outcomes_df.withColumn("run_date", outcomes_df.run_date.cast("string"))
    ) == to_multiset(
        [CONTRIBUTIONS, 2024, "2024-08-01", 2, 1, 0, 10],
        [CONTRIBUTIONS, 2022, "2024-08-01", 0, 0, 3, None],
        [CONTRIBUTIONS, None, None, 1, 0, 1, 5],
        [CONTRIBUTIONS, 2020, "+10183-09-21", 0, 0, 1, None],
    )
