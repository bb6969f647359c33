"""Data skew tests: a third of the rows are identical, but no single shuffle task may receive all of them."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import random_text, write_corpus
from tests.support import collect_multiset, settings
from warchest.llm import crowds
from warchest.llm.jaccard import drop_near_duplicates, jaccard_join
from warchest.llm.language import count_grams
from warchest.llm.queries import read_table
from warchest.llm.sharding import pack_shards

COPIES = 3000
HOT_KEY_DOC = {"doc_id": None, "text": random_text(30, "crowd", "bb"), "lang": "bb"}
UNIQUE_DOCS = [
    {"text": random_text(30, seed), "lang": "aa"} for seed in range(2 * COPIES)
]
# Also include the hot key's text with an ID, a near duplicate of it, and a second hot key of all-null rows.
ROWS = [
    *UNIQUE_DOCS,
    HOT_KEY_DOC | {"doc_id": -1},
    {"doc_id": 9999, "text": f"{HOT_KEY_DOC['text']} end"},
    *[HOT_KEY_DOC] * COPIES,
]
ROWS += [{"doc_id": None}] * 400
PASSTHROUGH_COLUMNS = [
    "key",
    "copies",
    "bytes",
    "lane",
    "width",
    "number",
    "a.b",
    "x`y",
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    df = read_table(
        spark,
        write_corpus(tmp_path_factory.mktemp("crowd"), documents=ROWS),
        "documents",
    )
    return df.withColumns(dict.fromkeys(PASSTHROUGH_COLUMNS, lit("foreign")))


@pytest.fixture(autouse=True)
def small_crowds(monkeypatch):
    monkeypatch.setattr(crowds, "CROWD_BYTES", 20_000)


@contextmanager
def no_task_receives_the_crowd(spark):
    """Limit broadcasts to simulate a large table, and assert each task reads fewer than ``COPIES`` shuffle records."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "2k",
        "spark.sql.adaptive.enabled": "false",
    }
    prior_jobs = set(tracker.getJobIdsForGroup())
    with settings(spark, large_table_conf | {"spark.sql.shuffle.partitions": "16"}):
        yield
    jvm_context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in set(tracker.getJobIdsForGroup()) - prior_jobs
        for stage in tracker.getJobInfo(job).stageIds
    }
    records_read = []
    for tasks in (
        jvm_context.statusStore().taskList(stage, 0, 100) for stage in stages
    ):
        task_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        records_read += [
            m.get().shuffleReadMetrics().recordsRead()
            for m in task_metrics
            if m.isDefined()
        ]
    assert 0 < max(records_read) < COPIES


def test_skew_handling_preserves_slot_assignments(spark, docs, monkeypatch):
    with no_task_receives_the_crowd(spark):
        packed_df = pack_shards(docs, shards=4)
        actual = collect_multiset(packed_df)
    monkeypatch.undo()
    baseline_df = pack_shards(docs, shards=4)
    assert (
        packed_df.dtypes == baseline_df.dtypes
        and actual == collect_multiset(baseline_df)
        and len(actual) == len(ROWS)
    )


def test_count_grams_counts_hot_key_duplicates_once(spark, docs):
    with no_task_receives_the_crowd(spark):
        actual = collect_multiset(count_grams(docs.filter("doc_id IS NULL")))
    assert actual == collect_multiset(
        count_grams(docs.filter("doc_id IS NULL").distinct())
    )


def test_deduplication_keeps_one_row_per_hot_key(spark, docs):
    docs = docs.filter("doc_id IS NULL OR doc_id NOT BETWEEN 200 AND 9000")
    with no_task_receives_the_crowd(spark):
        deduped_df = drop_near_duplicates(docs)
        rows = deduped_df.collect()
    assert deduped_df.dtypes == docs.dtypes and {
        value for row in rows for value in row[4:]
    } == {"foreign"}
    assert Counter(row.doc_id for row in rows) == Counter([None, *range(-1, 200)])


def test_link_counts_include_every_hot_key_row(docs):
    actual = collect_multiset(
        jaccard_join(docs).filter("n_links > 0"), "doc_id", "class_id", "n_links"
    )
    assert actual == {
        (None, -1, COPIES + 1): COPIES,
        (-1, -1, COPIES + 1): 1,
        (9999, -1, COPIES + 1): 1,
        (None, None, 399): 400,
    }
