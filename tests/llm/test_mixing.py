from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.llm.support import create_df, collect_by_doc_id, read_rows, write_corpus
from tests.support import to_multiset, final_plan, collect_multiset
from warchest.llm import mixing, queries
from warchest.llm.mixing import count_repeats, mix_sources, plan_mix

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def reference_budget_allocation(sizes, weights, budget):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        rate = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            capped := {
                source
                for source in uncapped
                if rate * weights[source] > 3 * sizes[source]
            }
        ):
            return targets | {source: rate * weights[source] for source in uncapped}
        targets, uncapped = (
            targets | {source: 3 * sizes[source] for source in capped},
            uncapped - capped,
        )
    return targets


def test_report_meets_redistributed_targets_within_half_a_document(
    spark, sample_tables, tmp_path
):
    rows = read_rows(sample_tables)
    rows += [
        {"text": "few\x0bwords\xa0here " * 9, "source": source}
        for source in (None, "É", "Z", "tiny")
    ]
    rows += [{"text": None, "source": "silent"}, {"text": "", "source": "src1"}]
    sizes = [len((row["text"] or "").encode().split()) for row in rows]
    totals, max_sizes = Counter(), Counter()
    for row, size in zip(rows, sizes):
        totals[row["source"]] += size
        max_sizes[row["source"]] = max(max_sizes[row["source"]], size)
    sources = sorted(totals, key=lambda source: (source is None, source))
    targets = reference_budget_allocation(
        totals, {source: 1 + i % 3 for i, source in enumerate(sources)}, sum(sizes)
    )

    report = queries.source_mix(spark, write_corpus(tmp_path, documents=rows))
    report_rows = collect_by_doc_id(report, *report.columns[1:])
    sampled_words = Counter()
    for row, size, report_row in zip(rows, sizes, report_rows, strict=True):
        assert report_row[:3] == (
            size,
            totals[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert report_row[3] in (0, size, 2 * size, 3 * size)
        sampled_words[row["source"]] += report_row[3]
    assert all(
        abs(sampled_words[source] - target) <= max_sizes[source] / 2
        for source, target in targets.items()
    )
    assert not re.search("Python|Arrow|Sort", final_plan(report))


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_thresholds_match_hash_sort_and_smaller_mixes_are_subsets(
    spark, monkeypatch, broadcast_rows
):
    # Use few enough buckets that every level has to refine the boundary bucket.
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    docs = create_df(
        spark,
        [
            {"text": "w " * rng.randint(1, 99), "source": rng.choice("aab")}
            for _ in range(1500)
        ],
    )
    budgets = [0, 0.013, 0.5, 1.7, 5]
    plan = plan_mix(
        docs.repartition(3),
        spark.createDataFrame([("a", 1.0), ("b", 2.0)], WEIGHTS_SCHEMA),
        budgets=budgets,
    )
    hashed_df = docs.withColumns(
        {"draw": mixing._sampling_hash(lit(0)), "words": length("text") / 2}
    )

    previous_repeats = [0] * 1500
    for budget in budgets:
        repeats_df = count_repeats(hashed_df, plan, budget)
        rows = collect_by_doc_id(
            repeats_df, "source", "source_size", "target", "draw", "words", "repeats"
        )
        for source, size, target in {row[:3] for row in rows}:
            hash_groups = defaultdict(list)
            for row in sorted(row for row in rows if row[0] == source):
                hash_groups[row[3]].append(row[4:])
            epochs, remaining_words = divmod(target, size)
            for group in hash_groups.values():
                group_words = sum(num_words for num_words, _ in group)
                assert {repeats for _, repeats in group} == {
                    epochs + (remaining_words >= group_words / 2)
                }
                remaining_words -= group_words
        assert all(row[-1] >= previous for row, previous in zip(rows, previous_repeats))
        previous_repeats = [row[-1] for row in rows]
    assert set(previous_repeats) == {3}


def test_mix_includes_only_sources_with_positive_weight(spark):
    docs = create_df(
        spark,
        [{"text": "one two", "source": source} for source in (None, "a", "b", "c")],
    )
    weights = [
        (None, 1.0),
        (None, 2.0),
        ("a", 1.0),
        ("a", None),
        ("b", -1.0),
        ("absent", 9.0),
    ]
    plan = plan_mix(docs, spark.createDataFrame(weights, WEIGHTS_SCHEMA))
    extended_df = docs.union(create_df(spark, [{"text": "new", "source": "unplanned"}]))
    assert collect_multiset(mix_sources(extended_df, plan), "source") == to_multiset(
        [None], [None], [None], ["a"]
    )
    with pytest.raises(ValueError, match="no budget"):
        mix_sources(docs, plan, 0.5)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_distinct_texts_with_null_or_duplicate_ids_meet_targets(
    spark, tmp_path, doc_id
):
    rows = [
        {"doc_id": doc_id, "text": f"text {i}", "source": source}
        for source in "ab"
        for i in range(300)
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    totals_df = (
        queries.source_mix(spark, data_dir).groupBy(F.round("target")).sum("taken")
    )
    assert collect_multiset(totals_df) == to_multiset([400, 400], [800, 800])

    docs = queries.read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, spark.createDataFrame([("a", 1.0), ("b", 2.0)], WEIGHTS_SCHEMA)
    )
    assert collect_multiset(mix_sources(docs, plan), "source") == {
        ("a",): 200,
        ("b",): 400,
    }
