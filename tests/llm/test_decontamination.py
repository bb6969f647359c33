from __future__ import annotations

import random
import re

import duckdb
import numpy as np
import pytest

from tests.llm.support import (
    create_df,
    collect_by_doc_id,
    random_text,
    read_rows,
    write_corpus,
)
from tests.support import to_multiset, final_plan, collect_multiset
from warchest.llm import queries, queries_sql
from warchest.llm.decontamination import drop_contaminated, find_contamination
from warchest.llm.wu_manber import WuManber


def brute_force_contamination(text, items, window):
    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item in items:
        item_words = tokenize(item["text"])
        n = min(window, len(item_words))
        ngrams = (
            {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
            if item_words
            else set()
        )
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                item_ids.add("" if item["item_id"] is None else str(item["item_id"]))
    return len(words), sorted(hit_positions), sorted(item_ids)


@pytest.mark.parametrize("length", [1, 2, 3, 4, 10])
def test_wu_manber_matches_brute_force_on_small_alphabet(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, 3, 5000).astype(np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    patterns = np.unique(windows[: 2 ** min(length, 9)], axis=0)
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns)}
    expected = [
        (i, pattern_ids[tuple(window)])
        for i, window in enumerate(windows)
        if tuple(window) in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).search(symbols))) == expected


def test_wu_manber_skips_most_positions_in_unrelated_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 5000, (10_000, 10)).astype(np.uint32))
    assert len(matcher.stops(rng.integers(0, 5000, 100_000).astype(np.uint32))) < 3000


@pytest.mark.parametrize(("window", "block_bytes"), [(10, 1 << 20), (4, 400)])
def test_contamination_matches_brute_force(spark, window, block_bytes):
    rng = random.Random(3)
    texts = [random_text(rng.randint(8, 25), seed) for seed in range(8)]
    texts += [
        f"{texts[0]} more",
        "ka lo",
        "Émile",
        "",
        None,
        "?!",
        "la " * 30,
        "snake_case 42",
    ]
    items = [{"item_id": 5 + i, "text": text} for i, text in enumerate(texts)]
    items += [
        items[1],
        {"item_id": 6, "text": "second text of six"},
        {"item_id": None, "text": "nameless item"},
    ]
    prefix = " ".join(texts[2].split()[:3])
    suffix = " ".join(texts[2].split()[3:])
    docs = [
        f"{random_text(9, i)} {text} {random_text(i, i)}"
        for i, text in enumerate(texts)
    ]
    docs += [
        texts[1].upper().replace(" ", ",\n"),
        prefix,
        suffix,
        None,
        "",
        "émile ÉMILE",
        "la " * 50,
        "Snake case-42",
    ]
    docs += [
        f"{texts[4]}. {texts[7]}; a nameless item, second text of six",
        random_text(3000, "long"),
    ]
    options = {"window": window, "block_bytes": block_bytes}
    tables = create_df(spark, docs).coalesce(1), create_df(spark, items, "benchmark")

    expected = [brute_force_contamination(text, items, window) for text in docs]
    assert (
        collect_by_doc_id(
            find_contamination(*tables, **options), "n_words", "hit_words", "item_ids"
        )
        == expected
    )
    clean_ids = [
        i for i, (_, hit_positions, _) in enumerate(expected) if not hit_positions
    ]
    assert (
        collect_by_doc_id(drop_contaminated(*tables, **options), "doc_id") == clean_ids
    )


@pytest.mark.parametrize("items", [[], [None, "..."]])
def test_benchmark_without_words_has_no_matches(spark, items):
    result_df = find_contamination(
        create_df(spark, ["some words"]), create_df(spark, items, "benchmark")
    )
    assert collect_by_doc_id(result_df, "n_words", "hit_words", "item_ids") == [
        (2, [], [])
    ]


def test_report_matches_reference_sql_without_shuffle(spark, sample_tables, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=[*read_rows(sample_tables), None, ""],
        benchmark=[*read_rows(sample_tables, "benchmark"), "Of the, and", None],
    )
    report = queries.benchmark_contamination(spark, data_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(queries_sql.WINDOW_HITS)
        assert (report.columns, collect_multiset(report)) == (
            expected.columns,
            to_multiset(*expected.fetchall()),
        )
    plan = final_plan(report)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
