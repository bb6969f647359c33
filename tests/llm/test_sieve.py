from __future__ import annotations

import pytest

from warchest.llm import sieve


@pytest.mark.parametrize(("words", "most_others"), [(1, 19_800), (256, 100)])
def test_bloom_prefilter_keeps_matches_once_and_bounds_false_positives(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    df = spark.range(20_000).selectExpr("id", "string(id DIV 2) AS term")
    candidate_ids = sorted(
        row_id
        for row_id, _ in sieve.bloom_prefilter(
            df, df.filter("id < 200"), ["term"]
        ).collect()
    )
    assert candidate_ids[:200] == list(range(200))
    assert len(set(candidate_ids)) == len(candidate_ids) <= 200 + most_others
