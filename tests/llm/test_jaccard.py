from __future__ import annotations

import itertools

import pyarrow as pa
import pytest

from tests.brute_force import find_connected_components
from tests.llm.support import (
    replace_random_words,
    create_df,
    collect_by_doc_id,
    random_text,
    read_rows,
)
from tests.support import collect_multiset
from warchest.llm import jaccard, queries
from warchest.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from warchest.llm.ngrams import LSHBanding


def brute_force_jaccard(texts, n=5, threshold=0.8):
    """Return each text's cluster ID and link count by comparing all pairs."""
    tokenized = [(text or "").lower().encode().split() for text in texts]
    ngrams = [
        {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}
        for words in tokenized
    ]
    edges = [(i, i) for i in range(len(texts))]
    link_counts = [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        small, large = sorted([len(ngrams[a]), len(ngrams[b])])
        if (
            small / large >= threshold
            and (common := len(ngrams[a] & ngrams[b])) / (small + large - common)
            >= threshold
        ):
            edges.append((a, b))
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
    cluster_ids = {
        i: min(component)
        for component in find_connected_components(edges)
        for i in component
    }
    return [(cluster_ids[i], count) for i, count in enumerate(link_counts)]


def make_near_duplicate_texts():
    words = random_text(400, "chain").split()
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        replace_random_words(random_text(150, "crowd"), 1 + seed % 3, seed)
        for seed in range(60)
    ]
    texts += [
        f"{random_text(30, 'banner')} {random_text(seed % 12 + 1, seed)}"
        for seed in range(40)
    ]
    texts += [texts[50]] * 20 + [
        texts[3].upper().replace(" ", " \n"),
        None,
        "",
        " ",
        "a b",
        "A  b",
        "a b c",
    ]
    # Sharing four of five n-grams puts the similarity exactly at the threshold.
    return [*texts, "q r s t u v w x", "q r s t u v w x y", "q r s t u v w z"]


@pytest.mark.parametrize("block_texts", [1024, 7])
def test_clusters_and_link_counts_match_brute_force(spark, monkeypatch, block_texts):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", block_texts)
    texts = make_near_duplicate_texts()
    expected = brute_force_jaccard(texts)
    assert (
        collect_by_doc_id(jaccard_join(create_df(spark, texts)), "class_id", "n_links")
        == expected
    )
    assert [link_count for _, link_count in expected[-3:]] == [1, 1, 0]


def test_keeps_one_row_per_cluster_with_custom_config(spark):
    texts = make_near_duplicate_texts()
    rows = [{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    deduped_df = drop_near_duplicates(
        create_df(spark, rows + rows[:70]), SimilarityConfig(n=3, threshold=0.6)
    )
    assert collect_by_doc_id(deduped_df, "doc_id") == sorted(
        {cluster_id for cluster_id, _ in brute_force_jaccard(texts, 3, 0.6)}
    )


def test_sample_corpus_matches_brute_force(spark, sample_tables):
    expected = brute_force_jaccard([row["text"] for row in read_rows(sample_tables)])
    assert (
        collect_by_doc_id(
            queries.minhash_jaccard_join(spark, sample_tables), "class_id", "n_links"
        )
        == expected
    )


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    # With one text per block, comparing these texts pairwise would produce 200 million block pairs.
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 1)
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{random_text(120, 'flood')} ', id) AS text"
    )
    assert collect_multiset(jaccard_join(docs), "class_id", "n_links") == {
        (0, 19_999): 20_000
    }


def test_distinguishes_long_texts_with_shared_prefix(spark):
    prefix = random_text(150_000, "start")
    texts = [
        f"{prefix} {random_text(60_000, 1)}",
        f"{prefix} {random_text(60_000, 2)}",
        f"{prefix} {random_text(59_000, 2)}",
    ]
    assert collect_by_doc_id(
        jaccard_join(create_df(spark, texts)), "class_id", "n_links"
    ) == [(0, 0), (1, 1), (1, 1)]


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = LSHBanding.for_recall(0.8, 0.9999, 192)
    assert (banding.bands, banding.rows) == (31, 6)
    assert (
        banding.recall(0.8)
        >= 0.9999
        > max(LSHBanding(30, 6).recall(0.8), LSHBanding(192 // 7, 7).recall(0.8))
    )
    with pytest.raises(ValueError, match="at least 88 hashes"):
        LSHBanding.for_recall(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    word_lists = [[f"{seed}-{i}" for i in range(100)] for seed in range(2000)]
    text_arrays = [
        pa.array([" ".join(words[span]) for words in word_lists])
        for span in (slice(90), slice(10, 100))
    ]
    left, right = (
        LSHBanding(31, 6).band_hashes(texts, 1).flatten().to_numpy()
        for texts in text_arrays
    )
    assert (left == right).mean() == pytest.approx(0.8**6, abs=0.01)
    assert (left == right).reshape(-1, 31).any(axis=1).mean() >= 0.999
