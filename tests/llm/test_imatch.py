from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    replace_random_words,
    create_df,
    collect_by_doc_id,
    random_text,
    read_rows,
)
from tests.support import final_plan
from warchest.llm import imatch, queries
from warchest.llm.imatch import (
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)

BAND = (math.log(4), math.log(40))


def compute_similarities(spark, pairs):
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "doc_id INT, a STRING, b STRING"
    )
    return collect_by_doc_id(
        pairs_df.withColumn("near", fingerprint_similarity(col("a"), col("b"))), "near"
    )


@pytest.fixture(scope="module")
def texts():
    texts = [f"the {random_text(30, seed)} and" for seed in range(70)]
    reordered = ", ".join(reversed(texts[0].upper().split()))
    texts += [
        reordered,
        f"{texts[1]} {texts[1]} typo",
        texts[2].removeprefix("the"),
        f"{texts[3]} {texts[4]}",
    ]
    return [*texts, "the and", "and the", "the and", None, "", "ÉTÉ été"]


def test_fingerprints_match_iff_terms_in_idf_band_match(spark, texts):
    term_sets = [set(re.findall(r"\w+", (text or "").lower())) for text in texts]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    idf_by_term = {
        term: math.log(len(texts) / count)
        for term, count in doc_freqs.items()
        if 2 <= count <= 20
    }
    docs = create_df(spark, texts)
    lexicon = build_lexicon(docs, BAND)
    assert sorted(row.idf for row in lexicon.collect()) == pytest.approx(
        sorted(idf_by_term.values())
    )

    result_df = fingerprint_documents(docs, lexicon)
    fingerprints = collect_by_doc_id(result_df, "fingerprint")
    hash_inputs = [
        terms & idf_by_term.keys() or text or ""
        for terms, text in zip(term_sets, texts)
    ]
    for a, b in itertools.combinations(range(len(texts)), 2):
        assert (fingerprints[a] == fingerprints[b]) == (
            hash_inputs[a] == hash_inputs[b]
        )
    assert fingerprints[70:73] == fingerprints[:3]
    assert not re.search("Python|Arrow|Exchange", final_plan(result_df))


def test_large_lexicon_falls_back_to_join_with_same_result(spark, texts, monkeypatch):
    docs = create_df(spark, texts)
    lexicon = build_lexicon(docs, BAND)
    expected = collect_by_doc_id(fingerprint_documents(docs, lexicon), "fingerprint")
    monkeypatch.setattr(imatch, "INLINE_TERMS", 5)
    joined_df = fingerprint_documents(docs, lexicon)
    assert (
        "Join" in final_plan(joined_df)
        and collect_by_doc_id(joined_df, "fingerprint") == expected
    )


def test_long_text_with_large_lexicon_runs_in_linear_time(spark):
    words = [f"word{i}" for i in range(400_000)]
    docs = create_df(
        spark, [" ".join(words), " ".join(reversed(words)), *["short"] * 8]
    )
    first, second, *_ = collect_by_doc_id(
        fingerprint_documents(docs, build_lexicon(docs, BAND)), "fingerprint"
    )
    assert first == second and all(first.split(":"))


def test_random_subset_hashes_tolerate_edits_that_change_full_hash(spark):
    originals = [random_text(400, seed) for seed in range(60)]
    docs = create_df(
        spark, originals + [replace_random_words(text, 6, text) for text in originals]
    )
    fingerprints = collect_by_doc_id(
        fingerprint_documents(docs, build_lexicon(docs, BAND)), "fingerprint"
    )
    similarities = compute_similarities(
        spark, zip(fingerprints[:60], fingerprints[60:])
    )
    assert min(similarities) >= 0.4 and sum(value < 1 for value in similarities) > 50
    assert (
        max(compute_similarities(spark, itertools.pairwise(fingerprints[:60]))) <= 0.1
    )


def test_sample_corpus_duplicates_share_fingerprints_with_few_collisions(
    spark, sample_tables
):
    texts = [row["text"] for row in read_rows(sample_tables)]
    fingerprints = collect_by_doc_id(
        queries.document_fingerprints(spark, sample_tables), "fingerprint"
    )
    assert (
        len(set(zip(texts, fingerprints)))
        == len(set(texts))
        <= 1.02 * len(set(fingerprints))
    )


def test_similarity_does_not_count_empty_hashes_as_matches(spark):
    pairs = [("A:B::", "A:B::"), ("A:B::C", "D:B::"), ("A:::", "B:::"), (None, "A:::")]
    assert compute_similarities(spark, pairs) == [1, pytest.approx(1 / 3), 0, None]
