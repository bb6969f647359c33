from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.support import replace_random_words, random_text, write_corpus


def test_pipeline_applies_all_stages_in_order(spark, tmp_path):
    # With 48, 24 and 72 clean documents of equal size, weights of 1, 2 and 3 give sampling rates of 0.5, 2 and 1.
    sources = ["a"] * 48 + ["b"] * 24 + ["c"] * 72
    langs = ["aa", "bb"] * 72
    clean_rows = [
        {"text": random_text(200, i, lang), "lang": lang, "source": sources[i]}
        for i, lang in enumerate(langs)
    ]
    benchmark_text = random_text(30, "item")
    rejected_texts = [
        None,
        "12 34 !!",
        "Это совсем другой язык",
        clean_rows[100]["text"],
        replace_random_words(clean_rows[102]["text"], 2, 0),
    ]
    rejected_texts.append(
        f"{random_text(90, 'leak')} {benchmark_text[20:160]} {random_text(90, 'rest')}"
    )
    rows = clean_rows + [{"text": text, "source": "c"} for text in rejected_texts]

    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows, benchmark=[benchmark_text])
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "size",
        "shard",
        "slot",
    ]
    actual = result_df.collect()
    repeats = Counter(row.doc_id for row in actual)
    assert Counter((sources[i], count) for i, count in repeats.items()) == {
        ("a", 1): 24,
        ("b", 2): 24,
        ("c", 1): 72,
    }
    assert len({(row.shard, row.slot) for row in actual}) == len(actual)
    assert (
        len({(row.doc_id, row.shard) for row in actual}) == len(repeats)
        and max(row.shard for row in actual) < 40
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
