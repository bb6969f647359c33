from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_df,
    collect_by_doc_id,
    random_text,
    read_rows,
    write_corpus,
)
from tests.support import collect_multiset
from warchest.llm import ppm, queries
from warchest.llm.language import (
    LanguageModel,
    count_grams,
    identify_languages,
    filter_by_language_score,
)
from warchest.llm.ppm import ContextTree, text_code_lengths, iter_text_grams

TRAINING = ["abracadabra", "cadabra é abra", "a", ""]


def reference_ppm_bits(text, training_texts, order):
    """Return the code length of ``text`` in bits under standard PPM with escape method C and exclusion."""

    def get_context_byte_pairs(text):
        padded = b"\xff" * order + text.encode()
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def build_context_tree(texts, order):
    ngrams = np.concatenate(
        [batch for batch, _ in iter_text_grams(pa.array(texts), order)]
    )
    return ContextTree(*np.unique(ngrams, return_counts=True), order)


@pytest.mark.parametrize("order", [0, 1, 4, 6])
def test_code_lengths_match_reference_ppm(monkeypatch, order):
    monkeypatch.setattr(ppm, "SLICE_BYTES", 7)
    texts = ["abracadabra", "", "b", "arbadacarba zé 😀", "", "abrab", "a\0"]
    actual = text_code_lengths(
        pa.array(["skipped", *texts])[1:], [build_context_tree(TRAINING, order)], order
    )[:, 0]
    assert actual == pytest.approx(
        [reference_ppm_bits(text, TRAINING, order) for text in texts], abs=1e-5
    )


@pytest.mark.parametrize("context", [b"abr", b"zzr", b"zzz", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(context):
    ngrams = np.arange(256) << 24 | int.from_bytes(context, "little")
    assert np.exp2(
        -build_context_tree(TRAINING, 3).code_lengths(ngrams)
    ).sum() == pytest.approx(1)


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample_tables, tmp_path
):
    rows = read_rows(sample_tables)
    held_out_mask = [zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 for row in rows]
    actual = collect_by_doc_id(
        queries.ppm_languages(spark, sample_tables), "held_out", "lang_pred", "score"
    )
    assert [held_out for held_out, _, _ in actual] == held_out_mask and all(
        0 <= score <= 1 for _, _, score in actual
    )
    assert (
        np.mean(
            [
                row["lang"] == lang
                for row, (held_out, lang, _) in zip(rows, actual)
                if held_out
            ]
        )
        >= 0.97
    )

    masked = [
        row | {"source": "?"} | ({"lang": "zz"} if held_out else {})
        for row, held_out in zip(rows, held_out_mask)
    ]
    masked_result_df = queries.ppm_languages(
        spark, write_corpus(tmp_path, documents=masked)
    )
    assert (
        collect_by_doc_id(masked_result_df, "held_out", "lang_pred", "score") == actual
    )


def test_texts_without_letters_or_in_unknown_scripts_are_rejected(spark):
    labelled = [
        {"text": random_text(300, seed, lang), "lang": lang}
        for seed in range(5)
        for lang in ("aa", "bb")
    ]
    model = LanguageModel(
        count_grams(
            create_df(spark, [*labelled, {"text": "unlabelled"}, {"lang": "cc"}])
        )
    )
    mostly_bb = f"{random_text(20_000, 9)} {random_text(200_000, 9, 'bb')}"
    docs = create_df(
        spark,
        [
            random_text(8, 9),
            mostly_bb,
            "Привет, как дела у тебя",
            None,
            "",
            "12 + 3 😀",
        ],
    )
    actual = collect_by_doc_id(identify_languages(docs, model), "lang_pred", "score")
    assert (
        actual[:2] == [("aa", pytest.approx(1)), ("bb", 1)]
        and actual[3:] == [("und", 0)] * 3
    )
    assert actual[2][0] in model.languages == ["aa", "bb"] and actual[2][1] < 0.01
    assert collect_by_doc_id(filter_by_language_score(docs, model), "doc_id") == [0, 1]

    empty_model = LanguageModel(count_grams(docs))
    assert collect_multiset(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == {("und", 0): 6}
    assert collect_by_doc_id(filter_by_language_score(docs, empty_model), "doc_id") == [
        0,
        1,
        2,
    ]


def test_language_ties_are_broken_alphabetically(spark):
    docs = create_df(
        spark, [{"text": random_text(50, 1), "lang": lang} for lang in ("yy", "xx")]
    )
    result_df = identify_languages(docs, LanguageModel(count_grams(docs)))
    assert collect_multiset(result_df, "lang_pred", "score") == {("xx", 0.5): 2}


def test_training_sample_is_bounded_and_covers_every_language(spark):
    rows = [{"text": "x" * 100, "lang": "common"}] * 500 + [
        {"text": "y" * 50_000, "lang": "rare"}
    ] * 2
    counts = count_grams(create_df(spark, rows), sample_bytes=4000)
    assert dict(counts.groupBy("lang").sum("count").collect()) == {
        "common": 2000,
        "rare": 50_000,
    }
