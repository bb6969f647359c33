from __future__ import annotations

from pathlib import Path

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
from warchest.llm import queries
from warchest.llm.additive_model import AdditiveModel
from warchest.llm.quality import fit_quality_model, score_quality
from warchest.llm.text_features import FEATURES, extract_text_features


def test_text_features_match_expected_values_regardless_of_batch():
    text = "Go go go 42!\nGo go go 42!\n\n#unquestionables é"
    features = extract_text_features(pa.array(["go", text, "", "é é"]))
    assert dict(zip(FEATURES, features[1])) == pytest.approx(
        {
            "words": 10,
            "word_length": 3.5,
            "short_word_share": 0.9,
            "long_word_share": 0.1,
            "distinct_word_share": 0.5,
        }
        | {
            "top_word_share": 0.4,
            "doubled_word_share": 2 / 9,
            "distinct_bigram_share": 6 / 9,
        }
        | {
            "lines": 3,
            "words_per_line": 10 / 3,
            "distinct_line_share": 2 / 3,
            "closed_line_share": 2 / 3,
        }
        | {
            "upper_case_share": 2 / 46,
            "digit_share": 4 / 46,
            "blank_share": 10 / 46,
            "punctuation_share": 0,
        }
        | {"exclamation_share": 2 / 46, "symbol_share": 1 / 46}
    )
    assert (features[1] == extract_text_features(pa.array([text]))[0]).all()
    assert not features[2].any() and not extract_text_features(pa.array([""])).any()


def test_pairwise_interaction_is_required_to_learn_xor():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def accuracy(model):
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    pairwise = AdditiveModel.fit(features[:4000], labels[:4000], pairs=1)
    assert pairwise.tables[-1].features == (1, 3)
    assert (
        accuracy(pairwise) > 0.95
        and accuracy(AdditiveModel.fit(features[:4000], labels[:4000], pairs=0)) < 0.6
    )
    assert (
        AdditiveModel.from_json(pairwise.to_json()).probabilities(features)
        == pairwise.probabilities(features)
    ).all()


def test_lookup_tables_fit_nonlinear_effect():
    rng = np.random.default_rng(1)
    features = np.column_stack(
        [rng.uniform(-3, 3, 20_000), rng.uniform(size=20_000), np.ones(20_000)]
    )
    true_probs = 1 / (1 + np.exp(-2 * np.sin(2 * features[:, 0])))
    model = AdditiveModel.fit(
        features, (rng.uniform(size=20_000) < true_probs).astype(float), pairs=2
    )
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.04


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    # Smaller scale factors have too few low-quality documents in the holdout set to measure recall.
    corpus = str(Path(sample_tables).with_name("sf0.1"))
    predictions = collect_by_doc_id(
        queries.quality_scores(spark, corpus), "held_out", "score", "predicted"
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in predictions
    )
    labels = read_rows(corpus, "labels")
    for quality in (0, 1):
        class_predictions = [
            predictions[row["doc_id"]] for row in labels if row["quality"] == quality
        ]
        assert (
            np.mean(
                [
                    predicted == quality
                    for held_out, _, predicted in class_predictions
                    if held_out
                ]
            )
            >= 0.97
        )

    flipped_labels = [
        row | {"quality": row["quality"] ^ predictions[row["doc_id"]][0]}
        for row in labels
    ]
    docs = [row | {"lang": None, "source": None} for row in read_rows(corpus)]
    rescored_df = queries.quality_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=flipped_labels)
    )
    assert (
        collect_by_doc_id(rescored_df, "held_out", "score", "predicted") == predictions
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        (
            [
                {"quality": None},
                {"quality": 7},
                {"doc_id": 999, "quality": 1},
                {"doc_id": None, "quality": 0},
            ],
            0.5,
        ),
        ([{"doc_id": 3, "quality": 0}] * 4, 1 / 3),
        ([{"quality": 1}] * 50, 9 / 10),
    ],
)
def test_fewer_than_two_classes_fall_back_to_smoothed_sample_prior(
    spark, labels, score
):
    docs = create_df(spark, [None, "", *(random_text(9, seed) for seed in range(48))])
    model = fit_quality_model(docs, create_df(spark, labels, "labels"), sample_rows=8)
    assert collect_by_doc_id(score_quality(docs, model), "score") == pytest.approx(
        [score] * 50
    )
