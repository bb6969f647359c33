from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.brute_force import table_rows
from tests.support import (
    to_multiset,
    duckdb_rows,
    final_plan,
    collect_multiset,
    settings,
    write_tables,
)
from warchest.analytics.donors import get_positive_contributions
from warchest.functions.names import (
    extract_generational_suffix,
    normalize_name,
    parse_name_parts,
)
from warchest.learning import behaviour, categories, matching
from warchest.sources.inputs import TableFolder
from warchest.sources.warehouse import Warehouse

DONOR_METRICS_SQL = """
SELECT name, zip_code[:5], count(*), sum(transaction_amt), count(DISTINCT cmte_id) FROM individual_contributions
WHERE name IS NOT NULL AND zip_code IS NOT NULL AND transaction_amt > 0 AND cycle_year = {} GROUP BY ALL
"""


def test_category_model_beats_baseline_on_held_out_labels_and_reloads(
    spark, rough_tables, output
):
    rows = table_rows(rough_tables, "operating_expenditures")
    label_counts = Counter(
        row["category_desc"]
        for row in rows
        if row["cycle_year"] < 2024 and row["category_desc"]
    )
    predictions_df = categories.expenditure_category_model(
        spark, rough_tables, output=output
    )
    predictions = predictions_df.collect()
    input_cols = predictions_df.columns[:5]
    assert to_multiset(*(row[:5] for row in predictions)) == to_multiset(
        *(map(row.get, input_cols) for row in rows if row["cycle_year"] == 2024)
    )
    assert all(
        row.predicted_category in label_counts and 0 <= row.confidence <= 1
        for row in predictions
    )

    held_out = [row for row in predictions if row.category_desc is not None]
    accuracy = np.mean(
        [row.predicted_category == row.category_desc for row in held_out]
    )
    baseline = np.mean(
        [label_counts.most_common(1)[0][0] == row.category_desc for row in held_out]
    )
    assert accuracy >= baseline + 0.3
    metrics = (
        Warehouse(spark, output).read("models/expenditure_category/metrics").first()
    )
    assert tuple(metrics) == pytest.approx((len(held_out), accuracy, baseline))

    reloaded_model = categories.CategoryModel.load(Warehouse(spark, output))
    assert collect_multiset(
        reloaded_model.predict(predictions_df.select(*input_cols))
    ) == to_multiset(*predictions)


def test_category_model_learns_high_cardinality_labels(spark, tmp_path):
    words = ["".join(letters) for letters in itertools.product("ABCDEFGHIJ", repeat=3)]
    rows = [
        {"cycle_year": cycle, "purpose": word, "category_desc": word}
        for word in words
        for cycle in (2022, 2024)
    ]
    predictions_df = categories.expenditure_category_model(
        spark, write_tables(tmp_path, operating_expenditures=rows)
    )
    assert predictions_df.filter("predicted_category = category_desc").count() == 1000


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_scoring_partition_count_scales_with_input_size(
    spark, tmp_path, output, monkeypatch, broadcast_limit
):
    examples = [("bus fare", "Travel"), ("bus", "Travel"), ("bus ad", "Media")]
    rows = [
        {"purpose": text, "name": None, "transaction_amt": None, "category_desc": label}
        for text, label in examples
    ]
    tables = TableFolder(
        spark, write_tables(tmp_path / "in", operating_expenditures=rows)
    )
    model = categories.CategoryModel.fit(tables.dataset("operating_expenditures")).save(
        Warehouse(spark, output)
    )
    # The input matches three of the four vocabulary tokens: "bus", "ad" and the amount bucket.
    travel_score = 2 / 3 * 2.05 * 0.05 * 2.05 / 5.2**3
    media_score = 1 / 3 * 1.05**3 / 3.2**3

    monkeypatch.setattr(categories, "SCORES_PER_TASK", 20, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for row_count in (110, 220):
            expenditures_df = spark.range(row_count).selectExpr(
                "'bus ad' AS purpose", "string(id) AS name", "NULL AS transaction_amt"
            )
            predictions_df = model.predict(expenditures_df)
            assert set(
                re.findall(
                    r"input#\d+, (\d+)\), REPARTITION_BY_NUM",
                    final_plan(predictions_df),
                )
            ) == {str(row_count // 10)}
            assert [row[3:] for row in predictions_df.collect()] == [
                ("Media", pytest.approx(media_score / (travel_score + media_score)))
            ] * row_count


def test_breadth_feature_uses_exact_distinct_committee_count(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        individual_contributions=[{"cmte_id": f"C{n % 100}"} for n in range(150)],
    )
    assert behaviour.donor_habits(
        get_positive_contributions(TableFolder(spark, tables))
    ).first().breadth == pytest.approx(np.log(100))


def test_return_model_ranks_held_out_donors_without_target_leakage(
    spark, sample_tables, tmp_path, output
):
    predictions = behaviour.donor_return_model(
        spark, sample_tables, output=output
    ).collect()
    donors_2024 = {
        row[:2] for row in duckdb_rows(DONOR_METRICS_SQL.format(2024), sample_tables)[1]
    }
    expected = [
        (*row[:4], row[:2] in donors_2024)
        for row in duckdb_rows(DONOR_METRICS_SQL.format(2022), sample_tables)[1]
    ]
    assert to_multiset(
        *((*row[:4], row.gave_again) for row in predictions)
    ) == to_multiset(*expected)

    positive_scores, negative_scores = (
        [row.probability for row in predictions if row.gave_again == outcome]
        for outcome in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc >= 0.6
    reported_auc = (
        Warehouse(spark, output)
        .read("models/donor_return/metrics")
        .first()
        .area_under_roc
    )
    assert reported_auc == pytest.approx(auc, abs=0.01)

    features_df = behaviour.donor_habits(
        get_positive_contributions(TableFolder(spark, sample_tables)).filter(
            "cycle_year = 2022"
        )
    )
    reloaded_predictions = behaviour.predict_returns(
        PipelineModel.load(f"{output}/models/donor_return/model"), features_df
    ).collect()
    assert {row[:2]: row.probability for row in reloaded_predictions} == pytest.approx(
        {row[:2]: row.probability for row in predictions}
    )

    rows_before_2024 = [
        row
        for row in table_rows(sample_tables, "individual_contributions")
        if row["cycle_year"] < 2024
    ]
    tables_without_2024 = write_tables(
        tmp_path / "in", individual_contributions=rows_before_2024
    )
    predictions_without_2024 = behaviour.donor_return_model(
        spark, tables_without_2024
    ).collect()
    assert {
        row[:2]: row.probability for row in predictions_without_2024
    } == pytest.approx({row[:2]: row.probability for row in predictions})


def test_single_category_is_predicted_despite_missing_features(spark, tmp_path):
    rows = [
        {"cycle_year": 2022, "category_desc": "Rent's due"},
        {"transaction_amt": None, "category_desc": "Unseen"},
    ]
    predictions_df = categories.expenditure_category_model(
        spark, write_tables(tmp_path, operating_expenditures=rows)
    )
    assert collect_multiset(
        predictions_df, "predicted_category", "confidence"
    ) == to_multiset(["Rent's due", 1.0])


def test_return_probability_is_zero_without_positive_labels(spark, tmp_path):
    rows = [
        {"cycle_year": 2020, "name": "A"},
        {"cycle_year": 2022, "name": "B", "cmte_id": None, "zip_code": ""},
    ]
    predictions_df = behaviour.donor_return_model(
        spark, write_tables(tmp_path, individual_contributions=rows)
    )
    assert collect_multiset(predictions_df) == to_multiset(
        ["B", "", 1, 100, 0.0, False]
    )


def test_return_model_raises_without_training_data(spark, tmp_path):
    with pytest.raises(ValueError, match="to learn from"):
        behaviour.donor_return_model(spark, write_tables(tmp_path))


def test_category_model_without_training_labels_predicts_null_and_is_not_saved(
    spark, tmp_path, output
):
    tables = write_tables(
        tmp_path / "in",
        operating_expenditures=[{"cycle_year": 2022}, {"category_desc": "Rent"}],
    )
    predictions_df = categories.expenditure_category_model(spark, tables, output=output)
    assert collect_multiset(
        predictions_df, "category_desc", "predicted_category", "confidence"
    ) == to_multiset(["Rent", None, None])
    assert not Path(output).exists()


def test_segments_explain_most_of_the_variance(spark, rough_tables, output):
    donors = behaviour.donor_segments(spark, rough_tables, output=output).collect()
    assert to_multiset(*(row[:5] for row in donors)) == to_multiset(
        *duckdb_rows(DONOR_METRICS_SQL.format(2024), rough_tables)[1]
    )
    features, segments = np.log1p(
        np.array([row[2:5] for row in donors], float)
    ), np.array([row.segment for row in donors])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (features**2).sum()
    for row in Warehouse(spark, output).read("models/donor_segments/centres").collect():
        assert row.donors == (segments == row.segment).sum()
        assert row.centre == pytest.approx(centroids[row.segment], rel=0.01)


def test_identical_donors_share_one_segment(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        individual_contributions=[{"name": name, "cmte_id": None} for name in "ABC"],
    )
    assert collect_multiset(
        behaviour.donor_segments(spark, tables), "committees", "segment"
    ) == {(0, 0): 3}


def test_parses_names_with_surname_first_or_last(spark):
    # All names are synthetic.
    expected = {
        "Doe,  Ann M. Dr.": (["DOE", "ANN", "M"], None),
        "Mrs. Ann Marie Doe": (["DOE", "ANN", "MARIE"], None),
        "de la Peña Jr., José": (["DELAPENA", "JOSE"], "JR"),
        "O'DOE-DREW,MR AL, III": (["ODOEDREW", "AL"], "III"),
        "DOE, ANN AS TRUSTEE OF THE DOE TRUST": (["DOE", "ANN"], None),
        "ANONYMOUS": (["ANONYMOUS"], None),
        " . ": (None, None),
    }
    names_df = spark.createDataFrame([[name] for name in expected], "name STRING")
    parsed_df = names_df.selectExpr("*", f"{normalize_name('name')} AS w").selectExpr(
        "name", parse_name_parts("w"), extract_generational_suffix("w")
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def make_synthetic_donors(count):
    """Return a mapping of synthetic donor records to ground-truth person IDs. Many people share a name."""
    rng, ground_truth = random.Random(6), {}

    def generate_address():
        city_id = rng.randrange(300)
        return {
            "city": f"TOWN {city_id}",
            "state": "CA",
            "zip_code": f"9{city_id:03}{rng.randrange(3)}",
        }

    def generate_employment():
        employer = rng.choice(["RETIRED", *[f"FIRM {rng.randrange(500)}"] * 4])
        occupation = "RETIRED" if employer == "RETIRED" else f"JOB {rng.randrange(40)}"
        return {"employer": employer, "occupation": occupation}

    for person_id in range(count):
        surname = f"FAMILY{rng.randrange(count // 5)}"
        given_name = rng.choice(["ANN", "AL", "BO", "CY", "DEE", "EVE"])
        record = {
            "name": f"{surname}, {given_name}",
            **generate_address(),
            **generate_employment(),
        }
        name_variants = [
            f"{surname}, {given_name} DR.",
            f"{surname}, {given_name[0]}.",
            f"{given_name.title()} Q {surname}",
        ]
        overrides = [
            *({"name": name} for name in name_variants),
            generate_address(),
            {"employer": f"NEW {person_id}"},
            {"zip_code": None},
        ]
        for override in [{}, *rng.sample(overrides, rng.randint(0, 3))]:
            ground_truth[
                tuple((record | override)[column] for column in matching.RECORD_COLUMNS)
            ] = person_id
    return ground_truth


def test_fuzzy_matching_meets_precision_and_recall_targets_with_shared_names(
    spark, tmp_path
):
    ground_truth = make_synthetic_donors(1500)
    family = [
        (name, "HOME", "CA", "11111", "SHOP", "CLERK")
        for name in ("ROE, AL JR", "ROE, AL SR", "ROE, ANN")
    ]
    edge_cases = [
        (",", None, None, None, None, None),
        (".", None, None, None, None, None),
        ("ROE", "", "", "", "", ""),
    ]
    ground_truth |= {record: record for record in family + edge_cases}
    tables = write_tables(
        tmp_path,
        individual_contributions=[
            dict(zip(matching.RECORD_COLUMNS, record)) for record in ground_truth
        ],
    )
    matches = {
        row[:6]: row for row in matching.donor_fuzzy_matching(spark, tables).collect()
    }
    assert matches.keys() == ground_truth.keys()

    def get_linked_pairs(get_person_id):
        clusters = defaultdict(list)
        for record in ground_truth:
            clusters[get_person_id(record)].append(record)
        return {
            pair
            for cluster in clusters.values()
            for pair in itertools.combinations(cluster, 2)
        }

    true_pairs = get_linked_pairs(ground_truth.get)
    predicted_pairs = get_linked_pairs(lambda record: matches[record].donor_id)
    assert len(true_pairs & predicted_pairs) / len(predicted_pairs) >= 0.95
    assert len(true_pairs & predicted_pairs) / len(true_pairs) >= 0.9
    assert len({matches[record].donor_id for record in family + edge_cases}) == 6
    assert all(
        0.9 <= matches[record].match_probability <= 1
        for pair in predicted_pairs
        for record in pair
    )
