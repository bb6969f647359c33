"""Edge cases for all operators and stages: nulls, long texts, duplicates, passthrough columns and empty tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import create_df, random_text, write_corpus
from warchest.llm.decontamination import find_contamination
from warchest.llm.imatch import build_lexicon, fingerprint_documents
from warchest.llm.jaccard import jaccard_join
from warchest.llm.language import LanguageModel, count_grams, identify_languages
from warchest.llm.mixing import count_repeats, assign_round_robin_weights, plan_mix
from warchest.llm.quality import fit_quality_model, score_quality
from warchest.llm.queries import TOKENIZER, read_table
from warchest.llm.sanitisation import sanitise
from warchest.llm.sharding import pack_shards
from warchest.llm.tokens import count_tokens

LEAKED_TEXT = random_text(12, "leak")
# The email address is synthetic.
DUPLICATE_DOC = {
    "doc_id": 7,
    "text": f"{random_text(60, 7)} ann@example.org",
    "lang": "aa",
    "source": "web",
}
EDGE_CASE_ROWS = [
    {"doc_id": 1, "text": None, "lang": "aa", "source": "web"},
    {"doc_id": 2, "text": ""},
    {"doc_id": 3, "text": " \n\t ", "source": ""},
    {
        "doc_id": 4,
        "text": f"{random_text(200_000, 4)} {LEAKED_TEXT}",
        "lang": "aa",
        "source": "books",
    },
    {"doc_id": 5, "text": "\0😀 ١٢ \ufeff!", "lang": ""},
    {"doc_id": None, "text": random_text(40, 5, "bb"), "lang": "bb"},
    {"doc_id": None, "text": None},
    DUPLICATE_DOC,
    DUPLICATE_DOC,
    DUPLICATE_DOC | {"text": random_text(60, 8)},
]
# Names that collide with output and intermediate columns, including case variants, and names that need quoting.
PASSTHROUGH_COLUMNS = """
    key row group size SHARD slot copies lane number node class_id n_links first bytes draw count term terms found spans
    sanitised Score bits lang_pred n_tokens n_words hit_words item_ids item_id fingerprint quality features weight
    target source_size repeats budget threshold seed epochs _right_key a.b x`y
""".split()


def make_quality_labels(docs):
    return docs.selectExpr("doc_id", "int(length(text) > 100) AS quality")


OPERATORS = {
    "shards": (lambda docs: pack_shards(docs, shards=3), "size shard slot"),
    "jaccard": (jaccard_join, "class_id n_links"),
    "contamination": (
        lambda docs: find_contamination(
            docs, create_df(docs.sparkSession, [LEAKED_TEXT, None], "benchmark")
        ),
        "n_words hit_words item_ids",
    ),
    "language": (
        lambda docs: identify_languages(docs, LanguageModel(count_grams(docs))),
        "lang_pred score bits",
    ),
    "tokens": (lambda docs: count_tokens(docs, TOKENIZER), "n_tokens"),
    "fingerprints": (
        lambda docs: fingerprint_documents(docs, build_lexicon(docs)),
        "fingerprint",
    ),
    "sanitise": (sanitise, "spans sanitised"),
    "quality": (
        lambda docs: score_quality(
            docs, fit_quality_model(docs, make_quality_labels(docs))
        ),
        "score",
    ),
    "mix": (
        lambda docs: count_repeats(
            docs, plan_mix(docs, assign_round_robin_weights(docs, [1]))
        ),
        "source_size target repeats",
    ),
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=EDGE_CASE_ROWS,
        benchmark=[LEAKED_TEXT, None, ""],
    )


@pytest.fixture(scope="module")
def odd_docs(spark, corpus):
    return read_table(spark, corpus, "documents").withColumns(
        dict.fromkeys(PASSTHROUGH_COLUMNS, lit("foreign"))
    )


def identities(rows):
    return Counter((row["doc_id"], row["text"]) for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases_and_preserves_passthrough_columns(odd_docs, name):
    operator, output_columns = OPERATORS[name]
    result_df = operator(odd_docs)
    assert sorted(map(str.lower, result_df.columns)) == sorted(
        map(str.lower, odd_docs.columns)
    )
    rows = result_df.toArrow().to_pylist()
    assert identities(rows) == identities(EDGE_CASE_ROWS)
    preserved_columns = [
        column
        for column in PASSTHROUGH_COLUMNS
        if column.lower() not in output_columns.split()
    ]
    assert {row[column] for row in rows for column in preserved_columns} == {"foreign"}
    for column in output_columns.split():
        nullable_input = {"sanitised": "text", "class_id": "doc_id"}.get(column, "key")
        assert all(
            row[column] not in (None, "foreign")
            for row in rows
            if row[nullable_input] is not None
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(spark, name):
    operator, output_columns = OPERATORS[name]
    result_df = operator(create_df(spark, []))
    assert (result_df.columns[4:], result_df.collect()) == (output_columns.split(), [])


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_known_languages, [3, 5, 7, 8, 9]),
        (corpus_pipeline.keep_one_of_each_class, [0, 3, 4, 5, 7, 9]),
        (corpus_pipeline.drop_benchmark_leaks, [0, 1, 2, 4, 5, 6, 7, 8, 9]),
    ],
)
def test_filter_stage_returns_retained_rows_unchanged(
    spark, corpus, odd_docs, stage, kept
):
    result_df = stage(spark, odd_docs, corpus)
    assert result_df.schema == odd_docs.schema
    rows = result_df.toArrow().to_pylist()
    assert identities(rows) == identities(EDGE_CASE_ROWS[i] for i in kept)
    assert {row[column] for row in rows for column in PASSTHROUGH_COLUMNS} == {
        "foreign"
    }


def test_mixing_stage_upsamples_edge_case_rows_unchanged(spark, corpus, odd_docs):
    result_df = corpus_pipeline.mix_to_weights(spark, odd_docs, corpus)
    assert result_df.schema == odd_docs.schema
    actual = identities(result_df.toArrow().to_pylist())
    # The long book dominates the word count, so every other source with words is upsampled 3x.
    assert actual == identities(
        [EDGE_CASE_ROWS[3], *(EDGE_CASE_ROWS[:2] + EDGE_CASE_ROWS[4:]) * 3]
    )
