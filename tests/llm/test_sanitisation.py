"""All addresses, numbers and people in these tests are fictional."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    create_df,
    collect_by_doc_id,
    random_text,
    read_rows,
    write_corpus,
)
from tests.support import (
    to_multiset,
    final_plan,
    collect_multiset,
    settings,
    stages_run,
)
from warchest.llm import queries, sanitisation, sieve
from warchest.llm.identifiers import IdentifierPattern
from warchest.llm.sanitisation import SanitisationPolicy, sanitise


def extract_digits(value):
    return [int(character) for character in value if character in "0123456789"]


def passes_luhn(value):
    terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(terms) <= 19 and sum(terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    candidates = (
        (kind, is_valid, re.finditer(pattern, text or ""))
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
    )
    return [
        (kind, *match.span())
        for kind, is_valid, matches in candidates
        for match in matches
        if is_valid(match[0])
    ]


def test_detected_identifiers_match_reference_patterns(spark, sample_tables, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"@.-+ ()_é😀\n\ufeff",
        "ann",
        "a@b.c",
        "1",
        "255",
        "256",
        "007",
        "1.2.3",
    ]
    fragments += ["4111 1111-1111 1111", "+1 555"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(4000)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "1.1.1." + "0" * 400 + "7",
        "1.1.1." + "9" * 400,
    ]
    texts += [row["text"] for row in read_rows(sample_tables)]
    report = queries.personal_data(spark, write_corpus(tmp_path, documents=texts))
    for text, (*counts, digest, spans) in zip(
        texts, collect_by_doc_id(report, *report.columns[1:]), strict=True
    ):
        expected = reference_spans(text)
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_PATTERNS
        ], text
        identifier_spans = re.split("(?:^|,)term", spans)[0]
        assert (digest, identifier_spans) == (
            hashlib.sha256(serialised.encode()).hexdigest(),
            serialised,
        )
    assert report.filter("contains(spans, ',term:')").count() > 20
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", final_plan(report))


def test_handles_long_runs_and_many_identifiers_without_truncation(spark):
    emails = " é ".join(f"n{i}@example.org" for i in range(20_000))
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000,
        emails,
    ]
    actual = collect_by_doc_id(sanitise(create_df(spark, texts)), "sanitised")
    assert actual == [*texts[:3], "[EMAIL].", " [REMOVED] ".join(["[EMAIL]"] * 20_000)]


def test_redacts_overlapping_identifiers_once_and_preserves_other_text(spark):
    texts = ["\ufeff😀 10.0.0.1@example.org\ufeff é", "+4222222222222 (0) x", None, ""]
    actual = collect_by_doc_id(
        sanitise(create_df(spark, texts), SanitisationPolicy(min_texts=2)),
        "sanitised",
        "spans",
    )
    assert [text for text, _ in actual] == [
        "\ufeff😀 [EMAIL]\ufeff é",
        "[PHONE]) x",
        None,
        "",
    ]
    assert [sorted(span.kind for span in spans) for _, spans in actual] == [
        ["email", "ip"],
        ["card", "phone"],
        [],
        [],
    ]


def test_risky_terms_are_generalised_when_safe_and_removed_otherwise(spark):
    pii_texts = [
        f"Note {word}: write to Quillon at zq@example.org in Marlowe. Quillon waits."
        for word in ("ka", "lo")
    ]
    distant_term_text = f"zq@example.org {'the ' * 60}marlowe"
    filler = [
        f"note: write to the market at example org in {random_text(5, seed)} ka lo, it waits"
        for seed in range(200)
    ]
    texts = [
        *pii_texts,
        distant_term_text,
        "Quillon alone",
        "to Xanthe once@example.org",
        *filler,
    ]
    actual = collect_by_doc_id(sanitise(create_df(spark, texts)), "sanitised")
    assert (
        actual[0] == "Note ka: write to [REMOVED] at [EMAIL] in mar*. [REMOVED] waits."
    )
    assert actual[2] == f"[EMAIL] {'the ' * 60}mar*"
    assert actual[3:] == ["[REMOVED] alone", "to [REMOVED] [EMAIL]", *filler]
    actual = collect_by_doc_id(
        sanitise(create_df(spark, texts), SanitisationPolicy(everywhere=False)),
        "sanitised",
    )
    assert actual[3:] == ["Quillon alone", "to [REMOVED] [EMAIL]", *filler]
    actual = collect_by_doc_id(
        sanitise(
            create_df(spark, texts), SanitisationPolicy(min_texts=2, everywhere=True)
        ),
        "sanitised",
    )
    assert actual[3:] == ["[REMOVED] alone", "to Xanthe [EMAIL]", *filler]


def test_redacts_terms_regardless_of_distance_from_identifier(spark):
    padding = "the " * 150
    pii_texts = [
        f"Quillon {padding}Marlowe zq@example.org",
        f"Quillon Marlowe {padding}zq@example.org",
    ]
    filler = [f"the market {random_text(5, seed)}" for seed in range(20)]
    actual = collect_by_doc_id(
        sanitise(create_df(spark, [*pii_texts, *filler])), "sanitised"
    )
    assert actual == [
        f"[REMOVED] {padding}mar* [EMAIL]",
        f"[REMOVED] mar* {padding}[EMAIL]",
        *filler,
    ]


def test_partially_cooccurring_identifiers_are_scored_separately(spark):
    texts = [
        "Quillon Xanthe a@b.c d@e.f g@h.i",
        "Quillon a@b.c d@e.f",
        "Xanthe g@h.i",
        "the market",
    ]
    actual = collect_by_doc_id(sanitise(create_df(spark, texts)), "sanitised")
    assert [text.count("[REMOVED]") for text in actual] == [2, 1, 1, 0]


def test_redacts_term_globally_when_linked_to_identifier_in_two_distinct_texts(
    spark, tmp_path
):
    pii_texts = [
        "Quillon Marlowe zq@example.org",
        "Marlowe Quillon zq@example.org",
        *["Xanthe once@example.org"] * 2,
    ]
    other_texts = [
        "the Quillon",
        "the Marlowe",
        "the Marlowe",
        "Quillon 10.0.0.1",
        "the Xanthe",
        "Xanthe 10.0.0.2",
    ]
    filler = [f"the market {random_text(5, seed)}" for seed in range(200)]
    corpus = write_corpus(tmp_path, documents=[*pii_texts, *other_texts, *filler])
    spans = collect_by_doc_id(queries.personal_data(spark, corpus), "spans")
    assert spans[4:] == [
        *["term:4:11"] * 3,
        "ip:8:16,term:0:7",
        "",
        "ip:7:15",
        *[""] * 200,
    ]
    actual = collect_by_doc_id(
        sanitise(queries.read_table(spark, corpus, "documents")), "sanitised"
    )
    assert actual[2:4] == ["[REMOVED] [EMAIL]"] * 2
    assert actual[4:] == [
        "the [REMOVED]",
        *["the mar*"] * 2,
        "[REMOVED] [IP]",
        "the Xanthe",
        "Xanthe [IP]",
        *filler,
    ]


@pytest.mark.parametrize("alpha", [1, 1.5, 3])
def test_risky_terms_match_reference_implementation(spark, alpha):
    rng = random.Random(2)
    illnesses = {
        "gloomrot": "ashen wilt",
        "fenfever": "marsh chill",
        "rustlung": "wheeze",
    }
    filler, texts = random_text(40, 0).split() + ["wilt", "chill"], []
    for _ in range(150):
        words = rng.choices(filler, k=6)
        if illness := rng.choice([*illnesses, *[None] * 12]):
            words += [illness.title(), *rng.choices(illnesses[illness].split(), k=2)]
        texts.append(" ".join(rng.sample(words, len(words))))
    texts += texts[:30]

    term_sets = [set(text.lower().split()) for text in texts]
    doc_freq = Counter(term for terms in term_sets for term in terms)
    cooccurrences = defaultdict(list)
    for text, terms in zip(texts, term_sets):
        for illness in terms & illnesses.keys():
            for term in terms - {illness}:
                cooccurrences[illness, term].append(text)

    def is_risky(illness, term):
        info_content = math.log(len(texts) / doc_freq[illness])
        pair_texts = cooccurrences[illness, term]
        return (
            len(set(pair_texts)) >= 2
            and info_content + math.log(len(pair_texts) / doc_freq[term])
            >= info_content / alpha
        )

    expected_local = [
        {
            term
            for name in terms & illnesses.keys()
            for term in terms
            if is_risky(name, term)
        }
        for terms in term_sets
    ]
    expected_global = [
        {term for name in illnesses for term in terms if is_risky(name, term)}
        for terms in term_sets
    ]
    for everywhere, expected in [(False, expected_local), (True, expected_global)]:
        policy = SanitisationPolicy(
            [IdentifierPattern.listing("illness", illnesses)],
            alpha,
            min_texts=2,
            everywhere=everywhere,
        )
        actual = collect_by_doc_id(
            sanitise(create_df(spark, texts), policy), "text", "spans"
        )
        assert [
            {text[s.start : s.end] for s in spans if s.kind == "term"}
            for text, spans in actual
        ] == expected
    assert any(expected_local)


def test_texts_without_identifiers_are_not_shuffled_or_materialized(
    spark, tmp_path, monkeypatch
):
    captured_texts = set()

    def spy_on(func):
        def wrapper(df, *args, **kwargs):
            if "text" in df.columns:
                captured_texts.update(row.text for row in df.select("text").collect())
            return func(df, *args, **kwargs)

        return wrapper

    for name in {"aggregate", "balanced_join", "shuffled_join", "materialize"} & vars(
        sanitisation
    ).keys():
        monkeypatch.setattr(sanitisation, name, spy_on(getattr(sanitisation, name)))
    pii_texts = ["Quillon zq@example.org", "zq@example.org Quillon"]
    filler = [f"the market {random_text(5, seed)}" for seed in range(200)]
    corpus = write_corpus(
        tmp_path, documents=[*pii_texts, *["the Quillon"] * 2, *filler]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spans = collect_by_doc_id(queries.personal_data(spark, corpus), "spans")
    assert spans[2:] == ["term:4:11"] * 2 + [""] * 200
    assert captured_texts == set(pii_texts)


def test_common_and_unrelated_terms_are_not_shuffled_per_document(spark, tmp_path):
    common = " ".join(f"word{i}" for i in range(300))
    pii_texts = [f"n{i}@example.org {common}" for i in range(100)]
    filler = [
        f"example org {common} " + " ".join(f"only{i}x{j}" for j in range(300))
        for i in range(100)
    ]
    corpus = write_corpus(tmp_path, documents=[*pii_texts, *filler])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), stages_run(
        spark
    ) as stages:
        actual = collect_by_doc_id(queries.personal_data(spark, corpus), "spans")
    assert actual == [f"email:0:{text.index(' ')}" for text in pii_texts] + [""] * 100
    assert sum(stage.rows_shuffled for stage in stages) < 10_000


@pytest.mark.parametrize("overfull", [False, True])
def test_undersized_prefilters_do_not_change_results(spark, monkeypatch, overfull):
    if overfull:
        monkeypatch.setattr(sanitisation, "COMMON_TERMS", 2)
        monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    # "Quillon" is too common to identify the address that occurs in one text, but still identifies the one in 40 texts.
    pii_cases = {
        f"the Quillon{'.' * i} zq@example.org": f"the [REMOVED]{'.' * i} [EMAIL]"
        for i in range(40)
    }
    edge_cases = {
        "the Quillon Xanthe once@example.org": "the Quillon [REMOVED] [EMAIL]",
        None: None,
        "": "",
        " ": " ",
    }
    texts = [
        *pii_cases,
        *edge_cases,
        *edge_cases,
        *[f"the example org {random_text(5, seed)}" for seed in range(100)],
    ]
    docs = create_df(
        spark, [{"doc_id": i % 3 or None, "text": text} for i, text in enumerate(texts)]
    )
    actual = collect_multiset(
        sanitise(docs, SanitisationPolicy(everywhere=False)), "doc_id", "sanitised"
    )
    assert actual == to_multiset(
        *(
            [i % 3 or None, (pii_cases | edge_cases).get(text, text)]
            for i, text in enumerate(texts)
        )
    )


def test_terms_of_single_text_identifiers_skip_aggregation_and_join(spark, tmp_path):
    pii_texts = [
        f"n{i}@example.org " + " ".join(f"only{i}x{j}" for j in range(100))
        for i in range(50)
    ]
    corpus = write_corpus(tmp_path, documents=[*pii_texts, pii_texts[0], None])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), stages_run(
        spark
    ) as stages:
        actual = collect_by_doc_id(queries.personal_data(spark, corpus), "spans")
    assert [spans.count("term") for spans in actual] == [100] * 51 + [0]
    assert sum(stage.rows_shuffled >= 5000 for stage in stages) <= 10
