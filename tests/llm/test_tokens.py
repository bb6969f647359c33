from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from tests.llm.support import create_df, collect_by_doc_id, random_text, read_rows
from warchest.llm import queries, tokens
from warchest.llm.batches import ROW_OVERHEAD_BYTES, slice_by_bytes
from warchest.llm.tokens import count_tokens, find_safe_separators

# Synthetic fragments that combine into token boundary edge cases: whitespace variants, contractions and special tokens.
FRAGMENTS = [
    *" \n\t\r\0\x1f\x85\xa0\u1680\u2003\u2028\u200b\u3000\ufeff\u0301.!'-▁",
    *(
        " ",
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "word",
        "É",
        "ΟΣ",
        "42",
        "日本",
        "😀",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
    ),
]


def reference_token_counts(tokenizer_name, texts):
    path = str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name))
    if tokenizer_name.endswith(".model"):
        return list(
            map(
                len, sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
            )
        )
    return list(
        map(
            len,
            tokenizers.Tokenizer.from_file(path).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 20_000)
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 1000)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    texts += [random_text(60_000, 1, "bb"), "x" * 30_000, " " * 5000, ""]
    counts_df = count_tokens(
        create_df(spark, [*texts, None]).coalesce(2), name, batch_bytes=4096
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        *reference_token_counts(name, texts),
        0,
    ]


def test_token_counts_query_matches_reference_on_sample_corpus(spark, sample_tables):
    texts = [row["text"] for row in read_rows(sample_tables)]
    token_counts = reference_token_counts(queries.TOKENIZER, texts)
    expected = [
        (len(text.encode()), n_tokens, n_tokens > 512)
        for text, n_tokens in zip(texts, token_counts)
    ]
    assert (
        collect_by_doc_id(
            queries.token_counts(spark, sample_tables),
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )


def test_safe_separators_exclude_those_spanned_by_a_token():
    assert find_safe_separators([" the", "\n\n", "  ", "\xa0 "]) == b" \n"
    assert find_safe_separators([" the", ".\n"]) == b" "
    assert find_safe_separators(["of the", ";\n"]) == b""


def test_batches_by_byte_size_and_isolates_oversized_texts():
    texts = pa.array(["a" * 400, "b" * 400, "c" * 5000, "", "d" * 700, "é" * 100])
    assert [
        len(batch) for batch in slice_by_bytes(texts, 800 + 2 * ROW_OVERHEAD_BYTES)
    ] == [2, 1, 2, 1]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(create_df(spark, []), "ranks.txt")
