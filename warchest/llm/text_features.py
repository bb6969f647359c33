"""Language-independent features that measure the structure and repetitiveness of whole texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from warchest.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    get_string_buffers,
    split_words,
)

_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "blank": string.whitespace,
    "punctuation": _PUNCTUATION,
    "exclamation": "!?",
    "symbol": set(string.punctuation) - set(_PUNCTUATION + "!?"),
}

FEATURES = (
    "words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_bigram_share",
    "lines",
    "words_per_line",
    "distinct_line_share",
    "closed_line_share",
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per ``FEATURES`` entry. A ratio of 0/0 is reported as 0."""
    words = split_words(texts)
    lines = TokenizedTexts.of(pc.split_pattern(texts, "\n"))
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    has_end_punctuation = pc.match_substring_regex(
        lines.distinct, r"[.!?\"]\s*$"
    ).to_numpy(zero_copy_only=False)[lines.codes]

    text_indices = offsets_to_parent_indices(words.offsets)
    vocab_size = max(1, len(words.distinct))
    in_same_text = text_indices[1:] == text_indices[:-1]
    bigram_text_indices = text_indices[1:][in_same_text]
    first = words.codes[:-1][in_same_text].astype(np.int64)
    second = words.codes[1:][in_same_text]
    distinct_words, top_word_counts = _distinct_and_max_counts(
        text_indices, words.codes, vocab_size, len(texts)
    )
    distinct_bigrams, _ = _distinct_and_max_counts(
        bigram_text_indices, first * vocab_size + second, vocab_size**2, len(texts)
    )
    distinct_lines, _ = _distinct_and_max_counts(
        offsets_to_parent_indices(lines.offsets),
        lines.codes,
        max(1, len(lines.distinct)),
        len(texts),
    )

    features = {
        "words": n_words,
        "word_length": _segment_means(word_lengths, words.offsets),
        "short_word_share": _segment_means(word_lengths <= 3, words.offsets),
        "long_word_share": _segment_means(word_lengths >= 15, words.offsets),
        "distinct_word_share": _share(distinct_words, n_words),
        "top_word_share": _share(top_word_counts, n_words),
        "doubled_word_share": _share(
            np.bincount(bigram_text_indices[first == second], minlength=len(texts)),
            n_words - 1,
        ),
        "distinct_bigram_share": _share(distinct_bigrams, n_words - 1),
        "lines": n_lines,
        "words_per_line": _share(n_words, n_lines),
        "distinct_line_share": _share(distinct_lines, n_lines),
        "closed_line_share": _segment_means(has_end_punctuation, lines.offsets),
        **_character_class_ratios(texts),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _character_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_string_buffers(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(map(ord, characters))] = class_id
    class_ids = np.frombuffer(
        data.tobytes().translate(byte_to_class.tobytes()), np.uint8
    )
    return {
        f"{name}_share": _share(
            np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets)),
            np.diff(offsets),
        )
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }


def _distinct_and_max_counts(
    text_indices: np.ndarray, codes: np.ndarray, n_codes: int, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct code count and highest code frequency. All ``codes`` must be below ``n_codes``."""
    text_code_keys, counts = np.unique(
        text_indices * n_codes + codes, return_counts=True
    )
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, text_code_keys // n_codes, counts)
    return np.bincount(text_code_keys // n_codes, minlength=n_texts), max_counts


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _share(np.diff(lengths_to_offsets(values)[offsets]), np.diff(offsets))


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
