"""Task-local operations on word n-gram sets: MinHash band hashing and exact overlap computation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from warchest.llm.batches import (
    slice_by_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_words,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GRAMS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class LSHBanding:
    """LSH parameters: two sets are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LSHBanding:
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        required_hashes = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
        raise ValueError(
            f"A recall of {recall} at {threshold} takes at least {required_hashes} hashes"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, texts: pa.Array, n: int) -> pa.Array:
        """Return one 64-bit hash per band for each text. Bands hash differently, so each hash is a bucket key."""
        grams, offsets = hash_ngrams(texts, n)
        factors = np.random.PCG64(0).random_raw(
            (2, self.bands * self.rows)
        ) | np.uint64(1)
        # Multiplying by an odd factor permutes the odd 32-bit integers.
        elements = (grams >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(elements)
        minhashes = [
            np.minimum.reduceat(
                np.multiply(elements, factor, out=permuted), offsets[:-1]
            )
            for factor in factors[0].astype(np.uint32)
        ]
        hashes = (
            (np.column_stack(minhashes) * factors[1])
            .reshape(-1, self.rows)
            .sum(axis=1)
            .view(np.int64)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(hashes) + 1, self.bands, dtype=np.int32), hashes
        )


def hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of lowercased word n-grams and per-text offsets. Short texts are padded to one n-gram."""
    words = split_words(pc.utf8_lower(texts))
    lengths = np.diff(words.offsets)
    padded_lengths = np.maximum(lengths, n)
    starts = lengths_to_offsets(padded_lengths)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.mapped(
        xxhash.xxh3_64_intdigest, np.uint64
    )
    hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for position in range(n):
        hashes += padded[position : position + len(hashes)]
        hashes *= _ODD_MULTIPLIER
    counts = padded_lengths - n + 1
    return hashes[concat_ranges(starts[:-1], counts)], lengths_to_offsets(counts)


def jaccard_similarities(
    left_texts: pa.Array, right_texts: pa.Array, n: int
) -> Iterator[float]:
    """Yield the element-wise n-gram Jaccard similarity of ``left_texts`` and ``right_texts``."""

    def iter_gram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for grams, offsets in (
            hash_ngrams(chunk, n) for chunk in slice_by_bytes(texts)
        ):
            for text_grams in map(np.sort, np.split(grams, offsets[1:-1])):
                yield text_grams[np.append(True, text_grams[1:] != text_grams[:-1])]

    for left, right in zip(iter_gram_sets(left_texts), iter_gram_sets(right_texts)):
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        yield intersection_size / (len(left) + len(right) - intersection_size)


def intersection_union_sizes(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram intersection and union sizes for each (``left``, ``right``) pair. Not valid for self-pairs."""
    chunks = [hash_ngrams(chunk, n) for chunk in slice_by_bytes(texts)]
    grams = np.concatenate([grams for grams, _ in chunks])
    text_ids = offsets_to_parent_indices(
        lengths_to_offsets(np.concatenate([np.diff(offsets) for _, offsets in chunks]))
    )
    order = np.argsort(grams, kind="stable")
    grams, text_ids = grams[order], text_ids[order]
    is_new_gram = np.append(True, grams[1:] != grams[:-1])
    is_distinct = is_new_gram | np.append(True, text_ids[1:] != text_ids[:-1])
    is_new_gram = is_new_gram[is_distinct]
    text_ids = text_ids[is_distinct]
    sizes = np.bincount(text_ids, minlength=len(texts))

    # Intersection sizes are the text-by-gram incidence matrix times its transpose. Grams unique to one text add nothing.
    is_shared = ~(is_new_gram & np.append(is_new_gram[1:], True))
    gram_ids = np.cumsum(is_new_gram[is_shared]) - 1
    text_ids = text_ids[is_shared]
    num_grams = gram_ids.max(initial=-1) + 1
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, num_grams, _GRAMS_PER_PRODUCT):
        entries = slice(*np.searchsorted(gram_ids, [start, start + _GRAMS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(texts), min(_GRAMS_PER_PRODUCT, num_grams - start)), np.float32
        )
        incidence[text_ids[entries], gram_ids[entries] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections, sizes[left, None] + sizes[right] - intersections
