"""Byte-level prediction by partial matching (PPM), with escape method C and full exclusion (Moffat, 1990).

A gram is a byte and its preceding context, packed into one integer with the last byte most significant. Sorted grams
therefore stay sorted when truncated to a shorter context, which makes lookups several times faster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from warchest.llm.batches import SLICE_BYTES, lengths_to_offsets, get_string_buffers

MAX_ORDER = 6

# Pads the context before the start of a text. This byte never occurs in valid UTF-8.
START_BYTE = 0xFF

# Fixed-point scale for summing code lengths, so a text's total does not depend on other texts in the batch.
_STEPS_PER_BIT = 1 << 24


class _CodeLengthTable(NamedTuple):
    """Lookup table from sorted keys to code lengths in bits."""

    keys: np.ndarray
    bits: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(self.keys[:-1], keys)
        found = self.keys[indices] == keys
        return found, self.bits[indices] * found


class ContextTree:
    """Static PPM model for one language, with symbol and escape code lengths for every context at each depth."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[tuple[_CodeLengthTable, _CodeLengthTable]] = []
        # The order -1 fallback is a uniform distribution over all 256 bytes.
        backoff = _CodeLengthTable(np.arange(256), np.full(256, 8.0))
        for depth in range(order + 1):
            keys, key_ids = np.unique(grams >> 8 * (order - depth), return_inverse=True)
            key_counts = np.bincount(key_ids, counts)
            contexts, context_ids, n_symbols = np.unique(
                _context(keys, depth), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, key_counts) + n_symbols
            # An escape excludes the bytes seen in this context, so the shorter context is renormalised over the rest.
            excluded_prob = np.bincount(
                context_ids, np.exp2(-backoff.look_up(keys >> 8 if depth else keys)[1])
            )
            backoff = _CodeLengthTable(keys, np.log2(totals[context_ids] / key_counts))
            self._levels.append(
                (
                    backoff,
                    _CodeLengthTable(
                        contexts, np.log2(totals / n_symbols * (1 - excluded_prob))
                    ),
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's last byte, including escapes to shorter contexts."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for depth, (symbols, escapes) in reversed(list(enumerate(self._levels))):
            keys = grams[pending] >> 8 * (len(self._levels) - 1 - depth)
            found, symbol_bits = symbols.look_up(keys)
            bits[pending] += symbol_bits
            pending = pending[~found]
            bits[pending] += escapes.look_up(_context(keys[~found], depth))[1]
        bits[pending] += 8
        return bits


def iter_text_grams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one gram per byte of ``texts`` in bounded-size chunks, along with the text offsets within each chunk."""
    data, offsets = get_string_buffers(texts)
    padded = np.append(np.full(7, START_BYTE, np.uint8), data)
    for start in range(0, len(data), SLICE_BYTES):
        length = min(SLICE_BYTES, len(data) - start)
        byte_windows = np.ndarray(length, "<u8", padded, start, strides=(1,))
        grams = (byte_windows >> np.uint64(8 * (7 - order))).view(np.int64)
        for position in range(order):
            pad_indices = offsets[:-1] + position - start
            grams[pad_indices[(pad_indices >= 0) & (pad_indices < length)]] |= (
                1 << 8 * (order - position)
            ) - 1
        yield grams, np.clip(offsets - start, 0, length)


def text_code_lengths(
    texts: pa.Array, trees: Sequence[ContextTree], order: int
) -> np.ndarray:
    """Return the total code length in bits of each text (rows) under each tree (columns)."""
    scaled_totals = np.zeros((len(texts), len(trees)), np.int64)
    for grams, offsets in iter_text_grams(texts, order):
        encoded = pa.array(grams).dictionary_encode()
        unique_grams, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        gram_ids = ranks[encoded.indices.to_numpy()]
        for column, tree in enumerate(trees):
            scaled_bits = np.rint(
                tree.code_lengths(unique_grams) * _STEPS_PER_BIT
            ).astype(np.int64)
            scaled_totals[:, column] += np.diff(
                lengths_to_offsets(scaled_bits[gram_ids])[offsets]
            )
    return scaled_totals / _STEPS_PER_BIT


def _context(grams: np.ndarray, depth: int) -> np.ndarray:
    return grams & ((1 << 8 * depth) - 1)
