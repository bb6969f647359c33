"""Helpers for processing Arrow text batches on executors, in slices that bound memory use and fit the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20

# Fixed overhead added to each row's size, which bounds the row count in a slice of very short texts.
ROW_OVERHEAD_BYTES = 64


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``func`` to slices of non-null texts. Only the results return to the JVM."""

    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in slice_by_bytes(texts)])

    return apply_in_slices


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` of at most ``max_bytes``. An oversized text gets its own slice."""
    cumulative_bytes = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + np.int64(ROW_OVERHEAD_BYTES)
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_bytes, cumulative_bytes[start] + max_bytes, "right"
                )
            )
            - 1,
        )
        yield texts[start:end]
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts`` and the offsets into it."""
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, offset_dtype, len(texts) + 1, texts.offset * offset_dtype().itemsize
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from ``data`` and ``offsets``. This is the inverse of ``get_string_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def build_list_array(
    parent_indices: np.ndarray, values: pa.Array | np.ndarray, num_lists: int
) -> pa.Array:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded non-empty tokens. The tokens of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[non_empty],
            lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
        )

    def mapped(self, func: Callable[[bytes], int], dtype: type) -> np.ndarray:
        """Map ``func`` over the bytes of every token, calling it once per distinct token."""
        distinct = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(func, distinct), dtype, len(distinct))[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split ``texts`` into words on ASCII whitespace."""
    return TokenizedTexts.of(pc.ascii_split_whitespace(texts))
