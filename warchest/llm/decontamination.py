"""Benchmark contamination detection using Wu-Manber multi-pattern search over word windows (n-grams).

Documents are searched within their existing partitions. The benchmark is sent to tasks in blocks of bounded size: a
single block needs no shuffle, and each additional block costs one more scan, from which only the hits are joined back.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from warchest.llm.batches import (
    TokenizedTexts,
    build_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    get_string_buffers,
    split_words,
    build_string_array,
    make_text_udf,
)
from warchest.llm.expressions import valid_text_or_empty
from warchest.llm.frames import join_on_key, hash_key, temp_column_name, expand_struct
from warchest.llm.wu_manber import WuManber
from warchest.operators.rows import union_all
from warchest.sources.files import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

# Words consist of ASCII letters, digits and non-ASCII bytes. Any other byte is a separator.
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

_LIST_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to ``docs``, given a ``benchmark`` of ``item_id`` and ``text``.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Matching ignores ASCII case.
    ``hit_words`` holds the zero-based positions of the words covered by any matched window, and ``item_ids`` lists the
    source items of those windows as sorted strings. About ``block_bytes`` of the benchmark are searched at a time.

    Null and empty texts in either table have no words. A null ``item_id`` is reported as the empty string, and
    duplicate ids are listed once. Long texts are searched in full, duplicate documents each get a result, and an empty
    benchmark matches nothing. Existing columns with the same names as the three outputs are replaced.
    """
    result_column = temp_column_name()
    return expand_struct(
        _with_benchmark_matches(docs, result_column, benchmark, window, block_bytes),
        col(result_column),
    ).drop(result_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    result_column = temp_column_name()
    return (
        _with_benchmark_matches(docs, result_column, benchmark, window, block_bytes)
        .filter(size(col(result_column).hit_words) == 0)
        .drop(result_column)
    )


def _with_benchmark_matches(
    docs: DataFrame,
    result_column: str,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Add each document's benchmark matches as the struct column ``result_column``."""
    if window < 1:
        raise ValueError("A window has at least one word")
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), valid_text_or_empty().alias("text")
    ).distinct()
    num_blocks = (
        items.agg(F.sum(octet_length(concat("item_id", "text")))).first()[0] or 0
    ) // block_bytes + 1

    def search_block(block: int) -> Column:
        index = _WindowIndex(
            items.filter(
                f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
            ).toArrow(),
            window,
        )
        return make_text_udf(
            index.find, "n_words BIGINT, hit_words ARRAY<INT>, item_ids ARRAY<STRING>"
        )(valid_text_or_empty())

    def materialize_hits(block: int) -> DataFrame:
        results = docs.select(
            hash_key("text").alias("key"), inline(array(search_block(block)))
        )
        return materialize(
            results.filter("size(hit_words) > 0").distinct(), "benchmark-hits"
        )

    searched_docs = docs.withColumn(result_column, search_block(0))
    if num_blocks == 1:
        return searched_docs
    extra_column = temp_column_name()
    collected_hits = struct(
        *(flatten(collect_list(name)).alias(name) for name in _LIST_COLUMNS)
    )
    extra_hits = (
        union_all(map(materialize_hits, range(1, num_blocks)))
        .groupBy("key")
        .agg(collected_hits.alias(extra_column))
    )
    merged = col(result_column)
    for name in _LIST_COLUMNS:
        combined = array_union(
            col(result_column)[name], coalesce(col(extra_column)[name], array())
        )
        merged = merged.withField(name, sort_array(combined))
    return (
        join_on_key(searched_docs, hash_key("text"), extra_hits, "left")
        .withColumn(result_column, merged)
        .drop(extra_column)
    )


def _split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    data, offsets = get_string_buffers(texts)
    return split_words(
        build_string_array(data.tobytes().translate(_NORMALIZATION_TABLE), offsets)
    )


class _WindowIndex:
    """An index of the windows in a benchmark block, with one matcher per length and the source items of each window."""

    def __init__(self, items: pa.Table, window: int) -> None:
        items = items.sort_by("item_id")
        self._item_ids = np.array(items["item_id"].unique().to_pylist(), object)
        self._symbols, self._matchers = {}, []
        if not items.num_rows:
            return
        item_indices = (
            items["item_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        words = _split_normalized_words(items["text"].combine_chunks())
        symbols = words.mapped(
            lambda word: self._symbols.setdefault(word, len(self._symbols) + 1),
            np.uint32,
        )
        lengths = np.diff(words.offsets)
        widths = np.minimum(lengths, window)
        for width in np.unique(widths[widths > 0]):
            counts = np.where(widths == width, lengths - width + 1, 0)
            windows = np.lib.stride_tricks.sliding_window_view(symbols, width)[
                concat_ranges(words.offsets[:-1], counts)
            ]
            patterns, pattern_indices = np.unique(
                windows.view(f"V{windows.strides[0]}").ravel(), return_inverse=True
            )
            pattern_item_pairs = np.unique(
                pattern_indices << 32 | np.repeat(item_indices, counts)
            )
            self._matchers.append(
                (
                    WuManber(patterns.view(np.uint32).reshape(-1, width)),
                    pattern_item_pairs,
                )
            )

    def find(self, texts: pa.Array) -> pa.Array:
        words = _split_normalized_words(texts)
        symbols = words.mapped(lambda word: self._symbols.get(word, 0), np.uint32)
        doc_indices = offsets_to_parent_indices(words.offsets)
        hit_mask = np.zeros(len(symbols), bool)
        doc_item_pairs = [np.zeros(0, np.int64)]
        for matcher, pattern_item_pairs in self._matchers:
            starts, pattern_indices = matcher.search(symbols)
            within_doc = doc_indices[starts] == doc_indices[starts + matcher.length - 1]
            starts = starts[within_doc]
            pattern_indices = pattern_indices[within_doc]
            for position in range(matcher.length):
                hit_mask[starts + position] = True
            matched_docs, pattern_indices = _unpack_pairs(
                np.unique(doc_indices[starts] << 32 | pattern_indices)
            )
            pair_starts = np.searchsorted(pattern_item_pairs, pattern_indices << 32)
            counts = (
                np.searchsorted(pattern_item_pairs, (pattern_indices + 1) << 32)
                - pair_starts
            )
            doc_item_pairs.append(
                np.repeat(matched_docs, counts) << 32
                | _unpack_pairs(pattern_item_pairs[concat_ranges(pair_starts, counts)])[
                    1
                ]
            )
        hits = np.flatnonzero(hit_mask)
        matched_docs, item_indices = _unpack_pairs(
            np.unique(np.concatenate(doc_item_pairs))
        )
        columns = [
            pa.array(np.diff(words.offsets)),
            build_list_array(
                doc_indices[hits],
                (hits - words.offsets[doc_indices[hits]]).astype(np.int32),
                len(texts),
            ),
            build_list_array(
                matched_docs,
                pa.array(self._item_ids[item_indices], pa.string()),
                len(texts),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", *_LIST_COLUMNS])


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack integer pairs stored as ``first << 32 | second``, an encoding that sorts lexicographically."""
    return pairs >> 32, pairs & 0xFFFFFFFF
