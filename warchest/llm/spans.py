"""Find and replace text spans with built-in functions, in near-linear time in the text length.

A span is a struct with ``start`` (inclusive) and ``end`` (exclusive), both zero-based code point offsets.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    substring,
    transform,
    zip_with,
)

from warchest.llm.expressions import let, record, prefix_scan

Excerpt = Callable[[Column, Column], Column]

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as spans with their ``value``.

    ``pattern`` must not match the empty string.
    """

    def build_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            operator.add,
        )
        return zip_with(
            values,
            ends,
            lambda value, end: record(start=end - length(value), end=end, value=value),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def with_excerpts(text: Column, body: Callable[[Excerpt], Column]) -> Column:
    """Return ``body(excerpt)``, where ``excerpt(start, end)`` extracts a substring of ``text``.

    ``substring`` scans UTF-8 from the start on every call, so the text is encoded as UTF-32 for constant-time indexing.
    """

    def apply_body(encoded: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
            byte_slice = substring(encoded, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        return body(excerpt)

    return let(encode(text, "UTF-32"), apply_body)


def trim_overlaps(spans: Column) -> Column:
    """Sort ``spans`` by start (longest first on ties), trim overlaps with earlier spans and drop any left empty."""

    def trim_starts(sorted_spans: Column) -> Column:
        max_ends = array_prepend(prefix_scan(sorted_spans["end"], greatest), 0)
        return zip_with(
            sorted_spans,
            max_ends,
            lambda span, max_end: span.withField(
                "start", greatest(span.start, max_end)
            ),
        )

    sortable_spans = transform(
        spans, lambda span: record(start=span.start, longest_first=-span.end, span=span)
    )
    return F.filter(
        let(sort_array(sortable_spans)["span"], trim_starts),
        lambda span: span.start < span.end,
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each of ``spans`` in ``text`` with ``replacement(span)``. Spans may overlap."""

    def rebuild_text(disjoint_spans: Column, excerpt: Excerpt) -> Column:
        def get_previous_end(index: Column) -> Column:
            return coalesce(get(disjoint_spans, index - 1).end, lit(0))

        parts = transform(
            disjoint_spans,
            lambda span, index: concat(
                excerpt(get_previous_end(index), span.start), replacement(span)
            ),
        )
        return concat_ws(
            "", parts, excerpt(get_previous_end(size(disjoint_spans)), length(text))
        )

    return let(
        trim_overlaps(spans),
        lambda disjoint_spans: with_excerpts(
            text, lambda excerpt: rebuild_text(disjoint_spans, excerpt)
        ),
    )
