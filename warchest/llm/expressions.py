"""Text and array column expressions that use only Spark built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    expr,
    get,
    lit,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def valid_text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def distinct_terms(text: Column) -> Column:
    """Return the distinct alphanumeric terms in ``text``, lowercased."""
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def uniform_draw(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def record(**fields: Column) -> Column:
    """Build a struct from the named ``fields``."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of ``values`` using ``combine``.

    The stride doubles at each step (Hillis and Steele, 1986), because appending to an array takes quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_element(value: Column, index: Column) -> Column:
            return when(
                index >= stride, combine(get(acc, index - stride), value)
            ).otherwise(value)

        return when(stride < size(acc), transform(acc, combine_element)).otherwise(acc)

    return aggregate(
        expr(f"array{tuple(1 << step for step in range(31))}"), values, scan_step
    )
