"""Patterns for detecting PII: email addresses, IPv4 addresses, payment card numbers and phone numbers.

The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic backtracking and stack
overflows in Java's regex engine on long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from warchest.llm.expressions import let
from warchest.llm.spans import matches


@dataclass(frozen=True)
class IdentifierPattern:
    """A detection rule for one ``kind`` of protected entity: matches of ``pattern`` that pass the ``valid`` check.

    ``hint`` is a cheap prefilter regex that every valid match must contain. Texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    hint: str = ""
    valid: Callable[[Column], Column] = isnotnull

    @classmethod
    def listing(cls, kind: str, names: Iterable[str]) -> IdentifierPattern:
        """Build a case-insensitive, whole-word pattern for ``names``, e.g. to protect people, places or diagnoses."""
        alternation = (
            "|".join(map(re.escape, sorted(filter(None, names), key=len, reverse=True)))
            or "(?!)"
        )
        return cls(
            kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
        )

    def spans(self, text: Column) -> Column:
        valid_spans = F.filter(
            matches(text, self.pattern), lambda span: self.valid(span.value)
        )
        tagged_spans = transform(
            valid_spans, lambda span: span.withField("kind", lit(self.kind))
        )
        return when(text.rlike(self.hint), tagged_spans).otherwise(array())


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        return (
            when(
                index_from_right % 2 == 1, translate(digit, "0123456789", "0246813579")
            )
            .otherwise(digit)
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        return length(digits).between(13, 19) & (
            aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return let(_extract_digits(value), is_valid)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


PERSONAL_IDENTIFIERS = (
    IdentifierPattern(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    IdentifierPattern(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _is_ipv4_address
    ),
    IdentifierPattern(
        "card", r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){12}", _is_card_number
    ),
    IdentifierPattern(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone_number
    ),
)


def find_identifiers(
    text: Column, identifiers: Sequence[IdentifierPattern] = PERSONAL_IDENTIFIERS
) -> Column:
    """Return the identifier spans in the non-null ``text``, each with ``value`` and ``kind``, sorted by start.

    Each kind is matched independently, so spans of different kinds may overlap. Invalid matches are dropped, not retried.
    """
    return let(
        text,
        lambda bound_text: sort_array(
            concat(*(identifier.spans(bound_text) for identifier in identifiers))
        ),
    )
