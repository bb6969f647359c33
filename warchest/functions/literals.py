"""Render Python values as SQL literals, IN lists and map lookups."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal

Scalar = str | int | Decimal | date | None


def literal(value: Scalar) -> str:
    """Render ``value`` as a SQL literal. Strings with special characters are hex-encoded to embed them safely."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if not isinstance(value, str):
        return str(int(value))
    if re.fullmatch(r"[\w ,./:-]*", value, re.ASCII):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def is_in(value: str, allowed: Iterable[Scalar]) -> str:
    """Build an IN predicate for ``value``, or ``false`` if ``allowed`` is empty."""
    in_list = ", ".join(map(literal, allowed))
    return f"{value} IN ({in_list})" if in_list else "false"


def null_if_in(text: str, tokens: Iterable[str]) -> str:
    """Replace ``text`` with null where it exactly matches one of ``tokens``."""
    return f"if({is_in(text, tokens)}, NULL, {text})"


def label_or_null(code: str, labels: Mapping[str, str | None]) -> str:
    """Look up the label for ``code``, returning null for unmapped codes."""
    entries = ", ".join(
        f"{literal(key)}, {literal(label)}" for key, label in labels.items()
    )
    return f"try_element_at(CAST(map({entries}) AS MAP<STRING, STRING>), {code})"


def label_or_code(code: str, labels: Mapping[str, str]) -> str:
    """Look up the label for ``code``, falling back to the code itself."""
    return f"coalesce({label_or_null(code, labels)}, {code})"
