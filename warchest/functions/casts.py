"""Safe casts: strings that cannot be parsed as the declared type become null instead of failing the job."""

from __future__ import annotations

from collections.abc import Sequence

from warchest.datasets import Field
from warchest.functions.literals import literal

DATE_FORMAT = "MMddyyyy"
SLASHED_DATE_FORMAT = "MM/dd/yyyy"

# Spark's built-in cast also accepts tabs, non-ASCII digits and NaN, so validate the format first.
_NUMBER_PATTERN = (
    r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Matches zero with any exponent, or a negative exponent that underflows. Casting these returns null or takes minutes.
_ZERO_OR_UNDERFLOW_PATTERN = r" *+[+-]?+(?:[0.]++[eE]|[0-9.]{1,900}+[eE]-0*+[0-9]{4})"


def is_number(text: str) -> str:
    """Check that ``text`` is ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return rf"({text} RLIKE r'\A{_NUMBER_PATTERN}')"


def parse_number(text: str, sql_type: str) -> str:
    """Cast ``text`` to ``sql_type``, rounding half away from zero. Malformed or overflowing values become null."""
    is_safe_to_cast = (
        rf"{text} RLIKE r'\A(?!{_ZERO_OR_UNDERFLOW_PATTERN}){_NUMBER_PATTERN}'"
    )
    return f"try_cast(CASE WHEN {is_safe_to_cast} THEN {text} WHEN {is_number(text)} THEN '0' END AS {sql_type})"


def parse_date(text: str, formats: Sequence[str] = (DATE_FORMAT,)) -> str:
    """Parse ``text`` with the first matching fixed-width pattern in ``formats``. Invalid dates become null."""
    parse_exprs = []
    for pattern in formats:
        condition = f"length({text}) = {len(pattern)}"
        if "yyyy" in pattern:
            condition += (
                f" AND substr({text}, {pattern.index('yyyy') + 1}, 4) != '0000'"
            )
        parse_exprs.append(
            f"CASE WHEN {condition} THEN try_to_date({text}, {literal(pattern)}) END"
        )
    return f"coalesce({', '.join(parse_exprs)})"


def parse_field(
    text: str, field: Field, date_formats: Sequence[str] = (DATE_FORMAT,)
) -> str:
    """Cast ``text`` to the exact type of ``field``."""
    if field.exact_type == "STRING":
        return text
    if field.parse_as == "number":
        return parse_number(text, field.exact_type)
    if field.parse_as == "date":
        return parse_date(text, date_formats)
    return f"try_cast({text} AS {field.exact_type})"


def exceeds_size(text: str, parsed_value: str, field: Field) -> str:
    """Check whether ``text`` exceeds the length or precision of ``field``, given its ``parse_field`` result."""
    if field.size is None:
        return "false"
    if field.parse_as == "text":
        return f"(length({text}) > {field.size})"
    return f"({parsed_value} IS NULL AND {is_number(text)})"
