"""Election cycles and calendar periods."""

from __future__ import annotations

from datetime import date


def election_cycle(date_expr: str) -> str:
    """Return a date's election cycle: its year, rounded up to an even year."""
    return f"(year({date_expr}) + pmod(year({date_expr}), 2))"


def current_cycle(today: date) -> int:
    """Return the election cycle of a Python date, using the same rule as ``election_cycle``."""
    return today.year + today.year % 2


def week_start(date_expr: str) -> str:
    """Return the Monday on or before a date."""
    return f"date_sub({date_expr}, weekday({date_expr}))"


def quarter_start(date_expr: str) -> str:
    """Return the first day of a date's calendar quarter."""
    return f"trunc({date_expr}, 'QUARTER')"
