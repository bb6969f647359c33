"""SQL expressions for exact decimal aggregation of monetary amounts."""

from __future__ import annotations

TOTAL_TYPE = "DECIMAL(24,2)"


def cast_total(amount: str) -> str:
    """Cast ``amount`` to ``TOTAL_TYPE`` so that totals keep the same precision across repeated aggregations."""
    return f"CAST({amount} AS {TOTAL_TYPE})"


def total(amount: str, where: str | None = None) -> str:
    """Sum ``amount``, optionally filtered by ``where``. The result is null if there are no values to sum."""
    return cast_total(
        f"sum({amount})"
        if where is None
        else f"sum(CASE WHEN {where} THEN {amount} END)"
    )


def total_or_zero(amount: str) -> str:
    """Cast ``amount`` to ``TOTAL_TYPE``, replacing null with zero."""
    return cast_total(f"coalesce({amount}, 0)")


def mean_rounded_to_cents(amount: str) -> str:
    """Compute the exact mean of ``amount``, rounded half away from zero. A decimal ``avg`` would round twice."""
    cents = f"CAST(sum({amount}) * 100 AS DECIMAL(32,0))"
    count = f"nullif(count({amount}), 0)"
    numerator = f"(2 * abs({cents}) + {count})"
    return cast_total(
        f"int(sign({cents})) * ({numerator} - {numerator} % (2 * {count})) / (200 * {count})"
    )
