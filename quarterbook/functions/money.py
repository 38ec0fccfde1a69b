"""Exact decimal arithmetic and formatting for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    format_number,
    translate,
    try_divide,
    try_mod,
    when,
)

from quarterbook.functions.text import as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def coalesce_zero(amount: Column | str = "amount") -> Column:
    return coalesce(amount, expr("0.00"))


def sum_or_zero(amount: Column | str = "amount", where: Column | None = None) -> Column:
    """Sum the amounts matching the optional ``where`` condition, returning 0 if there are none."""
    filtered_amount = amount if where is None else when(where, as_column(amount))
    return coalesce_zero(F.sum(filtered_amount).cast(TOTAL_TYPE))


def round_money(value: Column | str) -> Column:
    """Round to two decimal places, half away from zero."""
    return F.round(value, 2).cast(TOTAL_TYPE)


def rounded_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient rounded to two decimal places, or null if the divisor is 0.

    Decimal division already rounds its result, and double rounding can introduce a one-cent error.
    To avoid this, the quotient is truncated exactly to three decimal places before rounding.
    """
    scaled_dividend = as_column(dividend) * 1000
    truncated_quotient = try_divide(
        scaled_dividend - try_mod(scaled_dividend, divisor), divisor
    )
    return round_money(truncated_quotient / 1000)


def percent_change(base: Column | str, target: Column | str) -> Column:
    """Return the percentage change from ``base`` to ``target``, or null if ``base`` is 0."""
    base = as_column(base)
    return rounded_ratio((as_column(target) - base) * 100, base)


def format_money(amount: Column | str) -> Column:
    """Format an amount in Brazilian notation (1.234,50) regardless of locale. Null becomes 0,00."""
    return translate(format_number(coalesce_zero(amount), 2), ",.", ".,")
