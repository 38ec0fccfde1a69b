"""Parse keys, years and amounts from raw strings into typed columns.

Every cast is guarded by a regex, which makes the accepted formats explicit and avoids the cost of
a Spark exception for each invalid value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, replace, substring_index, when

from quarterbook.functions.money import AMOUNT_TYPE, coalesce_zero
from quarterbook.functions.text import as_column

# Spreadsheets turn 300001 into 300001.0, so allow an all-zero fractional part.
KEY_PATTERN = r"\A *[0-9]{1,18}(?:\.0+)? *\z"
YEAR_PATTERN = r"\A[1-9][0-9]{3}\z"

_NUMBER = r"[+-]?(?:[0-9]+(?:[.,][0-9]*)?|[.,][0-9]+)"
PLAIN_AMOUNT_PATTERN = rf"\A *{_NUMBER} *\z"
SCIENTIFIC_AMOUNT_PATTERN = rf"\A *{_NUMBER}[eE][+-]?[0-9]+ *\z"
GROUPED_AMOUNT_PATTERN = r"\A *-?[0-9]{1,3}(?:\.[0-9]{3}){1,4},[0-9]{2} *\z"


def parse_key(text: Column | str, default: int | None = None) -> Column:
    """Parse an operator registration number, returning ``default`` for invalid input."""
    text = as_column(text)
    key = when(
        text.rlike(KEY_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )
    return key if default is None else key.otherwise(default)


def parse_year(text: Column | str) -> Column:
    text = as_column(text)
    return when(text.rlike(YEAR_PATTERN), text.try_cast("int"))


def try_parse_amount(text: Column | str) -> Column:
    """Parse an amount with a decimal comma or point and round to cents; return null if invalid or too large."""
    text = as_column(text)
    normalized = replace(text, lit(","), lit("."))
    amount = normalized.try_cast(AMOUNT_TYPE)
    # Check the magnitude first: rescaling a decimal with an extreme exponent takes unbounded time.
    magnitude = F.abs(normalized.try_cast("double"))
    scientific_amount = when(magnitude < 0.001, expr("0.00")).when(
        magnitude < 1e17, amount
    )
    return when(text.rlike(PLAIN_AMOUNT_PATTERN), amount).when(
        text.rlike(SCIENTIFIC_AMOUNT_PATTERN), scientific_amount
    )


def is_grouped_amount(text: Column | str) -> Column:
    """Check whether an amount unambiguously uses dots as thousands separators, as in 1.234,56."""
    return as_column(text).rlike(GROUPED_AMOUNT_PATTERN)


def parse_amount(text: Column | str, thousands: bool = False) -> Column:
    """Parse an amount, returning 0 for invalid input. Set ``thousands`` to also accept values like 1.234,56."""
    text = as_column(text)
    if thousands:
        text = when(is_grouped_amount(text), replace(text, lit("."))).otherwise(text)
    return coalesce_zero(try_parse_amount(text))
