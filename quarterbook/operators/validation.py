"""Row validation: a ledger row must have a valid tax ID and a positive amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from quarterbook.functions.money import coalesce_zero
from quarterbook.functions.tax_id import is_valid_tax_number, parse_tax_id
from quarterbook.functions.text import digits_only
from quarterbook.operators.rows import evaluate_once


def validate_tax_ids(df: DataFrame, tax_id_col: str = "tax_id") -> DataFrame:
    """Add ``tax_digits`` (the tax ID without punctuation) and the non-null ``tax_id_valid`` flag."""
    normalized = df.withColumn("tax_digits", digits_only(tax_id_col))
    parsed = evaluate_once(normalized, _tax_number=parse_tax_id(col("tax_digits")))
    return parsed.withColumn("tax_id_valid", is_valid_tax_number("_tax_number")).drop(
        "_tax_number"
    )


def validate_amounts(df: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Replace null amounts with 0 and add the ``amount_valid`` flag."""
    amount = coalesce_zero(amount_col)
    return df.withColumns({amount_col: amount, "amount_valid": amount > 0})


def validate_rows(ledger: DataFrame) -> DataFrame:
    """Add the ``tax_id_valid``, ``amount_valid`` and combined ``is_valid`` flags."""
    flagged = validate_amounts(validate_tax_ids(ledger)).drop("tax_digits")
    return flagged.selectExpr("*", "tax_id_valid AND amount_valid AS is_valid")


def quality_measures() -> list[Column]:
    """Return aggregate expressions that count total rows, valid rows and failures per validation rule."""
    return [
        expr("count(*) AS n_rows"),
        expr("count_if(is_valid) AS n_valid"),
        expr("count_if(NOT tax_id_valid) AS n_bad_tax_id"),
        expr("count_if(NOT amount_valid) AS n_bad_amount"),
    ]


def quality_counts(ledger: DataFrame) -> DataFrame:
    return validate_rows(ledger).agg(*quality_measures())
