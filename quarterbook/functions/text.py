"""Helpers for normalizing, matching and quoting text."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    replace,
    substring_index,
    to_json,
    trim,
    when,
)

# Accounts whose label contains any of these keywords are classified as claims expenses.
CLAIMS_KEYWORDS = ("EVENTO", "SINISTRO")

# Placeholder state for rows with an unknown operator or state.
UNKNOWN_STATE = "N/A"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_spark_sql_literal(text: str) -> str:
    """Escape and quote a Python string as a Spark SQL string literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def digits_only(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def contains_keyword(
    text: Column | str, keywords: Iterable[str] = CLAIMS_KEYWORDS
) -> Column:
    """Check whether the uppercased text contains any keyword, without allocating an uppercase copy."""
    pattern = "|".join(re.escape(keyword.upper()) for keyword in keywords)
    # Case-insensitive matching alone would also treat the dotted capital I (U+0130) as a plain I.
    return as_column(text).rlike("(?iu)" + pattern.replace("I", "(?-i:[Iiı])"))


def state_or_unknown(state: Column | str = "state_code") -> Column:
    return coalesce(state, lit(UNKNOWN_STATE))


def base_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase text and strip accents and other combining marks.

    Spark has no built-in Unicode decomposition, so that step runs in a pandas UDF on Arrow batches.
    """
    decompose_udf = pandas_udf(lambda series: series.str.normalize("NFD"), "string")
    return lower(regexp_replace(decompose_udf(text), r"\p{M}+", ""))


def fold_name(name: Column | str) -> Column:
    """Normalize a company name's case, accents and spacing so that spelling variants match."""
    return trim(regexp_replace(fold_case_and_accents(name), " {2,}", " "))


def sql_literal(text: Column | str) -> Column:
    """Escape and quote text as a MySQL string literal. Nulls and empty strings become NULL."""
    escaped = replace(replace(text, lit("\\"), lit("\\\\")), lit("'"), lit("''"))
    return when(as_column(text) != "", concat(lit("'"), escaped, lit("'"))).otherwise(
        "NULL"
    )


def json_string(text: Column | str) -> Column:
    """Encode text as a JSON string literal, treating null as an empty string."""
    return btrim(to_json(array(coalesce(text, lit("")))), lit("[]"))
