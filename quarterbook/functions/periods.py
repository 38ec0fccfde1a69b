"""Helpers for reporting periods, each identified by a year and a quarter label from 1T to 4T."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    lit,
    make_date,
    regexp_extract,
    substring,
    when,
)

from quarterbook.functions.text import as_column

# Maps each quarter label to its start month.
QUARTER_START_MONTHS = {"1T": 1, "2T": 4, "3T": 7, "4T": 10}
QUARTERS = tuple(QUARTER_START_MONTHS)
PERIOD_COLUMNS = ("ref_year", "ref_quarter")

# Fallback period for filenames that do not specify one.
DEFAULT_YEAR = 2025
DEFAULT_QUARTER = "3T"


def year_from_filename(filename: Column | str, default: int = DEFAULT_YEAR) -> Column:
    """Extract the first year between 2000 and 2099 from a filename, falling back to ``default``."""
    year = regexp_extract(filename, "20[0-9]{2}", 0)
    return when(year != "", year.cast("int")).otherwise(default)


def quarter_from_filename(
    filename: Column | str,
    labels: Sequence[str] = QUARTERS,
    default: str = DEFAULT_QUARTER,
) -> Column:
    """Return the first entry of ``labels`` that the filename contains in upper or lower case, or ``default``."""
    filename = as_column(filename)
    matches = (
        when(filename.contains(label.upper()) | filename.contains(label.lower()), label)
        for label in labels
    )
    return coalesce(*matches, lit(default))


def quarter_start_date(
    year: Column | str = "ref_year",
    quarter: Column | str = "ref_quarter",
    default_month: int = 1,
    exact: bool = False,
) -> Column:
    """Return the first day of a period. Quarter labels are matched as substrings unless ``exact`` is set."""
    quarter = as_column(quarter)
    months = [
        when(quarter == label if exact else quarter.contains(label), month)
        for label, month in QUARTER_START_MONTHS.items()
    ]
    return make_date(year, coalesce(*months, lit(default_month)), lit(1))


def period_label(
    year: Column | str = "ref_year", quarter: Column | str = "ref_quarter"
) -> Column:
    """Format a period for reports, e.g. 1T/2025."""
    return concat(quarter, lit("/"), as_column(year).cast("string"))


def quarter_index(
    year: Column | str = "ref_year", quarter: Column | str = "ref_quarter"
) -> Column:
    """Count quarters since year 0, giving a consecutive index across year boundaries. Supports 1T to 4T only."""
    return as_column(year) * 4 + substring(quarter, 1, 1).try_cast("int") - 1


def year_from_index(index: Column | str) -> Column:
    return floor(as_column(index) / 4).cast("int")


def quarter_from_index(index: Column | str) -> Column:
    return concat((as_column(index) % 4 + 1).cast("string"), lit("T"))


def start_date_from_index(index: Column | str) -> Column:
    return make_date(year_from_index(index), as_column(index) % 4 * 3 + 1, lit(1))
