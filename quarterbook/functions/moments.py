"""Exact, mergeable moments of the ``amount`` column.

Moments are exact integer sums, so merging them across loads and micro-batches in any order gives
the same statistics as a single pass over all rows. A squared amount has up to 36 digits; the high
and low 18 digits are summed separately to avoid overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quarterbook.functions.money import sum_or_zero

MOMENT_COLUMNS = ("n_rows", "total", "squares_high", "squares_low")

_E9 = 10**9
_E18 = 10**18
_WIDE_DECIMAL_TYPE = "decimal(38,0)"


def _split_square_sql(cents_sql: str) -> tuple[str, str]:
    """Return SQL for two 64-bit integers such that ``high * 10^18 + low`` equals ``cents_sql`` squared."""
    upper = f"({cents_sql} div {_E9})"
    lower = f"({cents_sql} % {_E9})"
    cross_term = f"(2 * {upper} * {lower})"
    return (
        f"({upper} * {upper} + {cross_term} div {_E9})",
        f"({cross_term} % {_E9} * {_E9} + {lower} * {lower})",
    )


def amount_moments() -> list[Column]:
    """Return aggregate expressions for the moments of each group's non-null amounts."""
    high, low = _split_square_sql("cast(amount * 100 AS bigint)")
    return [
        expr("count(amount) AS n_rows"),
        sum_or_zero().alias("total"),
        expr(f"sum(cast({high} AS {_WIDE_DECIMAL_TYPE})) AS squares_high"),
        expr(f"sum(cast({low} AS {_WIDE_DECIMAL_TYPE})) AS squares_low"),
    ]


def merge_moments() -> list[Column]:
    """Return aggregate expressions that merge each group's partial moments."""
    return [
        (sum_or_zero(name) if name == "total" else F.sum(name)).alias(name)
        for name in MOMENT_COLUMNS
    ]


def with_scaled_squared_deviations(moments: DataFrame) -> DataFrame:
    """Add ``scatter``: the row count times the sum of squared deviations, in squared cents.

    The sums are centered on the mean (truncated to whole cents) in integer arithmetic before being
    cast to double. This avoids catastrophic cancellation for large amounts with low variance.
    """
    high, low = _split_square_sql("_center")
    count_sql = f"cast(n_rows AS {_WIDE_DECIMAL_TYPE})"
    centered_squares_sql = (
        f"CASE WHEN abs(_high) < {_E18} THEN cast(_high * {_E18} + _low AS double) "
        "ELSE cast(_high AS double) * 1e18 + cast(_low AS double) END"
    )
    return (
        moments.selectExpr(
            "*",
            "total * 100 div n_rows AS _center",
            f"cast(total * 100 % n_rows AS {_WIDE_DECIMAL_TYPE}) AS _rest",
        )
        .selectExpr(
            "*",
            f"squares_high - {count_sql} * {high} AS _high",
            f"squares_low - {count_sql} * {low} - 2 * _rest * _center AS _low",
        )
        .selectExpr(
            "*",
            f"greatest(n_rows * {centered_squares_sql} - cast(_rest * _rest AS double), 0) AS scatter",
        )
        .drop("_center", "_rest", "_high", "_low")
    )


def stddev_in_cents() -> Column:
    """Compute the sample standard deviation in cents from ``scatter``, or 0 for a single row."""
    return expr(
        "CASE WHEN n_rows > 1 THEN sqrt(scatter / n_rows / (n_rows - 1)) ELSE 0 END"
    )
