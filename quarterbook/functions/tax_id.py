"""Check-digit validation for the 14-digit company tax ID (CNPJ)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, length, when

TAX_ID_LENGTH = 14
COMPANY_ROOT_LENGTH = 8

# Weights for the digits preceding the first and second check digits, respectively.
CHECK_WEIGHTS = (
    (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
    (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
)


def parse_tax_id(digits: Column) -> Column:
    """Cast a tax ID digit string to bigint, returning null unless it has exactly 14 digits."""
    return when(length(digits) == TAX_ID_LENGTH, digits.try_cast("bigint"))


def is_valid_tax_number(col_name: str) -> Column:
    """Check whether the named column, produced by ``parse_tax_id``, has valid check digits. Never returns null.

    IDs with 14 identical digits (multiples of 11111111111111) are rejected as placeholders.
    """
    digits = [
        f"(`{col_name}` div {10 ** exponent} % 10)"
        for exponent in reversed(range(TAX_ID_LENGTH))
    ]
    conditions = [
        f"`{col_name}` IS NOT NULL",
        f"`{col_name}` % {'1' * TAX_ID_LENGTH} != 0",
    ]
    for weights in CHECK_WEIGHTS:
        weighted_sum = " + ".join(
            f"{weight} * {digit}" for weight, digit in zip(weights, digits)
        )
        # Multiplying by 10 mod 11 gives (11 - remainder) mod 11; after mod 10, remainders 0 and 1 both yield 0.
        conditions.append(f"({weighted_sum}) * 10 % 11 % 10 = {digits[len(weights)]}")
    return expr(" AND ".join(conditions))
