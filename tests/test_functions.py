"""Edge case tests for the column expressions."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import struct

from quarterbook.functions import money as m
from quarterbook.functions import parsing, periods, text
from quarterbook.operators.validation import validate_tax_ids
from tests import by_hand
from tests.support import money, settings


def evaluate(spark, function, inputs, types="string"):
    columns = [f"c{i}" for i in range(len(types.split()))]
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = spark.createDataFrame(
        rows, ", ".join(map(" ".join, zip(columns, types.split())))
    )
    return [value for (value,) in df.select(function(*columns)).collect()]


def assert_function_results(spark, function, cases, types="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, types))) == cases


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_key(spark, either_ansi_mode):
    valid = {
        "300001": 300001,
        "300001.0": 300001,
        " 00300001.00 ": 300001,
        "9" * 18: 10**18 - 1,
    }
    invalid = dict.fromkeys(
        ["n/d", "30000-1", "3.5", "3.", "-3", "1e3", "3\n", "９", "9" * 19, "", None]
    )
    assert_function_results(spark, parsing.parse_key, valid | invalid)
    assert_function_results(
        spark,
        lambda key: parsing.parse_key(key, default=0),
        {"7": 7, "n/d": 0, None: 0},
    )


def test_parse_amount(spark, either_ansi_mode):
    valid = {
        "1000,50": "1000.50",
        " -20,00 ": "-20",
        "10,125": "10.13",
        "-10,125": "-10.13",
        "1,5E+03": "1500",
        "0" * 40 + "1,5": "1.5",
        "0," + "9" * 60: "1",
        "0,00" + "4" + "9" * 50: "0",
        "9" * 16 + ",99": "9" * 16 + ".99",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid = [
        "1.234,56",
        "9" * 16 + ",995",
        "1e16",
        "1e999999999",
        "NaN",
        "5f",
        "-",
        ",",
        "",
        None,
    ]
    cases = {raw: money(value) for raw, value in valid.items()} | dict.fromkeys(invalid)
    assert_function_results(spark, parsing.try_parse_amount, cases)
    assert_function_results(spark, parsing.parse_amount, {"1.234,56": 0, None: 0})


def test_thousands_separators_are_parsed_only_when_unambiguous(spark):
    cases = {
        "1.234,56": money(1234.56),
        "-1.234.567,00": money(-1234567),
        "1.234": money(1.23),
        "12.34,56": 0,
    }
    assert_function_results(
        spark, lambda amount: parsing.parse_amount(amount, thousands=True), cases
    )


def test_period_from_filename(spark):
    cases = {
        "2t2024.csv": "2T/2024",
        "4T2024.csv": "4T/2024",
        "4T_1T_1999_2019_2021": "1T/2019",
        "dados.txt": "3T/2025",
    }
    assert_function_results(
        spark,
        lambda n: periods.period_label(
            periods.year_from_filename(n), periods.quarter_from_filename(n)
        ),
        cases,
    )
    assert_function_results(
        spark,
        lambda name: periods.quarter_from_filename(name, labels=("1T", "2T")),
        {"4T2024.csv": "3T"},
    )


def test_quarter_start_date(spark):
    cases = {
        (2025, "4T"): date(2025, 10, 1),
        (2025, "4T/2T"): date(2025, 4, 1),
        (2025, "2t"): date(2025, 1, 1),
    }
    assert_function_results(
        spark, periods.quarter_start_date, cases | {(None, "1T"): None}, "int string"
    )
    exact_cases = {
        (2025, "2T"): date(2025, 4, 1),
        (2025, " 2T"): date(2025, 10, 1),
        (2025, None): date(2025, 10, 1),
    }
    assert_function_results(
        spark,
        lambda *period: periods.quarter_start_date(*period, 10, exact=True),
        exact_cases,
        "int string",
    )


def test_ratios_are_rounded_once_and_half_away_from_zero(spark, either_ansi_mode):
    rng = random.Random(1)
    pairs = [
        (money("0.01"), 2),
        (money("-0.01"), 2),
        (money("49999999999999.99"), 10**16),
        (money(10**25), 3),
    ]
    pairs += [
        (
            Decimal(rng.randrange(-(10**20), 10**20)) / 100,
            rng.choice([-8, 2, 7, 10**12]),
        )
        for _ in range(200)
    ]
    cents = (Fraction(dividend) * 100 / divisor for dividend, divisor in pairs)
    expected = [
        Decimal(math.floor(abs(value) + Fraction(1, 2)) * (1 if value > 0 else -1))
        / 100
        for value in cents
    ]
    assert evaluate(spark, m.rounded_ratio, pairs, "decimal(28,2) bigint") == expected


def test_percent_change(spark, either_ansi_mode):
    cases = {
        (100, 150): 50,
        (100, 0): -100,
        (-100, 50): -150,
        (3, 4): "33.33",
        (0, 5): None,
    }
    decimal_cases = {
        (money(base), money(target)): money(change)
        for (base, target), change in cases.items()
    }
    assert_function_results(
        spark, m.percent_change, decimal_cases, "decimal(28,2) decimal(28,2)"
    )


def test_format_money(spark):
    cases = {
        -1234567.5: "-1.234.567,50",
        0.5: "0,50",
        None: "0,00",
        "9" * 16 + ".99": "9" + ".999" * 5 + ",99",
    }
    assert_function_results(
        spark,
        m.format_money,
        {money(amount): expected for amount, expected in cases.items()},
        "decimal(18,2)",
    )


def test_sql_and_json_literals(spark):
    assert_function_results(
        spark,
        text.sql_literal,
        {"D'Or": "'D''Or'", "a\\'; --": "'a\\\\''; --'", "": "NULL", None: "NULL"},
    )
    assert_function_results(
        spark,
        text.json_string,
        {'["é"]\n': '"[\\"é\\"]\\n"', "\x01/": '"\\u0001/"', None: '""'},
    )


def test_contains_keyword_matches_uppercase_comparison(spark):
    labels = [
        "sinistros a liquidar",
        "pré-EVENTO",
        "ſınıstro",
        "SİNİSTRO",
        "even to",
        "",
    ]
    assert_function_results(
        spark,
        text.contains_keyword,
        {label: by_hand.is_claims(label) for label in labels} | {None: None},
    )
    assert_function_results(
        spark,
        lambda label: text.contains_keyword(label, ["provisão (x)"]),
        {"PROVISÃO (X)": True, "x": False},
    )


def test_name_normalization(spark):
    assert_function_results(
        spark,
        text.fold_name,
        {"  SAÚDE   Ação ": "saude acao", "SAÚDE": "saude", "Łº\t": "łº\t", None: None},
    )
    assert_function_results(spark, text.fold_name, {None: None})


def test_validate_tax_ids(spark, either_ansi_mode):
    # All of these tax IDs are synthetic test data.
    valid = ["11.222.333/0001-81", "11222333000181", "01234567000195"]
    invalid = [
        "11222333000171",
        "11222333000182",
        "1234567000195",
        "11222333000181.0",
        "0" * 14,
        "",
        None,
    ]
    rng = random.Random(2)
    candidates = [
        f"{base:012d}{checksum:02d}"
        for base in rng.sample(range(10**12), 40)
        for checksum in range(100)
    ]
    tax_ids = spark.createDataFrame(
        [(tax_id,) for tax_id in valid + invalid + candidates], "tax_id string"
    )
    flags = dict(validate_tax_ids(tax_ids).select("tax_id", "tax_id_valid").collect())
    assert [flags[tax_id] for tax_id in valid + invalid] == [True] * len(valid) + [
        False
    ] * len(invalid)
    assert flags == {tax_id: by_hand.is_valid_tax_id(tax_id) for tax_id in flags}
    assert sum(map(flags.get, candidates)) == 40


def test_quarter_index_round_trip(spark):
    def get_next_quarter(year, quarter):
        index = periods.quarter_index(year, quarter) + 1
        return struct(
            periods.year_from_index(index),
            periods.quarter_from_index(index),
            periods.start_date_from_index(index),
        )

    cases = {
        (2024, "4T"): (2025, "1T", date(2025, 1, 1)),
        (2024, "2T"): (2024, "3T", date(2024, 7, 1)),
    }
    assert_function_results(spark, get_next_quarter, cases, "int string")
