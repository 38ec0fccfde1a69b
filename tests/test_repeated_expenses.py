"""Test that duplicate ledger rows are grouped exactly, while other rows are shuffled only as hashes."""

import pytest
from pyspark.sql.functions import col

from quarterbook.operators import audits, bloom
from tests.support import (
    assert_same_rows,
    create_df,
    make_ledger_rows,
    money,
    get_shuffle_columns,
)


@pytest.fixture
def odd_ledger(spark):
    dupes = [
        {"description": None},
        {"description": ""},
        {"amount": -2, "row_id": 100},
        {"ref_year": None, "ref_quarter": None},
        {"entity_id": None},
        {"amount": None},
        {"amount": 0},
    ]
    # Hashing skips nulls, so the last two rows are distinct but their hashes collide.
    uniques = [
        {"description": "Eventos"},
        {"description": "EVENTOS"},
        {"ref_quarter": "2T", "description": None},
        {"ref_quarter": None, "description": "2T"},
    ]
    return create_df(
        spark, "expense_ledger", make_ledger_rows(*dupes, *uniques, *dupes, dupes[0])
    ).repartition(3)


@pytest.mark.parametrize("filter_words", [bloom.MAX_FILTER_WORDS, 1])
def test_saturated_bloom_filter_does_not_change_results(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "MAX_FILTER_WORDS", filter_words)
    ledger = create_df(
        spark,
        "expense_ledger",
        make_ledger_rows(*({"amount": 1 + n % 700} for n in range(1000))),
    )
    duplicates = audits.find_duplicate_expenses(ledger).select("first_row_id", "n_rows")
    assert_same_rows(duplicates, [(n, 2) for n in range(1, 301)])


def test_handles_nulls_duplicate_ids_and_hash_collisions(odd_ledger):
    expected = [
        (1, 1, 2025, "1T", money(1), None, 3, money(2)),
        (2, 1, 2025, "1T", money(1), "", 2, money(1)),
        (100, 1, 2025, "1T", money(-2), "Eventos", 2, money(-2)),
        (4, 1, None, None, money(1), "Eventos", 2, money(1)),
    ]
    assert_same_rows(audits.find_duplicate_expenses(odd_ledger), expected)


def test_empty_ledger_has_no_duplicates(spark):
    assert (
        audits.find_duplicate_expenses(create_df(spark, "expense_ledger", [])).collect()
        == []
    )


def test_most_unique_rows_are_filtered_before_description_shuffle(spark, monkeypatch):
    ledger = create_df(
        spark,
        "expense_ledger",
        make_ledger_rows(*({"amount": 1 + n % 4900} for n in range(5000))),
    )
    df_class, input_dfs = type(ledger), {}
    group_by = df_class.groupBy
    monkeypatch.setattr(
        df_class,
        "groupBy",
        lambda df, *cols: group_by(input_dfs.setdefault(str(cols[-1]), df), *cols),
    )
    result = audits.find_duplicate_expenses(ledger)
    assert (
        sum("description#" in columns for columns in get_shuffle_columns(result)) == 1
    )
    assert input_dfs["description"].filter(col("amount") > 100).count() < 250
