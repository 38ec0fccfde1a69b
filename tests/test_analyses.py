"""Test the business rules of the analyses and lookups on inputs small enough to verify by hand."""

import statistics
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quarterbook.operators import (
    entities,
    facts,
    growth,
    history,
    market,
    regions,
    search,
    summary,
)
from tests.support import (
    assert_same_rows,
    create_df,
    make_ledger_rows,
    money,
    make_registry_rows,
    collect_tuples,
)


def create_ledger_df(spark, columns, *rows):
    return create_df(
        spark,
        "expense_ledger",
        make_ledger_rows(*(dict(zip(columns.split(), row)) for row in rows)),
    )


def create_entities_df(spark, columns, *rows):
    registry_rows = make_registry_rows(
        *(dict(zip(columns.split(), row)) for row in rows)
    )
    return entities.get_current_entities(
        create_df(spark, "operator_registry", registry_rows)
    )


def test_growth_requires_base_quarter_and_treats_missing_target_as_zero(spark):
    ledger_df = create_ledger_df(
        spark,
        "entity_id ref_quarter amount",
        (1, "1T", 100),
        (1, "3T", 150),
        (2, "1T", 100),
        (3, "3T", 9),
    )
    entities_df = create_entities_df(
        spark, "entity_id legal_name", (1, "A"), (2, "B"), (3, "C"), (1, "LATER")
    )
    top_growth_df = growth.top_growth(ledger_df, entities_df).select(
        "rank_no", "legal_name", "growth_pct"
    )
    assert collect_tuples(top_growth_df) == [(1, "A", 50), (2, "B", -100)]


def test_state_mean_per_entity_differs_from_mean_per_row(spark):
    ledger_df = create_ledger_df(spark, "entity_id amount", (1, 10), (1, 20), (2, 30))
    entities_df = create_entities_df(
        spark, "entity_id state_code", (1, "RJ"), (2, "RJ")
    )
    assert collect_tuples(regions.state_mean_per_entity(ledger_df, entities_df)) == [
        (1, "RJ", 60, 2, 30)
    ]
    assert collect_tuples(
        regions.rank_states_with_row_mean(ledger_df, entities_df)
    ) == [(1, "RJ", 60, 2, 20)]


def test_above_market_count_by_quarter_differs_from_count_by_row(spark):
    ledger_df = create_ledger_df(spark, "entity_id amount", (1, 100), (1, 100), (2, 10))
    assert collect_tuples(market.above_market_by_quarter(ledger_df)) == [(0,)]
    assert collect_tuples(market.count_above_market_by_row(ledger_df)) == [(1,)]


def test_quarters_are_aggregated_across_years_unless_period_includes_year(spark):
    ledger_df = create_ledger_df(
        spark,
        "entity_id ref_year amount",
        (1, 2024, 9),
        (1, 2025, 9),
        (2, 2024, 1),
        (2, 2025, 1),
    )
    assert collect_tuples(market.above_market_by_quarter(ledger_df)) == [(0,)]
    assert collect_tuples(
        market.above_market_by_quarter(ledger_df, period=["ref_year", "ref_quarter"])
    ) == [(1,)]


def test_unknown_states_are_included_in_total_but_excluded_from_ranking(spark):
    ledger_df = create_ledger_df(
        spark, "state_code amount", ("SP", 10), ("N/A", 80), (None, 10)
    )
    assert regions.build_overview(
        regions.compute_state_totals(ledger_df)
    ).collect() == [(100, [(1, "SP", 10)])]


@pytest.mark.parametrize(
    "amounts",
    [
        [10, 20, 30],
        [5, 5, 5, "5.01"],
        ["9999999.99", "10000000.00", "10000000.03"],
        ["9999999999999999.99", "9999999999999999.97"] * 200,
        ["9999999999999999.99", "0.01", "123456789.12"],
    ],
)
def test_statistics_are_exact_for_amounts_of_any_magnitude(spark, amounts):
    values = list(map(money, amounts))
    mean, stddev = (
        f(values).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for f in (statistics.mean, statistics.stdev)
    )
    result_df = summary.summarize_expenses(
        create_ledger_df(spark, "amount", *zip(amounts))
    )
    assert_same_rows(
        result_df, [("ALFA", "SP", sum(values), mean, float(stddev), len(values), 1)]
    )


def test_summary_defaults_to_unknown_state_when_column_is_missing(spark):
    result_df = summary.summarize_expenses(
        create_ledger_df(spark, "amount", (10,)).drop("state_code")
    )
    assert collect_tuples(result_df) == [("ALFA", "N/A", 10, 10, 0, 1, 1)]


def test_row_at_exactly_three_standard_deviations_is_not_an_outlier(spark):
    boundary_rows = [("6.1",), ("8.1",), *[("7.1",)] * 17]
    assert (
        collect_tuples(
            summary.find_expense_outliers(
                create_ledger_df(spark, "amount", *boundary_rows)
            )
        )
        == []
    )
    outliers_df = summary.find_expense_outliers(
        create_ledger_df(spark, "amount", *boundary_rows, ("7.1",))
    )
    assert_same_rows(outliers_df.select("row_id"), [(1,), (2,)])


def test_state_is_attached_only_when_column_is_missing(spark):
    ledger_df = create_ledger_df(
        spark, "entity_id state_code", (1, None), (2, "BA")
    ).select("entity_id", "state_code")
    entities_df = create_entities_df(spark, "entity_id state_code", (1, "RJ"))
    for input_df, expected in (
        (ledger_df, [None, "BA"]),
        (ledger_df.drop("state_code"), ["RJ", None]),
    ):
        result_df = entities.attach_state_if_missing(input_df, entities_df)
        assert_same_rows(
            result_df.select("entity_id", "state_code"), list(enumerate(expected, 1))
        )


def test_facts_use_default_description_only_when_column_is_missing(spark):
    ledger_df = create_ledger_df(spark, "description", (None,))
    assert facts.build_expenses(ledger_df).first().description is None
    assert (
        facts.build_expenses(ledger_df.drop("description")).first().description
        == "DESPESA GERAL"
    )


def test_search_term_is_literal_unless_regex_is_enabled(spark):
    entities_df = create_entities_df(
        spark,
        "entity_id legal_name tax_id",
        (1, "Saúde (SP)", None),
        (2, None, "0.5"),
        (305, "x", ""),
    )

    def search_ids(term, **options):
        return sorted(
            row.entity_id
            for row in search.search_entities(entities_df, term, **options).collect()
        )

    assert [
        search_ids("SAÚDE ("),
        search_ids("saude"),
        search_ids("0.5"),
        search_ids("0"),
        search_ids(""),
    ] == [[1], [], [2], [2, 305], [1, 2, 305]]
    assert search_ids("^sa.de|05$", regex=True) == [1, 305]


def test_pagination_returns_each_row_exactly_once(spark):
    pages = [
        [row.id for row in search.paginate(spark.range(25), ["id"], page_no).collect()]
        for page_no in (1, 2, 3, 4)
    ]
    assert pages == [list(range(10)), list(range(10, 20)), list(range(20, 25)), []]
    with pytest.raises(ValueError):
        search.paginate(spark.range(25), ["id"], page_size=0)


def test_pagination_handles_very_large_page_numbers_and_sizes(spark):
    assert search.paginate(spark.range(25), ["id"], 2**31 - 1, 2**40).collect() == []
    assert collect_tuples(
        search.paginate(spark.range(25), ["id"], 1, 2**31)
    ) == collect_tuples(spark.range(25))


def test_regex_dot_matches_newline(spark):
    entities_df = create_entities_df(
        spark, "entity_id legal_name", (1, "SAUDE\nX S.A"), (2, "SAUDE")
    )
    assert collect_tuples(
        search.search_entities(entities_df, "sa.de.*s[./]a", regex=True).select(
            "entity_id"
        )
    ) == [(1,)]


def test_search_request_pages_can_span_multiple_match_blocks(spark):
    entities_df = create_entities_df(
        spark,
        "entity_id legal_name",
        *((n, f"plano de saúde {n % 2}x") for n in range(1, 701)),
    )
    request_params = {
        1: ("", 2, 300),
        2: ("PLANO DE SAÚDE 1X", 1, 2**31 - 1),
        3: ("saúde", 128, 1),
        4: ("", 8, 100),
    }
    requests = [
        {
            "request_id": request_id,
            "route": "search",
            "search_term": term,
            "page_no": page_no,
            "page_size": page_size,
        }
        for request_id, (term, page_no, page_size) in request_params.items()
    ]
    pages_df = search.get_search_pages(
        search.parse_search_requests(create_df(spark, "lookup_requests", requests)),
        entities_df,
    )
    expected = (
        [(1, n, n) for n in range(301, 601)]
        + [(2, n, 2 * n - 1) for n in range(1, 351)]
        + [(3, 128, 128)]
    )
    assert_same_rows(pages_df.select("request_id", "match_no", "entity_id"), expected)


def test_reverting_to_earlier_values_creates_new_version(spark):
    timestamps = [datetime(2026, 1, day) for day in (1, 2, 3, 3)]
    records_df = spark.createDataFrame(
        [
            (1, file_id, 1, landed_at, None, "A", None, state)
            for file_id, (landed_at, state) in enumerate(
                zip(timestamps, ["SP", "SP", None, "SP"])
            )
        ],
        "entity_id bigint, file_id bigint, record_no bigint, landed_at timestamp_ntz, "
        "tax_id string, legal_name string, category string, state_code string",
    )
    assert_same_rows(
        history.registry_history(records_df).select(
            "version_no", "state_code", "valid_from", "valid_to"
        ),
        [
            (1, "SP", timestamps[0], timestamps[2]),
            (2, None, timestamps[2], timestamps[2]),
            (3, "SP", timestamps[2], None),
        ],
    )
