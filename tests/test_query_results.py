"""Compare each exact-match query with its SQL or row-by-row reference implementation."""

import pytest

from tests.expected import EXACT_MATCH_QUERIES, QUERIES, assert_expected
from tests.support import settings


@pytest.mark.parametrize("name", EXACT_MATCH_QUERIES)
def test_matches_reference_on_sample_tables(spark, sample_dir, name):
    assert_expected(name, QUERIES[name](spark, sample_dir), sample_dir)


@pytest.mark.parametrize("name", EXACT_MATCH_QUERIES)
def test_matches_reference_on_edge_cases_without_broadcasts(
    spark, as_if_large, awkward_dir, name
):
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert_expected(name, QUERIES[name](spark, awkward_dir), awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in EXACT_MATCH_QUERIES:
        assert_expected(name, result, empty_dir)
    else:
        assert result.collect() == []
