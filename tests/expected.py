"""Expected results for the named queries that can be checked exactly."""

from quarterbook.catalog import get_query_registry
from quarterbook.jobs import exports_sql, loads_sql, maintenance_sql, summarize_sql
from quarterbook.plans import (
    analytics_sql,
    ingestion_sql,
    modelling_sql,
    quality_sql,
    serving_sql,
)
from quarterbook.streaming import results_sql
from tests import by_hand
from tests.support import assert_same_rows, run_sql

QUERIES = get_query_registry()

_SQL_MODULES = (
    *(analytics_sql, ingestion_sql, modelling_sql, quality_sql, serving_sql),
    *(exports_sql, loads_sql, maintenance_sql, summarize_sql, results_sql),
)
SQL = {
    name: getattr(module, name.upper())
    for module in _SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}
EXACT_MATCH_QUERIES = [
    name for name in QUERIES if name in SQL or hasattr(by_hand, name)
]


def assert_expected(name: str, result_df, data_dir: str) -> None:
    if name in SQL:
        actual = result_df.toArrow()
        expected = run_sql(data_dir, SQL[name])
        assert list(zip(actual.schema.names, actual.schema.types)) == list(
            zip(expected.schema.names, expected.schema.types)
        )
        assert_same_rows(actual, expected)
    else:
        assert_same_rows(result_df, getattr(by_hand, name)(data_dir))
