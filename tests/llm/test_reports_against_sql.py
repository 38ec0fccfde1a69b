"""Compare reports that can be expressed in SQL with their DuckDB reference queries."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarterbook.llm import queries, queries_sql
from quarterbook.sources.tables import table_path
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", ["exact_neighbours", "near_duplicate_classes"])
def test_report_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings"):
            conn.register(table_name, pq.read_table(table_path(sample_dir, table_name)))
        expected = pa.table(conn.sql(getattr(queries_sql, name.upper())).arrow())
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
