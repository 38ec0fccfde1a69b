"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import re
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from quarterbook.sources.tables import SCHEMAS, table_path

# Synthetic tax IDs with valid check digits.
VALID_TAX_ID = "11222333000181"
OTHER_VALID_TAX_ID = "01234567000195"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns]),
    )


def add_rows(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    path = Path(table_path(data_dir, table_name))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows), path / f"{len(list(path.iterdir())):04d}.parquet"
    )


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every table and return the data directory. Tables that are not specified are written empty."""
    for table_name in SCHEMAS:
        add_rows(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def create_df(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def make_ledger_rows(*rows: dict) -> list[dict]:
    """Build ledger rows with sequential row IDs, using defaults for unspecified fields."""
    defaults = {
        "entity_id": 1,
        "ref_year": 2025,
        "ref_quarter": "1T",
        "description": "Eventos",
        "tax_id": VALID_TAX_ID,
        "legal_name": "ALFA",
        "state_code": "SP",
        "filed_at": datetime(2025, 5, 1),
    }
    return [
        {**defaults, "row_id": row_id, **row, "amount": money(row.get("amount", 1))}
        for row_id, row in enumerate(rows, 1)
    ]


def make_registry_rows(*rows: dict) -> list[dict]:
    return [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)]


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def collect_tuples(table) -> list[tuple]:
    """Return the rows of a DataFrame or an Arrow table as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_columns(df) -> list[str]:
    """Return the input columns of each shuffle in the query plan, one string per shuffle."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df))


def run_sql(
    data_dir: str, sql: str, table_overrides: dict[str, pa.Table] | None = None
) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.register(
                table_name,
                (table_overrides or {}).get(
                    table_name, pq.read_table(table_path(data_dir, table_name))
                ),
            )
        return pa.table(conn.sql(sql).arrow())


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets. Floats are compared with a tolerance; other values must be equal."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


@contextmanager
def settings(spark, changed: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _sort_key(row: tuple) -> str:
    return repr(
        [
            value + 0 if isinstance(value, Decimal) else value
            for value in row
            if not isinstance(value, float)
        ]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
