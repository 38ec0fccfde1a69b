"""Format ledger rows as report lines, JSON records and SQL statements."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, expr, lit

from quarterbook.functions.money import format_money
from quarterbook.functions.periods import period_label
from quarterbook.functions.text import json_string, sql_literal

# Maps column names to JSON field names in a history response.
JSON_MEMBERS = {
    "ref_year": "Ano",
    "ref_quarter": "Trimestre",
    "amount": "Valor Despesas",
    "description": "Descricao",
}

# Target SQL table names and source-to-target column mappings.
SQL_ENTITY_TABLE = "operadoras"
SQL_ENTITY_COLUMNS = {
    "entity_id": "registro_ans",
    "tax_id": "cnpj",
    "legal_name": "razao_social",
    "state_code": "uf",
}
SQL_EXPENSE_TABLE = "demonstracoes_contabeis"
SQL_EXPENSE_COLUMNS = {
    "entity_id": "registro_ans",
    "ref_year": "ano",
    "ref_quarter": "trimestre",
    "period_start": "data_referencia",
    "amount": "valor_despesa",
    "description": "descricao",
}


def format_expense_report(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        "row_id",
        "entity_id",
        period_label().alias("period_label"),
        expr("coalesce(description, '') AS description"),
        format_money("amount").alias("amount_text"),
    )


def with_json_text(
    df: DataFrame, field_mapping: Mapping[str, str] = JSON_MEMBERS
) -> DataFrame:
    """Serialize each row as a JSON object in ``json_text``. Nulls of any type become empty strings."""
    dtypes = dict(df.dtypes)

    def to_json_value(name: str) -> Column:
        return (
            json_string(name)
            if dtypes[name] == "string"
            else expr(f"""coalesce(string(`{name}`), '""')""")
        )

    json_fields = (
        concat(lit(f'"{json_key}":'), to_json_value(name))
        for name, json_key in field_mapping.items()
    )
    return df.withColumn(
        "json_text", concat(lit("{"), concat_ws(",", *json_fields), lit("}"))
    )


def with_insert_statement(
    df: DataFrame, table_name: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Add a ``statement`` column with each row's MySQL INSERT for the given table and column mapping."""
    dtypes = dict(df.dtypes)

    def to_sql_value(name: str) -> Column:
        if dtypes[name] == "string":
            return sql_literal(name)
        quote = "'" if dtypes[name] == "date" else ""
        return coalesce(
            concat(lit(quote), col(name).cast("string"), lit(quote)), lit("NULL")
        )

    insert_prefix = lit(
        f"INSERT INTO {table_name} ({', '.join(column_mapping.values())}) VALUES ("
    )
    return df.withColumn(
        "statement",
        concat(
            insert_prefix,
            concat_ws(", ", *map(to_sql_value, column_mapping)),
            lit(");"),
        ),
    )
