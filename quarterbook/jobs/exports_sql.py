"""DuckDB reference queries for the results of the export jobs."""

from quarterbook.plans.inputs_sql import OPERATORS, PERIOD_START, total


def _quote_sql_literal(text: str) -> str:
    escaped = rf"replace(replace(nullif({text}, ''), '\', '\\'), '''', '''''')"
    return f"coalesce('''' || {escaped} || '''', 'NULL')"


def _quote_csv_field(text: str) -> str:
    quoted = f"""'"' || replace({text}, '"', '""') || '"'"""
    return (
        rf"""coalesce(if(regexp_matches({text}, '[;"\r\n]'), {quoted}, {text}), '')"""
    )


EXPORT_SQL_INSERTS = f"""
WITH {OPERATORS}
SELECT 'entity' AS kind, row_no AS source_id,
       'INSERT INTO operadoras (registro_ans, cnpj, razao_social, uf) VALUES ('
       || concat_ws(', ', entity_id, {_quote_sql_literal("tax_id")}, {_quote_sql_literal("legal_name")}, {_quote_sql_literal("state_code")})
       || ');' AS statement
FROM operators
UNION ALL
SELECT 'expense', row_id,
       'INSERT INTO demonstracoes_contabeis '
       || '(registro_ans, ano, trimestre, data_referencia, valor_despesa, descricao) VALUES ('
       || concat_ws(', ', entity_id, ref_year, {_quote_sql_literal("ref_quarter")}, '''' || {PERIOD_START} || '''',
                    coalesce(amount, 0)::DECIMAL(18,2), {_quote_sql_literal("description")})
       || ');'
FROM expense_ledger WHERE entity_id IS NOT NULL"""

EXPORT_CONSOLIDATED = f"""
SELECT concat_ws(';', {_quote_csv_field("entity_id::VARCHAR")}, ref_year, {_quote_csv_field("ref_quarter")},
                 {_quote_csv_field("amount::VARCHAR")}, {_quote_csv_field("description")}, {_quote_csv_field("tax_id")},
                 {_quote_csv_field("legal_name")}, {_quote_csv_field("state_code")}) AS record
FROM expense_ledger"""

EXPORT_JSON_RECORDS = """
SELECT row_id, entity_id,
       '{"Ano":' || ref_year || ',"Trimestre":' || to_json(ref_quarter)
       || ',"Valor Despesas":' || coalesce(amount::VARCHAR, '""')
       || ',"Descricao":' || to_json(coalesce(description, '')) || '}' AS json_text
FROM expense_ledger"""

EXPENSE_OVERVIEW = f"""
SELECT 0 AS rank_no, NULL::VARCHAR AS state_code, {total()} AS total FROM expense_ledger
UNION ALL
SELECT row_number() OVER (ORDER BY total DESC, state_code)::INT AS rank_no, *
FROM (SELECT state_code, {total()} AS total FROM expense_ledger WHERE state_code != 'N/A' GROUP BY state_code)
QUALIFY rank_no <= 5"""
