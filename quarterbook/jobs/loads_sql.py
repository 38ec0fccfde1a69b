"""DuckDB reference SQL for the result of the warehouse load."""

from quarterbook.plans.inputs_sql import OPERATORS, PERIOD_START

LOAD_STAR_SCHEMA = f"""
WITH {OPERATORS}
SELECT row_number() OVER (ORDER BY row_id) AS expense_id, entity_id, ref_year, ref_quarter,
       {PERIOD_START} AS period_start, coalesce(amount, 0)::DECIMAL(18,2) AS amount, description,
       o.tax_id, o.legal_name, o.category, o.state_code, row_no IS NULL AS is_orphan
FROM expense_ledger LEFT JOIN operators o USING (entity_id) WHERE entity_id IS NOT NULL"""
