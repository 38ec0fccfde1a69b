"""DuckDB reference SQL for the statement feed queries."""

from quarterbook.plans.inputs_sql import OPERATORS, TYPED_LINES

PARSE_STATEMENT_LINES = f"""
WITH {TYPED_LINES}
SELECT line_id, entity_id, ref_year, ref_quarter, amount, description FROM typed WHERE is_claims"""

ENRICH_WITH_REGISTRY = f"""
WITH {TYPED_LINES}, {OPERATORS}
SELECT line_id, entity_id, ref_year, ref_quarter, amount, description,
       tax_id, legal_name, coalesce(state_code, 'N/A') AS state_code
FROM typed LEFT JOIN operators USING (entity_id) WHERE is_claims"""
