"""DuckDB reference SQL for the results of the table-maintenance jobs."""

from quarterbook.plans.inputs_sql import OPERATORS, TYPED_LINES, total

RELOAD_PERIODS = f"""
WITH {TYPED_LINES},
batch AS (SELECT * FROM typed WHERE is_claims AND entity_id IS NOT NULL),
facts AS (
    SELECT entity_id, ref_year, ref_quarter, amount, true AS reloaded FROM batch
    UNION ALL
    SELECT entity_id, ref_year, ref_quarter, amount, false
    FROM expense_ledger ANTI JOIN batch USING (ref_year, ref_quarter) WHERE entity_id IS NOT NULL)
SELECT entity_id, ref_year, ref_quarter, count(*) AS n_rows, {total()} AS total, reloaded
FROM facts GROUP BY ALL"""

UPSERT_RESTATEMENTS = f"""
WITH {TYPED_LINES}
SELECT entity_id, ref_year, ref_quarter, account, line_id, amount, description
FROM typed WHERE entity_id IS NOT NULL AND account != ''
QUALIFY row_number() OVER (
    PARTITION BY entity_id, ref_year, ref_quarter, account ORDER BY landed_at DESC, line_id DESC) = 1"""

REFRESH_ENRICHMENT = f"""
WITH {OPERATORS}
SELECT row_id, entity_id, o.tax_id, o.legal_name, coalesce(o.state_code, 'N/A') AS state_code,
       if(l.tax_id IS NULL AND l.legal_name IS NULL, 'filled', 'changed') AS repair
FROM expense_ledger l JOIN operators o USING (entity_id)
WHERE l.tax_id IS DISTINCT FROM o.tax_id OR l.legal_name IS DISTINCT FROM o.legal_name
   OR l.state_code IS DISTINCT FROM coalesce(o.state_code, 'N/A')"""
