"""DuckDB reference queries for the streaming jobs' expected output after all input is processed."""

from quarterbook.plans.inputs_sql import (
    ABOVE_MARKET_TOTALS,
    OPERATORS,
    RESOLVED_REQUESTS,
    SUMMARY_MEASURES,
    SUMMARY_ROWS,
    TYPED_LINES,
    total,
)

STREAM_EXPENSE_SUMMARY = f"""
WITH {SUMMARY_ROWS}
SELECT legal_name, state_code, {SUMMARY_MEASURES}, max(filed_at) AS last_filed_at
FROM counted GROUP BY legal_name, state_code"""

STREAM_TOP_STATES = f"""
WITH states AS (SELECT ref_year, state_code, {total()} AS total FROM expense_ledger GROUP BY ALL),
years AS (SELECT ref_year, {total()} AS year_total FROM expense_ledger GROUP BY ALL)
SELECT ref_year, row_number() OVER (PARTITION BY ref_year ORDER BY total DESC, state_code)::INT AS rank_no,
       state_code, total, year_total
FROM states JOIN years USING (ref_year) WHERE state_code != 'N/A' QUALIFY rank_no <= 5"""

STREAM_ABOVE_MARKET = f"""
WITH {ABOVE_MARKET_TOTALS}
SELECT entity_id, ref_year, count(*)::INT AS n_hits, {total("total")} AS hit_total
FROM hits GROUP BY ALL HAVING count(*) >= 2"""

STREAM_DEDUP_STATEMENT_LINES = f"""
WITH {TYPED_LINES}, {OPERATORS}
SELECT DISTINCT line_id, entity_id, ref_year, ref_quarter, amount, description,
       row_no IS NOT NULL AS is_registered
FROM typed LEFT JOIN operators USING (entity_id) WHERE is_claims AND entity_id IS NOT NULL"""

STREAM_DAILY_QUALITY = f"""
WITH {TYPED_LINES}
SELECT landed_at::DATE AS landed_on, count(*) AS n_rows, count(*) FILTER (is_claims) AS n_claims,
       count(*) - count(description) AS n_no_description, count(*) - count(entity_id) AS n_bad_key,
       count(*) - count(read_amount) AS n_bad_amount
FROM typed GROUP BY ALL"""

STREAM_HISTORY_LOOKUPS = f"""
WITH {RESOLVED_REQUESTS},
histories AS (
    SELECT entity_id, count(*) AS n_rows, {total()} AS total,
           last(ref_quarter || '/' || ref_year ORDER BY ref_year, ref_quarter) AS latest_period
    FROM expense_ledger GROUP BY entity_id)
SELECT request_id, entity_id, coalesce(n_rows, 0) AS n_rows, coalesce(total, 0)::DECIMAL(28,2) AS total,
       latest_period
FROM asked LEFT JOIN resolved USING (request_id) LEFT JOIN histories USING (entity_id)
WHERE asked.route = 'history'"""
