"""DuckDB reference SQL for the results of the validation and summary jobs."""

from quarterbook.plans.inputs_sql import (
    VALIDATED_LEDGER,
    SUMMARY_MEASURES,
    SUMMARY_ROWS,
)

SUMMARIZE_EXPENSES = f"""
WITH {SUMMARY_ROWS}
SELECT *, row_number() OVER (ORDER BY total DESC, legal_name, state_code) AS rank_no
FROM (SELECT legal_name, state_code, {SUMMARY_MEASURES} FROM counted GROUP BY legal_name, state_code)"""

VALIDATE_LEDGER_ROWS = f"""
WITH {VALIDATED_LEDGER}
SELECT row_id, coalesce(amount, 0)::DECIMAL(18,2) AS amount, tax_id_valid, amount_valid,
       tax_id_valid AND amount_valid AS is_valid
FROM checked"""

REFRESH_SUMMARY = f"""
WITH {SUMMARY_ROWS},
touched AS (SELECT DISTINCT year(filed_at)::INT AS load_year, legal_name, state_code FROM counted)
SELECT load_year, legal_name, state_code, {SUMMARY_MEASURES}
FROM touched JOIN counted USING (legal_name, state_code) WHERE year(filed_at) <= load_year
GROUP BY load_year, legal_name, state_code"""
