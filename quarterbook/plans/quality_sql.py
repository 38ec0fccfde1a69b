"""DuckDB reference SQL for the data quality queries."""

from quarterbook.plans.inputs_sql import (
    VALIDATED_LEDGER,
    OPERATORS,
    SUMMARY_ROWS,
    TYPED_LINES,
    digits_only_sql,
    growth_pct_sql,
    total,
    valid_tax_id_sql,
)

DEDUP_REGISTRY = f"""
WITH {OPERATORS}
SELECT entity_id, o.row_no, o.tax_id, o.legal_name, o.category, o.state_code, count(*) AS n_rows,
       bool_or(o.tax_id IS DISTINCT FROM r.tax_id OR o.legal_name IS DISTINCT FROM r.legal_name
               OR o.category IS DISTINCT FROM r.category
               OR o.state_code IS DISTINCT FROM r.state_code) AS has_conflict
FROM operators o JOIN operator_registry r USING (entity_id) GROUP BY ALL"""

VALIDATE_TAX_IDS = f"""
SELECT *, {valid_tax_id_sql("tax_digits")} AS tax_id_valid
FROM (SELECT row_no, entity_id, {digits_only_sql("tax_id")} AS tax_digits FROM operator_registry)"""

QUALITY_COUNTS = f"""
WITH {VALIDATED_LEDGER}
SELECT count(*) AS n_rows, count(*) FILTER (tax_id_valid AND amount_valid) AS n_valid,
       count(*) FILTER (NOT tax_id_valid) AS n_bad_tax_id, count(*) FILTER (NOT amount_valid) AS n_bad_amount
FROM checked"""

FIND_KEY_VIOLATIONS = """
SELECT table_name, key_value, count(*) AS n_rows
FROM (SELECT 'operator_registry' AS table_name, entity_id AS key_value FROM operator_registry
      UNION ALL SELECT 'statement_lines', line_id FROM statement_lines)
GROUP BY ALL HAVING count(*) > 1 OR key_value IS NULL"""

FIND_ORPHANS = """
SELECT row_id, entity_id, ref_year, ref_quarter, amount
FROM expense_ledger ANTI JOIN operator_registry USING (entity_id) WHERE entity_id IS NOT NULL"""

FIND_OVERSIZE_VALUES = f"""
WITH {OPERATORS},
keyed AS (SELECT * FROM expense_ledger WHERE entity_id IS NOT NULL),
cells (table_name, source_id, column_name, cell, max_chars) AS (
    SELECT 'operator_registry', row_no, 'tax_id', tax_id, 20 FROM operators
    UNION ALL SELECT 'operator_registry', row_no, 'legal_name', legal_name, 255 FROM operators
    UNION ALL SELECT 'operator_registry', row_no, 'category', category, 100 FROM operators
    UNION ALL SELECT 'operator_registry', row_no, 'state_code', state_code, 2 FROM operators
    UNION ALL SELECT 'expense_ledger', row_id, 'ref_quarter', ref_quarter, 2 FROM keyed
    UNION ALL SELECT 'expense_ledger', row_id, 'description', description, 255 FROM keyed)
SELECT table_name, source_id, column_name, length(cell)::INT AS n_chars, max_chars
FROM cells WHERE length(cell) > max_chars"""

FIND_DUPLICATE_FILES = """
SELECT file_id, file_path,
       first_value(file_id) OVER (PARTITION BY file_bytes ORDER BY landed_at, file_id) AS original_id,
       octet_length(file_bytes) AS n_bytes, count(*) OVER (PARTITION BY file_bytes) AS n_files
FROM statement_files WHERE octet_length(file_bytes) > 0 QUALIFY file_id != original_id"""

FIND_REPEATED_EXPENSES = """
SELECT min(row_id) AS first_row_id, entity_id, ref_year, ref_quarter, amount, description,
       count(*) AS n_rows, (sum(amount) - amount)::DECIMAL(28,2) AS excess
FROM expense_ledger WHERE entity_id IS NOT NULL AND amount != 0
GROUP BY entity_id, ref_year, ref_quarter, amount, description HAVING count(*) > 1"""

FIND_TAX_ID_CONFLICTS = f"""
WITH {VALIDATED_LEDGER}
SELECT tax_digits, count(DISTINCT legal_name) AS n_names, count(DISTINCT entity_id) AS n_entities,
       first(legal_name ORDER BY filed_at DESC, row_id DESC) FILTER (legal_name IS NOT NULL) AS latest_name,
       {total()} AS total
FROM checked WHERE tax_id_valid GROUP BY tax_digits HAVING n_names > 1 OR n_entities > 1"""

RECONCILE_TOTALS = f"""
WITH {VALIDATED_LEDGER}, {OPERATORS}
SELECT ref_year, ref_quarter, {total()} AS ledger_total,
       {total(where="c.entity_id IS NULL")} AS keyless_total,
       {total(where="c.entity_id IS NOT NULL AND row_no IS NULL")} AS orphan_total,
       {total(where="row_no IS NOT NULL")} AS joined_total,
       {total(where="NOT amount_valid")} AS bad_amount_total,
       {total(where="amount_valid AND NOT tax_id_valid")} AS bad_tax_id_total,
       {total(where="amount_valid AND tax_id_valid AND c.legal_name IS NULL")} AS nameless_total,
       {total(where="amount_valid AND tax_id_valid AND c.legal_name IS NOT NULL")} AS summary_total
FROM checked c LEFT JOIN operators o ON c.entity_id = o.entity_id GROUP BY ref_year, ref_quarter"""

EXPENSE_OUTLIERS = f"""
WITH {SUMMARY_ROWS}
SELECT row_id, legal_name, state_code, amount,
       (amount - avg(amount) OVER company) / nullif(stddev_samp(amount) OVER company, 0) AS z_score
FROM counted WINDOW company AS (PARTITION BY legal_name, state_code) QUALIFY abs(z_score) > 3"""

CHECK_ACCOUNT_SUMS = f"""
WITH {TYPED_LINES},
accounts AS (
    SELECT delivery_id, entity_id, account, {total()} AS balance
    FROM (SELECT DISTINCT * FROM typed) WHERE entity_id IS NOT NULL AND account != '' GROUP BY ALL),
children AS (
    SELECT p.*, c.balance AS child_balance
    FROM accounts c JOIN accounts p
      ON c.delivery_id = p.delivery_id AND c.entity_id = p.entity_id
     AND starts_with(c.account, p.account) AND c.account != p.account
    QUALIFY row_number() OVER (
        PARTITION BY c.delivery_id, c.entity_id, c.account ORDER BY length(p.account) DESC) = 1)
SELECT delivery_id, entity_id, account, balance, count(*) AS n_children,
       {total("child_balance")} AS children_total, (balance - children_total)::DECIMAL(28,2) AS difference
FROM children GROUP BY delivery_id, entity_id, account, balance HAVING difference != 0"""

LEAF_ACCOUNT_TOTALS = f"""
WITH {TYPED_LINES},
lines AS (SELECT DISTINCT * FROM typed WHERE entity_id IS NOT NULL),
subtotals AS (
    SELECT DISTINCT l.line_id, true AS is_subtotal FROM lines l JOIN lines other USING (delivery_id, entity_id)
    WHERE l.account != '' AND starts_with(other.account, l.account) AND other.account != l.account)
SELECT delivery_id, entity_id, {total()} AS keyword_total,
       {total(where="is_subtotal IS NULL")} AS leaf_total, count(is_subtotal) AS n_subtotals
FROM lines LEFT JOIN subtotals USING (line_id) WHERE is_claims GROUP BY ALL"""

RECOVER_GROUPED_AMOUNTS = rf"""
WITH {TYPED_LINES},
claims AS (
    SELECT *, regexp_full_match(amount_text, '-?[0-9]{{1,3}}(\.[0-9]{{3}}){{1,4}},[0-9]{{2}}') AS is_grouped,
           if(is_grouped, try_cast(replace(replace(amount_text, '.', ''), ',', '.') AS DECIMAL(18,2)), amount)
               AS corrected
    FROM typed WHERE is_claims)
SELECT entity_id, ref_year, ref_quarter, count(*) FILTER (is_grouped) AS n_grouped,
       {total()} AS default_total, {total("corrected")} AS corrected_total
FROM claims GROUP BY ALL HAVING n_grouped > 0"""

RESTATEMENT_IMPACT = f"""
WITH {TYPED_LINES},
balances AS (
    SELECT entity_id, ref_year, ref_quarter, account,
           first(amount ORDER BY landed_at, line_id) != last(amount ORDER BY landed_at, line_id) AS restated,
           first(if(is_claims, amount, 0) ORDER BY landed_at, line_id) AS first_amount,
           last(if(is_claims, amount, 0) ORDER BY landed_at, line_id) AS last_amount
    FROM typed WHERE entity_id IS NOT NULL AND account != '' GROUP BY ALL),
periods AS (
    SELECT entity_id, ref_year, ref_quarter, count(*) AS n_accounts, count(*) FILTER (restated) AS n_restated,
           {total("first_amount")} AS first_claims, {total("last_amount")} AS current_claims
    FROM balances GROUP BY ALL)
SELECT *, {growth_pct_sql("first_claims", "current_claims")} AS change_pct FROM periods WHERE n_restated > 0"""
