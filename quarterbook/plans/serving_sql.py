"""DuckDB reference SQL for the search, lookup and report queries."""

from quarterbook.plans.inputs_sql import OPERATORS, RESOLVED_REQUESTS

_MATCHES = f"""{OPERATORS},
searches AS (
    SELECT DISTINCT request_id, lower(coalesce(search_term, '')) AS term,
           coalesce(page_no, 1) AS page, coalesce(page_size, 10) AS size, page >= 1 AND size >= 1 AS accepted
    FROM lookup_requests WHERE route = 'search'),
searched AS MATERIALIZED (
    SELECT row_no, lower(legal_name) AS name, tax_id, entity_id::VARCHAR AS number FROM operators),
matches AS (
    SELECT term, row_no, row_number() OVER (PARTITION BY term ORDER BY row_no) AS match_no
    FROM (SELECT DISTINCT term FROM searches)
    JOIN searched ON contains(name, term) OR contains(tax_id, term) OR contains(number, term))"""

SEARCH_ENTITIES_PAGED = f"""
WITH {_MATCHES}
SELECT request_id, match_no, entity_id, coalesce(tax_id, '') AS tax_id,
       coalesce(legal_name, '') AS legal_name, coalesce(state_code, '') AS state_code
FROM searches JOIN matches USING (term) JOIN operators USING (row_no)
WHERE accepted AND match_no > (page::BIGINT - 1) * size AND match_no <= page::BIGINT * size"""

PAGE_METADATA = f"""
WITH {_MATCHES}
SELECT request_id, page AS page_no, size AS page_size, accepted,
       CASE WHEN accepted THEN count(match_no) END AS n_matches,
       CASE WHEN accepted THEN ceil(count(match_no) / size)::BIGINT END AS total_pages
FROM searches LEFT JOIN matches USING (term) GROUP BY request_id, page, size, accepted"""

SEARCH_ENTITIES_REGEX = f"""
WITH {OPERATORS}
SELECT entity_id, row_number() OVER (ORDER BY row_no) AS match_no, tax_id, legal_name, state_code
FROM (SELECT *, '(?s)sa.de.*s[./]a|^0[0-9]|77$' AS pattern FROM operators)
WHERE regexp_matches(lower(legal_name), pattern) OR regexp_matches(tax_id, pattern)
   OR regexp_matches(entity_id::VARCHAR, pattern)"""

RESOLVE_IDENTIFIERS = f"""
WITH {RESOLVED_REQUESTS}
SELECT request_id, entity_id, matched_by, tax_id, legal_name, category, state_code FROM resolved"""

ENTITY_HISTORY = f"""
WITH {RESOLVED_REQUESTS}
SELECT entity_id, row_number() OVER (PARTITION BY entity_id ORDER BY ref_year, ref_quarter, row_id) AS seq_no,
       ref_year, ref_quarter, coalesce(amount, 0)::DECIMAL(18,2) AS amount,
       coalesce(description, '') AS description
FROM expense_ledger WHERE entity_id IN (SELECT entity_id FROM resolved WHERE route = 'history')"""

FORMAT_EXPENSE_REPORT = """
SELECT row_id, entity_id, ref_quarter || '/' || ref_year AS period_label,
       coalesce(description, '') AS description,
       if(amount < 0, '-', '') || replace(format('{:,}', cents // 100), ',', '.')
           || format(',{:02d}', cents % 100) AS amount_text
FROM (SELECT *, abs(coalesce(amount, 0)::DECIMAL(28,2) * 100)::BIGINT AS cents FROM expense_ledger)"""
