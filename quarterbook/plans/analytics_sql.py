"""DuckDB reference SQL for the growth, regional and market queries."""

from quarterbook.plans.inputs_sql import (
    ABOVE_MARKET_TOTALS,
    OPERATORS,
    QUARTERLY_TOTALS,
    REGISTERED_ROWS,
    TYPED_LINES,
    growth_pct_sql,
    ratio_sql,
    total,
)

_BASE_AND_TARGET = f"""{total(where="ref_quarter = '1T'")} AS base_total,
    {total(where="ref_quarter = '3T'")} AS target_total"""

TOP_GROWTH = f"""
WITH {REGISTERED_ROWS},
names AS (SELECT legal_name, {_BASE_AND_TARGET} FROM registered WHERE ref_year = 2025 GROUP BY legal_name),
grown AS (SELECT *, {growth_pct_sql("base_total", "target_total")} AS growth_pct FROM names WHERE base_total > 0)
SELECT row_number() OVER (ORDER BY growth_pct DESC, legal_name NULLS LAST)::INT AS rank_no, *
FROM grown QUALIFY rank_no <= 5"""

TOP_GROWTH_FOLDED_NAMES = f"""
WITH {REGISTERED_ROWS},
names AS (
    SELECT ref_year, lower(strip_accents(legal_name)) AS name_key,
           count(DISTINCT entity_id) AS n_entities, {_BASE_AND_TARGET}
    FROM registered GROUP BY ALL),
grown AS (SELECT *, {growth_pct_sql("base_total", "target_total")} AS growth_pct FROM names WHERE base_total > 0)
SELECT ref_year,
       row_number() OVER (PARTITION BY ref_year ORDER BY growth_pct DESC, name_key NULLS LAST)::INT AS rank_no,
       name_key, n_entities, base_total, target_total, growth_pct
FROM grown QUALIFY rank_no <= 5"""

QUARTER_TOTALS = f"""
WITH {REGISTERED_ROWS},
years AS (
    SELECT legal_name, ref_year,
           {total(where="ref_quarter = '1T'")} AS total_1t, {total(where="ref_quarter = '2T'")} AS total_2t,
           {total(where="ref_quarter = '3T'")} AS total_3t, {total(where="ref_quarter = '4T'")} AS total_4t
    FROM registered GROUP BY ALL)
SELECT *, {growth_pct_sql("total_1t", "total_3t")} AS growth_pct FROM years"""

ENTITY_GROWTH_SERIES = f"""
WITH {QUARTERLY_TOTALS},
framed AS (
    SELECT q.entity_id, q.ref_year, q.ref_quarter, q.total,
           max(e.total) FILTER (q.step - e.step = 1 AND e.total > 0) AS quarter_before,
           max(e.total) FILTER (q.step - e.step = 4 AND e.total > 0) AS year_before,
           {total("e.total", "q.step - e.step <= 3")} AS trailing_total,
           count(*) FILTER (q.step - e.step <= 3)::INT AS trailing_quarters
    FROM quarterly q JOIN quarterly e ON q.entity_id = e.entity_id AND e.step <= q.step GROUP BY ALL)
SELECT entity_id, ref_year, ref_quarter, total, {growth_pct_sql("quarter_before", "total")} AS qoq_pct,
       {growth_pct_sql("year_before", "total")} AS yoy_pct, trailing_total, trailing_quarters
FROM framed"""

FILING_GAPS = f"""
WITH {QUARTERLY_TOTALS},
spans AS (SELECT entity_id, min(step) AS first_step, max(step) AS last_step FROM quarterly GROUP BY ALL),
due AS (SELECT *, unnest(generate_series(first_step, (SELECT max(step) FROM quarterly))) AS step FROM spans)
SELECT entity_id, (step // 4)::INT AS ref_year, (step % 4 + 1) || 'T' AS ref_quarter,
       step < last_step AS resumed
FROM due ANTI JOIN quarterly USING (entity_id, step)"""


def _top_states_sql(mean: str) -> str:
    return f"""
WITH {REGISTERED_ROWS},
states AS (
    SELECT state_code, {total()} AS total, count(DISTINCT entity_id) AS n_entities, count(*) AS n_rows
    FROM registered GROUP BY state_code)
SELECT row_number() OVER (ORDER BY total DESC, state_code NULLS LAST)::INT AS rank_no,
       state_code, total, n_entities, {mean} AS mean
FROM states QUALIFY rank_no <= 5"""


STATE_MEAN_PER_ENTITY = _top_states_sql(ratio_sql("total", "n_entities"))
STATE_MEAN_PER_ROW = _top_states_sql(f"{ratio_sql('total', 'n_rows')}::DECIMAL(18,2)")

STATE_CATEGORY_ROLLUP = f"""
WITH {REGISTERED_ROWS},
levels AS (
    SELECT ref_year, 'state_category' AS grain, state_code, category, entity_id, amount FROM registered
    UNION ALL SELECT ref_year, 'state', state_code, NULL, entity_id, amount FROM registered
    UNION ALL SELECT ref_year, 'category', NULL, category, entity_id, amount FROM registered
    UNION ALL SELECT ref_year, 'all', NULL, NULL, entity_id, amount FROM registered),
cells AS (
    SELECT ref_year, grain, state_code, category, {total()} AS total, count(DISTINCT entity_id) AS n_entities
    FROM levels GROUP BY ALL)
SELECT *, {ratio_sql("total", "n_entities")} AS mean FROM cells"""

TOP_ENTITIES_PER_STATE = f"""
WITH {REGISTERED_ROWS},
yearly AS (SELECT ref_year, state_code, entity_id, legal_name, {total()} AS total FROM registered GROUP BY ALL),
ranked AS (
    SELECT *, sum(total) OVER (PARTITION BY ref_year, state_code) AS state_total,
           row_number() OVER (PARTITION BY ref_year, state_code ORDER BY total DESC, entity_id)::INT AS rank_no
    FROM yearly)
SELECT ref_year, state_code, rank_no, entity_id, legal_name, total,
       CASE WHEN state_total > 0 THEN {ratio_sql("total * 100", "state_total")} END AS share_pct
FROM ranked WHERE rank_no <= 5"""

MARKET_CONCENTRATION = f"""
WITH {OPERATORS}, {QUARTERLY_TOTALS},
active AS (
    SELECT ref_year, ref_quarter, coalesce(state_code, 'N/A') AS state_code, total
    FROM quarterly JOIN operators USING (entity_id) WHERE total > 0),
shares AS (
    SELECT *, total / sum(total) OVER market AS share, row_number() OVER (market ORDER BY total DESC) AS place
    FROM active WINDOW market AS (PARTITION BY ref_year, ref_quarter, state_code))
SELECT ref_year, ref_quarter, state_code, count(*) AS n_entities, {total("total")} AS total,
       sum(share * share) AS hhi, sum(share) FILTER (place <= 5) AS top5_share
FROM shares GROUP BY ALL"""

MARKET_MEANS = f"""
WITH quarters AS (
    SELECT ref_quarter, {total()} AS total, count(*) AS n_rows, count(DISTINCT entity_id) AS n_entities
    FROM expense_ledger WHERE entity_id IS NOT NULL GROUP BY ref_quarter)
SELECT *, {ratio_sql("total", "n_entities")} AS mean_of_totals,
       {ratio_sql("total", "n_rows")}::DECIMAL(18,2) AS mean_of_rows
FROM quarters"""

COMPARE_TO_MARKET = f"""
WITH totals AS (
    SELECT entity_id, ref_year, ref_quarter, {total()} AS total
    FROM expense_ledger WHERE entity_id IS NOT NULL GROUP BY ALL),
markets AS (SELECT ref_year, ref_quarter, sum(total) AS market_total, count(*) AS n FROM totals GROUP BY ALL)
SELECT entity_id, ref_year, ref_quarter, total, {ratio_sql("market_total", "n")} AS market_mean
FROM totals JOIN markets USING (ref_year, ref_quarter) WHERE total * n > market_total"""


def _recurring_above_mean_sql(amounts_query: str) -> str:
    return f"""
WITH amounts AS ({amounts_query}),
hits AS (
    SELECT entity_id FROM amounts WHERE entity_id IS NOT NULL
    QUALIFY amount * count(*) OVER (PARTITION BY ref_quarter) > sum(amount) OVER (PARTITION BY ref_quarter))
SELECT count(*) AS n_entities FROM (SELECT entity_id FROM hits GROUP BY entity_id HAVING count(*) >= 2)"""


ABOVE_MARKET_BY_QUARTER = _recurring_above_mean_sql(
    f"SELECT entity_id, ref_quarter, {total()} AS amount FROM expense_ledger GROUP BY ALL"
)
ABOVE_MARKET_BY_ROW = _recurring_above_mean_sql(
    "SELECT entity_id, ref_quarter, coalesce(amount, 0)::DECIMAL(28,2) AS amount FROM expense_ledger"
)

ABOVE_MARKET_STREAKS = f"""
WITH {ABOVE_MARKET_TOTALS},
marked AS (
    SELECT *, make_date(ref_year, step % 4 * 3 + 1, 1) AS period_start,
           lag(step) OVER (PARTITION BY entity_id ORDER BY step) IS DISTINCT FROM step - 1 AS opens
    FROM hits),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY entity_id ORDER BY step) AS run FROM marked)
SELECT entity_id, min(period_start) AS first_start, max(period_start) AS last_start,
       count(*)::INT AS n_quarters, {total("total")} AS total
FROM runs GROUP BY entity_id, run HAVING count(*) >= 2"""

PEER_PERCENTILES = f"""
WITH {REGISTERED_ROWS},
yearly AS (SELECT entity_id, ref_year, category, {total()} AS total FROM registered GROUP BY ALL),
peers AS (SELECT ref_year, category, count(*) AS n, list(total ORDER BY total) AS totals FROM yearly GROUP BY ALL),
medians AS (
    SELECT ref_year, category, n, {ratio_sql("totals[(n + 1) // 2] + totals[n // 2 + 1]", "2")} AS peer_median
    FROM peers)
SELECT y.*, n AS n_peers,
       percent_rank() OVER (PARTITION BY y.ref_year, y.category ORDER BY total) AS share_below, peer_median
FROM yearly y JOIN medians m ON y.ref_year = m.ref_year AND y.category IS NOT DISTINCT FROM m.category"""

CLAIMS_RATIO = f"""
WITH {TYPED_LINES},
balances AS (
    SELECT * FROM typed WHERE entity_id IS NOT NULL AND account != ''
    QUALIFY row_number() OVER (
        PARTITION BY entity_id, ref_year, ref_quarter, account ORDER BY landed_at DESC, line_id DESC) = 1),
leaves AS (
    SELECT * FROM balances
    QUALIFY NOT starts_with(
        lead(account, 1, '') OVER (PARTITION BY entity_id, ref_year, ref_quarter ORDER BY account), account)),
totals AS (
    SELECT entity_id, ref_year, ref_quarter, {total(where="is_claims")} AS claims_total,
           {total(where="starts_with(account, '31')")} AS premium_total
    FROM leaves GROUP BY ALL),
markets AS (
    SELECT ref_year, ref_quarter, {ratio_sql("sum(claims_total) * 100", "sum(premium_total)")} AS market_pct
    FROM totals WHERE premium_total > 0 GROUP BY ALL)
SELECT totals.*, if(premium_total > 0, {ratio_sql("claims_total * 100", "premium_total")}, NULL) AS ratio_pct, market_pct
FROM totals LEFT JOIN markets USING (ref_year, ref_quarter)"""
