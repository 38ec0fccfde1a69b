"""DuckDB reference SQL for the record-linkage and sigma-clipping queries."""

from quarterbook.plans.inputs_sql import (
    OPERATORS,
    QUARTERLY_TOTALS,
    digits_only_sql,
    normalized_name_sql,
    total,
    valid_tax_id_sql,
)

ENTITY_GROUPS = f"""
WITH RECURSIVE {OPERATORS},
traits AS (
    SELECT entity_id, 'root ' || tax_digits[:8] AS trait
    FROM (SELECT *, {digits_only_sql("tax_id")} AS tax_digits FROM operators) WHERE {valid_tax_id_sql("tax_digits")}
    UNION ALL
    SELECT entity_id, 'name ' || nullif({normalized_name_sql("legal_name")}, '') FROM operators),
links AS (SELECT a.entity_id AS source, b.entity_id AS target FROM traits a JOIN traits b USING (trait)),
reached (entity_id, other) AS (
    SELECT entity_id, entity_id FROM operators
    UNION SELECT entity_id, target FROM reached JOIN links ON other = source),
members AS (SELECT entity_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL),
spending AS (
    SELECT group_id, {total()} AS group_total
    FROM members LEFT JOIN expense_ledger USING (entity_id) GROUP BY group_id)
SELECT entity_id, group_id, group_size, group_total FROM members JOIN spending USING (group_id)"""

CLIPPED_MARKET_MEAN = f"""
WITH RECURSIVE {QUARTERLY_TOTALS},
passes (ref_year, ref_quarter, kept) AS (
    SELECT ref_year, ref_quarter, list(total::DOUBLE ORDER BY total) FROM quarterly GROUP BY ALL
    UNION
    SELECT ref_year, ref_quarter, [value FOR value IN kept IF abs(value - mean) <= 3 * deviation]
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
    WHERE deviation > 0)
SELECT ref_year, ref_quarter, max(len(kept)) AS n_entities, min(len(kept)) AS n_kept,
       arg_max(list_avg(kept), len(kept)) AS market_mean, arg_min(list_avg(kept), len(kept)) AS clipped_mean
FROM passes GROUP BY ALL"""
