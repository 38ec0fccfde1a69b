"""Building blocks of the DuckDB statements that specify the queries.

Each ``*_sql`` module states, as plainly as possible and with no thought for scale, what the queries
beside it return. The tests compare the two.
"""

from __future__ import annotations


def ratio_sql(dividend: str, divisor: str) -> str:
    """A quotient rounded half away from zero, in integers because DuckDB divides decimals as floats."""
    a = f"(({dividend}) * 100)::HUGEINT"
    b = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    cents = f"sign({a}) * sign({b}) * ((200 * abs({a}) + abs({b})) // (2 * abs({b})))"
    return f"(({cents})::DECIMAL(30,0) * 0.01)::DECIMAL(28,2)"


def growth_pct_sql(base: str, target: str) -> str:
    return ratio_sql(f"({target} - {base}) * 100", base)


def total(amount: str = "amount", where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(28,2)"


def digits_only_sql(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '', 'g')"


def valid_tax_id_sql(tax_digits: str) -> str:
    rules = [
        f"length({tax_digits}) = 14",
        f"{tax_digits} != repeat({tax_digits}[1], 14)",
    ]
    for weights in (
        [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2],
        [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2],
    ):
        terms = (
            f"{weight} * try_cast({tax_digits}[{at}] AS INT)"
            for at, weight in enumerate(weights, 1)
        )
        rest = f"(({' + '.join(terms)}) % 11)"
        rules.append(
            f"if({rest} < 2, 0, 11 - {rest})::VARCHAR = {tax_digits}[{len(weights) + 1}]"
        )
    return f"coalesce({' AND '.join(rules)}, false)"


def normalized_name_sql(name: str) -> str:
    return f"trim(regexp_replace(lower(strip_accents({name})), ' +', ' ', 'g'), ' ')"


OPERATORS = """operators AS (
    SELECT * FROM operator_registry WHERE entity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY row_no) = 1)"""

REGISTERED_ROWS = f"""{OPERATORS}, registered AS (
    SELECT entity_id, ref_year, ref_quarter, amount, o.legal_name, o.category, o.state_code
    FROM expense_ledger JOIN operators o USING (entity_id))"""

QUARTERLY_TOTALS = f"""quarterly AS (
    SELECT entity_id, ref_year, ref_quarter, {total()} AS total,
           ref_year * 4 + list_position(['1T', '2T', '3T', '4T'], ref_quarter) - 1 AS step
    FROM expense_ledger WHERE entity_id IS NOT NULL AND ref_quarter IN ('1T', '2T', '3T', '4T')
    GROUP BY entity_id, ref_year, ref_quarter)"""

ABOVE_MARKET_TOTALS = f"""{QUARTERLY_TOTALS}, hits AS (
    SELECT * FROM quarterly
    QUALIFY total * count(*) OVER (PARTITION BY step) > sum(total) OVER (PARTITION BY step))"""

VALIDATED_LEDGER = f"""checked AS (
    SELECT *, {valid_tax_id_sql("tax_digits")} AS tax_id_valid, coalesce(amount > 0, false) AS amount_valid
    FROM (SELECT *, {digits_only_sql("tax_id")} AS tax_digits FROM expense_ledger))"""

SUMMARY_ROWS = f"""{VALIDATED_LEDGER}, counted AS (
    SELECT * REPLACE (coalesce(state_code, 'N/A') AS state_code) FROM checked
    WHERE tax_id_valid AND amount_valid AND legal_name IS NOT NULL)"""

SUMMARY_MEASURES = f"""{total()} AS total, {ratio_sql("sum(amount)", "count(*)")}::DECIMAL(18,2) AS mean,
    round(round(coalesce(stddev_samp(amount * 100), 0), 6)) / 100 AS stddev, count(*) AS n_rows"""

PERIOD_START = """make_date(ref_year, CASE WHEN contains(ref_quarter, '1T') THEN 1
    WHEN contains(ref_quarter, '2T') THEN 4 WHEN contains(ref_quarter, '3T') THEN 7
    WHEN contains(ref_quarter, '4T') THEN 10 ELSE 1 END, 1)"""

TYPED_LINES = r"""typed AS (
    SELECT line_id, delivery_id, landed_at, cd_conta_contabil AS account, descricao AS description,
           trim(vl_saldo_final, ' ') AS amount_text,
           try_cast(regexp_extract(reg_ans, '^ *([0-9]{1,18})(\.0+)? *$', 1) AS BIGINT) AS entity_id,
           CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(replace(amount_text, ',', '.') AS DECIMAL(18,2)) END AS read_amount,
           coalesce(read_amount, 0)::DECIMAL(18,2) AS amount,
           coalesce(try_cast(regexp_extract(file_name, '20[0-9]{2}') AS INT), 2025) AS ref_year,
           CASE WHEN file_name ILIKE '%1T%' THEN '1T' WHEN file_name ILIKE '%2T%' THEN '2T'
                WHEN file_name ILIKE '%3T%' THEN '3T' WHEN file_name ILIKE '%4T%' THEN '4T'
                ELSE '3T' END AS ref_quarter,
           regexp_matches(upper(descricao), 'EVENTO|SINISTRO') AS is_claims
    FROM statement_lines)"""

RESOLVED_REQUESTS = f"""{OPERATORS}, asked AS (
    SELECT DISTINCT request_id, route, nullif({digits_only_sql("lookup_text")}, '') AS digits
    FROM lookup_requests WHERE route IN ('detail', 'history')),
resolved AS (
    SELECT * FROM (
        SELECT request_id, route, 'key' AS matched_by, o.*
        FROM asked JOIN operators o ON ltrim(digits, '0') = ltrim(entity_id::VARCHAR, '0')
        UNION ALL
        SELECT request_id, route, 'tax_id', o.* FROM asked JOIN operators o ON digits = {digits_only_sql("tax_id")})
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY matched_by, row_no) = 1)"""
