"""Test the account hierarchy on filings of different sizes. All statement lines are synthetic."""

import random
import re
from datetime import datetime

import pytest

from quarterbook.plans import quality
from tests.expected import QUERIES, SQL
from tests.support import assert_same_rows, get_query_plan, run_sql, write_tables


def generate_statement_lines(rng, filings):
    entity_accounts = [
        (entity_id, account_code)
        for entity_id, filing in enumerate(filings)
        for account_code in filing
    ]
    return [
        {
            "line_id": line_id,
            "delivery_id": 1,
            "file_name": "1T2026.csv",
            "reg_ans": str(entity_id),
            "cd_conta_contabil": account_code,
            "descricao": rng.choice(["Eventos", "Receitas", None]),
            "vl_saldo_final": f"{rng.randint(-5, 99)},50",
            "landed_at": datetime(2026, 5, 1),
        }
        for line_id, (entity_id, account_code) in enumerate(entity_accounts)
    ]


@pytest.mark.parametrize(
    "name", ["check_account_sums", "leaf_account_totals", "claims_ratio"]
)
def test_hierarchy_matches_reference_sql_for_normal_and_large_filings(
    spark, as_if_large, tmp_path, name
):
    rng = random.Random(3)
    code_fragments = ["31", "4", "1", " ", "é", "\U0010ffff"]
    filings = [
        [
            None,
            *(
                "".join(rng.choices(code_fragments, k=rng.randint(0, 7)))
                for _ in range(size)
            ),
        ]
        for size in [600, *[40] * 20]
    ]
    lines = generate_statement_lines(rng, filings)
    data_dir = write_tables(tmp_path, statement_lines=lines + lines[::7])
    assert_same_rows(QUERIES[name](spark, data_dir), run_sql(data_dir, SQL[name]))


@pytest.mark.parametrize(
    "query", [quality.check_account_sums, quality.leaf_account_totals]
)
def test_normal_filing_lines_are_shuffled_once(spark, as_if_large, tmp_path, query):
    account_codes = [
        "4",
        "41",
        *(f"41{n}" for n in range(10)),
        *(f"41{n:02}" for n in range(100)),
    ]
    lines = generate_statement_lines(random.Random(4), [account_codes] * 30)
    data_dir = write_tables(tmp_path, statement_lines=lines)
    result_df = query(spark, data_dir)
    assert result_df.collect()
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([^)]+)\)",
        get_query_plan(result_df),
    )
    assert sum(map(float, shuffle_row_counts)) == len(lines)
