"""Read quarterly accounting statements from landed files or a feed of pre-split lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from quarterbook.functions.parsing import parse_amount, parse_key
from quarterbook.functions.periods import (
    PERIOD_COLUMNS,
    quarter_from_filename,
    year_from_filename,
)
from quarterbook.functions.text import base_name, contains_keyword
from quarterbook.operators.rows import evaluate_once
from quarterbook.sources import delimited

# Header pattern for each statement column; the leftmost matching header is used.
HEADER_PATTERNS = {
    "key_text": r"\A(?:REG_ANS|CD_OP)\z",
    "account": r"\ACD_CONTA_CONTABIL\z",
    "description": r"(?iu)DESC",
    "amount_text": r"\AVL_SALDO_FINAL\z",
}

EXPENSE_COLUMNS = ("entity_id", *PERIOD_COLUMNS, "amount", "description")


def read_statement_blocks(
    files: DataFrame, key: Sequence[str] = ("file_id",)
) -> DataFrame:
    return delimited.read_blocks(delimited.detect_dialect(files), key)


def conform_statements(files: DataFrame) -> DataFrame:
    """Read statement records, mapping each file's headers to standard column names.

    Files missing a description or amount column are skipped.
    """
    positions = _find_header_positions()
    has_required_columns = (
        positions["description"].isNotNull() & positions["amount_text"].isNotNull()
    )
    return delimited.read_columns(
        read_statement_blocks(files).filter(has_required_columns),
        ["file_id"],
        positions,
    )


def read_statements(
    files: DataFrame, key: Sequence[str] = ("file_id",), path: str = "file_path"
) -> DataFrame:
    """Read all records as typed rows, taking the period from the base name of ``path``; ``is_kept`` flags claims.

    Each file also gets a placeholder row with ``record_no`` 0, and all its rows include its ``defect``,
    if any. This lets a single pass produce both the ledger and the report of excluded data.
    """
    flagged = files.withColumns(
        {
            "is_text": delimited.is_text_file(path),
            **_period_from_filename(base_name(path)),
        }
    )
    blocks = read_statement_blocks(
        flagged.withColumn("file_bytes", expr("if(is_text, file_bytes, NULL)")), key
    )
    positions = _find_header_positions()
    defect = (
        when(expr("NOT is_text"), "ignored")
        .when(expr("NOT is_readable"), "unreadable")
        .when(positions["description"].isNull(), "no_description")
        .when(positions["amount_text"].isNull(), "no_amount")
    )
    records = delimited.read_columns(
        blocks.withColumn("defect", defect),
        [*key, *PERIOD_COLUMNS, "defect"],
        positions,
        keep_files=True,
    )
    derived_columns = {
        "is_kept": expr("record_no > 0 AND defect IS NULL")
        & contains_keyword("description"),
        "entity_id": parse_key("key_text"),
        "amount": parse_amount("amount_text"),
    }
    return records.withColumns(derived_columns).selectExpr(
        *key, "record_no", *EXPENSE_COLUMNS, "defect", "is_kept"
    )


def filter_claims(records: DataFrame) -> DataFrame:
    """Filter the output of ``read_statements`` to claims expenses."""
    return records.filter("is_kept").drop("defect", "is_kept")


def compute_file_statuses(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Summarize ``read_statements`` output per file: status (ok or skip reason) and counts of rows read and kept."""
    counts = records.groupBy(*key, "defect").agg(
        expr("count_if(record_no > 0) AS rows_read"),
        expr("count_if(is_kept) AS rows_kept"),
    )
    status = """
        CASE WHEN defect IN ('ignored', 'unreadable') THEN defect
             WHEN rows_read = 0 THEN 'empty'
             ELSE coalesce(defect, if(rows_kept = 0, 'no_match', 'ok')) END AS status"""
    return counts.selectExpr(*key, status, "rows_read", "rows_kept")


def claims_from_files(
    files: DataFrame, key: Sequence[str] = ("file_id",), path: str = "file_path"
) -> DataFrame:
    return filter_claims(read_statements(files, key, path))


def screen_statements(
    files: DataFrame, key: Sequence[str] = ("file_id", "file_path")
) -> DataFrame:
    return compute_file_statuses(read_statements(files, key), key)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Rename feed columns to the standard names and parse the key, amount and period."""
    renamed = lines.withColumnsRenamed(
        {
            "cd_conta_contabil": "account",
            "descricao": "description",
            "vl_saldo_final": "amount_text",
        }
    )
    with_key = evaluate_once(renamed, entity_id=parse_key("reg_ans"))
    return with_key.withColumns(
        {"amount": parse_amount("amount_text"), **_period_from_filename("file_name")}
    )


def claims_from_lines(lines: DataFrame) -> DataFrame:
    """Return typed claims expenses from the feed, keeping duplicate lines."""
    return parse_lines(lines.filter(contains_keyword("descricao")))


def _find_header_positions() -> dict[str, Column]:
    return {
        name: delimited.position_of(pattern)
        for name, pattern in HEADER_PATTERNS.items()
    }


def _period_from_filename(file_name: Column | str) -> dict[str, Column]:
    return {
        "ref_year": year_from_filename(file_name),
        "ref_quarter": quarter_from_filename(file_name),
    }
