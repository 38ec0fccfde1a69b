"""Read hand-off files: consolidated ledgers passed between stages or runs as semicolon-delimited UTF-8."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from quarterbook.functions.parsing import parse_amount, parse_key, parse_year
from quarterbook.operators.rows import evaluate_once
from quarterbook.sources import delimited

SEPARATOR = ";"

# Maps each ledger column to its hand-off file header, in the column order of our own exports.
LEDGER_HEADERS = {
    "entity_id": "RegistroANS",
    "ref_year": "Ano",
    "ref_quarter": "Trimestre",
    "amount": "Valor Despesas",
    "description": "Descricao",
    "tax_id": "CNPJ",
    "legal_name": "RazaoSocial",
    "state_code": "UF",
}

# The leading fields of each layout that a producer can declare; None marks a skipped field.
LAYOUTS = {
    "stage": ("entity_id", "ref_year", "ref_quarter", "amount", "description"),
    "bulk": (
        "entity_id",
        None,
        None,
        None,
        "ref_year",
        "ref_quarter",
        "amount",
        "description",
    ),
}


def read_by_header(files: DataFrame) -> DataFrame:
    """Read typed ledger rows, mapping columns by exact header name.

    Missing columns are null. ``has_description`` and ``has_state`` distinguish them from empty values.
    """
    positions = {
        name: delimited.position_of_name(header)
        for name, header in LEDGER_HEADERS.items()
    }
    presence_flags = {
        "has_description": positions["description"].isNotNull(),
        "has_state": positions["state_code"].isNotNull(),
    }
    records = delimited.read_columns(
        _read_blocks(files).withColumns(presence_flags),
        ["file_id", *presence_flags],
        positions,
    )
    return _parse_columns(records).select(
        "file_id", "record_no", *LEDGER_HEADERS, *presence_flags
    )


def filter_usable_files(files: DataFrame) -> DataFrame:
    """Return the files that are readable and have an operator key column."""
    headers = delimited.read_headers(
        delimited.decode_with_dialect(files, delimited.UTF8, SEPARATOR)
    )
    return headers.filter(
        col("is_readable")
        & delimited.position_of_name(LEDGER_HEADERS["entity_id"]).isNotNull()
    )


def add_missing_ledger_columns(ledger: DataFrame) -> DataFrame:
    """Add missing string columns to a typed ledger as nulls, flagging them as ``read_by_header`` does."""
    flags = {"description": "has_description", "state_code": "has_state"}
    missing_columns = [name for name in LEDGER_HEADERS if name not in ledger.columns]
    flag_exprs = (
        f"false AS {flags[name]}" for name in missing_columns if name in flags
    )
    return ledger.selectExpr(
        "*", *(f"string(NULL) AS {name}" for name in missing_columns), *flag_exprs
    )


def read_by_position(
    files: DataFrame, layouts: Mapping[str, Sequence[str | None]] = LAYOUTS
) -> DataFrame:
    """Read typed expense rows by field position in each file's declared ``layout``, skipping the header."""
    layout = col("layout")
    positions = {
        name: coalesce(
            *(
                when(layout == label, fields.index(name) + 1)
                for label, fields in layouts.items()
            )
        )
        for name in LAYOUTS["stage"]
    }
    blocks = _read_blocks(files.filter(layout.isin(*layouts)), keep_overlong=True)
    return _parse_columns(
        delimited.read_columns(blocks, ["file_id"], positions)
    ).select("file_id", "record_no", *positions)


def _read_blocks(files: DataFrame, keep_overlong: bool = False) -> DataFrame:
    decoded = delimited.decode_with_dialect(files, delimited.UTF8, SEPARATOR)
    return delimited.read_blocks(decoded, ["file_id"], keep_overlong)


def _parse_columns(records: DataFrame) -> DataFrame:
    with_key = evaluate_once(
        records.withColumnRenamed("entity_id", "key_text"),
        entity_id=parse_key("key_text"),
    )
    return with_key.withColumns(
        {"ref_year": parse_year("ref_year"), "amount": parse_amount("amount")}
    )
