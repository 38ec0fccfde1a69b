"""Read operator registry downloads by header or by field position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    inline,
    lit,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    upper,
)

from quarterbook.functions.parsing import parse_key
from quarterbook.operators.rows import evaluate_once, keep_first, keep_last
from quarterbook.sources import delimited

HeaderRules = Mapping[str, Sequence[str]]

# Patterns matched against normalized headers, in priority order for each column. If several headers
# match a pattern, the leftmost is used. The ranked rules are used for enrichment and the token
# rules for the operator dimension.
RANKED_HEADERS: HeaderRules = {
    "key_text": [
        rf"\A{name}\z"
        for name in (
            "REGISTROOPERADORA",
            "REGISTROANS",
            "CDOP",
            "CODIGO",
            "ANS",
            "REGISTRO",
        )
    ],
    "tax_id": ["CNPJ"],
    "legal_name": ["RAZAO", "NOME"],
    "state_code": [r"\AUF\z"],
}
TOKEN_HEADERS: HeaderRules = {
    "key_text": ["REGISTRO|CDOP"],
    "tax_id": ["CNPJ"],
    "legal_name": ["RAZAO|NOME"],
    "state_code": ["UF"],
}
CATEGORY_HEADERS: HeaderRules = {"category": [r"\AMODALIDADE\z"]}

STANDARD_SEPARATOR = ";"

# The twenty text fields of a standard download, in file order.
STANDARD_FIELDS = (
    "key_text",
    "tax_id",
    "legal_name",
    "trade_name",
    "category",
    "street",
    "street_no",
    "address_extra",
    "district",
    "city",
    "state_code",
    "postal_code",
    "area_code",
    "phone",
    "fax",
    "email",
    "agent_name",
    "agent_title",
    "sales_region",
    "registered_on",
)
LOADED_FIELDS = ("tax_id", "legal_name", "category", "state_code")


def normalize_headers(names: Column | str) -> Column:
    """Trim and uppercase header names, removing spaces and underscores."""
    return transform(
        names, lambda name: upper(regexp_replace(name, r"\A\s+|\s+\z|[ _]", ""))
    )


def read_by_header(files: DataFrame, rules: HeaderRules) -> DataFrame:
    """Read records with a valid key, detecting each file's dialect and mapping its columns by header."""
    blocks = _with_normalized_headers(
        delimited.read_blocks(delimited.detect_dialect(files), ["file_id"])
    )
    positions = {
        name: _find_header_position(patterns) for name, patterns in rules.items()
    }
    return _read_keyed(blocks, positions).filter("entity_id IS NOT NULL")


def read_by_position(
    files: DataFrame, fields: Sequence[str] = LOADED_FIELDS
) -> DataFrame:
    """Read standard-layout files by position, skipping the header and keeping records with invalid keys."""
    decoded = delimited.decode_with_dialect(
        files.filter("layout = 'standard'"), delimited.LATIN1, STANDARD_SEPARATOR
    )
    positions = {
        name: lit(STANDARD_FIELDS.index(name) + 1) for name in ("key_text", *fields)
    }
    return _read_keyed(
        delimited.read_blocks(decoded, ["file_id"], keep_overlong=True), positions
    )


def find_unusable_files(files: DataFrame, rules: HeaderRules) -> DataFrame:
    """Return the files that yield no operators because they are unreadable or have no key column."""
    unusable = _read_headers(files).filter(
        expr("NOT is_readable") | _find_header_position(rules["key_text"]).isNull()
    )
    problem_expr = "if(is_readable, 'no_key_column', 'unreadable') AS problem"
    return unusable.selectExpr("file_id", "file_path", problem_expr, "names AS headers")


def compare_header_rules(files: DataFrame) -> DataFrame:
    """Report the header each rule set selects per file and column, and whether the two match.

    A mismatch means the ledger and the dimension have inconsistent attributes for the same operator.
    """
    header_matches = (
        struct(
            lit(name.removesuffix("_text")).alias("role"),
            try_element_at("names", _find_header_position(RANKED_HEADERS[name])).alias(
                "ranked_header"
            ),
            try_element_at("names", _find_header_position(TOKEN_HEADERS[name])).alias(
                "token_header"
            ),
        )
        for name in RANKED_HEADERS
    )
    headers = _read_headers(files).withColumn(
        "names", expr("if(is_readable, names, NULL)")
    )
    comparisons = headers.select("file_id", "file_path", inline(array(*header_matches)))
    return comparisons.selectExpr("*", "ranked_header <=> token_header AS rules_agree")


def deduplicate_entities(records: DataFrame) -> DataFrame:
    """Keep the first record for each operator, ordered by file ID and record number."""
    deduplicated = keep_first(
        records.drop("landed_at"), ["entity_id"], ["file_id", "record_no"]
    )
    return deduplicated.select(
        "entity_id", "tax_id", "legal_name", "state_code", "file_id"
    )


def last_landed(records: DataFrame) -> DataFrame:
    """Return each operator's first record from the most recently landed file that contains it."""
    return keep_last(
        records, ["entity_id"], ["landed_at", "file_id", expr("-record_no")]
    )


def _read_headers(files: DataFrame) -> DataFrame:
    return _with_normalized_headers(
        delimited.read_headers(delimited.detect_dialect(files))
    )


def _with_normalized_headers(df: DataFrame) -> DataFrame:
    return evaluate_once(df, _normal=normalize_headers("names"))


def _find_header_position(patterns: Sequence[str]) -> Column:
    return coalesce(
        *(delimited.position_of(pattern, "_normal") for pattern in patterns)
    )


def _read_keyed(blocks: DataFrame, positions: Mapping[str, Column]) -> DataFrame:
    records = delimited.read_columns(blocks, ["file_id", "landed_at"], positions)
    return evaluate_once(records, entity_id=parse_key("key_text")).drop("key_text")
