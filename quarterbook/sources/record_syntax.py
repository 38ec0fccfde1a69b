"""Regular expressions for parsing delimited records with Spark's string functions.

Records end at LF or CRLF, and empty lines are skipped. A field that starts with a double quote runs
to its closing quote and may contain separators, line breaks and doubled quotes. Text after the
closing quote is appended to the field, and quotes elsewhere are literal. The expressions read the
separator from the ``sep`` column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    when,
)

from quarterbook.functions.text import as_column, to_spark_sql_literal

SEPARATORS = (";", ",")

# Pattern templates: %1$s is the separator and %2$s is the number of fields allowed after the
# first. Fields and records match atomically, so matching needs no stack and runs in linear time.
_QUOTED = r'(?:"[^"]*+")++(?!")'
_FIELD = rf'(?>(?:(?!")|{_QUOTED})[^%1$s\r\n]*(?:\r(?!\n)[^%1$s\r\n]*)*+)'
_END = r"(?:\r?\n|\z)"
_ANY_RECORD = rf"{_FIELD}(?:%1$s{_FIELD})*+"
_FIRST_RECORD = rf"\A(?:\r?\n)*+({_ANY_RECORD}){_END}"
_FITTING_RECORD = rf"{_FIELD}(?:%1$s{_FIELD}){{0,%2$s}}+"
_SKIPPED = rf"(?:\r?\n|(?!{_FITTING_RECORD}{_END}){_ANY_RECORD}{_END})++"
_NEXT_RECORD = rf"(?:|{_SKIPPED})(?!{_END})({_FITTING_RECORD}){_END}"


def first_line(text: Column | str) -> Column:
    """Return the first non-empty line, ignoring quoting, or an empty string if there is none."""
    return regexp_extract(text, r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)", 1)


def detect_separator(line: Column | str) -> Column:
    """Return the first of ``SEPARATORS`` that occurs outside double quotes in the line, or null."""
    unquoted_text = regexp_replace(line, r'"[^"]*+"?', "")
    return coalesce(*(when(unquoted_text.contains(sep), sep) for sep in SEPARATORS))


def ends_outside_quotes(text: Column | str) -> Column:
    """Return whether every quoted field is closed. The text must start at a record boundary."""
    balanced_pattern = _format_pattern(rf'\A(?:[^"]+|(?<=[^%1$s\n])"|{_QUOTED})*+\z')
    return ~as_column(text).contains('"') | rlike(text, balanced_pattern)


def first_record(text: Column | str) -> Column:
    """Return the first record, or an empty string if there is no complete record."""
    return call_function(
        "regexp_extract", as_column(text), _format_pattern(_FIRST_RECORD), lit(1)
    )


def through_first_record(text: Column | str) -> Column:
    """Return the text through the first record's line terminator, or an empty string if no record is complete."""
    return call_function(
        "regexp_extract", as_column(text), _format_pattern(_FIRST_RECORD), lit(0)
    )


def split_records(text: str, max_fields: str) -> Column:
    """Split text into an array of records, dropping those with more fields than the ``max_fields`` column allows.

    A null limit keeps all records. Text without quotes is simply split on line breaks.
    """
    within_limit = f"{max_fields} IS NULL OR octet_length(line) - octet_length(replace(line, sep)) < {max_fields}"
    lines = expr(
        rf"filter(split(replace({text}, '\r\n', '\n'), '\n'), line -> line != '' AND ({within_limit}))"
    )
    matches = regexp_extract_all(
        text, _format_pattern(rf"\G{_NEXT_RECORD}", max_fields), 1
    )
    return when(col(text).contains('"'), matches).otherwise(lines)


def split_record_blocks(text: Column | str, max_fields: str, block_size: int) -> Column:
    """Split text into blocks of ``block_size`` records, as counted by ``split_records``; the last may have fewer."""
    return regexp_extract_all(
        text,
        _format_pattern(rf"\G(?:{_NEXT_RECORD}){{1,{block_size}}}+", max_fields),
        0,
    )


def field_count(record: str) -> Column:
    return regexp_count(expr(f"{record} || sep"), _format_pattern(rf"\G{_FIELD}%1$s"))


def split_fields(record: str) -> Column:
    """Split the named column into an array of unquoted fields.

    Most records have no quoted separators or embedded quotes, so a plain split serves as a fast path.
    """
    simple_pattern = _select_pattern_sql(
        r'\A(?:(?:"[^"%1$s]*"|[^"%1$s]*)(?:%1$s|\z))++\z'
    )
    field_pattern = _select_pattern_sql(rf"\G({_FIELD})%1$s")
    quoted_pattern = to_spark_sql_literal(rf"\A{_QUOTED}")
    quoted = f"regexp_extract(raw, {quoted_pattern}, 0)"
    suffix = f"regexp_replace(raw, {quoted_pattern}, '')"
    unquoted = f"""replace(substring({quoted}, 2, length({quoted}) - 2), '""', '"') || {suffix}"""
    return expr(
        f"""CASE WHEN NOT contains({record}, '"') THEN split({record}, sep)
                 WHEN {record} RLIKE {simple_pattern} THEN split(replace({record}, '"'), sep)
                 ELSE transform(regexp_extract_all({record} || sep, {field_pattern}),
                                raw -> if(startswith(raw, '"'), {unquoted}, raw)) END"""
    )


def _format_pattern(template: str, max_fields: str = "1") -> Column:
    return expr(
        f"format_string({to_spark_sql_literal(template)}, sep, coalesce(string({max_fields} - 1), ''))"
    )


def _select_pattern_sql(template: str) -> str:
    """Build SQL that selects a preformatted pattern by separator, avoiding slow per-record formatting."""
    branches = (
        f"WHEN '{sep}' THEN {to_spark_sql_literal(template.replace('%1$s', sep))}"
        for sep in SEPARATORS
    )
    return f"CASE sep {' '.join(branches)} END"
