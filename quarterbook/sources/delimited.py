"""Parse delimited text whose encoding, separator and columns vary by file.

Spark's CSV reader supports one dialect and column order per scan, and reads paths rather than
bytes from a table or an archive. This module stores the dialect in a column, so any mix of files
is handled by a single plan of native expressions. Whole files are split into blocks of records,
which are repartitioned across the cluster before being parsed and cast.

The first record is the header. Shorter records are padded with nulls and longer ones are skipped.
Empty fields become null and values are not trimmed. A file that cannot be decoded, or that ends
inside a quoted field, is marked unreadable and produces no records.

The input is a DataFrame with one row per file and its content in ``file_bytes``. Rows with a
``piece_no``, as produced by ``folders``, are already small and distributed, so they are not shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    when,
)

from quarterbook.functions.text import to_spark_sql_literal
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.rows import evaluate_once
from quarterbook.sources import record_syntax as syntax

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
BOM = "X'EFBBBF'"
TEXT_FILE_SUFFIXES = (".csv", ".txt")

# Text larger than BLOCK_BYTES is split into blocks of BLOCK_RECORDS records.
BLOCK_BYTES = 64 * 1024
BLOCK_RECORDS = 1_000


def is_text_file(path_col: str = "file_path") -> Column:
    return col(path_col).rlike(
        rf"(?i)(?:{'|'.join(map(re.escape, TEXT_FILE_SUFFIXES))})\z"
    )


def detect_dialect(files: DataFrame) -> DataFrame:
    """Replace each file's bytes with its detected ``encoding``, ``sep``, ``header`` line and ``text``.

    UTF-8 takes precedence over Latin-1, and semicolons over commas. If the header has neither
    separator, the file defaults to UTF-8 with commas; its header and text are null if it is invalid UTF-8.
    """
    text = expr(f"if(_utf8, string(_content), decode(_content, '{LATIN1}'))")
    decoded_df = evaluate_once(_prepare_contents(files), _text=text)
    with_header_df = evaluate_once(
        decoded_df, _line=syntax.first_line("_text")
    ).withColumn("_sep", syntax.detect_separator("_line"))
    return with_header_df.selectExpr(
        "*",
        f"if(_utf8 OR _sep IS NULL, '{UTF8}', '{LATIN1}') AS encoding",
        "coalesce(_sep, ',') AS sep",
        "if(_utf8 OR _sep IS NOT NULL, nullif(_line, ''), NULL) AS header",
        "if(_utf8 OR _sep IS NOT NULL, _text, NULL) AS text",
    ).drop("_content", "_utf8", "_text", "_line", "_sep")


def decode_with_dialect(files: DataFrame, encoding: str, sep: str = ";") -> DataFrame:
    """Replace each file's bytes with ``sep`` and the decoded ``text``, which is null if decoding fails."""
    decoders = {
        UTF8: "if(_utf8, string(_content), NULL)",
        LATIN1: f"decode(_content, '{LATIN1}')",
    }
    if encoding not in decoders or sep not in syntax.SEPARATORS:
        raise ValueError(f"unsupported dialect: {encoding} with separator {sep!r}")
    return evaluate_once(
        _prepare_contents(files), text=expr(decoders[encoding]), sep=lit(sep)
    ).drop("_content", "_utf8")


def keep_first_pieces(files: DataFrame) -> DataFrame:
    """Keep the first piece of each file, which is enough to determine its dialect and header."""
    return (
        files.filter("coalesce(piece_no, 1) = 1")
        if "piece_no" in files.columns
        else files
    )


def read_headers(decoded_df: DataFrame) -> DataFrame:
    """Replace each decoded file's text with an array of header ``names`` and an ``is_readable`` flag."""
    return _with_header_names(
        _with_header_and_readability(keep_first_pieces(decoded_df)).drop("text")
    )


def read_blocks(
    decoded_df: DataFrame, key_cols: Sequence[str], keep_overlong: bool = False
) -> DataFrame:
    """Like ``read_headers``, but return one row per ``block`` of records, distributed across partitions.

    ``key_cols`` identifies a file. Every file produces at least one row, even if it is unreadable.
    """
    offset_col = "records_before" if keep_overlong else "fitting_before"
    parser_cols = {
        "_limit": expr("int(NULL)") if keep_overlong else syntax.field_count("_header"),
        "_before": expr(
            f"coalesce({offset_col}, 0)" if offset_col in decoded_df.columns else "0L"
        ),
        "text": expr("if(is_readable, text, NULL)"),
    }
    split_expr = syntax.split_record_blocks("text", "_limit", BLOCK_RECORDS)
    return _with_header_names(
        _to_blocks(
            _with_header_and_readability(decoded_df).withColumns(parser_cols),
            key_cols,
            split_expr,
            "piece_no",
        )
    )


def position_of(pattern: str, names_col: str = "names") -> Column:
    """Return the 1-based position of the first header containing a regex match, or null if none does."""
    matches_expr = (
        f"transform(`{names_col}`, name -> name RLIKE {to_spark_sql_literal(pattern)})"
    )
    return expr(f"int(nullif(array_position({matches_expr}, true), 0))")


def position_of_name(name: str) -> Column:
    """Return the 1-based position of the first header equal to ``name``, or null if there is none."""
    return expr(f"int(nullif(array_position(names, {to_spark_sql_literal(name)}), 0))")


def read_fields(blocks_df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return one row per record: ``passthrough_cols``, ``record_no``, and ``fields`` sized to the header."""
    records_df = _split_records(blocks_df.withColumn("_width", size("names"))).filter(
        "record_no > 0"
    )
    fields_expr = "transform(sequence(1, _width), at -> nullif(get(_fields, at - 1), '')) AS fields"
    return records_df.selectExpr(*passthrough_cols, "record_no", fields_expr)


def read_columns(
    blocks_df: DataFrame,
    passthrough_cols: Sequence[str],
    positions: Mapping[str, Column],
    keep_files: bool = False,
) -> DataFrame:
    """Return one row per record: ``passthrough_cols``, ``record_no``, and the fields at the named positions.

    Positions are evaluated once per block. A null or out-of-range position yields null.
    With ``keep_files``, every file also gets a row with ``record_no`` 0, so empty files can be reported.
    """
    records_df = _split_records(
        blocks_df.withColumns({f"_at_{name}": pos for name, pos in positions.items()})
    )
    field_exprs = (
        f"nullif(get(_fields, _at_{name} - 1), '') AS {name}" for name in positions
    )
    return (
        records_df if keep_files else records_df.filter("record_no > 0")
    ).selectExpr(*passthrough_cols, "record_no", *field_exprs)


def read_lines(files: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Read the physical lines of files or their chunks, including blank lines, as UTF-8 with a Latin-1 fallback."""
    if "slab" in files.columns:
        files = lookup_join(
            files, _compute_chunk_offsets(files, key_cols), [*key_cols, "slab"], "left"
        ).fillna({"_before": 0})
    else:
        files = files.selectExpr("*", "0L AS _before")
    text = expr(
        f"if(_utf8, string(if(_before = 0, _content, _bytes)), decode(_bytes, '{LATIN1}'))"
    )
    text_df = evaluate_once(
        _prepare_contents(files.selectExpr("*", "file_bytes AS _bytes")), text=text
    )
    split_expr = regexp_extract_all(
        "text", lit(rf"\G(?:[^\n]*+\n|[^\n]+){{1,{BLOCK_RECORDS}}}+"), 0
    )
    lines = regexp_extract_all(
        "block", lit(r"\G(?!\z)((?:[^\r\n]+|\r(?!\n))*+)(?:\r?\n)?"), 1
    )
    return (
        _to_blocks(text_df, key_cols, split_expr, "slab")
        .select("*", posexplode(lines).alias("_at", "line"))
        .selectExpr(
            *key_cols,
            f"_before + block_no * {BLOCK_RECORDS}L + _at + 1 AS line_no",
            "line",
        )
    )


def _compute_chunk_offsets(files: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each chunk's line offset (``_before``) and whether its entire file is valid UTF-8."""
    chunk_stats_df = files.filter("slab IS NOT NULL").selectExpr(
        *key_cols,
        "slab",
        rf"regexp_count(decode(file_bytes, '{LATIN1}'), '\n') AS n_lines",
        "is_valid_utf8(string(file_bytes)) AS is_valid",
    )
    file_window = Window.partitionBy(*key_cols)
    line_offset = F.sum("n_lines").over(file_window.orderBy("slab")) - col("n_lines")
    return chunk_stats_df.select(
        *key_cols,
        "slab",
        line_offset.alias("_before"),
        every("is_valid").over(file_window).alias("is_utf8"),
    )


def _prepare_contents(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with BOM-stripped ``_content`` and flag whether the entire file is valid UTF-8."""
    content = expr(
        f"if(substring(file_bytes, 1, 3) = {BOM}, substring(file_bytes, 4), file_bytes)"
    )
    is_utf8 = "is_valid_utf8(string(_content))"
    if "is_utf8" in files.columns:
        is_utf8 = f"coalesce(is_utf8, {is_utf8})"
    return (
        evaluate_once(files, _content=content)
        .drop("file_bytes")
        .selectExpr("*", f"{is_utf8} AS _utf8")
    )


def _with_header_and_readability(decoded_df: DataFrame) -> DataFrame:
    is_readable = isnotnull("text") & syntax.ends_outside_quotes("text")
    if "is_cut_off" in decoded_df.columns:
        is_readable = coalesce(isnotnull("text") & ~col("is_cut_off"), is_readable)
    return evaluate_once(
        decoded_df, is_readable=is_readable, _header=syntax.first_record("text")
    )


def _with_header_names(df: DataFrame) -> DataFrame:
    return evaluate_once(df, names=syntax.split_fields("_header"))


def _to_blocks(
    text_df: DataFrame, key_cols: Sequence[str], split_expr: Column, chunk_no_col: str
) -> DataFrame:
    """Replace ``text`` with ``block_no`` and ``block``, applying ``split_expr`` only to large text.

    Rows that are already file chunks are not shuffled; only the remaining rows are split and repartitioned.
    """
    if chunk_no_col not in text_df.columns:
        return _split_and_repartition_blocks(text_df, key_cols, split_expr)
    chunked_df = (
        text_df.filter(isnotnull(chunk_no_col))
        .selectExpr("*", "0 AS block_no", "text AS block")
        .drop("text")
    )
    if not text_df.schema[chunk_no_col].nullable:
        return chunked_df
    return chunked_df.unionByName(
        _split_and_repartition_blocks(
            text_df.filter(isnull(chunk_no_col)), key_cols, split_expr
        )
    )


def _split_and_repartition_blocks(
    text_df: DataFrame, key_cols: Sequence[str], split_expr: Column
) -> DataFrame:
    blocks = when(expr(f"octet_length(text) > {BLOCK_BYTES}"), split_expr).otherwise(
        expr("array(text)")
    )
    blocks_df = text_df.select(
        "*", posexplode_outer(blocks).alias("block_no", "block")
    ).drop("text")
    return blocks_df.repartition(*key_cols, "block_no")


def _split_records(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, adding ``record_no`` and ``_fields``.

    Skipped records do not count toward the block size, so ``record_no`` can be derived from the block
    number and the position within the block, without a window over the file's records.
    """
    records_df = blocks_df.select(
        "*",
        posexplode_outer(syntax.split_records("block", "_limit")).alias(
            "_at", "_record"
        ),
    )
    index_expr = f"block_no * {BLOCK_RECORDS}L + _at"
    numbered_df = records_df.selectExpr(
        "*", f"if({index_expr} > 0, _before + {index_expr}, 0) AS record_no"
    )
    return evaluate_once(numbered_df, _fields=syntax.split_fields("_record"))
