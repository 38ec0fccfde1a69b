"""Read delimited files of any size, holding at most one chunk plus one record in memory per task.

A large file arrives as chunks: rows of complete lines in ``file_bytes``, with a zero-based index in
``slab``. A task cannot know whether its chunk starts inside a quoted field, so each chunk is scanned
for both cases, and a running window over the one-row summaries resolves the actual quote state.

The chunks themselves are not shuffled. Only the header and the remainders of records that cross a
chunk boundary are joined to the chunks that need them. This produces record-aligned pieces that can
each be parsed like a small file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    explode,
    expr,
    lag,
    last,
    length,
    lit,
    size,
    struct,
    when,
)

from quarterbook.operators.joins import lookup_join
from quarterbook.operators.rows import evaluate_once
from quarterbook.sources import record_syntax as syntax
from quarterbook.sources.delimited import BOM, LATIN1
from quarterbook.storage import stash

# Files above this size are read in chunks rather than as a single value.
LARGE_FILE_BYTES = 8 * 1024 * 1024
SLAB_BYTES = 2 * 1024 * 1024


def align_chunks_to_records(
    chunks: DataFrame,
    key: Sequence[str],
    sep: str | None = None,
    load: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Convert chunks to record-aligned pieces, which the delimited readers accept in place of whole files.

    Each piece has a ``piece_no``, ``file_bytes`` with a copy of the header, and counts of preceding
    records (total and within the header's field count). It also has the file-level flags ``is_utf8``
    and ``is_cut_off`` (truncated inside a quoted field). Only the header of a truncated file is kept.

    The chunks are read several times, so they should be either materialized or byte ranges whose
    contents ``load`` reads. If ``sep`` is omitted, the separator is detected per file.
    """

    def load_text(metadata: DataFrame) -> DataFrame:
        return _with_text(load(lookup_join(chunks, metadata, [*key, "slab"])))

    quote_states = stash(
        _resolve_quote_states(
            _scan_chunk_quotes(_with_text(load(chunks)), key, sep), key
        )
    )
    fragments = stash(
        _collect_carryover_text(load_text(quote_states.filter("is_moved")), key)
    )
    tails = fragments.withColumnRenamed("fragment", "tail")
    headers = fragments.filter("piece_no = 0").select(
        *key, col("fragment").alias("header")
    )
    piece_starts = quote_states.filter("opens_piece").join(
        tails, [*key, "piece_no"], "left"
    )
    piece_specs = stash(
        lookup_join(piece_starts, headers, key, "left").withColumn(
            "header", expr("coalesce(header, line)")
        )
    )

    # Prepend a BOM so that a BOM belonging to the header text is not mistaken for the file's own.
    content_expr = f"{BOM} || encode(header || body, '{LATIN1}') AS file_bytes"
    metadata_exprs = [
        "coalesce(piece_no, 1) AS piece_no",
        "is_utf8",
        "is_cut_off",
        "records_before",
        "fitting_before",
    ]
    passthrough_columns = [
        name for name in chunks.columns if name not in ("slab", "file_bytes")
    ]
    with_offsets = stash(
        _with_record_offsets(
            _with_body(load_text(piece_specs)), key, piece_specs.columns
        )
    )
    return _with_body(load_text(with_offsets)).selectExpr(
        *passthrough_columns, *metadata_exprs, content_expr
    )


def _with_text(chunks: DataFrame) -> DataFrame:
    """Add ``text`` by stripping the file's BOM and decoding as Latin-1, which preserves every byte."""
    without_bom = f"if(slab = 0 AND substring(file_bytes, 1, 3) = {BOM}, substring(file_bytes, 4), file_bytes)"
    return evaluate_once(chunks, text=expr(f"decode({without_bom}, '{LATIN1}')"))


def _with_body(chunks: DataFrame) -> DataFrame:
    return evaluate_once(
        chunks,
        body=expr(
            "if(is_cut_off, '', substring(text, carried + 1) || coalesce(tail, ''))"
        ),
    )


def _scan_chunk_quotes(
    chunks: DataFrame, key: Sequence[str], sep: str | None
) -> DataFrame:
    """Compute each chunk's final quote state and first record boundary for both possible initial states.

    The file's separator may not be known yet, so all candidates are scanned and only the rows for
    the detected one are kept.
    """
    candidate_sep = explode(lit([sep] if sep else list(syntax.SEPARATORS)))
    with_line = evaluate_once(
        chunks,
        line=syntax.first_line("text"),
        is_valid=expr("is_valid_utf8(string(file_bytes))"),
    )
    has_quote = col("text").contains('"')
    prefixed_text = expr("""'"' || text""")
    summaries = with_line.withColumn("sep", candidate_sep).select(
        *key,
        *("slab", "sep", "line", "is_valid"),
        length("text").alias("size"),
        length(syntax.through_first_record("text")).alias("to_header_end"),
        when(has_quote, length(syntax.through_first_record(prefixed_text)) - 1)
        .otherwise(-1)
        .alias("to_record_end"),
        (~syntax.ends_outside_quotes("text")).alias("opens"),
        (~has_quote | ~syntax.ends_outside_quotes(prefixed_text)).alias("stays_open"),
    )
    file_window = Window.partitionBy(*key)
    detected_sep = (
        lit(sep) if sep else coalesce(syntax.detect_separator("line"), lit(","))
    )
    header_chunk = F.min(
        struct(col("line") == "", "slab", detected_sep.alias("sep"))
    ).over(file_window)
    with_dialect = summaries.withColumns(
        {"first": header_chunk, "is_utf8": every("is_valid").over(file_window)}
    )
    return with_dialect.filter("sep = first.sep AND slab >= first.slab").withColumn(
        "has_header", expr("slab = first.slab")
    )


def _resolve_quote_states(summaries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute each chunk's leading carryover length (``carried``), its target piece, and whether it starts a piece.

    A chunk either preserves its initial quote state, toggles it, or resets it to a fixed value. The
    actual state is therefore that of the last reset, inverted once for each toggle since. The
    header is treated as an incomplete record and carried over to piece 0.
    """
    running_window = Window.partitionBy(*key).orderBy("slab")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_reset = last(
        expr("if(opens = stays_open, int(opens) + flips, NULL)"), ignorenulls=True
    ).over(running_window)
    end_offset = "if(has_header, nullif(to_header_end, 0), if(starts_open, nullif(to_record_end, -1), 0))"
    return (
        summaries.withColumn(
            "flips", expr("count_if(opens AND NOT stays_open)").over(running_window)
        )
        .withColumn("ends_open", (coalesce(last_reset, lit(0)) + col("flips")) % 2 == 1)
        .withColumn("starts_open", lag("ends_open", default=False).over(running_window))
        .withColumn("to_end", expr(end_offset))
        .withColumn("n_ends", count("to_end").over(running_window))
        .withColumn("last", last(struct("ends_open", "n_ends")).over(file_window))
        .selectExpr(
            *key,
            *("slab", "sep", "is_utf8"),
            "last.ends_open AS is_cut_off",
            "coalesce(to_end, size) AS carried",
            "n_ends - int(to_end IS NOT NULL) AS carried_to",
            "carried > 0 AND (NOT is_cut_off OR carried_to = 0 AND last.n_ends > 0) AS is_moved",
            "if(is_cut_off, has_header, to_end IS NOT NULL) AS opens_piece",
            "if(is_cut_off, 1, n_ends) AS piece_no",
            "if(has_header, line, NULL) AS line",
        )
    )


def _collect_carryover_text(chunks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Concatenate the carryover text for each piece. It spans at most one record, which bounds its size."""
    parts = chunks.selectExpr(
        *key,
        "carried_to AS piece_no",
        "struct(slab, left(text, carried) AS text) AS part",
    )
    return parts.groupBy(*key, "piece_no").agg(
        expr("concat_ws('', sort_array(collect_list(part)).text) AS fragment")
    )


def _with_record_offsets(
    pieces: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    def sum_preceding(count_col: str) -> Column:
        return F.sum(count_col).over(
            Window.partitionBy(*key).orderBy("piece_no")
        ) - col(count_col)

    with_header = evaluate_once(pieces, _header=syntax.first_record("header"))
    with_field_limit = evaluate_once(with_header, _limit=syntax.field_count("_header"))
    counts = with_field_limit.select(
        *columns,
        size(syntax.split_records("body", "int(NULL)")).alias("n_records"),
        size(syntax.split_records("body", "_limit")).alias("n_fitting"),
    )
    return counts.withColumns(
        {
            "records_before": sum_preceding("n_records"),
            "fitting_before": sum_preceding("n_fitting"),
        }
    )
