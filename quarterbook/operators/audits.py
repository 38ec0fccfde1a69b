"""Data quality checks on keys, column widths, duplicates and totals, used in place of database constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, xxhash64

from quarterbook.functions.money import TOTAL_TYPE, sum_or_zero
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.operators.bloom import split_by_bloom_filter
from quarterbook.operators.facts import filter_keyed_rows
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.sizing import get_broadcast_threshold
from quarterbook.operators.validation import validate_rows, validate_tax_ids
from quarterbook.storage import materialize, stash

# Maximum lengths, in characters, of the text columns in the SQL database.
ENTITY_WIDTHS = {"tax_id": 20, "legal_name": 255, "category": 100, "state_code": 2}
EXPENSE_WIDTHS = {"ref_quarter": 2, "description": 255}


def find_key_violations(rows: DataFrame, key_col: str) -> DataFrame:
    """Return the null and duplicate values that violate a primary key constraint, with their row counts."""
    counts = rows.groupBy(col(key_col).alias("key_value")).agg(
        expr("count(*) AS n_rows")
    )
    return counts.filter("n_rows > 1 OR key_value IS NULL")


def count_key_violations(rows: DataFrame, key_col: str) -> int:
    """Count rows with a null or duplicate integer key. Uses bitmaps, so dense keys shuffle as one bit each."""
    distinct_count_sql = (
        f"bit_count(coalesce(bit_or(shiftleft(1L, int(`{key_col}` & 63))), 0L))"
    )
    bucket_counts = rows.groupBy(shiftright(key_col, 6)).agg(
        expr(f"count(*) - {distinct_count_sql} AS surplus")
    )
    return bucket_counts.agg(F.sum("surplus")).first()[0] or 0


def find_orphans(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return rows whose non-null entity ID is missing from the registry."""
    return lookup_join(
        filter_keyed_rows(ledger),
        _registered_keys(registry),
        ["entity_id"],
        "left_anti",
    )


def flag_registered(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``is_registered``, which is true when the row's operator exists in the registry."""
    registered = _registered_keys(registry).withColumn("is_registered", lit(True))
    return lookup_join(rows, registered, ["entity_id"], "left").fillna(
        {"is_registered": False}
    )


def find_oversize_values(
    rows: DataFrame, id_col: str, widths: Mapping[str, int]
) -> DataFrame:
    """Return one row per text value that exceeds its column width."""
    too_long_sql = " OR ".join(
        f"length(`{name}`) > {width}" for name, width in widths.items()
    )
    stack_args = ", ".join(
        f"'{name}', length(`{name}`), {width}" for name, width in widths.items()
    )
    unpivot_sql = (
        f"stack({len(widths)}, {stack_args}) AS (column_name, n_chars, max_chars)"
    )
    return (
        rows.filter(too_long_sql)
        .selectExpr(f"`{id_col}` AS source_id", unpivot_sql)
        .filter("n_chars > max_chars")
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file. Only SHA-256 digests are shuffled, not contents.

    Copies of a large file are split into identical chunks (``slab``), so its digest is a hash of the chunk digests.
    """
    digests = files.selectExpr(
        "*", "bigint(length(file_bytes)) AS n_bytes", "sha2(file_bytes, 256) AS digest"
    )
    file_cols = ["file_id", "file_path", "landed_at"]
    if "slab" in files.columns:
        file_digest_sql = "sha2(concat_ws('', sort_array(collect_list(struct(slab, digest))).digest), 256) AS digest"
        digests = digests.groupBy(*file_cols).agg(
            expr("sum(n_bytes) AS n_bytes"), expr(file_digest_sql)
        )
    digests = materialize(
        digests.select(*file_cols, "n_bytes", "digest").filter("n_bytes > 0")
    )
    originals = digests.groupBy("digest").agg(
        expr("min_by(file_id, struct(landed_at, file_id)) AS original_id"),
        expr("count(*) AS n_files"),
    )
    duplicates = lookup_join(
        digests, originals.filter("n_files > 1"), ["digest"]
    ).filter("file_id != original_id")
    return duplicates.select(
        "file_id", "file_path", "original_id", "n_bytes", "n_files"
    )


def find_duplicate_expenses(ledger: DataFrame) -> DataFrame:
    """Return lines that were loaded more than once, with the ``excess`` amount they add to totals."""
    dedup_cols = ["entity_id", *PERIOD_COLUMNS, "amount", "description"]
    return (
        filter_keyed_rows(ledger)
        .filter("amount != 0")
        .transform(_find_duplicate_candidates, dedup_cols)
        .groupBy(*dedup_cols)
        .agg(expr("min(row_id) AS first_row_id"), expr("count(*) AS n_rows"))
        .filter("n_rows > 1")
        .selectExpr(
            "first_row_id",
            *dedup_cols,
            "n_rows",
            f"cast(amount * (n_rows - 1) AS {TOTAL_TYPE}) AS excess",
        )
    )


def find_tax_id_conflicts(ledger: DataFrame) -> DataFrame:
    """Return valid tax IDs associated with multiple legal names or registration numbers."""
    usages = ledger.groupBy("tax_id", "legal_name", "entity_id").agg(
        sum_or_zero().alias("total"), expr("max(struct(filed_at, row_id)) AS last_seen")
    )
    return (
        validate_tax_ids(usages)
        .filter("tax_id_valid")
        .groupBy("tax_digits")
        .agg(
            expr("count(DISTINCT legal_name) AS n_names"),
            expr("count(DISTINCT entity_id) AS n_entities"),
            expr(
                "max_by(legal_name, if(legal_name IS NULL, NULL, last_seen)) AS latest_name"
            ),
            sum_or_zero("total").alias("total"),
        )
        .filter("n_names > 1 OR n_entities > 1")
    )


def reconcile_totals(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Break down each period's total in two ways: by registry join outcome and by validation result."""
    validation_status_sql = """
        CASE WHEN NOT amount_valid THEN 'bad_amount'
             WHEN NOT tax_id_valid THEN 'bad_tax_id'
             WHEN legal_name IS NULL THEN 'nameless'
             ELSE 'summary' END AS verdict"""
    conditions = {
        "ledger": "true",
        "keyless": "entity_id IS NULL",
        "orphan": "entity_id IS NOT NULL AND NOT is_registered",
        "joined": "is_registered",
        **{
            name: f"verdict = '{name}'"
            for name in ("bad_amount", "bad_tax_id", "nameless", "summary")
        },
    }
    totals = (
        validate_rows(ledger)
        .groupBy("entity_id", *PERIOD_COLUMNS, expr(validation_status_sql))
        .agg(sum_or_zero().alias("total"))
    )
    aggs = (
        sum_or_zero("total", expr(condition)).alias(f"{name}_total")
        for name, condition in conditions.items()
    )
    return flag_registered(totals, registry).groupBy(*PERIOD_COLUMNS).agg(*aggs)


def _find_duplicate_candidates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows duplicated on ``columns``, possibly with false positives. Only hashes are shuffled.

    Duplicate hashes populate a bounded-size Bloom filter that is applied to a second scan. The
    filter must be broadcast, so all rows are returned if the session has broadcasts disabled.
    """
    if get_broadcast_threshold(rows.sparkSession) < 0:
        return rows
    hashed = rows.withColumn("key", xxhash64(*columns))
    duplicate_hashes = stash(
        hashed.groupBy("key").count().filter("count > 1").select("key")
    )
    candidates, _ = split_by_bloom_filter(hashed, duplicate_hashes)
    return candidates.drop("key")


def _registered_keys(registry: DataFrame) -> DataFrame:
    return filter_keyed_rows(registry).select("entity_id").distinct()
