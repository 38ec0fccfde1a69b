"""Search operators by name, tax ID or registration number, with pagination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, exists, explode, expr, lit, lower

from quarterbook.operators.entities import ENRICHMENT_COLUMNS
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import number_rows
from quarterbook.storage import stash

DEFAULT_PAGE_SIZE = 10

# Pages ending within this many rows use a single-task top-k; deeper pages require numbering all rows.
MAX_TOP_ROWS = 10_000

# Terms up to this length are looked up directly; longer terms use their rarest n-gram of this length.
NGRAM_LENGTH = 8

# Any n-gram of a term finds all its matches, so very long terms only need a sample of their n-grams.
NGRAMS_PER_TERM = 32

# Pages are joined to matches in blocks of this size, so each page reads few rows beyond those it returns.
PAGE_BLOCK_SIZE = 128

_TOTAL_PAGES = (
    "if(page_size >= 1, (n_matches + page_size - 1) div page_size, NULL) AS total_pages"
)


def search_entities(
    entities: DataFrame, term: str | None, regex: bool = False
) -> DataFrame:
    """Return operators matching ``term`` as a lowercased substring or as a regular expression."""
    if not term:
        return entities
    if regex:
        # DOTALL and UNIX_LINES: a dot matches any code point, and line feed is the only line terminator.
        return entities.filter(
            exists(_searchable_fields(), lambda field: field.rlike(f"(?sd){term}"))
        )
    return entities.filter(
        exists(_searchable_fields(), lambda field: field.contains(lower(lit(term))))
    )


def paginate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    page_no: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of sorted rows. Pages past the end are empty."""
    if page_no < 1 or page_size < 1:
        raise ValueError("page number and page size must be at least 1")
    offset = (page_no - 1) * page_size
    last_row_no = page_no * page_size
    if last_row_no <= MAX_TOP_ROWS:
        return df.orderBy(*order_by).offset(offset).limit(page_size)
    numbered = number_rows(df, "_number", order_by)
    return numbered.filter(
        f"_number > {min(offset, 2**62)} AND _number <= {min(last_row_no, 2**62)}"
    ).drop("_number")


def count_pages(df: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Return a single row with the match count, page size and page count."""
    return df.selectExpr(
        "count(*) AS n_matches", f"{page_size:d} AS page_size"
    ).selectExpr("*", _TOTAL_PAGES)


def parse_search_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated search requests with a lowercased ``term``, pagination parameters and a validity flag."""
    searches = requests.filter("route = 'search'").selectExpr(
        "request_id",
        "lower(coalesce(search_term, '')) AS term",
        "coalesce(page_no, 1) AS page_no",
        f"coalesce(page_size, {DEFAULT_PAGE_SIZE}) AS page_size",
    )
    return searches.distinct().selectExpr(
        "*", "page_no >= 1 AND page_size >= 1 AS accepted"
    )


def match_terms(searches: DataFrame, entities: DataFrame) -> DataFrame:
    """Return distinct (``term``, ``row_no``) pairs where an operator's searchable fields contain the term.

    Both inputs can grow large, so they are equi-joined on n-grams to avoid a cross join. A short
    term is its own n-gram and needs no further check. A long term is checked only against
    operators that contain its rarest n-gram.
    """
    terms = searches.selectExpr(
        "term", f"least(length(term), {NGRAM_LENGTH}) AS width"
    ).distinct()
    stride_sql = f"int(length(term) div {NGRAMS_PER_TERM}) + 1"
    term_ngrams = stash(
        _explode_ngrams(terms, "term", stride_sql).select("term", "width", "gram")
    )
    # Append an empty string to each operator's fields so the empty term (width 0) matches it once.
    field_values = (
        entities.select(
            "row_no", explode(array_append(_searchable_fields(), "")).alias("text")
        )
        .withColumn("widths", term_ngrams.selectExpr("collect_set(width)").scalar())
        .selectExpr("row_no", "text", "explode(widths) AS width")
        .filter("if(width = 0, text = '', width <= length(text))")
    )
    entity_ngrams = _explode_ngrams(field_values, "text").selectExpr(
        "gram", "row_no", f"if(width = {NGRAM_LENGTH}, text, gram) AS text"
    )
    postings = stash(
        lookup_join(
            entity_ngrams, term_ngrams.select("gram").distinct(), ["gram"], "left_semi"
        )
    )
    rarest_ngrams = (
        lookup_join(term_ngrams, postings.groupBy("gram").count(), ["gram"], "left")
        .groupBy("term")
        .agg(expr("min(struct(coalesce(count, 0), gram)).gram AS gram"))
    )
    return (
        lookup_join(postings, rarest_ngrams, ["gram"])
        .filter("contains(text, term)")
        .select("term", "row_no")
        .distinct()
    )


def compute_page_metadata(searches: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute match and page counts for each search request. Both are null if its pagination is invalid."""
    match_counts = (
        match_terms(searches.filter("accepted"), entities).groupBy("term").count()
    )
    return (
        lookup_join(searches, match_counts, ["term"], "left")
        .selectExpr("*", "if(accepted, coalesce(count, 0), NULL) AS n_matches")
        .selectExpr("*", _TOTAL_PAGES)
        .drop("term", "count")
    )


def get_search_pages(searches: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the requested page for each search, with matches numbered in registry order."""
    pages = searches.filter("accepted").selectExpr(
        "request_id",
        "term",
        "(page_no - 1L) * page_size + 1 AS first_no",
        "bigint(page_no) * page_size AS last_no",
    )
    entities = stash(entities)
    matches = stash(match_terms(pages, entities))
    pages_with_counts = lookup_join(
        pages, matches.groupBy("term").agg(expr("count(*) AS n_matches")), ["term"]
    )
    block_range_sql = f"sequence(first_no div {PAGE_BLOCK_SIZE}, least(last_no, n_matches) div {PAGE_BLOCK_SIZE})"
    page_blocks = pages_with_counts.filter("first_no <= n_matches").selectExpr(
        "*", f"explode({block_range_sql}) AS block"
    )
    numbered = number_rows(matches, "match_no", ["row_no"], ["term"])
    match_blocks = numbered.selectExpr("*", f"match_no div {PAGE_BLOCK_SIZE} AS block")
    page_matches = lookup_join(page_blocks, match_blocks, ["term", "block"]).filter(
        "match_no BETWEEN first_no AND last_no"
    )
    entity_details = entities.select("row_no", "entity_id", *ENRICHMENT_COLUMNS).fillna(
        "", list(ENRICHMENT_COLUMNS)
    )
    return lookup_join(page_matches, entity_details, ["row_no"]).select(
        "request_id", "match_no", "entity_id", *ENRICHMENT_COLUMNS
    )


def _searchable_fields() -> Column:
    return expr("array(lower(legal_name), tax_id, string(entity_id))")


def _explode_ngrams(df: DataFrame, text_col: str, stride_sql: str = "1") -> DataFrame:
    """Explode ``text_col`` into character n-grams of length ``width``, one row per ``gram``."""
    start_positions = df.selectExpr(
        "*",
        f"explode(sequence(1, length({text_col}) - width + 1, {stride_sql})) AS start",
    )
    return start_positions.selectExpr(
        "*", f"substring({text_col}, start, width) AS gram"
    )
