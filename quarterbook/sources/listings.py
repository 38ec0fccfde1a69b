"""Discover statement archives in the stored directory listings of publishing sites."""

from __future__ import annotations

import html
import re
import sys
from html.entities import html5

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    col,
    desc,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
)

from quarterbook.functions.text import base_name
from quarterbook.operators.rows import keep_last, top_k
from quarterbook.storage import materialize

# Pickle this module's functions by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT_SUFFIX = "/demonstracoes/"
YEAR_LINK_PATTERN = r"\A[/ ]*[0-9][0-9/]*[/ ]*\z"
PERIOD_LINK_PATTERN = r"(?is)\A(?!\?).*?(?:t|\.zip)"

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ASSIGNMENT = rf"(?:\s*+=\s*+{_VALUE})?+"
_HREF = r"href(?=[\s/=>])"
_REST_OF_TAG = rf"(?:[^>=]++|=\s*+{_VALUE})*+"

# Also match comments, scripts and other tags so that anchors inside them are skipped.
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        rf"<script(?=[\s/>]){_REST_OF_TAG}>.*?(?:</script(?=[\s/>])|\z)",
        rf"<a(?=[\s/])(?:[\s/]++|(?!{_HREF})[^\s/>][^\s/=>]*+{_ASSIGNMENT})*+"
        rf"({_HREF}{_ASSIGNMENT}){_REST_OF_TAG}>",
        rf"<[a-z]{_REST_OF_TAG}",
    ]
)
_HREF_VALUE = r"""(?is)\Ahref\s*+=?\s*+(?:"(.*)"|'(.*)'|(.*))\z"""
_ENTITY = re.compile(
    r"&(?:#0*([0-9]+);?|#[xX]0*([0-9a-fA-F]+);?|([A-Za-z][A-Za-z0-9]*[;=]?))"
)


def extract_links(pages: DataFrame) -> DataFrame:
    """Return one row per anchor with an href, numbered in document order."""
    links = pages.select(
        "page_id", "url", posexplode(_extract_hrefs()).alias("_at", "href")
    )
    return links.selectExpr("page_id", "_at + 1 AS link_no", "url", "href")


def extract_current_links(pages: DataFrame) -> DataFrame:
    """Return the links (``page_url``, ``href``) from the latest successful fetch of each URL.

    Discovery traverses three levels of pages, so the HTML is parsed once and only the links are materialized.
    """
    fetched = pages.filter("html IS NOT NULL").select(
        "url", "fetched_at", "page_id", _extract_hrefs().alias("hrefs")
    )
    latest = materialize(
        keep_last(fetched, ["url"], ["fetched_at", "page_id"]).select("url", "hrefs")
    )
    return latest.selectExpr("url AS page_url", "explode(hrefs) AS href")


def find_latest_period_links(
    links: DataFrame,
    root_suffix: str = ROOT_SUFFIX,
    max_years: int = 2,
    max_periods: int = 3,
    period_pattern: str = PERIOD_LINK_PATTERN,
) -> DataFrame:
    """Return each site's most recent period links, following each of its latest year links once."""
    year_links = links.filter(
        col("page_url").endswith(root_suffix) & col("href").rlike(YEAR_LINK_PATTERN)
    ).selectExpr(
        "page_url AS root_url", "href AS year_href", "page_url || href AS page_url"
    )
    candidates = (
        top_k(year_links, [desc("year_href")], max_years, within=["root_url"])
        .join(links.filter(col("href").rlike(period_pattern)), "page_url")
        .selectExpr("root_url", "rank_no AS visit_no", "page_url || href AS url")
    )
    latest = top_k(
        candidates, ["visit_no", desc("url")], max_periods, within=["root_url"]
    )
    return latest.select("root_url", "rank_no", "url")


def resolve_archive_links(period_links: DataFrame, links: DataFrame) -> DataFrame:
    """Resolve each period link to archive URLs: the link itself, or the archives in its directory listing."""
    zip_links = links.filter(col("href").rlike(r"(?i)\.zip\z")).selectExpr(
        "page_url AS url", "href"
    )
    archive_url = expr(
        "CASE WHEN endswith(url, '.zip') THEN url WHEN startswith(href, 'http') THEN href "
        "ELSE url || href END AS archive_url"
    )
    return (
        period_links.select("url")
        .join(zip_links, "url", "left")
        .select(
            "url", archive_url, replace(base_name("url"), lit(".zip")).alias("batch")
        )
        .filter("archive_url IS NOT NULL")
        .distinct()
    )


def _extract_hrefs() -> Column:
    """Extract the anchor hrefs from ``html``. Only HTML entity decoding needs a Python UDF."""
    attributes = array_remove(
        regexp_extract_all(expr("coalesce(html, '')"), lit(_MARKUP), 1), ""
    )
    values = transform(
        attributes, lambda attribute: regexp_replace(attribute, _HREF_VALUE, "$1$2$3")
    )
    return arrow_udf(_decode_entities, "array<string>")(values)


def _decode_entities(pages: pa.Array) -> pa.Array:
    """Decode HTML entities, converting only the hrefs that contain an ampersand to Python strings."""
    hrefs = pages.values
    is_encoded = pc.match_substring(hrefs, "&")
    decoded = pa.array(
        [
            _ENTITY.sub(_decode_entity, href)
            for href in hrefs.filter(is_encoded).to_pylist()
        ],
        hrefs.type,
    )
    return pa.ListArray.from_arrays(
        pages.offsets, pc.replace_with_mask(hrefs, is_encoded, decoded)
    )


def _decode_entity(match: re.Match) -> str:
    """Decode one HTML entity, preserving query parameters such as ``&copy=1`` as browsers do in attributes."""
    decimal, hexadecimal, name = match.groups()
    if name:
        return html5.get(name, match[0])
    if len(decimal or hexadecimal) > len(str(sys.maxunicode)):
        return "\N{REPLACEMENT CHARACTER}"
    return html.unescape(f"&#{decimal or int(hexadecimal, 16)};")
