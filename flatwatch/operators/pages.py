"""Listing ingestion from captured pages: links, crawl stop, detail fields, raw rows.

Portal differences are data: one ``PortalRule`` per portal.  Link extraction, filtering, JSON payloads, seen ratios and the crawl stop are JVM
expressions, joins and windows; only the element extraction of detail pages
parses HTML in Python, once per page, through ``mapInArrow``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from flatwatch.functions import html
from flatwatch.functions.json import is_one_value
from flatwatch.operators.portals import PORTALS, PortalRule, by_portal, rule_value


PAGES_PER_CRAWL = 20
STOP_RATIO = 0.95


# ---------------------------------------------------------------- search pages


def search_captures(captures: DataFrame) -> DataFrame:
    return captures.filter(F.col("kind") == "search")


def search_page_urls(captures: DataFrame, pages: int = PAGES_PER_CRAWL, rules: list[PortalRule] = PORTALS) -> DataFrame:
    """(crawl_id, portal, page_no, url) for the result pages each crawl would fetch."""
    first_page = rule_value(F.col("portal"), "first_page", rules)
    token = rule_value(F.col("portal"), "page_token", rules)
    starts = (
        search_captures(captures)
        .filter(F.col("page_no") == first_page)
        .groupBy("crawl_id", "portal")
        .agg(F.min(F.struct("capture_id", "url")).alias("s"))
        .select("crawl_id", "portal", F.col("s.url").alias("start_url"))
        .withColumn("first_page", first_page)
        .withColumn("token", token)
    )
    pages_df = starts.withColumn("page_no", F.explode(F.sequence(F.col("first_page"), F.col("first_page") + pages - 1)))
    url = F.col("start_url")
    old = F.concat(F.col("token"), F.col("first_page").cast("string"))
    pos = F.position(old, url)
    tail_start = pos + F.length(old)
    replaced = F.concat(
        url.substr(F.lit(1), pos - 1),
        F.concat(F.col("token"), F.col("page_no").cast("string")),
        url.substr(tail_start, F.length(url) - tail_start + 1),
    )
    url = F.when((F.col("page_no") == F.col("first_page")) | (pos == 0), url).otherwise(replaced)
    return pages_df.select("crawl_id", "portal", F.col("page_no").cast("int").alias("page_no"), url.alias("url"))


# One pass from the left, so that a comment sign inside a script, or the other way round, opens nothing.
NOT_MARKUP = r"(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)"
# Attributes before href are skipped one by one; a quoted value may hold any sign, '>' included.
_ANCHOR_HREF = (r"""(?is)<a(?:[\s/]+(?!href[\s=])[^\s=>/"']+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>"']+))?)*+"""
                r"""[\s/]+href\s*=\s*("[^"]*"|'[^']*')""")
_REFERENCE = re.compile(r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);")


# Called nondeterministic so that filters on a link are not pushed below it, which would decode every link twice.
@F.pandas_udf(T.StringType())
def _decode(hrefs: pd.Series) -> pd.Series:
    """Resolve every character reference that ends in a semicolon; others may be query parameters."""
    return hrefs.map(lambda h: _REFERENCE.sub(lambda m: unescape(m[0]), h) if h and "&" in h else h)


_decode = _decode.asNondeterministic()


def absolute_url(href: Column, page_url: Column) -> Column:
    """Resolve root-relative ('/x') and fragment ('#x') links against the page URL."""
    origin = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    without_fragment = F.regexp_replace(page_url, r"#.*$", "")
    return (
        F.when(href.startswith("/") & ~href.startswith("//"), F.concat(origin, href))
        .when(href.startswith("#"), F.concat(without_fragment, href))
        .otherwise(href)
    )


def extract_links(captures: DataFrame) -> DataFrame:
    """Every anchor href on search pages, absolute, with its 1-based position.

    Comments, scripts and styles are removed first, so anchors inside them
    do not count; all of it is regular expressions evaluated in the JVM.
    """
    pages = search_captures(captures).filter(F.col("body").isNotNull())
    clean = F.regexp_replace("body", NOT_MARKUP, "")
    quoted = F.regexp_extract_all(clean, F.lit(_ANCHOR_HREF), 1)
    exploded = pages.select("capture_id", "crawl_id", "portal", "page_no", "url",
                            F.posexplode(quoted).alias("pos", "quoted"))
    raw_href = F.expr("substring(quoted, 2, length(quoted) - 2)")
    decoded = exploded.withColumn("decoded", _decode(raw_href))
    href = F.trim("decoded", F.lit(" \t\n\r\f"))
    return decoded.select(
        "capture_id", "crawl_id", "portal", "page_no", (F.col("pos") + 1).cast("int").alias("position"),
        absolute_url(href, F.col("url")).alias("href"),
    )


def filter_listing_links(links: DataFrame, rules: list[PortalRule] = PORTALS) -> DataFrame:
    """Links to listing detail pages by each portal's rule, without their query where it names no listing."""
    portal, href = F.col("portal"), F.col("href")
    keep = F.coalesce(by_portal(portal, lambda r: r.is_listing(href), rules), F.lit(False))
    url = F.when(rule_value(portal, "drops_query", rules), F.substring_index(href, "?", 1)).otherwise(href)
    return links.filter(keep).select("capture_id", "crawl_id", "portal", "page_no", "position", url.alias("url"))


def stored_links(raw: DataFrame) -> DataFrame:
    """(portal, url) pairs already stored as raw listings."""
    return raw.select(F.col("source_portal").alias("portal"), F.col("listing_url").alias("url")).distinct()


def judgeable_captures(captures: DataFrame, rules: list[PortalRule] = PORTALS) -> DataFrame:
    """Captures without search pages that arrived before an earlier page of their crawl.

    A crawl's stop depends on all pages up to it, so a page waits for them.
    """
    place = F.dense_rank().over(Window.partitionBy("crawl_id").orderBy("page_no"))
    pages = search_captures(captures).withColumn("_place", place)
    ready = pages.filter(F.col("page_no") - rule_value(F.col("portal"), "first_page", rules) < F.col("_place"))
    return captures.filter(F.col("kind") != "search").unionByName(ready.drop("_place"))


def seen_ratio(captures: DataFrame, listing_links: DataFrame, raw: DataFrame,
               rules: list[PortalRule] = PORTALS) -> DataFrame:
    """Per search capture: links counted by the portal's rule, how many are stored, ratio.

    One count per page and URL serves portals that count repeats and those that do not.
    """
    per_url = listing_links.groupBy("capture_id", "portal", "url").agg(F.count("*").alias("_n"))
    counted = per_url.withColumn("_n", F.when(rule_value(F.col("portal"), "counts_repeats", rules), F.col("_n")).otherwise(1))
    flagged = counted.join(stored_links(raw).withColumn("_stored", F.lit(True)), ["portal", "url"], "left")
    per_page = flagged.groupBy("capture_id").agg(
        F.sum("_n").alias("n_links"), F.sum(F.when(F.col("_stored"), F.col("_n"))).alias("n_seen"))
    pages = search_captures(captures).select("capture_id", "crawl_id", "portal", "page_no")
    joined = pages.join(per_page, "capture_id", "left")
    n_links = F.coalesce(F.col("n_links"), F.lit(0)).cast("bigint")
    n_seen = F.coalesce(F.col("n_seen"), F.lit(0)).cast("bigint")
    return joined.select(
        "capture_id", "crawl_id", "portal", "page_no", n_links.alias("n_links"), n_seen.alias("n_seen"),
        F.when(n_links == 0, F.lit(1.0)).otherwise(n_seen / n_links).alias("ratio"),
    )


def crawl_cutoff(ratios: DataFrame, rules: list[PortalRule] = PORTALS) -> DataFrame:
    """Each crawl's pages up to and including its first stop page (all if none)."""
    page, portal = F.col("page_no"), F.col("portal")
    stop = (
        ((F.col("ratio") > STOP_RATIO) & (page >= rule_value(portal, "earliest_stop", rules)))
        | F.coalesce(page >= rule_value(portal, "last_page", rules).cast("int"), F.lit(False))
        | (rule_value(portal, "stops_without_links", rules) & (F.col("n_links") == 0))
    )
    w = Window.partitionBy("crawl_id").orderBy("page_no", "capture_id").rowsBetween(Window.unboundedPreceding, -1)
    flagged = ratios.withColumn("_stopped_before", F.coalesce(F.max(stop.cast("int")).over(w), F.lit(0)))
    return flagged.filter(F.col("_stopped_before") == 0).select("capture_id", "crawl_id", "portal", "page_no", "ratio")


def distinct_links(listing_links: DataFrame) -> DataFrame:
    """Per crawl, each distinct listing URL and the number of its pages linking it."""
    return listing_links.groupBy("crawl_id", "portal", "url").agg(
        F.count_distinct("capture_id").alias("n_pages")
    )


def unseen_links(captures: DataFrame, listing_links: DataFrame, raw: DataFrame) -> DataFrame:
    """Distinct (portal, url) found on search pages and not stored under that portal."""
    fetched = search_captures(captures).select("capture_id", "fetched_at")
    found = listing_links.join(fetched, "capture_id").groupBy("portal", "url").agg(
        F.min("fetched_at").alias("first_seen_at")
    )
    return found.join(stored_links(raw), ["portal", "url"], "left_anti")


def discover_new_links(kept: DataFrame, listing_links: DataFrame, raw: DataFrame) -> DataFrame:
    """New listing links from the pages each crawl visits before it stops.

    The lowest crawl and, within it, the lowest page linking the URL, as one
    ``min(struct)`` aggregate.
    """
    visited = listing_links.join(kept.select("capture_id"), "capture_id", "left_semi")
    first_seen = visited.groupBy("portal", "url").agg(F.min(F.struct("crawl_id", "page_no")).alias("f"))
    fresh = first_seen.join(stored_links(raw), ["portal", "url"], "left_anti")
    return fresh.select("portal", "url", F.col("f.crawl_id").alias("crawl_id"), F.col("f.page_no").alias("page_no"))


# ---------------------------------------------------------------- detail pages


def _texts(root: html.Node, element: str) -> list[str]:
    """Texts of the elements that a portal record names; LookupError if a single one is missing."""
    if element == "tables":
        return html.table_lines(root)
    if element.startswith("every "):
        return [node.text() for node in html.every(root, element.removeprefix("every "))]
    node = root
    for step in element.split():
        node = html.first(node, cls=step[1:]) if step.startswith(".") else html.first(node, step)
        if node is None:
            raise LookupError(f"missing {element}")
    return [node.text()]


def _layout(portal: str, root: html.Node) -> tuple[str | None, list[str] | None, str | None]:
    """(title, parts, error) of one detail page by its portal's layout."""
    rule = next((r for r in PORTALS if r.portal == portal and r.title), None)
    if rule is None:
        return None, None, f"no layout for portal {portal}"
    try:
        title = " ".join(text for element in rule.title for text in _texts(root, element)) + rule.title_end
        return title, [text for element in rule.parts for text in _texts(root, element)], None
    except LookupError as exc:
        return None, None, str(exc)


PAGE_FIELDS_SCHEMA = (
    "capture_id bigint, portal string, url string, title string, parts array<string>, "
    "error string, table_lines array<string>"
)
# Parsed pages that a task holds at a time.
PAGES_AT_ONCE = 256


def _parse_page(portal: str, body: str | None) -> dict:
    if body is None:
        return {"title": None, "parts": None, "error": "no body", "table_lines": None}
    root = html.parse(body)
    title, parts, error = _layout(portal, root)
    return {"title": title, "parts": parts, "error": error, "table_lines": html.table_lines(root)}


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages leave Arrow's buffer one by one, so memory does not grow with the rows that Spark sends at once."""
    strings = pa.list_(pa.string())
    fields = pa.schema({"title": pa.string(), "parts": strings, "error": pa.string(), "table_lines": strings})
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE)
            parsed = pa.RecordBatch.from_pylist(
                [_parse_page(portal.as_py(), body.as_py()) for portal, body in zip(part["portal"], part["body"])], fields)
            kept = ["capture_id", "portal", "url"]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *parsed.columns], [*kept, *fields.names])


def parsed_detail_pages(details: DataFrame) -> DataFrame:
    """Title, parts, error and table lines of every given detail capture (one HTML parse each)."""
    return details.select("capture_id", "portal", "url", "body").mapInArrow(_parse_pages, PAGE_FIELDS_SCHEMA)


def detail_captures(captures: DataFrame) -> DataFrame:
    return captures.filter(F.col("kind") == "detail")


def extract_page_fields(captures: DataFrame) -> DataFrame:
    return parsed_detail_pages(detail_captures(captures)).drop("table_lines")


def flatten_html_tables(captures: DataFrame) -> DataFrame:
    """(capture_id, row_no, line) for every table row of every detail page."""
    parsed = parsed_detail_pages(detail_captures(captures).filter(F.col("body").isNotNull()))
    return parsed.select("capture_id", F.posexplode("table_lines").alias("pos", "line")).select(
        "capture_id", (F.col("pos") + 1).cast("int").alias("row_no"), "line"
    )


def assemble_raw_listings(fields: DataFrame) -> DataFrame:
    """Raw listing rows of accepted detail pages: title, then parts, joined by newlines."""
    ok = fields.filter(F.col("error").isNull())
    return ok.select(
        "capture_id", F.col("url").alias("listing_url"), F.col("portal").alias("source_portal"),
        F.col("title").alias("ad_title"),
        F.array_join(F.concat(F.array("title"), "parts"), "\n").alias("ad_text"),
        F.lit(True).alias("is_active"),
    )


# ---------------------------------------------------------------- API payloads

_API_PATHS = ["name.value", "locality.value", "price_czk.value", "text.value", "meta_description"]


def json_api_listings(captures: DataFrame) -> DataFrame:
    """Title and text of each API capture, or an error for a missing or non-string field."""
    api = captures.filter(F.col("kind") == "api").select("capture_id", "url", "body",
                                                         F.when(
                                                             is_one_value(F.col("body")),
                                                             F.try_parse_json("body")).alias("_v"))
    is_obj = F.col("_v").isNotNull() & (F.regexp_extract(F.schema_of_variant("_v"), r"^([A-Z]+)", 1) == "OBJECT")
    values = {p: F.try_variant_get(F.col("_v"), f"$.{p}", "string") for p in _API_PATHS}
    kinds = {p: F.schema_of_variant(F.variant_get(F.col("_v"), f"$.{p}", "variant")) for p in _API_PATHS}
    problems = [F.when(F.coalesce(kinds[p], F.lit("")) != "STRING", F.lit(f"missing or not a string: {p}"))
                for p in _API_PATHS]
    bad_field = F.coalesce(*problems)
    error = F.when(F.col("body").isNull(), F.lit("no body")).when(~is_obj, F.lit("invalid json")).otherwise(bad_field)
    title = F.concat(values["name.value"], F.lit(" "), values["locality.value"])
    text = F.concat(title, F.lit(" "), values["price_czk.value"], F.lit("Kč "), values["text.value"], F.lit(" "),
                    values["meta_description"])
    checked = api.withColumn("error", error)
    return checked.select(
        "capture_id", F.substring_index("url", "/", -1).alias("ad_id"),
        F.when(F.col("error").isNull(), title).alias("ad_title"),
        F.when(F.col("error").isNull(), text).alias("ad_text"),
        "error",
    )


def api_listing_urls(listing_links: DataFrame) -> DataFrame:
    """(ad_id, listing_url): the smallest listing link of the API portal per last URL segment."""
    return (
        listing_links.filter(F.col("portal") == "mapabytu")
        .select(F.substring_index("url", "/", -1).alias("ad_id"), "url")
        .groupBy("ad_id").agg(F.min("url").alias("listing_url"))
    )


def union_portals(html_rows: DataFrame, api_rows: DataFrame, listing_links: DataFrame) -> DataFrame:
    """HTML and API listing feeds in one table with the raw listing columns."""
    cols = ["listing_url", "source_portal", "ad_title", "ad_text", "is_active"]
    api = api_rows.filter(F.col("error").isNull()).join(api_listing_urls(listing_links), "ad_id").select(
        "listing_url", F.lit("mapabytu").alias("source_portal"), "ad_title", "ad_text", F.lit(True).alias("is_active")
    )
    return html_rows.select(*cols).unionByName(api)
