"""Ingest jobs: from captured search, detail and API pages to new raw listings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatwatch.functions.ids import assign_ids, max_id
from flatwatch.operators import liveness, pages
from flatwatch.plans.common import REPORT_AS_OF
from flatwatch.schemas import TABLES
from flatwatch.sources.listing_store import ListingStore
from flatwatch.session import run_dir
from flatwatch.sources.store import first_per_key, write_table
from flatwatch.sources.tables import Tables, scan_table

RAW_COLUMNS = TABLES["raw_ads"].names


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "captured_pages")


def listing_links(captures: DataFrame) -> DataFrame:
    return pages.filter_listing_links(pages.extract_links(captures))


def search_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.search_page_urls(_captures(spark, data_dir))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_links(_captures(spark, data_dir))


def filter_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_links(_captures(spark, data_dir))


def extract_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_page_fields(_captures(spark, data_dir))


def flatten_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.flatten_html_tables(_captures(spark, data_dir))


def json_api_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.json_api_listings(_captures(spark, data_dir))


def assemble_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.assemble_raw_listings(pages.extract_page_fields(_captures(spark, data_dir)))


def union_portals(spark: SparkSession, data_dir: str) -> DataFrame:
    captures = _captures(spark, data_dir)
    html_rows = pages.assemble_raw_listings(pages.extract_page_fields(captures))
    return pages.union_portals(html_rows, pages.json_api_listings(captures), listing_links(captures))


def detect_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    return liveness.detect_inactive(_captures(spark, data_dir))


def seen_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pages.seen_ratio(t.captured_pages, listing_links(t.captured_pages), t.raw_ads)


def crawl_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.crawl_cutoff(seen_ratio(spark, data_dir))


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.distinct_links(listing_links(_captures(spark, data_dir)))


def unseen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pages.unseen_links(t.captured_pages, listing_links(t.captured_pages), t.raw_ads)


def frontier(captures: DataFrame, raw: DataFrame) -> DataFrame:
    """New links from the search pages each crawl visits before its stop rule fires.

    The links are written once, so that no page body is read or searched twice.
    """
    links = write_table(listing_links(captures), run_dir(captures.sparkSession, "listing_links"))
    kept = pages.crawl_cutoff(pages.seen_ratio(captures, links, raw))
    return pages.discover_new_links(kept, links, raw)


def discover_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return frontier(t.captured_pages, t.raw_ads)


def stamp(links: DataFrame, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Give each (portal, url) a new listing id above every stored one, and ``as_of``."""
    with_ids = assign_ids(links.select("portal", "url"), ["portal", "url"], max_id(raw, "listing_id"), "listing_id")
    return with_ids.select("portal", "url", "listing_id", F.lit(as_of).cast("timestamp_ntz").alias("ingested_at"))


def stamp_listings(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    unseen = pages.unseen_links(t.captured_pages, listing_links(t.captured_pages), t.raw_ads)
    return stamp(unseen, t.raw_ads, as_of)


def insert_if_absent_batch(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` to append: first row per URL (by ingest time, then id), URL not in target."""
    first = first_per_key(batch, ["listing_url"], [F.col("ingested_at"), F.col("listing_id")])
    return first.join(target.select("listing_url").distinct(), "listing_url", "left_anti").select(*RAW_COLUMNS)


# Stored rows before this instant form the store; later rows are the new batch.
BATCH_SPLIT = datetime(2024, 1, 30, 0, 0, 0)


def insert_if_absent(spark: SparkSession, data_dir: str, split: datetime = BATCH_SPLIT,
                     store: ListingStore | None = None) -> DataFrame:
    """Append the newer raw rows to a store holding the older ones, URL by URL.

    The store's base is the older part of the raw table, so the store is not
    copied; the appended rows are returned.  Running again adds nothing.
    """
    store = store or ListingStore.fresh(spark, data_dir, "insert_if_absent")
    cut = F.lit(split).cast("timestamp_ntz")
    raw = store.tables.raw_ads
    store.raw_log.base = raw.filter(F.col("ingested_at") < cut)
    batch = raw.filter(~(F.col("ingested_at") < cut))
    rows = insert_if_absent_batch(store.raw_log.read(), batch)
    return store.raw_log.append(rows, f"insert-{split.isoformat()}")


def candidate_captures(captures: DataFrame, candidates: DataFrame) -> DataFrame:
    """The capture to read for each candidate link: newest detail page, or API payload for mapabytu.

    A top-1 per link as a ``max(struct)`` aggregate.
    """
    details = captures.filter(F.col("kind") == "detail").select(
        "capture_id", "portal", F.col("url").alias("link"), "fetched_at")
    api = captures.filter(F.col("kind") == "api").select(
        "capture_id", F.lit("mapabytu").alias("portal"), F.substring_index("url", "/", -1).alias("ad_id"), "fetched_at")
    html_links = candidates.filter(F.col("portal") != "mapabytu").select("portal", F.col("url").alias("link"))
    api_links = candidates.filter(F.col("portal") == "mapabytu").select(
        "portal", F.col("url").alias("link"), F.substring_index("url", "/", -1).alias("ad_id"))
    html_pick = html_links.join(details, ["portal", "link"])
    api_pick = api_links.join(api, ["portal", "ad_id"]).drop("ad_id")
    picked = html_pick.unionByName(api_pick)
    best = picked.groupBy("portal", "link").agg(F.max(F.struct("fetched_at", "capture_id")).alias("b"))
    return best.select("portal", F.col("link").alias("url"), F.col("b.capture_id").alias("capture_id"))


def parse_outcomes(captures: DataFrame, chosen: DataFrame) -> DataFrame:
    """(capture_id, url, ad_title, ad_text, error) for the chosen detail and API captures."""
    bodies = captures.join(chosen.select("capture_id"), "capture_id", "left_semi")
    fields = pages.parsed_detail_pages(bodies.filter(F.col("kind") == "detail"))
    html_rows = fields.select(
        "capture_id", "url", "title",
        F.array_join(F.concat(F.array("title"), "parts"), "\n").alias("ad_text"), "error",
    ).withColumnRenamed("title", "ad_title")
    api = pages.json_api_listings(bodies).join(bodies.select("capture_id", "url"), "capture_id")
    return html_rows.unionByName(api.select("capture_id", "url", "ad_title", "ad_text", "error"))


def new_listings(spark: SparkSession, captures: DataFrame, raw: DataFrame, as_of: datetime,
                 above: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(new raw rows, rejected captures with reasons) for one batch of captures.

    The parse outcome of the chosen captures is written once below the
    shared folder; accepted rows and rejections branch from that copy, so
    no page is parsed twice.  New ids lie ``above`` the given one, by default
    the greatest of ``raw``.
    """
    candidates = frontier(captures, raw).select("portal", "url")
    chosen = write_table(candidate_captures(captures, candidates), run_dir(spark, "ingest_chosen"))
    outcomes = write_table(parse_outcomes(captures, chosen), run_dir(spark, "ingest_parsed"))
    accepted = outcomes.filter(F.col("error").isNull()).select("capture_id", "ad_title", "ad_text")
    rows = chosen.join(accepted, "capture_id").select(
        F.col("url").alias("listing_url"), F.col("portal").alias("source_portal"), "ad_title", "ad_text",
        F.lit(True).alias("is_active"), F.lit(as_of).cast("timestamp_ntz").alias("ingested_at"),
    )
    above = max_id(raw, "listing_id") if above is None else above
    stamped = assign_ids(rows, ["source_portal", "listing_url"], above, "listing_id")
    rejected = outcomes.filter(F.col("error").isNotNull()).select("capture_id", "url", F.col("error").alias("reason"))
    return stamped.select("listing_url", "source_portal", "ad_title", "ad_text", "is_active", "ingested_at",
                          "listing_id"), rejected


def ingest_portal_listings(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF,
                           store: ListingStore | None = None, above: int | None = None,
                           batch: str | None = None) -> DataFrame:
    """New raw listings from one batch of captures, appended to the raw table.

    Rejected captures are logged with their reason.  A URL already stored
    for its portal is never stored again; the appended rows are returned.
    """
    store = store or ListingStore.fresh(spark, data_dir, "ingest_portal_listings")
    raw = store.raw_log.read()
    rows, rejected = new_listings(spark, store.tables.captured_pages, raw, as_of, above)
    batch = batch or f"ingest-{as_of.isoformat()}"
    store.rejected_captures.append(rejected, batch)
    appended = store.raw_log.append_if_absent(rows.select(*RAW_COLUMNS), ["source_portal", "listing_url"], batch)
    return appended.select("listing_url", "source_portal", "ad_title", "ad_text", "is_active", "ingested_at",
                           "listing_id")
