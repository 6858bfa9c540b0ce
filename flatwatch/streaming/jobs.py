"""Incremental jobs on Structured Streaming.

Each job reads one stored table as a file stream and handles every
micro-batch with ``foreachBatch``.  State lives in the listing store: a batch
appends under the id ``<job>-<epoch>``, and an epoch whose batch is already
stored is skipped, so a restart from the checkpoint or a replayed epoch never
writes twice.  No watermark is used: stored URLs and sent pairs are never
forgotten, so late rows are simply handled by the batch they arrive in.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatwatch.functions.ids import assign_ids, max_id
from flatwatch.operators import alerts, cleaning, digests, matching, reports, trackers
from flatwatch.plans import extraction as extraction_plan
from flatwatch.plans import ingest
from flatwatch.schemas import TABLES
from flatwatch.session import run_dir
from flatwatch.sources.listing_store import ListingStore
from flatwatch.sources.store import AppendOnlyTable, publish_table, write_table
from flatwatch.sources.tables import Tables, is_folder, table_path

#: The midnights whose summaries are kept.
SUMMARY_DAYS = [datetime(2024, 1, 2) + timedelta(days=n) for n in range(30)]

ALERT_SCHEMA = T.StructType([
    T.StructField("tracker_id", T.LongType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("listing_url", T.StringType()),
])


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 16) -> DataFrame:
    """A file stream over the stored table ``name`` with its declared schema.

    A table stored as a folder is read part by part, and parts added later
    are picked up by the next run.  A single file is its table for good.
    """
    reader = spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- run history


def stream_load_run_history(spark: SparkSession, data_dir: str, store: ListingStore | None = None) -> DataFrame:
    """Finished runs appended to the history as run events stream in; a run id is stored once."""
    store = store or ListingStore.fresh(spark, data_dir, "stream_load_run_history")

    def handle(batch: DataFrame, epoch: int) -> None:
        store.history.append_if_absent(reports.run_history(batch), ["run_id"], f"history-{epoch}")

    run_available(table_stream(spark, data_dir, "run_events"), handle, f"{store.store_dir}/checkpoints/history")
    return store.history.read()


# ---------------------------------------------------------------- ingest


class CrawlState:
    """What the ingest stream keeps of the pages it has read: narrow tables, without page bodies."""

    def __init__(self, store: ListingStore):
        def table(name: str, schema: T.StructType | str) -> AppendOnlyTable:
            schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
            return AppendOnlyTable(store.spark, f"{store.store_dir}/{name}", schema)

        self.captures = table("captures", TABLES["captured_pages"])
        self.links = table("links", "capture_id long, crawl_id long, portal string, page_no int, position int, url string")
        self.pages = table("pages", "capture_id long, url string, ad_title string, ad_text string, error string")
        self.frontier = table("frontier", "portal string, url string")

    def add(self, batch: DataFrame, batch_id: str) -> None:
        """Read each page once, when it arrives: search pages for links, the others for their listing."""
        self.links.append(ingest.listing_links(batch), batch_id)
        self.pages.append(ingest.parse_outcomes(batch, batch.filter("kind in ('detail', 'api')")), batch_id)
        self.captures.append(batch.withColumn("body", F.lit(None).cast("string")), batch_id)

    def judge(self, crawls: DataFrame, judged_raw: DataFrame, wait_for_gaps: bool, batch_id: str) -> None:
        """Add the links that the given crawls (crawl_id) visit before they stop."""
        captures = self.captures.read().join(crawls, "crawl_id", "left_semi")
        if wait_for_gaps:
            captures = ingest.pages.judgeable_captures(captures)
        links = self.links.read().join(captures.select("capture_id"), "capture_id", "left_semi")
        kept = ingest.pages.crawl_cutoff(ingest.pages.seen_ratio(captures, links, judged_raw))
        self.frontier.append(ingest.pages.discover_new_links(kept, links, judged_raw).select("portal", "url"), batch_id)


def stream_ingest_portal_listings(spark: SparkSession, data_dir: str,
                                  store: ListingStore | None = None) -> DataFrame:
    """New raw listings as captures stream in; each URL is stored once per portal.

    A batch reads its own pages, judges only the crawls that it adds a page to,
    and stores listings whose link and page have both arrived, in either order.
    A page waits for the pages before it in its crawl.  Once no more input is
    there, crawls with missing pages are judged by the pages they have.
    """
    store = store or ListingStore.fresh(spark, data_dir, "stream_ingest_portal_listings")
    state, base_raw = CrawlState(store), store.tables.raw_ads

    def store_listings(batch_id: str) -> None:
        stored, captures = store.raw_log.read(), state.captures.read()
        candidates = state.frontier.read().distinct().join(
            ingest.pages.stored_links(stored), ["portal", "url"], "left_anti")
        chosen = write_table(ingest.candidate_captures(captures, candidates), run_dir(spark, "stream_chosen"))
        pages = chosen.join(state.pages.read().drop("url"), "capture_id")
        rows = pages.filter("error is null").select(
            F.col("url").alias("listing_url"), F.col("portal").alias("source_portal"), "ad_title", "ad_text",
            F.lit(True).alias("is_active"), F.current_timestamp().cast("timestamp_ntz").alias("ingested_at"))
        stamped = assign_ids(rows, ["source_portal", "listing_url"], max_id(stored, "listing_id"), "listing_id")
        store.rejected_captures.append_if_absent(
            pages.filter("error is not null").select("capture_id", "url", F.col("error").alias("reason")),
            ["capture_id"], batch_id)
        store.raw_log.append_if_absent(stamped, ["source_portal", "listing_url"], batch_id)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch_id = f"ingest-stream-{epoch}"
        state.add(batch, batch_id)
        state.judge(batch.select("crawl_id").filter("crawl_id is not null").distinct(), base_raw, True, batch_id)
        store_listings(batch_id)

    run_available(table_stream(spark, data_dir, "captured_pages"), handle, f"{store.store_dir}/checkpoints/ingest")
    searched = state.captures.delta().filter("kind = 'search'")
    batches = searched.select("batch_id").distinct().count()
    waiting = searched.join(ingest.pages.judgeable_captures(searched), "capture_id", "left_anti")
    # The id names the input read so far, so that a restart without new input repeats nothing.
    state.judge(waiting.select("crawl_id").distinct(), base_raw, False, f"ingest-gaps-{batches}")
    store_listings(f"ingest-gaps-{batches}")
    return store.raw_log.delta().select("listing_url", "source_portal", "ad_title", "ad_text", "is_active",
                                        "ingested_at", "listing_id")


# ---------------------------------------------------------------- extraction


def stream_extract_listing_attributes(spark: SparkSession, data_dir: str,
                                      store: ListingStore | None = None) -> DataFrame:
    """Attribute rows for raw listings as they stream in; only new listings are analysed."""
    store = store or ListingStore.fresh(spark, data_dir, "stream_extract_listing_attributes")
    responses = store.tables.model_responses

    def handle(batch: DataFrame, epoch: int) -> None:
        batch_id = f"extract-stream-{epoch}"
        pending = batch.select("listing_id").join(store.ad_attributes().select("listing_id"), "listing_id", "left_anti")
        valid, rejected = extraction_plan.analyse_pending(spark, pending, responses)
        store.quarantine.append(rejected, batch_id)
        store.attribute_log.append_if_absent(valid, ["listing_id"], batch_id)

    run_available(table_stream(spark, data_dir, "raw_ads"), handle, f"{store.store_dir}/checkpoints/extract")
    return store.attribute_log.delta().select(*TABLES["ad_attributes"].names)


# ---------------------------------------------------------------- alerts


def _dedup_key_match(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` whose dedup key (NULL equal to NULL) occurs in ``right``."""
    cond = None
    for k in cleaning.DEDUP_KEY:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, "left_semi")


def stream_tracker_alerts(spark: SparkSession, data_dir: str, store: ListingStore | None = None) -> DataFrame:
    """Emit each newly matching, live, unsent (tracker, listing) pair once, as attributes stream in.

    Deduplication is global: a batch's listings compete with every stored
    listing sharing their property key, so only the newest copy alerts.  The
    pairs go to the ledger and one digest per tracker and batch to the outbox.
    """
    store = store or ListingStore.fresh(spark, data_dir, "stream_tracker_alerts")
    t: Tables = store.tables
    emitted = AppendOnlyTable(spark, f"{store.store_dir}/alerts", ALERT_SCHEMA)
    clean = trackers.clean_trackers(t.trackers)

    def handle(batch: DataFrame, epoch: int) -> None:
        # Every write below checks its own batch id, so a replay after a crash completes what is missing.
        batch_id = f"alerts-stream-{epoch}"
        raw = store.raw_ads()
        ledger = store.notifications()
        all_listings = cleaning.fold_columns(cleaning.active_listings(cleaning.enrich_listings(raw, t.ad_attributes)))
        arrived = cleaning.fold_columns(cleaning.enrich_listings(raw, batch).join(
            batch.select("listing_id"), "listing_id", "left_semi")).select(*cleaning.DEDUP_KEY).distinct()
        competing = _dedup_key_match(all_listings, arrived)
        winners = cleaning.dedup_listings(competing).join(batch.select("listing_id"), "listing_id", "left_semi")
        # What is dead or was sent is settled on the listings, of which there are far fewer than matches.
        fresh = matching.match_trackers(winners.join(alerts.inactive_ids(raw), "listing_id", "left_anti"), clean, known=ledger)
        rows = emitted.append(fresh.select("tracker_id", "listing_id", "listing_url"), batch_id)
        delivered = alerts.tracker_digests(
            rows,
            alerts.listing_details(raw, t.ad_attributes),
            alerts.tracker_recipients(t.trackers, t.customers),
            raw.select("listing_id", "listing_url"),
        )
        store.outbox.append(delivered, batch_id, digests.digests_per_file(rows))
        if not store.ledger_log.has_batch(batch_id):
            store.ledger_log.append(alerts.ledger_rows(rows, ledger, F.current_timestamp()), batch_id)

    run_available(table_stream(spark, data_dir, "ad_attributes"), handle, f"{store.store_dir}/checkpoints/alerts")
    return emitted.read()



# ---------------------------------------------------------------- daily summary


def stream_daily_summary(spark: SparkSession, data_dir: str, days: list[datetime] = SUMMARY_DAYS,
                         store: ListingStore | None = None) -> DataFrame:
    """The daily summary of each instant in ``days``, kept current as raw listings and ledger rows stream in.

    Only counts are kept: rows per window and portal, rows per window, and each
    tracker once per window, which makes the distinct counts exact.  A row goes to every window
    that holds it, however late it arrives, and a batch adds its counts under
    its own id, so that a replay adds nothing.  The summaries are published
    after every batch.
    """
    store = store or ListingStore.fresh(spark, data_dir, "stream_daily_summary")

    def table(name: str, columns: str) -> AppendOnlyTable:
        return AppendOnlyTable(spark, f"{store.store_dir}/{name}", T.StructType.fromDDL(columns))

    ingested = table("listings_per_window", "as_of timestamp_ntz, source_portal string, n long")
    sent = table("sent_per_window", "as_of timestamp_ntz, n long")
    notified = table("trackers_per_window", "as_of timestamp_ntz, tracker_id long")
    path = f"{store.store_dir}/published/daily_summaries"

    def publish() -> DataFrame:
        return publish_table(reports.summaries_of_counts(spark, days, ingested.read(), notified.read(), sent.read()), path)

    def add_listings(batch: DataFrame, epoch: int) -> None:
        rows = reports.per_window(batch, "ingested_at", days)
        ingested.append(rows.groupBy("as_of", "source_portal").agg(F.count("*").alias("n")), f"listings-{epoch}")
        publish()

    def add_ledger(batch: DataFrame, epoch: int) -> None:
        # One row per window and tracker carries the count, so a hot tracker is summed before the shuffle.
        counts = write_table(reports.per_window(batch, "sent_at", days).groupBy("as_of", "tracker_id").agg(
            F.count("*").alias("n")), run_dir(spark, "summary_batch"))
        notified.append_if_absent(counts.select("as_of", "tracker_id"), ["as_of", "tracker_id"], f"ledger-{epoch}")
        sent.append(counts.groupBy("as_of").agg(F.sum("n").alias("n")), f"ledger-{epoch}")
        publish()

    run_available(table_stream(spark, data_dir, "raw_ads"), add_listings, f"{store.store_dir}/checkpoints/summary-listings")
    run_available(table_stream(spark, data_dir, "notifications"), add_ledger, f"{store.store_dir}/checkpoints/summary-ledger")
    return publish()
