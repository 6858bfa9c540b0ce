"""Match rebuild: stage, clean, deduplicate, match and publish.

One lazy plan from the scans to the published table: the only shuffles are
the enrich join, the dedup aggregate and (unless the tracker side is checked
small and broadcast) the street join.  ``ad_text``, the widest column, is
never read by it.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatwatch.functions.joins import broadcast_if_small
from flatwatch.functions.text import fold
from flatwatch.operators import alerts, cleaning, matching, quality, trackers
from flatwatch.functions.timeframe import in_window
from flatwatch.plans.common import REPORT_AS_OF
from flatwatch.schemas import CHANGE_SCHEMA, MATCH_SCHEMA
from flatwatch.session import run_dir, shared_dir
from flatwatch.sources.store import LONG_PAGES, AppendOnlyTable, publish_table, read_published, write_table
from flatwatch.sources.tables import Tables, scan_table

log = logging.getLogger(__name__)

MATCH_INPUTS = ["raw_ads", "ad_attributes", "trackers"]


def published_matches_path(spark: SparkSession, data_dir: str) -> str:
    """Default location of a data folder's published match table below the shared folder."""
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/flatwatch/published/{folder}/tracker_matches"


def stage_raw_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan of raw listings; a file with another schema fails the job."""
    return scan_table(spark, data_dir, "raw_ads")


def active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.active_listings(scan_table(spark, data_dir, "raw_ads"))


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cleaning.enrich_listings(t.raw_ads, t.ad_attributes)


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cleaning.normalize_strings(t.raw_ads, t.ad_attributes)


def deduplicated(t: Tables, extra: list[str] | None = None, raw: DataFrame | None = None,
                 attributes: DataFrame | None = None) -> DataFrame:
    return cleaning.dedup_listings(cleaning.enrich_listings(
        t.raw_ads if raw is None else raw, t.ad_attributes if attributes is None else attributes), extra)


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicated(Tables(spark, data_dir))


def parse_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return trackers.parse_preferences(scan_table(spark, data_dir, "trackers"))


def normalize_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return trackers.normalize_arrays(scan_table(spark, data_dir, "trackers"))


def default_tracker_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return trackers.default_tracker_bounds(scan_table(spark, data_dir, "trackers"))


def clean_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trackers.clean_trackers(scan_table(spark, data_dir, "trackers"))


def tracker_matches(t: Tables, strict: bool = False, tracker_filter=None, raw: DataFrame | None = None,
                    attributes: DataFrame | None = None, known: DataFrame | None = None) -> DataFrame:
    """All (listing, tracker) matches of the stored tables, or of a newer state of listings and attributes, lazily.

    With ``known`` (tracker_id, listing_id) a column ``known`` tells which pairs are in it.
    """
    extra = matching.STRICT_LISTING_COLUMNS if strict else None
    listings = deduplicated(t, extra, raw, attributes)
    clean = trackers.clean_trackers(t.trackers)
    if tracker_filter is not None:
        clean = clean.filter(tracker_filter)
    return matching.match_trackers(listings, clean, strict=strict, known=known, mark_known=known is not None)


def unsent_matches(t: Tables, raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """(tracker_id, listing_url) of every live match whose (tracker, listing) pair the ledger lacks, each once.

    Listings that are dead or share their URL are told apart before they meet the
    trackers, so only matches of shared URLs, which can repeat, are shuffled.
    """
    listings = deduplicated(t, raw=raw).join(alerts.inactive_ids(raw), "listing_id", "left_anti")
    shared = listings.groupBy("listing_url").agg((F.count("*") > 1).alias("shared"))
    pairs = matching.match_trackers(listings.join(shared, "listing_url"), trackers.clean_trackers(t.trackers),
                                    known=ledger, listing_columns=["shared"])
    columns = ["tracker_id", "listing_url"]
    return pairs.filter(~F.col("shared")).select(*columns).unionByName(
        pairs.filter("shared").select(*columns).distinct())


def unsent_listings(t: Tables, raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """``unsent_matches`` as (tracker_id, listing_id), by the lowest id under the URL: far smaller to shuffle.

    A pair can repeat where listings share their URL.
    """
    first = alerts.first_listing_per_url(raw).withColumnRenamed("listing_id", "first_id")
    listings = deduplicated(t, raw=raw).join(alerts.inactive_ids(raw), "listing_id", "left_anti").join(first, "listing_url")
    return matching.match_trackers(listings, trackers.clean_trackers(t.trackers), known=ledger,
                                   listing_columns=["first_id"]).select("tracker_id", F.col("first_id").alias("listing_id"))


def replace_lost(t: Tables, matches: DataFrame, lost: DataFrame, raw: DataFrame, attributes: DataFrame,
                 known: DataFrame | None = None) -> DataFrame:
    """The stored table ``matches`` once the listings in ``lost`` (listing_id) are gone from ``raw``.

    The newest live copy of each one's property takes its place; only these
    properties are matched again.
    """
    keys = cleaning.fold_columns(attributes.select("listing_id", *cleaning.DEDUP_KEY)).select(
        "listing_id", F.xxhash64(*cleaning.DEDUP_KEY).alias("property"))
    properties = keys.join(lost, "listing_id", "left_semi").select("property").distinct()
    copies = write_table(keys.join(properties, "property", "left_semi").select("listing_id"), run_dir(t.spark, "copies"))
    copies = broadcast_if_small(copies)
    again = tracker_matches(t, raw=raw.join(copies, "listing_id", "left_semi"), attributes=attributes, known=known)
    return matches.join(copies, "listing_id", "left_anti").unionByName(again.select(*matches.columns))


def gate_inputs(t: Tables) -> DataFrame:
    """Quality checks of the match inputs: a NULL or repeated key raises, keys without a parent row are only logged."""
    tables = {name: t[name] for name in [*MATCH_INPUTS, "customers"]}
    rels = [r for r in quality.RELATIONSHIPS if r[0] in MATCH_INPUTS and r[2] in tables]
    filled = {k: v for k, v in quality.FILLED.items() if k in MATCH_INPUTS}
    unique = {k: v for k, v in quality.UNIQUE_COLUMNS.items() if k in MATCH_INPUTS}
    report = write_table(quality.quality_report(tables, filled, unique, rels), run_dir(t.spark, "match_gate"))
    orphans = F.col("test").startswith("relationships_")
    for check in report.filter(orphans & (F.col("failures") > 0)).collect():  # one row per declared relation at most
        log.warning("%s: %d rows without a parent", check["test"], check["failures"])
    quality.enforce(report.filter(~orphans))
    return report


def rebuild_tracker_matches(spark: SparkSession, data_dir: str, publish_to: str | None = None) -> DataFrame:
    """Flagship job: gate the inputs, match every tracker, publish the table in full.

    Returns the published table as stored.
    """
    t = Tables(spark, data_dir)
    gate_inputs(t)
    matches = tracker_matches(t).select(*MATCH_SCHEMA.names)
    return publish_table(matches, publish_to or published_matches_path(spark, data_dir))


def match_all_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in strict matching: the flagship's rule plus the prepared extra criteria."""
    return tracker_matches(Tables(spark, data_dir), strict=True)


def null_tolerant_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The NULL-tolerant property-type test on every matched (listing, tracker) pair.

    Shows the predicate on real pairs: the folded listing and tracker
    property types and whether they agree, treating an unknown side as a match.
    """
    t = Tables(spark, data_dir)
    clean = trackers.clean_trackers(t.trackers).withColumn("tracker_property_type", fold(F.col("property_type")))
    listings = deduplicated(t, ["property_type"]).withColumnRenamed("property_type", "listing_property_type")
    pairs = matching.match_trackers(listings, clean, listing_columns=["listing_property_type"],
                                    tracker_columns=["tracker_property_type"])
    return pairs.select(
        "listing_id", "tracker_id", "listing_property_type", "tracker_property_type",
        matching.null_tolerant_match(F.col("listing_property_type"), F.col("tracker_property_type")).alias("matches"),
    )


def changed_trackers_filter(as_of: datetime):
    return in_window("updated_at", as_of) | in_window("created_at", as_of)


def rematch_changed_trackers(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, stored: str | None = None
) -> DataFrame:
    """Matches of trackers created or edited in the 24 hours before ``as_of``.

    Listing deduplication still runs over all listings; only the tracker side
    is filtered, before the join, so the work is proportional to the changed
    trackers.  The changed trackers' rows in the stored match table (by
    default the published one, when it exists) are replaced by these rows.
    """
    t = Tables(spark, data_dir)
    changed = t.trackers.filter(changed_trackers_filter(as_of))
    clean = trackers.clean_trackers(changed)
    rows = matching.match_trackers(deduplicated(t), clean).select(*MATCH_SCHEMA.names)
    rows = write_table(rows, run_dir(spark, "rematch_rows"))
    target = stored or published_matches_path(spark, data_dir)
    current = read_published(spark, target)
    if current is not None:
        kept = current.join(changed.select("tracker_id"), "tracker_id", "left_anti").select(*MATCH_SCHEMA.names)
        publish_table(kept.unionByName(rows), target)
    return rows


def tracker_match_changes(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Matches each tracker gained or lost since the previously published table.

    The changes go to an audit table under this rebuild's own id, and then the
    new match table is published in full.  Returns this rebuild's changes.
    """
    t = Tables(spark, data_dir)
    root = store_dir or run_dir(spark, "match_changes")
    published = read_published(spark, f"{root}/tracker_matches")
    previous = t.published_matches if published is None else published
    # The new table can be far larger than the previous one, so each match is compared as it is found.
    new = write_table(matching.match_trackers(deduplicated(t), trackers.clean_trackers(t.trackers), known=previous,
                                              mark_known=True), run_dir(spark, "match_rebuild"), LONG_PAGES)
    changes = matching.match_changes(previous, new.filter("known")).unionByName(
        new.filter("not known").select("tracker_id", "listing_id", F.lit("added").alias("change"), "listing_url", "customer_id"))
    audit = AppendOnlyTable(spark, f"{root}/match_changes", CHANGE_SCHEMA)
    found = audit.append(changes, f"rebuild-{uuid.uuid4().hex}")
    publish_table(new.select(*MATCH_SCHEMA.names), f"{root}/tracker_matches")
    return found
