"""Listing clean-up: enrich raw listings, fold their text and deduplicate.

All functions are ``DataFrame -> DataFrame`` and lazy, so Catalyst prunes
columns and pushes the active filter into the scans of the caller's plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatwatch.functions.text import fold
from flatwatch.schemas import ATTRIBUTE_NAMES, FOLDED_LISTING_COLUMNS

RAW_KEPT = ["listing_id", "source_portal", "listing_url", "is_active", "ingested_at"]


def active_listings(raw: DataFrame) -> DataFrame:
    """Raw listings still marked active, all columns unchanged."""
    return raw.filter(F.col("is_active"))


def enrich_listings(raw: DataFrame, attributes: DataFrame) -> DataFrame:
    """Five raw columns plus the 34 attributes; listings without attributes keep NULLs.

    A left join on ``listing_id``: both sides are keyed by it, so the shuffle
    is one exchange per side and attribute rows without a raw row drop out.
    """
    return raw.select(*RAW_KEPT).join(attributes.select("listing_id", *ATTRIBUTE_NAMES), "listing_id", "left")


def fold_columns(df: DataFrame, cols: list[str] = FOLDED_LISTING_COLUMNS) -> DataFrame:
    """Replace each of ``cols`` (when present) by its folded value."""
    present = set(df.columns)
    return df.withColumns({c: fold(F.col(c)) for c in cols if c in present})


def normalize_strings(raw: DataFrame, attributes: DataFrame) -> DataFrame:
    """``listing_id`` and the fourteen folded descriptive columns, one row per raw listing."""
    enriched = raw.select("listing_id", "source_portal").join(
        attributes.select("listing_id", *[c for c in FOLDED_LISTING_COLUMNS if c != "source_portal"]),
        "listing_id",
        "left",
    )
    return fold_columns(enriched).select("listing_id", *FOLDED_LISTING_COLUMNS)


DEDUP_KEY = ["street", "listing_price", "apartment_layout", "area_m2"]
DEDUP_COLUMNS = [
    "listing_id",
    "listing_url",
    "source_portal",
    "ingested_at",
    "street",
    "listing_price",
    "apartment_layout",
    "area_m2",
    "floor_number",
    "city",
]


def dedup_listings(enriched: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Newest active listing per (folded street, price, folded layout, area).

    NULL keys group together (all listings without attributes form one
    group).  Ties on ``ingested_at`` go to the higher ``listing_id``.

    The top-1 is an aggregate ``max(struct(ingested_at, listing_id, ...))``
    rather than a window: it combines map-side, so a hot key (one street
    holding a tenth of the rows, or the one group of unanalysed listings) is
    reduced to one row per partition before the shuffle instead of being
    sorted in a single task.
    """
    payload = [c for c in DEDUP_COLUMNS if c not in DEDUP_KEY and c not in ("ingested_at", "listing_id")]
    payload += [c for c in (extra or []) if c not in payload and c not in DEDUP_KEY]
    folded = fold_columns(active_listings(enriched))
    best = folded.groupBy(*DEDUP_KEY).agg(
        F.max(F.struct("ingested_at", "listing_id", *payload)).alias("best")
    )
    return best.select(
        F.col("best.listing_id").alias("listing_id"),
        F.col("best.listing_url").alias("listing_url"),
        F.col("best.source_portal").alias("source_portal"),
        F.col("best.ingested_at").alias("ingested_at"),
        *DEDUP_KEY,
        *[F.col(f"best.{c}").alias(c) for c in payload if c not in ("listing_url", "source_portal")],
    )
