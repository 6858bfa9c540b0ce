"""Caller-supplied parameterised SQL over the listing tables."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flatwatch.sources.tables import Tables

SQL_TABLES = ["raw_ads", "ad_attributes", "trackers", "customers", "notifications"]

# Listings per portal and activity state ingested since a bound instant, with
# how many of them already have attributes: an example of a bound query.
PORTAL_ACTIVITY_SQL = """
SELECT r.source_portal, r.is_active, count(*) AS listings, count(a.listing_id) AS analysed
FROM raw_ads r LEFT JOIN ad_attributes a ON a.listing_id = r.listing_id
WHERE r.ingested_at >= :since
GROUP BY r.source_portal, r.is_active
"""


def register_views(spark: SparkSession, data_dir: str, names: list[str] = SQL_TABLES) -> None:
    """Register the typed tables as temporary views under their own names."""
    t = Tables(spark, data_dir)
    for name in names:
        t[name].createOrReplaceTempView(name)


def sql_query(spark: SparkSession, data_dir: str, text: str = PORTAL_ACTIVITY_SQL,
              params: dict[str, Any] | None = None) -> DataFrame:
    """Run ``text`` with named parameters bound as literals (never spliced into the text)."""
    register_views(spark, data_dir)
    return spark.sql(text, args=params if params is not None else {"since": datetime(2024, 1, 24)})
