"""The listing store: handed-over tables plus everything the jobs appended.

Jobs read the current state through this object and write only appends:
new raw listings, new attribute rows, ledger rows, deactivation tombstones,
outbox messages, run history and quarantined responses.  A deactivation is a
tombstone applied on read, so ``is_active`` never turns true again and no
stored file is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatwatch.schemas import HISTORY_SCHEMA, STR, TABLES, TS
from flatwatch.session import run_dir, shared_dir
from flatwatch.sources.store import AppendOnlyTable
from flatwatch.sources.tables import Tables

TOMBSTONE_SCHEMA = T.StructType([T.StructField("listing_url", STR), T.StructField("deactivated_at", TS)])
DIGEST_SCHEMA = T.StructType([
    T.StructField("tracker_id", T.LongType()),
    T.StructField("email", STR),
    T.StructField("first_name", STR),
    T.StructField("subject", STR),
    T.StructField("listing_urls", T.ArrayType(STR)),
    T.StructField("body_html", STR),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("tracker_id", T.LongType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("listing_url", STR),
    T.StructField("newly_analysed", T.BooleanType()),
])
JOURNAL_SCHEMA = T.StructType([T.StructField("cycle", T.LongType()), T.StructField("step", STR)])
CHAT_SCHEMA = T.StructType([T.StructField("channel", STR), T.StructField("message", STR)])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("reasons", T.ArrayType(STR)),
])
REJECTED_CAPTURE_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("url", STR),
    T.StructField("reason", STR),
])


def apply_deactivations(raw: DataFrame, dead_urls: DataFrame) -> DataFrame:
    """Set ``is_active`` false for rows whose URL is dead; never sets it true."""
    dead = dead_urls.select("listing_url").distinct().withColumn("_dead", F.lit(True))
    return raw.join(dead, "listing_url", "left").select(
        *[F.when(F.col("_dead"), F.lit(False)).otherwise(F.col("is_active")).alias("is_active")
          if c == "is_active" else F.col(c) for c in raw.columns]
    )


class ListingStore:
    """Current state of the listing tables for one data folder and one store folder."""

    def __init__(self, spark: SparkSession, data_dir: str, store_dir: str):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.store_dir = store_dir.rstrip("/")
        t = self.tables

        def table(name, schema, base=None):
            return AppendOnlyTable(spark, f"{self.store_dir}/{name}", schema, base)

        self.raw_log = table("raw_ads", TABLES["raw_ads"], t.raw_ads)
        self.attribute_log = table("ad_attributes", TABLES["ad_attributes"], t.ad_attributes)
        self.ledger_log = table("notifications", TABLES["notifications"], t.notifications)
        self.tombstones = table("deactivations", TOMBSTONE_SCHEMA)
        self.history = table("run_history", HISTORY_SCHEMA)
        self.alerts = table("alerts", ALERT_SCHEMA)
        self.outbox = table("outbox", DIGEST_SCHEMA)
        self.journal = table("journal", JOURNAL_SCHEMA)
        self.chat = table("chat", CHAT_SCHEMA)
        self.quarantine = table("quarantine", QUARANTINE_SCHEMA)
        self.rejected_captures = table("rejected_captures", REJECTED_CAPTURE_SCHEMA)

    @classmethod
    def default(cls, spark: SparkSession, data_dir: str) -> ListingStore:
        """The store kept below the shared folder (``spark.checkpoint.dir``)."""
        return cls(spark, data_dir, f"{shared_dir(spark)}/flatwatch/store")

    @classmethod
    def fresh(cls, spark: SparkSession, data_dir: str, name: str) -> ListingStore:
        """An empty store for one run, below the shared folder."""
        return cls(spark, data_dir, run_dir(spark, name))

    def raw_ads(self) -> DataFrame:
        """Stored raw listings with deactivations applied."""
        return apply_deactivations(self.raw_log.read(), self.tombstones.read())

    def ad_attributes(self) -> DataFrame:
        return self.attribute_log.read()

    def notifications(self) -> DataFrame:
        return self.ledger_log.read()
