"""Jobs against tables stored as folders, interrupted runs, repeated runs and badly formed input."""

from __future__ import annotations

import datetime as dt
import re
import shutil

import pytest
from helpers import raw, rows_of, tracker
from pyspark.sql import functions as F
from flatwatch.functions.json import is_one_value
from flatwatch.functions.text import fold
from flatwatch.operators import  pages, rules
from flatwatch.plans import  ingest, matching
from flatwatch.sources.listing_store import ListingStore
from flatwatch.sources.store import AppendOnlyTable, publish_table, read_published
from flatwatch.sources.tables import SchemaMismatch, scan_table
from flatwatch.streaming import jobs as streams


@pytest.fixture(scope="module")
def folders(spark, smoke_dir, tmp_path_factory):
    """The smoke tables with the streamed ones rewritten as folders of part files."""
    root = tmp_path_factory.mktemp("folders")
    for name in ("raw_ads", "ad_attributes", "model_responses", "captured_pages", "trackers", "customers", "notifications",
                 "run_events"):
        if name in ("run_events", "captured_pages", "raw_ads", "ad_attributes"):
            spark.read.parquet(f"{smoke_dir}/{name}.parquet").repartition(5).write.parquet(f"{root}/{name}.parquet")
        else:
            shutil.copy(f"{smoke_dir}/{name}.parquet", root / f"{name}.parquet")
    return str(root)


def rows(df):
    return sorted(map(str, df.collect()))


def test_published_versions_stay_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_published(spark, path) is None
    old = publish_table(spark.range(3), path)
    publish_table(old.union(old), path)
    assert (old.count(), read_published(spark, path).count()) == (3, 6)


def test_a_part_with_another_schema_fails(spark, folders, tmp_path):
    path = str(tmp_path / "raw_ads.parquet")
    stored = spark.read.parquet(f"{folders}/raw_ads.parquet")
    stored.limit(5).write.parquet(path)
    stored.limit(5).withColumnRenamed("ad_title", "title").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_table(spark, str(tmp_path), "raw_ads")


def test_one_json_value(spark):
    cases = {'{"a": 1}': True, '[1] ': True, '{"a": 1} x': False, '[{"a": 1}] or [{"b": 2}]': False,
             '{"a":1}] or [{"b":2}': False, '{"a":1}} or {"x":{"b":2}': False, "": False, None: False}
    table = spark.createDataFrame(list(cases.items()), "t string, ok boolean")
    assert table.filter(is_one_value(F.col("t")) != F.col("ok")).collect() == []


def test_folding_twice_changes_nothing(spark):
    once = spark.createDataFrame([("Ǿǿ ǽ ÅK Žluťoučký ß",)], "s string").select(fold(F.col("s")).alias("s"))
    assert once.first()["s"] == once.select(fold(F.col("s")).alias("s")).first()["s"] == "oo ae ak zlutoucky ss"


def test_links_behind_odd_markup(spark):
    # Deliberately bad markup, made up for the test.
    body = ("<a title='1 > 0' href='/a?x=1&amp;y=2&copy=3'>a</a><script>if (x) '<!--'</script><a data-href='/no' href=\"/b&#38;c\">"
            "</a><!-- <a href='/hidden'> --><a\nclass=x href='/d&eacute;'>")
    table = rows_of(spark, "captured_pages", [{"capture_id": 1, "kind": "search", "portal": "krovy", "page_no": 1,
                                               "url": "https://k.example/s", "body": body}])
    found = [r["href"] for r in pages.extract_links(table).orderBy("position").collect()]
    assert found == [f"https://k.example{p}" for p in ("/a?x=1&y=2&copy=3", "/b&c", "/dé")]


def test_rules_read_area_and_denials(spark):
    ads = rows_of(spark, "raw_ads", [raw(1, text="Byt 142 m², balkon, bez výtahu")])
    found = rules.extract_attributes(ads).first()
    assert (int(found["area_m2"]), found["has_balcony"], found["has_elevator"]) == (142, True, False)


def test_a_crawl_with_a_missing_page_is_ingested_like_in_batch(spark, folders, tmp_path, monkeypatch):
    for name in ("raw_ads", "ad_attributes", "notifications"):
        scan_table(spark, folders, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    captures = scan_table(spark, folders, "captured_pages").filter("kind != 'search' or page_no != 2")
    captures.repartition(6).write.parquet(str(tmp_path / "captured_pages.parquet"))
    whole = streams.table_stream
    monkeypatch.setattr(streams, "table_stream", lambda s, d, n: whole(s, d, n, files_per_batch=3))
    store, columns = ListingStore.fresh(spark, str(tmp_path), "test-gap"), ["listing_url", "source_portal", "ad_text"]
    found = rows(streams.stream_ingest_portal_listings(spark, str(tmp_path), store).select(*columns))
    assert found == rows(ingest.ingest_portal_listings(spark, str(tmp_path)).select(*columns)) and found
    assert rows(streams.stream_ingest_portal_listings(spark, str(tmp_path), store).select(*columns)) == found


def test_files_of_long_rows_hold_few(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "t"), spark.range(1).schema)
    assert len(table.append(spark.range(10).coalesce(1), "b", rows_per_file=4).inputFiles()) == 3
