"""Jobs over the sf0.001 tables: oracle agreement, idempotent stores, streams equal to batch."""

from __future__ import annotations

import glob
import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from flatwatch.plans import ingest, matching
from flatwatch.sources.listing_store import ListingStore
from flatwatch.sources.tables import SchemaMismatch, read_declared
from flatwatch.schemas import TABLES
from flatwatch.streaming import jobs as streams

SQL = Path(matching.__file__).parent / "tracker_matches.sql"


def _duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{data_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_flagship_equals_sql(spark, data_root, folder, tmp_path_factory):
    d = str(data_root / folder)
    publish = str(tmp_path_factory.mktemp("published") / "matches")
    got = Counter(tuple(r) for r in matching.rebuild_tracker_matches(spark, d, publish_to=publish).collect())
    exp = Counter(tuple(r) for r in _duck(d).execute(SQL.read_text()).fetchall())
    assert got == exp and got


def test_schema_drift_fails(spark, tmp_path):
    path = str(tmp_path / "raw_ads.parquet")
    spark.createDataFrame([(1, "x")], "listing_id int, source_portal string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, TABLES["raw_ads"])


def test_insert_if_absent_twice_adds_nothing(spark, smoke_dir):
    store = ListingStore.fresh(spark, smoke_dir, "test_insert")
    first = ingest.insert_if_absent(spark, smoke_dir, store=store).collect()
    rows = ingest.insert_if_absent_batch(store.raw_log.read(), store.tables.raw_ads).collect()
    assert first and rows == []
    urls = [r.listing_url for r in first]
    assert len(urls) == len(set(urls))


SQL_CHECKS = {
    "active_listings": (matching, "active_listings", lambda s, d: matching.active_listings(s, d)),
    "enriched_listings": (matching, "enriched_listings", lambda s, d: matching.enrich_listings(s, d)),
    "dedup_listings": (matching, "dedup_listings", lambda s, d: matching.dedup_listings(s, d)),
}


def _norm(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


@pytest.mark.parametrize("name", sorted(SQL_CHECKS))
def test_query_equals_its_sql(spark, small_dir, name):
    module, sql_name, run = SQL_CHECKS[name]
    sql = (Path(module.__file__).parent / f"{sql_name}.sql").read_text()
    got = Counter(_norm(r) for r in run(spark, small_dir).collect())
    exp = Counter(_norm(r) for r in _duck(small_dir).execute(sql).fetchall())
    assert got == exp
