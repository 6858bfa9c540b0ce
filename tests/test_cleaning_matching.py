"""Folding, deduplication, tracker staging and matching on hand-built rows."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from flatwatch.functions.text import fold, fold_element
from flatwatch.operators import cleaning, trackers
from helpers import T0, attr, raw, rows_of, tracker


def test_fold_trims_spaces_only_and_strips_accents(spark):
    df = spark.createDataFrame([("  Římská ",), (None,), ("ŘÍMSKÁ",), ("Straße ł ø Æ ²",), ("\tx ",)], "s string")
    out = [r[0] for r in df.select(fold(F.col("s"))).collect()]
    assert out == ["rimska", None, "rimska", "strasse l o ae ²", "\tx"]
    twice = [r[0] for r in df.select(fold(fold(F.col("s")))).collect()]
    assert twice == out


def test_fold_element_drops_quotes_then_trims(spark):
    df = spark.createDataFrame([(' "Náměstí Míru" ',)], "s string")
    assert df.select(fold_element(F.col("s"))).first()[0] == "namesti miru"


def test_dedup_keeps_newest_active_copy(spark):
    older, newer = T0 - timedelta(days=1), T0
    raws = rows_of(spark, "raw_ads", [
        raw(1, at=older), raw(2, at=newer),                       # same key: newer wins
        raw(3, at=older), raw(4, at=newer, active=False),         # newest inactive: older survives
        raw(5, at=newer), raw(6, at=newer),                       # equal times: higher id
        raw(7), raw(8), raw(9),                                   # no attributes: one group
    ])
    attrs = rows_of(spark, "ad_attributes", [
        attr(1, street="Polní"), attr(2, street=" POLNÍ "),
        attr(3, street="Lesní"), attr(4, street="Lesni"),
        attr(5, street="Krátká"), attr(6, street="Kratka"),
    ])
    out = cleaning.dedup_listings(cleaning.enrich_listings(raws, attrs))
    ids = sorted(r.listing_id for r in out.collect())
    assert ids == [2, 3, 6, 9]


def test_parse_preferences_defaults_and_errors(spark):
    df = rows_of(spark, "trackers", [
        tracker(1, prefs=None), tracker(2, prefs="{}"), tracker(3, prefs='{"streets": "Polní"}'),
        tracker(4, prefs="not json"),
        tracker(5, prefs='{"streets": ["A", 1], "accessories": {"balcony": "true", "garage": false, "elevator": 1}}'),
    ])
    rows = {r.tracker_id: r for r in trackers.parse_preferences(df).collect()}
    assert rows[1].streets == [] and rows[1].errors == [] and rows[1].required_balcony is None
    assert rows[2].disposition == [] and rows[2].errors == []
    assert rows[3].streets == [] and rows[3].errors == ["streets"]
    assert rows[4].streets == [] and rows[4].errors == ["preferences"]
    assert rows[5].streets == ["A", "1"]
    assert (rows[5].required_balcony, rows[5].required_garage, rows[5].required_elevator) == (True, False, None)
    bounds = {r.tracker_id: r for r in trackers.default_tracker_bounds(df).collect()}
    assert bounds[1].min_floor == 0 and bounds[1].max_square_meters == Decimal("1000.00")
    assert bounds[1].required_balcony is False
