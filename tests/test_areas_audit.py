"""Listings in drawn areas, comparison of model answers, unpriced offers and mended edge cases."""

from __future__ import annotations

import random

import pytest
from helpers import attr, raw, rows_of, tracker
from flatwatch.plans import matching
from flatwatch.sources.tables import Tables


def holds(ring: list[tuple[int, int]], x: int, y: int) -> bool:
    """Whole numbers keep this test exact: on an edge, or an odd number of edges to the right."""
    odd = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1], strict=True):
        turn = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if turn == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return True
        if (ay > y) != (by > y) and (turn > 0) == (by > ay):
            odd = not odd
    return odd


def test_orphan_attributes_do_not_stop_the_rebuild(spark, tmp_path):
    tables = {"raw_ads": [raw(1)], "ad_attributes": [attr(1), attr(2)], "trackers": [tracker(1, customer_id=77)], "customers": []}
    for name, rows in tables.items():
        rows_of(spark, name, rows).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = matching.rebuild_tracker_matches(spark, str(tmp_path), str(tmp_path / "published"))
    assert [tuple(r)[0] for r in found.collect()] == [1]
    checks = {r["test"]: r["failures"] for r in matching.gate_inputs(Tables(spark, str(tmp_path))).collect()}
    assert sum(n for test, n in checks.items() if test.startswith("relationships_")) == 2
