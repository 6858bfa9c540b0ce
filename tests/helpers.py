"""Builders of small test tables with the declared schemas."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from flatwatch.schemas import TABLES

T0 = datetime(2024, 1, 30, 12, 0, 0)


def rows_of(spark, name: str, rows: list[dict]):
    """A DataFrame of table ``name`` from dicts; missing columns are NULL."""
    schema = TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def raw(listing_id, url=None, active=True, at=T0, portal="krovy", text="text"):
    return {"listing_id": listing_id, "source_portal": portal, "listing_url": url or f"https://x.example/{listing_id}",
            "ad_title": "t", "ad_text": text, "is_active": active, "ingested_at": at}


def attr(listing_id, street="Polní", price=5_000_000, area=54, floor=3, layout="2+kk", **extra):
    row = {"listing_id": listing_id, "property_type": "Byt",
           "listing_price": None if price is None else Decimal(price), "currency": "CZK", "city": "Horní Brod",
           "street": street, "area_m2": None if area is None else Decimal(area), "floor_number": floor,
           "apartment_layout": layout}
    row.update(extra)
    return row


def tracker(tracker_id, prefs='{"streets": ["Polní"]}', customer_id=1, **bounds):
    row = {"tracker_id": tracker_id, "customer_id": customer_id, "tracker_name": f"t{tracker_id}",
           "preferences": prefs, "created_at": datetime(2024, 1, 1), "updated_at": datetime(2024, 1, 1)}
    row.update(bounds)
    return row
