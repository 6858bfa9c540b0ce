"""Declared schemas of the stored tables and of the attribute specification.

Every scan goes through these schemas, so a file whose columns drift is
rejected instead of being read loosely.  The attribute field list is the one
specification that drives validation, casting and the offline extractor.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(15, 2)
AREA = T.DecimalType(10, 2)
COORD = T.DecimalType(9, 6)
POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# The 34 model-extracted listing attributes, in storage order, with their
# storage types.  The first four are required by validation.
ATTRIBUTE_FIELDS: list[tuple[str, T.DataType]] = [
    ("property_type", STR),
    ("listing_price", MONEY),
    ("currency", STR),
    ("city", STR),
    ("district", STR),
    ("street", STR),
    ("house_number", STR),
    ("latitude", COORD),
    ("longitude", COORD),
    ("num_bedrooms", INT),
    ("num_bathrooms", INT),
    ("area_m2", AREA),
    ("apartment_layout", STR),
    ("is_walkthrough_apartment", BOOL),
    ("floor_number", INT),
    ("building_floors", INT),
    ("type_of_ownership", STR),
    ("type_of_building", STR),
    ("condition", STR),
    ("energy_efficiency_label", STR),
    ("energy_usage", STR),
    ("monthly_payments_czk", MONEY),
    ("is_rooftop_apartment", BOOL),
    ("is_mezonet", BOOL),
    ("has_balcony", BOOL),
    ("balcony_area_m2", AREA),
    ("has_terrace", BOOL),
    ("terrace_area_m2", AREA),
    ("has_parking_spot", BOOL),
    ("has_garage", BOOL),
    ("has_elevator", BOOL),
    ("has_cellar", BOOL),
    ("cellar_area_m2", AREA),
    ("flooring_type", STR),
]
ATTRIBUTE_NAMES = [n for n, _ in ATTRIBUTE_FIELDS]
REQUIRED_ATTRIBUTES = ["property_type", "listing_price", "currency", "city"]

# Descriptive string columns that are folded before comparison.
FOLDED_LISTING_COLUMNS = [
    "source_portal",
    "property_type",
    "currency",
    "city",
    "district",
    "street",
    "house_number",
    "apartment_layout",
    "type_of_ownership",
    "type_of_building",
    "condition",
    "energy_efficiency_label",
    "energy_usage",
    "flooring_type",
]

TABLES: dict[str, T.StructType] = {
    "raw_ads": _schema(
        ("listing_id", LONG),
        ("source_portal", STR),
        ("listing_url", STR),
        ("ad_title", STR),
        ("ad_text", STR),
        ("is_active", BOOL),
        ("ingested_at", TS),
    ),
    "ad_attributes": _schema(("listing_id", LONG), *ATTRIBUTE_FIELDS),
    "model_responses": _schema(
        ("response_id", LONG), ("listing_id", LONG), ("response", STR), ("responded_at", TS)
    ),
    "captured_pages": _schema(
        ("capture_id", LONG),
        ("crawl_id", LONG),
        ("portal", STR),
        ("kind", STR),
        ("page_no", INT),
        ("url", STR),
        ("content_type", STR),
        ("body", STR),
        ("fetched_at", TS),
    ),
    "trackers": _schema(
        ("tracker_id", LONG),
        ("customer_id", LONG),
        ("tracker_name", STR),
        ("property_type", STR),
        ("min_price", MONEY),
        ("max_price", MONEY),
        ("min_bedrooms", INT),
        ("max_bedrooms", INT),
        ("min_floor", INT),
        ("max_floor", INT),
        ("min_square_meters", AREA),
        ("max_square_meters", AREA),
        ("preferences", STR),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "customers": _schema(
        ("customer_id", LONG),
        ("first_name", STR),
        ("last_name", STR),
        ("email", STR),
        ("phone_number", STR),
        ("signup_date", TS),
        ("status", STR),
        ("preferred_contact_method", STR),
    ),
    "subscriptions": _schema(
        ("subscription_id", LONG),
        ("customer_id", LONG),
        ("subscription_plan", STR),
        ("start_date", TS),
        ("end_date", TS),
        ("status", STR),
    ),
    "notifications": _schema(
        ("notification_id", LONG),
        ("tracker_id", LONG),
        ("listing_id", LONG),
        ("notification_method", STR),
        ("sent_at", TS),
    ),
    "run_events": _schema(
        ("run_id", STR),
        ("run_name", STR),
        ("pipeline_name", STR),
        ("start_timestamp", TS),
        ("end_timestamp", TS),
        ("status", STR),
    ),
    "build_results": _schema(
        ("result_id", LONG),
        ("invocation_id", STR),
        ("name", STR),
        ("status", STR),
        ("message", STR),
        ("finished_at", TS),
    ),
    "search_areas": _schema(
        ("search_id", LONG), ("polygon_id", INT), ("ring", T.ArrayType(POINT))
    ),
    "map_ways": _schema(
        ("way_id", LONG),
        ("tags", T.MapType(STR, STR)),
        ("points", T.ArrayType(POINT)),
    ),
    "published_matches": _schema(("listing_id", LONG), ("listing_url", STR), ("customer_id", LONG), ("tracker_id", LONG)),
}

# Declared NOT NULL columns of each source table.
FILLED: dict[str, list[str]] = {
    "raw_ads": ["listing_id", "source_portal", "listing_url", "ad_title", "ad_text", "is_active", "ingested_at"],
    "ad_attributes": ["listing_id", "property_type", "listing_price", "currency", "city"],
    "trackers": ["tracker_id", "customer_id", "tracker_name", "created_at", "updated_at"],
    "customers": ["customer_id", "first_name", "last_name", "email", "signup_date", "status"],
    "subscriptions": ["subscription_id", "customer_id", "subscription_plan", "start_date", "status"],
    "run_events": ["run_id", "pipeline_name", "status"],
}

HISTORY_SCHEMA = _schema(
    ("run_id", STR),
    ("pipeline_name", STR),
    ("status", STR),
    ("start_timestamp", TS),
    ("end_timestamp", TS),
)

MATCH_SCHEMA = _schema(
    ("listing_id", LONG), ("listing_url", STR), ("customer_id", LONG), ("tracker_id", LONG)
)

CHANGE_SCHEMA = _schema(
    ("tracker_id", LONG), ("listing_id", LONG), ("change", STR), ("listing_url", STR), ("customer_id", LONG)
)
