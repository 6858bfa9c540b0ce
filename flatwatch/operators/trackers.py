"""Tracker staging: parse JSON preferences, fold lists, default the bounds.

Preferences are parsed once into a VARIANT, whose element types can be
inspected, so a malformed entry yields an empty list and an error entry
instead of failing the whole job.  Every step is a row-local projection of
the trackers table: no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatwatch.functions.json import is_one_value
from flatwatch.functions.text import fold_array

PREFERENCE_LISTS = ["streets", "disposition", "ownership", "condition", "building_type", "energy_efficiency"]
ACCESSORIES = ["balcony", "terrace", "garage", "parking_space", "elevator"]
FLAG_COLUMNS = [f"required_{a}" for a in ACCESSORIES]

# Bounds that replace a missing tracker bound: (column, default).
BOUND_DEFAULTS = [
    ("min_square_meters", 0),
    ("max_square_meters", 1000),
    ("min_floor", 0),
    ("max_floor", 100),
    ("min_bedrooms", 0),
    ("max_bedrooms", 100),
    ("min_price", 0),
    ("max_price", 1000000000),
]
BOUND_COLUMNS = [c for c, _ in BOUND_DEFAULTS]

_PARSED = "_prefs"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _kind(v: Column) -> Column:
    """JSON type name of a variant value: OBJECT, ARRAY, STRING, BOOLEAN, VOID, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def _is_object() -> Column:
    v = F.col(_PARSED)
    return v.isNotNull() & (_kind(v) == "OBJECT")


def _list(key: str) -> tuple[Column, Column]:
    """(elements as text, is-malformed) for one preference key.

    A string element is its text; any other element is its JSON text.
    """
    item = F.variant_get(F.col(_PARSED), f"$.{key}", "variant")
    is_list = item.isNotNull() & (_kind(item) == "ARRAY")
    as_text = F.transform(
        F.try_variant_get(item, "$", "array<variant>"),
        lambda e: F.when(_kind(e) == "STRING", F.variant_get(e, "$", "string")).otherwise(F.to_json(e)),
    )
    values = F.when(_is_object() & is_list, as_text).otherwise(_empty())
    return values, _is_object() & item.isNotNull() & ~is_list


def _flag(name: str) -> Column:
    """An accessory flag: a JSON boolean, or the strings 'true'/'false'; else NULL."""
    item = F.variant_get(F.col(_PARSED), f"$.accessories.{name}", "variant")
    kind = _kind(item)
    text = F.try_variant_get(item, "$", "string")
    flag = (
        F.when(kind == "BOOLEAN", F.variant_get(item, "$", "boolean"))
        .when((kind == "STRING") & (text == "true"), F.lit(True))
        .when((kind == "STRING") & (text == "false"), F.lit(False))
    )
    return F.when(_is_object(), flag)


def _with_parsed(trackers: DataFrame) -> DataFrame:
    return trackers.withColumn(_PARSED, F.when(
        is_one_value(F.col("preferences")), F.try_parse_json(F.col("preferences"))))


def _errors() -> Column:
    bad_text = F.col("preferences").isNotNull() & ~_is_object()
    per_key = [F.when(_list(k)[1], F.lit(k)) for k in PREFERENCE_LISTS]
    return F.when(bad_text, F.array(F.lit("preferences"))).otherwise(F.array_sort(F.array_compact(F.array(*per_key))))


def parse_preferences(trackers: DataFrame) -> DataFrame:
    """Six preference lists, five accessory flags and a sorted ``errors`` list per tracker.

    Text that is not a JSON object gives empty lists, NULL flags and
    ``preferences`` in errors; a key whose value is not an array gives an
    empty list and its name in errors.  Nothing is folded here.
    """
    return _with_parsed(trackers).select(
        "tracker_id",
        *[_list(k)[0].alias(k) for k in PREFERENCE_LISTS],
        *[_flag(a).alias(f"required_{a}") for a in ACCESSORIES],
        _errors().alias("errors"),
    )


def normalize_arrays(trackers: DataFrame) -> DataFrame:
    """The six preference lists with every element folded (order and repeats kept)."""
    return _with_parsed(trackers).select(
        "tracker_id", *[fold_array(_list(k)[0]).alias(k) for k in PREFERENCE_LISTS]
    )


def _defaulted_bounds(trackers: DataFrame) -> list[Column]:
    types = dict(trackers.dtypes)
    return [F.coalesce(F.col(c), F.lit(d).cast(types[c])).alias(c) for c, d in BOUND_DEFAULTS]


def _defaulted_flags() -> list[Column]:
    return [F.coalesce(_flag(a), F.lit(False)).alias(f"required_{a}") for a in ACCESSORIES]


def default_tracker_bounds(trackers: DataFrame) -> DataFrame:
    """NULL bounds become the fixed defaults and NULL flags false; declared types kept.

    Non-NULL bounds are kept even when a minimum exceeds its maximum.
    """
    return _with_parsed(trackers).select(
        "tracker_id", "customer_id", *_defaulted_bounds(trackers), *_defaulted_flags()
    )


def clean_trackers(trackers: DataFrame) -> DataFrame:
    """Trackers ready for matching: defaulted bounds and flags, folded lists."""
    return _with_parsed(trackers).select(
        "tracker_id",
        "customer_id",
        "tracker_name",
        "property_type",
        *_defaulted_bounds(trackers),
        *_defaulted_flags(),
        *[fold_array(_list(k)[0]).alias(k) for k in PREFERENCE_LISTS],
    )
