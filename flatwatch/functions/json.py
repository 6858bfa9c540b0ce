"""Checks on JSON text that Spark's lenient parsers do not make."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value, with nothing before or after it.

    The parsers stop at the end of the first value.  Text behind it must
    therefore break at least one of two wrappings: as the only item of an
    array, or as the only value of an object.
    """
    item = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    value = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return F.coalesce(item & value, F.lit(False))
