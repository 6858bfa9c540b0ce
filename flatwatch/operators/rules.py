"""Offline, rule-based attribute extraction from listing text.

A stand-in for the language model with the same output shape: the 34
typed attributes, NULL when the text does not mention them, price 0 when the
price is on request, currency CZK for ``Kč`` or no currency.  Every rule is a
regular expression evaluated by Spark, so extraction runs in the JVM over
whole texts.  The same patterns serve the Python rule model used where a
model callable is needed, so they keep to what both kinds of expression know.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatwatch.schemas import ATTRIBUTE_FIELDS

_DIGITS = r"([0-9][0-9 \u00a0]{0,14}[0-9]|[0-9])"
_M2 = r"\s*m[²2](?![A-Za-z0-9])"
_SIZE = r"([0-9]+(?:[.,][0-9]+)?)" + _M2
_HOUSE = r"[0-9]+[a-z]?(?:/[0-9]+[a-z]?)?"


def _part_area(stem: str) -> str:
    return rf"(?i)\b{stem}[a-zá-ž]*[ :(]{{1,3}}(?:o (?:velikosti|výměře|ploše) )?{_SIZE}"


PRICE = _DIGITS + r"\s*(Kč|CZK|EUR|€)"
PRICE_ON_REQUEST = r"(?i)(cena na vyžádání|cena v rk|info v rk)"
GROUND_FLOOR = r"(?i)\bpřízemí\b"
MONTHLY_PAYMENTS = (r"(?i)\b(?:poplatky|měsíční (?:platby|náklady)|fond oprav)[^0-9\n]{0,20}"
                    + _DIGITS + r"\s*(?:Kč|CZK)")
ENERGY_USAGE = r"(?i)\b([0-9]+(?:[.,][0-9]+)?\s*kWh/m[²2](?:\s*/?\s*(?:za\s+)?rok)?)"
# Sums and sizes that belong to a part of the flat; price, area and address are read from the text without them.
PARTS = {
    "balcony_area_m2": [_part_area("balkon")],
    "terrace_area_m2": [_part_area("teras")],
    "cellar_area_m2": [_part_area("sklep")],
    "monthly_payments_czk": [MONTHLY_PAYMENTS],
    "energy_usage": [ENERGY_USAGE],
}
# An address follows the area, or opens a text whose first line ends in the kind of property.
WHOLE = {
    "area_m2": [_SIZE],
    "street": [rf"m[²2]\s+([^,\n]+?)(?:\s+{_HOUSE})?,", rf"^([^,\n]+?)(?:\s+{_HOUSE})?,\s*[^,\n]+ Byt\b"],
    "house_number": [rf"m[²2]\s+[^,\n]+\s({_HOUSE}),", rf"^[^,\n]+\s({_HOUSE}),\s*[^,\n]+ Byt\b"],
    "city": [r"m[²2]\s+[^,\n]+,\s*([^,\n]+?)(?:\s+[0-9][^,\n]*|\s+-\s[^,\n]*)?\s*(?:[,\n]|$)",
             r"^[^,\n]+,\s*([^,\n]+?)(?:\s+[0-9][^,\n]*|\s+-\s[^,\n]*)? Byt\b"],
    "district": [r"m[²2]\s+[^,\n]+,\s*([^,\n]+?\s(?:[0-9]+(?:\s+-\s[^,\n]+?)?|-\s[^,\n]+?))\s*(?:[,\n]|$)",
                 r"(?:[Mm]ěstská část|[Čč]tvrť):?\s+([A-ZÁ-Ž][^,;.\n]*)"],
}
# Patterns tried in turn; the first one found gives the value.
ANYWHERE = {
    "latitude": [r"\bGPS\b[^0-9\n]{0,12}([0-9]{1,2}\.[0-9]{3,})"],
    "longitude": [r"\bGPS\b[^0-9\n]{0,12}[0-9]{1,2}\.[0-9]{3,}[^0-9\n]{1,6}([0-9]{1,3}\.[0-9]{3,})"],
    "num_bedrooms": [r"(?i)\b([0-9]{1,2})\s*(?:x\s*)?ložnic", r"(?i)\bložnic[a-zá-ž]*:\s*([0-9]{1,2})\b"],
    "num_bathrooms": [r"(?i)\b([0-9]{1,2})\s*(?:x\s*)?koupel", r"(?i)\bkoupel[a-zá-ž]*:\s*([0-9]{1,2})\b"],
    "apartment_layout": [r"\b([1-9]\s*\+\s*(?:kk|KK|1))\b"],
    "floor_number": [r"\b([0-9]{1,2})\.\s*(?:patro|podlaží|NP)", r"(?i)\bpodlaží:\s*([0-9]{1,2})\b"],
    "building_floors": [r"(?i)\b(?:podlaží:\s*[0-9]{1,2}|[0-9]{1,2}\.\s*(?:patro|podlaží|NP))\s*(?:z|/)\s*([0-9]{1,2})\b",
                        r"(?i)\b([0-9]{1,2})\s?-?(?:podlažní|patrov)"],
    "energy_efficiency_label": [r"(?i)(?:PENB|energetická třída|třída)\s*:?\s*([A-G])\b"],
}
# Word stems that set a boolean attribute; "bez výtahu" (no lift) and "neprůchozí" (not walk-through) deny it.
MENTIONS = {
    "is_walkthrough_apartment": "průchozí",
    "is_rooftop_apartment": "(?:podkrovní|střešní byt)",
    "is_mezonet": "mezonet",
    "has_balcony": "balkon",
    "has_terrace": "teras",
    "has_elevator": "výtah",
    "has_cellar": "sklep",
    "has_garage": "garáž",
    "has_parking_spot": "(?:parkovací stání|parkování|stání)",
}
DENIED = r"(?i)\b(?:bez\s+|ne)"
# (pattern, value) choices for categorical attributes; the first match wins.
CHOICES = {
    "property_type": [(r"(?i)\bbyt", "Byt")],
    "type_of_ownership": [(r"(?i)osobní vlastnictví|\bosobní\b", "Osobní"), (r"(?i)družstev", "Družstevní")],
    "type_of_building": [(r"(?i)panelov", "Panelová"), (r"(?i)cihlov", "Cihlová")],
    "condition": [(r"(?i)novostavb", "Nový"), (r"(?i)před rekonstrukcí", "Před rekonstrukcí"),
                  (r"(?i)rekonstruovan|po rekonstrukci", "Po rekonstrukci")],
    "flooring_type": [(r"(?i)plovoucí podlah", "Plovoucí podlaha"), (r"(?i)\bparket", "Parkety"),
                      (r"(?i)\bdlažb", "Dlažba"), (r"(?i)\blamin", "Laminátová podlaha"),
                      (r"(?i)\bvinyl", "Vinylová podlaha"), (r"(?i)\blinole", "Linoleum"), (r"(?i)\bkober", "Koberec")],
}


def _choice(text: Column, options: list[tuple[str, str]]) -> Column:
    return F.coalesce(*[F.when(text.rlike(pattern), F.lit(value)) for pattern, value in options])


def _value(text: Column, patterns: list[str], kind: T.DataType) -> Column:
    """The first group of the first pattern found, as a value of type ``kind``."""
    found = F.coalesce(*[F.nullif(F.regexp_extract(text, p, 1), F.lit("")) for p in patterns])
    if isinstance(kind, T.StringType):
        return F.trim(found)
    return F.translate(found, ", \u00a0", ".").try_cast(kind)


def _without_parts(text: Column) -> Column:
    for (pattern,) in PARTS.values():
        text = F.regexp_replace(text, pattern, " ")
    return text


def extracted_columns(text: Column, whole: Column) -> dict[str, Column]:
    """All 34 attributes of ``text``; ``whole`` is the text without what belongs to parts of the flat."""
    kinds = dict(ATTRIBUTE_FIELDS)
    cols = {
        **{k: _value(text, p, kinds[k]) for k, p in {**PARTS, **ANYWHERE}.items()},
        **{k: _value(whole, p, kinds[k]) for k, p in WHOLE.items()},
        **{k: F.when(text.rlike(DENIED + stem), F.lit(False)).when(text.rlike(rf"(?i)\b{stem}"), F.lit(True))
           for k, stem in MENTIONS.items()},
        **{k: _choice(text, options) for k, options in CHOICES.items()},
    }
    cols["listing_price"] = F.coalesce(_value(whole, [PRICE], kinds["listing_price"]),
                                       F.when(text.rlike(PRICE_ON_REQUEST), F.lit(0)))
    cols["currency"] = F.when(F.regexp_extract(whole, PRICE, 2).isin("EUR", "€"), "EUR").otherwise("CZK")
    cols["apartment_layout"] = F.regexp_replace(cols["apartment_layout"], r"\s+", "")
    cols["floor_number"] = F.coalesce(cols["floor_number"], F.when(text.rlike(GROUND_FLOOR), F.lit(0)))
    cols["energy_efficiency_label"] = F.upper(cols["energy_efficiency_label"])
    return cols


def extract_attributes(ads: DataFrame) -> DataFrame:
    """listing_id and the 34 attributes read from each ad's ``ad_text``."""
    texts = ads.select("listing_id", "ad_text", _without_parts(F.col("ad_text")).alias("whole"))
    found = extracted_columns(F.col("ad_text"), F.col("whole"))
    return texts.select("listing_id", *[found[n].cast(t).alias(n) for n, t in ATTRIBUTE_FIELDS])


class RuleModel:
    """A model callable answering with the rule-extracted attributes as JSON text.

    Useful wherever a model is required but none is reachable; it applies the
    patterns above to the prompt text with Python's ``re``.
    """

    def __call__(self, prompt_text: str) -> str:
        text = prompt_text.split("\n", 1)[1] if "\n" in prompt_text else prompt_text
        whole = text
        for (pattern,) in PARTS.values():
            whole = re.sub(pattern, " ", whole)
        kinds = dict(ATTRIBUTE_FIELDS)

        def value(source: str, patterns: list[str], kind: T.DataType) -> str | int | float | None:
            found = next((m[1] for m in (re.search(p, source) for p in patterns) if m), None)
            if found is None or isinstance(kind, T.StringType):
                return found and found.strip()
            number = float(re.sub(r"\s", "", found).replace(",", "."))
            return int(number) if number.is_integer() else number

        out: dict[str, object] = {k: value(text, p, kinds[k]) for k, p in {**PARTS, **ANYWHERE}.items()}
        out |= {k: value(whole, p, kinds[k]) for k, p in WHOLE.items()}
        out |= {k: False if re.search(DENIED + stem, text) else True if re.search(rf"(?i)\b{stem}", text) else None
                for k, stem in MENTIONS.items()}
        out |= {k: next((v for p, v in options if re.search(p, text)), None) for k, options in CHOICES.items()}
        price = re.search(PRICE, whole)
        out["listing_price"] = (value(whole, [PRICE], kinds["listing_price"]) if price else
                                0 if re.search(PRICE_ON_REQUEST, text) else None)
        out["currency"] = "EUR" if price and price[2] in ("EUR", "€") else "CZK"
        out["apartment_layout"] = out["apartment_layout"] and re.sub(r"\s+", "", out["apartment_layout"])
        if out["floor_number"] is None and re.search(GROUND_FLOOR, text):
            out["floor_number"] = 0
        out["energy_efficiency_label"] = out["energy_efficiency_label"] and out["energy_efficiency_label"].upper()
        return "Here is the extracted data:\n" + json.dumps({n: out[n] for n, _ in ATTRIBUTE_FIELDS}, ensure_ascii=False)


def rule_model_factory() -> RuleModel:
    return RuleModel()
