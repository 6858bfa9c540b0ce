"""Attributes read from advertisements by rule, in Spark and in the model callable."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from flatwatch.operators import rules
from flatwatch.schemas import ATTRIBUTE_FIELDS
from helpers import raw, rows_of

# Both advertisements are made up for the test.
FULL = """Prodej bytu 3 + kk 78,5 m² Vinohradská 12/34, Praha 10 - Vršovice
Měsíční náklady: 4 500 Kč, cena 9 250 000 Kč
Neprůchozí mezonet ve 3. patro z 8, podkrovní, GPS: 50.075538, 14.437800
2 ložnice, 1 koupelna, balkon 5,5 m², terasa (12 m²), sklep o velikosti 3 m², bez výtahu, garáž, parkovací stání
Cihlová stavba, osobní vlastnictví, po rekonstrukci, PENB: c, 120 kWh/m² rok, plovoucí podlaha"""
EXPECTED = {
    "property_type": "Byt", "listing_price": 9250000, "currency": "CZK", "city": "Praha", "district": "Praha 10 - Vršovice",
    "street": "Vinohradská", "house_number": "12/34", "latitude": 50.075538, "longitude": 14.4378, "num_bedrooms": 2,
    "num_bathrooms": 1, "area_m2": 78.5, "apartment_layout": "3+kk", "is_walkthrough_apartment": False,
    "floor_number": 3, "building_floors": 8, "type_of_ownership": "Osobní", "type_of_building": "Cihlová",
    "condition": "Po rekonstrukci", "energy_efficiency_label": "C", "energy_usage": "120 kWh/m² rok",
    "monthly_payments_czk": 4500, "is_rooftop_apartment": True, "is_mezonet": True, "has_balcony": True,
    "balcony_area_m2": 5.5, "has_terrace": True, "terrace_area_m2": 12, "has_parking_spot": True, "has_garage": True,
    "has_elevator": False, "has_cellar": True, "cellar_area_m2": 3, "flooring_type": "Plovoucí podlaha",
}
TABULAR = """Zadní Tichá 7, Horní Brod Byt
10 570 000 Kč
Dispozice: 1+kk; Plocha: 41.00 m²; Podlaží: 9 z 10; Stav: Rekonstruovaný; Balkon; Sklep"""
TABULAR_EXPECTED = {
    "property_type": "Byt", "listing_price": 10570000, "currency": "CZK", "city": "Horní Brod", "street": "Zadní Tichá",
    "house_number": "7", "area_m2": 41, "apartment_layout": "1+kk", "floor_number": 9, "building_floors": 10,
    "condition": "Po rekonstrukci", "has_balcony": True, "has_cellar": True,
}
CASES = [(FULL, EXPECTED), (TABULAR, TABULAR_EXPECTED), ("", {"currency": "CZK"}),
         ("Cena na vyžádání, přízemí", {"currency": "CZK", "listing_price": 0, "floor_number": 0})]


@pytest.mark.parametrize(("text", "expected"), CASES)
def test_every_attribute(spark, text, expected):
    found = rules.extract_attributes(rows_of(spark, "raw_ads", [raw(1, text=text)])).first().asDict()
    assert found.pop("listing_id") == 1
    assert {k: float(v) if isinstance(v, Decimal) else v for k, v in found.items() if v is not None} == expected
    answer = json.loads(rules.RuleModel()("prompt\n" + text).split("\n", 1)[1])
    assert list(answer) == [name for name, _ in ATTRIBUTE_FIELDS]
    assert {k: v for k, v in answer.items() if v is not None} == expected
