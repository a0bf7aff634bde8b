"""Builders for small raw delivery tables used by the edge-case tests."""

from __future__ import annotations

import datetime as dt

from starmart import schemas as S
from starmart.rules import AliasRules

# Made-up alias rules: (column, kind, pattern, canonical, priority).
RULES = AliasRules.from_rows(
    [
        ("plant_name", "contains", "nordhafen", "Plant Nordhafen", 1),
        ("plant_name", "contains", "seeberg", "Plant Seeberg", 2),
        ("country", "exact", "östmark", "Ostmark", 0),
        ("country", "exact", "n.l.r", "Neuland", 0),
        ("region", "exact", "southvale", "South Vale", 0),
        ("region", "exact", "südtal", "South Vale", 0),
        ("region", "exact", "mid-vale", "Midvale", 0),
        ("region", "exact", "east", "East", 0),
        ("continent", "contains", "north", "North Isles", 1),
        ("continent", "contains", "europe", "Europe", 2),
    ]
)

# A made-up delivery line; tests change single fields of it.
BASE = {
    "production_date": "2024-03-05",
    "batch_number": "B-20240305-0000001",
    "shift": "A",
    "line_number": "L1",
    "plant_name": "Plant Munich",
    "city": "Munich",
    "country": "Germany",
    "region": "Bavaria",
    "continent": "Europe",
    "sku_code": "SKU001",
    "product_name": "Classic Wafer",
    "product_line": "Wafers",
    "category": "Snacks",
    "packaging_type": "Box",
    "units_produced": "1000",
    "units_rejected": "10",
    "quality_test_score": "95.5",
    "carbon_emissions_kg_co2e": "50.125",
    "waste_kg": "3.5",
    "energy_kwh": "120.75",
    "water_liters": "2400.5",
    "source_file": "exports/test/2024-03-06/batches-000.csv",
    "received_at": dt.datetime(2024, 3, 6, 8, 0, 0),
}


def raw_row(**changes) -> tuple:
    row = dict(BASE, **changes)
    return tuple(row[c] for c in S.RAW_SCHEMA.fieldNames())


def raw_df(spark, rows):
    return spark.createDataFrame([raw_row(**r) for r in rows], S.RAW_SCHEMA)
