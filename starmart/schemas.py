"""Declared table layouts of the warehouse: raw delivery, clean staging, dimensions and fact."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 business columns of a delivered batch line, in delivery order.
RAW_COLUMNS = (
    "production_date",
    "batch_number",
    "shift",
    "line_number",
    "plant_name",
    "city",
    "country",
    "region",
    "continent",
    "sku_code",
    "product_name",
    "product_line",
    "category",
    "packaging_type",
    "units_produced",
    "units_rejected",
    "quality_test_score",
    "carbon_emissions_kg_co2e",
    "waste_kg",
    "energy_kwh",
    "water_liters",
)

# Delivery metadata carried next to the business columns.
META_COLUMNS = ("source_file", "received_at")

RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

RAW_SCHEMA = T.StructType(
    list(RAW_TEXT_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

QUALITY_TYPE = T.DecimalType(10, 4)
RESOURCE_TYPE = T.DecimalType(18, 6)

COUNT_COLUMNS = ("units_produced", "units_rejected")
RESOURCE_COLUMNS = ("carbon_emissions_kg_co2e", "waste_kg", "energy_kwh", "water_liters")
DECIMAL_TYPES = {
    "quality_test_score": QUALITY_TYPE,
    **{c: RESOURCE_TYPE for c in RESOURCE_COLUMNS},
}
MEASURES = COUNT_COLUMNS + ("quality_test_score",) + RESOURCE_COLUMNS

TEXT_COLUMNS = (
    "batch_number",
    "shift",
    "line_number",
    "plant_name",
    "city",
    "country",
    "region",
    "continent",
    "sku_code",
    "product_name",
    "product_line",
    "category",
    "packaging_type",
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("production_date", T.DateType(), False),
        T.StructField("date_id", T.IntegerType(), False),
    ]
    + [T.StructField(c, T.StringType(), False) for c in TEXT_COLUMNS]
    + [T.StructField(c, T.IntegerType(), False) for c in COUNT_COLUMNS]
    + [T.StructField("quality_test_score", QUALITY_TYPE, False)]
    + [T.StructField(c, RESOURCE_TYPE, False) for c in RESOURCE_COLUMNS]
)
CLEAN_COLUMNS = tuple(CLEAN_SCHEMA.fieldNames())

# Grain of clean staging: one row per production date, batch, plant, SKU, shift and line.
GRAIN = ("production_date", "batch_number", "plant_name", "sku_code", "shift", "line_number")

# Natural key of the fact: batch, plant member, product and day.
FACT_NATURAL_KEY = ("batch_number", "plant_name", "city", "country", "sku_code", "date_id")
FACT_ID_KEY = ("batch_id", "plant_id", "product_id", "date_id")

PLANT_KEY = ("plant_name", "city", "country")

DATE_DIM_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.IntegerType(), False),
        T.StructField("full_date", T.DateType(), False),
        T.StructField("day", T.IntegerType(), False),
        T.StructField("week", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("quarter", T.IntegerType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("season", T.StringType(), False),
    ]
)
PRODUCT_DIM_SCHEMA = T.StructType(
    [T.StructField("product_id", T.LongType(), False)]
    + [
        T.StructField(c, T.StringType(), False)
        for c in ("sku_code", "product_name", "product_line", "category", "packaging_type")
    ]
)
PLANT_DIM_SCHEMA = T.StructType(
    [T.StructField("plant_id", T.LongType(), False)]
    + [
        T.StructField(c, T.StringType(), False)
        for c in ("plant_name", "city", "country", "region", "continent")
    ]
)
BATCH_DIM_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), False) for c in ("batch_number", "shift", "line_number")]
)
FACT_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType(), False) for c in ("batch_id", "plant_id", "product_id")]
    + [T.StructField("date_id", T.IntegerType(), False)]
    + [f for f in CLEAN_SCHEMA.fields if f.name in MEASURES]
)

DIMENSION_SCHEMAS = {
    "date_dim": DATE_DIM_SCHEMA,
    "product_dim": PRODUCT_DIM_SCHEMA,
    "plant_dim": PLANT_DIM_SCHEMA,
    "batch_dim": BATCH_DIM_SCHEMA,
}

FACT_TABLE = "fact_batch_quality_sustainability"

# Declared primary and unique keys, in check order.
DECLARED_KEYS = (
    ("date_dim", ("date_id",)),
    ("product_dim", ("product_id",)),
    ("product_dim", ("sku_code",)),
    ("plant_dim", ("plant_id",)),
    ("plant_dim", PLANT_KEY),
    ("batch_dim", ("batch_id",)),
    ("batch_dim", ("batch_number",)),
    (FACT_TABLE, FACT_ID_KEY),
)

# Fact foreign keys: fact column -> (dimension table, dimension column).
FOREIGN_KEYS = (
    ("batch_id", "batch_dim", "batch_id"),
    ("plant_id", "plant_dim", "plant_id"),
    ("product_id", "product_dim", "product_id"),
    ("date_id", "date_dim", "date_id"),
)

# Declared maximum lengths of dimension text columns (VARCHAR(n)).
VARCHAR_LIMITS = (
    ("date_dim", "season", 20),
    ("product_dim", "sku_code", 50),
    ("product_dim", "product_name", 255),
    ("product_dim", "product_line", 100),
    ("product_dim", "category", 100),
    ("product_dim", "packaging_type", 100),
    ("plant_dim", "plant_name", 255),
    ("plant_dim", "city", 100),
    ("plant_dim", "country", 100),
    ("plant_dim", "region", 100),
    ("plant_dim", "continent", 100),
    ("batch_dim", "batch_number", 80),
    ("batch_dim", "shift", 20),
    ("batch_dim", "line_number", 50),
)

WAREHOUSE_SCHEMAS = {
    "clean_staging": CLEAN_SCHEMA,
    **DIMENSION_SCHEMAS,
    FACT_TABLE: FACT_SCHEMA,
}
