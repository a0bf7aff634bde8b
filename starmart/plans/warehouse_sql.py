"""Expected-result SQL (DuckDB dialect) for the warehouse jobs: dimensions, fact, loads and checks.

The star is rebuilt in SQL with the same deterministic choices as the Spark jobs: a grain key
keeps its smallest row by the other clean columns, a new member takes its smallest attribute
tuple, ids are dense in natural-key order above the largest existing id, and a fact key keeps
its smallest (shift, line, measures) tuple.
"""

from __future__ import annotations

from starmart.operators.cleanse_sql import MEASURES, clean_staging_sql, key_sql

MEASURE_LIST = ", ".join(MEASURES)
FACT_KEY = "batch_number, plant_name, city, country, sku_code, date_id"

DIMS = {
    "product_dim": ("product_id", ("sku_code",), ("product_name", "product_line", "category", "packaging_type")),
    "plant_dim": ("plant_id", ("plant_name", "city", "country"), ("region", "continent")),
    "batch_dim": ("batch_id", ("batch_number",), ("shift", "line_number")),
}

DATE_COLUMNS = "date_id, full_date, day, week, month, quarter, year, season"


def _date_rows(dates: str) -> str:
    return f"""SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS full_date,
  CAST(day(d) AS INTEGER) AS day, CAST(weekofyear(d) AS INTEGER) AS week, CAST(month(d) AS INTEGER) AS month,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
  CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
       WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season
FROM ({dates}) dd"""


def star_ctes(p: str, clean: str, existing: dict[str, str] | None = None) -> list[str]:
    """CTEs ``{p}date_dim``, ``{p}product_dim``, ``{p}plant_dim``, ``{p}batch_dim``, ``{p}fact``
    (fact with natural keys) loaded from the clean rows ``clean`` (a CTE name) on top of
    ``existing`` tables (CTE or table names per dimension, plus ``fact``)."""
    existing = existing or {}
    ctes = []
    old_dates = existing.get("date_dim")
    new_dates = f"SELECT DISTINCT production_date AS d FROM {clean}"
    if old_dates:
        new_dates += f" WHERE production_date NOT IN (SELECT full_date FROM {old_dates})"
        ctes.append(f"{p}date_dim AS (SELECT {DATE_COLUMNS} FROM {old_dates} UNION ALL {_date_rows(new_dates)})")
    else:
        ctes.append(f"{p}date_dim AS ({_date_rows(new_dates)})")
    for name, (id_col, key, attrs) in DIMS.items():
        k, a = ", ".join(key), ", ".join(attrs)
        old = existing.get(name)
        pick = f"SELECT {k}, {a} FROM (SELECT {k}, {a}, row_number() OVER (PARTITION BY {k} ORDER BY {a}) AS rn FROM {clean}) WHERE rn = 1"
        if old:
            pick = f"SELECT * FROM ({pick}) x WHERE ({k}) NOT IN (SELECT ({k}) FROM {old})"
            base = f"(SELECT coalesce(max({id_col}), 0) FROM {old})"
            ctes.append(
                f"{p}{name} AS (SELECT {id_col}, {k}, {a} FROM {old} UNION ALL "
                f"SELECT CAST({base} + row_number() OVER (ORDER BY {k}) AS BIGINT) AS {id_col}, {k}, {a} FROM ({pick}) n)"
            )
        else:
            ctes.append(
                f"{p}{name} AS (SELECT CAST(row_number() OVER (ORDER BY {k}) AS BIGINT) AS {id_col}, {k}, {a} FROM ({pick}) n)"
            )
    order = "received_at, " if existing.get("_arrival") else ""
    pick = f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY {order}shift, line_number, {MEASURE_LIST}) AS rn FROM {clean}) WHERE rn = 1"""
    fact = f"""SELECT f.batch_number, f.plant_name, f.city, f.country, f.sku_code, f.date_id,
  b.batch_id, pl.plant_id, pr.product_id, {', '.join('f.' + m for m in MEASURES)}
FROM ({pick}) f
JOIN {p}product_dim pr ON pr.sku_code = f.sku_code
JOIN {p}plant_dim pl ON pl.plant_name = f.plant_name AND pl.city = f.city AND pl.country = f.country
JOIN {p}batch_dim b ON b.batch_number = f.batch_number"""
    old_fact = existing.get("fact")
    if old_fact:
        fact = f"""SELECT * FROM ({fact}) nf WHERE NOT EXISTS (SELECT 1 FROM {old_fact} o WHERE o.batch_id = nf.batch_id
  AND o.plant_id = nf.plant_id AND o.product_id = nf.product_id AND o.date_id = nf.date_id)"""
    ctes.append(f"{p}fact AS ({fact})")
    return ctes


def with_ctes(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


CLEAN = [f"clean AS ({clean_staging_sql()})"]
SEEDED = {"product_dim": "product_catalog", "plant_dim": "plant_registry"}
REBUILT_STAR = CLEAN + star_ctes("", "clean")
SEEDED_STAR = CLEAN + star_ctes("", "clean", SEEDED)

BUILD_DATE_DIM_SQL = with_ctes(REBUILT_STAR, f"SELECT {DATE_COLUMNS} FROM date_dim")
BUILD_PRODUCT_DIM_SQL = with_ctes(SEEDED_STAR, "SELECT product_id, sku_code, product_name, product_line, category, packaging_type FROM product_dim")
BUILD_PLANT_DIM_SQL = with_ctes(SEEDED_STAR, "SELECT plant_id, plant_name, city, country, region, continent FROM plant_dim")
BUILD_BATCH_DIM_SQL = with_ctes(REBUILT_STAR, "SELECT batch_id, batch_number, shift, line_number FROM batch_dim")
LOAD_QUALITY_FACT_SQL = with_ctes(SEEDED_STAR, "SELECT * FROM fact")

_COUNTS = """SELECT 'date_dim' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM date_dim
UNION ALL SELECT 'product_dim', count(*) FROM product_dim
UNION ALL SELECT 'plant_dim', count(*) FROM plant_dim
UNION ALL SELECT 'batch_dim', count(*) FROM batch_dim
UNION ALL SELECT 'fact_batch_quality_sustainability', count(*) FROM fact"""
LOAD_STAR_FROM_CLEAN_STAGING_SQL = with_ctes(REBUILT_STAR, _COUNTS)
REBUILD_WAREHOUSE_SQL = with_ctes(
    REBUILT_STAR,
    "SELECT 'raw_staging' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM batch_records "
    "UNION ALL SELECT 'clean_staging', count(*) FROM clean UNION ALL " + _COUNTS.replace(" AS table_name, CAST(count(*) AS BIGINT) AS row_count", ", count(*)", 1),
)

ASSIGN_BATCH_IDS_SQL = f"""SELECT batch_number, CAST(row_number() OVER (ORDER BY batch_number) AS BIGINT) AS batch_id
FROM (SELECT DISTINCT {key_sql('batch_number')} AS batch_number FROM batch_records)"""

WAREHOUSE_FLAT_TABLE_SQL = with_ctes(
    REBUILT_STAR,
    f"""SELECT d.* EXCLUDE (date_id), b.batch_number, b.shift, b.line_number, l.plant_name, l.city, l.country, l.region, l.continent,
  p.sku_code, p.product_name, p.product_line, p.category, p.packaging_type, {', '.join('f.' + m for m in MEASURES)}
FROM fact f JOIN date_dim d USING (date_id) JOIN batch_dim b USING (batch_id) JOIN plant_dim l USING (plant_id) JOIN product_dim p USING (product_id)""",
)

_CUTOFF = "TIMESTAMP '2024-07-01 00:00:00'"
_INCREMENTAL = (
    [
        f"clean1 AS ({clean_staging_sql(f'(SELECT * FROM batch_records WHERE received_at < {_CUTOFF})')})",
        f"clean2 AS ({clean_staging_sql(f'(SELECT * FROM batch_records WHERE NOT (received_at < {_CUTOFF}) OR received_at IS NULL)')})",
    ]
    + star_ctes("l1_", "clean1", SEEDED)
    + star_ctes(
        "l2_",
        "clean2",
        {"date_dim": "l1_date_dim", "product_dim": "l1_product_dim", "plant_dim": "l1_plant_dim", "batch_dim": "l1_batch_dim", "fact": "l1_fact"},
    )
)
INCREMENTAL_DELIVERY_LOAD_SQL = with_ctes(
    _INCREMENTAL, "SELECT *, 1 AS load FROM l1_fact UNION ALL SELECT *, 2 AS load FROM l2_fact"
)

# Integrity checks over the rebuilt star: all counts are zero for a correct load.
_TABLE_COLUMNS = {
    "clean_staging": ("clean", ("production_date", "date_id", "batch_number", "shift", "line_number", "plant_name", "city", "country", "region", "continent", "sku_code", "product_name", "product_line", "category", "packaging_type") + MEASURES),
    "date_dim": ("date_dim", tuple(DATE_COLUMNS.split(", "))),
    "product_dim": ("product_dim", ("product_id", "sku_code", "product_name", "product_line", "category", "packaging_type")),
    "plant_dim": ("plant_dim", ("plant_id", "plant_name", "city", "country", "region", "continent")),
    "batch_dim": ("batch_dim", ("batch_id", "batch_number", "shift", "line_number")),
    "fact_batch_quality_sustainability": ("fact", ("batch_id", "plant_id", "product_id", "date_id") + MEASURES),
}
CHECK_NOT_NULL_SQL = with_ctes(
    REBUILT_STAR,
    "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM {src}"
        for t, (src, cols) in _TABLE_COLUMNS.items()
        for c in cols
    ),
)
_KEYS = (
    ("date_dim", "date_id"),
    ("product_dim", "product_id"),
    ("product_dim", "sku_code"),
    ("plant_dim", "plant_id"),
    ("plant_dim", "plant_name,city,country"),
    ("batch_dim", "batch_id"),
    ("batch_dim", "batch_number"),
    ("fact_batch_quality_sustainability", "batch_id,plant_id,product_id,date_id"),
)
CHECK_UNIQUE_KEYS_SQL = with_ctes(
    REBUILT_STAR,
    "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{k}' AS key_columns, CAST(count(*) AS BIGINT) AS duplicate_keys "
        f"FROM (SELECT {k.replace(',', ', ')} FROM {_TABLE_COLUMNS[t][0]} GROUP BY ALL HAVING count(*) > 1)"
        for t, k in _KEYS
    ),
)
CHECK_FOREIGN_KEYS_SQL = with_ctes(
    REBUILT_STAR,
    "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS missing_rows FROM fact f "
        f"WHERE f.{c} IS NULL OR f.{c} NOT IN (SELECT {c} FROM {d})"
        for c, d in (("batch_id", "batch_dim"), ("plant_id", "plant_dim"), ("product_id", "product_dim"), ("date_id", "date_dim"))
    ),
)
_LIMITS = (
    ("date_dim", "season", 20), ("product_dim", "sku_code", 50), ("product_dim", "product_name", 255),
    ("product_dim", "product_line", 100), ("product_dim", "category", 100), ("product_dim", "packaging_type", 100),
    ("plant_dim", "plant_name", 255), ("plant_dim", "city", 100), ("plant_dim", "country", 100),
    ("plant_dim", "region", 100), ("plant_dim", "continent", 100), ("batch_dim", "batch_number", 80),
    ("batch_dim", "shift", 20), ("batch_dim", "line_number", 50),
)
CHECK_VARCHAR_LENGTHS_SQL = with_ctes(
    REBUILT_STAR,
    "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS \"limit\", CAST(max(length({c})) AS INTEGER) AS max_length, "
        f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS too_long FROM {t}"
        for t, c, n in _LIMITS
    ),
)

EXPECTED_SQL = {
    "build_date_dim": BUILD_DATE_DIM_SQL,
    "build_product_dim": BUILD_PRODUCT_DIM_SQL,
    "build_plant_dim": BUILD_PLANT_DIM_SQL,
    "build_batch_dim": BUILD_BATCH_DIM_SQL,
    "load_quality_fact": LOAD_QUALITY_FACT_SQL,
    "load_star_from_clean_staging": LOAD_STAR_FROM_CLEAN_STAGING_SQL,
    "rebuild_warehouse": REBUILD_WAREHOUSE_SQL,
    "warehouse_flat_table": WAREHOUSE_FLAT_TABLE_SQL,
    "assign_batch_ids": ASSIGN_BATCH_IDS_SQL,
    "incremental_delivery_load": INCREMENTAL_DELIVERY_LOAD_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique_keys": CHECK_UNIQUE_KEYS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "check_varchar_lengths": CHECK_VARCHAR_LENGTHS_SQL,
}
