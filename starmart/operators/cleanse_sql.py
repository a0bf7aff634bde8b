"""Expected-result SQL (DuckDB dialect) for the cleansing jobs, used by the tests to check the Spark
operators against an independent statement of the same rules.

Each ``*_SQL`` constant is one query over the delivery tables registered as views under their
own names (``batch_records``, ``alias_rules``, ...).
"""

from __future__ import annotations

# Defaults for blank values, as in the cleansing operators.
_DEFAULTS = {
    "batch_number": "B-UNKNOWN",
    "shift": "A",
    "line_number": "L1",
    "sku_code": "UNKNOWN_SKU",
    "city": "Unknown City",
    "product_name": "Unknown Product",
    "product_line": "Unknown Line",
    "category": "Unknown Category",
    "packaging_type": "Unknown Packaging",
    "plant_name": "Unknown Plant",
    "country": "Unknown Country",
    "region": "Unknown Region",
    "continent": "Unknown Continent",
}


def trim_sql(x: str) -> str:
    return f"trim({x}, ' ')"


def title_sql(x: str) -> str:
    runs = r"'[\p{L}\p{N}]+|[^\p{L}\p{N}]+'"
    word = r"'^[\p{L}\p{N}]'"
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, {runs}), lambda w: "
        f"CASE WHEN regexp_matches(w, {word}) THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), '')"
    )


def label_sql(c: str) -> str:
    return f"coalesce(nullif({title_sql(trim_sql(c))}, ''), '{_DEFAULTS[c]}')"


def code_sql(c: str) -> str:
    return f"coalesce(nullif(upper({trim_sql(c)}), ''), '{_DEFAULTS[c]}')"


def key_sql(c: str) -> str:
    return f"coalesce(nullif({trim_sql(c)}, ''), '{_DEFAULTS[c]}')"


def rule_sql(c: str, kind: str) -> str:
    v = f"lower({trim_sql(c)})"
    if kind == "contains":
        match = (
            f"(SELECT arg_min(r.canonical, r.priority) FROM alias_rules r "
            f"WHERE r.rule_column = '{c}' AND r.match_kind = 'contains' AND strpos({v}, r.pattern) > 0)"
        )
    else:
        match = (
            f"(SELECT min(r.canonical) FROM alias_rules r "
            f"WHERE r.rule_column = '{c}' AND r.match_kind = 'exact' AND r.pattern = {v})"
        )
    return f"coalesce({match}, {label_sql(c)})"


def date_sql(c: str) -> str:
    t = trim_sql(c)
    return f"CASE WHEN regexp_full_match(coalesce({t}, ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST({t} AS DATE) ELSE DATE '2000-01-01' END"


def int_sql(c: str) -> str:
    t = trim_sql(c)
    return f"CASE WHEN regexp_full_match(coalesce({t}, ''), '-?[0-9]+') THEN CAST({t} AS INTEGER) ELSE 0 END"


def dec_sql(c: str, p: int, s: int) -> str:
    t = f"replace({trim_sql(c)}, ',', '.')"
    return f"CASE WHEN regexp_full_match(coalesce({t}, ''), '-?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DECIMAL({p},{s})) ELSE CAST(0 AS DECIMAL({p},{s})) END"


def date_key_sql(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


RESOURCES = ("carbon_emissions_kg_co2e", "waste_kg", "energy_kwh", "water_liters")
MEASURES = ("units_produced", "units_rejected", "quality_test_score") + RESOURCES
CLEAN_COLUMNS = (
    "production_date", "date_id", "batch_number", "shift", "line_number", "plant_name", "city", "country",
    "region", "continent", "sku_code", "product_name", "product_line", "category", "packaging_type",
) + MEASURES
GRAIN = ("production_date", "batch_number", "plant_name", "sku_code", "shift", "line_number")


def clean_rows_sql(source: str = "batch_records", keep: tuple[str, ...] = ()) -> str:
    """Every raw row cleaned, not deduplicated: the 22 clean columns plus ``keep``."""
    extra = "".join(f", {k}" for k in keep)
    base = f"""
SELECT
  {date_sql('production_date')} AS production_date,
  {key_sql('batch_number')} AS batch_number,
  {code_sql('shift')} AS shift,
  {code_sql('line_number')} AS line_number,
  {rule_sql('plant_name', 'contains')} AS plant_name,
  {label_sql('city')} AS city,
  {rule_sql('country', 'exact')} AS country,
  {rule_sql('region', 'exact')} AS region,
  {rule_sql('continent', 'contains')} AS continent,
  {code_sql('sku_code')} AS sku_code,
  {label_sql('product_name')} AS product_name,
  {label_sql('product_line')} AS product_line,
  {label_sql('category')} AS category,
  {label_sql('packaging_type')} AS packaging_type,
  {int_sql('units_produced')} AS p,
  {int_sql('units_rejected')} AS r,
  {dec_sql('quality_test_score', 10, 4)} AS q,
  {dec_sql('carbon_emissions_kg_co2e', 18, 6)} AS ce,
  {dec_sql('waste_kg', 18, 6)} AS wk,
  {dec_sql('energy_kwh', 18, 6)} AS ek,
  {dec_sql('water_liters', 18, 6)} AS wl{extra}
FROM {source}"""
    return f"""
SELECT
  production_date, {date_key_sql('production_date')} AS date_id,
  batch_number, shift, line_number, plant_name, city, country, region, continent,
  sku_code, product_name, product_line, category, packaging_type,
  CAST(greatest(p, 0) AS INTEGER) AS units_produced,
  CAST(CASE WHEN r < 0 THEN 0 ELSE least(r, greatest(p, 0)) END AS INTEGER) AS units_rejected,
  CAST(least(greatest(q, 0), 100) AS DECIMAL(10,4)) AS quality_test_score,
  CAST(greatest(ce, 0) AS DECIMAL(18,6)) AS carbon_emissions_kg_co2e,
  CAST(greatest(wk, 0) AS DECIMAL(18,6)) AS waste_kg,
  CAST(greatest(ek, 0) AS DECIMAL(18,6)) AS energy_kwh,
  CAST(greatest(wl, 0) AS DECIMAL(18,6)) AS water_liters{extra}
FROM ({base}) base"""


def clean_staging_sql(source: str = "batch_records") -> str:
    """One clean row per grain key: the smallest by the other clean columns in declared order."""
    rest = ", ".join(c for c in CLEAN_COLUMNS if c not in GRAIN)
    cols = ", ".join(CLEAN_COLUMNS)
    return f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(GRAIN)} ORDER BY {rest}) AS rn
  FROM ({clean_rows_sql(source)}) c
) WHERE rn = 1"""


PARSE_PRODUCTION_DATES_SQL = f"SELECT production_date AS raw, {date_sql('production_date')} AS production_date FROM batch_records"

ADD_DATE_KEY_SQL = f"SELECT d AS production_date, {date_key_sql('d')} AS date_id FROM (SELECT {date_sql('production_date')} AS d FROM batch_records)"

TRIM_BATCH_NUMBERS_SQL = f"SELECT batch_number AS raw, {key_sql('batch_number')} AS batch_number FROM batch_records"

NORMALIZE_CODES_SQL = f"SELECT {code_sql('shift')} AS shift, {code_sql('line_number')} AS line_number, {code_sql('sku_code')} AS sku_code FROM batch_records"

TITLE_CASE_LABELS_SQL = (
    "SELECT "
    + ", ".join(f"{label_sql(c)} AS {c}" for c in ("city", "product_name", "product_line", "category", "packaging_type"))
    + " FROM batch_records"
)

CANONICALIZE_PLANT_NAMES_SQL = f"SELECT plant_name AS raw, {rule_sql('plant_name', 'contains')} AS plant_name FROM batch_records"
CANONICALIZE_CONTINENTS_SQL = f"SELECT continent AS raw, {rule_sql('continent', 'contains')} AS continent FROM batch_records"
CANONICALIZE_COUNTRIES_SQL = f"SELECT country AS raw, {rule_sql('country', 'exact')} AS country FROM batch_records"
CANONICALIZE_REGIONS_SQL = f"SELECT region AS raw, {rule_sql('region', 'exact')} AS region FROM batch_records"

PARSE_UNIT_COUNTS_SQL = (
    f"SELECT {int_sql('units_produced')} AS units_produced_raw, {int_sql('units_rejected')} AS units_rejected_raw FROM batch_records"
)

PARSE_DECIMAL_MEASURES_SQL = (
    f"SELECT {dec_sql('quality_test_score', 10, 4)} AS quality_test_score, "
    + ", ".join(f"{dec_sql(c, 18, 6)} AS {c}" for c in RESOURCES)
    + " FROM batch_records"
)

REPAIR_MEASURES_SQL = "SELECT " + ", ".join(MEASURES) + f" FROM ({clean_rows_sql()}) c"

CLEAN_BATCH_RECORDS_SQL = clean_staging_sql()

EXPECTED_SQL = {
    "parse_production_dates": PARSE_PRODUCTION_DATES_SQL,
    "add_date_key": ADD_DATE_KEY_SQL,
    "trim_batch_numbers": TRIM_BATCH_NUMBERS_SQL,
    "normalize_codes": NORMALIZE_CODES_SQL,
    "title_case_labels": TITLE_CASE_LABELS_SQL,
    "canonicalize_plant_names": CANONICALIZE_PLANT_NAMES_SQL,
    "canonicalize_continents": CANONICALIZE_CONTINENTS_SQL,
    "canonicalize_countries": CANONICALIZE_COUNTRIES_SQL,
    "canonicalize_regions": CANONICALIZE_REGIONS_SQL,
    "parse_unit_counts": PARSE_UNIT_COUNTS_SQL,
    "parse_decimal_measures": PARSE_DECIMAL_MEASURES_SQL,
    "repair_measures": REPAIR_MEASURES_SQL,
    "clean_batch_records": CLEAN_BATCH_RECORDS_SQL,
}
