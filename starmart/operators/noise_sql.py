"""Expected-result SQL (DuckDB dialect) for the noise injectors, the production grid and batch
number minting. Draws use the same md5 lanes as ``starmart.functions.draws``."""

from __future__ import annotations

from starmart.operators.cleanse_sql import CLEAN_COLUMNS, MEASURES, clean_staging_sql

TEXT = (
    "batch_number", "shift", "line_number", "plant_name", "city", "country", "region", "continent",
    "sku_code", "product_name", "product_line", "category", "packaging_type",
)
RAW = (
    "production_date", "batch_number", "shift", "line_number", "plant_name", "city", "country", "region",
    "continent", "sku_code", "product_name", "product_line", "category", "packaging_type",
) + MEASURES
SCALES = {"quality_test_score": 2, "water_liters": 1, "carbon_emissions_kg_co2e": 3, "waste_kg": 3, "energy_kwh": 3}


def lane_sql(tag: str, k: int, seed: int = 42) -> str:
    digest = f"md5(concat_ws('|', '{seed}', '{tag}', row_key))"
    return f"(CAST(('0x' || substr({digest}, {8 * k + 1}, 8)) AS BIGINT) / 4294967296.0)"


BASE = f"""base AS (SELECT *, concat_ws('|', strftime(production_date, '%Y-%m-%d'), batch_number, plant_name, sku_code, shift, line_number) AS row_key
FROM ({clean_staging_sql()}) c)"""


def pad_sql(c: str, x: str | None = None, p: float = 0.12) -> str:
    x = x or c
    return f"CASE WHEN {x} IS NOT NULL AND {lane_sql(c, 1)} < {p} THEN '  ' || {x} || '   ' ELSE {x} END"


def letter_title_sql(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '\\p{{L}}+|[^\\p{{L}}]+'), lambda w: "
        f"CASE WHEN regexp_matches(w, '^\\p{{L}}') THEN upper(substring(w, 1, 1)) || lower(substring(w, 2)) ELSE w END), '')"
    )


def alternating_sql(x: str) -> str:
    return f"array_to_string(list_transform(regexp_extract_all({x}, '(?s).'), lambda ch, i: CASE WHEN i % 2 = 1 THEN upper(ch) ELSE lower(ch) END), '')"


def case_sql(c: str, x: str | None = None, p: float = 0.18) -> str:
    x = x or c
    k = f"floor({lane_sql(c, 3)} * 4)"
    form = f"CASE WHEN {k} = 0 THEN lower({x}) WHEN {k} = 1 THEN upper({x}) WHEN {k} = 2 THEN {letter_title_sql(x)} ELSE {alternating_sql(x)} END"
    return f"CASE WHEN {x} IS NOT NULL AND {x} <> '' AND {lane_sql(c, 2)} < {p} THEN {form} ELSE {x} END"


_VARIANTS = "(SELECT list(r.pattern ORDER BY r.pattern) FROM alias_rules r WHERE r.rule_column = 'region' AND r.match_kind = 'exact' AND r.canonical = {x})"


def alias_sql(x: str = "region", p: float = 0.20) -> str:
    v = _VARIANTS.format(x=x)
    return (
        f"CASE WHEN {v} IS NOT NULL AND len({v}) > 0 AND {lane_sql('alias', 0)} < {p} "
        f"THEN {v}[CAST(floor({lane_sql('alias', 1)} * len({v})) AS INTEGER) + 1] ELSE {x} END"
    )


def outlier_sql(c: str, p: float = 0.01) -> str:
    hit = f"{lane_sql(c, 1)} < {p}"
    if c == "quality_test_score":
        return f"CASE WHEN {hit} THEN CAST(150 AS DECIMAL(10,4)) ELSE {c} END"
    return f"CASE WHEN {hit} THEN -abs({c}) ELSE {c} END"


def _text(c: str) -> str:
    if c == "production_date":
        return "strftime(production_date, '%Y-%m-%d')"
    return f"CAST({c} AS VARCHAR)"


def _long(cols, before, after) -> str:
    return "\nUNION ALL ".join(
        f"SELECT row_key, '{c}' AS column_name, {before(c)} AS before, {after(c)} AS after FROM base" for c in cols
    )


INJECT_PADDING_SQL = f"WITH {BASE}\n" + _long(TEXT, lambda c: c, pad_sql)
INJECT_CASE_NOISE_SQL = f"WITH {BASE}\n" + _long(TEXT, lambda c: c, case_sql)
INJECT_BLANKS_SQL = f"WITH {BASE}\n" + _long(
    RAW, _text, lambda c: f"CASE WHEN {lane_sql(c, 0)} < 0.05 THEN '' ELSE {_text(c)} END"
)
INJECT_REGION_ALIASES_SQL = f"WITH {BASE}\n" + _long(("region",), lambda c: c, lambda c: alias_sql(c))
INJECT_OUTLIERS_SQL = f"WITH {BASE}\n" + _long(
    MEASURES, lambda c: f"CAST({c} AS DECIMAL(18,6))", lambda c: f"CAST({outlier_sql(c)} AS DECIMAL(18,6))"
)
_COPIES = f"CAST(CASE WHEN {lane_sql('dup', 0)} < 0.01 THEN 2 ELSE 1 END AS INTEGER)"
INJECT_DUPLICATES_SQL = f"""WITH {BASE}, counted AS (SELECT *, {_COPIES} AS copies FROM base)
SELECT {', '.join(CLEAN_COLUMNS)}, row_key, copies FROM counted JOIN (SELECT 1 AS k UNION ALL SELECT 2) n ON n.k <= copies"""


def _dirty_value(c: str) -> str:
    if c == "production_date":
        return "strftime(production_date, '%Y-%m-%d')"
    if c in MEASURES:
        v = outlier_sql(c)
        s = SCALES.get(c)
        return f"CAST(CAST(round_even({v}, {s}) AS DECIMAL(18,{s})) AS VARCHAR)" if s is not None else f"CAST({v} AS VARCHAR)"
    x = alias_sql(c) if c == "region" else c
    return f"({case_sql(c, pad_sql(c, x))})"


MAKE_DIRTY_BATCHES_SQL = f"""WITH {BASE}, dirty AS (SELECT {', '.join(f'{_dirty_value(c)} AS {c}' for c in RAW)}, {_COPIES} AS copies FROM base)
SELECT {', '.join(RAW)} FROM dirty JOIN (SELECT 1 AS k UNION ALL SELECT 2) n ON n.k <= copies"""

PRODUCTION_CALENDAR_GRID_SQL = """SELECT CAST(t.d AS DATE) AS production_date, p.plant_id, c.product_id, s.shift
FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d), plant_registry p, product_catalog c, (VALUES ('A'), ('B'), ('C')) s(shift)"""

MINT_BATCH_NUMBERS_SQL = f"""SELECT production_date, plant_id, product_id, shift,
  'B-' || strftime(production_date, '%Y%m%d') || '-' || printf('%07d', row_number() OVER (ORDER BY production_date, plant_id, product_id, shift)) AS batch_number
FROM ({PRODUCTION_CALENDAR_GRID_SQL})"""

EXPECTED_SQL = {
    "inject_padding": INJECT_PADDING_SQL,
    "inject_case_noise": INJECT_CASE_NOISE_SQL,
    "inject_blanks": INJECT_BLANKS_SQL,
    "inject_region_aliases": INJECT_REGION_ALIASES_SQL,
    "inject_outliers": INJECT_OUTLIERS_SQL,
    "inject_duplicates": INJECT_DUPLICATES_SQL,
    "make_dirty_batches": MAKE_DIRTY_BATCHES_SQL,
    "production_calendar_grid": PRODUCTION_CALENDAR_GRID_SQL,
    "mint_batch_numbers": MINT_BATCH_NUMBERS_SQL,
}
