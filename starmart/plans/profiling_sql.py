"""Expected-result SQL (DuckDB dialect) for the delivery profiling jobs."""

from __future__ import annotations

from starmart.operators.cleanse_sql import (
    CLEAN_COLUMNS,
    GRAIN,
    MEASURES,
    clean_rows_sql,
    clean_staging_sql,
    code_sql,
    date_sql,
    dec_sql,
    int_sql,
    key_sql,
    label_sql,
    rule_sql,
    trim_sql,
)

RAW_COLUMNS = (
    "production_date", "batch_number", "shift", "line_number", "plant_name", "city", "country", "region",
    "continent", "sku_code", "product_name", "product_line", "category", "packaging_type", "units_produced",
    "units_rejected", "quality_test_score", "carbon_emissions_kg_co2e", "waste_kg", "energy_kwh", "water_liters",
)
_DEC = {"quality_test_score": (10, 4), **{c: (18, 6) for c in ("carbon_emissions_kg_co2e", "waste_kg", "energy_kwh", "water_liters")}}


def _blank(c: str) -> str:
    return f"({c} IS NULL OR {trim_sql(c)} = '')"


def _shape(c: str) -> str:
    t = trim_sql(c)
    if c == "production_date":
        return f"regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    if c in ("units_produced", "units_rejected"):
        return f"regexp_full_match({t}, '-?[0-9]+')"
    if c in _DEC:
        return f"regexp_full_match(replace({t}, ',', '.'), '-?[0-9]+(\\.[0-9]+)?')"
    return ""


def _repaired(c: str) -> str:
    if c == "units_produced":
        return f"{int_sql(c)} < 0"
    if c == "units_rejected":
        return f"({int_sql(c)} < 0 OR {int_sql(c)} > greatest({int_sql('units_produced')}, 0))"
    if c == "quality_test_score":
        return f"({dec_sql(c, 10, 4)} < 0 OR {dec_sql(c, 10, 4)} > 100)"
    if c in _DEC:
        return f"{dec_sql(c, 18, 6)} < 0"
    return ""


RAW_PARSE_FAILURE_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {_blank(c)}) AS BIGINT) AS blank_count, "
    + (f"CAST(count(*) FILTER (WHERE NOT {_blank(c)} AND NOT {_shape(c)}) AS BIGINT)" if _shape(c) else "CAST(0 AS BIGINT)")
    + " AS unparsed_count, "
    + (f"CAST(count(*) FILTER (WHERE {_repaired(c)}) AS BIGINT)" if _repaired(c) else "CAST(0 AS BIGINT)")
    + " AS repaired_count FROM batch_records"
    for c in RAW_COLUMNS
)

DUPLICATE_GRAIN_REPORT_SQL = f"""SELECT {', '.join(GRAIN)}, CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(DISTINCT ({', '.join(CLEAN_COLUMNS)})) AS BIGINT) AS versions
FROM ({clean_rows_sql()}) c GROUP BY ALL HAVING count(*) > 1"""

BATCH_NUMBER_CASE_COLLISIONS_SQL = f"""SELECT upper(b) AS batch_upper, CAST(count(DISTINCT b) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS raw_rows
FROM (SELECT {key_sql('batch_number')} AS b FROM batch_records) WHERE b <> 'B-UNKNOWN'
GROUP BY upper(b) HAVING count(DISTINCT b) > 1"""


def _unmatched(c: str, kind: str) -> str:
    v = f"lower({trim_sql(c)})"
    if kind == "contains":
        match = f"EXISTS (SELECT 1 FROM alias_rules r WHERE r.rule_column = '{c}' AND r.match_kind = 'contains' AND strpos({v}, r.pattern) > 0)"
    else:
        match = f"EXISTS (SELECT 1 FROM alias_rules r WHERE r.rule_column = '{c}' AND r.match_kind = 'exact' AND r.pattern = {v})"
    return f"""SELECT '{c}' AS column_name, {label_sql(c)} AS value, {c} AS raw FROM batch_records
WHERE NOT {_blank(c)} AND NOT {match}"""


UNMATCHED_ALIAS_VALUES_SQL = f"""SELECT column_name, value, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(DISTINCT raw) AS BIGINT) AS variants
FROM ({' UNION ALL '.join(_unmatched(c, k) for c, k in (('plant_name', 'contains'), ('country', 'exact'), ('region', 'exact'), ('continent', 'contains')))})
GROUP BY column_name, value"""

LATE_ARRIVAL_REPORT_SQL = f"""SELECT plant_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE d <> DATE '2000-01-01' AND received_at > CAST(d + INTERVAL 8 DAY AS TIMESTAMP)) AS BIGINT) AS late_rows,
  CAST(count(*) FILTER (WHERE d = DATE '2000-01-01') AS BIGINT) AS undated_rows,
  CAST(max(CASE WHEN d <> DATE '2000-01-01' THEN date_diff('day', d, CAST(received_at AS DATE)) END) AS INTEGER) AS max_delay_days
FROM (SELECT {rule_sql('plant_name', 'contains')} AS plant_name, {date_sql('production_date')} AS d, received_at FROM batch_records)
GROUP BY plant_name"""

PRODUCT_ATTRIBUTE_DRIFT_SQL = f"""SELECT c.sku_code, p.product_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE c.product_name IS DISTINCT FROM p.product_name OR c.product_line IS DISTINCT FROM p.product_line
    OR c.category IS DISTINCT FROM p.category OR c.packaging_type IS DISTINCT FROM p.packaging_type) AS BIGINT) AS differing_rows
FROM ({clean_staging_sql()}) c JOIN product_catalog p ON p.sku_code = c.sku_code
GROUP BY c.sku_code, p.product_id HAVING differing_rows > 0"""

PLANT_REGISTRY_DRIFT_SQL = f"""SELECT p.plant_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE c.region IS DISTINCT FROM p.region OR c.continent IS DISTINCT FROM p.continent) AS BIGINT) AS differing_rows
FROM ({clean_staging_sql()}) c JOIN plant_registry p ON p.plant_name = c.plant_name AND p.city = c.city AND p.country = c.country
GROUP BY p.plant_id HAVING differing_rows > 0"""

DELIVERY_FILE_SUMMARY_SQL = f"""SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT b) AS BIGINT) AS batches,
  min(CASE WHEN d <> DATE '2000-01-01' THEN d END) AS first_production_date,
  max(CASE WHEN d <> DATE '2000-01-01' THEN d END) AS last_production_date, min(received_at) AS received_at
FROM (SELECT source_file, received_at, {key_sql('batch_number')} AS b, {date_sql('production_date')} AS d FROM batch_records)
GROUP BY source_file"""

_RAW = ", ".join(RAW_COLUMNS)
_LINE = ", ".join((*GRAIN, *MEASURES))
RESENT_LINE_REPORT_SQL = f"""SELECT {_LINE}, CAST(count(DISTINCT source_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS rows,
  arg_min(source_file, (received_at, source_file)) AS first_file
FROM ({clean_rows_sql(keep=('source_file', 'received_at'))}) c GROUP BY {_LINE} HAVING count(DISTINCT source_file) > 1"""

PRODUCT_DIMENSION_HISTORY_SQL = f"""WITH counted AS (
  SELECT {code_sql('sku_code')} AS sku_code, CAST(date_trunc('month', received_at) AS DATE) AS month, {label_sql('product_name')} AS a,
    {label_sql('product_line')} AS b, {label_sql('category')} AS c, {label_sql('packaging_type')} AS d, count(*) AS n
  FROM batch_records WHERE NOT ({' OR '.join(_blank(c) for c in ('sku_code', 'product_name', 'product_line', 'category', 'packaging_type'))}) GROUP BY ALL),
known AS (
  SELECT sku_code, month, a, b, c, d FROM counted QUALIFY row_number() OVER (PARTITION BY sku_code, month ORDER BY n DESC, a, b, c, d) = 1
  UNION ALL SELECT sku_code, NULL, product_name, product_line, category, packaging_type FROM product_catalog),
changes AS (
  SELECT * FROM known QUALIFY (a, b, c, d) IS DISTINCT FROM lag((a, b, c, d)) OVER (PARTITION BY sku_code ORDER BY month NULLS FIRST))
SELECT sku_code, CAST(row_number() OVER w AS INTEGER) AS version, a AS product_name, b AS product_line, c AS category, d AS packaging_type,
  month AS valid_from, lead(month) OVER w - 1 AS valid_to
FROM changes WINDOW w AS (PARTITION BY sku_code ORDER BY month NULLS FIRST)"""

CONFLICTING_BATCH_REPORTS_SQL = f"""SELECT batch_number, CAST(count(DISTINCT ({', '.join(MEASURES)})) AS BIGINT) AS versions,
  CAST(count(*) AS BIGINT) AS raw_rows, min(received_at) AS first_received, max(received_at) AS last_received
FROM ({clean_rows_sql(keep=('received_at',))}) c WHERE batch_number <> 'B-UNKNOWN'
GROUP BY batch_number HAVING count(DISTINCT ({', '.join(MEASURES)})) > 1"""

GRAIN_COLLAPSE_REPORT_SQL = f"""SELECT batch_number, plant_name, city, country, sku_code, date_id, CAST(count(*) AS BIGINT) AS clean_rows,
  CAST(count(DISTINCT shift) AS BIGINT) AS shifts, CAST(count(DISTINCT ({', '.join(MEASURES)})) AS BIGINT) AS versions
FROM ({clean_staging_sql()}) c GROUP BY batch_number, plant_name, city, country, sku_code, date_id HAVING count(*) > 1"""

ROW_COUNTS_REPORT_SQL = """SELECT 'batch_records' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM batch_records
UNION ALL SELECT 'plant_registry', count(*) FROM plant_registry
UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'alias_rules', count(*) FROM alias_rules"""

LAND_RAW_BATCH_RECORDS_SQL = "SELECT * FROM batch_records"
STREAM_RAW_LANDING_SQL = LAND_RAW_BATCH_RECORDS_SQL
EXPORT_RAW_BATCH_CSV_SQL = f"SELECT {_RAW} FROM batch_records"

STREAM_LATE_ROW_QUARANTINE_SQL = f"""SELECT * FROM (SELECT *, {date_sql('production_date')} AS parsed_date FROM batch_records)
WHERE received_at > CAST(parsed_date + INTERVAL 8 DAY AS TIMESTAMP)"""

def _fold(x: str) -> str:
    from starmart.rules import FOLD_FROM, FOLD_TO

    return f"regexp_replace(translate(lower({trim_sql(x)}), '{FOLD_FROM}', '{FOLD_TO}'), '[\\p{{M}} .\\-]', '', 'g')"


ALIAS_RULE_SUGGESTIONS_SQL = f"""WITH unmatched AS (
  SELECT column_name, pattern, CAST(count(*) AS BIGINT) AS raw_rows FROM (
    {' UNION ALL '.join(f"SELECT '{c}' AS column_name, lower({trim_sql(c)}) AS pattern FROM batch_records WHERE NOT {_blank(c)} AND NOT EXISTS (SELECT 1 FROM alias_rules r WHERE r.rule_column = '{c}' AND r.match_kind = 'exact' AND r.pattern = lower({trim_sql(c)}))" for c in ('country', 'region'))}
  ) GROUP BY column_name, pattern),
known AS (SELECT rule_column AS column_name, {_fold('pattern')} AS fold, canonical FROM alias_rules WHERE match_kind = 'exact' AND rule_column IN ('country', 'region'))
SELECT u.column_name, u.pattern, min(k.canonical) AS suggested, CAST(count(DISTINCT k.canonical) AS BIGINT) AS candidates, u.raw_rows
FROM unmatched u JOIN known k ON k.column_name = u.column_name AND k.fold = {_fold('u.pattern')}
GROUP BY u.column_name, u.pattern, u.raw_rows"""

PREVIEW_ROWS_SQL = "SELECT * FROM batch_records ORDER BY received_at ASC NULLS FIRST, batch_number ASC NULLS FIRST LIMIT 3"

EXPECTED_SQL = {
    "preview_rows": PREVIEW_ROWS_SQL,
    "alias_rule_suggestions": ALIAS_RULE_SUGGESTIONS_SQL,
    "export_raw_batch_csv": EXPORT_RAW_BATCH_CSV_SQL,
    "raw_parse_failure_report": RAW_PARSE_FAILURE_REPORT_SQL,
    "duplicate_grain_report": DUPLICATE_GRAIN_REPORT_SQL,
    "batch_number_case_collisions": BATCH_NUMBER_CASE_COLLISIONS_SQL,
    "unmatched_alias_values": UNMATCHED_ALIAS_VALUES_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "product_attribute_drift": PRODUCT_ATTRIBUTE_DRIFT_SQL,
    "plant_registry_drift": PLANT_REGISTRY_DRIFT_SQL,
    "delivery_file_summary": DELIVERY_FILE_SUMMARY_SQL,
    "resent_line_report": RESENT_LINE_REPORT_SQL,
    "product_dimension_history": PRODUCT_DIMENSION_HISTORY_SQL,
    "conflicting_batch_reports": CONFLICTING_BATCH_REPORTS_SQL,
    "grain_collapse_report": GRAIN_COLLAPSE_REPORT_SQL,
    "row_counts_report": ROW_COUNTS_REPORT_SQL,
    "land_raw_batch_records": LAND_RAW_BATCH_RECORDS_SQL,
    "stream_raw_landing": STREAM_RAW_LANDING_SQL,
    "stream_late_row_quarantine": STREAM_LATE_ROW_QUARANTINE_SQL,
}
