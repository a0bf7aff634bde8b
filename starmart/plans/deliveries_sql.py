"""Expected-result SQL (DuckDB dialect) for loads by file, look-ups, withdrawals, restatements, conformed
plants and recalls."""

from __future__ import annotations

from starmart.operators.cleanse_sql import MEASURES, clean_rows_sql
from starmart.plans.warehouse_sql import FACT_KEY
from starmart.schemas import VARCHAR_LIMITS

_LIST = ", ".join(MEASURES)
_GREATEST = ", ".join(f"{m} DESC" for m in MEASURES)
_MEMBER = "plant_name, city, country"
_ROWS = f"rows AS MATERIALIZED ({clean_rows_sql(keep=('received_at', 'source_file'))})"


def fact_sql(rows: str) -> str:
    """The fact that follows later reports, formed from the cleaned lines ``rows``."""
    return f"""SELECT n.*, ({', '.join('n.' + m for m in MEASURES)}) <> ({', '.join('o.' + m for m in MEASURES)}) AS corrected
  FROM (SELECT *, count(*) OVER (PARTITION BY {FACT_KEY}) AS reports, row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY received_at, {_GREATEST}) AS early,
    row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY received_at DESC, {_GREATEST}) AS late FROM {rows}) n
  JOIN (SELECT * FROM {rows} QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY received_at, {_GREATEST}) = 1) o USING ({FACT_KEY})
  WHERE CASE WHEN n.batch_number = 'B-UNKNOWN' THEN early ELSE late END = 1"""


_TOO_LONG = " OR ".join(f"length({c}) > {n}" for _, c, n in VARCHAR_LIMITS if c != "season")
LOAD_FILES_UNDER_CONSTRAINTS_SQL = f"""WITH {_ROWS},
files AS (SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE {_TOO_LONG}) AS bad_lines FROM rows GROUP BY ALL),
owners AS (SELECT source_file FROM rows JOIN files USING (source_file) WHERE bad_lines = 0
  QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY received_at, source_file) = 1)
SELECT source_file, lines, bad_lines, bad_lines = 0 AS loaded, (SELECT count(*) FROM owners o WHERE o.source_file = files.source_file) AS new_facts FROM files"""

#: Without the ids, which depend on the order in which loads finish.
CONCURRENT_SITE_LOADS_SQL = f"""WITH {_ROWS}
SELECT {FACT_KEY}, {_LIST} FROM rows QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY received_at, {_GREATEST}) = 1"""

LOOK_UP_FACTS_SQL = f"""WITH {_ROWS}, fact AS MATERIALIZED ({fact_sql('rows')}),
plant AS (SELECT {_MEMBER} FROM plant_registry ORDER BY plant_id LIMIT 1),
march AS (SELECT * FROM fact WHERE date_id BETWEEN 20240301 AND 20240331),
found AS (SELECT 'product' AS lookup, * FROM fact WHERE sku_code = (SELECT max(sku_code) FROM product_catalog)
  UNION ALL SELECT 'plant', * FROM fact WHERE ({_MEMBER}) IN (SELECT ({_MEMBER}) FROM plant)
  UNION ALL SELECT 'date', * FROM march
  UNION ALL SELECT 'batch', * FROM fact WHERE batch_number = (SELECT min(batch_number) FROM march))
SELECT lookup, {FACT_KEY}, {_LIST} FROM found"""

WITHDRAW_EXPORT_FILES_SQL = f"""WITH {_ROWS},
wrong AS (SELECT DISTINCT source_file FROM rows WHERE received_at >= TIMESTAMP '2024-03-01' AND received_at < TIMESTAMP '2024-04-01'),
remaining AS (SELECT * FROM rows WHERE source_file NOT IN (SELECT source_file FROM wrong))
SELECT {FACT_KEY}, {_LIST}, received_at, reports, corrected FROM ({fact_sql('remaining')}) f"""

EMISSIONS_RESTATEMENT_SQL = f"""WITH {_ROWS},
early AS (SELECT * FROM rows WHERE received_at < date_trunc('month', production_date) + INTERVAL 1 MONTH + INTERVAL 7 DAY),
f AS (SELECT n.*, t.carbon_emissions_kg_co2e AS before FROM ({fact_sql('rows')}) n LEFT JOIN ({fact_sql('early')}) t USING ({FACT_KEY})),
g AS (SELECT *, carbon_emissions_kg_co2e AS now, CAST(date_trunc('month', production_date) AS DATE) AS month FROM f)
SELECT {_MEMBER}, month, CAST(coalesce(sum(before), 0) AS DECIMAL(28,6)) AS reported, CAST(coalesce(sum(now) FILTER (WHERE before IS NULL), 0) AS DECIMAL(28,6)) AS late,
  CAST(coalesce(sum(now - before), 0) AS DECIMAL(28,6)) AS corrected, CAST(sum(now) AS DECIMAL(28,6)) AS current,
  count(*) FILTER (WHERE before IS NULL) AS late_batches, count(*) FILTER (WHERE before <> now) AS corrected_batches
FROM g GROUP BY {_MEMBER}, month"""


def _usual(by: str, column: str, unknown: str, where: str = "true") -> str:
    return f"""(SELECT {by}, {column} AS usual FROM sited WHERE {by} IS NOT NULL AND {column} <> '{unknown}' AND {where}
  GROUP BY {by}, {column} QUALIFY row_number() OVER (PARTITION BY {by} ORDER BY count(*) DESC, {column}) = 1)"""


_CONFORMED = f"""{_ROWS},
sited AS MATERIALIZED (SELECT *, CASE WHEN len(string_split(source_file, '/')) >= 3 THEN string_split(source_file, '/')[2] END AS site FROM rows),
conformed AS MATERIALIZED (SELECT s.* REPLACE (coalesce(p.usual, s.plant_name) AS plant_name, coalesce(c.usual, s.city) AS city, coalesce(l.usual, s.country) AS country,
    CASE WHEN s.sku_code = 'UNKNOWN_SKU' THEN coalesce(k.usual, s.sku_code) ELSE s.sku_code END AS sku_code) FROM sited s
  LEFT JOIN {_usual('site', 'plant_name', 'Unknown Plant')} p ON s.site = p.site
  LEFT JOIN {_usual('site', 'city', 'Unknown City')} c ON s.site = c.site
  LEFT JOIN {_usual('site', 'country', 'Unknown Country')} l ON s.site = l.site
  LEFT JOIN {_usual('product_name', 'sku_code', 'UNKNOWN_SKU', "product_name <> 'Unknown Product'")} k ON s.product_name = k.product_name),
fact AS MATERIALIZED ({fact_sql('conformed')})"""

CONFORM_PLANTS_AND_PRODUCTS_SQL = f"WITH {_CONFORMED} SELECT {FACT_KEY}, {_LIST} FROM fact"

PRODUCT_RECALL_SCOPE_SQL = f"""WITH {_CONFORMED},
known AS (SELECT *, quality_test_score > 0 AND quality_test_score < 72 AS failed FROM fact
  WHERE plant_name <> 'Unknown Plant' AND sku_code <> 'UNKNOWN_SKU' AND date_id <> 20000101)
SELECT {', '.join('a.' + c.strip() for c in FACT_KEY.split(','))}, a.quality_test_score, a.failed, count(*) AS failed_nearby,
  CAST(min(abs(a.production_date - b.production_date)) AS INTEGER) AS nearest_days
FROM known a JOIN known b ON b.failed AND a.plant_name = b.plant_name AND a.city = b.city AND a.country = b.country AND a.sku_code = b.sku_code
  AND abs(a.production_date - b.production_date) <= 3 GROUP BY ALL"""

EXPECTED_SQL = {
    "load_files_under_constraints": LOAD_FILES_UNDER_CONSTRAINTS_SQL,
    "look_up_facts": LOOK_UP_FACTS_SQL,
    "withdraw_export_files": WITHDRAW_EXPORT_FILES_SQL,
    "emissions_restatement_report": EMISSIONS_RESTATEMENT_SQL,
    "conform_plants_and_products": CONFORM_PLANTS_AND_PRODUCTS_SQL,
    "product_recall_scope": PRODUCT_RECALL_SCOPE_SQL,
}
