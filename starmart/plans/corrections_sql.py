"""Expected-result SQL (DuckDB dialect) for the corrected fact and the analyses on it."""

from __future__ import annotations

from starmart.operators.cleanse_sql import MEASURES, clean_rows_sql
from starmart.plans.warehouse_sql import FACT_KEY

_LIST = ", ".join(MEASURES)
_GREATEST = ", ".join(f"{m} DESC" for m in MEASURES)
_MEMBER = "plant_name, city, country"

_CURRENT = f"""rows AS MATERIALIZED ({clean_rows_sql(keep=('received_at',))}),
ranked AS (SELECT *, count(*) OVER (PARTITION BY {FACT_KEY}) AS reports,
    row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY received_at, {_GREATEST}) AS early,
    row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY received_at DESC, {_GREATEST}) AS late FROM rows),
current AS (SELECT n.*, ({', '.join('n.' + m for m in MEASURES)}) <> ({', '.join('o.' + m for m in MEASURES)}) AS corrected, n.date_id // 10000 AS year
  FROM ranked n JOIN ranked o USING ({FACT_KEY}) WHERE o.early = 1 AND CASE WHEN n.batch_number = 'B-UNKNOWN' THEN n.early ELSE n.late END = 1)"""

APPLY_BATCH_CORRECTIONS_SQL = f"WITH {_CURRENT} SELECT {FACT_KEY}, {_LIST}, received_at, CAST(reports AS BIGINT) AS reports, corrected FROM current"

EMISSIONS_CHANGE_DRIVERS_SQL = f"""WITH {_CURRENT},
s AS (SELECT {_MEMBER}, sku_code, year, sum(units_produced) AS u, sum(carbon_emissions_kg_co2e) AS e FROM current GROUP BY ALL),
years AS (SELECT DISTINCT {_MEMBER}, year FROM s),
pairs AS (SELECT y.*, coalesce(n.u, 0) AS u1, coalesce(n.e, 0) AS e1, coalesce(o.u, 0) AS u0, coalesce(o.e, 0) AS e0
  FROM (SELECT * FROM years JOIN (SELECT DISTINCT {_MEMBER}, sku_code FROM s) USING ({_MEMBER})) y
  LEFT JOIN s n USING ({_MEMBER}, sku_code, year)
  LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM s) o USING ({_MEMBER}, sku_code, year)),
t AS (SELECT {_MEMBER}, year, sum(u0) AS u0, sum(e0) AS e0, sum(u1) AS u1, sum(e1) AS e1,
    sum(CASE WHEN u0 = 0 THEN CAST(e1 AS DOUBLE) ELSE CAST(u1 AS DOUBLE) * CAST(e0 AS DOUBLE) / CAST(u0 AS DOUBLE) END) AS x FROM pairs GROUP BY ALL HAVING sum(u0) > 0),
v AS (SELECT *, CAST(e0 AS DOUBLE) * CAST(u1 AS DOUBLE) / CAST(u0 AS DOUBLE) AS at_volume FROM t)
SELECT {_MEMBER}, CAST(year AS INTEGER) AS year, CAST(e1 - e0 AS DECIMAL(28,6)) AS change, round(at_volume - CAST(e0 AS DOUBLE), 3) AS volume_effect,
  round(x - at_volume, 3) AS mix_effect, round(CAST(e1 AS DOUBLE) - x, 3) AS intensity_effect FROM v"""

_RATE = "CAST(sum(carbon_emissions_kg_co2e) AS DOUBLE) / CAST(sum(units_produced) AS DOUBLE)"
EMISSIONS_GAP_ESTIMATE_SQL = f"""WITH {_CURRENT},
usable AS (SELECT * FROM current WHERE carbon_emissions_kg_co2e > 0 AND units_produced > 0),
by_product AS (SELECT {_MEMBER}, sku_code, {_RATE} AS r1 FROM usable GROUP BY ALL),
by_plant AS (SELECT {_MEMBER}, {_RATE} AS r2 FROM usable GROUP BY ALL),
each AS (SELECT c.*, carbon_emissions_kg_co2e = 0 AND units_produced > 0 AS gap, coalesce(r1, r2, (SELECT {_RATE} FROM usable), 0) AS factor
  FROM current c LEFT JOIN by_product USING ({_MEMBER}, sku_code) LEFT JOIN by_plant USING ({_MEMBER}))
SELECT {_MEMBER}, CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS batches, CAST(count(*) FILTER (WHERE gap) AS BIGINT) AS gaps,
  CAST(sum(carbon_emissions_kg_co2e) AS DECIMAL(28,6)) AS reported, coalesce(sum(units_produced * factor) FILTER (WHERE gap), 0) AS estimated,
  CAST(sum(carbon_emissions_kg_co2e) AS DOUBLE) + coalesce(sum(units_produced * factor) FILTER (WHERE gap), 0) AS total
FROM each GROUP BY {_MEMBER}, year"""

ENERGY_BASELINE_SAVINGS_SQL = f"""WITH {_CURRENT},
m AS (SELECT {_MEMBER}, make_date(date_id // 10000, date_id // 100 % 100, 1) AS month, CAST(sum(units_produced) AS BIGINT) AS units_produced,
    CAST(sum(energy_kwh) AS DECIMAL(28,6)) AS energy_kwh FROM current GROUP BY ALL),
line AS (SELECT {_MEMBER}, regr_slope(CAST(energy_kwh AS DOUBLE), units_produced) AS slope, regr_intercept(CAST(energy_kwh AS DOUBLE), units_produced) AS base
  FROM m WHERE year(month) = 2022 GROUP BY ALL HAVING count(*) = 12 AND min(units_produced) < max(units_produced)),
e AS (SELECT m.*, base + slope * units_produced AS expected FROM m JOIN line USING ({_MEMBER}) WHERE month >= DATE '2023-01-01')
SELECT {_MEMBER}, month, units_produced, energy_kwh, round(expected, 3) AS expected_kwh, round(expected - CAST(energy_kwh AS DOUBLE), 3) AS saved_kwh,
  round(sum(expected - CAST(energy_kwh AS DOUBLE)) OVER (PARTITION BY {_MEMBER} ORDER BY month), 3) AS cumulative_saved_kwh FROM e"""

EXPECTED_SQL = {
    "apply_batch_corrections": APPLY_BATCH_CORRECTIONS_SQL,
    "emissions_change_drivers": EMISSIONS_CHANGE_DRIVERS_SQL,
    "emissions_gap_estimate": EMISSIONS_GAP_ESTIMATE_SQL,
    "energy_baseline_savings": ENERGY_BASELINE_SAVINGS_SQL,
}
