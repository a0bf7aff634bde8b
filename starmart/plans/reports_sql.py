"""Expected-result SQL (DuckDB dialect) for the reports over the rebuilt star schema.

Each query rebuilds the star in SQL (see ``warehouse_sql``) and states the report over it.
Approximate reports (quantiles, distinct counts) and graph components have no entry here; the
tests check them against bounds and brute force instead.
"""

from __future__ import annotations

from starmart.plans.warehouse_sql import REBUILT_STAR, with_ctes

_F = "fact f JOIN date_dim d ON d.date_id = f.date_id"
_PLANT = "f.plant_name, f.city, f.country"


def _q(body: str) -> str:
    return with_ctes(REBUILT_STAR, body)


def _ratio(num: str, den: str, scale: str = "") -> str:
    return f"CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE){scale} / CAST({den} AS DOUBLE) END"


PLANT_MONTHLY_QUALITY_SQL = _q(f"""SELECT {_PLANT}, d.year, d.month, CAST(count(*) AS BIGINT) AS batches,
  CAST(sum(f.units_produced) AS BIGINT) AS units_produced, CAST(sum(f.units_rejected) AS BIGINT) AS units_rejected,
  {_ratio('sum(f.units_rejected)', 'sum(f.units_produced)')} AS reject_rate, avg(CAST(f.quality_test_score AS DOUBLE)) AS avg_quality
FROM {_F} GROUP BY {_PLANT}, d.year, d.month""")

_RES = (("emissions", "carbon_emissions_kg_co2e"), ("waste", "waste_kg"), ("energy", "energy_kwh"), ("water", "water_liters"))

PRODUCT_SUSTAINABILITY_INTENSITY_SQL = _q(
    "SELECT f.sku_code, CAST(sum(f.units_produced) AS BIGINT) AS units_produced, "
    + ", ".join(f"{_ratio(f'sum(f.{c})', 'sum(f.units_produced)', ' * 1000')} AS {n}_per_1000_units" for n, c in _RES)
    + " FROM fact f GROUP BY f.sku_code"
)

PLANT_YEARLY_EMISSIONS_CHANGE_SQL = _q(f"""SELECT y.plant_name, y.city, y.country, y.year, y.emissions, p.emissions AS prev_emissions,
  CASE WHEN p.emissions <> 0 THEN CAST(y.emissions - p.emissions AS DOUBLE) * 100 / CAST(p.emissions AS DOUBLE) END AS change_pct
FROM (SELECT {_PLANT}, d.year, CAST(sum(f.carbon_emissions_kg_co2e) AS DECIMAL(28,6)) AS emissions FROM {_F} GROUP BY ALL) y
LEFT JOIN (SELECT {_PLANT}, d.year, CAST(sum(f.carbon_emissions_kg_co2e) AS DECIMAL(28,6)) AS emissions FROM {_F} GROUP BY ALL) p
  ON p.plant_name = y.plant_name AND p.city = y.city AND p.country = y.country AND p.year = y.year - 1""")

SEASONAL_RESOURCE_USE_SQL = _q(f"""SELECT {_PLANT}, d.season, CAST(count(*) AS BIGINT) AS batches,
  {_ratio('sum(f.energy_kwh)', 'sum(f.units_produced)')} AS energy_per_unit, {_ratio('sum(f.water_liters)', 'sum(f.units_produced)')} AS water_per_unit
FROM {_F} GROUP BY ALL""")

SHIFT_LINE_REJECT_COMPARISON_SQL = _q(f"""SELECT {_PLANT}, b.shift, b.line_number, CAST(count(*) AS BIGINT) AS batches,
  CAST(sum(f.units_produced) AS BIGINT) AS units_produced, CAST(sum(f.units_rejected) AS BIGINT) AS units_rejected,
  {_ratio('sum(f.units_rejected)', 'sum(f.units_produced)')} AS reject_rate
FROM fact f JOIN batch_dim b ON b.batch_id = f.batch_id GROUP BY ALL""")

TOP_BATCHES_EMISSIONS_PER_UNIT_SQL = _q(f"""SELECT plant_name, city, country, year, CAST(rk AS INTEGER) AS rank, batch_number, sku_code, date_id, epu FROM (
  SELECT {_PLANT}, d.year, f.batch_number, f.sku_code, f.date_id,
    CAST(f.carbon_emissions_kg_co2e AS DOUBLE) / CAST(f.units_produced AS DOUBLE) AS epu,
    row_number() OVER (PARTITION BY {_PLANT}, d.year ORDER BY CAST(f.carbon_emissions_kg_co2e AS DOUBLE) / CAST(f.units_produced AS DOUBLE) DESC,
      f.batch_number, f.sku_code, f.date_id) AS rk
  FROM {_F} WHERE f.units_produced > 0) WHERE rk <= 5""")

_YEARLY = f"""SELECT {_PLANT}, d.year, count(*) AS batches, sum(f.units_produced) AS units_produced, sum(f.units_rejected) AS units_rejected,
  avg(CAST(f.quality_test_score AS DOUBLE)) AS avg_quality, sum(f.carbon_emissions_kg_co2e) AS ce, sum(f.waste_kg) AS wk,
  sum(f.energy_kwh) AS ek, sum(f.water_liters) AS wl
FROM {_F} GROUP BY ALL HAVING sum(f.units_produced) > 0"""

PLANT_WASTE_RANKING_SQL = _q(f"""SELECT year, plant_name, city, country, wpu AS waste_per_unit,
  CAST(dense_rank() OVER (PARTITION BY year ORDER BY wpu) AS INTEGER) AS rank
FROM (SELECT *, {_ratio('wk', 'units_produced')} AS wpu FROM ({_YEARLY}))""")

PLANT_SCORECARD_YEARLY_SQL = _q(f"""SELECT plant_name, city, country, year, CAST(batches AS BIGINT) AS batches, CAST(units_produced AS BIGINT) AS units_produced,
  {_ratio('units_rejected', 'units_produced')} AS reject_rate, avg_quality,
  e1000 AS emissions_per_1000_units, {_ratio('wk', 'units_produced', ' * 1000')} AS waste_per_1000_units,
  {_ratio('ek', 'units_produced', ' * 1000')} AS energy_per_1000_units, {_ratio('wl', 'units_produced', ' * 1000')} AS water_per_1000_units,
  CAST(rank() OVER (PARTITION BY year ORDER BY e1000) AS INTEGER) AS emissions_rank
FROM (SELECT *, {_ratio('ce', 'units_produced', ' * 1000')} AS e1000 FROM ({_YEARLY}))""")

GEOGRAPHY_ROLLUP_SQL = _q("""SELECT CAST(4 - (grouping(p.continent) + grouping(p.country) + grouping(p.region) + grouping(p.plant_name)) AS INTEGER) AS level,
  p.continent, p.country, p.region, p.plant_name, CAST(sum(f.units_produced) AS BIGINT) AS units_produced,
  CAST(sum(f.units_rejected) AS BIGINT) AS units_rejected, CAST(sum(f.carbon_emissions_kg_co2e) AS DECIMAL(28,6)) AS emissions
FROM fact f JOIN plant_dim p ON p.plant_id = f.plant_id
GROUP BY ROLLUP (p.continent, p.country, p.region, p.plant_name)""")

CATEGORY_PACKAGING_CUBE_SQL = _q(f"""SELECT p.category, p.packaging_type, grouping(p.category) = 1 AS all_category, grouping(p.packaging_type) = 1 AS all_packaging,
  CAST(sum(f.units_produced) AS BIGINT) AS units_produced, CAST(sum(f.waste_kg) AS DECIMAL(28,6)) AS waste,
  {_ratio('sum(f.waste_kg)', 'sum(f.units_produced)')} AS waste_per_unit
FROM fact f JOIN product_dim p ON p.product_id = f.product_id GROUP BY CUBE (p.category, p.packaging_type)""")

_DAILY = f"""SELECT {_PLANT}, d.full_date, d.year, sum(f.units_produced) AS produced, sum(f.units_rejected) AS rejected,
  CAST(sum(f.carbon_emissions_kg_co2e) AS DECIMAL(28,6)) AS emissions FROM {_F} GROUP BY ALL"""

CUMULATIVE_YEARLY_EMISSIONS_SQL = _q(f"""SELECT plant_name, city, country, full_date, emissions AS day_emissions,
  CAST(sum(emissions) OVER (PARTITION BY plant_name, city, country, year ORDER BY full_date) AS DECIMAL(28,6)) AS ytd_emissions
FROM ({_DAILY})""")

ROLLING_30DAY_REJECT_RATE_SQL = _q(f"""SELECT plant_name, city, country, full_date, CAST(p30 AS BIGINT) AS produced_30d, CAST(r30 AS BIGINT) AS rejected_30d,
  {_ratio('r30', 'p30')} AS reject_rate_30d FROM (
  SELECT *, sum(produced) OVER w AS p30, sum(rejected) OVER w AS r30 FROM ({_DAILY})
  WINDOW w AS (PARTITION BY plant_name, city, country ORDER BY full_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW))""")

PLANT_PRODUCTION_GAPS_SQL = _q(f"""SELECT plant_name, city, country, full_date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - full_date - 1 AS INTEGER) AS days
FROM (SELECT *, lead(full_date) OVER (PARTITION BY plant_name, city, country ORDER BY full_date) AS nxt
  FROM (SELECT DISTINCT {_PLANT}, d.full_date FROM {_F} WHERE d.full_date <> DATE '2000-01-01'))
WHERE nxt - full_date > 1""")

QUALITY_BAND_HISTOGRAM_SQL = _q("""SELECT p.product_line, CAST(floor(f.quality_test_score / 5) * 5 AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS batches,
  CAST(sum(f.units_produced) AS BIGINT) AS units_produced, CAST(sum(f.units_rejected) AS BIGINT) AS units_rejected
FROM fact f JOIN product_dim p ON p.product_id = f.product_id GROUP BY ALL""")

REJECT_RATE_REGRESSION_SQL = _q(f"""SELECT plant_name, city, country, CAST(n AS BIGINT) AS n,
  CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope, CASE WHEN n >= 2 AND vx > 0 THEN intercept END AS intercept,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r * r END AS r2
FROM (SELECT {_PLANT}, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, corr(y, x) AS r
  FROM (SELECT f.*, CAST(f.quality_test_score AS DOUBLE) AS x, CAST(f.units_rejected AS DOUBLE) / CAST(f.units_produced AS DOUBLE) AS y
        FROM fact f WHERE f.units_produced > 0) f GROUP BY ALL)""")

ENERGY_PER_UNIT_PERCENT_RANK_SQL = _q(f"""SELECT f.batch_number, {_PLANT}, f.sku_code, f.date_id,
  CAST(f.energy_kwh AS DOUBLE) / CAST(f.units_produced AS DOUBLE) AS epu,
  percent_rank() OVER (PARTITION BY f.sku_code, d.year, d.month ORDER BY CAST(f.energy_kwh AS DOUBLE) / CAST(f.units_produced AS DOUBLE)) AS pct_rank
FROM {_F} WHERE f.units_produced > 0""")

EMISSIONS_MAD_OUTLIERS_SQL = _q(f"""SELECT batch_number, plant_name, city, country, sku_code, date_id, epu, med, mad, 0.6745 * (epu - med) / mad AS z FROM (
  SELECT e.*, median(abs(e.epu - e.med)) OVER (PARTITION BY e.sku_code) AS mad FROM (
    SELECT f.batch_number, {_PLANT}, f.sku_code, f.date_id, CAST(f.carbon_emissions_kg_co2e AS DOUBLE) / CAST(f.units_produced AS DOUBLE) AS epu,
      median(CAST(f.carbon_emissions_kg_co2e AS DOUBLE) / CAST(f.units_produced AS DOUBLE)) OVER (PARTITION BY f.sku_code) AS med
    FROM fact f WHERE f.units_produced > 0) e)
WHERE mad > 0 AND abs(0.6745 * (epu - med) / mad) > 3.5""")

_SAMPLE_KEY = "concat_ws('|', f.batch_number, f.plant_name, f.city, f.country, f.sku_code, CAST(f.date_id AS VARCHAR))"
STRATIFIED_BATCH_SAMPLE_SQL = _q(f"""SELECT f.batch_number, {_PLANT}, f.sku_code, f.date_id, f.units_produced, f.units_rejected, f.quality_test_score,
  f.carbon_emissions_kg_co2e, f.waste_kg, f.energy_kwh, f.water_liters
FROM fact f WHERE CAST(('0x' || substr(md5('7|sample|' || {_SAMPLE_KEY}), 1, 8)) AS BIGINT) / 4294967296.0 < 0.01""")

PLANT_QUALITY_CONTROL_LIMITS_SQL = _q(f"""SELECT plant_name, city, country, year, month, batches,
  CAST(s1 AS DOUBLE) / CAST(batches AS DOUBLE) AS avg_quality, CAST(coalesce(nb, 0) AS BIGINT) AS baseline_batches,
  CASE WHEN nb >= 2 THEN mb - 3.0 * sd / sqrt(batches) END AS lower_limit, CASE WHEN nb >= 2 THEN mb + 3.0 * sd / sqrt(batches) END AS upper_limit,
  CASE WHEN nb >= 2 THEN (CAST(s1 AS DOUBLE) / CAST(batches AS DOUBLE) < mb - 3.0 * sd / sqrt(batches) OR CAST(s1 AS DOUBLE) / CAST(batches AS DOUBLE) > mb + 3.0 * sd / sqrt(batches)) END AS out_of_control
FROM (SELECT *, CAST(b1 AS DOUBLE) / CAST(nb AS DOUBLE) AS mb,
    sqrt(greatest((CAST(b2 AS DOUBLE) - CAST(b1 AS DOUBLE) * CAST(b1 AS DOUBLE) / CAST(nb AS DOUBLE)) / CAST(nb AS DOUBLE), 0.0)) AS sd
  FROM (SELECT *, sum(batches) OVER w AS nb, sum(s1) OVER w AS b1, sum(s2) OVER w AS b2
    FROM (SELECT {_PLANT}, d.year, d.month, CAST(count(*) AS BIGINT) AS batches, sum(f.quality_test_score) AS s1,
            sum(f.quality_test_score * f.quality_test_score) AS s2, d.year * 12 + d.month - 1 AS mi
          FROM {_F} GROUP BY ALL)
    WINDOW w AS (PARTITION BY plant_name, city, country ORDER BY mi RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING)))""")

EXPECTED_SQL = {
    "plant_quality_control_limits": PLANT_QUALITY_CONTROL_LIMITS_SQL,
    "plant_monthly_quality": PLANT_MONTHLY_QUALITY_SQL,
    "product_sustainability_intensity": PRODUCT_SUSTAINABILITY_INTENSITY_SQL,
    "plant_yearly_emissions_change": PLANT_YEARLY_EMISSIONS_CHANGE_SQL,
    "seasonal_resource_use": SEASONAL_RESOURCE_USE_SQL,
    "shift_line_reject_comparison": SHIFT_LINE_REJECT_COMPARISON_SQL,
    "top_batches_emissions_per_unit": TOP_BATCHES_EMISSIONS_PER_UNIT_SQL,
    "plant_waste_ranking": PLANT_WASTE_RANKING_SQL,
    "plant_scorecard_yearly": PLANT_SCORECARD_YEARLY_SQL,
    "geography_rollup": GEOGRAPHY_ROLLUP_SQL,
    "category_packaging_cube": CATEGORY_PACKAGING_CUBE_SQL,
    "cumulative_yearly_emissions": CUMULATIVE_YEARLY_EMISSIONS_SQL,
    "rolling_30day_reject_rate": ROLLING_30DAY_REJECT_RATE_SQL,
    "plant_production_gaps": PLANT_PRODUCTION_GAPS_SQL,
    "quality_band_histogram": QUALITY_BAND_HISTOGRAM_SQL,
    "reject_rate_regression": REJECT_RATE_REGRESSION_SQL,
    "energy_per_unit_percent_rank": ENERGY_PER_UNIT_PERCENT_RANK_SQL,
    "emissions_mad_outliers": EMISSIONS_MAD_OUTLIERS_SQL,
    "stratified_batch_sample": STRATIFIED_BATCH_SAMPLE_SQL,
}
