"""Expected-result SQL (DuckDB dialect) for the final state of the streaming jobs.

A stream gives one fact row per distinct fact key over all cleaned lines, taken from the
key's earliest-arriving line; grain deduplication does not apply across micro-batches, so the
candidates are all cleaned lines.
"""

from __future__ import annotations

from starmart.operators.cleanse_sql import clean_rows_sql
from starmart.plans.warehouse_sql import SEEDED, star_ctes, with_ctes

_ARRIVALS = [f"clean AS ({clean_rows_sql(keep=('received_at',))})"]

STREAM_FACT_INSERT_IF_ABSENT_SQL = with_ctes(_ARRIVALS + star_ctes("", "clean", {**SEEDED, "_arrival": "1"}), "SELECT * FROM fact")

STREAM_DAILY_PLANT_TOTALS_SQL = with_ctes(
    _ARRIVALS + star_ctes("", "clean", {"_arrival": "1"}),
    """SELECT f.plant_name, f.city, f.country, d.full_date AS production_date, CAST(count(*) AS BIGINT) AS batches,
  CAST(sum(f.units_produced) AS BIGINT) AS units_produced, CAST(sum(f.units_rejected) AS BIGINT) AS units_rejected,
  CAST(sum(f.carbon_emissions_kg_co2e) AS DECIMAL(28,6)) AS emissions
FROM fact f JOIN date_dim d ON d.date_id = f.date_id GROUP BY ALL""",
)

EXPECTED_SQL = {
    "stream_fact_insert_if_absent": STREAM_FACT_INSERT_IF_ABSENT_SQL,
    "stream_daily_plant_totals": STREAM_DAILY_PLANT_TOTALS_SQL,
}
