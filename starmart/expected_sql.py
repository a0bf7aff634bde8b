"""All expected-result SQL statements (DuckDB dialect) by job name, for checking the Spark jobs."""

from __future__ import annotations


def expected_sql() -> dict[str, str]:
    from starmart.operators.cleanse_sql import EXPECTED_SQL as cleanse
    from starmart.operators.noise_sql import EXPECTED_SQL as noise
    from starmart.plans.corrections_sql import EXPECTED_SQL as corrections
    from starmart.plans.deliveries_sql import EXPECTED_SQL as deliveries
    from starmart.plans.profiling_sql import EXPECTED_SQL as profiling
    from starmart.plans.reports_sql import EXPECTED_SQL as reports
    from starmart.plans.warehouse_sql import EXPECTED_SQL as warehouse
    from starmart.streaming.streaming_sql import EXPECTED_SQL as streaming

    return {**cleanse, **warehouse, **profiling, **reports, **noise, **streaming, **corrections, **deliveries}
