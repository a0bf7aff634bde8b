"""Later reports of a batch, product versions and tables by name, on made-up deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.cleanse import clean_rows
from starmart.plans import corrections as K
from starmart.plans import profiling as P
from starmart.plans import warehouse as W
from starmart.plans.history import product_history
from starmart.sources.storage import TableStore
from tests.rows import RULES, raw_df


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 3, day)


def cleaned(spark, rows):
    return clean_rows(raw_df(spark, rows), RULES, keep=("received_at",))


REPORTS = [
    {"units_produced": "100", "received_at": at(7)},
    {"units_produced": "120", "received_at": at(8)},
    {"units_produced": "110", "received_at": at(8)},  # arrives together with 120, which is greater
    {"batch_number": "", "units_produced": "5", "received_at": at(7)},
    {"batch_number": None, "units_produced": "6", "received_at": at(9)},
    {"batch_number": "B-2", "production_date": "2024-04-01", "received_at": None},
]


def measures(store):
    return {r.batch_number: (r.units_produced, r.received_at, r.corrected) for r in K.current_fact(store).collect()}


@pytest.mark.parametrize("deliveries", [[[0, 1, 2, 3, 4, 5]], [[1, 4], [0, 2, 5], [3]], [[3, 5], [4, 0], [1, 2], [1, 2]]])
def test_latest_report_counts_however_deliveries_are_cut(spark, scratch, deliveries):
    store = TableStore(spark, scratch)
    for part in deliveries:
        K.apply_corrections(store, cleaned(spark, [REPORTS[k] for k in part]))
    assert measures(store) == {
        "B-20240305-0000001": (120, at(8), True),
        "B-UNKNOWN": (5, at(7), False),
        "B-2": (1000, None, False),
    }
    replaced = spark.read.parquet(store.path(K.REPLACED)).collect()
    assert sorted(r.units_produced for r in replaced) == [100, 110]


def fact(spark, rows):
    """Fact rows (plant, product, date_id, units, emissions) of made-up plants."""
    df = spark.createDataFrame(rows, "plant_name string, sku_code string, date_id int, units_produced int, e string")
    return df.withColumns({"city": F.lit("C"), "country": F.lit("L"), "carbon_emissions_kg_co2e": F.col("e").cast("decimal(18,6)")})


def test_change_of_emissions_by_cause(spark):
    """By hand: output doubles (100 -> 200 kg), all of it moves to the cleaner product X (1 kg a unit in
    the first year against 3 kg for Y: 200 -> 100 kg) and X gets 0.5 kg worse a unit (100 -> 150 kg)."""
    rows = [("P", "X", 20230101, 25, "25"), ("P", "Y", 20230101, 25, "75"), ("P", "X", 20240101, 100, "150"), ("P", "X", 20260101, 1, "1")]
    (got,) = K.emissions_change_drivers(fact(spark, rows)).collect()
    assert (got.year, got.change, got.volume_effect, got.mix_effect, got.intensity_effect) == (2024, 50, 100.0, -100.0, 50.0)


def test_missing_emissions_are_estimated_from_the_nearest_rows(spark):
    rows = [("P", "X", 20230101, 10, "20"), ("P", "X", 20240101, 5, "0"), ("P", "Y", 20240101, 3, "0"), ("Q", "X", 20240101, 7, "0"), ("Q", "X", 20240102, 0, "0")]
    got = {(r.plant_name, r.year): (r.batches, r.gaps, r.estimated, r.total) for r in K.emissions_gap_estimate(fact(spark, rows)).collect()}
    assert got == {("P", 2023): (1, 0, 0.0, 20.0), ("P", 2024): (2, 2, 16.0, 16.0), ("Q", 2024): (2, 1, 14.0, 14.0)}


def test_savings_against_a_baseline_line(spark):
    """In the baseline year energy is 10 + 2 * units, so 20 units let expect 50."""
    rows = [("P", "X", 20220001 + 100 * m, m, str(10 + 2 * m)) for m in range(1, 13)] + [("P", "X", 20230105, 20, "45"), ("P", "X", 20230205, 20, "52")]
    rows += [("Q", "X", 20220101, 1, "1"), ("Q", "X", 20230101, 1, "1")]
    got = K.energy_baseline_savings(fact(spark, rows).withColumnRenamed("carbon_emissions_kg_co2e", "energy_kwh")).orderBy("month").collect()
    assert [(r.plant_name, r.month, r.expected_kwh, r.saved_kwh, r.cumulative_saved_kwh) for r in got] == [
        ("P", dt.date(2023, 1, 1), 50.0, 5.0, 5.0),
        ("P", dt.date(2023, 2, 1), 50.0, -2.0, 3.0),
    ]


def test_product_versions(spark):
    old, new = {"category": "snacks ", "received_at": at(5)}, {"category": "SWEETS", "received_at": dt.datetime(2024, 5, 2)}
    stray = {"category": "Other", "received_at": at(6)}
    raw = raw_df(spark, [old, old, stray, new, dict(new, received_at=dt.datetime(2024, 6, 2)), dict(new, category=" "), dict(new, sku_code=None)])
    catalog = spark.createDataFrame([(1, "SKU001", "Classic Wafer", "Legacy", "Snacks", "Box"), (2, "S2", "A", "B", "C", "D")], "id long, sku_code string, product_name string, product_line string, category string, packaging_type string")
    got = [(r.sku_code, r.version, r.product_line, r.category, r.valid_from, r.valid_to) for r in product_history(raw, catalog).orderBy("sku_code", "version").collect()]
    assert got == [
        ("S2", 1, "B", "C", None, None),
        ("SKU001", 1, "Legacy", "Snacks", None, dt.date(2024, 2, 29)),
        ("SKU001", 2, "Wafers", "Snacks", dt.date(2024, 3, 1), dt.date(2024, 4, 30)),
        ("SKU001", 3, "Wafers", "Sweets", dt.date(2024, 5, 1), None),
    ]


def test_lines_sent_again_are_found_behind_fresh_dirt(spark):
    rows = [{"source_file": "b", "received_at": at(8), "plant_name": " PLANT munich "}, {"source_file": "a"}, {"source_file": "a"}, {"source_file": "a", "batch_number": "B-2"}]
    (got,) = P.resent_line_report(clean_rows(raw_df(spark, rows), RULES, keep=("source_file", "received_at"))).collect()
    assert (got.plant_name, got.files, got.rows, got.first_file) == ("Plant Munich", 2, 3, "a")


def test_flat_view_shows_the_present_warehouse(spark, scratch):
    store = TableStore(spark, f"{scratch}/warehouse")
    for n in (1, 2):
        W.rebuild_warehouse(spark, raw_df(spark, [{"batch_number": f"B-{k}"} for k in range(n)]), RULES, store.root)
        W.publish(store, "flat_view_test")
        assert spark.table(f"flat_view_test.{W.FLAT_VIEW}").count() == n == spark.table("flat_view_test.batch_dim").count()
    spark.range(1).write.saveAsTable("flat_view_test.own")
    with pytest.raises(ValueError):
        store.register("flat_view_test", ("own",))
    spark.sql("DROP DATABASE flat_view_test CASCADE")


def test_forecast_beats_repeating_last_year(spark, small_dir):
    """Held-out months: the errors of the forecast against those of the same month a year before."""
    rows = jobs.clean(spark, small_dir, keep=("received_at",)).cache()
    start = dt.date(2024, 7, 1)
    got = K.forecast_emissions(rows, start).collect()
    early = K.forecast_emissions(rows.where(F.col("received_at") < F.lit(start).cast("timestamp_ntz")), start).collect()
    plain = lambda found: {(r.plant_name, r.month): round(r.forecast, 6) for r in found}
    assert plain(got) == plain(early) and min(plain(got).values()) >= 0
    before = {(r.plant_name, r.month.replace(year=r.month.year + 1)): r.actual for r in K.forecast_emissions(rows, start.replace(year=2023)).collect()}
    errors = [(abs(float(r.actual) - r.forecast), abs(float(r.actual - before.get((r.plant_name, r.month), 0)))) for r in got]
    assert sum(e for e, _ in errors) < 0.95 * sum(e for _, e in errors)
    assert len(got) == 12 * len({r.plant_name for r in got})


def test_replaced_measures_are_sought_among_keys_with_several_reports(spark, scratch):
    """A report that comes again alone replaces nothing, and one that is replaced later is kept once."""
    store = TableStore(spark, scratch)
    for part in ([0], [0], [1], [0, 1]):
        K.apply_corrections(store, cleaned(spark, [REPORTS[k] for k in part]))
    assert measures(store) == {"B-20240305-0000001": (120, at(8), True)}
    assert [r.units_produced for r in spark.read.parquet(store.path(K.REPLACED)).collect()] == [100]


def test_reports_are_moved_once_to_be_merged_and_stored(spark, scratch):
    month = F.floor(F.col("date_id") / 100).cast("int")
    cleaned(spark, REPORTS).withColumns({"month": month, "n": F.lit(1)}).write.parquet(f"{scratch}/delivered")
    plan = K.states(spark.read.parquet(f"{scratch}/delivered"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
