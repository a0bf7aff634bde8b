"""Grain and conflict cases: two raw rows that differ in one respect, loaded through clean
staging, dimensions and fact (row counts follow from the grains of the tables)."""

from __future__ import annotations

import pytest

from starmart import schemas as S
from starmart.plans import warehouse as W
from starmart.plans.profiling import grain_collapse_report
from starmart.sources.storage import TableStore
from tests.rows import RULES, raw_df

CASES = [
    ("nothing", {}, {}, (1, 1, 1, 1, 1, 1)),
    ("padding only", {}, {"city": "  Munich   ", "shift": " a "}, (1, 1, 1, 1, 1, 1)),
    ("a measure", {}, {"waste_kg": "9.9"}, (1, 1, 1, 1, 1, 1)),
    ("city", {}, {"city": "Muenchen"}, (1, 1, 1, 1, 1, 1)),
    ("shift", {}, {"shift": "B"}, (2, 1, 1, 1, 1, 1)),
    ("batch number case", {}, {"batch_number": "b-20240305-0000001"}, (2, 1, 2, 1, 1, 2)),
    ("batch number and city", {}, {"batch_number": "B-2", "city": "Muenchen"}, (2, 1, 2, 2, 1, 2)),
    ("batch number and region", {}, {"batch_number": "B-2", "region": "Upper Land"}, (2, 1, 2, 1, 1, 2)),
    ("batch number and product name", {}, {"batch_number": "B-2", "product_name": "Other"}, (2, 1, 2, 1, 1, 2)),
    ("date with blank batch numbers", {"batch_number": ""}, {"batch_number": " ", "production_date": "2024-03-06"}, (2, 2, 1, 1, 1, 2)),
]


@pytest.mark.parametrize("label,first,second,expected", CASES, ids=[c[0] for c in CASES])
def test_grain_cases(spark, scratch, label, first, second, expected):
    store = TableStore(spark, scratch)
    raw = raw_df(spark, [first, dict(first, **second)])
    store.write("clean_staging", W.clean_batches(raw, RULES))
    W.load_star_from_clean(store)
    counts = tuple(store.read(t).count() for t in ("clean_staging", "date_dim", "batch_dim", "plant_dim", "product_dim", W.S.FACT_TABLE))
    assert counts == expected
    W.assert_integrity(store)


def test_header_only_delivery_gives_empty_tables(spark, scratch):
    store = TableStore(spark, scratch)
    raw = raw_df(spark, [])
    counts = W.rebuild_warehouse(spark, raw, RULES, scratch).collect()
    assert {r.table_name: r.row_count for r in counts} == {t: 0 for t in ("raw_staging", "clean_staging") + W.STAR_TABLES}
    assert store.read(W.S.FACT_TABLE).schema.simpleString() == W.S.FACT_SCHEMA.simpleString()


def test_rebuild_is_idempotent(spark, scratch):
    raw = raw_df(spark, [{}, {"shift": "B"}, {"batch_number": "B-9", "plant_name": "Werk Graz", "city": "graz"}])
    first = sorted(map(tuple, W.rebuild_warehouse(spark, raw, RULES, scratch).collect()))
    store = TableStore(spark, scratch)
    snapshot = {t: sorted(map(tuple, store.read(t).collect())) for t in W.STAR_TABLES}
    second = sorted(map(tuple, W.rebuild_warehouse(spark, raw, RULES, scratch).collect()))
    assert first == second
    assert snapshot == {t: sorted(map(tuple, store.read(t).collect())) for t in W.STAR_TABLES}


def test_reloading_a_delivery_adds_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    W.seed_dimensions(store, None, None)
    clean = W.clean_batches(raw_df(spark, [{}, {"batch_number": "B-2"}]), RULES)
    store.write("clean_in", clean)
    W.load_delivery(store, store.read("clean_in"), return_rows=False)
    before = {t: store.read(t).count() for t in W.STAR_TABLES}
    again = W.load_delivery(store, store.read("clean_in"))
    assert again.count() == 0
    assert before == {t: store.read(t).count() for t in W.STAR_TABLES}


def test_staging_marks_the_rows_of_the_fact_without_moving_them_again(spark):
    """Lines of one batch that differ in shift, line or city: the fact takes the first shift and line of each city."""
    lines = [{}, {"shift": "C"}, {"line_number": "L9"}, {"city": "Muenchen", "shift": "B"}, {"city": "Muenchen", "shift": "C"}, {"batch_number": ""}]
    rows = W.staging_rows(raw_df(spark, lines), RULES)
    columns = [*W.S.FACT_NATURAL_KEY, *W.FACT_VALUES, "production_date"]
    marked = sorted(map(tuple, rows.where(W.GIVES_FACT).select(*columns).collect()))
    assert marked == sorted(map(tuple, W.one_row_per_fact_key(rows).select(*columns).collect()))
    assert len(marked) == 3 and rows.count() == 5  # both rows of shift C are one
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(production_date") == 1
    assert "Exchange hashpartitioning(batch_number" not in rows._jdf.queryExecution().executedPlan().toString()


def test_distinct_values_are_counted_for_collapsed_keys_only(spark):
    key = dict.fromkeys(S.FACT_NATURAL_KEY, "x") | {"date_id": 20240101}
    measures = dict.fromkeys(S.MEASURES, 1)
    rows = [
        key | measures | {"shift": "A", "line_number": "L1"},
        key | measures | {"shift": "A", "line_number": "L2", "units_produced": 2},
        key | measures | {"shift": "B", "line_number": "L1"},
        key | measures | {"shift": "A", "line_number": "L1", "batch_number": "y"},
    ]
    report = grain_collapse_report(spark.createDataFrame(rows))
    assert [(r.batch_number, r.clean_rows, r.shifts, r.versions) for r in report.collect()] == [("x", 3, 2, 2)]
    repeated = report._jdf.queryExecution().optimizedPlan().toString().split("Expand", 1)[1]
    assert "Join" in repeated  # with the keys of several rows, before rows are repeated
