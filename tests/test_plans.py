"""Plan shape: no Python UDFs, pruned and pushed-down scans, aggregation instead of a window in the
grain deduplication, and no single-partition window over fact-sized data."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.reports import Star, plant_quality_control_limits
from starmart.plans.warehouse import on_days_of


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleansing_stays_in_the_jvm(spark, small_dir):
    plan = plan_of(jobs.clean_staging(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "partial_min" in plan


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_reports_read_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.plant_monthly_quality(spark, small_dir))
    fact_scans = [r for r in read_schemas(plan) if "quality_test_score" in r]
    assert fact_scans, plan
    for schema in fact_scans:
        assert "carbon_emissions_kg_co2e" not in schema and "waste_kg" not in schema and "water_liters" not in schema


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(jobs.top_batches_emissions_per_unit(spark, small_dir))
    assert "PushedFilters: [IsNotNull(units_produced), GreaterThan(units_produced,0)" in plan


def test_no_unpartitioned_window_on_fact(spark, small_dir):
    for job in (jobs.energy_per_unit_percent_rank, jobs.top_batches_emissions_per_unit, jobs.cumulative_yearly_emissions):
        plan = plan_of(job(spark, small_dir))
        assert "SinglePartition" not in plan


def test_present_facts_are_read_for_the_delivered_days_only(spark, scratch):
    fact = spark.range(20240101, 20240131).select(F.col("id").cast("int").alias("date_id"))
    fact.write.parquet(f"{scratch}/fact")
    clean = spark.createDataFrame([(20240105,), (20240107,), (20000101,)], "date_id int")
    near = on_days_of(spark.read.parquet(f"{scratch}/fact"), clean)
    assert sorted(r.date_id for r in near.collect()) == [20240105, 20240106, 20240107]
    assert "GreaterThanOrEqual(date_id,20240105)" in near._jdf.queryExecution().toString()


def test_control_limits_flag_a_shifted_month(spark):
    """Hand-computed: scores 90 and 94 in turn have mean 92 and deviation 2, so the mean of four
    batches may be 3 * 2 / sqrt(4) = 3 away from 92. Made-up batches of one plant."""
    scores = {1: [90, 94] * 10, 2: [94, 94, 94, 94], 3: [96, 96, 96, 96]}
    rows = [(1, m, float(q)) for m, qs in scores.items() for q in qs]
    fact = spark.createDataFrame(rows, "plant_id long, date_id int, q double").withColumn("quality_test_score", F.col("q").cast("decimal(10,4)"))
    dates = spark.createDataFrame([(m, 2024, m) for m in scores], "date_id int, year int, month int")
    plants = spark.createDataFrame([(1, "P", "C", "L")], "plant_id long, plant_name string, city string, country string")
    got = {r.month: r for r in plant_quality_control_limits(Star(fact, dates, None, plants, None)).collect()}
    assert got[1].out_of_control is None and got[2].out_of_control is False and got[3].out_of_control is True
    assert abs(got[2].lower_limit - 89) < 1e-9 and abs(got[2].upper_limit - 95) < 1e-9
