"""Failed writes keep old tables, new files reach reports, and deliveries load from CSV and part files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.noise import calendar_grid, mint_batch_numbers
from starmart.sources.raw import read_raw_csv
from starmart.sources.storage import TableStore


def test_failed_replacement_keeps_the_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.range(5))
    with pytest.raises(Exception):
        store.write("t", spark.range(9).select(F.expr("if(id > 3, raise_error('made up'), id)").cast("long").alias("id")))
    assert store.read("t").count() == 5
    store.write("t", store.read("t").where("id > 2"))
    assert sorted(r.id for r in store.read("t").collect()) == [3, 4]


def test_tables_are_readable_by_name(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("numbers", spark.range(3))
    store.register("warehouse_names_test", ("numbers",))
    assert spark.table("warehouse_names_test.numbers").count() == 3
    spark.sql("DROP DATABASE warehouse_names_test CASCADE")


def test_grid_numbers_count_up_without_one_task(spark):
    plants = spark.createDataFrame([(2,), (5,)], "plant_id long")
    products = spark.createDataFrame([(1,), (3,), (4,)], "product_id long")
    minted = mint_batch_numbers(calendar_grid(plants, products, dt.date(2024, 1, 1), dt.date(2024, 1, 2)))
    rows = minted.orderBy("production_date", "plant_id", "product_id", "shift").collect()
    assert [int(r.batch_number[-7:]) for r in rows] == list(range(1, 2 * 2 * 3 * 3 + 1))
    assert "SinglePartition" not in minted._jdf.queryExecution().toString()


def _copy(spark, small_dir: str, folder: str, parts: int) -> None:
    for table in ("alias_rules", "plant_registry", "product_catalog"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    spark.read.parquet(f"{small_dir}/batch_records.parquet").repartition(parts).write.parquet(f"{folder}/batch_records.parquet")


def test_part_files_land_and_new_files_reach_reports(spark, small_dir, scratch):
    folder = f"{scratch}/delivery"
    _copy(spark, small_dir, folder, 3)
    expected = spark.read.parquet(f"{small_dir}/batch_records.parquet").count()
    assert jobs.stream_raw_landing(spark, folder).count() == expected
    before = jobs.warehouse_root(spark, folder)
    spark.read.parquet(f"{small_dir}/batch_records.parquet").limit(1).write.mode("append").parquet(f"{folder}/batch_records.parquet")
    assert jobs.warehouse_root(spark, folder) != before


def test_csv_delivery_gives_the_same_fact_keys(spark, small_dir):
    key = ["batch_number", "plant_name", "city", "country", "sku_code", "date_id"]
    loaded = jobs.load_csv_into_warehouse(spark, small_dir).select(key).collect()
    assert sorted(loaded) == sorted(jobs.load_quality_fact(spark, small_dir).select(key).collect())


def test_ragged_line_fails_a_count(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/made_up.csv", "w") as f:
        f.write("a,b\n1,2\n3\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, f"{scratch}/csv", columns=("a", "b"), multi_line=False).count()
