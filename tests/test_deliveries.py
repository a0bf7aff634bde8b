"""Files refused whole, loads side by side, withdrawn files, table versions and look-ups that read little."""

from __future__ import annotations

import datetime as dt
import threading
import time

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart import schemas as S
from starmart.operators.cleanse import clean_rows
from starmart.plans import corrections as K
from starmart.plans import warehouse as W
from starmart.plans.deliveries import arrived_fact, load_files, load_part, load_side_by_side
from starmart.plans.deliveries_sql import CONCURRENT_SITE_LOADS_SQL
from starmart.sources.storage import TableStore
from tests.compare import diff, duck
from tests.rows import RULES, raw_df


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 3, day)


def counts(store):
    return {t: store.read(t).count() for t in W.STAR_TABLES}


def test_a_bad_value_refuses_its_whole_file(spark, scratch):
    """Made-up files: one is fine, the others hold an impossible day, a number too large and a long text."""
    lines = [
        {"source_file": "fine", "batch_number": "B-1", "received_at": at(8)},
        {"source_file": "fine", "batch_number": "B-2", "received_at": at(8)},
        {"source_file": "also fine", "batch_number": "B-2", "received_at": at(8)},
        {"source_file": "day", "batch_number": "B-3"},
        {"source_file": "day", "production_date": "2024-02-30"},
        {"source_file": "number", "units_produced": "99999999999"},
        {"source_file": "number", "energy_kwh": "1" * 30},
        {"source_file": "text", "batch_number": "B-" + "9" * 90},
    ]
    store = TableStore(spark, scratch)
    got = {r.source_file: tuple(r)[1:] for r in load_files(store, raw_df(spark, lines), RULES).collect()}
    assert got == {
        "fine": (2, 0, True, 1),
        "also fine": (1, 0, True, 1),
        "day": (2, 1, False, 0),
        "number": (2, 2, False, 0),
        "text": (1, 1, False, 0),
    }
    before = counts(store)
    assert before["batch_dim"] == before[S.FACT_TABLE] == 2
    load_files(store, raw_df(spark, lines), RULES).collect()
    assert counts(store) == before


def test_a_bad_delivery_changes_no_table(spark, scratch):
    store = TableStore(spark, scratch)
    W.seed_dimensions(store, None, None)
    clean = W.clean_batches(raw_df(spark, [{"sku_code": "S-1"}, {"batch_number": "B-" + "9" * 90}]), RULES)
    with pytest.raises(Exception, match="batch_dim.batch_number: over 80 characters"):
        W.load_delivery(store, clean)
    assert set(counts(store).values()) == {0}


def test_appends_take_the_declared_types(spark, scratch):
    store = TableStore(spark, scratch)
    W.seed_dimensions(store, None, None)
    member = spark.createDataFrame([("7", "P", "C", "L", "R", "K")], "plant_id string, plant_name string, city string, country string, region string, continent string")
    store.append("plant_dim", member)
    with pytest.raises(Exception):
        store.append("plant_dim", member.withColumn("plant_id", F.lit("seven")))
    with pytest.raises(Exception):
        store.append("plant_dim", member.withColumn("city", F.lit(None)))
    assert [tuple(r) for r in store.read("plant_dim").collect()] == [(7, "P", "C", "L", "R", "K")]


def test_tables_change_together_or_not_at_all(spark, scratch):
    store = TableStore(spark, scratch)
    store.switch({name: store.stage(name, spark.range(1)) for name in ("a", "b")})
    new = {"a": store.stage("a", spark.range(2))}  # a job that stops here has changed nothing
    assert [store.read(t).count() for t in ("a", "b")] == [1, 1]
    new["b"] = store.stage("b", spark.range(2))
    store.switch(new)
    assert [store.read(t).count() for t in ("a", "b")] == [2, 2]
    assert store.remove_replaced(after_seconds=3600) == []
    assert len(store.remove_replaced(after_seconds=0)) == 2
    assert [store.read(t).count() for t in ("a", "b")] == [2, 2]


def test_one_load_at_a_time_gives_out_ids(spark, scratch):
    store, inside, most = TableStore(spark, scratch), [], []

    def load():
        with store.exclusive("load"):
            inside.append(1)
            most.append(len(inside))
            time.sleep(0.05)
            inside.pop()

    threads = [threading.Thread(target=load) for _ in range(5)]
    [t.start() for t in threads]
    [t.join() for t in threads]
    assert most == [1] * 5
    store._create("_locks/load", "")  # as a lost application leaves it
    with pytest.raises(TimeoutError, match="_locks/load"), store.exclusive("load", wait_seconds=0):
        pass


def test_loads_side_by_side(spark, small_dir, scratch):
    """The division of the files changes nothing but ids, and repeating one load changes nothing."""
    store = TableStore(spark, scratch)
    W.seed_dimensions(store, jobs.product_catalog(spark, small_dir), jobs.plant_registry(spark, small_dir))
    lines, part = jobs.batch_records(spark, small_dir), F.pmod(F.xxhash64("source_file"), F.lit(5))
    rules = jobs.alias_rules(spark, small_dir)
    got = load_side_by_side(store, {f"site{k}": lines.where(part == k) for k in range(5)}, rules)
    ids = ["batch_id", "plant_id", "product_id"]
    expected = duck(small_dir).execute(CONCURRENT_SITE_LOADS_SQL).fetchall()
    assert not diff(got.drop(*ids).collect(), expected)
    for name, (key, _, id_col) in W.DIMENSION_SPECS.items():
        members = store.read(name)
        assert members.count() == members.select(*key).distinct().count() == members.select(id_col).distinct().count()
    before = sorted(map(tuple, got.collect()))
    load_part(store, "site0", lines.where(part == 0), rules)
    assert sorted(map(tuple, arrived_fact(store).collect())) == before


def test_withdrawn_files_leave_no_trace(spark, scratch):
    """Made-up reports: B-1 was corrected by the wrong file, B-2 is only in that file, B-3 is not in it."""
    lines = [
        {"batch_number": "B-1", "units_produced": "10", "source_file": "right", "received_at": at(6)},
        {"batch_number": "B-1", "units_produced": "99", "source_file": "wrong", "received_at": at(9)},
        {"batch_number": "B-2", "production_date": "2024-04-01", "source_file": "wrong", "received_at": at(9)},
        {"batch_number": "B-3", "units_produced": "30", "source_file": "right", "received_at": at(6)},
    ]
    store = TableStore(spark, scratch)
    rows = clean_rows(raw_df(spark, lines), RULES, keep=("received_at", "source_file"))
    fact = lambda: sorted((r.batch_number, r.units_produced, r.reports, r.corrected) for r in K.current_fact(store).collect())
    K.apply_corrections(store, rows)
    everything = fact()
    for _ in range(2):
        K.withdraw(store, rows, F.col("source_file") == "wrong")
        assert fact() == [("B-1", 10, 1, False), ("B-3", 30, 1, False)]
    K.apply_corrections(store, rows.where("source_file = 'wrong'"))
    assert fact() == everything


def test_lookups_read_a_part_of_the_fact(spark, scratch):
    """600 made-up products and 20 plants over two years."""
    days = F.date_format(F.date_add(F.lit("2023-01-01").cast("date"), (F.col("id") % 730).cast("int")), "yyyyMMdd").cast("int")
    named = lambda prefix, n: F.concat(F.lit(prefix), F.pmod(F.xxhash64("id", F.lit(prefix)), F.lit(n)).cast("string"))
    fact = spark.range(60_000).select(
        F.concat(F.lit("B-"), F.xxhash64("id").cast("string")).alias("batch_number"), named("P", 20).alias("plant_name"),
        F.lit("C").alias("city"), F.lit("L").alias("country"), named("S", 600).alias("sku_code"), days.alias("date_id"), *[F.lit(1).alias(m) for m in S.MEASURES],
    )
    stored = K.store_for_lookups(TableStore(spark, scratch), fact)
    batch = stored.first().batch_number
    for search, share in {"sku_code = 'S7'": 0.4, "plant_name = 'P3'": 0.5, "date_id between 20240301 and 20240331": 0.4, f"batch_number = '{batch}'": 0.2}.items():
        found = stored.where(search)
        assert len(found.collect()) == fact.where(search).count() > 0
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        read = scan.metrics().apply("numOutputRows").value()
        assert read <= share * 60_000, (search, read)


def test_replaced_sources_reach_the_next_job(spark, small_dir, scratch):
    """Both tables are replaced under their old names."""
    folder = f"{scratch}/delivery"
    for table in ("alias_rules", "batch_records"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    first = jobs.build_batch_dim(spark, folder).count()
    spark.read.parquet(f"{small_dir}/batch_records.parquet").limit(100).write.mode("overwrite").parquet(f"{folder}/batch_records.parquet")
    assert jobs.build_batch_dim(spark, folder).count() <= 100 < first
    root = jobs.warehouse_root(spark, folder)
    spark.read.parquet(f"{small_dir}/alias_rules.parquet").limit(3).write.mode("overwrite").parquet(f"{folder}/alias_rules.parquet")
    assert jobs.warehouse_root(spark, folder) != root
