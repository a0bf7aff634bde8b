"""Streaming jobs survive stops and restarts: a run that stops after some files and resumes
from its checkpoint ends with the same tables as one uninterrupted run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart import schemas as S
from starmart.operators.cleanse import clean_rows
from starmart.streaming.ingest import (
    QUARANTINE_SCHEMA,
    StreamingStar,
    fact_stream,
    land_stream,
    quarantine_stream,
    read_delivery_stream,
    read_epochs,
    run,
)
from tests.rows import RULES, raw_df


def deliveries(spark):
    """Three made-up delivery files in arrival order; a later file re-sends a fact key with
    other measures, repeats a line exactly and brings a late line."""
    day = dt.datetime(2024, 3, 6, 8, 0)
    files = [
        [{}, {"batch_number": "B-2", "received_at": day + dt.timedelta(minutes=1)}],
        [{"shift": "B", "waste_kg": "7", "received_at": day + dt.timedelta(days=1)}, {"batch_number": "B-3", "received_at": day + dt.timedelta(days=1)}],
        [{"batch_number": "B-3", "received_at": day + dt.timedelta(days=1)}, {"production_date": "2024-01-01", "batch_number": "B-4", "received_at": day + dt.timedelta(days=2)}],
    ]
    return [raw_df(spark, f) for f in files]


def write_file(df, folder, i):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i}")


def _incoming(spark, root):
    return read_delivery_stream(spark, f"{root}/in/*", max_files_per_trigger=1)


def test_landing_resumes_without_loss_or_repeats(spark, scratch):
    files = deliveries(spark)
    for i, f in enumerate(files[:2]):
        write_file(f, f"{scratch}/in", i)
    run(land_stream(_incoming(spark, scratch), f"{scratch}/raw", f"{scratch}/cp"))
    write_file(files[2], f"{scratch}/in", 2)
    run(land_stream(_incoming(spark, scratch), f"{scratch}/raw", f"{scratch}/cp"))
    run(land_stream(_incoming(spark, scratch), f"{scratch}/raw", f"{scratch}/cp"))
    landed = spark.read.schema(S.RAW_SCHEMA).parquet(f"{scratch}/raw")
    everything = files[0].unionByName(files[1]).unionByName(files[2])
    assert landed.count() == 6
    assert landed.exceptAll(everything).count() == 0 and everything.exceptAll(landed).count() == 0


def _star_after(spark, root, files, stop_after):
    star = StreamingStar(spark, f"{root}/star")
    star.seed()
    for i, f in enumerate(files[:stop_after]):
        write_file(f, f"{root}/in", i)
    run(fact_stream(_incoming(spark, root), star, RULES, f"{root}/cp"))
    for i, f in enumerate(files[stop_after:], start=stop_after):
        write_file(f, f"{root}/in", i)
    run(fact_stream(_incoming(spark, root), star, RULES, f"{root}/cp"))
    return star


def test_fact_stream_restart_gives_same_result(spark, scratch):
    files = deliveries(spark)
    once = _star_after(spark, f"{scratch}/a", files, 3)
    resumed = _star_after(spark, f"{scratch}/b", files, 1)
    a = sorted(map(tuple, once.fact_with_natural_keys().drop("batch_id", "plant_id", "product_id", "date_id").collect()))
    b = sorted(map(tuple, resumed.fact_with_natural_keys().drop("batch_id", "plant_id", "product_id", "date_id").collect()))
    assert a == b
    assert len(a) == 4
    first = [r for r in a if r[0] == "B-20240305-0000001"]
    assert len(first) == 1 and str(first[0][-3]) == "3.500000"
    assert sorted(map(tuple, once.daily_totals().collect())) == sorted(map(tuple, resumed.daily_totals().collect()))
    totals = once.daily_totals().agg(F.sum("batches")).first()[0]
    assert totals == 4


def test_rerunning_an_epoch_replaces_its_output(spark, scratch):
    files = deliveries(spark)
    star = StreamingStar(spark, f"{scratch}/star")
    star.seed()
    rows = clean_rows(files[0], RULES, keep=("received_at",))
    star.load_epoch(rows, 1)
    star.load_epoch(rows, 1)
    assert star.read(S.FACT_TABLE).count() == 2
    assert star.daily_totals().agg(F.sum("batches")).first()[0] == 2


def test_merged_epochs_give_the_same_star(spark, scratch):
    """Twelve micro-batches of one made-up line each, the last of which reports the first batch earlier."""
    star = StreamingStar(spark, f"{scratch}/star")
    star.seed()
    day = dt.datetime(2024, 3, 6)
    for k in range(1, 13):
        line = {"batch_number": f"B-{k % 12 or 1}", "units_produced": str(k), "received_at": day + dt.timedelta(hours=k if k < 12 else 0)}
        star.load_epoch(clean_rows(raw_df(spark, [line]), RULES, keep=("received_at",)), k)
    assert {(r.batch_number, r.units_produced) for r in star.fact_with_natural_keys().collect()} == {("B-1", 12), *((f"B-{k}", k) for k in range(2, 12))}
    assert star.daily_totals().first().units_produced == sum(range(2, 13))
    read = star.rows(S.FACT_TABLE, S.FACT_SCHEMA).inputFiles()
    assert {f.split("/")[-2] for f in read} == {"epoch=0", "10-to-10", "epoch=11", "epoch=12"}


def test_an_overlong_value_stops_the_stream_before_any_table(spark, scratch):
    star = StreamingStar(spark, f"{scratch}/star")
    star.seed()
    write_file(raw_df(spark, [{"batch_number": "B-" + "9" * 90}]), f"{scratch}/in", 0)
    with pytest.raises(Exception, match="over a declared length"):
        run(fact_stream(_incoming(spark, scratch), star, RULES, f"{scratch}/cp"))
    assert [star.last_epoch(t) for t in S.WAREHOUSE_SCHEMAS if t != "clean_staging"] == [0] * 5


def test_quarantine_diverts_late_lines(spark, scratch):
    files = deliveries(spark)
    for i, f in enumerate(files):
        write_file(f, f"{scratch}/in", i)
    run(quarantine_stream(_incoming(spark, scratch), f"{scratch}/q", f"{scratch}/ok", f"{scratch}/cp"))
    late = read_epochs(spark, f"{scratch}/q", QUARANTINE_SCHEMA).collect()
    ok = read_epochs(spark, f"{scratch}/ok", S.RAW_SCHEMA).count()
    assert [r.batch_number for r in late] == ["B-4"] and late[0].parsed_date == dt.date(2024, 1, 1)
    assert ok == 5


def test_earlier_arrival_in_a_later_file_wins(spark, scratch):
    """Made-up lines of one batch: the file read last holds the line that arrived first."""
    day = dt.datetime(2024, 3, 6, 8, 0)
    files = [raw_df(spark, [{"units_produced": str(n), "received_at": day - dt.timedelta(hours=n)}]) for n in (10, 5, 20)]
    star = StreamingStar(spark, f"{scratch}/star")
    star.seed()
    for i, f in enumerate(files):
        write_file(f, f"{scratch}/in", i)
        run(fact_stream(_incoming(spark, scratch), star, RULES, f"{scratch}/cp"))
    assert [r.units_produced for r in star.fact_with_natural_keys().collect()] == [20]
    assert [(r.batches, r.units_produced) for r in star.daily_totals().collect()] == [(1, 20)]


def test_a_job_called_again_with_its_root_takes_new_files_only(spark, small_dir, scratch):
    folder, root = f"{scratch}/delivery", f"{scratch}/root"
    lines = spark.read.parquet(f"{small_dir}/batch_records.parquet").limit(30).coalesce(1)
    lines.write.parquet(f"{folder}/batch_records.parquet")
    for table in ("alias_rules", "plant_registry", "product_catalog"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    first = jobs.stream_fact_insert_if_absent(spark, folder, root=root).count()
    landed = [jobs.stream_raw_landing(spark, folder, root=f"{root}/landing").count() for _ in range(2)]
    raw_df(spark, [{}]).coalesce(1).write.mode("append").parquet(f"{folder}/batch_records.parquet")
    assert landed == [30, 30] and jobs.stream_raw_landing(spark, folder, root=f"{root}/landing").count() == 31
    assert jobs.stream_fact_insert_if_absent(spark, folder, root=root).count() == first + 1
