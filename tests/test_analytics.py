"""Jobs without an exact SQL statement, checked against brute force and their stated bounds,
and laws of the noise injectors."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart import schemas as S
from starmart.operators.components import connected_components
from starmart.plans import warehouse as W
from tests.compare import duck


def brute_components(members):
    parent = {m: m for m in members}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by = defaultdict(list)
    for m in members:
        by[("name", m[0])].append(m)
        by[("loc", m[1], m[2])].append(m)
    for group in by.values():
        for other in group[1:]:
            parent[find(other)] = find(group[0])
    comps = defaultdict(list)
    for m in members:
        comps[find(m)].append(m)
    out = {}
    for ms in comps.values():
        label = min(m[0] for m in ms)
        for m in ms:
            out[m] = (label, len(ms))
    return out


def test_components_match_union_find(spark):
    # Made-up members: a chain linked alternately by name and by location, plus loners.
    members = [("P1", "A", "X"), ("P1", "B", "X"), ("P2", "B", "X"), ("P2", "C", "Y"), ("P0", "C", "Y"), ("P9", "Z", "Z"), ("P8", "Q", "Q"), ("P8", "R", "R")]
    df = spark.createDataFrame(members, "plant_name string, city string, country string")
    got = {(r.plant_name, r.city, r.country): (r.component, r.component_size) for r in connected_components(df, S.PLANT_KEY, [("plant_name",), ("city", "country")], "plant_name").collect()}
    assert got == brute_components(members)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_plant_member_components_on_warehouse(spark, folder):
    from tests.conftest import data_root

    source = f"{data_root()}/{folder}"
    rows = jobs.plant_member_components(spark, source).collect()
    members = [tuple(m) for m in jobs.warehouse(spark, source).read("plant_dim").select(*S.PLANT_KEY).collect()]
    want = brute_components(members)
    assert {(r.plant_name, r.city, r.country): (r.component, r.component_size) for r in rows} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_reports_respect_their_bounds(spark, folder):
    from tests.conftest import data_root

    source = f"{data_root()}/{folder}"
    store = jobs.warehouse(spark, source)
    star_fact = store.read(S.FACT_TABLE).join(store.read("product_dim"), "product_id")
    scores = defaultdict(list)
    for r in star_fact.select("sku_code", "quality_test_score").collect():
        scores[r.sku_code].append(float(r.quality_test_score))
    for r in jobs.quality_score_quantiles_approx(spark, source).collect():
        values = sorted(scores[r.sku_code])
        assert r.rows == len(values)
        for q, got in ((0.5, r.median), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1e-9
    fact = store.read(S.FACT_TABLE).join(store.read("date_dim"), "date_id").join(store.read("plant_dim"), "plant_id")
    exact = {
        (r.plant_name, r.city, r.country, r.year, r.month): (r.n, r.rows)
        for r in fact.groupBy(*S.PLANT_KEY, "year", "month").agg(F.count_distinct("batch_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    }
    got = jobs.distinct_batches_approx(spark, source).collect()
    assert len(got) == len(exact)
    for r in got:
        n, rows = exact[(r.plant_name, r.city, r.country, r.year, r.month)]
        assert r.exact_rows == rows
        tol = 0.02 if n <= 1000 else 0.10
        assert abs(r.approx_batches - n) <= tol * n + 1e-9


def test_noise_rates_and_laws(spark, small_dir):
    pad = jobs.inject_padding(spark, small_dir)
    n = pad.count()
    changed = pad.where(~F.col("before").eqNullSafe(F.col("after"))).count()
    p = 0.12
    assert abs(changed / n - p) <= 4 * math.sqrt(p * (1 - p) / n) + 1 / n
    assert pad.where(F.col("before").isNull() & F.col("after").isNotNull()).count() == 0
    blanks = jobs.inject_blanks(spark, small_dir)
    nb = blanks.count()
    changed = blanks.where(~F.col("before").eqNullSafe(F.col("after"))).count()
    assert abs(changed / nb - 0.05) <= 4 * math.sqrt(0.05 * 0.95 / nb) + 1 / nb
    dup = jobs.inject_duplicates(spark, small_dir)
    clean_n = jobs.clean_staging(spark, small_dir).count()
    assert dup.select("row_key").distinct().count() == clean_n
    aliases = jobs.inject_region_aliases(spark, small_dir)
    rules = jobs.alias_rules(spark, small_dir)
    from starmart.rules import canonicalize

    back = aliases.where(F.col("before") != F.col("after")).select("before", F.col("after").alias("region"))
    back = canonicalize(back, ("region",), rules).withColumnRenamed("region", "back")
    assert back.where(F.col("before") != F.col("back")).count() == 0


def test_dirty_rows_clean_back_to_their_grain(spark, small_dir):
    clean = jobs.clean_staging(spark, small_dir)
    rules = jobs.alias_rules(spark, small_dir)
    dirty = jobs.make_dirty_batches(spark, small_dir).withColumn("source_file", F.lit("f")).withColumn(
        "received_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    )
    recleaned = W.clean_batches(dirty, rules)
    key = list(S.GRAIN)
    # Case noise may change a batch number (kept case-sensitive), so compare upper-cased keys.
    up = lambda df: df.select(*[F.upper(F.col(c)).alias(c) if c == "batch_number" else F.col(c) for c in key]).distinct()
    assert up(recleaned).exceptAll(up(clean)).count() == 0
    assert up(clean).exceptAll(up(recleaned)).count() == 0


def test_row_counts_report_counts_everything(spark, odd_dir):
    got = {r.table_name: r.row_count for r in jobs.row_counts_report(spark, odd_dir).collect()}
    con = duck(odd_dir)
    for t, n in got.items():
        assert n == con.execute(f"SELECT count(*) FROM {t}").fetchall()[0][0]
