"""Surrogate keys, deduplication and conflict-ignoring inserts."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.keys import assign_surrogate_keys, dedupe_at_grain, insert_if_absent, pick_one_per_key, stored_key_join
from starmart.operators.quantiles import exact_group_median


def test_surrogate_keys_equal_global_numbering_for_any_partitioning(spark):
    keys = spark.range(0, 5000).select(F.format_string("k-%05d", (F.col("id") * 7919) % 5000).alias("k"))
    expected = {r.k: r.n for r in keys.select("k", F.row_number().over(Window.orderBy("k")).alias("n")).collect()}
    for parts in (1, 3, 17):
        got = assign_surrogate_keys(keys.repartition(parts), ("k",), "id", 1).collect()
        assert {r.k: r.id for r in got} == expected


def test_surrogate_keys_start_above_existing(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    got = assign_surrogate_keys(df, ("k",), "id", 101).collect()
    assert sorted((r.k, r.id) for r in got) == [("a", 101), ("b", 102), ("c", 103)]
    assert assign_surrogate_keys(df.limit(0), ("k",), "id", 1).count() == 0


def test_dedupe_keeps_smallest_row(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 9), (1, "a", 3), (2, "z", 0)], "k int, v string, w int")
    assert sorted(map(tuple, dedupe_at_grain(df, ["k"]).collect())) == [(1, "a", 3), (2, "z", 0)]
    assert sorted(map(tuple, pick_one_per_key(df, ["k"], ["v", "w"]).collect())) == [(1, "a", 3), (2, "z", 0)]


def test_insert_if_absent_ignores_conflicts(spark):
    existing = spark.createDataFrame([(1, "old")], "k int, v string")
    incoming = spark.createDataFrame([(1, "new"), (2, "b"), (2, "a")], "k int, v string")
    assert sorted(map(tuple, insert_if_absent(existing, incoming, ["k"]).collect())) == [(2, "a")]


def test_exact_group_median_matches_brute_force(spark):
    import statistics

    rows = [(g, float((i * 37) % 101) / 7) for g in ("a", "b", "c") for i in range({"a": 1, "b": 10, "c": 1001}[g])]
    rows += [("hot", 5.0)] * 500 + [("hot", 6.0)] * 499
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    want = {g: statistics.median([v for gg, v in rows if gg == g]) for g in {r[0] for r in rows}}
    got = {r.g: r.m for r in exact_group_median(df, ["g"], "v", "m").collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert abs(got[g] - want[g]) < 1e-12, g


def test_medians_are_found_without_moving_the_numbered_rows_again(spark):
    df = spark.range(900).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("v"))
    medians = exact_group_median(df, ["g"], "v", "m")
    assert sorted(map(tuple, medians.collect())) == [(0, 448.5), (1, 449.5), (2, 450.5)]
    assert "SortMergeJoin" not in medians._jdf.queryExecution().executedPlan().toString()


def test_few_stored_keys_go_to_the_rows(spark):
    rows = spark.createDataFrame([(k % 4, k) for k in range(40)], "k int, v int")
    keys = spark.createDataFrame([(0, "a"), (1, "b")], "k int, name string")
    want = sorted((k % 4, k, "ab"[k % 4]) for k in range(40) if k % 4 < 2)
    few = stored_key_join(rows, keys, ["k"], by=F.col("v"))
    assert sorted((r.k, r.v, r["name"]) for r in few.collect()) == want
    assert "hashpartitioning" not in few._jdf.queryExecution().executedPlan().toString()
    many = stored_key_join(rows, keys, ["k"], by=F.col("v"), few=1)
    assert sorted((r.k, r.v, r["name"]) for r in many.collect()) == want


def test_rows_with_few_copies_are_sorted_once(spark):
    """Sorting what a task has read, only to find hardly a copy, spills to disk when tasks are large."""
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, "z")], "k int, v string")
    picked = pick_one_per_key(df, ["k"], ["v"], few_copies=True)
    assert sorted(map(tuple, picked.collect())) == [(1, "a"), (2, "z")]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("Exchange") == 1 and "Sort [" not in final[final.index("Exchange") :]
