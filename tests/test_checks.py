"""Integrity checks find planted violations, and a warehouse with any of them fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.operators import checks
from starmart.plans import warehouse as W
from starmart.sources.storage import TableStore
from tests.rows import RULES, raw_df


@pytest.fixture()
def loaded(spark, scratch):
    raw = raw_df(spark, [{}, {"batch_number": "B-2", "sku_code": "SKU002"}, {"batch_number": "B-3", "production_date": "2024-03-07"}])
    W.rebuild_warehouse(spark, raw, RULES, scratch)
    store = TableStore(spark, scratch)
    return {name: store.read(name) for name in ("clean_staging",) + W.STAR_TABLES}


def test_clean_warehouse_has_no_violations(loaded):
    assert checks.violations(
        {
            "not_null": checks.check_not_null(loaded),
            "unique": checks.check_unique_keys(loaded),
            "foreign_keys": checks.check_foreign_keys(loaded),
            "lengths": checks.check_varchar_lengths(loaded),
        }
    ) == []


def test_planted_violations_are_found(loaded):
    t = dict(loaded)
    t["product_dim"] = t["product_dim"].unionByName(t["product_dim"].limit(1))
    t["plant_dim"] = t["plant_dim"].withColumn("region", F.lit(None).cast("string"))
    t["batch_dim"] = t["batch_dim"].withColumn("batch_number", F.concat(F.col("batch_number"), F.lit("x" * 80)))
    t[S.FACT_TABLE] = t[S.FACT_TABLE].withColumn("date_id", F.lit(19990101))
    unique = {(r.table_name, r.key_columns): r.duplicate_keys for r in checks.check_unique_keys(t).collect()}
    assert unique[("product_dim", "product_id")] == 1 and unique[("product_dim", "sku_code")] == 1
    nulls = {(r.table_name, r.column_name): r.null_count for r in checks.check_not_null(t).collect()}
    assert nulls[("plant_dim", "region")] == t["plant_dim"].count()
    fks = {r.column_name: r.missing_rows for r in checks.check_foreign_keys(t).collect()}
    assert fks == {"batch_id": 0, "plant_id": 0, "product_id": 0, "date_id": t[S.FACT_TABLE].count()}
    lengths = {(r.table_name, r.column_name): r.too_long for r in checks.check_varchar_lengths(t).collect()}
    assert lengths[("batch_dim", "batch_number")] == t["batch_dim"].count()
    found = checks.violations(
        {
            "not_null": checks.check_not_null(t),
            "unique": checks.check_unique_keys(t),
            "foreign_keys": checks.check_foreign_keys(t),
            "lengths": checks.check_varchar_lengths(t),
        }
    )
    assert {f.split(":")[0] for f in found} == {"not_null", "unique", "foreign_keys", "lengths"}


def test_rebuild_fails_on_overlong_values(spark, scratch):
    raw = raw_df(spark, [{"batch_number": "B-" + "9" * 90}])
    with pytest.raises(W.IntegrityError, match="lengths"):
        W.rebuild_warehouse(spark, raw, RULES, scratch)
