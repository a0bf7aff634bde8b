"""Raw delivery schema validation and CSV export/import fidelity."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.sources.raw import SchemaMismatch, land_raw, read_raw_csv, validate_schema, write_raw_csv
from starmart.sources.storage import TableStore
from tests.rows import raw_df


def test_schema_mismatch_fails_without_writing(spark, scratch):
    store = TableStore(spark, scratch)
    good = raw_df(spark, [{}])
    land_raw(good, store)
    for bad in (good.drop("waste_kg"), good.withColumn("extra", F.lit(1)), good.withColumn("units_produced", F.lit(1))):
        with pytest.raises(SchemaMismatch):
            land_raw(bad, store)
    assert store.read("raw_staging").count() == 1
    validate_schema(good)


def test_csv_round_trip_keeps_dirt(spark, scratch):
    # Made-up values with the kinds of dirt a delivery carries.
    tricky = [
        {"city": "  padded   ", "product_name": 'say "hi", ok', "country": "tab\there"},
        {"city": "", "product_name": None, "region": "line\nbreak", "continent": "Östmark, Südgau"},
        {"city": "  padded   ", "product_name": 'say "hi", ok', "country": "tab\there"},
    ]
    df = raw_df(spark, tricky).select(*S.RAW_COLUMNS)
    write_raw_csv(df, f"{scratch}/csv")
    back = read_raw_csv(spark, f"{scratch}/csv")
    assert back.count() == 3
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_ragged_csv_fails(spark, scratch):
    path = f"{scratch}/ragged.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(S.RAW_COLUMNS) + "\n")
        fh.write(",".join(["x"] * 21) + "\n")
        fh.write(",".join(["x"] * 19) + "\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, path, multi_line=False).collect()
