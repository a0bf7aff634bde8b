"""Delivered batch lines: reading with the declared schema, landing, and CSV import/export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart import schemas as S


class SchemaMismatch(ValueError):
    """A delivery whose columns or types differ from the declared raw schema."""


def validate_schema(df: DataFrame, expected: T.StructType = S.RAW_SCHEMA) -> None:
    """Raises ``SchemaMismatch`` unless ``df`` has exactly the expected column names and types."""
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in expected.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    mistyped = sorted(c for c in set(want) & set(have) if have[c] != want[c])
    if missing or extra or mistyped or len(df.columns) != len(set(df.columns)):
        raise SchemaMismatch(
            f"delivery schema differs: missing={missing} extra={extra} "
            f"mistyped={[(c, have[c].simpleString(), want[c].simpleString()) for c in mistyped]}"
        )


def read_batch_records(spark: SparkSession, path: str, min_partitions: int = 1) -> DataFrame:
    """Reads delivered batch lines (Parquet), checks the declared schema and returns the
    columns in declared order. A mismatching delivery fails before anything is written.

    A delivery in one large row group is read by one task. With ``min_partitions`` a scan of at most half
    as many is dealt out over that number, which pays because cleansing is CPU-bound."""
    df = spark.read.parquet(path)
    validate_schema(df)
    df = df.select(*S.RAW_SCHEMA.fieldNames())
    return df.repartition(min_partitions) if df.rdd.getNumPartitions() * 2 <= min_partitions else df


def land_raw(df: DataFrame, store, table: str = "raw_staging") -> DataFrame:
    """Validates a delivery and replaces the raw staging table with it, values unchanged.
    Returns the landed table read back."""
    validate_schema(df)
    store.write(table, df.select(*S.RAW_SCHEMA.fieldNames()))
    return store.read(table)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_raw_csv(df: DataFrame, path: str, columns: tuple[str, ...] = S.RAW_COLUMNS) -> None:
    """Writes headed CSV files with dirt intact: spaces around values survive, and values with
    delimiters, quotes or line breaks are quoted (quotes doubled)."""
    (
        df.select(*columns)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS, quoteAll="false", emptyValue='""', nullValue="")
        .csv(path)
    )


def read_raw_csv(spark: SparkSession, path: str, columns: tuple[str, ...] = S.RAW_COLUMNS, multi_line: bool = True) -> DataFrame:
    """Reads headed CSV files with every column as text; a row with the wrong number of
    fields fails the load. ``multi_line`` allows quoted line breaks (files become unsplittable,
    so keep files moderately sized when it is on)."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, mode="FAILFAST", columnPruning="false", multiLine=str(multi_line).lower(), emptyValue="", nullValue=None)
        .csv(path)
    )
