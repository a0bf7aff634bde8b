"""Integrity checks that return their findings as tables, plus row counts and previews.

Parquet tables cannot enforce keys or NOT NULL, so the constraints a database would enforce on
insert are checked after a load. Each check is one aggregate per table (no collection of data
to the driver); ``violations`` reads the small result tables to decide whether a job fails.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Null count of every required column: one aggregate per table, unpivoted to
    (table_name, column_name, null_count)."""
    if required is None:
        required = {name: S.WAREHOUSE_SCHEMAS[name].fieldNames() for name in tables if name in S.WAREHOUSE_SCHEMAS}
    frames = []
    for name, cols in required.items():
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(
            counts.unpivot([], list(cols), "column_name", "null_count").select(
                F.lit(name).alias("table_name"), "column_name", F.col("null_count").cast(T.LongType())
            )
        )
    return _union(frames)


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that occur in more than one row, with their row counts."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_unique_keys(tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, Sequence[str]]] = S.DECLARED_KEYS) -> DataFrame:
    """For every declared key: how many distinct key values occur more than once."""
    frames = [
        check_unique(tables[name], key).agg(F.count(F.lit(1)).alias("duplicate_keys")).select(
            F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"), "duplicate_keys"
        )
        for name, key in keys
    ]
    return _union(frames)


def check_foreign_keys(tables: Mapping[str, DataFrame], refs=S.FOREIGN_KEYS, fact: str = S.FACT_TABLE) -> DataFrame:
    """For every fact reference: fact rows whose value has no member in the dimension
    (a null counts as missing). Rows are counted per value first, so a value that many rows share
    is one row of the join."""
    frames = []
    for col, dim, dim_col in refs:
        members = tables[dim].select(F.col(dim_col).alias(col))
        missing = tables[fact].groupBy(col).agg(F.count(F.lit(1)).alias("n")).join(members, col, "left_anti")
        total = F.coalesce(F.sum("n"), F.lit(0)).alias("missing_rows")
        frames.append(missing.agg(total).select(F.lit(col).alias("column_name"), "missing_rows"))
    return _union(frames)


def over_limits(columns: Sequence[str] = S.CLEAN_COLUMNS) -> Column:
    """Whether a cleaned line has a text over its declared maximum length."""
    return reduce(or_, [F.char_length(c) > limit for _, c, limit in S.VARCHAR_LIMITS if c in columns])


def check_varchar_lengths(tables: Mapping[str, DataFrame], limits=S.VARCHAR_LIMITS) -> DataFrame:
    """Longest value and count of values over the declared maximum, per limited column.
    Lengths count Unicode characters."""
    by_table: dict[str, list[tuple[str, int]]] = {}
    for name, col, limit in limits:
        by_table.setdefault(name, []).append((col, limit))
    frames = []
    for name, cols in by_table.items():
        found = []
        for col, limit in cols:
            n = F.char_length(F.col(col))
            counts = (F.max(n).cast("int").alias("max_length"), F.count_if(n > limit).alias("too_long"))
            found.append(F.struct(F.lit(col).alias("column_name"), F.lit(limit).cast("int").alias("limit"), *counts))
        frames.append(tables[name].agg(F.array(*found).alias("found")).select(F.lit(name).alias("table_name"), F.inline("found")))
    return _union(frames)


VIOLATION_COLUMNS = {
    "not_null": "null_count",
    "unique": "duplicate_keys",
    "foreign_keys": "missing_rows",
    "lengths": "too_long",
}


def violations(results: Mapping[str, DataFrame]) -> list[str]:
    """Human-readable list of the failing rows of the check results.

    All results are brought into one (check, subject, count) shape and unioned, so the checks
    run as one job whose independent stages Spark schedules side by side; only failing rows
    (a handful at most) reach the driver."""
    frames = []
    for kind, df in results.items():
        measure = VIOLATION_COLUMNS[kind]
        subject = F.to_json(F.struct(*[F.col(c) for c in df.columns if c != measure]))
        frames.append(df.select(F.lit(kind).alias("check"), subject.alias("subject"), F.col(measure).cast(T.LongType()).alias("n")))
    failing = _union(frames).where(F.col("n") > 0).collect()
    return [f"{r.check}: {r.subject} -> {r.n}" for r in failing]


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count (duplicates and rows with nulls included)."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return _union(frames)


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 3) -> DataFrame:
    """The first ``n`` rows in an explicit order (a top-n, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order_by).limit(n)
