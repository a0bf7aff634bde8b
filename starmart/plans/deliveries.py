"""Loads of many export files: refused file by file, or run side by side.

Both write into one warehouse. A file with a bad value is refused whole, as a database refuses an
insert, while the others load. Loads that run at the same time share the dimensions, where they take
turns for the short step that gives out ids, and each writes a part of its own in the fact table.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.functions.parse import breaks_parsing
from starmart.operators.checks import over_limits
from starmart.operators.cleanse import clean_rows
from starmart.plans import warehouse as W
from starmart.rules import AliasRules
from starmart.sources.storage import TableStore, constrained, path_exists, written_once

KEY = list(S.FACT_NATURAL_KEY)
PARSED = {"production_date": T.DateType(), **{c: T.IntegerType() for c in S.COUNT_COLUMNS}, **S.DECIMAL_TYPES}


def load_files(store: TableStore, lines: DataFrame, rules: AliasRules) -> DataFrame:
    """Loads delivered ``lines`` file by file (``source_file``) into the star in ``store``, which is created if
    there is none. A file is refused if one of its lines has a value that cannot be stored: an
    impossible date, a number beyond its type, or a text over its declared length.

    Returns one row per file: ``lines``, ``bad_lines``, whether it was ``loaded``, and ``new_facts``, the fact
    keys whose earliest line it has (of files that arrived together, the first by name)."""
    unreadable = reduce(or_, [breaks_parsing(c, t) for c, t in PARSED.items()])
    judged = lines.withColumn("unreadable", unreadable)
    clean = clean_rows(judged.where(~F.col("unreadable")), rules, keep=("source_file", "received_at"))
    clean = written_once(clean.withColumn("too_long", over_limits()), "cleaned-lines")

    bad = judged.where("unreadable").select("source_file").unionAll(clean.where("too_long").select("source_file"))
    bad = written_once(bad.groupBy("source_file").agg(F.count(F.lit(1)).alias("bad_lines")), "refused-files")
    accepted = clean.join(bad, "source_file", "left_anti")
    if not path_exists(store.spark, store.path(S.FACT_TABLE)):
        W.seed_dimensions(store, None, None)
    W.load_delivery(store, accepted.select(*S.CLEAN_COLUMNS), return_rows=False)

    first = accepted.groupBy(*KEY).agg(F.min(F.struct("received_at", "source_file")).alias("first"))
    owned = first.groupBy(F.col("first.source_file").alias("source_file")).agg(F.count(F.lit(1)).alias("new_facts"))
    files = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    report = files.join(bad, "source_file", "left").join(owned, "source_file", "left").fillna(0)
    return report.select("source_file", "lines", "bad_lines", (F.col("bad_lines") == 0).alias("loaded"), "new_facts")


ARRIVED = "arrived_facts"


def load_side_by_side(store: TableStore, deliveries: Mapping[str, DataFrame], rules: AliasRules) -> DataFrame:
    """Runs one load for each of ``deliveries`` at the same time, into the star that ``store`` has been seeded
    with, and returns the fact that all loads so far give, with natural keys and ids."""
    with ThreadPoolExecutor(len(deliveries)) as pool:
        for load in [pool.submit(load_part, store, name, lines, rules) for name, lines in deliveries.items()]:
            load.result()
    return arrived_fact(store)


def load_part(store: TableStore, name: str, lines: DataFrame, rules: AliasRules) -> None:
    """One of several loads. Its facts form the part ``name`` of the fact table; running it again replaces
    that part. Of lines with the same key the earliest counts, and of those that arrived together the
    one with the greatest measures: they are kept with the opposite sign, where the smallest wins."""
    negated = [(-F.col(m)).alias(m) for m in S.MEASURES]
    attributes = {name: F.min(F.struct(*spec[1])).alias(name) for name, spec in W.DIMENSION_SPECS.items()}
    clean = clean_rows(lines, rules, keep=("received_at",))
    picked = clean.groupBy(*KEY, "production_date").agg(F.min(F.struct("received_at", *negated)).alias("first"), *attributes.values())
    picked = written_once(picked.select(*KEY, "production_date", "first", *[f"{name}.*" for name in attributes]), f"lines-{name}")
    with store.exclusive("load"):
        for table in W.DIMENSION_TABLES:
            store.append(table, written_once(constrained(W.new_members(picked, store.read(table), table), table), f"new-{table}"))
    picked.select(*KEY, "first").write.mode("overwrite").parquet(f"{store.path(ARRIVED)}/load={name}")


def arrived_fact(store: TableStore) -> DataFrame:
    """One row per fact key over the parts of all loads."""
    parts = store.spark.read.parquet(store.path(ARRIVED))
    facts = parts.groupBy(*KEY).agg(F.min("first").alias("first"))
    measures = [(-F.col(f"first.{m}")).cast(S.FACT_SCHEMA[m].dataType).alias(m) for m in S.MEASURES]
    return W.with_surrogate_ids(facts.select(*KEY, *measures), W.read_dimensions(store))
