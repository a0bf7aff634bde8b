"""Warehouse jobs: clean staging, the four dimensions, the fact, full rebuild and incremental
loads.

Physical plan in brief: cleansing is one narrow projection; deduplication is one shuffle on
the grain (partially aggregated before the shuffle); the small dimensions (date, product,
plant) are joined by broadcast when Spark's size estimate allows it, while the batch dimension
is as large as the fact and always joins by a shuffle (sort-merge, with AQE splitting a hot
batch number such as the shared placeholder of blank numbers).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.functions.parse import FALLBACK_DATE
from starmart.operators import checks
from starmart.operators.cleanse import clean_rows
from starmart.operators.cleanse import KEY_DEFAULTS
from starmart.operators.keys import assign_surrogate_keys, distinct_members, lookup_keys, max_id, pick_one_per_key
from starmart.rules import AliasRules
from starmart.sources.raw import land_raw, read_raw_csv
from starmart.sources.storage import TableStore, constrained, written_once

# Batch numbers known to hold many rows: the placeholder shared by all blank numbers.
HOT_BATCH_NUMBERS = (KEY_DEFAULTS["batch_number"],)
NON_GRAIN = tuple(c for c in S.CLEAN_COLUMNS if c not in S.GRAIN)
FACT_VALUES = ("shift", "line_number") + S.MEASURES
FACT_LAYOUT = ("date_id", "plant_id", "product_id")
# What rows of one production grain and rows of one fact key have in common (a date stands for its key).
SHARED_KEY = ("production_date", "batch_number", "plant_name", "sku_code")
# Column of a stored clean staging table that marks the rows whose values the fact takes.
GIVES_FACT = "gives_fact"


def clean_batches(raw: DataFrame, rules: AliasRules) -> DataFrame:
    """Raw batch lines -> typed, null-free clean staging rows, one per production grain
    (date, batch number, plant, SKU, shift, line). The other columns of a grain key come
    together from one of its rows: the smallest by the clean columns in declared order."""
    rows = clean_rows(raw, rules).repartition(*SHARED_KEY)  # few have copies, so they are dealt out before they are collapsed
    return pick_one_per_key(rows, S.GRAIN, NON_GRAIN).select(*S.CLEAN_COLUMNS)


def staging_rows(raw: DataFrame, rules: AliasRules) -> DataFrame:
    """``clean_batches`` with the column ``GIVES_FACT``: whether a row is the first of its fact key by shift and line,
    which tell the clean rows of a key apart. All rows of a key are in one partition here, so that a load
    need not move them again to find that row."""
    of_key = Window.partitionBy(*SHARED_KEY, "city", "country").orderBy("shift", "line_number")
    return clean_batches(raw, rules).withColumn(GIVES_FACT, F.row_number().over(of_key) == 1)


def read_staging(store: TableStore, name: str = "clean_staging") -> DataFrame:
    """A stored clean staging table, with its column ``GIVES_FACT`` if it was written with one."""
    stored = store.spark.read.parquet(store.path(name))
    return stored.select(*S.CLEAN_COLUMNS, GIVES_FACT) if GIVES_FACT in stored.columns else store.read(name)


def season(month) -> F.Column:
    return (
        F.when(month.isin(12, 1, 2), F.lit("Winter"))
        .when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Autumn"))
    )


def date_members(dates: DataFrame) -> DataFrame:
    """Date dimension rows for a one-column DataFrame of distinct dates ``full_date``.
    Week is the ISO-8601 week while year is the calendar year."""
    d = F.col("full_date")
    return dates.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType()).alias("date_id"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        season(F.month(d)).alias("season"),
    )


def build_date_dim(clean: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Date dimension: one row per observed production date (no gap filling), extended
    insert-if-absent when ``existing`` is given. Returns the whole dimension."""
    return _extend_dimension(clean, existing, "date_dim")


DIMENSION_SPECS = {
    "product_dim": (("sku_code",), ("product_name", "product_line", "category", "packaging_type"), "product_id"),
    "plant_dim": (S.PLANT_KEY, ("region", "continent"), "plant_id"),
    "batch_dim": (("batch_number",), ("shift", "line_number"), "batch_id"),
}


def new_members(clean: DataFrame, existing: DataFrame | None, name: str) -> DataFrame:
    """Members of dimension ``name`` first seen in ``clean``, with fresh ids above the largest
    existing id. Attributes of a new member come together from one of its rows (the smallest
    attribute tuple, so the choice is deterministic)."""
    columns = S.DIMENSION_SCHEMAS[name].fieldNames()
    if name == "date_dim":
        dates = distinct_members(clean, ["production_date"]).withColumnRenamed("production_date", "full_date")
        new = date_members(dates)
        if existing is not None:
            new = new.join(existing.select("date_id"), "date_id", "left_anti")
        return new.select(*columns)
    key, attrs, id_col = DIMENSION_SPECS[name]
    rows = clean if name == "batch_dim" else distinct_members(clean, [*key, *attrs])  # few tuples, found without a sort
    members = pick_one_per_key(rows, list(key), list(attrs))
    if existing is not None:
        members = members.join(existing.select(*key), list(key), "left_anti")
    start = max_id(existing, id_col) + 1
    return assign_surrogate_keys(members, key, id_col, start).select(*columns)


def _extend_dimension(clean: DataFrame, existing: DataFrame | None, name: str) -> DataFrame:
    new = new_members(clean, existing, name)
    if existing is None:
        return new
    return existing.select(*new.columns).unionByName(new)


def build_product_dim(clean: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Product dimension: existing members unchanged (conflicting attributes are ignored), plus
    one member per SKU first seen, with ids above the existing largest id."""
    return _extend_dimension(clean, existing, "product_dim")


def build_plant_dim(clean: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Plant dimension keyed by (plant_name, city, country); region and continent of a new
    member come together from one of its rows. Existing members are never updated."""
    return _extend_dimension(clean, existing, "plant_dim")


def build_batch_dim(clean: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Batch dimension: one member per batch number (case-sensitive), as large as the fact."""
    return _extend_dimension(clean, existing, "batch_dim")


@dataclass
class Dimensions:
    date_dim: DataFrame
    product_dim: DataFrame
    plant_dim: DataFrame
    batch_dim: DataFrame


FALLBACK_DATE_ID = FALLBACK_DATE.year * 10000 + FALLBACK_DATE.month * 100 + FALLBACK_DATE.day


def on_days_of(fact: DataFrame, clean: DataFrame) -> DataFrame:
    """Fact rows of the span of days that ``clean`` covers, and of the fallback date of unreadable
    dates. The bounds are plain comparisons, so a scan of a fact laid out by day skips other files."""
    day = F.col("date_id")
    dated = F.when(day != FALLBACK_DATE_ID, day)
    first, last = clean.agg(F.min(dated), F.max(dated)).first()
    span = F.lit(False) if first is None else day.between(first, last)
    return fact.where((day == FALLBACK_DATE_ID) | span)


def fact_rows(clean: DataFrame, dims: Dimensions, existing_fact: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with natural keys beside the surrogate ids.

    One row per (batch_number, plant_name, city, country, sku_code, date_id); rows differing
    only in shift, line or measures collapse and the measures come from one of them. With
    ``existing_fact``, keys already present are skipped (insert-if-absent). When ``clean``
    carries ``received_at``, the earliest-arriving row of a key wins. ``keep`` names further
    columns of the picked rows to return."""
    values = (["received_at"] if "received_at" in clean.columns else []) + list(FACT_VALUES)
    picked = written_once(pick_one_per_key(clean, list(S.FACT_NATURAL_KEY), values, few_copies=True), "picked-rows")
    return with_surrogate_ids(picked, dims, existing_fact, keep)


def with_surrogate_ids(picked: DataFrame, dims: Dimensions, existing_fact: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``fact_rows`` for rows that are already one per fact key."""
    with_ids = picked.join(dims.product_dim.select("sku_code", "product_id"), "sku_code", "inner").join(
        dims.plant_dim.select(*S.PLANT_KEY, "plant_id"), list(S.PLANT_KEY), "inner"
    )
    with_ids = lookup_keys(with_ids, dims.batch_dim, ["batch_number"], "batch_id", hot=HOT_BATCH_NUMBERS)
    columns = [*S.FACT_NATURAL_KEY, "batch_id", "plant_id", "product_id", *S.MEASURES, *keep]
    out = with_ids.select(*columns)
    if existing_fact is not None:
        present = on_days_of(existing_fact, picked).select(*S.FACT_ID_KEY)
        out = out.join(present, list(S.FACT_ID_KEY), "left_anti").select(*columns)
    return out


def fact_table_columns(rows: DataFrame) -> DataFrame:
    """The stored fact: four ids and seven measures only."""
    return rows.select(*S.FACT_SCHEMA.fieldNames())


def hot_batch_ids(batch_dim: DataFrame) -> list[int]:
    """Ids of the hot batch numbers (at most one row each, the key being unique)."""
    rows = batch_dim.where(F.col("batch_number").isin(list(HOT_BATCH_NUMBERS))).select("batch_id").limit(len(HOT_BATCH_NUMBERS)).collect()
    return [r[0] for r in rows]


def with_batch_numbers(fact: DataFrame, batch_dim: DataFrame) -> DataFrame:
    """Fact rows with their batch numbers; the placeholder batch is joined by broadcast."""
    return lookup_keys(fact, batch_dim, ["batch_id"], "batch_number", hot=hot_batch_ids(batch_dim))


def fact_with_natural_keys(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Stored fact rows shown with their natural keys beside the ids."""
    return (
        with_batch_numbers(fact, dims.batch_dim)
        .join(dims.plant_dim.select("plant_id", *S.PLANT_KEY), "plant_id")
        .join(dims.product_dim.select("product_id", "sku_code"), "product_id")
        .select(*S.FACT_NATURAL_KEY, "batch_id", "plant_id", "product_id", *S.MEASURES)
    )


DIMENSION_TABLES = ("date_dim", "product_dim", "plant_dim", "batch_dim")
STAR_TABLES = DIMENSION_TABLES + (S.FACT_TABLE,)


def read_dimensions(store: TableStore) -> Dimensions:
    return Dimensions(*(store.read(t) for t in DIMENSION_TABLES))


def one_row_per_fact_key(clean: DataFrame) -> DataFrame:
    """Per fact key the row whose values the fact takes, with its production date. Shift and line come first
    in its values, so the smallest pair of a batch over these rows is the smallest over all clean
    rows, and the date and batch dimensions can be built from them."""
    return pick_one_per_key(clean, S.FACT_NATURAL_KEY, (*FACT_VALUES, "production_date"), few_copies=True)


def load_delivery(store: TableStore, clean: DataFrame, fresh: bool = False, return_rows: bool = True) -> DataFrame | None:
    """Loads clean staging rows into the star held by ``store``: new dimension members first
    (appended with fresh ids), then new fact keys; nothing already present is updated. With
    ``fresh`` every table starts empty. Returns the inserted fact rows with natural keys
    (read back from a staged copy) unless ``return_rows`` is false.

    All new rows are written aside first and must meet the declared types and lengths; only then does any
    table change. Loads of one store wait for each other there, so no id is given out twice. Every step
    is insert-if-absent against what is stored, so rerunning the same delivery, or resuming one that
    stopped half-way, adds nothing twice. New fact rows are laid out by day, plant and product, so
    that later loads and reports of some days skip the other files."""
    lines = clean.where(GIVES_FACT) if GIVES_FACT in clean.columns else written_once(one_row_per_fact_key(clean), "delivered-facts")
    fits = (lambda df, name: df) if fresh else constrained  # a fresh star is checked as a whole
    with store.exclusive("load"):
        held = {name: None if fresh else store.read(name) for name in STAR_TABLES}
        source = {"date_dim": lines, "product_dim": clean, "plant_dim": clean, "batch_dim": lines}
        staged = {name: store.stage(name, fits(new_members(source[name], held[name], name), name)) for name in DIMENSION_TABLES}
        new = {name: store.spark.read.parquet(f"{store.root}/{folder}") for name, folder in staged.items()}
        dims = Dimensions(*(new[name] if fresh else held[name].unionByName(new[name]) for name in DIMENSION_TABLES))
        rows = with_surrogate_ids(lines, dims, held[S.FACT_TABLE])
        inserted = written_once(rows if return_rows else fact_table_columns(rows), "inserted-facts")
        by_day = fits(fact_table_columns(inserted), S.FACT_TABLE).repartitionByRange(*FACT_LAYOUT)
        if fresh:
            store.switch(staged | {S.FACT_TABLE: store.stage(S.FACT_TABLE, by_day, sort_by=FACT_LAYOUT)})
        else:
            for name in DIMENSION_TABLES:
                store.append(name, new[name])
            store.append(S.FACT_TABLE, by_day, sort_by=FACT_LAYOUT)
    return inserted if return_rows else None


def seed_dimensions(store: TableStore, product_catalog: DataFrame | None, plant_registry: DataFrame | None) -> None:
    """Starts a star with the given existing product and plant members and empty other tables."""
    given = {"product_dim": product_catalog, "plant_dim": plant_registry}
    schemas = S.DIMENSION_SCHEMAS | {S.FACT_TABLE: S.FACT_SCHEMA}
    empty = {name: store.spark.createDataFrame([], schema) for name, schema in schemas.items()}
    tables = empty | {name: df.select(*schemas[name].fieldNames()) for name, df in given.items() if df is not None}
    store.switch({name: store.stage(name, df) for name, df in tables.items()})


def load_star_from_clean(store: TableStore, clean_table: str = "clean_staging") -> DataFrame:
    """Second entry point: from a written clean staging table, create and load the four
    dimensions (from empty) and then the fact. Returns one row count per written table."""
    clean = read_staging(store, clean_table)
    load_delivery(store, clean, fresh=True, return_rows=False)
    return table_counts(store, STAR_TABLES)


def table_counts(store: TableStore, names: tuple[str, ...]) -> DataFrame:
    """Row count of each stored table, computed in one job and kept as a small table."""
    counts = checks.row_counts({n: store.read(n) for n in names}).collect()
    schema = T.StructType([T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)])
    return store.spark.createDataFrame([(r.table_name, int(r.row_count)) for r in counts], schema)


class IntegrityError(RuntimeError):
    """The warehouse violates a declared constraint."""


def check_warehouse(store: TableStore) -> dict[str, DataFrame]:
    """All four integrity checks over the stored warehouse tables."""
    tables = {name: store.read(name) for name in ("clean_staging",) + STAR_TABLES}
    return {
        "not_null": checks.check_not_null(tables),
        "unique": checks.check_unique_keys(tables),
        "foreign_keys": checks.check_foreign_keys(tables),
        "lengths": checks.check_varchar_lengths(tables),
    }


def assert_integrity(store: TableStore) -> None:
    found = checks.violations(check_warehouse(store))
    if found:
        raise IntegrityError("integrity violations: " + "; ".join(found))


def rebuild_warehouse(spark: SparkSession, batch_records: DataFrame, rules: AliasRules, root: str) -> DataFrame:
    """Rerunnable full refresh of the warehouse under ``root``: land the raw lines, clean them,
    load the dimensions and the fact, check integrity (failing on any violation) and report
    the row count of every table. All tables are built and checked beside the present ones, which
    they then replace all at once."""
    store, fresh = TableStore(spark, root), TableStore(spark, f"{root.rstrip('/')}/_next/{uuid.uuid4().hex[:12]}")
    raw = land_raw(batch_records, fresh)
    fresh.write("clean_staging", staging_rows(raw, rules))
    load_star_from_clean(fresh)
    assert_integrity(fresh)
    names = ("raw_staging", "clean_staging") + STAR_TABLES
    store.switch({name: fresh.path(name)[len(store.root) + 1 :] for name in names})
    return table_counts(store, names)


FLAT_VIEW = "batch_quality_flat"


def publish(store: TableStore, database: str) -> None:
    """Makes the warehouse tables readable by their names in ``database``, and with them the view
    ``batch_quality_flat``: every fact row with the attributes of its date, batch, plant and product.
    The view joins when it is read. After tables were replaced, publishing again points the names to them."""
    store.register(database, STAR_TABLES)
    columns = [f"{t}.{c}" for t in ("date_dim", "batch_dim", "plant_dim", "product_dim") for c in S.DIMENSION_SCHEMAS[t].fieldNames() if not c.endswith("_id")]
    columns += [f"fact.{m}" for m in S.MEASURES]
    joins = " ".join(f"JOIN `{database}`.{dim} ON {dim}.{key} = fact.{fk}" for fk, dim, key in S.FOREIGN_KEYS)
    store.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{FLAT_VIEW} AS SELECT {', '.join(columns)} FROM `{database}`.{S.FACT_TABLE} fact {joins}")


def load_csv_delivery(spark: SparkSession, path: str, rules: AliasRules, root: str) -> DataFrame:
    """Rebuilds the warehouse under ``root`` from headed CSV files and returns its fact with natural
    keys. File names and times stand for the source file and the arrival time. A line with a
    wrong number of fields fails the load and leaves the warehouse as it was."""
    arrived = F.col("_metadata.file_modification_time").cast(T.TimestampNTZType())
    lines = read_raw_csv(spark, path).withColumns({"source_file": F.col("_metadata.file_path"), "received_at": arrived})
    rebuild_warehouse(spark, lines, rules, root)
    store = TableStore(spark, root)
    fact = fact_with_natural_keys(store.read(S.FACT_TABLE), read_dimensions(store))
    return fact.select(*S.FACT_NATURAL_KEY, "batch_id", "plant_id", "product_id", *S.MEASURES)


def incremental_load(
    spark: SparkSession,
    batch_records: DataFrame,
    rules: AliasRules,
    root: str,
    cutoff: str,
    product_catalog: DataFrame | None = None,
    plant_registry: DataFrame | None = None,
) -> DataFrame:
    """Loads deliveries received before ``cutoff`` into a star seeded with the existing product
    and plant members, then the later deliveries on their own (cleaned and deduplicated
    separately) as insert-if-absent. Returns the final fact with natural keys and the number of
    the load (1 or 2) that inserted each row."""
    store = TableStore(spark, root)
    seed_dimensions(store, product_catalog, plant_registry)
    cut = F.lit(cutoff).cast(T.TimestampNTZType())
    first = batch_records.where(F.col("received_at") < cut)
    second = batch_records.where(~(F.col("received_at") < cut) | F.col("received_at").isNull())
    store.write("clean_staging_first", staging_rows(first, rules))
    load_delivery(store, read_staging(store, "clean_staging_first"), return_rows=False)
    first_keys = store.read(S.FACT_TABLE).select(*S.FACT_ID_KEY).withColumn("load", F.lit(1))
    staged = store.path("_first_load_keys")
    first_keys.write.mode("overwrite").parquet(staged)
    store.write("clean_staging_second", staging_rows(second, rules))
    load_delivery(store, read_staging(store, "clean_staging_second"), return_rows=False)
    fact = fact_with_natural_keys(store.read(S.FACT_TABLE), read_dimensions(store))
    tagged = fact.join(spark.read.parquet(staged), list(S.FACT_ID_KEY), "left")
    load = F.coalesce(F.col("load"), F.lit(2)).cast(T.IntegerType()).alias("load")
    return tagged.select(*S.FACT_NATURAL_KEY, "batch_id", "plant_id", "product_id", *S.MEASURES, load)
