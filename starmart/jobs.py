"""Named jobs. Each takes ``(spark, source_dir)``, where ``source_dir`` holds the delivery
tables as Parquet (``batch_records``, ``alias_rules``, ``plant_registry``,
``product_catalog``), and returns a DataFrame.

Jobs that write tables write under the session's shared checkpoint folder
(``spark.checkpoint.dir``). Reports over the star schema reuse the warehouse that
``rebuild_warehouse`` built for the same source folder in the same application, and build it
first when there is none.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.functions.parse import date_key, parse_decimal, parse_integer, parse_iso_date
from starmart.functions.text import code_or_default, key_or_default, label_or_default
from starmart.operators import checks
from starmart.operators import cleanse as C
from starmart.operators.cleanse import CODE_DEFAULTS, KEY_DEFAULTS, LABEL_DEFAULTS
from starmart.operators import noise as N
from starmart.operators.components import connected_components
from starmart.operators.keys import assign_surrogate_keys
from starmart.plans import corrections as K
from starmart.plans import profiling as P
from starmart.plans import reports as R
from starmart.plans import warehouse as W
from starmart.plans.conforming import conformed_fact, recall_scope
from starmart.plans.deliveries import load_files, load_side_by_side
from starmart.plans.history import product_history
from starmart.rules import AliasRules, canonicalize
from starmart.sources.raw import land_raw, read_batch_records, read_raw_csv, write_raw_csv
from starmart.sources.storage import TableStore, listing, new_scratch_path, path_exists, shared_dir, written_once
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

# ---------------------------------------------------------------------------------------------
# Inputs and locations


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def batch_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_batch_records(spark, table_path(source_dir, "batch_records"), min_partitions=spark.sparkContext.defaultParallelism)


def alias_rules(spark: SparkSession, source_dir: str) -> AliasRules:
    return AliasRules.from_df(spark.read.parquet(table_path(source_dir, "alias_rules")))


def product_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "product_catalog"))


def plant_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "plant_registry"))


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """The warehouse folder of this application for one source folder and the files now in it (their names,
    sizes and times), so that a new or replaced delivery gives a new warehouse."""
    tables = [listing(spark, table_path(source_dir, t)) for t in ("batch_records", "alias_rules")]
    tag = hashlib.sha1("\n".join([source_dir.rstrip("/"), *tables]).encode()).hexdigest()[:12]
    app = spark.sparkContext.applicationId.replace("/", "_")
    return f"{shared_dir(spark).rstrip('/')}/starmart-warehouse-{app}-{tag}"


_BUILT: set[str] = set()


def warehouse(spark: SparkSession, source_dir: str) -> TableStore:
    """The star schema of ``source_dir`` as written by ``rebuild_warehouse`` in this application,
    built first if needed."""
    root = warehouse_root(spark, source_dir)
    if root not in _BUILT:
        rebuild_warehouse(spark, source_dir)
    return TableStore(spark, root)


def clean(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned raw rows before deduplication."""
    return C.clean_rows(batch_records(spark, source_dir), alias_rules(spark, source_dir), keep)


def clean_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.clean_batches(batch_records(spark, source_dir), alias_rules(spark, source_dir))


def stored_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean staging as written earlier in this application for the same files, written now if it was not."""
    store = TableStore(spark, warehouse_root(spark, source_dir))
    if not path_exists(spark, store.path("clean_staging")):
        return clean_batch_records(spark, source_dir)
    return store.read("clean_staging")


# ---------------------------------------------------------------------------------------------
# Column cleansing, one row per raw row


def parse_production_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = batch_records(spark, source_dir)
    return raw.select(F.col("production_date").alias("raw"), parse_iso_date("production_date").alias("production_date"))


def add_date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = batch_records(spark, source_dir)
    parsed = raw.select(parse_iso_date("production_date").alias("production_date"))
    return parsed.select("production_date", date_key("production_date").alias("date_id"))


def trim_batch_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = batch_records(spark, source_dir)
    return raw.select(
        F.col("batch_number").alias("raw"),
        key_or_default("batch_number", KEY_DEFAULTS["batch_number"]).alias("batch_number"),
    )


def normalize_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = batch_records(spark, source_dir)
    return raw.select(*[code_or_default(c, d).alias(c) for c, d in CODE_DEFAULTS.items()])


def title_case_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = batch_records(spark, source_dir)
    return raw.select(*[label_or_default(c, d).alias(c) for c, d in LABEL_DEFAULTS.items()])


def _canonicalize_job(column: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        raw = batch_records(spark, source_dir)
        rules = alias_rules(spark, source_dir)
        return canonicalize(raw.select(F.col(column).alias("raw"), column), (column,), rules)

    job.__name__ = f"canonicalize_{column}"
    job.__doc__ = f"Raw {column} beside its canonical value (alias rules, else title case)."
    return job


canonicalize_plant_names = _canonicalize_job("plant_name")
canonicalize_countries = _canonicalize_job("country")
canonicalize_regions = _canonicalize_job("region")
canonicalize_continents = _canonicalize_job("continent")


def parse_unit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = batch_records(spark, source_dir)
    return raw.select(*[parse_integer(c).alias(f"{c}_raw") for c in S.COUNT_COLUMNS])


def parse_decimal_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = batch_records(spark, source_dir)
    return raw.select(*[parse_decimal(c, t).alias(c) for c, t in S.DECIMAL_TYPES.items()])


def repair_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = batch_records(spark, source_dir)
    parsed = raw.select(
        *[parse_integer(c).alias(c) for c in S.COUNT_COLUMNS],
        *[parse_decimal(c, t).alias(c) for c, t in S.DECIMAL_TYPES.items()],
    )
    return C.repair_measures(parsed).select(*S.MEASURES)


# ---------------------------------------------------------------------------------------------
# Warehouse loading


def clean_batch_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the clean staging table (replacing the previous one) and returns it."""
    store = TableStore(spark, warehouse_root(spark, source_dir))
    store.write("clean_staging", clean_staging(spark, source_dir))
    return store.read("clean_staging")


def land_raw_batch_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validates the delivery schema and replaces the raw staging table with it."""
    store = TableStore(spark, warehouse_root(spark, source_dir))
    return land_raw(batch_records(spark, source_dir), store)


#: Jobs that show how a warehouse takes a second delivery split the lines at this time of arrival.
SECOND_DELIVERY = "2024-07-01 00:00:00"


def _dimension_job(spark: SparkSession, source_dir: str, name: str, builder, existing: DataFrame | None) -> DataFrame:
    store = TableStore(spark, new_scratch_path(spark, name))
    store.write(name, builder(stored_staging(spark, source_dir), existing))
    return store.read(name)


def build_date_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension_job(spark, source_dir, "date_dim", W.build_date_dim, None)


def build_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog = product_catalog(spark, source_dir).select(*S.PRODUCT_DIM_SCHEMA.fieldNames())
    return _dimension_job(spark, source_dir, "product_dim", W.build_product_dim, catalog)


def build_plant_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    registry = plant_registry(spark, source_dir).select(*S.PLANT_DIM_SCHEMA.fieldNames())
    return _dimension_job(spark, source_dir, "plant_dim", W.build_plant_dim, registry)


def build_batch_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension_job(spark, source_dir, "batch_dim", W.build_batch_dim, None)


def load_quality_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact loaded after dimensions seeded with the product catalog and plant registry."""
    store = TableStore(spark, new_scratch_path(spark, "fact"))
    W.seed_dimensions(store, product_catalog(spark, source_dir), plant_registry(spark, source_dir))
    store.write("clean_staging", W.staging_rows(batch_records(spark, source_dir), alias_rules(spark, source_dir)))
    return W.load_delivery(store, W.read_staging(store))


def load_star_from_clean_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, new_scratch_path(spark, "star"))
    store.write("clean_staging", W.staging_rows(batch_records(spark, source_dir), alias_rules(spark, source_dir)))
    return W.load_star_from_clean(store)


def rebuild_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    root = warehouse_root(spark, source_dir)
    _BUILT.discard(root)
    counts = W.rebuild_warehouse(spark, batch_records(spark, source_dir), alias_rules(spark, source_dir), root)
    _BUILT.add(root)
    W.publish(TableStore(spark, root), spark.catalog.currentDatabase())
    return counts


def warehouse_flat_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with the attributes of its date, product, plant and batch, read by name. The view
    ``batch_quality_flat`` and the warehouse tables are in the session's current database."""
    database = spark.catalog.currentDatabase()
    W.publish(warehouse(spark, source_dir), database)
    return spark.table(f"{database}.{W.FLAT_VIEW}")


def incremental_delivery_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.incremental_load(
        spark,
        batch_records(spark, source_dir),
        alias_rules(spark, source_dir),
        new_scratch_path(spark, "incremental"),
        cutoff=SECOND_DELIVERY,
        product_catalog=product_catalog(spark, source_dir),
        plant_registry=plant_registry(spark, source_dir),
    )


_CORRECTED: dict[str, str] = {}


def apply_batch_corrections(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The fact with the measures of each batch's latest report. Lines that arrived before July 2024 are
    taken over first; later ones correct them. With a ``root`` from an earlier call the tables
    there are brought up to date instead of new ones."""
    store = TableStore(spark, root or new_scratch_path(spark, "corrections"))
    lines = clean(spark, source_dir, keep=("received_at",))
    later = F.coalesce(F.col("received_at") >= F.lit(SECOND_DELIVERY).cast("timestamp_ntz"), F.lit(False))
    for delivery in (lines.where(~later), lines.where(later)):
        K.apply_corrections(store, delivery)
    _CORRECTED[warehouse_root(spark, source_dir)] = store.root
    return K.current_fact(store)


def _on_corrected_fact(analysis):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return analysis(corrected_fact(spark, source_dir))

    job.__name__ = analysis.__name__
    job.__doc__ = analysis.__doc__
    return job


emissions_change_drivers = _on_corrected_fact(K.emissions_change_drivers)
emissions_gap_estimate = _on_corrected_fact(K.emissions_gap_estimate)
energy_baseline_savings = _on_corrected_fact(K.energy_baseline_savings)


def corrected_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact of ``apply_batch_corrections``, as stored earlier in this application for the same files."""
    root = _CORRECTED.get(warehouse_root(spark, source_dir))
    return K.current_fact(TableStore(spark, root)) if root else apply_batch_corrections(spark, source_dir)


def withdraw_export_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corrected fact after all files with a line received in March 2024 were taken out again."""
    store = TableStore(spark, new_scratch_path(spark, "withdrawal"))
    lines = clean(spark, source_dir, keep=("received_at", "source_file")).select(*K.REPORT[1:], "source_file")
    lines = written_once(lines, "delivered-lines")
    K.apply_corrections(store, lines)
    in_march = F.date_trunc("month", "received_at") == F.lit("2024-03-01").cast("timestamp")
    wrong = lines.where(in_march).select("source_file").distinct().withColumn("wrong", F.lit(True))
    K.withdraw(store, lines.join(wrong, "source_file", "left"), F.col("wrong"))
    return K.current_fact(store)


def emissions_restatement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly plant emissions as first reported, and what late and corrected batches changed since."""
    return K.emissions_restatement(clean(spark, source_dir, keep=("received_at",)))


def forecast_plant_emissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly emissions of each plant expected for the year from July 2024, beside the actual ones."""
    return K.forecast_emissions(clean(spark, source_dir, keep=("received_at",)), _dt.date(2024, 7, 1))


def conform_plants_and_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corrected fact with one plant for each exporting site and known SKUs where a product's name tells them."""
    return conformed_fact(clean(spark, source_dir, keep=("received_at", "source_file")))


def product_recall_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batches to hold back because one of the same plant and product failed its test around the same days."""
    return recall_scope(conform_plants_and_products(spark, source_dir))


def look_up_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four searches as analysts make them, each reading a part of the corrected fact only: for the last
    product of the catalog, the first registered plant, March 2024, and the first batch of that month."""
    store = TableStore(spark, new_scratch_path(spark, "lookups"))
    fact = K.store_for_lookups(store, corrected_fact(spark, source_dir))
    product = product_catalog(spark, source_dir).agg(F.max("sku_code")).first()[0]
    plant = plant_registry(spark, source_dir).select(*S.PLANT_KEY).orderBy("plant_id").first() or [None] * 3
    in_march = F.col("date_id").between(20240301, 20240331)
    batch = fact.where(in_march).agg(F.min("batch_number")).first()[0]
    found = {
        "product": F.col("sku_code") == F.lit(product),
        "plant": reduce(and_, [F.col(c) == F.lit(v) for c, v in zip(S.PLANT_KEY, plant)]),
        "date": in_march,
        "batch": F.col("batch_number") == F.lit(batch),
    }
    return reduce(DataFrame.unionAll, [fact.where(rows).select(F.lit(name).alias("lookup"), "*") for name, rows in found.items()])


def load_files_under_constraints(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Loads every export file that has no bad value into a warehouse, and reports on each file. With the
    ``root`` of an earlier call, the warehouse there is loaded again."""
    store = TableStore(spark, root or new_scratch_path(spark, "files"))
    return load_files(store, batch_records(spark, source_dir), alias_rules(spark, source_dir))


def concurrent_site_loads(spark: SparkSession, source_dir: str, loads: int = 4) -> DataFrame:
    """Loads all export files by several jobs at the same time into one warehouse, which holds the catalog's
    products and the registered plants beforehand, and returns its fact."""
    store = TableStore(spark, new_scratch_path(spark, "side-by-side"))
    W.seed_dimensions(store, product_catalog(spark, source_dir), plant_registry(spark, source_dir))
    lines, number = batch_records(spark, source_dir), F.pmod(F.xxhash64("source_file"), F.lit(loads))
    return load_side_by_side(store, {f"site-{k}": lines.where(number == k) for k in range(loads)}, alias_rules(spark, source_dir))


def assign_batch_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    numbers = trim_batch_numbers(spark, source_dir).select("batch_number").distinct()
    return assign_surrogate_keys(numbers, ("batch_number",), "batch_id", 1).select("batch_number", "batch_id")


# ---------------------------------------------------------------------------------------------
# Integrity checks over the rebuilt warehouse


def _warehouse_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    store = warehouse(spark, source_dir)
    return {name: store.read(name) for name in ("clean_staging",) + W.STAR_TABLES}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_not_null(_warehouse_tables(spark, source_dir))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique_keys(_warehouse_tables(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_foreign_keys(_warehouse_tables(spark, source_dir))


def check_varchar_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_varchar_lengths(_warehouse_tables(spark, source_dir))


# ---------------------------------------------------------------------------------------------
# Raw delivery utilities


def row_counts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ("batch_records", "plant_registry", "product_catalog", "alias_rules")
    return checks.row_counts({n: spark.read.parquet(table_path(source_dir, n)) for n in names})


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = batch_records(spark, source_dir)
    return checks.preview(raw, [F.col("received_at").asc_nulls_first(), F.col("batch_number").asc_nulls_first()], 3)


def load_csv_into_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the delivery as headed CSV files, loads a warehouse from the files alone and returns
    its fact with natural keys."""
    folder = new_scratch_path(spark, "csv-delivery")
    write_raw_csv(batch_records(spark, source_dir), f"{folder}/files")
    return W.load_csv_delivery(spark, f"{folder}/files", alias_rules(spark, source_dir), f"{folder}/warehouse")


def export_raw_batch_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports the business columns as headed CSV and returns the files read back as text."""
    path = new_scratch_path(spark, "csv-export")
    write_raw_csv(batch_records(spark, source_dir), path)
    return read_raw_csv(spark, path)


# ---------------------------------------------------------------------------------------------
# Delivery profiling


def raw_parse_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.raw_parse_failure_report(batch_records(spark, source_dir))


def duplicate_grain_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.duplicate_grain_report(clean(spark, source_dir))


def batch_number_case_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.batch_number_case_collisions(batch_records(spark, source_dir))


def unmatched_alias_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.unmatched_alias_values(batch_records(spark, source_dir), alias_rules(spark, source_dir))


def alias_rule_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.alias_rule_suggestions(batch_records(spark, source_dir), alias_rules(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.late_arrival_report(batch_records(spark, source_dir), alias_rules(spark, source_dir))


def product_attribute_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.product_attribute_drift(stored_staging(spark, source_dir), product_catalog(spark, source_dir))


def product_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_history(batch_records(spark, source_dir), product_catalog(spark, source_dir))


def plant_registry_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.plant_registry_drift(stored_staging(spark, source_dir), plant_registry(spark, source_dir))


def delivery_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.delivery_file_summary(batch_records(spark, source_dir))


def resent_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.resent_line_report(clean(spark, source_dir, keep=("source_file", "received_at")))


def conflicting_batch_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.conflicting_batch_reports(clean(spark, source_dir, keep=("received_at",)))


def grain_collapse_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.grain_collapse_report(stored_staging(spark, source_dir))


# ---------------------------------------------------------------------------------------------
# Reports over the rebuilt star schema


def _star(spark: SparkSession, source_dir: str) -> R.Star:
    return R.Star.from_store(warehouse(spark, source_dir))


def _report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_star(spark, source_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


plant_monthly_quality = _report(R.plant_monthly_quality)
product_sustainability_intensity = _report(R.product_sustainability_intensity)
plant_yearly_emissions_change = _report(R.plant_yearly_emissions_change)
seasonal_resource_use = _report(R.seasonal_resource_use)
shift_line_reject_comparison = _report(R.shift_line_reject_comparison)
top_batches_emissions_per_unit = _report(R.top_batches_emissions_per_unit)
plant_waste_ranking = _report(R.plant_waste_ranking)
plant_scorecard_yearly = _report(R.plant_scorecard_yearly)
geography_rollup = _report(R.geography_rollup)
category_packaging_cube = _report(R.category_packaging_cube)
cumulative_yearly_emissions = _report(R.cumulative_yearly_emissions)
rolling_30day_reject_rate = _report(R.rolling_30day_reject_rate)
plant_production_gaps = _report(R.plant_production_gaps)
quality_band_histogram = _report(R.quality_band_histogram)
reject_rate_regression = _report(R.reject_rate_regression)
quality_score_quantiles_approx = _report(R.quality_score_quantiles_approx)
distinct_batches_approx = _report(R.distinct_batches_approx)
energy_per_unit_percent_rank = _report(R.energy_per_unit_percent_rank)
emissions_mad_outliers = _report(R.emissions_mad_outliers)
stratified_batch_sample = _report(R.stratified_batch_sample)
plant_quality_control_limits = _report(R.plant_quality_control_limits)


def plant_member_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plant members that probably are one site: linked by equal name or equal location."""
    plants = warehouse(spark, source_dir).read("plant_dim").select(*S.PLANT_KEY)
    comps = connected_components(plants, S.PLANT_KEY, [("plant_name",), ("city", "country")], "plant_name")
    return comps.select(*S.PLANT_KEY, "component", F.col("component_size").cast(T.LongType()))


# ---------------------------------------------------------------------------------------------
# Reproducible dirt for testing cleansing


def _noise_input(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.add_row_key(stored_staging(spark, source_dir))


def _long_effect(base: DataFrame, cols: tuple[str, ...], inject, as_type=None) -> DataFrame:
    """Applies ``inject`` to ``cols`` and returns (row_key, column_name, before, after)."""
    kept = base.select("row_key", *[F.col(c).alias(f"_b_{c}") for c in cols], *cols)
    after = inject(kept)
    if as_type is not None:
        after = after.withColumns({c: F.col(c).cast(as_type) for c in cols}).withColumns(
            {f"_b_{c}": F.col(f"_b_{c}").cast(as_type) for c in cols}
        )
    return N.before_after(after, cols)


def inject_padding(spark: SparkSession, source_dir: str) -> DataFrame:
    return _long_effect(_noise_input(spark, source_dir), S.TEXT_COLUMNS, lambda d: N.inject_padding(d, S.TEXT_COLUMNS))


def inject_case_noise(spark: SparkSession, source_dir: str) -> DataFrame:
    return _long_effect(_noise_input(spark, source_dir), S.TEXT_COLUMNS, lambda d: N.inject_case_noise(d, S.TEXT_COLUMNS))


BLANK_CHECK_RATE = 0.05


def inject_blanks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blanks at 5% (the injector's default rate of 0 leaves every value unchanged)."""
    base = N.as_text(_noise_input(spark, source_dir), S.RAW_COLUMNS)
    return _long_effect(base, S.RAW_COLUMNS, lambda d: N.inject_blanks(d, S.RAW_COLUMNS, p=BLANK_CHECK_RATE))


def inject_region_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    variants = alias_rules(spark, source_dir).variants(spark, "region")
    return _long_effect(_noise_input(spark, source_dir), ("region",), lambda d: N.inject_aliases(d, "region", variants))


def inject_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _long_effect(_noise_input(spark, source_dir), S.MEASURES, N.inject_outliers, as_type=S.RESOURCE_TYPE)


def inject_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.inject_duplicates(_noise_input(spark, source_dir)).select(*S.CLEAN_COLUMNS, "row_key", "copies")


def make_dirty_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    variants = alias_rules(spark, source_dir).variants(spark, "region")
    return N.make_dirty(stored_staging(spark, source_dir), variants)


GRID_START = _dt.date(2024, 1, 1)
GRID_END = _dt.date(2024, 3, 31)


def production_calendar_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned slots of the first quarter of 2024 for every registered plant, catalog product
    and shift."""
    return N.calendar_grid(plant_registry(spark, source_dir), product_catalog(spark, source_dir), GRID_START, GRID_END)


def mint_batch_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.mint_batch_numbers(production_calendar_grid(spark, source_dir))


# ---------------------------------------------------------------------------------------------
# Streaming. Each job reads what has been delivered and stops. Called again with the same ``root``, it
# goes on where it left off and takes the files that are new; without a root it starts afresh.


def _delivery_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """``batch_records`` as a stream of files, whether it is one file or a folder of part files."""
    path = table_path(source_dir, "batch_records")
    if any(f.endswith("/batch_records.parquet") for f in spark.read.parquet(path).inputFiles()):
        return read_delivery_stream(spark, source_dir.rstrip("/"), glob="batch_records.parquet")
    return read_delivery_stream(spark, path, glob="*.parquet")


def stream_raw_landing(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_scratch_path(spark, "stream-landing")
    run(land_stream(_delivery_stream(spark, source_dir), f"{root}/raw_staging", f"{root}/_checkpoint"))
    return spark.read.schema(S.RAW_SCHEMA).parquet(f"{root}/raw_staging")


def stream_late_row_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_scratch_path(spark, "stream-quarantine")
    run(quarantine_stream(_delivery_stream(spark, source_dir), f"{root}/quarantine", f"{root}/accepted", f"{root}/_checkpoint"))
    return read_epochs(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)


def _streamed_star(spark: SparkSession, source_dir: str, seeded: bool, root: str | None) -> StreamingStar:
    root = root or new_scratch_path(spark, "stream-star")
    star = StreamingStar(spark, root)
    if seeded:
        star.seed(product_catalog(spark, source_dir), plant_registry(spark, source_dir))
    else:
        star.seed()
    run(fact_stream(_delivery_stream(spark, source_dir), star, alias_rules(spark, source_dir), f"{root}/_checkpoint"))
    return star


def stream_fact_insert_if_absent(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _streamed_star(spark, source_dir, True, root).fact_with_natural_keys()


def stream_daily_plant_totals(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _streamed_star(spark, source_dir, False, root).daily_totals()
