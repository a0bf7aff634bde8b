"""Streaming ingestion of delivered batch files.

Deliveries arrive as Parquet files in a folder. Each job reads them with the declared raw
schema as a file stream and records its progress in a checkpoint folder, so a stopped job
resumes where it left off:

* ``land_stream``: raw lines appended unchanged to the raw staging table (file sink, whose
  commit log makes each file land exactly once).
* ``quarantine_stream``: lines arriving more than a grace period after their production day
  go to a quarantine table, the others to the table passed on to cleaning.
* ``fact_stream``: lines are cleaned and loaded into a star schema insert-if-absent, earliest
  arrival winning, while daily production totals per plant are kept up to date.

``foreachBatch`` jobs write each micro-batch into its own ``epoch=N`` sub-folder with
overwrite, and compute "already present" only from earlier epochs. A micro-batch that is
re-run after a failure therefore replaces its own output instead of adding to it.

A star's epochs are merged ten by ten, and those merged folders again, so that the next micro-batch
reads at most nine folders for each digit of its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas as S
from starmart.functions.parse import parse_iso_date
from starmart.operators.checks import over_limits
from starmart.operators.cleanse import clean_rows
from starmart.plans import warehouse as W
from starmart.operators.keys import pick_one_per_key
from starmart.rules import AliasRules
from starmart.sources.storage import file_names, path_exists

EPOCH = "epoch"
SUM_TYPE = T.DecimalType(28, 6)


def read_delivery_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered batch files in ``folder`` (matching ``glob``) as a stream with the declared
    raw schema. Files are taken oldest first."""
    reader = spark.readStream.schema(S.RAW_SCHEMA).option("pathGlobFilter", glob).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query to consume everything available, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends the stream unchanged to the raw staging table at ``table``."""
    writer = stream.select(*S.RAW_SCHEMA.fieldNames()).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def _write_epoch(df: DataFrame, table: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/{EPOCH}={epoch}")


def read_epochs(spark: SparkSession, table: str, schema: T.StructType | None = None, before: int | None = None) -> DataFrame:
    """Rows of an epoch-partitioned table (optionally only epochs before ``before``)."""
    df = spark.read.parquet(table)
    if before is not None:
        df = df.where(F.col(EPOCH) < before)
    cols = schema.fieldNames() if schema is not None else [c for c in df.columns if c != EPOCH]
    return df.select(*cols)


def late_flag(grace_days: int = 8):
    d = parse_iso_date("production_date")
    deadline = F.date_add(d, grace_days).cast(T.TimestampNTZType())
    return d, F.coalesce(F.col("received_at") > deadline, F.lit(False))


def quarantine_stream(
    stream: DataFrame, quarantine: str, accepted: str, checkpoint: str, grace_days: int = 8, available_now: bool = True
) -> StreamingQuery:
    """Splits arriving lines: those received after production day + ``grace_days`` at 00:00
    (lines whose date falls back count as late, lines without an arrival time as on time) go to ``quarantine`` with their parsed date;
    the others go to ``accepted``. Values are kept unchanged."""
    d, late = late_flag(grace_days)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        tagged = batch.select(*S.RAW_SCHEMA.fieldNames(), d.alias("parsed_date"), late.alias("_late"))
        tagged = tagged.persist()
        try:
            _write_epoch(tagged.where(F.col("_late")).drop("_late"), quarantine, epoch)
            _write_epoch(tagged.where(~F.col("_late")).select(*S.RAW_SCHEMA.fieldNames()), accepted, epoch)
        finally:
            tagged.unpersist()

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


QUARANTINE_SCHEMA = T.StructType(list(S.RAW_SCHEMA.fields) + [T.StructField("parsed_date", T.DateType(), True)])


class StreamingStar:
    """A star schema whose tables are epoch folders under ``root``: epoch 0 holds seeded members, epoch
    N + 1 what micro-batch N added. The folder ``10-to-40`` holds epochs 31 to 40 together. Epoch
    folders stay after they were merged; nothing reads them any more."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, before: int | None = None) -> DataFrame:
        schema = S.WAREHOUSE_SCHEMAS.get(name)
        if name == S.FACT_TABLE:
            return self.fact(before).select(*schema.fieldNames())
        return self.rows(name, schema, before)

    def rows(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """All rows of a table that epochs (before ``before``) wrote."""
        last = self.last_epoch(name) if before is None else before - 1
        folders, end = [f"{self.path(name)}/{EPOCH}=0"], 0
        for size in (10**digit for digit in reversed(range(len(str(last))))):
            while end + size <= last:
                end += size
                folders += self.folders(name, size, end)
        return self.spark.read.parquet(*folders).select(*schema.fieldNames())

    def last_epoch(self, name: str) -> int:
        return max(int(f.split("=")[1]) for f in file_names(self.spark, self.path(name)) if f.startswith(f"{EPOCH}="))

    def folders(self, name: str, size: int, end: int) -> list[str]:
        """The folders that hold the ``size`` epochs up to ``end``: one, unless merging them was cut off."""
        if size == 1:
            return [f"{self.path(name)}/{EPOCH}={end}"]
        merged, part = f"{self.path(name)}/{size}-to-{end}", size // 10
        if path_exists(self.spark, f"{merged}/_SUCCESS"):
            return [merged]
        return [f for k in range(10) for f in self.folders(name, part, end - size + (k + 1) * part)]

    def merge_epochs(self, epoch: int) -> None:
        """Merges the last 10, 100, ... epochs if ``epoch`` completes them. Done again, it gives the same."""
        layouts = {S.FACT_TABLE: W.FACT_LAYOUT}
        size = 10
        while epoch % size == 0:
            for name in (*W.STAR_TABLES, DAILY_TOTALS):
                parts = [f for k in range(10) for f in self.folders(name, size // 10, epoch - size + (k + 1) * size // 10)]
                rows = self.spark.read.parquet(*parts)
                if name in layouts:
                    rows = rows.repartitionByRange(*layouts[name]).sortWithinPartitions(*layouts[name])
                rows.write.mode("overwrite").parquet(f"{self.path(name)}/{size}-to-{epoch}")
            size *= 10

    def dims(self, before: int | None = None) -> W.Dimensions:
        return W.Dimensions(*(self.read(n, before) for n in W.DIMENSION_TABLES))

    def seed(self, product_catalog: DataFrame | None = None, plant_registry: DataFrame | None = None) -> None:
        """Epoch 0: existing product and plant members; other tables start empty. A star that has
        been seeded is left as it is, so that a stopped job can go on with it."""
        spark = self.spark
        if path_exists(spark, f"{self.path(DAILY_TOTALS)}/{EPOCH}=0/_SUCCESS"):
            return
        for name, schema in S.DIMENSION_SCHEMAS.items():
            _write_epoch(spark.createDataFrame([], schema), self.path(name), 0)
        _write_epoch(spark.createDataFrame([], CANDIDATE_SCHEMA), self.path(S.FACT_TABLE), 0)
        if product_catalog is not None:
            _write_epoch(product_catalog.select(*S.PRODUCT_DIM_SCHEMA.fieldNames()), self.path("product_dim"), 0)
        if plant_registry is not None:
            _write_epoch(plant_registry.select(*S.PLANT_DIM_SCHEMA.fieldNames()), self.path("plant_dim"), 0)
        _write_epoch(spark.createDataFrame([], DAILY_TOTALS_SCHEMA), self.path(DAILY_TOTALS), 0)

    def fact(self, before: int | None = None, days_of: DataFrame | None = None) -> DataFrame:
        """One row per fact key with its arrival: the first in arrival order over all epochs (or those
        before ``before``, on the days of ``days_of``)."""
        rows = self.rows(S.FACT_TABLE, CANDIDATE_SCHEMA, before)
        if days_of is not None:
            rows = W.on_days_of(rows, days_of)
        return pick_one_per_key(rows, S.FACT_ID_KEY, ARRIVAL_ORDER)

    def load_epoch(self, clean: DataFrame, epoch: int) -> None:
        """Adds what ``clean`` brings that epochs before ``epoch`` lack: dimension members, then fact
        rows whose key is new or that arrived before the row held for it, then the change in the
        daily totals."""
        for name in W.DIMENSION_TABLES:
            new = W.new_members(clean, self.read(name, before=epoch), name)
            _write_epoch(new, self.path(name), epoch)
        added = lambda name: self.spark.read.schema(S.DIMENSION_SCHEMAS[name]).parquet(f"{self.path(name)}/{EPOCH}={epoch}")
        dims = W.Dimensions(*(self.read(name, before=epoch).unionByName(added(name)) for name in W.DIMENSION_TABLES))
        key, order = list(S.FACT_ID_KEY), F.struct(*ARRIVAL_ORDER)
        held = self.fact(before=epoch, days_of=clean)
        rows = W.fact_rows(clean, dims, keep=ARRIVAL_COLUMNS).select(*CANDIDATE_SCHEMA.fieldNames())
        rows = rows.join(held.select(*key, order.alias("held")), key, "left").where(F.col("held").isNull() | (order < F.col("held")))
        by_day = rows.select(*CANDIDATE_SCHEMA.fieldNames()).sortWithinPartitions(*W.FACT_LAYOUT)
        _write_epoch(by_day, self.path(S.FACT_TABLE), epoch)
        added = self.spark.read.parquet(f"{self.path(S.FACT_TABLE)}/{EPOCH}={epoch}")
        replaced = held.join(added.select(*key), key, "left_semi")
        change = added.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))
        _write_epoch(daily_delta(change, dims), self.path(DAILY_TOTALS), epoch)
        self.merge_epochs(epoch)

    def fact_with_natural_keys(self) -> DataFrame:
        return W.fact_with_natural_keys(self.read(S.FACT_TABLE), self.dims())

    def daily_totals(self) -> DataFrame:
        """Current daily totals per plant member: the per-epoch increments summed."""
        deltas = self.rows(DAILY_TOTALS, DAILY_TOTALS_SCHEMA)
        return deltas.groupBy(*S.PLANT_KEY, "production_date").agg(
            F.sum("batches").cast(T.LongType()).alias("batches"),
            F.sum("units_produced").cast(T.LongType()).alias("units_produced"),
            F.sum("units_rejected").cast(T.LongType()).alias("units_rejected"),
            F.sum("emissions").cast(SUM_TYPE).alias("emissions"),
        )


#: What decides between rows of one fact key: arrival first, then the remaining values.
ARRIVAL_COLUMNS = ("received_at", "shift", "line_number")
ARRIVAL_ORDER = ARRIVAL_COLUMNS + S.MEASURES
CANDIDATE_SCHEMA = T.StructType(
    list(S.FACT_SCHEMA.fields)
    + [T.StructField("received_at", T.TimestampNTZType()), T.StructField("shift", T.StringType()), T.StructField("line_number", T.StringType())]
)

DAILY_TOTALS = "daily_plant_totals"
DAILY_TOTALS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), False) for c in S.PLANT_KEY]
    + [
        T.StructField("production_date", T.DateType(), False),
        T.StructField("batches", T.LongType(), False),
        T.StructField("units_produced", T.LongType(), False),
        T.StructField("units_rejected", T.LongType(), False),
        T.StructField("emissions", SUM_TYPE, False),
    ]
)


def daily_delta(fact: DataFrame, dims: W.Dimensions) -> DataFrame:
    """Per plant member and production day: fact rows summed, where ``sign`` 1 adds and -1 takes away."""
    sign = F.col("sign")
    per = fact.groupBy("plant_id", "date_id").agg(
        F.sum(sign).cast(T.LongType()).alias("batches"),
        F.sum(sign * F.col("units_produced").cast(T.LongType())).alias("units_produced"),
        F.sum(sign * F.col("units_rejected").cast(T.LongType())).alias("units_rejected"),
        F.sum(sign * F.col("carbon_emissions_kg_co2e")).cast(SUM_TYPE).alias("emissions"),
    )
    return (
        per.join(dims.plant_dim.select("plant_id", *S.PLANT_KEY), "plant_id")
        .join(dims.date_dim.select("date_id", F.col("full_date").alias("production_date")), "date_id")
        .select(*DAILY_TOTALS_SCHEMA.fieldNames())
    )


def fact_stream(
    stream: DataFrame, star: StreamingStar, rules: AliasRules, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Cleans arriving lines and loads them into ``star`` insert-if-absent, one epoch per
    micro-batch. The earliest-arriving line of a fact key wins, in whatever order files are read.
    A text over its declared length stops the stream before its micro-batch changes a table."""
    fits = F.when(over_limits(), F.raise_error(F.concat(F.lit("over a declared length: batch "), "batch_number"))).otherwise(F.col("batch_number"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = clean_rows(batch, rules, keep=("received_at",)).withColumn("batch_number", fits).persist()
        try:
            star.load_epoch(rows, batch_id + 1)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
