"""One plant for each exporting site, one SKU for each product, and recalls on facts formed that way.

Delivered plant names, cities and SKUs are blank or spelt differently now and then, which splits one
plant into many dimension members. The folder that an export file comes from tells the site, and the
most frequent spelling among the site's lines wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.parse import FALLBACK_DATE
from starmart.operators.cleanse import CODE_DEFAULTS, LABEL_DEFAULTS
from starmart.plans.corrections import KEY, fact_of_reports, first_and_last
from starmart.plans.warehouse import FALLBACK_DATE_ID
from starmart.rules import BLANK_DEFAULTS
from starmart.sources.storage import written_once

UNKNOWN_SKU, UNKNOWN_PRODUCT = CODE_DEFAULTS["sku_code"], LABEL_DEFAULTS["product_name"]
UNKNOWN = {c: (LABEL_DEFAULTS | BLANK_DEFAULTS)[c] for c in S.PLANT_KEY}
GROUP = [*S.PLANT_KEY, "sku_code"]


def most_frequent(counts: DataFrame, by: str, column: str, unknown: str) -> DataFrame:
    """For each value of ``by``, the most frequent of ``column`` (the smallest of several) but for ``unknown``,
    as ``usual``. ``counts`` has the number of lines in ``n``."""
    known = counts.where(F.col(by).isNotNull() & (F.col(column) != unknown)).groupBy(by, column).agg(F.sum("n").alias("n"))
    return known.groupBy(by).agg(F.min(F.struct(-F.col("n"), F.col(column).alias("usual"))).alias("best")).select(by, "best.usual")


def conform(rows: DataFrame) -> DataFrame:
    """Cleaned lines with ``source_file``, their plant and SKU replaced by the usual ones of their site and
    product. Lines are counted once per combination of values, and only those counts are compared."""
    parts = F.split("source_file", "/")
    rows = rows.withColumn("site", F.when(F.size(parts) >= 3, parts[1]))
    counts = written_once(rows.groupBy("site", *S.PLANT_KEY, "product_name", "sku_code").agg(F.count(F.lit(1)).alias("n")), "spellings")
    for column, unknown in UNKNOWN.items():
        rows = rows.join(most_frequent(counts, "site", column, unknown), "site", "left")
        rows = rows.withColumn(column, F.coalesce("usual", column)).drop("usual")
    named = counts.where(F.col("product_name") != UNKNOWN_PRODUCT)
    rows = rows.join(most_frequent(named, "product_name", "sku_code", UNKNOWN_SKU), "product_name", "left")
    return rows.withColumn("sku_code", F.when(F.col("sku_code") == UNKNOWN_SKU, F.coalesce("usual", "sku_code")).otherwise(F.col("sku_code"))).drop("usual", "site")


def conformed_fact(rows: DataFrame) -> DataFrame:
    """The corrected fact of conformed lines."""
    state = conform(rows).groupBy(*KEY).agg(*first_and_last(), F.count(F.lit(1)).alias("reports"))
    return fact_of_reports(state).select(*KEY, *S.MEASURES)


def recall_scope(fact: DataFrame, lowest: int = 72, days: int = 3) -> DataFrame:
    """The batches to hold back: those of the same plant and product made at most ``days`` days from one that
    failed, that is, scored above 0 and below ``lowest``. Facts of an unknown plant, product or day are left out.

    Failed batches are counted per plant, product and day. Each count is handed to the days around it,
    where it meets the batches, so no group of batches is compared with itself."""
    known = (F.col("plant_name") != UNKNOWN["plant_name"]) & (F.col("sku_code") != UNKNOWN_SKU) & (F.col("date_id") != FALLBACK_DATE_ID)
    failed = (F.col("quality_test_score") > 0) & (F.col("quality_test_score") < lowest)
    day: Column = F.datediff(F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"), F.lit(FALLBACK_DATE))
    fact = written_once(fact.where(known).select(*KEY, "quality_test_score", failed.alias("failed"), day.alias("day")), "known-facts")
    per_day = fact.where("failed").groupBy(*GROUP, "day").agg(F.count(F.lit(1)).alias("n"))
    around = per_day.withColumn("off", F.explode(F.sequence(F.lit(-days), F.lit(days)))).withColumn("day", F.col("day") + F.col("off"))
    near = around.groupBy(*GROUP, "day").agg(F.sum("n").alias("failed_nearby"), F.min(F.abs("off")).alias("nearest_days"))
    return fact.join(near, [*GROUP, "day"]).select(*KEY, "quality_test_score", "failed", "failed_nearby", "nearest_days")
