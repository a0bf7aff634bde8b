"""Versions of product attributes over time, read from deliveries."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.parse import is_blank
from starmart.functions.text import code_or_default, label_or_default
from starmart.operators.cleanse import CODE_DEFAULTS, LABEL_DEFAULTS

ATTRIBUTES = ["product_name", "product_line", "category", "packaging_type"]


def product_history(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every version of a product's attributes with the period in which it held.

    In each month of arrival the most frequent combination of attributes counts (the smallest on a
    tie), which outvotes stray lines. Months follow the product's row in ``catalog``, if it has one;
    neighbours that agree are one version. Rows with a blank SKU or attribute say nothing about it,
    and neither do rows without arrival time. Counting reduces the delivery to products and months
    before anything is ordered."""
    complete = reduce(and_, [~is_blank(c) for c in ("sku_code", *ATTRIBUTES)])
    counted = (
        raw.where(complete & F.col("received_at").isNotNull())
        .select(
            code_or_default("sku_code", CODE_DEFAULTS["sku_code"]).alias("sku_code"),
            F.trunc(F.col("received_at").cast("date"), "month").alias("month"),
            *[label_or_default(c, LABEL_DEFAULTS[c]).alias(c) for c in ATTRIBUTES],
        )
        .groupBy("sku_code", "month", *ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    monthly = counted.groupBy("sku_code", "month").agg(F.min(F.struct(-F.col("n"), *ATTRIBUTES)).alias("v"))
    stored = catalog.select("sku_code", F.lit(None).cast("date").alias("month"), F.struct(*ATTRIBUTES).alias("v"))
    known = monthly.select("sku_code", "month", F.struct(*[F.col(f"v.{c}").alias(c) for c in ATTRIBUTES]).alias("v")).union(stored)
    in_order = Window.partitionBy("sku_code").orderBy(F.col("month").asc_nulls_first())
    changes = known.withColumn("before", F.lag("v").over(in_order)).where(~F.col("v").eqNullSafe(F.col("before")))
    return changes.select(
        "sku_code",
        F.row_number().over(in_order).alias("version"),
        "v.*",
        F.col("month").alias("valid_from"),
        F.date_sub(F.lead("month").over(in_order), 1).alias("valid_to"),
    )
