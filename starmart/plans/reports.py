"""Analytical reports over the star schema (dimensions plus the fact).

Reports aggregate the fact by surrogate ids first and attach the small dimensions after the
aggregation, so the fact is scanned once, partially aggregated and shuffled in its reduced
form. Only reports that must show batch numbers row by row join the fact-sized batch
dimension, and where they rank rows they cut the candidates down before that join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.functions.draws import uniform
from starmart.functions.parse import FALLBACK_DATE
from starmart.operators.keys import stored_key_join
from starmart.operators.quantiles import exact_group_median, exact_percent_rank
from starmart.plans.warehouse import with_batch_numbers
from starmart.sources.storage import written_once

SUM_TYPE = T.DecimalType(28, 6)
PLANT_MEMBER = list(S.PLANT_KEY)


@dataclass
class Star:
    """The warehouse tables a report reads."""

    fact: DataFrame
    date_dim: DataFrame
    product_dim: DataFrame
    plant_dim: DataFrame
    batch_dim: DataFrame

    @staticmethod
    def from_store(store) -> Star:
        return Star(
            fact=store.read(S.FACT_TABLE),
            date_dim=store.read("date_dim"),
            product_dim=store.read("product_dim"),
            plant_dim=store.read("plant_dim"),
            batch_dim=store.read("batch_dim"),
        )

    def dated(self, *date_cols: str) -> DataFrame:
        """Fact rows with the requested date dimension attributes."""
        return self.fact.join(self.date_dim.select("date_id", *date_cols), "date_id")

    def plants(self) -> DataFrame:
        return self.plant_dim.select("plant_id", *PLANT_MEMBER)

    def with_natural_keys(self, fact: DataFrame | None = None) -> DataFrame:
        """Fact rows shown with batch number, plant member and SKU beside the measures."""
        fact = self.fact if fact is None else fact
        return (
            with_batch_numbers(fact, self.batch_dim)
            .join(self.plants(), "plant_id")
            .join(self.product_dim.select("product_id", "sku_code"), "product_id")
        )


def _ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.when(den != 0, num.cast(T.DoubleType()) * F.lit(scale) / den.cast(T.DoubleType()))


def _sums() -> list[Column]:
    return [
        F.count(F.lit(1)).cast(T.LongType()).alias("batches"),
        F.sum("units_produced").cast(T.LongType()).alias("units_produced"),
        F.sum("units_rejected").cast(T.LongType()).alias("units_rejected"),
    ]


def plant_monthly_quality(star: Star) -> DataFrame:
    """Per plant member and calendar month: batches, units, rejects, reject rate, mean score."""
    agg = star.dated("year", "month").groupBy("plant_id", "year", "month").agg(
        *_sums(), F.avg(F.col("quality_test_score").cast(T.DoubleType())).alias("avg_quality")
    )
    return agg.join(star.plants(), "plant_id").select(
        *PLANT_MEMBER, "year", "month", "batches", "units_produced", "units_rejected",
        _ratio(F.col("units_rejected"), F.col("units_produced")).alias("reject_rate"), "avg_quality",
    )


def product_sustainability_intensity(star: Star) -> DataFrame:
    """Per product: units and each resource measure per thousand units produced."""
    agg = star.fact.groupBy("product_id").agg(
        F.sum("units_produced").cast(T.LongType()).alias("units_produced"),
        *[F.sum(c).alias(c) for c in S.RESOURCE_COLUMNS],
    )
    names = ("emissions", "waste", "energy", "water")
    return agg.join(star.product_dim.select("product_id", "sku_code"), "product_id").select(
        "sku_code", "units_produced",
        *[_ratio(F.col(c), F.col("units_produced"), 1000.0).alias(f"{n}_per_1000_units") for n, c in zip(names, S.RESOURCE_COLUMNS)],
    )


def plant_yearly_emissions_change(star: Star) -> DataFrame:
    """Yearly emissions per plant member and the change against its previous calendar year."""
    yearly = star.dated("year").groupBy("plant_id", "year").agg(
        F.sum("carbon_emissions_kg_co2e").cast(SUM_TYPE).alias("emissions")
    )
    w = Window.partitionBy("plant_id").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("emissions").over(w))
    out = yearly.withColumn("prev_emissions", prev.cast(SUM_TYPE))
    change = F.when(
        F.col("prev_emissions") != 0,
        (F.col("emissions") - F.col("prev_emissions")).cast(T.DoubleType()) * 100.0 / F.col("prev_emissions").cast(T.DoubleType()),
    )
    return out.join(star.plants(), "plant_id").select(
        *PLANT_MEMBER, "year", "emissions", "prev_emissions", change.alias("change_pct")
    )


def seasonal_resource_use(star: Star) -> DataFrame:
    """Energy and water per unit produced, per plant member and season."""
    agg = star.dated("season").groupBy("plant_id", "season").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("batches"),
        F.sum("units_produced").alias("u"),
        F.sum("energy_kwh").alias("e"),
        F.sum("water_liters").alias("w"),
    )
    return agg.join(star.plants(), "plant_id").select(
        *PLANT_MEMBER, "season", "batches",
        _ratio(F.col("e"), F.col("u")).alias("energy_per_unit"), _ratio(F.col("w"), F.col("u")).alias("water_per_unit"),
    )


def shift_line_reject_comparison(star: Star) -> DataFrame:
    """Reject rates per plant member, shift and line (shift and line from the batch member). The
    fact is summed per plant and batch before it meets the batch dimension, so the placeholder
    batch of blank numbers is one row per plant in that join."""
    per_batch = star.fact.groupBy("plant_id", "batch_id").agg(*_sums())
    totals = [F.sum(c).cast(T.LongType()).alias(c) for c in ("batches", "units_produced", "units_rejected")]
    agg = per_batch.join(star.batch_dim.select("batch_id", "shift", "line_number"), "batch_id").groupBy(
        "plant_id", "shift", "line_number"
    ).agg(*totals)
    return agg.join(star.plants(), "plant_id").select(
        *PLANT_MEMBER, "shift", "line_number", "batches", "units_produced", "units_rejected",
        _ratio(F.col("units_rejected"), F.col("units_produced")).alias("reject_rate"),
    )


def _epu(measure: str) -> Column:
    return F.col(measure).cast(T.DoubleType()) / F.col("units_produced").cast(T.DoubleType())


def top_batches_emissions_per_unit(star: Star, k: int = 5) -> DataFrame:
    """Per plant member and year, the ``k`` batches with the highest emissions per unit
    (ties broken by batch number, SKU and date key).

    Candidates are cut to rows whose emissions-per-unit rank is within ``k`` (all ties kept,
    computed as a partial top-k before the shuffle) before the fact-sized batch dimension is
    joined to break ties by batch number."""
    rows = star.dated("year").where(F.col("units_produced") > 0).withColumn("epu", _epu("carbon_emissions_kg_co2e"))
    by_epu = Window.partitionBy("plant_id", "year").orderBy(F.col("epu").desc())
    candidates = rows.withColumn("_r", F.rank().over(by_epu)).where(F.col("_r") <= k).drop("_r")
    named = star.with_natural_keys(candidates)
    full = Window.partitionBy("plant_id", "year").orderBy(
        F.col("epu").desc(), F.col("batch_number"), F.col("sku_code"), F.col("date_id")
    )
    ranked = named.withColumn("rank", F.row_number().over(full)).where(F.col("rank") <= k)
    return ranked.select(*PLANT_MEMBER, "year", F.col("rank").cast(T.IntegerType()), "batch_number", "sku_code", "date_id", "epu")


def _yearly_plants(star: Star) -> DataFrame:
    return star.dated("year").groupBy("plant_id", "year").agg(
        *_sums(),
        F.avg(F.col("quality_test_score").cast(T.DoubleType())).alias("avg_quality"),
        *[F.sum(c).alias(c) for c in S.RESOURCE_COLUMNS],
    )


def plant_waste_ranking(star: Star) -> DataFrame:
    """Per year, plant members with a positive unit sum ranked by waste per unit (dense rank,
    lowest first)."""
    yearly = _yearly_plants(star).where(F.col("units_produced") > 0)
    wpu = _ratio(F.col("waste_kg"), F.col("units_produced"))
    ranked = yearly.withColumn("waste_per_unit", wpu).withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("year").orderBy("waste_per_unit")).cast(T.IntegerType())
    )
    return ranked.join(star.plants(), "plant_id").select("year", *PLANT_MEMBER, "waste_per_unit", "rank")


def plant_scorecard_yearly(star: Star) -> DataFrame:
    """Yearly scorecard per plant member, ranked within the year by emissions per thousand
    units (ties share the lowest rank)."""
    yearly = _yearly_plants(star).where(F.col("units_produced") > 0)
    names = ("emissions", "waste", "energy", "water")
    per_k = {f"{n}_per_1000_units": _ratio(F.col(c), F.col("units_produced"), 1000.0) for n, c in zip(names, S.RESOURCE_COLUMNS)}
    card = yearly.withColumns(per_k).withColumn("reject_rate", _ratio(F.col("units_rejected"), F.col("units_produced")))
    card = card.withColumn(
        "emissions_rank", F.rank().over(Window.partitionBy("year").orderBy("emissions_per_1000_units")).cast(T.IntegerType())
    )
    return card.join(star.plants(), "plant_id").select(
        *PLANT_MEMBER, "year", "batches", "units_produced", "reject_rate", "avg_quality", *per_k, "emissions_rank"
    )


def geography_rollup(star: Star) -> DataFrame:
    """Production and emissions rolled up plant -> region -> country -> continent -> total.
    The fact is reduced per plant member first; the rollup runs on that small result."""
    per_plant = star.fact.groupBy("plant_id").agg(
        F.sum("units_produced").alias("p"), F.sum("units_rejected").alias("r"), F.sum("carbon_emissions_kg_co2e").alias("e")
    )
    geo = per_plant.join(star.plant_dim.select("plant_id", "continent", "country", "region", "plant_name"), "plant_id")
    rolled = geo.rollup("continent", "country", "region", "plant_name").agg(
        F.sum("p").cast(T.LongType()).alias("units_produced"),
        F.sum("r").cast(T.LongType()).alias("units_rejected"),
        F.sum("e").cast(SUM_TYPE).alias("emissions"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.lit(4) - F.bit_count(F.col("_gid"))).cast(T.IntegerType())
    return rolled.select(level.alias("level"), "continent", "country", "region", "plant_name", "units_produced", "units_rejected", "emissions")


def category_packaging_cube(star: Star) -> DataFrame:
    """Waste and output for every combination of category and packaging type, with subtotals."""
    per_product = star.fact.groupBy("product_id").agg(F.sum("units_produced").alias("u"), F.sum("waste_kg").alias("w"))
    prod = per_product.join(star.product_dim.select("product_id", "category", "packaging_type"), "product_id")
    cubed = prod.cube("category", "packaging_type").agg(
        F.sum("u").cast(T.LongType()).alias("units_produced"),
        F.sum("w").cast(SUM_TYPE).alias("waste"),
        (F.grouping("category") == 1).alias("all_category"),
        (F.grouping("packaging_type") == 1).alias("all_packaging"),
    )
    return cubed.select(
        "category", "packaging_type", "all_category", "all_packaging", "units_produced", "waste",
        _ratio(F.col("waste"), F.col("units_produced")).alias("waste_per_unit"),
    )


def _daily_plants(star: Star) -> DataFrame:
    return star.dated("full_date", "year").groupBy("plant_id", "full_date", "year").agg(
        F.sum("units_produced").cast(T.LongType()).alias("produced"),
        F.sum("units_rejected").cast(T.LongType()).alias("rejected"),
        F.sum("carbon_emissions_kg_co2e").cast(SUM_TYPE).alias("emissions"),
    )


def cumulative_yearly_emissions(star: Star) -> DataFrame:
    """Per plant member and production day: the day's emissions and the year-to-date total."""
    daily = _daily_plants(star)
    w = Window.partitionBy("plant_id", "year").orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = daily.withColumn("ytd_emissions", F.sum("emissions").over(w).cast(SUM_TYPE))
    return out.join(star.plants(), "plant_id").select(
        *PLANT_MEMBER, "full_date", F.col("emissions").alias("day_emissions"), "ytd_emissions"
    )


def rolling_30day_reject_rate(star: Star, days: int = 30) -> DataFrame:
    """Per plant member and production day: units and rejects over the trailing ``days``
    calendar days (the day included) and their ratio."""
    daily = _daily_plants(star).withColumn("_day", F.unix_date("full_date"))
    w = Window.partitionBy("plant_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    out = daily.withColumn("produced_30d", F.sum("produced").over(w).cast(T.LongType())).withColumn(
        "rejected_30d", F.sum("rejected").over(w).cast(T.LongType())
    )
    return out.join(star.plants(), "plant_id").select(
        *PLANT_MEMBER, "full_date", "produced_30d", "rejected_30d",
        _ratio(F.col("rejected_30d"), F.col("produced_30d")).alias("reject_rate_30d"),
    )


def plant_production_gaps(star: Star) -> DataFrame:
    """Runs of calendar days without production between a plant member's first and last
    production day (the fallback date ignored)."""
    days = (
        star.dated("full_date")
        .where(F.col("full_date") != F.lit(FALLBACK_DATE))
        .select("plant_id", "full_date")
        .distinct()
    )
    w = Window.partitionBy("plant_id").orderBy("full_date")
    nxt = days.withColumn("_next", F.lead("full_date").over(w))
    gaps = nxt.where(F.datediff("_next", "full_date") > 1).select(
        "plant_id",
        F.date_add("full_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "full_date") - 1).cast(T.IntegerType()).alias("days"),
    )
    return gaps.join(star.plants(), "plant_id").select(*PLANT_MEMBER, "gap_start", "gap_end", "days")


def quality_band_histogram(star: Star, width: int = 5) -> DataFrame:
    """Batches, units and rejects per product line and quality band of ``width`` points."""
    band = (F.floor(F.col("quality_test_score") / width) * width).cast(T.IntegerType())
    per = star.fact.groupBy("product_id", band.alias("band")).agg(*_sums())
    lines = per.join(star.product_dim.select("product_id", "product_line"), "product_id")
    return lines.groupBy("product_line", "band").agg(
        F.sum("batches").cast(T.LongType()).alias("batches"),
        F.sum("units_produced").cast(T.LongType()).alias("units_produced"),
        F.sum("units_rejected").cast(T.LongType()).alias("units_rejected"),
    )


def reject_rate_regression(star: Star) -> DataFrame:
    """Per plant member: least-squares line of reject rate against quality score, with r2.
    Built from moment aggregates, so each plant is reduced map-side."""
    rows = star.fact.where(F.col("units_produced") > 0).select(
        "plant_id",
        F.col("quality_test_score").cast(T.DoubleType()).alias("x"),
        (F.col("units_rejected").cast(T.DoubleType()) / F.col("units_produced").cast(T.DoubleType())).alias("y"),
    )
    agg = rows.groupBy("plant_id").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("n"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    fit = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    out = agg.select(
        "plant_id",
        "n",
        slope.alias("slope"),
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )
    return out.join(star.plants(), "plant_id").select(*PLANT_MEMBER, "n", "slope", "intercept", "r2")


def quality_score_quantiles_approx(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Per product: row count and approximate median and 90th percentile of the quality score.
    ``percentile_approx`` keeps a bounded sketch per group; its rank error is at most
    rows / ``accuracy``."""
    agg = star.fact.groupBy("product_id").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
        F.percentile_approx(F.col("quality_test_score").cast(T.DoubleType()), [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.join(star.product_dim.select("product_id", "sku_code"), "product_id").select(
        "sku_code", "rows", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")
    )


def distinct_batches_approx(star: Star, log_size: int = 16) -> DataFrame:
    """Per plant member and month: estimated distinct batch numbers and the exact fact row
    count. Batch ids stand one-to-one for batch numbers, so the fact-sized batch dimension is
    not joined. A sketch of 2 ** ``log_size`` registers counts small groups all but exactly and
    large ones with a standard error of about 0.4 %."""
    keys = ["plant_id", "year", "month"]
    agg = star.dated("year", "month").groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("batch_id", log_size)).cast(T.LongType()).alias("approx_batches"),
        F.count(F.lit(1)).cast(T.LongType()).alias("exact_rows"),
    )
    return agg.join(star.plants(), "plant_id").select(*PLANT_MEMBER, "year", "month", "approx_batches", "exact_rows")


NATURAL_OUT = ["batch_number", *PLANT_MEMBER, "sku_code", "date_id"]


def energy_per_unit_percent_rank(star: Star) -> DataFrame:
    """Each batch's energy per unit as a percent rank within its product and calendar month,
    computed from a distributed global ranking so that one hot product-month is not sorted in
    a single task."""
    rows = star.dated("year", "month").where(F.col("units_produced") > 0).withColumn("epu", _epu("energy_kwh"))
    rows = rows.select("batch_id", "plant_id", "product_id", "date_id", "year", "month", "epu")
    ranked = exact_percent_rank(rows, ["product_id", "year", "month"], "epu", "pct_rank")
    return star.with_natural_keys(ranked).select(*NATURAL_OUT, "epu", "pct_rank")


def emissions_mad_outliers(star: Star, threshold: float = 3.5) -> DataFrame:
    """Batches whose emissions per unit are far from their product's median by the robust
    z-score 0.6745 * (epu - median) / MAD. Medians are exact and computed by a distributed
    global ranking, so a product holding a large share of the rows is not sorted in one task."""
    rows = star.fact.where(F.col("units_produced") > 0).withColumn("epu", _epu("carbon_emissions_kg_co2e"))
    rows = rows.select("batch_id", "plant_id", "product_id", "date_id", "epu")
    med = exact_group_median(rows, ["product_id"], "epu", "med")
    dev = stored_key_join(rows, med, ["product_id"], by=F.col("batch_id")).withColumn("dev", F.abs(F.col("epu") - F.col("med")))
    mad = exact_group_median(dev.select("product_id", "dev"), ["product_id"], "dev", "mad")
    scored = stored_key_join(dev, mad, ["product_id"], by=F.col("batch_id")).where(F.col("mad") > 0).withColumn(
        "z", F.lit(0.6745) * (F.col("epu") - F.col("med")) / F.col("mad")
    )
    flagged = written_once(scored.where(F.abs(F.col("z")) > threshold), "flagged-batches")
    return star.with_natural_keys(flagged).select(*NATURAL_OUT, "epu", "med", "mad", "z")


def stratified_batch_sample(star: Star, p: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible sample keeping each fact row with probability ``p``, decided by a hash of
    ``seed`` and the row's natural key, so every plant is sampled at the same rate and reruns
    give the same rows."""
    named = star.with_natural_keys()
    key = F.concat_ws("|", *[F.col(c).cast(T.StringType()) for c in NATURAL_OUT])
    return named.where(uniform(seed, "sample", key, 0) < p).select(*NATURAL_OUT, *S.MEASURES)


def plant_quality_control_limits(star: Star, months: int = 12, sigmas: float = 3.0) -> DataFrame:
    """Statistical process control of the quality score: per plant member and calendar month,
    the month's mean score beside control limits (mean +/- ``sigmas`` standard errors of a mean of
    that many batches) taken from the plant's batches of the previous ``months`` calendar months, and
    whether the month falls outside them. Limits are null without at least two baseline
    batches.

    Months are reduced to exact sums (count, sum and sum of squares of the score) first; the
    trailing window then runs over at most one row per plant and month."""
    q = F.col("quality_test_score")
    monthly = star.dated("year", "month").groupBy("plant_id", "year", "month").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("batches"),
        F.sum(q).alias("s1"),
        F.sum(q * q).alias("s2"),
    )
    monthly = monthly.withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    w = Window.partitionBy("plant_id").orderBy("_m").rangeBetween(-months, -1)
    base = monthly.select(
        "*",
        F.sum("batches").over(w).alias("nb"),
        F.sum("s1").over(w).alias("b1"),
        F.sum("s2").over(w).alias("b2"),
    )
    n = F.col("nb").cast(T.DoubleType())
    mean_b = F.col("b1").cast(T.DoubleType()) / n
    var_b = (F.col("b2").cast(T.DoubleType()) - F.col("b1").cast(T.DoubleType()) * F.col("b1").cast(T.DoubleType()) / n) / n
    sd_b = F.sqrt(F.greatest(var_b, F.lit(0.0)) / F.col("batches"))
    ok = F.col("nb") >= 2
    out = base.select(
        "plant_id", "year", "month", "batches",
        (F.col("s1").cast(T.DoubleType()) / F.col("batches").cast(T.DoubleType())).alias("avg_quality"),
        F.coalesce(F.col("nb"), F.lit(0)).cast(T.LongType()).alias("baseline_batches"),
        F.when(ok, mean_b - F.lit(sigmas) * sd_b).alias("lower_limit"),
        F.when(ok, mean_b + F.lit(sigmas) * sd_b).alias("upper_limit"),
    )
    flag = F.when(F.col("lower_limit").isNotNull(), (F.col("avg_quality") < F.col("lower_limit")) | (F.col("avg_quality") > F.col("upper_limit")))
    return out.withColumn("out_of_control", flag).join(star.plants(), "plant_id").select(
        *PLANT_MEMBER, "year", "month", "batches", "avg_quality", "baseline_batches", "lower_limit", "upper_limit", "out_of_control"
    )
