"""A fact that follows later reports of a batch, and analyses of resource use on it.

The plain load keeps the first report of a fact key and ignores the others. Here a later report
replaces the measures, and replaced ones move to a history table. For each key two reports are
remembered, the earliest and the latest. Both are plain minima or maxima, so deliveries can be
applied in any order, and applying one again changes no measure.

Both tables are partitioned by production month. A delivery reads and writes its own months only.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.operators.cleanse import KEY_DEFAULTS
from starmart.operators.layout import along_curve, bloom_filters
from starmart.sources.storage import TableStore, path_exists, written_once

KEY = list(S.FACT_NATURAL_KEY)
MEMBER = list(S.PLANT_KEY)
REPORTS, REPLACED = "batch_reports", "replaced_measures"
REPORT = ["month", *KEY, "received_at", *S.MEASURES]
SUM_TYPE = T.DecimalType(28, 6)
#: Order of stored reports. Plant and product come last, to part the many batches of a day without a number.
LAYOUT = ("month", "date_id", "batch_number", "plant_name", "sku_code")


def numbered() -> Column:
    """Whether a batch has a number. Rows with the placeholder are different batches and do not correct
    each other."""
    return F.col("batch_number") != KEY_DEFAULTS["batch_number"]


def first_and_last(suffix: str = "", among: Column | None = None) -> list[Column]:
    """A key's first and last report (``among`` some of its rows), as aggregates. Negated measures make the
    greatest ones the smallest among the earliest."""
    negated = F.struct("received_at", *[(-F.col(m)).alias(m) for m in S.MEASURES])
    each = ((F.min, "first", negated), (F.max, "last", F.struct("received_at", *S.MEASURES)))
    return [pick(report if among is None else F.when(among, report)).alias(name + suffix) for pick, name, report in each]


def measure_used(name: str, suffix: str = "") -> Column:
    """A measure of the report that counts: the last one, or the first for batches without a number."""
    value = F.when(numbered(), F.col(f"last{suffix}.{name}")).otherwise(-F.col(f"first{suffix}.{name}"))
    return value.cast(S.FACT_SCHEMA[name].dataType)


def apply_corrections(store: TableStore, rows: DataFrame) -> None:
    """Takes cleaned ``rows``, which carry ``received_at``, over into ``store``: every fact key with its
    first and last report and their number, and the reports that a later one replaced.

    Among reports that arrived together the greatest measures count. A row without arrival time
    is earlier than all others.

    Most keys have one report. So reports are dealt out as they are, in the order in which they are stored, and
    are not moved again to be written. Only those of keys with several are searched for replaced ones."""
    month = F.floor(F.col("date_id") / 100).cast("int").alias("month")
    delivered = written_once(rows.select(month, *REPORT[1:]).withColumn("n", F.lit(1).cast("long")), "delivered-reports")
    months = [r[0] for r in delivered.select("month").distinct().collect()]

    known = delivered.unionByName(_as_reports(_months_of(store, REPORTS, states(delivered), months)))
    merged = written_once(states(known), "merged-reports")

    several = merged.where(numbered() & (F.col("reports") > 1)).select("month", *KEY, "last")
    earlier = ~F.struct("received_at", *S.MEASURES).eqNullSafe(F.col("last"))
    reported = known.where(numbered() & F.col(S.MEASURES[0]).isNotNull())
    replaced = reported.join(several, ["month", *KEY]).where(earlier).select(*REPORT).distinct()
    new = replaced.subtract(_months_of(store, REPLACED, replaced, months))
    _by_month(new).mode("append").parquet(store.path(REPLACED))
    in_order = merged.sortWithinPartitions(*LAYOUT).write.partitionBy("month")
    in_order.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(store.path(REPORTS))


def states(reports: DataFrame) -> DataFrame:
    """The first and last report of each key and their number, along ``LAYOUT``. A range of it holds all reports of
    its keys, so they are moved once."""
    every = [*first_and_last(among=F.col(S.MEASURES[0]).isNotNull()), F.sum("n").alias("reports")]
    return reports.repartitionByRange(*LAYOUT).groupBy("month", *KEY).agg(*every)


def _as_reports(state: DataFrame) -> DataFrame:
    """The first and last reports in ``state`` as rows like those delivered; the first one stands for all ``n``. Where
    none is left, the measures are null."""
    first = F.struct("first.received_at", *[(-F.col(f"first.{m}")).alias(m) for m in S.MEASURES], F.col("reports").alias("n"))
    last = F.struct("last.*", F.lit(0).cast("long").alias("n"))
    return state.select("month", *KEY, F.inline(F.array(first, last)))


def _months_of(store: TableStore, name: str, like: DataFrame, months: list[int]) -> DataFrame:
    """The given months of a stored table, with the columns of ``like``; no rows if there is no table yet."""
    if not path_exists(store.spark, store.path(name)):
        return store.spark.createDataFrame([], like.schema)
    return store.spark.read.schema(like.schema).parquet(store.path(name)).where(F.col("month").isin(months)).select(*like.columns)


def _by_month(df: DataFrame):
    layout = ("month", "date_id", "batch_number")
    return df.repartitionByRange(*layout).sortWithinPartitions(*layout).write.partitionBy("month")


def current_fact(store: TableStore) -> DataFrame:
    """One row per fact key with the measures of its last report (of its first for unnumbered batches),
    when that arrived, how many ``reports`` there were, and whether they ``corrected`` a measure."""
    return fact_of_reports(store.spark.read.parquet(store.path(REPORTS)).where("reports > 0"))


def fact_of_reports(state: DataFrame) -> DataFrame:
    """The fact that ``state`` (first and last report of each key, and their number) stands for."""
    return state.select(
        *KEY,
        *[measure_used(m).alias(m) for m in S.MEASURES],
        F.when(numbered(), F.col("last.received_at")).otherwise(F.col("first.received_at")).alias("received_at"),
        "reports",
        reduce(or_, [measure_used(m) != -F.col(f"first.{m}") for m in S.MEASURES]).alias("corrected"),
    )


def withdraw(store: TableStore, rows: DataFrame, wrong: Column) -> None:
    """Takes the reports where ``wrong`` is true out of ``store`` again. ``rows`` are all cleaned lines delivered so
    far. Only keys that a withdrawn line reported are formed anew, from the lines that remain. A key without
    any keeps a row with 0 reports, which stands for no fact; delivering its lines again restores it.
    The history of replaced measures stays as it is."""
    month = F.floor(F.col("date_id") / 100).cast("int").alias("month")
    judged = rows.select(month, *REPORT[1:], F.coalesce(wrong, F.lit(False)).alias("wrong"))
    keys = written_once(judged.where("wrong").select("month", *KEY).distinct(), "withdrawn-keys")
    months = [r[0] for r in keys.select("month").distinct().collect()]
    remaining = F.count_if(~F.col("wrong")).alias("reports")
    anew = judged.join(keys, ["month", *KEY], "left_semi").groupBy("month", *KEY).agg(*first_and_last(among=~F.col("wrong")), remaining)
    others = _months_of(store, REPORTS, anew, months).join(keys, ["month", *KEY], "left_anti")
    merged = written_once(others.unionByName(anew), "reports-without-withdrawn")
    _by_month(merged).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(store.path(REPORTS))


LOOKUP_TABLE = "facts_by_curve"
SEARCHED = ("plant_name", "sku_code")


def store_for_lookups(store: TableStore, fact: DataFrame) -> DataFrame:
    """Stores a fact with natural keys for quick selection by day, product, plant or batch, and returns it
    as read from there."""
    laid_out = along_curve(fact.select(*KEY, *S.MEASURES), "date_id", SEARCHED)
    store.switch({LOOKUP_TABLE: store.stage(LOOKUP_TABLE, laid_out, options=bloom_filters((*SEARCHED, "batch_number")))})
    return store.read(LOOKUP_TABLE)


def _double(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _year() -> Column:
    return F.floor(F.col("date_id") / 10000).cast("int").alias("year")


def emissions_change_drivers(fact: DataFrame) -> DataFrame:
    """Each plant member's change in emissions against the year before, split into the effects of
    volume, product mix and emissions per unit.

    Every product's yearly sums stand once for their own year and once as the year before of the
    next, so one aggregation sets them side by side without a join."""
    yearly = fact.groupBy(*MEMBER, "sku_code", _year()).agg(
        F.sum("units_produced").alias("u"), F.sum("carbon_emissions_kg_co2e").cast(SUM_TYPE).alias("e")
    )
    role = F.explode(F.array(F.lit(0), F.lit(1)))
    roles = yearly.select("*", role.alias("ago")).withColumn("year", F.col("year") + F.col("ago"))
    of = lambda c, ago: F.coalesce(F.sum(F.when(F.col("ago") == ago, F.col(c))), F.lit(0)).alias(f"{c}{1 - ago}")
    sides = roles.groupBy(*MEMBER, "sku_code", "year").agg(
        of("u", 0), of("e", 0), of("u", 1), of("e", 1), F.min("ago").alias("ago")
    )
    as_before = F.when(F.col("u0") == 0, _double("e1")).otherwise(_double("u1") * _double("e0") / _double("u0"))
    total = sides.groupBy(*MEMBER, "year").agg(
        *[F.sum(c).alias(c) for c in ("u0", "e0", "u1", "e1")], F.sum(as_before).alias("x"), F.min("ago").alias("ago")
    )
    total = total.where((F.col("ago") == 0) & (F.col("u0") > 0))
    at_volume = _double("e0") * _double("u1") / _double("u0")
    return total.select(
        *MEMBER,
        "year",
        (F.col("e1") - F.col("e0")).cast(SUM_TYPE).alias("change"),
        F.round(at_volume - _double("e0"), 3).alias("volume_effect"),
        F.round(F.col("x") - at_volume, 3).alias("mix_effect"),
        F.round(_double("e1") - F.col("x"), 3).alias("intensity_effect"),
    )


def emissions_gap_estimate(fact: DataFrame) -> DataFrame:
    """Yearly emissions per plant member, completed by an estimate for batches that produced but have
    no emission value: their units times the emissions per unit of the same plant and product, else
    of the plant, else of all plants.

    All factors come from sums per plant, product and year, so the fact is read once."""
    u, e = F.col("units_produced"), F.col("carbon_emissions_kg_co2e")
    sums = fact.groupBy(*MEMBER, "sku_code", _year()).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if((e == 0) & (u > 0)).alias("gaps"),
        F.sum(e).cast(SUM_TYPE).alias("reported"),
        F.coalesce(F.sum(F.when((e == 0) & (u > 0), u)), F.lit(0)).alias("gap_units"),
        F.sum(F.when((e > 0) & (u > 0), u)).alias("usable_units"),
        F.sum(F.when((e > 0) & (u > 0), e)).alias("usable_emissions"),
    )
    sums = written_once(sums, "yearly-sums")
    rate = lambda over: _double(over("usable_emissions")) / _double(over("usable_units"))
    overall = sums.agg(rate(F.sum)).first()[0]
    within = lambda *keys: rate(lambda c: F.sum(c).over(Window.partitionBy(*keys)))
    factor = F.coalesce(within(*MEMBER, "sku_code"), within(*MEMBER), F.lit(overall or 0.0))
    estimated = F.sum(F.col("gap_units") * F.col("factor"))
    yearly = sums.withColumn("factor", factor).groupBy(*MEMBER, "year").agg(
        F.sum("batches").alias("batches"), F.sum("gaps").alias("gaps"), F.sum("reported").cast(SUM_TYPE).alias("reported"), estimated.alias("estimated")
    )
    return yearly.withColumn("total", _double("reported") + F.col("estimated"))


def energy_baseline_savings(fact: DataFrame, baseline_year: int = 2022) -> DataFrame:
    """Energy saved per plant member and month against what the months of ``baseline_year`` let expect for
    the same output, and the running total. The expectation is a least-squares line through the
    twelve months; members without all of them, or with equal output in all, are left out."""
    month = F.floor(F.col("date_id") / 100)
    monthly = fact.groupBy(*MEMBER, month.alias("m")).agg(
        F.sum("units_produced").alias("units_produced"), F.sum("energy_kwh").cast(SUM_TYPE).alias("energy_kwh")
    )
    monthly = written_once(monthly, "monthly-energy")
    x, y = _double("units_produced"), _double("energy_kwh")
    line = (
        monthly.where(F.floor(F.col("m") / 100) == baseline_year)
        .groupBy(*MEMBER)
        .agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"), F.count(F.lit(1)).alias("n"), F.min(x).alias("low"), F.max(x).alias("high"))
        .where("n = 12 and low < high")
    )
    later = monthly.where(F.col("m") > baseline_year * 100 + 12).join(line, MEMBER)
    expected = F.col("intercept") + F.col("slope") * x
    saved = expected - y
    so_far = F.sum(saved).over(Window.partitionBy(*MEMBER).orderBy("m"))
    return later.select(
        *MEMBER,
        F.make_date(F.floor(F.col("m") / 100).cast("int"), (F.col("m") % 100).cast("int"), F.lit(1)).alias("month"),
        "units_produced",
        "energy_kwh",
        F.round(expected, 3).alias("expected_kwh"),
        F.round(saved, 3).alias("saved_kwh"),
        F.round(so_far, 3).alias("cumulative_saved_kwh"),
    )


def emissions_restatement(rows: DataFrame) -> DataFrame:
    """How the emissions of each plant member and month changed since the month closed, seven days after its
    end: by batches that arrived late and by corrections of batches known then. ``rows`` are cleaned
    lines with ``received_at``; both states of every fact come from one aggregation."""
    month = F.trunc("production_date", "month")
    closed = F.date_add(F.add_months(month, 1), 7).cast(T.TimestampNTZType())
    known = first_and_last("_then", among=F.col("received_at") < closed)
    facts = rows.groupBy(*KEY, month.alias("month")).agg(*first_and_last(), *known)
    emissions = "carbon_emissions_kg_co2e"
    now, then = F.col("now"), F.col("then")
    facts = facts.select(*MEMBER, "month", measure_used(emissions).alias("now"), measure_used(emissions, "_then").alias("then"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(SUM_TYPE)
    return facts.groupBy(*MEMBER, "month").agg(
        total(then).alias("reported"),
        total(F.when(then.isNull(), now)).alias("late"),
        total(now - then).alias("corrected"),
        total(now).alias("current"),
        F.count_if(then.isNull()).alias("late_batches"),
        F.count_if(then != now).alias("corrected_batches"),
    )


def forecast_emissions(rows: DataFrame, start: dt.date) -> DataFrame:
    """Each plant's monthly emissions expected for the year from ``start``, beside the actual ones.

    A single plant's month says little, so the season is taken from all plants together: how each calendar
    month differs from the mean of its year, over the last three years. It scales the plant's own
    mean of the last twelve months. Only lines received before ``start`` shape the forecast."""
    first_month = start.year * 12 + start.month - 1
    known = F.col("received_at") < F.lit(start).cast(T.TimestampNTZType())
    facts = rows.groupBy(*KEY).agg(*first_and_last(), *first_and_last("_then", among=known))
    month = (F.floor(F.col("date_id") / 10000) * 12 + F.floor(F.col("date_id") / 100) % 100 - 1).alias("m")
    emissions = [measure_used("carbon_emissions_kg_co2e", suffix).alias(name) for suffix, name in (("", "now"), ("_then", "then"))]
    monthly = facts.select("plant_name", month, *emissions).groupBy("plant_name", "m")
    monthly = written_once(monthly.agg(F.sum("now").cast(SUM_TYPE).alias("actual"), F.sum("then").cast(SUM_TYPE).alias("past")), "monthly-emissions")

    year = F.floor((F.lit(first_month - 1) - F.col("m")) / 12)
    past = monthly.where(F.col("m").between(first_month - 36, first_month - 1) & F.col("past").isNotNull())
    totals = past.groupBy("m", year.alias("ago")).agg(_double(F.sum("past")).alias("total"))
    of_year = F.sum("total").over(Window.partitionBy("ago"))
    shares = totals.select((F.col("m") % 12).alias("season"), "ago", (12 * F.col("total") / F.nullif(of_year, F.lit(0.0))).alias("share"))
    years = F.lit(max(1, shares.where("share is not null").select("ago").distinct().count()))
    seasons = shares.groupBy("season").agg((F.sum("share") / years).alias("factor"))
    levels = past.where(F.col("m") >= first_month - 12).groupBy("plant_name").agg((_double(F.sum("past")) / 12).alias("level"))
    coming = levels.withColumn("m", F.explode(F.sequence(F.lit(first_month), F.lit(first_month + 11)))).withColumn("season", F.col("m") % 12)
    found = coming.join(seasons, "season", "left").join(monthly.select("plant_name", F.col("m").cast("int").alias("m"), "actual"), ["plant_name", "m"], "left")
    return found.select(
        "plant_name",
        F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        (F.col("level") * F.coalesce("factor", F.lit(0.0))).alias("forecast"),
        F.coalesce("actual", F.lit(0)).cast(SUM_TYPE).alias("actual"),
    )
