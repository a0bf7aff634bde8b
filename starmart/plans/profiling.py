"""Delivery profiling: reports over raw and cleaned batch lines that help maintain the rules,
reconcile deliveries with senders and explain what the warehouse load collapses or ignores.

Most are single aggregations (partial aggregation before the shuffle, then a final one), so a
hot key such as the placeholder of blank batch numbers is collapsed map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.functions.parse import (
    FALLBACK_DATE,
    is_blank,
    is_decimal_text,
    is_integer_text,
    is_iso_date_text,
    parse_decimal,
    parse_integer,
    parse_iso_date,
)
from starmart.functions.text import key_or_default, label_or_default
from starmart.operators.cleanse import KEY_DEFAULTS, QUALITY_BOUNDS, RULE_COLUMNS
from starmart.operators.keys import stored_key_join
from starmart.rules import AliasRules, BLANK_DEFAULTS, canonicalize, fold_key, match_key, match_rules

UNKNOWN_BATCH = KEY_DEFAULTS["batch_number"]


def _count(cond: Column) -> Column:
    return F.count_if(cond)


def raw_parse_failure_report(raw: DataFrame) -> DataFrame:
    """Per raw business column: rows, blank values, non-blank values of unaccepted shape and
    parsed values changed by measure repair. One pass over the data."""
    produced = parse_integer("units_produced")
    rejected = parse_integer("units_rejected")
    quality = parse_decimal("quality_test_score", S.QUALITY_TYPE)
    lo, hi = QUALITY_BOUNDS
    shape = {"production_date": is_iso_date_text, **{c: is_integer_text for c in S.COUNT_COLUMNS}}
    shape.update({c: is_decimal_text for c in S.DECIMAL_TYPES})
    repaired = {
        "units_produced": produced < 0,
        "units_rejected": (rejected < 0) | (rejected > F.greatest(produced, F.lit(0))),
        "quality_test_score": (quality < lo) | (quality > hi),
        **{c: parse_decimal(c, S.RESOURCE_TYPE) < 0 for c in S.RESOURCE_COLUMNS},
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in S.RAW_COLUMNS:
        aggs.append(_count(is_blank(c)).alias(f"{c}__blank"))
        unparsed = (~is_blank(c) & ~shape[c](c)) if c in shape else F.lit(False)
        aggs.append(_count(unparsed).alias(f"{c}__unparsed"))
        aggs.append(_count(repaired.get(c, F.lit(False))).alias(f"{c}__repaired"))
    wide = raw.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__blank").alias("blank_count"),
            F.col(f"{c}__unparsed").alias("unparsed_count"),
            F.col(f"{c}__repaired").alias("repaired_count"),
        )
        for c in S.RAW_COLUMNS
    ]
    return wide.select("rows", F.inline(F.array(*entries))).select(
        "column_name",
        F.col("rows").cast(T.LongType()),
        F.col("blank_count").cast(T.LongType()),
        F.col("unparsed_count").cast(T.LongType()),
        F.col("repaired_count").cast(T.LongType()),
    )


def duplicate_grain_report(clean_rows: DataFrame) -> DataFrame:
    """Grain keys hit by more than one raw line: how many lines, and how many distinct cleaned
    versions among them (1 means pure repeats)."""
    per_version = clean_rows.groupBy(*S.CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy(*S.GRAIN)
        .agg(F.sum("n").cast(T.LongType()).alias("raw_rows"), F.count(F.lit(1)).cast(T.LongType()).alias("versions"))
        .where(F.col("raw_rows") > 1)
    )


def batch_number_case_collisions(raw: DataFrame) -> DataFrame:
    """Batch numbers that occur in several letter-case spellings (and so split into several
    batches), by their upper-case form."""
    cleaned = raw.select(key_or_default("batch_number", UNKNOWN_BATCH).alias("b")).where(F.col("b") != UNKNOWN_BATCH)
    per_spelling = cleaned.groupBy("b").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy(F.upper("b").alias("batch_upper"))
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias("spellings"), F.sum("n").cast(T.LongType()).alias("raw_rows"))
        .where(F.col("spellings") > 1)
    )


def unmatched_alias_values(raw: DataFrame, rules: AliasRules, cols=RULE_COLUMNS) -> DataFrame:
    """Non-blank raw values of the rule-mapped columns that no rule matches, grouped by the
    title-cased value they fall back to, with row and raw-variant counts."""
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("raw"),
            F.col(f"{c}_match").alias("matched"),
            label_or_default(c, BLANK_DEFAULTS[c]).alias("value"),
            is_blank(c).alias("blank"),
        )
        for c in cols
    ]
    long = match_rules(raw, cols, rules).select(F.inline(F.array(*entries))).where(~F.col("blank") & F.col("matched").isNull())
    per_raw = long.groupBy("column_name", "value", "raw").agg(F.count(F.lit(1)).alias("n"))
    return per_raw.groupBy("column_name", "value").agg(
        F.sum("n").cast(T.LongType()).alias("raw_rows"), F.count(F.lit(1)).cast(T.LongType()).alias("variants")
    )


def late_arrival_report(raw: DataFrame, rules: AliasRules, grace_days: int = 8) -> DataFrame:
    """Per canonical plant name: rows, rows arriving after the end of the grace period
    (received after production day + ``grace_days`` at 00:00), undated rows (date fell back)
    and the largest delay in whole days."""
    d = parse_iso_date("production_date")
    df = canonicalize(raw, ("plant_name",), rules).select(
        "plant_name",
        d.alias("d"),
        F.col("received_at"),
    )
    dated = F.col("d") != F.lit(FALLBACK_DATE)
    deadline = F.date_add(F.col("d"), grace_days).cast(T.TimestampNTZType())
    delay = F.datediff(F.to_date(F.col("received_at")), F.col("d"))
    return df.groupBy("plant_name").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
        F.count_if(dated & (F.col("received_at") > deadline)).cast(T.LongType()).alias("late_rows"),
        F.count_if(~dated).cast(T.LongType()).alias("undated_rows"),
        F.max(F.when(dated, delay)).cast(T.IntegerType()).alias("max_delay_days"),
    )


def product_attribute_drift(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog products whose delivered attributes differ from the stored member: clean rows
    per SKU and how many of them differ in any attribute."""
    attrs = ("product_name", "product_line", "category", "packaging_type")
    ref = catalog.select("sku_code", "product_id", *[F.col(a).alias(f"ref_{a}") for a in attrs])
    differs = F.lit(False)
    for a in attrs:
        differs = differs | ~F.col(a).eqNullSafe(F.col(f"ref_{a}"))
    joined = clean.select("sku_code", *attrs).join(ref, "sku_code", "inner")
    return (
        joined.groupBy("sku_code", "product_id")
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows"), F.count_if(differs).cast(T.LongType()).alias("differing_rows"))
        .where(F.col("differing_rows") > 0)
    )


def plant_registry_drift(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered plants whose delivered region or continent differs from the stored member."""
    attrs = ("region", "continent")
    ref = registry.select(*S.PLANT_KEY, "plant_id", *[F.col(a).alias(f"ref_{a}") for a in attrs])
    differs = F.lit(False)
    for a in attrs:
        differs = differs | ~F.col(a).eqNullSafe(F.col(f"ref_{a}"))
    joined = clean.select(*S.PLANT_KEY, *attrs).join(ref, list(S.PLANT_KEY), "inner")
    return (
        joined.groupBy("plant_id")
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows"), F.count_if(differs).cast(T.LongType()).alias("differing_rows"))
        .where(F.col("differing_rows") > 0)
    )


def delivery_file_summary(raw: DataFrame) -> DataFrame:
    """Per export file: lines, distinct cleaned batch numbers, the production days covered
    (fallback dates ignored) and the earliest arrival."""
    d = parse_iso_date("production_date")
    df = raw.select(
        "source_file",
        "received_at",
        key_or_default("batch_number", UNKNOWN_BATCH).alias("batch_number"),
        F.when(d != F.lit(FALLBACK_DATE), d).alias("d"),
    )
    per_batch = df.groupBy("source_file", "batch_number").agg(
        F.count(F.lit(1)).alias("n"), F.min("d").alias("lo"), F.max("d").alias("hi"), F.min("received_at").alias("r")
    )
    return per_batch.groupBy("source_file").agg(
        F.sum("n").cast(T.LongType()).alias("rows"),
        F.count(F.lit(1)).cast(T.LongType()).alias("batches"),
        F.min("lo").alias("first_production_date"),
        F.max("hi").alias("last_production_date"),
        F.min("r").alias("received_at"),
    )


def resent_line_report(clean_rows: DataFrame) -> DataFrame:
    """Lines delivered in more than one export file, with the file where each first arrived.

    A line that is sent again comes with fresh padding, case and spellings, so ``clean_rows`` (with
    ``source_file`` and ``received_at``) are compared, by production grain and repaired measures.
    Files are counted after one aggregation per line and file."""
    line = [*S.GRAIN, *S.MEASURES]
    per_file = clean_rows.groupBy(*line, "source_file").agg(F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first_at"))
    first = F.min(F.struct("first_at", "source_file"))
    return (
        per_file.groupBy(*line)
        .agg(F.count("source_file").alias("files"), F.sum("n").alias("rows"), first.alias("_first"))
        .where(F.col("files") > 1)
        .select(*line, "files", "rows", F.col("_first.source_file").alias("first_file"))
    )


def conflicting_batch_reports(clean_rows_with_arrival: DataFrame) -> DataFrame:
    """Batch numbers (placeholder excluded) reported with more than one distinct tuple of the
    seven repaired measures, with their raw row count and first and last arrival."""
    df = clean_rows_with_arrival.where(F.col("batch_number") != UNKNOWN_BATCH)
    per_version = df.groupBy("batch_number", *S.MEASURES).agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("lo"), F.max("received_at").alias("hi")
    )
    return (
        per_version.groupBy("batch_number")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("versions"),
            F.sum("n").cast(T.LongType()).alias("raw_rows"),
            F.min("lo").alias("first_received"),
            F.max("hi").alias("last_received"),
        )
        .where(F.col("versions") > 1)
    )


def grain_collapse_report(clean: DataFrame) -> DataFrame:
    """Fact keys formed from more than one clean staging row, which the fact load collapses:
    rows, distinct shifts and distinct measure tuples per key.

    Most keys have one row. Those with several are found by their counts first, so that only their rows are
    repeated and moved to count distinct values."""
    counted = clean.groupBy(*S.FACT_NATURAL_KEY).agg(F.count(F.lit(1)).alias("clean_rows"))
    several = counted.where(F.col("clean_rows") > 1).select(*S.FACT_NATURAL_KEY)
    rows = clean.select(*S.FACT_NATURAL_KEY, "shift", "line_number", *S.MEASURES)
    return stored_key_join(rows, several, S.FACT_NATURAL_KEY, by=F.col("line_number")).groupBy(*S.FACT_NATURAL_KEY).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("clean_rows"),
        F.count_distinct("shift").cast(T.LongType()).alias("shifts"),
        F.count_distinct(*S.MEASURES).cast(T.LongType()).alias("versions"),
    )


def alias_rule_suggestions(raw: DataFrame, rules: AliasRules, cols=("country", "region")) -> DataFrame:
    """Proposed new exact alias rules: for raw values of exact-rule columns that no rule matches,
    the canonical value of existing rules whose pattern has the same loose key (accents folded,
    separators dropped), with how many raw rows each pattern covers. ``candidates`` > 1 means
    the loose key is ambiguous and ``suggested`` is only the first of several.

    The raw side is reduced to distinct patterns before the join."""
    known = rules.exact_rules(raw.sparkSession, *cols).select(F.col("rule_column").alias("column_name"), fold_key("pattern").alias("fold"), "canonical")
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            match_key(c).alias("pattern"),
            F.col(f"{c}_match").alias("matched"),
            is_blank(c).alias("blank"),
        )
        for c in cols
    ]
    unmatched = match_rules(raw, cols, rules).select(F.inline(F.array(*entries))).where(~F.col("blank") & F.col("matched").isNull())
    patterns = unmatched.groupBy("column_name", "pattern").agg(F.count(F.lit(1)).cast(T.LongType()).alias("raw_rows"))
    keyed = patterns.withColumn("fold", fold_key("pattern"))
    return (
        keyed.join(known, ["column_name", "fold"], "inner")
        .groupBy("column_name", "pattern", "raw_rows")
        .agg(F.min("canonical").alias("suggested"), F.count_distinct("canonical").cast(T.LongType()).alias("candidates"))
        .select("column_name", "pattern", "suggested", "candidates", "raw_rows")
    )
