"""Cleansing operators: one projection each, repairing values instead of rejecting rows. Exact alias
rules add a join with their (usually broadcast) table.

Every operator keeps all input columns and replaces (or adds) the columns it cleans, so they
compose into one narrow stage that whole-stage codegen and Catalyst's projection collapsing
turn into a single pass over the data.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.functions.parse import FALLBACK_DATE, date_key, parse_decimal, parse_integer, parse_iso_date
from starmart.functions.text import code_or_default, key_or_default, label_or_default
from starmart.rules import AliasRules, canonicalize

# Defaults for blank keys and codes.
KEY_DEFAULTS = {"batch_number": "B-UNKNOWN"}
CODE_DEFAULTS = {"shift": "A", "line_number": "L1", "sku_code": "UNKNOWN_SKU"}
# Defaults for blank free-text labels.
LABEL_DEFAULTS = {
    "city": "Unknown City",
    "product_name": "Unknown Product",
    "product_line": "Unknown Line",
    "category": "Unknown Category",
    "packaging_type": "Unknown Packaging",
}
# Columns mapped through the alias rules.
RULE_COLUMNS = ("plant_name", "country", "region", "continent")
# Repair bounds of the quality score.
QUALITY_BOUNDS = (0, 100)


def _replace(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(exprs))


def parse_dates(df: DataFrame, cols: Iterable[str] = ("production_date",), default: _dt.date = FALLBACK_DATE) -> DataFrame:
    """ISO-shaped trimmed text becomes a date, anything else ``default``; impossible dates raise."""
    return _replace(df, {c: parse_iso_date(c, default) for c in cols})


def trim_keys(df: DataFrame, defaults: Mapping[str, str] = KEY_DEFAULTS) -> DataFrame:
    """Trims keys, keeps their case, fills blanks with a shared placeholder."""
    return _replace(df, {c: key_or_default(c, d) for c, d in defaults.items()})


def normalize_codes(df: DataFrame, defaults: Mapping[str, str] = CODE_DEFAULTS) -> DataFrame:
    """Trims and upper-cases codes, filling blanks with a default."""
    return _replace(df, {c: code_or_default(c, d) for c, d in defaults.items()})


def normalize_labels(df: DataFrame, defaults: Mapping[str, str] = LABEL_DEFAULTS) -> DataFrame:
    """Trims and title-cases labels (each run of letters and digits capitalised)."""
    return _replace(df, {c: label_or_default(c, d) for c, d in defaults.items()})


def canonicalize_columns(df: DataFrame, rules: AliasRules, cols: Iterable[str] = RULE_COLUMNS) -> DataFrame:
    """Maps each column through its alias rules, falling back to title case and defaults."""
    return canonicalize(df, cols, rules)


def parse_integers(df: DataFrame, cols: Iterable[str] = S.COUNT_COLUMNS, default: int = 0) -> DataFrame:
    """Plain signed integers become INT, anything else ``default``; out-of-range values raise."""
    return _replace(df, {c: parse_integer(c, default) for c in cols})


def parse_decimals(df: DataFrame, types: Mapping[str, T.DecimalType] = S.DECIMAL_TYPES, default: int = 0) -> DataFrame:
    """Comma-as-point decimal text becomes fixed-point decimals, anything else ``default``."""
    return _replace(df, {c: parse_decimal(c, t, default) for c, t in types.items()})


def floor_measures(df: DataFrame, cols: Iterable[str], lo: int = 0) -> DataFrame:
    """Raises values below ``lo`` to ``lo``, keeping each column's type."""
    out = {}
    for c in cols:
        dtype = df.schema[c].dataType
        out[c] = F.greatest(F.coalesce(F.col(c), F.lit(lo).cast(dtype)), F.lit(lo).cast(dtype)).cast(dtype)
    return _replace(df, out)


def clamp_measures(df: DataFrame, bounds: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Clamps each column into its [lo, hi] range, keeping its type."""
    out = {}
    for c, (lo, hi) in bounds.items():
        dtype = df.schema[c].dataType
        v = F.coalesce(F.col(c), F.lit(lo).cast(dtype))
        out[c] = F.least(F.greatest(v, F.lit(lo).cast(dtype)), F.lit(hi).cast(dtype)).cast(dtype)
    return _replace(df, out)


def cap_by_column(df: DataFrame, col: str, cap_col: str) -> DataFrame:
    """Clamps ``col`` into [0, max(cap_col, 0)]: rejects never exceed what was produced."""
    dtype = df.schema[col].dataType
    zero = F.lit(0).cast(dtype)
    v = F.coalesce(F.col(col), zero)
    cap = F.greatest(F.coalesce(F.col(cap_col), zero), zero)
    return df.withColumn(col, F.when(v < zero, zero).otherwise(F.least(v, cap)).cast(dtype))


def repair_measures(df: DataFrame) -> DataFrame:
    """Clamps negatives to zero, quality into 0-100 and rejects to at most the units produced.
    Rejects are capped by the repaired production, so negative production zeroes the rejects."""
    out = cap_by_column(df, "units_rejected", "units_produced")
    out = floor_measures(out, ("units_produced",) + S.RESOURCE_COLUMNS)
    return clamp_measures(out, {"quality_test_score": QUALITY_BOUNDS})


def add_date_key(df: DataFrame, date_col: str = "production_date", out: str = "date_id") -> DataFrame:
    """Adds the integer yyyymmdd key of a date column."""
    return df.withColumn(out, date_key(date_col))


def clean_rows(raw: DataFrame, rules: AliasRules, keep: Iterable[str] = ()) -> DataFrame:
    """Cleans every raw batch line column by column, without deduplicating.

    Returns the 22 clean staging columns in declared order, followed by ``keep`` (for example
    ``received_at`` or ``source_file``) passed through unchanged. Nothing in the clean columns
    is null, and no row is dropped.
    """
    keep = tuple(keep)
    df = raw.select(*S.RAW_COLUMNS, *keep)
    df = parse_dates(df)
    df = trim_keys(df)
    df = normalize_codes(df)
    df = canonicalize_columns(df, rules)
    df = normalize_labels(df)
    df = parse_integers(df)
    df = parse_decimals(df)
    df = repair_measures(df)
    df = add_date_key(df)
    return df.select(*S.CLEAN_COLUMNS, *keep)
