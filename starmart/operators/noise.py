"""Reproducible dirt for testing cleansing pipelines at scale, and planned-production grids.

Each injector corrupts chosen columns of any table at a fixed rate. The choice for a (row,
column) pair is a hashed draw of the seed, a tag (the column name, ``alias`` or ``dup``) and a
row key (see ``starmart.functions.draws``), so the output is the same on every run and under any
partitioning. Lanes of one draw are used for independent decisions on the same column:
0 blank, 1 padding or outlier, 2 case change, 3 case form.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.functions.draws import draw_digest, drawn, lane
from starmart.functions.text import alternating_case, letter_title_case
from starmart.operators.keys import assign_surrogate_keys

SEED = 42
# Default rates of each kind of dirt.
BLANK_RATE = 0.0
PADDING_RATE = 0.12
CASE_RATE = 0.18
ALIAS_RATE = 0.20
OUTLIER_RATE = 0.01
DUPLICATE_RATE = 0.01
# Outlier value of the quality score.
QUALITY_OUTLIER = 150
# Decimal places of delivered measures.
DELIVERED_SCALE = {"quality_test_score": 2, "water_liters": 1, "carbon_emissions_kg_co2e": 3, "waste_kg": 3, "energy_kwh": 3}


DRAW_PREFIX = "_draw_"


def _digest(df: DataFrame, seed: int, tag: str, row_key: str) -> Column:
    """The draw digest of ``tag``: a precomputed ``_draw_<tag>`` column when ``with_draws``
    added one (so several injectors share one hash), else computed here."""
    name = f"{DRAW_PREFIX}{tag}"
    return F.col(name) if name in df.columns else draw_digest(seed, tag, row_key)


def with_draws(df: DataFrame, tags: Iterable[str], seed: int = SEED, row_key: str = "row_key") -> DataFrame:
    """Adds one digest column per tag for injectors applied in sequence to share."""
    return df.withColumns({f"{DRAW_PREFIX}{t}": draw_digest(seed, t, row_key) for t in tags})


def add_row_key(df: DataFrame, cols: Sequence[str] = S.GRAIN, out: str = "row_key") -> DataFrame:
    """Adds a text row key joining ``cols`` with ``|`` (dates as yyyy-MM-dd)."""
    parts = [
        F.date_format(F.col(c), "yyyy-MM-dd") if isinstance(df.schema[c].dataType, T.DateType) else F.col(c).cast(T.StringType())
        for c in cols
    ]
    return df.withColumn(out, F.concat_ws("|", *parts))


def inject_blanks(df: DataFrame, cols: Iterable[str], p: float = BLANK_RATE, seed: int = SEED, row_key: str = "row_key") -> DataFrame:
    """Replaces values (text columns) with '' at rate ``p``. The default rate changes nothing."""
    if p <= 0:
        return df
    return df.withColumns(
        {c: F.when(drawn(_digest(df, seed, c, row_key), 0, p), F.lit("")).otherwise(F.col(c)) for c in cols}
    )


def inject_padding(df: DataFrame, cols: Iterable[str], p: float = PADDING_RATE, seed: int = SEED, row_key: str = "row_key") -> DataFrame:
    """Surrounds values with two leading and three trailing spaces at rate ``p``; null stays null."""
    return df.withColumns(
        {
            c: F.when(F.col(c).isNotNull() & drawn(_digest(df, seed, c, row_key), 1, p), F.concat(F.lit("  "), F.col(c), F.lit("   "))).otherwise(F.col(c))
            for c in cols
        }
    )


def case_form(c: Column, pick: Column) -> Column:
    """One of four case forms chosen by ``pick`` in [0, 1): lower, upper, title, alternating."""
    k = F.floor(pick * 4)
    return (
        F.when(k == 0, F.lower(c)).when(k == 1, F.upper(c)).when(k == 2, letter_title_case(c)).otherwise(alternating_case(c))
    )


def inject_case_noise(df: DataFrame, cols: Iterable[str], p: float = CASE_RATE, seed: int = SEED, row_key: str = "row_key") -> DataFrame:
    """Changes the letter case of values at rate ``p`` into one of four forms chosen evenly.
    Null and empty values pass through."""
    out = {}
    for c in cols:
        digest = _digest(df, seed, c, row_key)
        hit = F.col(c).isNotNull() & (F.col(c) != "") & drawn(digest, 2, p)
        out[c] = F.when(hit, case_form(F.col(c), lane(digest, 3))).otherwise(F.col(c))
    return df.withColumns(out)


def inject_aliases(
    df: DataFrame, col: str, variants: DataFrame, p: float = ALIAS_RATE, seed: int = SEED, row_key: str = "row_key"
) -> DataFrame:
    """Swaps a value that has known variants for one of them (chosen evenly) at rate ``p``.
    ``variants`` holds ``canonical`` values and the array of their alternative spellings, ``variants``."""
    columns = df.columns
    df = df.join(variants.select(F.col("canonical").alias(col), F.col("variants").alias("_variants")), col, "left")
    options = F.col("_variants")
    digest = _digest(df, seed, "alias", row_key)
    idx = (F.floor(lane(digest, 1) * F.size(options)) + 1).cast(T.IntegerType())
    hit = options.isNotNull() & (F.size(options) > 0) & drawn(digest, 0, p)
    return df.withColumn(col, F.when(hit, F.element_at(options, idx)).otherwise(F.col(col))).select(*columns)


def inject_outliers(
    df: DataFrame,
    negate: Iterable[str] = S.COUNT_COLUMNS + S.RESOURCE_COLUMNS,
    fixed: Mapping[str, object] | None = None,
    p: float = OUTLIER_RATE,
    seed: int = SEED,
    row_key: str = "row_key",
) -> DataFrame:
    """Per column independently at rate ``p``: ``negate`` columns become -abs(value), ``fixed``
    columns take a fixed impossible value (quality 150 by default)."""
    fixed = {"quality_test_score": QUALITY_OUTLIER} if fixed is None else fixed
    out = {}
    for c in negate:
        out[c] = F.when(drawn(_digest(df, seed, c, row_key), 1, p), -F.abs(F.col(c))).otherwise(F.col(c))
    for c, v in fixed.items():
        dtype = df.schema[c].dataType
        out[c] = F.when(drawn(_digest(df, seed, c, row_key), 1, p), F.lit(v).cast(dtype)).otherwise(F.col(c))
    return df.withColumns(out)


def inject_duplicates(df: DataFrame, p: float = DUPLICATE_RATE, seed: int = SEED, row_key: str = "row_key", copies_col: str | None = "copies") -> DataFrame:
    """Emits each row once, or twice (an exact copy) at rate ``p``."""
    copies = F.when(drawn(_digest(df, seed, "dup", row_key), 0, p), F.lit(2)).otherwise(F.lit(1)).cast(T.IntegerType())
    out = df.withColumn("_copies", copies).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    out = out.drop("_copy")
    return out.withColumnRenamed("_copies", copies_col) if copies_col else out.drop("_copies")


def make_dirty(clean: DataFrame, region_variants: DataFrame, seed: int = SEED) -> DataFrame:
    """Typed clean batch rows -> raw all-text delivery lines with every kind of dirt.

    Numbers: outliers, then rounding to the delivered scale (half to even) and plain text.
    Text: region aliases, blanks (rate 0), padding, then case noise. Dates: yyyy-MM-dd, never
    corrupted. Last, some rows are duplicated. Each stage is one projection."""
    df = with_draws(add_row_key(clean), S.TEXT_COLUMNS + S.MEASURES + ("alias", "dup"), seed=seed)
    df = inject_outliers(df, seed=seed)
    rounded = {c: F.bround(F.col(c), s).cast(T.StringType()) for c, s in DELIVERED_SCALE.items()}
    rounded.update({c: F.col(c).cast(T.StringType()) for c in S.COUNT_COLUMNS})
    rounded["production_date"] = F.date_format("production_date", "yyyy-MM-dd")
    df = df.withColumns(rounded)
    df = inject_aliases(df, "region", region_variants, seed=seed)
    df = inject_blanks(df, S.TEXT_COLUMNS + S.MEASURES, seed=seed)
    df = inject_padding(df, S.TEXT_COLUMNS, seed=seed)
    df = inject_case_noise(df, S.TEXT_COLUMNS, seed=seed)
    df = inject_duplicates(df, seed=seed, copies_col=None)
    return df.select(*S.RAW_COLUMNS)


def as_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Columns as delivered text: dates yyyy-MM-dd, numbers in plain notation."""
    out = {}
    for c in cols:
        t = df.schema[c].dataType
        out[c] = F.date_format(F.col(c), "yyyy-MM-dd") if isinstance(t, T.DateType) else F.col(c).cast(T.StringType())
    return df.withColumns(out)


def before_after(after: DataFrame, cols: Sequence[str], row_key: str = "row_key") -> DataFrame:
    """Long (row_key, column_name, before, after) view of an injector's effect: ``after``
    holds the original values as ``_b_<column>`` beside the injected ``<column>``."""
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_b_{c}").alias("before"), F.col(c).alias("after")) for c in cols
    ]
    return after.select(row_key, F.inline(F.array(*pairs)))


def calendar_grid(
    plants: DataFrame,
    products: DataFrame,
    start: _dt.date,
    end: _dt.date,
    shifts: Sequence[str] = ("A", "B", "C"),
    rows_per_partition: int = 2_000_000,
) -> DataFrame:
    """Every day of [start, end] for every plant, product and shift.

    The output is every combination by purpose. Product rows are spread over partitions sized for
    the output, and each meets all plants and expands into its days and shifts."""
    n_products = products.count()
    days = (end - start).days + 1
    total = n_products * plants.count() * max(days, 0) * len(shifts)
    parts = max(1, min(n_products, -(-total // rows_per_partition)))
    grid = (
        products.select("product_id")
        .repartition(parts, "product_id")
        .crossJoin(plants.select(F.col("plant_id").cast(T.LongType())))
        .withColumn("production_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .withColumn("shift", F.explode(F.array(*[F.lit(s) for s in shifts])))
    )
    return grid.select("production_date", "plant_id", "product_id", "shift")


def mint_batch_numbers(grid: DataFrame, out: str = "batch_number") -> DataFrame:
    """Numbers grid slots B-yyyymmdd-nnnnnnn from one counter over the whole grid, ordered by
    date, plant, product and shift; the counter is zero-padded to at least seven digits and
    never truncated."""
    key = ("production_date", "plant_id", "product_id", "shift")
    numbered = assign_surrogate_keys(grid, key, "_n", 1)
    number = F.format_string("B-%s-%07d", F.date_format("production_date", "yyyyMMdd"), F.col("_n"))
    return numbered.select(*key, number.alias(out))
