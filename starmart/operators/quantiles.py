"""Exact grouped medians without gathering a group into one task.

All rows are numbered in one global (group, value) order by ``assign_surrogate_keys``, which
range-partitions the data so that even a group holding a third of the rows is spread over many
partitions. Each group's first position and size then locate its middle one or two rows, which
are fetched by an equi-join on position. The positions are stored first: while they are few they are sent to
all tasks, and the numbered rows do not move again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.keys import assign_surrogate_keys, spread_join
from starmart.sources.storage import written_once


def exact_group_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "median"
) -> DataFrame:
    """Median of ``value_col`` per group (mean of the two middle values for an even count);
    null values are ignored. Returns ``group_cols`` and ``out_col`` (double)."""
    groups = list(group_cols)
    # Equal values may stand in any order. A byte of their rows' hash is enough to spread them over partitions.
    spread = F.shiftright(F.xxhash64(*df.columns), 56).cast(T.ByteType()).alias("_t")
    keyed = df.where(F.col(value_col).isNotNull()).select(*groups, F.col(value_col).cast(T.DoubleType()).alias("_v"), spread)
    ranked = assign_surrogate_keys(keyed, (*groups, "_v", "_t"), "_pos", start=0)
    bounds = ranked.groupBy(*groups).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    lo = (F.col("_first") + F.floor((F.col("_n") - 1) / 2)).cast(T.LongType())
    hi = (F.col("_first") + F.floor(F.col("_n") / 2)).cast(T.LongType())
    targets = bounds.select(*groups, F.explode(F.array_distinct(F.array(lo, hi))).alias("_pos"))
    middle = ranked.select("_pos", "_v").join(written_once(targets, "middle-positions"), "_pos")
    return middle.groupBy(*groups).agg(((F.min("_v") + F.max("_v")) / 2).alias(out_col))


def exact_percent_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "pct_rank"
) -> DataFrame:
    """Adds ``out_col`` = (r - 1) / (n - 1) per group, where r is 1 + the number of rows in the
    group with a smaller value (ties share r) and n the group size; 0 for a group of one row.

    Rows get global positions in (group, value) order as in ``exact_group_median``; r - 1 is the
    first position of the row's value minus the first position of its group. Those two minima
    are aggregates (partial before the shuffle), so no group or tie is sorted in one task. Only values
    that occur several times need the second one, and hot groups are spread when joined."""
    groups = list(group_cols)
    keyed = df.withColumn("_t", F.xxhash64(*df.columns))
    ranked = assign_surrogate_keys(keyed, (*groups, value_col, "_t"), "_pos", start=0)
    per_group = ranked.groupBy(*groups).agg(F.min("_pos").alias("_gfirst"), F.count(F.lit(1)).alias("_n"))
    per_value = ranked.groupBy(*groups, value_col).agg(F.min("_pos").alias("_vfirst"), F.count(F.lit(1)).alias("_ties"))
    ties = per_value.where(F.col("_ties") > 1).drop("_ties")
    out = spread_join(ranked, per_group, groups, by=F.col("_pos")).join(ties, [*groups, value_col], "left")
    first = F.coalesce("_vfirst", "_pos")
    pct = F.when(F.col("_n") > 1, (first - F.col("_gfirst")).cast(T.DoubleType()) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return out.withColumn(out_col, pct).drop("_t", "_pos", "_gfirst", "_n", "_vfirst")
