"""Keys, deduplication and conflict handling.

* ``dedupe_at_grain`` keeps one row per key, the smallest by an explicit order, so the survivor
  never depends on partitioning. Catalyst plans ``row_number() == 1`` as a partial top-1 before
  the shuffle and a final one after it, so a key with millions of copies is collapsed map-side.
* ``assign_surrogate_keys`` numbers members densely in natural-key order without sending the
  table through one task: range-partition, sort inside partitions, checkpoint, count per
  partition, then add each partition's running offset.
* ``insert_if_absent`` is the conflict-ignoring insert of a dimension or fact load.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.storage import ensure_checkpoint_dir, written_once


def _cols(names: Iterable[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def distinct_members(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct attribute tuples (aggregated partially before the shuffle)."""
    return df.select(*cols).distinct()


def dedupe_at_grain(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per ``keys``: the first by ``order_by`` (default: all other columns, ascending,
    nulls first), so the survivor is deterministic."""
    if order_by is None:
        order_by = [c for c in df.columns if c not in keys]
    if not order_by:
        return df.select(*keys).distinct()
    w = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def pick_one_per_key(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], few_copies: bool = False) -> DataFrame:
    """One row per key carrying the smallest tuple of ``value_cols``, taken together from one
    row. An aggregate (partial, then final), so a hot key is collapsed before the shuffle.

    To collapse rows, a task must sort all it has read, which large tasks do on disk. Where most keys
    have one row there is nothing to gain by it: with ``few_copies`` rows are dealt out by key first
    and sorted once, in partitions of the shuffle's size."""
    if few_copies:
        df = df.repartition(*keys)
    packed = F.min(F.struct(*[F.col(c) for c in value_cols])).alias("_v")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def assign_surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    id_col: str,
    start: int | Column = 1,
) -> DataFrame:
    """Adds ``id_col`` numbering the rows of ``df`` densely from ``start`` in ascending order of
    ``natural_key`` (strings compare by code point). ``natural_key`` must be unique in ``df``.

    The numbering is a global order without a global sort in one task: rows are range-
    partitioned and sorted inside each partition, the result is checkpointed (range bounds are
    sampled, so a recomputation could move rows between partitions), and each row's id is its
    partition's offset plus its position in the partition. Only one count per partition
    reaches the driver.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    key_cols = [F.col(c).asc_nulls_first() for c in natural_key]
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    staged = (
        df.repartitionByRange(*key_cols)
        .sortWithinPartitions(*key_cols)
        .withColumn("__sk_pid", F.spark_partition_id())
        .withColumn("__sk_pos", F.monotonically_increasing_id())
    )
    staged = staged.withColumn("__sk_pos", F.col("__sk_pos") - F.shiftleft(F.col("__sk_pid").cast(T.LongType()), 33))
    staged = staged.checkpoint(eager=True)
    counts = {r["__sk_pid"]: r["n"] for r in staged.groupBy("__sk_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if offsets:
        offset_of = F.element_at(F.array(*[F.lit(o).cast(T.LongType()) for o in offsets]), F.col("__sk_pid") + 1)
    else:
        offset_of = F.lit(0).cast(T.LongType())
    ident = (start_col.cast(T.LongType()) + offset_of + F.col("__sk_pos")).cast(T.LongType())
    return staged.withColumn(id_col, ident).drop("__sk_pid", "__sk_pos")


def insert_if_absent(existing: DataFrame | None, incoming: DataFrame, key: Sequence[str], order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Rows of ``incoming`` to insert into a table holding ``existing``: one per key (the first
    by ``order_by``), and only for keys the table lacks. Conflicts are ignored, never updated."""
    fresh = dedupe_at_grain(incoming, key, order_by)
    if existing is None:
        return fresh
    return fresh.join(existing.select(*key).distinct(), on=list(key), how="left_anti")


def lookup_keys(
    df: DataFrame, dim: DataFrame, on: Sequence[str], id_col: str | Sequence[str], hot: Sequence[object] = ()
) -> DataFrame:
    """Attaches dimension columns (a surrogate key) by an inner equi-join on a key that is
    unique in ``dim``.

    ``hot`` lists values of a one-column key known to hold a large share of ``df`` (such as the
    placeholder shared by all blank batch numbers). Rows with those values are joined against
    a broadcast of their dimension rows, which are at most ``len(hot)`` rows because the key
    is unique, while all other rows take the ordinary (shuffle or broadcast) join. A hot value
    therefore never lands in one join task."""
    extra = [id_col] if isinstance(id_col, str) else list(id_col)
    dim = dim.select(*on, *extra)
    if not hot:
        return df.join(dim, on=list(on), how="inner")
    if len(on) != 1:
        raise ValueError("hot values are supported for one-column keys")
    key = F.col(on[0])
    is_hot = key.isin(list(hot))
    hot_rows = df.where(is_hot).join(F.broadcast(dim.where(is_hot)), on=list(on), how="inner")
    cold_rows = df.where(~is_hot).join(dim.where(~is_hot), on=list(on), how="inner")
    return hot_rows.unionByName(cold_rows)


def spread_join(rows: DataFrame, keys: DataFrame, on: Sequence[str], by: Column, parts: int = 16) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, in which ``on`` is unique, without sending all rows of
    one key to one task: rows are dealt over ``parts`` parts by a hash of ``by``, and every key
    is repeated for each part."""
    return (
        rows.withColumn("part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
        .join(keys.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), [*on, "part"])
        .drop("part")
    )


def stored_key_join(rows: DataFrame, keys: DataFrame, on: Sequence[str], by: Column, few: int = 500_000) -> DataFrame:
    """``spread_join`` with ``keys`` stored first, so that they are counted and formed once. Up to ``few`` of them are
    sent to all tasks, and the rows stay where they are."""
    keys = written_once(keys, "join-keys")
    return rows.join(F.broadcast(keys), list(on)) if keys.count() <= few else spread_join(rows, keys, on, by)


def max_id(df: DataFrame | None, id_col: str) -> int:
    """Largest id of a table, 0 when it is empty or absent (one aggregate row to the driver)."""
    if df is None:
        return 0
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
