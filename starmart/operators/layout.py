"""Storage order for tables that are searched by several columns.

Sorting by one column helps its own searches only. Here rows are ordered along a space-filling curve
over an ordered column and several columns that are searched for single values: the curve takes the
first bit of each column's place, then the second of each, and so on. Every file then covers a small
part of every column. Bloom filters tell which files lack a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 5


def places(df: DataFrame, ordered: str, exact: Sequence[str]) -> list[Column]:
    """A number of ``BITS`` bits for each column: for ``ordered``, a numeric one, which of equally filled
    ranges holds the value; for the others a hash."""
    cuts = df.select(ordered).approxQuantile(ordered, [k / 2**BITS for k in range(1, 2**BITS)], 0.005)
    rank = sum(((F.col(ordered) > cut).cast("int") for cut in sorted(set(cuts))), F.lit(0))
    return [rank, *[F.pmod(F.xxhash64(c), F.lit(2**BITS)).cast("int") for c in exact]]


def along_curve(df: DataFrame, ordered: str, exact: Sequence[str], rows_per_file: int = 2_000_000, min_files: int = 64) -> DataFrame:
    """``df`` along the curve, in files of at most about ``rows_per_file`` rows, but at least ``min_files``. Their
    number is a power of two, so that every file has whole ranges and hashes to itself."""
    by_column = places(df, ordered, exact)
    bits = [F.shiftright(place, bit).bitwiseAND(1) for bit in reversed(range(BITS)) for place in by_column]
    curve = sum((F.shiftleft(b, k) for k, b in enumerate(reversed(bits))), F.lit(0))
    file_bits = min(len(bits), (max(min_files, df.count() // rows_per_file + 1) - 1).bit_length())
    part = F.shiftright("curve", len(bits) - file_bits)
    return df.withColumn("curve", curve).repartitionByRange(2**file_bits, part).sortWithinPartitions("curve", ordered).drop("curve")


def bloom_filters(columns: Sequence[str]) -> dict[str, str]:
    """Writer options that give ``columns`` a Bloom filter of fitting size in each row group."""
    return {"parquet.bloom.filter.adaptive.enabled": "true"} | {f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}
