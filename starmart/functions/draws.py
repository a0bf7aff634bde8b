"""Reproducible pseudo-random draws for noise injection and sampling.

A draw is a pure function of a seed, a tag (usually a column name) and a row key, so the
same row gets the same draw on every run and under any partitioning, unlike ``rand(seed)``.
The md5 of ``seed|tag|row_key`` gives 32 hex digits, read as four independent 8-digit lanes,
each mapped to a uniform value in [0, 1).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import col_of

LANES = 4


def draw_digest(seed: int, tag: str, row_key: str | Column) -> Column:
    return F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(tag), col_of(row_key)))


def lane(digest: Column, k: int) -> Column:
    """Uniform draw in [0, 1) from lane ``k`` (0-3) of an md5 hex digest."""
    if not 0 <= k < LANES:
        raise ValueError(f"lane must be in 0..{LANES - 1}, got {k}")
    hex8 = F.substring(digest, 8 * k + 1, 8)
    return F.conv(hex8, 16, 10).cast(T.LongType()).cast(T.DoubleType()) / F.lit(float(1 << 32))


def drawn(digest: Column, k: int, p: float) -> Column:
    """``lane(digest, k) < p``, told from the hex digits themselves, which order like the number they stand for."""
    bound = math.ceil(p * (1 << 32))
    if not 0 < bound < 1 << 32:
        return lane(digest, k) < p
    return F.substring(digest, 8 * k + 1, 8) < f"{bound:08x}"


def uniform(seed: int, tag: str, row_key: str | Column, k: int = 0) -> Column:
    return lane(draw_digest(seed, tag, row_key), k)
