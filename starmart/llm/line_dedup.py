"""Removal of lines that many documents share (navigation, notices, boilerplate).

Lines are exploded with a normalised key, keys are hashed and counted over documents, lines of
over-frequent keys are dropped everywhere but in one document, and texts are reassembled from
the remaining lines in their old order. Built-in functions only.

Only line hashes and positions are shuffled by key, never the lines themselves. A key that
occurs in a third of all documents is reduced by partial aggregation, and its positions are spread
over several tasks when they are joined with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.joins import NO_ID
from starmart.operators.keys import spread_join

ASCII_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else. Pure ASCII text takes the fast built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: stripped of ASCII white space, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


def _hash128(prefix: str, *cols: Column) -> list[Column]:
    """Two independent 64-bit hashes of the same values."""
    return [F.xxhash64(F.lit(seed), *cols).alias(f"{prefix}{seed}") for seed in (1, 2)]


def drop_frequent_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5, replace: bool = False
) -> DataFrame:
    """Returns ``id_col`` and ``text_col`` of every row with frequent lines removed, plus
    ``n_lines`` (before) and ``n_dropped``. With ``replace`` it returns ``docs`` with its own
    columns and the new texts instead.

    A line's key is the line stripped of ASCII white space with A-Z lower-cased. Keys of at least
    ``min_chars`` code points found under at least ``min_docs`` different ids lose all their lines
    except in the largest id holding them. A null or empty text is one empty line and comes back
    as an empty text. A null id counts as one id below all others. Rows that repeat an id are
    judged one by one, but count as one document. Names of other columns cannot clash."""
    own = [F.struct(*[docs[c] for c in docs.columns]).alias("own")] if replace else []
    base = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *own)
    row_key = _hash128("row", F.col("id"), F.col("text"))
    lines = (
        base.select(F.coalesce("id", F.lit(NO_ID)).alias("id"), *row_key, F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
        .where(F.char_length("line") >= min_chars)
        .withColumn("key", line_key(F.col("line")))
        .where(F.char_length("key") >= min_chars)
        .select("id", "row1", "row2", "pos", *_hash128("key", F.col("key")))
    )
    frequent = (
        lines.groupBy("key1", "key2")
        .agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_docs)
        .select("key1", "key2", "keeper")
    )
    drops = (
        spread_join(lines, frequent, ["key1", "key2"], by=F.col("row1"))
        .where(F.col("id") != F.col("keeper"))
        .groupBy("row1", "row2")
        .agg(F.sort_array(F.collect_set("pos")).alias("drops"))
    )
    judged = base.select("*", *row_key).join(drops, ["row1", "row2"], "left")
    kept = F.when(F.col("drops").isNull(), F.col("text")).otherwise(_without_lines(F.col("text"), F.col("drops")))
    if replace:
        return judged.select(*[kept.alias(c) if c == text_col else F.col("own")[c].alias(c) for c in docs.columns])
    return (
        judged.select(
            F.col("id").alias(id_col),
            kept.alias(text_col),
            (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
            F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def _without_lines(text: Column, drops: Column) -> Column:
    """``text`` without the lines at the ascending positions ``drops``: the slices between them
    are joined, so the work is linear in the number of lines. The one-element arrays bind the
    split lines and the bounds to names, so that they are computed once per text."""

    def between(lines: Column, bounds: Column) -> Column:
        part = lambda i: F.slice(lines, bounds[i] + 2, bounds[i + 1] - bounds[i] - 1)
        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(bounds) - 2), part)), "\n")

    def bounded(lines: Column) -> Column:
        bounds = F.array(F.concat(F.array(F.lit(-1)), drops, F.array(F.size(lines))))
        return F.transform(bounds, lambda b: between(lines, b))[0]

    return F.transform(F.array(F.split(text, "\n", -1)), bounded)[0]
