"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Under each random order of all shingles, both the
smallest and the largest of a set are kept: two sets agree in either with the probability of their
Jaccard similarity, so half as many orders give a signature of the same length. Signatures are cut
into bands, and documents that agree in a whole band are candidates.

Copies with equal sets are one candidate. Candidates are gathered into loose groups, inside which
all pairs are confirmed on the full sets by counting common shingles with matrix products. A group
larger than a block is compared block by block, in separate tasks. Blocks are limited by documents and
by shingles. Only links that connect something leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components, spanning_links
from starmart.llm.joins import NO_ID, stored, unused
from starmart.llm.substring_dedup import rows_of
from starmart.llm.words import mixed, run_hashes, word_hashes
from starmart.operators.keys import spread_join

BANDS, ROWS = 30, 5
#: Documents and shingles in a block, as a rule.
BLOCK, BLOCK_SHINGLES = 1500, 1_000_000
ORDERS = np.random.default_rng(11).integers(1, 2**63, BANDS * ROWS // 2, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, without regard to the case of A-Z; of all words
    together if there are fewer."""
    words = word_hashes(text.lower().split())
    return np.unique(mixed(run_hashes(words, min(size, len(words))))) if len(words) else words


def bands(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the min-max signature."""
    low, high = np.full(len(ORDERS), 2**64 - 1, np.uint64), np.zeros(len(ORDERS), np.uint64)
    for i in range(0, len(shingles), 4096):
        ordered = shingles[i : i + 4096] * ORDERS[:, None]
        low, high = np.minimum(low, ordered.min(axis=1)), np.maximum(high, ordered.max(axis=1))
    signature = mixed(np.concatenate([low, high])).reshape(ROWS, BANDS)
    return mixed((signature * np.arange(1, 2 * ROWS, 2, dtype=np.uint64)[:, None]).sum(axis=0))


def similar(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``a`` and ``b`` have a Jaccard similarity of at least ``percent``."""
    members = np.concatenate([*a, *b])
    row = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in (*a, *b)])
    _, column, count = np.unique(members, return_inverse=True, return_counts=True)
    column, row = column[count[column] > 1], row[count[column] > 1]
    number = np.cumsum(np.bincount(column, minlength=1) > 0) - 1
    order = np.argsort(column := number[column], kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(a) + len(b), 4096), np.float32)
        has[row[part], column[part] - start] = 1
        common += has[: len(a)] @ has[len(a) :].T
    sizes = np.array([len(s) for s in (*a, *b)])
    either = sizes[: len(a), None] + sizes[None, len(a) :] - common
    return 100 * common.astype(np.int64) >= percent * either.astype(np.int64)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id`` (the smallest id reachable by
    links, itself included) and ``kept`` (whether that is its own id).

    Documents are linked if their sets of ``shingle``-word runs have a Jaccard similarity of at least
    ``percent`` in a hundred; a text of fewer words is one run. Words are split at ASCII white
    space, and A-Z are lower-cased. Documents without words are linked with nothing. Rows that
    repeat an id count as one document. A null id is below all others. Other columns are ignored.
    A pair just at the limit is missed with a probability below one in 100,000."""
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, shingle) for _, text in rows_of([batch])]
            marks = [[int(s.sum()) >> 1, int(mixed(s).sum()) >> 1] if len(s) else [0, 0] for s in sets]
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([m[0] for m in marks], pa.int64()),
                pa.array([m[1] for m in marks], pa.int64()),
                pa.array([bands(s).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "mark1", "mark2", "bands"])

    signed = stored(texts.mapInArrow(sign, "id long, n long, mark1 long, mark2 long, bands array<long>"), "signatures")
    links = components(_stars(signed.where("n > 0")))  # its loose groups hold every linked pair
    members = links.union(links.select("component", "component")).distinct()
    members = members.join(signed.groupBy("id").agg(F.max("n").alias("n")), "id")
    blocks = F.ceil(F.greatest(F.count("id") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    sizes = members.groupBy("component").agg(blocks.alias("blocks"))
    placed = (
        spread_join(members, sizes, ["component"], by=F.col("id"), parts=4)
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own")
    )

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, i, j), rows in groups(batches, 3):
            ids, sets = np.array([r[1] for r in rows]), [shingle_set(r[2], shingle) for r in rows]
            first = np.array([r[0] == i for r in rows])
            second = first if i == j else ~first
            linked = similar([s for s, f in zip(sets, first) if f], [s for s, f in zip(sets, second) if f], percent)
            a, b = spanning_links(linked, ids[first], ids[second])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    grouped = texts.join(placed, "id").select("component", "i", "j", "own", "id", "text")
    grouped = grouped.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
    found = components(grouped.mapInArrow(confirm, "a long, b long"))
    classes = signed.where("n > 0").groupBy("mark1", "mark2").agg(F.min("id").alias("first"))
    classes = classes.join(found.withColumnRenamed("id", "first"), "first", "left")
    classes = classes.select("mark1", "mark2", F.coalesce("component", "first").alias("component"))
    some = spread_join(signed.where("n > 0").select("id", "n", "mark1", "mark2"), classes, ["mark1", "mark2"], by=F.col("id"), parts=4)
    every = some.select("id", "n", "component").union(signed.where("n = 0").select("id", "n", "id"))
    own = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return every.select(
        own("id").alias(id_col), F.col("n").alias("n_shingles"), own("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, with their own columns, without near duplicates: of each group of linked
    documents the smallest id stays. Rows that repeat both id and text stay once. Options are those
    of ``near_duplicates``."""
    gone = near_duplicates(docs, id_col, text_col, **options).where("not kept").select(F.col(id_col).alias("gone")).distinct()
    left, row = docs.join(gone, docs[id_col] == gone["gone"], "left_anti"), unused("row", docs)
    return left.withColumn(row, F.xxhash64(id_col, text_col)).dropDuplicates([id_col, row]).drop(row)


def _stars(signed: DataFrame) -> DataFrame:
    """Links from each set to the smallest id in each of its bands' buckets."""
    distinct = signed.groupBy("mark1", "mark2").agg(F.min("id").alias("id"), F.min_by("bands", "id").alias("bands"))
    banded = distinct.select("id", F.posexplode("bands").alias("band", "h"))
    first = banded.groupBy("band", "h").agg(F.min("id").alias("b"), F.count("id").alias("size")).where("size > 1").drop("size")
    return spread_join(banded, first, ["band", "h"], by=F.col("id"), parts=4).select(F.col("id").alias("a"), "b")


def groups(batches: Iterable[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows of sorted batches by their first ``n_keys`` columns, with the other columns."""
    key, rows = None, []
    for row in rows_of(batches):
        if row[:n_keys] != key:
            if rows:
                yield key, rows
            key, rows = row[:n_keys], []
        rows.append(row[n_keys:])
    if rows:
        yield key, rows
