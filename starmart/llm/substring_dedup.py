"""Removes long runs of words that an earlier document already has.

A window is ``window`` neighbouring words. Comparing the windows at all positions would shuffle the
corpus many times over, so documents first meet by anchors: shorter runs that start at the cover
positions of a fixed period. Any two positions of a difference cover's period reach cover positions
by a common shift, so two equal windows always share an anchor, wherever they start. Only windows
around anchors found in several documents are then hashed whole and compared.

A window stays in the smallest id that has it. Each id is told which of its windows are its own; the
other candidates go. So a passage that a third of all documents share costs one row per document
before aggregation and one after it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.joins import NO_ID, stored
from starmart.llm.words import FACTOR, run_hashes, word_hashes
from starmart.operators.keys import spread_join

#: Difference covers by period: every number is a difference of two members, modulo the period.
COVERS = {7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}
ROWS_AT_ONCE = 200_000


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least a third of the window."""
    period = max((p for p in COVERS if 3 * (window - p + 1) >= window), default=0)
    return (period, COVERS[period]) if period else (1, (0,))


def around(positions: np.ndarray, before: int, n: int) -> np.ndarray:
    """The places from ``before`` before each position up to it, as flags for ``n`` places."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, np.clip(positions - before, 0, n), 1)
    np.add.at(edge, np.clip(positions + 1, 0, n), -1)
    return np.cumsum(edge[:n]) > 0


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Flags for ``n`` places that lie within ``length`` from a start."""
    return around(starts + length - 1, length - 1, n)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``text_col`` (the words kept, joined by one space),
    ``n_words`` and ``n_removed``.

    Words are runs without ASCII white space. A word is removed if it lies in a window whose words
    also stand, in this order, in a document with a smaller id; all is judged on the input. Null
    and empty texts have no words. A null id is below all others. Rows that repeat an id count as one
    document and so remove nothing from each other. Other columns of ``docs`` are ignored."""
    period, cover = cover_for(window)
    length = window - period + 1
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def find_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, text in rows_of(batches):
            hashes = run_hashes(word_hashes(text.split()), length)
            at = np.flatnonzero(np.isin(np.arange(period), cover)[np.arange(len(hashes)) % period])
            yield hashes[at].view(np.int64), np.full(len(at), key), at.astype(np.int32)

    def find_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, text, anchors in rows_of(batches):
            first, second, near = windows(text.split(), anchors)
            own = np.unique(first[near], return_index=True)[1]
            yield first[near][own], second[near][own], np.full(len(own), key)

    def windows(words: list[bytes], anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Two hashes of each window, and the starts of those that hold a shared anchor."""
        hashes = word_hashes(words)
        first, second = run_hashes(hashes, window), run_hashes(hashes, window, FACTOR + 2)
        return first.view(np.int64), (second >> np.uint64(33)).astype(np.int32), np.flatnonzero(around(anchors, period - 1, len(first)))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, anchors, own in rows_of([batch]):
                words = text.split()
                gone = np.zeros(len(words), bool)
                if anchors is not None:
                    first, _, near = windows(words, anchors)
                    lost = near if own is None else near[~np.isin(first[near], own)]
                    gone = covered(lost, window, len(words))
                kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
                out.append((key, kept, len(words), int(gone.sum())))
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64())
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["id", "text", "n_words", "n_removed"])

    anchors = texts.mapInArrow(batched(find_anchors, ("h", "id", "at")), "h long, id long, at int")
    shared = anchors.groupBy("h").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("h")
    near = spread_join(anchors, shared, ["h"], by=F.col("id"), parts=4).groupBy("id").agg(F.collect_list("at").alias("anchors"))
    near = stored(near, "shared-anchors")
    candidates = texts.join(near, "id").select("id", "text", "anchors").mapInArrow(batched(find_windows, ("w", "v", "id")), "w long, v int, id long")
    own = candidates.groupBy("w", "v").agg(F.min("id").alias("id")).groupBy("id").agg(F.collect_list("w").alias("own"))
    told = texts.join(near.join(own, "id", "left"), "id", "left").select("id", "text", "anchors", "own")
    kept = told.mapInArrow(remove, "id long, text binary, n_words long, n_removed long")
    return kept.select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), F.col("text").cast("string").alias(text_col), "n_words", "n_removed"
    )


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows with lists as arrays."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple((v.values.to_numpy() if v.is_valid else None) if isinstance(v, pa.ListScalar) else v.as_py() for v in row)


def batched(find, names: tuple[str, ...]):
    """Joins what ``find`` yields for single documents, arrays or lists of bytes, into larger batches."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for columns in find(batches):
            held.append(columns)
            n += len(columns[0])
            if n >= ROWS_AT_ONCE:
                yield joined(held)
                held, n = [], 0
        if held:
            yield joined(held)

    def joined(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([column(c) for c in zip(*held)], names)

    def column(parts: tuple) -> pa.Array:
        if isinstance(parts[0], list):
            return pa.array([x for part in parts for x in part], pa.binary())
        return pa.array(np.concatenate(parts))

    return work
