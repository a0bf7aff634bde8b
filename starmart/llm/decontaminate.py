"""Finds documents that contain benchmark items, by greedy string tiling.

An item counts as leaked when enough of its words lie in passages that the document shares with it,
in whatever order the passages come. Seeds are runs of ``min_match`` words that occur in both; seeds
next to each other on one diagonal make up a common passage. The longest passage whose words are
still free is marked first, and what is left of overlapping ones is tried again, until no passage
of ``min_match`` words is left.

Items are taken in blocks of bounded size, each broadcast to the tasks that read the documents. The
documents are never shuffled, and a longer benchmark means more blocks, not larger ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import run_hashes, word_hashes

BLOCK_WORDS = 2_000_000


def normal_words(text: bytes | None) -> list[bytes]:
    """Words without case or punctuation at their ends, so that quoting or re-flowing an item
    does not hide it."""
    return [w for w in (w.strip(b".,;:!?\"'()[]{}*_") for w in (text or b"").lower().split()) if w]


def tile(item: np.ndarray, doc: np.ndarray, at: np.ndarray, to: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common passages ``(start in item, start in doc, words)``, longest first,
    from all seeds: runs of ``size`` words that start at ``at`` in the item and at ``to`` in the document."""
    order = np.lexsort((at, to - at))
    at, to = at[order], to[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(to) != 1)
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, len(at))) + size - 1
    heap = [(-int(n), int(i), int(j)) for n, i, j in zip(lengths, at[first], to[first])]
    heapq.heapify(heap)
    free_item, free_doc, tiles = np.ones(len(item), bool), np.ones(len(doc), bool), []
    while heap:
        n, i, j = heapq.heappop(heap)
        free = free_item[i : i - n] & free_doc[j : j - n]
        if free.all():
            free_item[i : i - n] = free_doc[j : j - n] = False
            tiles.append((i, j, -n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([0], free, [0]))))
        for a, b in zip(edges[::2], edges[1::2]):
            if b - a >= size:
                heapq.heappush(heap, (int(a - b), i + int(a), j + int(a)))
    return tiles


class Items:
    """One block of benchmark items with an index of their seeds."""

    def __init__(self, rows: list[tuple[int, bytes]], size: int):
        self.ids, self.words, self.size = [], [], size
        for key, text in rows:
            if len(words := word_hashes(normal_words(text))):
                self.ids.append(key)
                self.words.append(words)
        # Items of fewer words than a seed are their own seed.
        seeds = [run_hashes(w, min(size, len(w))) for w in self.words]
        self.short = sorted({len(w) for w in self.words if len(w) < size})
        self.hashes = np.concatenate(seeds) if seeds else np.empty(0, np.uint64)
        self.owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        self.start = np.concatenate([np.arange(len(s)) for s in seeds]) if seeds else np.empty(0, int)
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.owner, self.start = self.hashes[order], self.owner[order], self.start[order]
        self.seen = np.zeros(2**20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def covered(self, doc: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(item, its words, words covered, tiles)`` for each item that shares a seed with ``doc``."""
        for size in [self.size, *self.short]:
            runs = run_hashes(doc, size)
            to = np.flatnonzero(self.seen[runs >> np.uint64(44)])
            low = np.searchsorted(self.hashes, runs[to], "left")
            count = np.searchsorted(self.hashes, runs[to], "right") - low
            to, low, count = to[count > 0], low[count > 0], count[count > 0]
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            to = np.repeat(to, count)
            for k in np.unique(self.owner[entry]):
                if min(self.size, len(self.words[k])) == size:
                    own = self.owner[entry] == k
                    tiles = tile(self.words[k], doc, self.start[entry[own]], to[own], size)
                    yield self.ids[k], len(self.words[k]), sum(n for *_, n in tiles), len(tiles)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_match: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """One row per document and benchmark item of which it covers at least ``min_coverage``:
    ``id_col``, ``item_id_col``, ``coverage`` (share of the item's words), ``n_words`` (of the item)
    and ``n_tiles`` (passages it is spread over).

    Words are compared without case and outer punctuation. Null, empty and punctuation-only texts
    match nothing. An item of fewer than ``min_match`` words must occur whole. Repeated rows are
    judged and returned one by one. Other columns of both tables are ignored."""
    schema = f"{id_col} long, {item_id_col} long, coverage double, n_words long, n_tiles long"
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))

    def against(block: list[tuple[int, bytes]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(shared.value, min_match)
            for batch in batches:
                found = []
                for doc, text in zip(batch.column(0), batch.column(1)):
                    for item, n, covered, tiles in items.covered(word_hashes(normal_words(text.as_py()))):
                        if covered >= min_coverage * n:
                            found.append((doc.as_py(), item, covered / n, n, tiles))
                columns = list(zip(*found)) or [[]] * 5
                types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                names = [id_col, item_id_col, "coverage", "n_words", "n_tiles"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        return texts.mapInArrow(work, schema)

    items = benchmark.select(F.col(item_id_col).cast("long"), F.col(item_text_col).cast("binary"))
    parts = [against(block) for block in blocks(items, BLOCK_WORDS)]
    return reduce(DataFrame.unionAll, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_match: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """The rows of ``docs``, with their own columns, that cover no benchmark item to ``min_coverage``,
    judged as in ``find_leaks``."""
    items = benchmark.select(F.col(item_id_col).cast("long"), F.col(item_text_col).cast("binary"))
    for block in blocks(items, BLOCK_WORDS):
        docs = docs.where(~_leaks(docs, block, min_match, min_coverage)(F.col(text_col).cast("binary")))
    return docs


def _leaks(docs: DataFrame, block: list[tuple[int, bytes]], min_match: int, min_coverage: float):
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @F.pandas_udf("boolean")
    def leaks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        items = Items(shared.value, min_match)
        for part in texts:
            found = (items.covered(word_hashes(normal_words(text))) for text in part)
            yield pd.Series([any(covered >= min_coverage * n for _, n, covered, _ in each) for each in found], dtype=bool)

    return leaks


def blocks(items: DataFrame, words: int) -> Iterator[list[tuple[int, bytes]]]:
    """The items in lists of about ``words`` words each; the driver holds one partition at a time."""
    block, held = [], 0
    for item, text in items.toLocalIterator():
        block.append((item, bytes(text or b"")))
        held += len(block[-1][1].split())
        if held >= words:
            yield block
            block, held = [], 0
    if block:
        yield block
