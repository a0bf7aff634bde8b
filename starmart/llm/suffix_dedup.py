"""Removes long byte strings that occur earlier in the corpus, keeping the first occurrence.

A position is a repeat if the ``length`` bytes from there also start earlier. How much longer a match is
makes no difference, so suffixes are ordered by their first ``length`` bytes only, and match lengths are
not computed.

One suffix array over a whole corpus would not fit anywhere, and is not needed: suffixes only matter to
each other if they share ``length`` bytes. Every window of ``length`` bytes is filed under the smallest
hash among its short grams, which depends on the window's content alone, so equal windows are filed
together. Windows filed alone in the corpus are unique and never leave their document. Texts that are
whole copies of earlier ones are told by two hashes. The others' windows are sent as pieces of text, equal pieces are merged, and each task orders the suffixes of its pieces. Windows
of a gram with very many occurrences are compared one by one instead, by two hashes of each, in an
aggregate that no frequent passage can overload.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.joins import NO_ID, stored
from starmart.llm.substring_dedup import batched, covered, rows_of
from starmart.llm.words import FACTOR, mixed, run_hashes
from starmart.operators.keys import spread_join

GRAM = 32
SLICE = 2**22
FREQUENT = 20_000
CHUNK_BYTES = 1_000_000
COMPARED = 2**14
PLACES = np.arange(SLICE + 2**20, dtype=np.uint64)
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values, from those of 2, 4, 8, ... values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def filed(text: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of neighbouring windows filed under one gram: its hash, the first window and the end."""
    for begin in range(0, max(len(text) - length + 1, 0), SLICE):
        part = text[begin : begin + SLICE + length - 1]
        grams = run_hashes(BYTE_VALUES[part], GRAM)
        place = PLACES[: len(grams)]
        # The upper bits order the grams, the lower ones say where the first smallest gram is.
        best = sliding_minimum((grams & np.uint64(2**64 - 2**23)) | place, length - GRAM + 1)
        first = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
        hashes = grams[(best[first] & np.uint64(2**23 - 1)).astype(np.int64)]
        yield hashes.view(np.int64), first + begin, np.append(first[1:], len(best)) + begin


def runs_of(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = list(filed(np.frombuffer(text, np.uint8), length))
    return tuple(map(np.concatenate, zip(*found))) if found else tuple(np.empty((3, 0), np.int64))


def repeats(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece of text, in corpus order, whether the window at each start occurs earlier.

    Suffixes are ordered by their first ``length`` bytes, and in text order where these are equal. So
    an earlier equal window, if there is one, is the neighbour before. A window takes ``length`` bytes of
    memory here, so neighbours are compared some at a time instead of in a second, sorted copy."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    counts = sizes - length + 1
    starts = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(text, length)[starts].view(f"S{length}").ravel()
    order = np.argsort(suffixes, kind="stable")
    earlier = np.zeros(len(starts), bool)
    for begin in range(0, len(order) - 1, COMPARED):
        part = order[begin : begin + COMPARED + 1]
        ordered = suffixes[part]
        earlier[part[1:]] = ordered[1:] == ordered[:-1]
    return np.split(earlier, np.cumsum(counts)[:-1])


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``text_col`` (the bytes kept, as binary, since a cut may fall
    inside a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal runs removed).

    A byte is removed if it lies in a string of ``length`` bytes that also starts earlier: in a smaller
    id, or before in the same text. All is judged on the input, and matches never cross texts. Null
    and empty texts have no bytes. A null id is below all others. Rows that repeat an id are in the
    order of a hash of their texts; rows that repeat both get equal results. Other columns of
    ``docs`` are ignored. ``length`` must be at least 40."""
    if length < GRAM + 10:
        raise ValueError(f"length must be at least {GRAM + 10}")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    texts = texts.select("id", F.xxhash64("id", "text").alias("row"), "text")

    def find_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for _, row, text in rows_of(batches):
            grams, count = np.unique(runs_of(text, length)[0], return_counts=True)
            yield grams, np.full(len(grams), row), count.astype(np.int32)

    def find_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for key, row, text, shared, frequent in rows_of(batches):
            grams, first, end = runs_of(text, length)
            some = np.isin(grams, shared)
            pieces = [text[a : b + length - 1] for a, b in zip(first[some].tolist(), end[some].tolist())]
            ids = np.full(len(pieces), key), np.full(len(pieces), row)
            yield grams[some], np.zeros(len(pieces), np.int32), pieces, *ids, first[some].astype(np.int32)
            if len(frequent):
                lone = np.flatnonzero(flags(first, end, np.isin(grams, frequent), len(text)))
                values = BYTE_VALUES[np.frombuffer(text, np.uint8)]
                h = run_hashes(values, length)[lone].view(np.int64)
                v = (run_hashes(values, length, FACTOR + 2)[lone] >> np.uint64(33)).astype(np.int32)
                yield h, v, [None] * len(h), np.full(len(h), key), np.full(len(h), row), lone.astype(np.int32)

    def flags(first: np.ndarray, end: np.ndarray, chosen: np.ndarray, n: int) -> np.ndarray:
        edge = np.zeros(n + 1, np.int32)
        edge[first[chosen]] += 1
        np.add.at(edge, end[chosen], -1)
        return np.cumsum(edge[:n]) > 0

    def find_first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, lone, size, last = [], [], 0, None
        for h, piece, key, row, at in rows_of(batches):
            if size > CHUNK_BYTES and h != last:
                yield first_of(held, lone)
                held, lone, size = [], [], 0
            if piece is None:
                lone.append((row, at, at + 1))
            else:
                held.append((key, row, at, piece))
            size, last = size + (length if piece is None else len(piece)), h
        yield first_of(held, lone)

    def first_of(held: list[tuple], out: list[tuple]) -> pa.RecordBatch:
        held.sort(key=lambda r: r[:3])
        for (_, row, at, _), earlier in zip(held, repeats([r[3] for r in held], length) if held else []):
            edges = np.flatnonzero(np.diff(np.concatenate(([True], earlier, [True]))))
            out += [(row, at + a, at + b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
        columns = zip(*out) if out else [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], ["row", "a", "b"])

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, shared, frequent, copy, a, b in rows_of([batch]):
                gone = np.full(len(text), bool(copy) and len(text) >= length)
                if shared is not None and not copy:
                    grams, first, end = runs_of(text, length)
                    lost = flags(first, end, np.isin(grams, np.concatenate([shared, frequent])), len(text))
                    if a is not None:
                        lost &= ~flags(a, b, np.ones(len(a), bool), len(text))
                    gone = covered(np.flatnonzero(lost), length, len(text))
                spans = int((np.diff(np.append(False, gone).astype(np.int8)) == 1).sum())
                out.append((key, np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), spans))
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["id", "text", "n_bytes", "n_removed", "n_spans"])

    grams = texts.mapInArrow(batched(find_grams, ("h", "row", "n")), "h long, row long, n int")
    several = grams.groupBy("h").agg(F.sum("n").alias("n")).where("n > 1").select("h", (F.col("n") > FREQUENT).alias("frequent"))
    near = (
        spread_join(grams.select("h", "row"), several, ["h"], by=F.col("row"), parts=4)
        .groupBy("row")
        .agg(F.collect_set(F.expr("if(frequent, null, h)")).alias("shared"), F.collect_set(F.expr("if(frequent, h, null)")).alias("frequent"))
    )
    same = [F.xxhash64(F.lit(seed), "text").alias(f"same{seed}") for seed in (1, 2)]
    alike = texts.groupBy(*same).agg(F.min(F.struct("id", "row")).alias("o"), F.count("id").alias("n")).where("n > 1")
    alike = alike.select("same1", "same2", F.col("o.row").alias("first"))
    copies = spread_join(texts.select("row", *same), alike, ["same1", "same2"], by=F.col("row"), parts=4).where("row <> first")
    near = stored(near.join(copies.select("row", F.lit(True).alias("copy")).distinct(), "row", "left"), "shared-grams")
    pieces = texts.join(near.where("copy is null"), "row").select("id", "row", "text", "shared", "frequent")
    pieces = pieces.mapInArrow(batched(find_pieces, ("h", "v", "piece", "id", "row", "at")), "h long, v int, piece binary, id long, row long, at int")
    first = pieces.groupBy("h", "v", "piece").agg(F.min(F.struct("id", "row", "at")).alias("o")).select("h", "piece", "o.*")
    own = first.repartition("h").sortWithinPartitions("h").mapInArrow(find_first, "row long, a int, b int")
    own = own.groupBy("row").agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))
    told = texts.join(near.join(own, "row", "left"), "row", "left").select("id", "text", "shared", "frequent", "copy", "a", "b")
    kept = told.mapInArrow(remove, "id long, text binary, n_bytes long, n_removed long, n_spans long")
    return kept.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), F.col("text").alias(text_col), "n_bytes", "n_removed", "n_spans")
