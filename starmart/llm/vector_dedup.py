"""Near-duplicate vectors by an inverted multi-index.

Vectors are cut in two halves with a codebook each; a cell is a pair of codewords, so two small
codebooks make a fine grid. Each vector visits cells in the order of their distance from it, by the
multi-sequence algorithm, until further cells are unlikely to hold a vector within the wanted
cosine. What is met there is verified in double precision. Visits need not be mutual, so a link counts for
the visited vector too, unless that one finds it by its own visit.

How far to go is measured beforehand: vectors of a bounded sample get artificial neighbours right at
the limit, and the stopping distance is the one that reaches ``recall`` of them. Real neighbours are
mostly closer, so recall on them is higher. Equal vectors are compared once, and full cells are
compared in blocks, in separate tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components, spanning_links
from starmart.llm.joins import NO_ID
from starmart.llm.minhash import groups
from starmart.llm.substring_dedup import rows_of
from starmart.operators.keys import spread_join

SAMPLE = 20_000
CELL_SIZE = 1000
MOST_WORDS = 256
BLOCK = 4000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow for very large or small ones."""
    vectors = np.asarray(vectors, float)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances of all points from all codewords."""
    return np.maximum((points**2).sum(axis=1)[:, None] - 2 * points @ words.T + (words**2).sum(axis=1), 0)


def fit_codebook(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """Codewords by k-means from evenly spread starting points."""
    words = points[np.linspace(0, len(points) - 1, size).astype(int)].copy()
    for _ in range(rounds):
        nearest = distances(points, words).argmin(axis=1)
        count = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, points)
        words[count > 0] = sums[count > 0] / count[count > 0, None]
    return words


class MultiIndex:
    """Two codebooks and how much farther than its own cell a vector looks for neighbours."""

    def __init__(self, sample: np.ndarray, size: int, cosine: float, recall: float):
        self.half = max(sample.shape[1] // 2, 1)
        self.books = [fit_codebook(p, size) for p in self.halves(sample)]
        noise = np.random.default_rng(5).normal(size=sample.shape)
        noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        neighbours = cosine * sample + np.sqrt(1 - cosine**2) * noise
        own, far = self.halves(sample), self.halves(neighbours)
        d = [distances(p, b) for p, b in zip(own, self.books)]
        extra = sum(x[np.arange(len(x)), distances(q, b).argmin(axis=1)] - x.min(axis=1) for x, q, b in zip(d, far, self.books))
        self.slack = float(np.quantile(extra, recall)) + 1e-9

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, : self.half], vectors[:, self.half :]]

    def visits(self, vectors: np.ndarray) -> Iterator[list[tuple[int, int]]]:
        """The cells that each vector visits, nearest first; the first is its own."""
        d = [distances(p, b) for p, b in zip(self.halves(vectors), self.books)]
        order = [np.argsort(x, axis=1, kind="stable") for x in d]
        near = [np.take_along_axis(x, o, axis=1) for x, o in zip(d, order)]
        for r, s, i, j in zip(near[0].tolist(), near[1].tolist(), *(o.tolist() for o in order)):
            limit, heap, cells = r[0] + s[0] + self.slack, [(r[0] + s[0], 0, 0)], []
            while heap:
                _, a, b = heapq.heappop(heap)
                cells.append((i[a], j[b]))
                # (a, b) is reached from (a, b - 1), or from (a - 1, 0) if b is 0.
                if b + 1 < len(s) and r[a] + s[b + 1] <= limit:
                    heapq.heappush(heap, (r[a] + s[b + 1], a, b + 1))
                if b == 0 and a + 1 < len(r) and r[a + 1] + s[0] <= limit:
                    heapq.heappush(heap, (r[a + 1] + s[0], a + 1, 0))
            yield cells


def linked_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9, recall: float = 0.99
) -> DataFrame:
    """One row per row of ``vectors``: ``id_col``, ``n_links`` (other vectors with a cosine of at least
    ``cosine``), ``component_id`` (the smallest id reachable by links, itself included) and ``kept``
    (whether that is its own id).

    No pair below the limit is linked. Vectors that are null, empty, zero or hold null or non-finite
    components are linked with nothing, and so are vectors of different dimensions. A null id is
    below all others. Repeated rows are vectors of their own. Other columns are ignored.

    The index is fitted on at most about ``SAMPLE`` vectors, drawn by hash; all are indexed."""
    value = F.col(vector_col).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.when(F.coalesce(sound, F.lit(False)), value).alias("vector"))
    marks = [F.xxhash64(F.lit(seed), "vector").alias(f"mark{seed}") for seed in (1, 2)]
    usable = rows.where("vector is not null").select("id", *marks, "vector")
    distinct = usable.groupBy("mark1", "mark2").agg(F.min("id").alias("first"), F.count("id").alias("n"), F.first("vector").alias("vector"))
    total, width = distinct.agg(F.count("n"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    share = min(1.0, SAMPLE / max(total, 1))
    drawn = distinct.where(F.pmod("mark1", F.lit(2**30)) < int(share * 2**30)).orderBy("mark1", "mark2").select("vector").toArrow()["vector"]
    sample = np.array([padded(v.values.to_numpy(), width) for v in drawn]).reshape(-1, width)
    sample = unit(sample) if len(sample) else np.eye(1, width)
    size = int(min(max(np.sqrt(total / CELL_SIZE), 1), MOST_WORDS, len(sample)))
    shared = vectors.sparkSession.sparkContext.broadcast(MultiIndex(sample, size, cosine, recall))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            found = list(rows_of([batch]))
            points = unit(np.array([padded(v, width) for *_, v in found])) if found else np.empty((0, width))
            cells = [[len(v) * 2**32 + i * 2**16 + j for i, j in c] for (*_, v), c in zip(found, index.visits(points))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], ["id", "n", "vector", "cells"])

    placed = distinct.select(F.col("first").alias("id"), "n", "vector").mapInArrow(place, "id long, n long, vector array<double>, cells array<long>")
    # Cells are split so that neither side of a comparison has much more than a block of vectors.
    held = placed.groupBy(F.col("cells")[0].alias("cell")).agg(F.ceil(F.count("id") / BLOCK).cast("int").alias("parts"))
    asked = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count("cell") / BLOCK).cast("int").alias("turns"))
    split = held.join(asked, "cell")
    part, turn = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.pmod(F.xxhash64("id", F.lit(1)), F.col("turns")).cast("int")
    stored = (
        spread_join(placed.select("id", "n", "vector", "cells", F.col("cells")[0].alias("cell")), split, ["cell"], by=F.col("id"))
        .select("cell", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), F.lit(True).alias("stored"), "id", "n", "vector", "cells")
    )
    asking = (
        spread_join(placed.select("id", "n", "vector", F.slice("cells", 1, 1).alias("cells"), F.explode("cells").alias("cell")), split, ["cell"], by=F.col("id"))
        .select("cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), turn.alias("turn"), F.lit(False).alias("stored"), "id", "n", "vector", "cells")
    )
    keys = ["cell", "part", "turn"]

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in groups(batches, 3):
            stored = np.array([r[0] for r in found])
            ids, n, points = np.array([r[1] for r in found]), np.array([r[2] for r in found]), unit(np.stack([r[3] for r in found]))
            near = points[~stored] @ points[stored].T >= cosine
            near &= ids[~stored][:, None] != ids[stored]
            a, b = spanning_links(near, ids[~stored], ids[stored])
            links = near @ n[stored]
            homes, home = np.unique([r[4][0] for r, s in zip(found, stored) if not s], return_inverse=True)
            visited = np.array([np.isin(homes, r[4]) for r, s in zip(found, stored) if s]).reshape(-1, len(homes))
            missed = n[~stored] @ (near & ~visited[:, home].T)
            linked, links = np.append(ids[~stored], ids[stored]), np.append(links, missed)
            some = links > 0
            columns = [np.append(a, linked[some]), np.append(b, linked[some]), np.append(np.zeros(len(a), np.int64), links[some])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "n"])

    met = stored.union(asking).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(verify, "a long, b long, n long").checkpoint()
    linked = met.where("n > 0").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    reached = components(met.where("n = 0").select("a", "b")).withColumnRenamed("id", "first")
    classes = distinct.drop("vector").join(linked, "first", "left").join(reached, "first", "left")
    classes = classes.select("mark1", "mark2", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component"))
    some = spread_join(usable.drop("vector"), classes, ["mark1", "mark2"], by=F.col("id")).select("id", "n_links", "component")
    every = some.union(rows.where("vector is null").select("id", F.lit(0).cast("long"), "id"))
    own = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return every.select(own("id").alias(id_col), "n_links", own("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def padded(vector: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vector, (0, width - len(vector)))
