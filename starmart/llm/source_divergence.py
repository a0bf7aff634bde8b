"""How the word use of each source differs from that of other sources in the same language.

The counts of terms by source form a matrix that is mostly empty: most terms occur in few sources. A
quadtree over it tells which quadrants hold anything. Two sources are compared by walking their
trees together: where both quadrants are empty, every term costs the same, so the whole quadrant is
priced at once; elsewhere the walk goes down to single counts. Terms that occur in the same sources
stand side by side, which keeps empty quadrants large.

Terms are counted inside tasks and then summed by shuffles, and the matrix is cut into blocks of
terms and bands of sources, so a task holds one block whatever the size of the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.joins import stored

#: Bytes of terms, in lower case; all others part terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
TERMS_HELD = 1_000_000
ROWS_OUT = 50_000
BLOCK_COUNTS = 400_000
BAND = 256
PAIRS_AT_ONCE = 2_000_000


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, source and term: its occurrences and the documents that have it."""
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in occurrences.items():
            terms, n = list(counts), list(counts.values())
            docs = [documents[lang, source][t] for t in terms]
            for i in range(0, len(terms), ROWS_OUT):
                part = slice(i, i + ROWS_OUT)
                columns = [[lang] * len(terms[part]), [source] * len(terms[part]), pa.array(terms[part], pa.binary()), n[part], docs[part]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "source", "term", "n", "docs"])

    held = 0
    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            terms = text.as_py().translate(TERM_BYTES).split()
            counts = occurrences[lang.as_py(), source.as_py()]
            held -= len(counts)
            counts.update(terms)
            held += len(counts)
            documents[lang.as_py(), source.as_py()].update(set(terms))
            if held > TERMS_HELD:
                yield from counted()
                occurrences.clear()
                documents.clear()
                held = 0
    yield from counted()


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / total), by long division so that nothing overflows."""
    left, out = np.broadcast_arrays(counts + 1, total)[0] % total, (counts + 1) // total
    for _ in range(3):
        left = left * 1000
        out, left = out * 1000 + left // total, left % total
    return 1 + out


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def quadrants(filled: np.ndarray, levels: int) -> list[np.ndarray]:
    """Which quadrants hold anything: single cells first, then squares of 2, 4, 8, ... cells a side."""
    tree = [filled]
    for _ in range(levels):
        f = np.pad(tree[-1], [(0, n % 2) for n in tree[-1].shape])
        tree.append(f[::2, ::2] | f[1::2, ::2] | f[::2, 1::2] | f[1::2, 1::2])
    return tree


def compare_rows(a: np.ndarray, total_a: np.ndarray, b: np.ndarray, total_b: np.ndarray) -> np.ndarray:
    """The summed distance of every row of counts ``a`` from every row of ``b``."""
    levels = (max(len(a), *b.shape) - 1).bit_length()
    tree_a, tree_b = quadrants(a > 0, levels), quadrants(b > 0, levels)
    p, q = shares(a, total_a[:, None]), shares(b, total_b[:, None])
    i = j = k = np.zeros(1, np.int64)  # quadrants (i, k) of a and (j, k) of b
    empty = np.zeros((1, 1), np.int64)  # terms that neither has
    for level in range(levels, -1, -1):
        some = tree_a[level][i, k] | tree_b[level][j, k]
        width = np.minimum((k + 1) << level, b.shape[1]) - (k << level)
        np.add.at(empty, (i[~some], j[~some]), width[~some])
        i, j, k = i[some], j[some], k[some]
        if level:
            rows, (others, columns) = len(tree_a[level - 1]), tree_b[level - 1].shape
            i, j, k = (np.add.outer(2 * x, np.arange(8) >> s & 1).ravel() for s, x in enumerate((i, j, k)))
            real = (i < rows) & (j < others) & (k < columns)
            i, j, k = i[real], j[real], k[real]
            empty = empty.repeat(2, 0).repeat(2, 1)[:rows, :others]
    none = np.zeros(1, np.int64)
    result = empty * distance(shares(none, total_a)[:, None], shares(none, total_b)[None])
    np.add.at(result, (i, j), distance(p[i, k], q[j, k]))
    return result


def compare_block(cells: pa.Table, sources: pa.Table, top: int) -> pa.Table:
    """Compares the sources of one band with all sources of their language over one block of terms."""
    names, totals = sources["source"].to_pylist(), sources["total"].to_numpy() + sources["terms"].to_numpy()
    mine = np.flatnonzero(sources["mine"].to_numpy())
    lang, lang_total = sources["lang"][0], sources["lang_total"].to_numpy()[:1] + sources["terms"].to_numpy()[:1]
    result = np.zeros((len(mine), len(names)), np.int64)
    best = []
    if len(cells) and len(mine):
        terms = pc.unique(cells["term"])
        terms = terms.take(pc.sort_indices(terms))
        row = pc.index_in(cells["source"], pa.array(names)).to_numpy()
        column, n = pc.index_in(cells["term"], terms).to_numpy(), cells["n"].to_numpy()
        everywhere = np.zeros(len(terms), np.int64)
        np.add.at(everywhere, column, n)
        p, q = shares(n, totals[row]), shares(everywhere, lang_total)[column]
        more = np.flatnonzero((p > q) & np.isin(row, mine))
        value = distance(p[more], q[more])
        order = np.lexsort((column[more], -value, row[more]))
        first = np.searchsorted(row[more][order], row[more][order])
        order = order[np.arange(len(order)) - first < top]
        best = [(names[row[more[x]]], terms[column[more[x]]].as_py().decode(), int(value[x])) for x in order]

        by_place = np.lexsort((row, column))
        pattern = np.zeros(len(terms), np.uint64)  # equal for terms of the same sources
        np.add.at(pattern, column, (row.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        place = np.empty(len(terms), np.int64)
        place[np.lexsort((pattern, row[by_place][np.searchsorted(column[by_place], np.arange(len(terms)))]))] = np.arange(len(terms))
        column = place[column]
        order = np.argsort(column, kind="stable")
        row, column, n = row[order], column[order], n[order]
        width = max(1, PAIRS_AT_ONCE // result.size)
        for start in range(0, len(terms), width):
            part = slice(*np.searchsorted(column, [start, start + width]))
            counts = np.zeros((len(names), min(width, len(terms) - start)), np.int64)
            counts[row[part], column[part] - start] = n[part]
            result += compare_rows(counts[mine], totals[mine], counts, totals)
    pairs = [(names[m], names[o], int(result[x, o])) for x, m in enumerate(mine) for o in range(len(names)) if o != m]
    source, item, value = zip(*pairs, *best) if pairs or best else ((), (), ())
    part = ["pair"] * len(pairs) + ["term"] * len(best)
    columns = [pa.array([lang.as_py()] * len(part), pa.string()), pa.array(source, pa.string()), pa.array(part, pa.string())]
    return pa.table([*columns, pa.array(item, pa.string()), pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])


def audit_sources(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_docs: int = 3,
    top: int = 200,
) -> DataFrame:
    """Ranks, for each source of each language, the sources that differ most from it (``part`` is ``pair``)
    and the ``top`` terms it uses more than the language as a whole (``term``). Columns: ``lang``,
    ``source``, ``part``, ``item`` (the other source or the term), ``value`` and ``rank``.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z in lower case, that at least
    ``min_docs`` documents of the language have. A term's share p of a source is its count plus 1 in
    10^9 of all counts, each plus 1. The distance of p from q is (p - q)^2 / q, rounded down; of
    two sources, the sum over all terms of the language. The larger value comes first, then the smaller item.

    Every row counts as a document, repeated ones too. Null texts, languages and sources are read as
    empty. A source without terms is compared like any other; a language without terms gives 0. Other
    columns are ignored. One text is held in memory at a time, however long."""
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(count_terms, "lang string, source string, term binary, n long, docs long")
    cells = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term, of_lang = Window.partitionBy("lang", "term"), Window.partitionBy("lang")
    kept = cells.select("*", F.sum("docs").over(of_term).alias("all_docs"), F.min("source").over(of_term).alias("first")).where(F.col("all_docs") >= min_docs)
    kept = stored(kept.select("lang", "source", "term", "n", (F.col("source") == F.col("first")).cast("long").alias("first")), "term-counts")

    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("first").alias("terms"))
    sources = texts.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").fillna(0)
    sources = sources.select(
        "lang", "source", "total", F.sum("total").over(of_lang).alias("lang_total"), F.sum("terms").over(of_lang).alias("terms"), F.count("source").over(of_lang).alias("n")
    )
    sources = stored(sources, "sources")
    blocks = 1 + kept.count() // BLOCK_COUNTS
    bands = 1 + (sources.agg(F.max("n")).first()[0] or 0) // BAND
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own_band = F.pmod(F.xxhash64("source"), F.lit(bands))
    sources = sources.withColumn("block", every(blocks)).withColumn("band", every(bands)).withColumn("mine", F.col("band") == own_band)
    placed = kept.drop("first").withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")).withColumn("band", every(bands))
    keys = ["lang", "block", "band"]
    compared = placed.groupBy(*keys).cogroup(sources.groupBy(*keys)).applyInArrow(
        lambda c, s: compare_block(c, s, top), "lang string, source string, part string, item string, value long"
    )
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
