"""Connected components: of a link table of any size, and of small link matrices inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.joins import stored
from starmart.operators.keys import spread_join
from starmart.sources.storage import shared_dir


def components(links: DataFrame) -> DataFrame:
    """For a table of links ``a``, ``b`` between ids: ``id`` and ``component``, the smallest id that can be
    reached, for every id that is linked to a smaller one.

    Alternates two steps until nothing changes: every id hands its smallest neighbour to its larger
    neighbours, then to its smaller ones. Chains halve at each turn. Links are written to the shared
    folder first and after each turn, and only a count and a checksum reach the driver."""
    shared_dir(links.sparkSession)
    links = stored(_downward(links), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = _hand_over(both, "b > a")
        links = _downward(_hand_over(larger, "true").union(_smallest(larger))).checkpoint()
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("b"))


def _hand_over(links: DataFrame, to: str) -> DataFrame:
    """Links from the neighbours ``b`` of each ``a`` to the smallest of them and ``a``."""
    smallest = _smallest(links).withColumnRenamed("b", "m")
    return _downward(spread_join(links, smallest, ["a"], by=F.col("b"), parts=4).where(to).select(F.col("b").alias("a"), F.col("m").alias("b")))


def spanning_links(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what a matrix of links between the ids ``rows`` and ``columns`` connects, at
    most one for each id: from the id to the smallest one it reaches."""
    r, c = linked.any(axis=1), linked.any(axis=0)
    linked, rows, columns = linked[np.ix_(r, c)], rows[r], columns[c]
    high = np.iinfo(np.int64).max
    of_row, of_column = rows.copy(), columns.copy()
    while len(rows):
        new_row = np.minimum(of_row, np.where(linked, of_column, high).min(axis=1))
        new_column = np.minimum(of_column, np.where(linked, new_row[:, None], high).min(axis=0))
        if (new_row == of_row).all() and (new_column == of_column).all():
            break
        of_row, of_column = new_row, new_column
    a, b = np.concatenate([rows, columns]), np.concatenate([of_row, of_column])
    return a[a != b], b[a != b]
