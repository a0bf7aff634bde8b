"""Aligns the tokens that two vocabularies make of the same texts.

Both token rows cover the same bytes, so tokens of one overlap those of the other. Every token points
to the token that reaches furthest right among those it overlaps. Following pointers twice as far at
each turn, all tokens of a group soon point to its last one, where tokens of both sides end
together. These steps are array operations over a few megabytes of text at a time.

How many documents link two ids takes the whole corpus: each block of texts lists its pairs once,
shuffles sum them, and the totals return to the blocks that asked. Each link is stored meanwhile as a
place in its block's list, so that no text is encoded twice.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm.joins import LARGE_ROWS, stored
from starmart.llm.packing import byte_letters

BLOCK_BYTES = 4 << 20
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space that the faster library's pattern search cannot hold on its stack.
LONG_SPACE = re.compile(r"\s{1000}")


class Vocabularies:
    """A byte-level vocabulary, whose merges go in the order of their ids, and one of SentencePiece, with the
    bytes that each id stands for."""

    def __init__(self, byte_path: str, piece_path: str):
        self.tokenizer = Tokenizer.from_file(byte_path)
        self.tokenizer.encode_special_tokens = True
        byte_of = {ord(letter): b for b, letter in byte_letters().items()}
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(map(byte_of.get, map(ord, t))): i for t, i in self.tokenizer.get_vocab().items() if t not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        numbers = range(self.pieces.get_piece_size())
        name = self.pieces.id_to_piece
        self.piece_bytes = [bytes([int(name(i)[3:5], 16)]) if self.pieces.is_byte(i) else name(i).replace("▁", " ").encode() for i in numbers]
        self.length_a = np.zeros(1 + max(ranks.values()), np.int64)
        self.length_a[list(ranks.values())] = list(map(len, ranks))
        self.length_b = np.array(list(map(len, self.piece_bytes)))
        ends = [f"{i}{end}".encode() for i in range(max(len(self.length_a), len(self.length_b))) for end in ",|;"]
        self.written = np.array(ends, object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both sides; none where the text is empty or either side changes its bytes."""
        spaced, b = f" {text}", self.pieces.encode(text)
        if not text or b"".join([self.piece_bytes[i] for i in b]) != spaced.encode():
            return np.empty(0, np.int32), np.empty(0, np.int32)
        a = self.tokenizer.encode(spaced, add_special_tokens=False).ids if LONG_SPACE.search(spaced) else self.fast.encode_ordinary(spaced)
        return np.array(a, np.int32), np.array(b, np.int32)


@cache
def vocabularies(byte_path: str, piece_path: str) -> Vocabularies:
    """One per Python worker."""
    return Vocabularies(byte_path, piece_path)


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For all tokens, those of b after those of a, the last token of b in the same group."""
    n = len(ends_a)
    over_a = np.searchsorted(ends_a, ends_b)
    furthest = np.where(ends_a[over_a] > ends_b, over_a, np.arange(n, n + len(ends_b)))
    to = np.concatenate([n + np.searchsorted(ends_b, ends_a), furthest])
    while True:
        further = to[to]
        if np.array_equal(further, to):
            return to - n
        to = further


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places of overlapping tokens, in order."""
    last = np.searchsorted(ends_b, ends_a)
    first = np.searchsorted(ends_b, np.concatenate([[0], ends_a[:-1]]), "right")[: len(last)]
    n = last - first + 1
    shift = first - (np.cumsum(n) - n)
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) + np.repeat(shift, n)


def before(sizes: np.ndarray) -> np.ndarray:
    """Running totals, from 0."""
    return np.concatenate([[0], np.cumsum(sizes)])


def link_type(n_pairs: int) -> type:
    """The type of the places in a block's list of pairs, by which its links are stored."""
    return np.uint16 if n_pairs <= 2**16 else np.uint32


def align_block(known: Vocabularies, keys: list, texts: list[str]) -> dict:
    """Everything about a block of texts that does not depend on other blocks."""
    both = [known.encode(text) for text in texts]
    n_a, n_b = (np.array([len(t[side]) for t in both]) for side in (0, 1))
    a, b = (np.concatenate([t[side] for t in both]) for side in (0, 1))
    ends_a, ends_b = np.cumsum(known.length_a[a]), np.cumsum(known.length_b[b])
    last = last_of_group(ends_a, ends_b)
    ends_group = last[len(a) :] == np.arange(len(b))
    group = (np.cumsum(ends_group) - 1)[last]
    group_a, group_b = group[: len(a)], group[len(a) :]
    size_a, size_b = np.bincount(group_a), np.bincount(group_b)
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + before(size_b)[group_a]] = 3 * a + np.append(group_a[1:] != group_a[:-1], True)[: len(a)]
    written[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = 3 * b + 2 * ends_group
    written = known.written[written].tolist()
    at = before(n_a + n_b)
    digests = [hashlib.sha256(b"".join(written[i:j])[:-1]).hexdigest() if j > i else "" for i, j in zip(at, at[1:])]
    link_a, link_b = overlaps(ends_a, ends_b)
    doc = np.repeat(np.arange(len(both)), n_a)[link_a]
    linked = a[link_a].astype(np.int64) * len(known.length_b) + b[link_b]
    pairs, docs = np.unique(np.unique(doc << 32 | linked) & (2**32 - 1), return_counts=True)
    return {
        "keys": keys,
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": np.diff(before(ends_group)[before(n_b)]),
        "n_links": np.bincount(doc, minlength=len(both)),
        "digests": digests,
        "links": np.searchsorted(pairs, linked).astype(link_type(len(pairs))).tobytes(),
        "pairs": pairs,
        "docs": docs,
    }


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_a`` and ``n_b`` (tokens of the byte-level vocabulary, which
    reads a space before each text, and of the SentencePiece one, which adds that space), ``n_groups``
    (runs between places where tokens of both end), ``n_links`` (overlapping pairs of tokens),
    ``n_best`` (links whose ids no other partner of the first id is linked with in more documents),
    ``count_sum`` (for all links, the number of documents that link the same two ids) and
    ``groups_sha256``, of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a vocabulary does not give back byte by byte, have no tokens:
    zeros and an empty digest. Every row counts as a document, repeated ones too. Other columns are
    ignored. A text is encoded whole, so a task needs about 100 times the bytes of its longest one. Both paths
    name files that every executor can open."""
    arrays = {"keys": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64()}
    arrays = {name: pa.list_(t) for name, t in arrays.items()} | {"digests": pa.list_(pa.string()), "links": pa.binary()}
    arrays |= {"pairs": pa.list_(pa.int64()), "docs": pa.list_(pa.int64())}

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, keys, texts, held = vocabularies(byte_path, piece_path), [], [], 0

        def block() -> pa.RecordBatch:
            found = align_block(known, keys, texts)
            return pa.RecordBatch.from_arrays([pa.array([found[name]], t) for name, t in arrays.items()], list(arrays))

        for batch in batches:
            for key, text in zip(*batch.columns):
                keys.append(key.as_py())
                texts.append(text.as_py())
                held += len(texts[-1])
                if held > BLOCK_BYTES:
                    yield block()
                    keys, texts, held = [], [], 0
        if keys:
            yield block()

    lists = "keys array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, digests array<string>"
    texts = docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))
    blocks = texts.mapInArrow(encode, f"{lists}, links binary, pairs array<long>, docs array<long>")
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "token-blocks", LARGE_ROWS)
    listed = blocks.select("block", F.explode(F.arrays_zip("pairs", "docs")).alias("p")).select("block", F.col("p.pairs").alias("pair"), F.col("p.docs").alias("docs"))
    n_pieces = SentencePieceProcessor(model_file=piece_path).get_piece_size()
    of_first = Window.partitionBy(F.expr(f"pair div {n_pieces}"))
    totals = listed.groupBy("pair").agg(F.sum("docs").alias("docs"))
    totals = totals.withColumn("best", F.col("docs") == F.max("docs").over(of_first))
    asked = listed.select(F.col("block").alias("of"), "pair").join(totals, "pair")

    def count(block: pa.Table, asked: pa.Table) -> pa.Table:
        row, asked = {c: block[c][0] for c in block.column_names}, asked.sort_by("pair")
        links = np.frombuffer(row["links"].as_py(), link_type(len(asked)))
        at = before(row["n_links"].values.to_numpy())
        n_best, count_sum = (np.diff(before(asked[c].to_numpy().astype(np.int64)[links])[at]) for c in ("best", "docs"))
        columns = [row[c].values for c in ("keys", "n_a", "n_b", "n_groups", "n_links")]
        names = [id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        return pa.table([*columns, pa.array(n_best), pa.array(count_sum), row["digests"].values], names)

    grouped = blocks.drop("pairs", "docs").groupBy("block").cogroup(asked.groupBy("of"))
    counts = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    return grouped.applyInArrow(count, f"`{id_col}` long, {counts}, groups_sha256 string")
