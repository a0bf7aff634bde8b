"""Packing documents into training sequences of equal length and balanced attention cost.

The cost of a sequence is estimated as a linear term for its tokens plus a quadratic term for the
attention inside each document, so one long document costs more than many short ones of the
same total. Documents go, longest first, to the cheapest sequence that still has room; what fits
nowhere is cut. Packing works on blocks of documents as they are read: a task holds one block of
bounded size, nothing is shuffled, and only the last sequence of a block can have padding.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

END_OF_TEXT = 2
BLOCK_TOKENS = 4_000_000
CACHED_WORDS = 1_000_000


def sequence_cost(tokens: int, linear: float = 1.0, quadratic: float = 1 / 4096) -> float:
    """Estimated cost of attending within one piece of ``tokens`` tokens."""
    return linear * tokens + quadratic * tokens * tokens


def pack(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places documents of the given lengths into as few sequences of ``capacity`` tokens as hold
    them all. Returns pieces ``(document, start, length, sequence, offset)``.

    Whole sequences are cut off documents longer than one first. The rest are taken in descending
    length; each goes to the cheapest sequence with room for it, or, if none has enough room, is
    cut to fill the cheapest ones that have any."""
    pieces, rest, sequence = [], [], 0
    for doc, n in enumerate(lengths):
        start = 0
        while n - start >= capacity:
            pieces.append((doc, start, capacity, sequence, 0))
            start, sequence = start + capacity, sequence + 1
        if start < n:
            rest.append((n - start, doc, start))
    room = np.full(-(-sum(n for n, _, _ in rest) // capacity), capacity)
    cost = np.zeros(len(room))
    for n, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while n:
            fits = room >= n
            k = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            part = min(n, int(room[k]))
            pieces.append((doc, start, part, sequence + k, capacity - int(room[k])))
            room[k] -= part
            cost[k] += sequence_cost(part)
            start, n = start + part, n - part
    return pieces


#: Latin text, in which letters, digits and signs can be told apart by these ranges.
LATIN = re.compile("[!-~\u00a1-\u024f]*")
LATIN_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-\u024f]+|[0-9²³¹¼-¾]|[^0-9a-zªµºß-öø-\u024f²³¹¼-¾]+")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes stand for
    themselves, the others take the code points from 256 on in turn."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


UNIT_SEPARATORS = re.compile(r"[\x1c-\x1f]")


class WordTokens:
    """Token ids of texts, as unsigned 32-bit little-endian bytes.

    The vocabulary splits texts at white space before anything else, so the ids of a text are those
    of its words in turn, and words seen before need not be tokenized again. New words of Latin
    letters go to the vocabulary's merges directly; other words take the whole tokenizer."""

    def __init__(self, path: str, known_words: int = CACHED_WORDS):
        self.tokenizer, self.most = Tokenizer.from_file(path), known_words
        self.merges = self.tokenizer.model
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if UNIT_SEPARATORS.search(text):  # white space to str.split, but not to the tokenizer
            return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        words, known = text.split(), self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > self.most:
                known.clear()
            for word in {*words}.difference(known):
                known[word] = as_bytes(self.word_ids(word))
            return b"".join([known[w] for w in words])

    def word_ids(self, word: str) -> list[int]:
        lower = word.lower()
        if "<|" in word or not LATIN.fullmatch(lower):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        parts = LATIN_PARTS.findall(lower)
        return [t.id for p in parts for t in self.merges.tokenize(p.encode().decode("latin-1").translate(self.letters))]


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def word_tokens(path: str, known_words: int) -> WordTokens:
    """One per Python worker, so that tasks share the words seen."""
    return WordTokens(path, known_words)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    with_ids: bool = True,
    known_words: int = CACHED_WORDS,
) -> DataFrame:
    """One row per piece: ``id_col``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (of the piece's ids as unsigned little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence, without gaps from 0) and, if asked for, ``ids``.

    Every document is tokenized whole and ends with the end-of-text id, so null and empty texts
    are one token long. ``tokenizer_path`` is a file of the ``tokenizers`` library that every
    executor can open. Each worker remembers up to ``known_words`` words, in about 200 bytes each. Equal
    rows are packed one by one. Other columns of ``docs`` are ignored."""
    fields = [(id_col, pa.int64())] + [(c, pa.int64()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    fields += [("ids", pa.list_(pa.int32()))] if with_ids else []
    schema = pa.schema(fields)
    end = END_OF_TEXT.to_bytes(4, "little")

    def packed(block: list[tuple[int, bytes]], first: int) -> Iterator[pa.RecordBatch]:
        pieces = pack([len(ids) // 4 for _, ids in block], capacity)
        for at in range(0, len(pieces), 2000):
            part = pieces[at : at + 2000]
            cut = [memoryview(block[d][1])[4 * s : 4 * (s + n)] for d, s, n, _, _ in part]
            columns = [
                [block[d][0] for d, *_ in part],
                [s for _, s, *_ in part],
                [n for _, _, n, _, _ in part],
                [zlib.crc32(c) for c in cut],
                [len(block[d][1]) // 4 for d, *_ in part],
                [first + k for *_, k, _ in part],
                [o for *_, o in part],
            ]
            columns += [[list(c.cast("I")) for c in cut]] if with_ids else []
            yield pa.RecordBatch.from_arrays([pa.array(v, t.type) for v, t in zip(columns, schema)], schema=schema)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path, known_words)
        first = TaskContext.get().partitionId() << 40
        block, held = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = tokens.encode(text.as_py()) + end
                block.append((doc.as_py(), ids))
                held += len(ids) // 4
                if held >= BLOCK_TOKENS:
                    yield from packed(block, first)
                    first += held // capacity + 1
                    block, held = [], 0
        if block:
            yield from packed(block, first)

    return docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(work, from_arrow_schema(schema))
