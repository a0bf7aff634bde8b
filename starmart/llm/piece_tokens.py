"""Token ids of texts for merge-type SentencePiece vocabularies, and back.

A text starts as single characters. An agenda holds every pair of neighbours that together make a
piece, ordered by the piece's score and then from left to right; the best pair is merged, and the
pairs that the merged symbol forms with its neighbours join the agenda. Characters without a piece
become their UTF-8 bytes. The agenda of a long text is a heap. That of a word is so short that its
best pair is found faster by looking at all.

Where no piece of the vocabulary joins letters, digits and signs, the ids of a text are those of its
parts in turn, and parts met before are looked up. Every text is also encoded by the sentencepiece
library, and the result says whether both agree.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: A run of letters, a digit or a run of signs, with the spaces before it; spaces; or a control character.
PARTS = re.compile(f"{SPACE}*(?:[^\\W\\d_²]+|\\d|(?:[^\\w{SPACE}\\t\\n]|[_²])+)|{SPACE}+|[\\t\\n]")
KNOWN_PARTS = 700_000
LONGEST_KNOWN = 40
NEVER = float("inf")
BATCH_BYTES = 8 << 20


class PieceTokens:
    """Encodes texts with the vocabulary of a model file that merges pieces, changes no characters but
    spaces, and puts a space before each text."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        numbers = range(self.library.get_piece_size())
        plain = [i for i in numbers if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): array("I", [i]).tobytes() for i in plain}
        self.cost = {self.library.id_to_piece(i): -self.library.get_score(i) for i in plain}
        self.bytes = [array("I", [self.library.piece_to_id(f"<0x{b:02X}>")]).tobytes() for b in range(256)]
        self.parts = PARTS if all(map(PARTS.fullmatch, self.ids)) else re.compile("(?s:.+)")
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as unsigned 32-bit numbers in the machine's order, with those of begin and end."""
        parts = self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else []
        if len(self.known) > KNOWN_PARTS:  # what is still in use comes back from there
            self.known, self.known_before = {}, self.known
        known, before = self.known, self.known_before
        new = {*parts}.difference(known)
        known.update((part, before.get(part) or self.merged(part)) for part in new)
        inner = b"".join([known[part] for part in parts])
        for part in new:
            if len(part) > LONGEST_KNOWN:
                del known[part]
        return array("I", [self.library.bos_id()]).tobytes() + inner + array("I", [self.library.eos_id()]).tobytes()

    def merged(self, text: str) -> bytes:
        """Ids of a text after all merges."""
        symbols = self.merge_word(text) if len(text) <= LONGEST_KNOWN else self.merge_long(text)
        return b"".join([self.ids.get(s) or b"".join([self.bytes[b] for b in s.encode()]) for s in symbols])

    def merge_word(self, text: str) -> list[str]:
        cost, symbols = self.cost, list(text)
        agenda = [cost.get(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) != NEVER:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = cost.get(symbols[i - 1] + symbols[i], NEVER)
            if i < len(agenda):
                agenda[i] = cost.get(symbols[i] + symbols[i + 1], NEVER)
        return symbols

    def merge_long(self, text: str) -> Iterator[str]:
        cost, symbols = self.cost, list(text)
        left, right = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
        pairs = ((cost.get(a + b), i, i + 1, a + b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
        agenda = [pair for pair in pairs if pair[0] is not None]
        heapify(agenda)
        while agenda:
            _, i, j, piece = heappop(agenda)
            if right[i] != j or symbols[i] + symbols[j] != piece:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = piece, ""
            after = right[i] = right[j]
            right[j] = -1
            if after < len(symbols):
                left[after] = i
                if (both := piece + symbols[after]) in cost:
                    heappush(agenda, (cost[both], i, after, both))
            if left[i] >= 0 and (both := symbols[left[i]] + piece) in cost:
                heappush(agenda, (cost[both], left[i], i, both))
        return filter(None, symbols)


@cache
def piece_tokens(path: str) -> PieceTokens:
    """One per Python worker, so that tasks share the parts met."""
    return PieceTokens(path)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_tokens``, ``ids`` (unsigned little-endian 32-bit numbers
    with the ids of begin and end), ``decoded`` (the text that the library makes of them) and
    ``agrees`` (whether the library encodes the text to the same ids).

    Texts are encoded whole, however long; a task holds one text and a few megabytes of results. Null
    and empty texts have the two outer ids only. Rows that repeat an id are encoded one by one, a
    null id stays null, and other columns are ignored. ``model_path`` is a file that every executor
    can open."""
    names = [id_col, "n_tokens", "ids", "decoded", "agrees"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.bool_()]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = piece_tokens(model_path)
        rows, held = [], 0

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for key, text in zip(*batch.columns):
                text = text.as_py()
                ids = tokens.encode(text)
                numbers = tokens.library.encode(text, add_bos=True, add_eos=True)
                same = array("I", numbers).tobytes() == ids
                if not same:
                    numbers = array("I", ids).tolist()
                rows.append((key.as_py(), len(numbers), ids, tokens.library.decode(numbers), same))
                held += len(ids) + len(text)
                if held >= BATCH_BYTES:
                    yield result()
                    rows, held = [], 0
        if rows:
            yield result()

    texts = docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))
    return texts.mapInArrow(work, f"`{id_col}` long, n_tokens long, ids binary, decoded string, agrees boolean")
