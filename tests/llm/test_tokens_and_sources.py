"""Token encoding, token alignment and source comparison against plain versions, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from array import array
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm import source_divergence, token_alignment
from starmart.llm.joins import LARGE_ROWS, stored
from starmart.llm.packing import byte_letters
from starmart.llm.piece_tokens import PieceTokens, encode_documents
from starmart.llm.source_divergence import audit_sources
from starmart.llm.token_alignment import align_tokens

SCHEMA = "doc_id long, text string, lang string, source string, term string, block int, n int, ids int"
BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[str | None]:
    """Odd and ordinary texts, some of them repeated or very long."""
    draw = random.Random(5)
    parts = [*"ab eE\n\t  \u3000é😀中'th1²\r\x00", "the", " in", "ation ", "<s>", "</s>", "<0x41>", "<|endoftext|>", "    ", "_(", "▁"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(300)]
    return [*texts, *texts[:5], None, "", " ", " " * 5000 + "x", "ab" * 50_000, "the same words again " * 3000]


def table(spark, texts, langs=None, sources=None):
    """Documents with columns whose names the operators use themselves; one id is null and two are equal."""
    ids = [None, 1, 1, *range(3, len(texts))]
    rows = zip(ids, texts, langs or ["en"] * len(texts), sources or ["x"] * len(texts))
    return spark.createDataFrame([(*r, "t", 1, 2, 3) for r in rows], SCHEMA)


def test_encoding_equals_the_library(spark):
    texts, library = made_up_texts(), SentencePieceProcessor(model_file=path(PIECES))
    got = encode_documents(table(spark, texts), path(PIECES)).collect()
    ids = [library.encode(t or "", add_bos=True, add_eos=True) for t in texts]
    assert all(r.agrees for r in got)
    key = lambda rows: sorted(rows, key=str)
    assert key((r.n_tokens, bytes(r.ids), r.decoded) for r in got) == key((len(i), array("I", i).tobytes(), library.decode(i)) for i in ids)
    assert encode_documents(table(spark, []), path(PIECES)).count() == 0


def test_merging_whole_texts_gives_the_same_ids():
    by_parts, whole = PieceTokens(path(PIECES)), PieceTokens(path(PIECES))
    whole.parts = re.compile("(?s:.+)")
    assert all(by_parts.encode(t or "") == whole.encode(t or "") for t in made_up_texts()[:300])


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Walks through both token rows side by side."""
    whole, pieces = Tokenizer.from_file(path(BYTES)), SentencePieceProcessor(model_file=path(PIECES))
    whole.encode_special_tokens = True
    byte_of, name = {letter: b for b, letter in byte_letters().items()}, pieces.id_to_piece
    bytes_a = lambda i: bytes(byte_of[c] for c in whole.id_to_token(i))
    bytes_b = lambda i: bytes([int(name(i)[3:5], 16)]) if pieces.is_byte(i) else name(i).replace("▁", " ").encode()
    counts, rows = Counter(), []
    for text in texts:
        b = pieces.encode(text or "")
        a = whole.encode(f" {text}", add_special_tokens=False).ids if text and b"".join(map(bytes_b, b)) == f" {text}".encode() else []
        links, groups, i, j, ahead = [], [], 0, 0, 0
        while i < len(a):
            if ahead == 0:
                groups.append(([a[i]], [b[j]]))
                ahead = len(bytes_a(a[i])) - len(bytes_b(b[j]))
            elif ahead < 0:
                i += 1
                groups[-1][0].append(a[i])
                ahead += len(bytes_a(a[i]))
            else:
                j += 1
                groups[-1][1].append(b[j])
                ahead -= len(bytes_b(b[j]))
            links.append((a[i], b[j]))
            if ahead == 0:
                i, j = i + 1, j + 1
        counts.update(set(links))
        rows.append((len(a), len(b) if a else 0, groups, links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    written = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    digest = lambda groups: hashlib.sha256(written(groups).encode()).hexdigest() if groups else ""
    return [(a, b, len(g), len(k), sum(counts[p] == best[p[0]] for p in k), sum(counts[p] for p in k), digest(g)) for a, b, g, k in rows]


@pytest.mark.parametrize("block_bytes", [500, 6 << 20])
def test_alignment(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    texts = made_up_texts()
    got = align_tokens(table(spark, texts), path(BYTES), path(PIECES)).drop("doc_id").collect()
    assert sorted(map(tuple, got)) == sorted(plain_alignment(texts))
    assert align_tokens(table(spark, []), path(BYTES), path(PIECES)).count() == 0


def plain_audit(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    lower = {c: c + 32 for c in range(65, 91)}
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    distance, out = lambda p, q: (p - q) ** 2 // q, set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count: Counter) -> list[int]:
            return [1 + 10**9 * (count[t] + 1) // (sum(count[t] for t in kept) + len(kept)) for t in kept]

        own = {source: shares(c) for (of, source), c in counts.items() if of == lang}
        everywhere = shares(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(-sum(map(distance, p, q)), other.encode()) for other, q in own.items() if other != source]
            terms = [(-distance(x, y), t.encode()) for t, x, y in zip(kept, p, everywhere) if x > y and counts[lang, source][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("band, cells", [(256, 400_000), (2, 50)])
def test_source_comparison(spark, monkeypatch, band, cells):
    monkeypatch.setattr(source_divergence, "BAND", band)
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", cells)
    draw = random.Random(8)
    words = ["".join(draw.choices("abcÉé", k=draw.randint(1, 4))) for _ in range(200)]
    rows = [(" ".join(draw.choices(words[k % 7 * 20 :], k=30)).title(), draw.choice(["de", "en", None]), f"s{k % 7}") for k in range(200)]
    rows += [(None, "de", None), ("", "en", "s9"), ("one more", "fr", "a"), ("1 2", "fr", "b"), *rows[:3]]
    texts, langs, sources = zip(*rows)
    got = audit_sources(table(spark, texts, langs, sources), min_docs=3, top=15)
    assert {tuple(r) for r in got.collect()} == plain_audit(rows, 3, 15)
    assert audit_sources(table(spark, [])).count() == 0


def test_shares_do_not_overflow():
    counts, total = [0, 7 * 10**14, 10**15 - 2], 10**15 + 3
    got = source_divergence.shares(source_divergence.np.array(counts), source_divergence.np.array([total]))
    assert got.tolist() == [1 + 10**9 * (n + 1) // total for n in counts]


def test_rows_of_megabytes_are_stored_in_small_row_groups(spark):
    """A row group is held whole when it is written and when it is read."""
    hashes = F.transform(F.sequence(F.lit(1), F.lit(400_000)), lambda k: F.xxhash64("id", k))
    (file,) = stored(spark.range(0, 12, 1, 1).select("id", hashes.alias("links")), "large-rows", LARGE_ROWS).inputFiles()
    parts = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert parts.num_rows == 12 and parts.num_row_groups >= 4
