"""Each operator against a brute-force version on small rows made up here, odd ones included."""

from __future__ import annotations

import os
import random
import textwrap
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.decontaminate import drop_leaks, find_leaks
from starmart.llm.licenses import NOTICES, find_licenses, with_full_texts
from starmart.llm.line_dedup import drop_frequent_lines
from starmart.llm.lm_score import score_documents
from starmart.llm.minhash import drop_near_duplicates, near_duplicates
from starmart.llm.packing import WordTokens, pack_documents
from starmart.llm.quality import keep_good, score_quality
from starmart.llm.substring_dedup import COVERS, drop_repeated_passages
from starmart.llm.suffix_dedup import drop_repeated_strings, repeats
from starmart.llm.vector_dedup import linked_vectors

SCHEMA = "doc_id long, text string, id string, row int, n int"


def table(spark, texts: list[str | None], ids: list[int | None] | None = None):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", 1, 2) for k, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages and empty texts."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 6)))
    prose = lambda n: [word() for _ in range(n)]
    passage, base = prose(70), prose(200)
    near = [[w if draw.random() > 0.01 * k else word() for w in base] for k in range(6)]
    texts = [prose(90) + passage + prose(5), passage, prose(3) + passage[5:], base, base, *near, prose(2), prose(60) * 3]
    return [" ".join(t) for t in texts] + [None, "", " \n\t", "the the the " * 100]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [])
    for operator in (drop_frequent_lines, find_licenses, near_duplicates, drop_repeated_passages, drop_repeated_strings, score_documents, score_quality):
        assert operator(none).count() == 0
    assert find_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_frequent_lines_stay_in_the_largest_id(spark):
    line = "A line that many of these made-up documents share."
    texts = [f"{k}\n {line.upper()}\t\nend\n{line}" for k in range(5)] + [None, "short\nshort"]
    got = {r.doc_id: r for r in drop_frequent_lines(table(spark, texts)).collect()}
    assert [got[k].text for k in range(4)] == [f"{k}\nend" for k in range(4)]
    assert got[4].text == texts[4] and (got[4].n_lines, got[4].n_dropped) == (4, 0)
    assert (got[5].text, got[5].n_lines, got[6].text) == ("", 1, "short\nshort")
    replaced = drop_frequent_lines(table(spark, texts), replace=True)
    assert replaced.columns == ["doc_id", "text", "id", "row", "n"] and replaced.where("id = 'x'").count() == 7


def test_repeated_passages(spark, texts):
    size, seen = 50, {}
    words = [(t or "").encode().split() for t in texts]
    for k, w in enumerate(words):
        for p in range(len(w) - size + 1):
            seen.setdefault(tuple(w[p : p + size]), k)
    got = {r.doc_id: r for r in drop_repeated_passages(table(spark, texts), window=size).collect()}
    for k, w in enumerate(words):
        gone = {q for p in range(len(w) - size + 1) if seen[tuple(w[p : p + size])] < k for q in range(p, p + size)}
        assert got[k].text.encode() == b" ".join(x for q, x in enumerate(w) if q not in gone)
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(gone))
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("frequent", [0, 20_000])
def test_repeated_strings(spark, texts, frequent, monkeypatch):
    monkeypatch.setattr("starmart.llm.suffix_dedup.FREQUENT", frequent)
    seen, size = set(), 100
    got = {r.doc_id: r for r in drop_repeated_strings(table(spark, texts), length=size).collect()}
    for k, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - size + 1):
            if (piece := data[p : p + size]) in seen:
                gone[p : p + size] = True
            seen.add(piece)
        assert bytes(got[k].text) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert got[k].n_removed == gone.sum()


@pytest.mark.parametrize("block", [2, 1500])
def test_near_duplicates(spark, texts, block, monkeypatch):
    monkeypatch.setattr("starmart.llm.minhash.BLOCK", block)
    words = [(t or "").encode().lower().split() for t in texts]
    sets = [{tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set() for w in words]
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: r for r in near_duplicates(table(spark, texts), shingle=4).collect()}
    assert [(got[k].n_shingles, got[k].component_id, got[k].kept) for k in range(len(texts))] == [(len(s), c, c == k) for k, (s, c) in enumerate(zip(sets, label))]
    left = drop_near_duplicates(table(spark, texts), shingle=4)
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(label)) and left.columns == table(spark, []).columns


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.id, r.component) for r in components(links).collect()} == {(k, 0) for k in range(1, 200)}


def test_vectors(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(40, 8))
    points = np.concatenate([base, base[:20] + draw.normal(scale=0.1, size=(20, 8)), base[:5]]).astype(np.float32)
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)]
    odd = [(100, None), (101, []), (102, [0.0] * 8), (103, [None] * 8), (104, [float("nan")] * 8), (105, [1.0] * 3)]
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    assert [got[k].n_links for k in range(len(points))] == near.sum(axis=1).tolist()
    assert all(got[k].n_links == 0 and got[k].component_id == k for k, _ in odd)


def test_links_count_for_both_vectors(spark, monkeypatch):
    monkeypatch.setattr("starmart.llm.vector_dedup.CELL_SIZE", 10)
    draw = np.random.default_rng(4)
    base = draw.normal(size=(400, 32))
    points = np.stack([base, base + draw.normal(scale=0.4, size=base.shape)], axis=1).reshape(-1, 32)
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)]
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), recall=0.85).collect()}
    assert sum(r.n_links for r in got.values()) > 200
    assert all(got[k].n_links == got[k + 1].n_links == (got[k + 1].component_id == k) for k in range(0, 800, 2))


def test_leaks_are_found_in_any_order(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    w = item.split()
    moved = " ".join(["so", *w[6:], "and", "then", *w[:6]]).upper()
    docs = table(spark, [f"before {item}, after", moved, "one two three four other words", None, ""])
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in find_leaks(docs, items).collect()) == [(0, 7, 1.0, 1), (1, 7, 1.0, 2)]
    assert sorted(r.doc_id for r in drop_leaks(docs, items).collect()) == [2, 3, 4]


def test_licenses(spark):
    texts = ["text\nreleased under the MIT license\nmore", "no licence here", None, "", "Licensed under CC BY-NC 4.0."]
    got = {(r.doc_id, r.license, r.line) for r in find_licenses(table(spark, texts)).collect()}
    assert got == {(0, "MIT", 1), (4, "CC-BY-NC-4.0", 0)}


def test_licenses_in_wrapped_notices_and_full_texts(spark):
    full = {name: texts[-1] for name, texts in with_full_texts(NOTICES).items()}
    permission = full["MIT"].split("\n\n")[0]
    clause, header = NOTICES["BSD-3-Clause"][0], NOTICES["GPL-3.0-or-later"][1]
    wrapped = lambda text: "\n".join(f"# {line}" for line in textwrap.wrap(text, 78))
    around = lambda text: f"first words of a file\n{text}\nimport this and that"
    texts = [around(" ".join(permission.split())), around(wrapped(permission)), around(wrapped(clause)), around(wrapped(header)), full["Apache-2.0"], " ".join(full["MPL-2.0"].split())]
    got = {(r.doc_id, r.license): (r.line, r.n_lines) for r in find_licenses(table(spark, texts)).collect()}
    assert got[0, "MIT"] == (1, 1) and got[1, "MIT"] == (1, len(wrapped(permission).split("\n")))
    assert got[2, "BSD-3-Clause"] == (1, 2) and got[3, "GPL-3.0-or-later"][0] == 1
    assert (4, "Apache-2.0") in got and got[5, "MPL-2.0"] == (None, 0)


def test_packing_keeps_every_token_once(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    more = [*texts, "Ünï—codé <|endoftext|> don't İ Σ", "a\x1fb", " ".join(map(str, range(5000)))]
    tokens, rows = WordTokens(path), pack_documents(table(spark, more), path, capacity=512).collect()
    for k, text in enumerate(more):
        ids = [*tokens.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert [i for r in own for i in r.ids] == ids and all(r.doc_tokens == len(ids) for r in own)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512


def test_quality_on_held_out_documents(spark):
    draw = random.Random(5)
    good = lambda: " ".join(draw.choices("river stone light house green walk talk slow wind tree".split(), k=60))
    bad = lambda: " ".join(w.upper() + "!!" for w in good().split())
    # "grobian" stands for an insult that only people's labels know.
    rude = lambda: good() + " grobian " + good()
    texts = [make() for _ in range(60) for make in (good, good, bad, rude)]
    labels = spark.createDataFrame([(k, int(k % 4 != 2), int(k % 4 == 3)) for k in range(160)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in keep_good(table(spark, [*texts, None, ""]), labels).collect()}
    assert {k for k in range(160, 240) if k % 4 < 2} == {k for k in kept if 160 <= k < 240}


def test_heuristics_alone_teach_the_scorer_a_word(spark):
    """People judged good texts only. "Zorp" stands in shouting texts, which only the heuristics reject."""
    draw = random.Random(6)
    good = lambda: " ".join(draw.choices("river stone light house green walk talk slow wind tree".split(), k=60))
    texts = [make() for _ in range(100) for make in (good, lambda: f"{good()} zorp {good()}".upper())] + [f"{good()} zorp {good()}", good()]
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 60, 2)], "doc_id long, quality int, toxic int")
    score = {r.doc_id: r.reject_score for r in score_quality(table(spark, texts), labels).collect()}
    assert score[200] > 0.5 > score[201]


def test_likelihood_prefers_text_in_order(spark):
    draw = random.Random(2)
    line = "the cat sat on a mat while one dog ran past two old trees".split()
    ordered = [" ".join(line * 20) for _ in range(60)]
    mixed = " ".join(draw.sample(line * 20, len(line) * 20))
    got = {r.doc_id: r for r in score_documents(table(spark, [*ordered, mixed, None])).collect()}
    assert got[0].log_likelihood > got[60].log_likelihood and got[0].n_words == got[60].n_words
    assert (got[61].n_words, got[61].log_likelihood, got[61].mean_log_likelihood) == (0, 0.0, None)


def test_likelihood_tells_rare_words_apart(spark, monkeypatch):
    monkeypatch.setattr("starmart.llm.lm_score.BLOCK_WORDS", 2000)
    common = " ".join(f"w{k}" for k in range(4200))
    # Made-up words: both are rarer than 4,200 others, and one is ten times as frequent as the other.
    texts = [common] * 30 + ["w1 w2 seldom w3 w4", "w1 w2 hardly w3 w4"] + ["seldom"] * 19 + ["hardly"]
    got = {r.doc_id: r for r in score_documents(table(spark, texts)).collect()}
    assert len(got) == len(texts) and [got[k].n_words for k in (0, 30, 31)] == [4200, 5, 5]
    assert got[30].log_likelihood > got[31].log_likelihood + 1


def test_windows_are_compared_without_a_sorted_copy():
    """200,000 windows of 100 bytes take 20 MB; their sorted copy would take as much again."""
    text = np.random.default_rng(1).bytes(100_099)
    tracemalloc.start()
    first, second = repeats([text, text], 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not first.any() and second.all() and len(second) == 100_000
    assert peak < 36_000_000
