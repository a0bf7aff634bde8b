"""The corpus pipeline from end to end, on texts made up here."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_removes_its_kind(spark, scratch):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(800)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    line, item = f"shared by all {prose(12)}", prose(40)
    clean = [f"{prose(80)}\n{line}" for _ in range(8)]
    copies = [prose(200)] * 2
    near = copies[0].rsplit(" ", 3)[0]
    leaked = f"{prose(20)} {item} {prose(20)}"
    junk = [" ".join(w.upper() + "!!" for w in prose(60).split()) for _ in range(10)]
    texts = [*clean, *copies, near, leaked, *junk, None, ""]
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert {*left["quality filter"]} & {*range(22)} == {*range(12)}
    assert [k for k in range(8) if line in left["line deduplication"][k]] == [7]
    assert {8, 9, 10, 11} & {*left["near duplicates"]} == {8, 11}
    assert {*left["decontamination"]} & {*range(22)} == {*range(9)}

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == {*left["decontamination"]}


def test_no_documents_give_no_sequences(spark, scratch):
    schemas = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int"}
    for name, schema in (schemas | {"benchmark": "item_id long, text string"}).items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
