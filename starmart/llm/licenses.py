"""Licence notices and texts in documents, found by the Dice coefficient over word bigrams.

Runs of neighbouring lines, however a notice is wrapped, are compared with customary notices and with
the paragraphs of licence texts; documents as a whole are compared with whole licence texts as well.

Two texts with ``a`` and ``b`` distinct bigrams can reach a coefficient ``t`` only if
``t / (2 - t) <= a / b <= (2 - t) / t``, and then they share at least ``t / (2 - t)`` of either's bigrams.
So any text that matches a template has one of its ``1 - t / (2 - t)`` rarest bigrams, which are indexed,
and only documents that hold enough of a template are cut into runs. Built-in functions only.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Paragraphs of fewer words, such as headings, do not tell licences apart.
PARAGRAPH_WORDS = 20
#: Longer templates are compared with whole documents only; their paragraphs are templates too.
LONG_WORDS = 500

#: Customary notices and file headers by SPDX identifier.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "GPL-3.0-only": ("This work is licensed under the GNU General Public License, version 3.",),
    "GPL-3.0-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction.",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")


def bigrams(text: Column) -> Column:
    """Hashes of neighbouring words, in order; none for fewer than two words. The words are bound
    by a one-element array, so that they are computed once and not for every pair."""

    def pairs(words: Column) -> Column:
        pair = lambda i: F.xxhash64(words[i], words[i + 1])
        return F.when(F.size(words) >= 2, F.transform(F.sequence(F.lit(0), F.size(words) - 2), pair)).otherwise(F.array().cast("array<long>"))

    return F.transform(F.array(normal_words(text)), pairs)[0]


def with_full_texts(notices: Mapping[str, Sequence[str]]) -> dict[str, tuple[str, ...]]:
    """The notices, and the licence texts that come with this package."""
    files = [f for f in resources.files("starmart.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files}
    return {name: (*notices.get(name, ()), *([texts[name]] if name in texts else [])) for name in {**notices, **texts}}


def templates_of(notices: Mapping[str, Sequence[str]]) -> list[tuple[str, str]]:
    """Licence and text of each template: all notices, and the paragraphs of those that have several."""
    found = {}
    for name, several in sorted(notices.items()):
        for text in several:
            parts = re.split(r"\n\s*\n", text.strip())
            long_parts = [p for p in parts if len(p.split()) >= PARAGRAPH_WORDS] if len(parts) > 1 else []
            found |= dict.fromkeys((name, t) for t in (text, *long_parts))
    return list(found)


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: Mapping[str, Sequence[str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """One row per document and licence found in it: ``id_col``, ``license``, ``dice`` (the best
    coefficient), ``line`` (the first line of the first run with it, from 0; null when only the whole
    text matches) and ``n_lines`` (lines in runs that match).

    Documents without a match give no row, so null, empty and one-word texts give none. Rows that
    repeat both id and text are reported once. Other columns of ``docs`` are ignored. ``notices``
    is configuration that the caller holds in memory, by default ``NOTICES`` and the full licence
    texts; its bigrams are small enough to broadcast."""
    spark = docs.sparkSession
    least, ratio = threshold / (2 - threshold), (2 - threshold) / threshold
    texts = templates_of(with_full_texts(NOTICES) if notices is None else notices)
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "template int, license string, text string")
    grams = {r["template"]: r["grams"] for r in rows.select("template", bigrams(F.col("text")).alias("grams")).collect()}
    common = Counter(g for several in grams.values() for g in set(several))
    templates, index = [], []
    for i, (name, text) in enumerate(texts):
        own = sorted(set(grams[i]), key=lambda g: (common[g], g))
        rare = own[: len(own) - math.ceil(least * len(own) - 1e-9) + 1]
        templates.append((i, name, own, rare, len(grams[i]), len(text.split()) > LONG_WORDS))
        index += [(g, i) for g in rare]
    templates = F.broadcast(spark.createDataFrame(templates, "template int, license string, own array<long>, rare array<long>, n_own int, long boolean"))
    indexed = F.split(F.lit(",".join(str(g) for g in sorted({g for g, _ in index}))), ",").try_cast("array<long>")
    index = F.broadcast(spark.createDataFrame(index, "gram long, template int"))

    text = F.coalesce(F.col(text_col), F.lit(""))
    # Exploding keeps the filter below from computing the bigrams a second time.
    some = F.filter(F.array(bigrams(text)), lambda g: F.size(g) > 0)
    met = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.explode(some).alias("grams"))
    met = met.withColumn("met", F.array_intersect("grams", indexed)).where(F.size("met") > 0)
    shared = lambda run: F.size(F.array_intersect(run, F.col("own")))
    dice = lambda run: 2 * shared(run) / (F.size(F.array_distinct(run)) + F.size("own"))
    # A template is taken up at the first of its rare bigrams only, so once a document.
    held = (
        met.select("id", F.xxhash64("text").alias("row"), "text", "grams", "met", F.explode("met").alias("gram"))
        .join(index, "gram")
        .join(templates, "template")
        .where((F.array_intersect("met", "rare")[0] == F.col("gram")) & (shared(F.col("grams")) >= least * F.size("own") - 1e-9))
    )
    whole = held.where("long").select("id", "row", "license", dice(F.col("grams")).alias("dice"), F.lit(None).cast("array<int>").alias("lines"))

    # Lines without words are left out; ``starts`` has the words before each of the others, and before the end.
    lines = F.filter(F.transform(F.split("text", "\n", -1), lambda l, i: F.struct(i.alias("line"), F.size(normal_words(l)).alias("n"))), lambda x: x["n"] > 0)
    starts = F.aggregate("lines", F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x["n"])))
    most = F.ceil(F.col("n_own") * ratio).cast("int")
    begun = (
        held.where("not long")
        .withColumn("lines", lines)
        .withColumn("starts", starts)
        .select("id", "row", "license", "template", "own", "n_own", "grams", "lines", "starts", F.explode(F.sequence(F.lit(0), F.size("lines") - 1)).alias("i"))
        .where(F.arrays_overlap(F.slice("grams", F.col("starts")[F.col("i")] + 1, F.col("lines")[F.col("i")]["n"]), "own"))
    )
    n_grams = lambda j: F.col("starts")[j] - F.col("starts")[F.col("i")] - 1
    fits = lambda j: (n_grams(j) >= least * F.size("own") - 1e-9) & ((n_grams(j) <= most) | (j == F.col("i") + 1))
    ends = F.filter(F.sequence(F.col("i") + 1, F.least(F.size("lines"), F.col("i") + 1 + most)), fits)
    run = F.slice("grams", F.col("starts")[F.col("i")] + 1, n_grams(F.col("j")))
    runs = (
        begun.withColumn("j", F.explode(ends))
        .select("id", "row", "license", "template", "i", "j", dice(run).alias("dice"), F.slice("lines.line", F.col("i") + 1, F.col("j") - F.col("i")).alias("lines"))
        .where(F.col("dice") >= threshold)
        .groupBy("id", "row", "license", "template", "i")
        .agg(F.min(F.struct((-F.col("dice")).alias("d"), "j", "lines")).alias("best"))
        .select("id", "row", "license", (-F.col("best.d")).alias("dice"), "best.lines")
    )
    first = F.coalesce(F.col("lines")[0], F.lit(2**31 - 1))
    return (
        runs.union(whole.where(F.col("dice") >= threshold))
        .groupBy("id", "row", "license")
        .agg(F.min(F.struct((-F.col("dice")).alias("d"), first.alias("line"))).alias("best"), F.size(F.array_distinct(F.flatten(F.collect_list("lines")))).cast("long").alias("n_lines"))
        .select(
            F.col("id").alias(id_col),
            "license",
            (-F.col("best.d")).alias("dice"),
            F.when(F.col("best.line") < 2**31 - 1, F.col("best.line")).alias("line"),
            "n_lines",
        )
    )
