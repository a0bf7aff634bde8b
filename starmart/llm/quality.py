"""A quality filter learnt from heuristics that disagree.

Simple heuristics each name the kind of document they recognise, junk or abuse, or say nothing. They
overlap and err in different ways, and so may people's labels, where there are any.
Expectation-maximisation over the votes on all documents estimates how often each labeller is
right, and from that how likely each kind is given the votes. These probabilities are the
training labels of a linear scorer over hashed words, which then judges every whole document, also
by words that no heuristic knows.

Only counts of vote patterns (a bounded number) and the features of at most ``train_docs``
documents reach the driver.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import filterfalse
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.joins import stored, unused

KINDS = ("clean", "junk", "abuse")
#: Words that insult people, in the languages' plain forms.
INSULTS = frozenset(
    "clown disgusting dumb filthy fool garbage idiot imbecile loser moron pathetic pig scum stupid trash vermin worthless".split()
)
SYMBOLS = re.compile(r"[#$%&*@^~<>{}\\]{2,}")
INSULT = re.compile(rf"\b(?:{'|'.join(sorted(INSULTS))})\b")
LETTER = re.compile(r"\w")
N_FEATURES = 2**18
#: Judged documents are made up to this number by others, which cost more clean documents than they help.
FEWEST_EXAMPLES = 1000
UNSURE = 0.02


def _share(hits: int, words: list[str]) -> float:
    return hits / max(len(words), 1)


#: Each takes a text, its words and the insults in it, and says whether it recognises its kind.
LABELLERS = (
    ("junk", lambda text, words, insults: _share(sum(map(str.isupper, words)), words) > 0.15),
    ("junk", lambda text, words, insults: _share(text.count("!!"), words) > 0.1),
    ("junk", lambda text, words, insults: _share(len(SYMBOLS.findall(text)), words) > 0.1),
    ("junk", lambda text, words, insults: len(words) > 8 and _share(sum(map(eq, words, words[1:])), words) > 0.1),
    ("junk", lambda text, words, insults: len(words) > 20 and len(zlib.compress(text.encode(), 1)) < 0.15 * len(text.encode())),
    ("junk", lambda text, words, insults: _share(words.count("|"), words) > 0.1),
    ("junk", lambda text, words, insults: _share(sum(not LETTER.search(w) for w in filterfalse(str.isalnum, words)), words) > 0.1),
    ("abuse", lambda text, words, insults: len(insults) > 0),
    ("abuse", lambda text, words, insults: len(set(insults)) > 1),
    ("abuse", lambda text, words, insults: _share(len(insults), words) > 0.005),
)
PLAIN = len(LABELLERS)


def votes(text: str) -> int:
    """The labellers that speak up, as bits. The last one calls a text clean if no other does."""
    words = text.split()
    insults = INSULT.findall(text.lower())
    return sum(bool(fires(text, words, insults)) << i for i, (_, fires) in enumerate(LABELLERS)) or 1 << PLAIN


def estimate_kinds(patterns: dict[tuple[int, int | None], int], rounds: int = 30) -> dict[tuple[int, int | None], np.ndarray]:
    """The probability of each of ``KINDS`` given each pattern: the votes, and the kind that a person
    gave the document or None. ``patterns`` counts documents.

    A labeller that speaks up is right with a probability of its own, whatever the kind, and wrong
    kinds are equally likely. All kinds are equally likely beforehand. Each heuristic starts with nine
    right votes in ten, people with 99 in 100."""
    keys = sorted(patterns, key=str)
    votes_for = [KINDS.index(kind) for kind, _ in LABELLERS] + [KINDS.index("clean")]
    cast = np.full((len(keys), PLAIN + 2), -1)
    for row, (bits, person) in enumerate(keys):
        cast[row, :-1] = [kind if bits >> i & 1 else -1 for i, kind in enumerate(votes_for)]
        cast[row, -1] = -1 if person is None else person
    agrees = cast[:, :, None] == np.arange(len(KINDS))
    count = np.array([patterns[k] for k in keys], float)[:, None] * (cast >= 0)
    start = np.append(np.full(PLAIN + 1, 10.0), 100.0)
    right = 1 - 1 / start
    each = np.empty((len(keys), len(KINDS)))
    for _ in range(rounds):
        log = np.where(agrees, np.log(right)[:, None], np.log((1 - right) / (len(KINDS) - 1))[:, None])
        each = np.exp((log * (cast >= 0)[:, :, None]).sum(axis=1))
        each /= each.sum(axis=1, keepdims=True)
        right = ((agrees * each[:, None, :]).sum(axis=2) * count).sum(axis=0) + start - 1
        right = np.minimum(right / (count.sum(axis=0) + start), 0.999)
    return dict(zip(keys, each))


def features(text: str, bits: int) -> np.ndarray:
    """Hashes of the distinct words of a text, of their first letters, and of the votes on it."""
    words = {w.strip(".,;:!?\"'()") for w in set(text.lower().split())}
    found = {f"vote {i}" for i in range(PLAIN) if bits >> i & 1} | words | {w[:4] + "-" for w in words if len(w) > 5}
    hashes = np.fromiter(map(zlib.crc32, map(str.encode, found)), np.uint32, len(found))
    return np.unique(hashes % np.uint32(N_FEATURES)).astype(np.int32)


def train(rows: list[np.ndarray], reject: np.ndarray, steps: int = 300, rate: float = 1.0, shrink: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer (the last is the intercept). Features that are not clearly more
    frequent in one of the two groups get no weight; the others are fitted by gradient steps."""
    weights = np.zeros(N_FEATURES + 1)
    if not len(rows):
        return weights
    at, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    total, bad = np.bincount(at, minlength=N_FEATURES), np.bincount(at, reject[row], N_FEATURES)
    n_bad = reject.sum() + 0.5
    n_good = len(rows) - reject.sum() + 0.5
    p = np.clip(total / len(rows), 1e-9, 1 - 1e-9)
    gap = np.abs(bad / n_bad - (total - bad) / n_good) / np.sqrt(p * (1 - p) * (1 / n_bad + 1 / n_good))
    kept = np.flatnonzero((gap > 4) & (total >= 3))
    number = np.full(N_FEATURES, -1)
    number[kept] = np.arange(len(kept))
    used = number[at] >= 0
    column, row = number[at[used]], row[used]
    w, bias, speed = np.zeros(len(kept)), 0.0, np.full(len(kept), 1e-6)
    balance = np.where(reject > 0.5, len(rows) / (2 * n_bad), len(rows) / (2 * n_good))
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], len(rows)) + bias, -30, 30)))
        slope = (guess - reject) * balance / len(rows)
        step = np.bincount(column, slope[row], len(kept)) + shrink * w
        speed += step**2
        w -= rate * 0.3 * step / np.sqrt(speed)
        bias -= rate * slope.sum()
    weights[kept], weights[-1] = w, bias
    return weights


def person_kind(quality: Column, toxic: Column) -> Column:
    """People's labels as an index into ``KINDS``."""
    return F.when(toxic == 1, 2).when(quality == 0, 1).otherwise(0)


def score_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    score_col: str = "reject_score",
    train_docs: int = 20_000,
) -> DataFrame:
    """``docs`` with ``score_col``: the probability that a document is junk or abuse.

    ``labels`` (``id_col``, ``quality`` 0 or 1, ``toxic`` 0 or 1) are people's judgements of some
    documents. The scorer is fitted on at most about ``train_docs`` documents, drawn by a hash. If
    people judged some, it is those. If they judged fewer than ``FEWEST_EXAMPLES``, documents that
    heuristics alone surely take for junk or abuse join them. Votes are counted over all documents.
    Null and empty texts have no features and get the score of the intercept alone. Equal texts get
    equal scores. An existing column named ``score_col`` is replaced.

    Every text is judged once: ``docs`` is written to the shared folder together with the votes."""
    votes_col = unused("votes", docs)
    text, bits = F.coalesce(F.col(text_col), F.lit("")), F.col(votes_col)
    docs = stored(docs.withColumn(votes_col, F.pandas_udf(lambda texts: texts.map(votes), "long")(text)), "votes")
    patterns = {(r[0], None): r[1] for r in docs.groupBy(bits).count().collect()}

    def draw(rows: DataFrame, key: Column, most: float, n: int) -> DataFrame:
        return rows.where(F.pmod(F.xxhash64(key), F.lit(2**30)) < int(min(1.0, most / max(n, 1)) * 2**30))

    plain = docs.select(F.col(id_col).alias("id"), text.alias("t"), bits.alias("bits"))
    unjudged = plain.withColumn("person", F.lit(None).cast("int"))
    labelled = 0 if labels is None else labels.count()
    if labelled:
        judged = labels.select(F.col(id_col).alias("id"), person_kind(F.col("quality"), F.col("toxic")).alias("person")).dropDuplicates(["id"])
        by_people = plain.join(F.broadcast(draw(judged, F.col("id"), train_docs, labelled)), "id")
        others = max(0, FEWEST_EXAMPLES - labelled)
        named = sum(n for (votes, _), n in patterns.items() if votes != 1 << PLAIN)
        by_heuristics = draw(unjudged.where(F.col("bits") != 1 << PLAIN), F.col("t"), others, named)
        drawn = by_people.unionAll(by_heuristics.join(judged, "id", "left_anti"))
    else:
        drawn = draw(unjudged, F.col("t"), train_docs, sum(patterns.values()))

    def example(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [features(t.as_py(), b.as_py()) for t, b in zip(batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.list_(pa.int32())), *batch.columns[1:]], ["at", "bits", "person"])

    table = drawn.select("t", "bits", "person").mapInArrow(example, "at array<int>, bits long, person int").toArrow()
    keys = list(zip(table["bits"].to_pylist(), table["person"].to_pylist()))
    kinds = estimate_kinds(dict(Counter(k for k in keys if k[1] is not None) | Counter(patterns)))
    clean = np.array([kinds[k][0] for k in keys])
    used = [i for i, (_, person) in enumerate(keys) if not labelled or person is not None or clean[i] < UNSURE]
    rows = [table["at"][i].values.to_numpy() for i in used]
    fitted = train(rows, 1 - clean[used]).astype(np.float32)
    weights = docs.sparkSession.sparkContext.broadcast(fitted)

    @F.pandas_udf("double")
    def score(texts: pd.Series, bits: pd.Series) -> pd.Series:
        w = weights.value
        sums = np.array([w[features(t, b)].sum() + w[-1] for t, b in zip(texts, bits)], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return docs.withColumn(score_col, score(text, bits)).drop(votes_col)


def keep_good(docs: DataFrame, labels: DataFrame | None = None, max_score: float = 0.5, **options) -> DataFrame:
    """The rows of ``docs`` that are probably neither junk nor abuse, with their own columns.
    Options are those of ``score_quality``."""
    name = unused("reject_score", docs)
    return score_quality(docs, labels, score_col=name, **options).where(F.col(name) < max_score).drop(name)
