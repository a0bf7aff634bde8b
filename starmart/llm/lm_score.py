"""Scores documents by masked pseudo-likelihood.

A small network sees the ``SIDE`` words before and after a hidden word and predicts the hidden one. The
sum of the log-probabilities it gives to every word of a document is the document's score: text that
holds together scores high, word salad and foreign matter low.

To keep prediction cheap, the network chooses among ``CLASSES`` classes of words of about equal total
frequency; within its class a word is as likely as its share of the class in the corpus. Every word has
its own count there. As context, the ``VOCABULARY`` most frequent words have vectors of their own, and
the others share ``BUCKETS`` more, dealt by hash.

Texts are split into words once and stored in blocks with a word list each. The corpus counts, which can
outgrow any one machine, are joined to these lists, so that a task holds only the words of its block.
Training covers all documents too: each task trains on the blocks it reads, from a common start, and the
results are averaged, weighted by words read, with a distributed aggregate.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.joins import stored

SIDE = 2
CLASSES = 64
WIDTH = 16
VOCABULARY = 4096
BUCKETS = 1024
BATCH = 1024
BLOCK_WORDS = 2_000_000
OFFSETS = [k for k in range(-SIDE, SIDE + 1) if k]


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def split_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: their ids and numbers of words, the distinct words with their counts, and the
    places of all words in that list, from 1. Zeros stand before, between and after the texts."""
    gap = np.zeros(SIDE, np.int32)

    def fresh() -> tuple[list, list, list, defaultdict]:
        places = defaultdict(None, {None: 0})
        places.default_factory = places.__len__
        return [], [], [gap], places

    def block() -> pa.RecordBatch:
        codes = np.concatenate(parts)
        counts = np.bincount(codes, minlength=len(places))[1:]
        columns = [pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())), pa.array([list(places)[1:]], pa.list_(pa.string()))]
        columns += [pa.array([counts], pa.list_(pa.int64())), pa.array([codes.tobytes()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["ids", "sizes", "words", "counts", "codes"])

    ids, sizes, parts, places = fresh()
    held = 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = words_of(text.as_py())
            ids.append(key)
            sizes.append(len(words))
            parts += [np.fromiter(map(places.__getitem__, words), np.int32, len(words)), gap]
            held += len(words) + SIDE
            if held >= BLOCK_WORDS:
                yield block()
                ids, sizes, parts, places = fresh()
                held = 0
    if ids:
        yield block()


class Vocabulary:
    """Word classes of about equal total frequency, from the counts of all vector numbers."""

    def __init__(self, counts: np.ndarray):
        self.pad = len(counts)
        share = (np.cumsum(counts) - counts / 2) / max(counts.sum(), 1)
        self.classes = (share * CLASSES).astype(int)
        self.log_totals = np.log(np.maximum(np.bincount(self.classes, counts, CLASSES), 1))[self.classes]


class Network:
    """One table of word vectors for each place in the window, and a softmax over word classes."""

    def __init__(self, n_words: int, parameters: np.ndarray | None = None):
        self.shape = (len(OFFSETS), n_words, WIDTH)
        n = int(np.prod(self.shape))
        if parameters is None:
            start = np.random.default_rng(7)
            parameters = np.concatenate([start.normal(0, 0.1, n + WIDTH * CLASSES), np.zeros(CLASSES)]).astype(np.float32)
        self.parameters = parameters
        self.vectors = parameters[:n].reshape(self.shape)
        self.output = parameters[n:-CLASSES].reshape(WIDTH, CLASSES)
        self.bias = parameters[-CLASSES:]

    def predict(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and class probabilities for windows of word ids."""
        hidden = self.vectors[0][around[:, 0]]
        for k in range(1, len(OFFSETS)):
            hidden = hidden + self.vectors[k][around[:, k]]
        hidden = np.tanh(hidden)
        scores = hidden @ self.output + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return hidden, scores / scores.sum(axis=1, keepdims=True)

    def learn(self, around: np.ndarray, target: np.ndarray, rate: float) -> None:
        hidden, slope = self.predict(around)
        slope[np.arange(len(target)), target] -= 1
        back = (slope @ self.output.T) * (1 - hidden**2) * np.float32(rate)
        self.output -= np.float32(rate / 16) * (hidden.T @ slope)
        self.bias -= np.float32(rate / 16) * slope.sum(axis=0)
        for k in range(len(OFFSETS)):
            order = np.argsort(around[:, k], kind="stable")
            ids = around[order, k]
            first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            step = np.add.reduceat(back[order], first)
            many = np.diff(np.append(first, len(ids)))[:, None]
            self.vectors[k][ids[first]] -= step / np.sqrt(many, dtype=np.float32)


def windows(codes: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a block are, and for each the vector numbers around it."""
    at = np.flatnonzero(codes != pad)
    return at, np.stack([codes[at + k] for k in OFFSETS], axis=1)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 1) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_words``, ``log_likelihood`` (the sum over all words of
    the whole text) and ``mean_log_likelihood``.

    Null and empty texts have no words, sum 0 and a null mean. Repeated rows are scored one by one.
    Other columns of ``docs`` are ignored."""
    spark = docs.sparkSession
    split = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        split_texts, "ids array<long>, sizes array<long>, words array<string>, counts array<long>, codes binary"
    )
    hashes = F.transform("words", lambda w: F.xxhash64(w)).alias("words")
    blocks = stored(split.select(F.monotonically_increasing_id().alias("block"), "ids", "sizes", hashes, "counts", "codes"), "word-blocks")
    listed = blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counts = stored(listed.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    frequent = [(r["word"], i) for i, r in enumerate(counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect())]
    own = F.broadcast(spark.createDataFrame(frequent, "word long, vector int"))
    shared_vector = (F.pmod("word", F.lit(BUCKETS)) + len(frequent)).cast("int")
    known = counts.join(own, "word", "left").select("word", "n", F.coalesce("vector", shared_vector).alias("vector"))
    totals = np.zeros(len(frequent) + BUCKETS)
    for r in known.groupBy("vector").agg(F.sum("n").alias("n")).collect():
        totals[r["vector"]] = r["n"]
    vocabulary = Vocabulary(totals)
    n_vectors = len(totals) + 1
    shared_words = spark.sparkContext.broadcast(vocabulary)

    def look_up(blocks: pa.Table, found: pa.Table) -> pa.Table:
        """Vector numbers for places in the word list, and each text's log-probability within classes."""
        words = shared_words.value
        at, vector = found["at"].to_numpy() + 1, found["vector"].to_numpy()
        vectors, within = np.full(len(at) + 1, words.pad, np.uint16), np.zeros(len(at) + 1)
        vectors[at] = vector
        within[at] = np.log(found["n"].to_numpy()) - words.log_totals[vector]
        codes = np.frombuffer(blocks["codes"][0].as_py(), np.int32)
        sums = by_text(within[codes[codes > 0]], blocks["sizes"][0].values.to_numpy())
        columns = [blocks["ids"], blocks["sizes"], pa.array([sums], pa.list_(pa.float64())), pa.array([vectors[codes].tobytes()], pa.binary())]
        return pa.table(columns, ["ids", "sizes", "within", "codes"])

    places = blocks.select(F.col("block").alias("of"), F.posexplode("words").alias("at", "word")).join(known, "word").select("of", "at", "vector", "n")
    texts = blocks.select("block", "ids", "sizes", "codes").groupBy("block").cogroup(places.groupBy("of"))
    texts = stored(texts.applyInArrow(look_up, "ids array<long>, sizes array<long>, within array<double>, codes binary"), "coded-texts")

    def train(start) -> DataFrame:
        def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, own, seen = shared_words.value, Network(n_vectors, start.value.copy()), 0
            for batch in batches:
                for codes in batch.column(0):
                    codes = np.frombuffer(codes.as_py(), np.uint16)
                    at, around = windows(codes, words.pad)
                    target = words.classes[codes[at]]
                    seen += len(at)
                    for i in range(0, len(at), 16 * BATCH):
                        learn(own, around[i : i + 16 * BATCH], target[i : i + 16 * BATCH])
            if seen:
                for at in range(0, len(own.parameters), 50_000):
                    value = own.parameters[at : at + 50_000].astype(float) * seen
                    columns = [np.arange(at, at + len(value)), value, np.full(len(value), seen)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "v", "n"])

        trained = texts.select("codes").mapInArrow(work, "i long, v double, n long")
        return trained.groupBy("i").agg((F.sum("v") / F.sum("n")).alias("v"))

    def learn(own: Network, around: np.ndarray, target: np.ndarray) -> None:
        order = np.random.default_rng(len(target)).permutation(len(target))
        for i in range(0, len(order), BATCH):
            own.learn(around[order[i : i + BATCH]], target[order[i : i + BATCH]], 0.05)

    network = Network(n_vectors)
    for _ in range(rounds):
        mean = train(spark.sparkContext.broadcast(network.parameters)).toArrow()
        parameters = network.parameters.copy()
        parameters[mean["i"].to_numpy()] = mean["v"].to_numpy()
        network = Network(n_vectors, parameters)
    fitted = spark.sparkContext.broadcast(network.parameters)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, own = shared_words.value, Network(n_vectors, fitted.value)
        for batch in batches:
            for ids, sizes, within, codes in zip(*batch.columns):
                sizes = sizes.values.to_numpy()
                sums = within.values.to_numpy() + by_text(class_likelihoods(own, words, np.frombuffer(codes.as_py(), np.uint16)), sizes)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(sizes), pa.array(sums)], [id_col, "n_words", "log_likelihood"])

    scored = texts.select("ids", "sizes", "within", "codes").mapInArrow(score, f"{id_col} long, n_words long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def by_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of the values of each text's words."""
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), values, len(sizes))


def class_likelihoods(network: Network, words: Vocabulary, codes: np.ndarray) -> np.ndarray:
    """The log-probability of each word's class, given the words around it."""
    at, around = windows(codes, words.pad)
    target, out = words.classes[codes[at]], np.empty(len(at))
    for i in range(0, len(at), 16 * BATCH):
        _, chance = network.predict(around[i : i + 16 * BATCH])
        out[i : i + 16 * BATCH] = np.log(chance[np.arange(len(chance)), target[i : i + 16 * BATCH]] + 1e-12)
    return out
