"""Scoring text quality: random-indexing word vectors, pooled per document, and a small neural network.

Every word has a fixed sparse random index vector. A word's vector is the sum of the
index vectors of its neighbours over the whole corpus, so words used alike get
similar vectors. A document is the mean of its words' vectors. The network learns
the labels from a bounded sample, and a temperature fitted on rows it
didn't learn from turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.llm.words import mix, split_words, text_slices
from geolake.session import materialize

#: Words are hashed to this many vectors; rare words may share one.
_SLOTS = 1 << 13
_SIZE = 64
_NONZERO = 4
_SLICE = 1 << 20
#: Rows of the vector table that travel together.
_ROWS = 256


def _index_entries(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Place and sign of each non-zero entry of the words' index vectors."""
    for i in range(_NONZERO):
        drawn = mix(hashes + np.uint64(i + 1))
        yield (drawn % np.uint64(_SIZE)).astype(np.int64), 1.0 - 2.0 * (drawn >> np.uint64(63)).astype(float)


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(_SLOTS * _SIZE)
    for part in text_slices(batches, "text", _SLICE):
        words = split_words(part["text"])
        hashes, text = words.hashes(), words.text_of_word()
        near = np.flatnonzero(np.diff(text) == 0)
        slots = (hashes % np.uint64(_SLOTS)).astype(np.int64) * _SIZE
        for place, sign in _index_entries(hashes):
            for word, neighbour in ((near, near + 1), (near + 1, near)):
                table += np.bincount(slots[word] + place[neighbour], weights=sign[neighbour], minlength=len(table))
    for at in range(0, _SLOTS, _ROWS):
        block = table[at * _SIZE : (at + _ROWS) * _SIZE]
        if block.any():
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([block], pa.list_(pa.float64()))], names=["slot", "sums"])


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slot, sums in zip(batch["slot"].to_pylist(), batch["sums"]):
            totals[slot] = totals.get(slot, 0) + sums.values.to_numpy()
    if totals:
        yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array(list(totals.values()), pa.list_(pa.float64()))], names=["slot", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A unit vector for each word slot, from the neighbours of all words in ``docs``; always 2 MB."""
    schema = "slot long, sums array<double>"
    blocks = docs.select("text").mapInArrow(_neighbour_sums, schema)
    summed = blocks.repartition(_SLOTS // _ROWS, "slot").mapInArrow(_add_blocks, schema)
    table = np.zeros((_SLOTS, _SIZE), np.float32)
    for row in summed.collect():
        table[row.slot : row.slot + _ROWS] = np.reshape(row.sums, (_ROWS, _SIZE))
    table -= table.mean(axis=0) * (np.abs(table).sum(axis=1) > 0)[:, None]
    return table / np.maximum(np.linalg.norm(table, axis=1), 1e-9)[:, None]


def _pool(vectors: np.ndarray):
    """Mean word vector of each text, its length and its share of distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", _SLICE):
            words = split_words(part["text"])
            slots, text, n = (words.hashes() % np.uint64(_SLOTS)).astype(np.int64), words.text_of_word(), words.counts
            pairs, times = np.unique(text * _SLOTS + slots, return_counts=True)
            out = np.zeros((len(n), _SIZE + 2), np.float32)
            full = np.flatnonzero(n)
            if len(full):
                starts = np.searchsorted(pairs, full * _SLOTS)
                out[full, :_SIZE] = np.add.reduceat(vectors[pairs % _SLOTS] * times[:, None].astype(np.float32), starts, axis=0) / n[full, None]
                out[full, _SIZE + 1] = np.diff(np.r_[starts, len(pairs)]) / n[full]
            out[:, _SIZE] = np.log1p(n) / 10
            flat = pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, out.shape[1], dtype=np.int32)), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([part["doc_id"].combine_chunks(), flat], names=["doc_id", "features"])

    return run


class Network:
    """Two layers with a temperature: the probability of label 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.temperature = 1.0
        weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        self.weights = weights
        held = rng.random(len(y)) < 0.2
        z, t = ((x - self.mean) / self.scale)[~held], y[~held]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(t)), max(1, len(t) // 128)):
                step += 1
                inner = np.tanh(z[rows] @ weights[0] + weights[1])
                error = (_sigmoid(inner @ weights[2] + weights[3]) - t[rows]) / max(1, len(rows))
                back = np.outer(error, weights[2]) * (1 - inner**2)
                slopes = [z[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
                for w, g, (m, v) in zip(weights, slopes, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if held.any():
            outputs, truth = self._logits(x[held]), y[held]
            loss = lambda temperature: np.logaddexp(0, np.where(truth > 0, -outputs, outputs) / temperature).mean()
            self.temperature = min(np.geomspace(0.25, 8, 60), key=loss)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self._logits(x) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _score(network: Network | float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
            score = network.predict(x) if isinstance(network, Network) else np.full(len(x), network)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score.astype(float))], names=["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, max_fit: int = 20_000) -> DataFrame:
    """``doc_id, score`` for each document: the probability that its ``quality`` label would be 1.

    Word vectors come from all ``docs``; the network learns from ``labels`` (``doc_id, quality``),
    at most ``max_fit`` of them, drawn by a hash of the id. Only the text is an input of the score.

    A null or empty text is scored like any other, by its length of 0. Labels that are null or name no
    document are ignored. Without labels of both kinds the score is the mean label, or 0.5. Rows
    without a ``doc_id`` are left out; repeated rows are scored alike. Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    pooled = materialize(texts.mapInArrow(_pool(word_vectors(texts)), "doc_id long, features array<float>"), "text-vectors")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = pooled.join(known, "doc_id").withColumn("draw", F.xxhash64("doc_id"))
    # Each partition sends its first rows to the driver, so rows that can't be among the first of all are left out before.
    share = min(1.0, (1.1 * max_fit + 1000) / max(1, labelled.count()))
    drawn = labelled.where(F.col("draw") <= int(share * (2**64 - 1)) - 2**63) if share < 1 else labelled
    fit = drawn.orderBy("draw", "doc_id").limit(max_fit).select("features", "quality").toPandas()
    y = fit["quality"].to_numpy(float)
    network = Network(np.stack(fit["features"]).astype(float), y) if len(set(y)) == 2 else float(y.mean()) if len(y) else 0.5
    return pooled.mapInArrow(_score(network), "doc_id long, score double")
