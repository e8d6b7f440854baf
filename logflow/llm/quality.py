"""Document quality from word vectors built by random indexing.

Every word has a fixed sparse index vector that follows from its hash.  A word's
vector is the sum of the index vectors of its neighbours over the whole corpus, so
one pass over the texts is enough and partial sums simply add up.  A document is
the mean and the spread of its words' vectors; a two-layer network turns
them into a probability, calibrated by a temperature on rows kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm import text as tx
from logflow.llm.labelled import labelled_sample

#: Words share this many vectors by their hash; size and width bound what a task holds and sends.
BUCKETS, WIDTH, REACH = 8192, 48, 2
SLICE = 1 << 20  # bytes of text at a time; each word takes several hundred bytes of vectors
FEATURES = 2 * WIDTH + 2
_SIGNS = tx.SPACED & ~tx.ALNUM


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and of runs of other signs, in text order, and where each text's start."""
    data, bounds = tx.raw(texts)
    data = tx.LOWER[data]
    spans = [np.stack(tx.word_spans(data, bounds, kind)) for kind in (tx.ALNUM, _SIGNS)]
    starts, ends = np.concatenate(spans, axis=1)
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    return tx.span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def neighbour_sums(texts: pa.Array) -> np.ndarray:
    """For each bucket of words, the summed index vectors of the words around them."""
    hashes, bounds = tokens(texts)
    bucket = (hashes % np.uint64(BUCKETS)).astype(np.int64) * WIDTH
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    total = np.zeros(BUCKETS * WIDTH)
    for shift in (20, 40):  # two entries of each index vector are not zero
        part = hashes >> np.uint64(shift)
        place, sign = (part % np.uint64(WIDTH)).astype(np.int64), 1.0 - 2.0 * ((part >> np.uint64(16)) & np.uint64(1))
        for step in range(1, REACH + 1):
            same = doc[:-step] == doc[step:]
            for word, other in ((slice(None, -step), slice(step, None)), (slice(step, None), slice(None, -step))):
                total += np.bincount(bucket[word][same] + place[other][same], sign[other][same], minlength=BUCKETS * WIDTH)
    return total.reshape(BUCKETS, WIDTH)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all buckets of words over the whole corpus."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, WIDTH))
        for batch in tx.slices(batches, limit=SLICE):
            total += neighbour_sums(batch.column("text"))
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()])], ["sums"])

    sums = docs.select("text").mapInArrow(add, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums, np.float32).astype(np.float64))
    total = sums.treeAggregate(np.zeros(BUCKETS * WIDTH), np.add, np.add, depth=3).reshape(BUCKETS, WIDTH)
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, its length, and the share of different words."""
    hashes, bounds = tokens(texts)
    n = np.diff(bounds)
    some = np.maximum(n, 1)[:, None]
    values = vectors[(hashes % np.uint64(BUCKETS)).astype(np.int64)]
    pad = np.zeros((1, WIDTH), np.float32)
    sums = [np.where(n[:, None] > 0, np.add.reduceat(np.concatenate([v, pad]), bounds[:-1], axis=0), 0) / some for v in (values, values ** 2)]
    doc = np.repeat(np.arange(len(n)), n)
    different = np.unique(tx.mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    share = np.bincount(doc[different], minlength=len(n)) / some[:, 0]
    return np.column_stack([sums[0], np.sqrt(np.maximum(sums[1] - sums[0] ** 2, 0)), np.log1p(n) / 10, share])


@dataclass
class Network:
    """Standardised inputs, one layer of rectified units, a probability at a temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.maximum((x - self.centre) / self.scale @ a + b, 0) @ c + d

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled(texts, self.vectors)) / self.temperature, -500, 500)))


def fit(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, hidden: int = 32, epochs: int = 40) -> Network:
    """Train by Adam on nine tenths of the rows; set the temperature on the rest."""
    random = np.random.default_rng(7)
    net = Network(vectors, x.mean(0), x.std(0) + 1e-3,
                  [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden ** -0.5, hidden), np.zeros(1)])
    held = np.arange(len(y)) % 10 == 9
    rows, scaled = np.flatnonzero(~held), (x - net.centre) / net.scale
    m, v, step = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers], 0
    for _ in range(epochs):
        for part in np.array_split(random.permutation(rows), max(1, len(rows) // 128)):
            a, b, c, d = net.layers
            h = np.maximum(scaled[part] @ a + b, 0)
            slope = (1 / (1 + np.exp(-np.clip(h @ c + d, -50, 50))) - y[part]) / len(part)
            back = np.outer(slope, c) * (h > 0)
            step += 1
            for i, g in enumerate((scaled[part].T @ back + 1e-4 * a, back.sum(0), h.T @ slope + 1e-4 * c, slope.sum(keepdims=True))):
                m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
                net.layers[i] = net.layers[i] - 0.003 * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    if held.any():
        z = net.logits(x[held])
        loss = lambda t: np.logaddexp(0, z / t).sum() - (y[held] * z / t).sum()
        net.temperature = min(np.geomspace(0.5, 8, 33), key=loss)
    return net


def train(docs: DataFrame, labels: DataFrame, folds: int = 0, held_out: int = 0, sample_rows: int = 20_000) -> Network:
    """Word vectors from all of ``docs(doc_id, text)``; the network from at most ``sample_rows``
    documents that ``labels(doc_id, quality)`` marks.  Without labels, every score is a half."""
    vectors = word_vectors(docs)
    sample = labelled_sample(docs, labels, "quality", sample_rows, folds, held_out)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, limit=SLICE):
            rows = pooled(batch.column("text"), shared.value).astype("<f4")
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([r.tobytes() for r in rows])], ["label", "pooled"])

    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    seen = sample.mapInArrow(pool, "label int, pooled binary").collect()  # FEATURES numbers for each sampled row
    if not seen:
        return Network(vectors, np.zeros(FEATURES), np.ones(FEATURES), [np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    return fit(np.frombuffer(b"".join(r.pooled for r in seen), "<f4").reshape(len(seen), -1).astype(float), np.array([r.label for r in seen], float), vectors)


def score(docs: DataFrame, model: Network) -> DataFrame:
    """``doc_id`` and the ``score`` of every row of ``docs(doc_id, text)``: the probability of label 1.
    Null texts count as empty; an empty text has the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, limit=SLICE):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
