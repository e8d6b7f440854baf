"""Log-probabilities of texts from a log-bilinear model.

The model predicts a token from the two before it: their vectors, weighted by
position, add up to the vector that the next token's own vector should match.  The
most frequent tokens have vectors of their own.  Every other token, seen in training
or not, belongs to a class of tokens that begin alike, which has one: the model predicts the
class, then the token within it by how often each was seen.  So all tokens depend on
what stands before them, and tell what follows.  Every task trains on its part of
the corpus with noise-contrastive estimation, and the parts' parameters are
averaged.  Scoring normalises over all outcomes, once for each pair of preceding
tokens in a block of text.

Counts of tokens come from the whole corpus and are joined to the texts by Spark;
only those of the most frequent tokens go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm import text as tx
from logflow.llm.storage import stored

END = np.uint64(0x656E64)
#: Tokens with a vector of their own, and those whose counts every task holds.
KNOWN, COMMON = 511, 65_536
#: Classes of all other tokens, and how many of its first bytes decide a token's class.
CLASSES, BEGINNING = 512, 3
WIDTH, NOISE, BATCH = 24, 64, 4096
OUTCOMES = KNOWN + CLASSES


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words, A-Z lowered, and its end, with their classes and where each text's tokens start."""
    data, bounds = tx.raw(texts)
    data = tx.LOWER[data]
    starts, ends = tx.word_spans(data, bounds, tx.SPACED)
    hashed = tx.span_hasher(data)
    classes = (hashed(starts, np.minimum(starts + BEGINNING, ends)) % np.uint64(CLASSES)).astype(np.int64)
    bounds = np.searchsorted(starts, bounds)
    return np.insert(hashed(starts, ends), bounds[1:], END), np.insert(classes, bounds[1:], 0), bounds + np.arange(len(bounds))


@dataclass
class Model:
    """Counts of common tokens in the order of their hashes, and the network's parameters.

    ``rank`` has each common token's place by frequency, from 0.
    """

    hashes: np.ndarray
    counts: np.ndarray
    rank: np.ndarray
    weights: list[np.ndarray] | None = None

    def look_up(self, hashes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count, 0 if it isn't common, and its outcome: its own or that of its class."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), KNOWN + classes
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        same = self.hashes[at] == hashes
        return np.where(same, self.counts[at], 0), np.where(same & (self.rank[at] < KNOWN), self.rank[at], KNOWN + classes)


def initial(frequency: np.ndarray) -> list[np.ndarray]:
    """Context vectors (one more for the start of a text), position weights, target vectors and biases."""
    random = np.random.default_rng(11)
    return [random.normal(0, 0.1, (OUTCOMES + 1, WIDTH)).astype(np.float32), np.ones((2, WIDTH), np.float32),
            random.normal(0, 0.1, (OUTCOMES, WIDTH)).astype(np.float32), np.log(frequency).astype(np.float32)]


def contexts(outcome: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The outcomes one and two places before each token of the same text; OUTCOMES before its start."""
    out = np.full((2, len(outcome)), OUTCOMES)
    for k in (1, 2):
        out[k - 1, k:] = outcome[:-k]
        for j in range(k):
            start = bounds[:-1] + j
            start = start[start < bounds[1:]]
            out[k - 1, start] = OUTCOMES
    return out


def summed_by(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows that share an index, for each index below ``size``."""
    order = np.argsort(index, kind="stable")
    there, first = np.unique(index[order], return_index=True)
    out = np.zeros((size, rows.shape[1]), rows.dtype)
    out[there] = np.add.reduceat(rows[order], first, axis=0)
    return out


def train_part(weights: list[np.ndarray], slopes: list[np.ndarray], frequency: np.ndarray, target: np.ndarray, context: np.ndarray, rate: float = 0.05) -> None:
    """One pass of noise-contrastive estimation; each batch shares its noise tokens.

    ``slopes`` adds up the squared slopes of each parameter.  They set its step, so that
    those of seldom outcomes learn as well.
    """
    r, c, q, b = weights
    random = np.random.default_rng(len(target))
    for at in range(0, len(target), BATCH):
        w, (h1, h2) = target[at:at + BATCH], context[:, at:at + BATCH]
        noise = random.choice(OUTCOMES, NOISE, p=frequency)
        x = r[h1] * c[0] + r[h2] * c[1]
        sure = lambda s, of: 1 / (1 + np.exp(-(s - np.log(NOISE * frequency[of]))))
        real = (1 - sure((x * q[w]).sum(1) + b[w], w)).astype(np.float32)
        false = -sure(x @ q[noise].T + b[noise], noise).astype(np.float32)
        dx = real[:, None] * q[w] + false @ q[noise]
        dq, db = summed_by(w, x * real[:, None], OUTCOMES), np.bincount(w, real, minlength=OUTCOMES)
        np.add.at(dq, noise, false.T @ x)
        np.add.at(db, noise, false.sum(0))
        dr = summed_by(h1, dx * c[0], OUTCOMES + 1) + summed_by(h2, dx * c[1], OUTCOMES + 1)
        dc = np.stack([(dx * r[h1]).sum(0), (dx * r[h2]).sum(0)])
        for value, squares, slope, step in zip(weights, slopes, (dr, dc, dq, db), (rate, rate * 0.4, rate, rate), strict=True):
            squares += slope * slope
            value += (step * slope / np.sqrt(squares + 1e-6)).astype(np.float32)


def log_probabilities(weights: list[np.ndarray], target: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Natural logarithms, normalised over all outcomes."""
    r, c, q, b = weights
    pairs, which = np.unique(context[0] * (OUTCOMES + 1) + context[1], return_inverse=True)
    x = r[pairs // (OUTCOMES + 1)] * c[0] + r[pairs % (OUTCOMES + 1)] * c[1]
    total = np.zeros(len(x))
    for i in range(0, len(x), 1024):
        z = x[i:i + 1024] @ q.T
        z += b
        total[i:i + 1024] = np.log(np.exp(np.clip(z, -80, 80, out=z), out=z).sum(1))
    return (x[which] * q[target]).sum(1) + b[target] - total[which]


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` by a model of ``training(text)``.

    Null counts as an empty text, which is one token, its end.  Repeated rows are scored
    once each.  With no training rows every token is unseen.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: tokens, those
    seen in training, the training tokens, and the text's log10 probability by
    smoothed token counts and by the model.
    """
    spark = docs.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, limit=8 << 20):
            hashes, classes, _ = tokens(batch.column("text"))
            names, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(classes[at], pa.int32()), pa.array(n)], ["token", "class", "c"])

    counts = training.select("text").mapInArrow(count, "token long, class int, c long").groupBy("token").agg(F.sum("c").alias("c"), F.min("class").alias("class"))
    counts = stored(counts, "token-counts")
    members = np.zeros((2, CLASSES), np.int64)  # each class's tokens in training, and its different ones
    for r in counts.groupBy("class").agg(F.sum("c").alias("c"), F.count("*").alias("n")).collect():
        members[:, r["class"]] = r.c, r.n
    total, distinct = members.sum(1).tolist()
    # The count that common tokens reach comes first, so that each part sends these alone.
    times = sorted(counts.groupBy("c").agg(F.count("*").alias("n")).collect(), reverse=True)
    enough = np.searchsorted(np.cumsum([r.n for r in times]), COMMON)
    least = times[min(enough, len(times) - 1)].c if times else 0
    top = counts.where(F.col("c") >= least).orderBy(F.desc("c"), "token").limit(COMMON).collect()
    names, seen = np.array([r.token for r in top], dtype=np.int64).view(np.uint64), np.array([r.c for r in top], dtype=np.int64)
    order = np.argsort(names)
    model = Model(names[order], seen[order], order)
    for r in top[:KNOWN]:
        members[:, r["class"]] -= r.c, 1
    frequency = np.ones(OUTCOMES)
    frequency[:min(len(seen), KNOWN)] += seen[:KNOWN]
    frequency[KNOWN:] += members[0]
    frequency /= frequency.sum()
    start = initial(frequency)
    shapes = [w.shape for w in start]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slopes, n = [w.copy() for w in start], [np.zeros(w.shape) for w in start], 0
        for batch in tx.slices(batches):
            hashes, classes, bounds = tokens(batch.column("text"))
            _, outcome = model.look_up(hashes, classes)
            train_part(weights, slopes, frequency, outcome, contexts(outcome, bounds))
            n += len(hashes)
        flat = np.append(np.concatenate([w.ravel() for w in weights]) * n, n)
        yield pa.RecordBatch.from_arrays([pa.array([flat.astype(np.float64).tobytes()])], ["weights"])

    parts = training.select("text").mapInArrow(learn, "weights binary").rdd.map(lambda r: np.frombuffer(r.weights, np.float64))
    flat = parts.treeAggregate(np.zeros(sum(w.size for w in start) + 1), np.add, np.add, depth=3)
    if flat[-1]:
        cuts = np.cumsum([w.size for w in start])
        model.weights = [w.reshape(s).astype(np.float32) for w, s in zip(np.split(flat[:-1] / flat[-1], cuts[:-1]), shapes, strict=True)]
    else:
        model.weights = start
    shared = spark.sparkContext.broadcast(model)
    base = np.log10(total + 0.1 * (distinct + 1))
    # What the count of a token is divided by for its share of its outcome; a known one has all of it.
    within = np.append(np.zeros(KNOWN), np.log10(members[0] + 0.1 * (members[1] + 1)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            hashes, classes, bounds = tokens(batch.column("text"))
            c, outcome = shared.value.look_up(hashes, classes)
            logs = log_probabilities(shared.value.weights, outcome, contexts(outcome, bounds)) / np.log(10)
            known = np.where(c > 0, np.log10(c + 0.1), 0)
            sums = [np.add.reduceat(v, bounds[:-1]) for v in (known - base, logs + np.where(outcome >= KNOWN, known - within[outcome], 0), c > 0)]
            others = np.flatnonzero(c == 0)
            at = np.searchsorted(others, bounds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(bounds)), *(pa.array(s.astype(k)) for s, k in zip(sums, (float, float, np.int64), strict=True)),
                                              pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(hashes[others].view(np.int64)))],
                                             ["doc_id", "n_tokens", "base_score", "score", "n_known", "others"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, "doc_id long, n_tokens long, base_score double, score double, n_known long, others array<long>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "token-scores")
    # Tokens that aren't common: their counts come by a join; unseen ones count as a tenth.
    seen_log = F.log10(F.coalesce("c", F.lit(0)) + 0.1)
    added = (rows.select("row", F.explode("others").alias("token")).join(counts, "token", "left")
             .groupBy("row").agg(F.sum(seen_log).alias("more"), F.count("c").alias("more_known")))
    return rows.join(added, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        *((F.col(c) + F.coalesce("more", F.lit(0.0))).alias(c) for c in ("base_score", "score")))
