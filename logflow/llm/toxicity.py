"""Toxicity learnt from labels of whole documents, and located in their sentences.

A document is a bag of sentences and counts as toxic if any of them is: its score is
the noisy-or of its sentences' probabilities.  A sentence's probability comes from
its words and word beginnings.  Only document labels are needed for training; the
sentences that explain them emerge from the fit.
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
from logflow.llm.storage import in_small_batches

_END = np.zeros(256, dtype=bool)
_END[[10, 33, 46, 63]] = True  # line feed ! . ?
PREFIXES = (5, 7)


def sentence_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentence starts (with the end at last), each text's first sentence, and for each
    feature its sentence and its hash: words, and the first bytes of longer ones."""
    data, bounds = tx.raw(texts)
    data = tx.LOWER[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:] = _END[data]
    begins[bounds] = True
    begins[len(data)] = False
    sentences = np.flatnonzero(begins)
    starts, ends = tx.word_spans(data, bounds, tx.ALNUM)
    hashed = tx.span_hasher(data)
    of, found = [np.searchsorted(sentences, starts, "right") - 1], [hashed(starts, ends)]
    for k in PREFIXES:
        longer = ends - starts > k
        of.append(of[0][longer])
        found.append(tx.mix(hashed(starts[longer], starts[longer] + k) + np.uint64(k)))
    return np.append(sentences, len(data)), np.searchsorted(sentences, bounds), np.concatenate(of), np.concatenate(found)


@dataclass
class SentenceModel:
    """Weights of telling features, in the order of their hashes, and a sentence's bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def match(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known hashes, and which feature each one is."""
        if not len(self.features):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        known = np.flatnonzero(self.features[at] == hashes)
        return known, at[known]

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document scores, sentence scores, sentence starts and each text's first sentence."""
        begins, first, of, hashes = sentence_features(texts)
        known, which = self.match(hashes)
        pairs = np.unique(np.stack([of[known], which]), axis=1)  # a feature counts once in a sentence
        z = self.bias + np.bincount(pairs[0], self.weights[pairs[1]], minlength=len(begins) - 1)
        clean = np.concatenate(([0], np.cumsum(-np.logaddexp(0, z))))
        return 1 - np.exp(clean[first[1:]] - clean[first[:-1]]), 1 / (1 + np.exp(-z)), begins, first


def fit_noisy_or(labels: np.ndarray, sentences: np.ndarray, rows: np.ndarray, features: int,
                 steps: int = 400, noise: float = 0.01, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias by Adam on all documents at once.

    ``sentences`` counts each document's sentences; ``rows`` has (document, sentence,
    feature) once each.  ``noise`` is the share of labels taken to be wrong, so that
    a few of them do not make every sentence a little toxic.
    """
    named, sentence = np.unique(rows[:, 0] * (1 << 32) + rows[:, 1], return_inverse=True)
    doc, plain = named >> 32, sentences - np.bincount(named >> 32, minlength=len(labels))
    x, m, v = np.zeros(features + 1), 0.0, 0.0
    x[-1] = -6.0
    for step in range(1, steps + 1):
        z = x[-1] + np.bincount(sentence, x[rows[:, 2]], minlength=len(named))
        quiet = np.exp(-np.bincount(doc, np.logaddexp(0, z), minlength=len(labels)) - plain * np.logaddexp(0, x[-1]))
        p = noise + (1 - 2 * noise) * (1 - quiet)
        slope = (1 - 2 * noise) * quiet * (p - labels) / (p * (1 - p)) / max(1, len(labels))
        by_sentence = slope[doc] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(rows[:, 2], by_sentence[sentence], minlength=features),
                             by_sentence.sum() + (slope * plain).sum() / (1 + np.exp(-x[-1])))
        gradient[:-1] += decay * x[:-1]
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        x -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    return x[:-1], float(x[-1])


def train(docs: DataFrame, labels: DataFrame, folds: int = 0, held_out: int = 0, sample_rows: int = 20_000,
          max_features: int = 4096, min_docs: int = 8) -> SentenceModel:
    """Fit on at most ``sample_rows`` documents that ``labels(doc_id, toxic)`` marks.

    Features are the ``max_features`` whose documents are toxic most clearly more often
    than others, out of those in ``min_docs`` documents of the sample or more.
    Without labels, the model finds nothing toxic.
    """
    sample = labelled_sample(in_small_batches(docs), labels, "toxic", sample_rows, folds, held_out)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            _, first, of, hashes = sentence_features(batch.column("text"))
            doc = np.searchsorted(first, of, "right") - 1
            names, which = np.unique(hashes, return_inverse=True)
            pairs = np.unique(which * np.int64(batch.num_rows) + doc)
            toxic = batch.column("label").to_numpy()[pairs % batch.num_rows]
            which = pairs // batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(np.bincount(which, minlength=len(names))),
                                              pa.array(np.bincount(which, toxic, minlength=len(names)).astype(np.int64))], ["feature", "n", "toxic"])

    rows, share = sample.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    found = (sample.mapInArrow(count, "feature long, n long, toxic long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
             .where(F.col("n") >= min_docs)
             .withColumn("z", (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1e-9)).where("z > 4")
             .orderBy(F.desc("z"), "feature").limit(max_features).select("feature").collect())
    features = np.sort(np.array([r[0] for r in found], dtype=np.int64).view(np.uint64))
    model = SentenceModel(features, np.zeros(len(features)), -40.0)
    if not len(features):
        return model

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            _, first, of, hashes = sentence_features(batch.column("text"))
            known, which = model.match(hashes)
            of, doc = of[known], np.searchsorted(first, of[known], "right") - 1
            pairs = np.unique(np.stack([doc, of - first[doc], which]), axis=1) if len(known) else np.zeros((3, 0), np.int64)
            at = np.searchsorted(pairs[0], np.arange(batch.num_rows + 1))
            flat = np.ascontiguousarray(pairs[1:].T, dtype="<i4")
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(np.diff(first), pa.int32()),
                                              pa.array([flat[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())], ["label", "sentences", "found"])

    seen = sample.mapInArrow(extract, "label int, sentences int, found binary").collect()  # a few known features for each sampled row
    rows = [np.frombuffer(r.found, dtype="<i4").reshape(-1, 2) for r in seen]
    triples = np.column_stack([np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)]).astype(np.int64)
    model.weights, model.bias = fit_noisy_or(np.array([r.label for r in seen], float), np.array([r.sentences for r in seen]), triples, len(features))
    return model


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id``, the ``score`` of every row of ``docs(doc_id, text)``, and its toxic ``sentences``.

    ``sentences`` has the first byte and the end of each sentence whose own
    probability is a half or more, flat.  Texts that are null or empty score 0.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            total, each, begins, first = model.score(batch.column("text"))
            found = np.flatnonzero(each >= 0.5)
            at = np.searchsorted(found, first)
            base = np.repeat(begins[first[:-1]], np.diff(at))
            spans = np.stack([begins[found] - base, begins[found + 1] - base], axis=1).reshape(-1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total),
                                              pa.ListArray.from_arrays(pa.array(2 * at, pa.int32()), pa.array(spans, pa.int32()))], ["doc_id", "score", "sentences"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, sentences array<int>")


def without_toxic(docs: DataFrame, model: SentenceModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns unchanged."""
    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(part.column("text"))[0] for part in tx.slices([batch])]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < threshold))

    return in_small_batches(docs).mapInArrow(passed, docs.schema)
