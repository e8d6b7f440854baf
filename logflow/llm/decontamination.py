"""Benchmark passages in training documents.

The word windows of all benchmark items go to every task as a hash set.  A document
is scanned once: windows whose hash is in the set are compared word by word, and
every word inside a match counts as hit.  A benchmark beyond the set's size bound is
cut into blocks, and the documents are scanned once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm import text as tx
from logflow.llm.storage import stored

WINDOW = 10
#: Bytes of benchmark text whose windows are sent to every task at once.
BLOCK_BYTES = 32 << 20


class Windows:
    """The windows of benchmark items by length: hashes in order, their words, and the items of each."""

    def __init__(self, items: list[tuple[str, str]], size: int = WINDOW):
        self.names = np.array([i for i, _ in items] or [""], dtype=object)
        hashes, bounds = tx.words(pa.array([t for _, t in items], pa.string()), tx.ALNUM)
        found: dict[int, dict[bytes, set[int]]] = {}
        for item, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            length = min(size, b - a)
            for k in range(a, b - length + 1) if length else ():
                found.setdefault(int(length), {}).setdefault(hashes[k:k + length].tobytes(), set()).add(item)
        self.by_length = {}
        for length, windows in found.items():
            words = np.frombuffer(b"".join(windows), dtype=np.uint64).reshape(-1, length)
            keys = tx.shingles(words.reshape(-1), length)[::length]
            order = np.argsort(keys)
            owners = [sorted(x) for x in windows.values()]
            self.by_length[length] = keys[order], words[order], [owners[i] for i in order]

    def hits(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, list]]:
        """For each length: starts of matching windows, the window of each, and all windows' items."""
        last = np.repeat(bounds[1:], np.diff(bounds))  # where each word's document ends
        for length, (keys, words, owners) in self.by_length.items():
            got = tx.shingles(hashes, length)
            at = np.minimum(np.searchsorted(keys, got), len(keys) - 1)
            starts = np.flatnonzero((keys[at] == got) & (np.arange(len(got)) + length <= last[:len(got)]))
            window = at[starts]
            same = np.ones(len(starts), dtype=bool)
            for k in range(length):
                same &= hashes[starts + k] == words[window, k]
            yield length, starts[same], window[same], owners


def _scan(batches: Iterator[pa.RecordBatch], windows: Windows, with_rows: bool) -> Iterator[pa.RecordBatch]:
    """Add ``n_words, spans, items``; ``spans`` has the first and the end word of each run that is hit.
    What an earlier scan has found is kept."""
    for batch in tx.slices(batches):
        hashes, bounds = tx.words(batch.column("text"), tx.ALNUM)
        edge, pairs = np.zeros(len(hashes) + 1, dtype=np.int64), []
        if "spans" in batch.schema.names:
            for base, spans in zip(bounds.tolist(), batch.column("spans").to_pylist(), strict=False):
                np.add.at(edge, base + np.array(spans[::2], dtype=np.int64), 1)
                np.add.at(edge, base + np.array(spans[1::2], dtype=np.int64), -1)
        for length, starts, window, owners in windows.hits(hashes, bounds):
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + length, -1)
            docs = np.searchsorted(bounds, starts, "right") - 1
            for doc, w in {*zip(docs.tolist(), window.tolist(), strict=True)}:
                pairs += [(doc, i) for i in owners[w]]
        hit = np.cumsum(edge)[:-1] > 0
        items: list[set] = [set(x) for x in batch.column("items").to_pylist()] if "items" in batch.schema.names else [set() for _ in range(batch.num_rows)]
        for doc, item in {*pairs}:
            items[doc].add(windows.names[item])
        # Runs end where documents do.
        first, end = hit.copy(), hit.copy()
        first[1:] &= ~hit[:-1]
        end[:-1] &= ~hit[1:]
        inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(hit))]
        first[inner], end[inner - 1] = hit[inner], hit[inner - 1]
        runs = np.stack([np.flatnonzero(first), np.flatnonzero(end) + 1], axis=1)
        at = np.searchsorted(runs[:, 0], bounds)
        spans = (runs - np.repeat(bounds[:-1], np.diff(at))[:, None]).reshape(-1)
        out = {name: batch.column(name) for name in batch.schema.names if with_rows or name == "doc_id"}
        out |= {"n_words": pa.array(np.diff(bounds), pa.int64()),
                "spans": pa.ListArray.from_arrays(pa.array(2 * at, pa.int32()), pa.array(spans, pa.int32())),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
        yield pa.RecordBatch.from_pydict(out)


def window_sets(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> list[Broadcast]:
    """The windows of ``benchmark(item_id, text)``, in as many broadcast sets as its size asks for."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    blocks = (items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0) // block_bytes + 1
    parts = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect() for block in range(blocks))
    return [benchmark.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in part])) for part in parts]


FOUND = "n_words long, spans array<int>, items array<string>"


def find_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` with the words that lie in passages of ``benchmark(item_id, text)``.

    A passage is any ten consecutive words of an item, or all words of a shorter
    one; words are runs of letters, digits and characters beyond ASCII, with A-Z
    lowered.  Null texts have no words.  Repeated items count once each by their
    id, a null id is named by an empty string.  Empty tables are fine on
    either side.

    Returns ``doc_id``, ``n_words``, ``spans`` (first word and end of
    each run of hit words, flat) and ``items`` (ids as sorted strings).
    """
    sets = window_sets(benchmark, block_bytes)
    rows = docs.select("doc_id", "text")
    for block, windows in enumerate(sets):
        keep = block < len(sets) - 1
        kept = [f for f in rows.schema.fields if f.name not in ("n_words", "spans", "items") and (keep or f.name == "doc_id")]
        schema = ", ".join(chain((f"`{f.name}` {f.dataType.simpleString()}" for f in kept), [FOUND]))
        rows = rows.mapInArrow(lambda batches, w=windows, k=keep: _scan(batches, w.value, k), schema)
        if keep:
            rows = stored(rows, "decontaminated")
    return rows


def without_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` without any word in a passage of ``benchmark``, all columns unchanged."""
    for windows in window_sets(benchmark, block_bytes):
        def clean(batches: Iterator[pa.RecordBatch], windows: Broadcast = windows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                free = [[not s for s in part.column("spans").to_pylist()] for part in _scan([batch.select(["doc_id", "text"])], windows.value, False)]
                if free:
                    yield batch.filter(pa.array(sum(free, [])))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
