"""Removal of passages that an earlier document already has, byte by byte.

A byte goes when some string of 50 bytes covers it that also starts in a document with
a smaller id.  Sorting every suffix of the corpus would tell, but its records outweigh
the text many times over.  This operator sends about one record for fifteen bytes:

1. In each window of 50 bytes, the 20-byte string with the smallest hash is the anchor.
   Equal windows have equal anchors, and neighbouring windows mostly share theirs.  A
   run of windows with one anchor is one record, with a hash of all the bytes it covers.
2. Records meet by anchor.  A run whose bytes an earlier document has as well is covered
   as a whole.  Otherwise its windows may still be shared in part, as at the ends of a
   repeated passage.  Those that reach far to the left of the anchor have one 35-byte
   string in common, the rest one to the right; each half stays open only if another
   document has that string between different bytes.
3. The windows of open runs meet by their own hash, which settles the rest.

Records travel in packed columns, a bucket of anchors to a task; the number of buckets
grows with the text.  A task first settles what its own texts can tell, so a passage
that a third of all documents share costs each batch of text one record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm import text as tx
from logflow.llm.storage import stored

LENGTH, ANCHOR = 50, 20
#: Bytes of text whose records make up one bucket.
BUCKET_BYTES = 16 << 20
#: The place of rows without an id, after all others.
LAST = (1 << 63) - 1

#: A run of windows: hashes of what its left windows, its right windows and all of them cover,
#: its document, its first window, and how many windows are left ones and how many there are.
RUN = {"left": np.uint32, "right": np.uint32, "content": np.uint64, "doc": np.int64, "text_key": np.int32, "start": np.uint32, "lefts": np.uint8, "windows": np.uint8}
RUNS_SCHEMA = "bucket int, settled boolean, " + ", ".join(f"{name} binary" for name in RUN)
#: What becomes of a run: covered, or open.
FATE = {name: RUN[name] for name in ("doc", "text_key", "start", "windows")} | {"covered": np.bool_}
FATES_SCHEMA = "bundle int, " + ", ".join(f"{name} binary" for name in FATE)
SPANS_SCHEMA = "doc long, text_key long, covered binary, open binary"
Runs = dict[str, np.ndarray]


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first and last window, and the anchor's place."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    total = tx.string_hashes(data, anchor)
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    least = (total & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(total), dtype=np.uint64)  # of equal hashes the first
    reach, wanted = 1, length - anchor + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    edge = np.zeros(len(data) + 1, dtype=np.int32)
    inner = bounds[1:-1]
    np.add.at(edge, np.maximum(inner - length + 1, 0), 1)
    np.add.at(edge, inner, -1)
    windows = np.flatnonzero(np.cumsum(edge)[:len(least)] == 0)  # within one text
    at = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]][:len(at)])
    last = np.r_[first[1:], len(at)][:len(first)] - 1
    return windows[first], windows[last], at[first]


def repeated(content: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which runs an earlier document has as a whole."""
    order = np.lexsort((doc, content))
    new = np.r_[True, content[order][1:] != content[order][:-1]][:len(order)]
    out = np.zeros(len(order), dtype=bool)
    out[order] = doc[order] > doc[order][new][np.cumsum(new) - 1]
    return out


def contested(key: np.ndarray, content: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which runs share their key with a run of other bytes, in a group of more than one document."""
    order = np.argsort(key, kind="stable")
    new = np.r_[True, key[order][1:] != key[order][:-1]][:len(order)]
    out = np.zeros(len(order), dtype=bool)
    if len(order):
        starts = np.flatnonzero(new)
        differ = [np.minimum.reduceat(x[order], starts) != np.maximum.reduceat(x[order], starts) for x in (content, doc)]
        out[order] = (differ[0] & differ[1])[np.cumsum(new) - 1]
    return out


def open_windows(runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """For each run, the first and the end of those windows that another document may share."""
    lefts, windows = runs["lefts"].astype(np.int64), runs["windows"].astype(np.int64)
    sides = []
    for name, some in (("left", lefts > 0), ("right", lefts < windows)):
        side = np.zeros(len(lefts), dtype=bool)
        side[some] = contested(runs[name][some], runs["content"][some], runs["doc"][some])
        sides.append(side)
    return np.where(sides[0], 0, lefts), np.where(sides[1], windows, lefts)


def packed(runs: Runs, buckets: int, turn: int) -> pa.RecordBatch:
    """The runs of one batch of text in one row for each bucket.  Runs that are settled here
    need no bucket; all of them go to one, another for each batch."""
    covered = repeated(runs["content"], runs["doc"])
    bucket = (runs["place"] % np.uint64(buckets)).astype(np.int64)
    bucket[covered] = buckets + turn % buckets
    names, columns = packed_columns(runs, RUN, bucket)
    return pa.RecordBatch.from_arrays([pa.array(names % buckets, pa.int32()), pa.array(names >= buckets), *columns], ["bucket", "settled", *RUN])


def packed_columns(values: Runs, kinds: dict[str, type], group: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The groups in rising order, and for each column the values of each group as one binary value."""
    order = np.argsort(group, kind="stable")
    names, starts = np.unique(group[order], return_index=True)
    ends = np.r_[starts[1:], len(order)][:len(starts)]
    return names, [packed_column(values[name][order].astype(kind), starts, ends) for name, kind in kinds.items()]


def packed_column(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Neighbouring slices of an array as binary values."""
    offsets = (np.r_[starts, ends[-1:]] if len(starts) else np.zeros(1)).astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a binary column one after the other."""
    return np.frombuffer(b"".join(v for v in column.to_pylist() if v), dtype=kind)


def settle_bucket(rows: pa.Table, bundles: int) -> pa.Table:
    """The runs of a bucket that are covered or left open, in one row for each bundle of documents."""
    known, unknown = (rows.filter(rows.column("settled") if which else pc.invert(rows.column("settled"))) for which in (True, False))
    runs = {name: unpacked(unknown.column(name), kind) for name, kind in RUN.items()}
    covered = repeated(runs["content"], runs["doc"])
    names = ["doc", "text_key", "start", "windows"]
    rest = {name: values[~covered] for name, values in runs.items()}
    first, end = open_windows(rest)
    rest |= {"start": rest["start"] + first, "windows": end - first}
    groups = [{name: unpacked(known.column(name), RUN[name]) for name in names}, {name: runs[name][covered] for name in names},
              {name: rest[name][end > first] for name in names}]
    runs = {name: np.concatenate([g[name] for g in groups]) for name in names}
    runs["covered"] = np.arange(len(runs["doc"])) < len(groups[0]["doc"]) + len(groups[1]["doc"])
    names, columns = packed_columns(runs, FATE, (tx.mix(runs["text_key"].astype(np.uint64)) % np.uint64(bundles)).astype(np.int64))
    return pa.table([pa.array(names, pa.int32()), *columns], ["bundle", *FATE])


def spans_by_document(rows: pa.Table) -> pa.Table:
    """A row for the covered and a row for the open runs of each document in a bundle, as pairs
    of first window and number of windows."""
    runs = {name: unpacked(rows.column(name), kind) for name, kind in FATE.items()}
    covered = runs["covered"]
    order = np.lexsort((covered, runs["text_key"], runs["doc"]))
    doc, text_key, covered = runs["doc"][order], runs["text_key"][order], covered[order]
    pairs = np.stack([runs["start"][order], runs["windows"][order]], axis=1).astype(np.uint32)
    starts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (text_key[1:] != text_key[:-1]) | (covered[1:] != covered[:-1])][:len(doc)])
    spans = packed_column(pairs.reshape(-1).view(np.uint64), starts, np.r_[starts[1:], len(doc)][:len(starts)])
    done, none = pa.array(covered[starts]), pa.scalar(None, pa.binary())
    return pa.table([pa.array(doc[starts]), pa.array(text_key[starts].astype(np.int64)), pc.if_else(done, spans, none), pc.if_else(done, none, spans)],
                    ["doc", "text_key", "covered", "open"])


def settled(texts: DataFrame, find: Callable[[pa.RecordBatch], Runs], buckets: int) -> DataFrame:
    """Let the runs that ``find`` takes from slices of ``texts`` meet by anchor, and gather by
    document what becomes of them."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, batch in enumerate(tx.slices(batches)):
            yield packed(find(batch), buckets, turn + batch.num_rows)

    def settle(rows: pa.Table) -> pa.Table:
        return settle_bucket(rows, buckets)

    fates = texts.mapInArrow(send, RUNS_SCHEMA).groupBy("bucket").applyInArrow(settle, FATES_SCHEMA)
    return fates.groupBy("bundle").applyInArrow(spans_by_document, SPANS_SCHEMA)


def numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def spans_of(batch: pa.RecordBatch, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs in the column ``spans``: row, first window in the slice's bytes, number of windows."""
    lists = batch.column("spans").to_pylist()
    row = np.repeat(np.arange(len(lists)), [sum(map(len, x or ())) // 8 for x in lists])
    pairs = np.frombuffer(b"".join(part for x in lists for part in x or ()), dtype=np.uint32).reshape(-1, 2).astype(np.int64)
    return row, pairs[:, 0] + bounds[row], pairs[:, 1]


def without_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row for each row of ``docs(doc_id, text)`` with what is left of its text.

    A byte of the UTF-8 text is removed if a string of ``length`` bytes covers it that
    also starts in a document with a smaller ``doc_id``, in the texts as given.  Repeats
    within one document stay, as do texts shorter than ``length``.  A null text counts as
    empty.  Rows without ``doc_id`` come after all others, and are not compared with each
    other; neither are rows that repeat an id.  An empty table gives an empty result.

    ``length`` exceeds ``anchor`` by at most 254.

    Returns ``doc_id, n_bytes, removed, kept``: the length of the text, the removed spans
    as ``start, end, start, end, ...``, and the bytes that stay, which a cut within a
    character can make invalid as text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST)).alias("doc"), F.hash("text").cast("long").alias("text_key"))  # tells rows of one id apart
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // bucket_bytes

    def by_anchor(batch: pa.RecordBatch) -> Runs:
        data, bounds = tx.raw(batch.column("text"))
        first, last, at = anchored_runs(data, bounds, length, anchor)
        row = np.searchsorted(bounds, first, "right") - 1
        hashes = tx.span_hasher(data)
        middle = at - (length - anchor) // 2  # left windows start here or before
        left, right = hashes(np.maximum(middle, 0), at + anchor), hashes(at, np.minimum(middle + 1 + length, len(data)))
        return {"place": hashes(at, at + anchor), "left": left >> np.uint64(32), "right": right >> np.uint64(32), "content": hashes(first, last + length),
                "doc": numbers(batch, "doc")[row], "text_key": numbers(batch, "text_key")[row], "start": first - bounds[row],
                "lefts": np.clip(middle - first + 1, 0, last - first + 1), "windows": last - first + 1}

    def by_window(batch: pa.RecordBatch) -> Runs:
        data, bounds = tx.raw(batch.column("text"))
        row, start, windows = spans_of(batch, bounds)
        row = np.repeat(row, windows)
        start = np.repeat(start - np.cumsum(windows) + windows, windows) + np.arange(len(row))
        content = tx.span_hasher(data)(start, start + length)
        none, one = np.zeros(len(row), np.uint8), np.ones(len(row), np.uint8)
        return {"place": content, "left": none, "right": none, "content": content, "doc": numbers(batch, "doc")[row],
                "text_key": numbers(batch, "text_key")[row], "start": start - bounds[row], "lefts": none, "windows": one}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            data, bounds = tx.raw(batch.column("text"))
            _, start, windows = spans_of(batch, bounds)
            change = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + windows + length - 1, minlength=len(data) + 1)
            gone = np.cumsum(change)[:len(data)] > 0
            starts, ends = tx.word_spans(gone.view(np.uint8), bounds, np.arange(256) > 0)
            spans = np.stack([starts, ends], axis=1)
            row = np.searchsorted(bounds, starts, "right") - 1
            spans -= bounds[row][:, None]
            offsets = 2 * np.searchsorted(starts, bounds)
            left = np.r_[0, np.cumsum(~gone)][bounds]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(bounds)),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(spans.reshape(-1))),
                packed_column(data[~gone], left[:-1], left[1:])], ["doc_id", "n_bytes", "removed", "kept"])

    runs = stored(settled(texts, by_anchor, buckets), "passage-runs")
    row_key = ["doc", "text_key"]
    open_runs = runs.where("open is not null").select(*row_key, F.array("open").alias("spans"))
    windows = settled(texts.join(open_runs, row_key), by_window, buckets)
    covered = runs.unionByName(windows).groupBy(row_key).agg(F.collect_list("covered").alias("spans")).where(F.size("spans") > 0)
    return texts.join(covered, row_key, "left").mapInArrow(cut, "doc_id long, n_bytes long, removed array<long>, kept binary")
