"""Documents packed into training sequences of a fixed length.

Documents are dealt into random groups by a hash of their id, and each group is
packed on its own: parts that fill a sequence are cut off, the remainders go first-fit
decreasing into open sequences, whose room is kept in a tournament tree.  The
emptiest sequences are then cut up to fill the gaps of the others, and what is
left over at last is cut into sequences whose lengths are powers of two, so that
no sequence needs padding.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm import text as tx

#: How the vocabulary's tokenizer cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Tokens that one group holds before it is packed; bounds a task's memory.
GROUP_TOKENS = 2_000_000
#: Memory for remembered pieces of text in one task, and what a piece takes beside its text and ids.
REMEMBERED_BYTES, PIECE_BYTES = 96 << 20, 180


class TokenIds:
    """Token ids of byte-level BPE, looked up by piece of text.

    A token never goes from a visible character into white space, so a text is cut
    there, and each different piece is encoded once and remembered.
    """

    def __init__(self, ranks_file: bytes, remembered: int = REMEMBERED_BYTES):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.starts, self.ids, self.held = array("q", [0]), array("I"), 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in turn, and where each text's ids start, with the end at last."""
        data, bounds = tx.raw(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        space = ~tx.SPACED[data]
        # After ASCII signs and after letters from U+00C0 to U+00FF; other characters may be white space.
        visible = (data > 32) & (data < 127)
        visible[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = space[1:] & visible[:-1]
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        _, first, piece = np.unique(tx.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = self._places(data, starts[first], ends[first])
        offsets, ids = np.frombuffer(self.starts, np.int64), np.frombuffer(self.ids, np.uint32)
        at, length = offsets[place][piece], np.diff(offsets)[place][piece]
        total = np.concatenate(([0], np.cumsum(length)))
        return ids[np.repeat(at - total[:-1], length) + np.arange(total[-1])], total[np.searchsorted(starts, bounds)]

    def _places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if self.held > self.remembered:
            self._forget()
        raw, out = data.tobytes(), []
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
            word = raw[a:b]
            place = self.places.get(word)
            if place is None:
                place = self.places[word] = len(self.places)
                found = self.encoding.encode(word.decode(), allowed_special="all")
                self.ids.extend(found)
                self.starts.append(len(self.ids))
                self.held += PIECE_BYTES + len(word) + 4 * len(found)
            out.append(place)
        return np.asarray(out, dtype=np.int64)


class Bins:
    """Bins in the order they were opened, with a tournament tree of the room left in them."""

    def __init__(self, count: int, capacity: int):
        self.leaves = 1 << max(0, count - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put an item into the first bin with room for it."""
        room, at = self.room, 1
        while at < self.leaves:
            at *= 2
            at += room[at] < size
        bin_, room[at] = at - self.leaves, room[at] - size
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
        return bin_


def pack_lengths(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(item, start, length)`` that hold every token of every item once.

    All sequences are full but the last ones, whose lengths are falling powers of two.
    """
    full, rest = [], []
    for item, n in enumerate(lengths):
        whole = n // capacity * capacity
        full += [[(item, at, capacity)] for at in range(0, whole, capacity)]
        if n > whole:
            rest.append((n - whole, item, whole))
    rest.sort(key=lambda r: (-r[0], r[1]))
    tree, bins = Bins(len(rest), capacity), {}
    for size, item, start in rest:
        bins.setdefault(tree.place(size), []).append((item, start, size))
    held = lambda pieces: sum(p[2] for p in pieces)
    open_ = sorted((b for b in bins.values() if held(b) < capacity), key=held, reverse=True)
    full += [b for b in bins.values() if held(b) == capacity]
    spare: list[tuple[int, int, int]] = []
    while open_:
        target = open_.pop(0)
        gap = capacity - held(target)
        while gap and (spare or open_):
            spare = spare or open_.pop()
            item, start, size = spare.pop()
            used = min(gap, size)
            target.append((item, start, used))
            gap -= used
            if size > used:
                spare.append((item, start + used, size - used))
        if gap:
            spare = target
            break
        full.append(target)
    left = held(spare)
    while left:
        room, sequence = 1 << left.bit_length() - 1, []
        left -= room
        while room:
            item, start, size = spare.pop(0)
            used = min(room, size)
            sequence.append((item, start, used))
            room -= used
            if size > used:
                spare.insert(0, (item, start + used, size - used))
        full.append(sequence)
    return full


def pack(docs: DataFrame, ranks_path: str, capacity: int = 1024) -> DataFrame:
    """Pack all rows of ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens
    (a power of two).

    A document is its token ids and then id 0.  Null counts as an empty text, which
    is one token long.  Repeated rows are packed once each.  An empty table gives
    an empty result.  ``ranks_path`` is the vocabulary's rank file on the machine
    that starts the job; its contents go to the tasks.

    Returns one row for each piece: ``doc_id, start, length, doc_tokens, sequence_id,
    offset`` and ``ids``, the piece's token ids as little-endian unsigned 32-bit numbers.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary, a few MB

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sequence = TokenIds(ranks.value), TaskContext.get().partitionId() << 32

        def group(ids: list[np.ndarray], keys: list) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in pack_lengths([len(x) for x in ids], capacity):
                offset = 0
                for item, start, length in pieces:
                    rows.append((keys[item], start, length, len(ids[item]), sequence, offset,
                                 ids[item][start:start + length].tobytes()))
                    offset += length
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        kinds = [pa.int64()] * 6 + [pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        ids, keys, held = [], [], 0
        for batch in tx.slices(batches):
            flat, bounds = tokens.encode(batch.column("text"))
            ids += [np.append(flat[a:b], np.uint32(0)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            keys += batch.column("doc_id").to_pylist()
            held += len(flat) + batch.num_rows
            if held >= GROUP_TOKENS:
                yield group(ids, keys)
                ids, keys, held = [], [], 0
        if ids:
            yield group(ids, keys)

    return (docs.select(F.col("doc_id").cast("long"), "text").withColumn("deal", F.xxhash64("doc_id", F.length("text")))
            .repartition("deal").sortWithinPartitions("deal", "doc_id").select("doc_id", "text")
            .mapInArrow(packed, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))
