"""Groups of documents that share most of their five-word shingles.

Documents and shingles form a sparse incidence matrix whose product with its own
transpose counts the shingles that two documents share.  The product is taken in
two blocks of columns, with each document's common shingles last.  The first block
adds up, for each pair, the columns it shares.  Of two sets that reach the similarity
bound, the smaller has one of these among its first ninth and the larger among its first
fifth, so passages that stand in many documents seldom pair anything.  A pair goes on to the
other columns only if its count so far, the columns that are left and the sizes of
both sets allow a link.

Equal sets are one row of the matrix.  Within a column of the first block, rows are
first paired with a single leader, the one with the fewest rarer shingles: edits are rare, so
it stands closest to all others.  Only rows that are then still in different components are
paired with each other.  A large group of near copies thus costs a few
pairs for each member, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm import text as tx
from logflow.llm.components import components
from logflow.llm.storage import in_small_batches, rows_with_ids, stored

WORDS, PERCENT = 5, 80
#: Slots of the table that orders shingles by how common they are.
SLOT_BITS = 22
#: Parts of that table, so that no single value is large.
PIECES = 128
#: Bits of the parity map of a set with at most as many shingles; larger sets have larger maps.
PARITY_BITS = 1024
#: Bytes of text that a task cuts into shingles at a time.
BLOCK_BYTES = 1 << 18


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The different shingles of each text as hashes in rising order; shorter texts are one shingle."""
    hashes, bounds = tx.words(texts, tx.SPACED)
    full = tx.shingles(hashes, WORDS)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= WORDS:
            out.append(np.unique(full[a:b - WORDS + 1]))
        elif b > a:
            out.append(tx.mix(tx.shingles(hashes[a:b], b - a) + np.uint64(b - a)))
        else:
            out.append(hashes[:0])
    return out


def set_key(shingles: np.ndarray) -> int:
    """One number for a set: equal sets have equal keys."""
    with np.errstate(over="ignore"):
        return int(tx.mix(np.atleast_1d(tx.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles)))).view(np.int64)[0])


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each slot, whether an odd number of the set's shingles fall into it, as 64-bit words.

    Two maps differ in at most as many bits as the sets differ in shingles.  A map has a power
    of two of slots, at least as many as the set has shingles.
    """
    slots = max(PARITY_BITS, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else PARITY_BITS
    odd = np.bincount((shingles % np.uint64(slots)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def apart(a: str, b: str) -> str:
    """In how many bits the parity maps in columns ``a`` and ``b`` differ, the larger one folded to the size of the other."""
    size = f"least(size({a}), size({b}))"
    folded = [f"""aggregate(sequence(0, int(size({m}) / {size}) - 1), array_repeat(0L, {size}),
                  (total, i) -> zip_with(total, slice({m}, i * {size} + 1, {size}), (x, y) -> x ^ y))""" for m in (a, b)]
    differ = "aggregate(zip_with({}, {}, (x, y) -> bit_count(x ^ y)), 0, (x, y) -> x + y)"
    return f"if(size({a}) = size({b}), {differ.format(a, b)}, {differ.format(*folded)})"


def alike(percent: int) -> str:
    """Whether the parity maps of two sets that meet in a column leave room for a link."""
    return f"{apart('parity', 'other_parity')} * {100 + percent} <= (n + other_n) * {100 - percent}"


def capped_sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of two arrays of 16-bit numbers, the largest such number where it is larger."""
    total = a + b
    total[total < a] = 65_535
    return total


def common_shingles(docs: DataFrame) -> np.ndarray:
    """How often the shingles of each slot come in the whole corpus, at most 65,535 times."""
    schema = "piece int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, dtype=np.uint16)
        for batch in tx.slices(batches, limit=BLOCK_BYTES):
            slots, times = np.unique(np.concatenate(shingle_sets(batch.column("text"))) >> np.uint64(64 - SLOT_BITS), return_counts=True)
            slots = slots.astype(np.int64)
            total[slots] = capped_sum(total[slots], np.minimum(times, 65_535).astype(np.uint16))
        for piece, counts in enumerate(np.split(total, PIECES)):
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([counts.tobytes()])], ["piece", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = reduce(capped_sum, (np.frombuffer(value.as_buffer(), np.uint16) for value in parts["counts"]))
        return pa.table({"piece": parts["piece"][:1], "counts": pa.array([total.tobytes()])})

    # As many tasks as the cluster runs at once: each returns a whole table.
    tasks = docs.select("text").coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    total = np.zeros((PIECES, (1 << SLOT_BITS) // PIECES), dtype=np.uint16)
    for row in tasks.mapInArrow(count, schema).groupBy("piece").applyInArrow(add, schema).toLocalIterator():
        total[row.piece] = np.frombuffer(row.counts, np.uint16)
    return total.ravel()


def offered(n: Column, percent: int) -> Column:
    """How many of its first columns a set of ``n`` offers to sets that are not smaller."""
    return n - F.ceil(n * (2 * percent) / (100 + percent)) + 1


def first_columns(docs: DataFrame, percent: int) -> DataFrame:
    """``gram, key, n, place``: the entries of each set in the first block of columns,
    with their place in the set's order, from 1."""
    counts = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))  # two bytes for each slot

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, limit=BLOCK_BYTES):
            sets = {set_key(s): s for s in shingle_sets(batch.column("text")) if len(s)}
            grams = []
            for s in sets.values():
                common = counts.value[(s >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
                taken = len(s) - -(-percent * len(s) // 100) + 1
                grams.append(s[np.argsort(common, kind="stable")[:taken]])
            size = [len(g) for g in grams]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([*grams, np.zeros(0, np.uint64)]).view(np.int64)),
                pa.array(np.repeat(np.array(list(sets), dtype=np.int64), size)),
                pa.array(np.repeat(np.array([len(s) for s in sets.values()], dtype=np.int32), size)),
                pa.array(np.concatenate([np.zeros(0, np.int64), *(np.arange(1, k + 1) for k in size)]).astype(np.int32))], ["gram", "key", "n", "place"])

    return docs.select("text").mapInArrow(entries, "gram long, key long, n int, place int")


def shared_columns(members: DataFrame, others: DataFrame, percent: int, meets: str = "true") -> DataFrame:
    """The columns that a set shares with one of ``others`` in another component, where ``a``, the
    smaller set, offers them and the sizes allow a link; ``b`` is the larger set."""
    smaller = F.struct("n", "key") < F.struct("other_n", "other")
    one, two = F.struct("key", "n", "place"), F.struct(F.col("other").alias("key"), F.col("other_n").alias("n"), F.col("other_place").alias("place"))
    met = members.join(others, "gram").where((F.col("component") != F.col("other_component")) & F.expr(meets))
    met = met.select(F.when(smaller, one).otherwise(two).alias("x"), F.when(smaller, two).otherwise(one).alias("y"))
    return (met.where((F.col("x.n") * 100 >= F.col("y.n") * percent) & (F.col("x.place") <= offered(F.col("x.n"), percent)))
            .select(F.col("x.key").alias("a"), F.col("y.key").alias("b"), F.col("x.n").alias("a_n"), F.col("y.n").alias("b_n"),
                    F.col("x.place").alias("a_place"), F.col("y.place").alias("b_place")))


def still_possible(columns: DataFrame, percent: int) -> DataFrame:
    """The pairs whose columns, all those of the first block added up, and what is left of both sets reach the bound."""
    counts = columns.groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("a_n").alias("a_n"), F.first("b_n").alias("b_n"),
                                           F.max("a_place").alias("a_place"), F.max("b_place").alias("b_place"))
    most = F.col("shared") + F.least(F.col("a_n") - F.col("a_place"), F.col("b_n") - F.col("b_place"))
    return counts.where(most * (100 + percent) >= (F.col("a_n") + F.col("b_n")) * percent).select("a", "b")


def possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose parity maps leave room for a link, with the sets' text keys."""
    side = lambda name: classes.select(F.col("key").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("n_shingles", "parity", "text_key")))
    most = (F.col("a_n_shingles") + F.col("b_n_shingles")) * (100 - percent)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(F.expr(apart("a_parity", "b_parity")) * (100 + percent) <= most).select("a", "b", "a_text_key", "b_text_key")


def sets_of(docs: DataFrame, text_keys: DataFrame) -> DataFrame:
    """``key, grams`` of the texts whose ``text_key`` is wanted."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, limit=BLOCK_BYTES):
            sets = {set_key(s): s for s in shingle_sets(batch.column("text"))}
            yield pa.RecordBatch.from_arrays([pa.array(list(sets), pa.int64()), pa.array([s.view(np.int64) for s in sets.values()], pa.list_(pa.int64()))], ["key", "grams"])

    wanted = docs.join(text_keys, "text_key", "left_semi").select("text")
    return wanted.mapInArrow(cut, "key long, grams array<long>").dropDuplicates(["key"])


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets have at least ``percent`` of their union in common."""
    side = lambda name: sets.select(F.col("key").alias(name), F.col("grams").alias(f"{name}_grams"))
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    return (pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
            .where(shared * 100 >= (F.size("a_grams") + F.size("b_grams") - shared) * percent).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, leader_rounds: int = 1) -> DataFrame:
    """One row for each row of ``docs(doc_id, text)`` with its group of near copies.

    Two documents are linked when the shingles they share are at least ``percent`` of
    those that either has.  Words are runs between white space, A-Z lowered.  A text
    without words, or null, is linked with nothing, and so is a row without ``doc_id``.
    An empty table gives an empty result.

    Returns ``doc_id, n_shingles, component_id, text_key``: the size of its set, the
    smallest ``doc_id`` that links lead to, and a hash of the text.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, limit=BLOCK_BYTES):
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([set_key(s) for s in sets], pa.int64()), pa.array([parities(s) for s in sets], pa.list_(pa.int64()))],
                                             ["doc_id", "text_key", "n_shingles", "key", "parity"])

    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").withColumn("text_key", F.xxhash64("text"))
    rows = stored(docs.mapInArrow(measure, "doc_id long, text_key long, n_shingles long, key long, parity array<long>"), "shingle-counts")
    one = rows.where("n_shingles > 0 and doc_id is not null").groupBy("key").agg(F.min_by(F.struct("doc_id", "text_key", "n_shingles", "parity"), "doc_id").alias("one"))
    classes = stored(one.select("key", F.col("one.doc_id").alias("first_id"), "one.text_key", "one.n_shingles", "one.parity"), "shingle-classes")

    # Both uses of the entries read one exchange.
    entries = first_columns(docs.where("doc_id is not null"), percent).where("gram is not null").repartition("gram")
    first = F.min(F.col("place") - offered(F.col("n"), percent))
    shared = (entries.groupBy("gram").agg(F.min("key").alias("low"), F.max("key").alias("high"), first.alias("first"))
              .where("low <> high and first <= 0").select("gram"))
    members = stored(entries.join(shared, "gram").distinct(), "columns")

    links, members = None, members.withColumn("component", F.col("key"))
    for turn in range(leader_rounds + 1):
        entry = F.struct(F.col("key").alias("other"), F.col("n").alias("other_n"), F.col("place").alias("other_place"), F.col("component").alias("other_component"))
        if turn < leader_rounds:
            others = members.groupBy("gram").agg(F.min_by(entry, F.struct("place", F.xxhash64("key", F.lit(turn)))).alias("other")).select("gram", "other.*")
            pairs = shared_columns(members, others, percent).select("a", "b").distinct()
        else:
            sizes = members.groupBy("gram", "component").count()
            largest = sizes.groupBy("gram").agg(F.max_by("component", "count").alias("largest"))
            members = members.join(largest, "gram").join(classes.select("key", "parity"), "key")
            others = members.where("component <> largest").select("gram", entry.alias("other"), F.col("parity").alias("other_parity")).select("gram", "other.*", "other_parity")
            # Two sets outside the largest component meet from both sides; one of them counts.
            # Sets that share no more than a passage differ in too many parities to become a pair.
            pairs = still_possible(shared_columns(members, others, percent, f"(component = largest or key < other) and {alike(percent)}"), percent)
        pairs = stored(possible(pairs, classes, percent), "near-pairs")
        sets = sets_of(docs, pairs.select(F.explode(F.array("a_text_key", "b_text_key")).alias("text_key")).distinct())
        found = stored(linked(pairs, stored(sets, "shingle-sets"), percent), "near-links")
        links = found if links is None else links.unionByName(found)
        names = components(links)
        if turn < leader_rounds:
            members = members.drop("component").join(names, "key", "left").withColumn("component", F.coalesce("component", "key"))
            split = members.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("gram")
            members = stored(members.join(split, "gram"), "columns")
            if members.isEmpty():
                break

    named = classes.select("key", "first_id").join(names, "key", "left").withColumn("component", F.coalesce("component", "key"))
    named = stored(named, "near-classes")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("key", "component_id")
    return (rows.join(named, "key", "left")
            .select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "text_key"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of near copies, all columns unchanged.  Rows
    without ``doc_id`` stay."""
    found = near_duplicates(docs).where("component_id = doc_id or doc_id is null").select("doc_id", F.coalesce("text_key", F.lit(0)).alias("text_key"))
    return rows_with_ids(docs, found, F.xxhash64(docs["text"]))
