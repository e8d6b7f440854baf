"""Exact duplicates through an extendible-hash index kept in shared files.

A text's key is the 64-bit hash of its normalised form.  Keys that occur once need
no more work.  For the others, texts are compared byte for byte where they meet;
different texts of one key form a chain.  The index keeps one row for each text of
a chain, laid out by the buckets of a directory: while a bucket holds more keys
than its capacity, it is split by one more leading bit of the key, and the
directory doubles when no unused bit is left.  Each owner task writes a range of
buckets to the shared folder.

Copies are combined before anything is shuffled, so a group that holds a third of
all rows costs each task one row.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.storage import rows_with_ids, stored

#: The directory has at most 2**MAX_DEPTH entries, whatever the corpus.
MAX_DEPTH = 12
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """A-Z lowered, nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def build_directory(counts: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """Buckets by leading key bits: entry i is the bucket of keys that start with the bits of i.

    ``counts`` has the number of keys for each prefix of ``max_depth`` bits.  The
    list's length is a power of two.  A bucket is named by the first prefix (of
    ``max_depth`` bits) that it holds.
    """
    prefixes = sorted(counts)
    sums = [0]
    for p in prefixes:
        sums.append(sums[-1] + counts[p])
    within = lambda low, high: sums[bisect_left(prefixes, high)] - sums[bisect_left(prefixes, low)]
    depth, directory, todo = 0, [0], [(0, 0)]
    while todo:
        low, local = todo.pop()
        width = 1 << (max_depth - local)
        if local == max_depth or within(low, low + width) <= capacity:
            continue
        if local == depth:
            directory = [bucket for bucket in directory for _ in range(2)]
            depth += 1
        half = low + width // 2
        step = max_depth - depth
        for i in range(half >> step, (low + width) >> step):
            directory[i] = half
        todo += [(low, local + 1), (half, local + 1)]
    return directory


def build_index(entries: DataFrame, docs: DataFrame, key_of, capacity: int) -> DataFrame:
    """The chains of all keys that occur more than once: ``key, text_sha256,
    keep_id, group_size, bucket``, stored by ranges of buckets."""
    spark = docs.sparkSession
    shared = stored(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "dedup-keys")
    prefix = lambda depth: F.shiftrightunsigned("key", 64 - depth).cast("int") if depth else F.lit(0)
    counts = dict(shared.groupBy(prefix(MAX_DEPTH)).count().collect())
    directory = build_directory(counts, capacity)
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    texts = texts.withColumn("key", key_of(F.col("text"))).join(shared, "key", "left_semi")
    chains = (texts.groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    if len(directory) == 1:
        chains = chains.withColumn("bucket", F.lit(0))
    else:
        buckets = spark.createDataFrame(list(enumerate(directory)), "prefix int, bucket int")
        chains = (chains.withColumn("prefix", prefix(len(directory).bit_length() - 1))
                  .join(F.broadcast(buckets), "prefix").drop("prefix"))
    return stored(chains.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "dedup-index")


def exact_duplicates(docs: DataFrame, capacity: int = 100_000, key_of=F.xxhash64) -> DataFrame:
    """One row for each row of ``docs(doc_id, text)``, with the document that stands for its group.

    Texts are equal when their normalised forms are.  The largest ``doc_id`` of a
    group stays; a null id is smaller than any.  Null texts count as empty, and
    empty texts form a group like any other.  An empty table gives an empty
    result, and other columns are ignored.  ``key_of`` maps a text column to a
    64-bit key; any function gives the same result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    text = normalised(F.col("text"))
    entries = stored(docs.select("doc_id", key_of(text).alias("key"), F.sha2(text, 256).alias("text_sha256")), "dedup-entries")
    index = build_index(entries, docs, key_of, capacity)
    return (entries.join(index, ["key", "text_sha256"], "left")
            .select("doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), "text_sha256")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of equal texts, all columns unchanged."""
    kept = exact_duplicates(docs).where("kept").select("doc_id", F.col("text_sha256").alias("text_key"))
    return rows_with_ids(docs, kept, F.sha2(normalised(docs["text"]), 256))
