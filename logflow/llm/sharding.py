"""Shards of documents that lie close together in several metadata columns.

Language, source and size are quantised to the same number of steps and woven into
one position on a Hilbert curve.  Documents sorted by it and cut into runs give
files whose minima and maxima are narrow in every one of these columns, so that a
reader's filter on any of them skips most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from logflow.llm.storage import stored

BITS = 5


def hilbert_index(cells: list[pd.Series], bits: int = BITS) -> pd.Series:
    """Position on the Hilbert curve of points given by one series of integers in
    ``[0, 2**bits)`` for each dimension (Skilling's transform)."""
    x = [c.to_numpy("int64").copy() for c in cells]
    n = len(x)
    for level in range(bits - 1, 0, -1):
        q, low = 1 << level, (1 << level) - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = 0 * x[0]
    for level in range(bits - 1, 0, -1):
        flip ^= ((1 << level) - 1) * ((x[n - 1] >> level) & 1)
    out = 0 * x[0]
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            out = out << 1 | ((x[i] ^ flip) >> level) & 1
    return pd.Series(out)


@F.pandas_udf(LongType())
def _curve(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
    return hilbert_index([a, b, c])


def by_value(df: DataFrame, column: str, bits: int = BITS) -> DataFrame:
    """Replace text by one of ``2**bits`` steps.  Whole values in their order are cut into steps of about as many
    rows each; all rows of a value are on the step where the value starts."""
    values = df.groupBy(column).agg(F.count("*").alias("rows"))
    laid = stored(values.repartitionByRange(column).withColumn("part", F.spark_partition_id()), "shard-values")
    total, starts = 0, []
    for part, rows in sorted(laid.groupBy("part").agg(F.sum("rows")).collect()):  # one row for each partition
        starts.append((part, total))
        total += rows
    earlier = Window.partitionBy("part").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before") + F.coalesce(F.sum("rows").over(earlier), F.lit(0))
    steps = (laid.join(F.broadcast(df.sparkSession.createDataFrame(starts, "part int, before long")), "part")
             .select(column, F.floor(before * (1 << bits) / max(total, 1)).cast("int").alias("_step")))
    return df.join(steps, column).drop(column).withColumnRenamed("_step", column)


def quantised(df: DataFrame, columns: list[str], bits: int = BITS) -> DataFrame:
    """Replace numbers by the count of cut points at or below them.  The cut points are
    the distinct approximate quantiles of the whole column, at most ``2**bits - 1``."""
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.select([F.percentile_approx(c, F.array(*map(F.lit, steps)), 10_000).alias(c) for c in columns]).first()
    for c in columns:
        above = [F.when(F.col(c) >= cut, 1).otherwise(0) for cut in sorted(set(cuts[c] or []))]
        df = df.withColumn(c, sum(above, F.lit(0)))
    return df


def hilbert_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Deal all rows of ``docs(doc_id, text, lang, source)`` into ``shards`` runs of the curve.

    Row counts of shards differ by one at most.  Null text, language or source
    count as empty; equal places on the curve are ordered by text, then by
    ``doc_id``, so copies lie side by side.  An empty table gives an empty
    result; with fewer rows than shards some shards stay empty.

    Returns ``doc_id, size, text_crc32, shard, slot, curve``: the text's bytes plus
    16, its checksum, and the row's place in its shard.
    """
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = stored(docs.select("doc_id", (F.octet_length(raw) + 16).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
                              F.coalesce("lang", F.lit("")).alias("by_lang"), F.coalesce("source", F.lit("")).alias("by_source")), "shard-sizes")
    cells = quantised(by_value(by_value(rows, "by_lang"), "by_source").withColumn("by_size", F.col("size")), ["by_size"])
    order = ["curve", "size", "text_crc32", "tie", "doc_id"]
    placed = (cells.select("doc_id", "size", "text_crc32", _curve("by_lang", "by_source", "by_size").alias("curve"),
                           F.xxhash64("doc_id").alias("tie"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("doc_id", "size", "text_crc32", "curve", F.spark_partition_id().alias("part"),
                      F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("nth")))
    placed = stored(placed, "shard-order")
    counts = dict(placed.groupBy("part").count().collect())  # one row for each partition of the sorted table
    total, starts = 0, []
    for part in sorted(counts):
        starts.append((part, total))
        total += counts[part]
    ranked = (placed.join(F.broadcast(docs.sparkSession.createDataFrame(starts, "part int, before long")), "part")
              .withColumn("rank", F.col("before") + F.col("nth")))
    small, larger = divmod(total, shards)  # the first `larger` shards have one row more
    border = larger * (small + 1)
    first, rest = F.col("rank") < border, F.col("rank") - border
    return ranked.select(
        "doc_id", "size", "text_crc32",
        F.when(first, F.floor(F.col("rank") / (small + 1))).otherwise(larger + F.floor(rest / max(small, 1))).cast("int").alias("shard"),
        F.when(first, F.col("rank") % (small + 1)).otherwise(rest % max(small, 1)).alias("slot"), "curve")
