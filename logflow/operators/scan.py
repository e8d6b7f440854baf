"""Distributed running aggregates (prefix scans).

A running maximum of event time per log partition in offset order is the
"stream time" of a log consumer.  Computing it with one ``Window`` partitioned
by the log partition would send a whole log partition to one task, so the scan
runs in two levels instead:

1. rows are cut into chunks of consecutive order values (``chunk``) and each
   ``(group, chunk)`` is reduced to one total -- a small table;
2. a window over that small table carries the total of all earlier chunks, and
   a window partitioned by ``(group, chunk)`` finishes each chunk locally.

Every task then holds at most one chunk, however large a group grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def offset_chunk(order_col: str = "offset", size: int = 1 << 17) -> Column:
    """Chunk number of consecutive offsets, ``size`` offsets per chunk."""
    return F.floor(F.col(order_col) / F.lit(size)).cast("long")


def time_chunk(ts_col: str, seconds: int = 3600) -> Column:
    """Chunk number of an instant, ``seconds`` per chunk."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(seconds * 1_000_000)).cast("long")


def millis_chunk(ms_col: str, millis: int = 3_600_000) -> Column:
    """Chunk number of an epoch-millisecond value."""
    return F.floor(F.col(ms_col) / F.lit(millis)).cast("long")


def running_aggregate(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      value_col: str, out_col: str, chunk: Column, how: str = "max",
                      layout_cols: Sequence[str] | None = None, final_col: str | None = None,
                      current: bool = True) -> DataFrame:
    """Add ``out_col``: the running ``max`` or ``sum`` of ``value_col`` over the rows
    of each group up to and including the current one, ordered by ``order_cols``;
    with ``current=False``, of the rows before it.

    ``chunk`` must not decrease along ``order_cols`` within a group.  The
    ``_chunk`` column is kept so that callers can stay on the same partitioning.

    ``layout_cols`` (a subset of ``group_cols``) names the columns that, with
    ``_chunk``, the input is already hash-partitioned by.  The carry of earlier
    chunks is then joined back on exactly ``(*layout_cols, "_chunk")`` -- the
    remaining group columns travel inside a map -- so the big side keeps its
    partitioning and is not shuffled again.

    ``final_col`` names a column for the aggregate over the whole group.
    """
    if how not in ("max", "sum"):
        raise ValueError(f"unsupported running aggregate {how!r}")
    agg = F.max if how == "max" else F.sum
    group_cols = list(group_cols)
    layout = list(layout_cols) if layout_cols is not None else group_cols
    extra = [c for c in group_cols if c not in layout]
    chunked = df.withColumn(CHUNK, chunk)
    # Counting the rows keeps a ``distinct`` below this total, which a maximum alone would not
    # need; both uses of the input then share one plan and one exchange.
    totals = (chunked.groupBy(*group_cols, CHUNK).agg(agg(value_col).alias("_chunk_total"), F.count(F.lit(1)).alias("_rows"))
              .where(F.col("_rows") > 0))
    earlier = Window.partitionBy(*group_cols).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    carry = totals.select(*group_cols, CHUNK, F.struct(
        agg("_chunk_total").over(earlier).alias("before"),
        *([agg("_chunk_total").over(whole).alias("final")] if final_col else [])).alias("_carry"))
    if extra:
        member = F.struct(*[F.col(c) for c in extra])
        carry = (carry.groupBy(*layout, CHUNK)
                 .agg(F.map_from_entries(F.collect_list(F.struct(member, F.col("_carry")))).alias("_carries")))
        joined = (chunked.join(carry, [*layout, CHUNK], "inner")
                  .withColumn("_carry", F.element_at(F.col("_carries"), member)).drop("_carries"))
    else:
        joined = chunked.join(carry, [*group_cols, CHUNK], "inner")
    inside = (Window.partitionBy(*group_cols, CHUNK).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow if current else -1))
    running = agg(F.col(value_col)).over(inside)
    if how == "max":
        combined = F.greatest(running, F.col("_carry.before"))
    else:
        combined = F.coalesce(running, F.lit(0)) + F.coalesce(F.col("_carry.before"), F.lit(0))
    out = joined.withColumn(out_col, combined)
    if final_col:
        out = out.withColumn(final_col, F.col("_carry.final"))
    return out.drop("_carry")
