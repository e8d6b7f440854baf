"""Event-time windows with per-partition stream time and no grace.

A log consumer's *stream time* at a record is the largest event time seen in
its partition up to and including that record, in offset order.  A record is
late for a window once stream time has reached the window's end; a window is
closed (final) once the partition's final stream time has reached its end.
These rules are exact in batch and do not lag like a streaming watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scan import CHUNK, millis_chunk, offset_chunk, running_aggregate

STREAM_TIME = "stream_time"
FINAL_STREAM_TIME = "final_stream_time"


def by_log_chunk(log: DataFrame, chunk_size: int = 1 << 17, order_col: str = "offset") -> DataFrame:
    """Add ``_chunk`` (a run of consecutive offsets) and hash-partition the log by
    ``(partition, _chunk)``.

    This one exchange serves every later step of a stream-time job: copies of
    a record meet in one task and are dropped without another shuffle, the
    payload is decoded in parallel, and the per-chunk scans of
    :func:`with_stream_time` need no further exchange of the records.
    """
    # Keys known to be set give both uses of the exchange in a scan the same plan, so it runs once.
    chunked = log.withColumn(CHUNK, offset_chunk(order_col, chunk_size))
    return chunked.where(F.col("partition").isNotNull() & F.col(CHUNK).isNotNull()).repartition("partition", CHUNK)


def with_stream_time(records: DataFrame, group_cols: Sequence[str], time_col: str,
                     order_col: str = "offset", out_col: str = STREAM_TIME, final_col: str | None = None) -> DataFrame:
    """Add the running maximum of ``time_col`` per group in ``order_col`` order, and
    the group's largest ``time_col`` as ``final_col`` if that is given.

    ``records`` comes from :func:`by_log_chunk` (its ``_chunk`` column is used
    and kept) and ``group_cols`` starts with the log ``partition``.  Copies of a
    record share its offset and time, so they do not move stream time.
    """
    return running_aggregate(records, group_cols, [order_col], time_col, out_col,
                             F.col(CHUNK), "max", layout_cols=["partition"], final_col=final_col)


def drop_copies(records: DataFrame) -> DataFrame:
    """Keep one row per ``(partition, offset)`` of records laid out by
    :func:`by_log_chunk`, which needs no exchange there.  Copies agree in every
    column, so whole rows are compared, which Spark does by hashing."""
    return records.distinct()


def tumbling(time_col: str, size: str) -> Column:
    """Epoch-aligned ``[start, start + size)`` window of an instant."""
    return F.window(time_col, size)


def hopping(time_col: str, size: str, slide: str) -> Column:
    """Windows of ``size`` starting at every multiple of ``slide``; a record falls
    in each window with ``start <= t < end``.  Callers drop windows that start before
    the epoch with :func:`since_epoch`."""
    return F.window(time_col, size, slide)


def since_epoch(window_start: Column) -> Column:
    """Whether a window starts at the epoch or later."""
    return F.unix_micros(window_start) >= 0


def counted_in(window_end: Column, stream_time: Column) -> Column:
    """A record counts in a window unless stream time has reached its end."""
    return stream_time < window_end


def sliding_counts(records: DataFrame, key_col: str, time_col: str, size_ms: int,
                   stream_time_col: str = STREAM_TIME, final_col: str = FINAL_STREAM_TIME,
                   chunk_ms: int = 3_600_000) -> DataFrame:
    """Counts in sliding windows defined by the records, both ends included.

    A record at ``t`` defines the windows ``[t - size, t]`` and
    ``[t + 1 ms, t + size + 1 ms]``.  It counts in every window of its key that
    contains it and ends at or after the stream time at it, and is dropped when
    ``t + size + 1 ms`` is at or before that stream time.  A window is output if
    its count is non-zero and it ends at or before the final stream time.

    Every window has the same length, so it is named by its end ``E``, and a
    kept record counts in exactly the windows with ``st <= E <= t + size``.
    The count at ``E`` is therefore a running sum of ``+1`` at ``st`` and
    ``-1`` at ``t + size + 1 ms``, evaluated at each candidate end.  The sum is
    a distributed prefix scan per key, chunked by time, so a hot key is spread
    over its time chunks.

    Returns ``key, window_start, window_end, count``.
    """
    t = F.unix_millis(F.col(time_col))
    st = F.unix_millis(F.col(stream_time_col))
    kept = records.where(st <= t + F.lit(size_ms))

    def ev(pos: Column, delta: int, cand: int) -> Column:
        return F.struct(pos.alias("pos"), F.lit(delta).alias("delta"), F.lit(cand).alias("cand"))

    after = t + F.lit(size_ms + 1)
    events = kept.select(
        F.col(key_col).alias("_key"), F.unix_millis(F.col(final_col)).alias("_final"),
        F.explode(F.array(ev(st, 1, 0), ev(after, -1, 0), ev(t, 0, 1), ev(after, 0, 1))).alias("e"))
    per_pos = (events.groupBy("_key", F.col("e.pos").alias("pos"))
               .agg(F.sum("e.delta").alias("delta"), F.max("e.cand").alias("cand"),
                    F.max("_final").alias("_final")))
    counted = running_aggregate(per_pos, ["_key"], ["pos"], "delta", "count",
                                millis_chunk("pos", chunk_ms), "sum")
    out = counted.where((F.col("cand") == 1) & (F.col("count") > 0) & (F.col("pos") <= F.col("_final")))
    return out.select(F.col("_key").alias(key_col),
                      F.timestamp_millis(F.col("pos") - F.lit(size_ms)).alias("window_start"),
                      F.timestamp_millis(F.col("pos")).alias("window_end"),
                      F.col("count").cast("long").alias("count"))
