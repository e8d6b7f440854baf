"""Event-time window jobs on streams, decided in offset order.

Spark's watermark is one clock per query and lags a micro-batch, so it would
count some records the applications drop as late.  These jobs instead carry
each log partition's stream time from batch to batch in a small state table,
seed the in-batch scan with it, and keep the counts of windows that are still
open in a second state table.  Both snapshots are written per batch next to
the output, so a replayed batch starts again from the previous snapshot.

Logs are consumed in offset order within each partition, as a log consumer
reads them; the first unprocessed offsets of a partition arrive first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.timefmt import DISPLAY_ZONE, instant_to_local
from ..operators.scan import CHUNK
from ..operators.windows import since_epoch, by_log_chunk, counted_in, sliding_counts, with_stream_time
from ..plans import words as W
from ..sources.logs import keyed_values, read_log_stream
from .judged import TOTALS, WINDOW_KEY, WindowedOrders
from .keyed import KeyedTable
from .runner import start
from .tables import persisted, read_append_table, read_state, read_upsert_table, upsert_rows, write_batch

PARTITION_TIME = T.StructType([T.StructField("partition", T.IntegerType()),
                               T.StructField("stream_time", T.TimestampType())])
OPEN_WINDOWS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("count", T.LongType())])
WINDOW_COUNTS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("count", T.LongType())])


def seeded_stream_time(records: DataFrame, group_cols: list[str], time_col: str,
                       carried: DataFrame) -> DataFrame:
    """In-batch stream time per group, starting from the carried stream time.

    ``carried`` has one row per group seen before (a number bounded by the
    log's partitions and branches), so it is broadcast.
    """
    scanned = with_stream_time(by_log_chunk(records), group_cols, time_col).drop(CHUNK)
    prev = carried.withColumnRenamed("stream_time", "_carried")
    return (scanned.join(F.broadcast(prev), group_cols, "left")
            .withColumn("stream_time", F.greatest("stream_time", "_carried")).drop("_carried"))


def advanced_stream_time(records: DataFrame, group_cols: list[str], time_col: str,
                         carried: DataFrame) -> DataFrame:
    """Stream time per group after the batch."""
    now = records.groupBy(*group_cols).agg(F.max(time_col).alias("stream_time"))
    return (now.unionByName(carried.select(*group_cols, "stream_time"))
            .groupBy(*group_cols).agg(F.max("stream_time").alias("stream_time")))


def start_word_window_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                             size: str, slide: str | None = None, local_zone: str | None = None,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Closed tumbling (or, with ``slide``, hopping) word counts per key, each
    window appended once when its partition's stream time reaches its end.

    ``out_dir/output`` holds the closed windows; ``out_dir/state`` the
    snapshots.  With ``local_zone`` the bounds are also given as local times.
    """
    stream = keyed_values(read_log_stream(spark, source_dir, max_files_per_trigger)).dropDuplicates(
        ["partition", "offset"])
    st_dir, open_dir = f"{out_dir}/state/stream_time", f"{out_dir}/state/open"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        carried = read_state(spark, st_dir, PARTITION_TIME, batch_id)
        open_prev = read_state(spark, open_dir, OPEN_WINDOWS, batch_id)
        seeded = seeded_stream_time(batch, ["partition"], "timestamp", carried)
        window = F.window("timestamp", size, slide) if slide else F.window("timestamp", size)
        counted = (seeded.withColumn("w", window)
                   .where(counted_in(F.col("w.end"), F.col("stream_time")) & since_epoch(F.col("w.start")))
                   .groupBy("key", "partition", F.col("w.start").alias("window_start"),
                            F.col("w.end").alias("window_end"))
                   .agg(F.count(F.lit(1)).alias("count")))
        st_now = advanced_stream_time(batch, ["partition"], "timestamp", carried).persist()
        merged = (counted.unionByName(open_prev)
                  .groupBy("key", "partition", "window_start", "window_end")
                  .agg(F.sum("count").cast("long").alias("count"))
                  .join(F.broadcast(st_now), "partition")).persist()
        try:
            closed = merged.where(F.col("window_end") <= F.col("stream_time")).select(
                "key", "window_start", "window_end", "count")
            if local_zone:
                closed = (closed.withColumn("window_start_local", instant_to_local(F.col("window_start"), local_zone))
                          .withColumn("window_end_local", instant_to_local(F.col("window_end"), local_zone)))
            write_batch(closed, f"{out_dir}/output", batch_id)
            write_batch(merged.where(F.col("window_end") > F.col("stream_time")).drop("stream_time"),
                        open_dir, batch_id)
            write_batch(st_now, st_dir, batch_id)
        finally:
            merged.unpersist()
            st_now.unpersist()

    return start(stream, on_batch, checkpoint_dir, "word_window_counts", available_now=available_now)


def read_window_counts(spark: SparkSession, out_dir: str, local: bool = False) -> DataFrame:
    schema = WINDOW_COUNTS
    if local:
        schema = T.StructType(list(schema.fields) + [T.StructField("window_start_local", T.TimestampNTZType()),
                                                     T.StructField("window_end_local", T.TimestampNTZType())])
    return read_append_table(spark, f"{out_dir}/output", schema).drop("batch_id")


def start_word_tumbling_counts(spark, source_dir, out_dir, checkpoint_dir, **kw) -> StreamingQuery:
    """Closed 5-second tumbling word counts, continuously."""
    return start_word_window_counts(spark, source_dir, out_dir, checkpoint_dir, W.TUMBLING_SIZE, **kw)


def start_word_hopping_counts(spark, source_dir, out_dir, checkpoint_dir, **kw) -> StreamingQuery:
    """Closed 5-second windows every 3 seconds, with Chicago local bounds, continuously."""
    return start_word_window_counts(spark, source_dir, out_dir, checkpoint_dir, W.HOPPING_SIZE,
                                    slide=W.HOPPING_SLIDE, local_zone=DISPLAY_ZONE, **kw)


# ---------------------------------------------------------------- sliding windows

SLIDING_RECORDS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("stream_time", T.TimestampType())])


def start_word_sliding_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                              size_ms: int = W.SLIDING_SIZE_MS, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Closed sliding-window word counts, continuously.

    State per key is the kept records that a later record's windows may still
    need: a later record is kept only if ``t' + size`` reaches the stream time,
    and its windows reach back one more ``size``, so records with
    ``t + 2 size + 1 ms`` at or after the partition's stream time stay.  A
    later record can define a window that ends before the stream time or add
    to one ending exactly at it, so windows go to an upsert table and such a
    window is written again.
    """
    stream = keyed_values(read_log_stream(spark, source_dir, max_files_per_trigger)).dropDuplicates(
        ["partition", "offset"])
    st_dir, rec_dir = f"{out_dir}/state/stream_time", f"{out_dir}/state/records"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        carried = read_state(spark, st_dir, PARTITION_TIME, batch_id)
        kept_prev = read_state(spark, rec_dir, SLIDING_RECORDS, batch_id)
        seeded = seeded_stream_time(batch, ["partition"], "timestamp", carried).select(
            "key", "partition", "timestamp", "stream_time")
        st_now = advanced_stream_time(batch, ["partition"], "timestamp", carried).persist()
        prev_time = carried.withColumnRenamed("stream_time", "_prev")
        records = (seeded.unionByName(kept_prev)
                   .join(F.broadcast(st_now.withColumnRenamed("stream_time", "final_stream_time")), "partition")
                   ).persist()
        try:
            counts = sliding_counts(records, "key", "timestamp", size_ms).persist()
            part_of_key = records.select("key", "partition").distinct()
            # Windows a new record can count in end at or after the previous
            # stream time; windows a new record defines may end earlier.
            moved = (counts.join(part_of_key, "key").join(F.broadcast(prev_time), "partition", "left")
                     .where(F.col("_prev").isNull() | (F.col("window_end") >= F.col("_prev")))
                     .select("key", "window_start", "window_end", "count"))
            t_new = F.unix_millis("timestamp")
            new_ends = seeded.select("key", F.explode(F.array(t_new, t_new + F.lit(size_ms + 1))).alias("_e"))
            defined = counts.join(new_ends.distinct(), (counts["key"] == new_ends["key"])
                                  & (F.unix_millis(counts["window_end"]) == new_ends["_e"]), "left_semi")
            fresh = moved.unionByName(defined).distinct()
            write_batch(upsert_rows(fresh, F.lit(False)), f"{out_dir}/output", batch_id)
            t_ms = F.unix_millis("timestamp")
            keep = records.where((t_ms + F.lit(2 * size_ms + 1) >= F.unix_millis("final_stream_time"))
                                 & (F.unix_millis("stream_time") <= t_ms + F.lit(size_ms)))
            write_batch(keep.select("key", "partition", "timestamp", "stream_time"), rec_dir, batch_id)
            write_batch(st_now, st_dir, batch_id)
        finally:
            counts.unpersist()
            records.unpersist()
            st_now.unpersist()

    return start(stream, on_batch, checkpoint_dir, "word_sliding_counts", available_now=available_now)


def read_sliding_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upsert_table(spark, f"{out_dir}/output", WINDOW_COUNTS, ["key", "window_start", "window_end"])


# ----------------------------------------------------------- order window counts

ORDER_WINDOWS = T.StructType(TOTALS.fields[:5])


def _closed(spark: SparkSession, out_dir: str, buckets: int = 16) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/output", ORDER_WINDOWS, WINDOW_KEY, by=["location_id"], buckets=buckets)


def start_store_windowed_order_count(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                                     max_files_per_trigger: int | None = None, available_now: bool = True,
                                     chunk_size: int = 1 << 17, buckets: int = 16) -> StreamingQuery:
    """Closed 15-second order counts per order type and store, continuously, from offsets in any order.

    A window closes when the largest event time of its order type reaches its end.  Later
    input can still change a closed window; its row is then replaced, or removed if no
    order counts in it any more.  Open windows are kept beside the output, so that a
    batch looks only at these and at the windows it changes.
    """
    windowed, output, open_dir = WindowedOrders(spark, f"{out_dir}/state", chunk_size, buckets), _closed(spark, out_dir, buckets), f"{out_dir}/state/open"
    open_windows = T.StructType(TOTALS.fields[:3])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changed = windowed.add(batch, batch_id)
        windows = persisted(changed.unionByName(read_state(spark, open_dir, open_windows, batch_id)).distinct())
        totals = persisted(windowed.totals(windows, batch_id).join(F.broadcast(windowed.clocks(batch_id)), "order_type"))
        output.replace(windows, totals.where("window_end <= clock").select(*ORDER_WINDOWS.fieldNames()), batch_id)
        write_batch(totals.where("window_end > clock").select(*WINDOW_KEY), open_dir, batch_id)
        totals.unpersist()
        windows.unpersist()

    return start(read_log_stream(spark, source_dir, max_files_per_trigger), on_batch, checkpoint_dir, "store_windowed_order_count", available_now=available_now)


def read_store_window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _closed(spark, out_dir).read()
