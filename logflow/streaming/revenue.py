"""The flagship on streams: running windowed revenue per store with the store
current at each window's latest order.

Orders and store changes arrive as two streams in any interleaving, offsets in any order.
Each micro-batch

1. finds the 15-second windows whose counted orders it changes
   (:class:`~logflow.streaming.judged.WindowedOrders`);
2. adds its store versions to a history table;
3. joins, as of each window's latest counted order, these windows and the windows of
   stores that received a version at or before that time;
4. writes the rows that differ from the output so far; a window without orders or
   without a store is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.joins import ASOF_BUCKET_SECONDS, asof_join
from ..plans import orders as O
from ..plans import stores as S
from ..sources.logs import LOG_SCHEMA, read_batched_log_stream, read_log_stream
from .asof import STORE_VERSIONS
from .judged import TOTALS, WINDOW_KEY, WindowedOrders
from .keyed import KeyedTable
from .runner import start
from .tables import DELETED, persisted, write_batch

REVENUE_OUT = T.StructType(TOTALS.fields[:6] + [T.StructField(c, T.StringType()) for c in S.STORE_COLUMNS])


def _output(spark: SparkSession, out_dir: str, buckets: int = 16) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/output", REVENUE_OUT, WINDOW_KEY, by=["location_id"], buckets=buckets)


def start_store_windowed_revenue(spark: SparkSession, order_dir: str, store_dir: str, out_dir: str,
                                 checkpoint_dir: str, bucket_seconds: int = ASOF_BUCKET_SECONDS,
                                 max_files_per_trigger: int | None = None, available_now: bool = True,
                                 chunk_size: int = 1 << 17, buckets: int = 16) -> StreamingQuery:
    """Run the windowed store revenue continuously on both logs."""
    orders_in = read_log_stream(spark, order_dir, max_files_per_trigger).withColumn("_side", F.lit("o"))
    stores_in = read_log_stream(spark, store_dir, max_files_per_trigger).withColumn("_side", F.lit("s"))
    windowed = WindowedOrders(spark, f"{out_dir}/state", chunk_size, buckets)
    history = KeyedTable(spark, f"{out_dir}/state/versions", STORE_VERSIONS, ["key", "timestamp", "offset"], by=["key"], buckets=buckets)
    output = _output(spark, out_dir, buckets)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        raw = batch.persist()
        try:
            changed = windowed.add(raw.where("_side = 'o'"), batch_id)
            versions = S.store_versions(raw.where("_side = 's'").select(*LOG_SCHEMA.fieldNames())).select(
                "key", "timestamp", "offset", F.struct(F.col("is_delete").alias("gone"), *S.STORE_COLUMNS).alias("v"))
            history.write(versions.dropDuplicates(["key", "timestamp", "offset"]), batch_id)
            since = history.written(batch_id).groupBy(F.col("key").alias("location_id")).agg(F.min("timestamp").alias("since"))
            parts = windowed.parts.read(batch_id + 1, of=since)
            moved = parts.join(since, "location_id").where(F.col("last_time") >= F.col("since")).select(*WINDOW_KEY)
            windows = persisted(changed.unionByName(moved).distinct())
            totals = windowed.totals(windows, batch_id)
            known = history.read(batch_id + 1, of=windows.select(F.col("location_id").alias("key")))
            matched = asof_join(totals, known, [("location_id", "key")], "last_time", "timestamp", "offset", "v", bucket_seconds)
            rows = matched.where(~F.col("v.gone")).select(*REVENUE_OUT.fieldNames()[:6], *[F.col(f"v.{c}").alias(c) for c in S.STORE_COLUMNS])
            output.replace(windows, rows, batch_id)
            windows.unpersist()
        finally:
            raw.unpersist()

    return start(orders_in.unionByName(stores_in), on_batch, checkpoint_dir, "store_windowed_revenue", available_now=available_now)


def read_store_windowed_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    return _output(spark, out_dir).read()


def start_batch_revenue(spark: SparkSession, order_dir: str, store_log: DataFrame, out_dir: str, checkpoint_dir: str,
                        chunk_size: int = 1 << 17, buckets: int = 16, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The same job over an orders log that numbers its batches, with all of ``store_log`` known from the start.

    A micro-batch must hold the files of one batch of ``order_dir``.
    """
    windowed, output = WindowedOrders(spark, f"{out_dir}/state", chunk_size, buckets), _output(spark, out_dir, buckets)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        raw = batch.persist()
        windows = persisted(windowed.add(raw, batch_id))
        rows = O.with_store_asof(windowed.totals(windows, batch_id), store_log, "last_time")
        output.replace(windows, rows.select(*REVENUE_OUT.fieldNames()), batch_id)
        write_batch(raw.agg(F.max("batch").alias("batch")), f"{out_dir}/batches", batch_id)
        windows.unpersist()
        raw.unpersist()

    return start(read_batched_log_stream(spark, order_dir, max_files_per_trigger), on_batch, checkpoint_dir, "store_windowed_revenue_rows")


def read_revenue_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every row that each batch emitted: ``removed`` rows have no values beyond their window."""
    numbers = spark.read.parquet(f"{out_dir}/batches")
    gone = F.col(DELETED)
    ends = F.timestamp_micros(F.unix_micros("window_start") + 15_000_000)
    return (_output(spark, out_dir).changes().join(F.broadcast(numbers), "batch_id")  # one number for each batch
            .select("batch", *WINDOW_KEY, ends.alias("window_end"), gone.alias("removed"), *REVENUE_OUT.fieldNames()[4:]))
