"""An audit table of the orders stream: what each batch brought, written while the job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans import orders as O
from ..sources.logs import read_batched_log_stream
from .judged import WindowedOrders
from .runner import start
from .tables import read_append_table, write_batch

COUNTS = ("record_count", "copy_count", "delete_count", "general_count", "restaurant_count", "reject_count", "late_count")
AUDIT = T.StructType([T.StructField(c, T.LongType()) for c in ("batch", *COUNTS)]
                     + [T.StructField("revenue", T.DecimalType(28, 2)), T.StructField("max_event_time", T.TimestampType())])


def start_order_audit(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, chunk_size: int = 1 << 17, buckets: int = 16) -> StreamingQuery:
    """Write one row for each batch of the log: records, copies, deletes, orders by type, rejects and late orders.

    All but ``copy_count`` ignore copies.  An order is late by the records that have arrived with its
    batch or before; the row isn't revised later.
    """
    windowed = WindowedOrders(spark, f"{out_dir}/state", chunk_size, buckets)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        raw = batch.persist()
        chunks = windowed.take_in(raw, batch_id)
        late = windowed.late(chunks, batch_id).withColumn("late", F.lit(1))
        rest = [c for c in raw.columns if c not in ("partition", "offset")]
        records = raw.groupBy("partition", "offset").agg(F.first(F.struct(*rest)).alias("r"), F.count(F.lit(1)).alias("sent"))
        decoded = O.decode_orders(records.select("partition", "offset", "r.*", "sent")).join(late, ["partition", "offset"], "left")
        valid = F.col("value").isNotNull() & F.col("reason").isNull()
        count = lambda condition: F.count(F.when(condition, 1))
        before = read_append_table(spark, f"{out_dir}/audit", AUDIT, batch_id).agg(F.max("max_event_time")).select(F.unix_micros("max(max_event_time)")).first()[0]
        row = decoded.agg(
            F.max("batch").alias("batch"), F.count(F.lit(1)).alias("record_count"), F.sum(F.col("sent") - 1).alias("copy_count"),
            count(F.col("value").isNull()).alias("delete_count"), *[count(valid & (F.col("order_type") == t)).alias(f"{t.lower()}_count") for t in O.ORDER_TYPES],
            count(F.col("value").isNotNull() & ~valid).alias("reject_count"), F.count("late").alias("late_count"),
            F.coalesce(F.sum(F.when(valid, F.col("final_amount"))), F.lit(0)).cast(O.REVENUE).alias("revenue"),
            F.greatest(F.max(F.when(valid, F.col("event_time"))), F.timestamp_micros(F.lit(before).cast("long"))).alias("max_event_time"))
        write_batch(row.where("record_count > 0").select(*AUDIT.fieldNames()), f"{out_dir}/audit", batch_id)
        chunks.unpersist()
        raw.unpersist()

    return start(read_batched_log_stream(spark, source_dir, max_files_per_trigger), on_batch, checkpoint_dir, "order_audit", available_now=available_now)


def read_order_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_append_table(spark, f"{out_dir}/audit", AUDIT).drop("batch_id")
