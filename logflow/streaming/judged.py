"""Windowed orders of a stream whose offsets arrive in any order.

Whether an order counts in its window depends on the largest event time before it in its
log partition and order type, in offset order.  If lower offsets arrive later, that can
change for orders that were judged before.  So the orders are kept in chunks of consecutive offsets
with the largest event time of each chunk.  A batch judges again the chunks that it adds to and
those for which the largest time before them has changed, no others.  A window's
count is kept in one part for each chunk, so only parts that changed are written.

A record that is delivered again is known by its partition and offset and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.scan import offset_chunk
from ..operators.windows import counted_in
from ..plans import orders as O
from ..sources.logs import LOG_SCHEMA
from .keyed import KeyedTable
from .tables import DELETED, persisted

CHUNK_ID = ["partition", "order_type", "chunk"]
WINDOW_KEY = ["order_type", "location_id", "window_start"]

_TYPES = {**dict.fromkeys(["order_type", "location_id"], T.StringType()), "partition": T.IntegerType(),
          **dict.fromkeys(["offset", "chunk", "arrived", "order_count"], T.LongType()), "final_amount": T.DecimalType(18, 2), "revenue": T.DecimalType(28, 2),
          **dict.fromkeys(["event_time", "top", "window_start", "window_end", "last_time"], T.TimestampType())}


def columns(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[n]) for n in names])


TOTALS = columns(*WINDOW_KEY, "window_end", "order_count", "revenue", "last_time")


class WindowedOrders:
    """The counted orders of every 15-second window, as of the last batch."""

    def __init__(self, spark: SparkSession, state_dir: str, chunk_size: int = 1 << 17, buckets: int = 16):
        self.chunk_size = chunk_size
        self.orders = KeyedTable(spark, f"{state_dir}/orders", columns("partition", "offset", "chunk", "order_type", "location_id", "final_amount", "event_time", "arrived"),
                                 ["partition", "offset"], by=["partition", "chunk"], buckets=buckets)
        self.tops = KeyedTable(spark, f"{state_dir}/tops", columns(*CHUNK_ID, "top"), CHUNK_ID, buckets=1)
        self.parts = KeyedTable(spark, f"{state_dir}/parts", columns(*WINDOW_KEY, "window_end", "partition", "chunk", "order_count", "revenue", "last_time"),
                                [*WINDOW_KEY, "partition", "chunk"], by=["location_id"], buckets=buckets)

    def take_in(self, log: DataFrame, batch_id: int) -> DataFrame:
        """Keep a batch of the raw log; returns all chunks with the largest times before them, now and before the batch."""
        decoded = (O.decode_orders(log.where(F.col("value").isNotNull()).select(*LOG_SCHEMA.fieldNames()))
                   .where(F.col("reason").isNull() & F.col("location_id").isNotNull())
                   .withColumns({"chunk": offset_chunk("offset", self.chunk_size), "arrived": F.lit(batch_id).cast("long")}))
        decoded = persisted(decoded.select(*self.orders.schema.fieldNames()).dropDuplicates(["partition", "offset"]))
        known = self.orders.read(batch_id, of=decoded).select("partition", "offset")
        self.orders.write(decoded.join(known, ["partition", "offset"], "left_anti"), batch_id)
        decoded.unpersist()

        added = self.orders.written(batch_id).groupBy(*CHUNK_ID).agg(F.max("event_time").alias("added"))
        before = Window.partitionBy("partition", "order_type").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        chunks = persisted(self.tops.read(batch_id).join(added, CHUNK_ID, "full").withColumn("now", F.greatest("top", "added"))
                           .withColumns({"carry": F.max("now").over(before), "old_carry": F.max("top").over(before)}))
        self.tops.write(chunks.where("added is not null").select(*CHUNK_ID, F.col("now").alias("top")), batch_id)
        return chunks

    def _judged(self, chunks: DataFrame, batch_id: int) -> DataFrame:
        """The orders in ``chunks`` with the stream time at them, now and before the batch."""
        so_far = Window.partitionBy(*CHUNK_ID).orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        again = chunks.select(*CHUNK_ID, "carry", "old_carry")
        earlier = F.when(F.col("arrived") < batch_id, F.col("event_time"))
        return (self.orders.read(batch_id + 1, of=again).join(again, CHUNK_ID)
                .withColumns({"time": F.greatest("carry", F.max("event_time").over(so_far)),
                              "old_time": F.greatest("old_carry", F.max(earlier).over(so_far)),
                              "window": F.window("event_time", O.ORDER_WINDOW)}))

    def late(self, chunks: DataFrame, batch_id: int) -> DataFrame:
        """``partition, offset`` of the orders that a batch brought too late for their window; ``chunks`` comes from :meth:`take_in`."""
        return (self._judged(chunks.where("added is not null"), batch_id)
                .where((F.col("arrived") == batch_id) & ~counted_in(F.col("window.end"), F.col("time"))).select("partition", "offset"))

    def add(self, log: DataFrame, batch_id: int) -> DataFrame:
        """Take in a batch of the raw log; returns the keys of all windows whose orders changed."""
        chunks = self.take_in(log, batch_id)
        orders = self._judged(chunks.where("added is not null or not carry <=> old_carry"), batch_id)
        old, end = F.col("arrived") < batch_id, F.col("window.end")

        def total(counts) -> F.Column:
            one = lambda value: F.when(counts, value)
            return F.struct(F.count(one(F.lit(1))).alias("order_count"), F.sum(one(F.col("final_amount"))).cast(O.REVENUE).alias("revenue"),
                            F.max(one(F.col("event_time"))).alias("last_time"))

        parts = (orders.groupBy("order_type", "location_id", F.col("window.start").alias("window_start"), end.alias("window_end"), "partition", "chunk")
                 .agg(total(counted_in(end, F.col("time"))).alias("new"), total(old & counted_in(end, F.col("old_time"))).alias("old"))
                 .where("not new <=> old"))
        self.parts.write(parts.select("*", "new.*", (F.col("new.order_count") == 0).alias(DELETED)), batch_id)
        chunks.unpersist()
        return self.parts.written(batch_id).select(*WINDOW_KEY).distinct()

    def totals(self, windows: DataFrame, batch_id: int) -> DataFrame:
        """Count, revenue and latest order of each of ``windows`` that has any, after a batch."""
        parts = self.parts.read(batch_id + 1, of=windows).join(windows.select(*WINDOW_KEY), WINDOW_KEY, "left_semi")
        return (parts.groupBy(*WINDOW_KEY, "window_end")
                .agg(F.sum("order_count").alias("order_count"), F.sum("revenue").cast(O.REVENUE).alias("revenue"), F.max("last_time").alias("last_time")))

    def clocks(self, batch_id: int) -> DataFrame:
        """The largest event time of each order type after a batch; one row for each type."""
        return self.tops.read(batch_id + 1).groupBy("order_type").agg(F.max("top").alias("clock"))
