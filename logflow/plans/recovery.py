"""Orders that other jobs leave out, brought back: rejected payloads and orders without a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import ASOF_BUCKET_SECONDS, asof_join
from ..sources.logs import ORDER_LOG, STORE_LOG, read_log
from .orders import DECODED_COLUMNS, decode_orders, order_log_rejects, valid_orders
from .stores import STORE_COLUMNS, store_payload, store_versions

ORDER_BATCH_LOG = "order_batch_log"


def recovered(rejects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quarantined records decoded under relaxed rules: the orders found, and what stays in quarantine."""
    again = decode_orders(rejects.drop("reason"), relaxed=True)
    return again.where("reason is null").select(*DECODED_COLUMNS), again.where("reason is not null").select(*rejects.columns)


def order_rejects_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined orders that are usable when unknown fields and the spelling of the order type don't matter."""
    return recovered(order_log_rejects(spark, data_dir))[0]


def recover_into(rejects: DataFrame, orders_path: str) -> None:
    """Append the orders recovered from ``rejects`` to an orders table that doesn't have them yet.

    A repeated run adds nothing.  What is still in quarantine is :func:`quarantined`.
    """
    usable = recovered(rejects)[0]
    known = rejects.sparkSession.read.schema(usable.schema).parquet(orders_path).select("partition", "offset")
    usable.join(known, ["partition", "offset"], "left_anti").write.mode("append").parquet(orders_path)


def quarantined(rejects: DataFrame, orders: DataFrame) -> DataFrame:
    """The rejected records that no order has been recovered from."""
    return rejects.join(orders.select("partition", "offset"), ["partition", "offset"], "left_anti")


def parked(orders: DataFrame, versions: DataFrame, bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Orders whose store doesn't exist when they are placed, with the next version of that store.

    The next version after an order is the latest one before it on a clock that runs backwards.
    """
    versions = store_payload(versions)
    placed = asof_join(orders, versions, [("location_id", "key")], "event_time", "timestamp", "offset", "store", bucket_seconds)
    waiting = placed.where(F.coalesce(F.col("store.is_delete"), F.lit(True))).select(*orders.columns)
    backwards = lambda time, more=0: F.timestamp_micros(-F.unix_micros(time) - more)
    coming = versions.where(~F.col("is_delete")).select(
        "key", backwards("timestamp").alias("_at"), (-F.col("offset")).alias("_order"), F.struct("timestamp", *STORE_COLUMNS).alias("next"))
    matched = asof_join(waiting.withColumn("_after", backwards("event_time", 1)), coming, [("location_id", "key")], "_after", "_at", "_order", "next", bucket_seconds)
    return matched.select(*orders.columns, F.col("next.timestamp").alias("matched_at"), *[F.col(f"next.{c}").alias(c) for c in STORE_COLUMNS])


def parked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed before their store was registered, or while it was deleted, and the store once it appears."""
    log = read_log(spark, data_dir, ORDER_BATCH_LOG).distinct()
    orders = valid_orders(log).where(F.col("location_id").isNotNull()).select(
        "partition", "offset", "order_id", "location_id", "order_type", "final_amount", "event_time")
    return parked(orders, store_versions(read_log(spark, data_dir, STORE_LOG)))
