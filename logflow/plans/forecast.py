"""Forecasts of store demand, for staffing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import ORDER_ZONE, local_to_instant
from ..sources.logs import ORDER_LOG, read_log
from .orders import valid_orders

#: The day that the forecast is made for, in the stores' local time.
FORECAST_DAY = dt.date(2026, 3, 14)


def store_demand_forecast(spark: SparkSession, data_dir: str, day: dt.date = FORECAST_DAY, history_days: int = 12) -> DataFrame:
    """Orders expected in every hour of ``day`` for each store with an order so far, beside those that came.

    One store has too few orders for an hourly pattern of its own.  Its mean orders a day over the last
    ``history_days`` days are therefore dealt to the hours as the orders of all stores are.  Only
    records with a time before the day's start count.
    """
    orders = (valid_orders(read_log(spark, data_dir, ORDER_LOG)).where("location_id is not null and ordered_date_time is not null")
              .select("partition", "offset", "timestamp", "location_id", "ordered_date_time").distinct())
    midnight = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    known = F.col("timestamp") < local_to_instant(midnight, ORDER_ZONE)
    placed = F.to_date("ordered_date_time")
    recent = known & (placed >= F.date_sub(F.lit(day), history_days)) & (placed < F.lit(day))
    counts = (orders.groupBy("location_id", F.hour("ordered_date_time").alias("hour"))
              .agg(F.count(F.when(known, 1)).alias("known"), F.count(F.when(recent, 1)).alias("recent"), F.count(F.when(placed == F.lit(day), 1)).alias("actual_orders")))
    stores = counts.groupBy("location_id").agg(F.sum("known").alias("known"), F.sum("recent").alias("recent")).where("known > 0")
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour")).join(counts.groupBy("hour").agg(F.sum("recent").alias("n")), "hour", "left")
    pattern = hours.agg(F.collect_list(F.struct("hour", F.coalesce("n", F.lit(0)).alias("n"))).alias("hours"), F.coalesce(F.sum("n"), F.lit(0)).alias("all"))  # one row
    share = F.when(F.col("all") > 0, F.col("h.n") / F.col("all")).otherwise(F.lit(1 / 24))
    expected = (stores.join(F.broadcast(pattern), F.col("known") > 0).withColumn("h", F.explode("hours"))
                .select("location_id", "h.hour", (F.col("recent") / F.lit(history_days) * share).alias("expected_orders")))
    actual = counts.select("location_id", "hour", "actual_orders")
    return expected.join(actual, ["location_id", "hour"], "left").withColumn("actual_orders", F.coalesce("actual_orders", F.lit(0)))
