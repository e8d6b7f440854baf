"""Reports over the logs: sales, baskets, lateness and the state of what was received."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import ASOF_BUCKET_SECONDS, asof_join
from ..operators.windows import by_log_chunk, counted_in, with_stream_time
from ..sources.logs import (ABBREVIATION_LOG, ALPHABET_LOG, GREETING_LOG, ORDER_LOG, STORE_LOG, WORD_LOG,
                            read_log)
from .orders import (DECODED_COLUMNS, REVENUE, decode_orders, order_log_decode, orders_with_stream_time,
                     with_store_asof)
from .stores import store_payload, store_versions

LOGS = (ORDER_LOG, STORE_LOG, GREETING_LOG, WORD_LOG, ABBREVIATION_LOG, ALPHABET_LOG)
#: Window sizes and grace periods that the lateness report compares, in seconds.
WINDOW_SECONDS = (15, 60, 300)
GRACE_SECONDS = (0, 15, 60, 3600, 90_000)


def _money(amount: Column) -> Column:
    """An exact sum, 0 where there is nothing to add."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(REVENUE)


def store_revenue_reconciliation(spark: SparkSession, data_dir: str, chunk_size: int = 1 << 17,
                                 bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Why the windowed revenue of a store differs from its full revenue.

    Every order is late for its window, reported in it, or unmatched because the store
    did not exist at the window's latest order.  Orders are reduced to one row per window
    before the store is looked up.
    """
    orders = orders_with_stream_time(read_log(spark, data_dir, ORDER_LOG), chunk_size)
    orders = orders.withColumn("in_time", counted_in(F.col("window.end"), F.col("stream_time")))
    in_time, amount = F.col("in_time"), F.col("final_amount")
    windows = orders.groupBy("order_type", "location_id", "window").agg(
        F.count(F.when(in_time, 1)).alias("kept"), _money(F.when(in_time, amount)).alias("kept_revenue"),
        F.count(F.when(~in_time, 1)).alias("late"), _money(F.when(~in_time, amount)).alias("late_revenue"),
        F.max(F.when(in_time, F.col("event_time"))).alias("last_time"))
    versions = store_payload(store_versions(read_log(spark, data_dir, STORE_LOG)))
    placed = asof_join(windows, versions, [("location_id", "key")], "last_time", "timestamp", "offset", "store", bucket_seconds)
    known = F.coalesce(~F.col("store.is_delete"), F.lit(False))

    def total(condition: Column, column: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    return placed.groupBy("order_type", "location_id").agg(
        F.sum(F.col("kept") + F.col("late")).alias("order_count"),
        F.sum(F.col("kept_revenue") + F.col("late_revenue")).cast(REVENUE).alias("revenue"),
        total(known, "kept").alias("reported_count"), total(known, "kept_revenue").cast(REVENUE).alias("reported_revenue"),
        F.sum("late").alias("late_count"), F.sum("late_revenue").cast(REVENUE).alias("late_revenue"),
        total(~known, "kept").alias("unmatched_count"), total(~known, "kept_revenue").cast(REVENUE).alias("unmatched_revenue"))


def order_lateness_by_grace(spark: SparkSession, data_dir: str, window_seconds: Sequence[int] = WINDOW_SECONDS,
                            grace_seconds: Sequence[int] = GRACE_SECONDS, chunk_size: int = 1 << 17) -> DataFrame:
    """Late orders and their revenue per order type, for each window size and grace period.

    All settings are conditional sums over one pass, so trying more of them moves no more data.
    """
    orders = orders_with_stream_time(read_log(spark, data_dir, ORDER_LOG), chunk_size)
    at, clock = F.unix_millis("event_time"), F.unix_millis("stream_time")
    settings = [(w, g) for w in window_seconds for g in grace_seconds]
    sums = []
    for w, g in settings:
        late = clock >= at - F.pmod(at, F.lit(w * 1000)) + F.lit((w + g) * 1000)
        sums += [F.count(F.when(late, 1)).alias(f"n_{w}_{g}"), _money(F.when(late, F.col("final_amount"))).alias(f"sum_{w}_{g}")]
    totals = orders.groupBy("order_type").agg(F.count(F.lit(1)).alias("order_count"), *sums)
    rows = F.array(*[F.struct(F.lit(w).alias("window_seconds"), F.lit(g).alias("grace_seconds"), F.col("order_count"),
                              F.col(f"n_{w}_{g}").alias("late_count"), F.col(f"sum_{w}_{g}").alias("late_revenue")) for w, g in settings])
    return totals.select("order_type", F.inline(rows))


def orders_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders as placed: sends with equal key and payload are one order.

    The first send stands for the order, with the number of sends and the time of the
    last.  Payloads are decoded after grouping, once for each order.
    """
    sends = read_log(spark, data_dir, ORDER_LOG).where(F.col("value").isNotNull()).distinct()
    orders = sends.groupBy("key", "value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.count(F.lit(1)).alias("send_count"), F.max("timestamp").alias("last_sent_at"))
    decoded = decode_orders(orders.select("key", "value", "first.*", "send_count", "last_sent_at"))
    return decoded.where(F.col("reason").isNull()).select(*DECODED_COLUMNS, "send_count", "last_sent_at")


def item_sales_by_state_day(spark: SparkSession, data_dir: str, bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Orders, units and money of each item per day and state, the state being that of the
    store when the order was placed.  An order that names an item on several lines counts once."""
    orders = order_log_decode(spark, data_dir).where(
        F.col("location_id").isNotNull() & F.col("ordered_date_time").isNotNull() & (F.size("line_items") > 0))
    orders = orders.select("location_id", "event_time", F.to_date("ordered_date_time").alias("order_date"), "line_items")
    placed = with_store_asof(orders, read_log(spark, data_dir, STORE_LOG), "event_time", bucket_seconds)
    lines = placed.select("state", "order_date", F.col("line_items.item").alias("items"), F.posexplode("line_items").alias("at", "line"))
    lines = lines.where(F.col("line.item").isNotNull())
    first = F.array_position("items", F.col("line.item")) == F.col("at") + 1
    return lines.groupBy("state", "order_date", F.col("line.item").alias("item")).agg(
        F.count(F.when(first, 1)).alias("order_count"),
        F.coalesce(F.sum(F.col("line.count").cast("long")), F.lit(0)).alias("units"), _money(F.col("line.amount")).alias("sales"))


def item_pairs_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of items that some order contains, with how much more often than by chance.

    An order also yields each item paired with itself, which counts the item's orders in
    the same pass; a window over an item's pairs then hands that count to them.
    """
    orders = order_log_decode(spark, data_dir)
    items = F.array_sort(F.array_distinct(F.filter("line_items.item", lambda x: x.isNotNull())))
    baskets = orders.select(items.alias("items")).where(F.size("items") > 0)
    total = baskets.select(F.count(F.lit(1))).scalar()
    heads = baskets.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = heads.select("item_a", F.explode(F.slice("items", F.col("at") + 1, F.size("items"))).alias("item_b"))
    counts = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("pair_orders"))
    own = F.when(F.col("item_a") == F.col("item_b"), F.col("pair_orders"))
    for side in ("a", "b"):
        counts = counts.withColumn(f"orders_{side}", F.max(own).over(Window.partitionBy(f"item_{side}")))
    lift = F.col("pair_orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counts.where(F.col("item_a") != F.col("item_b")).withColumn("lift", lift)


def log_intake_audit(spark: SparkSession, data_dir: str, logs: Sequence[str] = LOGS, chunk_size: int = 1 << 17) -> DataFrame:
    """What was received per log and partition: copies, gaps in the offsets, null keys and
    values, and records whose time lies behind that of an earlier record.

    Payloads are not read beyond whether they are null.
    """
    def envelope(name: str) -> DataFrame:
        return read_log(spark, data_dir, name).select(
            F.lit(name).alias("log"), "partition", "offset", "timestamp", F.col("key").isNull().alias("no_key"), F.col("value").isNull().alias("no_value"))

    rows = by_log_chunk(reduce(DataFrame.unionByName, map(envelope, logs)), chunk_size)
    records = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("times"))
    timed = with_stream_time(records, ["partition", "log"], "timestamp")
    behind = F.unix_micros("stream_time") - F.unix_micros("timestamp")
    return timed.groupBy("log", "partition").agg(
        F.count(F.lit(1)).alias("record_count"), F.sum(F.col("times") - 1).alias("copy_count"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        F.count(F.when(F.col("no_key"), 1)).alias("null_keys"), F.count(F.when(F.col("no_value"), 1)).alias("null_values"),
        F.count(F.when(behind > 0, 1)).alias("out_of_order"), F.floor(F.max(behind) / 1000).cast("long").alias("max_delay_ms"))


#: Levels of the sales report, from the whole company down to a store, with the columns that name a group.
SALES_LEVELS = {"company": (), "state": ("state",), "city": ("state", "city"), "store": ("state", "city", "location_id")}


def store_sales_report(spark: SparkSession, data_dir: str, bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Daily orders and revenue of the company, each state, city and store, beside the revenue a week before.

    A store counts where it stood when the order was placed.  Stores are added up first; the other
    levels, and the week before, come from those few rows.
    """
    orders = orders_deduplicated(spark, data_dir).where(F.col("location_id").isNotNull() & F.col("ordered_date_time").isNotNull())
    orders = orders.select("location_id", "event_time", "final_amount", F.to_date("ordered_date_time").alias("order_date"))
    versions = store_payload(store_versions(read_log(spark, data_dir, STORE_LOG)))
    placed = asof_join(orders, versions, [("location_id", "key")], "event_time", "timestamp", "offset", "store", bucket_seconds)
    place = lambda c: F.when(~F.col("store.is_delete"), F.col(f"store.{c}")).alias(c)
    daily = placed.groupBy("order_date", place("state"), place("city"), "location_id").agg(F.count(F.lit(1)).alias("n"), F.sum("final_amount").alias("money"))
    groups = ["state", "city", "location_id"]
    level = [F.struct(F.lit(name).alias("level"), *[(F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in groups])
             for name, kept in SALES_LEVELS.items()]
    totals = daily.select("order_date", F.explode(F.array(*level)).alias("group"), "n", "money")
    weeks = F.array(F.struct(F.col("order_date").alias("day"), "n", "money", F.lit(None).cast(REVENUE).alias("earlier")),
                    F.struct(F.date_add("order_date", 7).alias("day"), F.lit(0).cast("long").alias("n"), F.lit(None).cast(REVENUE).alias("money"), F.col("money").alias("earlier")))
    summed = totals.select("group", F.inline(weeks)).groupBy("day", "group").agg(
        F.sum("n").alias("order_count"), _money(F.col("money")).alias("revenue"), _money(F.col("earlier")).alias("revenue_week_before"))
    return summed.where("order_count > 0").select(F.col("day").alias("order_date"), "group.*", "order_count", "revenue", "revenue_week_before")
