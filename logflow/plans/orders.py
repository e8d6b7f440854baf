"""Jobs over the orders log: decoding, feeds, totals, windows and store joins.

An order is valid when its JSON payload has exactly the expected shape (see
:func:`decode_orders`).  Event time is the order's local date-time read at
UTC-02:00, or the epoch when it is missing.  Stream time, lateness and window
closing are kept per log partition and order type, because each order type
runs as its own branch of the application.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsonstrict as J
from ..functions.jsonout import compact_json
from ..functions.timefmt import (ORDER_ZONE, iso_local_text, local_to_instant,
                                 parse_local_datetime, truncate_millis)
from ..operators.joins import ASOF_BUCKET_SECONDS, asof_join
from ..operators.scan import CHUNK
from ..operators.windows import by_log_chunk, counted_in, drop_copies, tumbling, with_stream_time
from ..sources.logs import ORDER_LOG, STORE_LOG, distinct_records, read_log
from .stores import STORE_COLUMNS, snapshot_from_versions, store_payload, store_versions

ORDER_FIELDS = ("orderId", "locationId", "finalAmount", "orderType", "orderLineItems", "orderedDateTime")
#: The order types; anything else, other case included, is invalid.
ORDER_TYPES = ("GENERAL", "RESTAURANT")
#: Output feed (branch) of each order type.
BRANCHES = {"GENERAL": "general_orders", "RESTAURANT": "restaurant_orders"}
AMOUNT = "decimal(18,2)"
REVENUE = "decimal(28,2)"
#: Window of the order aggregates.
ORDER_WINDOW = "15 seconds"

DECODED_COLUMNS = ("key", "partition", "offset", "timestamp", "order_id", "location_id",
                   "final_amount", "order_type", "line_items", "ordered_date_time", "event_time")


def _amount(v: Column) -> Column:
    """A JSON number (or numeric text) as ``decimal(18,2)``, rounded half up."""
    return J.text_of(v).try_cast(AMOUNT)


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


#: JSON type of a valid ``orderLineItems`` array, as ``schema_of_variant`` merges
#: the types of all its elements (object keys in sorted order).
LINE_ITEMS_TYPE = (r"^ARRAY<(VOID|OBJECT<"
                   r"(amount: (TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\)|VOID))?(, )?"
                   r"(count: (TINYINT|SMALLINT|INT|BIGINT|VOID))?(, )?"
                   r"(item: (STRING|VOID))?>)>$")
RAW_LINE_ITEMS = "array<struct<item:string,count:bigint,amount:string>>"
LINE_ITEMS = "array<struct<item:string,count:int,amount:decimal(18,2)>>"


def _line_items_ok(items: Column, raw: Column, typed: Column, items_type: Column | None = None) -> Column:
    """Validity of an ``orderLineItems`` array, given it read as ``raw`` and
    ``typed`` rows.

    The element types are checked at once on the merged schema of the whole
    array, which names every key any element has and widens conflicting types
    to ``VARIANT``; no per-element lambda is evaluated.  A null element, a
    count outside ``int`` or an amount beyond ``decimal(18,2)`` is invalid.
    """
    def nulls(arr: Column) -> Column:
        # Null entries of a string array, counted without a lambda so that the
        # whole decoding stays in generated code: "#" never occurs in a number.
        joined = F.array_join(arr, ",", "#")
        return F.length(joined) - F.length(F.regexp_replace(joined, "#", ""))

    ok = _all([
        (J.json_type(items) if items_type is None else items_type).rlike(LINE_ITEMS_TYPE),
        # ``sort_array`` puts null entries first.
        (F.size(raw) == 0) | F.try_element_at(F.sort_array(raw), F.lit(1)).isNotNull(),
        F.coalesce(F.array_max(raw["count"]) <= F.lit(2_147_483_647), F.lit(True)),
        F.coalesce(F.array_min(raw["count"]) >= F.lit(-2_147_483_648), F.lit(True)),
        F.coalesce(nulls(raw["amount"]) == nulls(typed["amount"].cast("array<string>")), F.lit(True)),
    ])
    return F.coalesce(ok, F.lit(False))


def _known_item_fields(items: Column) -> Column:
    """An array of JSON objects without fields other than those of a line item; other values unchanged."""
    objects = F.try_variant_get(items, "$", "array<map<string,variant>>")
    known = F.transform(objects, lambda item: F.map_filter(item, lambda name, _: name.isin("item", "count", "amount")))
    return F.coalesce(F.to_variant_object(known), items)


def _plain_type(text: Column) -> Column:
    """Text without ASCII white space around it and with a-z in upper case."""
    inner = F.regexp_replace(text, r"^[ \t-\r]+|[ \t-\r]+\z", "")
    return F.translate(inner, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def decode_orders(log: DataFrame, relaxed: bool = False) -> DataFrame:
    """Decode order payloads; adds ``reason`` (null when valid) and typed columns.

    Valid: one JSON object with no fields beyond the six order fields (missing
    ones are null); ``orderId`` an integer or digit string; ``locationId`` a
    string; ``finalAmount`` a number or numeric string, not null; ``orderType``
    exactly ``GENERAL`` or ``RESTAURANT``; ``orderLineItems`` null or an array
    of objects with only ``item`` (string), ``count`` (integer) and ``amount``
    (number); ``orderedDateTime`` null or ``yyyy-MM-ddTHH:mm[:ss[.f{1,9}]]``.
    Amounts round half up to two decimals.  With ``relaxed``, unknown fields are ignored, and the
    order type may have other case or white space around it.

    Intermediate values (the parsed payload, its object map, the line items)
    are separate projections, which Catalyst keeps apart because each is used
    many times, so every payload is parsed once.
    """
    value = F.col("value")
    staged = (log.withColumn("_j", J.parse(value))
              .withColumn("_o", J.as_object(F.col("_j"))))
    fields = {f: f"_f_{f}" for f in ORDER_FIELDS}
    types = {f: f"_t_{f}" for f in ORDER_FIELDS}
    known = {"orderLineItems": _known_item_fields} if relaxed else {}
    staged = staged.select("*", *[known.get(f, lambda v: v)(J.field(F.col("_o"), f)).alias(fields[f]) for f in ORDER_FIELDS])
    staged = staged.select("*", *[J.json_type(F.col(fields[f])).alias(types[f]) for f in ORDER_FIELDS],
                           F.try_variant_get(F.col(fields["orderLineItems"]), "$", RAW_LINE_ITEMS).alias("_raw_items"))
    o, items = F.col("_o"), F.col(fields["orderLineItems"])
    oid, loc, amt, otype, _, odt = (F.col(fields[f]) for f in ORDER_FIELDS)
    t_oid, t_loc, t_amt, t_type, t_items, t_odt = (F.col(types[f]) for f in ORDER_FIELDS)
    oid_text = J.text_of(oid)
    staged = staged.select(
        "*",
        F.col("_raw_items").try_cast(LINE_ITEMS).alias("_typed_items"),
        (F.when(J.is_integer(oid, t_oid), F.try_variant_get(oid, "$", "bigint"))
         .when(J.is_string(oid, t_oid) & oid_text.rlike(J.DIGITS), oid_text.try_cast("bigint"))).alias("_order_id"),
        (F.when(J.is_number(amt, t_amt), _amount(amt))
         .when(J.is_string(amt, t_amt) & J.text_of(amt).rlike(J.NUMERIC_TEXT), _amount(amt))).alias("_amount"),
        parse_local_datetime(J.text_of(odt)).alias("_ordered"),
        (_plain_type(J.text_of(otype)) if relaxed else J.text_of(otype)).alias("_type_text"))
    order_id, amount, ordered = F.col("_order_id"), F.col("_amount"), F.col("_ordered")
    reason = J.first_failure([
        ("empty", value != F.lit("")),
        ("not_json", F.col("_j").isNotNull()),
        ("not_object", o.isNotNull()),
        ("unknown_field", F.lit(True) if relaxed else J.only_keys(o, ORDER_FIELDS)),
        ("bad_order_id", J.is_absent(oid, t_oid) | order_id.isNotNull()),
        ("bad_location_id", J.optional_string(loc, t_loc)),
        ("bad_final_amount", amount.isNotNull()),
        ("bad_order_type", J.is_string(otype, t_type) & F.col("_type_text").isin(*ORDER_TYPES)),
        ("bad_line_items", J.is_absent(items, t_items)
         | _line_items_ok(items, F.col("_raw_items"), F.col("_typed_items"), t_items)),
        ("bad_ordered_date_time", J.is_absent(odt, t_odt) | (J.is_string(odt, t_odt) & ordered.isNotNull())),
    ])
    ordered_col = F.when(~J.is_absent(odt, t_odt), ordered)
    event_time = F.coalesce(truncate_millis(local_to_instant(F.col("ordered_date_time"), ORDER_ZONE)),
                            F.timestamp_millis(F.lit(0)))
    out = staged.select(
        *log.columns,
        reason.alias("reason"),
        order_id.alias("order_id"),
        F.try_variant_get(loc, "$", "string").alias("location_id"),
        amount.alias("final_amount"),
        F.col("_type_text").alias("order_type"),
        F.when(~J.is_absent(items, t_items), F.col("_typed_items")).alias("line_items"),
        ordered_col.alias("ordered_date_time"))
    # The metrics also keep later filters on ``reason`` above the decoding
    # projection, so each payload is decoded once rather than once per use.
    return out.withColumn("event_time", event_time).observe(
        "relaxed_order_decode" if relaxed else "order_decode", F.count(F.lit(1)).alias("decoded"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"))


def valid_orders(log: DataFrame) -> DataFrame:
    """Decoded valid orders of non-null payloads (copies not removed)."""
    return (decode_orders(log.where(F.col("value").isNotNull()))
            .where(F.col("reason").isNull()).select(*DECODED_COLUMNS))


def order_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid orders, one row per distinct record, with event time."""
    return valid_orders(distinct_records(read_log(spark, data_dir, ORDER_LOG)))


def order_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: distinct non-null records that are not valid orders, with a reason."""
    log = distinct_records(read_log(spark, data_dir, ORDER_LOG)).where(F.col("value").isNotNull())
    return (decode_orders(log).where(F.col("reason").isNotNull())
            .select("partition", "offset", "key", "value", "timestamp", "reason"))


def order_decode_failfast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict decoding: the job fails at the first bad or null record.

    The check runs inside the job that consumes the result, through
    ``raise_error``, so a failing job commits no output.  The error names the
    record's partition and offset.
    """
    log = distinct_records(read_log(spark, data_dir, ORDER_LOG))
    decoded = decode_orders(log)
    bad = F.col("value").isNull() | F.col("reason").isNotNull()
    message = F.format_string("bad order record at partition %d offset %d: %s",
                              F.col("partition"), F.col("offset"),
                              F.coalesce(F.col("reason"), F.lit("null value")))
    checked = decoded.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(*DECODED_COLUMNS)


def encode_order(df: DataFrame) -> Column:
    """Canonical compact JSON of a decoded order, fields in wire order."""
    return compact_json(F.struct(
        F.col("order_id").alias("orderId"),
        F.col("location_id").alias("locationId"),
        F.col("final_amount").alias("finalAmount"),
        F.col("order_type").alias("orderType"),
        F.transform("line_items", lambda x: F.struct(
            x["item"].alias("item"), x["count"].alias("count"), x["amount"].alias("amount")))
        .alias("orderLineItems"),
        iso_local_text(F.col("ordered_date_time")).alias("orderedDateTime"),
    ))


def order_log_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders re-encoded as canonical compact JSON."""
    orders = order_log_decode(spark, data_dir)
    return orders.select("key", "partition", "offset", encode_order(orders).alias("value"))


def branch_of(order_type: Column) -> Column:
    """Feed name of an order type; the first matching branch wins."""
    out = None
    for t, name in BRANCHES.items():
        out = F.when(order_type == t, name) if out is None else out.when(order_type == t, name)
    return out


def revenue_feed_rows(orders: DataFrame) -> DataFrame:
    """Route decoded orders into revenue records keyed by store."""
    value = compact_json(F.struct(F.col("location_id").alias("locationId"),
                                  F.col("final_amount").alias("finalAmount")))
    return (orders.withColumn("branch", branch_of(F.col("order_type")))
            .where(F.col("branch").isNotNull())
            .select("branch", F.col("location_id").alias("key"), value.alias("value"),
                    F.col("partition").alias("source_partition"),
                    F.col("offset").alias("source_offset")))


def order_revenue_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """General and restaurant revenue feeds: ``{"locationId", "finalAmount"}`` by store."""
    return revenue_feed_rows(order_log_decode(spark, data_dir))


def write_feeds(feeds: DataFrame, out_dir: str) -> None:
    """Append each branch to its own folder (``branch=general_orders`` ...),
    rows of a store kept in source order within each file."""
    (feeds.repartition("branch", "key")
     .sortWithinPartitions("key", "source_partition", "source_offset")
     .write.mode("append").partitionBy("branch").parquet(out_dir))


def republish(records: DataFrame, delay_seconds: int) -> DataFrame:
    """Records re-stamped ``delay_seconds`` later (earlier if negative), for
    partition 0 of a new log; key and value unchanged."""
    shifted = F.timestamp_micros(F.unix_micros(F.col("timestamp")) + F.lit(int(delay_seconds) * 1_000_000))
    return records.select("key", "value", shifted.alias("timestamp"), F.lit(0).alias("partition"),
                          F.col("partition").alias("source_partition"),
                          F.col("offset").alias("source_offset"))


#: Default delay of the republish job, in seconds.
REPUBLISH_DELAY_SECONDS = 4


def order_log_republish(spark: SparkSession, data_dir: str,
                        delay_seconds: int = REPUBLISH_DELAY_SECONDS) -> DataFrame:
    """Every distinct order record, null values included, re-stamped by a delay."""
    return republish(distinct_records(read_log(spark, data_dir, ORDER_LOG)), delay_seconds)


def append_log(df: DataFrame, target_dir: str) -> None:
    """Append records to a log folder; the log assigns new offsets on read."""
    df.write.mode("append").parquet(target_dir)


def _located(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """These columns of the valid orders with a store, copies removed.  Orders are decoded
    where the log is read, so that no payload crosses the network."""
    orders = valid_orders(read_log(spark, data_dir, ORDER_LOG)).where(F.col("location_id").isNotNull())
    return orders.select("partition", "offset", "order_type", "location_id", *columns).distinct()


def store_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per order type and store over the whole log."""
    return (_located(spark, data_dir).groupBy("order_type", "location_id")
            .agg(F.count(F.lit(1)).alias("order_count")))


def store_revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and exact revenue per order type and store over the whole log."""
    return (_located(spark, data_dir, "final_amount").groupBy("order_type", "location_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("final_amount").cast(REVENUE).alias("revenue")))


def _current_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    stores = snapshot_from_versions(store_versions(read_log(spark, data_dir, STORE_LOG)))
    return stores.drop("updated_at")


def store_order_count_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts joined to the store's current record; absent stores drop out."""
    return store_order_count(spark, data_dir).join(_current_stores(spark, data_dir), "location_id", "inner")


def store_revenue_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue totals joined to the store's current record; absent stores drop out."""
    return store_revenue_total(spark, data_dir).join(_current_stores(spark, data_dir), "location_id", "inner")


def orders_with_stream_time(log: DataFrame, chunk_size: int = 1 << 17,
                            branch_metrics: bool = False) -> DataFrame:
    """Located valid orders of a raw order log with their branch's stream time
    and 15 s window.

    Stream time runs per log partition and order type in offset order.  Orders
    are decoded where the log is read, and only the columns the window jobs
    use cross the network: the narrow rows are laid out once by
    ``(partition, offset chunk)``, where copies are dropped and the stream-time
    scan runs without another exchange.
    """
    orders = (decode_orders(log.where(F.col("value").isNotNull()))
              .where(F.col("reason").isNull() & F.col("location_id").isNotNull())
              .select("partition", "offset", "order_type", "location_id", "final_amount", "event_time"))
    if branch_metrics:
        orders = orders.observe(
            "order_branches",
            *[F.count(F.when(F.col("order_type") == t, 1)).alias(name) for t, name in BRANCHES.items()])
    laid = by_log_chunk(orders, chunk_size)
    scanned = with_stream_time(drop_copies(laid), ["partition", "order_type"], "event_time")
    return scanned.drop(CHUNK).withColumn("window", tumbling("event_time", ORDER_WINDOW))


def _windowed(spark: SparkSession, data_dir: str, chunk_size: int) -> DataFrame:
    return orders_with_stream_time(read_log(spark, data_dir, ORDER_LOG), chunk_size)


def late_order_records(spark: SparkSession, data_dir: str, chunk_size: int = 1 << 17) -> DataFrame:
    """Valid orders that 15-second windows drop as late (no grace)."""
    w = _windowed(spark, data_dir, chunk_size)
    return (w.where(~counted_in(F.col("window.end"), F.col("stream_time")))
            .select("partition", "offset", "order_type", "location_id", "event_time",
                    F.col("window.end").alias("window_end"), "stream_time"))


def closed_window_counts(windowed: DataFrame) -> DataFrame:
    """Counts of closed windows: a window closes when the largest event time of
    its order type has reached its end.

    The order that holds a type's largest event time advanced its stream time,
    so it is never late: the type's clock is the largest counted event time,
    taken from the window counts themselves instead of a second pass.
    """
    counted = windowed.where(counted_in(F.col("window.end"), F.col("stream_time")))
    counts = (counted.groupBy("order_type", "location_id", "window")
              .agg(F.count(F.lit(1)).alias("order_count"), F.max("event_time").alias("_last")))
    type_time = counts.groupBy("order_type").agg(F.max("_last").alias("_type_time"))
    # One row per order type: a fixed, tiny table.
    return (counts.join(F.broadcast(type_time), "order_type")
            .where(F.col("window.end") <= F.col("_type_time"))
            .select("order_type", "location_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "order_count"))


def store_windowed_order_count(spark: SparkSession, data_dir: str, chunk_size: int = 1 << 17) -> DataFrame:
    """Closed 15-second order counts per order type and store."""
    return closed_window_counts(_windowed(spark, data_dir, chunk_size))


def store_windowed_count_with_store(spark: SparkSession, data_dir: str,
                                    chunk_size: int = 1 << 17) -> DataFrame:
    """Closed 15-second order counts joined to the store's current record."""
    counts = store_windowed_order_count(spark, data_dir, chunk_size)
    return counts.join(_current_stores(spark, data_dir), "location_id", "inner").select(
        "order_type", "location_id", "window_start", "window_end", "order_count", *STORE_COLUMNS)


def window_revenue(windowed: DataFrame) -> DataFrame:
    """Running (unsuppressed) count and revenue of every window with a counted
    order, and the latest counted event time in it."""
    counted = windowed.where(counted_in(F.col("window.end"), F.col("stream_time")))
    return (counted.groupBy("order_type", "location_id", "window")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("final_amount").cast(REVENUE).alias("revenue"),
                 F.max("event_time").alias("_last_time"))
            .select("order_type", "location_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "order_count", "revenue", "_last_time"))


def with_store_asof(left: DataFrame, store_log: DataFrame, time_col: str,
                    bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Join each row to the store version current at ``time_col``; rows whose
    store is deleted or unknown at that time drop out."""
    versions = store_payload(store_versions(store_log))
    joined = asof_join(left, versions, [("location_id", "key")], time_col, "timestamp", "offset",
                       "store", bucket_seconds)
    present = joined.where(F.col("store").isNotNull() & ~F.col("store.is_delete"))
    return present.select(*[c for c in left.columns], *[F.col(f"store.{c}").alias(c) for c in STORE_COLUMNS])


def store_windowed_revenue(spark: SparkSession, data_dir: str, chunk_size: int = 1 << 17,
                           bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Flagship: count and revenue per order type, store and 15-second window,
    with the store's address and contact as of the window's latest order.

    Per-branch order counts are recorded as the ``order_branches`` metrics of
    the job.
    """
    windowed = orders_with_stream_time(read_log(spark, data_dir, ORDER_LOG), chunk_size, branch_metrics=True)
    revenue = window_revenue(windowed)
    enriched = with_store_asof(revenue, read_log(spark, data_dir, STORE_LOG), "_last_time", bucket_seconds)
    return enriched.drop("_last_time")


def order_asof_store(spark: SparkSession, data_dir: str,
                     bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Every located valid order with the store record current at its event time."""
    orders = _located(spark, data_dir, "order_id", "final_amount", "event_time").select(
        "partition", "offset", "order_id", "location_id", "order_type", "final_amount", "event_time")
    return with_store_asof(orders, read_log(spark, data_dir, STORE_LOG), "event_time", bucket_seconds)
