"""As-of enrichment of a stream by a changing table, both read as streams.

The two logs may interleave in any way, so a table version can arrive after
stream records it applies to.  Each micro-batch therefore

1. adds its new table versions and stream records to two history tables, dealt into
   buckets by key;
2. picks the stream records whose match may have changed: the new ones, and
   the stored ones of every key that received a version at or before their
   time;
3. matches them with :func:`logflow.operators.joins.asof_join` against all
   versions of their keys, and upserts the result keyed by
   ``(partition, offset)`` -- a record without a current version is deleted.

After both logs have been read, the output holds exactly one row per
stream record that has a version, whatever the split and order of batches.
The history is read back only for the keys a batch touches, from their buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.joins import ASOF_BUCKET_SECONDS, asof_join
from ..plans import orders as O
from ..plans import stores as S
from ..sources.logs import read_log_stream
from .keyed import KeyedTable
from .runner import start
from .tables import DELETED, persisted, upsert_rows

SIDE = "_side"


def start_asof_stream(spark: SparkSession, stream_dir: str, table_dir: str, out_dir: str, checkpoint_dir: str,
                      events_of: Callable[[DataFrame], DataFrame], versions_of: Callable[[DataFrame], DataFrame],
                      event_key: str, event_time: str, finish: Callable[[DataFrame], DataFrame],
                      event_schema: T.StructType, version_schema: T.StructType, out_schema: T.StructType, name: str,
                      bucket_seconds: int = ASOF_BUCKET_SECONDS, max_files_per_trigger: int | None = None,
                      available_now: bool = True, buckets: int = 16) -> StreamingQuery:
    """Generic as-of stream job.

    ``events_of`` and ``versions_of`` turn raw log records into stream rows
    (keyed by ``event_key``, timed by ``event_time``, identified by
    ``partition`` and ``offset``) and table versions (``key``, ``timestamp``,
    ``offset`` and a ``v`` payload struct with a boolean ``gone`` field for
    deletes).  ``finish`` turns matched rows (stream columns plus ``v``) into
    output rows, keeping the ``_deleted`` flag set for rows whose ``v`` is
    missing or gone.
    """
    events_in = read_log_stream(spark, stream_dir, max_files_per_trigger).withColumn(SIDE, F.lit("e"))
    table_in = read_log_stream(spark, table_dir, max_files_per_trigger).withColumn(SIDE, F.lit("t"))
    both = events_in.unionByName(table_in)
    events = KeyedTable(spark, f"{out_dir}/state/events", event_schema, ["partition", "offset"], by=[event_key], buckets=buckets)
    history = KeyedTable(spark, f"{out_dir}/state/versions", version_schema, ["key", "timestamp", "offset"], by=["key"], buckets=buckets)
    output = KeyedTable(spark, f"{out_dir}/output", out_schema, ["partition", "offset"], buckets=buckets)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        raw = batch.persist()
        try:
            new_events = events_of(raw.where(F.col(SIDE) == "e").drop(SIDE)).dropDuplicates(["partition", "offset"])
            new_versions = versions_of(raw.where(F.col(SIDE) == "t").drop(SIDE)).dropDuplicates(["key", "timestamp", "offset"])
            events.write(new_events, batch_id)
            history.write(new_versions, batch_id)
            earliest = history.written(batch_id).groupBy(F.col("key").alias(event_key)).agg(F.min("timestamp").alias("_since"))
            revisited = (events.read(batch_id, of=earliest).join(earliest, event_key)
                         .where(F.col(event_time) >= F.col("_since")).drop("_since"))
            affected = persisted(events.written(batch_id).drop(DELETED).unionByName(revisited).dropDuplicates(["partition", "offset"]))
            versions = history.read(batch_id + 1, of=affected.select(F.col(event_key).alias("key")))
            matched = asof_join(affected, versions, [(event_key, "key")], event_time, "timestamp", "offset",
                                "v", bucket_seconds)
            gone = F.coalesce(F.col("v.gone"), F.lit(True))
            output.write(finish(upsert_rows(matched, gone)), batch_id)
            affected.unpersist()
        finally:
            raw.unpersist()

    return start(both, on_batch, checkpoint_dir, name, available_now=available_now)


# ------------------------------------------------------------- abbreviations

ABBREVIATION_EVENTS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("abbreviation", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType())])
DESCRIPTION_VERSIONS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("offset", T.LongType()),
    T.StructField("v", T.StructType([T.StructField("gone", T.BooleanType()),
                                     T.StructField("description", T.StringType())]))])
ABBREVIATION_OUT = T.StructType(list(ABBREVIATION_EVENTS.fields[:2]) + [T.StructField("description", T.StringType())]
                                + list(ABBREVIATION_EVENTS.fields[2:]))


def start_abbreviation_asof_description(spark: SparkSession, abbreviation_dir: str, alphabet_dir: str,
                                        out_dir: str, checkpoint_dir: str, **kw) -> StreamingQuery:
    """Each abbreviation with its code's description as of its time, continuously."""
    def events_of(raw: DataFrame) -> DataFrame:
        return (raw.where(F.col("key").isNotNull() & F.col("value").isNotNull())
                .select("key", F.col("value").alias("abbreviation"), "timestamp", "partition", "offset"))

    def versions_of(raw: DataFrame) -> DataFrame:
        return raw.where(F.col("key").isNotNull()).select(
            "key", "timestamp", "offset",
            F.struct(F.col("value").isNull().alias("gone"), F.col("value").alias("description")).alias("v"))

    def finish(m: DataFrame) -> DataFrame:
        return m.select("key", "abbreviation", F.col("v.description").alias("description"),
                        "timestamp", "partition", "offset", DELETED)

    return start_asof_stream(spark, abbreviation_dir, alphabet_dir, out_dir, checkpoint_dir, events_of, versions_of,
                             "key", "timestamp", finish, ABBREVIATION_EVENTS, DESCRIPTION_VERSIONS, ABBREVIATION_OUT,
                             "abbreviation_asof_description", **kw)


def read_abbreviation_asof(spark: SparkSession, out_dir: str) -> DataFrame:
    return KeyedTable(spark, f"{out_dir}/output", ABBREVIATION_OUT, ["partition", "offset"]).read()


# -------------------------------------------------------------------- orders

ORDER_EVENTS = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("order_id", T.LongType()), T.StructField("location_id", T.StringType()),
    T.StructField("order_type", T.StringType()), T.StructField("final_amount", T.DecimalType(18, 2)),
    T.StructField("event_time", T.TimestampType())])
STORE_VERSIONS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("offset", T.LongType()),
    T.StructField("v", T.StructType([T.StructField("gone", T.BooleanType())]
                                    + [T.StructField(c, T.StringType()) for c in S.STORE_COLUMNS]))])
ORDER_ASOF_OUT = T.StructType(list(ORDER_EVENTS.fields) + [T.StructField(c, T.StringType()) for c in S.STORE_COLUMNS])


def start_order_asof_store(spark: SparkSession, order_dir: str, store_dir: str, out_dir: str,
                           checkpoint_dir: str, **kw) -> StreamingQuery:
    """Each located valid order with the store version current at its event time, continuously."""
    def events_of(raw: DataFrame) -> DataFrame:
        decoded = O.decode_orders(raw.where(F.col("value").isNotNull()))
        return (decoded.where(F.col("reason").isNull() & F.col("location_id").isNotNull())
                .select(*ORDER_EVENTS.fieldNames()))

    def versions_of(raw: DataFrame) -> DataFrame:
        v = S.store_versions(raw)
        return v.select("key", "timestamp", "offset",
                        F.struct(F.col("is_delete").alias("gone"), *[F.col(c) for c in S.STORE_COLUMNS]).alias("v"))

    def finish(m: DataFrame) -> DataFrame:
        return m.select(*ORDER_EVENTS.fieldNames(), *[F.col(f"v.{c}").alias(c) for c in S.STORE_COLUMNS], DELETED)

    return start_asof_stream(spark, order_dir, store_dir, out_dir, checkpoint_dir, events_of, versions_of,
                             "location_id", "event_time", finish, ORDER_EVENTS, STORE_VERSIONS, ORDER_ASOF_OUT,
                             "order_asof_store", **kw)


def read_order_asof(spark: SparkSession, out_dir: str) -> DataFrame:
    return KeyedTable(spark, f"{out_dir}/output", ORDER_ASOF_OUT, ["partition", "offset"]).read()

