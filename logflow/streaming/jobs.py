"""Incremental versions of the log jobs on Structured Streaming.

Each ``start_*`` function reads one or two folders of log files as streams and
returns the running :class:`~pyspark.sql.streaming.StreamingQuery`; each
``read_*`` function reads the job's output table.  Results are written batch
by batch through :mod:`logflow.streaming.tables`, so a job that is stopped
and restarted from its checkpoint neither loses nor repeats output.

Copies of a record (same partition and offset) are dropped by Spark's
streaming deduplication, whose state is checkpointed with the query.  Keyed
results are streaming aggregations in update mode; their state lives in the
state store (RocksDB), and each batch upserts the keys it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import upper_full
from ..operators.scan import time_chunk
from ..plans import greetings as G
from ..plans import orders as O
from ..plans import stores as S
from ..plans import words as W
from ..plans.alphabet import JOIN_WINDOW_MS, interval_pairs
from ..sources.logs import LOG_SCHEMA, keyed, keyed_values, read_log_stream
from .runner import start
from .tables import (read_append_table, read_upsert_table, upsert_rows, write_batch)


def _dedup(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["partition", "offset"])


def _budget_path(out_dir: str) -> str:
    return f"{out_dir}/error_count"


def _previous_count(spark: SparkSession, out_dir: str, batch_id: int) -> int:
    counts = read_append_table(spark, _budget_path(out_dir), T.StructType([T.StructField("total", T.LongType())]))
    row = counts.where(F.col("batch_id") < batch_id).agg(F.max("total")).first()
    return int(row[0] or 0)


# --------------------------------------------------------------------- greetings

GREETING_OUT = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("time_stamp", T.TimestampNTZType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("value", T.StringType())])
GREETING_REJECTS = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("stage", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType())])


def start_greetings_uppercase(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None, error_budget: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Clean and upper-case greetings continuously.

    Kept records go to ``out_dir/output`` as keyed JSON, rejects with their
    stage to ``out_dir/rejects``.  With ``error_budget``, the running count of
    undecodable records is kept per batch in ``out_dir/error_count``; the job
    sets the batch's rejects aside and then fails once the count exceeds the
    budget.  A restarted job resumes from the last committed count.
    """
    stream = _dedup(read_log_stream(spark, source_dir, max_files_per_trigger))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = G.decode_greetings(batch.where(F.col("value").isNotNull())).persist()
        try:
            rejects = G.rejected_greetings(decoded)
            write_batch(rejects, f"{out_dir}/rejects", batch_id)
            if error_budget is not None:
                total = _previous_count(spark, out_dir, batch_id) + rejects.where(F.col("stage") == "decode").count()
                write_batch(spark.createDataFrame([(total,)], "total long"), _budget_path(out_dir), batch_id)
                if total > error_budget:
                    raise RuntimeError(f"greeting error budget exceeded: {total} undecodable records, "
                                       f"budget {error_budget}")
            kept = G.kept_greetings(decoded)
            out = kept.withColumn("value", G.encode_greeting(F.col("message"), F.col("time_stamp")))
            write_batch(out, f"{out_dir}/output", batch_id)
        finally:
            decoded.unpersist()

    return start(stream, on_batch, checkpoint_dir, "greetings_uppercase", available_now=available_now)


def read_greetings_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_append_table(spark, f"{out_dir}/output", GREETING_OUT).select(*G.OUTPUT_COLUMNS)


def read_greeting_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_append_table(spark, f"{out_dir}/rejects", GREETING_REJECTS).drop("batch_id")


# ------------------------------------------------------------------------ orders

def _order_schema(spark: SparkSession) -> T.StructType:
    return O.decode_orders(spark.createDataFrame([], LOG_SCHEMA)).select(*O.DECODED_COLUMNS).schema


ORDER_REJECTS = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("reason", T.StringType())])


def start_order_log_to_table(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Ingest orders into ``out_dir/orders`` and rejects into ``out_dir/rejects``."""
    stream = _dedup(read_log_stream(spark, source_dir, max_files_per_trigger))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = O.decode_orders(batch.where(F.col("value").isNotNull())).persist()
        try:
            write_batch(decoded.where(F.col("reason").isNull()).select(*O.DECODED_COLUMNS),
                        f"{out_dir}/orders", batch_id)
            write_batch(decoded.where(F.col("reason").isNotNull())
                        .select("partition", "offset", "key", "value", "timestamp", "reason"),
                        f"{out_dir}/rejects", batch_id)
        finally:
            decoded.unpersist()

    return start(stream, on_batch, checkpoint_dir, "order_log_to_table", available_now=available_now)


def read_orders_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_append_table(spark, f"{out_dir}/orders", _order_schema(spark)).drop("batch_id")


def read_order_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_append_table(spark, f"{out_dir}/rejects", ORDER_REJECTS).drop("batch_id")


FEED_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("source_partition", T.IntegerType()), T.StructField("source_offset", T.LongType())])


def start_order_revenue_feeds(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Route orders into ``out_dir/general_orders`` and ``out_dir/restaurant_orders``
    from one read of the source; rejects go to ``out_dir/rejects``."""
    stream = _dedup(read_log_stream(spark, source_dir, max_files_per_trigger))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = O.decode_orders(batch.where(F.col("value").isNotNull())).persist()
        try:
            feeds = O.revenue_feed_rows(decoded.where(F.col("reason").isNull())).persist()
            for branch in O.BRANCHES.values():
                rows = feeds.where(F.col("branch") == branch).drop("branch")
                write_batch(rows.sortWithinPartitions("key", "source_partition", "source_offset"),
                            f"{out_dir}/{branch}", batch_id)
            feeds.unpersist()
            write_batch(decoded.where(F.col("reason").isNotNull())
                        .select("partition", "offset", "key", "value", "timestamp", "reason"),
                        f"{out_dir}/rejects", batch_id)
        finally:
            decoded.unpersist()

    return start(stream, on_batch, checkpoint_dir, "order_revenue_feeds", available_now=available_now)


def read_revenue_feeds(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = [read_append_table(spark, f"{out_dir}/{b}", FEED_SCHEMA).drop("batch_id")
             .select(F.lit(b).alias("branch"), "*") for b in O.BRANCHES.values()]
    return parts[0].unionByName(parts[1])


REVENUE_SCHEMA = T.StructType([
    T.StructField("order_type", T.StringType()), T.StructField("location_id", T.StringType()),
    T.StructField("order_count", T.LongType()), T.StructField("revenue", T.DecimalType(28, 2))])


def start_store_revenue_materialized(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                                     max_files_per_trigger: int | None = None,
                                     available_now: bool = True) -> StreamingQuery:
    """Keep per-store revenue totals as an upsert table at ``out_dir``."""
    stream = _dedup(read_log_stream(spark, source_dir, max_files_per_trigger))
    orders = (O.decode_orders(stream.where(F.col("value").isNotNull()))
              .where(F.col("reason").isNull() & F.col("location_id").isNotNull()))
    totals = (orders.groupBy("order_type", "location_id")
              .agg(F.count(F.lit(1)).alias("order_count"),
                   F.sum("final_amount").cast(O.REVENUE).alias("revenue")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(upsert_rows(batch, F.lit(False)), out_dir, batch_id)

    return start(totals, on_batch, checkpoint_dir, "store_revenue_materialized", output_mode="update",
                 available_now=available_now)


def read_store_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upsert_table(spark, out_dir, REVENUE_SCHEMA, ["order_type", "location_id"])


# ------------------------------------------------------------------------ stores

STORE_TABLE = T.StructType(
    [T.StructField("location_id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in S.STORE_COLUMNS]
    + [T.StructField("updated_at", T.TimestampType())])


def start_store_table_upsert(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Merge the stores changelog into an upsert table keyed by ``location_id``.

    The highest offset per key wins within and across batches; invalid
    payloads change nothing.
    """
    versions = S.store_versions(read_log_stream(spark, source_dir, max_files_per_trigger))
    latest = versions.groupBy("key").agg(
        F.max(F.struct("offset", "timestamp", "is_delete", *S.STORE_COLUMNS)).alias("v"))
    rows = latest.select(F.col("key").alias("location_id"), *[F.col(f"v.{c}").alias(c) for c in S.STORE_COLUMNS],
                         F.col("v.timestamp").alias("updated_at"), F.col("v.is_delete").alias("_is_delete"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(upsert_rows(batch, F.col("_is_delete")).drop("_is_delete"), out_dir, batch_id)

    return start(rows, on_batch, checkpoint_dir, "store_table_upsert", output_mode="update",
                 available_now=available_now)


def read_store_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upsert_table(spark, out_dir, STORE_TABLE, ["location_id"])


# ------------------------------------------------------------------------- words

WORD_TABLE = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
WORD_SET = T.StructType([T.StructField("key", T.StringType()),
                         T.StructField("words", T.ArrayType(T.StringType())),
                         T.StructField("running_count", T.LongType())])


def start_words_table(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Maintain the filtered, upper-cased words table (updates and deletes)."""
    stream = keyed(read_log_stream(spark, source_dir, max_files_per_trigger))
    latest = stream.groupBy("key").agg(F.max(F.struct("offset", "value")).alias("v"))
    rows = latest.select("key", W.table_value("v.value").alias("value"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(upsert_rows(batch, F.col("value").isNull()), out_dir, batch_id)

    return start(rows, on_batch, checkpoint_dir, "words_table", output_mode="update",
                 available_now=available_now)


def read_words_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upsert_table(spark, out_dir, WORD_TABLE, ["key"])


def start_word_set_by_key(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Maintain the distinct words and record count per key."""
    stream = _dedup(keyed_values(read_log_stream(spark, source_dir, max_files_per_trigger)))
    sets = stream.groupBy("key").agg(F.sort_array(F.collect_set("value")).alias("words"),
                                     F.count(F.lit(1)).alias("running_count"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(upsert_rows(batch, F.lit(False)), out_dir, batch_id)

    return start(sets, on_batch, checkpoint_dir, "word_set_by_key", output_mode="update",
                 available_now=available_now)


def read_word_sets(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upsert_table(spark, out_dir, WORD_SET, ["key"])


def start_word_concat_by_key(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Maintain each key's ordered, dash-joined words.

    The state per key is the set of ``(offset, value)`` seen -- the result is
    made of all of them anyway -- so records of a key may arrive in any batch
    and the fold still follows offsets; copies collapse in the set.
    """
    stream = keyed_values(read_log_stream(spark, source_dir, max_files_per_trigger))
    parts = stream.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("offset", "value"))).alias("p"))
    rows = parts.select("key", F.when(F.size("p") == 1, F.col("p")[0]["value"])
                        .otherwise(upper_full(F.array_join(F.col("p.value"), W.CONCAT_SEPARATOR))).alias("value"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(upsert_rows(batch, F.lit(False)), out_dir, batch_id)

    return start(rows, on_batch, checkpoint_dir, "word_concat_by_key", output_mode="update",
                 available_now=available_now)


def read_word_concat(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upsert_table(spark, out_dir, WORD_TABLE, ["key"])


# --------------------------------------------------------- abbreviations, alphabet

JOINED_TABLE = T.StructType([T.StructField("key", T.StringType()), T.StructField("abbreviation", T.StringType()),
                             T.StructField("description", T.StringType())])


def start_alphabet_word_table_join(spark: SparkSession, abbreviation_dir: str, alphabet_dir: str, out_dir: str,
                                   checkpoint_dir: str, max_files_per_trigger: int | None = None,
                                   available_now: bool = True) -> StreamingQuery:
    """Maintain the join of the current abbreviation and description per code.

    Both changelogs are tagged and unioned into one update-mode aggregate
    keeping the latest record of each side; a key is joined while both sides
    hold a value and deleted otherwise.
    """
    a = keyed(read_log_stream(spark, abbreviation_dir, max_files_per_trigger)).withColumn("side", F.lit("a"))
    d = keyed(read_log_stream(spark, alphabet_dir, max_files_per_trigger)).withColumn("side", F.lit("d"))
    both = a.unionByName(d)
    latest = both.groupBy("key").agg(
        F.max(F.when(F.col("side") == "a", F.struct("offset", "value"))).alias("a"),
        F.max(F.when(F.col("side") == "d", F.struct("offset", "value"))).alias("d"))
    rows = latest.select("key", F.col("a.value").alias("abbreviation"), F.col("d.value").alias("description"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        gone = F.col("abbreviation").isNull() | F.col("description").isNull()
        write_batch(upsert_rows(batch, gone), out_dir, batch_id)

    return start(rows, on_batch, checkpoint_dir, "alphabet_word_table_join", output_mode="update",
                 available_now=available_now)


def read_alphabet_join(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upsert_table(spark, out_dir, JOINED_TABLE, ["key"])


SEEN_RECORDS = T.StructType([*LOG_SCHEMA.fields, T.StructField("side", T.StringType()), T.StructField("day", T.LongType())])


def start_abbreviation_interval_join(spark: SparkSession, abbreviation_dir: str, alphabet_dir: str, out_dir: str,
                                     checkpoint_dir: str, bound_ms: int = JOIN_WINDOW_MS,
                                     max_files_per_trigger: int | None = None,
                                     available_now: bool = True) -> StreamingQuery:
    """Pairs of one code whose timestamps are at most ``bound_ms`` (up to a day) apart,
    however late a record arrives.

    Records are kept in ``out_dir/records`` by the day of their timestamp.  A batch
    reads only the days next to those of its own records, joins its records with all of
    them, and the earlier ones with its own.
    """
    a = keyed_values(read_log_stream(spark, abbreviation_dir, max_files_per_trigger)).withColumn("side", F.lit("a"))
    d = keyed_values(read_log_stream(spark, alphabet_dir, max_files_per_trigger)).withColumn("side", F.lit("d"))
    records = f"{out_dir}/records"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.distinct().withColumn("day", time_chunk("timestamp", 86_400))
        days = [r.day for r in arrived.select("day").distinct().collect()]  # as many as the batch spans
        near = F.col("day").isin(sorted({day + k for day in days for k in (-1, 0, 1)}))
        earlier = read_append_table(spark, records, SEEN_RECORDS, batch_id).where(near)
        fresh = arrived.join(earlier.select("side", "partition", "offset", "day"), ["side", "partition", "offset", "day"], "left_anti")
        write_batch(fresh, records, batch_id, ["day"])
        seen = read_append_table(spark, records, SEEN_RECORDS, batch_id + 1).where(near)
        new, old = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        left, right = seen.where(F.col("side") == "a"), seen.where(F.col("side") == "d")
        pairs = interval_pairs(left.where(new), right, bound_ms).unionByName(interval_pairs(left.where(old), right.where(new), bound_ms))
        write_batch(pairs, f"{out_dir}/pairs", batch_id)

    return start(a.unionByName(d), on_batch, checkpoint_dir, "abbreviation_interval_join", available_now=available_now)


INTERVAL_PAIRS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("abbreviation", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("abbreviation_ts", T.TimestampType()),
    T.StructField("description_ts", T.TimestampType()), T.StructField("abbreviation_partition", T.IntegerType()),
    T.StructField("abbreviation_offset", T.LongType()), T.StructField("description_partition", T.IntegerType()),
    T.StructField("description_offset", T.LongType())])


def read_interval_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_append_table(spark, f"{out_dir}/pairs", INTERVAL_PAIRS).drop("batch_id")
