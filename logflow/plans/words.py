"""Jobs over the words log, read both as a stream of facts and as a table.

As a table, a key's current value is its highest-offset record and a null
value deletes the key.  As a stream, records with a null key or value are
ignored, and copies (same partition and offset) count once.  Window jobs use
the record timestamp as event time and per-partition stream time for lateness
and closing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import upper_full, utf16_length
from ..functions.timefmt import DISPLAY_ZONE, instant_to_local
from ..operators.scan import CHUNK, offset_chunk
from ..operators.tables import latest_per_key
from ..operators.windows import (since_epoch, by_log_chunk, counted_in, drop_copies, hopping, sliding_counts,
                                 tumbling, with_stream_time, FINAL_STREAM_TIME)
from ..sources.logs import WORD_LOG, distinct_records, keyed_values, read_log

#: Table values this short (UTF-16 units) delete the key.
MIN_WORD_LENGTH = 2
#: Separator of the ordered concatenation.
CONCAT_SEPARATOR = "-"
TUMBLING_SIZE = "5 seconds"
HOPPING_SIZE = "5 seconds"
HOPPING_SLIDE = "3 seconds"
SLIDING_SIZE_MS = 5000
#: Relative standard deviation of the distinct-word estimate.
DISTINCT_RSD = 0.02


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, WORD_LOG)


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stream records with key and value."""
    return distinct_records(keyed_values(_log(spark, data_dir)))


def table_value(value_col: str = "value"):
    """Value the filtered, upper-cased table holds after a record: null for a
    tombstone or a value of two or fewer UTF-16 units."""
    v = F.col(value_col)
    return F.when(v.isNotNull() & (utf16_length(v) > F.lit(MIN_WORD_LENGTH)), upper_full(v))


def latest_words(log: DataFrame) -> DataFrame:
    """Highest-offset record per key (copies tie and agree)."""
    keyed = log.where(F.col("key").isNotNull())
    return latest_per_key(keyed, ["key"], ["offset"], ["value", "timestamp", "partition", "offset"])


def word_table_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value per key as stored; keys whose latest value is null are absent."""
    return (latest_words(_log(spark, data_dir)).where(F.col("value").isNotNull())
            .select("key", "value", "timestamp", "partition", "offset"))


def words_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current filtered, upper-cased word per key.

    Row counts of the table's updates (values and deletes) are recorded as the
    ``words_table_updates`` metrics of the job.
    """
    log = distinct_records(_log(spark, data_dir).where(F.col("key").isNotNull())).observe(
        "words_table_updates",
        F.count(F.lit(1)).alias("updates"),
        F.count(table_value()).alias("values"),
        F.count(F.when(table_value().isNull(), 1)).alias("deletes"))
    latest = latest_words(log).withColumn("table_value", table_value())
    return latest.where(F.col("table_value").isNotNull()).select("key", F.col("table_value").alias("value"))


def words_table_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the filtered, upper-cased table, one per keyed record."""
    log = distinct_records(_log(spark, data_dir).where(F.col("key").isNotNull()))
    return log.select("key", "partition", "offset", "timestamp", table_value().alias("value"))


def word_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word records per key."""
    records = keyed_values(_log(spark, data_dir)).select("key", "partition", "offset").distinct()
    return records.groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def concat_in_order(words: DataFrame, chunk_size: int = 1 << 16) -> DataFrame:
    """Fold each key's values in offset order: the first is kept as is, each next
    value ``b`` turns ``a`` into ``upper(a + "-" + b)``.

    Upper-casing maps each character on its own, so the fold equals the
    upper-cased dash-join of all values when there are two or more, and the
    lone value otherwise.  Values are joined per ``(key, offset chunk)`` first,
    then the chunk strings per key, so no task sorts all records of a hot key.
    """
    chunked = words.withColumn("_chunk", offset_chunk("offset", chunk_size))
    parts = (chunked.groupBy("key", "_chunk")
             .agg(F.sort_array(F.collect_list(F.struct("offset", "value"))).alias("_vals"),
                  F.count(F.lit(1)).alias("_n"))
             .select("key", "_chunk", "_n",
                     F.col("_vals")[0]["value"].alias("_first"),
                     upper_full(F.array_join(F.col("_vals.value"), CONCAT_SEPARATOR)).alias("_part")))
    folded = (parts.groupBy("key")
              .agg(F.sort_array(F.collect_list(F.struct("_chunk", "_part", "_first"))).alias("_parts"),
                   F.sum("_n").alias("_n")))
    return folded.select(
        "key",
        F.when(F.col("_n") == 1, F.col("_parts")[0]["_first"])
        .otherwise(F.array_join(F.col("_parts._part"), CONCAT_SEPARATOR)).alias("value"))


def word_concat_by_key(spark: SparkSession, data_dir: str, chunk_size: int = 1 << 16) -> DataFrame:
    """Each key's words in arrival order, dash-joined, upper-cased once two are joined."""
    return concat_in_order(_words(spark, data_dir), chunk_size)


def word_sets(words: DataFrame) -> DataFrame:
    """Distinct values per key (code-point order) and the count of all records.

    Counting per ``(key, value)`` first keeps a hot key's work spread over its
    distinct words, with map-side partial counts.
    """
    per_word = words.groupBy("key", "value").agg(F.count(F.lit(1)).alias("_n"))
    return (per_word.groupBy("key")
            .agg(F.sort_array(F.collect_list("value")).alias("words"),
                 F.sum("_n").cast("long").alias("running_count")))


def word_set_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the set of distinct words and the number of word records."""
    return word_sets(_words(spark, data_dir))


def word_distinct_count_approx(spark: SparkSession, data_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per key, in bounded memory.

    Copies carry the same word, so they need not be removed first.
    """
    words = keyed_values(_log(spark, data_dir))
    return words.groupBy("key").agg(F.approx_count_distinct("value", rsd).cast("long").alias("distinct_words"))


def words_with_stream_time(spark: SparkSession, data_dir: str, chunk_size: int = 1 << 17, *columns: str) -> DataFrame:
    """Distinct word records with their partition's stream time and final stream time;
    ``columns`` are kept besides key, time and position."""
    words = keyed_values(_log(spark, data_dir)).select("key", "timestamp", "partition", "offset", *columns)
    laid = by_log_chunk(words, chunk_size)
    return with_stream_time(drop_copies(laid), ["partition"], "timestamp", final_col=FINAL_STREAM_TIME).drop(CHUNK)


def _window_counts(records: DataFrame, window) -> DataFrame:
    w = records.withColumn("window", window)
    kept = w.where(counted_in(F.col("window.end"), F.col("stream_time"))
                   & (F.col("window.end") <= F.col("final_stream_time")))
    return (kept.groupBy("key", "window").agg(F.count(F.lit(1)).alias("count"))
            .select("key", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "count"))


def word_tumbling_counts(spark: SparkSession, data_dir: str, chunk_size: int = 1 << 17) -> DataFrame:
    """Closed 5-second tumbling counts per key, late records dropped."""
    return _window_counts(words_with_stream_time(spark, data_dir, chunk_size),
                          tumbling("timestamp", TUMBLING_SIZE))


def late_word_records(spark: SparkSession, data_dir: str, chunk_size: int = 1 << 17) -> DataFrame:
    """Word records that 5-second tumbling windows drop as late."""
    w = words_with_stream_time(spark, data_dir, chunk_size, "value").withColumn(
        "window", tumbling("timestamp", TUMBLING_SIZE))
    return (w.where(~counted_in(F.col("window.end"), F.col("stream_time")))
            .select("partition", "offset", "key", "value", "timestamp",
                    F.col("window.end").alias("window_end"), "stream_time"))


def word_hopping_counts(spark: SparkSession, data_dir: str, chunk_size: int = 1 << 17,
                        zone: str = DISPLAY_ZONE) -> DataFrame:
    """Closed 5-second windows every 3 seconds per key, with bounds also in local time."""
    counts = _window_counts(words_with_stream_time(spark, data_dir, chunk_size),
                            hopping("timestamp", HOPPING_SIZE, HOPPING_SLIDE))
    counts = counts.where(since_epoch(F.col("window_start")))
    return (counts.withColumn("window_start_local", instant_to_local(F.col("window_start"), zone))
            .withColumn("window_end_local", instant_to_local(F.col("window_end"), zone)))


def word_sliding_counts(spark: SparkSession, data_dir: str, chunk_size: int = 1 << 17,
                        chunk_ms: int = 3_600_000) -> DataFrame:
    """Closed 5-second sliding windows per key, both ends included."""
    records = words_with_stream_time(spark, data_dir, chunk_size)
    return sliding_counts(records, "key", "timestamp", SLIDING_SIZE_MS, chunk_ms=chunk_ms)


def hourly_word_summaries(records: DataFrame, bits: int = 12) -> DataFrame:
    """``key, hour, words``: a sketch of the different words of each key and hour since the epoch.

    Sketches of any hours can be merged.  Words enter as hashes, since sketches pass over empty text.
    """
    hour = F.floor(F.unix_micros("timestamp") / 3_600_000_000).alias("hour")
    return records.groupBy("key", hour).agg(F.hll_sketch_agg(F.xxhash64("value"), F.lit(bits)).alias("words"))


def distinct_words_between(summaries: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """About how many different words each key had in a range of hours, from the summaries alone."""
    wanted = summaries.where(F.col("hour").between(first_hour, last_hour))
    return wanted.groupBy("key").agg(F.hll_sketch_estimate(F.hll_union_agg("words")).alias("distinct_words"))


def word_distinct_trailing_week(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """About how many different words each key had in the days that end with each day.

    Hours are merged into days first, and a day's sketch then counts for itself and the days after it.
    """
    summaries = hourly_word_summaries(keyed_values(read_log(spark, data_dir, WORD_LOG)))
    daily = summaries.groupBy("key", F.floor(F.col("hour") / 24).alias("day")).agg(F.hll_union_agg("words").alias("words"))
    last = daily.agg(F.max("day").alias("last"))  # one row
    spread = daily.select("key", "words", F.explode(F.sequence("day", F.col("day") + days - 1)).alias("day"))
    weeks = spread.join(F.broadcast(last), F.col("day") <= F.col("last")).groupBy("day", "key").agg(F.hll_union_agg("words").alias("words"))
    return weeks.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day"), "key",
                        F.hll_sketch_estimate("words").alias("distinct_words"))
