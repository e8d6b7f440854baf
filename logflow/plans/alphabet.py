"""Joins of the abbreviations log with the descriptions log.

Both logs share their keys (codes) and partitioning.  Read as tables, each key
holds its highest-offset value and a null value deletes it.  Read as streams,
records with a null value are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import ASOF_BUCKET_SECONDS, asof_join, interval_join
from ..operators.scan import CHUNK, running_aggregate, time_chunk
from ..operators.tables import table_snapshot
from ..operators.windows import by_log_chunk, with_stream_time
from ..sources.logs import ABBREVIATION_LOG, ALPHABET_LOG, distinct_records, keyed, keyed_values, read_log

#: Largest time difference of an interval-join pair, both ends included.
JOIN_WINDOW_MS = 5000


def _table(log: DataFrame) -> DataFrame:
    return table_snapshot(keyed(log)).select("key", "value")


def alphabet_word_table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current abbreviation joined with current description per code."""
    abbrev = _table(read_log(spark, data_dir, ABBREVIATION_LOG)).withColumnRenamed("value", "abbreviation")
    desc = _table(read_log(spark, data_dir, ALPHABET_LOG)).withColumnRenamed("value", "description")
    return abbrev.join(desc, "key", "inner").select("key", "abbreviation", "description")


def _abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    log = distinct_records(read_log(spark, data_dir, ABBREVIATION_LOG))
    return (log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select("key", F.col("value").alias("abbreviation"), "timestamp", "partition", "offset"))


def abbreviation_asof_description(spark: SparkSession, data_dir: str,
                                  bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Each abbreviation with its code's description as of the abbreviation's time."""
    abbrev = _abbreviations(spark, data_dir)
    desc = (keyed(read_log(spark, data_dir, ALPHABET_LOG))
            .select("key", "timestamp", "offset", F.struct(F.col("value").alias("description")).alias("d")))
    joined = asof_join(abbrev, desc, [("key", "key")], "timestamp", "timestamp", "offset", "d", bucket_seconds)
    return (joined.where(F.col("d.description").isNotNull())
            .select("key", "abbreviation", F.col("d.description").alias("description"),
                    "timestamp", "partition", "offset"))


def abbreviation_global_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each abbreviation joined with the final description table, copied to every
    executor if adaptive execution finds it small enough."""
    desc = _table(read_log(spark, data_dir, ALPHABET_LOG)).withColumnRenamed("value", "description")
    return (_abbreviations(spark, data_dir).join(desc, "key", "inner")
            .select("key", "abbreviation", "description", "timestamp", "partition", "offset"))


def interval_pairs(abbreviations: DataFrame, descriptions: DataFrame, bound_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Pairs of distinct keyed records with values, of one code and within ``bound_ms`` of each other."""
    abbrev = abbreviations.select(
        "key", F.col("value").alias("abbreviation"), F.col("timestamp").alias("abbreviation_ts"),
        F.col("partition").alias("abbreviation_partition"), F.col("offset").alias("abbreviation_offset"))
    desc = descriptions.select(
        F.col("key").alias("_dkey"), F.col("value").alias("description"), F.col("timestamp").alias("description_ts"),
        F.col("partition").alias("description_partition"), F.col("offset").alias("description_offset"))
    pairs = interval_join(abbrev, desc, [("key", "_dkey")], "abbreviation_ts", "description_ts", bound_ms)
    return pairs.select("key", "abbreviation", "description", "abbreviation_ts", "description_ts",
                        "abbreviation_partition", "abbreviation_offset",
                        "description_partition", "description_offset")


def abbreviation_interval_join(spark: SparkSession, data_dir: str,
                               bound_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Abbreviation and description records of a code within ``bound_ms`` of each other."""
    logs = (keyed_values(read_log(spark, data_dir, name)).distinct() for name in (ABBREVIATION_LOG, ALPHABET_LOG))
    return interval_pairs(*logs, bound_ms)


def _turns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Distinct keyed records with their turn: the largest time in their partition up to them."""
    timed = with_stream_time(by_log_chunk(read_log(spark, data_dir, name).distinct()), ["partition"], "timestamp", out_col="turn")
    return keyed(timed.drop(CHUNK)).withColumn("source_log", F.lit(name))


def alphabet_word_join_changelog(spark: SparkSession, data_dir: str, chunk_seconds: int = 3600) -> DataFrame:
    """Every change of the joined table of abbreviations and descriptions, in the order in which
    a consumer of both logs would see it.

    A record changes the joined row of its key if the key has both values before or after it;
    a row without values says that the key left the table.  What a key held before a
    record is a running maximum over its records, cut into chunks by time, so a busy key
    is spread over many tasks.
    """
    records = _turns(spark, data_dir, ABBREVIATION_LOG).unionByName(_turns(spark, data_dir, ALPHABET_LOG))
    own, order = {"abbreviation": ABBREVIATION_LOG, "description": ALPHABET_LOG}, ["turn", "side", "offset"]
    records = records.withColumn("side", (F.col("source_log") == ABBREVIATION_LOG).cast("int"))
    for column, log in own.items():
        state = F.when(F.col("source_log") == log, F.struct("turn", "offset", "value"))
        records = running_aggregate(records.withColumn("_state", state), ["key"], order, "_state", f"_{column}",
                                    time_chunk("turn", chunk_seconds), current=False).drop(CHUNK, "_state")
    before = {c: F.col(f"_{c}.value") for c in own}
    after = {c: F.when(F.col("source_log") == log, F.col("value")).otherwise(before[c]) for c, log in own.items()}
    joined = lambda values: values["abbreviation"].isNotNull() & values["description"].isNotNull()
    return (records.where(joined(before) | joined(after))
            .select("key", "source_log", "partition", "offset", "timestamp", *[F.when(joined(after), v).alias(c) for c, v in after.items()]))
