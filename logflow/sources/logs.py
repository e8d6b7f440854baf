"""Reading keyed logs.

Every log has the same envelope: the record key and raw value as text, the
producer timestamp, the log partition and the offset within that partition.
``(partition, offset)`` names a record; a non-null key always lives in one
partition, so offset order is arrival order per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The envelope of every log table, read with this schema and never inferred.
LOG_SCHEMA = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
])

#: A log that also numbers the micro-batch that delivered each record.
BATCHED_LOG_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("batch", T.LongType())])

#: Names of the logs the jobs read.
ORDER_LOG = "order_log"
STORE_LOG = "store_log"
GREETING_LOG = "greeting_log"
WORD_LOG = "word_log"
ABBREVIATION_LOG = "abbreviation_log"
ALPHABET_LOG = "alphabet_log"


def log_path(data_dir: str, name: str) -> str:
    """Path of log ``name`` in a folder holding one Parquet file per log."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read log ``name`` as a batch DataFrame with the explicit envelope schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(log_path(data_dir, name))


def read_log_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                    schema: T.StructType = LOG_SCHEMA) -> DataFrame:
    """Read a folder of log files as a stream, one or more files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def read_batched_log_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a log that numbers its batches as a stream."""
    return read_log_stream(spark, source_dir, max_files_per_trigger, BATCHED_LOG_SCHEMA)


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record: rows equal in ``(partition, offset)`` are copies.

    Runs as a hash aggregate with a map-side partial step, so copies inside one
    input split never cross the network.
    """
    return log.dropDuplicates(["partition", "offset"])


def keyed(log: DataFrame) -> DataFrame:
    """Records with a key."""
    return log.where(F.col("key").isNotNull())


def keyed_values(log: DataFrame) -> DataFrame:
    """Records with both a key and a value (the input of stream operators)."""
    return log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
