"""Jobs on a running log that start where they are told to: at its beginning, its end, a time or given offsets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources.logs import LOG_SCHEMA, read_log_stream
from .runner import start
from .tables import completed_folders, read_append_table, write_batch

EARLIEST, LATEST = "earliest", "latest"
FIRST_OFFSETS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("first_offset", T.LongType())])


def first_offsets(arrived: DataFrame, position: str | dt.datetime | dict[int, int]) -> DataFrame:
    """``partition, first_offset`` for a start at ``position``, by the records that have ``arrived``.

    A time starts a partition at its lowest offset with that time or a later one, and at its end if it has
    none.  Partitions without a row are read whole.
    """
    if position == EARLIEST:
        return arrived.sparkSession.createDataFrame([], FIRST_OFFSETS)
    if isinstance(position, dict):
        return arrived.sparkSession.createDataFrame(list(position.items()), FIRST_OFFSETS)
    end = F.max("offset") + 1
    if position != LATEST:
        end = F.coalesce(F.min(F.when(F.col("timestamp") >= F.lit(position), F.col("offset"))), end)
    return arrived.groupBy("partition").agg(end.alias("first_offset"))


def start_from_position(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, position: str | dt.datetime | dict[int, int] = LATEST,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Copy a log from a start position on into ``out_dir/records``, each record once.

    The position is turned into offsets when the job starts for the first time, and these are kept
    beside its output.  A job that is started again goes on where it stopped, whatever position it is given.
    """
    if not completed_folders(spark, f"{out_dir}/first_offsets", "batch_id="):
        arrived = spark.read.schema(LOG_SCHEMA).parquet(source_dir)
        write_batch(first_offsets(arrived, position), f"{out_dir}/first_offsets", 0)
    first = read_append_table(spark, f"{out_dir}/first_offsets", FIRST_OFFSETS).drop("batch_id")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        wanted = batch.join(F.broadcast(first), "partition", "left")  # a row for each partition of the log
        write_batch(wanted.where("first_offset is null or offset >= first_offset").drop("first_offset"), f"{out_dir}/records", batch_id)

    stream = read_log_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(["partition", "offset"])
    return start(stream, on_batch, checkpoint_dir, "from_position", available_now=available_now)


def read_from_position(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_append_table(spark, f"{out_dir}/records", LOG_SCHEMA).select("partition", "offset", "key", "value", "timestamp")
