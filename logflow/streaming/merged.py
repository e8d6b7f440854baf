"""Writing logs: records get offsets without gaps, however many tasks write them.

The rows of a batch are dealt by ranges of their order and written to a staging folder once.  A
count of each part then tells where the next one starts, and every part numbers its own
rows.  The batch is written to a folder of its own; repeated, it replaces that folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.scan import CHUNK
from ..operators.windows import by_log_chunk, with_stream_time
from ..sources.logs import LOG_SCHEMA, read_batched_log_stream
from .runner import start
from .tables import persisted, read_append_table, write_batch

ENDS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("next_offset", T.LongType())])
SOURCE = [T.StructField("batch", T.LongType()), T.StructField("source_partition", T.IntegerType()), T.StructField("source_offset", T.LongType())]
MERGED = T.StructType([*LOG_SCHEMA.fields, *SOURCE])


def append_records(rows: DataFrame, log_dir: str, batch_id: int, order: Sequence[str]) -> None:
    """Append ``rows``, which name their ``partition``, to the log at ``log_dir`` in ``order``, which has no ties.

    Offsets go on from those of earlier batches, in each partition by exactly one.
    """
    spark, columns = rows.sparkSession, rows.columns
    by = ["partition", *order]
    write_batch(rows.repartitionByRange(*by).withColumn("_part", F.spark_partition_id()), f"{log_dir}/staging", batch_id)
    staged = spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("_part", T.IntegerType())])).parquet(f"{log_dir}/staging/batch_id={batch_id}")
    ends = read_append_table(spark, f"{log_dir}/ends", ENDS, batch_id).groupBy("partition").agg(F.max("next_offset").alias("_from"))
    counts = staged.groupBy("partition", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("partition").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote, and one for each partition of the log.
    starts = counts.join(ends, "partition", "left").withColumn("_from", F.coalesce("_from", F.lit(0)) + F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    starts = persisted(starts)
    place = F.row_number().over(Window.partitionBy("partition", "_part").orderBy(*order))
    numbered = staged.join(F.broadcast(starts), ["partition", "_part"]).withColumn("offset", F.col("_from") + place - 1)
    write_batch(numbered.select("offset", *columns), f"{log_dir}/records", batch_id)
    write_batch(starts.groupBy("partition").agg(F.max(F.col("_from") + F.col("_rows")).alias("next_offset")), f"{log_dir}/ends", batch_id)
    starts.unpersist()


def _new_records(batch: DataFrame, log_dir: str, batch_id: int) -> DataFrame:
    """The records of a batch that earlier batches didn't bring, once each.

    The log itself tells what it holds.  Only the ranges of offsets that the batch spans are read.
    """
    spans = batch.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()  # one row for each partition of the source
    near = reduce(or_, [(F.col("source_partition") == s.partition) & F.col("source_offset").between(s.first, s.last) for s in spans], F.lit(False))
    held = read_append_table(batch.sparkSession, f"{log_dir}/records", MERGED, batch_id).where(near)
    return batch.dropDuplicates(["partition", "offset"]).join(
        held.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset")), ["partition", "offset"], "left_anti")


def start_merged_log(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge all partitions of a log into partition 0 of a new one.

    A batch follows the earlier ones.  In it, records stand by the largest time in their partition up
    to them, so that each partition keeps its own order.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        timed = with_stream_time(by_log_chunk(_new_records(batch, log_dir, batch_id)), ["partition"], "timestamp", out_col="turn").drop(CHUNK)
        rows = timed.select("key", "value", "timestamp", "batch", "turn", F.lit(0).alias("partition"), F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
        append_records(rows, log_dir, batch_id, ["turn", "source_partition", "source_offset"])

    return start(read_batched_log_stream(spark, source_dir, max_files_per_trigger), on_batch, checkpoint_dir, "merged_log", available_now=available_now)


def read_merged_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return read_append_table(spark, f"{log_dir}/records", MERGED).select("partition", "offset", "key", "value", "timestamp", *[f.name for f in SOURCE])
