"""Output tables written batch by batch, exactly once.

Every micro-batch writes its rows to its own folder ``batch_id=<n>`` with
overwrite mode.  A batch that is replayed after a failure rewrites the same
folder, so the table never holds a batch twice, and the checkpoint commits a
batch only after its folder is complete.

* An *append* table is the union of all batch folders.
* An *upsert* table holds, per key, the row of the latest batch that wrote the
  key; a row flagged ``_deleted`` removes the key.  Readers see the table as
  of the last completed batch while the job keeps running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"
DELETED = "_deleted"
SIZED_CACHE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def persisted(df: DataFrame) -> DataFrame:
    """Persist ``df`` in as many partitions as its size asks for.

    By default Spark keeps one for each shuffle partition of the session, and every
    later stage over the cached rows runs a task for each, however few rows there are.
    """
    conf = df.sparkSession.conf
    before = conf.get(SIZED_CACHE)
    conf.set(SIZED_CACHE, "true")
    try:
        return df.persist()
    finally:
        conf.set(SIZED_CACHE, before)


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write (or rewrite, on replay) one batch folder of a table."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{root.rstrip('/')}/{BATCH_COL}={int(batch_id)}")


def completed_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of folders whose write job committed (they hold ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(name[len(prefix):])
    return out


def _completed_batches(spark: SparkSession, root: str) -> list[str]:
    return sorted(f"{root.rstrip('/')}/{BATCH_COL}={name}" for name in completed_folders(spark, root, f"{BATCH_COL}="))


def _batch_of(folder: str) -> int:
    return int(folder.rstrip("/").rsplit("=", 1)[1])


def read_append_table(spark: SparkSession, root: str, schema: T.StructType, before_batch: int | None = None) -> DataFrame:
    """All rows of an append table, with their ``batch_id``.

    A batch that reads the table it writes to passes its own number as
    ``before_batch``: when it is replayed, its old folder is about to be replaced.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    folders = [f for f in _completed_batches(spark, root) if before_batch is None or _batch_of(f) < before_batch]
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*folders)


def read_upsert_table(spark: SparkSession, root: str, schema: T.StructType,
                      key_cols: Sequence[str], before_batch: int | None = None) -> DataFrame:
    """Current rows of an upsert table: latest batch per key, deletes applied.

    ``schema`` lists the table's columns; the batch folders also carry
    ``_deleted``.
    """
    with_flag = T.StructType(list(schema.fields) + [T.StructField(DELETED, T.BooleanType())])
    rows = read_append_table(spark, root, with_flag, before_batch)
    value_cols = [f.name for f in schema.fields if f.name not in key_cols]
    latest = rows.groupBy(*key_cols).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols + [DELETED]]), F.col(BATCH_COL)).alias("_row"))
    return (latest.where(~F.col(f"_row.{DELETED}"))
            .select(*key_cols, *[F.col(f"_row.{c}").alias(c) for c in value_cols]))


def upsert_rows(df: DataFrame, deleted) -> DataFrame:
    """Rows of an upsert batch with the ``_deleted`` flag set from a column."""
    return df.withColumn(DELETED, deleted)


def read_state(spark: SparkSession, root: str, schema: T.StructType, before_batch: int) -> DataFrame:
    """The state snapshot a batch starts from: the latest completed batch
    folder with a smaller id (empty when there is none)."""
    folders = [f for f in _completed_batches(spark, root) if _batch_of(f) < before_batch]
    if not folders:
        return spark.createDataFrame([], schema)
    latest = max(folders, key=_batch_of)
    return spark.read.schema(schema).parquet(latest)
