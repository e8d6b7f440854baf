"""Intermediate tables in the shared folder, and selection of rows by id."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.session import checkpoint_root

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def in_small_batches(texts: DataFrame, rows: int = 1000) -> DataFrame:
    """``texts``, in a session that hands Python workers at most ``rows`` rows at a time.

    A worker and its executor each hold a whole batch, and texts can be long.  The setting stays
    in the session; a smaller one is left as it is.
    """
    conf = texts.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS)) <= rows:
        conf.set(BATCH_ROWS, str(rows))
    return texts


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside leave no shuffle files behind; otherwise these stay until the driver collects garbage."""
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the folder that ``spark.checkpoint.dir`` names and read it back.

    This cuts the lineage and keeps every intermediate result readable when an
    executor is lost.  The folder is the cluster's scratch space.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid4().hex}"
    with freed_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Rounds:
    """A table that is written anew in every round of a job; earlier versions that this object wrote are deleted."""

    def __init__(self, name: str):
        self.name, self.path = name, None

    def next(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may be computed from the last version, and read it back."""
        spark, old = df.sparkSession, self.path
        self.path = f"{checkpoint_root(spark).rstrip('/')}/{self.name}-{uuid4().hex}"
        with freed_shuffles(spark):
            df.write.parquet(self.path)
        if old:
            folder = spark._jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return spark.read.schema(df.schema).parquet(self.path)


def rows_with_ids(docs: DataFrame, ids: DataFrame, text_key: Column) -> DataFrame:
    """The rows of ``docs`` whose ``(doc_id, text_key)`` is in ``ids``, once for each.

    ``ids`` has the columns ``doc_id`` and ``text_key`` with one row for each row that
    qualifies, ``text_key`` here computes the latter from a row of ``docs``.  Rows
    that repeat both stay once; a null id matches a null id.
    """
    ids = stored(ids.groupBy("doc_id", "text_key").agg(F.count("*").alias("times")), "kept-ids")

    def pick(wanted: DataFrame) -> DataFrame:
        wanted = wanted.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key"))
        return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_kept_id"]) & (text_key == wanted["_kept_key"]), "left_semi")

    repeated = ids.where("times > 1")
    if repeated.isEmpty():
        return pick(ids)
    again = pick(repeated).withColumn("_text_key", text_key).dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
    return pick(ids.where("times = 1")).unionByName(again)
