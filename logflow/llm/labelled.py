"""Bounded samples of labelled documents, for models that are fitted in one process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.storage import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, folds: int = 0, held_out: int = 0) -> DataFrame:
    """At most ``rows`` different texts with their label (0 or 1), chosen by a hash of the text.

    Rows of the fold ``crc32(doc_id as text) mod folds = held_out`` are left out.  Copies
    count once, with the larger label.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    if folds:
        known = known.where(F.crc32(F.col("_id").cast("string")) % folds != held_out)
    named = docs.select("doc_id", "text").where("text is not null").withColumn("place", F.xxhash64("text", F.lit("sample")))
    chosen = (named.select("doc_id", "place").join(known, F.col("doc_id") == F.col("_id")).groupBy("place").agg(F.max("label").alias("label"), F.min("doc_id").alias("_id"))
              .orderBy("place").limit(rows))
    chosen = stored(chosen.select("_id", "label"), "sample-ids")
    return stored(named.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).dropDuplicates(["doc_id"]).select("text", "label"), "sample")
