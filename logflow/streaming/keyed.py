"""Keyed tables that a stream updates batch by batch, small to read however long it runs.

A batch writes the rows it changed to a folder of its own, a *run*, dealt into buckets by
a hash of some key columns.  A reader that is given the keys it needs opens only their
buckets.  Every few batches the latest runs are merged into one, and these again into
larger ones, so a row is written again once for each level and a read opens a
bounded number of runs.

The name of a run, ``run=<first batch>-<last batch>``, tells what it holds, and a run counts
only when it is complete.  A merge that was killed is thus invisible, and a batch
that is repeated replaces its own run.  Merged runs stay until someone who knows that no
reader uses them removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import DELETED, completed_folders

BUCKET, WRITTEN = "bucket", "_written"


class KeyedTable:
    """A table with one row for each value of ``keys``.

    ``by`` names the columns that choose the bucket, the keys by default; a key never changes them.  The number of
    buckets belongs to the table's layout and can't change later.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
                 by: Sequence[str] | None = None, buckets: int = 16, merged: int = 8):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, list(keys)
        self.by, self.buckets, self.merged = list(by or keys), buckets, merged

    def _bucket(self, columns: Sequence[str]) -> Column:
        return F.pmod(F.hash(*columns), F.lit(self.buckets))

    def runs(self, before: int | None = None) -> list[tuple[int, int]]:
        """The runs that together hold all batches, or those ``before`` a batch."""
        found = [tuple(map(int, name.split("-"))) for name in completed_folders(self.spark, self.root, "run=")]
        live, at = [], -1
        for first, last in sorted((r for r in found if before is None or r[1] < before), key=lambda r: (r[0], -r[1])):
            if first > at:
                live.append((first, last))
                at = last
        return live

    def _rows(self, runs: list[tuple[int, int]], buckets: list[int] | None = None) -> DataFrame:
        full = T.StructType([*self.schema.fields, T.StructField(DELETED, T.BooleanType()), T.StructField(WRITTEN, T.LongType()), T.StructField(BUCKET, T.IntegerType())])
        if not runs:
            return self.spark.createDataFrame([], full)
        rows = self.spark.read.schema(full).option("basePath", self.root).parquet(*[f"{self.root}/run={a}-{b}" for a, b in runs]).select(*full.fieldNames())
        return rows if buckets is None else rows.where(F.col(BUCKET).isin(buckets))

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        row = F.max_by(F.struct(*values, DELETED, WRITTEN), WRITTEN).alias("_row")
        return rows.groupBy(*self.keys).agg(row).select(*self.keys, "_row.*")

    def read(self, before: int | None = None, of: DataFrame | None = None) -> DataFrame:
        """The table's rows, as they were ``before`` a batch, and only those that agree with a row of
        ``of`` in the columns that choose buckets."""
        buckets = None
        if of is not None:
            of = of.select(*self.by).distinct()
            buckets = [r[0] for r in of.select(self._bucket(self.by)).distinct().collect()]  # at most one for each bucket
        rows = self._rows(self.runs(before), buckets)
        if of is not None:
            same = [rows[c].eqNullSafe(of[c]) for c in self.by]
            rows = rows.join(of, same, "left_semi")
        return self._latest(rows).where(~F.col(DELETED)).select(*self.schema.fieldNames())

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        (rows.select(*self.schema.fieldNames(), DELETED, WRITTEN, self._bucket(self.by).alias(BUCKET)).repartition(BUCKET)
         .write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.root}/run={first}-{last}"))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch: for each key its new row, or one with ``_deleted`` set.  Without that column no row is deleted."""
        if batch_id and batch_id % self.merged == 0:
            self.merge(batch_id)
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, F.lit(False))
        self._write(rows.withColumn(WRITTEN, F.lit(batch_id).cast("long")), batch_id, batch_id)

    def written(self, batch_id: int) -> DataFrame:
        """The rows that a batch wrote, deleted ones with ``_deleted``."""
        return self._rows([(batch_id, batch_id)]).drop(WRITTEN, BUCKET)

    def changes(self) -> DataFrame:
        """The rows of every batch, with its number ``batch_id``."""
        found = [tuple(map(int, name.split("-"))) for name in completed_folders(self.spark, self.root, "run=")]
        return self._rows([r for r in found if r[0] == r[1]]).withColumnRenamed(WRITTEN, "batch_id").drop(BUCKET)

    def replace(self, keys: DataFrame, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the table's only rows with one of ``keys``; what is the same already isn't written again."""
        wanted = keys.select(*self.keys).distinct()
        old = self.read(batch_id, of=wanted).join(wanted, self.keys, "left_semi")
        both = rows.select(*self.keys, F.struct(*self.schema.fieldNames()).alias("new")).join(
            old.select(*self.keys, F.struct(*self.schema.fieldNames()).alias("old")), self.keys, "full")
        changed = both.where("not new <=> old")
        values = [F.col(f"new.{c}").alias(c) for c in self.schema.fieldNames() if c not in self.keys]
        self.write(changed.select(*self.keys, *values, F.col("new").isNull().alias(DELETED)), batch_id)

    def merge(self, batch_id: int) -> None:
        """Merge the runs of the batches before ``batch_id``, as many as the largest power of ``merged`` that divides it."""
        size = self.merged
        while batch_id % (size * self.merged) == 0:
            size *= self.merged
        first = batch_id - size
        runs = [r for r in self.runs(batch_id) if r[0] >= first]
        if len(runs) > 1:
            latest = self._latest(self._rows(runs))
            self._write(latest.where(~F.col(DELETED)) if first == 0 else latest, first, batch_id - 1)
