"""Changelog tables: latest value per key, deletes and version intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str],
                   keep_cols: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order_cols`` per key, null values kept.

    Runs as one hash aggregate with ``max_by``, which has a map-side partial
    step: a hot key is reduced inside every input split before the shuffle, so
    no task ever receives all records of one key.  Copies of a row tie and give
    the same result, so no deduplication is needed first.
    """
    key_cols = list(key_cols)
    keep = [c for c in (keep_cols or df.columns) if c not in key_cols]
    order = F.struct(*[F.col(c) for c in order_cols])
    latest = df.groupBy(*key_cols).agg(F.max_by(F.struct(*[F.col(c) for c in keep]), order).alias("_row"))
    return latest.select(*key_cols, *[F.col("_row")[c].alias(c) for c in keep])


def table_snapshot(changelog: DataFrame, key_col: str = "key", order_col: str = "offset",
                   value_col: str = "value") -> DataFrame:
    """Current table of a changelog: latest record per key by offset, tombstones
    (null values) removing the key."""
    return (latest_per_key(changelog, [key_col], [order_col])
            .where(F.col(value_col).isNotNull()))


def version_intervals(versions: DataFrame, key_col: str, time_col: str, order_col: str,
                      valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Add ``valid_from`` (the row's time) and ``valid_to`` (the time of the key's
    next row in ``(time, order)`` order, or null) to every changelog row.

    A changelog holds versions of dimension rows, so the per-key window stays
    small: it grows with the number of changes of one key, not with traffic.
    """
    w = Window.partitionBy(key_col).orderBy(F.col(time_col), F.col(order_col))
    return (versions.withColumn(valid_from, F.col(time_col))
            .withColumn(valid_to, F.lead(F.col(time_col)).over(w)))
