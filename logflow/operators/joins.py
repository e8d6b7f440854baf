"""Joins of streams with tables and with other streams.

* :func:`asof_join` -- each stream row sees the table version current at its
  own time (a stream-table join with a changing table).
* :func:`interval_join` -- every same-key pair within a time bound.

Both add a time bucket to the equi-join key, so a hot key is split across
many tasks by time instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .scan import time_chunk

#: Default width of the time buckets of :func:`asof_join`.
ASOF_BUCKET_SECONDS = 3600


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
              left_time: str, right_time: str, right_order: str, payload: str,
              bucket_seconds: int = ASOF_BUCKET_SECONDS, out_col: str | None = None) -> DataFrame:
    """Attach to every ``left`` row the ``payload`` struct of the ``right`` row
    with equal keys and the greatest ``(right_time, right_order)`` at or before
    the left row's ``left_time``; null when there is none.

    ``keys`` pairs left and right column names.  Left rows with a null key get
    null.  A right row at the same instant as a left row applies to it.

    Plan: left and right rows are unioned and cut into ``(key, time bucket)``
    groups.  A window inside each group finds the latest right row before each
    left row.  For left rows with none in their bucket, the last right row of
    the nearest earlier bucket is carried forward by a window over one summary
    row per ``(key, bucket)`` -- a table bounded by keys times buckets, not by
    traffic -- aggregated from the same ``(key, bucket)`` exchange as the
    window, and joined back on that partitioning, so the inputs are shuffled
    once.
    """
    out_col = out_col or payload
    lkeys = [lk for lk, _ in keys]
    rkeys = [rk for _, rk in keys]
    kcols = [f"_k{i}" for i in range(len(keys))]
    payload_type = right.schema[payload].dataType
    left_struct = F.struct(*[F.col(c) for c in left.columns])
    left_type = left.select(left_struct.alias("s")).schema["s"].dataType

    lrows = left.select(*[F.col(c).alias(k) for c, k in zip(lkeys, kcols)],
                        F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
                        F.lit(None).cast("long").alias("_ord"),
                        left_struct.alias("_left"), F.lit(None).cast(payload_type).alias("_ver"))
    rrows = right.select(*[F.col(c).alias(k) for c, k in zip(rkeys, kcols)],
                         F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
                         F.col(right_order).cast("long").alias("_ord"),
                         F.lit(None).cast(left_type).alias("_left"), F.col(payload).alias("_ver"))
    # Left rows with a null key stay in: no right row has a null key, so they
    # find no version and get null, without a second pass over the left side.
    all_keys = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in kcols])
    keyed_right = rrows.where(all_keys)

    both = lrows.unionByName(keyed_right).withColumn("_b", time_chunk("_t", bucket_seconds))
    in_bucket = (Window.partitionBy(*kcols, "_b").orderBy("_t", "_side", "_ord")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (both.withColumn("_inb", F.last("_ver", ignorenulls=True).over(in_bucket))
               .where(F.col("_side") == 1))

    # One summary row per (key, bucket) from the same shuffle as the window:
    # the bucket's last right row, and whether any left row needs a carry.
    summary = both.groupBy(*kcols, "_b").agg(
        F.max(F.when(F.col("_side") == 0, F.struct("_t", "_ord", "_ver"))).alias("_blast"),
        F.max("_side").alias("_need"))
    earlier = Window.partitionBy(*kcols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (summary.withColumn("_carry", F.last("_blast", ignorenulls=True).over(earlier)["_ver"])
             .where(F.col("_need") == 1).select(*kcols, "_b", "_carry"))

    return (matched.join(carry, [*kcols, "_b"], "left")
            .select("_left.*", F.coalesce("_inb", "_carry").alias(out_col)))


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
                  left_time: str, right_time: str, bound_ms: int) -> DataFrame:
    """Inner join of rows with equal keys whose times differ by at most
    ``bound_ms`` milliseconds either way, bounds included.

    Times are cut into buckets ``bound_ms`` wide; each left row is copied to its
    bucket and both neighbours, each right row stays in its own, and the join
    runs on ``(key, bucket)``.  Every qualifying pair meets in exactly one
    bucket, and a hot key spreads over as many tasks as it has buckets.
    """
    lb = F.floor(F.unix_millis(F.col(left_time)) / F.lit(bound_ms)).cast("long")
    rb = F.floor(F.unix_millis(F.col(right_time)) / F.lit(bound_ms)).cast("long")
    lx = left.withColumn("_b", F.explode(F.sequence(lb - 1, lb + 1)))
    rx = right.withColumn("_b", rb)
    cond = [lx[lk] == rx[rk] for lk, rk in keys] + [lx["_b"] == rx["_b"]]
    diff = F.abs(F.unix_millis(lx[left_time]) - F.unix_millis(rx[right_time]))
    return lx.join(rx, cond, "inner").where(diff <= F.lit(bound_ms)).drop(lx["_b"]).drop(rx["_b"])
