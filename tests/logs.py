"""Building small logs for tests.

Rows are ``(key, value, time, partition, offset)``; ``time`` is seconds since
the epoch (a float) or a ``datetime``.  Offsets default to the listed order.
"""

from __future__ import annotations

import datetime as dt
import os

from logflow.sources.logs import LOG_SCHEMA


def at(seconds: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def log_rows(rows):
    out = []
    for i, r in enumerate(rows):
        key, value, t = r[0], r[1], r[2]
        partition = r[3] if len(r) > 3 else 0
        offset = r[4] if len(r) > 4 else i
        ts = t if isinstance(t, dt.datetime) else at(t)
        out.append((key, value, ts, partition, offset))
    return out


def write_logs(spark, folder, logs: dict) -> str:
    """Write each ``name -> rows`` as ``folder/name.parquet``; returns the folder."""
    folder = str(folder)
    for name, rows in logs.items():
        spark.createDataFrame(log_rows(rows), LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
