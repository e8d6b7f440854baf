"""Tests of intermediate tables."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from logflow.llm.storage import FREE_SHUFFLES, Rounds, stored


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f for f in files.split("\n") if "/shuffle_" in f}


@pytest.mark.parametrize("write", [lambda df: stored(df, "counts"), lambda df: Rounds("counts").next(df)])
def test_written_tables_leave_no_shuffle_files(spark, write):
    before, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    table = write(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    until = time.monotonic() + 10
    while shuffle_files(spark) - before and time.monotonic() < until:  # they go in the background
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(FREE_SHUFFLES) == setting
    assert table.count() == 7
