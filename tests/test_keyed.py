"""Keyed tables of streams: merged runs, buckets, repeated and killed writes."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from logflow.streaming.keyed import KeyedTable
from logflow.streaming.tables import DELETED

SCHEMA = "shop string, day long, total long"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), spark.createDataFrame([], SCHEMA).schema, ["shop", "day"], by=["shop"], buckets=3, merged=2)


def test_rows_and_runs_after_many_batches(spark, table):
    rng, expected = random.Random(2), {}
    for batch in range(20):
        rows = {(rng.choice(["a", "b", "c", None]), rng.randrange(4)): (batch, rng.random() < 0.3) for _ in range(4)}
        table.write(spark.createDataFrame([(*k, *v) for k, v in rows.items()], f"{SCHEMA}, {DELETED} boolean"), batch)
        for key, (total, gone) in rows.items():
            expected.pop(key, None)
            if not gone:
                expected[key] = total
        if batch % 5 == 4:
            assert {(r.shop, r.day): r.total for r in table.read().collect()} == expected
    assert len(table.runs()) <= 5
    wanted = table.read(of=spark.createDataFrame([("a",)], "shop string"))
    assert {(r.shop, r.day): r.total for r in wanted.collect()} == {k: v for k, v in expected.items() if k[0] == "a"}
    assert re.search(r"PartitionFilters: \[isnotnull\(bucket#\d+\), \(bucket#\d+ = \d\)\]", wanted._jdf.queryExecution().toString())


def test_repeated_batches_and_killed_merges(spark, table, tmp_path):
    row = lambda total: spark.createDataFrame([("a", 1, total)], SCHEMA)
    for batch in range(2):
        table.write(row(batch), batch)
    killed = tmp_path / "table" / "run=0-1" / "bucket=0"  # as a merge leaves it when it dies
    killed.mkdir(parents=True)
    (killed / "part-0.parquet").write_bytes(b"half a file")
    assert table.read().first().total == 1 and table.runs() == [(0, 0), (1, 1)]
    table.write(row(7), 2)
    assert table.runs() == [(0, 1), (2, 2)]
    assert table.read(before=2).first().total == 1
    table.write(row(8), 2)
    assert table.read().first().total == 8 and table.read().count() == 1
    assert table.read(before=0).where(F.col("total") > 0).count() == 0
