"""The chunked prefix scan equals a plain running window, whatever the chunking."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from logflow.operators.scan import offset_chunk, running_aggregate

rows_strategy = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3), st.integers(0, 40), st.integers(-5, 50)),
                         min_size=1, max_size=40, unique_by=lambda r: (r[0], r[2]))


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, size=st.integers(1, 9), how=st.sampled_from(["max", "sum"]))
def test_running_aggregate_equals_window(spark, rows, size, how):
    df = spark.createDataFrame(rows, "p int, t int, o long, v long")
    got = running_aggregate(df, ["p", "t"], ["o"], "v", "r", offset_chunk("o", size), how,
                            layout_cols=["p"])
    agg = F.max if how == "max" else F.sum
    w = Window.partitionBy("p", "t").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("r", agg("v").over(w))
    assert sorted(got.select("p", "o", "r").collect()) == sorted(want.select("p", "o", "r").collect())
