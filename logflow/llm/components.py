"""Connected components of a graph of any size, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``key, component`` for every key in ``links(a, b)``; a component is named by its smallest key.

    In each round a key takes the smallest name among its neighbours, then the name
    that this name has itself, so names travel faster than one link a round.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = stored(both.select(F.col("a").alias("key")).distinct().withColumn("component", F.col("key")), "components")
    while True:
        near = (both.join(names, both["b"] == names["key"]).groupBy("a").agg(F.min("component").alias("near")))
        moved = names.join(near, names["key"] == near["a"]).select("key", F.col("component").alias("was"), F.least("component", "near").alias("now"))
        moved = stored(moved, "components")
        of = moved.select(F.col("key").alias("name"), F.col("now").alias("its"))
        names = stored(moved.join(of, moved["now"] == of["name"]).select("key", "was", F.col("its").alias("component")), "components")
        if names.where("component <> was").isEmpty():
            return names.select("key", "component")
        names = names.drop("was")
