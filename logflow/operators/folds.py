"""Folds whose result depends on the order of the rows, such as running balances.

Spark's aggregates may combine rows in any order.  A fold here is two things, a start
value and a function that takes the state and the next row and returns the new state and what
it emits.  Rows are dealt by key and sorted, and a task goes through its rows
once, so it holds one state however many rows a key has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Fold:
    """``step(state, row)`` returns the next state and an emitted row or None.

    States and emitted rows are tuples in the order of the fields of ``state`` and ``emitted``, both
    written as a SQL struct type, and ``row`` is a tuple of the folded columns.
    """
    start: tuple
    step: Callable[[tuple, tuple], tuple[tuple, tuple | None]]
    state: str
    emitted: str


def fold_by_key(rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], fold: Fold, states: DataFrame | None = None) -> DataFrame:
    """``key, emitted, state``: a row for each one that the fold emits, and one with the last state of each key.

    ``states`` (``key, state``) has the states that keys start from; others start at ``fold.start``.
    A key that is null is a key like any other.
    """
    row = F.struct(*columns)
    tagged = rows.select(F.col(key).alias("key"), F.struct(*order).alias("at"), row.alias("row"), F.lit(None).cast(fold.state).alias("state"))
    if states is not None:
        kinds = {f.name: f.dataType for f in tagged.schema}
        before = states.select(F.col(key).alias("key"), F.lit(None).cast(kinds["at"]).alias("at"), F.lit(None).cast(kinds["row"]).alias("row"), "state")
        tagged = tagged.unionByName(before)  # nulls sort first, so a state comes before the rows of its key
    width, start, step = len(columns), fold.start, fold.step

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state, some = None, None, False
        for batch in batches:
            out = []
            for name, known, *values in batch.itertuples(index=False, name=None):
                if not some or name != key:
                    if some:
                        out.append((key, None, state))
                    key, state, some = name, start, True
                if known is not None:
                    state = tuple(known.values())
                else:
                    state, emitted = step(state, tuple(values[:width]))
                    if emitted is not None:
                        out.append((key, emitted, None))
            yield pd.DataFrame(out, columns=["key", "emitted", "state"], dtype=object)
        if some:
            yield pd.DataFrame([(key, None, state)], columns=["key", "emitted", "state"], dtype=object)

    laid = tagged.repartition("key").sortWithinPartitions("key", "at").select("key", "state", "row.*")
    kind = laid.schema["key"].dataType.simpleString()
    return laid.mapInPandas(run, f"key {kind}, emitted {fold.emitted}, state {fold.state}").withColumnRenamed("key", key)
