"""Vectors in clusters around moving centroids, where most vectors are not measured again.

Vectors are integers, so assignments are exact.  For each vector the table keeps its
distance to its own centroid, or more, and its distance to any other, or less.  When
centroids move, the first bound grows by the own centroid's move.  The second shrinks by
less than the others' moves: all vectors of a cluster lie in a sphere around its old
centroid, and the plane through that centre and a move from ``c`` to ``d`` tells how much
nearer the move can bring any point of the sphere.  With ``m`` between ``c`` and ``d`` and
``v = d - c``, a point ``x`` comes nearer by ``2 v (x - m) / (|x - c| + |x - d|)``, which has a
largest value in the sphere.  Only vectors whose bounds then overlap are measured
against all centroids.

Each round writes the table of vectors and bounds anew, and the sums of clusters change
by the vectors that moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logflow.llm.storage import Rounds

#: Vectors handled at once by a task.
BATCH = 8192
#: Components beyond this would not leave room for exact sums of squares.
LARGEST = 1 << 27
#: Room for rounding in bounds, which are floating-point numbers.
SLACK = 1e-3

STATE = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("vector", T.ArrayType(T.IntegerType())),
                      T.StructField("cluster", T.IntegerType()), T.StructField("was", T.IntegerType()),
                      T.StructField("own", T.DoubleType()), T.StructField("other", T.DoubleType()), T.StructField("scanned", T.BooleanType())])


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors (rows) to integer centroids (columns)."""
    return (vectors ** 2).sum(1)[:, None] - 2 * vectors @ centroids.T + (centroids ** 2).sum(1)


def nearer(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """For each move from a row of ``old`` to that of ``new``, by how much it can at most bring a
    point of the sphere nearer; never more than the length of the move."""
    move = np.linalg.norm(new - old, axis=1)
    middle = centre - (old + new) / 2
    gain = ((new - old) * middle).sum(1) + radius * move
    apart = np.maximum(np.linalg.norm(middle, axis=1) - radius, move / 2)
    return np.clip(np.divide(gain, apart, out=np.zeros_like(gain), where=move > 0), 0, move)


def quantised(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id, vector`` of the usable rows, each component x as floor(scale * x)."""
    x = F.col("embedding").cast("array<double>")
    usable = (F.size(x) == size) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    wide = F.exists(x, lambda v: F.abs(v) * scale >= LARGEST)
    checked = F.when(wide, F.raise_error(F.lit(f"a component is {LARGEST // scale} or larger"))).otherwise(x)
    return (vectors.where(F.coalesce(usable, F.lit(False)))
            .select(F.col("vec_id").cast("long"), F.transform(checked, lambda v: F.floor(v * scale).cast("int")).alias("vector")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def assigned(table: DataFrame, size: int, centroids: np.ndarray, moved_from: np.ndarray | None, radii: np.ndarray | None) -> DataFrame:
    """``table`` with the nearest of ``centroids`` for each vector, ties to the smaller number.

    ``was`` is the cluster before, ``own`` and ``other`` are the bounds of the distances, ``scanned``
    tells whether the vector was measured against all centroids.
    """
    if moved_from is not None:
        drift = np.linalg.norm((centroids - moved_from).astype(float), axis=1)
        loosened = np.zeros(len(centroids))
        for i, centre in enumerate(moved_from.astype(float)):
            gain = nearer(centre, radii[i], moved_from.astype(float), centroids.astype(float))
            loosened[i] = np.delete(gain, i).max(initial=0.0)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                vectors = _matrix(batch.column("vector"), size)
                was = batch.column("cluster").to_numpy().copy()
                own, other = (batch.column(c).to_numpy().copy() for c in ("own", "other"))
                cluster, doubt = was.copy(), np.ones(len(was), dtype=bool)
                if moved_from is not None:
                    own, other = own + drift[was] + SLACK, other - loosened[was] - SLACK
                    doubt = own >= other
                    close = np.flatnonzero(doubt)
                    own[close] = np.sqrt(((vectors[close] - centroids[was[close]]) ** 2).sum(1)) + SLACK
                    doubt = own >= other
                look = np.flatnonzero(doubt)
                far = squared_distances(vectors[look], centroids)
                cluster[look] = far.argmin(1)
                far.sort(axis=1)
                own[look] = np.sqrt(far[:, 0]) + SLACK
                other[look] = np.sqrt(far[:, 1]) - SLACK if len(centroids) > 1 else np.inf
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.array(cluster), pa.array(was), pa.array(own), pa.array(other), pa.array(doubt)],
                    ["vec_id", "vector", "cluster", "was", "own", "other", "scanned"])

    return table.select("vec_id", "vector", "cluster", "own", "other").mapInArrow(nearest, STATE)


def moved_sums(table: DataFrame, size: int, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """By how much the clusters' sums and counts changed; one row for each cluster comes to the driver."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((clusters, size), dtype=np.int64), np.zeros(clusters, dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), size)
            for column, sign in (("cluster", 1), ("was", -1)):
                at = batch.column(column).to_numpy()
                for c in np.unique(at[at >= 0]):
                    sums[c] += sign * vectors[at == c].sum(0)
                    counts[c] += sign * (at == c).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(clusters)), pa.array(list(sums), pa.list_(pa.int64())), pa.array(counts)], ["at", "sums", "n"])

    parts = table.where("cluster <> was").select("vector", "cluster", "was").mapInArrow(partial, "at long, sums array<long>, n long")
    rows = parts.groupBy("at").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"), F.sum("n").alias("n")).collect()
    sums, counts = np.zeros((clusters, size), dtype=np.int64), np.zeros(clusters, dtype=np.int64)
    for r in rows:
        sums[r["at"]], counts[r["at"]] = r["sums"], r["n"]
    return sums, counts


def cluster(vectors: DataFrame, clusters: int, rounds: int, seed: int = 0, size: int = 64, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Cluster the rows of ``vectors(vec_id, embedding)`` that have ``size`` finite components.

    Components count as floor(scale * x).  The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id``.  Each of the rounds assigns all vectors to the
    nearest centroid and moves centroids to the mean, rounded down; a centroid without
    vectors stays.  Then vectors are assigned once more.

    Rows with null, NaN or infinite components or of another length are left out; a
    component of 131,072 or more (at the default scale) ends the job with an error,
    since its square couldn't be summed exactly.  Repeated rows are vectors of their
    own.  With fewer vectors than ``clusters`` there are fewer centroids; an empty
    table gives an empty result.

    Returns ``vec_id, vector, cluster`` with the bounds of the last round, and the centroids.
    """
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    state = Rounds("vectors")
    table = state.next(quantised(vectors, size, scale).withColumns(
        {"cluster": F.lit(-1), "was": F.lit(-1), "own": F.lit(0.0), "other": F.lit(0.0), "scanned": F.lit(False)}))
    chosen = table.select("vector", first.alias("order")).orderBy("order", "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in chosen], dtype=np.int64).reshape(-1, size)
    if not len(centroids):
        return table, centroids
    sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
    before = radii = None
    for left in range(rounds, -1, -1):
        table = state.next(assigned(table, size, centroids, before, radii))
        if left:
            more = moved_sums(table, size, len(centroids))
            sums, counts = sums + more[0], counts + more[1]
            radii = np.zeros(len(centroids))
            for r in table.groupBy("cluster").agg(F.max("own").alias("radius")).collect():
                radii[r.cluster] = r.radius
            before, centroids = centroids, np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
    return table, centroids


def with_distances(table: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster`` and ``distance``, the exact squared distance to the cluster's centroid."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("cluster")
            apart = _matrix(batch.column("vector"), centroids.shape[1]) - centroids[at.to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), at, pa.array((apart ** 2).sum(1))], ["vec_id", "cluster", "distance"])

    return table.select("vec_id", "vector", "cluster").mapInArrow(measure, "vec_id long, cluster int, distance long")
