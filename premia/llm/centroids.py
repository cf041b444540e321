"""Clusters of vectors around centroids, in whole numbers.

Each vector plays a tournament among the centroids.  Two centroids are told apart by the
plane halfway between them, so one sign test removes one of the two, and one test less than
there are centroids leaves the nearest.  Only its distance is computed.  All arithmetic is
exact: results don't depend on how rows are split over tasks.

Vectors that are null, have another number of components than asked for, or have null or
non-finite ones are left out.  Components may be as large as 2^17; larger ones raise an
error, since squared distances must fit 64 bits.  Equal vectors share a cluster.  With fewer
vectors than clusters, each starts one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.session import materialize

SCALE = 1024
LARGEST = 1 << 27


def whole_points(vectors: DataFrame, id_column: str, column: str, size: int) -> DataFrame:
    """``id`` and ``point``: components times ``SCALE``, rounded down."""

    def run(batches):
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), size), False))
            x = np.floor(SCALE * batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size))
            good = np.isfinite(x).all(1)
            if (abs(x[good]) > LARGEST).any():
                raise ValueError("a component is too large")
            points = pa.FixedSizeListArray.from_arrays(pa.array(x[good].astype(np.int32).ravel()), size).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), points], ["id", "point"])

    return vectors.select(F.col(id_column).cast("long"), column).mapInArrow(run, "id long, point array<int>")


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of the centroid nearest to each point; of two as near, the smaller."""
    squares = (centroids**2).sum(1)
    winner = np.zeros(len(points), np.int64)
    for new in range(1, len(centroids)):
        normals, thresholds = 2 * (centroids[new] - centroids[:new]), squares[new] - squares[:new]
        nearer = np.einsum("ij,ij->i", points, normals[winner]) > thresholds[winner]
        winner[nearer] = new
    return winner


def _numbers(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().astype(np.int64).reshape(-1, size)


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each centroid's points, rounded down; one without points stays."""
    k, size = centroids.shape

    def run(batches):
        total = np.zeros((k, size + 1), np.int64)  # the last column counts
        for batch in batches:
            x = _numbers(batch, size)
            won = nearest(x, centroids)
            for c in range(k):
                total[c, :size] += x[won == c].sum(0)
                total[c, size] += (won == c).sum()
        yield pa.RecordBatch.from_pydict({"cluster": range(k), "sums": total.tolist()})

    sums = points.mapInArrow(run, "cluster long, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "part"))
    total = {(r[0], r[1]): int(r[2]) for r in sums.groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)"))).collect()}
    means = [[total[c, j] // total[c, size] for j in range(size)] if total.get((c, size)) else centroids[c] for c in range(k)]
    return np.array(means, np.int64)


def cluster(vectors: DataFrame, first: Column, k: int = 8, rounds: int = 10, size: int = 64,
            id_column: str = "vec_id", column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors; ``id``, ``cluster`` and ``distance`` (squared) of each, and the centroids.

    Centroids start at the ``k`` vectors that come first in the order of ``first``, an
    expression over ``id``.
    """
    points = materialize(whole_points(vectors, id_column, column, size))
    start = points.orderBy(first.asc_nulls_last(), "id", "point").limit(k).collect()
    centroids = np.array([r["point"] for r in start], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(points, centroids)

    def run(batches):
        for batch in batches:
            x = _numbers(batch, size)
            won = nearest(x, centroids)
            apart = ((x - centroids[won]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(won, pa.int32()), pa.array(apart)], ["id", "cluster", "distance"])

    return points.mapInArrow(run, "id long, cluster int, distance long"), centroids
