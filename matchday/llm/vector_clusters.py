"""Clusters of vectors around centroids, in exact integer arithmetic.

Components become integers, so the nearest centroid is the same on every machine and in any
order of adding. A vector finds it in a tournament: for two centroids, the plane half way
between them says which is nearer, from one product with a normal that is known beforehand.
With k centroids, k - 1 such tests leave one; only its distance is then computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.tables import materialize

SCALE = 1024
# Larger components count as this, so that squared distances fit 64 bits (for up to 64 of them).
LIMIT = 1 << 27


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """vec_id and integer components of the vectors with ``size`` finite ones."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v * SCALE, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int"))
    return vectors.where((F.size("embedding") == size) & finite).select("vec_id", whole.alias("x"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the k smallest hashes, in that order."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.x for r in vectors.orderBy(draw, "x").limit(k).collect()], np.int64)


def nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of every row of ``x``; of equally near ones, the first."""
    normal = 2 * (centroids[None] - centroids[:, None])
    square = (centroids ** 2).sum(1)
    best = np.zeros(len(x), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("ij,ij->i", x, normal[best, rival])
        best[side > square[rival] - square[best]] = rival
    return best


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(len(batch), -1).astype(np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of the vectors nearest to it, if any."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(centroids), np.int64)
        total = np.zeros_like(centroids)
        for batch in batches:
            x = _matrix(batch)
            best = nearest(x, centroids)
            n += np.bincount(best, minlength=len(n))
            np.add.at(total, best, x)
        yield pa.record_batch([np.arange(len(n)), n, pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    # Every task hands on one row per centroid. Totals of all tasks may need more than 64 bits.
    sums = (vectors.select("x").mapInArrow(add, "cluster long, n long, total array<long>")
            .select("cluster", "n", F.posexplode("total").alias("at", "part"))
            .groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
    out = centroids.copy()
    for r in sums.where("n > 0").collect():
        out[r.cluster, r["at"]] = int(r.total) // r.n
    return out


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 0, size: int = 64) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every vector.

    ``distance`` is the squared distance from the centroid after ``rounds`` moves, in units
    of 1 / SCALE; the inertias are its sums over the cluster and over all vectors.
    ``centroid_sha256`` is the hash of the centroid's components. Vectors that are null, of
    another size or with a null or infinite component are left out. Rows repeating an id are
    vectors of their own. With fewer than k vectors, each starts a cluster. Other columns
    are ignored.
    """
    kept = materialize(whole_vectors(vectors, size), "vectors")
    schema = kept.select("vec_id").schema.simpleString()[7:-1].replace(":", " ") + ", cluster int, distance long"
    centroids = first_centroids(kept, k, seed)
    if not len(centroids):
        centroids = np.zeros((1, size), np.int64)
    for _ in range(rounds):
        centroids = moved(kept, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            best = nearest(x, centroids)
            yield pa.record_batch([batch.column("vec_id"), pa.array(best, pa.int32()), ((x - centroids[best]) ** 2).sum(1)],
                                  ["vec_id", "cluster", "distance"])

    assigned = materialize(kept.mapInArrow(assign, schema), "assigned")
    hashes = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    # One row per centroid.
    sums = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    totals = vectors.sparkSession.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()), h) for i, h in hashes],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", *totals.columns[1:])
