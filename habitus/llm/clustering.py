"""Exact k-means over integer vectors, where geometry spares most distances.

Each vector keeps its distance to its own centroid and a lower bound for its
distance to every other one. When centroids move, the bound is lowered. The
usual way lowers it by the longest move. Here the vectors of a cluster are
known to lie in a sphere, and seen from the middle of a centroid's move, the
sphere covers a limited range of directions. In the plane through the move and
the sphere's centre this limits how much nearer the centroid can have come:
not at all if it moved away. Only vectors whose bound falls below their own
distance are compared with all centroids, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitus.llm.storage import remove, shared_path, table
from habitus.llm.words import lists

DIMENSIONS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2
#: Room for rounding in the bounds, as a share of a distance.
SLACK = 1e-9
STATE = "id bigint, vector array<bigint>, cluster int, distance bigint, other double"


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vectors`` (id, vector) with each component x as floor(scale * x).

    Null vectors, vectors of another length and those with a null, infinite or
    undefined component are left out.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size("vector") == dimensions) & usable)
    return kept.select("id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order; vectors without an id are not picked."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    picked = vectors.where("id IS NOT NULL").orderBy(rank, "vector").limit(clusters).select("vector").collect()
    return np.array([r.vector for r in picked], np.int64)


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids.

    Floating point is exact as long as all sums stay below 2 ** 53; larger
    components are computed with Python's integers.
    """
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    kind = np.float64 if 4 * vectors.shape[1] * largest**2 < 1 << 53 else object
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def lowering(before: np.ndarray, after: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to one of its vectors.

    The vectors lie within ``radii`` around the centroids ``before``. For a
    move from p to q with middle m, |x - p| - |x - q| is at most the length of
    the move times the cosine of the angle between x - m and the move. The
    vectors seen from m differ by at most asin(radius / distance) from the
    direction of the sphere's centre.
    """
    before, after = before.astype(np.float64), after.astype(np.float64)
    moves = after - before
    lengths = np.sqrt((moves**2).sum(axis=1))
    to_centre = before[:, None, :] - (before + after)[None, :, :] / 2
    distances = np.sqrt((to_centre**2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        cosines = (to_centre * moves[None]).sum(axis=2) / (distances * lengths)
        angles = np.arccos(np.clip(cosines, -1, 1)) - np.arcsin(np.clip(radii[:, None] / distances, 0, 1))
    nearer = np.where(distances > radii[:, None], np.cos(np.clip(angles, 0, np.pi / 2)), 1.0)
    nearer = np.where(lengths > 0, np.nan_to_num(nearer, nan=1.0), 0.0) * lengths
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1, initial=0)


def _assigned(state: DataFrame, centroids: np.ndarray, lowered: np.ndarray) -> DataFrame:
    """``state`` with every vector at its nearest centroid, the first of equally near ones."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, centroids.shape[1])
            cluster, other = batch.column("cluster").to_numpy().copy(), batch.column("other").to_numpy().copy()
            other -= lowered[cluster] + SLACK * (1 + other)
            distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
            unsure = np.flatnonzero(np.sqrt(distance.astype(np.float64)) * (1 + SLACK) >= other)
            if len(unsure):
                found = _squared(vectors[unsure], centroids)
                cluster[unsure] = found.argmin(axis=1)
                distance[unsure] = found.min(axis=1)
                found[np.arange(len(unsure)), cluster[unsure]] = np.iinfo(np.int64).max
                other[unsure] = np.sqrt(found.min(axis=1).astype(np.float64))
            columns = [batch.column("id"), lists(list(vectors), pa.int64()), pa.array(cluster), pa.array(distance), pa.array(other)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "cluster", "distance", "other"])

    return state.mapInArrow(assign, STATE)


def _totals(state: DataFrame, dimensions: int) -> dict[int, tuple[int, float, int, list[int]]]:
    """Of each cluster: number of vectors, radius, squared distances and the sum of its vectors."""
    sums = F.array(*[F.sum(F.get("vector", F.lit(i))) for i in range(dimensions)])
    rows = state.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("farthest"), F.sum("distance").alias("inertia"), sums.alias("sums"))
    return {r.cluster: (r.n, r.farthest**0.5, r.inertia, r["sums"]) for r in rows.collect()}


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (id, vector of integers): (id, cluster, distance) per row, and the centroids.

    ``rounds`` times, vectors join the nearest centroid and centroids move to
    the floor of their vectors' mean; then vectors join once more. Distances
    are squared. Repeated rows count each time. With fewer vectors than
    ``clusters`` there are fewer clusters, and an empty table gives an empty
    result. The driver holds the centroids and one sum for each.
    """
    spark = vectors.sparkSession
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], "id bigint, cluster int, distance bigint"), centroids
    state = vectors.select("id", "vector", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.lit(0.0).alias("other"))
    lowered, last = np.zeros(len(centroids)), None
    for left in range(rounds, -1, -1):
        path = shared_path(spark, "clusters")
        _assigned(state, centroids, lowered).write.option("compression", "zstd").parquet(path)
        state = spark.read.schema(STATE).parquet(path)
        if last:
            remove(spark, last)  # all that it held is in the new table
        last = path
        if left:
            totals, before = _totals(state, centroids.shape[1]), centroids
            centroids = np.array([[s // totals[k][0] for s in totals[k][3]] if k in totals else c for k, c in enumerate(before.tolist())], np.int64)
            lowered = lowering(before, centroids, np.array([totals[k][1] if k in totals else 0.0 for k in range(len(before))]))
    return state.select("id", "cluster", "distance"), centroids


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable embedding, with the spread of each cluster and a digest of its centroid."""
    vectors = whole_vectors(table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    found, centroids = clustered(vectors)
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = found.agg(F.sum("distance").alias("inertia"))
    # One row per cluster, and a single one.
    about = spread.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").join(F.broadcast(inertia))
    return found.join(F.broadcast(about), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
