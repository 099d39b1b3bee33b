"""Clustering of vectors around centroids, in whole numbers, with the threshold algorithm as nearest-centroid search.

The centroids' values are sorted in each dimension. From a vector's own value the search walks outward in all these
lists at once, and every centroid that it meets gets its exact distance. A centroid not met yet is at least as far away
in every dimension as the values reached last, so once the sum of those squared gaps exceeds the least distance found,
no other centroid can be as near.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.storage import materialize, new_run_dir

#: A component ``x`` becomes the whole number floor(SCALE * x).
SCALE = 1024

#: Vectors that are searched for in one go.
VECTORS = 2048

FAR = np.int64(2**62)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector (int64 rows); ties go to the smaller number."""
    order = np.argsort(centroids, 0, kind="stable")
    values = np.take_along_axis(centroids, order, 0)
    # A row of FAR values at both ends stops the walk.
    padded = np.concatenate([np.full((1, values.shape[1]), -FAR), values, np.full((1, values.shape[1]), FAR)])
    dims, last = np.arange(values.shape[1]), len(values) + 1
    above = 1 + (values[None, :, :] < vectors[:, None, :]).sum(1)
    below = above - 1
    distances = np.full((len(vectors), len(centroids)), FAR)
    open_rows = np.arange(len(vectors))
    while len(open_rows):
        x, low, high = vectors[open_rows], below[open_rows], above[open_rows]
        down, up = x - padded[low, dims], padded[high, dims] - x
        go_down = down <= up
        met = order[np.where(go_down, low, high) - 1, dims]
        seen = np.zeros((len(open_rows), len(centroids)), bool)
        seen[np.arange(len(open_rows))[:, None], met] = True
        row, centroid = np.nonzero(seen & (distances[open_rows] == FAR))
        gap = x[row] - centroids[centroid]
        distances[open_rows[row], centroid] = np.einsum("ij,ij->i", gap, gap)
        below[open_rows], above[open_rows] = low - go_down, high + ~go_down
        frontier = np.minimum(down, up)
        best = distances[open_rows].min(1)
        ended = (below[open_rows] == 0) & (above[open_rows] == last)
        open_rows = open_rows[(np.einsum("ij,ij->i", frontier, frontier) <= best) & ~ended.all(1)]
    found = distances.argmin(1)
    return found, distances[np.arange(len(vectors)), found]


def whole_vectors(table: DataFrame, vector: str, dims: int) -> DataFrame:
    """vec_id and ``x``, the components as whole numbers, of the rows that can be clustered."""
    # The greatest component whose squared distances still fit into a long.
    most = math.isqrt((2**62 - 1) // dims) // 2
    usable = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < most / SCALE)
    c = F.col(vector).cast("array<double>")
    return table.where((F.size(c) == dims) & F.forall(c, usable)).select("vec_id", F.transform(c, lambda v: F.floor(v * SCALE)).alias("x"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes, in their order."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))), 256)
    return np.array([r.x for r in vectors.orderBy(hashed, "x").limit(k).collect()], np.int64)


def batches_of_vectors(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS):
            some = batch.slice(start, VECTORS)
            yield some, some.column("x").flatten().to_numpy().reshape(-1, dims)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for _, x in batches_of_vectors(batches, dims):
            found, _ = nearest(x, centroids)
            sizes += np.bincount(found, minlength=k)
            for c in np.unique(found):
                sums[c] += x[found == c].sum(0)
        some = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sizes[some]), pa.array(sums[some].tolist(), pa.list_(pa.int64()))], ["cluster", "size", "sums"])

    exact = lambda c: F.sum(c.cast("decimal(20,0)"))
    rows = vectors.select("x").mapInArrow(run, "cluster long, size long, sums array<long>").groupBy("cluster").agg(
        exact(F.col("size")).alias("size"), F.array(*[exact(F.col("sums")[j]) for j in range(dims)]).alias("sums")).collect()
    out = centroids.copy()
    for r in rows:
        out[r.cluster] = [int(s) // int(r["size"]) for s in r.sums]
    return out


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and squared distance of every vector."""
    dims = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in batches_of_vectors(batches, dims):
            found, distance = nearest(x, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster(table: DataFrame, k: int, vector: str = "embedding", dims: int = 64, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and distance of each vector after ``rounds`` of moving ``k`` centroids, and the centroids.

    Vectors of another length, with missing, infinite or undefined components, or with one so large that a squared
    distance would not fit into a long, are left out. Repeated rows count as often as they occur; a missing vec_id stays
    missing. With fewer than ``k`` vectors each starts a centroid; without any the result is empty.
    """
    spark = table.sparkSession
    folder = new_run_dir(spark, "clusters")
    vectors = materialize(whole_vectors(table.withColumn("vec_id", F.col("vec_id").cast("long")), vector, dims), f"{folder}/vectors")
    centroids = first_centroids(vectors, k, seed).reshape(-1, dims)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    return materialize(assigned(vectors, centroids), f"{folder}/assigned"), centroids


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, with each cluster's summed distance and a digest of its centroid."""
    found, centroids = cluster(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), k=8)
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    components = spark.createDataFrame([(c, ",".join(map(str, x))) for c, x in enumerate(centroids.tolist())], "cluster int, components string")
    # One row per centroid.
    clusters = inertia.join(F.broadcast(components), "cluster").crossJoin(F.broadcast(total))
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
