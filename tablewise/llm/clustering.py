"""Centroid clustering of integer vectors through subvector dictionaries.

Vectors are cut into blocks of neighbouring dimensions.  Each stored chunk of vectors
has one dictionary per block, the distinct subvectors there, and a code per vector.
In every round a chunk computes the distance of each distinct subvector to each
centroid once; a vector's distance is the sum of its codes' entries, and new centroids
come from counting codes.  All of it is whole-number arithmetic, so results are exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.bit_sliced import quantised
from tablewise.llm.tables import map_batches, read_table, written

#: Neighbouring dimensions that share a dictionary.
WIDTH = 2
#: Components below this size have squared distances that fit into 64 bits.
LIMIT = 1 << 27

CHUNK_SCHEMA = "vec_ids array<long>, subvectors array<binary>, codes array<binary>"
SUM_SCHEMA = "cluster int, at int, total long"


def dictionary(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``block`` and each row's code, its place among them."""
    codes, first = np.zeros(len(block), np.int64), np.zeros(1, np.int64)
    for column in block.T:
        shifted = column - column.min()
        _, first, codes = np.unique(codes * (int(shifted.max()) + 1) + shifted, return_index=True, return_inverse=True)
    return block[first], codes


def _encode(batches):
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
        if np.abs(values).max() >= LIMIT:
            raise ValueError(f"vector components must lie within {LIMIT}")
        blocks = [dictionary(values[:, at: at + WIDTH]) for at in range(0, values.shape[1], WIDTH)]
        yield pa.RecordBatch.from_arrays([
            pa.array([batch.column("vec_id").to_pylist()], pa.list_(pa.int64())),
            pa.array([[found.tobytes() for found, _ in blocks]], pa.list_(pa.binary())),
            pa.array([[codes.astype(np.int32).tobytes() for _, codes in blocks]], pa.list_(pa.binary())),
        ], ["vec_ids", "subvectors", "codes"])


def _chunks(batches, size: int):
    """(vec_ids, [(subvectors, codes), ...]) of each stored chunk."""
    widths = [min(WIDTH, size - at) for at in range(0, size, WIDTH)]
    for batch in batches:
        for vec_ids, subvectors, codes in zip(*(batch.column(c).to_pylist() for c in ("vec_ids", "subvectors", "codes"))):
            yield vec_ids, [(np.frombuffer(found, np.int64).reshape(-1, width), np.frombuffer(own, np.int32))
                            for found, own, width in zip(subvectors, codes, widths)]


def nearest(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
    total, at = 0, 0
    for subvectors, codes in blocks:
        part = centroids[:, at: at + subvectors.shape[1]]
        total = total + ((subvectors[:, None] - part) ** 2).sum(axis=2)[codes]
        at += subvectors.shape[1]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean; those of empty clusters stay."""
    k, size = centroids.shape

    def sums(batches):
        total = np.zeros((k, size + 1), np.int64)  # the last column counts vectors
        for _, blocks in _chunks(batches, size):
            cluster, _ = nearest(blocks, centroids)
            total[:, size] += np.bincount(cluster, minlength=k)
            at = 0
            for subvectors, codes in blocks:
                counts = np.bincount(cluster * len(subvectors) + codes, minlength=k * len(subvectors))
                total[:, at: at + subvectors.shape[1]] += counts.reshape(k, -1) @ subvectors
                at += subvectors.shape[1]
        cluster, at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster, pa.int32()), pa.array(at, pa.int32()), pa.array(total[cluster, at])],
                                         ["cluster", "at", "total"])

    total = np.zeros((k, size + 1), np.int64)
    for row in map_batches(chunks, sums, SUM_SCHEMA).groupBy("cluster", "at").agg(F.sum("total").alias("total")).collect():  # k rows of one vector's length
        total[row.cluster, row.at] = row.total
    counts = total[:, size:]
    return np.where(counts > 0, total[:, :size] // np.maximum(counts, 1), centroids)


def starting_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 with ``seed``, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.vector for r in vectors.orderBy(order, "vector").limit(k).select("vector").collect()], np.int64)


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed: int = 1) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid and centroid_sha256 of each vector.

    ``vectors`` has vec_id (not null) and vector, arrays of integers without nulls and of
    one length.  ``distance`` is the squared distance to the cluster's centroid after
    ``rounds`` rounds, the smaller cluster winning ties; the inertias sum it over the
    cluster and over all vectors.  The digest is that of the centroid's components,
    joined by commas.  Fewer than ``k`` vectors start as many clusters.  Rows that repeat
    an id are vectors of their own.  Other columns are ignored; an empty table gives an
    empty result.  Components of 2**27 or more in size raise an error.
    """
    centroids = starting_centroids(vectors, k, seed)
    chunks = written(map_batches(vectors.select("vec_id", "vector"), _encode, CHUNK_SCHEMA), "encoded-vectors")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(chunks, centroids)

    def assign(batches):
        for vec_ids, blocks in _chunks(batches, centroids.shape[-1]):
            cluster, distance = nearest(blocks, centroids)
            yield pa.RecordBatch.from_arrays([pa.array(vec_ids, pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = written(map_batches(chunks, assign, "vec_id long, cluster int, distance long"), "assigned-vectors")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # k rows
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    clusters = [(i, inertia[i], sum(inertia.values()), c, digest(c)) for i, c in enumerate(centroids.tolist()) if i in inertia]
    described = vectors.sparkSession.createDataFrame(
        clusters, "cluster int, cluster_inertia long, inertia long, centroid array<long>, centroid_sha256 string")
    return (assigned.join(F.broadcast(described), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings of 64 components, in steps of 1/64."""
    whole = quantised(read_table(spark, data_dir, "embeddings"), steps=64).where(F.size("vector") == 64)
    return cluster_vectors(written(whole, "whole-vectors"), k=16, rounds=3).drop("centroid")
