"""Exact k-means over integer vectors, with bounds that spare most distance computations.

Each vector remembers its nearest and second-nearest centroid, an upper bound on the distance to the
first and a lower bound on that to all others. Bounds move with the centroids; while they don't
cross, nothing is computed. Otherwise the search starts from the closer of the two remembered
centroids and takes its neighbours by rising distance. A centroid can only be among the two nearest
if it lies in a ball around that start, whose radius shrinks with every closer one found. What is
left is compared by exact integer distances, and equal ones by the centroid's number.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.session import materialize

#: Components beyond this are cut to it, so that squared distances fit 64 bits.
LIMIT = 1 << 27
_FAR = np.iinfo(np.int64).max
_STATE = "vec_id bigint, vector array<int>, cluster int, second int, upper double, lower double"
_NAMES = [part.split()[0] for part in _STATE.split(", ")]


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, row by row."""
    gap = vectors - centroids
    return np.einsum("ij,ij->i", gap, gap)


class Neighbours:
    """The centroids of a round (a row each), and of each one all others by rising distance."""

    def __init__(self, centroids: np.ndarray, moved: np.ndarray) -> None:
        self.centroids, self.moved = centroids, moved
        gaps = np.sqrt(np.stack([squared(centroids, c) for c in centroids]).astype(np.float64))
        np.fill_diagonal(gaps, -1)
        self.order = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        self.half = self.gaps[:, 0] / 2 if len(centroids) > 1 else np.full(1, np.inf)
        self.most = np.array([np.delete(moved, i).max(initial=0) for i in range(len(centroids))])


def _slack(x: np.ndarray) -> np.ndarray:
    """Slightly more, so that rounding never hides a centroid."""
    return x * (1 + 1e-12) + 1e-6


def assign(vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray, near: Neighbours):
    """(cluster, second, upper, lower) of every vector for the centroids in ``near``."""
    cluster, second = cluster.copy(), second.copy()
    upper, lower = upper + near.moved[cluster], lower - near.most[cluster]
    enough = np.maximum(lower, near.half[cluster])
    open_ = np.flatnonzero(_slack(upper) >= enough)
    upper[open_] = np.sqrt(squared(vectors[open_], near.centroids[cluster[open_]]).astype(np.float64))
    open_ = open_[_slack(upper[open_]) >= enough[open_]]
    own = squared(vectors[open_], near.centroids[cluster[open_]])
    other = squared(vectors[open_], near.centroids[second[open_]])
    other[second[open_] == cluster[open_]] = _FAR
    swap = (other < own) | (other == own) & (second[open_] < cluster[open_])
    start, runner = np.where(swap, second[open_], cluster[open_]), np.where(swap, cluster[open_], second[open_])
    first_at, second_at = np.where(swap, other, own), np.where(swap, own, other)
    for center in np.unique(start):
        rows = np.flatnonzero(start == center)
        d1, d2, i1, i2 = first_at[rows], second_at[rows], start[rows], runner[rows]
        reach, points = np.sqrt(d1.astype(np.float64)), vectors[open_[rows]]
        live = np.arange(len(rows))
        for number, gap in zip(near.order[center], near.gaps[center]):
            live = live[_slack(reach[live] + np.sqrt(d2[live].astype(np.float64))) >= gap]
            if not len(live):
                break
            at = squared(points[live], near.centroids[number])
            first = (at < d1[live]) | (at == d1[live]) & (number < i1[live])
            new, closer = live[first], ~first & (at < d2[live]) & (number != i1[live])
            d2[new], i2[new], d1[new], i1[new] = d1[new], i1[new], at[first], number
            d2[live[closer]], i2[live[closer]] = at[closer], number
        cluster[open_[rows]], second[open_[rows]] = i1, i2
        upper[open_[rows]], lower[open_[rows]] = np.sqrt(d1.astype(np.float64)), np.sqrt(d2.astype(np.float64))
    return cluster, second, upper, lower


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _assigned(state: DataFrame, near: Neighbours) -> DataFrame:
    shared, width = state.sparkSession.sparkContext.broadcast(near), near.centroids.shape[1]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = [batch.column(c).to_numpy(zero_copy_only=False) for c in _NAMES[2:]]
            found = assign(_matrix(batch.column("vector"), width), *bounds, shared.value)
            yield pa.record_batch([batch.column("vec_id"), batch.column("vector"), *map(pa.array, found)], _NAMES)

    return state.mapInArrow(step, _STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    width = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            order = np.argsort(cluster, kind="stable")
            found, first, counts = np.unique(cluster[order], return_index=True, return_counts=True)
            if len(found):
                sums = np.add.reduceat(_matrix(batch.column("vector"), width)[order], first)
                yield pa.record_batch([pa.array(found), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = state.select("cluster", "vector").mapInArrow(add, "cluster int, n bigint, sums array<bigint>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    out = centroids.copy()
    for row in totals.collect():  # one row a centroid
        out[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return out


def integer_vectors(rows: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, vector) of the rows (vec_id, embedding) with exactly ``width`` components, all finite.

    A component x becomes floor(scale * x), cut to ``LIMIT``. Other columns are left out.
    """
    kept = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x * float(scale)), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
    return kept.filter((F.size("embedding") == width) & finite).select("vec_id", whole.alias("vector"))


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance) of every vector, the final centroids).

    ``vectors``: (vec_id, vector); ``centroids``: the first ones, a row each. After ``rounds`` rounds
    of assigning and averaging, vectors are assigned once more. distance is squared; of equally near
    centroids the smaller number wins. A round keeps the state of the one before on the executors
    until it is done; what is lost there is computed again from the input, without a shuffle.
    """
    spark = vectors.sparkSession
    start = [F.lit(0).alias("cluster"), F.lit(0).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")]
    state, moved, held = vectors.select("vec_id", "vector", *start), np.zeros(len(centroids)), None
    for _ in range(rounds):
        state = _assigned(state, Neighbours(centroids, moved)).persist()
        after = _means(state, centroids)
        moved, centroids = np.sqrt(squared(after, centroids).astype(np.float64)), after
        if held is not None:
            held.unpersist()
        held = state
    shared = spark.sparkContext.broadcast(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            at = squared(_matrix(batch.column("vector"), shared.value.shape[1]), shared.value[cluster])
            yield pa.record_batch([batch.column("vec_id"), batch.column("cluster"), pa.array(at)], ["vec_id", "cluster", "distance"])

    last = _assigned(state, Neighbours(centroids, moved)).select("vec_id", "vector", "cluster")
    found = materialize(last.mapInArrow(measure, "vec_id bigint, cluster int, distance bigint"), "clusters")
    if held is not None:
        held.unpersist()
    return found, centroids


def embedding_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """All embeddings' clusters, with the inertia of each and a digest of its centroid.

    The first centroids are the vectors with the lowest hashes of seed and id. An inertia that
    doesn't fit 64 bits is null.
    """
    vectors = integer_vectors(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")), width, scale)
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.select(code.alias("code"), "vector").orderBy("code", "vector").limit(clusters).collect()
    columns = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, " + columns.split(", ", 1)[1])
    found, centroids = cluster_vectors(vectors, np.array([row["vector"] for row in first], dtype=np.int64), rounds)
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()  # one row a cluster
    total = sum(int(row["sum"]) for row in sums)

    def fits(value: int) -> int | None:
        return value if value <= _FAR else None

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(row["cluster"], fits(int(row["sum"])), fits(total), digests[row["cluster"]]) for row in sums]
    return found.join(F.broadcast(spark.createDataFrame(facts, columns)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
