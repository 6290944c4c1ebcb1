"""k-means over integer vectors that finds nearest centroids through few-bit cells (a VA-file).

Each component of a vector is stored a second time as the number of the cell
that it lies in.  For each centroid, lookup tables turn the cells of a vector
into an interval that holds its distance.  Where one interval lies below all
others, the nearest centroid is known without the vector itself; only vectors
with overlapping intervals, and those that change their cluster, are fetched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import written

#: Bits of a cell's number.
CELL_BITS = 5

#: Vectors with the smallest hashes, from which cells get their bounds.  Any bounds give the same clusters.
SAMPLE_VECTORS = 1000

#: Components beyond this size count as this large, so that squared distances stay exact in 64 bits.
LARGEST = 2 ** 27


class Cells:
    """Cells of each dimension, with the smallest and largest component that each can hold."""

    def __init__(self, sample: np.ndarray, lowest: np.ndarray, highest: np.ndarray):
        cells = 2 ** CELL_BITS
        self.starts = np.quantile(sample, np.arange(1, cells) / cells, axis=0, method="nearest")
        self.lowest = np.minimum(np.vstack([lowest, self.starts]), highest)
        self.highest = np.maximum(np.vstack([self.starts - 1, highest]), lowest)

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """The cells of each vector, ``CELL_BITS`` bits for each component."""
        cells = np.stack([np.searchsorted(s, x, side="right") for s, x in zip(self.starts.T, vectors.T)], axis=1)
        bits = (cells[:, :, None] >> np.arange(CELL_BITS)) & 1
        return np.packbits(bits.astype(np.uint8).reshape(len(cells), -1), axis=1)

    def candidates(self, packed: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Which centroids can be nearest to each vector, as a matrix.

        |v - c|^2 differs from |c|^2 - 2 v (c - m) by the same amount for all c.
        With m in the middle of the centroids, the second form has the narrower intervals.
        """
        size = centroids.shape[1]
        bits = np.unpackbits(packed, axis=1, count=size * CELL_BITS).reshape(-1, size, CELL_BITS)
        cells = (bits.astype(np.int64) << np.arange(CELL_BITS)).sum(axis=2)
        from_middle = centroids - np.rint(centroids.mean(axis=0)).astype(np.int64)
        ends = [-2 * x[:, :, None] * from_middle.T for x in (self.lowest, self.highest)]
        least, most = np.minimum(*ends), np.maximum(*ends)
        nearest = farthest = (centroids ** 2).sum(axis=1)
        for d in range(size):
            nearest, farthest = nearest + least[cells[:, d], d], farthest + most[cells[:, d], d]
        return nearest <= farthest.min(axis=1)[:, None]


def _matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=kind)


def _packed_rows(matrix: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in matrix], pa.binary())


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _choices(labelled: DataFrame, cells: Cells, centroids: np.ndarray) -> DataFrame:
    """For each vector its cluster so far, the new one if the cells decide it (else -1), and the centroids left."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left = cells.candidates(_unpacked(batch.column("cells")), centroids)
                decided = np.where(left.sum(axis=1) == 1, left.argmax(axis=1), -1)
                yield pa.record_batch([batch.column("row"), batch.column("cluster"), pa.array(decided, pa.int32()),
                                       _packed_rows(np.packbits(left, axis=1))], ["row", "cluster", "decided", "left"])

    return labelled.mapInArrow(bound, "row long, cluster int, decided int, left binary")


def _settled(fetched: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The nearest of the centroids left to each fetched vector, and its squared distance.

    Rows without ``row`` hold, for each partition, by how much the number and the sum of a cluster's vectors change.
    """
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "vec_id", "cluster", "distance", "added", "sums"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        added, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, before = _matrix(batch.column("vector")), batch.column("cluster").to_numpy()
            left = np.unpackbits(_unpacked(batch.column("left")), axis=1, count=len(centroids)).astype(bool)
            distances = np.full(left.shape, np.iinfo(np.int64).max)
            for k, centroid in enumerate(centroids):
                distances[left[:, k], k] = ((vectors[left[:, k]] - centroid) ** 2).sum(axis=1)
            now = distances.argmin(axis=1)
            for k in range(len(centroids)):
                come, gone = (now == k) & (before != k), (now != k) & (before == k)
                added[k] += come.sum() - gone.sum()
                sums[k] += vectors[come].sum(axis=0) - vectors[gone].sum(axis=0)
            nothing = [None] * len(now)
            yield pa.record_batch([pa.array(x, t) for x, t in zip(
                [batch.column("row"), batch.column("vec_id"), now, distances.min(axis=1), nothing, nothing], kinds)], names)
        nothing = [None] * len(centroids)
        yield pa.record_batch([pa.array(x, t) for x, t in zip(
            [nothing, nothing, range(len(centroids)), nothing, added, sums.tolist()], kinds)], names)

    return fetched.mapInArrow(
        settle, "row long, vec_id long, cluster int, distance long, added long, sums array<long>")


def whole_components(embedding: Column, size: int, scale: int) -> Column:
    """floor(scale * x) of each component; null unless there are ``size`` of them, all finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(embedding, lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(
        F.lit(float(LARGEST)), x.cast("double") * scale))).cast("int"))
    return F.when((F.size(embedding) == size) & finite, whole)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Clusters the rows of ``vectors`` (vec_id, vector: array of integers, all of one length).

    The first centroids are the vectors whose ``1:<vec_id>`` has the smallest
    SHA-256 hashes.  In each round every vector joins its nearest centroid (of
    equally near ones that with the smaller number), and each centroid with
    vectors moves to the floor of their mean.  Returns vec_id, cluster and squared
    distance of each row after a last assignment, and the centroids.  Repeated
    rows count as vectors of their own; other columns are ignored; fewer
    vectors than ``clusters`` give as many clusters as there are vectors, and an
    empty table gives no rows.
    """
    stored = written(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), "vector"),
                     "vectors")
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    sample = [r.vector for r in stored.orderBy(digest.asc_nulls_last(), "vector").limit(
        max(SAMPLE_VECTORS, clusters)).select("vector").collect()]
    if not sample:
        return stored.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, 0))
    sample = np.array(sample, np.int64)
    each = [F.col("vector")[d] for d in range(sample.shape[1])]
    extremes = stored.agg(*map(F.min, each), *map(F.max, each)).first()
    cells = Cells(sample, *np.array(extremes, np.int64).reshape(2, -1))
    centroids = sample[:clusters]
    counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([batch.column("row"), _packed_rows(cells.pack(_matrix(batch.column("vector"))))],
                                      ["row", "cells"])

    packed = written(stored.select("row", "vector").mapInArrow(pack, "row long, cells binary"), "vector-cells")
    labels = packed.select("row", F.lit(-1).alias("cluster"))
    for _ in range(rounds):
        choices = written(_choices(packed.join(labels, "row"), cells, centroids), "cluster-choices")
        fetched = choices.where("decided = -1 or decided <> cluster").join(stored, "row")
        settled = written(_settled(fetched, centroids), "cluster-changes")
        for r in settled.where("row is null").groupBy("cluster").agg(
                F.sum("added"), F.array(*[F.sum(F.col("sums")[d]) for d in range(len(each))])).collect():
            counts[r[0]] += r[1]
            sums[r[0]] += np.array(r[2])
        centroids = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        labels = choices.select("row", "decided").join(
            settled.where("row is not null").select("row", "cluster"), "row", "left").select(
            "row", F.coalesce("cluster", "decided").alias("cluster"))
    # Distances are part of the result, so the last assignment needs every vector.
    last = _settled(_choices(packed.join(labels, "row"), cells, centroids).join(stored, "row"), centroids)
    return written(last.where("row is not null").select("vec_id", "cluster", "distance"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of each embedding, with its distance from the centroid and the spread of the clusters."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    found, centroids = cluster_vectors(embeddings.select(
        "vec_id", whole_components(F.col("embedding"), 64, 64).alias("vector")).where("vector is not null"))
    spread = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    totals = spark.createDataFrame(
        [(k, spread[k], sum(spread.values()), ",".join(map(str, centroids[k].tolist()))) for k in spread],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
