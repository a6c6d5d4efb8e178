"""Exact k-means with centroids looked up through a zone map.

Vectors are put in the order of a Hilbert curve and cut into blocks of neighbours. A block keeps
the smallest and largest value of each component, its sum and its squares. From the box alone
follows which centroids can be nearest to any vector in it: a centroid goes when another one is
nearer in the box's worst corner. Only those left are compared with the block's vectors, and
with a single one left the block's sums stand for its vectors. All arithmetic is on integers, so
results do not depend on the order of rows or tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.llm.corpus import read_table, saved
from tripstats.llm.vector_blocks import usable

SCALE = 1024
BLOCK_ROWS = 1024
#: The curve runs through this many directions, each cut into 2**CURVE_BITS cells.
DIRECTIONS, CURVE_BITS = 8, 7
#: Vectors that the directions are fitted on.
SAMPLE = 4096
#: Components beyond this have squared distances that no long can hold.
LARGEST = 2**27
_BLOCKS = "vec_ids array<long>, vectors binary, low array<long>, high array<long>, total array<long>, squares long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on a Hilbert curve of rows of cell numbers below ``2**bits``.

    Skilling's method: undo the turns of the sub-cubes from the coarsest level down, apply the
    Gray code, and interleave the bits.
    """
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turns = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turns ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turns
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            keys = (keys << 1) | ((row >> level) & 1)
    return keys


def candidates(centroids: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector within the box, ties included."""
    gap = centroids[:, None] - centroids[None]
    norms = (centroids**2).sum(axis=1)
    lead = 2 * (np.where(gap > 0, high, low) * gap).sum(axis=2) + norms[None] - norms[:, None]
    number = np.arange(len(centroids))
    beaten = (lead < 0) | (lead == 0) & (number[None] < number[:, None])
    return np.flatnonzero(~beaten.any(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(centroid, squared distance) of each vector among the chosen centroids, ties to the smaller."""
    peak = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    kind = np.float64 if 4 * peak**2 * vectors.shape[1] < 2**53 else np.int64
    rows, middles = vectors.astype(kind), centroids[chosen].astype(kind)
    squares = (rows**2).sum(axis=1)[:, None] - 2 * (rows @ middles.T) + (middles**2).sum(axis=1)
    best = squares.argmin(axis=1)
    return chosen[best], squares[np.arange(len(rows)), best].astype(np.int64)


def zone_map(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of neighbouring integer ``vectors`` (vec_id, embedding) with their boxes and sums, saved."""
    sample = np.array([row.embedding for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()], float)
    if len(sample):
        middle = sample.mean(axis=0)
        directions = np.linalg.svd(sample - middle, full_matrices=False)[2][:DIRECTIONS].T
        low, high = np.quantile((sample - middle) @ directions, (0.01, 0.99), axis=0)

    def keyed(batches):
        for batch in batches:
            rows = _matrix(batch.column(1))
            if len(rows):
                shares = ((rows - middle) @ directions - low) / np.where(high > low, high - low, 1)
                cells = np.clip(shares * 2**CURVE_BITS, 0, 2**CURVE_BITS - 1).astype(np.int64)
                yield batch.append_column("place", pa.array(hilbert_keys(cells, CURVE_BITS)))

    def packed(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                rows = _matrix(part.column(1))
                if np.abs(rows).max() > LARGEST:
                    raise ValueError(f"vector components beyond {LARGEST} after scaling have no exact distances")
                yield pa.RecordBatch.from_pylist([{
                    "vec_ids": part.column(0).to_pylist(), "vectors": rows.astype(np.int32).tobytes(), "low": rows.min(axis=0).tolist(),
                    "high": rows.max(axis=0).tolist(), "total": rows.sum(axis=0).tolist(), "squares": int((rows**2).sum())}], _SCHEMA)

    placed = vectors.mapInArrow(keyed, "vec_id long, embedding array<long>, place long")
    # The id as second key spreads a vector with very many copies over several tasks.
    ordered = placed.repartitionByRange("place", F.xxhash64("vec_id")).sortWithinPartitions("place")
    return saved(ordered.mapInArrow(packed, _BLOCKS), "vector-blocks")


_SCHEMA = pa.schema([("vec_ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("low", pa.list_(pa.int64())),
                     ("high", pa.list_(pa.int64())), ("total", pa.list_(pa.int64())), ("squares", pa.int64())])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def _blocks(batches):
    """(ids, vectors, low, high, total, squares) of each block."""
    for batch in batches:
        for ids, vectors, low, high, total, squares in zip(*batch.columns):
            bounds = [np.array(x.as_py(), np.int64) for x in (low, high, total)]
            yield ids.values, np.frombuffer(vectors.as_py(), np.int32).reshape(-1, len(bounds[0])), *bounds, squares.as_py()


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per centroid the count, the summed distance and the summed components of its vectors."""
    k, dims = centroids.shape

    def part(batches):
        sums = np.zeros((k, dims + 2), np.int64)
        for ids, vectors, low, high, total, squares in _blocks(batches):
            chosen = candidates(centroids, low, high)
            if len(chosen) == 1:
                middle = centroids[chosen[0]]
                distance = squares - 2 * int(total @ middle) + len(ids) * int(middle @ middle)
                sums[chosen[0]] += np.concatenate([[len(ids), distance], total])
                continue
            cluster, distance = nearest(vectors, centroids, chosen)
            for c in np.unique(cluster).tolist():
                own = cluster == c
                sums[c] += np.concatenate([[own.sum(), distance[own].sum()], vectors[own].sum(axis=0, dtype=np.int64)])
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int32()), pa.array(sums.ravel())], names=["place", "value"])

    sums = np.zeros(k * (dims + 2), np.int64)
    for place, value in blocks.mapInArrow(part, "place int, value long").groupBy("place").agg(F.sum("value")).collect():
        sums[place] = value
    sums = sums.reshape(k, -1)
    return sums[:, 0], sums[:, 1], sums[:, 2:]


def fit_centroids(blocks: DataFrame, centroids: np.ndarray, rounds: int) -> np.ndarray:
    """Move each centroid ``rounds`` times to the floored mean of its vectors; empty ones stay."""
    for _ in range(rounds):
        counts, _, totals = cluster_sums(blocks, centroids)
        moved = np.where(counts[:, None] > 0, totals // np.maximum(counts, 1)[:, None], centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    return centroids


def assign(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster (number of the nearest centroid) and distance (squared) of every vector."""

    def part(batches):
        for ids, vectors, low, high, *_ in _blocks(batches):
            cluster, distance = nearest(vectors, centroids, candidates(centroids, low, high))
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(part, "vec_id long, cluster int, distance long")


def cluster_vectors(embeddings: DataFrame, dims: int, order: Column, k: int = 8, rounds: int = 10, scale: int = SCALE) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """(assignment, centroids, summed distance per centroid) of k-means over floor(scale * x).

    Vectors with another number of components than ``dims``, with null or non-finite ones, or
    without vec_id take no part. The centroids start as the first ``k`` vectors by ``order``; there are
    fewer if the table is smaller. Repeated rows all count. Without vectors the result is empty.
    """
    vectors = usable(embeddings, zero=True).where(F.size("embedding") == dims).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x * scale)))
    first = vectors.orderBy(order, "vec_id", "embedding").limit(k).collect()
    centroids = np.array([row.embedding for row in first], np.int64).reshape(len(first), dims)
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids, np.zeros(0, np.int64)
    blocks = zone_map(vectors)
    centroids = fit_centroids(blocks, centroids, rounds)
    return assign(blocks, centroids), centroids, cluster_sums(blocks, centroids)[1]


def run_cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector of 64 components, with the spread of its cluster and of all."""
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    assigned, centroids, spread = cluster_vectors(read_table(spark, data_dir, "embeddings"), 64, order)
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    of_cluster = lambda values, kind: F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster") + 1)
    return assigned.select("*", of_cluster(spread.tolist(), "long").alias("cluster_inertia"),
                           F.lit(int(spread.sum())).cast("long").alias("inertia"), of_cluster(names, "string").alias("centroid_sha256"))
