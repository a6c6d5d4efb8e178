"""Search a table of vectors in blocks: every block of queries meets every block of the index.

Blocks are dealt by a hash of the id and hold a bounded number of vectors, so neither the
vectors nor the queries ever come together in one task. Queries fill blocks of their own, so
an index block is read once for thousands of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
_INDEX = "dim int, block long, vectors long, index binary"


def usable(embeddings: DataFrame, zero: bool) -> DataFrame:
    """vec_id and embedding (double) of the vectors that can be searched.

    Vectors that are null or empty, or hold a null or non-finite component, take no part; all-zero
    ones only if ``zero``. Rows without vec_id take no part either.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    vectors = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return vectors if zero else vectors.where(F.exists("embedding", lambda x: x != 0))


def pivots(vectors: DataFrame, most: int) -> dict[int, np.ndarray]:
    """By dimension up to ``most`` vectors that lie far apart, the same ones on every run.

    They are picked one by one, each the farthest from those before it, out of the
    ``8 * most`` vectors whose ids hash lowest. A dense cluster so gets few of them.
    """
    found = {}
    for dim, _ in vectors.groupBy(F.size("embedding")).count().collect():
        sample = vectors.where(F.size("embedding") == dim).orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * most)
        rows = np.array([row.embedding for row in sample.collect()])
        chosen, gap = [0], ((rows - rows[0])**2).sum(axis=1)
        while len(chosen) < most and gap.max() > 0:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, ((rows - rows[chosen[-1]])**2).sum(axis=1))
        found[dim] = rows[chosen]
    return found


def search(vectors: DataFrame, queries: Column, build: Callable, find: Callable, k: int) -> DataFrame:
    """The ``k`` best candidates of every query, over all blocks.

    ``build(ids, vectors)`` makes a block's index, as a dict of arrays; ``find(index, ids,
    vectors)`` yields (ids, scores) for each query, best first. A query never finds itself.
    Vectors are compared with those of their own dimension.
    """
    sizes = vectors.agg(F.count(F.lit(1)), F.count_if(queries)).first()
    blocks, query_blocks = (max(1, -(-size // BLOCK_ROWS)) for size in sizes)

    def dealt(rows, among):
        block = F.pmod(F.xxhash64("vec_id"), F.lit(among))
        return rows.select(F.size("embedding").alias("dim"), block.alias("block"), "vec_id", "embedding")

    def pack(make):
        def packed(key, table):
            ids = table["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            rows = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            content = _packed(make(ids[order], rows[order]))
            return pa.table({"dim": pa.array([key[0].as_py()], pa.int32()), "block": pa.array([key[1].as_py()], pa.int64()),
                             "vectors": pa.array([len(ids)], pa.int64()), "index": pa.array([content], pa.binary())})

        return packed

    index = dealt(vectors, blocks).groupBy("dim", "block").applyInArrow(pack(build), _INDEX)
    asked = (dealt(vectors.where(queries), query_blocks).groupBy("dim", "block").applyInArrow(pack(lambda ids, rows: {"ids": ids, "rows": rows}), _INDEX)
             .select("dim", F.col("index").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))

    def answer(batches):
        for batch in batches:
            for one, other in zip(batch.column(0), batch.column(1)):
                there, here = _unpacked(one.as_py()), _unpacked(other.as_py())
                found = [(query, i, s) for query, (ids, scores) in zip(here["ids"].tolist(), find(there, here["ids"], here["rows"]))
                         for i, s in zip(ids.tolist(), scores.tolist())]
                columns = zip(*found) if found else [[]] * 3
                kinds = pa.int64(), pa.int64(), pa.float64()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                                 names=["query_id", "vec_id", "score"])

    # Spark takes the queries for small, as it measures them before they are repeated for each block.
    pairs = asked.hint("merge").join(index, ["dim", "block"]).select("index", "queries")
    found = pairs.mapInArrow(answer, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first row of each distinct vector, members sorted by vector, start of each one's members)."""
    _, first, place = np.unique(rows, axis=0, return_index=True, return_inverse=True)
    members = np.argsort(place, kind="stable")
    return first, members, np.concatenate([[0], np.cumsum(np.bincount(place, minlength=len(first)))])


def best_members(own: int, ids: np.ndarray, starts: np.ndarray, chosen: np.ndarray, scores: np.ndarray, k: int):
    """The ``k`` best (ids, scores) among the members of the chosen distinct vectors, without ``own``.

    ``ids`` are sorted within each vector's members, so ``k + 1`` of each are enough.
    """
    top = np.flatnonzero(scores >= np.partition(scores, -(k + 1))[-(k + 1)]) if len(scores) > k + 1 else np.arange(len(scores))
    found = [(ids[starts[c]: min(starts[c + 1], starts[c] + k + 1)], s) for c, s in zip(chosen[top], scores[top])]
    all_ids = np.concatenate([i for i, _ in found]) if found else np.empty(0, np.int64)
    all_scores = np.repeat([s for _, s in found], [len(i) for i, _ in found]) if found else np.empty(0)
    others = all_ids != own
    all_ids, all_scores = all_ids[others], all_scores[others]
    order = np.lexsort((all_ids, -all_scores))[:k]
    return all_ids[order], all_scores[order]


def _packed(arrays: dict[str, np.ndarray]) -> bytes:
    sink = pa.BufferOutputStream()
    for name, values in arrays.items():
        tensor = np.ascontiguousarray(values)
        head = f"{name}|{tensor.dtype.str}|{','.join(map(str, tensor.shape))}\n".encode()
        sink.write(head)
        sink.write(tensor.tobytes())
    return sink.getvalue().to_pybytes()


def _unpacked(content: bytes) -> dict[str, np.ndarray]:
    arrays, at = {}, 0
    while at < len(content):
        stop = content.index(b"\n", at)
        name, kind, shape = content[at:stop].decode().split("|")
        shape = tuple(map(int, shape.split(",")))
        arrays[name] = np.frombuffer(content, kind, math.prod(shape), stop + 1).reshape(shape)
        at = stop + 1 + arrays[name].nbytes
    return arrays
