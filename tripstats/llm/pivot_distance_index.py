"""Exact top-k inner products through a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it, and sorted by that key;
runs of the order are annuli around a pivot. By the triangle inequality a query's distance to
an annulus is at least the gap between the query's distance to the pivot and the annulus, which
limits the inner products inside. Annuli are visited from the most promising one outwards, each
by all the queries together for which it can still hold a better vector.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.llm.corpus import read_table
from tripstats.llm.vector_blocks import best_members, distinct_rows, pivots, search, usable

PIVOTS = 16
ANNULUS = 256
SCALE = 256


def top_inner_products(embeddings: DataFrame, queries: Column, k: int = 5, scale: int = SCALE) -> DataFrame:
    """query_id, rank, vec_id and score: per query the ``k`` largest integer inner products.

    Components are first turned into floor(scale * x). Ties go to the smaller vec_id. Null vectors
    and those with null or non-finite components take no part. Scores are exact below 2**53.
    """
    vectors = usable(embeddings, zero=True).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")))
    chosen = pivots(vectors, PIVOTS)

    def distances(rows: np.ndarray) -> np.ndarray:
        near = chosen[rows.shape[1]]
        squares = (rows**2).sum(axis=1)[:, None] + (near**2).sum(axis=1) - 2 * rows @ near.T
        return np.sqrt(np.maximum(squares, 0))

    def build(ids, rows):
        first, members, starts = distinct_rows(rows)
        to_pivots = distances(rows[first])
        pivot = to_pivots.argmin(axis=1)
        distance = to_pivots[np.arange(len(first)), pivot]
        order = np.lexsort((distance, pivot))
        pivot, distance, norm = pivot[order], distance[order], (rows[first][order]**2).sum(axis=1)
        turns = np.flatnonzero(np.diff(pivot)) + 1
        edges = np.unique(np.concatenate([np.arange(a, b, ANNULUS) for a, b in zip([0, *turns], [*turns, len(pivot)])]))
        last = np.concatenate([edges[1:], [len(pivot)]])
        return {"ids": ids[members], "starts": starts, "order": order, "rows": rows[first][order], "from": edges, "to": last,
                "pivot": pivot[edges], "near": distance[edges], "far": distance[last - 1],
                "norm": np.maximum.reduceat(norm, edges)}

    def find(index, ids, rows):
        own_distances = distances(rows)[:, index["pivot"]]
        gap = np.maximum(0, np.maximum(index["near"] - own_distances, own_distances - index["far"]) - 1e-3)
        most = ((rows**2).sum(axis=1)[:, None] + index["norm"] - gap**2) / 2 + 0.5
        best = np.full((len(rows), k + 1), -np.inf)
        least, hits = best[:, 0].copy(), []
        for annulus in np.argsort(-most.max(axis=0)).tolist():
            asking = np.flatnonzero(~(most[:, annulus] < least))
            if not len(asking):
                continue
            a, b = index["from"][annulus], index["to"][annulus]
            scores = rows[asking] @ index["rows"][a:b].T
            best[asking] = np.partition(np.hstack([best[asking], scores]), -(k + 1), axis=1)[:, -(k + 1):]
            least[asking] = best[asking].min(axis=1)
            query, place = np.nonzero(~(scores < least[asking, None]))
            hits.append((asking[query], index["order"][a + place], scores[query, place]))
        query, members, scores = map(np.concatenate, zip(*hits))
        kept = np.flatnonzero(~(scores < least[query]))
        kept = kept[np.argsort(query[kept], kind="stable")]
        ends = np.cumsum(np.bincount(query[kept], minlength=len(rows)))[:-1]
        for own, chosen_rows in zip(ids.tolist(), np.split(kept, ends)):
            yield best_members(own, index["ids"], index["starts"], members[chosen_rows], scores[chosen_rows], k)

    found = search(vectors, queries, build, find, k)
    return found.withColumn("score", F.col("score").cast("long"))


def run_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
