"""Approximate nearest neighbours through a permutation index.

A vector is represented by its nearest pivots in order. Each pivot has an inverted file with
its place in every vector's list, or the list's length where it is missing. A query's
candidates are ranked by Spearman's footrule between the two lists, and the best share of
them is ranked again by the exact inner product. Equal vectors are indexed once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.llm.corpus import read_table
from tripstats.llm.vector_blocks import best_members, distinct_rows, pivots, search, usable

PIVOTS, PREFIX = 128, 64
RERANKED_SHARE, LEAST_RERANKED = 0.3, 500
#: Lists that differ by less than this share of the median are always ranked again, so that a
#: dense cluster is searched in full.
CLOSE = 0.7


def nearest_neighbours(embeddings: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score: per query the ``k`` nearest vectors found.

    Nearness is the inner product in double precision; ties go to the smaller vec_id. Null and
    all-zero vectors, and those with null or non-finite components, take no part. Pivots are at
    most ``PIVOTS`` vectors of the table; all vectors are indexed.
    """
    vectors = usable(embeddings, zero=False)
    chosen = pivots(vectors, PIVOTS)

    def places(rows: np.ndarray) -> np.ndarray:
        """For each pivot its place in the lists of all rows."""
        near = np.argsort(-(rows @ chosen[rows.shape[1]].T), axis=1, kind="stable")
        prefix = min(PREFIX, near.shape[1])
        table = np.full(near.shape, prefix, np.int16)
        np.put_along_axis(table, near[:, :prefix], np.arange(prefix, dtype=np.int16)[None].repeat(len(rows), 0), 1)
        return table.T

    def build(ids, rows):
        first, members, starts = distinct_rows(rows)
        return {"ids": ids[members], "starts": starts, "rows": rows[first], "files": places(rows[first])}

    def find(index, ids, rows):
        files, n = index["files"], len(index["rows"])
        prefix = min(PREFIX, len(files))
        reranked = min(n, max(LEAST_RERANKED, int(RERANKED_SHARE * n)))
        for own, row, place in zip(ids.tolist(), rows, places(rows).T):
            candidates = np.arange(n)
            if reranked < n:
                listed = np.flatnonzero(place < prefix)
                footrule = np.abs(files[listed] - place[listed, None]).sum(axis=0, dtype=np.int16)
                ordered = np.partition(footrule, (reranked - 1, n // 2))
                candidates = np.flatnonzero(footrule <= max(ordered[reranked - 1], CLOSE * ordered[n // 2]))
            scores = index["rows"][candidates] @ row
            yield best_members(own, index["ids"], index["starts"], candidates, scores, k)

    return search(vectors, queries, build, find, k)


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
