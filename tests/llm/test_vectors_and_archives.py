"""Vector searches against brute force, and audits of damaged archives."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstats.llm import permutation_index, pivot_distance_index, vector_blocks, warc_fixity


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: a cluster of copies, ties, and unusable ones."""
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(random.normal(size=(900, 8)))]
    rows += [(1000 + i, rows[0][1]) for i in range(60)]
    rows += [(2000, None), (2001, []), (2002, [math.nan] * 8), (2003, [math.inf] * 8), (2004, [0.0] * 8), (2005, [None] * 8), (None, rows[1][1])]
    return spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, rank int")


def expected(vectors, every, k, change, zero):
    rows = {r.vec_id: change(np.array(r.embedding, float)) for r in vectors.collect()
            if r.vec_id is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()
            and (zero or any(r.embedding))}
    return {q: sorted(((-round(float(rows[q] @ x), 9), i) for i, x in rows.items() if i != q))[:k] for q in rows if q % every == 0}


def test_exact_search(vectors):
    found = pivot_distance_index.top_inner_products(vectors, F.col("vec_id") % 50 == 0)
    for query, best in expected(vectors, 50, 5, lambda x: np.floor(256 * x), True).items():
        rows = found.where(F.col("query_id") == query).orderBy("rank").collect() if query in (0, 50, 1000) else None
        assert rows is None or [(-r.score, r.vec_id) for r in rows] == best


def test_approximate_search_finds_nine_in_ten(vectors):
    rows = permutation_index.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).toPandas()
    truth = expected(vectors, 20, 20, lambda x: x, False)
    assert set(rows.query_id) == set(truth) and (rows.groupby("query_id").size() == 20).all()
    hits = sum(len({i for _, i in best} & set(rows.vec_id[rows.query_id == query])) for query, best in truth.items())
    assert hits >= 0.9 * 20 * len(truth)


def test_a_block_is_searched_once_for_many_queries(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 100)
    searches = spark.sparkContext.accumulator(0)

    def find(index, ids, rows):
        searches.add(1)
        for _ in ids:
            yield index["ids"][:1], index["ids"][:1].astype(float)

    usable = vector_blocks.usable(vectors, zero=True)
    queries = F.col("vec_id") % 50 == 0
    found = vector_blocks.search(usable, queries, lambda ids, rows: {"ids": ids}, find, 1)
    asked = usable.where(queries).count()
    assert found.count() == asked
    assert searches.value <= -(-usable.count() // 100) * -(-asked // 100) * usable.select(F.size("embedding")).distinct().count()


def test_audit_finds_each_damaged_record(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").unionByName(
        spark.createDataFrame([(None, None, None), (7, "u", "")], "page_id long, url string, html string"))
    original = warc_fixity.warc_records(pages, per_archive=20).cache()
    places = sorted((r.archive, r.offset) for r in original.select("archive", "offset").collect())
    lost, altered = places[3], places[-2]
    at = lambda place: (F.col("archive") == place[0]) & (F.col("offset") == place[1])
    copy = original.where(~at(lost)).withColumn("record", F.when(at(altered), F.lit(b"?")).otherwise(F.col("record")))
    copy = copy.unionByName(spark.createDataFrame([(999, 5, bytearray(b"new"))], original.schema))
    found = {(r.archive, r.offset): r.damage for r in warc_fixity.audit_copies(original, copy).collect()}
    assert found == {lost: "missing", altered: "altered", (999, 5): "unexpected"}
    assert warc_fixity.audit_copies(original, original).count() == 0
    assert warc_fixity.audit_copies(original.limit(0), original.limit(0)).count() == 0


def test_records_follow_each_other(spark, small_dir):
    rows = warc_fixity.warc_records(spark.read.parquet(f"{small_dir}/pages.parquet")).orderBy("archive", "offset").collect()
    for one, two in zip(rows, rows[1:]):
        assert two.offset == (one.offset + len(one.record) if one.archive == two.archive else 0)
        head, body = bytes(one.record).split(b"\r\n\r\n", 1)
        assert int(head.rsplit(b": ", 1)[1]) == len(body) - 4
