"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every text becomes a set of word shingles, a MinHash sketch and band keys. Texts with
   equal sets form a class, and only its smallest doc_id goes on.
2. In each band bucket the document that shares most buckets with others leads, and is paired
   with the rest. That is mostly the text that the others were copied from, so a group of
   thousands of copies comes together without comparing all pairs.
3. Sketches of a pair are compared in batches. After each batch the pair is dropped if the
   posterior probability that its similarity reaches the threshold is below
   ``miss_probability``; survivors are decided on their full shingle sets.
4. Pairs that share a bucket and are still in different components are then checked too, so
   that no link is lost to the choice of leaders. Most of them differ too much already by the
   parities of their sets, which are compared inside the join, so such pairs are never made.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.llm.byte_hashing import mixed, shingle_sets
from tripstats.llm.components import connected_components
from tripstats.llm.corpus import read_table, saved

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS, BAND_ROWS = 40, 6
BATCH = 40
PARITY_WORDS = 16
SKETCHES = "doc_id long, n_shingles long, set_id binary, sketch binary, bands array<long>"
SETS = "doc_id long, shingles binary, size long, parity array<long>"


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    similarity_percent: int = SIMILARITY_PERCENT, miss_probability: float = 1e-6) -> DataFrame:
    """Per document n_shingles, component_id and kept (true for one document a component).

    Documents are linked if their shingle sets' Jaccard similarity reaches the threshold;
    component_id is the smallest doc_id that links lead to. Texts that are null, empty or
    without words are linked with nothing. A row without doc_id is kept, with a null
    component. Rows that repeat a doc_id get the same component.
    """
    sketches = saved(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                     .mapInArrow(_sketcher(shingle_words), SKETCHES), "sketches")
    worded = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = worded.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    firsts = worded.join(classes, "set_id").where("doc_id = first_id").select("doc_id", "sketch", "bands")

    keyed = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = saved(keyed.join(shared, "band"), "buckets")
    company = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    leaders = (members.join(company, "doc_id").groupBy("band")
               .agg(F.max(F.struct("company", (-F.col("doc_id")).alias("id")))["id"].alias("id"))
               .select("band", (-F.col("id")).alias("leader")))
    members = saved(members.select("band", "doc_id").join(leaders, "band"), "led-buckets")

    involved = members.select("doc_id").distinct()
    sets = saved(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                 .join(involved, "doc_id", "left_semi").mapInArrow(_shingler(shingle_words), SETS), "shingle-sets")
    sketch_of = firsts.select("doc_id", "sketch")

    def links(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
        likely = _paired(ordered, sketch_of, "sketch").mapInArrow(
            _posterior_filter(similarity_percent / 100, miss_probability), "a long, b long")
        return saved(_paired(likely, sets, "shingles").mapInArrow(_exact_filter(similarity_percent), "a long, b long"),
                     "near-duplicate-links")

    by_leader = links(members.select(F.col("leader").alias("a"), F.col("doc_id").alias("b")))
    found = connected_components(by_leader)
    rest = links(_split_pairs(members, found, sets, similarity_percent))
    if not rest.isEmpty():
        found = connected_components(by_leader.unionAll(rest))

    classes = (classes.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("set_id", F.coalesce("component", "first_id").alias("component_id")))
    joined = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (joined.join(classes, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _split_pairs(members: DataFrame, found: DataFrame, sets: DataFrame, similarity_percent: int) -> DataFrame:
    """Pairs within a bucket that are in different components so far and may yet be linked.

    A bucket's leader has met all others, so one side of each pair comes from outside the
    leader's component; in a large group of copies those are few. Each parity bit in which
    two sets differ stands for at least one shingle that only one of them holds, and linked
    sets of n and m shingles have at most (n + m) * (100 - s) / (100 + s) such shingles.
    """
    known = (members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("band", "leader", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    of_leader = known.where("doc_id = leader").select("band", F.col("component").alias("main")).distinct()
    known = known.where("doc_id <> leader").join(of_leader, "band")
    outside = known.where("component <> main")
    other = known.join(outside.select("band").distinct(), "band", "left_semi")
    parities = sets.select("doc_id", "size", "parity")
    a, b = (side.join(parities, "doc_id").select("band", "doc_id", "component", "size", "parity").alias(name)
            for side, name in ((outside, "a"), (other, "b")))
    differing = sum((F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    close = differing * (100 + similarity_percent) <= (F.col("a.size") + F.col("b.size")) * (100 - similarity_percent)
    return (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.component") != F.col("b.component")) & close)
            .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")))


def _paired(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("doc_id").alias(side), F.col(name).alias(f"{name}_{side}")), side)
    return pairs.select("a", "b", f"{name}_a", f"{name}_b")


def _sketcher(shingle_words: int):
    n = BANDS * BAND_ROWS
    random = np.random.default_rng(7)
    factors = (random.integers(0, 2**31, n) * 2 + 1).astype(np.uint32)
    masks = random.integers(0, 2**32, n, dtype=np.uint64).astype(np.uint32)
    weights = random.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(shingles: np.ndarray) -> np.ndarray:
        least = np.full(n, 2**32 - 1, np.uint32)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(short), 512):
            values = (short[i: i + 512, None] ^ masks) * factors
            np.minimum(least, values.min(axis=0), out=least)
        return least

    def sketch(batches):
        for batch in batches:
            sizes, set_ids, signatures = [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(shingles))
                sums = (mixed(shingles).sum(dtype=np.uint64), mixed(shingles ^ np.uint64(_SECOND)).sum(dtype=np.uint64))
                set_ids.append(b"".join(int(x).to_bytes(8, "little") for x in (*sums, len(shingles))))
                signatures.append(signature(shingles))
            if not sizes:
                continue
            rows = np.stack(signatures)
            bands = (rows.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64) * weights).sum(axis=2, dtype=np.uint64)
            bands = mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
            low = mixed(rows.astype(np.uint64)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.binary()),
                 pa.array([row.tobytes() for row in low], pa.binary()), lists],
                names=["doc_id", "n_shingles", "set_id", "sketch", "bands"])

    return sketch


_SECOND = 0x5851F42D4C957F2D


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of 64 * PARITY_WORDS classes of hashes, whether a set holds an odd number of them."""
    bits = 64 * PARITY_WORDS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _shingler(shingle_words: int):
    def shingle(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), shingle_words))
            odd = np.concatenate([np.empty(0, np.int64), *map(parities, sets)])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * PARITY_WORDS, pa.int32()), pa.array(odd))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in sets], pa.binary()),
                 pa.array([len(x) for x in sets], pa.int64()), lists],
                names=["doc_id", "shingles", "size", "parity"])

    return shingle


def least_matches(compared: int, threshold: float, miss_probability: float) -> int:
    """The fewest matches among ``compared`` values that keep a pair in play.

    With a uniform prior, similarity after m matches of n is Beta(m + 1, n - m + 1), and the
    chance that it reaches t equals that of at most m successes in n + 1 trials of chance t.
    """
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= miss_probability:
            return m
    return compared


def _posterior_filter(threshold: float, miss_probability: float):
    steps = [(n, least_matches(n, threshold, miss_probability)) for n in range(BATCH, BANDS * BAND_ROWS + 1, BATCH)]

    def likely(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in batch.columns[2:4])
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, int)
            for stop, least in steps:
                matches[alive] += (a[alive, stop - BATCH: stop] == b[alive, stop - BATCH: stop]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield batch.select([0, 1]).take(pa.array(alive))

    return likely


def _exact_filter(similarity_percent: int):
    def linked(batches):
        for batch in batches:
            keep = []
            for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3))):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * both >= similarity_percent * (len(a) + len(b) - both):
                    keep.append(i)
            yield batch.select([0, 1]).take(pa.array(keep, pa.int64()))

    return linked


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents on shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)
