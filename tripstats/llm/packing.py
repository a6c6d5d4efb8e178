"""Pack tokenized documents into as few fixed-length training sequences as possible.

Lengths are at most the sequence capacity, so a histogram of lengths is small whatever the
number of documents. The plan is made on that histogram: for each length, longest first, it
looks for one, two or three lengths that fill the gap exactly and takes the combination as
often as the counts allow; what is left goes best-fit into the smallest gap that holds it.
Spark then ranks the pieces of each length and joins them with the plan.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstats.llm.byte_bpe import ByteBpe
from tripstats.llm.corpus import default_tokenizer, read_table, saved

CAPACITY = 2048
END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLAN = "length long, first_rank long, n long, first_sequence long, offset long"


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """The token ids of every document, ended by ``end_id`` and cut to the capacity.

    Only documents longer than the capacity are cut, into full pieces of which the first may
    be shorter. ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text
    gives one piece holding the end id; a null doc_id is carried through.
    """

    def pieces(batches):
        bpe = ByteBpe(tokenizer_file)
        end = end_id.to_bytes(4, "little")
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = bpe.ids(text.as_py() or "") + end
                total = len(ids) // 4
                start, stop, piece = 0, total % capacity or capacity, 0
                while start < total:
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start: 4 * stop]))
                    start, stop, piece = stop, stop + capacity, piece + 1
                held += len(ids)
                if held > 8_000_000:
                    yield _batch(rows)
                    rows, held = [], 0
        if rows:
            yield _batch(rows)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["doc_id", "piece", "start", "length", "ids"])


class PackingPlan:
    """Fills sequences from counts of lengths; one row places ``n`` pieces of one length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = [0] * (capacity + 1)
        for length, count in counts.items():
            self.left[length] = count
        self.used = [0] * (capacity + 1)
        self.there = sum(1 << n for n, count in enumerate(self.left) if count)
        self.mirror = sum(1 << (capacity - n) for n, count in enumerate(self.left) if count)
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int]] = []

    def run(self) -> list[tuple[int, int, int, int, int]]:
        self._place(self.capacity, self.left[self.capacity], self._open(self.left[self.capacity]), 0)
        for length in range(self.capacity - 1, 0, -1):
            while self.left[length] and (others := self._complement(length)):
                self._fill([length, *others])
        self._best_fit()
        return self.rows

    def _open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def _place(self, length: int, n: int, sequence: int, offset: int) -> None:
        if n:
            self.rows.append((length, self.used[length], n, sequence, offset))
            self.used[length] += n
            self.left[length] -= n
            if not self.left[length]:
                self.there &= ~(1 << length)
                self.mirror &= ~(1 << (self.capacity - length))

    def _fill(self, lengths: list[int]) -> None:
        n = min(self.left[x] // lengths.count(x) for x in lengths)
        sequence, offset = self._open(n), 0
        for x in lengths:
            self._place(x, n, sequence, offset)
            offset += x

    def _pair(self, total: int, taken: list[int]) -> list[int] | None:
        """Two available lengths of this sum, the longer one as long as possible."""
        found = self.there & (self.mirror >> (self.capacity - total)) if total > 1 else 0
        while found:
            longer = found.bit_length() - 1
            if longer * 2 < total:
                return None
            pair = [longer, total - longer]
            if self._available(pair + taken):
                return pair
            found &= ~(1 << longer)
        return None

    def _available(self, lengths: list[int]) -> bool:
        return all(self.left[x] >= lengths.count(x) for x in lengths)

    def _complement(self, length: int) -> list[int] | None:
        """One, two or three available lengths that fill the gap beside ``length`` exactly."""
        gap = self.capacity - length
        if self._available([length, gap]):
            return [gap]
        if pair := self._pair(gap, [length]):
            return pair
        options = self.there & ((1 << max(gap - 1, 0)) - 1)
        while options:
            longest = options.bit_length() - 1
            if longest * 3 < gap:
                return None
            options &= ~(1 << longest)
            if self._available([length, longest]) and (pair := self._pair(gap - longest, [length, longest])):
                return [longest, *pair]
        return None

    def _best_fit(self) -> None:
        gaps: dict[int, list[tuple[int, int]]] = {}
        open_gaps = 0
        for length in range(self.capacity - 1, 0, -1):
            while self.left[length]:
                fitting = open_gaps >> length
                if fitting:
                    gap = length + (fitting & -fitting).bit_length() - 1
                    sequence, n = gaps[gap].pop()
                    took = min(n, self.left[length])
                    if took < n:
                        gaps[gap].append((sequence + took, n - took))
                    elif not gaps[gap]:
                        open_gaps &= ~(1 << gap)
                else:
                    gap = self.capacity
                    took = -(-self.left[length] // (self.capacity // length))
                    sequence = self._open(took)
                self._place(length, took, sequence, self.capacity - gap)
                if rest := gap - length:
                    gaps.setdefault(rest, []).append((sequence, took))
                    open_gaps |= 1 << rest


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; sequences are gapless from 0.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``); other columns are kept. It
    is read twice, so it should be a saved table. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(buckets)))
    counts = saved(keyed.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n")), "piece-lengths")
    histogram = {row[0]: row[1] for row in counts.groupBy("length").agg(F.sum("_n")).collect()}
    plan = PackingPlan(histogram, capacity).run()
    placed = F.broadcast(spark.createDataFrame(plan, PLAN).withColumnRenamed("length", "_length"))

    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = (keyed.withColumn("_row", F.row_number().over(within) - 1)
              .join(starts, ["length", "_bucket"])
              .withColumn("_rank", F.col("_before") + F.col("_row")))
    here = F.col("_rank") - F.col("first_rank")
    return (ranked.join(placed, (F.col("length") == F.col("_length")) & (here >= 0) & (here < F.col("n")))
            .select(*pieces.columns, (F.col("first_sequence") + here).alias("sequence_id"), "offset"))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every document's token pieces; ``ids_crc32`` is the checksum of a piece's ids."""
    pieces = token_pieces(documents, tokenizer_file, capacity)
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(saved(slim, "token-pieces"), capacity)


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer("byte_bpe_50k.json"))
