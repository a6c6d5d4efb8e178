"""BPE encoding and decoding of a corpus through a table of its distinct words.

White space always ends a BPE word, so a text's ids are its words' ids in order. Documents
are split into words in chunks; each chunk's distinct words are dealt by hash, so that one
task sees all occurrences of a word and encodes it once. The ids go back to the chunk they
came from and are joined with the word positions of its documents. Decoding joins the ids
with the vocabulary's pieces, again once for each distinct word.

Words and positions travel as packed arrays, one row for a chunk and word bucket: a corpus
has nearly as many rare words as rows of any other kind, and a row for each would outweigh
the texts. A chunk's words and positions refer to each other, so one pass over the texts makes
both. They are saved before either is used, bucketed by chunk: the positions then stay where
they are, and only words and their ids are shuffled.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.llm.corpus import default_tokenizer, read_table, saved_in_buckets

CHUNK_BYTES = 6_000_000
#: Words that a task encodes at a time.
SLICE = 5000
BLOCKS = "chunk long, bucket int, content binary"
ENCODED = "doc_id long, ids binary, decoded string"
#: Values of ``bucket`` for a chunk's documents, their words' numbers, and the size of each word bucket.
DOCUMENTS, POSITIONS, SIZES = -3, -2, -1


def encode_documents(documents: DataFrame, tokenizer_file: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Per document its ids (little-endian unsigned 32-bit) and the text decoded from them.

    The tokenizer must treat white space as a separator that yields no token. A null or
    empty text has no ids and decodes to an empty text; repeated rows stay repeated.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = saved_in_buckets(texts.mapInArrow(_splitter(buckets, chunk_bytes), BLOCKS), "word_blocks", "chunk", buckets)
    words = blocks.where("bucket >= 0").repartition(buckets, "bucket").sortWithinPartitions("bucket")
    ids = words.mapInArrow(_word_encoder(tokenizer_file), BLOCKS)
    return blocks.where("bucket < 0").groupBy("chunk").cogroup(ids.groupBy("chunk")).applyInArrow(_joiner(tokenizer_file), ENCODED)


def _splitter(buckets: int, chunk_bytes: int):
    """Per chunk its documents, the numbers of their words, and the distinct words by bucket.

    Words are numbered by bucket and then in the order of their bytes.
    """

    def chunks(batches):
        slots = defaultdict(count().__next__)
        doc_ids, positions, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = (text.as_py() or "").encode()
                found = [slots[word] for word in content.split()]
                doc_ids.append(doc_id)
                positions.append(np.array(found, np.uint32))
                held += len(content)
                if held > chunk_bytes:
                    yield doc_ids, positions, list(slots)
                    slots = defaultdict(count().__next__)
                    doc_ids, positions, held = [], [], 0
        if doc_ids:
            yield doc_ids, positions, list(slots)

    def split(batches):
        task = TaskContext.get().partitionId()
        for number, (doc_ids, positions, words) in enumerate(chunks(batches)):
            chunk = (task << 24) + number
            bucket = np.fromiter((zlib.crc32(word) % buckets for word in words), np.int64, len(words))
            order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
            order = order[np.argsort(bucket[order], kind="stable")]
            numbers = np.empty(len(words), np.uint32)
            numbers[order] = np.arange(len(words), dtype=np.uint32)
            sizes = np.bincount(bucket, minlength=buckets)
            ends = np.cumsum(sizes)
            yield _blocks([(chunk, DOCUMENTS, _documents(doc_ids, positions)),
                           (chunk, POSITIONS, _pack(numbers[np.concatenate(positions)] if words else numbers)),
                           (chunk, SIZES, _pack(sizes.astype(np.uint32))),
                           *((chunk, b, _compressed(b"\n".join([words[slot] for slot in order[ends[b] - sizes[b]: ends[b]].tolist()])))
                             for b in np.flatnonzero(sizes).tolist())])

    return split


def _word_encoder(tokenizer_file: str):
    """Ids of all words of each block; a bucket's words are kept only until the next bucket comes."""

    def encode(batches):
        tokenizer = _tokenizer(tokenizer_file)
        known: dict[str, bytes] = {}
        current = None
        for batch in batches:
            for chunk, bucket, content in zip(*batch.columns):
                if bucket.as_py() != current:
                    current, known = bucket.as_py(), {}
                words = _decompressed(content.as_py()).decode().split("\n")
                new = [word for word in words if word not in known]
                for start in range(0, len(new), SLICE):
                    part = new[start: start + SLICE]
                    for word, found in zip(part, tokenizer.encode_batch(part, add_special_tokens=False)):
                        known[word] = np.array(found.ids, np.uint32).tobytes()
                ids = [known[word] for word in words]
                lengths = np.fromiter(map(len, ids), np.uint32, len(ids)) // 4
                yield _blocks([(chunk.as_py(), current, _pack(np.concatenate([lengths, np.frombuffer(b"".join(ids), np.uint32)])))])

    return encode


def _joiner(tokenizer_file: str):
    """The documents of a chunk, with ids and decoded text put together from their words'."""
    pieces: list = []

    def join(documents: pa.Table, words: pa.Table) -> pa.Table:
        if not pieces:
            pieces.append(np.array(_pieces(tokenizer_file), object))
        content = dict(zip(documents["bucket"].to_pylist(), documents["content"]))
        sizes = _unpack(content[SIZES].as_py())
        found = dict(zip(words["bucket"].to_pylist(), words["content"]))
        if sorted(found) != np.flatnonzero(sizes).tolist():
            raise ValueError(f"chunk {documents['chunk'][0]} has word ids of {len(found)} buckets, not {np.count_nonzero(sizes)}")
        blocks = [(sizes[b], _unpack(found[b].as_py())) for b in sorted(found)]
        none = [np.empty(0, np.uint32)]
        lengths = np.concatenate([block[:n] for n, block in blocks] or none).astype(np.int64)
        ids = np.concatenate([block[n:] for n, block in blocks] or none)
        return _joined(content[DOCUMENTS].as_py(), _unpack(content[POSITIONS].as_py()), lengths, ids, pieces[0])

    return join


def _joined(documents: bytes, positions: np.ndarray, lengths: np.ndarray, ids: np.ndarray, pieces: np.ndarray) -> pa.Table:
    ends = (np.cumsum(lengths)).tolist()
    starts = [0, *ends[:-1]]
    texts, raw = pieces[ids].tolist(), ids.tobytes()
    words_ids = [raw[4 * a: 4 * b] for a, b in zip(starts, ends)]
    decoded = [" ".join(texts[a:b]) if b > a else None for a, b in zip(starts, ends)]
    silent = None in decoded
    batches, rows, held, at = [], [], 0, 0
    for doc_id, n in _documents_of(documents):
        own = positions[at: at + n].tolist()
        at += n
        words = [decoded[p] for p in own]
        rows.append((doc_id, b"".join([words_ids[p] for p in own]), " ".join([w for w in words if w is not None] if silent else words)))
        held += len(rows[-1][1])
        if held > 4_000_000:
            batches.append(_encoded_batch(rows))
            rows, held = [], 0
    return pa.Table.from_batches([*batches, *([_encoded_batch(rows)] if rows else [])])


def _encoded_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.binary(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["doc_id", "ids", "decoded"])


def _blocks(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["chunk", "bucket", "content"])


def _compressed(content: bytes) -> bytes:
    return len(content).to_bytes(8, "little") + pa.compress(content, "zstd", asbytes=True)


def _decompressed(content: bytes) -> bytes:
    return pa.decompress(content[8:], int.from_bytes(content[:8], "little"), "zstd", asbytes=True)


def _pack(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, their bytes sorted by significance as small numbers then compress best."""
    return _compressed(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T).tobytes())


def _unpack(content: bytes) -> np.ndarray:
    planes = np.frombuffer(_decompressed(content), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel()


def _documents(doc_ids: list, positions: list) -> bytes:
    batch = pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(map(len, positions), pa.int64())], names=["doc_id", "words"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _documents_of(content: bytes):
    """(doc_id, number of words) of each document."""
    with pa.ipc.open_stream(content) as reader:
        for batch in reader:
            yield from zip(*(c.to_pylist() for c in batch.columns))


def _tokenizer(path: str):
    with open(path, encoding="utf-8") as file:
        return _built(file.read())


@cache
def _built(content: str):
    """The tokenizer of a file's content, one for all tasks of a Python process.

    The library keeps the words that a tokenizer has seen even after it is dropped, so a
    process that built one for every task would grow with the number of its tasks.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pieces(path: str) -> list[str]:
    """The vocabulary's piece for every id."""
    pieces = _tokenizer(path).get_vocab(with_added_tokens=True)
    table = [""] * (max(pieces.values()) + 1)
    for piece, i in pieces.items():
        table[i] = piece
    return table


def run_encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of the ids and the decoded text of every document."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), default_tokenizer("word_bpe_49k.json"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
