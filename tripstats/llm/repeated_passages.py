"""Remove passages that an earlier document, or the same one, already holds.

A byte goes if a string of ``length`` bytes that covers it also starts earlier in the corpus.
Sorting every suffix of a corpus would move each text a hundred times, so the suffix array is
sparse: of every ``length`` bytes one position is sampled, by the hash of the bytes there, so
that equal strings have equal samples at equal places.

1. Documents are dealt to chunks. A chunk sends the distinct hashes of its samples to be
   counted over the corpus, and gets back those that repeat.
2. Only repeated samples go on, each with the bytes around it that its strings can reach.
   Copies within a chunk are settled there.
3. Contexts with equal hashes meet and are put in suffix order by deep-shallow sorting. The
   order gives the bytes two contexts share to the right; with those to the left, that is
   the repeated passage around a sample.
4. A sample that repeats very often, as on the edge of a common licence, is sent as single
   strings under their own hashes instead, which spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstats.llm.byte_hashing import PrefixHashes, mixed, text_bytes
from tripstats.llm.corpus import read_table
from tripstats.llm.suffix_sorting import deep_shallow_sort

LENGTH = 100
GRAM = 28
COMMON = 2000
CHUNK_BYTES = 4_000_000
KEYS = "chunk long, range long, keys binary, counts binary"
REPEATED = "chunk long, keys binary, common binary"
CONTEXTS = "key long, doc_id long, version long, at long, before int, context binary, span int"
SPANS = "doc_id long, version long, start long, stop long"
CLEANED = "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, stop: long>>"


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH, carry: tuple[str, ...] = (),
                             whole_characters: bool = False) -> DataFrame:
    """Per document its size, the bytes kept and the spans removed (maximal, in order).

    The columns named in ``carry`` come back unchanged in a struct ``carried``. With
    ``whole_characters``, spans also take the rest of a character that they cover in part.

    Matches never cross documents; "earlier" is by doc_id, then by place. A null text counts
    as empty. Rows without doc_id keep all their bytes and take no part. Rows with equal doc_id
    and text are taken for one document; other texts under the same doc_id are documents of
    their own, in the order of their hashes.
    """
    spark = documents.sparkSession
    split_bytes = int(spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")))
    chunks = documents.rdd.getNumPartitions() * max(1, split_bytes // CHUNK_BYTES)
    ranges = max(1, chunks // 16)
    chunk = F.pmod(F.xxhash64("doc_id", "version"), F.lit(chunks))
    texts = (documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                              F.struct(F.lit(True).alias("_"), *carry).alias("carried"))
             .withColumn("version", F.xxhash64("text")).withColumn("chunk", chunk)
             .select("chunk", "doc_id", "version", "text", "carried"))

    keys = texts.groupBy("chunk").applyInArrow(_sample_counter(length, ranges), KEYS)
    repeated = keys.groupBy("range").applyInArrow(_find_repeated, REPEATED)
    contexts = (texts.groupBy("chunk").cogroup(repeated.groupBy("chunk"))
                .applyInArrow(_context_cutter(length), CONTEXTS))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spans = (contexts.repartition(tasks, "key").sortWithinPartitions("key", "doc_id", "version", "at")
             .mapInArrow(_span_finder(length), SPANS).withColumn("chunk", chunk))
    schema = StructType.fromDDL(CLEANED).add("carried", texts.schema["carried"].dataType)
    return texts.groupBy("chunk").cogroup(spans.groupBy("chunk")).applyInArrow(_cutter(whole_characters), schema)


def _samples(texts: list[np.ndarray], length: int, most_bytes: int = 1_000_000):
    """(text number, place, first, last, hash, hashes) of the samples, for groups of texts.

    A sample stands for the strings that start from ``first`` to ``last``; among the places
    in a string it has the least hash, and is the leftmost of equals.
    """
    group, held = [], 0
    for number, content in enumerate(texts):
        if len(content) >= length:
            group.append(number)
            held += len(content)
        if group and (held > most_bytes or number == len(texts) - 1):
            yield _group_samples(texts, group, length)
            group, held = [], 0
    if group:
        yield _group_samples(texts, group, length)


def _group_samples(texts, group, length):
    content = np.concatenate([texts[number] for number in group])
    starts = np.cumsum([0] + [len(texts[number]) for number in group])
    hashes = PrefixHashes(content)
    at = np.arange(len(content) - GRAM + 1)
    grams = hashes.slices(at, at + GRAM)
    bits = np.uint64(max(20, int(len(grams)).bit_length()))
    least = (grams >> bits << bits) | at.astype(np.uint64)
    width, reach = length - GRAM + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    owner = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(starts, np.arange(len(owner)), side="right") - 1
    valid = np.flatnonzero(np.arange(len(owner)) + length <= starts[text + 1])
    owner, text = owner[valid], text[valid]
    edges = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (text[1:] != text[:-1]), [True]]))
    first, last = valid[edges[:-1]], valid[edges[1:] - 1]
    place, text = owner[edges[:-1]], text[edges[:-1]]
    return np.array(group)[text], starts[text], place, first, last, grams[place], content, hashes


def _sample_counter(length: int, ranges: int):
    def count(table: pa.Table) -> pa.Table:
        texts = text_bytes(table["text"].filter(table["doc_id"].is_valid()))
        found = [(samples[5], samples[0]) for samples in _samples(texts, length)]
        keys, counts = _occurrences(*(np.concatenate(x) for x in zip(*found))) if found else (np.empty(0, np.uint64), np.empty(0, int))
        part = (keys % np.uint64(ranges)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(ranges + 1)).tolist()
        keys, counts = keys[order], np.minimum(counts[order], 2**31).astype(np.uint32)
        rows = [(r, keys[a:b].tobytes(), counts[a:b].tobytes()) for r, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
        return _table(KEYS, [[_one(table, "chunk")] * len(rows), *(zip(*rows) if rows else [[]] * 3)])

    return count


def _occurrences(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and the number of texts with each; 2 if one text alone repeats it."""
    order = np.lexsort((texts, hashes))
    hashes, texts = hashes[order], texts[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    first = np.flatnonzero(new)
    new[1:] |= texts[1:] != texts[:-1]
    times = np.diff(np.append(first, len(hashes)))
    return hashes[first], np.maximum(np.add.reduceat(new.astype(int), first), np.minimum(times, 2))


def _find_repeated(table: pa.Table) -> pa.Table:
    """Per chunk the hashes that occur more than once in the corpus, and which are common."""
    parts = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
    keys, place = np.unique(np.concatenate(parts), return_inverse=True)
    total = np.bincount(place, weights=counts)[place]
    rows, start = [], 0
    for chunk, part in zip(table["chunk"].to_pylist(), parts):
        own = total[start: start + len(part)]
        start += len(part)
        if (own > 1).any():
            rows.append((chunk, part[own > 1].tobytes(), (own[own > 1] > COMMON).tobytes()))
    return _table(REPEATED, zip(*rows) if rows else [[]] * 3)


def _context_cutter(length: int):
    """Contexts of repeated samples; rows without context are spans known to repeat."""

    def cut(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        texts = texts.filter(texts["doc_id"].is_valid()).sort_by([("doc_id", "ascending"), ("version", "ascending")])
        keys = np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in repeated["keys"].to_pylist())])
        common = np.concatenate([np.empty(0, bool), *(np.frombuffer(x, bool) for x in repeated["common"].to_pylist())])
        order = np.argsort(keys)
        keys, common = keys[order], common[order]
        doc_ids, versions = texts["doc_id"].to_numpy(), texts["version"].to_numpy()
        new = (doc_ids[1:] != doc_ids[:-1]) | (versions[1:] != versions[:-1])
        texts = texts.filter(pa.array(np.append(True, new)[:len(doc_ids)]))
        documents = list(zip(texts["doc_id"].to_pylist(), texts["version"].to_pylist()))
        rows: list[tuple] = []
        seen: set[tuple[bytes, int]] = set()
        settled: dict[tuple[int, int], list[list[int]]] = {}
        if len(keys):
            for samples in _samples(text_bytes(texts["text"]), length):
                rows.extend(_contexts(samples, keys, common, documents, length, seen, settled))
        rows.extend((doc_id, doc_id, version, a, 0, None, b - a) for (doc_id, version), spans in settled.items() for a, b in spans)
        return _table(CONTEXTS, zip(*rows) if rows else [[]] * 7)

    return cut


def _contexts(samples, keys, common, documents, length, seen, settled):
    """Yields contexts that are new to the chunk; spans of others go to ``settled``, joined."""
    number, origin, place, first, last, hashes, content, prefix = samples
    found = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    known = keys[found] == hashes
    raw = content.tobytes()
    for often in (False, True):
        chosen = np.flatnonzero(known & (common[found] == often))
        at, start, stop, key = place[chosen], first[chosen], last[chosen] + length, hashes[chosen]
        if often and len(chosen):
            n = last[chosen] - first[chosen] + 1
            chosen = np.repeat(chosen, n)
            start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[chosen]
            at, stop = start, start + length
            key = mixed(prefix.slices(start, stop))
        columns = number[chosen], (at - origin[chosen]), at - start, start, stop, key.view(np.int64)
        for text, where, before, a, b, k in zip(*(c.tolist() for c in columns)):
            context = raw[a:b]
            if (context, before) in seen:
                spans, begin = settled.setdefault(documents[text], []), where - before
                if spans and spans[-1][0] <= begin <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], begin + b - a)
                else:
                    spans.append([begin, begin + b - a])
            else:
                seen.add((context, before))
                yield k, *documents[text], where, before, context, b - a


def _span_finder(length: int, most: int = 100_000):
    def find(batches):
        seen: dict[tuple[bytes, int], None] = {}
        group, waiting, key = [], [], None
        for batch in batches:
            spans = []
            for k, doc_id, version, at, before, context, span in zip(*(c.to_pylist() for c in batch.columns)):
                if k != key:
                    if len(group) > 1:
                        waiting.extend(group)
                        if len(waiting) > most:
                            spans.extend(_shared_spans(waiting, length))
                            waiting = []
                    seen, group, key = {}, [], k
                if context is None or (context, before) in seen:
                    spans.append((doc_id, version, at - before, at - before + span))
                else:
                    seen[context, before] = None
                    group.append(((doc_id, version), at, before, context))
            yield _table(SPANS, zip(*spans)).combine_chunks().to_batches()[0] if spans else _no_spans()
        if len(group) > 1:
            waiting.extend(group)
        if waiting and (spans := _shared_spans(waiting, length)):
            yield _table(SPANS, zip(*spans)).to_batches()[0]

    return find


def _shared_spans(items: list[tuple], length: int) -> list[tuple]:
    """The bytes around each sample that an earlier item shares, if at least ``length``.

    All passages found for one sample hold it, so their union is one span.
    """
    order, shared = deep_shallow_sort([context[before:] for _, _, before, context in items])
    items = [items[i] for i in order.tolist()]
    reach = max(before for _, _, before, _ in items)
    left = np.frombuffer(b"".join(c[:b][::-1].ljust(reach, b"\0") for _, _, b, c in items), np.uint8).reshape(len(items), reach)
    before = np.array([b for _, _, b, _ in items])
    place = np.empty(len(items), np.int64)
    place[sorted(range(len(items)), key=lambda i: items[i][:2])] = np.arange(len(items))
    most_left, most_right = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    a = np.arange(len(items) - 1)
    right, distance = shared[1:], 1
    while len(a):
        alive = right + reach >= length
        a, right = a[alive], right[alive]
        for i in range(0, len(a), 200_000):
            one, two, r = a[i: i + 200_000], a[i: i + 200_000] + distance, right[i: i + 200_000]
            differs = left[one] != left[two]
            same = np.where(differs.any(axis=1), differs.argmax(axis=1), reach) if reach else np.zeros(len(one), np.int64)
            same = np.minimum(same, np.minimum(before[one], before[two]))
            good = same + r >= length
            later = np.where(place[one] > place[two], one, two)[good]
            np.maximum.at(most_left, later, same[good])
            np.maximum.at(most_right, later, r[good])
        distance += 1
        inside = a + distance < len(items)
        a, right = a[inside], right[inside]
        right = np.minimum(right, shared[a + distance])
    return [(*items[i][0], items[i][1] - most_left[i], items[i][1] + most_right[i]) for i in np.flatnonzero(most_right).tolist()]


def _cutter(whole_characters: bool):
    return lambda texts, spans: _cut(texts, spans, whole_characters)


def _cut(texts: pa.Table, spans: pa.Table, whole_characters: bool) -> pa.Table:
    """Each document without its spans, which may overlap or touch."""
    by_document: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for doc_id, version, start, stop in zip(*(spans[name].to_pylist() for name in ("doc_id", "version", "start", "stop"))):
        by_document.setdefault((doc_id, version), []).append((start, stop))
    rows = []
    for doc_id, version, content in zip(texts["doc_id"].to_pylist(), texts["version"].to_pylist(), text_bytes(texts["text"])):
        content = content.tobytes()
        merged: list[list[int]] = []
        for start, stop in sorted(by_document.get((doc_id, version), [])):
            while whole_characters and start > 0 and content[start] & 0xC0 == 0x80:
                start -= 1
            while whole_characters and stop < len(content) and content[stop] & 0xC0 == 0x80:
                stop += 1
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], stop)
            else:
                merged.append([start, stop])
        edges = [0, *(x for span in merged for x in span), len(content)]
        kept = b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2]))
        rows.append((doc_id, len(content), kept, [{"start": a, "stop": b} for a, b in merged]))
    return _table(CLEANED, zip(*rows) if rows else [[]] * 4).append_column("carried", texts["carried"])


_KINDS = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(),
          "array<struct<start: long, stop: long>>": pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))}


def _table(schema: str, columns) -> pa.Table:
    fields = [field.split(" ", 1) for field in schema.replace("start: long, stop", "start: long; stop").split(", ")]
    return pa.table([pa.array(column, _KINDS[kind.replace(";", ",")]) for column, (_, kind) in zip(columns, fields)],
                    names=[name for name, _ in fields])


def _no_spans() -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 4, names=["doc_id", "version", "start", "stop"])


def _one(table: pa.Table, name: str):
    return table[name][0].as_py()


def run_remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages of 100 bytes that occur earlier are gone."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
