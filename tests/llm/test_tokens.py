"""Encoding, decoding and packing against the tokenizers library."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripstats.llm import packing, word_table_bpe
from tripstats.llm.byte_bpe import ByteBpe
from tripstats.llm.corpus import default_tokenizer

from .conftest import prose


def test_byte_bpe_equals_the_library(odd_documents):
    path = default_tokenizer("byte_bpe_50k.json")
    own, library = ByteBpe(path, most_words=50), Tokenizer.from_file(path)
    texts = [row.text or "" for row in odd_documents.collect()]
    for text in [*texts, "a  b", "a \n b", " \x1c c", "it's ’S 12３", "\x85 \x85y", "  b  "]:
        assert np.frombuffer(own.ids(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_word_table_round_trip(odd_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = {row.doc_id: row.text or "" for row in odd_documents.collect()}
    rows = word_table_bpe.encode_documents(odd_documents, path, chunk_bytes=500).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, np.uint32).tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert word_table_bpe.encode_documents(odd_documents.limit(0), path).count() == 0


def test_rows_may_come_in_another_order_on_every_read(spark):
    def shuffled(batches):
        for batch in batches:
            yield batch.take(pa.array(np.random.default_rng().permutation(batch.num_rows)))

    path = default_tokenizer("word_bpe_49k.json")
    texts = {i: prose(i, 30) for i in range(200)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = word_table_bpe.encode_documents(documents.mapInArrow(shuffled, documents.schema), path, chunk_bytes=1000).collect()
    library = Tokenizer.from_file(path)
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row.ids, np.uint32).tolist() == library.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_a_chunk_without_all_its_words_is_an_error():
    rows = [(0, word_table_bpe.DOCUMENTS, b""), (0, word_table_bpe.SIZES, word_table_bpe._pack(np.array([0, 1], np.uint32)))]
    documents, none = (pa.Table.from_batches([word_table_bpe._blocks(rows)[:n]]) for n in (2, 0))
    with pytest.raises(ValueError, match="chunk 0 has word ids of 0 buckets, not 1"):
        word_table_bpe._joiner(default_tokenizer("word_bpe_49k.json"))(documents, none)


def test_positions_are_not_shuffled(odd_documents):
    encoded = word_table_bpe.encode_documents(odd_documents, default_tokenizer("word_bpe_49k.json"))
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(chunk") == 1 and plan.count("Exchange") == 2


def test_a_process_does_not_grow_with_the_tasks_it_has_run():
    def resident_mb():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    letters = np.random.default_rng(1).integers(ord("a"), ord("z") + 1, (40_000, 9), np.uint8)
    letters[:, -1] = ord("\n")  # made-up words of eight letters
    blocks = word_table_bpe._blocks([(0, 0, word_table_bpe._compressed(letters.tobytes()[:-1]))])
    sizes = []
    for _ in range(10):
        assert len(list(word_table_bpe._word_encoder(default_tokenizer("word_bpe_49k.json"))([blocks]))) == 1
        sizes.append(resident_mb())
    assert sizes[-1] - sizes[2] < 30


def test_packing_places_every_token_once(odd_documents):
    rows = packing.pack_documents(odd_documents, default_tokenizer("byte_bpe_50k.json")).toPandas()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // packing.CAPACITY) + 1
    cut = rows[rows.doc_id == 12].sort_values("piece")
    assert (cut.length.iloc[1:] == packing.CAPACITY).all() and cut.start.tolist() == [0, *cut.length.cumsum().tolist()[:-1]]
    assert rows[rows.doc_id == 5].length.tolist() == [1]
    assert packing.pack_documents(odd_documents.limit(0), default_tokenizer("byte_bpe_50k.json")).count() == 0


def test_plan_prefers_exact_fillings():
    plan = packing.PackingPlan({6: 2, 4: 2, 5: 1, 3: 1, 2: 1, 10: 3, 9: 1}, 10)
    placed = sum(n for _, _, n, _, _ in plan.run())
    assert placed == 11 and plan.sequences == 7
