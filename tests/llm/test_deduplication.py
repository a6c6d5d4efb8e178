"""Passage removal and near-duplicates against brute force, on made-up and on given documents."""

import re
from collections import defaultdict

import numpy as np
import pytest

from tripstats.llm import near_duplicates, repeated_passages
from tripstats.llm.components import connected_components
from tripstats.llm.suffix_sorting import common_prefix, deep_shallow_sort

from .conftest import prose


def removed_spans(texts: dict[int, str | None], length: int) -> dict[int, list[tuple[int, int]]]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        content, spans = (texts[doc_id] or "").encode(), []
        for start in range(len(content) - length + 1):
            string = content[start: start + length]
            if string not in seen:
                seen.add(string)
            elif spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + length)
            else:
                spans.append((start, start + length))
        result[doc_id] = spans
    return result


def components(texts: dict[int, str | None], words: int) -> dict[int, tuple[int, int]]:
    sets, parent = {}, {doc_id: doc_id for doc_id in texts}
    for doc_id, text in texts.items():
        found = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        sets[doc_id] = {tuple(found[i: i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sharing = defaultdict(set)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            sharing[shingle].add(doc_id)
    for a in texts:
        for b in set().union(*(sharing[s] for s in sets[a])):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                first, last = sorted((root(a), root(b)))
                parent[last] = first
    return {doc_id: (len(sets[doc_id]), root(doc_id)) for doc_id in texts}


@pytest.mark.parametrize("common", [2000, 1])
def test_passages_equal_brute_force(odd_documents, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    texts = {row.doc_id: row.text for row in odd_documents.collect() if row.doc_id is not None}
    expected = removed_spans(texts, 100)
    rows = repeated_passages.remove_repeated_passages(odd_documents, carry=("chunk",)).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        spans = [tuple(span) for span in row.spans]
        assert spans == (expected[row.doc_id] if row.doc_id is not None else [])
        content = (texts.get(row.doc_id) or "").encode()
        if row.doc_id is not None:
            assert row.kept == b"".join(content[a:b] for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(content)]))
            assert row.carried.chunk == "src"


def test_two_texts_under_one_id_keep_their_own_spans(spark):
    shared, first, second = prose(6, 40), prose(7, 60), prose(8, 50)
    texts = [(1, shared), (2, first + "#" + shared), (2, "!" + shared + "?" + second), (2, first + "#" + shared)]
    rows = repeated_passages.remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(bytes(row.kept).decode() for row in rows) == sorted([shared, first + "#", first + "#", "!?" + second])


def test_near_duplicates_equal_brute_force(odd_documents, spark, small_dir):
    given = spark.read.parquet(f"{small_dir}/documents.parquet")
    for documents in (odd_documents, given):
        expected = components({row.doc_id: row.text for row in documents.collect() if row.doc_id is not None}, 5)
        rows = near_duplicates.near_duplicates(documents).collect()
        assert len(rows) == documents.count()
        for row in rows:
            if row.doc_id is None:
                assert row.component_id is None and row.kept
            else:
                assert (row.n_shingles, row.component_id) == expected[row.doc_id]
                assert row.kept == (row.component_id == row.doc_id)


def test_links_between_followers_of_a_leader(spark):
    """Copies that differ more from the text they came from than from one another."""
    base = [f"w{i}" for i in range(200)]
    texts = {0: " ".join(base)}
    for i in range(1, 90):
        edits = {(i // 3 * 31 + k * 23) % 200 for k in range(5 + i // 3 % 4)} | ({i * 7 % 200} if i % 3 else set())
        texts[i] = " ".join(f"new{i // 3}-{k}" if k in edits else word for k, word in enumerate(base))
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = components(texts, 5)
    assert 10 < len({component for _, component in expected.values()}) < 60
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates.near_duplicates(documents).collect()}
    assert found == expected


def test_parities_differ_in_no_more_bits_than_sets_in_shingles():
    random = np.random.default_rng(3)
    for common, own in ((0, 1), (300, 0), (300, 40), (5000, 3000)):
        shared = random.integers(0, 2**63, common, dtype=np.uint64)
        a, b = (np.concatenate([shared, random.integers(0, 2**63, own, dtype=np.uint64)]) for _ in range(2))
        bits = np.bitwise_count((near_duplicates.parities(a) ^ near_duplicates.parities(b)).view(np.uint64)).sum()
        assert bits <= 2 * own and (bits > 0) == (own > 0)


def test_empty_tables(odd_documents):
    none = odd_documents.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_suffix_order_and_shared_prefixes():
    strings = [b"a" * 30 + tail for tail in (b"", b"b", b"ab", b"b", b"ba" * 9, b"\0")] + [b"", b"b", b"a" * 24]
    order, shared = deep_shallow_sort(strings)
    ordered = [strings[i] for i in order]
    for i in range(1, len(ordered)):
        if common_prefix(ordered[i - 1], ordered[i]) >= 24:
            assert ordered[i - 1] <= ordered[i] and shared[i] == common_prefix(ordered[i - 1], ordered[i])


def test_pairs_at_the_threshold_survive_the_posterior():
    assert near_duplicates.least_matches(240, 0.8, 1e-6) < 240 * 0.7
    assert near_duplicates.least_matches(240, 0.8, 1e-6) > 240 * 0.6


def test_components_of_a_long_chain(spark):
    links = spark.range(40).selectExpr("id + 1 as a", "id as b").union(spark.createDataFrame([(90, 80), (90, 90)], "a long, b long"))
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {80: 80, 90: 80}
