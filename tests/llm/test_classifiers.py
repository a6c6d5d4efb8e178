"""Held-out accuracy on labelled documents, exact neighbours, and odd inputs."""

import math
from collections import Counter

import numpy as np
import pytest

from tripstats.llm import language_id, quality, toxicity

from .conftest import prose


@pytest.fixture(scope="module")
def given(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/documents.parquet"), spark.read.parquet(f"{medium_dir}/labels.parquet")


def accuracy(scored, labels, column):
    rows = scored.join(labels, "doc_id").where("held_out").toPandas()
    return (rows.predicted == rows[column]).mean()


def test_quality(spark, medium_dir, given):
    assert accuracy(quality.run_score_quality(spark, medium_dir), given[1], "quality") > 0.93


def test_toxicity(spark, medium_dir, given):
    assert accuracy(toxicity.run_score_toxicity(spark, medium_dir), given[1], "toxic") > 0.94


def test_language(spark, medium_dir, given):
    rows = language_id.run_identify_languages(spark, medium_dir).join(given[0], "doc_id").where("held_out").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.98


def test_toxicity_neighbours_and_votes_equal_brute_force(spark, given):
    """Against plain loops over all words of all examples."""
    model = toxicity.fit_toxicity(*given)
    texts = [row.text for row in given[0].orderBy("doc_id").limit(150).collect()] + [None, "", "zzz unheard", "word " * 30_000]
    frequency, n = Counter(), 0
    for row in given[0].select("text").collect():
        frequency.update(set(toxicity.word_counts(row.text)))
        n += 1
    labels = {row.doc_id: row.toxic for row in given[1].collect()}
    examples = {row.doc_id: toxicity.word_counts(row.text) for row in given[0].collect() if labels.get(row.doc_id) is not None}
    assert sorted(examples) == model.ids.tolist()
    size = Counter(labels[i] for i in examples)
    held = {c: Counter(w for i, found in examples.items() if labels[i] == c for w in found) for c in (0, 1)}

    def weight(word, count):
        a, b = held[1][word], held[0][word]
        known, others = a + b > 0, size[0] + size[1] - a - b
        gap = max(0, a * size[0] - b * size[1])
        chi = (size[0] + size[1]) * gap**2 / max(1, (a + b) * others * size[0] * size[1])
        return (1 + math.log(count)) * (math.log((1 + n) / (1 + frequency[word] * known)) + 1) * math.sqrt(1 + chi)

    def unit(found):
        vector = {w: weight(w, c) for w, c in found.items()}
        length = math.sqrt(sum(x * x for x in vector.values())) or 1
        return {w: x / length for w, x in vector.items()}

    vectors = {i: unit(found) for i, found in examples.items()}
    place, cosine = model.index_of_examples().nearest(model.vectors([toxicity.word_counts(t) for t in texts]))
    for text, places, cosines in zip(texts, place, cosine):
        query = unit(toxicity.word_counts(text))
        best = sorted((-round(sum(x * v.get(w, 0) for w, x in query.items()), 10), i) for i, v in vectors.items())[:toxicity.NEIGHBOURS]
        assert np.allclose([-s for s, _ in best], cosines, atol=1e-9)
        assert {i for s, i in best if -s > cosines[-1] + 1e-9} <= {int(model.ids[p]) for p in places}
    scores = model.votes(place, cosine)
    for score, places, cosines in zip(scores, place, cosine):
        votes = [(model.shares[p] / (1.02 - c), model.toxic[p]) for p, c in zip(places, cosines) if c > 0]
        assert math.isclose(score, (sum(v for v, t in votes if t) + model.base_rate) / (sum(v for v, _ in votes) + 1))


def test_blocks_of_examples_are_skipped(given):
    model = toxicity.fit_toxicity(*given)
    index = model.index_of_examples()
    index.nearest(model.examples)
    assert len(index.edges) > 2 and index.visits < 0.9 * len(index.edges) * index.n


def test_code_switched_text_is_shared_between_languages(spark, given):
    model = language_id.fit_language_model(given[0])
    texts = {row.lang: row.text[:300] for row in given[0].where("lang in ('de', 'en')").collect()}
    mixed = spark.createDataFrame([(1, texts["de"] + " " + texts["en"])], "doc_id long, text string")
    shares = language_id.identify_languages(mixed, model).first().shares
    assert shares["de"] > 0.25 and shares["en"] > 0.25


@pytest.mark.parametrize("unlearnt", ["en", "fr"])
def test_texts_in_an_unlearnt_language_go(given, unlearnt):
    documents = given[0].where("length(text) > 200")
    training = documents.where(f"lang <> '{unlearnt}' and doc_id % 4 > 0")
    kept = language_id.in_known_language(documents.where("doc_id % 4 = 0"), language_id.fit_language_model(training))
    before, after = (dict(frame.groupBy("lang").count().collect()) for frame in (documents.where("doc_id % 4 = 0"), kept))
    assert after.pop(unlearnt, 0) <= 0.05 * before.pop(unlearnt)
    assert sum(after.values()) >= 0.99 * sum(before.values())


def test_odd_documents_are_all_scored(odd_documents, given):
    n = odd_documents.count()
    language = language_id.identify_languages(odd_documents, language_id.fit_language_model(given[0])).collect()
    assert len(language) == n and {r.lang_pred for r in language if r.doc_id in (5, 6, 7)} == {"und"}
    toxic, good = toxicity.fit_toxicity(*given), quality.fit_quality(*given)
    for scored in (toxicity.score_toxicity(odd_documents, toxic), quality.score_quality(odd_documents, good)):
        rows = scored.collect()
        assert len(rows) == n and all(0 <= r.score <= 1 for r in rows)
    kept = toxicity.without_toxic(odd_documents, toxic)
    assert kept.columns == odd_documents.columns and kept.count() > 0


def test_numerals_are_no_letters(spark, given):
    texts = spark.createDataFrame([(1, "½ ² ③ 12 _"), (2, "x² is ½")], "doc_id long, text string")
    found = {row.doc_id: row.lang_pred for row in language_id.identify_languages(texts, language_id.fit_language_model(given[0])).collect()}
    assert found[1] == "und" and found[2] != "und"


def test_without_labels_or_documents(odd_documents, given):
    nothing = given[1].limit(0)
    assert toxicity.fit_toxicity(odd_documents, nothing) is None and quality.fit_quality(odd_documents, nothing) is None
    assert {r.score for r in quality.score_quality(odd_documents, None).collect()} == {0.5}
    assert toxicity.score_toxicity(odd_documents.limit(0), None).count() == 0


def test_quality_is_learnt_from_long_texts_too(spark):
    texts = [(i, prose(i, 8000) if i % 2 else "$$ 0x7F;; {} " * 3000, i % 2) for i in range(8)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    scores = quality.score_quality(documents, quality.fit_quality(documents.drop("quality"), documents.drop("text"))).collect()
    assert all((row.score > 0.5) == (row.doc_id % 2 == 1) for row in scores)


def test_long_texts_score_the_same_in_parts(given):
    model = quality.fit_quality(*given)
    text = np.frombuffer((given[0].first().text * 20).encode(), np.uint8)
    assert np.allclose(model.probabilities([text, text[:50]]), model.probabilities([text, text[:50]], part_bytes=800), atol=1e-5)
