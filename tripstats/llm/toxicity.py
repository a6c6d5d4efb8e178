"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all their words. Words more frequent in toxic examples weigh more,
by Pearson's chi-square. The examples are a bounded sample of labelled documents, document
frequencies come from the whole corpus. An inverted index lists for each word the examples that
hold it. The few words that most examples hold would make it slow; for them blocks of similar
examples know each word's largest weight, and a block is skipped when these cannot lift any of its
examples over the nearest ones found so far. The search stays exact.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.llm.centroid_clusters import hilbert_keys
from tripstats.llm.corpus import held_out, read_table, stable_sample

EXAMPLES_PER_CLASS = 2000
NEIGHBOURS = 9
BLOCK = 64
#: The words that most examples hold are multiplied as a table, the others through their postings.
TABLE_WORDS = 256
#: Texts that are compared at a time.
SLICE = 150
SCORES = "doc_id long, score double, evidence array<struct<doc_id: long, cosine: double, toxic: int>>"
_EVIDENCE = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))

#: Lower-cases A-Z and blanks ASCII punctuation; other bytes stay.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


def word_counts(text: str | None) -> Counter:
    return Counter((text or "").encode().translate(_FOLD).split())


@dataclass
class Vectors:
    """Sparse unit vectors: entry i is ``weight[i]`` of word ``word[i]`` in row ``row[i]``, rows rising."""

    n: int
    row: np.ndarray
    word: np.ndarray
    weight: np.ndarray

    def split(self) -> tuple[np.ndarray, Vectors]:
        """The most common words as a table, and the rest."""
        common, table = self.word < TABLE_WORDS, np.zeros((self.n, TABLE_WORDS))
        table[self.row[common], self.word[common]] = self.weight[common]
        return table, Vectors(self.n, self.row[~common], self.word[~common], self.weight[~common])


class ExampleIndex:
    """Finds the examples with the largest cosines, exactly."""

    def __init__(self, examples: Vectors):
        table, rest = examples.split()
        directions = np.linalg.svd(table - table.mean(axis=0), full_matrices=False)[2][:4].T
        place = (table - table.mean(axis=0)) @ directions
        cells = np.clip((place - place.min(axis=0)) / np.maximum(np.ptp(place, axis=0), 1e-9) * 64, 0, 63).astype(np.int64)
        self.n, self.members = examples.n, np.argsort(hilbert_keys(cells, 6), kind="stable")
        self.edges = np.arange(0, self.n, BLOCK)
        self.table = np.ascontiguousarray(table[self.members].T)
        self.most = np.maximum.reduceat(self.table, self.edges, axis=1)
        order = np.argsort(rest.word, kind="stable")
        self.start = np.append(0, np.cumsum(np.bincount(rest.word, minlength=examples.word.max(initial=0) + 1)))
        self.posted, self.weight = np.argsort(self.members)[rest.row[order]].astype(np.int32), rest.weight[order]
        self.visits = 0

    def products(self, vectors: Vectors) -> np.ndarray:
        """What the words outside the table add to the cosine of every vector with every example."""
        length = self.start[vectors.word + 1] - self.start[vectors.word]
        places = np.arange(length.sum()) + np.repeat(self.start[vectors.word] - np.cumsum(length) + length, length)
        return np.bincount(np.repeat(vectors.row * self.n, length) + self.posted[places], np.repeat(vectors.weight, length) * self.weight[places],
                           vectors.n * self.n).reshape(vectors.n, self.n)

    def nearest(self, queries: Vectors, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """(numbers of the k nearest examples, cosines) of each query, ties to the smaller number."""
        k = min(k, self.n)
        place, score = np.full((queries.n, k), self.n), np.full((queries.n, k), -1.0)
        table, rest = queries.split()
        posted = self.products(rest)
        bound = table @ self.most + np.maximum.reduceat(posted, self.edges, axis=1) + 1e-9
        best = bound.argmax(axis=1)

        def visit(number: int, rows: np.ndarray) -> None:
            own = slice(number * BLOCK, (number + 1) * BLOCK)
            found = np.round(table[rows] @ self.table[:, own] + posted[rows, own], 12)
            places = np.concatenate([place[rows], np.broadcast_to(self.members[own], found.shape)], axis=1)
            scores = np.concatenate([score[rows], found], axis=1)
            order = np.lexsort((places, -scores), axis=1)[:, :k]
            place[rows], score[rows] = np.take_along_axis(places, order, 1), np.take_along_axis(scores, order, 1)
            self.visits += len(rows)

        for number in np.unique(best).tolist():
            visit(number, np.flatnonzero(best == number))
        for number in range(len(self.edges)):
            rows = np.flatnonzero((best != number) & (bound[:, number] >= score[:, -1]))
            if len(rows):
                visit(number, rows)
        return place, score


@dataclass
class ToxicityModel:
    """``words`` and their weights; the examples' ids, classes and vectors; the share of toxic labels."""

    words: list[bytes]
    weights: np.ndarray
    unseen: float
    ids: np.ndarray
    toxic: np.ndarray
    shares: np.ndarray
    base_rate: float
    examples: Vectors | None = None

    def __post_init__(self):
        self.number = self.index = None

    def vectors(self, counts: list[Counter]) -> Vectors:
        """Unit TF-IDF vectors with logarithmic counts. Words that no example holds add to the length only."""
        self.number = self.number or {word: i for i, word in enumerate(self.words)}
        word = np.array([self.number.get(w, -1) for found in counts for w in found], np.int64)
        weight = np.log(np.array([n for found in counts for n in found.values()], float)) + 1
        row = np.repeat(np.arange(len(counts)), [len(found) for found in counts])
        weight *= np.where(word >= 0, self.weights[word], self.unseen)
        length = np.sqrt(np.bincount(row, weight**2, len(counts)))
        known = word >= 0
        return Vectors(len(counts), row[known], word[known], (weight / length[row])[known])

    def votes(self, place: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """Share of toxic votes, each weighted by nearness, with one vote at the base rate.

        Examples without a common word have no vote.
        """
        weight = np.where(cosine > 0, self.shares[place] / (1.02 - cosine), 0)
        return ((weight * self.toxic[place]).sum(axis=1) + self.base_rate) / (weight.sum(axis=1) + 1)

    def index_of_examples(self) -> ExampleIndex:
        """The index, built once in each process."""
        self.index = self.index or ExampleIndex(self.examples)
        return self.index

    def judge(self, texts) -> tuple[np.ndarray, list]:
        """Score of each text, and its three nearest examples as evidence."""
        index, scores, evidence = self.index_of_examples(), [], []
        for start in range(0, len(texts), SLICE):
            place, cosine = index.nearest(self.vectors([word_counts(text.as_py()) for text in texts[start: start + SLICE]]))
            scores.append(np.clip(self.votes(place, cosine), 0, 1))
            evidence += [[{"doc_id": int(self.ids[p]), "cosine": float(c), "toxic": int(self.toxic[p])} for p, c in zip(ps, cs) if c > 0]
                         for ps, cs in zip(place[:, :3], cosine[:, :3])]
        return np.concatenate(scores), evidence


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS) -> ToxicityModel | None:
    """Learn from ``labels`` (doc_id, toxic 0/1); at most about ``per_class`` of each class are used.

    The words of the examples reach the driver, their texts do not. Without a single labelled
    document there is no model.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic in (0, 1)")
    totals = {row[0]: row[1] for row in labels.groupBy("toxic").count().collect()}
    chosen = stable_sample(labels, "doc_id", "toxic", per_class)

    def counted(batches):
        for batch in batches:
            found = [word_counts(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([b" ".join(c) for c in found], pa.binary()),
                                              pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))], names=["doc_id", "toxic", "words", "counts"])

    rows = texts.join(F.broadcast(chosen), "doc_id").mapInArrow(counted, "doc_id long, toxic int, words binary, counts array<long>").collect()
    if not rows:
        return None
    rows.sort(key=lambda row: (row.doc_id, row.toxic, bytes(row.words)))
    counts = [Counter(dict(zip(bytes(row.words).split(), row.counts))) for row in rows]
    toxic = np.array([row.toxic for row in rows])
    held = {c: Counter(word for found, t in zip(counts, toxic) if t == c for word in found) for c in (0, 1)}
    words = sorted(held[0].keys() | held[1].keys(), key=lambda word: (-held[0][word] - held[1][word], word))
    idf = _idf(texts, words)
    weights = idf[:-1] * np.sqrt(1 + _chi_square(*(np.array([held[c][word] for word in words], float) for c in (1, 0)), (toxic == 1).sum(), (toxic == 0).sum()))
    share = np.array([totals.get(c, 0) / max(1, (toxic == c).sum()) for c in (0, 1)])
    model = ToxicityModel(words, np.append(weights, 0), idf[-1], np.array([row.doc_id for row in rows]), toxic,
                          (share / share.max())[toxic], totals.get(1, 0) / sum(totals.values()))
    model.examples = model.vectors(counts)
    model.number = None
    return model


def _idf(texts: DataFrame, words: list[bytes]) -> np.ndarray:
    """Inverse document frequencies of ``words`` in all texts; the last entry is that of a word in no text."""

    def frequencies(batches):
        number = {word: i for i, word in enumerate(words)}
        counts = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts[[number[word] for word in set((text.as_py() or "").encode().translate(_FOLD).split()) if word in number]] += 1
            counts[-1] += batch.num_rows
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts[held])], names=["word", "n"])

    summed = texts.select("text").mapInArrow(frequencies, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(words) + 1)
    counts[summed["word"].to_numpy()] = summed["n"].to_numpy()
    total, counts[-1] = counts[-1], 0
    return np.log((1 + total) / (1 + counts)) + 1


def _chi_square(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How strongly a word marks toxic examples; 0 for those more frequent in clean ones."""
    gap = np.maximum(toxic * n_clean - clean * n_toxic, 0)
    others = n_toxic + n_clean - toxic - clean
    return (n_toxic + n_clean) * gap**2 / np.maximum((toxic + clean) * others * n_toxic * n_clean, 1)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id, score (0 to 1) and the three nearest labelled examples of every document.

    Null and empty texts are near no example and get the share of toxic labels. Repeated
    rows and null ids are scored one by one. Without a model every score is 0.
    """

    def score(batches):
        for batch in batches:
            if batch.num_rows:
                scores, evidence = model.judge(batch.column(1)) if model else (np.zeros(batch.num_rows), [[]] * batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(evidence, _EVIDENCE)],
                                                 names=["doc_id", "score", "evidence"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, SCORES)


def without_toxic(documents: DataFrame, model: ToxicityModel | None, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    text = documents.columns.index("text")

    def keep(batches):
        for batch in batches:
            if model and batch.num_rows:
                batch = batch.filter(pa.array(model.judge(batch.column(text))[0] < threshold))
            yield batch

    return documents.mapInArrow(keep, documents.schema)


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    apart = held_out("doc_id", 5, 0)
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels").where(~apart))
    return score_toxicity(documents, model).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
