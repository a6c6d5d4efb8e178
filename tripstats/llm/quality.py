"""Text quality from a convolutional network over raw bytes, in NumPy.

Every byte has a learned vector. Learned filters look at overlapping chunks that cover the
whole document; for each filter the strongest response anywhere counts. A small dense layer
combines these into the probability that a reader would call the text good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.llm.byte_hashing import text_bytes
from tripstats.llm.corpus import held_out, read_table, stable_sample

EXAMPLES_PER_CLASS = 1000
LONGEST_EXAMPLE = 30_000
WIDTH, STRIDE = 16, 8
CHANNELS, FILTERS, HIDDEN = 8, 48, 16
EPOCHS, BATCH = 16, 32
SCORES = "doc_id long, score double"


@dataclass
class QualityModel:
    """``bytes``: a vector for each byte and, last, for the filling at a text's end."""

    bytes: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @staticmethod
    def new(random: np.random.Generator) -> "QualityModel":
        kinds = np.zeros((257, CHANNELS))
        for i, members in enumerate((range(65, 91), range(97, 123), range(48, 58), (32, 9), (10, 13), range(33, 48), range(128, 256))):
            kinds[list(members), i] = 1
        draw = lambda *shape: random.normal(0, np.sqrt(2 / shape[0]), shape)
        parts = (kinds + random.normal(0, 0.3, kinds.shape), draw(WIDTH * CHANNELS, FILTERS), np.zeros(FILTERS),
                 draw(FILTERS, HIDDEN), np.zeros(HIDDEN), draw(HIDDEN, 1)[:, 0], np.zeros(1))
        return QualityModel(*(part.astype(np.float32) for part in parts))

    def parameters(self) -> list[np.ndarray]:
        return [self.bytes, self.filters, self.filter_bias, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def pooled(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's strongest response in each text, the step where it is, and the bytes."""
        steps = [max(2, -(-len(text) // STRIDE)) for text in texts]
        content = np.full(sum(steps) * STRIDE, 256, np.int64)
        starts = np.cumsum([0, *steps])
        for text, start in zip(texts, starts):
            content[start * STRIDE: start * STRIDE + len(text)] = text
        halves = self.bytes[content].reshape(-1, STRIDE * CHANNELS)
        left = halves @ self.filters[:STRIDE * CHANNELS]
        left[:-1] += (halves @ self.filters[STRIDE * CHANNELS:])[1:]
        left[starts[1:] - 1] = -np.inf
        return np.maximum.reduceat(left, starts[:-1]), left, content

    def probabilities(self, texts: list[np.ndarray], part_bytes: int = 1_000_000) -> np.ndarray:
        """Of any number of texts of any length: parts overlap by a stride, so no chunk is missed."""
        parts, firsts, pooled, held = [], [], [], 0
        for text in texts:
            firsts.append(len(pooled) + len(parts))
            for start in range(0, max(1, len(text) - STRIDE), part_bytes):
                parts.append(text[start: start + part_bytes + STRIDE])
                held += len(parts[-1])
                if held > part_bytes:
                    pooled.extend(self.pooled(parts)[0])
                    parts, held = [], 0
        if parts:
            pooled.extend(self.pooled(parts)[0])
        return self.combined(np.maximum.reduceat(np.stack(pooled), firsts))[0]

    def combined(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen = np.tanh(np.maximum(pooled + self.filter_bias, 0))
        hidden = np.maximum(seen @ self.hidden + self.hidden_bias, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.out + self.out_bias, -30, 30))), hidden, seen

    def gradients(self, texts: list[np.ndarray], truth: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Of the weighted mean log loss; only the strongest chunk of each filter takes part."""
        pooled, responses, content = self.pooled(texts)
        chance, hidden, seen = self.combined(pooled)
        error = ((chance - truth) * weight / len(texts)).astype(np.float32)
        to_hidden = error[:, None] * self.out * (hidden > 0)
        to_pooled = (to_hidden @ self.hidden.T) * (1 - seen**2) * (pooled + self.filter_bias > 0)
        steps = np.cumsum([0, *(max(2, -(-len(text) // STRIDE)) for text in texts)])
        best = np.stack([responses[a:b].argmax(axis=0) + a for a, b in zip(steps[:-1], steps[1:])])
        chunks = content[best[:, :, None] * STRIDE + np.arange(WIDTH)]
        vectors = self.bytes[chunks].reshape(*best.shape, -1)
        to_bytes = np.zeros_like(self.bytes)
        np.add.at(to_bytes, chunks.ravel(), (to_pooled[:, :, None] * self.filters.T).reshape(-1, CHANNELS))
        return [to_bytes, np.einsum("tf,tfc->cf", to_pooled, vectors), to_pooled.sum(axis=0), seen.T @ to_hidden,
                to_hidden.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]


def train_quality(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Adam on shuffled batches; both classes weigh the same."""
    random = np.random.default_rng(5)
    model = QualityModel.new(random)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parameters()]
    weight = np.where(good == 1, 0.5 / max(1e-9, good.mean()), 0.5 / max(1e-9, 1 - good.mean()))
    epochs = max(EPOCHS, min(100, EPOCHS * EXAMPLES_PER_CLASS // max(1, len(texts))))
    total, step = epochs * -(-len(texts) // BATCH), 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            rows = order[i: i + BATCH]
            step += 1
            rate = 0.01 * (1 - step / (total + 1))
            for p, g, (m, v) in zip(model.parameters(), model.gradients([texts[r] for r in rows], good[rows], weight[rows]), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * ((m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8) + 1e-3 * p)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS) -> QualityModel | None:
    """Learn from ``labels`` (doc_id, quality 0/1).

    About ``per_class`` documents of each class are used, and of longer ones a random stretch
    of ``LONGEST_EXAMPLE`` bytes; scoring has no such limits. Without labelled documents there is no model.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where("quality in (0, 1)")
    chosen = stable_sample(labels, "doc_id", "quality", per_class)
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    places = F.greatest(F.octet_length("text") - LONGEST_EXAMPLE, F.lit(0)) + 1
    stretch = F.substring("text", F.pmod(F.hash("doc_id"), places) + 1, F.lit(LONGEST_EXAMPLE))
    rows = sorted(texts.join(F.broadcast(chosen), "doc_id").select("doc_id", stretch.alias("text"), "quality").collect())
    if not rows:
        return None
    return train_quality([np.frombuffer(row.text, np.uint8) for row in rows], np.array([row.quality for row in rows]))


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and score (0 to 1) of every document, over its whole text.

    Null and empty texts are scored as filling only. Repeated rows and null ids are scored one
    by one. Without a model every score is 0.5.
    """

    def score(batches):
        for batch in batches:
            texts = text_bytes(batch.column(1))
            values = model.probabilities(texts) if model and texts else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.astype(float))], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, SCORES)


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    apart = held_out("doc_id", 4, 2)
    model = fit_quality(documents, read_table(spark, data_dir, "labels").where(~apart))
    return score_quality(documents, model).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
