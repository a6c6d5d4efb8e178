"""Language of documents from a linear-chain conditional random field over their words.

Every word gets a language label. Its features are byte n-grams with marks for the word's
ends, which makes them affixes there, and the word itself if training met it often. Learned
transitions keep neighbours in one language unless the words say otherwise, so texts that
switch languages are labelled piece by piece. Forward-backward gives each word's posterior;
a document's language is the one with the largest mean.

Posteriors only compare the learnt languages, so they say nothing of text in another one. That
shows in its words: few of them are made of letter sequences that training saw.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.llm.byte_hashing import PrefixHashes
from tripstats.llm.corpus import held_out, read_table, stable_sample

DOCUMENTS_PER_LANGUAGE = 300
WORDS_PER_DOCUMENT = 64
SEQUENCE = 32
SLOTS = 1 << 15
GRAMS = (2, 3, 4)
STEPS = 40
LETTERS = 4
UNDETERMINED = "und"
LANGUAGES = "doc_id long, lang_pred string, score double, shares map<string, double>"
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case; fractions and the like count only next to a letter."""
    return [word for word in _WORD.findall((text or "").lower()) if word.isalpha() or any(map(str.isalpha, word))]


def features(words: list[str], lexicon: set[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, slot) of every feature of every word."""
    marked = [b"\1" + word.encode() + b"\2" for word in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    stops = np.cumsum(sizes)
    content = np.frombuffer(b"".join(marked), np.uint8)
    hashes = PrefixHashes(content)
    word, at = np.repeat(np.arange(len(words)), sizes), np.arange(len(content))
    found = []
    for n in GRAMS:
        inside = at + n <= stops[word]
        found.append((word[inside], hashes.slices(at[inside], at[inside] + n)))
    listed = np.flatnonzero(np.fromiter((w in lexicon for w in words), bool, len(words)))
    found.append((listed, hashes.slices(stops[listed] - sizes[listed], stops[listed])))
    return np.concatenate([w for w, _ in found]), (np.concatenate([h for _, h in found]) % np.uint64(SLOTS)).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: set[str]
    weights: np.ndarray
    transitions: np.ndarray
    sequences: set[str] = field(default_factory=set)
    least_familiar: np.ndarray | None = None

    def potentials(self, words: list[str]) -> np.ndarray:
        """exp of each word's score for each language, relative to its best."""
        word, slot = features(words, self.lexicon)
        scores = np.stack([np.bincount(word, self.weights[slot, i], len(words)) for i in range(len(self.languages))], axis=1)
        return np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12


def letter_sequences(word: str) -> list[str]:
    marked = f"\1{word}\2"
    return [marked[i: i + LETTERS] for i in range(max(1, len(marked) - LETTERS + 1))]


def familiar_words(words, sequences: set[str]) -> np.ndarray:
    """For each word, whether all its letter sequences are among ``sequences``."""
    return np.array([sequences.issuperset(letter_sequences(word)) for word in words], bool)


def familiarity(familiar: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of familiar words in each stretch of up to SEQUENCE words, and the stretches' sizes.

    ``familiar`` holds the words of texts of the given ``sizes``, none of them 0. Five familiar
    words are added to each stretch, so that a name or two do not decide over a short one.
    """
    place = np.arange(len(familiar)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = np.flatnonzero(place % SEQUENCE == 0)
    lengths = np.diff(np.append(first, len(familiar)))
    return (np.add.reduceat(familiar.astype(int), first) + 5) / (lengths + 5), lengths


def _least_familiar(texts: list[tuple[str, list[str]]], languages: list[str]) -> np.ndarray:
    """For each language four fifths of the familiarity that 99% of its stretches reach.

    Each half of the texts is held against the letter sequences of the other half.
    """
    found: dict[str, list[np.ndarray]] = {language: [np.zeros(0)] for language in languages}
    for half in (0, 1):
        seen = {s for word in {w for _, words in texts[1 - half::2] for w in words} for s in letter_sequences(word)}
        for language, words in texts[half::2]:
            if words:
                found[language].append(familiarity(familiar_words(words, seen), np.array([len(words)]))[0])
    return np.array([0.8 * np.quantile(np.concatenate(found[language]), 0.01) for language in languages])


def posteriors(steps: list[np.ndarray], transitions: np.ndarray) -> list[np.ndarray]:
    """Label posteriors by forward-backward; ``steps[t]`` holds the potentials of the t-th
    word of all sequences that have one, longest sequences first."""
    moves = np.exp(transitions)
    forward, state = [], None
    for now in steps:
        state = now if state is None else (state[:len(now)] @ moves) * now
        state = state / state.sum(axis=1, keepdims=True)
        forward.append(state)
    result, after = [], None
    for t in range(len(steps) - 1, -1, -1):
        back = np.ones_like(steps[t])
        if after is not None:
            back[:len(after)] = after
        both = forward[t] * back
        result.append(both / both.sum(axis=1, keepdims=True))
        after = (steps[t] * back) @ moves.T
        after /= after.sum(axis=1, keepdims=True)
    return result[::-1]


def fit_language_model(documents: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from (doc_id, text, lang); about ``per_language`` documents of each language are used.

    Each document is in one language, so training sequences that switch are put together from
    pieces of several documents. Without text in a known language there is no model.
    """
    known = documents.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"))
    rows = sorted(stable_sample(known.where("text is not null"), "doc_id", "lang", per_language).collect())
    random = np.random.default_rng(11)
    counts: Counter[str] = Counter()
    pieces: list[tuple[str, list[str]]] = []
    texts: list[tuple[str, list[str]]] = []
    for _, text, lang in rows:
        words = words_of(text)
        counts.update(set(words))
        texts.append((lang, words))
        start = int(random.integers(0, max(1, len(words) - WORDS_PER_DOCUMENT)))
        words = words[start: start + WORDS_PER_DOCUMENT]
        while words:
            size = int(random.integers(4, SEQUENCE))
            pieces.append((lang, words[:size]))
            words = words[size:]
    languages = sorted({lang for lang, _ in pieces})
    if not languages:
        return None
    order = random.permutation(len(pieces))
    words = [word for i in order for word in pieces[i][1]]
    labels = np.array([languages.index(pieces[i][0]) for i in order for _ in pieces[i][1]])
    while len(words) < SEQUENCE:
        words, labels = words * 2, np.tile(labels, 2)
    usable = len(words) // SEQUENCE * SEQUENCE
    lexicon = {word for word, n in counts.items() if n >= 5}
    model = _train(languages, lexicon, words[:usable], labels[:usable])
    model.sequences = {s for word in counts for s in letter_sequences(word)}
    model.least_familiar = _least_familiar([x for x in texts if x[0] in languages], languages)
    return model


def _train(languages: list[str], lexicon: set[str], words: list[str], labels: np.ndarray) -> LanguageModel:
    """Maximise the sequences' conditional likelihood by Adam on its exact gradient."""
    n = len(languages)
    model = LanguageModel(languages, lexicon, np.zeros((SLOTS, n)), np.zeros((n, n)))
    word, slot = features(words, lexicon)
    truth = np.eye(n)[labels]
    moments = [np.zeros((2, SLOTS, n)), np.zeros((2, n, n))]
    by_step = truth.reshape(-1, SEQUENCE, n)
    seen = np.einsum("sti,stj->ij", by_step[:, :-1], by_step[:, 1:])
    for step in range(1, STEPS + 1):
        scores = np.stack([np.bincount(word, model.weights[slot, i], len(words)) for i in range(n)], axis=1)
        potentials = (np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12).reshape(-1, SEQUENCE, n)
        marginals = np.stack(posteriors(list(potentials.transpose(1, 0, 2)), model.transitions), axis=1)
        error = truth - marginals.reshape(-1, n)
        slope = np.stack([np.bincount(slot, error[word, i], SLOTS) for i in range(n)], axis=1)
        expected = _expected_moves(potentials, model.transitions)
        for values, gradient, moment in ((model.weights, slope - 0.1 * model.weights, moments[0]),
                                         (model.transitions, seen - expected - 0.1 * model.transitions, moments[1])):
            moment[0] = 0.9 * moment[0] + 0.1 * gradient
            moment[1] = 0.99 * moment[1] + 0.01 * gradient**2
            values += 0.1 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
    return model


def _expected_moves(potentials: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Expected number of times that each label follows each other one."""
    moves = np.exp(transitions)
    forward, back = np.empty_like(potentials), np.ones_like(potentials)
    last = potentials.shape[1] - 1
    for t in range(last + 1):
        forward[:, t] = potentials[:, t] * (forward[:, t - 1] @ moves if t else 1)
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    for t in range(last, 0, -1):
        back[:, t - 1] = (potentials[:, t] * back[:, t]) @ moves.T
        back[:, t - 1] /= back[:, t - 1].sum(axis=1, keepdims=True)
    pairs = forward[:, :-1, :, None] * moves * (potentials * back)[:, 1:, None, :]
    return (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and each language's share of the text, for every document.

    Texts that are null or without a letter, and all texts if there is no model, give
    ``und`` with score 0. Repeated rows and null ids are labelled one by one.
    """

    def identify(batches):
        for batch in batches:
            for part, shares in _shares(batch, 1, model):
                rows = shares.tolist()
                names = [model.languages[row.index(max(row))] if any(row) else UNDETERMINED for row in rows]
                by_name = [list(zip(model.languages, row)) if any(row) else [] for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(np.clip(shares.max(axis=1), 0, 1)),
                     pa.array(by_name, pa.map_(pa.string(), pa.float64()))], names=["doc_id", "lang_pred", "score", "shares"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(identify, LANGUAGES)


def in_known_language(documents: DataFrame, model: LanguageModel | None, least_share: float = 0.3) -> DataFrame:
    """The documents of which one learnt language has at least this share, with all their columns.

    Stretches with fewer familiar words than labelled texts of a language have do not count
    for it. Texts without a letter go; without a model, all texts do.
    """
    text = documents.columns.index("text")

    def keep(batches):
        for batch in batches:
            for part, shares in _shares(batch, text, model, familiar_only=True):
                yield part.filter(pa.array(shares.max(axis=1) >= least_share))

    return documents.mapInArrow(keep, documents.schema)


def _shares(batch: pa.RecordBatch, text: int, model: LanguageModel | None, familiar_only: bool = False, most_words: int = 500_000):
    """Parts of a batch with each language's share of every text; all 0 where it has no word."""
    documents, known, held, start = [], {}, 0, 0
    for number, content in enumerate(batch.column(text), 1):
        found = [known.setdefault(word, len(known)) for word in words_of(content.as_py())] if model else []
        documents.append(np.array(found, np.int32))
        held += len(found)
        if held > most_words or number == batch.num_rows:
            yield batch.slice(start, number - start), _document_shares(documents, known, model, familiar_only)
            documents, known, held, start = [], {}, 0, number


def _document_shares(documents: list[np.ndarray], known: dict[str, int], model: LanguageModel | None,
                     familiar_only: bool) -> np.ndarray:
    sizes = np.array([len(found) for found in documents])
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    shares = np.zeros((len(documents), len(model.languages) if model else 1))
    if len(order):
        flat, starts = np.concatenate([documents[i] for i in order]), np.cumsum(sizes[order]) - sizes[order]
        potentials = model.potentials(list(known))
        longer = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")
        steps = [potentials[flat[starts[:n] + t]] for t, n in enumerate(longer.tolist())]
        sums = np.zeros((len(order), len(model.languages)))
        if familiar_only:
            familiar, lengths = familiarity(familiar_words(known, model.sequences)[flat], sizes[order])
            counts = np.repeat(familiar[:, None] >= model.least_familiar, lengths, axis=0)
        for t, found in enumerate(posteriors(steps, model.transitions)):
            sums[:len(found)] += found * counts[starts[:len(found)] + t] if familiar_only else found
        shares[order] = sums / sizes[order, None]
    return shares


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learnt from three quarters of them."""
    documents = read_table(spark, data_dir, "documents")
    apart = held_out("doc_id", 4, 2)
    model = fit_language_model(documents.where(~apart))
    return identify_languages(documents, model).select("doc_id", apart.alias("held_out"), "lang_pred", "score", "shares")
