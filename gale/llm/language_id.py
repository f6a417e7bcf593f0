"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the bytes of each word in both directions and gives every
position a probability for each language; a document's probabilities are the
mean over all its positions.  It is trained in numpy by backpropagation through
time on a bounded, documented sample of labelled texts.  Words recur, so a
worker scores each different word once.
"""

from __future__ import annotations

import pickle
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.llm.common import read_columns, text_or_empty, without

UNDETERMINED = "und"
# The training sample: texts per language, words drawn from each of them, and words per language.
SAMPLE_TEXTS, SAMPLE_WORDS, TRAINING_WORDS = 300, 200, 20_000
HIDDEN, PASSES, BATCH, RATE = 16, 4, 256, 0.01
# Longer words are read in pieces of this many bytes.
PIECE = 24
# Different words whose probabilities a worker keeps, and words it looks at together.
KEPT_WORDS, TOGETHER = 1_000_000, 1 << 18

_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, in lower case, and of non-ASCII bytes, in pieces of up to ``PIECE`` bytes."""
    words = text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    if words and max(map(len, words)) > PIECE:
        words = [w[i:i + PIECE] for w in words for i in range(0, len(w), PIECE)]
    return words


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Direction:
    """A gated recurrent layer that reads bytes in one direction; gates are stacked as update, reset, candidate."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.hidden = hidden
        self.weights = {"bytes": rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32),
                        "state": rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)).astype(np.float32)}

    def run(self, letters: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte, as (position, word, unit); ``keep`` gets what the way back needs."""
        h, state = self.hidden, np.zeros((letters.shape[1], self.hidden), np.float32)
        states = np.empty((*letters.shape, h), np.float32)
        for t, column in enumerate(letters):
            given, recurrent = self.weights["bytes"][column], state @ self.weights["state"]
            gates = _sigmoid(given[:, :2 * h] + recurrent[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            candidate = np.tanh(given[:, 2 * h:] + reset * recurrent[:, 2 * h:])
            if keep is not None:
                keep.append((state, update, reset, candidate, recurrent[:, 2 * h:]))
            state = candidate + update * (state - candidate)
            states[t] = state
        return states

    def gradients(self, letters: np.ndarray, keep: list, slopes: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the loss's ``slopes`` at each state."""
        grads = {k: np.zeros_like(w) for k, w in self.weights.items()}
        back = np.zeros_like(slopes[0])
        for t in range(len(letters) - 1, -1, -1):
            state, update, reset, candidate, recurrent = keep[t]
            slope = slopes[t] + back
            to_candidate = slope * (1 - update) * (1 - candidate ** 2)
            to_update = slope * (state - candidate) * update * (1 - update)
            to_reset = to_candidate * recurrent * reset * (1 - reset)
            given = np.concatenate([to_update, to_reset, to_candidate], axis=1)
            inner = np.concatenate([to_update, to_reset, to_candidate * reset], axis=1)
            np.add.at(grads["bytes"], letters[t], given)
            grads["state"] += state.T @ inner
            back = slope * update + inner @ self.weights["state"].T
        return grads


class ByteTagger:
    """The network, and the probabilities of the words it has met."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Direction(rng, hidden), Direction(rng, hidden)
        self.output = {"weights": np.zeros((2 * hidden, len(languages)), np.float32),
                       "bias": np.zeros(len(languages), np.float32)}
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.sums = np.zeros((1024, len(self.languages) + 1), np.float32)

    def positions(self, letters: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States and language probabilities of every position of equally long words (position, word)."""
        ahead = self.forward.run(letters, keep and keep[0])
        behind = self.backward.run(letters[::-1], keep and keep[1])[::-1]
        states = np.concatenate([ahead, behind], axis=2)
        scores = states @ self.output["weights"] + self.output["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return states, scores / scores.sum(axis=2, keepdims=True)

    def train(self, words: list[bytes], labels: np.ndarray, passes: int = PASSES, seed: int = 0) -> None:
        """Adam on the cross-entropy of every position; a batch holds words of one length."""
        rng = np.random.default_rng(seed)
        groups = by_length(words)
        parts = [self.forward.weights, self.backward.weights, self.output]
        moments = [{k: (np.zeros_like(w), np.zeros_like(w)) for k, w in p.items()} for p in parts]
        step, steps = 0, passes * sum(-(-len(at) // BATCH) for at, _ in groups)
        for _ in range(passes):
            batches = [(at[i], letters[:, i]) for at, letters in groups
                       for i in np.array_split(rng.permutation(len(at)), -(-len(at) // BATCH))]
            for b in rng.permutation(len(batches)):
                at, letters = batches[b]
                keep = ([], [])
                states, slopes = self.positions(letters, keep)
                slopes[:, np.arange(len(at)), labels[at]] -= 1
                slopes /= slopes.shape[0] * slopes.shape[1]
                inner = slopes @ self.output["weights"].T
                half = self.forward.hidden
                grads = [self.forward.gradients(letters, keep[0], inner[:, :, :half]),
                         self.backward.gradients(letters[::-1], keep[1], inner[::-1, :, half:]),
                         {"weights": np.tensordot(states, slopes, ([0, 1], [0, 1])), "bias": slopes.sum(axis=(0, 1))}]
                step += 1
                rate = RATE * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                for part, moment, grad in zip(parts, moments, grads, strict=True):
                    for k, g in grad.items():
                        mean, square = moment[k]
                        mean += 0.1 * (g - mean)
                        square += 0.001 * (g * g - square)
                        part[k] -= rate * mean / (np.sqrt(square) + 1e-8)

    def learn_words(self, words: set[bytes]) -> None:
        """Score words not met before: for each the sum of its positions' probabilities, and their number."""
        if len(self.known) + len(words) > len(self.sums):
            self.sums = np.resize(self.sums, (2 * (len(self.known) + len(words)), self.sums.shape[1]))
        words = list(words)
        start = len(self.known)
        for at, letters in by_length(words):
            for i in range(0, len(at), 4096):
                part = letters[:, i:i + 4096]
                self.sums[start + at[i:i + 4096], :-1] = self.positions(part)[1].sum(axis=0)
            self.sums[start + at, -1] = len(letters)
        self.known.update(zip(words, range(start, start + len(words)), strict=True))

    def pooled(self, documents: list[list[bytes]]) -> np.ndarray:
        """Mean language probabilities of each document's positions."""
        if len(self.known) > KEPT_WORDS:
            self.forget()
        new = set().union(*documents) - self.known.keys()
        if new:
            self.learn_words(new)
        result = np.empty((len(documents), len(self.languages)))
        for i, words in enumerate(documents):
            sums = self.sums[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=np.float64)
            result[i] = sums[:-1] / sums[-1]
        return result


def by_length(words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each word length: the words' numbers, and their bytes as (position, word)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    groups = []
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        letters = np.frombuffer(b"".join([words[i] for i in at]), np.uint8).reshape(len(at), n)
        groups.append((at, np.ascontiguousarray(letters.T)))
    return groups


def train_tagger(texts: list[tuple[str, str]], most_words: int = TRAINING_WORDS, seed: int = 0) -> ByteTagger | None:
    """A network trained on (language, text) pairs, with as many words for each language; None without any word."""
    rng = np.random.default_rng(seed)
    words: dict[str, list[bytes]] = {}
    for language, text in texts:
        words.setdefault(language, []).extend(words_of(text))
    words = {k: w for k, w in sorted(words.items()) if w}
    if not words:
        return None
    per_language = min(most_words, max(map(len, words.values())))
    sample, labels = [], []
    for i, found in enumerate(words.values()):
        sample += [found[j] for j in rng.choice(len(found), per_language, replace=len(found) < per_language)]
        labels += [i] * per_language
    tagger = ByteTagger(list(words), seed=seed)
    tagger.train(sample, np.array(labels), seed=seed)
    return tagger


def training_sample(labelled: DataFrame, texts: int = SAMPLE_TEXTS, words: int = SAMPLE_WORDS) -> list[tuple[str, str]]:
    """About ``texts`` texts of each language, drawn by hash, and up to ``words`` words from anywhere in each.

    ``labelled`` has doc_id, text and lang; rows without text or language are left out.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, texts / n)]), F.col("lang"))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(2.0 ** 53)
    some = F.slice(F.shuffle(F.split("text", r"\s+"), F.lit(0)), 1, words)
    return [(r[0], r[1]) for r in usable.where(chance < share).select("lang", F.array_join(some, " ")).collect()]


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> ByteTagger:
    """The network in this worker; it keeps the words it has met from one task to the next."""
    return pickle.loads(model)


def language(column: Column, tagger: ByteTagger | None) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column."""
    model = pickle.dumps(tagger)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        network = _loaded(model)
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        at, documents, held = [], [], 0

        def settle():
            if documents:
                pooled = network.pooled(documents)
                scores[at] = pooled.max(axis=1)
                for i, best in zip(at, pooled.argmax(axis=1), strict=True):
                    names[i] = network.languages[best]

        for i, text in enumerate(texts):
            text = text.as_py()
            words = words_of(text) if network else []
            if words and (any(c < 0x80 for c in words[0]) or any(map(str.isalpha, text))):
                at.append(i)
                documents.append(words)
                held += len(words)
            if held > TOGETHER:
                settle()
                at, documents, held = [], [], 0
        settle()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])
    return predict(column)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred``, a language that ``labelled`` has or ``und``, and ``score`` from 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0, as are all
    if no labelled text has a letter.  Columns of these names are replaced.
    """
    tagger = train_tagger(training_sample(labelled))
    return (without(docs, "lang_pred", "score").withColumn("_language", language(text_or_empty("text"), tagger))
            .select("*", "_language.*").drop("_language"))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, that language models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
