"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with follow-the-regularised-leader, whose L1 part keeps them sparse and whose
L2 part keeps them small. A temperature, fitted on documents the weights have not seen, turns the
scores into probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import in_slices

UNDETERMINED = "und"
BITS = 15
BUCKETS = 1 << BITS
LONGEST_GRAM = 3
#: Characters hashed at a time, so that a very long text needs no more memory than this.
STEP = 1 << 19
#: Brings relative n-gram frequencies to a size at which the learning rate suits them.
SCALE = 100.0


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed character n-grams (one to three characters) of a whole text."""
    text = text.lower()
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), STEP):
        part = text[start : start + STEP + LONGEST_GRAM - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        own = min(STEP, len(text) - start)
        hashes = np.zeros(len(codes), np.uint32)
        for n in range(LONGEST_GRAM):
            grams = min(own, len(codes) - n)
            if grams <= 0:
                break
            hashes = (hashes[:grams] + codes[n : n + grams] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> np.uint32(15)
            counts += np.bincount(hashes >> np.uint32(32 - BITS), minlength=BUCKETS)
    return counts


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of the texts each n-gram bucket occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in in_slices(batches):
            for text in batch["text"]:
                total += ngram_counts(text.as_py()) > 0
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    summed = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequencies = np.zeros(BUCKETS)
    for bucket, n in summed.collect():  # at most BUCKETS rows
        frequencies[bucket] = n
    return frequencies


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    epochs: int = 3,
    alpha: float = 0.1,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.01,
) -> np.ndarray:
    """Weights (buckets by classes) from sparse examples ``(buckets, values)``."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, x = examples[i]
            w = weights(at)
            error = _softmax(x @ w)
            error[labels[i]] -= 1
            gradient = np.outer(x, error)
            squared = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / alpha * w
            n[at] = squared
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back labels are most likely."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss))


@dataclass
class LanguageModel:
    """Learned languages, n-gram weights with their inverse document frequencies, and temperature."""

    languages: list[str]
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column) -> Column:
        """Struct of ``lang`` and ``score`` (0 to 1) for a text column.

        A null text or one without a letter is ``und`` with score 0, as is every text when no
        language was learned.
        """
        languages, weights, temperature = self.languages, self.weights.astype(np.float32), self.temperature

        @F.pandas_udf("lang string, score double")
        def classify(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for value in texts:
                if value is None or not languages:
                    rows.append((UNDETERMINED, 0.0))
                    continue
                counts = ngram_counts(value).astype(np.float32)
                chances = _softmax(counts @ weights * (SCALE / counts.sum()) / temperature)
                best = int(chances.argmax())
                rows.append((languages[best], float(chances[best])))
            return pd.DataFrame(rows, columns=["lang", "score"])

        return classify(F.when(text.rlike(r"\p{L}"), text))


def train(labelled: DataFrame, max_documents: int = 3_000) -> LanguageModel:
    """Learn from ``doc_id, text, lang``; rows without text or language are left out.

    Document frequencies cover all rows. The weights are fitted to at most about ``max_documents`` of
    them, the same number per language, chosen by a hash of ``doc_id``; a fifth of those only serves
    to fit the temperature.
    """
    labelled = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), 1.0)
    frequencies = document_frequencies(labelled)
    idf = np.log((1 + sum(sizes.values())) / (1 + frequencies)) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [(c, np.flatnonzero(c)) for c in (ngram_counts(t.as_py()) for t in batch["text"])]
            at = pa.array([i.astype(np.int32) for _, i in found], pa.list_(pa.int32()))
            tf = pa.array([(c[i] / max(c.sum(), 1)).astype(np.float32) for c, i in found], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], at, tf], ["doc_id", "lang", "at", "tf"])

    each = max_documents / len(languages)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, each / n))) for k, n in sizes.items()])
    chosen = labelled.filter(draw < share).select(F.col("doc_id").cast("long"), "lang", "text")
    sample = chosen.mapInArrow(features, "doc_id long, lang string, at array<int>, tf array<float>").toArrow()
    sample = sample.sort_by("doc_id")
    labels = np.array([languages.index(k) for k in sample["lang"].to_pylist()], np.int64)
    examples = []
    for at, tf in zip(sample["at"], sample["tf"]):
        buckets = at.values.to_numpy()
        examples.append((buckets, tf.values.to_numpy() * idf[buckets] * SCALE))
    held_back = np.arange(len(labels)) % 5 == 4
    fitted = [e for e, out in zip(examples, held_back) if not out]
    weights = train_ftrl(fitted, labels[~held_back], len(languages))
    scores = np.array([x @ weights[at] for (at, x), out in zip(examples, held_back) if out]).reshape(-1, len(languages))
    return LanguageModel(languages, weights * idf[:, None], fit_temperature(scores, labels[held_back]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def identify_languages(documents: DataFrame, max_documents: int = 3_000) -> DataFrame:
    """Train on the documents not held out and predict all: ``doc_id, held_out, lang_pred, score``."""
    model = train(documents.filter(~held_out(F.col("doc_id"))), max_documents)
    predicted = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.predict(F.col("text")).alias("_p"))
    return predicted.select("doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), F.col("_p.score").alias("score"))
