"""Language identification by sparse multinomial logistic regression.

Features are character n-grams, hashed into ``BUCKETS`` numbers and weighted by
TF-IDF: their share of the text's n-grams times their inverse document frequency.
Follow-the-regularised-leader with an L1 and an L2 penalty learns the weights,
most of which stay exactly zero. A temperature, fitted on documents held back
from training, turns the scores into calibrated probabilities.

Defined results for odd input: a null text, or one without a letter, is ``und``
with score 0; repeated rows get equal answers; labels that are null teach
nothing; output column names that the documents already have are replaced;
without any labelled text every answer is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.sources.tables import read_table

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
UNKNOWN = "und"
CHUNK = 1 << 18


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def grams(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all character n-grams of a text, in arrays of bounded size."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes), CHUNK):
        part = codes[start : start + CHUNK + max(SIZES) - 1]
        own = min(CHUNK, len(codes) - start)
        mixed = np.zeros(len(part), np.uint32)
        for size in SIZES:
            # Each size multiplies in one more character; overflow is part of the hash.
            mixed = mixed[: len(part) - size + 1] * np.uint32(0x9E3779B1) + part[size - 1 :] + np.uint32(size)
            yield ((mixed[:own] * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype(np.int64)


@dataclass
class LanguageModel:
    """Weights per bucket and language, with the inverse document frequency multiplied in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for buckets in grams(text):
            total += self.weights.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            count += len(buckets)
        return total / max(count, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        shares = softmax(self.scores(text) / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of all ``text`` rows each bucket occurs.

    Every task counts its own rows first, so one row per task and bucket is
    shuffled at most.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, seen = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, bool)
        for batch in batches:
            for text in batch["text"]:
                seen[:] = False
                for buckets in grams(text):
                    seen[buckets] = True
                counts += seen
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "count": counts[used]})

    counted = texts.mapInPandas(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count"))
    frequencies = np.zeros(BUCKETS, np.int64)
    rows = counted.toPandas()
    frequencies[rows["bucket"].to_numpy(np.int64)] = rows["count"]
    return frequencies


def train(documents: DataFrame, sample_documents: int = 4000, epochs: int = 3) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``.

    Document frequencies cover all labelled rows. The weights are fitted on the
    ``sample_documents`` rows with the smallest hash of their text; one in five
    of them is held back for the temperature.
    """
    labelled = documents.where("text is not null and lang is not null").select("text", "lang")
    totals = labelled.count()
    idf = np.log((1 + totals) / (1 + document_frequencies(labelled))) + 1

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, lang in zip(batch["text"], batch["lang"]):
                if has_letter(text):
                    counts = sum(np.bincount(buckets, minlength=BUCKETS) for buckets in grams(text))
                    used = np.flatnonzero(counts)
                    share = (counts[used] / counts.sum()).astype(np.float32)
                    rows.append((lang, used.astype(np.int32).tobytes(), share.tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "buckets", "shares"])

    order = F.xxhash64("text")
    threshold = labelled.select(order.alias("order")).orderBy("order").limit(sample_documents).agg(F.max("order")).first()[0]
    if threshold is None:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    sample = (
        labelled.where(order <= threshold)
        .dropDuplicates(["text"])
        .mapInPandas(counted, "lang string, buckets binary, shares binary")
        .orderBy(F.xxhash64("buckets", "shares"), "lang")
        .collect()
    )
    languages = sorted({row["lang"] for row in sample})
    rows = []
    for row in sample:
        buckets = np.frombuffer(row["buckets"], np.int32)
        rows.append((buckets, np.frombuffer(row["shares"], np.float32) * idf[buckets], languages.index(row["lang"])))
    held_back, training = rows[::5], rows[1:] if len(rows) < 5 else [r for i, r in enumerate(rows) if i % 5]
    weights, bias = fit(training or rows, len(languages), epochs)
    scores = np.array([values @ weights[buckets] + bias for buckets, values, _ in held_back])
    truth = np.array([label for _, _, label in held_back])
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias, fit_temperature(scores, truth))


def fit(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    epochs: int,
    rate: float = 5.0,
    l1: float = 1e-3,
    l2: float = 1e-3,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by follow-the-regularised-leader, one document at a time."""
    linear, squares = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights_of(places: np.ndarray) -> np.ndarray:
        z, n = linear[places], squares[places]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1.0 + np.sqrt(n)) / rate + l2))

    for _ in range(epochs):
        for buckets, values, label in rows:
            places, inputs = np.append(buckets, BUCKETS), np.append(values, 1.0)
            own = weights_of(places)
            error = softmax(inputs @ own)
            error[label] -= 1.0
            gradient = inputs[:, None] * error
            grown = squares[places] + gradient**2
            linear[places] += gradient - (np.sqrt(grown) - np.sqrt(squares[places])) / rate * own
            squares[places] = grown
    learned = weights_of(np.arange(BUCKETS + 1))
    return learned[:-1], learned[-1]


def fit_temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature with the highest likelihood of the true labels."""
    candidates = np.geomspace(0.05, 20, 60)
    own = np.arange(len(truth))
    losses = [-np.log(np.maximum(softmax(scores / t)[own, truth], 1e-12)).mean() for t in candidates]
    return float(candidates[int(np.argmin(losses))])


def identify_languages(documents: DataFrame, model: LanguageModel, into: str = "language") -> DataFrame:
    """Add a struct column with ``lang_pred`` and ``score`` for every text."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    return documents.withColumn(into, predicted("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter of them teach nothing."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "language.lang_pred", "language.score"
    )
