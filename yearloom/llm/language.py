"""Language identification by averaged hashed subword embeddings.

Every run of three and of four bytes (letters folded to lower case) is a subword
with an embedding found by hashing. A text is the mean of its subwords'
embeddings; a linear softmax on that mean gives the language. The model is
trained here by stochastic gradient descent in numpy, on a bounded sample of
documents with a known language. Because the mean and the softmax's linear layer
commute, scoring looks up one row of language scores for each subword.

Probabilities are calibrated on sampled documents that the descent didn't see,
and so is the probability below which a prediction is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearloom.llm.sampling import held_back, sampled_rows
from yearloom.llm.textscan import SPACE, TextSlice, segment_sums, slices

BUCKETS = 1 << 15
DIMENSIONS = 12
#: Most documents that the model is trained and calibrated on.
TRAINING_SAMPLE = 3000
#: Documents of each language that the sample takes first, so that rare languages are learned too.
OF_EACH_LANGUAGE = 50
#: Bytes of the passages into which training texts are cut, so that short texts are learned too.
PASSAGE_BYTES = 300
EPOCHS = 3
#: Share of accepted predictions that must be right among the calibration texts.
ACCEPTED_PRECISION = 0.99

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[SPACE] = 32


def _subwords(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the subwords of each text, and the bounds of each text's subwords."""
    buf = FOLD[part.buf].astype(np.uint32)
    text_of = np.repeat(np.arange(len(part)), np.diff(part.offsets))
    n = max(len(buf) - 2, 0)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(part) + 1, np.int64)
    three = buf[:n] | buf[1 : n + 1] << 8 | buf[2 : n + 2] << 16
    four = three[: n - 1] | buf[3 : n + 2] << 24
    ids = np.full((n, 2), -1, np.int64)
    ids[:, 0] = (three * np.uint32(2246822519)) >> np.uint32(17)
    ids[: n - 1, 1] = (four * np.uint32(2654435761)) >> np.uint32(17)
    ids[text_of[:n] != text_of[2:], 0] = -1
    ids[: n - 1, 1][text_of[: n - 1] != text_of[3:]] = -1
    ids = ids.ravel()
    lengths = np.diff(part.offsets)
    counts = np.maximum(lengths - 2, 0) + np.maximum(lengths - 3, 0)
    return ids[ids >= 0], np.concatenate([[0], np.cumsum(counts)])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Score of each language for each subword bucket.
    table: np.ndarray
    bias: np.ndarray
    #: Divisor of the scores that makes the probabilities honest.
    temperature: float
    accept_from: float

    def probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        means = segment_sums(self.table[ids], bounds) / np.maximum(np.diff(bounds), 1)[:, None]
        return _softmax((means + self.bias) / self.temperature)


def _passages(texts: list[str], labels: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Each text cut at white space into passages of about ``PASSAGE_BYTES``, with its label."""
    cut, kept = [], []
    for text, label in zip(texts, labels, strict=True):
        words, size, at = text.split(), 0, 0
        for i, word in enumerate(words):
            size += len(word) + 1
            if size >= PASSAGE_BYTES or i + 1 == len(words):
                cut.append(" ".join(words[at : i + 1]))
                kept.append(label)
                size, at = 0, i + 1
    return cut, np.array(kept, np.int64)


def train(sample: pd.DataFrame, seed: int = 5) -> LanguageModel:
    """Fit the model on rows of ``text`` and ``lang``; a tenth of them calibrates it."""
    languages = sorted(sample["lang"].unique())
    labels = np.searchsorted(languages, sample["lang"])
    aside = np.arange(len(sample)) % 10 == 9
    rng = np.random.default_rng(seed)
    texts = sample["text"].to_numpy()
    passages, of = _passages(texts[~aside], labels[~aside])
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.5, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    rate = 4.0
    for _ in range(EPOCHS):
        order = rng.permutation(len(passages))
        for chosen in np.array_split(order, max(1, len(order) // 64)):
            for part in slices(pa.array([passages[i] for i in chosen])):
                ids, bounds = _subwords(part)
                want = of[chosen[part.first : part.last]]
                size = np.maximum(np.diff(bounds), 1)[:, None].astype(np.float32)
                hidden = segment_sums(embeddings[ids], bounds) / size
                error = _softmax(hidden @ weights + bias)
                error[np.arange(len(want)), want] -= 1
                error /= len(want)
                back = (error @ weights.T) / size
                weights -= rate * 0.25 * hidden.T @ error
                bias -= rate * 0.05 * error.sum(0)
                spread = np.repeat(back, np.diff(bounds), axis=0)
                for k in range(DIMENSIONS):
                    embeddings[:, k] -= rate * 10 * np.bincount(ids, spread[:, k], BUCKETS).astype(np.float32)
        rate *= 0.5
    model = LanguageModel(languages, embeddings @ weights, bias, 1.0, 0.0)
    return _calibrated(model, list(texts[aside]), labels[aside]) if aside.any() else model


def _calibrated(model: LanguageModel, texts: list[str], want: np.ndarray) -> LanguageModel:
    found = [(part, *_subwords(part)) for part in slices(pa.array(texts))]
    losses = {}
    for temperature in (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 5.0):
        model.temperature = temperature
        sure = np.concatenate([model.probabilities(ids, bounds) for _, ids, bounds in found])
        losses[temperature] = -np.log(np.maximum(sure[np.arange(len(want)), want], 1e-9)).mean()
    model.temperature = min(losses, key=losses.get)
    sure = np.concatenate([model.probabilities(ids, bounds) for _, ids, bounds in found])
    order = np.argsort(-sure.max(1))
    right = np.cumsum(sure.argmax(1)[order] == want[order]) / np.arange(1, len(want) + 1)
    good = np.flatnonzero(right >= ACCEPTED_PRECISION)
    model.accept_from = float(sure.max(1)[order][good[-1]]) if len(good) else 1.0
    return model


def _has_letter(part: TextSlice) -> np.ndarray:
    """Whether each text has a letter; only texts without ASCII letters are looked at one by one."""
    folded = FOLD[part.buf]
    found = part.per_text((folded >= 97) & (folded <= 122)) > 0
    for i in np.flatnonzero(~found & (part.per_text(part.buf >= 0x80) > 0)):
        text = part.buf[part.offsets[i] : part.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(c.isalpha() for c in text)
    return found


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every document: ``doc_id, lang_pred, score, accepted``.

    A text that is null or has no letter gets ``und``, score 0 and isn't
    accepted. Every other text gets the likeliest learned language and its
    calibrated probability. One row for each input row; other columns are ignored.
    Without a model (no document of a known language) every text gets ``und``.
    """
    if model is None:
        return documents.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        names = np.array([*fitted.languages, "und"], object)
        for batch in batches:
            for part in slices(batch.column("text")):
                sure = fitted.probabilities(*_subwords(part))
                spoken = _has_letter(part)
                best = np.where(spoken, sure.argmax(1), len(fitted.languages))
                score = np.where(spoken, sure.max(1), 0.0).astype(np.float64)
                columns = [batch.column("doc_id").slice(part.first, len(part)), pa.array(names[best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(spoken & (score >= fitted.accept_from))], ["doc_id", "lang_pred", "score", "accepted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def language_sample(known: DataFrame, most: int = TRAINING_SAMPLE, of_each: int = OF_EACH_LANGUAGE) -> pd.DataFrame:
    """``text`` and ``lang`` of at most ``most`` documents, the same ones in the same order on every run.

    The first ``of_each`` documents of every language come before all others. ``known``
    has no null ``lang``; see :func:`sampled_rows` for repeated ids and long texts.
    """
    ids = known.where("doc_id is not null and text is not null").groupBy("doc_id").agg(F.min("lang").alias("lang"))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    ranked = ids.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*by_hash))).where(F.col("place") <= most)
    chosen = ranked.orderBy(F.col("place") > of_each, *by_hash).limit(most).select("doc_id")
    return sampled_rows(known, chosen).select("text", "lang").toPandas().sort_values(["text", "lang"], ignore_index=True).sample(frac=1, random_state=1)


def corpus_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three of four hash folds."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    known = documents.where(~held_back(4, 2) & F.col("lang").isNotNull())
    sample = language_sample(known)
    found = predict_languages(documents, None if sample.empty else train(sample))
    return found.select("doc_id", held_back(4, 2).alias("held_out"), "lang_pred", "score", "accepted")
