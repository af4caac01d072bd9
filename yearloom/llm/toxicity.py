"""Toxicity scores from a small convolutional text classifier.

A word's embedding is the sum of two hashed embeddings, one of the whole word and
one of its first bytes, so inflected forms share what their stem teaches.
Filters one, two and three words wide slide over a text, each keeps its largest
response (max pooling), and a linear layer turns these into a score. The model
is trained in numpy on a bounded sample of labelled documents.

The threshold differs by language. A text's language is guessed from its words,
never read from a column, and the score is shifted so that 0.5 is the threshold
of the guessed language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.llm.sampling import held_back, sampled_ids, sampled_rows
from yearloom.llm.textscan import FOLDED_CODES, TextSlice, segment_sums, slices, span_hash

BUCKETS = 1 << 15
DIMENSIONS = 8
FILTERS = 6
WIDTHS = (1, 2, 3)
#: Bytes of a word's beginning that have an embedding of their own.
STEM_BYTES = 5
#: Most documents of either label that the model is trained and calibrated on.
SAMPLE_PER_LABEL = 1500
EPOCHS = 6


def _word_ids(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its stem, and the bounds of each text's words."""
    words, prefix = part.words(), part.prefix_hash(FOLDED_CODES)
    shift = np.uint64(64 - 15)
    whole = span_hash(prefix, words.starts, words.ends) >> shift
    stem = span_hash(prefix, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)) >> shift
    return np.stack([whole.astype(np.int64), stem.astype(np.int64) + BUCKETS], 1), words.bounds


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    #: For each width, an array of (width, dimensions, filters).
    filters: list[np.ndarray]
    floors: list[np.ndarray]
    out: np.ndarray
    bias: float
    #: Log-probability of each bucket in each language, for guessing the language.
    language_table: np.ndarray
    #: The threshold on the raw score for each language.
    thresholds: np.ndarray

    def projected(self) -> np.ndarray:
        """Every bucket's part in every filter, so that scoring only adds rows."""
        return np.concatenate([self.embeddings @ f[k] for f in self.filters for k in range(len(f))], 1)

    def raw_scores(self, ids: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
        responses = table[ids[:, 0]] + table[ids[:, 1]]
        pooled, at = [], 0
        for width, floor in zip(WIDTHS, self.floors, strict=True):
            pooled.append(np.maximum(_pool(_slide(responses[:, at : at + width * FILTERS], width), bounds, width)[0] + floor, 0))
            at += width * FILTERS
        return np.concatenate(pooled, 1) @ self.out + self.bias

    def scores(self, ids: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
        language = segment_sums(self.language_table[ids[:, 0]], bounds).argmax(1)
        return 1 / (1 + np.exp(-np.clip(self.raw_scores(ids, bounds, table) - self.thresholds[language], -30, 30)))


def _slide(parts: np.ndarray, width: int) -> np.ndarray:
    """Response of each filter at each position: the sum over the words under it."""
    n = max(len(parts) - width + 1, 0)
    out = parts[:n, :FILTERS].copy()
    for k in range(1, width):
        out += parts[k : k + n, k * FILTERS : (k + 1) * FILTERS]
    return out


def _pool(responses: np.ndarray, bounds: np.ndarray, width: int, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Largest response of each filter in each text, and its position if asked for.

    A text with fewer words than the filter's width has no response: a large
    negative number, which the rectifier turns into 0.
    """
    texts = len(bounds) - 1
    best = np.full((texts, FILTERS), -1e9, np.float32)
    ends = bounds[1:] - width + 1
    filled = np.flatnonzero(ends > bounds[:-1])
    if not len(filled):
        return best, np.zeros((texts, FILTERS), np.int64) if where else None
    # pairs of start and end: every second run lies between texts and is dropped
    cuts = np.stack([bounds[:-1][filled], ends[filled]], 1).ravel()
    cuts = cuts[:-1] if cuts[-1] >= len(responses) else cuts
    if width == 1:
        best[filled] = np.maximum.reduceat(responses, bounds[:-1][filled], axis=0)
    else:
        best[filled] = np.maximum.reduceat(responses, cuts, axis=0)[::2]
    if not where:
        return best, None
    at = np.zeros((texts, FILTERS), np.int64)
    for i in filled:
        at[i] = bounds[i] + responses[bounds[i] : ends[i]].argmax(0)
    return best, at


def train(sample: pd.DataFrame, seed: int = 3) -> ToxicityModel:
    """Fit on rows of ``text``, ``toxic`` (0 or 1) and ``lang`` (may be null)."""
    rng = np.random.default_rng(seed)
    sample = sample.sample(frac=1, random_state=seed)
    parts = [(part, *_word_ids(part)) for part in slices(pa.array(sample["text"]), 1 << 17)]
    labels = sample["toxic"].to_numpy(np.float32)

    # a bucket starts with the log-odds of the label among texts that hold it
    totals = np.maximum(np.bincount(labels.astype(np.int64), minlength=2), 1)[:, None]
    seen = np.full((2, 2 * BUCKETS), 4.0) * totals / totals.sum()
    for part, ids, bounds in parts:
        text_of = np.repeat(np.arange(len(part)), np.diff(bounds))
        pairs = np.unique((text_of[:, None] * 2 * BUCKETS + ids).ravel())
        of = labels[part.first : part.last][pairs // (2 * BUCKETS)].astype(np.int64)
        np.add.at(seen, (of, pairs % (2 * BUCKETS)), 1)
    odds = np.log(seen / totals)
    embeddings = rng.normal(0, 0.05, (2 * BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = np.clip(odds[1] - odds[0], -4, 4) / 4

    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] += 0.5
    floors = [np.full(FILTERS, -0.3, np.float32) for _ in WIDTHS]
    out = np.full(len(WIDTHS) * FILTERS, 0.3, np.float32)
    model = ToxicityModel(embeddings, filters, floors, out, -2.0, _language_table(sample, parts), np.zeros(1))
    learned = parts[: max(1, len(parts) * 4 // 5)]
    for epoch in range(EPOCHS):
        for i in rng.permutation(len(learned)):
            part, ids, bounds = learned[i]
            _descend(model, ids, bounds, labels[part.first : part.last], 0.3 / (1 + epoch))
    _calibrate(model, parts, labels)
    return model


def _descend(model: ToxicityModel, ids: np.ndarray, bounds: np.ndarray, labels: np.ndarray, rate: float) -> None:
    """One step of gradient descent; only the positions that won the pooling learn."""
    words = model.embeddings[ids[:, 0]] + model.embeddings[ids[:, 1]]
    pooled, won = [], []
    for f, floor in zip(model.filters, model.floors, strict=True):
        parts = np.concatenate([words @ f[k] for k in range(len(f))], 1)
        best, at = _pool(_slide(parts, len(f)), bounds, len(f), where=True)
        pooled.append(np.maximum(best + floor, 0))
        won.append(at)
    hidden = np.concatenate(pooled, 1)
    error = 1 / (1 + np.exp(-np.clip(hidden @ model.out + model.bias, -30, 30))) - labels
    error = (error / len(labels)).astype(np.float32)
    back = np.outer(error, model.out) * (hidden > 0)
    model.out -= rate * hidden.T @ error
    model.bias -= rate * float(error.sum())
    for i, (f, at) in enumerate(zip(model.filters, won, strict=True)):
        pull = back[:, i * FILTERS : (i + 1) * FILTERS]
        model.floors[i] -= rate * pull.sum(0)
        text, column = np.nonzero(pull)
        for k in range(len(f)):
            under = at[text, column] + k
            strength = pull[text, column][:, None]
            change = strength * f[k][:, column].T
            np.add.at(f[k].T, column, -rate * strength * words[under])
            for side in (0, 1):
                np.add.at(model.embeddings, ids[under, side], -rate * change)


def _language_table(sample: pd.DataFrame, parts: list) -> np.ndarray:
    known = sorted(sample["lang"].dropna().unique()) or ["any"]
    of = np.searchsorted(known, sample["lang"].fillna(known[0]))
    counts = np.full((len(known), BUCKETS), 0.1)
    for part, ids, bounds in parts:
        np.add.at(counts, (np.repeat(of[part.first : part.last], np.diff(bounds)), ids[:, 0]), 1)
    return np.log(counts / counts.sum(1, keepdims=True)).T.astype(np.float32)


def _calibrate(model: ToxicityModel, parts: list, labels: np.ndarray) -> None:
    """For each guessed language, the threshold with the fewest errors, in the middle of its gap."""
    table = model.projected()
    raw = np.concatenate([model.raw_scores(ids, bounds, table) for _, ids, bounds in parts])
    language = np.concatenate([segment_sums(model.language_table[ids[:, 0]], bounds).argmax(1) for _, ids, bounds in parts])

    def threshold(score: np.ndarray, label: np.ndarray) -> float:
        order = np.argsort(score)
        wrong = np.concatenate([[0], np.cumsum(label[order])]) + np.concatenate([np.cumsum((1 - label[order])[::-1])[::-1], [0]])
        k = int(np.flatnonzero(wrong == wrong.min()).mean())
        edge = score[order]
        return float((edge[max(k - 1, 0)] + edge[min(k, len(edge) - 1)]) / 2)

    overall = threshold(raw, labels)
    model.thresholds = np.full(model.language_table.shape[1], overall)
    for i in range(len(model.thresholds)):
        own = language == i
        if min(labels[own].sum(), (1 - labels[own]).sum()) >= 20:
            model.thresholds[i] = threshold(raw[own], labels[own])


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> pd.DataFrame:
    """Texts of at most ``per_label`` documents of either label, in a repeatable order (see :func:`sampled_rows`)."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = None
    for value in (0, 1):
        ids = sampled_ids(known.where(F.col("toxic") == value), per_label).withColumn("toxic", F.lit(value))
        chosen = ids if chosen is None else chosen.unionByName(ids)
    return sampled_rows(documents, chosen).select("text", "toxic", "lang").toPandas().sort_values(["text", "toxic"], ignore_index=True)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, names: tuple[str, str] = ("score", "predicted")) -> DataFrame:
    """The rows of ``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    ``names`` gives these columns other names; columns that have them already are
    replaced, and all others are kept. A null or empty
    text scores as a text without any toxic word. Without a model (no labelled
    rows to learn from) every score is 0.
    """
    documents = documents.drop(*names)
    unscored = documents.withColumns({names[0]: F.lit(0.0), names[1]: F.lit(0)})
    if model is None:
        return unscored
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = unscored.schema
    for field in schema:
        field.nullable = True

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        table = fitted.projected()
        for batch in batches:
            parts = slices(batch.column("text"))
            score = np.concatenate([[], *(fitted.scores(*_word_ids(part), table) for part in parts)])
            columns = [*batch.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *names])

    return documents.mapInArrow(judge, schema)


def fitted_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model of the labelled documents; None if either label is absent."""
    sample = labelled_sample(documents, labels)
    return train(sample) if sample["toxic"].nunique() == 2 else None


def corpus_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five hash folds."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_back(5, 0))
    scored = score_toxicity(documents.select("doc_id", "text"), fitted_model(documents, labels))
    return scored.select("doc_id", held_back(5, 0).alias("held_out"), "score", "predicted")


def keep_civil(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that aren't judged toxic, with their columns as they came."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_toxicity(documents, fitted_model(documents, labels), ("__score", "__predicted"))
    return scored.where("__predicted = 0").select(documents.columns)
