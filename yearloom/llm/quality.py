"""Quality rules: repetition counts and a trusted-against-raw likelihood ratio.

Two multinomials over hashed byte n-grams are estimated: one from texts that
people marked as good, one from every document. A document's
mean log-likelihood ratio per n-gram says whether it reads more like the trusted
texts or more like the corpus at large; one fixed threshold decides for every
document. Plain repetition rules reject a document before the ratio is asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.llm.repeats import holds, member_filter
from yearloom.llm.textscan import TextSlice, segment_sums, slices, span_hash, windows

#: Hash buckets of the n-gram multinomials.
BUCKETS = 1 << 16
#: Buckets whose counts travel together.
SEGMENT = 1 << 12
#: Least mean log-likelihood ratio per n-gram of a kept document.
KEEP_FROM = -0.25

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _ngram_ids(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the four bytes at each position, and the bounds of each text's n-grams."""
    buf = part.buf.astype(np.uint32)
    n = max(len(buf) - 3, 0)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(part) + 1, np.int64)
    packed = buf[:n] | buf[1 : n + 1] << 8 | buf[2 : n + 2] << 16 | buf[3 : n + 3] << 24
    ids = (packed * np.uint32(2654435761)) >> np.uint32(16)
    lengths = np.diff(part.offsets)
    text_of = np.repeat(np.arange(len(part)), lengths)
    inside = text_of[:n] == text_of[3:]
    return ids[inside].astype(np.int64), np.concatenate([[0], np.cumsum(np.maximum(lengths - 3, 0))])


def _packed(segments: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(segments), pa.array([x.tobytes() for x in counts], pa.binary())], ["segment", "counts"])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each task and run of buckets: how many n-grams of its texts fall there."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in slices(batch.column("text")):
            total += np.bincount(_ngram_ids(part)[0], minlength=BUCKETS)
    rows = total.reshape(-1, SEGMENT)
    filled = np.flatnonzero(rows.any(1))
    yield _packed(filled, rows[filled])


def _sum_counts(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SEGMENT, np.int64)
    for batch in batches:
        for counts in batch.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.int64)
    yield _packed(np.array([key[0].as_py()]), total[None])


def _ngram_counts(documents: DataFrame) -> np.ndarray:
    schema = "segment long, counts binary"
    rows = documents.select("text").mapInArrow(_count_ngrams, schema).groupBy("segment").applyInArrow(_sum_counts, schema)
    counts = np.zeros((BUCKETS // SEGMENT, SEGMENT))
    for row in rows.collect():
        counts[row.segment] = np.frombuffer(row.counts, np.int64)
    return counts.ravel()


def _marked(documents: DataFrame, marked_good: DataFrame) -> DataFrame:
    """Documents whose id was marked; a filter of fixed size keeps most other texts out of the join."""
    key = F.xxhash64("doc_id").alias("key")
    bits = documents.sparkSession.sparkContext.broadcast(member_filter(marked_good.select(key)))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(holds(bits.value, batch.column("key").to_numpy().view(np.uint64)))).select(["doc_id", "text"])

    texts = documents.select("doc_id", "text")
    # marks grow with the corpus, so the join is planned for many of them at every size
    return texts.withColumn("key", key).mapInArrow(likely, texts.schema).join(marked_good.select("doc_id").hint("merge"), "doc_id", "left_semi")


def likelihood_ratios(documents: DataFrame, marked_good: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw probability for each bucket.

    ``marked_good`` holds ``doc_id`` of texts that people judged good, all of which
    count for the trusted side. All documents count for the raw side. Without any
    trusted text all ratios are 0.
    """
    trusted = _ngram_counts(_marked(documents, marked_good))
    if not trusted.any():
        return np.zeros(BUCKETS, np.float32)
    raw, good = _ngram_counts(documents) + 1, trusted + 1
    # the same prior on both sides, so that a bucket unseen among trusted texts is not a verdict by itself
    weight = good.sum() / raw.sum()
    return np.log((good + raw * weight * 0.1) / (good.sum() * 1.1) / (raw / raw.sum())).astype(np.float32)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur at least twice, and which of these aren't the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, again


def _rule_counts(part: TextSlice) -> dict[str, np.ndarray]:
    words = part.words()
    text_of = words.text_of()
    prefix = part.prefix_hash()
    salt = np.arange(1, len(part) + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    inside = np.zeros(len(part.buf) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    keys, first_word = windows(span_hash(prefix, words.starts, words.ends), text_of, 5)
    twice, _ = _repeats(keys ^ salt[text_of[first_word]])
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, first_word[twice], 1)
    np.subtract.at(cover, first_word[twice] + 5, 1)

    starts, ends, bounds = part.lines()
    line_text = np.repeat(np.arange(len(part)), np.diff(bounds))
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    spoken = np.flatnonzero(has_word)
    _, again = _repeats(span_hash(prefix, starts[spoken], ends[spoken]) ^ salt[line_text[spoken]])
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": part.per_text(in_word & ((part.buf & 0xC0) != 0x80)),
        "n_symbols": part.per_text(SYMBOLS[part.buf]),
        "n_dup_lines": np.bincount(line_text[spoken][again], minlength=len(part)),
        "n_repeat_words": segment_sums((np.cumsum(cover[:-1]) > 0).astype(np.int64), words.bounds),
    }


def quality_verdicts(documents: DataFrame, marked_good: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Rule counts, likelihood ratio and verdict of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, llr, base_failed, kept``, one row for each input row. A null
    or empty text has no words and fails the rules. A text shorter than one
    n-gram has the ratio 0. Other columns of ``documents`` are ignored.
    """
    spark = documents.sparkSession
    ratios = spark.sparkContext.broadcast(likelihood_ratios(documents, marked_good))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ratios.value
        for batch in batches:
            for part in slices(batch.column("text")):
                got = _rule_counts(part)
                ids, bounds = _ngram_ids(part)
                llr = segment_sums(table[ids].astype(np.float64), bounds) / np.maximum(np.diff(bounds), 1)
                failed = (got["n_words"] < 10) | (100 * got["n_repeat_words"] > 20 * got["n_words"])
                columns = [batch.column("doc_id").slice(part.first, len(part)), *map(pa.array, got.values())]
                columns += [pa.array(llr), pa.array(failed), pa.array(~failed & (llr >= keep_from))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *got, "llr", "base_failed", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, {counts}, llr double, base_failed boolean, kept boolean")


def corpus_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdict of every document, with trusted texts from the labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels.where("quality = 1"))
