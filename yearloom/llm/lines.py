"""Removal of lines that many documents share, with two Bloom filters.

One scan fills two filters for each task: lines seen once and lines seen again.
Merged over all tasks, the second holds every line that occurs in more than one
document, and a few others. Only lines found in it are suspects; only their
128-bit fingerprints are shuffled and counted exactly. The filters grow with the
corpus up to a fixed bound: with more lines than they have room for, more suspects
are shuffled, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.llm.repeats import filter_bits, holds, seen_again_filter, text_bytes
from yearloom.llm.textscan import FOLDED_CODES, SECOND_FOLDED_CODES, TextSlice, slices, span_hash

def _line_keys(part: TextSlice, second: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of the lines that hold a word (without outer white space, A-Z folded), which
    line each belongs to, the bounds of each text's lines, and second fingerprints if asked for."""
    starts, ends, bounds = part.lines()
    words = part.words()
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    spoken = np.flatnonzero(last > first)
    begin, end = words.starts[first[spoken]], words.ends[last[spoken] - 1]
    keys = span_hash(part.prefix_hash(FOLDED_CODES), begin, end)
    more = span_hash(part.prefix_hash(SECOND_FOLDED_CODES), begin, end) if second else keys
    return keys, spoken, bounds, more


def _distinct_by_text(keys: np.ndarray, line: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index of one line for each key of each text."""
    text = np.searchsorted(bounds, line, side="right")
    order = np.lexsort((keys, text))
    new = np.ones(len(order), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (text[order][1:] != text[order][:-1])
    return order[new]


def _keys_by_text(part: TextSlice) -> np.ndarray:
    """Every key of every text, once for each text."""
    keys, line, bounds, _ = _line_keys(part)
    return keys[_distinct_by_text(keys, line, bounds)]


def drop_common_lines(documents: DataFrame, min_documents: int, counts: tuple[str, str] = ("n_lines", "n_dropped")) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    A line's key is the line without white space at its ends, A-Z in lower case;
    empty keys stay. Returns the rows of ``documents`` with ``text`` cut down and
    ``n_lines`` (before) and ``n_dropped``; ``counts`` gives these columns other names, and
    columns that have them already are replaced.
    A null or empty text has one empty line and stays as it is; repeated rows count
    as documents of their own.
    """
    documents = documents.drop(*counts)
    every = documents.select("text")
    bits = documents.sparkSession.sparkContext.broadcast(seen_again_filter(every, _keys_by_text, filter_bits(text_bytes(every))))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                keys, line, bounds, more = _line_keys(part, second=True)
                one = _distinct_by_text(keys, line, bounds)
                one = one[holds(bits.value, keys[one])]
                text = np.searchsorted(bounds, line[one], side="right") - 1 + part.first
                columns = [batch.column("text_digest").take(pa.array(text)), pa.array(keys[one].view(np.int64)), pa.array(more[one].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["text_digest", "line", "line_check"])

    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    found = documents.select("text", digest.alias("text_digest")).mapInArrow(suspects, "text_digest binary, line long, line_check long")
    common = found.groupBy("line", "line_check").count().where(F.col("count") >= min_documents).drop("count")
    unwanted = found.join(common, ["line", "line_check"]).groupBy("text_digest").agg(F.collect_set("line").alias("__unwanted"))
    names = documents.columns
    schema = documents.withColumns({name: F.lit(0).cast("long") for name in counts}).schema
    for field in schema:
        field.nullable = True

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, n_dropped, texts = [], [], []
            for part in slices(batch.column("text")):
                unwanted = batch.column("__unwanted").slice(part.first, len(part))
                kept, before, dropped = _without(part, unwanted)
                texts += kept
                n_lines.append(before)
                n_dropped.append(dropped)
            changed = pa.array([x is not None for x in texts], pa.bool_())
            text = pa.compute.if_else(changed, pa.array(texts, pa.string()), batch.column("text").cast(pa.string()))
            columns = {name: batch.column(name) for name in names} | {"text": text}
            sizes = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (n_lines, n_dropped)]
            yield pa.RecordBatch.from_arrays([*columns.values(), *sizes], [*columns, *counts])

    marked = documents.withColumn("__digest", digest).join(unwanted.withColumnRenamed("text_digest", "__digest"), "__digest", "left")
    return marked.drop("__digest").mapInArrow(cut, schema)


def _without(part: TextSlice, unwanted: pa.Array) -> tuple[list[str | None], np.ndarray, np.ndarray]:
    """New text of each document (None: unchanged), its lines before, and how many went."""
    keys, line, bounds, _ = _line_keys(part)
    starts, ends, _ = part.lines()
    texts: list[str | None] = [None] * len(part)
    dropped = np.zeros(len(part), np.int64)
    for i in np.flatnonzero(unwanted.is_valid().to_numpy(zero_copy_only=False)):
        own = slice(*np.searchsorted(line, bounds[i : i + 2]))
        gone = line[own][np.isin(keys[own].view(np.int64), unwanted[i].values.to_numpy())]
        stay = np.ones(bounds[i + 1] - bounds[i], bool)
        stay[gone - bounds[i]] = False
        at = np.flatnonzero(stay) + bounds[i]
        texts[i] = b"\n".join(part.buf[a:b].tobytes() for a, b in zip(starts[at], ends[at], strict=True)).decode()
        dropped[i] = len(gone)
    return texts, np.diff(bounds), dropped


def corpus_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and the digest of what stays when lines of ten or more documents go."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    return drop_common_lines(documents, 10).select("doc_id", "n_lines", "n_dropped", kept)


def without_common_lines(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the lines that ten or more of them share."""
    return drop_common_lines(documents, 10, ("__lines", "__dropped")).select(documents.columns)
