"""Packing of tokenised documents into sequences of a fixed length.

All documents form one long stream of token ids, cut every ``length`` ids. Where a
document stands in the stream comes from two prefix sums: each task counts its own
ids while it tokenises, and the totals of the tasks, one row each, are summed.
No document moves for it. Every document's share of a sequence is one row, so a
sequence can be put together by ``sequence_id`` and ``offset``.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from yearloom.llm.staging import staged
from yearloom.llm.textscan import SPACE, TextSlice, slices, span_hash

#: The vocabulary's split pattern: contractions, then letters, digits or other characters
#: with at most one space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most distinct words whose ids a task remembers.
REMEMBERED_WORDS = 1_500_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordIds:
    """Token ids of documents, found word by word and remembered.

    A byte-level tokenizer never joins a word to the white space after it, so a
    text can be cut there and each distinct piece tokenised once. Texts with white
    space outside ASCII or with a special token's marker go to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.whole = Tokenizer.from_str(tokenizer_json)
        letters = _byte_letters()
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        special = {t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.pieces = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.forget()

    def forget(self) -> None:
        # the first entry is the id that ends a document
        self.keys = np.zeros(1, np.uint64)
        self.at = np.zeros(1, np.int64)
        self.sizes = np.ones(1, np.int64)
        self.ids = np.zeros(1, np.uint16)

    def learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        new = [self.pieces.encode_ordinary(piece.decode()) for piece in pieces]
        sizes = np.array([len(x) for x in new], np.int64)
        at = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in new for i in x), np.uint16, sizes.sum())])
        where = np.searchsorted(self.keys, keys)
        self.keys, self.at, self.sizes = (np.insert(a, where, b) for a, b in ((self.keys, keys), (self.at, at), (self.sizes, sizes)))

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, each text's last id being 0, and the bounds of each text's ids."""
        space = SPACE[part.buf]
        cut = np.zeros(len(part.buf), bool)
        cut[1:] = space[1:] & ~space[:-1]
        filled = part.offsets[1:] > part.offsets[:-1]
        cut[part.offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(part.buf))[: len(starts)]
        bounds = np.searchsorted(starts, part.offsets)
        keys = np.maximum(span_hash(part.prefix_hash(), starts, ends), np.uint64(1))
        found, first, back = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) + len(found) > REMEMBERED_WORDS:
            self.forget()
        where = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
        new = np.flatnonzero(self.keys[where] != found)
        if len(new):
            text = part.buf.tobytes()
            self.learn(found[new], [text[a:b] for a, b in zip(starts[first[new]], ends[first[new]], strict=True)])
            where = np.searchsorted(self.keys, found)
        entries = np.insert(where[back], bounds[1:], 0)
        sizes = self.sizes[entries]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.at[entries] - total[:-1], sizes)]
        return ids, total[bounds + np.arange(len(bounds))]

    def whole_texts(self, part: TextSlice) -> np.ndarray:
        """Which texts may not be cut: those with other white space or with ``<|``."""
        buf = np.append(part.buf, np.zeros(2, np.uint8))
        one, two, three = buf[:-2], buf[1:-1], buf[2:]
        odd = (one == 0x3C) & (two == 0x7C)
        odd |= (one == 0xC2) & ((two == 0x85) | (two == 0xA0))
        wide = one >= 0xE1
        if wide.any():
            odd |= (one == 0xE1) & (two == 0x9A) & (three == 0x80)
            odd |= (one == 0xE2) & (two == 0x80) & ((three <= 0x8A) | (three == 0xA8) | (three == 0xA9) | (three == 0xAF))
            odd |= (one == 0xE2) & (two == 0x81) & (three == 0x9F)
            odd |= (one == 0xE3) & (two == 0x80) & (three == 0x80)
        return np.flatnonzero(part.per_text(odd) > 0)


def token_stream(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Ids of every document and where they begin in their task's share of the stream.

    Returns ``doc_id, part, start_in_part, doc_tokens, ids`` (little-endian 16-bit
    numbers). A null text has the closing id alone.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, total, words = TaskContext.get().partitionId(), 0, WordIds(shared.value)
        for batch in batches:
            for part in slices(batch.column("text")):
                ids, bounds = words.encode(part)
                data = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                for i in words.whole_texts(part):
                    text = part.buf[part.offsets[i] : part.offsets[i + 1]].tobytes().decode()
                    data[i] = np.array([*words.whole.encode(text, add_special_tokens=False).ids, 0], np.uint16)
                sizes = np.array([len(x) for x in data], np.int64)
                starts = total + np.cumsum(sizes) - sizes
                total += int(sizes.sum())
                columns = [batch.column("doc_id").slice(part.first, len(part)), pa.array(np.full(len(part), task)), pa.array(starts), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([x.tobytes() for x in data], pa.binary())], ["doc_id", "part", "start_in_part", "doc_tokens", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, part long, start_in_part long, doc_tokens long, ids binary")


def pack(documents: DataFrame, tokenizer: str, length: int = 1024) -> DataFrame:
    """Cut the corpus into sequences of ``length`` ids; only the last one may be shorter.

    Returns one row for each piece of a document in a sequence: ``doc_id, start``
    (the document's ids before the piece), ``length, ids`` (little-endian 16-bit
    numbers), ``doc_tokens, sequence_id, offset`` (the ids before it in the
    sequence). A null or empty text is the closing id 0 alone; repeated rows are
    packed as often as they come; other columns are ignored.
    """
    stream = staged(token_stream(documents, tokenizer), "tokens")
    totals = stream.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = batch.column("start").to_numpy()
            size = batch.column("doc_tokens").to_numpy()
            first = start // length
            pieces = (start + size - 1) // length - first + 1
            row = np.repeat(np.arange(len(start)), pieces)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[row]
            begin = np.maximum(sequence * length, start[row])
            end = np.minimum((sequence + 1) * length, (start + size)[row])
            own = begin - start[row]
            data = batch.column("ids")
            views = [memoryview(data[int(i)].as_buffer()) for i in range(len(start))]
            ids = pa.array([bytes(views[r][2 * a : 2 * (a + n)]) for r, a, n in zip(row, own, end - begin, strict=True)], pa.binary())
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(own), pa.array(end - begin), ids]
            columns += [pa.array(size[row]), pa.array(sequence), pa.array(begin - sequence * length)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    # one row for each task that tokenised, so small enough to broadcast
    placed = stream.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("start_in_part")).alias("start"), "doc_tokens", "ids")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


@F.pandas_udf(LongType())
def wide_ids_crc32(ids):
    """CRC-32 of 16-bit ids written as little-endian 32-bit numbers."""
    return ids.map(lambda x: zlib.crc32(np.frombuffer(x, "<u2").astype("<u4")))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(documents: DataFrame) -> DataFrame:
    columns = ["doc_tokens", "sequence_id", "offset"]
    return pack(documents, default_tokenizer()).select("doc_id", "start", "length", wide_ids_crc32("ids").alias("ids_crc32"), *columns)


def corpus_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packed_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def packed_sequences(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The given documents as pieces of training sequences, with their ids."""
    return pack(documents, default_tokenizer())
