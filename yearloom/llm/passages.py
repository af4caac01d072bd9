"""Removal of word passages that stand earlier in the corpus, found through difference-cover anchors.

A passage is a run of ``PASSAGE`` words. Hashing each one of a corpus and sending all
hashes around would take more room than the texts. Instead, runs of ``ANCHOR`` words are
hashed only where a word's position, modulo ``PERIOD``, is in ``COVER``. For any two
positions, one shift below ``PERIOD`` takes both into the cover, so equal passages always
share an anchor, wherever they begin. Only passages around an anchor that occurs twice are
then hashed at full length and compared.

Documents are dealt to shards of bounded size, and a shard sends each hash once, however
many of its documents hold it. So a passage that a third of all documents share costs one
entry for each shard, and no task sees all of its places. Answers come back to a shard as
one bit for each hash that it sent. Nothing is broadcast and nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.llm.textscan import TextSlice, mixed, span_hash, utf8_buffer

#: Words of a passage that may not start twice.
PASSAGE = 20
#: Any two residues of the period have a common shift into these (differences of them give all residues).
PERIOD = 13
COVER = np.isin(np.arange(PERIOD), [0, 1, 3, 9])
#: An anchor, shifted by up to ``PERIOD - 1`` words, still lies inside the passage.
ANCHOR = PASSAGE - PERIOD + 1

#: Bytes of text in a shard and in the texts whose hashes share a bucket, on average.
SHARD_BYTES = 2 << 20
BUCKET_BYTES = 32 << 20

_STEP = np.uint64(0xD6E8FEB86659FD93)
_REQUEST = "bucket long, shard long, hashes binary, ids binary"
_ANSWER = "shard long, kind string, bucket long, bits binary"


def _runs(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the ``length`` words from each of ``starts`` on."""
    out = words[starts]
    for k in range(1, length):
        out = out * _STEP + words[starts + k]
    return mixed(out)


@dataclass
class Shard:
    """The words of a shard's documents; document i has the words ``bounds[i]:bounds[i + 1]``."""

    part: TextSlice
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    document: np.ndarray

    @staticmethod
    def of(texts: pa.ChunkedArray) -> Shard:
        buf, offsets = utf8_buffer(texts)
        part = TextSlice(0, len(offsets) - 1, buf[offsets[0] : offsets[-1]], offsets - offsets[0])
        words = part.words()
        return Shard(part, words.starts, words.ends, words.bounds, span_hash(part.prefix_hash(), words.starts, words.ends), words.text_of())

    def whole(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Those of ``starts`` whose run of ``length`` words ends in the same document."""
        return starts[starts + length <= self.bounds[self.document[starts] + 1]]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of each anchor."""
        position = np.arange(len(self.hashes)) - self.bounds[self.document]
        at = self.whole(np.flatnonzero(COVER[position % PERIOD]), ANCHOR)
        return at, _runs(self.hashes, at, ANCHOR)

    def suspects(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of each passage that holds one of the anchors ``repeated``."""
        change = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(change, np.maximum(repeated - (PASSAGE - ANCHOR), self.bounds[self.document[repeated]]), 1)
        np.subtract.at(change, repeated + 1, 1)
        at = self.whole(np.flatnonzero(np.cumsum(change[:-1])), PASSAGE)
        return at, _runs(self.hashes, at, PASSAGE)


def _order(ids: pa.ChunkedArray) -> np.ndarray:
    """Document ids as numbers to compare; documents without one come last."""
    return ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()


def _cut_points(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's range begins and ends in sorted hashes."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def _requests(shard: int, hashes: np.ndarray, ids: np.ndarray | None, buckets: int) -> pa.Table:
    """Sorted distinct hashes, dealt to buckets by range; ``ids`` go with them."""
    cuts = _cut_points(hashes, buckets)
    filled = np.flatnonzero(np.diff(cuts))
    columns = [pa.array(filled), pa.array(np.full(len(filled), shard))]
    columns.append(pa.array([hashes[cuts[i] : cuts[i + 1]].tobytes() for i in filled], pa.binary()))
    columns.append(pa.array([b"" if ids is None else ids[cuts[i] : cuts[i + 1]].tobytes() for i in filled], pa.binary()))
    return pa.table(columns, ["bucket", "shard", "hashes", "ids"])


def _answers(bucket: int, table: pa.Table, kind: str, flags: np.ndarray, sizes: list[int]) -> pa.Table:
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    bits = [np.packbits(flags[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    n = table.num_rows
    return pa.table([table.column("shard"), pa.array([kind] * n), pa.array(np.full(n, bucket)), pa.array(bits, pa.binary())], ["shard", "kind", "bucket", "bits"])


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, list[int]]:
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return np.concatenate([np.zeros(0, kind), *parts]), [len(x) for x in parts]


def _repeated_anchors(key: tuple, table: pa.Table) -> pa.Table:
    """Answer which anchors of a bucket occur twice; a hash with ids (1: twice in its shard) says so itself."""
    hashes, sizes = _joined(table.column("hashes"), np.uint64)
    twice = _joined(table.column("ids"), np.bool_)[0].copy()
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return _answers(key[0].as_py(), table, "anchors", twice, sizes)


def _first_places(key: tuple, table: pa.Table) -> pa.Table:
    """Answer for which passages of a bucket a shard holds the smallest document id."""
    hashes, sizes = _joined(table.column("hashes"), np.uint64)
    ids, _ = _joined(table.column("ids"), np.int64)
    order = np.lexsort((ids, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    least = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else ids
    first = np.zeros(len(order), bool)
    first[order] = ids[order] == least
    return _answers(key[0].as_py(), table, "passages", first, sizes)


def _flags(answers: pa.Table, kind: str, hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The answered bits in the order in which the shard sent its hashes."""
    cuts, out = _cut_points(hashes, buckets), np.zeros(len(hashes), bool)
    for row in answers.to_pylist():
        if row["kind"] == kind:
            a, b = cuts[row["bucket"] : row["bucket"] + 2]
            out[a:b] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=b - a)
    return out


def _suspects(shard: Shard, answers: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    at, anchors = shard.anchors()
    distinct, back = np.unique(anchors, return_inverse=True)
    return shard.suspects(at[_flags(answers, "anchors", distinct, buckets)[back]])


def _least_ids(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, the least id of each, and where each hash went."""
    distinct, back = np.unique(hashes, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, back, ids)
    return distinct, least, back


def _starts_again(passages: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Passages that the same document holds further up."""
    order = np.lexsort((np.arange(len(passages)), document, passages))
    again = np.zeros(len(passages), bool)
    again[order[1:]] = (passages[order][1:] == passages[order][:-1]) & (document[order][1:] == document[order][:-1])
    return again


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove each word in a run of 20 words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` (a whole number), or further up in
    the same document. Words are runs of anything but ASCII white space. Passages are judged
    on the texts as they came. Returns ``doc_id, kept`` (the words that stay, with one space
    between them), ``n_words`` and ``n_removed``, one row for each input row.

    A null or empty text has no words. Documents without an id count as later than all others;
    documents with the same id, such as repeated rows, are not earlier than each other. A
    very long text is one shard's work, whole. Other columns are ignored. Passages are
    compared by 64-bit fingerprints.
    """
    size = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards, buckets = size // SHARD_BYTES + 1, size // BUCKET_BYTES + 1
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard")
    # all three steps read the same shuffled texts, so these are shuffled once
    texts = documents.select(shard, "doc_id", "text")

    def send_anchors(key: tuple, table: pa.Table) -> pa.Table:
        distinct, counts = np.unique(Shard.of(table.column("text")).anchors()[1], return_counts=True)
        return _requests(key[0].as_py(), distinct, counts > 1, buckets)

    def send_passages(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        own = Shard.of(table.column("text"))
        at, passages = _suspects(own, answers, buckets)
        distinct, least, _ = _least_ids(passages, _order(table.column("doc_id"))[own.document[at]])
        return _requests(key[0].as_py(), distinct, least, buckets)

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        own, ids = Shard.of(table.column("text")), _order(table.column("doc_id"))
        at, passages = _suspects(own, answers, buckets)
        distinct, least, back = _least_ids(passages, ids[own.document[at]])
        first = _flags(answers, "passages", distinct, buckets)[back] & (ids[own.document[at]] == least[back])
        gone = at[~first | _starts_again(passages, own.document[at])]
        change = np.zeros(len(own.hashes) + 1, np.int64)
        change[gone] += 1
        np.subtract.at(change, gone + PASSAGE, 1)
        removed = np.cumsum(change[:-1]) > 0
        total = np.concatenate([[0], np.cumsum(removed)])
        n_removed = total[own.bounds[1:]] - total[own.bounds[:-1]]
        columns = [table.column("doc_id"), _spaced(own, ~removed), pa.array(np.diff(own.bounds)), pa.array(n_removed)]
        return pa.table(columns, ["doc_id", "kept", "n_words", "n_removed"])

    by_shard = texts.groupBy("shard")
    anchors = by_shard.applyInArrow(send_anchors, _REQUEST).groupBy("bucket").applyInArrow(_repeated_anchors, _ANSWER)
    passages = by_shard.cogroup(anchors.groupBy("shard")).applyInArrow(send_passages, _REQUEST).groupBy("bucket").applyInArrow(_first_places, _ANSWER)
    kind = documents.schema["doc_id"].dataType.simpleString()
    answers = anchors.unionByName(passages).groupBy("shard")
    return by_shard.cogroup(answers).applyInArrow(cut, f"doc_id {kind}, kept string, n_words long, n_removed long")


def _spaced(shard: Shard, stays: np.ndarray) -> pa.Array:
    """Each document's words that stay, with one space between them."""
    sizes = (shard.ends - shard.starts + 1)[stays]
    begins = np.cumsum(sizes) - sizes
    source = np.arange(int(sizes.sum())) - np.repeat(begins - shard.starts[stays], sizes)
    out = np.append(shard.part.buf, np.uint8(32))[source]
    out[begins + sizes - 1] = 32
    words = np.concatenate([[0], np.cumsum(stays)])[shard.bounds]
    ends = np.append(begins, len(out))[words]
    # the space after a document's last word is left out
    filled = np.flatnonzero(np.diff(words))
    keep = np.ones(len(out), bool)
    keep[ends[1:][filled] - 1] = False
    offsets = np.concatenate([[0], np.cumsum(keep)])[ends]
    return pa.LargeStringArray.from_buffers(len(shard.part), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[keep].tobytes())).cast(pa.string())


def corpus_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words, removed words and the digest of what stays of every document."""
    found = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
