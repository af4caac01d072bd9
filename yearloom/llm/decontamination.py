"""Benchmark passages in a corpus, found in a latent space and confirmed word by word.

Documents are cut into overlapping passages. Words that the benchmark uses are
weighted by their rarity in the whole corpus, and a randomised singular value
decomposition of the passages' weighted counts gives a small latent space: a random
projection of all passages, carried back to the words, is summed over all tasks
and made orthogonal. Passages near a benchmark item there (by cosine) are
candidates, reworded ones included. A long item is looked up in pieces as long as a
passage, since no passage is near all of it. A candidate counts only if the longest
common subsequence of words covers most of the whole item, or a good part of it and of its
last sentence, where the answer stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.llm.textscan import FOLDED_CODES, TextSlice, Words, segment_sums, slices, span_hash

#: Words between the starts of two passages; a passage is twice as long.
STEP = 16
DIMENSIONS = 64
#: Share of all words from which on a word is too common to weigh anything.
COMMON = 1e-4
#: The rarest words of each piece of an item weigh something, however common they are.
RAREST = 8
#: Words from which on an item is looked up in pieces.
LONG = 4 * STEP
LEAST_COSINE = 0.5
#: Least part of a piece's latent weight that a candidate covers.
LEAST_COVERED = 0.15
#: Least part of an item that a text has in common with it if it counts as holding the item.
LEAST_COMMON = 0.65
#: Marks by which texts are compared before word order is; each word has one.
MARKS = 512
#: Benchmark items that one search handles.
ITEMS_AT_ONCE = 4096
#: Pieces that are compared with the passages in one go.
PIECES_AT_ONCE = 4096

#: Words here are runs of ASCII letters and digits and of everything outside ASCII.
GAP = np.ones(256, bool)
GAP[128:] = False
for _first, _last in ((48, 58), (65, 91), (97, 123)):
    GAP[_first:_last] = False


@dataclass
class Items:
    """Benchmark items as numbered words, and the number at which each one's last sentence begins."""

    ids: list
    vocabulary: np.ndarray
    words: list[np.ndarray]
    answers: list[int]

    def numbers(self, part: TextSlice) -> tuple[Words, np.ndarray]:
        """The words of a slice, and each one's number in the vocabulary (-1: not in it)."""
        words = part.words(GAP)
        hashes = span_hash(part.prefix_hash(FOLDED_CODES), words.starts, words.ends)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return words, np.where(self.vocabulary[at] == hashes, at, -1)


def _items(ids: list, texts: list[str]) -> Items:
    hashes, answers = [], []
    for text in texts:
        part = next(slices(pa.array([text]), 1 << 40))
        words = part.words(GAP)
        hashes.append(span_hash(part.prefix_hash(FOLDED_CODES), words.starts, words.ends))
        body = text.rstrip(" \t\r\n.?!")
        cut = max(body.rfind(mark) for mark in (". ", "? ", "! ", "\n")) + 1
        answers.append(int(np.searchsorted(words.starts, len(body[:cut].encode()))))
    vocabulary = np.unique(np.concatenate(hashes))
    return Items(ids, vocabulary, [np.searchsorted(vocabulary, h) for h in hashes], answers)


def pieces(item: np.ndarray) -> list[np.ndarray]:
    """A long item in pieces of a passage's length, the last of which may overlap the one before; others whole."""
    if len(item) <= LONG:
        return [item]
    return [item[min(i, len(item) - 2 * STEP) :][: 2 * STEP] for i in range(0, len(item), 2 * STEP)]


def _blocks(words: Words, numbers: np.ndarray, table: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sums of ``table`` over each block of ``STEP`` words, with the text and the first word of each block."""
    counts = -(-np.diff(words.bounds) // STEP)
    first = np.concatenate([[0], np.cumsum(counts)])
    text_of = words.text_of()
    block = first[text_of] + (np.arange(len(text_of)) - words.bounds[text_of]) // STEP
    used = np.flatnonzero((numbers >= 0) & (weights[numbers] > 0))
    text = np.repeat(np.arange(len(counts)), counts)
    start = words.bounds[text] + (np.arange(len(text)) - first[text]) * STEP
    sums = segment_sums(table[numbers[used]], np.searchsorted(block[used], np.arange(len(text) + 1)))
    return text, start, sums, numbers[used], block[used]


def _marks(numbers: np.ndarray, of: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` groups of words, the marks of its words as bits; words outside the vocabulary have none."""
    known = numbers >= 0
    flags = np.zeros((size, MARKS), bool)
    flags[of[known], numbers[known] % MARKS] = True
    return np.packbits(flags, axis=1).view(np.uint64)


def _may_hold(items: Items, item_marks: np.ndarray, words: Words, numbers: np.ndarray, text: np.ndarray, passage: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Whether the text around each passage has enough of the item's words, in any order.

    Each mark that the text lacks is at least one word of the item that it lacks, so no
    passage that could count is turned away. ``text`` is the text of each block of ``STEP`` words.
    """
    if not len(passage):
        return np.zeros(0, bool)
    text_of = words.text_of()
    first = np.searchsorted(text, np.arange(len(words.bounds)))
    block = first[text_of] + (np.arange(len(text_of)) - words.bounds[text_of]) // STEP
    # an empty block at the end, so that every range can end before another begins
    marks = np.append(_marks(numbers, block, len(text)), np.zeros((1, MARKS // 64), np.uint64), axis=0)
    size = np.array([len(x) for x in items.words])[item]
    around = -(-size // STEP)
    begin = np.maximum(passage - around, first[text[passage]])
    end = np.minimum(passage + 2 + around, first[text[passage] + 1])
    found = np.bitwise_or.reduceat(marks, np.stack([begin, end], axis=1).ravel(), axis=0)[::2]
    lacking = np.bitwise_count(item_marks[item] & ~found).sum(axis=1, dtype=np.int64)
    return lacking <= (1 - LEAST_COMMON) * size + 1e-9


def _word_counts(documents: DataFrame, items: Items) -> tuple[np.ndarray, int]:
    """How often the corpus has each word of the vocabulary, and how many words it has."""
    shared = documents.sparkSession.sparkContext.broadcast(items)
    size = len(items.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                total += np.bincount(shared.value.numbers(part)[1] + 1, minlength=size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(total)], ["word", "n"])

    rows = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size + 1, np.int64)
    counts[rows["word"]] = rows["n"]
    return counts[1:], int(counts.sum())


def _weights(items: Items, counts: np.ndarray, total: int) -> np.ndarray:
    rarity = np.log((total + 1) / (counts + 1.0)) + 0.1
    weighty = counts <= max(COMMON * total, 50)
    for piece in (piece for words in items.words for piece in pieces(words)):
        own = np.unique(piece)
        weighty[own[np.argsort(counts[own], kind="stable")[:RAREST]]] = True
    return np.where(weighty, rarity / rarity.max(), 0).astype(np.float32)


def _latent_words(documents: DataFrame, items: Items, weights: np.ndarray) -> np.ndarray:
    """For each word of the vocabulary, its weighted place in the latent space."""
    projection = np.random.default_rng(7).normal(size=(len(weights), DIMENSIONS)).astype(np.float32) * weights[:, None]
    shared = documents.sparkSession.sparkContext.broadcast((items, weights, projection))
    rows_at_once = 512

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, projection = shared.value
        total = np.zeros(projection.shape, np.float32)
        for batch in batches:
            for part in slices(batch.column("text")):
                _, _, sums, used, block = _blocks(*items.numbers(part), projection, weights)
                order = np.argsort(used, kind="stable")
                word, first = np.unique(used[order], return_index=True)
                if len(word):
                    total[word] += np.add.reduceat(sums[block[order]], first, axis=0) * weights[word][:, None]
        for i in range(0, len(total), rows_at_once):
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([total[i : i + rows_at_once].tobytes()], pa.binary())], ["first", "sums"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for x in batch.column("sums"):
                total = total + np.frombuffer(x.as_buffer(), np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()], pa.binary())], ["first", "sums"])

    sketched = documents.select("text").mapInArrow(sketch, "first long, sums binary").groupBy("first").applyInArrow(add, "first long, sums binary")
    carried = np.zeros((len(weights), DIMENSIONS))
    for row in sketched.collect():
        own = np.frombuffer(row["sums"]).reshape(-1, DIMENSIONS)
        carried[row["first"] : row["first"] + len(own)] = own
    basis, _ = np.linalg.qr(carried)
    return basis.astype(np.float32) * weights[:, None]


def word_places(item: np.ndarray) -> dict[int, int]:
    """For each word of an item, a number whose set bits are the word's places."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_words(places: dict[int, int], size: int, answer: int, text: list[int]) -> tuple[float, float]:
    """Share of an item, and of its last sentence, in the longest common subsequence with a text.

    Rows of the dynamic programme are bits of one integer, so each word of the
    text costs a few operations.
    """
    full = (1 << size) - 1
    row = full
    for word in text:
        if word in places:
            found = row & places[word]
            row = ((row + found) | (row - found)) & full
    gone = full & ~row
    last = max(size - answer, 1)
    return gone.bit_count() / max(size, 1), (gone >> answer).bit_count() / last


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, text_digest, item_id, common_share, answer_share``.

    One row for each document row and item found in it. Null or empty texts hold
    nothing; items that are null or have no word are never found. Case and
    punctuation don't count.
    """
    rows = benchmark.where("text is not null").select("item_id", "text").distinct().orderBy("item_id", "text").collect()
    rows = [row for row in rows if len(next(slices(pa.array([row.text]), 1 << 40)).words(GAP))]
    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    texts = documents.select("doc_id", "text", digest.alias("text_digest"))
    kind = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text_digest binary, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    schema = f"{kind}, common_share double, answer_share double"
    found = documents.sparkSession.createDataFrame([], schema)
    for i in range(0, len(rows), ITEMS_AT_ONCE):
        own = rows[i : i + ITEMS_AT_ONCE]
        found = found.unionByName(_search(texts, _items([row.item_id for row in own], [row.text for row in own]), schema))
    return found


def _search(texts: DataFrame, items: Items, schema: str) -> DataFrame:
    counts, total = _word_counts(texts, items)
    weights = _weights(items, counts, total)
    latent = _latent_words(texts, items, weights)
    cut = [pieces(words) for words in items.words]
    item_of = np.repeat(np.arange(len(cut)), [len(own) for own in cut])
    wanted = np.stack([latent[piece].sum(0) for own in cut for piece in own])
    size = np.maximum(np.linalg.norm(wanted, axis=1), 1e-9)
    shared = texts.sparkSession.sparkContext.broadcast((items, weights, latent, (wanted / size[:, None]).T.copy(), size, item_of))
    item_kind = pa.int64() if "item_id bigint" in schema or "item_id long" in schema else None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, latent, directions, size, item_of = shared.value
        places = [word_places(words) for words in items.words]
        item_marks = _marks(np.concatenate(items.words), np.repeat(np.arange(len(places)), [len(x) for x in items.words]), len(places))
        for batch in batches:
            rows, ids, common, answered = [], [], [], []
            for part in slices(batch.column("text")):
                words, numbers = items.numbers(part)
                text, start, sums, _, _ = _blocks(words, numbers, latent, weights)
                joined = np.flatnonzero(text[1:] == text[:-1])
                passages = sums.copy()
                passages[joined] += sums[joined + 1]
                length = np.linalg.norm(passages, axis=1)[:, None]
                near = []
                for i in range(0, len(size), PIECES_AT_ONCE):
                    along = passages @ directions[:, i : i + PIECES_AT_ONCE]
                    passage, piece = np.nonzero((along >= LEAST_COSINE * length) & (along >= LEAST_COVERED * size[i : i + PIECES_AT_ONCE]))
                    near.append(passage * len(places) + item_of[piece + i])
                passages_near, items_near = np.divmod(np.unique(np.concatenate(near)), len(places))
                likely = _may_hold(items, item_marks, words, numbers, text, passages_near, items_near)
                best: dict[tuple[int, int], tuple[float, float]] = {}
                for passage, item in zip(passages_near[likely], items_near[likely], strict=True):
                    pair, want = (int(text[passage]), int(item)), items.words[item]
                    if best.get(pair, (0, 0))[0] >= 0.95:
                        continue
                    a = max(start[passage] - len(want), words.bounds[pair[0]])
                    b = min(start[passage] + 2 * STEP + len(want), words.bounds[pair[0] + 1])
                    found = common_words(places[item], len(want), items.answers[item], numbers[a:b].tolist())
                    # one passage that counts as the item is enough, whatever the others share with it
                    best[pair] = max(best.get(pair, (0, 0)), found, key=lambda shares: (is_contaminated(*shares), shares))
                for (row, item), (share, answer) in best.items():
                    if is_contaminated(share, answer):
                        rows.append(part.first + row)
                        ids.append(items.ids[item])
                        common.append(share)
                        answered.append(answer)
            at = pa.array(rows, pa.int64())
            columns = [batch.column("doc_id").take(at), batch.column("text_digest").take(at), pa.array(ids, item_kind)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(common, pa.float64()), pa.array(answered, pa.float64())], ["doc_id", "text_digest", "item_id", "common_share", "answer_share"])

    return texts.mapInArrow(search, schema)


def is_contaminated(common_share: float, answer_share: float) -> bool:
    """Most of the item, or a good part of it together with its last sentence."""
    return common_share >= 0.8 or (common_share >= LEAST_COMMON and answer_share >= 0.75)


def corpus_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    found = find_benchmark_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.drop("text_digest")


def without_benchmark(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    held = find_benchmark_passages(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("text_digest").distinct()
    marked = documents.withColumn("__digest", F.unhex(F.md5(F.col("text").cast("binary"))))
    return marked.join(held.withColumnRenamed("text_digest", "__digest"), "__digest", "left_anti").select(documents.columns)
