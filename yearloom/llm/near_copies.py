"""Near copies by the Jaccard similarity of word shingles, with a grouped prefix join.

Two texts can only be similar enough if they share some of their rarest shingles
(a prefix of each text's shingles, rarest first). The join follows from that:

1. Texts with the same shingles are one class, however many copies there are.
2. A class is dropped if it has so many shingles of its own that nothing can be
   similar to it. Most texts go here, after one count of half of all shingles.
3. The rest are ordered by exact frequency and cut to their prefix. Classes with the
   same prefix and size are one group, and groups that share a shingle of their
   prefixes are candidates.
4. Groups are expanded. Candidates that hang together are compared exactly, some
   hundred classes at a time, as products of 0-1 matrices.

Links are never listed: what comes out of step 4 is a tree for each set of linked
texts, and connected components of these trees are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from yearloom.llm.components import connected_components
from yearloom.llm.staging import staged
from yearloom.llm.textscan import FOLDED_CODES, TextSlice, mixed, slices, span_hash, windows

SHINGLE_WORDS = 5
#: Least similarity of linked texts, in hundredths.
SIMILAR = 75
#: Bytes of text whose shingles are sent in one go.
SENT_BYTES = 1 << 21
#: Most classes of one side of a comparison.
BLOCK = 256


def shingle_sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and the bounds of each text's shingles.

    A text with fewer words than a shingle has one: all its words in order.
    """
    words = part.words()
    text_of = words.text_of()
    hashes = span_hash(part.prefix_hash(FOLDED_CODES), words.starts, words.ends)
    keys, first = windows(hashes, text_of, SHINGLE_WORDS)
    owner = text_of[first]
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        has = counts[short] > k
        whole[has] = mixed(whole[has] * np.uint64(31) + hashes[words.bounds[:-1][short[has]] + k] + np.uint64(k + 1))
    keys, owner = np.concatenate([keys, whole]), np.concatenate([owner, short])
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner = keys[new], owner[new]
    return keys, np.searchsorted(owner, np.arange(len(part) + 1))


def _class_ids(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """16 bytes for each text that are equal if its shingles are."""
    out = np.zeros((len(bounds) - 1, 2), np.uint64)
    for i, key in enumerate((keys, mixed(keys + np.uint64(77)))):
        total = np.concatenate([[np.uint64(0)], np.cumsum(key, dtype=np.uint64)])
        out[:, i] = mixed(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
    return out


def _least_own(n: Column) -> Column:
    """Shingles of its own from which on a text of ``n`` shingles can't be similar to another."""
    return n - F.ceil(n * SIMILAR / 100) + 1


_TEXTS = "texts array<struct<doc_id: {kind}, text_digest: binary, n: long, class: binary>>"


def _scatter(documents: DataFrame, buckets: int) -> DataFrame:
    """Half of all shingles, dealt to buckets by hash, and a row that describes the texts they are from."""
    kind = documents.schema["doc_id"].dataType

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch.column("text"), SENT_BYTES):
                number += 1
                keys, bounds = shingle_sets(part)
                classes = _class_ids(keys, bounds)
                sizes = np.diff(bounds)
                _, first = np.unique(classes, axis=0, return_index=True)
                once = np.zeros(len(part), bool)
                once[first] = True
                owner = np.repeat(np.arange(len(part)), sizes)
                sent = once[owner] & (keys & np.uint64(1) == 0)
                key, owner = keys[sent], owner[sent].astype(np.uint32)
                bucket = (key >> np.uint64(33)) % np.uint64(buckets)
                order = np.argsort(bucket.astype(np.uint32), kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                key, owner = (key[order] >> np.uint64(1)).astype(np.uint32), owner[order]
                filled = np.flatnonzero(np.diff(cuts))
                texts = pa.StructArray.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, len(part)),
                        batch.column("text_digest").slice(part.first, len(part)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array([x.tobytes() for x in classes], pa.binary()),
                    ],
                    ["doc_id", "text_digest", "n", "class"],
                )
                described = pa.ListArray.from_arrays(pa.array([0] * (len(filled) + 1) + [len(part)], pa.int32()), texts)
                columns = [
                    pa.array(np.full(len(filled) + 1, number)),
                    pa.array([*filled, number % buckets], pa.int32()),
                    pa.array([*(key[cuts[i] : cuts[i + 1]].tobytes() for i in filled), b""], pa.binary()),
                    pa.array([*(owner[cuts[i] : cuts[i + 1]].tobytes() for i in filled), b""], pa.binary()),
                    described,
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "bucket", "keys", "owners", "texts"])

    return documents.mapInArrow(scatter, "part long, bucket int, keys binary, owners binary, " + _TEXTS.format(kind=kind.simpleString()))


def _own_shingles(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a bucket each text has to itself; descriptions pass through."""
    parts, keys, owners = [], [], []
    for batch in batches:
        described = pa.compute.greater(pa.compute.list_value_length(batch.column("texts")), 0)
        passed = batch.filter(described)
        if passed.num_rows:
            nothing = pa.array([b""] * passed.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([passed.column("part"), nothing, passed.column("texts")], ["part", "own", "texts"])
        counted = batch.filter(pa.compute.invert(described))
        kind = batch.schema.field("texts").type
        parts += counted.column("part").to_pylist()
        keys += [np.frombuffer(x.as_buffer(), np.uint32) for x in counted.column("keys")]
        owners += [np.frombuffer(x.as_buffer(), np.uint32) for x in counted.column("owners")]
    if not parts:
        return
    every = np.concatenate(keys)
    order = np.argsort(every)
    same = every[order][1:] == every[order][:-1]
    own = np.ones(len(every), bool)
    own[order[1:][same]] = False
    own[order[:-1][same]] = False
    cuts = np.concatenate([[0], np.cumsum([len(x) for x in keys])])
    counts = [np.bincount(owner[own[a:b]]).astype(np.uint32).tobytes() for owner, a, b in zip(owners, cuts[:-1], cuts[1:], strict=True)]
    yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(counts, pa.binary()), pa.array([[]] * len(parts), kind)], ["part", "own", "texts"])


def _sum_own(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of one slice, each with the shingles it has to itself over all buckets."""
    total, texts = np.zeros(0, np.int64), []
    for batch in batches:
        texts.append(batch.column("texts").flatten())
        for x in batch.column("own"):
            counts = np.frombuffer(x.as_buffer(), np.uint32)
            if len(counts) > len(total):
                total = np.concatenate([total, np.zeros(len(counts) - len(total), np.int64)])
            total[: len(counts)] += counts
    described = pa.concat_arrays(texts)
    total = np.concatenate([total, np.zeros(len(described) - len(total), np.int64)])
    yield pa.RecordBatch.from_arrays([*described.flatten(), pa.array(total)], ["doc_id", "text_digest", "n", "class", "own"])


def _class_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text"), SENT_BYTES):
            keys, bounds = shingle_sets(part)
            sets = pa.array([keys[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
            classes = pa.array([x.tobytes() for x in _class_ids(keys, bounds)], pa.binary())
            yield pa.RecordBatch.from_arrays([classes, pa.array(np.diff(bounds).astype(np.int64)), sets], ["class", "n", "shingles"])


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("shingles")]
        owner = pa.array(np.repeat(np.arange(len(sets)), [len(x) for x in sets]))
        every = np.concatenate([np.zeros(0, np.int64), *sets])
        for a in range(0, len(every), 1 << 16):
            row = owner.slice(a, 1 << 16)
            yield pa.RecordBatch.from_arrays([batch.column("class").take(row), batch.column("n").take(row), pa.array(every[a : a + (1 << 16)])], ["class", "n", "shingle"])


def _linked_trees(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all classes of a unit; for each linked class, one that it is linked with or through."""
    table = pa.Table.from_batches(list(batches))
    classes = table.column("class").combine_chunks()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles").combine_chunks()]
    n = np.array([len(x) for x in sets])
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), n)
    order = np.argsort(every)
    every, owner = every[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    sizes = np.diff(np.append(starts, len(every)))
    shared = np.repeat(sizes > 1, sizes)
    column = (np.cumsum(np.repeat(sizes > 1, np.maximum(sizes, 1)) & np.isin(np.arange(len(every)), starts)) - 1)[shared]
    owner = owner[shared]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        grid = np.zeros((len(sets), width), np.float32)
        grid[owner[a:b], column[a:b] - first] = 1
        both += grid @ grid.T
    linked = 100 * both >= SIMILAR * (n[:, None] + n[None, :] - both)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label[None, :], len(sets)).min(1)
        least = np.minimum(least, label)
        if (least == label).all():
            break
        label = least
    at = np.flatnonzero(label != np.arange(len(sets)))
    yield pa.RecordBatch.from_arrays([classes.take(pa.array(at)), classes.take(pa.array(label[at]))], ["a", "b"])


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """Classes with ``candidates``, the same for all that may be similar, and nothing of classes that can't be."""
    shingles = sets.mapInArrow(_exploded, "class binary, n long, shingle long")
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    ordered = shingles.join(shared, "shingle").groupBy("class", "n").agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("shared"))
    take = _least_own(F.col("n")) - (F.col("n") - F.size("shared"))
    prefixes = ordered.withColumn("take", take.cast("int")).where("take > 0")
    prefixes = prefixes.select("class", "n", F.expr("transform(slice(shared, 1, take), x -> x.shingle)").alias("prefix"))
    prefixes = prefixes.withColumn("group", F.unhex(F.md5(F.concat_ws(",", F.col("n").cast("string"), F.col("prefix").cast("array<string>")).cast("binary"))))
    prefixes = staged(prefixes, "prefixes")
    postings = prefixes.groupBy("group").agg(F.first("prefix").alias("prefix")).select("group", F.explode("prefix").alias("shingle"))
    least = postings.groupBy("shingle").agg(F.min("group").alias("least"), F.count("*").alias("groups")).where("groups > 1")
    edges = postings.join(least, "shingle").select(F.col("group").alias("a"), F.col("least").alias("b"))
    found = connected_components(edges)
    members = prefixes.select("class", "n", "group").join(found.withColumnRenamed("node", "group"), "group", "left")
    return members.select("class", "n", F.coalesce("component", "group").alias("candidates"))


def _comparisons(members: DataFrame) -> DataFrame:
    """Units of classes to compare with each other, as ``class, unit``; every candidate pair meets in one.

    Small sets of candidates share a unit. Large ones are cut into blocks by size,
    and every two blocks whose sizes allow a link are a unit.
    """
    counts = members.groupBy("candidates").agg(F.count("*").alias("classes")).where("classes > 1")
    members = members.join(counts, "candidates")
    small = members.where(F.col("classes") <= BLOCK // 4)
    units = small.count() // BLOCK + 1
    packed = small.select("class", F.concat(F.lit("packed "), F.pmod(F.xxhash64("candidates"), F.lit(units)).cast("string")).alias("unit"))
    rank = F.row_number().over(Window.partitionBy("candidates").orderBy("n", "class"))
    blocks = members.where(F.col("classes") > BLOCK // 4).withColumn("block", F.floor((rank - 1) / BLOCK))
    extent = blocks.groupBy("candidates", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    other = extent.select("candidates", F.col("block").alias("other"), F.col("least").alias("other_least"))
    # the number of blocks, not of texts, is what is paired here
    pairs = extent.join(other, "candidates").where(f"other >= block and 100 * most >= {SIMILAR} * other_least")
    unit = F.concat_ws(" ", F.hex("candidates"), "block", "other")
    sides = pairs.select("candidates", unit.alias("unit"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return packed.unionByName(blocks.join(sides, ["candidates", "block"]).select("class", "unit"))


def _placed(documents: DataFrame) -> DataFrame:
    """``doc_id, text_digest, n, component`` of every document; ``component`` is the same for all linked texts, whatever their ids."""
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select("doc_id", "text", F.unhex(F.md5(F.col("text").cast("binary"))).alias("text_digest"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    own = _scatter(texts, buckets).groupBy("bucket").applyInArrow(_own_shingles, "part long, own binary, " + _TEXTS.format(kind=kind))
    described = staged(own.groupBy("part").applyInArrow(_sum_own, f"doc_id {kind}, text_digest binary, n long, class binary, own long"), "texts")
    shared = described.where((F.col("n") > 0) & (F.col("own") < _least_own(F.col("n"))))
    crowded = shared.select("text_digest").distinct()
    sets = texts.join(crowded, "text_digest", "left_semi").select("text").mapInArrow(_class_sets, "class binary, n long, shingles binary")
    sets = staged(sets.dropDuplicates(["class"]), "classes")
    compared = _comparisons(staged(_candidate_groups(sets), "candidates"))
    trees = compared.join(sets.select("class", "shingles"), "class").groupBy("unit").applyInArrow(_linked_trees, "a binary, b binary")
    linked = connected_components(trees).select(F.col("node").alias("class"), "component")

    return described.join(linked, "class", "left").select("doc_id", "text_digest", "n", F.coalesce("component", "class").alias("component"))


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """The group of linked texts that each document belongs to.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a
    text's set is its distinct runs of five words, or all its words if they are
    fewer. Texts are linked from a Jaccard similarity of 0.75 on. Returns
    ``doc_id, text_digest, n_shingles, component_id`` (the smallest ``doc_id``
    reachable over links), one row for each input row. A null or empty text has no
    shingles and is linked with nothing; nulls are no smallest id.
    """
    placed = _placed(documents)
    least = placed.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("least_id"))
    placed = placed.join(least, "component", "left")
    return placed.select("doc_id", "text_digest", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least_id")).otherwise(F.col("doc_id")).alias("component_id"))


def corpus_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy group of every document."""
    return near_copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; texts without words all stay.

    Groups are told apart by their texts, so ids may be missing or repeated; a
    document without an id stays only if no other of its group has one.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_digest")).alias("first")
    stays = _placed(documents).where("n > 0").groupBy("component").agg(first)
    stays = stays.select(F.col("first.doc_id").alias("stays_id"), F.col("first.text_digest").alias("stays_digest"))
    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    spoken = documents.where(~wordless).withColumn("__digest", digest)
    found = spoken.join(stays, F.col("doc_id").eqNullSafe(F.col("stays_id")) & (F.col("__digest") == F.col("stays_digest")), "left_semi")
    return found.dropDuplicates(["doc_id", "__digest"]).select(documents.columns).unionByName(documents.where(wordless))
