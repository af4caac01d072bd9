"""Removal of long byte strings that occur more than once, by sorting suffixes in blocks.

Sorting every suffix of a corpus would take many times its size. Here only the
suffixes at *cover positions* are sorted. Every string of ``LENGTH`` bytes contains
one, chosen by its content alone (the 32-byte gram with the smallest hash), so equal
strings have it at the same place. Two strings are equal if the text from the cover
position on and the text before it agree far enough, and the ranks of the sorted
covers say that for all strings at once, without comparing long ties again.

Cover positions whose gram occurs once are left out first. The rest are dealt to
blocks by their gram, and each block is sorted by itself, so memory is bounded by a
block and not by the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.llm.repeats import filter_bits, holds, seen_again_filter, text_bytes
from yearloom.llm.textscan import TextSlice, mixed, slices, span_hash

#: Bytes of a string that may not occur twice.
LENGTH = 200
GRAM = 32
#: Places for a gram inside a string of ``LENGTH`` bytes.
PLACES = LENGTH - GRAM + 1
#: Least number of blocks for each shuffle partition, and most bytes of text for each block.
BLOCKS_PER_PARTITION = 4
BYTES_PER_BLOCK = 1 << 24


def _covers(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cover positions: gram fingerprint, text, position, and the first and last string start that it covers."""
    n = len(part.buf)
    none = np.zeros(0, np.int64)
    if n < LENGTH:
        return none.astype(np.uint64), none, none, none, none
    starts = np.arange(n - GRAM + 1)
    grams = span_hash(part.prefix_hash(), starts, starts + GRAM)
    mask = np.uint64((1 << n.bit_length()) - 1)
    least = (grams & ~mask) | starts.astype(np.uint64)
    width = 1
    while 2 * width <= PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < PLACES:
        least = np.minimum(least[: len(least) - (PLACES - width)], least[PLACES - width :])
    counts = np.maximum(np.diff(part.offsets) - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(part)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + part.offsets[:-1][text]
    if not len(start):
        return none.astype(np.uint64), none, none, none, none
    at = (least[start] & mask).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(new[1:], len(start)) - 1
    return grams[at[new]], text[new], at[new], start[new], start[last]


def _cover_grams(part: TextSlice) -> np.ndarray:
    return _covers(part)[0]


def _repeated_strings(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the covers of one block; byte ranges of each text that lie in repeated strings."""
    table = pa.Table.from_batches(list(batches))
    names = ["text_digest", "begin", "end"]
    settled = table.filter(pa.compute.is_null(table.column("context"))).combine_chunks()
    if settled.num_rows:
        ends = pa.compute.add(settled.column("origin"), settled.column("size"))
        yield from pa.table([settled.column("text_digest"), settled.column("origin"), ends], names).to_batches()
    table = table.filter(pa.compute.is_valid(table.column("context")))
    if not table.num_rows:
        return
    context = [x.as_buffer() for x in table.column("context").combine_chunks()]
    size = np.array([x.size for x in context])
    pad = np.zeros(LENGTH, np.uint8)
    buf = np.concatenate([pad, *(np.frombuffer(x, np.uint8) for x in context), pad])
    before = table.column("before").to_numpy()
    cover = LENGTH + np.cumsum(size) - size + before
    right, right_shared = _ranked(np.lib.stride_tricks.sliding_window_view(buf, LENGTH)[cover])
    left, left_shared = _ranked(np.lib.stride_tricks.sliding_window_view(buf[::-1], PLACES - 1 + (-(PLACES - 1)) % 8)[len(buf) - cover])

    # a string that starts `back` bytes before its cover is known by the left text of that
    # length and the right text of the rest; starts run from the context's first byte on
    repeated = np.zeros((len(cover), PLACES + 1), bool)
    strings = size - LENGTH + 1
    for back in range(PLACES):
        own = np.flatnonzero((before >= back) & (before - back < strings))
        if len(own) < 2:
            continue
        a = np.cumsum(right_shared < LENGTH - back)[right[own]]
        b = np.cumsum(left_shared < back)[left[own]] if back else 0
        kind = a * (len(cover) + 1) + b
        order = np.argsort(kind)
        same = kind[order][1:] == kind[order][:-1]
        twice = np.zeros(len(own), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        repeated[own[twice], (before - back)[own[twice]]] = True
    edges = np.diff(repeated.astype(np.int8), axis=1, prepend=0)
    row, first = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    origin = table.column("origin").to_numpy()[row]
    texts = table.column("text_digest").combine_chunks().take(pa.array(row))
    yield pa.RecordBatch.from_arrays([texts, pa.array(origin + first), pa.array(origin + end - 1 + LENGTH)], names)


def _ranked(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each row in byte order, and how many bytes each ranked row shares with the one before."""
    rows = np.ascontiguousarray(rows)
    order = np.lexsort(rows.view(">u8").astype(np.uint64).T[::-1])
    rank = np.empty(len(rows), np.int64)
    rank[order] = np.arange(len(rows))
    ordered = rows[order]
    shared = np.zeros(len(rows), np.int64)
    for a in range(1, len(rows), 1 << 14):
        differ = ordered[a : a + (1 << 14)] != ordered[a - 1 : a - 1 + (1 << 14)][: len(ordered) - a]
        shared[a : a + (1 << 14)] = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    return rank, shared


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """Remove each byte that lies in a 200-byte string found anywhere else too.

    Texts are judged as they came, every occurrence goes, and strings never reach
    over two documents. Returns ``doc_id, kept`` (the bytes that stay), ``n_bytes,
    n_removed, n_spans`` (runs of removed bytes), one row for each input row. A null
    text is empty; repeated rows are copies of each other like any other.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("text_digest"))
    size = text_bytes(documents)
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")) * BLOCKS_PER_PARTITION, size // BYTES_PER_BLOCK)
    bits = spark.sparkContext.broadcast(seen_again_filter(texts.select("text"), _cover_grams, filter_bits(size)))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                grams, owner, *_ = _covers(part)
                seen = holds(bits.value, grams)
                # a gram counts once for each text, with the number of its places
                order = np.lexsort((grams[seen], owner[seen]))
                gram, owner = grams[seen][order], owner[seen][order]
                new = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])])[: len(gram)])
                places = np.diff(np.append(new, len(gram)))
                digests = batch.column("text_digest").take(pa.array(owner[new] + part.first))
                yield pa.RecordBatch.from_arrays([digests, pa.array(gram[new].view(np.int64)), pa.array(places)], ["text_digest", "gram", "places"])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams_of = batch.column("grams")
            for part in slices(batch.column("text")):
                grams, owner, at, first, last = _covers(part)
                wanted = grams_of.slice(part.first, len(part))
                keys = np.concatenate([np.zeros(0, np.int64), wanted.flatten().to_numpy()]).view(np.uint64)
                of = np.repeat(np.arange(len(part)), wanted.value_lengths().to_numpy())
                use = np.isin(mixed(grams ^ mixed(owner.astype(np.uint64))), mixed(keys ^ mixed(of.astype(np.uint64))))
                grams, owner, at, first, last = (x[use] for x in (grams, owner, at, first, last))
                # equal contexts in a slice are repeats as they stand; one of them is sent to be sorted with the rest
                known = span_hash(part.prefix_hash(), first, last + LENGTH) ^ mixed((at - first).astype(np.uint64))
                _, one, back, copies = np.unique(known, return_index=True, return_inverse=True, return_counts=True)
                again = np.flatnonzero(copies[back] > 1)
                row = np.concatenate([one, again])
                spread = np.concatenate([grams[one], mixed(first[again].astype(np.uint64))])
                columns = [
                    pa.array((spread % np.uint64(blocks)).astype(np.int64)),
                    batch.column("text_digest").take(pa.array(owner[row] + part.first)),
                    pa.array((first - part.offsets[owner])[row]),
                    pa.array((at - first)[row]),
                    pa.array((last + LENGTH - first)[row]),
                    pa.array([part.buf[first[i] : last[i] + LENGTH].tobytes() for i in one] + [None] * len(again), pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["block", "text_digest", "origin", "before", "size", "context"])

    found = texts.select("text", "text_digest").mapInArrow(suspects, "text_digest binary, gram long, places long")
    repeated = found.groupBy("gram").agg(F.sum("places").alias("all_places")).where("all_places > 1").select("gram")
    wanted = found.join(repeated, "gram").groupBy("text_digest").agg(F.collect_set("gram").alias("grams"))
    # one of each set of copies stands for them; copies as such are found by their digest
    sources = texts.select("text_digest", "text").join(wanted, "text_digest").dropDuplicates(["text_digest"])
    covers = sources.mapInArrow(contexts, "block long, text_digest binary, origin long, before long, size long, context binary")
    ranges = covers.groupBy("block").applyInArrow(_repeated_strings, "text_digest binary, begin long, end long")
    copies = texts.groupBy("text_digest").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).cast("long").alias("end"))
    copies = copies.where(f"n > 1 and end >= {LENGTH}").select("text_digest", F.lit(0).cast("long").alias("begin"), "end")
    removed = ranges.unionByName(copies).groupBy("text_digest").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                change = np.zeros(len(part.buf) + 1, np.int64)
                for name, step in (("begins", 1), ("ends", -1)):
                    places = batch.column(name).slice(part.first, len(part))
                    counts = np.nan_to_num(places.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                    np.add.at(change, places.flatten().to_numpy() + np.repeat(part.offsets[:-1], counts), step)
                gone = np.cumsum(change[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                heads = part.offsets[:-1][np.diff(part.offsets) > 0]
                begins[heads] = gone[heads]
                left = part.buf[~gone].tobytes()
                removed = part.per_text(gone)
                ends = np.cumsum(np.diff(part.offsets) - removed)
                kept = [left[b - s : b] for b, s in zip(ends, np.diff(part.offsets) - removed, strict=True)]
                columns = [batch.column("doc_id").slice(part.first, len(part)), pa.array(kept, pa.binary()), pa.array(np.diff(part.offsets))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(removed), pa.array(part.per_text(begins))], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    marked = texts.join(removed, "text_digest", "left").drop("text_digest")
    return marked.mapInArrow(cut, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def corpus_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size, removed bytes and digest of what stays of every document."""
    found = remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
