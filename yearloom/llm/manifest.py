"""Merkle manifests of a corpus: one root for all documents, and a witness for each.

A document's leaf is the digest of its fields. The leaves of a source, in the order of
``doc_id``, make one tree and the roots of all sources another one above it. In each tree,
every ``width`` consecutive nodes become their parent until one is left. A witness holds the
siblings on the way from a leaf to the root, so that anyone who has the root can check a
document without the others.

Witnesses grow as in an append-only log: leaves are appended in order, each subtree that is
still open remembers which leaves lie in it, and when a run of siblings is complete, the
witnesses of all leaves below are extended at once. A source of any size is cut into aligned
blocks of ``width ** LEVELS`` leaves that are appended side by side; their roots are appended in turn as
the leaves of the next layer, and what they gain as witnesses is handed down to the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from yearloom.llm.staging import staged

#: Levels of a block.
LEVELS = 3

_SIBLINGS = "array<struct<before: binary, after: binary>>"


def field_digest(*columns: Column | str) -> Column:
    """Digest of some fields: each is ``-`` if null, else its size in bytes, a colon and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)).cast("binary"), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class OpenTree:
    """A tree that leaves are appended to, with the witness of each leaf so far."""

    def __init__(self, width: int) -> None:
        self.width = width
        #: for each level, the nodes that still wait for siblings: digest, first leaf and end of leaves
        self.open: list[list[tuple[str, int, int]]] = [[]]
        self.witnesses: list[list[tuple[bytes, bytes]]] = []

    def append(self, digest: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, (digest, at, at + 1))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == self.width:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Give the open nodes of a level their parent and extend all witnesses below them."""
        run, self.open[level] = self.open[level], []
        digests = [node[0] for node in run]
        for i, (_, first, end) in enumerate(run):
            siblings = (bytes.fromhex("".join(digests[:i])), bytes.fromhex("".join(digests[i + 1 :])))
            for witness in self.witnesses[first:end]:
                witness.append(siblings)
        self._add(level + 1, (_digest("".join(digests)), run[0][1], run[-1][2]))

    def close(self, levels: int | None = None) -> str:
        """The root: after so many levels if given, else as soon as one node is left."""
        level = 0
        while level < levels if levels is not None else len(self.open[level]) != 1 or len(self.open) > level + 1:
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def _appended(width: int, block: int, digests: list[str]) -> tuple[OpenTree, str]:
    """The tree of one block and its root; only a tree's first block can be the whole tree."""
    tree = OpenTree(width)
    for digest in digests:
        tree.append(digest)
    return tree, tree.close(None if block == 0 and len(digests) < width**LEVELS else LEVELS)


def _block(width: int) -> Column:
    return F.floor(F.col("rank") / width**LEVELS).alias("block")


def _layers(nodes: DataFrame, width: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of blocks of these, and so on up to one row for each tree."""

    def block_root(key: tuple, table: pa.Table) -> pa.Table:
        tree, block = (x.as_py() for x in key)
        _, root = _appended(width, block, table.sort_by("rank").column("digest").to_pylist())
        return pa.table({"tree": [tree], "rank": pa.array([block], pa.int64()), "digest": [root]})

    layers = [nodes]
    while True:
        blocks = layers[-1].select("tree", _block(width), "rank", "digest").groupBy("tree", "block")
        layers.append(staged(blocks.applyInArrow(block_root, "tree string, rank long, digest string"), "roots"))
        if not layers[-1].agg(F.max("rank")).first()[0]:
            return layers


def _handed_down(layers: list[DataFrame], above: DataFrame, width: int) -> DataFrame:
    """Witnesses of the lowest layer. ``above`` has ``tree, rank, witness, subroot, root`` of the highest."""
    for nodes in reversed(layers[:-1]):
        schema = StructType([*nodes.schema, *(field for field in above.schema if field.name in ("witness", "subroot", "root"))])

        def extend(key: tuple, own: pa.Table, parent: pa.Table) -> pa.Table:
            own = own.sort_by("rank").drop_columns(["block"])
            tree, _ = _appended(width, key[1].as_py(), own.column("digest").to_pylist())
            further = [(x["before"], x["after"]) for x in parent.column("witness")[0].as_py()]
            every = [siblings for witness in tree.witnesses for siblings in (*witness, *further)]
            sides = [pa.array([x[i] for x in every], pa.binary()) for i in (0, 1)]
            ends = np.cumsum([0, *(len(x) + len(further) for x in tree.witnesses)])
            witness = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["before", "after"]))
            roots = [pa.array([parent.column(name)[0].as_py()] * own.num_rows, pa.string()) for name in ("subroot", "root")]
            return pa.table([*own.columns, witness, *roots], [*own.column_names, "witness", "subroot", "root"])

        blocks = nodes.select("*", _block(width)).groupBy("tree", "block")
        parents = above.select("tree", F.col("rank").alias("block"), "witness", "subroot", "root").groupBy("tree", "block")
        above = blocks.cogroup(parents).applyInArrow(extend, schema)
    return above


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``rank``, each node's place in its ``tree`` from 0 on; no tree has to fit in one task.

    Nodes are sorted over all tasks, each task counts its own, and only what the tasks
    before it hold of its first tree is added.
    """
    names = nodes.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, run, size, last = TaskContext.get().partitionId(), -1, 0, None
        for batch in batches:
            trees = batch.column("tree")
            if not len(trees):
                continue
            new = np.ones(len(trees), bool)
            new[1:] = pa.compute.not_equal(trees[1:], trees[:-1]).to_numpy(zero_copy_only=False)
            new[0] = trees[0].as_py() != last
            runs = run + np.cumsum(new)
            starts = np.where(new, np.arange(len(trees)), -size)
            at = np.arange(len(trees)) - np.maximum.accumulate(starts)
            run, size, last = int(runs[-1]), int(at[-1]) + 1, trees[-1].as_py()
            columns = [*(batch.column(name) for name in names), pa.array(np.full(len(trees), part)), pa.array(runs), pa.array(at)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "part", "run", "rank"])

    schema = StructType(list(nodes.schema))
    for name in ("part", "run", "rank"):
        schema.add(name, LongType())
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    counted = staged(ordered.mapInArrow(count, schema), "ranks")
    place = F.struct("run", "rank")
    # one row for each task
    tasks = counted.groupBy("part").agg(F.min_by("tree", place).alias("first"), F.max_by("tree", place).alias("last"), F.max(place).alias("end")).orderBy("part").collect()
    before, held, tree = [], 0, None
    for task in tasks:
        carried = held if task.first == tree else 0
        before.append((task.part, 0, carried))
        held, tree = task.end.rank + 1 + (carried if task.end.run == 0 else 0), task.last
    before = nodes.sparkSession.createDataFrame(before, "part long, run long, before long")
    rank = F.col("rank") + F.coalesce("before", F.lit(0))
    return counted.join(F.broadcast(before), ["part", "run"], "left").select(*names, rank.alias("rank"))


def merkle_manifest(leaves: DataFrame, width: int = 16) -> DataFrame:
    """Roots and witness of each leaf in trees whose nodes have up to ``width`` children.

    ``leaves`` has ``doc_id``, ``source`` and ``leaf`` (see :func:`field_digest`), and may have
    ``claimed``; other columns are ignored. Returns these with ``subroot`` (of the source),
    ``root`` and ``witness``: for each level the digests of the siblings before and after it,
    as raw bytes. Within a source, leaves ascend by ``doc_id``, nulls first, then by digest, so
    repeated rows are leaves of their own. Sources ascend by their UTF-8 bytes, null first.
    """
    kept = [name for name in ("doc_id", "source", "leaf", "claimed") if name in leaves.columns]
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    nodes = leaves.select(tree.alias("tree"), *kept, F.col("leaf").alias("digest"))
    sources = _layers(_ranked(nodes, "doc_id", "digest"), width)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    whole = _layers(_ranked(subroots, "source_tree"), width)
    top = whole[-1].select("tree", "rank", F.array().cast(_SIBLINGS).alias("witness"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    above = _handed_down(whole, top, width).select(F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("rank"), "witness", F.col("digest").alias("subroot"), "root")
    return _handed_down(sources, above, width).select(*kept, "subroot", "root", "witness")


def checked(manifest: DataFrame, leaf: str = "leaf") -> DataFrame:
    """Fold the digest in column ``leaf`` with its witness.

    Adds ``folded_root``, which equals ``root`` if the document is unchanged, and
    ``proof_sha256``, a digest of the witness: its siblings from the leaf up. Takes the place of ``witness``.
    """
    names = [name for name in manifest.columns if name != "witness"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            witness = batch.column("witness")
            before, after = (x.to_pylist() for x in witness.flatten().flatten())
            proofs, roots, at = [], [], 0
            for digest, levels in zip(batch.column(leaf).cast(pa.binary()).to_pylist(), witness.value_lengths().to_pylist(), strict=True):
                proof = hashlib.sha256()
                for left, right in zip(before[at : at + levels], after[at : at + levels], strict=True):
                    left, right = left.hex().encode(), right.hex().encode()
                    proof.update(left + right)
                    digest = hashlib.sha256(left + digest + right).hexdigest().encode()
                proofs.append(proof.hexdigest())
                roots.append(digest)
                at += levels
            columns = [*(batch.column(name) for name in names), pa.array(proofs), pa.array(roots).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "proof_sha256", "folded_root"])

    schema = StructType([field for field in manifest.schema if field.name != "witness"]).add("proof_sha256", "string").add("folded_root", "string")
    return manifest.mapInArrow(fold, schema)
