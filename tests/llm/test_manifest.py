"""Manifests against trees built in one go."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import SCHEMA, counted
from yearloom.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def built(nodes, width):
    """Root, and for each node the siblings of every level."""
    proofs, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + width, len(nodes))) for i in range(0, len(nodes), width)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf] += "".join(nodes[j] for j in run if j != i)
        nodes, under = [sha("".join(nodes[i] for i in run)) for run in runs], [[leaf for i in run for leaf in under[i]] for run in runs]
    return nodes[0], proofs


def expected(rows, width):
    sources = defaultdict(list)
    for doc_id, source, text in rows:
        parts = ["-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, text)]
        sources[source].append((doc_id is not None, doc_id or 0, sha("".join(parts)), doc_id))
    order = sorted(sources, key=lambda x: (x is not None, (x or "").encode()))
    trees = {source: built([x[2] for x in sorted(sources[source])], width) for source in order}
    root, above = built([trees[source][0] for source in order], width)
    return [
        (leaf[3], source, leaf[2], trees[source][0], root, sha(proof + up))
        for source, up in zip(order, above, strict=True)
        for leaf, proof in zip(sorted(sources[source]), trees[source][1], strict=True)
    ]


def table(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    return documents.withColumns({"leaf": manifest.field_digest("doc_id", "source", "text"), "root": F.lit("other"), "tree": F.lit(1)})


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 70, "é": 8, None: 3, "": 1, "b": 2, "c": 64, "d": 65}, {f"s{i}": 1 + i % 3 for i in range(70)}])
def test_witnesses_lead_to_the_root(spark, sizes):
    # a width of 2 gives blocks of 8 leaves, so that sources reach over several blocks and layers
    rows = [(i * 7 % 1000, source, f"text é {i}") for source, size in sizes.items() for i in range(size)]
    rows += [(None, "a", None), (None, "a", ""), rows[0]]
    found = manifest.checked(manifest.merkle_manifest(table(spark, rows), 2)).collect()
    assert counted((r.doc_id, r.source, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == counted(expected(rows, 2))
    assert all(r.folded_root == r.root for r in found)


def test_changed_documents_do_not_lead_there(spark):
    rows = [(i, "ab"[i % 2], f"Text {i}") for i in range(40)]
    leaves = table(spark, rows).withColumn("claimed", F.when(F.col("doc_id") == 7, F.sha2("text", 256)).otherwise(F.col("leaf")))
    found = manifest.checked(manifest.merkle_manifest(leaves), "claimed").collect()
    assert [r.doc_id for r in found if r.folded_root != r.root] == [7]
    assert counted((r.doc_id, r.source, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == counted(expected(rows, 16))


def test_no_documents(spark):
    leaves = spark.createDataFrame([], SCHEMA).select("doc_id", F.col("lang").alias("source"), F.lit("").alias("leaf"))
    assert manifest.checked(manifest.merkle_manifest(leaves)).count() == 0
