"""The manifest against a tree that is built on one list."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gridledger.llm.manifest import leaf_hash, manifest

LAYOUT = "source string, doc_id long, text string"


def slow_hash(*values):
    text = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    return sha256(text.encode()).hexdigest()


def reduce_slowly(nodes):
    """The last node over (hash, leaves below it) pairs; fills in each leaf's siblings on the way."""
    while len(nodes) > 1:
        higher = []
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for k, (_, below) in enumerate(run):
                for proof in below:
                    proof.append(("".join(node for node, _ in run[:k]), "".join(node for node, _ in run[k + 1:])))
            higher.append((sha256("".join(node for node, _ in run).encode()).hexdigest(), [p for _, below in run for p in below]))
        nodes = higher
    return nodes[0]


def slow_manifest(rows):
    proofs, sources, subroots = [], {}, {}
    for source, number, text in rows:
        sources.setdefault(source, []).append((number, slow_hash(source, number, text)))
    tops = []
    for source in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        leaves = []
        for number, leaf in sorted(sources[source], key=lambda pair: (pair[0] is not None, pair[0] or 0, pair[1])):
            proof = []
            proofs.append((number, leaf, source, proof))
            leaves.append((leaf, [proof]))
        top = reduce_slowly(leaves)
        subroots[source] = top[0]
        tops.append(top)
    root = reduce_slowly(tops)[0]
    return sorted((str(number), leaf, subroots[source], root, proof) for number, leaf, source, proof in proofs)


def check(spark, rows, levels=3):
    table = spark.createDataFrame(rows, LAYOUT).withColumn("leaf", leaf_hash("source", "doc_id", "text"))
    claimed = F.when(F.col("doc_id") % 3 == 0, leaf_hash("source", "doc_id", F.concat("text", F.lit("!"))))
    found = manifest(table.withColumn("claimed", claimed), levels).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, list(zip(r.before, r.after))) for r in found) == slow_manifest(rows)
    changed = {number for _, number, text in rows if number is not None and number % 3 == 0 and text is not None}
    assert {r.doc_id for r in found if r.folded_root != r.root} == changed


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_trees_of_many_sizes(spark, levels):
    rng = random.Random(levels)
    sizes = {"hot": 5000, "Ünicode": 257, "z": 17, None: 16, "": 1, "b": 2} | {f"s{k}": 1 + k % 3 for k in range(40)}
    rows = [(source, rng.randint(0, 10**12), f"text {k}") for source, size in sizes.items() for k in range(size)]
    check(spark, rows, levels)


def test_odd_rows(spark):
    rows = [("a", 1, None), ("a", 1, "x"), ("a", 1, "x"), ("a", None, "x"), ("a", 2**60 + 1, "y"), ("b", 3, "")]
    check(spark, rows)
    check(spark, rows[:1])
    table = spark.createDataFrame([], "source string, doc_id long, leaf string, claimed string")
    assert manifest(table).collect() == []
