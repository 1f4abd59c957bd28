"""Merkle manifest of a dataset: one hash vouches for every row, and a short proof checks a single one.

Every row is a leaf.  The leaves of a source, in order, are hashed in runs of sixteen until one node is
left, and so are these nodes of all sources, up to the root.  The lower levels of a tree fall apart into
blocks of 4096 leaves.  Blocks are reduced alone, the few nodes above them by grouping; then every block
meets the nodes outside it that its proofs need, and one step reduces it, joins its proofs and folds them.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.numbering import numbered
from gridledger.llm.texts import settled

RUN = 16
LEVELS = 3  # within a block, which so has 4096 leaves


def leaf_hash(*columns: str | Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values: each its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [(F.col(column) if isinstance(column, str) else column).cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def layers(nodes: list[str], size: int, levels: int) -> list[list[str]]:
    """The nodes of a block, level by level, for a tree of ``size`` leaves; the last level has one node."""
    found = [nodes]
    while len(found) <= levels and size > 1:
        nodes = [digest("".join(nodes[k:k + RUN])) for k in range(0, len(nodes), RUN)]
        size = -(-size // RUN)
        found.append(nodes)
    return found


def siblings(nodes: list[str]) -> list[tuple[str, str]]:
    """For every node, the nodes of its run before it and after it."""
    found = []
    for start in range(0, len(nodes), RUN):
        run = "".join(nodes[start:start + RUN])
        found += [(run[:k], run[k + 64:]) for k in range(0, len(run), 64)]
    return found


def reduce_blocks(leaves: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The top node of every tree's part in a block."""
    tops = []
    for (tree, place), part in leaves.sort_values("rank").groupby(["tree", "place"]):
        size = part["size"].iloc[0]
        tops.append((tree, place, size, layers([leaf.hex() for leaf in part["leaf"]], size, levels)[-1][0]))
    return pd.DataFrame(tops, columns=["tree", "place", "size", "node"])


def finish_blocks(leaves: pd.DataFrame, outer: pd.DataFrame, root: str, levels: int) -> pd.DataFrame:
    """Reduce a block, join the proofs of its leaves with the nodes outside it, and fold each claimed leaf."""
    rows = leaves.sort_values("rank")
    above = {(row.tree, row.place): row for row in outer.itertuples()}
    found = []
    for where, part in rows.groupby(["tree", "place"]):
        beyond = above[where]
        before, after = list(beyond.before), list(beyond.after)
        nodes = [leaf.hex() for leaf in part["leaf"]]
        steps = [siblings(level) for level in layers(nodes, part["size"].iloc[0], levels)[:-1]]
        for k, (number, leaf, claimed) in enumerate(zip(part["doc_id"], nodes, part["claimed"])):
            path = [step[k // RUN ** level] for level, step in enumerate(steps)]
            left, right = [one for one, _ in path] + before, [other for _, other in path] + after
            node = leaf if claimed is None else claimed.hex()
            for one, other in zip(left, right):
                node = digest(one + node + other)
            found.append((number, leaf, beyond.subroot, root, left, right, node))
    return pd.DataFrame(found, columns=["doc_id", "leaf", "subroot", "root", "before", "after", "folded_root"])


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce trees (``tree, place, size, node``, ``size`` nodes each): the runs of every level, and the last nodes."""
    levels = []
    while (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "node"))), lambda member: member["node"])
        runs = settled(nodes.groupBy("tree", "size", F.floor(F.col("place") / RUN).alias("above")).agg(run.alias("run"))
                       .withColumnRenamed("above", "place"))
        levels.append(runs)
        node = F.when(F.col("size") > 1, F.sha2(F.array_join("run", ""), 256)).otherwise(F.get("run", F.lit(0)))
        nodes = runs.select("tree", "place", F.ceil(F.col("size") / RUN).alias("size"), node.alias("node"))
    return levels, nodes


def descend(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Carry paths (``tree, place, before, after`` and more) from the last nodes down to the nodes that ``climb`` began with."""
    for runs in reversed(levels):
        member, higher = F.col("member"), F.col("size") > 1
        step = {"before": F.slice("run", F.lit(1), member), "after": F.slice("run", member + 2, F.lit(RUN))}
        wider = paths.join(runs, ["tree", "place"]).select("*", F.posexplode("run").alias("member", "node"))
        paths = wider.select("tree", (F.col("place") * RUN + member).alias("place"), *[
            F.when(higher, F.concat(F.array(F.array_join(step[name], "")), F.col(name))).otherwise(F.col(name)).alias(name)
            if name in step else F.col(name) for name in paths.columns if name not in ("tree", "place")])
    return paths


def manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``source, doc_id, leaf, claimed`` (hashes in hex), with a proof for every row.

    Leaves go by source (null first, then by its bytes), doc_id (null first) and hash, so repeated rows
    and ids have their places too.  Returns ``doc_id, leaf``, the source's node ``subroot``, ``root``, and the
    proof: the siblings of each level, lowest first, joined in ``before`` and ``after`` the node itself.
    ``folded_root`` is what the proof makes of the ``claimed`` hash (null: the leaf); another value than
    ``root`` shows a changed row.  An empty table has no root and gives no rows.

    Only hashes are moved.  A source of any size is dealt into blocks of sixteen to the power of
    ``levels`` leaves, and small sources share one.
    """
    spark = leaves.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_type = leaves.schema["doc_id"].dataType
    size = RUN ** levels
    changed = F.when(F.col("claimed") != F.col("leaf"), F.unhex("claimed"))
    hashes = settled(leaves.select("source", "doc_id", F.unhex("leaf").alias("leaf"), changed.alias("claimed")))
    order = ["source", "doc_id", "leaf"]
    ranked = numbered(hashes.repartitionByRange(tasks, *order).sortWithinPartitions(*order), "rank")
    ranked = ranked.withColumn("chunk", F.floor(F.col("rank") / (RUN * size)))

    # Where each source begins and how long it is, told to every chunk of it, so that no join meets a whole source.
    chunks = ranked.groupBy("source", "chunk").agg(F.min("rank").alias("first"), F.count("*").alias("rows"))
    source = Window.partitionBy("source")
    places = chunks.select(F.col("source").alias("owner"), F.col("chunk").alias("part"),
                           F.min("first").over(source).alias("tree"), F.sum("rows").over(source).alias("size"))
    place = F.floor((F.col("rank") - F.col("tree")) / size)
    block = F.floor((F.col("tree") + F.col("place") * size) / size).alias("block")
    placed = ranked.join(places, (F.col("chunk") == F.col("part")) & F.col("source").eqNullSafe(F.col("owner"))).select(
        F.col("doc_id").cast("string").alias("doc_id"), "leaf", "claimed", "rank", "tree", "size", place.alias("place"))
    placed = settled(placed.select("*", block))

    tops = placed.select("block", "rank", "tree", "place", "size", "leaf").groupBy("block").applyInPandas(
        lambda rows: reduce_blocks(rows, levels), "tree long, place long, size long, node string")
    lower, subroots = climb(settled(tops.withColumn("size", F.ceil(F.col("size") / size))))
    subroots = numbered(subroots.select("tree", "node").repartitionByRange(tasks, "tree").sortWithinPartitions("tree"), "place")
    sources = subroots.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(subroots.count()).cast("long").alias("size"), "node")
    upper, last = climb(sources)
    root = last.select("node").first()
    none = F.array().cast("array<string>")
    paths = descend(upper, last.select("tree", "place", none.alias("before"), none.alias("after")))
    paths = paths.drop("tree").join(subroots, "place").select(
        "tree", F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "before", "after")
    outer = descend(lower, paths).select("*", block)

    root = root[0] if root else ""
    proven = placed.groupBy("block").cogroup(outer.groupBy("block")).applyInPandas(
        lambda rows, beyond: finish_blocks(rows, beyond, root, levels),
        "doc_id string, leaf string, subroot string, root string, before array<string>, after array<string>, folded_root string")
    return proven.withColumn("doc_id", F.col("doc_id").cast(key_type))
