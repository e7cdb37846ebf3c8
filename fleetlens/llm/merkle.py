"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are leaves, ordered within each group; runs of nodes become the SHA-256 of
their digests until one is left, the group's subroot. Subroots form the tree of
the dataset in the same way. A parent keeps copies of its hash state from before
each child. To check a row against the root, the state of its slot is resumed
with the row's digest and the siblings to its right; those to the left are never
hashed again.

The tree is built block by block. A block spans up to twelve levels and 4096
nodes, so no task holds more than that, whatever the size of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.numbering import numbered
from fleetlens.llm.storage import written

FANOUT = 2
LEVELS = 12
NODES = "tree bigint, place bigint, digest string, size bigint"
STEPS = "steps array<struct<left: string, right: string>>"


class Parent(NamedTuple):
    """An inner node: its children's digests and the hash states from before each child."""

    children: list[str]
    states: list[Any]
    digest: str


def parent_of(children: list[str]) -> Parent:
    """Hash the children's digests in turn, keeping the state before each."""
    state, states = hashlib.sha256(), []
    for child in children:
        states.append(state.copy())
        state.update(child.encode())
    return Parent(children, states, state.hexdigest())


def height(nodes: int) -> int:
    """Levels above a row of nodes, up to the single node at the top."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def grow(digests: list[str], levels: int) -> list[list[Parent]]:
    """The parents of each level above the digests, lowest level first."""
    out = []
    for _ in range(levels):
        out.append([parent_of(digests[i:i + FANOUT]) for i in range(0, len(digests), FANOUT)])
        digests = [p.digest for p in out[-1]]
    return out


def siblings(parents: list[list[Parent]], place: int) -> Iterator[tuple[str, str]]:
    """Digests to the left and to the right of a node and of each of its ancestors."""
    for level in parents:
        place, slot = divmod(place, FANOUT)
        children = level[place].children
        yield "".join(children[:slot]), "".join(children[slot + 1:])


def fold(parents: list[list[Parent]], place: int, digest: str) -> str:
    """Digest at the top if the node at ``place`` had the given digest."""
    for level in parents:
        place, slot = divmod(place, FANOUT)
        state = level[place].states[slot].copy()
        state.update("".join([digest, *level[place].children[slot + 1:]]).encode())
        digest = state.hexdigest()
    return digest


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _in_order(block: pa.Table, levels: int) -> tuple[pa.Table, list[list[Parent]]]:
    """A block's nodes by place, and the levels that the block adds above them."""
    block = block.sort_by("place")
    size = block["size"][0].as_py()
    return block, grow(block["digest"].to_pylist(), min(levels, height(size)))


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** levels).cast("long"))


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top node of each block; these are the nodes of the next tier."""

    def top(block: pa.Table) -> pa.Table:
        block, parents = _in_order(block, levels)
        digest = parents[-1][0].digest if parents else block["digest"][0].as_py()
        return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "digest": [digest],
                         "size": pa.array([-(-block["size"][0].as_py() // FANOUT ** levels)], type=pa.int64())})

    return _blocks(nodes, levels).groupBy("tree", "block").applyInArrow(top, NODES)


def _tiers(nodes: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """Nodes of every tier from the lowest to the one where each tree has a single node."""
    out = [nodes]
    while largest > 1:
        out.append(written(_tops(out[-1].select("tree", "place", "digest", "size"), levels), "manifest-nodes"))
        largest = -(-largest // FANOUT ** levels)
    return out


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Siblings on the way from each node to the root, given those of the tier above."""

    def extend(block: pa.Table, top: pa.Table) -> pa.Table:
        block, parents = _in_order(block, levels)
        rest = top["steps"][0].as_py()
        steps = [[{"left": a, "right": b} for a, b in siblings(parents, i)] + rest for i in range(len(block))]
        return pa.table({"tree": block["tree"], "place": block["place"],
                         "steps": pa.array(steps, type=top.schema.field("steps").type)})

    return _blocks(nodes, levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(
        extend, f"tree bigint, place bigint, {STEPS}")


def manifest(leaves: DataFrame, key: str, group: str, levels: int = LEVELS) -> DataFrame:
    """Build the tree over ``leaves`` and check a digest of every row against its root.

    ``leaves`` has the columns ``key``, ``group``, ``leaf`` (the row's digest as
    recorded) and ``presented`` (its digest as found now; null if the row is as
    recorded). Leaves are ordered by key, then leaf; null keys and the null group
    come first. Returns key, leaf, ``subroot``, ``root``, ``proof`` (the siblings'
    digests from the leaf up to the root, left to right) and ``folded_root``, the
    root that the presented digest leads to. A repeated row is a leaf of its own;
    an empty table gives no rows. ``levels`` is the height of a block.
    """
    spark = leaves.sparkSession
    rows = leaves.select(F.col(key).alias("key"), F.col(group).alias("grouped"), F.unhex("leaf").alias("leaf"),
                         F.unhex("presented").alias("presented"))
    placed = numbered(rows, "grouped", ["key", "leaf"], "manifest-leaves").select(
        F.col("group_no").alias("tree"), "place", F.lower(F.hex("leaf")).alias("digest"), F.col("group_size").alias("size"),
        "key", F.lower(F.hex("presented")).alias("presented"))
    most, trees = placed.agg(F.max("size"), F.max("tree") + 1).first()
    if not most:
        text = [F.lit(None).cast("string").alias(c) for c in ("subroot", "root", "proof", "folded_root")]
        return leaves.select(key, "leaf", *text).limit(0)
    tiers = _tiers(placed, most, levels)
    subroots = tiers[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest",
                                F.lit(trees).cast("long").alias("size"))
    upper = _tiers(subroots, trees, levels)
    root = upper[-1].first()["digest"]
    paths = spark.createDataFrame([(0, 0, [])], f"tree bigint, place bigint, {STEPS}")
    for nodes in reversed(upper[:-1]):
        paths = _paths(nodes, paths, levels)
    # Each subroot is the top of its own tree.
    paths = paths.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "steps")
    for nodes in reversed(tiers[1:-1]):
        paths = _paths(nodes, paths, levels)
    key_type = rows.schema["key"].dataType.simpleString()

    def check(block: pa.Table, top: pa.Table) -> pa.Table:
        block, parents = _in_order(block, levels)
        above = [(hashlib.sha256(s["left"].encode()), s["right"]) for s in top["steps"][0].as_py()]
        rest = "".join(s["left"] + s["right"] for s in top["steps"][0].as_py())
        proofs, folded = [], []
        for i, (leaf, found) in enumerate(zip(block["digest"].to_pylist(), block["presented"].to_pylist(), strict=True)):
            proofs.append("".join(a + b for a, b in siblings(parents, i)) + rest)
            digest = fold(parents, i, found or leaf)
            for before, right in above:
                state = before.copy()
                state.update((digest + right).encode())
                digest = state.hexdigest()
            folded.append(digest)
        return pa.table({"tree": block["tree"], "key": block["key"], "leaf": block["digest"],
                         "proof": proofs, "folded_root": folded})

    checked = _blocks(placed, levels).groupBy("tree", "block").cogroup(paths.groupBy("tree", "place")).applyInArrow(
        check, f"tree bigint, key {key_type}, leaf string, proof string, folded_root string")
    of_tree = subroots.select(F.col("place").alias("tree"), F.col("digest").alias("subroot"))
    return checked.join(of_tree, "tree").select(
        F.col("key").alias(key), "leaf", "subroot", F.lit(root).alias("root"), "proof", "folded_root")
