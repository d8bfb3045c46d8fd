"""Merkle manifest of a document table: one root for all rows, and a proof for each.

Leaves are ordered by source and id. Every three neighbours become one node, up
to a subroot per source, and the subroots become the root in the same way. Leaves
are dealt to tasks in aligned blocks. As in an octopus multiproof, a block works
out which nodes outside it its proofs need, fetches each of them once, derives
the nodes inside it from its own leaves and expands every proof on the spot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from hashlib import sha256
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkscope.llm.streams import map_rows
from linkscope.llm.tables import stored

FAN = 3
#: Height of the blocks that leaves are dealt in: 2187 leaves each.
BLOCK_LEVELS = 7
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree above the sources' subroots; names of the sources' own trees are never empty.
TOP = ""
NODES = "tree string, width long, level int, at long, digest string, is_top boolean"
PROOFS = "doc_id long, leaf string, subroot string, root string, siblings array<string>, folded_root string"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each ``-`` if NULL, else its UTF-8 length, a colon and its value.

    ``changed`` gives other values for some fields.
    """
    texts = [changed.get(name, F.col(name)).cast("string") for name in LEAF_FIELDS]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def node_digest(children: Iterable[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def height(width: int) -> int:
    """Levels between ``width`` leaves and their root."""
    levels = 0
    while width > 1:
        width, levels = -(-width // FAN), levels + 1
    return levels


def climb(digests: list[str], levels: int) -> list[list[str]]:
    """The nodes over neighbouring ``digests``, level by level, from the digests themselves on."""
    rows = [digests]
    for _ in range(levels):
        below = rows[-1]
        rows.append([node_digest(below[i : i + FAN]) for i in range(0, len(below), FAN)])
    return rows


def missing_nodes(known: set[int], width: int) -> Iterator[tuple[int, int]]:
    """``(level, place)`` of the fewest nodes that prove all ``known`` ones, counted from their level."""
    for level in range(height(width)):
        runs = {at // FAN for at in known}
        yield from ((level, at) for run in runs for at in range(run * FAN, min((run + 1) * FAN, width)) if at not in known)
        known, width = runs, -(-width // FAN)


def placed(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with ``at``, the place in its ``tree`` by ``order``, and ``width``, the tree's number of leaves.

    Rows are sorted over many tasks, so no tree is ever held by one.
    """
    by_range = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(by_range.withColumn("row", F.monotonically_increasing_id()), "merkle-order")
    part = F.shiftright("row", 33).alias("part")
    runs = ordered.groupBy("tree", part).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("width"))
    joined = ordered.withColumn("part", part).join(starts, ["tree", "part"])
    return joined.select(*leaves.columns, (F.col("row") + F.col("shift")).alias("at"), "width")


def _in_blocks(nodes: DataFrame, size: int) -> DataFrame:
    """``nodes`` dealt by tree and block of ``size``, the rows of a block one after another."""
    block = F.floor(F.col("at") / size)
    return nodes.withColumn("block", block).repartition("tree", "block").sortWithinPartitions("tree", "block", "at")


def nodes_above(nodes: DataFrame, inner: bool, block_levels: int) -> DataFrame:
    """The nodes over leaves (``tree, width, at, digest``), up to every tree's root.

    Without ``inner``, nodes inside blocks of leaves are left out, as blocks
    derive them again; each block's own top is there.
    """
    widest = nodes.agg(F.max("width")).first()[0] or 0
    found, level = [], 0
    while not found or -(-widest // FAN**level) > 1:

        def grow(rows: Iterator[tuple], level: int = level, inner: bool = inner or level > 0) -> Iterator[tuple]:
            for (tree, width, block), members in groupby(rows, key=lambda r: (r[0], r[1], r[4])):
                top = height(width)
                levels = climb([m[3] for m in members], min(block_levels, top - level))
                for up, digests in enumerate(levels):
                    if up == len(levels) - 1 or up and inner:
                        for at, digest in enumerate(digests, block * FAN ** (block_levels - up)):
                            yield tree, width, level + up, at, digest, level + up == top

        below = nodes.select("tree", "width", "at", "digest")
        found.append(stored(map_rows(_in_blocks(below, FAN**block_levels), grow, NODES), "merkle-nodes"))
        level += block_levels
        nodes = found[-1].where((F.col("level") == level) & ~F.col("is_top"))
    return reduce(DataFrame.union, found)


def path(at: int, width: int, nodes: dict[tuple[int, int], str], level: int = 0) -> list[tuple[int, list[str]]]:
    """From a node up to its root: its place in each run, and the run's other nodes."""
    steps = []
    while width > 1:
        run = at // FAN * FAN
        steps.append((at - run, [nodes[level, i] for i in range(run, min(run + FAN, width)) if i != at]))
        at, width, level = at // FAN, -(-width // FAN), level + 1
    return steps


def fold(digest: str, steps: list[tuple[int, list[str]]]) -> str:
    """The root that a node's digest and its path lead to."""
    for place, others in steps:
        digest = node_digest([*others[:place], digest, *others[place:]])
    return digest


def _requests(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For each block, the nodes outside it that its proofs need."""
    for tree, block, width, level, top_at, top_width in rows:
        for up, at in missing_nodes({block}, -(-width // FAN**level)):
            yield tree, block, tree, level + up, at
        for up, at in missing_nodes({top_at}, top_width):
            yield tree, block, TOP, up, at


def _expand(rows: Iterator[tuple], block_levels: int) -> Iterator[tuple]:
    """The proofs of each block: its first row is the block's head, the others are its leaves."""
    for (tree, block), members in groupby(rows, key=lambda r: r[:2]):
        head = next(members)[-1]
        own = {(n["level"], n["at"]): n["digest"] for n in head["fetched"] if n["node_tree"] != TOP}
        top = {(n["level"], n["at"]): n["digest"] for n in head["fetched"] if n["node_tree"] == TOP}
        above, width, leaves = path(head["top_at"], head["top_width"], top), head["width"], list(members)
        for level, digests in enumerate(climb([m[4] for m in leaves], min(block_levels, height(width)))):
            first = block * FAN ** (block_levels - level)
            own.update(((level, at), digest) for at, digest in enumerate(digests, first))
        for _, _, at, doc_id, leaf, shown, _ in leaves:
            steps = path(at, width, own) + above
            yield doc_id, leaf, head["subroot"], head["root"], [x for _, others in steps for x in others], fold(shown, steps)


def prove(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Subroot, root, proof and folded root of every row of ``leaves`` (``doc_id, source, leaf, shown``).

    ``siblings`` are the other nodes of each run from the leaf to the root, left
    to right. ``folded_root`` follows from them and ``shown``, the leaf digest of
    the copy under test (NULL: the leaf itself), and equals ``root`` for an intact
    copy. A NULL source comes before all others and NULL ids come first; rows with
    one id are ordered by their leaf. An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("1"), "source"), F.lit("0")).alias("tree")
    shown = F.coalesce("shown", "leaf").alias("shown")
    ordered = stored(placed(leaves.select(tree, "doc_id", "leaf", shown), "doc_id", "leaf"), "merkle-leaves")
    nodes = nodes_above(ordered.withColumnRenamed("leaf", "digest"), inner=False, block_levels=block_levels)
    subroots = nodes.where("is_top").select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest")
    sources = stored(placed(subroots, "name"), "merkle-sources")
    lowest = sources.select("tree", "width", F.lit(0).alias("level"), "at", "digest", (F.col("width") == 1).alias("is_top"))
    top_nodes = stored(lowest.union(nodes_above(sources, inner=True, block_levels=block_levels).where("level > 0")), "merkle-nodes")
    root = top_nodes.where("is_top").select("tree", F.col("digest").alias("root"))
    trees = sources.join(root, "tree").select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root",
        F.col("at").alias("top_at"), F.col("width").alias("top_width"),
    )
    blocks = nodes.where(F.col("level") <= block_levels).withColumnRenamed("at", "block").join(trees, "tree")
    asked = map_rows(
        blocks.select("tree", "block", "width", "level", "top_at", "top_width"),
        _requests, "tree string, block long, node_tree string, level int, at long",
    )
    known = nodes.union(top_nodes).select(F.col("tree").alias("node_tree"), "level", "at", "digest")
    node = F.struct("node_tree", "level", "at", "digest")
    fetched = asked.join(known, ["node_tree", "level", "at"]).groupBy("tree", "block").agg(F.collect_list(node).alias("fetched"))
    heads = blocks.join(fetched, ["tree", "block"], "left").select(
        "tree", "block", F.struct("width", "subroot", "root", "top_at", "top_width", F.coalesce("fetched", F.array()).alias("fetched")).alias("head")
    )
    members = ordered.select("tree", F.floor(F.col("at") / FAN**block_levels).alias("block"), "at", "doc_id", "leaf", "shown")
    dealt = members.unionByName(heads, allowMissingColumns=True).repartition("tree", "block")
    return map_rows(dealt.sortWithinPartitions("tree", "block", "at"), partial(_expand, block_levels=block_levels), PROOFS)
