"""Merkle trees over the rows of a dataset, with an inclusion proof for every row.

Each source has a tree over its rows, and one more tree joins the sources. Sixteen neighbours
make a run, whose joined digests are hashed into their parent.

The trees are built by time-forward processing. Nodes are labelled from the leaves up, and a
priority queue ordered by label hands every node the digests of its children. The queue lies
outside memory: a task works through a block of 4,096 neighbouring nodes with a small queue of
its own, and the digest that leaves the block is written to a table, from which the next sweep
reads it in label order. A reversed sweep then hands the siblings on the way to the root down to
the leaves, so no task ever holds more than one block and one path.
"""

from __future__ import annotations

import hashlib
import heapq
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.staging import staged

FANOUT = 16
LEVELS_A_BLOCK = 3
BLOCK = FANOUT ** LEVELS_A_BLOCK
ROWS_A_PART = 100_000

_PATH = "path array<struct<left: string, right: string>>"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in these


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, ``:`` and text, or ``-`` if null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _height(nodes: int) -> int:
    """Levels above ``nodes`` neighbours until one is left."""
    height = 0
    while nodes > 1:
        nodes, height = math.ceil(nodes / FANOUT), height + 1
    return height


def build(digests: list[str], height: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """Top digest of neighbouring nodes after ``height`` levels, and the run below each inner node."""
    queue = [(1, i // FANOUT, i, digest) for i, digest in enumerate(digests)]
    runs: dict[tuple[int, int], list[str]] = {}
    while queue[0][0] <= height:
        level, node = queue[0][:2]
        run = []
        while queue and queue[0][:2] == (level, node):
            run.append(heapq.heappop(queue)[3])
        runs[level, node] = run
        heapq.heappush(queue, (level + 1, node // FANOUT, node, _hash("".join(run))))
    return queue[0][3], runs


def paths(count: int, height: int, runs: dict[tuple[int, int], list[str]],
          above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """For each of ``count`` nodes its siblings to the left and right on every level up to the root."""
    suffixes = {(height, 0): above}
    for level, node in reversed(runs):
        run, suffix = runs[level, node], suffixes.pop((level, node))
        for i in range(len(run)):
            siblings = ("".join(run[:i]), "".join(run[i + 1:]))
            suffixes[level - 1, node * FANOUT + i] = [siblings, *suffix]
    return [suffixes[0, i] for i in range(count)]


def _block_height(total: int) -> int:
    return min(LEVELS_A_BLOCK, _height(total))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with each row's position in its tree and the tree's size; no tree passes through one task."""
    parts = max(1, math.ceil(rows.count() / ROWS_A_PART))
    dealt = rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    place = F.col("place")
    dealt = staged(dealt.withColumn("place", F.monotonically_increasing_id()), "merkle-order")
    dealt = dealt.withColumn("part", F.shiftright(place, _LOCAL_BITS))
    sizes = dealt.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("tree", "part", "first", F.sum("size").over(tree).alias("total"),
                         F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return (dealt.join(sizes, ["tree", "part"])
            .withColumn("position", F.col("before") + place - F.col("first")).drop("place", "part", "first", "before"))


def _sweep_up(nodes: DataFrame) -> list[DataFrame]:
    """Tables of nodes (tree, position, total, digest), each made of the blocks of the one before."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        first = block.iloc[0]
        digest, _ = build(block["digest"].tolist(), _block_height(first["total"]))
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] // BLOCK],
                             "total": [math.ceil(first["total"] / BLOCK)], "digest": [digest]})

    rounds = [nodes]
    largest = nodes.agg(F.max("total")).first()[0] or 0
    while largest > 1:
        tops = rounds[-1].select("tree", "position", "total", "digest").groupBy("tree", F.expr(f"position div {BLOCK}"))
        rounds.append(staged(tops.applyInPandas(top, "tree string, position long, total long, digest string"), "merkle-nodes"))
        largest = math.ceil(largest / BLOCK)
    return rounds


def _sweep_down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The path of every node, from those of the blocks' tops: tree, position, subroot and path."""

    def hand_down(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("position"), top.iloc[0]
        height = _block_height(block["total"].iloc[0])
        _, runs = build(block["digest"].tolist(), height)
        found = paths(len(block), height, runs, [(s["left"], s["right"]) for s in top["path"]])
        named = [[{"left": left, "right": right} for left, right in path] for path in found]
        return pd.DataFrame({"tree": block["tree"], "position": block["position"], "subroot": top["subroot"], "path": named})

    return _with_tops(nodes.select("tree", "position", "total", "digest"), above).applyInPandas(
        hand_down, f"tree string, position long, subroot string, {_PATH}")


def _with_tops(nodes: DataFrame, above: DataFrame):
    return nodes.groupBy("tree", F.expr(f"position div {BLOCK}").alias("block")).cogroup(above.groupBy("tree", "position"))


def manifest(rows: DataFrame, source: Column, row_id: Column, leaf: Column, received: Column) -> DataFrame:
    """One row per row: id, leaf, subroot, root, proof_sha256, path_length and folded_root.

    ``leaf`` is the row's digest and ``received`` that of the copy to verify: ``folded_root`` is
    the root that follows from it and the row's proof, so the copy is intact if that equals
    ``root``. ``proof_sha256`` is the digest of all siblings on the way to the root.

    Within a source rows ascend by id (null first, ties by digest), and sources ascend by their
    UTF-8 bytes, null first. Repeated rows are leaves of their own. A null ``received`` stands for
    an unchanged copy. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))  # null first, never null itself
    digests = rows.select(tree.alias("tree"), row_id.alias("id"), leaf.alias("digest"),
                          F.nullif(received, leaf).alias("received"))
    leaves = _numbered(staged(digests, "merkle-leaves"), ["id", "digest"])
    rounds = _sweep_up(leaves)
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    subroots = staged(_numbered(subroots, ["source"]), "merkle-subroots")
    joined = _sweep_up(subroots)
    root = joined[-1].first()
    spark = rows.sparkSession
    above = spark.createDataFrame([("", 0, "", [])], f"tree string, position long, subroot string, {_PATH}")
    for nodes in reversed(joined[:-1]):
        above = _sweep_down(nodes, above)
    above = subroots.join(above.drop("tree", "subroot"), "position").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "path")
    for nodes in reversed(rounds[1:-1]):
        above = _sweep_down(nodes, above)
    kind = digests.schema["id"].dataType

    def prove(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("position"), top.iloc[0]
        height = _block_height(block["total"].iloc[0])
        _, runs = build(block["digest"].tolist(), height)
        found = paths(len(block), height, runs, [(s["left"], s["right"]) for s in top["path"]])
        proofs, folded = [], []
        for path, digest, received in zip(found, block["digest"], block["received"]):
            proofs.append(_hash("".join(left + right for left, right in path)))
            digest = received or digest
            for left, right in path:
                digest = _hash(left + digest + right)
            folded.append(digest)
        return pd.DataFrame({"id": block["id"], "leaf": block["digest"], "subroot": top["subroot"],
                             "proof_sha256": proofs, "path_length": [len(p) for p in found], "folded_root": folded})

    # Ids travel as text: pandas would turn whole numbers next to a null into fractions.
    proved = _with_tops(leaves.withColumn("id", F.col("id").cast("string")), above).applyInPandas(
        prove, "id string, leaf string, subroot string, proof_sha256 string, path_length int, folded_root string")
    return proved.withColumns({"id": F.col("id").cast(kind), "root": F.lit(root["digest"] if root else None).cast("string")})
