"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

A split projects its vectors onto the line between two random ones, each moved to the middle of
those nearer to it, and cuts at the median. The trees are fitted on a bounded sample, and every
row is then filed under one leaf of each tree. A query searches all trees through one priority
queue: the branch whose planes lie nearest comes next, whatever tree it is in. All vectors in
the leaves it reaches are scored exactly.

How many leaves a query visits isn't guessed. On the sample, true neighbours are known, and the
search goes on for as long as it takes to reach ``REACHED`` of them. Vectors without any structure
therefore cost many leaves, and clustered ones few.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
TREES = 4
LEAF_SAMPLE = 64
REACHED = 0.96
TRIAL_QUERIES = 200
ROWS_A_BLOCK = 16_384
QUERIES_AT_ONCE = 256
PAIRS_AT_ONCE = 65_536
ROUGH_ERROR = 1e-5
SEED = 20


class Forest:
    """Complete binary trees with nodes numbered from 1, so node i has the children 2i and 2i + 1."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_SAMPLE, seed: int = SEED):
        self.depth = max(0, int(math.log2(max(1, len(sample) / leaf_rows))))
        self.leaves = 2 ** self.depth
        self.normals = np.zeros((trees, self.leaves, sample.shape[1]))
        self.cuts = np.zeros((trees, self.leaves))
        pick = np.random.default_rng(seed)
        for tree in range(trees):
            rows = {1: np.arange(len(sample))}
            for node in range(1, self.leaves):
                own = rows.pop(node)
                normal = _between_two_groups(sample[own], pick)
                heights = sample[own] @ normal
                cut = np.median(heights)
                self.normals[tree, node], self.cuts[tree, node] = normal, cut
                rows[2 * node], rows[2 * node + 1] = own[heights <= cut], own[heights > cut]

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.empty((len(vectors), len(self.cuts)), np.int64)
        for tree, (normals, cuts) in enumerate(zip(self.normals, self.cuts)):
            node = np.ones(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (np.einsum("ij,ij->i", vectors, normals[node]) > cuts[node])
            found[:, tree] = node - self.leaves
        return found

    def visits(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """All (tree, leaf) pairs, nearest first."""
        beyond = (self.normals @ query - self.cuts).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(beyond))]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            while node < self.leaves:
                height = beyond[tree][node]
                near = 2 * node + (height > 0)
                heapq.heappush(queue, (distance + height * height, tree, near ^ 1))
                node = near
            yield tree, node - self.leaves

    def effort(self, sample: np.ndarray, queries: np.ndarray, k: int, reached: float = REACHED) -> int:
        """Leaves to visit so that ``reached`` of the true neighbours are met, the queries being the first rows."""
        filed, met = self.file(sample), []
        for own, query in enumerate(queries):
            scores = sample @ query
            scores[own] = -np.inf
            turn = np.empty((len(self.cuts), self.leaves), np.int64)
            for i, place in enumerate(self.visits(query), 1):
                turn[place] = i
            near = np.argsort(-scores)[:min(k, len(sample) - 1)]
            met.extend(turn[np.arange(len(self.cuts)), filed[near]].min(axis=1))
        return int(np.quantile(met, reached, method="higher")) if met else 1


def _between_two_groups(vectors: np.ndarray, pick: np.random.Generator, moves: int = 4) -> np.ndarray:
    """Direction from one of two groups of the vectors to the other."""
    if len(vectors) < 2:
        return np.zeros(vectors.shape[1])
    one, other = vectors[pick.choice(len(vectors), 2, replace=False)]
    for _ in range(moves):
        first = vectors @ (one - other) > (one @ one - other @ other) / 2
        if first.all() or not first.any():
            break
        one, other = vectors[first].mean(axis=0), vectors[~first].mean(axis=0)
    length = np.linalg.norm(one - other)
    return (one - other) / length if length else one * 0.0


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component that gives all vectors one length, so the highest inner product is the nearest."""
    rest = longest - np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0.0))])


def _as_query(vectors: np.ndarray) -> np.ndarray:
    """Queries with a zero for that component, which leaves their inner products as they are."""
    return np.concatenate([vectors, np.zeros_like(vectors[..., :1])], axis=-1)


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def best(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, scored: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest inner products of each query with the vectors that ``scored`` marks: query row, id, score.

    Products in single precision choose what may be among them, and only that is scored exactly.
    """
    directions = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    longest = np.linalg.norm(vectors, axis=1).max()
    rough = directions.astype(np.float32) @ (vectors / longest).astype(np.float32).T
    rough[~scored] = -np.inf
    if len(ids) > k:
        scored = scored & (rough >= np.partition(rough, -k, axis=1)[:, -k, None] - ROUGH_ERROR)
    row, column = np.nonzero(scored)
    exact = np.empty(len(row))
    for start in range(0, len(row), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        exact[part] = (vectors[column[part]] * queries[row[part]]).sum(axis=1)
    order = np.lexsort((ids[column], -exact, row))
    row = row[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], ids[column[order[first]]], exact[order[first]]


def neighbours(table: DataFrame, vector_id: Column, vector: Column, is_query: Column, k: int) -> DataFrame:
    """Of every query row, the k rows found with the highest inner product: query_id, rank, vec_id, score.

    Ties go to the smaller id, and a query never meets its own id. Rows with a null id, and vectors
    that are null, zero, of an uncommon length or hold a null or non-finite component, take no part.
    Repeats of an id count once, by the best score. With up to k other rows all are found.

    The sample of ``SAMPLE_ROWS`` rows is drawn by hash, and a block of leaves with more than
    ``ROWS_A_BLOCK`` rows is dealt to several tasks.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = table.select(vector_id.cast("long").alias("id"), vector.alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vector"))).first()[0]
    schema = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return table.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == length)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest = rows.agg(F.max(squares)).first()[0]
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()
    sample = _lifted(_stack(sample["vector"]), longest)
    forest = Forest(sample)
    effort = forest.effort(sample, _as_query(sample[:TRIAL_QUERIES, :-1]), k)

    def count_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = np.zeros((len(forest.cuts), forest.leaves), np.int64)
        for batch in batches:
            for tree, leaves in enumerate(forest.file(_lifted(_stack(batch["vector"]), longest)).T):
                sizes[tree] += np.bincount(leaves, minlength=forest.leaves)
        tree, leaf = np.nonzero(sizes)
        yield pd.DataFrame({"tree": tree, "leaf": leaf, "rows": sizes[tree, leaf]})

    counted = rows.select("vector").mapInPandas(count_leaves, "tree long, leaf long, rows long")
    sizes = np.zeros((len(forest.cuts), forest.leaves), np.int64)
    for row in counted.groupBy("tree", "leaf").agg(F.sum("rows").alias("rows")).collect():
        sizes[row["tree"], row["leaf"]] = row["rows"]
    together = max(1, 2 ** int(math.log2(max(1, ROWS_A_BLOCK * forest.leaves / sizes[0].sum()))))
    together = min(together, forest.leaves)
    slices = -(-sizes.reshape(len(sizes), -1, together).sum(axis=2) // ROWS_A_BLOCK)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            filed = forest.file(_lifted(_stack(batch["vector"]), longest))
            for tree, leaves in enumerate(filed.T):
                block = leaves // together
                part = batch["id"].to_numpy() % slices[tree, block]
                yield batch.assign(tree=tree, block=block, part=part, leaf=leaves)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            asked = []
            for own, vector in zip(batch["id"], batch["vector"]):
                visited, met = {}, [0] * len(sizes)
                query = _as_query(np.asarray(vector, float))
                for i, (tree, leaf) in enumerate(forest.visits(query)):
                    if i >= effort and max(met) > k:
                        break
                    met[tree] += sizes[tree, leaf]
                    visited.setdefault((tree, leaf // together), []).append(leaf)
                asked += [(own, vector, tree, block, part, leaves) for (tree, block), leaves in visited.items()
                          for part in range(slices[tree, block])]
            yield pd.DataFrame(asked, columns=["id", "vector", "tree", "block", "part", "leaves"])

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(asked) and len(stored):
            ids, vectors, leaf = stored["id"].to_numpy(), _stack(stored["vector"]), stored["leaf"].to_numpy()
            spare = 1 + len(ids) - len(np.unique(ids))  # the query's own row, and repeats of ids
            for start in range(0, len(asked), QUERIES_AT_ONCE):
                group = asked.iloc[start:start + QUERIES_AT_ONCE]
                visited = np.zeros((len(group), forest.leaves), bool)
                for i, leaves in enumerate(group["leaves"]):
                    visited[i, leaves] = True
                near = np.flatnonzero(visited.any(axis=0)[leaf])
                if len(near):
                    row, found_id, score = best(_stack(group["vector"]), ids[near], vectors[near],
                                                visited[:, leaf[near]], k + spare)
                    found.append((group["id"].to_numpy()[row], found_id, score))
        query, found_id, score = map(np.concatenate, zip(*found))
        other = query != found_id
        return pd.DataFrame({"query_id": query[other], "vec_id": found_id[other], "score": score[other]})

    kind = rows.schema["vector"].dataType.simpleString()
    keys = ["tree", "block", "part"]
    located = "id long, vector " + kind + ", tree long, block long, part long"
    stored = rows.select("id", "vector").mapInPandas(place, located + ", leaf long")
    asked = rows.where("is_query").select("id", "vector").mapInPandas(ask, located + ", leaves array<long>")
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
