"""Exact nearest neighbours by inner product, with the threshold algorithm.

Every block of vectors keeps one sorted list per dimension. A query reads all lists in step,
each from the end that its own component favours, and scores the vectors it meets in full. No
vector that it hasn't met can score more than the sum of its components times the values at the
current depth. Once the k-th best score is above that bound, the rest of the block is skipped.

Queries and vectors are both dealt into blocks of bounded size, and each pair of blocks is one
unit of work.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_A_BLOCK = 65_536
QUERIES_A_BLOCK = 4_096
FIRST_DEPTH = 16


class SortedLists:
    """The vectors of one block with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id].astype(float)
        self.order = np.argsort(self.vectors, axis=0, kind="stable")

    def top(self, query: np.ndarray, k: int, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors except ``own_id``, ties to the smaller id."""
        n, dimensions = self.vectors.shape
        used = np.flatnonzero(query)
        falling = query[used] > 0
        seen = self.ids == own_id
        best, scores = np.empty(0, int), np.empty(0)
        depth, step = 0, FIRST_DEPTH
        while depth < n:
            rows = np.arange(depth, depth := min(n, depth + step))
            step *= 2
            if len(used):
                places = np.where(falling, n - 1 - rows[:, None], rows[:, None])
                met = np.zeros(n, bool)
                met[self.order[places, used]] = True
                new = np.flatnonzero(met & ~seen)
                bound = self.vectors[self.order[places[-1], used], used] @ query[used]
            else:
                new, depth, bound = np.flatnonzero(~seen), n, 0.0
            seen[new] = True
            best, scores = np.append(best, new), np.append(scores, self.vectors[new] @ query)
            kept = np.lexsort((best, -scores))[:k]
            best, scores = best[kept], scores[kept]
            if len(best) == k and scores[-1] > bound:
                break
        return self.ids[best], scores


def nearest(vectors: DataFrame, vector_id: Column, vector: Column, is_query: Column, k: int) -> DataFrame:
    """The k highest inner products of every query row with all other rows.

    ``vector`` holds whole numbers whose products stay below 2**53, so scores are exact. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller id. Rows with a null id, a
    null or empty vector or a null component take no part. Exact repeats of a row count once, a
    query never meets its own id, and only vectors of the same length are compared.
    """
    rows = vectors.select(vector_id.cast("long").alias("id"), vector.alias("vector"), is_query.alias("is_query"))
    rows = rows.where("id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    rows = rows.dropDuplicates(["id", "vector"])
    n, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shuffles = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, groups = max(shuffles, math.ceil(n / VECTORS_A_BLOCK)), max(1, math.ceil(asked / QUERIES_A_BLOCK))
    length, dealt = F.size("vector").alias("length"), F.hash("id")
    stored = rows.select("id", "vector", length, F.pmod(dealt, F.lit(blocks)).alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    queries = rows.where("is_query").select("id", "vector", F.xxhash64("vector").alias("query"), length,
                                            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                            F.pmod(dealt, F.lit(groups)).alias("group"))
    keys = ["length", "block", "group"]

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []}, dtype=np.int64)]
        if len(block) and len(asked):
            lists = SortedLists(block["id"].to_numpy(), np.stack(block["vector"].to_numpy()))
            for own, key, query in zip(asked["id"], asked["query"], asked["vector"]):
                ids, scores = lists.top(np.asarray(query, float), k, own)
                found.append(pd.DataFrame({"query_id": own, "query": key, "vec_id": ids,
                                           "score": scores.astype(np.int64)}))
        return pd.concat(found)

    found = queries.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(
        search, "query_id long, query long, vec_id long, score long")
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
