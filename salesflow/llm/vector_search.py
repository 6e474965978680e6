"""Exact top-k search by inner product with a KD-tree in every shard.

Vectors are dealt into shards and queries into blocks.  A shard's tree halves
its vectors at the median of the widest dimension, down to small leaves, and
keeps the tight bounding box of every node.  A query walks the tree best first:
the largest inner product that a box allows ranks the nodes, and the walk ends
when no box can beat the query's k-th best score.  Queries first search one
shard; the k-th score found there starts the search of all the others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.store import table, written

SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
LEAF_ROWS = 512
EXACT = 2.0**53
LONGEST = 2**63 - 1
HITS = "query_id long, vec_id long, score long"


class Tree:
    """Nodes in ``low``/``high`` boxes; node i has children 2i+1 and 2i+2 until the leaves."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.depth = max(0, int(np.ceil(np.log2(max(len(ids), 1) / leaf_rows))))
        order = np.arange(len(ids))
        cuts = [order]
        for _ in range(self.depth):
            cuts = [half for rows in cuts for half in self._halves(points, rows)]
        self.first_leaf = 2**self.depth - 1
        self.leaves = [rows[np.argsort(ids[rows], kind="stable")] for rows in cuts]
        low, high = [points[r].min(axis=0) for r in cuts], [points[r].max(axis=0) for r in cuts]
        least = [ids[r].min() for r in cuts]
        level = len(cuts)
        while level > 1:
            pairs = [(i, i + 1) for i in range(0, level, 2)]
            low = [np.minimum(low[i], low[j]) for i, j in pairs] + low
            high = [np.maximum(high[i], high[j]) for i, j in pairs] + high
            least = [min(least[i], least[j]) for i, j in pairs] + least
            level //= 2
        self.low, self.high, self.least = np.array(low), np.array(high), least
        self.ids, self.points = ids, points

    @staticmethod
    def _halves(points: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = points[rows]
        widest = int(np.argmax(own.max(axis=0) - own.min(axis=0))) if own.shape[1] else 0
        middle = len(rows) // 2
        at = np.argpartition(own[:, widest], middle) if own.shape[1] else np.arange(len(rows))
        return rows[at[:middle]], rows[at[middle:]]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest inner product of every query with any point of every node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
        """(score, -id) of the k best points that reach ``floor``; ties go to smaller ids."""
        best: list[tuple[int, int]] = []
        queue = [(-bounds[0], self.least[0], 0)]
        while queue:
            bound, least, node = heapq.heappop(queue)
            if -bound < floor or len(best) == k and (-bound, -least) < best[0]:
                break
            if node < self.first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(queue, (-bounds[child], self.least[child], child))
                continue
            rows = self.leaves[node - self.first_leaf]
            scores = self.points[rows] @ query
            near = np.flatnonzero(scores >= (max(floor, best[0][0]) if len(best) == k else floor))
            for i in near[np.argsort(-scores[near], kind="stable")[: k + 1]]:
                found = (int(scores[i]), -int(self.ids[rows[i]]))
                if -found[1] == query_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return best


def _matrix(rows: pd.Series) -> np.ndarray:
    """Whole numbers as doubles while every inner product is exact, else as Python's."""
    points = np.array(rows.tolist(), dtype=float).reshape(len(rows), -1)
    exact = np.abs(points).max(initial=0) ** 2 * points.shape[1] < EXACT
    return points if exact else np.array([[int(x) for x in p] for p in points], dtype=object)


def _search(k: int):
    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if points.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        both = _matrix(pd.concat([points.vector, queries.vector]))
        tree, own = Tree(points.vec_id.to_numpy(), both[: len(points)]), both[len(points) :]
        rows = []
        for at in range(0, len(own), 256):
            part = own[at : at + 256]
            ids, floors = queries.vec_id[at : at + 256], queries.floor[at : at + 256].fillna(-np.inf)
            for query_id, query, bounds, floor in zip(ids, part, tree.bounds(part), floors, strict=True):
                found = tree.search(query_id, query, bounds, k, floor)
                rows += [(query_id, -i, max(-LONGEST - 1, min(LONGEST, s))) for s, i in found]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of every query's k best partners.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole doubles.  Only
    vectors of equal length are compared, none with its own id.  Scores outside
    the range of a long are cut to it.
    """
    vectors = written(vectors.select("vec_id", "vector", F.size("vector").alias("width"), is_query.alias("asks")), "vectors")
    rows, asked = vectors.agg(F.count("vec_id"), F.count_if("asks")).first()
    shards, blocks = rows // SHARD_ROWS + 1, asked // QUERY_ROWS + 1
    hashed = F.xxhash64("vec_id")
    points = vectors.select("vec_id", "vector", "width", F.pmod(hashed, F.lit(shards)).alias("shard"))
    asking = vectors.where("asks").select(
        "vec_id", "vector", "width",
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"),
        F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(shards)).alias("home"),
    )
    queries = written(asking, "queries")
    key = ["width", "shard", "block"]

    def searched(own: DataFrame) -> DataFrame:
        cells = points.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        return cells.groupBy(*key).cogroup(own.groupBy(*key)).applyInPandas(_search(k), HITS)

    home = queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(None).cast("double"))
    first = written(searched(home), "first-hits")
    if shards == 1:
        return _best(first, k).select("query_id", "rank", "vec_id", "score")
    floor = first.groupBy("query_id").agg(
        F.when(F.count("score") >= k, F.min("score")).cast("double").alias("floor")
    )
    away = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != F.col("home"))
    others = queries.join(floor.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn("shard", F.explode(away))
    return _best(first.unionAll(searched(others)), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth row of ``embeddings``, in steps of 1/64."""
    vectors = table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("own")
    )
    finite = F.forall("own", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("own", lambda x: F.floor(x * 64).cast("double"))
    whole = vectors.where(F.col("own").isNotNull() & finite).select("vec_id", steps.alias("vector"))
    return nearest(whole, F.col("vec_id") % 20 == 0)
