"""Nearest neighbours through a forest of random-projection trees.

Trees are split on a bounded sample of the vectors that are searched.  A query opens leaves of all trees through one
priority queue, the nearest cut first, until they hold a set share of the sample and enough vectors
for a whole answer.  Every vector that
lies in an opened leaf of any tree is a candidate and is ranked by its exact distance.  Queries and
vectors meet in blocks, so nothing but each block's best rows leaves a task.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.common import stored
from gridcast.session import ship_package

SAMPLE_ROWS = 20_000
TREES = 40
DEPTH = 7
#: Share of the sample that opened leaves hold.  Recall falls with it: nearly random vectors in 64
#: dimensions need 0.4 for a recall of 0.93.
OPENED_SHARE = 0.5
QUERY_BLOCK = 1000
VECTOR_BLOCK = 20_000


class Forest:
    """Complete binary trees; node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.normals = np.zeros((TREES, 2**DEPTH - 1, sample.shape[1]), np.float32)
        self.cuts = np.zeros((TREES, 2**DEPTH - 1), np.float32)
        for tree in range(TREES):
            rows = [np.arange(len(sample))]
            for node in range(2**DEPTH - 1):
                here = sample[rows[node]]
                if len(here) > 1:
                    a, b = here[rng.choice(len(here), 2, replace=False)].astype(float)
                    normal = (a - b) / (np.linalg.norm(a - b) or 1.0)
                    self.normals[tree, node] = normal
                    self.cuts[tree, node] = np.median(here @ self.normals[tree, node])
                right = here @ self.normals[tree, node] > self.cuts[tree, node]
                rows += [rows[node][~right], rows[node][right]]
        self.held = self.leaves(sample)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.zeros((len(vectors), TREES), np.int32)
        for tree in range(TREES):
            node = np.zeros(len(vectors), np.int32)
            for _ in range(DEPTH):
                side = np.einsum("ij,ij->i", vectors, self.normals[tree][node]) > self.cuts[tree][node]
                node = 2 * node + 1 + side
            found[:, tree] = node - (2**DEPTH - 1)
        return found

    def opened(self, query: np.ndarray, least: int) -> np.ndarray:
        """Which leaves (trees by leaves) the search opens for a query; they hold `least` sampled vectors, or all."""
        margins = self.normals @ query - self.cuts
        opened = np.zeros((TREES, 2**DEPTH), bool)
        seen, enough = np.zeros(len(self.held), bool), max(least, OPENED_SHARE * len(self.held))
        left = enough
        queue = [(0.0, tree, 0) for tree in range(TREES)]
        while queue and left > 0:
            distance, tree, node = heapq.heappop(queue)
            if node >= 2**DEPTH - 1:
                leaf = node - (2**DEPTH - 1)
                opened[tree, leaf] = True
                seen |= self.held[:, tree] == leaf
                left = enough - np.count_nonzero(seen)
                continue
            margin = float(margins[tree, node])
            heapq.heappush(queue, (max(distance, -margin), tree, 2 * node + 2))
            heapq.heappush(queue, (max(distance, margin), tree, 2 * node + 1))
        return opened


def _nearest(forest: Forest, k: int):
    """A function that ranks one block of vectors for one block of queries."""
    tree_start = np.arange(TREES) * 2**DEPTH

    def rank(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or vectors.empty:
            return pd.DataFrame({c: [] for c in columns})
        ids, points = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"].to_numpy())
        places = forest.leaves(points.astype(np.float32)) + tree_start
        found = []
        for query, own in zip(queries["vec_id"], queries["vector"]):
            near = forest.opened(own.astype(np.float32), k + 1).ravel()[places].any(1) & (ids != query)
            rows = np.flatnonzero(near)
            score = np.sqrt(((points[rows] - own) ** 2).sum(1))
            best = np.lexsort((ids[rows], score))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows[best]], "score": score[best]}))
        return pd.concat(found)

    return rank


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (Euclidean distance) of each query's nearest rows.

    `vectors` needs vec_id (integer) and embedding (array of numbers); `is_query` is a condition on
    them.  Rows take no part if their vector is null, zero, holds a null or non-finite component, or
    has another length than most.  Of equal vectors only the k + 1 smallest ids can be among the
    nearest, so only these are searched.  Ties go to the smaller id; a query is no neighbour of
    itself; rows that repeat an id and a vector count once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
            .where(finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()).distinct())
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return rows.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0d as score").limit(0)
    rows = stored(rows.where(F.size("vector") == sizes.n), "vectors")
    equal = Window.partitionBy("vector").orderBy("vec_id")
    few = rows.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1).drop("place")
    sample = few.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    forest = Forest(np.stack(sample.to_numpy()).astype(np.float32))
    queries = rows.where(is_query)
    blocks = lambda n, size: max(1, -(-n // size))
    query_blocks, vector_blocks = blocks(queries.count(), QUERY_BLOCK), blocks(rows.count(), VECTOR_BLOCK)
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("*", deal(query_blocks).alias("q"), every(vector_blocks).alias("v"))
    held = few.select("*", deal(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    found = (asked.groupBy("q", "v").cogroup(held.groupBy("q", "v"))
             .applyInPandas(_nearest(forest, k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
