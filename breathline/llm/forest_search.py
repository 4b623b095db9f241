"""Approximate nearest neighbours by largest inner product, from forests of random-projection trees.

Vectors are dealt into shards of bounded size, and each shard grows its own forest over
all of its vectors, so nothing is sampled and no index passes through the driver. A query
searches every shard: one priority queue over all trees of the forest opens the branches
most likely to hold near vectors first, and the vectors in the leaves it reaches are
scored exactly. The best of all shards remain.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breathline.llm.blocks import meet
from breathline.session import fresh_dir

NEIGHBOURS = 20
TREES = 24
LEAF = 256            # most vectors in a leaf
SHARD = 32_768        # distinct vectors under one forest
QUERY_BLOCK = 1_024   # queries that search a shard in one task
SEARCHED = 0.65       # entries read from leaves, over all trees, as a share of the shard's vectors
LEAST_SEARCHED = 4_096  # entries read at least, so that small shards are searched fully
NEAR_COSINE = 0.45    # cosine at which neighbours are expected; steers the search only

USABLE = """size({0}) > 0 and forall({0}, x -> x is not null and not isnan(x)
 and abs(x) < double('inf')) and exists({0}, x -> x != 0)"""


class Forest:
    """Balanced trees whose nodes split their vectors at the median of a random projection."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        draw = np.random.default_rng(seed)
        # One more component makes all lengths equal; the largest product is then the nearest.
        square = (vectors ** 2).sum(axis=1)
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(square.max() - square, 0))])
        self.size = len(vectors)
        self.depth = max(0, int(np.ceil(np.log2(len(vectors) / LEAF))))
        self.trees = TREES if self.depth else 1
        self.inner = 2 ** self.depth - 1
        self.directions = draw.standard_normal((self.trees, self.inner, lifted.shape[1]))
        self.medians = np.zeros((self.trees, self.inner))
        self.spreads = np.ones((self.trees, self.inner))
        self.leaves = [self._grow(lifted, tree) for tree in range(self.trees)]

    def _grow(self, lifted: np.ndarray, tree: int) -> list[np.ndarray]:
        parts, node = [np.arange(len(lifted))], 0
        for _ in range(self.depth):
            halves = []
            for part in parts:
                at = lifted[part] @ self.directions[tree, node]
                middle = len(part) // 2
                order = np.argpartition(at, middle)
                self.medians[tree, node] = at[order[middle]]
                self.spreads[tree, node] = at.std() or 1.0
                halves += [part[order[:middle]], part[order[middle:]]]
                node += 1
            parts = halves
        return parts

    def branch_costs(self, queries: np.ndarray) -> np.ndarray:
        """Per query, tree, node and side: minus the log of the chance that a neighbour lies there."""
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        at = (lifted @ self.directions.reshape(-1, lifted.shape[1]).T).reshape(
            len(queries), self.trees, self.inner)
        steep = 1.702 * NEAR_COSINE / np.sqrt(1 - NEAR_COSINE ** 2)  # logistic for the normal curve
        lean = steep * (at - self.medians) / self.spreads
        return np.stack([np.logaddexp(0, lean), np.logaddexp(0, -lean)], axis=3)

    def candidates(self, costs: np.ndarray, wanted: int) -> np.ndarray:
        """Vectors in the cheapest leaves of all trees, until `wanted` entries are read."""
        costs, found = costs.tolist(), np.zeros(self.size, dtype=bool)
        queue = [(0.0, tree, 0) for tree in range(self.trees)]
        while queue and wanted > 0:
            cost, tree, node = heapq.heappop(queue)
            while node < self.inner:  # go on with the cheapest branch of all
                left, right = costs[tree][node]
                heapq.heappush(queue, (cost + left, tree, 2 * node + 1))
                cost, tree, node = heapq.heappushpop(queue, (cost + right, tree, 2 * node + 2))
            leaf = self.leaves[tree][node - self.inner]
            found[leaf] = True
            wanted -= len(leaf)
        return np.flatnonzero(found)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k rows of `vectors` (vec_id, embedding) with the largest inner product per query.

    `queries` has query_id and embedding. Columns: query_id, rank (from 1), vec_id and score,
    the inner product in double precision; ties go to the smaller vec_id. A row with the
    query's own id is no neighbour. Vectors that are null, empty, zero, or hold a null or
    non-finite component take no part, on either side, and neither do two of different
    lengths. A query has fewer rows if there are fewer vectors. Copies of a vector are
    indexed once and all returned. Rows without an id are left out, rows that repeat an id
    and its vector count once; other columns are ignored.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    own = F.struct(F.xxhash64("embedding").alias("hash"), "embedding").alias("vector")
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    folder = fresh_dir(spark, "distinct-vectors")
    # Of equal vectors, only the k + 1 with the smallest ids can be among a query's k best.
    (given.where("vec_id is not null and " + USABLE.format("embedding")).distinct()
     .select("vec_id", own).withColumn("nth", nth).where(F.col("nth") <= k + 1)
     .groupBy("vector").agg(F.collect_list("vec_id").alias("ids"))
     .select("ids", "vector.embedding").write.parquet(folder))
    asked = (queries.select(F.col("query_id").cast("long"), F.col("embedding").cast("array<double>"))
             .where("query_id is not null and " + USABLE.format("embedding")).distinct())

    def search(asking: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        shard = shard.assign(width=shard["embedding"].map(len))
        for width, same in asking.groupby(asking["embedding"].map(len)):
            points = shard[shard["width"] == width]
            if not len(points):
                continue
            x, ids = np.stack(points["embedding"]), points["ids"].to_numpy()
            forest = Forest(x)
            wanted = max(int(SEARCHED * len(x)), LEAST_SEARCHED)
            for start in range(0, len(same), 256):
                part = same.iloc[start:start + 256]
                q = np.stack(part["embedding"])
                for own_id, vector, costs in zip(part["query_id"], q, forest.branch_costs(q)):
                    near = forest.candidates(costs, wanted)
                    scores = x[near] @ vector
                    if len(near) > k + 1:
                        best = scores >= np.partition(scores, len(near) - k - 1)[len(near) - k - 1]
                        near, scores = near[best], scores[best]
                    rows = sorted((-s, i) for s, all_ids in zip(scores, ids[near])
                                  for i in all_ids if i != own_id)[:k]
                    out += [(own_id, i, -s) for s, i in rows]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = meet(asked, spark.read.parquet(folder), QUERY_BLOCK, SHARD, search,
                 "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    queries = vectors.where("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"), "embedding")
    return nearest_vectors(vectors, queries)
