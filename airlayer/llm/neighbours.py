"""Nearest neighbours by inner product, over a forest of random-projection trees.

Trees are grown on a bounded sample of the vectors and every vector is then
sent down each of them.  A query walks all trees at once: one priority queue
holds the branches not taken, nearest boundary first, until enough leaves are
open.  The vectors in those leaves are ranked by their exact inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlayer.llm.common import read_table
from airlayer.operators.lineage import cut_lineage

NEIGHBOURS = 20
#: Vectors that the trees are grown on; all vectors are indexed.
SAMPLE = 20_000
TREES = 8
LEAVES_PER_TREE = 32
#: Share of all leaves that a query opens.  Vectors without any structure need
#: this many for a recall of 0.9; clustered ones do with far fewer.
OPENED = 0.2
#: Queries, and vectors, of one leaf that one task compares at a time.
BLOCK = 4096


class Forest:
    """Trees stored as arrays: per tree node a plane, an offset and two children.

    Children below zero are leaves, numbered through all trees.  An extra
    component lifts all vectors to one length, so that the largest inner
    product is also the smallest angle; queries have none of it.
    """

    def __init__(self, sample: np.ndarray, longest: float, seed: int = 0):
        self.longest = longest
        self.random = np.random.default_rng(seed)
        self.planes: list[np.ndarray] = []
        self.offsets: list[float] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        lifted = self.lift(sample)
        smallest = max(1, len(lifted) // LEAVES_PER_TREE)
        self.roots = [self.grow(lifted, smallest) for _ in range(TREES)]
        self.planes, self.offsets = np.array(self.planes).reshape(-1, lifted.shape[1]), np.array(self.offsets)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (vectors**2).sum(1), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    def grow(self, rows: np.ndarray, smallest: int) -> int:
        """Split at the median along the line between two random rows.

        Every leaf keeps more rows than a query asks for, so one leaf is enough
        for a full answer and a small table is a single leaf.
        """
        if len(rows) > smallest:
            one, other = rows[self.random.choice(len(rows), 2, replace=False)]
            along = rows @ (one - other)
            middle = float(np.median(along))
            right = along > middle
            if NEIGHBOURS < right.sum() < len(rows) - NEIGHBOURS:
                node = len(self.planes)
                self.planes.append(one - other)
                self.offsets.append(middle)
                self.children.append([0, 0])
                self.children[node] = [self.grow(rows[~right], smallest), self.grow(rows[right], smallest)]
                return node
        self.leaves += 1
        return -self.leaves

    def sides(self, lifted: np.ndarray) -> np.ndarray:
        """Signed distance of each row from each plane; above zero is right."""
        return (lifted @ self.planes.T - self.offsets) / np.linalg.norm(self.planes, axis=1)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        right = (self.sides(self.lift(vectors)) > 0).astype(np.int64)
        children, rows = np.array(self.children).reshape(-1, 2), np.arange(len(vectors))
        at = np.tile(self.roots, (len(vectors), 1))
        for tree in at.T:
            while len(inner := rows[tree >= 0]):
                nodes = tree[inner]
                tree[inner] = children[nodes, right[inner, nodes]]
        return -at

    def search(self, query: np.ndarray) -> list[list[int]]:
        """The leaves that each query opens, nearest first over all trees."""
        sides = self.sides(np.hstack([query, np.zeros((len(query), 1))]))
        wanted, found = max(TREES, round(OPENED * self.leaves)), []
        for row in sides.tolist():
            queue, opened = [(-np.inf, root) for root in self.roots], []
            while queue and len(opened) < wanted:
                off, node = heapq.heappop(queue)
                if node < 0:
                    opened.append(-node)
                    continue
                left, right = self.children[node]
                heapq.heappush(queue, (max(off, row[node]), left))
                heapq.heappush(queue, (max(off, -row[node]), right))
            found.append(opened)
        return found


def usable_vectors(table: DataFrame) -> DataFrame:
    """One finite, non-zero vector per vec_id, all of the commonest length.

    Vectors that are null, zero or of another length, or that hold a null or
    non-finite component, are left out, as are rows without a vec_id.  Of rows
    with one vec_id the smallest vector counts.
    """
    sound = (
        "vec_id is not null and size(embedding) > 0"
        " and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
        " and exists(embedding, x -> x != 0)"
    )
    rows = table.where(F.expr(sound)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    vectors = cut_lineage(rows)
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("embedding") == lengths["n"]) if lengths else vectors


def grow_forest(vectors: DataFrame) -> Forest | None:
    """A forest grown on at most about ``SAMPLE`` vectors, drawn by their ids."""
    square = F.expr("aggregate(embedding, 0D, (s, x) -> s + double(x) * double(x))")
    total = vectors.agg(F.count("*").alias("n"), F.sqrt(F.max(square)).alias("longest")).first()
    if not total["n"]:
        return None
    every = -(-total["n"] // SAMPLE)
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).orderBy("vec_id").toPandas()
    if drawn.empty:
        drawn = vectors.limit(1).toPandas()
    return Forest(np.array(drawn["embedding"].tolist(), np.float64), total["longest"])


def best_in_block(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """Each query's nearest rows of one block, by exact inner product.

    A quick product finds all that can be among the nearest; those are then
    multiplied out one way for every pair, so that equal vectors tie exactly.
    """
    found = []
    if len(queries) and len(rows):
        ids = rows["vec_id"].to_numpy()
        vectors = np.array(rows["embedding"].tolist(), np.float64)
        slack = 1e-9 * np.sqrt((vectors**2).sum(1).max())
        for query_id, query in zip(queries["query_id"], queries["embedding"]):
            query = np.asarray(query, np.float64)
            near = vectors @ query
            near[ids == query_id] = -np.inf
            least = np.partition(near, -NEIGHBOURS)[-NEIGHBOURS] if len(near) > NEIGHBOURS else -np.inf
            able = np.flatnonzero((near >= least - slack * np.sqrt(query @ query)) & (ids != query_id))
            scores = (vectors[able] * query).sum(1)
            best = np.lexsort((ids[able], -scores))[:NEIGHBOURS]
            found.append((np.full(len(best), query_id), ids[able][best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query its nearest vectors found: query_id, rank, vec_id, score.

    Both tables hold usable vectors (vec_id, embedding).  The query's own
    vec_id is no candidate, and ties go to the smaller vec_id.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    forest = grow_forest(vectors)
    if forest is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def leaves(batches: Iterator[pd.DataFrame], search: bool) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.array(batch["embedding"].tolist(), np.float64)
                yield batch.assign(leaf=[list(r) for r in (forest.search(rows) if search else forest.place(rows))])

    shape = "vec_id long, embedding array<double>, leaf array<long>"
    wide = F.col("embedding").cast("array<double>").alias("embedding")
    placed = vectors.select("vec_id", wide).mapInPandas(lambda b: leaves(b, False), shape)
    asked = queries.select("vec_id", wide).mapInPandas(lambda b: leaves(b, True), shape)
    placed = cut_lineage(placed.withColumn("leaf", F.explode("leaf")))
    asked = cut_lineage(asked.withColumn("leaf", F.explode("leaf")).withColumnRenamed("vec_id", "query_id"))

    # There are at most as many leaves as the forest has, whatever the table's size.
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("row_parts")).join(
        asked.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("query_parts")), "leaf"
    )
    every = "explode(sequence(0L, {} - 1))"
    right = placed.join(F.broadcast(sizes), "leaf").select(
        "leaf", "vec_id", "embedding", F.expr("pmod(xxhash64(vec_id), row_parts)").alias("row_part"),
        F.expr(every.format("query_parts")).alias("query_part"),
    )
    left = asked.join(F.broadcast(sizes), "leaf").select(
        "leaf", "query_id", "embedding", F.expr("pmod(xxhash64(query_id), query_parts)").alias("query_part"),
        F.expr(every.format("row_parts")).alias("row_part"),
    )
    block = ["leaf", "row_part", "query_part"]
    found = left.groupBy(*block).cogroup(right.groupBy(*block)).applyInPandas(
        best_in_block, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= NEIGHBOURS)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
