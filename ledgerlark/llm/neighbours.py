"""Nearest neighbours by inner product, with vantage-point trees.

Vectors are dealt over shards of bounded size, and queries over blocks. Each
pair of a shard and a block is one task: it builds the shard's tree and sends the
block's queries down together. The largest inner product is turned into the
smallest distance by one more component, which gives all vectors of the index
the same length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.llm.tables import read_table

#: Vectors per shard and queries per block, on average; they bound what one task holds.
SHARD_ROWS, BLOCK_QUERIES = 10_000, 10_000
LEAF_ROWS = 128
#: Queries compared with a leaf at a time.
SCANNED_QUERIES = 500


class VantageTree:
    """A vantage-point tree over the rows of ``points``, searched for many queries at once.

    ``relax`` is the factor by which the lower bounds from the triangle inequality
    are raised before a branch is left out: 1 finds the exact neighbours, larger
    values visit fewer branches and may miss some. Of equally good points those of
    smaller ``ids`` come first.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray, relax: float):
        self.points, self.relax = points, relax
        self.ids = np.append(ids, np.iinfo(np.int64).max)  # the last one stands for no point
        self.lengths = (points**2).sum(axis=1)
        self.reach = self.lengths.max(initial=0.0)
        self.extra = np.sqrt(np.maximum(0, self.reach - self.lengths))
        self.root = self.grow(np.arange(len(points)))

    def grow(self, rows: np.ndarray) -> tuple:
        """A leaf (rows), or a node (vantage row, near half, its range, far half, its range)."""
        if len(rows) <= LEAF_ROWS:
            return (rows,)
        vantage = rows[0]
        product = self.points[rows] @ self.points[vantage] + self.extra[rows] * self.extra[vantage]
        away = np.sqrt(np.maximum(0, 2 * (self.reach - product)))
        order = np.argsort(away, kind="stable")
        halves = np.array_split(order, 2)
        return vantage, *((self.grow(rows[half]), away[half[0]], away[half[-1]]) for half in halves)

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Inner products and rows of the k best points of each query, best first; row -1 for none."""
        self.queries = queries
        self.offset = (queries**2).sum(axis=1) + self.reach
        # What rounding may take from a product and, near zero, from a distance.
        self.slack = 1e-12 * self.offset.max(initial=0.0)
        self.slack_away = np.sqrt(4 * self.slack)
        self.best = np.full((len(queries), k), -np.inf)
        self.rows = np.full((len(queries), k), -1)
        if len(self.points):
            self.visit(self.root, np.arange(len(queries)))
        return self.best, self.rows

    def visit(self, node: tuple, active: np.ndarray) -> None:
        if len(node) == 1:
            self.scan(node[0], active)
            return
        vantage, *halves = node
        product = self.queries[active] @ self.points[vantage]
        away = np.sqrt(np.maximum(0, self.offset[active] - 2 * product))
        bounds = np.array([np.maximum(low - away, away - high) for _, low, high in halves])
        near_first = bounds[0] <= bounds[1]
        for first, chosen in ((0, near_first), (1, ~near_first)):
            if not chosen.any():
                continue
            own, second = active[chosen], 1 - first
            self.visit(halves[first][0], own)
            worst = np.sqrt(np.maximum(0, self.offset[own] - 2 * self.best[own, -1]))
            if (left := own[self.relax * bounds[second][chosen] <= worst + self.slack_away]).size:
                self.visit(halves[second][0], left)

    def scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        """Compare a leaf's points with the best so far, by products that are summed alike everywhere."""
        for some in np.array_split(active, 1 + len(active) // SCANNED_QUERIES):
            hopeful = self.queries[some] @ self.points[rows].T >= self.best[some, -1:] - self.slack
            some, hopeful = some[hopeful.any(axis=1)], hopeful[hopeful.any(axis=1)]
            query, point = np.nonzero(hopeful)
            products = np.full(hopeful.shape, -np.inf)
            products[query, point] = (self.points[rows[point]] * self.queries[some[query]]).sum(axis=1)
            products = np.hstack([self.best[some], products])
            numbers = np.hstack([self.rows[some], np.broadcast_to(rows, hopeful.shape)])
            order = np.lexsort((self.ids[numbers], -products), axis=1)[:, : self.best.shape[1]]
            self.best[some] = np.take_along_axis(products, order, axis=1)
            self.rows[some] = np.take_along_axis(numbers, order, axis=1)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def search_shard(k: int, relax: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function of a shard's vectors and a block's queries that lists each query's best k."""
    names = ["query_id", "vec_id", "score"]
    nothing = pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return nothing
        ids = vectors["id"].to_numpy()
        by_id = np.argsort(ids, kind="stable")
        ids, points = ids[by_id], matrix(vectors["vector"])[by_id]
        # Copies of a vector share one point, with as many of their smallest ids as can be asked for.
        points, point = np.unique(points, axis=0, return_inverse=True)
        order = np.argsort(point, kind="stable")
        place = np.arange(len(ids)) - np.searchsorted(point[order], point[order])
        width = min(k + 1, int(place.max()) + 1)
        owners = np.zeros((len(points) + 1, width), np.int64)
        owned = np.zeros(owners.shape, bool)
        kept = place < width
        owners[point[order][kept], place[kept]] = ids[order][kept]
        owned[point[order][kept], place[kept]] = True

        asked, sought = queries["id"].to_numpy(), matrix(queries["vector"])
        products, rows = VantageTree(points, owners[:-1, 0], relax).search(sought, k + 1)
        found, real = owners[rows], owned[rows]  # row -1 is the spare last one, without owners
        scores = np.broadcast_to(products[:, :, None], found.shape).reshape(len(asked), -1)
        found, real = found.reshape(len(asked), -1), real.reshape(len(asked), -1)
        scores = np.where(real & (found != asked[:, None]), scores, -np.inf)
        best = np.lexsort((found, -scores), axis=1)[:, :k]
        scores, found = (np.take_along_axis(x, best, axis=1) for x in (scores, found))
        good = scores > -np.inf
        columns = [np.repeat(asked, good.sum(axis=1)), found[good], scores[good]]
        return pa.table(columns, names)

    return search


def usable_vectors(frame: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the vectors that have a direction: not null, not zero, all components finite."""
    finite = "forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    return frame.select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")
    ).where(f"id is not null and vector is not null and {finite}")


def nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int, relax: float = 1.0, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k vectors of largest inner product.

    Keys are integers. A vector isn't its own neighbour; of equal scores the smaller key
    comes first. Vectors that are null or zero or hold a null, NaN or infinite
    component take no part on either side, and only vectors of equal length are
    compared. Rows that share a key should be copies of one vector. See
    VantageTree for ``relax``.
    """
    vectors, asked = usable_vectors(index, key, vector), usable_vectors(queries, key, vector)
    n_shards, n_blocks = (
        F.lit(-(-max(1, side.count()) // rows))
        for side, rows in ((vectors, SHARD_ROWS), (asked, BLOCK_QUERIES))
    )
    task = ["size", "shard", "block"]
    size, own = F.size("vector").alias("size"), F.xxhash64("id")
    shards = vectors.select("*", size, F.pmod(own, n_shards).alias("shard")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks.cast("long") - 1))
    )
    blocks = asked.select("*", size, F.pmod(own, n_blocks).alias("block")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), n_shards.cast("long") - 1))
    )
    found = (
        shards.groupBy(*task)
        .cogroup(blocks.groupBy(*task))
        .applyInArrow(search_shard(k, relax), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


#: Every how many vectors one is looked up, how many neighbours it gets, and the factor on the
#: bounds. In many dimensions larger factors leave out hardly more branches, so the search is exact.
QUERY_STEP, NEIGHBOURS, RELAX = 20, 20, 1.0


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, as a regular sample for quality checks."""
    embeddings = read_table(spark, tables, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_STEP == 0)
    return nearest_neighbours(embeddings, queries, NEIGHBOURS, RELAX)
