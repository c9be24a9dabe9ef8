"""Nearest neighbours by inner product with a vantage-point tree per shard.

Vectors are dealt into shards of bounded size by a hash of their id, and each
shard is indexed by a tree of its own.  A node splits its vectors by their
distance to a vantage point: the nearer half lies inside, the rest outside.  A
search first goes to the side where the query lies.  By the triangle inequality
the other side holds no nearer vector if the query is further from the border
than from the worst neighbour found; ``relax`` above 1 multiplies the distance
to the border and so skips more.  With ``relax`` 1 the search is exact.

For the inequality to hold, vectors get one more component that brings them all
to the same length, and queries are scaled to it: the order by distance then is
the order by inner product.  Equal vectors are one point of the tree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
SHARD_VECTORS = 16_384
QUERY_BLOCK = 16_384
LEAF_VECTORS = 256
RELAX = 1.05
_SLACK = 1e-9


@dataclass
class _Node:
    points: np.ndarray | None = None  # of a leaf
    vantage: int = -1
    border: float = 0.0
    inside: _Node | None = None
    outside: _Node | None = None


@dataclass
class VantagePointTree:
    """An index over the rows of ``vectors``."""

    vectors: np.ndarray
    first_ids: np.ndarray  # per row, to settle ties
    leaf: int = LEAF_VECTORS
    places: np.ndarray = field(init=False)
    length: float = field(init=False)
    root: _Node = field(init=False)

    def __post_init__(self):
        squares = (self.vectors**2).sum(axis=1)
        self.length = math.sqrt(squares.max())
        rest = np.sqrt(np.maximum(self.length**2 - squares, 0))
        self.places = np.hstack([self.vectors, rest[:, None]])
        self.root = self._build(np.arange(len(self.vectors)), np.random.default_rng(11))

    def _distances(self, places: np.ndarray, vantage: int) -> np.ndarray:
        return np.sqrt(((places - self.places[vantage]) ** 2).sum(axis=1))

    def _build(self, points: np.ndarray, random: np.random.Generator) -> _Node:
        if len(points) <= self.leaf:
            return _Node(points)
        vantage = int(random.choice(points))
        away = self._distances(self.places[points], vantage)
        border = float(np.median(away))
        inside = away <= border
        if inside.all():
            return _Node(points)
        return _Node(
            None, vantage, border, self._build(points[inside], random), self._build(points[~inside], random)
        )

    def search(self, queries: np.ndarray, k: int, relax: float = RELAX) -> tuple[np.ndarray, np.ndarray]:
        """Scores and rows of the ``k`` nearest vectors of each query; row -1 where there are fewer."""
        state = _Search(queries, k, relax, self)
        state.visit(self.root, np.arange(len(queries)))
        return state.scores, state.rows


class _Search:
    """All queries go down the tree together; each keeps its own best ``k``."""

    def __init__(self, queries: np.ndarray, k: int, relax: float, tree: VantagePointTree):
        self.tree, self.queries, self.k, self.relax = tree, queries, k, relax
        self.lengths = np.sqrt((queries**2).sum(axis=1))
        scaled = queries * (tree.length / self.lengths)[:, None]
        self.places = np.hstack([scaled, np.zeros((len(queries), 1))])
        self.scores = np.full((len(queries), k), -np.inf)
        self.rows = np.full((len(queries), k), -1)

    def _worst(self, which: np.ndarray) -> np.ndarray:
        """Distance of each query to its k-th neighbour so far."""
        length = self.tree.length
        cosine_part = self.scores[which, -1] * length / self.lengths[which]
        return np.sqrt(np.maximum(2 * length**2 - 2 * cosine_part, 0))

    def visit(self, node: _Node, which: np.ndarray) -> None:
        if not len(which):
            return
        if node.points is not None:
            self._compare(node.points, which)
            return
        away = self.tree._distances(self.places[which], node.vantage)
        inside = away <= node.border
        self.visit(node.inside, which[inside])
        self.visit(node.outside, which[~inside])
        gap = np.abs(away - node.border) * self.relax
        other = gap <= self._worst(which) + _SLACK * self.tree.length
        self.visit(node.inside, which[~inside & other])
        self.visit(node.outside, which[inside & other])

    def _compare(self, points: np.ndarray, which: np.ndarray) -> None:
        found = self.queries[which] @ self.tree.vectors[points].T
        scores = np.hstack([self.scores[which], found])
        rows = np.hstack([self.rows[which], np.broadcast_to(points, found.shape)])
        ids = np.where(rows >= 0, self.tree.first_ids[rows], np.iinfo(np.int64).max)
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[which] = np.take_along_axis(scores, best, axis=1)
        self.rows[which] = np.take_along_axis(rows, best, axis=1)


def usable_vector(vector: str) -> Column:
    """Whether a vector has components, all of them finite and not all zero."""
    finite = f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return F.expr(f"coalesce({finite} and exists({vector}, x -> x <> 0), false)")


def _search_shard(vectors: pd.DataFrame, queries: pd.DataFrame, k: int, relax: float) -> pd.DataFrame:
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(vectors) and len(queries):
        vectors = vectors.sort_values("vec_id")
        ids = vectors["vec_id"].to_numpy()
        matrix = np.stack(vectors["vector"].to_numpy()).astype(np.float64) + 0.0  # -0.0 equals 0.0
        packed = np.ascontiguousarray(matrix).view(np.dtype((np.void, matrix.shape[1] * 8))).ravel()
        _, first, copy_of = np.unique(packed, return_index=True, return_inverse=True)
        order = np.argsort(copy_of, kind="stable")
        starts = np.searchsorted(copy_of[order], np.arange(len(first) + 1))
        tree = VantagePointTree(matrix[first], ids[first])
        asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        _, near = tree.search(asked, min(k + 1, len(first)), relax)
        for query_id, query, rows in zip(queries["vec_id"].to_numpy(), asked, near):
            rows = rows[rows >= 0]
            scores = (tree.vectors[rows] * query).sum(axis=1)
            for row, score in zip(rows, scores):
                copies = ids[order[starts[row] : min(starts[row + 1], starts[row] + k + 1)]]
                copies = copies[copies != query_id][:k]
                found["query_id"] += [query_id] * len(copies)
                found["vec_id"] += copies.tolist()
                found["score"] += [score] * len(copies)
    return pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, relax: float = RELAX,
    shard_vectors: int = SHARD_VECTORS, query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of ``queries``: ``query_id, rank, vec_id, score``.

    Both have ``vec_id`` (unique) and ``embedding``; other columns are ignored.
    A query is never its own neighbour.  Vectors that are null, zero or hold null
    or non-finite components take no part, and only vectors of equal dimension
    are compared.  Each task holds one shard and one block of queries.
    """
    shape = F.size("embedding").alias("size")
    usable = usable_vector("embedding") & F.col("vec_id").isNotNull()
    wide = F.col("embedding").cast("array<double>").alias("vector")
    rows = vectors.where(usable).select("vec_id", shape, wide)
    asked = queries.where(usable).select("vec_id", shape, wide)
    shards = max(1, math.ceil(rows.count() / shard_vectors))
    blocks = max(1, math.ceil(asked.count() / query_block))

    def dealt(name: str, parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(parts)).cast("int").alias(name)

    def every(name: str, parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)

    indexed = rows.select("*", dealt("shard", shards, 1), every("block", blocks))
    asking = asked.select("*", dealt("block", blocks, 2), every("shard", shards))
    key = ["size", "shard", "block"]

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return _search_shard(shard, block, k, relax)

    found = indexed.groupBy(*key).cogroup(asking.groupBy(*key)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector id."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
