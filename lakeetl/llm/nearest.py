"""Nearest neighbours of many query vectors by cosine.

The candidates are dealt into shards.  Each shard is indexed as a
vantage-point tree: a node keeps one point, and the others are halved by their
distance to it.  By the triangle inequality a half can't hold anything nearer than the
gap between the query's distance to that point and the distances in the half.
A half is skipped if this gap exceeds ``factor`` times the distance to the
farthest neighbour found so far: 1 is an exact search, less is faster and may miss some.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeetl.session import table_path

LEAF = 128
#: Scores nearer to each other than this are ties until they are computed exactly.
DIGITS = 12


class VantageTree:
    """An index of unit vectors; positions in ``points`` identify them."""

    def __init__(self, points: np.ndarray, seed: int = 0) -> None:
        self.points = points
        self._random = np.random.default_rng(seed)
        self._root = self._build(np.arange(len(points)))

    def _build(self, members: np.ndarray):
        if len(members) <= LEAF:
            return np.sort(members)
        vantage = int(self._random.choice(members))
        gap = _distance(self.points[members] @ self.points[vantage])
        order = np.argpartition(gap, len(members) // 2)
        halves = []
        for part in np.split(order, [len(members) // 2]):
            halves.append((gap[part].min(), gap[part].max(), self._build(members[part])))
        return vantage, halves

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float) -> np.ndarray:
        """Positions of the ``k`` nearest points of each unit vector, -1 where there are fewer.

        ``own``: the labels that each query must not find, compared with ``self.labels``.
        Ties go to the smaller position.
        """
        self._queries, self._own, self._factor = queries, own, factor
        self._score = np.full((len(queries), k), -np.inf)
        self._found = np.full((len(queries), k), len(self.points))
        if len(queries) and len(self.points):
            self._visit(self._root, np.arange(len(queries)))
        return np.where(np.isfinite(self._score), self._found, -1)

    labels: np.ndarray

    def _visit(self, node, rows: np.ndarray) -> None:
        if isinstance(node, np.ndarray):
            score = np.round(self._queries[rows] @ self.points[node].T, DIGITS)
            score[self._own[rows, None] == self.labels[node]] = -np.inf
            better = ((score >= self._score[rows, -1:]) & np.isfinite(score)).any(1)
            rows, score = rows[better], score[better]
            score = np.hstack((self._score[rows], score))
            found = np.hstack((self._found[rows], np.broadcast_to(node, (len(rows), len(node)))))
            order = np.lexsort((found, -score), axis=1)[:, : self._score.shape[1]]
            self._score[rows], self._found[rows] = np.take_along_axis(score, order, 1), np.take_along_axis(found, order, 1)
            return
        vantage, halves = node
        away = _distance(self._queries[rows] @ self.points[vantage])
        least = np.column_stack([np.maximum(0, np.maximum(low - away, away - high)) for low, high, _ in halves])
        nearer = np.where(least[:, 0] == least[:, 1], away > halves[0][1], least[:, 1] < least[:, 0]).astype(int)
        for turn in (0, 1):
            for side in (0, 1):
                mine = nearer == (side if turn == 0 else 1 - side)
                farthest = _distance(self._score[rows[mine], -1])
                left = rows[mine][least[mine, side] <= self._factor * farthest + 1e-9]
                if len(left):
                    self._visit(halves[side][2], left)


def _distance(cosine: np.ndarray) -> np.ndarray:
    """Euclidean distance of unit vectors; infinite for a score of minus infinity."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(-1) / (np.sqrt((a * a).sum(-1)) * np.sqrt((b * b).sum(-1)))


def nearest_neighbours(
    df: DataFrame, vector: str, row_id: str, is_query: Column, k: int = 5, factor: float = 0.7, shard_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest rows of every query row: query_id, rank (from 1), neighbour_id, score.

    ``score`` is the cosine of the original vectors in double precision; ties go to the
    smaller id.  A row never finds rows of its own id.  Vectors that are null, zero or have
    null or non-finite components take no part, nor do rows without an id; vectors of
    different lengths aren't compared.  Repeats of an id with the same vector count once; an
    id with several vectors is found by the best of them.
    """
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    rows = df.where(sound & F.col(row_id).isNotNull()).select(
        F.col(row_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("size"), is_query.alias("asks"),
    )
    shards = max(1, -(-rows.count() // shard_rows))
    points = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "size", F.lit(0).alias("kind"), "id", "vector")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = rows.where("asks").select(every.alias("shard"), "size", F.lit(1).alias("kind"), "id", "vector")
    dealt = points.unionByName(asked).repartition(shards, "shard", "size").sortWithinPartitions("shard", "size", "kind", "id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, vectors, tree, originals = None, [], [], None, None
        for batch in batches:
            key = np.column_stack([batch.column(c).to_numpy() for c in ("shard", "size", "kind")])
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
            for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
                if high == low:
                    continue
                part = batch.slice(low, high - low)
                number, values = part.column("id").to_numpy(), _rows(part.column("vector"))
                if tuple(key[low, :2]) != group:
                    group, ids, vectors, tree = tuple(key[low, :2]), [], [], None
                if key[low, 2] == 0:
                    ids.append(number)
                    vectors.append(values)
                    continue
                if tree is None:
                    labels, originals = np.concatenate(ids or [number[:0]]), np.concatenate(vectors or [values[:0]])
                    fresh = np.ones(len(labels), bool)
                    fresh[1:] = (labels[1:] != labels[:-1]) | (originals[1:] != originals[:-1]).any(1)
                    labels, originals = labels[fresh], originals[fresh]
                    tree = VantageTree(originals / np.sqrt((originals * originals).sum(1, keepdims=True)))
                    tree.labels = labels
                found = tree.search(values / np.sqrt((values * values).sum(1, keepdims=True)), number, k, factor)
                asking, place = np.nonzero(found >= 0)
                hit = found[asking, place]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number[asking]), pa.array(tree.labels[hit]), pa.array(_cosine(values[asking], originals[hit]))],
                    ["query_id", "neighbour_id", "score"],
                )

    found = dealt.mapInArrow(search, "query_id long, neighbour_id long, score double")
    found = found.groupBy("query_id", "neighbour_id").agg(F.max("score").alias("score"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "score")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest stored vectors of every fiftieth vector."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    found = nearest_neighbours(vectors, "embedding", "vec_id", F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("neighbour_id", "vec_id")
