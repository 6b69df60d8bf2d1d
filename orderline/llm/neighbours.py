"""Nearest neighbours by collision-counting hashing over single projections."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 128
MISSED = 1.65  # standard deviations below the expected collisions at which a vector still counts: about 5 % of neighbours are missed
GROWTH = 1.15  # of the radius from one round to the next
HEAD_START = 0.8  # of the last query's final radius, where the next one begins
SHARD_ROWS = 20_000

_FOUND = "query_id long, vec_id long, score double"


def collision_threshold(projections: int) -> int:
    """Collisions that a vector at distance r reaches, but for a few in a hundred, when windows reach r to either side.

    The difference of two vectors along a random direction is normal with
    their distance as deviation, so one projection collides with probability
    P(|N| <= 1).
    """
    p = math.erf(1 / math.sqrt(2))
    return math.floor(projections * p - MISSED * math.sqrt(projections * p * (1 - p)))


class ProjectionIndex:
    """Vectors of one shard, sorted along each of several random directions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int = PROJECTIONS, seed: int = 5):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], projections))
        places = vectors @ self.directions
        self.order = np.argsort(places, axis=0).T.astype(np.int32).copy()
        self.sorted = np.sort(places, axis=0).T.copy()
        self.threshold = collision_threshold(projections)
        self.first_radius = 0.0

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, float]]:
        """The ``k`` nearest found, with their distances.

        Windows around the query grow together over all arrays, and each
        round counts only the rows that they newly take in.  Vectors in
        enough windows are measured.  The search ends when ``k`` measured
        ones with different ids lie within the radius, or all have been.  The radius starts near
        the one that the query before ended with, which saves most rounds; a
        start too wide only measures more vectors.
        """
        n = len(self.ids)
        centre = query @ self.directions
        counts, known = np.zeros(n, np.int16), np.zeros(n, bool)
        left = np.array([np.searchsorted(row, c) for row, c in zip(self.sorted, centre)])
        right, distance = left.copy(), np.full(n, np.inf)
        known[self.ids == query_id] = True
        radius = self.first_radius or max(np.abs(self.sorted[:, [0, -1]] - centre[:, None]).max() / 64, 1e-12)
        while True:
            for row, order, at, c in zip(self.sorted, self.order, range(len(centre)), centre):
                a, b = np.searchsorted(row, [c - radius, np.nextafter(c + radius, np.inf)])
                a, b = min(a, left[at]), max(b, right[at])
                counts[order[a : left[at]]] += 1
                counts[order[right[at] : b]] += 1
                left[at], right[at] = a, b
            fresh = np.flatnonzero((counts >= self.threshold) & ~known)
            distance[fresh] = np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1))
            known[fresh] = True
            if known.all() or len(np.unique(self.ids[distance <= radius])) >= k:
                break
            radius *= GROWTH
        self.first_radius = radius * HEAD_START
        near = np.flatnonzero(np.isfinite(distance))
        near = near[np.lexsort((self.ids[near], distance[near]))]
        near = near[np.sort(np.unique(self.ids[near], return_index=True)[1])[:k]]  # an id counts once, by its nearest vector
        return [(int(self.ids[i]), float(distance[i])) for i in near]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is there, not zero, and has finite components only."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vec_id is not null").where(F.coalesce(fine, F.lit(False)) & F.exists("embedding", lambda x: x != 0)).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))


def _search_shards(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Search of sorted rows ``(length, shard, asks, vec_id, embedding)``: the vectors of a shard come first, then its queries, batch by batch."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, stored, index = None, [], None
        for batch in batches:
            found = []
            for (length, number, asks), rows in batch.groupby(["length", "shard", "asks"], sort=False):
                if (length, number) != shard:
                    shard, stored, index = (length, number), [], None
                if not asks:
                    stored.append(rows)
                elif stored:
                    if index is None:
                        data = pd.concat(stored)
                        index = ProjectionIndex(data.vec_id.to_numpy(), np.stack(data.embedding.to_numpy()))
                    found += [(query_id, *near) for query_id, query in zip(rows.vec_id, rows.embedding) for near in index.search(query_id, query, k)]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each of ``queries`` the ``k`` nearest rows of ``vectors`` found, by Euclidean distance.

    Both hold ``(vec_id, embedding)``.  Vectors are dealt to shards of bounded
    size, each once, and every query passes through every shard; the nearest
    of all shards remain.  Repeated rows count once.  Where different vectors
    share an id, it is as near as the nearest of them, for queries and
    neighbours alike.  A row is no neighbour of the query with its own
    ``vec_id``, and vectors of another length than the query's are none
    either.  Unusable vectors take no part.
    """
    shards = 1 + vectors.count() // SHARD_ROWS
    stored = usable(vectors).distinct().select("*", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"))
    asked = usable(queries).distinct().select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"))
    rows = stored.union(asked).select(F.size("embedding").alias("length"), "shard", "asks", "vec_id", "embedding")
    sorted_rows = rows.repartition("length", "shard").sortWithinPartitions("length", "shard", "asks", "vec_id")  # the order bears on where each search starts
    found = sorted_rows.mapInPandas(_search_shards(k), _FOUND).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
