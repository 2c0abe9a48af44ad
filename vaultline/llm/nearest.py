"""The exact nearest neighbours of a set of query vectors among all vectors, as a blocked matrix join.

Queries and candidates are laid out as the rows and columns of a grid, and each tile of the grid is one task. A task
holds its queries and lets its candidates stream past. Both are rounded to whole numbers from -127 to 127. Their
products estimate every inner product, and the rounding errors bound how far an estimate can be off. Only pairs that could
still be among a query's best are computed again from the original vectors. Each task keeps the best of every query;
those of all tasks are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.vectors import as_matrix, finite, usual_length

#: Queries that a task holds, and candidates that pass them, at most on average.
QUERIES, CANDIDATES = 1 << 15, 1 << 20
#: A tile isn't made smaller than this for the sake of more tasks.
FEWEST = 1024
#: Queries in one product, pairs in one exact computation.
_ROWS, _PAIRS = 256, 1 << 14


@dataclass(frozen=True)
class Rounded:
    """Vectors as whole numbers times a scale, with the length of each vector and of its rounding error."""

    whole: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Rounded:
        scale = np.abs(vectors).max(1) / 127
        whole = np.rint(vectors / scale[:, None]).astype(np.int8)
        return cls(whole, scale, np.linalg.norm(vectors, axis=1),
                   np.linalg.norm(vectors - whole * scale[:, None], axis=1))

    def __getitem__(self, rows: slice) -> Rounded:
        return Rounded(self.whole[rows], self.scale[rows], self.length[rows], self.error[rows])


def product_bounds(one: Rounded, other: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Estimates of all inner products, and how far each can be off."""
    # Products of whole numbers are exact in 32-bit floats up to this many components.
    exact = np.float32 if one.whole.shape[1] <= 1024 else np.float64
    near = (one.whole.astype(exact) @ other.whole.T.astype(exact)).astype(np.float64)
    near *= one.scale[:, None]
    near *= other.scale
    reach = one.length + one.error
    # The last part covers the rounding of the estimate and of the bound themselves.
    off = np.column_stack([one.error, reach, 1e-12 * reach]) @ np.stack([other.length, other.error, other.length])
    return near, off


class BestOf:
    """The ``k`` best candidates of each query so far, best first; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.rounded, self.k = ids, vectors, Rounded.of(vectors), k
        self.score = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Let a batch of candidates compete for a place."""
        rounded = Rounded.of(vectors)
        for low in range(0, len(self.ids), _ROWS):
            rows = slice(low, low + _ROWS)
            near, off = product_bounds(self.rounded[rows], rounded)
            near[self.ids[rows, None] == ids] = -np.inf
            may = (near + off >= self.score[rows, -1:]) & (near > -np.inf)
            many = np.flatnonzero(may.sum(1) > 4 * self.k)
            if len(many):  # the k-th best lower bound tells what can't win a place
                least = np.partition(near[many] - off[many], len(ids) - self.k, axis=1)[:, len(ids) - self.k, None]
                may[many] &= near[many] + off[many] >= least
            query, candidate = np.nonzero(may)
            score = np.concatenate([np.zeros(0), *(
                (self.vectors[low + query[i:i + _PAIRS]] * vectors[candidate[i:i + _PAIRS]]).sum(1)
                for i in range(0, len(query), _PAIRS))]) + 0.0
            self._merge(rows, query, ids[candidate], score)

    def _merge(self, rows: slice, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        n = len(self.ids[rows])
        query = np.concatenate([np.repeat(np.arange(n), self.k), query])
        ids, score = np.concatenate([self.found[rows].ravel(), ids]), np.concatenate([self.score[rows].ravel(), score])
        order = np.lexsort([ids, -score, query])
        place = np.arange(len(order)) - np.searchsorted(query[order], np.arange(n))[query[order]]
        best = order[place < self.k]
        self.found[rows], self.score[rows] = ids[best].reshape(n, -1), score[best].reshape(n, -1)

    def rows(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.score > -np.inf)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(self.found[query, place]),
                                           pa.array(self.score[query, place])], ["query_id", "id", "score"])


def _search_tiles(k: int):
    """A function over a partition's rows (tile, candidate, id, vector), sorted by tile with its queries first."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, waiting, best = None, [], None
        for batch in batches:
            tiles, other = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("tile", "candidate"))
            cuts = [0, *np.flatnonzero((np.diff(tiles) != 0) | (np.diff(other.astype(np.int8)) != 0)) + 1, len(tiles)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if low == high:
                    continue
                if tiles[low] != tile:
                    if best:
                        yield best.rows()
                    tile, waiting, best = tiles[low], [], None
                part = batch.slice(low, high - low)
                ids, vectors = part.column("id").to_numpy(), as_matrix(part.column("vector"))
                if not other[low]:
                    waiting.append((ids, vectors))
                elif waiting or best:
                    best = best or BestOf(*map(np.concatenate, zip(*waiting)), k)
                    waiting = []
                    best.meet(ids, vectors)
        if best:
            yield best.rows()

    return search


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                       queries: int = QUERIES, candidates: int = CANDIDATES) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: query_id, rank (from 1), the key, score.

    Every row with another key than the query's is a candidate, also one that repeats a key. If several queries share
    a key, the one with the greatest vector counts. Rows take no part if their key is null, or their vector is null,
    zero, of another length than most, or holds a null or non-finite component. Equally near rows come by key.
    ``queries`` and ``candidates`` bound a tile and so the memory and time of a task.
    """
    spark = rows.sparkSession
    kind = "array<float>" if rows.schema[vector].dataType.simpleString() == "array<float>" else "array<double>"
    fit = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(kind).alias("vector"),
                      F.coalesce(is_query, F.lit(False)).alias("query"))
    fit = fit.where(F.col("id").isNotNull() & finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    fit = fit.where(F.size("vector") == usual_length(fit, "vector"))
    asked = fit.where("query").groupBy("id").agg(F.max("vector").alias("vector"))
    n, n_asked = fit.count(), asked.count()
    down = max(1, math.ceil(n_asked / queries))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    across = max(1, math.ceil(n / candidates), min(math.ceil(tasks / down), math.ceil(n / FEWEST)))

    def place(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    grid = (asked.select(F.lit(False).alias("candidate"), "id", "vector", place(down).alias("row"), every(across).alias("column"))
            .unionByName(fit.select(F.lit(True).alias("candidate"), "id", "vector", place(across).alias("column"),
                                    every(down).alias("row"))))
    tiles = grid.select((F.col("row") * across + F.col("column")).alias("tile"), "candidate", "id", "vector")
    found = (tiles.repartitionById(min(down * across, 100_000), "tile").sortWithinPartitions("tile", "candidate")
             .mapInArrow(_search_tiles(k), "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", rank.alias("rank"), F.col("id").alias(key), "score").where(F.col("rank") <= k)
