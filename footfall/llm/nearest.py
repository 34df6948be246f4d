"""Exact nearest neighbours of a set of query vectors among all vectors, as a block matrix join.

Candidates and queries are packed into tiles: matrices of 8-bit integers with one scale per vector. Tiles meet in an
equi-join on the cells of a grid, so every query tile meets every candidate tile once and the work spreads over all
tasks. The integer product of two tiles gives each distance up to a known rounding error; only pairs that could still
be among a query's nearest are computed again from the original values in double precision. Heaps keep the best.

Vectors that are null or zero, or hold null or non-finite components, take no part. Vectors of different length never
meet. A vector is no neighbour of its own id. Ties go to the smaller id. Repeated
rows count once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE = 2048
#: Cells of the grid, at least, and for each core of the cluster.
LEAST_CELLS, CELLS_PER_CORE = 64, 4
#: Candidates for each query that the grid's shape assumes; another ratio only costs some more shuffling.
CANDIDATES_PER_QUERY = 100

_TILE_TYPE = "dim int, tile long, ids array<long>, vectors binary"


def _tiles(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Usable vectors packed into matrices of at most ``TILE`` rows of one length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, dict[tuple[int, bytes], np.ndarray]] = {}

        def tile(dim: int) -> pa.RecordBatch:
            rows = held.pop(dim)
            ids, matrix = tuple(i for i, _ in rows), np.stack(list(rows.values()))
            return pa.RecordBatch.from_arrays([pa.array([dim], pa.int32()), pa.array([hash(ids)], pa.int64()), pa.array([list(ids)], pa.list_(pa.int64())), pa.array([matrix.tobytes()], pa.binary())], ["dim", "tile", "ids", "vectors"])

        for batch in batches:
            flat = batch.column(1)
            for i, vector_id in enumerate(batch.column(0).to_pylist()):
                if vector_id is None or not flat[i].is_valid or not len(flat[i]) or flat[i].values.null_count:
                    continue
                row = flat[i].values.to_numpy().astype(np.float64)
                if np.isfinite(row).all() and row.any():
                    held.setdefault(len(row), {})[vector_id, row.tobytes()] = row
                    if len(held[len(row)]) == TILE:
                        yield tile(len(row))
        for dim in list(held):
            yield tile(dim)

    return vectors.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")).mapInArrow(pack, _TILE_TYPE)


def _quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their scales, and the length of what rounding took from each row."""
    scale = np.abs(x).max(axis=1) / 127
    small = np.rint(x / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(x - small * scale[:, None], axis=1)


def grid(cores: int) -> tuple[int, int]:
    """Parts of the candidates and of the queries. Each side is copied once for every part of the other, so the smaller
    side is cut into fewer parts."""
    cells = max(LEAST_CELLS, CELLS_PER_CORE * cores)
    query_parts = max(1, round((cells / CANDIDATES_PER_QUERY) ** 0.5))
    return -(-cells // query_parts), query_parts


class _Nearest:
    """The k nearest candidates met so far by each query of a tile, as heaps with the farthest on top."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.small, self.scale, self.error = _quantise(vectors)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        small, scale, error = _quantise(vectors)
        # Products of 8-bit values add up exactly in 32-bit floats for up to 1040 components, in doubles beyond.
        exact = np.float32 if vectors.shape[1] <= 1040 else np.float64
        product = (self.small.astype(exact) @ small.T.astype(exact)) * self.scale[:, None] * scale
        a, b = self.small * self.scale[:, None], small * scale[:, None]
        middle = np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * product, 0))
        # Besides the rounding to 8 bits, allow for that of this line's own arithmetic.
        norms = np.linalg.norm(a, axis=1)[:, None] + np.linalg.norm(b, axis=1)
        slack = self.error[:, None] + error + 1e-3 * norms
        other = self.ids[:, None] != ids
        for q, heap in enumerate(self.heaps):
            near, far = middle[q] - slack[q], middle[q] + slack[q]
            limit = -heap[0][0] if len(heap) == self.k else np.inf
            if other[q].sum() > self.k:
                limit = min(limit, np.partition(far[other[q]], self.k - 1)[self.k - 1])
            left = np.flatnonzero(other[q] & (near <= limit))
            distance = np.sqrt(((vectors[left] - self.vectors[q]) ** 2).sum(axis=1))
            for d, i in zip(distance.tolist(), ids[left].tolist()):
                if (-d, -i) in heap:
                    continue
                if len(heap) < self.k:
                    heapq.heappush(heap, (-d, -i))
                elif (-d, -i) > heap[0]:
                    heapq.heapreplace(heap, (-d, -i))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors by Euclidean distance of every row where ``is_query`` holds: query_id, rank (from 1),
    vec_id, score (the distance)."""
    parts, query_parts = grid(vectors.sparkSession.sparkContext.defaultParallelism)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    candidates = _tiles(vectors, id_col, vector_col).select("*", F.pmod("tile", F.lit(parts)).alias("part"), every(query_parts).alias("query_part"))
    queries = _tiles(vectors.where(is_query), id_col, vector_col).toDF("dim", "query_tile", "query_ids", "query_vectors")
    queries = queries.select("*", every(parts).alias("part"), F.pmod("query_tile", F.lit(query_parts)).alias("query_part"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: tuple[int, _Nearest] | None = None

        def best(state: _Nearest) -> pa.RecordBatch:
            rows = [(int(q), -i, -d) for q, heap in zip(state.ids, state.heaps) for d, i in heap]
            return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                if current is None or current[0] != row["query_tile"]:
                    if current:
                        yield best(current[1])
                    current = row["query_tile"], _Nearest(np.array(row["query_ids"]), np.frombuffer(row["query_vectors"]).reshape(-1, row["dim"]), k)
                current[1].meet(np.array(row["ids"]), np.frombuffer(row["vectors"]).reshape(-1, row["dim"]))
        if current:
            yield best(current[1])

    met = candidates.join(queries, ["dim", "part", "query_part"]).sortWithinPartitions("query_tile").select("dim", "ids", "vectors", "query_tile", "query_ids", "query_vectors")
    found = met.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
