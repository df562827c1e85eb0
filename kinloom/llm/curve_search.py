"""Approximate nearest neighbours along several shifted Hilbert curves.

1. Equal vectors become one point, which keeps its smallest ids.
2. Each curve has a random projection and shift of its own. It orders all points by their place on the Hilbert curve
   through the projected space, and this order is cut into blocks of near-equal numbers of points.
3. A query goes to its own block on each curve and to those up to ``width`` blocks away. There it is compared exactly with
   every point; the best of all blocks and curves are merged.

The width is not guessed. A sample of the queries is compared with all points, and the narrowest width that
reaches ``recall`` of their true neighbours is taken. Vectors with some structure need few blocks; vectors
spread evenly in all directions have no order that brings neighbours together, and need many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinloom.session import written

CURVES, AXES, BITS, SEED = 4, 8, 6, 20240607
BLOCK = 4096
# Points that the projections' scales are fitted on, and queries that the width is fitted on.
FITTED, TRIED = 10_000, 200
# Queries compared with a block at once.
BATCH = 256


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers (0 to 2**bits - 1 on every axis)."""
    x, axes, one = cells.astype(np.uint64).T.copy(), cells.shape[1], np.uint64(1)
    for level in range(bits - 1, 0, -1):
        bit = one << np.uint64(level)
        lower = bit - one
        for axis in range(axes):
            inside = (x[axis] & bit) != 0
            swapped = np.where(inside, np.uint64(0), (x[0] ^ x[axis]) & lower)
            x[0] ^= np.where(inside, lower, swapped)
            x[axis] ^= swapped
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turned = np.zeros(len(cells), np.uint64)
    for level in range(bits - 1, 0, -1):
        bit = one << np.uint64(level)
        turned ^= np.where((x[-1] & bit) != 0, bit - one, np.uint64(0))
    x ^= turned
    place = np.zeros(len(cells), np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            place = (place << one) | ((x[axis] >> np.uint64(level)) & one)
    return place


@dataclass
class Curves:
    """Projections, the sample's sorted coordinates on them, and shifts, for all curves."""

    projections: np.ndarray
    coordinates: np.ndarray
    shifts: np.ndarray
    blocks: list[np.ndarray] | None = None

    @classmethod
    def fitted(cls, sample: np.ndarray, seed: int = SEED) -> Curves:
        random, axes = np.random.default_rng(seed), min(AXES, sample.shape[1])
        projections = np.stack([np.linalg.qr(random.standard_normal((sample.shape[1], axes)))[0] for _ in range(CURVES)])
        return cls(projections, np.sort(np.einsum("nd,cda->can", sample, projections), axis=2), random.random((CURVES, axes)))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """(curves, vectors): the Hilbert place, then 15 bits that tell apart points of one cell."""
        mixed = (np.ascontiguousarray(vectors).view(np.uint64) * np.arange(1, 2 * vectors.shape[1], 2, dtype=np.uint64)).sum(axis=1)
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)
        found = []
        for projection, known, shift in zip(self.projections, self.coordinates, self.shifts):
            placed = vectors @ projection
            ranks = np.stack([np.searchsorted(k, p) / len(k) for k, p in zip(known, placed.T)], axis=1)
            cells = np.minimum((ranks + shift) / 2 * (1 << BITS), (1 << BITS) - 1)
            found.append(((hilbert_place(cells, BITS) << np.uint64(15)) | mixed).astype(np.int64))
        return np.stack(found)

    def blocks_of(self, vectors: np.ndarray) -> np.ndarray:
        """(curves, vectors): the block of each curve that a vector belongs to."""
        return np.stack([np.searchsorted(ends, keys, "right") for ends, keys in zip(self.blocks, self.keys(vectors))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _closest(queries: np.ndarray, points: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, its ``k`` closest points and all as close as the last of them, their exact distances)."""
    sizes = np.einsum("nd,nd->n", points, points)
    for start in range(0, len(queries), BATCH):
        some = queries[start:start + BATCH]
        rough = sizes - 2 * some @ points.T
        last = np.partition(rough, min(k, len(points)) - 1, axis=1)[:, min(k, len(points)) - 1]
        slack = 1e-9 * (sizes.max() + np.einsum("nd,nd->n", some, some))
        for i, near in enumerate(rough <= (last + slack)[:, None]):
            at = np.flatnonzero(near)
            yield start + i, at, np.sqrt(((points[at] - some[i]) ** 2).sum(axis=1))


def _fit_blocks(points: DataFrame, curves: Curves, n: int) -> None:
    """Cut each curve where its blocks end, so that they hold about ``BLOCK`` points each."""
    blocks = -(-n // BLOCK)
    curves.blocks = [np.zeros(0, np.int64)] * CURVES
    if blocks == 1:
        return

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = curves.keys(_matrix(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(CURVES), batch.num_rows)), pa.array(found.ravel())], ["curve", "key"])

    shares = [i / blocks for i in range(1, blocks)]
    ends = points.select("vector").mapInArrow(keys, "curve long, key long").groupBy("curve").agg(
        F.percentile_approx("key", shares, max(10_000, 20 * blocks)).alias("ends"))
    for row in ends.collect():
        curves.blocks[row["curve"]] = np.array(row["ends"])


def _fit_width(points: DataFrame, curves: Curves, k: int, recall: float) -> int:
    """The fewest blocks to either side that reach ``recall`` of the true neighbours of a sample of the queries."""
    sample = points.where("asked").orderBy(F.xxhash64("vector"), "point").limit(TRIED).select("point", "vector").collect()
    if not sample:
        return 0
    tried = np.array([r["vector"] for r in sample], np.float64)
    home, numbers = curves.blocks_of(tried), np.array([r["point"] for r in sample])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1))
            away = np.abs(curves.blocks_of(vectors)[:, None] - home[:, :, None]).min(axis=0)
            own = batch.column(0).to_numpy()
            rows = [(q, d, int(away[q, at])) for q, near, distances in _closest(tried, vectors, k + 1)
                    for at, d in zip(near, distances) if own[at] != numbers[q]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["query", "distance", "away"])

    best = Window.partitionBy("query").orderBy("distance", "away")
    found = (points.select("point", "vector").mapInArrow(compare, "query long, distance double, away long")
             .withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k).groupBy("away").count().orderBy("away").collect())
    reached = np.cumsum([r["count"] for r in found])
    return found[int(np.searchsorted(reached, recall * reached[-1]))]["away"] if found else 0


def _search_blocks(points: DataFrame, curves: Curves, width: int, k: int) -> DataFrame:
    """(point, distance, id): for each query point the ``k`` nearest ids of every block that it goes to."""
    last = [len(ends) for ends in curves.blocks]
    names = ["cell", "asked", "point", "vector", "ids"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, asked = curves.blocks_of(_matrix(batch.column(2))), np.flatnonzero(batch.column(0).to_numpy(zero_copy_only=False))
            for curve, blocks in enumerate(home):
                for shift in [None, *range(-width, width + 1)]:
                    rows = np.arange(len(blocks)) if shift is None else asked
                    to = blocks[rows] + (shift or 0)
                    here = (to >= 0) & (to <= last[curve])
                    part = batch.take(pa.array(rows[here]))
                    yield pa.RecordBatch.from_arrays([pa.array((curve << 40) + to[here]), pa.array(np.full(here.sum(), shift is not None)),
                                                      *part.columns[1:]], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, vectors, ids = None, [], None, []
        for batch in batches:
            cells = batch.column(0).to_numpy()
            key = cells * 2 + batch.column(1).to_numpy(zero_copy_only=False)
            for start, end in zip(starts := np.flatnonzero(np.diff(key, prepend=-1)), [*starts[1:], len(key)]):
                part = batch.slice(start, end - start)
                if cells[start] != cell:
                    cell, held, vectors = cells[start], [], None
                if not key[start] % 2:
                    held.append(part)
                    continue
                if vectors is None:
                    vectors = np.concatenate([_matrix(p.column(3)) for p in held]) if held else np.zeros((0, 0))
                    ids = [i for p in held for i in p.column(4).to_pylist()]
                if not len(vectors):
                    continue
                number, rows = part.column(2).to_pylist(), []
                for q, near, distances in _closest(_matrix(part.column(3)), vectors, k):
                    best = sorted((d, i) for at, d in zip(near.tolist(), distances.tolist()) for i in ids[at])[:k]
                    rows += [(number[q], d, i) for d, i in best]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["point", "distance", "id"])

    types = {f.name: f.dataType.simpleString() for f in points.schema}
    dealt = points.select("asked", "point", "vector", "ids").mapInArrow(
        deal, f"cell long, asked boolean, point long, vector {types['vector']}, ids {types['ids']}")
    return dealt.repartition("cell").sortWithinPartitions("cell", "asked").mapInArrow(compare, "point long, distance double, id long")


def nearest(vectors: DataFrame, asked: str, k: int = 10, recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` vectors found nearest to each row for which ``asked`` holds.

    ``vectors`` has ``id`` and ``vector``; ``asked`` is an SQL condition on ``id``. ``score`` is the Euclidean distance in
    double precision. Equally near ones follow by smaller id. A query is not its own neighbour, and with fewer than ``k``
    other rows all of them return.

    Vectors must be complete and of one length; other columns are ignored. Rows without an id and zero vectors take no
    part. Repeated rows count once. If one id has several vectors, each is a candidate, and the id's queries are answered by
    the vector that is nearest to anything. Without vectors or queries the result is empty.
    """
    rows = (vectors.where(F.col("id").isNotNull() & F.exists("vector", lambda v: v != 0))
            .select(F.col("id").cast("long").alias("id"), "vector", F.coalesce(F.expr(asked), F.lit(False)).alias("asked")).distinct())
    rows = written(rows, "vectors")
    # A query drops its own id in the end, so one more is kept everywhere. Large groups shrink before they are shuffled.
    first = F.row_number().over(Window.partitionBy("vector", "asked").orderBy("id"))
    points = (rows.withColumn("_n", first).where(F.col("_n") <= k + 1).groupBy("vector")
              .agg(F.array_sort(F.collect_list("id")).alias("ids"), F.bool_or("asked").alias("asked")))
    points = written(points.select(F.monotonically_increasing_id().alias("point"), "vector", F.slice("ids", 1, k + 1).alias("ids"), "asked"), "points")
    n = points.count()
    if not n:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = points.orderBy(F.xxhash64("vector"), "point").limit(FITTED).select("vector").collect()
    curves = Curves.fitted(np.array([r["vector"] for r in sample], np.float64))
    _fit_blocks(points, curves, n)
    found = _search_blocks(points, curves, _fit_width(points, curves, k, recall), k + 1).distinct()

    nearer = F.row_number().over(Window.partitionBy("point").orderBy("distance", "id"))
    best = (found.withColumn("_n", nearer).where(F.col("_n") <= k + 1).groupBy("point")
            .agg(F.array_sort(F.collect_list(F.struct("distance", "id"))).alias("best")))
    queries = rows.where("asked").join(points.where("asked").select("vector", "point"), "vector").join(best, "point")
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("id")), 1, k)
    answers = queries.groupBy("id").agg(F.min(others).alias("best"))
    return answers.select(F.col("id").alias("query_id"), F.posexplode("best").alias("_rank", "_found")).select(
        "query_id", (F.col("_rank") + 1).alias("rank"), F.col("_found.id").alias("vec_id"), F.col("_found.distance").alias("score"))
