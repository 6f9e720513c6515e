"""Clustering vectors of integers around centroids, in exact arithmetic.

Each vector keeps its dot product with every centroid.  When centroids move, only
the components that changed are multiplied and added to the products.  The nearest
centroid follows from them without another look at the unchanged components.

Vectors stay in their partitions.  A round sends each task's totals by cluster and
component through a shuffle and collects one number for each; that size depends on
the number of centroids alone.  Rounds are kept in Spark's storage; a lost part is
worked out again from the table, as every step only maps rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from changefold.session import checkpointed

#: Components lie within this bound, so that distances fit 64 bits.
LARGEST = 2**27
#: After so many rounds the vectors are written, so that plans stay short.
ROUNDS_PER_TABLE = 10
KEPT = "values binary, dots binary, cluster int, distance long"


def numbers(column: pa.Array, dtype: str, width: int) -> np.ndarray:
    """A column of equally long binary values as rows of numbers."""
    if not len(column):
        return np.zeros((0, width), dtype)
    stops = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[stops[0] : stops[-1]].view(dtype).reshape(-1, width)


def binary(rows: np.ndarray) -> pa.Array:
    """The opposite: a binary value for each row of numbers."""
    stops = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(stops), pa.py_buffer(np.ascontiguousarray(rows))])


def product(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact dot products; as floats, which is faster, where these hold every sum exactly."""
    if len(vectors) and int(np.abs(vectors).max()) * int(np.abs(others).sum(axis=1).max(initial=0)) < 2**53:
        return (vectors.astype(float) @ others.T.astype(float)).astype(np.int64)
    return vectors.astype(np.int64) @ others.T


def whole_vectors(rows: DataFrame, column: str, dimensions: int, scale: int) -> DataFrame:
    """``rows`` with ``values``, the floor of ``scale`` times every component, for vectors that take part."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(column)
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(lists), dimensions), False))
            flat = batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
            with np.errstate(over="ignore", invalid="ignore"):
                steps = np.floor(flat * scale)  # nulls are NaN
                good = (np.abs(steps) < LARGEST).all(axis=1)
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([*kept.drop_columns([column]).columns, binary(steps[good].astype("<i4"))], names=names)

    others = [field for field in rows.schema if field.name != column]
    names = [field.name for field in others] + ["values"]
    schema = rows.drop(column).schema.add("values", "binary")
    return rows.select(*[F.col(f"`{f.name}`") for f in others], column).mapInArrow(read, schema)


def cluster_vectors(rows: DataFrame, id_column: str, column: str, seed_order: Column, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256) -> DataFrame:
    """Each vector's cluster after some rounds of exact integer k-means.

    A vector's components are the floors of ``scale`` times those of ``column``.
    Vectors that are null, of another length than ``dimensions``, or that hold
    nulls, non-finite components or such as are 2**27 or more after scaling take no
    part.  The first centroids are the vectors with the smallest ``seed_order``
    (nulls last; equal ones by their components); fewer vectors give fewer
    clusters, an empty table an empty result.  Every round assigns each vector to
    the nearest centroid, the smaller number among equals, then moves each centroid
    that has vectors to the floor of their mean.  Repeated rows count as often as
    they come, and null ids are no exception.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid`` (the final centroid's components).
    """
    named = rows.select(F.col(id_column).alias("id"), F.col(column).alias("vector"), seed_order.alias("seed"))
    start = whole_vectors(named, "vector", dimensions, scale).persist(StorageLevel.MEMORY_AND_DISK)
    seeds = start.select("seed", "values").orderBy(F.col("seed").asc_nulls_last(), "values").limit(clusters).collect()
    centroids = np.array([np.frombuffer(row["values"], "<i4") for row in seeds], np.int64).reshape(-1, dimensions)
    count = len(centroids)
    identity = start.schema["id"].dataType.simpleString()

    def moved(moves: np.ndarray, centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Follow the centroids' moves and assign again."""
        lengths = (centroids**2).sum(axis=1)
        changes = np.count_nonzero(moves, axis=1)
        few = np.flatnonzero((changes > 0) & (changes <= dimensions // 8))
        many = np.flatnonzero(changes > dimensions // 8)  # one product for all of them costs less

        def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = numbers(batch.column("values"), "<i4", dimensions)
                dots = np.zeros((len(values), count), np.int64)
                if "dots" in batch.schema.names:
                    dots += numbers(batch.column("dots"), "<i8", count)
                dots[:, many] += product(values, moves[many])
                for j in few:
                    places = np.flatnonzero(moves[j])
                    dots[:, j] += product(values[:, places], moves[j : j + 1, places])[:, 0]
                far = lengths - 2 * dots
                nearest = far.argmin(axis=1)
                distance = far[np.arange(len(far)), nearest] + (values.astype(np.int64) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("values"), binary(dots), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                    ["id", "values", "dots", "cluster", "distance"],
                )

        return follow

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This task's sum of every component of every cluster; the last place counts vectors."""
        sums = np.zeros((count, dimensions + 1), np.int64)
        for batch in batches:
            values, cluster = numbers(batch.column("values"), "<i4", dimensions), batch.column("cluster").to_numpy()
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            if len(found):
                sums[found, :-1] += np.add.reduceat(values[order].astype(np.int64), first)
                sums[found, -1] += np.diff(np.append(first, len(order)))
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums[cluster, place])], ["cluster", "place", "total"])

    state, moves = start, centroids
    for done in range(rounds + 1):
        before = state
        state = before.mapInArrow(moved(moves, centroids), f"id {identity}, {KEPT}").persist(StorageLevel.MEMORY_AND_DISK)
        if done == rounds:
            break
        if done % ROUNDS_PER_TABLE == ROUNDS_PER_TABLE - 1:
            state = checkpointed(state)
        sums = np.zeros((count, dimensions + 1), np.int64)
        parts = state.select("values", "cluster").mapInArrow(totals, "cluster long, place long, total long")
        for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
            sums[row["cluster"], row["place"]] = row["total"]
        before.unpersist()
        filled = sums[:, -1] > 0
        after = centroids.copy()
        after[filled] = sums[filled, :-1] // sums[filled, -1:]
        moves, centroids = after - centroids, after

    far = {row["cluster"]: row["total"] for row in state.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    ends = [(j, far[j], sum(far.values()), centroids[j].tolist()) for j in far]
    ends = state.sparkSession.createDataFrame(ends, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    assigned = checkpointed(state.select(F.col("id").alias(id_column), "cluster", "distance"))
    state.unpersist()
    return assigned.join(F.broadcast(ends), "cluster").select(
        id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
