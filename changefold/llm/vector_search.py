"""Exact top-k inner products by block-at-a-time pruning.

Vectors lie in blocks by ranges of their ids.  A block knows the largest and
smallest value of every component (its terms), which bound the score that any of
its vectors can reach with a query.  Per query, blocks are scored in descending
order of their bounds until the next bound is below the k-th best score.

Blocks are packed in groups, queries in batches; each pair of a group and a
batch is one piece of work and returns at most k rows a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.session import checkpointed

BLOCK = 512
GROUP = 8192
BATCH = 2048
NO_ID = np.iinfo(np.int64).max


def packed(vectors: DataFrame, rows_each: int) -> DataFrame:
    """Rows ``(row_id, vec_id, values)`` packed into matrices of up to ``rows_each`` rows.

    Matrices have the type double, which holds whole numbers below 2**53 exactly.
    """

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, np.ndarray]] = []

        def pack() -> pa.RecordBatch:
            width = max(len(v) for _, _, v in held)
            matrix = np.zeros((len(held), width))
            for row, (_, _, v) in zip(matrix, held):
                row[: len(v)] = v
            rows, ids = (np.array(x, np.int64).tobytes() for x in list(zip(*held))[:2])
            return pa.RecordBatch.from_pydict({"rows": [rows], "ids": [ids], "width": pa.array([width], pa.int32()), "matrix": [matrix.tobytes()]})

        for batch in batches:
            ids = batch.column("vec_id").to_pylist()
            for row, vec_id, values in zip(batch.column("row_id").to_pylist(), ids, batch.column("values")):
                held.append((row, NO_ID if vec_id is None else vec_id, values.values.to_numpy(zero_copy_only=False)))
                if len(held) == rows_each:
                    yield pack()
                    held.clear()
        if held:
            yield pack()

    return vectors.select("row_id", "vec_id", "values").mapInArrow(matrices, "rows binary, ids binary, width int, matrix binary")


def best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id and then by row."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((rows[at], ids[at], -scores[at]))][:k]


def search_group(queries: np.ndarray, own_rows: np.ndarray, matrix: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[tuple]:
    """``(query's place, candidate's place, score)`` of each query's ``k`` best vectors in a group."""
    blocks = [slice(s, s + BLOCK) for s in range(0, len(matrix), BLOCK)]
    highest = np.stack([matrix[b].max(axis=0) for b in blocks], axis=1)
    lowest = np.stack([matrix[b].min(axis=0) for b in blocks], axis=1)
    bounds = np.maximum(queries, 0) @ highest + np.minimum(queries, 0) @ lowest
    order = np.argsort(-bounds, axis=1, kind="stable")
    found = [(np.empty(0), np.empty(0, np.int64))] * len(queries)
    kth = np.full(len(queries), -np.inf)
    for turn in range(len(blocks)):
        turns = order[:, turn]
        going = bounds[np.arange(len(queries)), turns] >= kth
        if not going.any():
            break
        for b in np.unique(turns[going]):
            asking = np.flatnonzero(going & (turns == b))
            scores = queries[asking] @ matrix[blocks[b]].T
            places = np.arange(len(matrix))[blocks[b]]
            for q, row in zip(asking, scores):
                hopeful = (row >= kth[q]) & (rows[places] != own_rows[q])
                s, p = np.concatenate([found[q][0], row[hopeful]]), np.concatenate([found[q][1], places[hopeful]])
                top = best(s, ids[p], rows[p], k)
                found[q] = s[top], p[top]
                if len(top) == k:
                    kth[q] = s[top[-1]]
    return [(q, p, s) for q, (scores, places) in enumerate(found) for s, p in zip(scores.tolist(), places.tolist())]


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows.

    ``vectors`` has ``vec_id`` (an integer) and ``values``, an array of whole
    numbers as double; scores are exact below 2**53.  Rows whose array is null, empty or
    has a null or non-finite value take no part; shorter arrays count as filled with
    zeros.  Ties go to the smaller ``vec_id``, null last.  A repeated row is a
    vector, and a query, of its own.
    """
    whole = F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "values", is_query.alias("asks")).filter((F.size("values") > 0) & whole)
    rows = checkpointed(rows.repartitionByRange("vec_id").sortWithinPartitions("vec_id").withColumn("row_id", F.monotonically_increasing_id()))
    groups = checkpointed(packed(rows, GROUP).withColumn("group", F.monotonically_increasing_id()))
    numbers = groups.agg(F.collect_list("group").alias("numbers"))
    batches = packed(rows.filter("asks").coalesce(8), BATCH).select(*(F.col(c).alias(f"q_{c}") for c in ("rows", "ids", "width", "matrix")))
    asked = batches.withColumn("group", F.explode(numbers.scalar()))

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in (part.slice(i, 1).to_pylist()[0] for i in range(part.num_rows)):
                width = max(row["width"], row["q_width"])
                matrix, queries = (
                    np.pad(m, ((0, 0), (0, width - m.shape[1])))
                    for m in (np.frombuffer(row[f"{s}matrix"]).reshape(-1, row[f"{s}width"]) for s in ("", "q_"))
                )
                ids, at, q_ids, q_at = (np.frombuffer(row[c], np.int64) for c in ("ids", "rows", "q_ids", "q_rows"))
                found = search_group(queries, q_at, matrix, ids, at, k)
                q, p, s = (np.array(x) for x in zip(*found)) if found else (np.empty(0, int),) * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_at[q]), pa.array(q_ids[q]), pa.array(ids[p], mask=ids[p] == NO_ID), pa.array(at[p]), pa.array(s.astype(np.int64))],
                    ["query_row", "query_id", "vec_id", "vec_row", "score"],
                )

    each = groups.join(asked, "group").mapInArrow(search, "query_row long, query_id long, vec_id long, vec_row long, score long")
    ranks = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "vec_row")
    return each.withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
