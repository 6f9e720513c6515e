"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves, in order within their group (a source).  Every ``fan`` neighbours
become their parent, up to one digest for each group; these are the leaves of the
tree that ends in the root.  With its proof, the digests beside its way to the
root, a row can be checked without any other row.

Nodes are labelled by level and place and worked through in that order.  A node
sends its digest to its parent through a queue ordered by the receiver's label; a
sweep in the reverse order then hands each node's proof to its children.  Most of
that queue lies outside memory: a task holds the part of the tree above a block of
neighbouring leaves, and its messages to other blocks go through Spark's shuffles.
No group of rows is ever in one task as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changefold.session import checkpointed

FAN = 3
#: Levels that a task climbs at once; with three children a node, blocks of 6561.
LEVELS = 8
#: A table of at most so many rows, of about 100 bytes each, is sent to every task.
SENT_TO_ALL = 100_000
STEPS = "array<struct<before string, after string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row in lowercase hex: each value's length in bytes, a colon and the value; ``-`` for null."""
    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(told, values)), 256)


def proof_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def levels_above(count: int, fan: int) -> int:
    levels = 0
    while count > 1:
        count, levels = -(-count // fan), levels + 1
    return levels


def sweep(digests: list[str], levels: int, fan: int) -> tuple[str, list[tuple[str, str]], list[list[int]]]:
    """The digest above neighbouring leaves after some levels, the steps of all nodes, and each leaf's steps by number."""
    queue = [((1, i // fan), i, digest) for i, digest in enumerate(digests)]
    heapify(queue)
    top, steps, families = digests[0], [], []
    while queue and levels:
        (level, place), family = queue[0][0], []
        while queue and queue[0][0] == (level, place):
            family.append(heappop(queue)[2])
        families.append((level, place, len(steps), len(family)))
        steps += [("".join(family[:i]), "".join(family[i + 1 :])) for i in range(len(family))]
        top = hashlib.sha256("".join(family).encode()).hexdigest()
        if level < levels:
            heappush(queue, ((level + 1, place // fan), place, top))
    proofs: dict[tuple[int, int], list[int]] = {(levels, 0): []}
    for level, place, first, size in reversed(families):
        above = proofs.pop((level, place))
        for i in range(size):
            proofs[level - 1, place * fan + i] = [first + i, *above]
    return top, steps, [proofs[0, i] for i in range(len(digests))]


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` in the order of their ``group``, from 0, and the group's ``count``.

    Rows are sorted in ranges, so a group may spread over many tasks.
    """
    part = F.shiftright("at", 33)  # the number of the task
    ranges = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    ranged = checkpointed(ranges.withColumn("at", F.monotonically_increasing_id())).withColumn("part", part)
    runs = ranged.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    runs = checkpointed(runs.selectExpr(
        "group", "part", "first - sum(size) over (partition by group order by part) + size as shift", "sum(size) over (partition by group) as count"
    ))
    if runs.count() <= SENT_TO_ALL:
        runs = F.broadcast(runs)
    return ranged.join(runs, ["group", "part"]).withColumn("position", F.col("at") - F.col("shift")).drop("at", "part", "shift")


def climb(nodes: DataFrame, fan: int, levels: int) -> list[DataFrame]:
    """``nodes`` and the nodes above them, every ``levels`` levels, until each group has a single one."""
    size = fan**levels

    def up(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        count = block["count"][0].as_py()
        top, _, _ = sweep(block["digest"].to_pylist(), min(levels, levels_above(count, fan)), fan)
        return pa.table({"group": [key[0].as_py()], "position": [key[1].as_py()], "count": [-(-count // size)], "digest": [top]})

    most = nodes.agg(F.max("count")).first()[0] or 0
    tiers = [nodes]
    while most > 1 or len(tiers) == 1:
        few = tiers[-1].select("group", "position", "count", "digest", F.expr(f"position div {size}").alias("block"))
        tiers.append(checkpointed(few.groupBy("group", "block").applyInArrow(up, "group string, position long, count long, digest string")))
        most = -(-most // size)
    return tiers


def proof_lists(steps: list[tuple[str, str]], proofs: list[list[int]], rest: pa.Array) -> pa.Array:
    """Each leaf's proof: its own steps, by number, and then the ``rest``, which all share."""
    before, after = (pa.array([step[i] for step in steps], pa.string()) for i in (0, 1))
    known = pa.concat_arrays([pa.StructArray.from_arrays([before, after], fields=list(rest.type)), rest])
    own = np.array(proofs, np.int64).reshape(len(proofs), -1)
    wanted = np.hstack([own, np.tile(np.arange(len(steps), len(known)), (len(own), 1))])
    stops = np.arange(len(own) + 1, dtype=np.int32) * np.int32(wanted.shape[1])
    return pa.ListArray.from_arrays(pa.array(stops), known.take(pa.array(wanted.reshape(-1))))


def descend(tiers: list[DataFrame], tops: DataFrame, fan: int, levels: int) -> DataFrame:
    """The lowest of ``tiers`` with ``subroot``, ``root`` and ``proof``, which ``tops`` has for each group's last node."""

    def below(names: list[str]) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
        def down(key: tuple, block: pa.Table, top: pa.Table) -> pa.Table:
            block = block.sort_by("position")
            _, steps, proofs = sweep(block["digest"].to_pylist(), min(levels, levels_above(block["count"][0].as_py(), fan)), fan)
            columns = [pa.repeat(top[name][0], len(block)) for name in ("subroot", "root")]
            columns.append(proof_lists(steps, proofs, top["proof"].combine_chunks().flatten()))
            return pa.table([*block.select(names).columns, *columns], [*names, "subroot", "root", "proof"])

        return down

    above = tops
    for tier in reversed(tiers[:-1]):
        schema = StructType(list(tier.schema)).add("subroot", "string").add("root", "string").add("proof", tops.schema["proof"].dataType)
        lower = tier.withColumn("block", F.expr(f"position div {fan**levels}")).groupBy("group", "block")
        upper = above.select("group", "position", "subroot", "root", "proof").groupBy("group", "position")
        above = lower.cogroup(upper).applyInArrow(below(tier.columns), schema)
        if tier is not tiers[0]:
            above = checkpointed(above)
    return above


def dataset_manifest(rows: DataFrame, columns: list[str], group: str, order: str, kept: dict[str, Column] | None = None, fan: int = FAN, levels: int = LEVELS) -> DataFrame:
    """Each row's digest, its proof, and the roots it leads to.

    Leaves are the digests of ``columns``, ascending by ``order`` in each ``group``
    (nulls first, rows with equal values by their digests).  The groups' roots follow
    in order of the groups' names by their bytes, null first.  Repeated rows are
    leaves of their own, and a null or empty value differs from any other.  An
    empty table gives no rows.

    Returns ``order``, ``leaf``, ``subroot``, ``root``, ``proof`` (steps from the
    leaf up: the digests before and after the node's own) and the columns that
    ``kept`` works out from ``rows``.  ``rows`` may have any other columns.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    own = F.struct(F.col(order).alias("order"), *[value.alias(f"kept_{i}") for i, value in enumerate((kept or {}).values())])
    leaves = checkpointed(rows.select(named.alias("group"), F.col(order).alias("order"), row_digest(*map(F.col, columns)).alias("digest"), own.alias("own")))
    tiers = climb(checkpointed(placed(leaves, "order", "digest").drop("order")), fan, levels)
    subroots = tiers[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), "digest")
    upper = climb(checkpointed(placed(subroots, "name")), fan, levels)
    nothing = F.lit(None).cast("string").alias("subroot")
    tops = upper[-1].select("group", "position", nothing, F.col("digest").alias("root"), F.array().cast(STEPS).alias("proof"))
    groups = checkpointed(descend(upper, tops, fan, levels))
    tops = groups.select(F.col("name").alias("group"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "root", "proof")
    names = [F.col(f"own.kept_{i}").alias(name) for i, name in enumerate(kept or {})]
    return descend(tiers, tops, fan, levels).select(F.col("own.order").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "proof", *names)
