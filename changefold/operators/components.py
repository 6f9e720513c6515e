"""Connected components of any undirected graph held as a table of pairs.

The graph is contracted round by round: every node is replaced by the smallest
node reachable in two steps along its smallest neighbours, and pairs that fall
together disappear.  The work ends when no pair is left, after about a
logarithm of the longest chain's length.  Only pairs are kept between rounds;
a busy node costs partial aggregates and a join that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.session import checkpointed


def _pairs(df: DataFrame) -> DataFrame:
    """Each undirected pair once, without self loops and nulls."""
    return df.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of a pair of two different nodes;
    ``component`` is the smallest node that can be reached."""
    pairs = checkpointed(_pairs(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))))
    found = None
    while not pairs.isEmpty():
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        hooks = checkpointed(hooks.select("node", F.least("node", "least").alias("parent")))
        above = hooks.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        roots = checkpointed(hooks.join(above, "parent").select("node", "root"))
        if found is None:
            found = roots.withColumnRenamed("root", "component")
        else:
            found = found.join(roots.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("root", "component").alias("component")
            )
        pairs = checkpointed(
            _pairs(
                pairs.join(roots.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
                .join(roots.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
                .select(F.col("ra").alias("a"), F.col("rb").alias("b"))
            )
        )
    return found if found is not None else pairs.toDF("node", "component")
