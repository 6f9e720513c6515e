"""Households: connected components of the family and linked-account relations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.operators.components import connected_components


def household_groups(pairs: DataFrame) -> DataFrame:
    """Per customer in any relation: its household id (smallest customer
    number of the component, as text) and the household's size."""
    labels = connected_components(pairs)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("customer_number"), F.col("component").alias("group_id"), "group_size"
    )
