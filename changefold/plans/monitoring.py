"""Intake monitoring jobs over the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators import reports as R
from changefold.operators.derive import derive_child_rows
from changefold.operators.envelope import valid_records
from changefold.operators.households import household_groups as households
from changefold.plans import inputs as I
from changefold.profile import GUARDIANS, LINKED_MEMBERS, MINORS
from changefold.sources.topic import FEED_KEYS


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids delivered more than once, and whether the copies are identical."""
    return R.redelivered_messages(I.validated_feed(spark, data_dir))


def hot_customers_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most valid messages."""
    return R.hot_keys_topk(I.feed_changes(spark, data_dir, keep=()), 10)


def daily_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker day: records, valid, rejected, tombstones and distinct customers."""
    return R.daily_message_counts(I.validated_feed(spark, data_dir))


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker day, an approximate count of distinct active customers."""
    return R.approx_daily_customers(I.validated_feed(spark, data_dir))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker day, approximate median, 90th and 99th percentile of delivery lag."""
    return R.ingest_lag_quantiles(I.feed_changes(spark, data_dir, keep=(*FEED_KEYS, "broker_time")))


def offset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offsets seen, missing offsets and tombstones."""
    return R.offset_coverage(I.feed(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per rejection reason and their share of all records."""
    return R.reject_reason_counts(I.validated_feed(spark, data_dir))


def child_element_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per child collection: elements dropped for a bad key or superseded by a repeated key."""
    return R.child_element_rejects(valid_records(I.validated_feed(spark, data_dir)))


def unlisted_child_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes producers send in child elements that keying drops."""
    return R.unlisted_child_attributes(valid_records(I.validated_feed(spark, data_dir)))


def household_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer pairs related as dependant, guardian or linked member."""
    valid = valid_records(I.validated_feed(spark, data_dir))
    parts = []
    for spec, other in ((MINORS, "minor_customer_number"), (GUARDIANS, "parent_customer_number"), (LINKED_MEMBERS, "linked_customer_number")):
        rows = derive_child_rows(valid, spec, ())
        parts.append(rows.select(F.col("customer_number").alias("a"), F.col(other).alias("b")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped into households (connected components of their relations)."""
    return households(household_edges(spark, data_dir))


# Reference SQL (DuckDB, input tables as views) for ``offset_coverage``.
OFFSET_COVERAGE_SQL = """
SELECT topic_partition,
       min(record_offset) AS first_offset,
       max(record_offset) AS last_offset,
       count(*) AS records,
       max(record_offset) - min(record_offset) + 1 - count(*) AS missing,
       count(*) FILTER (WHERE payload IS NULL) AS tombstones
FROM profile_feed
GROUP BY topic_partition
"""
