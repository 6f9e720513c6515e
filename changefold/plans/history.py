"""Histories: where a customer's data came from, and what each preference said at any time.

One customer may have a large part of all records.  The order of a customer's
rows is therefore found in two steps, within each day and over the days, so that
no task sorts more than one customer's day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefold.functions.children import ENTRY_TIME
from changefold.functions.strings import clean_string
from changefold.operators.derive import derive_changes, derive_child_rows
from changefold.operators.envelope import envelope_field, valid_records, validate_messages
from changefold.plans import inputs as I
from changefold.plans.changes import sent_source_info
from changefold.profile import PREFERENCES, PROFILE
from changefold.session import checkpointed
from changefold.sources.topic import FEED_KEYS

DAY_MILLIS = 86_400_000


def prepend_source_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the source-info maps of its topic records, newest first, then
    its stored lineage list; a row for each element, with its position from 0."""
    valid = valid_records(I.validated_feed(spark, data_dir)).withColumn("source_info", sent_source_info())
    records = checkpointed(
        derive_changes(valid, (*FEED_KEYS, "source_info"))
        .select("customer_number", "last_updated", "message_uuid", *FEED_KEYS, "source_info")
        .withColumn("day", F.floor(F.col("last_updated") / DAY_MILLIS))
    )
    days = records.groupBy("customer_number", "day").agg(F.count(F.lit(1)).alias("n"))
    newer_days = Window.partitionBy("customer_number").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select("customer_number", "day", F.coalesce(F.sum("n").over(newer_days), F.lit(0)).alias("start"))
    newest_first = [F.desc("last_updated"), F.desc_nulls_last("message_uuid"), *map(F.desc, FEED_KEYS)]
    within = Window.partitionBy("customer_number", "day").orderBy(*newest_first)
    sent = records.withColumn("place", F.row_number().over(within) - 1).join(starts, ["customer_number", "day"])
    totals = days.groupBy("customer_number").agg(F.sum("n").alias("start"))
    stored = I.store(spark, data_dir).select("customer_number", F.posexplode("source_records").alias("place", "source_info"))
    position = (F.coalesce("start", F.lit(0)) + F.col("place")).cast("bigint").alias("position")
    return sent.select("customer_number", position, "source_info").unionByName(
        stored.join(totals, "customer_number", "left").select("customer_number", position, "source_info")
    )


PREFERENCE = ("customer_number", "child_key")


def with_neighbour(rows: DataFrame, value: str, name: str, later: bool = False) -> DataFrame:
    """Add ``value`` of the same preference's row before (or after) by ``valid_from``; null for none.

    ``value`` is never null.
    """
    step, edge = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    dated = rows.withColumn("day", F.substring("valid_from", 1, 10))
    days = dated.groupBy(*PREFERENCE, "day").agg(edge(value, "valid_from").alias("edge"))
    outside = days.select(*PREFERENCE, "day", step("edge").over(Window.partitionBy(*PREFERENCE).orderBy("day")).alias("outside"))
    inside = step(value).over(Window.partitionBy(*PREFERENCE, "day").orderBy("valid_from"))
    return dated.withColumn("inside", inside).join(outside, [*PREFERENCE, "day"]).withColumn(
        name, F.coalesce("inside", "outside")
    ).drop("day", "inside", "outside")


def preference_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value each preference had from when to when, over archive and topic.

    Of entries with the same time, the greatest message id counts, then the
    greatest value.  Intervals leave no gap; the last one of a preference is open.
    """
    uuid = clean_string(envelope_field(dict(PROFILE.fields)["message_uuid"]))

    def entries(records: DataFrame) -> DataFrame:
        return derive_child_rows(valid_records(validate_messages(records)).withColumn("uuid", uuid), PREFERENCES, ("uuid",))

    stated = entries(I.feed(spark, data_dir)).unionByName(entries(I.archive(spark, data_dir)))
    values = stated.groupBy(*PREFERENCE, F.col(ENTRY_TIME).alias("valid_from")).agg(
        F.max(F.struct("uuid", "preference_detail")).alias("said")
    ).select(*PREFERENCE, "valid_from", F.struct("said.preference_detail").alias("said"))
    changes = with_neighbour(checkpointed(values), "said", "before").filter(~F.col("said").eqNullSafe(F.col("before")))
    return with_neighbour(checkpointed(changes), "valid_from", "valid_to", later=True).select(
        *PREFERENCE, "valid_from", "valid_to", "said.preference_detail"
    )
