"""Jobs that take data out again: deletions in time, a faulty source, needless records, personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators.actions import after_deletion, deletion_times, validate_actions
from changefold.operators.collapse import collapse_batch, needed_records
from changefold.operators.derive import derive_changes
from changefold.operators.envelope import valid_records
from changefold.operators.masking import masked_copy as masked
from changefold.operators.merge import evolve_schema, upsert
from changefold.plans import inputs as I
from changefold.plans.batch import process_batch, seed_table, staged_changes
from changefold.profile import PROFILE
from changefold.session import checkpointed, job_dir
from changefold.sources.tables import partition_filter, partitions_of, read_table, rewrite_partitions
from changefold.sources.topic import FEED_KEYS


def upsert_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after merging the topic, each deletion ending all that came before it.

    Stored rows and messages up to a customer's deletion are forgotten; later
    messages start the customer anew.  The deletion times stay beside the table, for
    later batches.
    """
    folder = job_dir(spark, "upsert-with-deletes")
    table = f"{folder}/table"
    actions = I.actions(spark, data_dir)
    rejected = validate_actions(actions).filter(F.col("reject_reason").isNotNull())
    rejected.write.parquet(f"{folder}/action-rejects")
    deletion_times(actions).write.parquet(f"{folder}/deletions")
    deletions = spark.read.parquet(f"{folder}/deletions")
    seed_table(spark, after_deletion(I.store(spark, data_dir), deletions), table)
    process_batch(
        spark, I.feed(spark, data_dir), table, f"{folder}/staging", keep=FEED_KEYS, quarantine=f"{folder}/quarantine", deletions=deletions
    )
    return read_table(spark, table)


def retract(spark: SparkSession, table: str, before: DataFrame, records: DataFrame, source: str, staging: str) -> list[tuple]:
    """Take a source's messages out of a table into which ``records`` (valid ones) were merged.

    ``before`` has the rows from before that merge.  The customers with messages
    from ``source`` are merged again without these; only partitions that hold them,
    before or after, are rewritten.  Returns those partitions.
    """
    return retract_changes(spark, table, before, checkpointed(derive_changes(records)), source, staging)


def retract_changes(
    spark: SparkSession, table: str, before: DataFrame, changes: DataFrame, source: str, staging: str
) -> list[tuple]:
    """``retract`` by the messages' change rows, such as those that their merge has staged."""
    retracted = F.coalesce(F.col("message_source") == source, F.lit(False))
    affected = checkpointed(changes.filter(retracted).select(PROFILE.key).distinct())
    others = changes.filter(~retracted).join(affected, PROFILE.key, "left_semi")
    earlier = evolve_schema(before).join(affected, PROFILE.key, "left_semi")
    again = checkpointed(upsert(earlier, checkpointed(collapse_batch(others))))
    current = read_table(spark, table)
    touched = sorted({*partitions_of(current.join(affected, PROFILE.key, "left_semi")), *partitions_of(again)}, key=str)
    if touched:
        kept = current.filter(partition_filter(touched)).join(affected, PROFILE.key, "left_anti")
        rewrite_partitions(spark, table, kept.unionByName(again), touched, staging)
    return touched


def retract_source(spark: SparkSession, data_dir: str, source: str = "batchload") -> DataFrame:
    """The table after the whole topic was merged and one source's messages were taken out again."""
    folder = job_dir(spark, "retract-source")
    table, stored = f"{folder}/table", I.store(spark, data_dir)
    seed_table(spark, stored, table)
    process_batch(spark, I.feed(spark, data_dir), table, f"{folder}/merge", keep=FEED_KEYS, quarantine=f"{folder}/quarantine")
    retract_changes(spark, table, stored, staged_changes(spark, f"{folder}/merge"), source, f"{folder}/retraction")
    return read_table(spark, table)


def compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's records that a new consumer needs to build the same profiles, unchanged.

    Of records with the same payload only the first can be needed.
    """
    valid = valid_records(I.validated_feed(spark, data_dir))
    content = F.sha2("payload", 256)
    changes = checkpointed(derive_changes(valid.withColumn("content", content), (*FEED_KEYS, "content")))
    first = changes.groupBy("content").agg(F.min(F.struct(*FEED_KEYS)).alias("first")).select("first.*")
    needed = needed_records(changes.join(first, [*FEED_KEYS], "left_semi"), FEED_KEYS)
    return I.feed(spark, data_dir).join(needed, [*FEED_KEYS], "left_semi").dropDuplicates([*FEED_KEYS]).select(
        "topic_partition", "record_offset", "topic_name", "record_key", "payload", "broker_time"
    )


def masked_copy(spark: SparkSession, data_dir: str, secret: str = "example-secret") -> DataFrame:
    """The merged table with tokens in place of all numbers, and without contacts, places and traces."""
    return masked(I.merged_profiles(spark, data_dir), secret)
