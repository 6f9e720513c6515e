"""A downstream copy of the profile table, kept equal to it by row-level changes alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators.actions import deleted_persons
from changefold.plans import inputs as I
from changefold.plans.batch import process_batch, seed_table
from changefold.plans.maintenance import purge_from_table
from changefold.profile import PROFILE
from changefold.session import job_dir
from changefold.sources.tables import partition_filter, partitions_of, read_table, rewrite_partitions
from changefold.sources.topic import FEED_KEYS


def apply_changes(spark: SparkSession, table: str, changes: DataFrame, staging: str) -> None:
    """Bring the copy at ``table`` up to date from a change feed.

    Old and new images name all partitions that change, so only these are
    rewritten.  The same feed can be applied again.
    """
    touched = partitions_of(changes)
    if not touched:
        return
    changed = changes.select(PROFILE.key).distinct()
    kept = read_table(spark, table).filter(partition_filter(touched)).join(changed, PROFILE.key, "left_anti")
    new = changes.filter(F.col("_change_type").isin("insert", "update_postimage")).select(*PROFILE.columns)
    rewrite_partitions(spark, table, kept.unionByName(new), touched, staging)


def sync_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy after two changes of the table: the topic merged in, then deleted customers removed."""
    folder = job_dir(spark, "replica")
    source, copy, feeds = f"{folder}/source", f"{folder}/copy", f"{folder}/changes"
    stored, actions = I.store(spark, data_dir), I.actions(spark, data_dir)
    seed_table(spark, stored, source)
    seed_table(spark, stored, copy)

    process_batch(
        spark, I.feed(spark, data_dir), source, f"{folder}/merge", keep=FEED_KEYS,
        quarantine=f"{folder}/quarantine", changes=f"{feeds}/merge",
    )

    gone = deleted_persons(actions).withColumnRenamed("person", PROFILE.key)
    removed = read_table(spark, source).join(gone, PROFILE.key, "left_semi")
    removed.withColumn("_change_type", F.lit("delete")).write.parquet(f"{feeds}/purge")
    purge_from_table(spark, source, actions, f"{folder}/purge")

    for step in ("merge", "purge"):
        apply_changes(spark, copy, spark.read.parquet(f"{feeds}/{step}"), f"{folder}/applied/{step}")
    return read_table(spark, copy)
