"""Reading the input tables of a data folder.

A data folder holds one Parquet table per input: ``profile_feed`` (topic
records), ``profile_archive`` (archived records), ``profile_store`` (stored
current state) and ``profile_actions`` (action records).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators.collapse import collapse_batch
from changefold.operators.derive import derive_changes
from changefold.operators.envelope import valid_records, validate_messages
from changefold.operators.merge import evolve_schema, upsert
from changefold.profile import PROFILE
from changefold.session import checkpointed, job_dir
from changefold.sources.tables import NO_DICTIONARY
from changefold.sources.topic import FEED_KEYS, read_feed, spread_by_key, spread_files

FEED = "profile_feed"
ARCHIVE = "profile_archive"
STORE = "profile_store"
ACTIONS = "profile_actions"
ARCHIVE_KEYS = ("archive_key", "file_path")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records, spread over the cluster when the table has few or large splits."""
    return spread_files(read_feed(spark, table_path(data_dir, FEED)))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived records, spread over the cluster when the table has few or large splits."""
    return spread_files(
        spark.read.parquet(table_path(data_dir, ARCHIVE)).select(
            F.col("archive_key").cast("bigint"), F.col("payload").cast("binary"), F.col("file_path").cast("string")
        )
    )


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored current state as given (without the family collections)."""
    return spark.read.parquet(table_path(data_dir, STORE))


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, ACTIONS)).select(
        F.col("person_id").cast("string"), F.col("change_time").cast("string"), F.col("action_id").cast("string")
    )


def validated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record with its parse and rejection reason."""
    return validate_messages(feed(spark, data_dir))


def feed_changes(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = FEED_KEYS, now: _dt.datetime | str | None = None
) -> DataFrame:
    """Change rows of every valid topic record."""
    return derive_changes(valid_records(validated_feed(spark, data_dir)), keep, now)


def feed_batch(spark: SparkSession, data_dir: str, before: int | None = None) -> DataFrame:
    """The whole topic collapsed as one batch: one row per customer.

    With ``before``, only messages of older versions count.  The change rows are
    staged, as the collapse reads them more than once.
    """
    changes = feed_changes(spark, data_dir, keep=())
    if before is not None:
        changes = changes.filter(F.col(PROFILE.version) < F.lit(before))
    staging = f"{job_dir(spark, 'feed-batch')}/changes"
    changes.write.options(**NO_DICTIONARY).parquet(staging)
    return collapse_batch(spread_by_key(spark.read.parquet(staging), PROFILE.key))


def merged_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after merging the whole topic as one batch, computed
    without publishing (the rows ``upsert_batch`` writes).

    The merge uses the batch more than once, so it is kept: the topic is read and
    parsed a single time."""
    return upsert(evolve_schema(store(spark, data_dir)), checkpointed(feed_batch(spark, data_dir)), PROFILE)
