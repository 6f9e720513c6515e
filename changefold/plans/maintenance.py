"""Table maintenance jobs: layout report, compaction and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.functions.strings import nullify_empty as empty_to_null
from changefold.operators import actions as ACT
from changefold.plans import inputs as I
from changefold.plans.batch import seed_table
from changefold.profile import PROFILE
from changefold.session import job_dir
from changefold.sources import tables as TB

# The stored table's own columns (it has no family collections).
STORE_COLUMNS = tuple(
    f.name
    for f in PROFILE.table_schema.fields
    if f.name not in ("minor_details", "guardian_details", "linked_member_details")
)


def table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored rows as a partitioned table and report its layout per partition."""
    table = f"{job_dir(spark, 'detail')}/table"
    seed_table(spark, I.store(spark, data_dir), table)
    return TB.table_detail(spark, table)


def purge_from_table(spark: SparkSession, table: str, actions: DataFrame, staging: str) -> list[tuple]:
    """Remove customers whose latest valid action is a delete, rewriting only
    the partitions that lose rows.  Returns those partitions."""
    stored = TB.read_table(spark, table)
    persons = ACT.deleted_persons(actions)
    doomed = stored.select(PROFILE.key, *PROFILE.partition_by).join(
        persons.withColumnRenamed("person", PROFILE.key), PROFILE.key, "left_semi"
    )
    touched = TB.partitions_of(doomed)
    if not touched:
        return []
    scope = stored.filter(TB.partition_filter(touched))
    kept = scope.join(persons.withColumnRenamed("person", PROFILE.key), PROFILE.key, "left_anti")
    TB.rewrite_partitions(spark, table, kept, touched, staging)
    return touched


def purge_deleted_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table without the customers whose latest valid action is a delete."""
    folder = job_dir(spark, "purge")
    table = f"{folder}/table"
    seed_table(spark, I.store(spark, data_dir), table)
    purge_from_table(spark, table, I.actions(spark, data_dir), f"{folder}/staging")
    return TB.read_table(spark, table).select(*STORE_COLUMNS)


def nullify_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows with empty texts, maps and lists as null, so that late
    messages can fill them.  The key and what lies inside maps and lists stay."""
    kinds = ("string", "map", "array")
    stored = I.store(spark, data_dir).select(*STORE_COLUMNS)
    return stored.select(*[
        empty_to_null(F.col(f.name), f.dataType.typeName()).alias(f.name)
        if f.dataType.typeName() in kinds and f.name != PROFILE.key else F.col(f.name)
        for f in stored.schema.fields
    ])


def classify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action row with its class: insert-or-update, delete or unknown."""
    return ACT.classify_actions(I.actions(spark, data_dir))


def validate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action row with its rejection reason; rejects go to a quarantine folder."""
    checked = ACT.validate_actions(I.actions(spark, data_dir))
    quarantine = f"{job_dir(spark, 'action-rejects')}/quarantine"
    checked.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(quarantine)
    return checked


# Reference SQL (DuckDB) for ``classify_actions``.
ACTION_CLASSES_SQL = """
SELECT person_id, change_time, action_id,
       CASE WHEN action_id IN ('I', 'U') THEN 'IU' WHEN action_id = 'D' THEN 'D' ELSE 'X' END AS action_class
FROM profile_actions
"""

# Reference SQL (DuckDB) for ``validate_actions``; the pattern strips U+0000-U+0020 at both ends.
ACTION_REJECTS_SQL = r"""
SELECT person_id, change_time, action_id,
       CASE WHEN person_id IS NULL
                 OR regexp_replace(person_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'missing_person'
            WHEN change_time IS NULL
                 OR regexp_replace(change_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'missing_time'
            WHEN action_id IS NULL OR action_id NOT IN ('I', 'U', 'D') THEN 'bad_action'
       END AS reject_reason
FROM profile_actions
"""
