"""Jobs that merge the topic into the stored table, and reports on the result.

``upsert_batch`` and ``upsert_pruned`` publish a real partitioned table in a
fresh folder under the session's working folder and return it read back;
the reports compute the same merge without publishing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.functions.children import merge_keyed_maps as merge_maps
from changefold.functions.lineage import (
    FIRST_TIMESTAMP,
    FIRST_UUID,
    RECORD_TIMESTAMP,
    RECORD_UUID,
    SOURCE,
    advance_lineage as advance,
    append_source_record as append_record,
    earliest_record_id as earliest,
    head,
)
from changefold.operators import merge as M
from changefold.operators import reports as R
from changefold.operators.envelope import REASON_COL, TEXT_COL, validate_newer_messages
from changefold.plans import inputs as I
from changefold.plans.batch import process_batch, seed_table
from changefold.session import checkpointed, job_dir
from changefold.profile import PROFILE, stored_spec
from changefold.sources.tables import read_table, write_table
from changefold.spec import EntitySpec

# Version of changed_date_time '2026-01-15 00:00:00.000': the as-of cutoff.
AS_OF_CUTOFF = 1768435200000


# A table whose months are split by a hash of the customer.
SPLIT_PROFILE = replace(PROFILE, key_parts=4)


def publish_feed_batch(
    spark: SparkSession, data_dir: str, prune: bool, name: str, changes: bool = False, spec: EntitySpec = PROFILE
) -> str:
    """Seed a table from the stored rows and fold the whole topic into it as one
    batch (rejects quarantined).  Returns the job's folder, with the ``table`` and,
    if wanted, its ``changes``."""
    folder = job_dir(spark, name)
    table = f"{folder}/table"
    seed_table(spark, I.store(spark, data_dir), table, spec)
    process_batch(
        spark,
        I.feed(spark, data_dir),
        table,
        staging=f"{folder}/staging/batch=0",
        keep=("topic_partition", "record_offset"),
        quarantine=f"{folder}/quarantine",
        prune=prune,
        changes=f"{folder}/changes" if changes else None,
        spec=spec,
    )
    return folder


def upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after merging the whole topic as one batch (all partitions rewritten)."""
    return read_table(spark, f"{publish_feed_batch(spark, data_dir, False, 'upsert-batch')}/table")


def upsert_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same merge, reading and rewriting only the parts of partitions the batch touches."""
    folder = publish_feed_batch(spark, data_dir, True, "upsert-pruned", spec=SPLIT_PROFILE)
    return read_table(spark, f"{folder}/table", SPLIT_PROFILE).select(*PROFILE.columns)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after judging quarantined records anew and folding in those now valid.

    Records of newer producers, which name the customer ``customerNumber`` or
    write ISO times, become valid.  The quarantine keeps all records until the
    table holds these; then only the others stay, with the reason that still holds.
    """
    folder = job_dir(spark, "quarantine-replay")
    table, quarantine = f"{folder}/table", f"{folder}/quarantine"
    seed_table(spark, I.store(spark, data_dir), table)
    spark.read.parquet(I.table_path(data_dir, "profile_quarantine")).write.parquet(quarantine)
    process_batch(
        spark,
        spark.read.parquet(quarantine).select("quarantine_id", "payload", "rejected_at"),
        table,
        staging=f"{folder}/staging/batch=0",
        keep=("quarantine_id", "rejected_at"),
        quarantine=f"{folder}/still-rejected",
        validate=validate_newer_messages,
    )
    left = spark.read.parquet(f"{folder}/still-rejected")
    left.select("quarantine_id", F.col(TEXT_COL).alias("payload"), REASON_COL, "rejected_at").write.mode("overwrite").parquet(quarantine)
    return read_table(spark, table)


def touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions a merge of the whole topic must rewrite."""
    return M.touched_partitions(I.store(spark, data_dir), I.feed_batch(spark, data_dir))


def partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customers whose partition changes in the merge."""
    return M.partition_moves(I.store(spark, data_dir), I.merged_profiles(spark, data_dir))


def upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored or incoming customer with what the merge does to it."""
    return M.upsert_outcomes(I.store(spark, data_dir), I.feed_batch(spark, data_dir))


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level change feed of a merge of the whole topic, as the merge itself leaves it."""
    folder = publish_feed_batch(spark, data_dir, True, "change-feed", changes=True)
    return spark.read.parquet(f"{folder}/changes").drop("batch_id")


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen the stored table to the full profile schema in place.

    The table is written with the stored rows' own columns; reading it with
    the full declared schema is the widening: files without the family
    collections read them as null, and later merges write all columns.  No
    stored row is rewritten.
    """
    table = f"{job_dir(spark, 'evolve')}/table"
    stored = I.store(spark, data_dir)
    write_table(stored.select(*[c for c in PROFILE.columns if c in stored.columns]), table, stored_spec(stored))
    return read_table(spark, table)


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    s = I.store(spark, data_dir).select(
        "customer_number",
        F.col("last_updated").alias("s_lu"),
        F.col("preferences").alias("s_pref"),
        F.col("source_records").alias("s_src"),
    )
    b = I.feed_batch(spark, data_dir).select(
        "customer_number",
        F.col("last_updated").alias("i_lu"),
        F.col("preferences").alias("i_pref"),
        F.col("source_records").alias("i_src"),
    )
    return s.join(b, "customer_number", "inner")


def merge_keyed_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched customer, stored and incoming preferences merged entry by entry."""
    j = _matched(spark, data_dir)
    win = F.col("s_lu") < F.col("i_lu")
    merged = F.when(win, merge_maps(F.col("i_pref"), F.col("s_pref"))).otherwise(
        merge_maps(F.col("s_pref"), F.col("i_pref"))
    )
    return j.select(
        "customer_number", F.when(win, F.lit("incoming")).otherwise(F.lit("stored")).alias("winner"), merged.alias("merged")
    )


def advance_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched customer, the stored lineage advanced by the batch's under the standalone rule."""
    j = _matched(spark, data_dir)
    rec = advance(F.col("i_src"), F.col("s_src"))
    return j.select(
        "customer_number", *[rec[k].alias(k) for k in (RECORD_UUID, RECORD_TIMESTAMP, FIRST_UUID, FIRST_TIMESTAMP, SOURCE)]
    )


def append_source_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored or incoming customer, the stored lineage list with the batch record appended."""
    s = I.store(spark, data_dir).select("customer_number", F.col("source_records").alias("s_src"))
    b = I.feed_batch(spark, data_dir).select("customer_number", F.col("source_records").alias("i_src"))
    j = s.join(b, "customer_number", "full")
    return j.select("customer_number", append_record(head(F.col("i_src")), F.col("s_src")).alias("records"))


def earliest_record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored profile, the first-record id with the smallest first-record time (as text)."""
    return I.store(spark, data_dir).select("customer_number", earliest(F.col("source_records")).alias("earliest_record_uuid"))


def profiles_as_of(spark: SparkSession, data_dir: str, cutoff: int = AS_OF_CUTOFF) -> DataFrame:
    """Profiles as they stood at a cutoff version: the stored table merged with
    the topic's messages older than the cutoff."""
    batch = checkpointed(I.feed_batch(spark, data_dir, before=cutoff))
    return M.upsert(M.evolve_schema(I.store(spark, data_dir)), batch)


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages older than the stored version of their customer."""
    return R.late_messages(I.feed_changes(spark, data_dir), I.store(spark, data_dir))


def preference_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per preference category of the merged table: profiles holding it and entries."""
    return R.preference_coverage(I.merged_profiles(spark, data_dir))


def explode_profile_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table's child collections as one row per attribute."""
    return R.explode_children(I.merged_profiles(spark, data_dir))


def child_map_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer of the merged table, entries in each child collection."""
    return R.child_map_sizes(I.merged_profiles(spark, data_dir))


def contact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer of the merged table, the preferred address and phone number."""
    return R.contact_sheet(I.merged_profiles(spark, data_dir))


# Reference SQL (DuckDB) for ``evolve_schema``.
WIDENED_STORE_SQL = """
SELECT customer_number, message_time, message_uuid, message_source, message_name, message_format,
       created_date, created_date_time, changed_date_time, record_uuid, record_timestamp, last_updated,
       processing_time, address_details, preferences, contact_details,
       CAST(NULL AS MAP(VARCHAR, MAP(VARCHAR, VARCHAR))) AS minor_details,
       CAST(NULL AS MAP(VARCHAR, MAP(VARCHAR, VARCHAR))) AS guardian_details,
       CAST(NULL AS MAP(VARCHAR, MAP(VARCHAR, VARCHAR))) AS linked_member_details,
       source_records, created_year, created_month
FROM profile_store
"""


# Reference SQL (DuckDB) for ``earliest_record_id``: the smallest first-record
# time as text, ties to the earliest list position.
EARLIEST_RECORD_SQL = """
WITH e AS (
  SELECT customer_number, r.m AS m, r.p AS p
  FROM profile_store, LATERAL (SELECT unnest(source_records) AS m, generate_subscripts(source_records, 1) AS p) r
)
SELECT s.customer_number,
       (SELECT arg_min(e.m['first_record_uuid'], (e.m['first_record_timestamp'], e.p))
        FROM e WHERE e.customer_number = s.customer_number AND e.m['first_record_timestamp'] IS NOT NULL)
         AS earliest_record_uuid
FROM profile_store s
"""
