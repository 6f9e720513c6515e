"""One batch of messages, from raw payloads to a published table.

``process_batch`` is shared by the streaming job (one call per micro-batch)
and by the archive backfills (one call per run):

validate -> quarantine rejects -> derive -> collapse -> stage the batch ->
find touched partitions -> merge with the stored rows of the same customers ->
stage the merged rows -> publish them with the other rows of those partitions.

Staging lives under the job's working folder and is keyed by batch id, so a
batch delivered again after a failure republishes its staged result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators.actions import after_deletion
from changefold.operators.collapse import collapse_batch
from changefold.operators.derive import derive_changes
from changefold.operators.envelope import REASON_COL, TEXT_COL, validate_messages
from changefold.operators.merge import (
    BEFORE,
    CHANGE,
    evolve_schema,
    merge_changes,
    touched_partitions,
    upsert,
    upsert_with_changes,
)
from changefold.profile import PROFILE
from changefold.sources.locations import located_partitions, update_locations, write_locations
from changefold.sources.tables import (
    NO_DICTIONARY,
    is_complete,
    layout_columns,
    layout_schema,
    partition_filter,
    partitions_of,
    publish,
    read_table,
    stage_rows,
    stage_touched,
    write_table,
)
from changefold.sources.topic import spread_by_key
from changefold.spec import EntitySpec


@dataclass
class BatchOutcome:
    """What one batch did."""

    batch_id: int
    republished: bool
    incoming_rows: int | None = None
    touched: list[tuple] | None = None


def seed_table(spark: SparkSession, stored: DataFrame, table: str, spec: EntitySpec = PROFILE) -> None:
    """Create or replace the table from existing rows, widened to the full schema.

    A table split by ``key_parts`` gets an index of its keys' partitions beside it.
    """
    write_table(evolve_schema(stored, spec), table, spec)
    if spec.key_parts:
        write_locations(spark, table, spec)


def quarantine_rejects(changes: DataFrame, keep: tuple[str, ...], quarantine: str, batch_id: int) -> None:
    """Write one batch's rejected records, with payload text and reason."""
    (
        changes.filter(F.col(REASON_COL).isNotNull())
        .select(*keep, TEXT_COL, REASON_COL)
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .parquet(f"{quarantine.rstrip('/')}/batch_id={batch_id}")
    )


def staged_changes(spark: SparkSession, staging: str, spec: EntitySpec = PROFILE) -> DataFrame:
    """The change rows of a batch's valid records, from its staging."""
    return spread_by_key(spark.read.parquet(f"{staging}/changes"), spec.key).filter(F.col(REASON_COL).isNull())


def stage_incoming(
    spark: SparkSession,
    messages: DataFrame,
    staging: str,
    keep: tuple[str, ...],
    payload: str,
    quarantine: str | None,
    batch_id: int,
    now,
    spec: EntitySpec,
    validate: Callable[..., DataFrame],
    deletions: DataFrame | None = None,
) -> DataFrame:
    """Validate, derive, quarantine and collapse; the collapsed batch is staged.

    Every record is parsed once: the derived rows of all records, with their
    rejection reason (and payload text for rejects), are written to staging
    in one job.  The quarantine and the collapse both read that columnar
    copy, which also cuts the lineage back to the source.
    """
    validated = validate(messages, payload, spec)
    extra = (*keep, REASON_COL)
    rows = derive_changes(
        validated.withColumn(TEXT_COL, F.when(F.col(REASON_COL).isNotNull(), F.col(TEXT_COL))),
        (*extra, TEXT_COL),
        now,
        spec,
    )
    rows.write.mode("overwrite").options(**NO_DICTIONARY).parquet(f"{staging}/changes")
    if quarantine:
        quarantine_rejects(spark.read.parquet(f"{staging}/changes"), keep, quarantine, batch_id)
    valid = staged_changes(spark, staging, spec)
    if deletions is not None:
        valid = after_deletion(valid, deletions, spec)
    collapse_batch(valid, spec).write.mode("overwrite").options(**NO_DICTIONARY).parquet(f"{staging}/incoming")
    return spark.read.schema(spec.table_schema).parquet(f"{staging}/incoming")


def record_figures(
    spark: SparkSession, staging: str, figures: str, batch_id: int, time: str = "broker_time", spec: EntitySpec = PROFILE
) -> None:
    """Write one row on a batch that was just published.

    Its records (rejected ones included), the rows merged, the partitions that
    held or hold these rows, the oldest record's ``time`` and the seconds from
    there to now.  All but the last come from the batch's staging, so a batch
    published again gets the same figures.
    """
    merged = spark.read.schema(spec.table_schema).parquet(f"{staging}/rows")  # one row for each incoming one
    after = merged.select(*layout_columns(merged, spec))
    rewritten = spark.read.schema(layout_schema(spec)).parquet(f"{staging}/held").unionByName(after).distinct()
    seen = spark.read.parquet(f"{staging}/changes").agg(F.count(F.lit(1)).alias("records"), F.min(time).alias("oldest_record"))
    seen.select(
        "records",
        merged.agg(F.count(F.lit(1))).scalar().alias("rows_merged"),
        rewritten.agg(F.count(F.lit(1))).scalar().alias("partitions_rewritten"),
        "oldest_record",
        F.current_timestamp().alias("published_at"),
    ).withColumn(
        "lag_seconds", F.col("published_at").cast("double") - F.col("oldest_record").cast("double")
    ).write.mode("overwrite").parquet(f"{figures.rstrip('/')}/batch_id={batch_id}")


def process_batch(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    staging: str,
    batch_id: int = 0,
    keep: tuple[str, ...] = (),
    payload: str = "payload",
    quarantine: str | None = None,
    now: _dt.datetime | str | None = None,
    prune: bool = True,
    validate: Callable[..., DataFrame] = validate_messages,
    figures: str | None = None,
    changes: str | None = None,
    deletions: DataFrame | None = None,
    spec: EntitySpec = PROFILE,
) -> BatchOutcome:
    """Fold one batch of raw messages into the table at ``table``.

    ``staging`` is this batch's own folder.  With ``prune`` the merge reads
    and rewrites only the partitions the batch touches; otherwise every
    stored partition is rewritten.  ``validate`` judges the records.  With
    ``figures``, a folder, a row on the batch is written there once readers see
    it; with ``changes``, a folder, the rows it changed, before and after.
    Messages up to a customer's time in ``deletions`` (see ``deletion_times``) are
    left out.  Re-running a batch whose staging is complete only republishes it.

    In a table split by ``key_parts`` the batch reads and rewrites only the parts
    that hold its keys, and finds them in the index beside the table.
    """

    def finish() -> None:
        publish(spark, table, staging, spec, merged=True)
        if spec.key_parts:
            update_locations(spark, table, staging, spec)
        if changes:
            merged = spark.read.parquet(f"{staging}/rows")
            feed = merge_changes(merged, spec=spec).write.mode("overwrite").options(**NO_DICTIONARY)
            feed.parquet(f"{changes.rstrip('/')}/batch_id={batch_id}")
        if figures:
            record_figures(spark, staging, figures, batch_id, spec=spec)

    if is_complete(spark, f"{staging}/rows"):
        finish()
        return BatchOutcome(batch_id, republished=True)
    incoming = stage_incoming(spark, messages, staging, keep, payload, quarantine, batch_id, now, spec, validate, deletions)
    n = incoming.count()
    stored = read_table(spark, table, spec)
    if figures:
        held = stored.join(incoming.select(spec.key), spec.key, "left_semi").select(*layout_columns(stored, spec)).distinct()
        held.write.mode("overwrite").parquet(f"{staging}/held")
    if prune and figures and not spec.key_parts:
        held = spark.read.schema(layout_schema(spec)).parquet(f"{staging}/held")
        touched = partitions_of(held.unionByName(incoming.select(*layout_columns(incoming, spec))).distinct(), spec)
        stored = stored.filter(partition_filter(touched, spec))
    elif prune:
        known = located_partitions(spark, table, incoming, spec) if spec.key_parts else touched_partitions(stored, incoming, spec, always_null=False)
        touched = partitions_of(known, spec)
        stored = stored.filter(partition_filter(touched, spec))
    else:
        touched = sorted(
            set(partitions_of(stored, spec)) | set(partitions_of(incoming, spec)) | ({(None,) * len(spec.partition_by)} if not spec.key_parts else set()),
            key=lambda t: tuple("" if v is None else str(v) for v in t),
        )
    merged = (upsert_with_changes if changes else upsert)(stored, incoming, spec, untouched=False)
    stage_touched(spark, touched, staging, spec)
    stage_rows(merged, staging, spec, also=(CHANGE, BEFORE) if changes else ())
    finish()
    return BatchOutcome(batch_id, republished=False, incoming_rows=n, touched=touched)
