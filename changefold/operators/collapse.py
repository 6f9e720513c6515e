"""Collapsing a batch of change rows to one row per key.

Every reduction here is an aggregate with a partial (map-side) phase:
``max_by`` / ``min_by`` keep one candidate per key and task before the
shuffle, so a key that holds a large share of the messages costs one row
per task in the exchange, not all of its messages.  Child entries are
reduced per (key, collection, child key), which spreads a busy key's
entries over many reducers before they are gathered into its maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions import per_session
from changefold.functions.children import ENTRY_TIME
from changefold.functions.lineage import (
    FIRST_TIMESTAMP,
    FIRST_UUID,
    RECORD_TIMESTAMP,
    RECORD_UUID,
    SOURCE,
    head,
    lineage_record,
    numeric_order,
)
from changefold.profile import PROFILE
from changefold.spec import EntitySpec


def message_order(spec: EntitySpec = PROFILE) -> Column:
    """Ordering of messages inside a batch: greater is newer; null ids lowest."""
    return F.struct(*[F.col(c) for c in spec.order])


def latest_non_null_aggs(cols: tuple[str, ...], spec: EntitySpec = PROFILE) -> list[Column]:
    """Per column, the non-null value of the newest message where it is non-null.

    The value itself is the last tie-break, so exact ties in the message order
    still give a deterministic answer.
    """
    aggs = []
    for c in cols:
        if c == spec.version:
            aggs.append(F.max(c).alias(c))
            continue
        order = F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in spec.order], F.col(c)))
        aggs.append(F.max_by(F.col(c), order).alias(c))
    return aggs


def latest_non_null(changes: DataFrame, cols: tuple[str, ...] | None = None, spec: EntitySpec = PROFILE) -> DataFrame:
    """One row per key; each column independently takes its newest non-null value."""
    cols = cols or spec.scalars
    return changes.groupBy(spec.key).agg(*latest_non_null_aggs(cols, spec))


def lineage_aggs(spec: EntitySpec = PROFILE) -> list[Column]:
    """Batch lineage: latest pair from the newest message (even when null),
    first pair from the smallest (numeric first time, first id), nulls last."""
    h = head(F.col(spec.lineage))
    latest = F.max_by(
        F.struct(h[RECORD_UUID].alias("ru"), h[RECORD_TIMESTAMP].alias("rt"), h[SOURCE].alias("src")),
        message_order(spec),
    )
    first = F.min_by(
        F.struct(h[FIRST_UUID].alias("fru"), h[FIRST_TIMESTAMP].alias("frt")),
        F.struct(numeric_order(h[FIRST_TIMESTAMP]).alias("t"), h[FIRST_UUID].isNull().alias("no_id"), h[FIRST_UUID]),
    )
    return [latest.alias("_latest"), first.alias("_first")]


def lineage_from_aggs() -> Column:
    return lineage_record(
        F.col("_latest.ru"), F.col("_latest.rt"), F.col("_first.fru"), F.col("_first.frt"), F.col("_latest.src")
    )


def collapse_lineage(changes: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """One lineage record per key, as flat columns."""
    agg = changes.groupBy(spec.key).agg(*lineage_aggs(spec))
    return agg.select(
        spec.key,
        F.col("_latest.ru").alias(RECORD_UUID),
        F.col("_latest.rt").alias(RECORD_TIMESTAMP),
        F.col("_first.fru").alias(FIRST_UUID),
        F.col("_first.frt").alias(FIRST_TIMESTAMP),
        F.col("_latest.src").alias(SOURCE),
    )


def child_entry_rows(changes: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """Every child entry of every change row: key, collection, child key, entry,
    entry time and message id; one explode over all collections."""
    def tagged(name: str) -> Column:
        return F.coalesce(
            F.transform(
                F.map_entries(F.col(name)),
                lambda e: F.struct(
                    F.lit(name).alias("collection"), e["key"].alias("child_key"), e["value"].alias("entry")
                ),
            ),
            F.array(),
        )

    per_child = [tagged(c.name) for c in spec.children]
    exploded = changes.select(spec.key, "message_uuid", F.explode(F.concat(*per_child)).alias("_c"))
    return exploded.select(
        spec.key,
        F.col("_c.collection").alias("collection"),
        F.col("_c.child_key").alias("child_key"),
        F.col("_c.entry").alias("entry"),
        F.col("_c.entry")[ENTRY_TIME].alias(ENTRY_TIME),
        "message_uuid",
    )


def latest_map_entries(changes: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """Winning entry per (key, collection, child key): the whole entry of the
    message with the greatest (entry time text, message id)."""
    rows = child_entry_rows(changes, spec)
    win = F.max_by(
        F.struct("entry", "message_uuid", ENTRY_TIME),
        F.struct(F.col(ENTRY_TIME), F.col("message_uuid")),
    )
    agg = rows.groupBy(spec.key, "collection", "child_key").agg(win.alias("_w"))
    return agg.select(
        spec.key,
        "collection",
        "child_key",
        F.col("_w." + ENTRY_TIME).alias(ENTRY_TIME),
        F.col("_w.message_uuid").alias("message_uuid"),
        F.col("_w.entry").alias("entry"),
    )


@per_session
def _collapse_plan(spec: EntitySpec):
    """Column expressions of ``collapse_batch``, built once per session."""
    scalar_aggs = [*latest_non_null_aggs(spec.scalars, spec), *lineage_aggs(spec)]
    scalars = F.struct(*[F.col(c) for c in spec.scalars], lineage_from_aggs().alias(spec.lineage)).alias("_s")
    newest = F.max_by("entry", F.struct(F.col(ENTRY_TIME), F.col("message_uuid"))).alias("entry")
    row_aggs = [F.first("_s", ignorenulls=True).alias("_s")]
    for c in spec.children:
        m = F.map_from_entries(F.collect_list(F.when(F.col("collection") == c.name, F.struct("child_key", "entry"))))
        row_aggs.append(F.when(F.size(m) > 0, m).alias(c.name))
    out = []
    for f in spec.table_schema.fields:
        if f.name == spec.key or f.name in spec.child_names:
            col = F.col(f.name)
        elif f.name == spec.lineage:
            col = F.array(F.col(f"_s.{f.name}"))
        else:
            col = F.col(f"_s.{f.name}")
        out.append(col.cast(f.dataType).alias(f.name))
    return scalar_aggs, scalars, newest, row_aggs, out


def collapse_batch(changes: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """One row per key: newest non-null scalars, newest entry per child key,
    and the batch lineage; rows with a null key are not collapsed.

    Scalars are reduced by key, child entries by (key, collection, child key), so
    that each of the two sorts only its own columns; a last aggregation gathers
    both into one row per key.  The change rows are read twice: rows that are costly
    to derive should be staged before.
    """
    scalar_aggs, scalars, newest, row_aggs, out = _collapse_plan(spec)
    rows = changes.filter(F.col(spec.key).isNotNull())
    flat = rows.groupBy(spec.key).agg(*scalar_aggs).select(spec.key, scalars)
    entries = child_entry_rows(rows, spec).groupBy(spec.key, "collection", "child_key").agg(newest)
    both = flat.unionByName(entries, allowMissingColumns=True)
    return both.groupBy(spec.key).agg(*row_aggs).select(*out)


def needed_records(changes: DataFrame, record: tuple[str, ...], spec: EntitySpec = PROFILE) -> DataFrame:
    """The records, named by the columns ``record``, from which ``collapse_batch`` takes anything.

    These are the sources of each key's newest non-null values, of its newest child
    entries and of the two ends of its lineage.  ``record`` decides ties.
    """
    name = F.struct(*record)
    ordered = F.struct(*spec.order)
    lineage = head(F.col(spec.lineage))
    winners = [
        F.max_by(name, F.when(F.col(c).isNotNull(), F.struct(*spec.order, F.col(c), *record)))
        for c in spec.scalars if c != "processing_time"
    ]
    winners.append(F.max_by(name, F.struct(ordered, *record)))
    first = F.struct(numeric_order(lineage[FIRST_TIMESTAMP]), lineage[FIRST_UUID].isNull(), lineage[FIRST_UUID], *record)
    winners.append(F.min_by(name, first))
    rows = changes.filter(F.col(spec.key).isNotNull())
    scalars = rows.groupBy(spec.key).agg(F.array(*winners).alias("records")).select(F.explode("records").alias("record"))

    def entries(collection: str) -> Column:
        told = F.transform(
            F.map_entries(collection),
            lambda e: F.struct(F.lit(collection).alias("collection"), e["key"].alias("child_key"), e["value"][ENTRY_TIME].alias("time")),
        )
        return F.coalesce(told, F.array())

    children = rows.select(spec.key, "message_uuid", name.alias("record"), F.explode(F.concat(*map(entries, spec.child_names))).alias("e"))
    newest = F.max_by("record", F.struct("e.time", "message_uuid", "record")).alias("record")
    taken = children.groupBy(spec.key, "e.collection", "e.child_key").agg(newest).select("record")
    return scalars.union(taken).filter(F.col("record").isNotNull()).select("record.*").distinct()
