"""Turning valid messages into flat change rows.

Derivation runs in two projections: the first cleans the envelope fields and
parses the change time once, the second builds versions, partitions, keyed
child maps and lineage from those columns.  Keeping them apart stops the
parsed change time from being re-evaluated inside every child-list lambda.
"""

from __future__ import annotations

from collections.abc import Mapping
import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions.children import ENTRY_TIME, keyed_entries, key_children
from changefold.functions.lineage import init_lineage
from changefold.functions.strings import clean_string
from changefold.functions.times import (
    change_time_or_default,
    date_partitions,
    processing_time,
    version_millis,
)
from changefold.operators.envelope import envelope_field
from changefold.functions import per_session
from changefold.profile import LINEAGE_SOURCE, PROFILE
from changefold.spec import ChildSpec, EntitySpec

RAW_PREFIX = "_raw_"


@per_session
def cleaned_columns(spec: EntitySpec) -> list[Column]:
    """Stage-one columns: cleaned envelope fields, normalised change time, raw child lists."""
    cols: list[Column] = []
    for name, path in spec.fields:
        raw = envelope_field(path)
        if name == "changed_date_time":
            cols.append(change_time_or_default(clean_string(raw)).alias(name))
        elif name == "message_source":
            cols.append(raw.alias(name))
        else:
            cols.append(clean_string(raw).alias(name))
    for child in spec.children:
        cols.append(envelope_field(f"message.{child.source}").alias(RAW_PREFIX + child.name))
    return cols


def clean_fields(valid: DataFrame, keep: tuple[str, ...], spec: EntitySpec = PROFILE) -> DataFrame:
    """First stage: cleaned envelope fields, normalised change time, raw child lists.

    ``message_source`` is kept as sent; every other text field is cleaned.
    """
    return valid.select(*[F.col(k) for k in keep], *cleaned_columns(spec))


@per_session
def derived_columns(spec: EntitySpec, now: str | None) -> list[Column]:
    """Stage-two columns, in table order: versions, partitions, child maps, lineage."""
    changed = F.col("changed_date_time")
    created = F.col("created_date_time")
    parts = date_partitions(created)
    derived: dict[str, Column] = {
        "created_date": parts["created_date"],
        "last_updated": version_millis(changed),
        "processing_time": processing_time(now),
        "created_year": parts["created_year"],
        "created_month": parts["created_month"],
        spec.lineage: init_lineage(F.col("record_uuid"), F.col("record_timestamp"), F.lit(LINEAGE_SOURCE)),
    }
    for child in spec.children:
        derived[child.name] = key_children(F.col(RAW_PREFIX + child.name), child, changed, created)
    return [
        (derived[f.name] if f.name in derived else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in spec.table_schema.fields
    ]


def derive_changes(
    valid: DataFrame,
    keep: tuple[str, ...] = (),
    now: _dt.datetime | str | None = None,
    spec: EntitySpec = PROFILE,
) -> DataFrame:
    """One change row per valid message, in the table's column order plus ``keep``.

    ``valid`` holds parsed, validated records (see ``validate_messages``).
    """
    if isinstance(now, _dt.datetime):
        now = now.strftime("%Y-%m-%d %H:%M:%S")
    stage = clean_fields(valid, keep, spec)
    return stage.select(*[F.col(k) for k in keep], *derived_columns(spec, now))


def derive_child_rows(
    valid: DataFrame, child: ChildSpec, keep: tuple[str, ...], spec: EntitySpec = PROFILE
) -> DataFrame:
    """One row per (record, child key) of one child collection, attributes as columns."""
    stage = clean_fields(valid, keep, spec)
    entries = keyed_entries(
        F.col(RAW_PREFIX + child.name), child, F.col("changed_date_time"), F.col("created_date_time")
    )
    exploded = stage.select(*keep, spec.key, F.explode(entries).alias("_e"))
    names = [out for out, _ in child.attributes]
    if child.created_attribute:
        names.append(child.created_attribute)
    names.append(ENTRY_TIME)
    return exploded.select(
        *keep,
        spec.key,
        F.col("_e.child_key").alias("child_key"),
        *[F.col("_e.entry")[n].alias(n) for n in names],
    )


def apply_transformations(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Apply named column expressions in order; each sees the earlier results."""
    for name, expr in exprs.items():
        df = df.withColumn(name, expr)
    return df
