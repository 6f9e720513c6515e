"""Lineage: each row records its latest and first source record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changefold.functions.strings import is_blank

RECORD_UUID = "record_uuid"
RECORD_TIMESTAMP = "record_timestamp"
FIRST_UUID = "first_record_uuid"
FIRST_TIMESTAMP = "first_record_timestamp"
SOURCE = "source"


def lineage_record(ru: Column, rt: Column, fru: Column, frt: Column, source: Column) -> Column:
    """One lineage map with the five keys in their fixed order."""
    return F.create_map(
        F.lit(RECORD_UUID), ru,
        F.lit(RECORD_TIMESTAMP), rt,
        F.lit(FIRST_UUID), fru,
        F.lit(FIRST_TIMESTAMP), frt,
        F.lit(SOURCE), source,
    )


def init_lineage(record_uuid: Column, record_timestamp: Column, source: Column) -> Column:
    """One-element lineage list whose latest and first pairs are both this record."""
    return F.array(lineage_record(record_uuid, record_timestamp, record_uuid, record_timestamp, source))


def head(records: Column) -> Column:
    """First element of a lineage list, or null for a null or empty list."""
    return F.try_element_at(records, F.lit(1))


def _empty(a: Column) -> Column:
    return a.isNull() | (F.size(a) == 0)


def advance_lineage(new: Column, old: Column) -> Column:
    """Standalone advance rule on the list heads: latest pair from ``new``
    unless blank, first pair from ``old`` unless blank (else the resolved
    latest pair), source from ``old`` unless blank.  If one list is null or
    empty the other's head is returned as it is."""
    n, o = head(new), head(old)

    def pick(a: Column, b: Column) -> Column:
        return F.when(is_blank(a), b).otherwise(a)

    ru = pick(n[RECORD_UUID], o[RECORD_UUID])
    rt = pick(n[RECORD_TIMESTAMP], o[RECORD_TIMESTAMP])
    rec = lineage_record(
        ru, rt, pick(o[FIRST_UUID], ru), pick(o[FIRST_TIMESTAMP], rt), pick(o[SOURCE], n[SOURCE])
    )
    return F.when(_empty(new), o).when(_empty(old), n).otherwise(rec)


def source_info(source: Column, record_timestamp: Column, record_uuid: Column) -> Column:
    """Uncleaned map of source system (key ``Source``), record time and record id."""
    return F.create_map(
        F.lit("Source"), source, F.lit(RECORD_TIMESTAMP), record_timestamp, F.lit(RECORD_UUID), record_uuid
    )


def prepend_source_info(incoming: Column, existing: Column) -> Column:
    """Incoming list then existing list, duplicates kept; one side empty gives the other."""
    return (
        F.when(_empty(incoming), F.when(~_empty(existing), existing))
        .when(_empty(existing), incoming)
        .otherwise(F.concat(incoming, existing))
    )


def append_source_record(record: Column, existing: Column) -> Column:
    """Append one lineage map to a history.  An empty map changes nothing; an
    empty history gives the map alone; both empty give null."""
    rec_empty = record.isNull() | (F.size(record) == 0)
    return (
        F.when(rec_empty, F.when(~_empty(existing), existing))
        .when(_empty(existing), F.array(record))
        .otherwise(F.concat(existing, F.array(record)))
    )


def earliest_record_id(records: Column) -> Column:
    """First-record id whose first-record time is smallest as text; ties to the
    earliest position; null when no element has a first-record time."""
    cands = F.filter(
        F.transform(
            records,
            lambda x, i: F.struct(x[FIRST_TIMESTAMP].alias("t"), i.alias("p"), x[FIRST_UUID].alias("id")),
        ),
        lambda s: s["t"].isNotNull(),
    )
    return F.array_min(cands)["id"]


def numeric_order(text: Column) -> Column:
    """Sort key for an epoch-second text: whole numbers first by value, then
    null or non-numeric values last."""
    num = text.try_cast("decimal(38,0)")
    whole = text.rlike(r"^[+-]?[0-9]+$")
    return F.struct(
        F.when(whole & num.isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("missing"),
        F.when(whole, num).alias("value"),
    )
