"""Merging a collapsed batch into the current-state table.

The merge joins the sides on the key, followed by one projection of ``when``
expressions.  Stored rows are left-joined to the batch, and batch rows whose
key is not stored are added.  Spark picks each join from its own statistics, so
a small batch is sent to the stored rows, which then stay where they are.

Keys are unique on both sides, so no join has a skewed key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.functions import per_session
from changefold.functions.children import merge_keyed_maps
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
from changefold.functions.strings import is_blank
from changefold.profile import PROFILE
from changefold.sources.tables import layout_columns
from changefold.spec import EntitySpec

IN = "_in_"
ST = "_st_"
HAS_IN = "_has_in"
HAS_ST = "_has_st"


def evolve_schema(df: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """Pad ``df`` with typed null columns for what the table schema has and it
    lacks, in table order; existing values are unchanged."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in spec.table_schema.fields
        ]
    )


@per_session
def _prefixed_columns(spec: EntitySpec, prefix: str, flag: str, present: tuple[str, ...]) -> list[Column]:
    cols = [F.col(spec.key)]
    for f in spec.table_schema.fields:
        if f.name == spec.key:
            continue
        value = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(value.cast(f.dataType).alias(prefix + f.name))
    cols.append(F.lit(True).alias(flag))
    return cols


def _prefixed(df: DataFrame, prefix: str, flag: str, spec: EntitySpec) -> DataFrame:
    """The table's columns (missing ones as typed nulls) under a prefix, plus a presence flag."""
    return df.select(*_prefixed_columns(spec, prefix, flag, tuple(df.columns)))


def join_for_merge(stored: DataFrame, incoming: DataFrame, spec: EntitySpec = PROFILE, untouched: bool = True) -> DataFrame:
    """Stored and incoming rows side by side on the key, without stored rows that
    have no incoming one if ``untouched`` is off."""
    s = _prefixed(stored, ST, HAS_ST, spec)
    i = _prefixed(incoming, IN, HAS_IN, spec)
    if not untouched:
        return i.join(s.join(i.select(spec.key), spec.key, "left_semi"), spec.key, "left")
    matched_keys = s.select(spec.key).join(i.select(spec.key), spec.key, "left_semi")
    inserted = i.join(matched_keys, spec.key, "left_anti")
    return s.join(i, spec.key, "left").unionByName(inserted, allowMissingColumns=True)


def incoming_wins(spec: EntitySpec = PROFILE) -> Column:
    """Incoming wins a matched key when the stored version is strictly older."""
    return F.col(ST + spec.version) < F.col(IN + spec.version)


PREF = "_p_"
OTHER = "_o_"
WIN = "_incoming_wins"


def merge_lineage(spec: EntitySpec = PROFILE) -> Column:
    """Lineage of a matched key from the preferred (row winner) and other
    sides: latest pair from the winner unless blank, first pair the smallest
    (numeric time, id) of both sides, nulls last, source from the stored side
    unless blank.  A null or empty side gives the other."""
    w_list, o_list = F.col(PREF + spec.lineage), F.col(OTHER + spec.lineage)
    w, o = head(w_list), head(o_list)
    st = F.when(F.col(WIN), o).otherwise(w)
    inc = F.when(F.col(WIN), w).otherwise(o)

    def pick(a: Column, b: Column) -> Column:
        return F.when(is_blank(a), b).otherwise(a)

    def first_key(h: Column) -> Column:
        return F.struct(numeric_order(h[FIRST_TIMESTAMP]), h[FIRST_UUID].isNull(), h[FIRST_UUID])

    w_first_smaller = F.coalesce(first_key(w) <= first_key(o), F.lit(True))
    first_src = F.when(w_first_smaller, w).otherwise(o)
    rec = lineage_record(
        pick(w[RECORD_UUID], o[RECORD_UUID]),
        pick(w[RECORD_TIMESTAMP], o[RECORD_TIMESTAMP]),
        first_src[FIRST_UUID],
        first_src[FIRST_TIMESTAMP],
        pick(st[SOURCE], inc[SOURCE]),
    )
    w_empty = w_list.isNull() | (F.size(w_list) == 0)
    o_empty = o_list.isNull() | (F.size(o_list) == 0)
    return F.when(w_empty, o_list).when(o_empty, w_list).otherwise(F.array(rec))


@per_session
def sides(spec: EntitySpec = PROFILE) -> list[Column]:
    """First projection of the merge: per column, the preferred side's value
    (the row winner, or the only side present) and the other side's value."""
    only_st = F.col(HAS_IN).isNull()
    only_in = F.col(HAS_ST).isNull()
    win = F.coalesce(incoming_wins(spec), F.lit(False)) | only_in
    out: list[Column] = [F.col(spec.key), win.alias(WIN), (only_st | only_in).alias("_unmatched")]
    for c in spec.columns:
        if c == spec.key:
            continue
        s, i = F.col(ST + c), F.col(IN + c)
        out.append(F.when(win, i).otherwise(s).alias(PREF + c))
        out.append(F.when(win, s).otherwise(i).alias(OTHER + c))
    return out


@per_session
def merged_columns(spec: EntitySpec = PROFILE) -> list[Column]:
    """Second projection of the merge, over ``sides``.

    Unmatched rows pass through as they are.  For a matched key each scalar
    takes the winner's value unless null, each child map is merged entry by
    entry with the winner taking ties, and lineage follows ``merge_lineage``.
    Keeping the side choice in its own projection keeps each generated
    method small enough to be compiled by the JIT.
    """
    unmatched = F.col("_unmatched")
    out: list[Column] = []
    for f in spec.table_schema.fields:
        c = f.name
        if c == spec.key:
            out.append(F.col(c))
            continue
        p, o = F.col(PREF + c), F.col(OTHER + c)
        if c in spec.child_names:
            matched = merge_keyed_maps(p, o)
        elif c == spec.lineage:
            matched = merge_lineage(spec)
        else:
            matched = F.coalesce(p, o)
        out.append(F.when(unmatched, p).otherwise(matched).cast(f.dataType).alias(c))
    return out


def upsert(stored: DataFrame, incoming: DataFrame, spec: EntitySpec = PROFILE, untouched: bool = True) -> DataFrame:
    """Merged table rows: stored rows without incoming are unchanged (left out if
    ``untouched`` is off), incoming rows without stored are inserted, matched keys
    merge by version."""
    return join_for_merge(stored, incoming, spec, untouched).select(*sides(spec)).select(*merged_columns(spec))


# Columns that ``upsert_with_changes`` adds: what happened to the row, and the stored row it replaced.
CHANGE, BEFORE = "_change", "_before"


def upsert_with_changes(
    stored: DataFrame, incoming: DataFrame, spec: EntitySpec = PROFILE, untouched: bool = True
) -> DataFrame:
    """``upsert`` with each row's ``insert`` or ``update`` (null for rows without incoming ones)
    and, for updates, the stored row, taken from the same join."""
    matched = ~F.col("_unmatched")
    was = [F.when(F.col(WIN), F.col(OTHER + c)).otherwise(F.col(PREF + c)).alias(c) for c in spec.columns if c != spec.key]
    change = F.when(matched, F.lit("update")).when(F.col(WIN), F.lit("insert"))
    both = join_for_merge(stored, incoming, spec, untouched).select(*sides(spec))
    return both.select(*merged_columns(spec), change.alias(CHANGE), F.when(matched, F.struct(*was)).alias(BEFORE))


def merge_changes(merged: DataFrame, ignore: tuple[str, ...] = ("processing_time",), spec: EntitySpec = PROFILE) -> DataFrame:
    """The change feed of a merge, from the rows of ``upsert_with_changes`` alone."""
    rest = [c for c in spec.columns if c != spec.key]
    differs = rows_differ({c: (F.col(f"{BEFORE}.{c}"), F.col(c)) for c in rest if c not in ignore}, spec)
    images = F.when(F.col(CHANGE) == "insert", F.array(F.lit("insert"))).when(
        differs, F.array(F.lit("update_preimage"), F.lit("update_postimage"))
    )
    e = merged.filter(F.col(CHANGE).isNotNull()).select("*", F.explode(images).alias("_change_type"))
    old = F.col("_change_type") == "update_preimage"
    return e.select(spec.key, "_change_type", *[F.when(old, F.col(f"{BEFORE}.{c}")).otherwise(F.col(c)).alias(c) for c in rest])


def upsert_outcomes(stored: DataFrame, incoming: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """What the merge does to every key: newer, late, inserted or untouched."""
    s = stored.select(spec.key, F.col(spec.version).alias("stored_version"))
    i = incoming.select(spec.key, F.col(spec.version).alias("incoming_version"))
    j = s.join(i, spec.key, "full")
    outcome = (
        F.when(F.col("incoming_version").isNull(), F.lit("untouched"))
        .when(F.col("stored_version").isNull(), F.lit("inserted"))
        .when(F.col("stored_version") < F.col("incoming_version"), F.lit("newer"))
        .otherwise(F.lit("late"))
    )
    return j.select(spec.key, outcome.alias("outcome"), "stored_version", "incoming_version")


def touched_partitions(
    stored: DataFrame, incoming: DataFrame, spec: EntitySpec = PROFILE, always_null: bool = True
) -> DataFrame:
    """Partitions a merge may rewrite, each pair once: those of incoming rows and
    those already holding incoming keys, and the null partition unless
    ``always_null`` is off."""
    wanted = incoming.select(*layout_columns(incoming, spec))
    holding = stored.join(incoming.select(spec.key), spec.key, "left_semi").select(*layout_columns(stored, spec))
    if not always_null:
        return wanted.unionByName(holding).distinct()
    null_pair = incoming.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in wanted.schema])
    return wanted.unionByName(holding).unionByName(null_pair).distinct()


def partition_moves(stored: DataFrame, merged: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """Stored keys whose partition differs after the merge (null-safe)."""
    y, m = spec.partition_by
    s = stored.select(spec.key, F.col(y).alias("old_year"), F.col(m).alias("old_month"))
    a = merged.select(spec.key, F.col(y).alias("new_year"), F.col(m).alias("new_month"))
    j = s.join(a, spec.key, "inner")
    same = F.col("old_year").eqNullSafe(F.col("new_year")) & F.col("old_month").eqNullSafe(F.col("new_month"))
    return j.filter(~same).select(spec.key, "old_year", "old_month", "new_year", "new_month")


def _comparable(c: Column, kind: str) -> Column:
    """A form of a column that compares by content, ignoring map entry order."""
    if kind == "keyed_map":
        return F.array_sort(
            F.transform(F.map_entries(c), lambda e: F.struct(e["key"], F.array_sort(F.map_entries(e["value"]))))
        )
    if kind == "lineage":
        return F.transform(c, lambda m: F.array_sort(F.map_entries(m)))
    return c


def rows_differ(pairs: dict[str, tuple[Column, Column]], spec: EntitySpec = PROFILE) -> Column:
    """True when two forms of a row differ in any of these columns."""
    differs = F.lit(False)
    for c, (old, new) in pairs.items():
        kind = "keyed_map" if c in spec.child_names else "lineage" if c == spec.lineage else "scalar"
        differs = differs | ~_comparable(old, kind).eqNullSafe(_comparable(new, kind))
    return differs


def change_feed(
    before: DataFrame, after: DataFrame, ignore: tuple[str, ...] = ("processing_time",), spec: EntitySpec = PROFILE
) -> DataFrame:
    """Row-level changes between two snapshots of the table: ``insert``,
    ``delete``, ``update_preimage`` and ``update_postimage`` rows."""
    b = _prefixed(before, "_b_", "_has_b", spec)
    a = _prefixed(after, "_a_", "_has_a", spec)
    j = b.join(a, spec.key, "full")
    compared = [c for c in spec.columns if c != spec.key and c not in ignore]
    differs = rows_differ({c: (F.col("_b_" + c), F.col("_a_" + c)) for c in compared}, spec)
    types = (
        F.when(F.col("_has_b").isNull(), F.array(F.lit("insert")))
        .when(F.col("_has_a").isNull(), F.array(F.lit("delete")))
        .when(differs, F.array(F.lit("update_preimage"), F.lit("update_postimage")))
        .otherwise(F.array().cast("array<string>"))
    )
    e = j.select("*", F.explode(types).alias("_change_type"))
    use_after = F.col("_change_type").isin("insert", "update_postimage")
    cols = [F.col(spec.key), F.col("_change_type")]
    for f in spec.table_schema.fields:
        if f.name == spec.key:
            continue
        cols.append(F.when(use_after, F.col("_a_" + f.name)).otherwise(F.col("_b_" + f.name)).alias(f.name))
    return e.select(*cols)
