"""Operators on child collections: keying raw lists, merging keyed maps and
element lists.

Child lists are small per message, so the higher-order functions used here
(``filter``, ``transform``, ``exists``, ``map_zip_with``) run in the JVM on one
row at a time with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from changefold.functions.strings import clean_attribute
from changefold.functions.times import UNKNOWN_CHANGE_TIME, UNKNOWN_CREATION_TIME
from changefold.spec import ChildSpec

ENTRY_TIME = "last_updated_timestamp"
ELEMENT_KEY = "pk"


def _present(v: Column) -> Column:
    return F.coalesce(v, F.lit("")) != F.lit("")


def has_key_parts(e: Column, spec: ChildSpec) -> Column:
    """True when the element is present and every key part is non-null and non-empty."""
    cond = e.isNotNull()
    for part in spec.key_parts:
        cond = cond & _present(e[part])
    return cond


def child_key(e: Column, spec: ChildSpec) -> Column:
    """Key parts joined by ``.``, as sent (untrimmed)."""
    return F.concat_ws(".", *[e[part] for part in spec.key_parts])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def entry_attributes(e: Column, spec: ChildSpec, changed: Column, created: Column) -> Column:
    """Attribute map of one keyed entry: renamed, stripped values; blanks are null.

    The values are looked up and stripped once each, before the map is made.
    """

    def named(values: Column) -> Column:
        pairs: list[Column] = []
        for i, (out, _) in enumerate(spec.attributes):
            pairs += [F.lit(out), spec.transforms.get(out, lambda v: v)(values[i])]
        if spec.created_attribute:
            pairs += [F.lit(spec.created_attribute), F.coalesce(created, F.lit(UNKNOWN_CREATION_TIME))]
        pairs += [F.lit(ENTRY_TIME), changed]
        return F.create_map(*pairs)

    return let(F.transform(F.array(*[e[src] for _, src in spec.attributes]), clean_attribute), named)


def keyed_entries(raw: Column, spec: ChildSpec, changed: Column, created: Column) -> Column:
    """Array of ``struct(child_key, entry)`` for a raw child list.

    Elements lacking a key part are skipped; of elements sharing a key the
    later in the list wins.  A null list stays null.  Keys are sorted with their
    positions, so that repeated ones are neighbours.
    """

    def last_of_each(keys: Column) -> Column:
        def is_last(x: Column, i: Column) -> Column:
            return ~F.coalesce(F.get(keys, i + 1)["k"] == x["k"], F.lit(False))

        return F.sort_array(F.transform(F.filter(keys, is_last), lambda x: F.struct(x["i"].alias("i"), x["k"].alias("k"))))

    def keyed(usable: Column) -> Column:
        keys = F.sort_array(F.transform(usable, lambda e, i: F.struct(child_key(e, spec).alias("k"), i.alias("i"))))
        return F.transform(
            let(keys, last_of_each),
            lambda x: F.struct(x["k"].alias("child_key"), entry_attributes(usable[x["i"]], spec, changed, created).alias("entry")),
        )

    return F.when(raw.isNotNull(), let(F.filter(raw, lambda e: has_key_parts(e, spec)), keyed))


def key_children(raw: Column, spec: ChildSpec, changed: Column, created: Column) -> Column:
    """Raw child list -> map by child key.  Null or empty list gives null; a list
    whose elements are all skipped gives an empty map."""
    entries = keyed_entries(raw, spec, changed, created)
    return F.when(F.size(raw) > 0, F.map_from_entries(entries))


def _empty(m: Column) -> Column:
    return m.isNull() | (F.size(m) == 0)


def merge_keyed_maps(preferred: Column, other: Column) -> Column:
    """Union of two keyed maps.  On a shared key ``other``'s entry replaces
    ``preferred``'s whole only when its entry time text is strictly greater
    (a missing preferred time counts as the 1985 sentinel).  One side null or
    empty gives the other; both give null."""
    merged = F.map_zip_with(
        preferred,
        other,
        lambda k, p, o: F.when(p.isNull(), o)
        .when(o.isNull(), p)
        .when(
            o[ENTRY_TIME] > F.coalesce(p[ENTRY_TIME], F.lit(UNKNOWN_CHANGE_TIME)), o
        )
        .otherwise(p),
    )
    return (
        F.when(_empty(preferred), F.when(~_empty(other), other))
        .when(_empty(other), preferred)
        .otherwise(merged)
    )


def _nonempty_keys(elements: Column) -> Column:
    return F.filter(F.transform(elements, lambda x: x[ELEMENT_KEY]), _present)


def upsert_list_elements(incoming: Column, existing: Column) -> Column:
    """Incoming elements, then existing ones whose ``pk`` is not incoming.
    An empty ``pk`` never matches; one side empty gives the other; both give null."""
    in_keys = _nonempty_keys(incoming)
    kept = F.filter(
        existing,
        lambda x: ~(_present(x[ELEMENT_KEY]) & F.coalesce(F.array_contains(in_keys, x[ELEMENT_KEY]), F.lit(False))),
    )
    return (
        F.when(_empty(incoming), F.when(~_empty(existing), existing))
        .when(_empty(existing), incoming)
        .otherwise(F.concat(incoming, kept))
    )


def delete_list_elements(incoming: Column, existing: Column) -> Column:
    """Existing elements whose non-empty ``pk`` is not incoming.  Existing empty
    gives null; incoming empty leaves existing whole; removing all gives ``[]``."""
    in_keys = _nonempty_keys(incoming)
    kept = F.filter(
        existing, lambda x: ~F.coalesce(F.array_contains(in_keys, x[ELEMENT_KEY]), F.lit(False))
    )
    return F.when(_empty(existing), F.lit(None)).when(_empty(incoming), existing).otherwise(kept)


def with_attribute(e: Column, name: str, value: Column) -> Column:
    """An element with one attribute set.  Of attributes that the element repeats
    the last stays; a null element stays null."""
    repeated = F.size(F.array_distinct(F.map_keys(e))) < F.size(e)
    once = F.map_from_entries(
        F.filter(F.map_entries(e), lambda x, i: ~F.array_contains(F.slice(F.map_keys(e), i + 2, F.size(e)), x["key"]))
    )
    others = F.map_filter(F.when(repeated, once).otherwise(e), lambda k, v: k != F.lit(name))
    return F.map_concat(others, F.create_map(F.lit(name), value))


def stamp_list_elements(elements: Column, ts: Column) -> Column:
    """Set or overwrite ``last_updated_timestamp`` in every element; nulls stay null."""
    return F.transform(elements, lambda e: with_attribute(e, ENTRY_TIME, ts))
