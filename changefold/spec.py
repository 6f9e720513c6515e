"""Specifications that drive the operators.

A ``ChildSpec`` says how one list of raw child objects in a message becomes a
map keyed by a composite child key.  An ``EntitySpec`` ties together the
envelope schema, the flattened field names, the merge key, the row version and
the merge policy of every column.  The collapse step and the upsert step both
read the same ``EntitySpec``, so their column lists cannot drift apart.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import StructType

# Name of the folders that split a partition by a hash of the key.
KEY_PART = "key_part"


@dataclass(frozen=True)
class ChildSpec:
    """How a raw child list becomes keyed entries.

    name:        output column of the keyed map (e.g. ``address_details``).
    source:      field of the incoming message holding the list.
    key_parts:   raw attribute names joined by ``.`` into the child key.
    attributes:  ordered (output name, input name) pairs that are kept.
    transforms:  optional per-output-attribute functions applied to the
                 cleaned value (e.g. renaming keys inside embedded JSON).
    created_attribute: name of the attribute carrying the profile creation
                 time, or None when the collection has none.
    """

    name: str
    source: str
    key_parts: tuple[str, ...]
    attributes: tuple[tuple[str, str], ...]
    transforms: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    created_attribute: str | None = None

    @property
    def input_attributes(self) -> tuple[str, ...]:
        """Every raw attribute name the keying step reads."""
        seen: list[str] = []
        for name in (*self.key_parts, *(src for _, src in self.attributes)):
            if name not in seen:
                seen.append(name)
        return tuple(seen)


@dataclass(frozen=True)
class EntitySpec:
    """Everything the pipeline needs to know about one entity type.

    envelope:     schema of the JSON message, used by ``from_json``.
    fields:       ordered (output column, envelope path) pairs selected raw.
    key:          merge key column.
    version:      row version column (epoch milliseconds).
    order:        columns that order messages inside a batch, newest greatest.
    scalars:      columns merged as "newest non-null value wins".
    children:     keyed child collections.
    lineage:      column holding the one-element lineage list.
    partition_by: table partition columns.
    key_parts:    each partition is split in so many folders by a hash of the
                  key, so that a merge rewrites only those that hold its keys;
                  0 leaves partitions whole.
    table_schema: full schema of the current-state table.
    """

    envelope: StructType
    fields: tuple[tuple[str, str], ...]
    key: str
    version: str
    order: tuple[str, ...]
    scalars: tuple[str, ...]
    children: tuple[ChildSpec, ...]
    lineage: str
    partition_by: tuple[str, ...]
    table_schema: StructType
    key_parts: int = 0

    @property
    def layout(self) -> tuple[str, ...]:
        """What the table's folders are named by."""
        return (*self.partition_by, KEY_PART) if self.key_parts else self.partition_by

    @property
    def child_names(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.children)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.table_schema.fields)
