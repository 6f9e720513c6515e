"""An index beside a table: in which partition each key's row lies.

A merge must rewrite the partitions that hold its keys.  The index tells them from
a few bytes for each key, in place of a scan of the table's keys, and is split by the
same hash as the table, so a small batch reads only its own parts of it.

Keys that were deleted from the table may stay in the index; a merge that brings
them again then rewrites one partition more.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changefold.sources.tables import layout_columns, partition_filter, partitions_of, read_table, rewrite_partitions, write_table
from changefold.spec import KEY_PART, EntitySpec


def index_path(table: str) -> str:
    return f"{table.rstrip('/')}-locations"


def index_spec(spec: EntitySpec) -> EntitySpec:
    """The index as a table: the key and its partition, in a folder for each hash part."""
    columns = [spec.table_schema[name] for name in (spec.key, *spec.partition_by)]
    return replace(spec, partition_by=(KEY_PART,), table_schema=StructType(columns).add(KEY_PART, "integer"), key_parts=0)


def write_locations(spark: SparkSession, table: str, spec: EntitySpec) -> None:
    """Create or replace the index of the whole table."""
    write_table(read_table(spark, table, spec), index_path(table), index_spec(spec))


def _entries(spark: SparkSession, table: str, keys: DataFrame, spec: EntitySpec) -> tuple[DataFrame, list[tuple]]:
    """The index's parts that can hold ``keys``, and their numbers."""
    index = index_spec(spec)
    parts = partitions_of(keys.select(layout_columns(keys, spec)[-1]), index)
    return read_table(spark, index_path(table), index).filter(partition_filter(parts, index)), parts


def located_partitions(spark: SparkSession, table: str, incoming: DataFrame, spec: EntitySpec) -> DataFrame:
    """The partitions a merge of ``incoming`` may rewrite: those of its rows and those that hold its keys."""
    entries, _ = _entries(spark, table, incoming, spec)
    holding = entries.join(incoming.select(spec.key), spec.key, "left_semi").select(*spec.layout)
    return incoming.select(*layout_columns(incoming, spec)).unionByName(holding).distinct()


def update_locations(spark: SparkSession, table: str, staging: str, spec: EntitySpec) -> None:
    """Enter where a published batch put its keys.  Safe to repeat."""
    incoming = spark.read.parquet(f"{staging}/incoming").select(spec.key)
    rows = spark.read.schema(spec.table_schema).parquet(f"{staging}/rows")
    now = rows.join(incoming, spec.key, "left_semi")
    entries, parts = _entries(spark, table, incoming, spec)
    kept = entries.join(incoming, spec.key, "left_anti")
    placed = now.select(spec.key, *layout_columns(now, spec))
    rewrite_partitions(spark, index_path(table), kept.unionByName(placed), parts, f"{staging}/locations", index_spec(spec))
