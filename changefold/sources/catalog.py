"""The table in Spark's catalog: bucketed by key, changed by switching partitions.

A table at a path is changed by overwriting folders, and a reader can come while a
partition is being replaced.  Here new contents go to a folder of their own, and then
the catalog is told, partition by partition, where to read.  Readers that began
earlier finish on the old files, which stay.

With buckets, a merge joins the table where it lies: only the incoming side is
shuffled, however large the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from changefold.operators.merge import touched_partitions, upsert
from changefold.profile import PROFILE
from changefold.sources.tables import (
    COMPRESSION,
    compaction_candidates,
    file_layout,
    partition_filter,
    partition_folder,
    partitions_of,
    spread_over_files,
    summed_layout,
)
from changefold.spec import EntitySpec


def register_table(spark: SparkSession, name: str, path: str, spec: EntitySpec = PROFILE) -> None:
    """Enter an existing folder of partitions, without buckets, in the catalog."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.table_schema)
    by = ", ".join(spec.partition_by)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({by}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def save_table(rows: DataFrame, name: str, path: str, buckets: int, spec: EntitySpec = PROFILE) -> None:
    """Create a table at ``path`` with one file for each bucket in each partition."""
    (
        rows.select(*spec.columns)
        .repartition(buckets, spec.key)
        .write.partitionBy(*spec.partition_by)
        .bucketBy(buckets, spec.key)
        .sortBy(spec.key)
        .option("path", path)
        .option("compression", COMPRESSION)
        .saveAsTable(name)
    )


def switch_partitions(spark: SparkSession, name: str, folder: str, touched: list[tuple], spec: EntitySpec = PROFILE) -> None:
    """Let readers find the ``touched`` partitions in ``folder``; those not there are empty now.  Safe to repeat."""
    written = set(partitions_of(spark.read.schema(spec.table_schema).parquet(folder), spec))
    for pair in touched:
        values = ", ".join(f"{n}={'null' if v is None else repr(v)}" for n, v in zip(spec.partition_by, pair))
        if pair in written:
            place = f"{folder}/{partition_folder(pair, spec)}"
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({values}) LOCATION '{place}'")
            spark.sql(f"ALTER TABLE {name} PARTITION ({values}) SET LOCATION '{place}'")
        else:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({values})")
    spark.catalog.refreshTable(name)


def merge_into(spark: SparkSession, name: str, incoming: DataFrame, folder: str, buckets: int, spec: EntitySpec = PROFILE) -> list[tuple]:
    """Merge a collapsed batch into a bucketed table; ``folder`` is new and takes the touched partitions."""
    stored = spark.table(name)
    touched = partitions_of(touched_partitions(stored, incoming, spec, always_null=False), spec)
    written = f"{name}_{uuid.uuid4().hex[:12]}"
    save_table(upsert(stored.filter(partition_filter(touched, spec)), incoming, spec), written, folder, buckets, spec)
    switch_partitions(spark, name, folder, touched, spec)
    spark.sql(f"DROP TABLE {written}")  # only its name: the files belong to the table now
    return touched


def compact_table(spark: SparkSession, name: str, folder: str, target_bytes: int = 128 * 1024 * 1024, spec: EntitySpec = PROFILE) -> list[tuple]:
    """Rewrite partitions made of many small files, without buckets, as fewer, larger ones in ``folder``.

    No row changes, and a reader sees each partition's old files or its new ones.
    """
    detail = summed_layout(file_layout(spark.table(name), spec), spec)
    chosen = compaction_candidates(detail, target_bytes).select(*spec.partition_by, "target_files")
    plan = chosen.collect()  # one row per table partition at most
    if not plan:
        return []
    touched = [tuple(r[p] for p in spec.partition_by) for r in plan]
    rows = spark.table(name).filter(partition_filter(touched, spec))
    spread = spread_over_files(rows, spark.createDataFrame(plan, chosen.schema), spec)
    spread.write.option("compression", COMPRESSION).partitionBy(*spec.partition_by).parquet(folder)
    switch_partitions(spark, name, folder, touched, spec)
    return touched
