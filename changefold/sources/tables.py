"""The partitioned current-state table on Parquet files.

Plain Parquet has no ``MERGE`` or ``DELETE``, so every change to the table
is a rewrite of whole partitions, published with Spark's dynamic partition
overwrite:

1. compute the new contents of the partitions a change touches;
2. write them to a staging folder, with the list of touched partitions;
3. publish the staged rows with a dynamic partition overwrite, which swaps
   in each written partition at job commit (a merge stages only the rows it
   changed, and the others follow from the table here);
4. overwrite each touched partition that is now empty with an empty file,
   so rows that moved away do not linger in their old partition.

A publish that fails half way is repeated from the same staging folder, so
the table is never recomputed from a half-published state.  Readers always
read with the declared schema (partition inference would turn month ``01``
into the integer 1).
"""

from __future__ import annotations

from collections.abc import Callable
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from changefold.profile import PROFILE
from changefold.spec import KEY_PART, EntitySpec

# Folder name Spark gives a partition value that is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
COMPRESSION = "zstd"
# Most texts here differ, so dictionaries take longer to build than they save once the pages are compressed.
NO_DICTIONARY = {"parquet.enable.dictionary": "false"}
# File in a staging folder whose rows are all in the table.
PUBLISHED = "_PUBLISHED"


def layout_columns(df: DataFrame, spec: EntitySpec = PROFILE) -> list[Column]:
    """The values that name the folder of each row of ``df``."""
    columns = [F.col(name) for name in spec.partition_by]
    if spec.key_parts:
        part = F.col(KEY_PART) if KEY_PART in df.columns else F.pmod(F.xxhash64(spec.key), F.lit(spec.key_parts)).cast("int")
        columns.append(part.alias(KEY_PART))
    return columns


def laid_out(rows: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """The table's columns of ``rows``, and what its folders are named by."""
    rows = rows.select(*spec.columns)
    return rows.select("*", layout_columns(rows, spec)[-1]) if spec.key_parts else rows


def partition_filter(pairs: list[tuple], spec: EntitySpec = PROFILE) -> Column:
    """Predicate on a table's folder columns only, true for the listed values (null-safe).

    Spark evaluates it against folder names, so only those folders are listed and read.
    """
    last: dict[tuple, list] = {}
    for pair in pairs:
        last.setdefault(pair[:-1], []).append(pair[-1])
    cond = F.lit(False)
    for first, values in last.items():
        match = F.lit(True)
        for name, value in zip(spec.layout, first):
            match = match & F.col(name).eqNullSafe(F.lit(value))
        end = F.col(spec.layout[-1])
        known = [v for v in values if v is not None]
        ends = end.isin(known) if known else F.lit(False)
        cond = cond | (match & ((ends | end.isNull()) if None in values else ends))
    return cond


def read_table(spark: SparkSession, path: str, spec: EntitySpec = PROFILE) -> DataFrame:
    """The current-state table, read with its declared schema.

    A table split by ``key_parts`` has the part as its last column.
    """
    schema = StructType(list(spec.table_schema))
    return spark.read.schema(schema.add(KEY_PART, "integer") if spec.key_parts else schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the file or folder exists on the table's file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file that says a step is done."""
    p, fs = _hadoop_path(spark, path)
    fs.create(p, True).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def sort_for_write(df: DataFrame, spec: EntitySpec = PROFILE, num_partitions: int | None = None) -> DataFrame:
    """Lay rows out for a partitioned write, sorted by (partition columns, key).

    The ``rebalance`` hint lets adaptive execution size the write tasks from
    the actual shuffle output: small table partitions are packed together
    and a skewed one (such as the null partition) is split over several
    tasks, without a sampling pass over the input.  An explicit
    ``num_partitions`` range-partitions instead.
    """
    cols = [*spec.layout, spec.key]
    if num_partitions:
        laid_out = df.repartitionByRange(num_partitions, *cols)
    else:
        laid_out = df.hint("rebalance", *spec.layout)
    return laid_out.sortWithinPartitions(*cols)


def write_table(df: DataFrame, path: str, spec: EntitySpec = PROFILE, num_partitions: int | None = None) -> None:
    """Create or replace the whole table: overwrite data and layout, partitioned by year and month."""
    (
        sort_for_write(laid_out(df, spec), spec, num_partitions)
        .write.mode("overwrite")
        .options(compression=COMPRESSION, **NO_DICTIONARY)
        .partitionBy(*spec.layout)
        .parquet(path)
    )


def create_table(spark: SparkSession, path: str, spec: EntitySpec = PROFILE) -> None:
    """Create or replace an empty table at ``path``."""
    empty = spark.createDataFrame([], spec.table_schema)
    laid_out(empty, spec).write.mode("overwrite").partitionBy(*spec.layout).parquet(path)


def partition_folder(pair: tuple, spec: EntitySpec = PROFILE) -> str:
    """Relative folder of one partition (values are digits, so need no escaping)."""
    return "/".join(f"{name}={NULL_PARTITION if value is None else value}" for name, value in zip(spec.layout, pair))


def partitions_of(df: DataFrame, spec: EntitySpec = PROFILE) -> list[tuple]:
    """Distinct partition value pairs of a DataFrame, collected.

    Bounded by the number of table partitions (years times months, times
    ``key_parts``), not by the number of rows.
    """
    return [tuple(r) for r in df.select(*layout_columns(df, spec)).distinct().collect()]


def stage_rows(rows: DataFrame, staging: str, spec: EntitySpec = PROFILE, also: tuple[str, ...] = ()) -> None:
    """Write the new contents of the touched partitions to the staging folder,
    unpartitioned (a few files); the table layout is made when publishing.
    Columns named in ``also`` stay in the staging."""
    rows.select(*spec.columns, *also).write.mode("overwrite").options(**NO_DICTIONARY).parquet(f"{staging}/rows")


def layout_schema(spec: EntitySpec = PROFILE) -> StructType:
    schema = StructType([spec.table_schema[name] for name in spec.partition_by])
    return schema.add(KEY_PART, "integer") if spec.key_parts else schema


def stage_touched(spark: SparkSession, pairs: list[tuple], staging: str, spec: EntitySpec = PROFILE) -> None:
    """Record which partitions a change touches, next to its staged rows.

    They are told in one literal, so no Python worker starts for a few short rows.
    """
    schema = layout_schema(spec)
    told = json.dumps([dict(zip(schema.names, pair)) for pair in pairs])
    rows = spark.range(1, numPartitions=1).select(F.inline(F.from_json(F.lit(told), ArrayType(schema))))
    rows.write.mode("overwrite").parquet(f"{staging}/touched")


def staged_touched(spark: SparkSession, staging: str, spec: EntitySpec = PROFILE) -> list[tuple]:
    return [tuple(r) for r in spark.read.schema(layout_schema(spec)).parquet(f"{staging}/touched").collect()]


def publish(
    spark: SparkSession,
    table: str,
    staging: str,
    spec: EntitySpec = PROFILE,
    layout: Callable[[DataFrame], DataFrame] | None = None,
    merged: bool = False,
) -> None:
    """Swap the staged partitions into the table and empty touched partitions
    that received no rows.  Safe to repeat.

    ``layout`` arranges the rows into write tasks (default ``sort_for_write``).
    With ``merged`` the staging holds only new and changed rows, and the table's
    rows of all other keys stay.  That gives the same table from any state in which
    an earlier try has left it, as no staged key is taken from there.
    """
    rows = laid_out(spark.read.schema(spec.table_schema).parquet(f"{staging}/rows"), spec)
    touched = staged_touched(spark, staging, spec)
    present = set(partitions_of(rows, spec))
    if merged:
        stored = read_table(spark, table, spec)
        keys = rows.select(spec.key)
        if left := [pair for pair in touched if pair not in present]:
            present |= set(partitions_of(stored.filter(partition_filter(left, spec)).join(keys, spec.key, "left_anti"), spec))
        others = stored.filter(partition_filter(touched, spec)).join(keys, spec.key, "left_anti")
        rows = laid_out(others, spec).unionByName(rows)
    (
        (layout(rows) if layout else sort_for_write(rows, spec))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(compression=COMPRESSION, **NO_DICTIONARY)
        .partitionBy(*spec.layout)
        .parquet(table)
    )
    data_schema = StructType([f for f in spec.table_schema.fields if f.name not in spec.partition_by])
    empty = spark.createDataFrame([], data_schema)
    for pair in touched:
        folder = f"{table.rstrip('/')}/{partition_folder(pair, spec)}"
        if pair not in present and path_exists(spark, folder):
            empty.coalesce(1).write.mode("overwrite").option("compression", COMPRESSION).parquet(folder)
    mark(spark, f"{staging}/{PUBLISHED}")


def finish_publish(spark: SparkSession, table: str, staging: str, spec: EntitySpec = PROFILE) -> bool:
    """Publish a complete staging whose publish was interrupted; true if there was one.

    Until then the table may lack a partition that only the staging holds.
    """
    if not is_complete(spark, f"{staging}/rows") or path_exists(spark, f"{staging}/{PUBLISHED}"):
        return False
    publish(spark, table, staging, spec)
    return True


def rewrite_partitions(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    touched: list[tuple],
    staging: str,
    spec: EntitySpec = PROFILE,
) -> None:
    """Stage then publish new contents for the ``touched`` partitions.

    If ``staging`` already holds a complete result (a repeated run of the
    same change) it is published again instead of being recomputed.
    """
    if not is_complete(spark, f"{staging}/rows"):
        stage_touched(spark, touched, staging, spec)
        stage_rows(rows, staging, spec)
    publish(spark, table, staging, spec)


def file_layout(table_df: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """Per data file: partition values, path, size and row count."""
    per_file = table_df.select(
        *spec.layout, F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    )
    return per_file.groupBy(*spec.layout, "file_path").agg(
        F.count(F.lit(1)).alias("num_rows"), F.max("file_size").alias("file_size")
    )


def table_detail(spark: SparkSession, path: str, spec: EntitySpec = PROFILE) -> DataFrame:
    """Per partition holding rows: row count, data files and bytes on storage."""
    return summed_layout(file_layout(read_table(spark, path, spec), spec), spec)


def summed_layout(files: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """The same for each partition, from the figures of its files."""
    return files.groupBy(*spec.layout).agg(
        F.sum("num_rows").cast("bigint").alias("num_rows"),
        F.count(F.lit(1)).cast("bigint").alias("num_files"),
        F.sum("file_size").cast("bigint").alias("size_bytes"),
    )


def compaction_candidates(detail: DataFrame, target_bytes: int, min_files: int = 2) -> DataFrame:
    """Partitions with several files smaller on average than the target,
    and how many files each should become."""
    return detail.filter(
        (F.col("num_files") >= min_files) & (F.col("size_bytes") / F.col("num_files") < target_bytes)
    ).withColumn(
        "target_files", F.greatest(F.lit(1), F.ceil(F.col("size_bytes") / F.lit(target_bytes))).cast("int")
    ).filter(F.col("target_files") < F.col("num_files"))


def spread_over_files(rows: DataFrame, sizes: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """Rows in as many tasks for each partition as ``sizes``, a row per partition, has ``target_files``."""
    cond = [rows[p].eqNullSafe(sizes[p]) for p in spec.layout]
    bucket = F.pmod(F.xxhash64(rows[spec.key]), sizes["target_files"]).alias("_bucket")
    spread = rows.join(F.broadcast(sizes), cond, "inner").select(*[rows[c] for c in rows.columns], bucket)
    total = max(1, sizes.agg(F.sum("target_files")).first()[0] or 0)
    return (
        spread.repartition(total, *spec.layout, "_bucket")
        .drop("_bucket")
        .sortWithinPartitions(*spec.layout, spec.key)
    )


def compact_table(
    spark: SparkSession, path: str, staging: str, target_bytes: int = 128 * 1024 * 1024, spec: EntitySpec = PROFILE
) -> list[tuple]:
    """Rewrite partitions made of many small files as fewer, larger files.

    Rows, values and partitions do not change.  Each chosen partition is
    spread over ``target_files`` hash buckets of the key, so one large
    partition is written by several tasks.  Returns the rewritten partitions.
    An earlier run on the same ``staging`` is only completed, if it stopped while
    publishing.
    """
    if finish_publish(spark, path, staging, spec) or path_exists(spark, f"{staging}/{PUBLISHED}"):
        return staged_touched(spark, staging, spec)
    detail = table_detail(spark, path, spec)
    chosen = compaction_candidates(detail, target_bytes).select(*spec.layout, "target_files")
    plan = chosen.collect()  # one row per table partition at most
    if not plan:
        return []
    pairs = [tuple(r[p] for p in spec.layout) for r in plan]
    table = read_table(spark, path, spec).filter(partition_filter(pairs, spec))
    sizes = spark.createDataFrame(plan, chosen.schema)
    stage_touched(spark, pairs, staging, spec)
    stage_rows(table, staging, spec)
    publish(spark, path, staging, spec, layout=lambda rows: spread_over_files(rows, sizes, spec))
    return pairs
