"""The message topic, as a batch table or as a stream.

A topic record carries its partition, offset, key, payload bytes and broker
append time.  From Kafka these come from the connector's columns; from a
folder of landed topic files they are read with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_name", T.StringType()),
        T.StructField("record_key", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("broker_time", T.TimestampType()),
    ]
)
FEED_KEYS = ("topic_partition", "record_offset")
# So many messages one task sorts and collapses in a few hundred MB.
RECORDS_PER_TASK = 80_000


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Kafka connector columns renamed to the topic record layout."""
    return df.select(
        F.col("offset").alias("record_offset"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("topic").alias("topic_name"),
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("broker_time"),
    )


def read_messages(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of topic records.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``,
    ``startingOffsets``, ``maxOffsetsPerTrigger``, security settings ...)
    the Kafka source is used, options passed through.  Otherwise ``path`` is
    a folder where topic records land as Parquet files, read with the
    declared schema, oldest files first.
    """
    if kafka_options:
        return from_kafka_columns(spark.readStream.format("kafka").options(**kafka_options).load())
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Topic records at rest (one Parquet table)."""
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in FEED_SCHEMA.fields])


def drop_redelivered(messages: DataFrame, within: str) -> DataFrame:
    """A stream without records whose payload arrived already in the time ``within``.

    The watermark follows the time of arrival, not that of the message or the
    broker, so no record is ever too late, and payloads are forgotten in time.
    Tombstones, which have no payload, all stay.
    """
    told = F.coalesce(F.sha2("payload", 256), F.concat_ws("-", *FEED_KEYS))
    arriving = messages.withColumn("_arrived", F.current_timestamp()).withColumn("_payload", told)
    return arriving.withWatermark("_arrived", within).dropDuplicatesWithinWatermark(["_payload"]).drop("_arrived", "_payload")


def spread(df: DataFrame, min_partitions: int | None = None, records: int = 0) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) when the source yields fewer splits.

    Parsing and deriving messages is CPU-bound and narrow, so a source with
    one large split (one Parquet row group, few topic partitions) would run
    it on one core.  With ``records``, the number of rows, there are also enough
    tasks for ``RECORDS_PER_TASK`` each, so a task's memory doesn't grow with the
    source.  A source that already has enough splits is returned as it is.
    """
    want = max(min_partitions or df.sparkSession.sparkContext.defaultParallelism, -(-records // RECORDS_PER_TASK))
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def spread_files(df: DataFrame) -> DataFrame:
    """``spread`` for rows read from Parquet files, whose footers tell their number."""
    return spread(df, records=df.count())


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows read from Parquet files, dealt out by ``key`` if the files give too few or too large tasks.

    Rows of one key then lie in the same few tasks, so a partial aggregation by it
    leaves little to shuffle.  Spark sizes the tasks by their bytes and splits the
    rows of a busy key over several, as they are dealt by a hash that no later
    aggregation can take for its own.
    """
    want = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // RECORDS_PER_TASK))
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.withColumn("_near", F.xxhash64(key)).hint("rebalance", "_near").drop("_near")
