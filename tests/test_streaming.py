"""Streaming upsert, resume and compaction over landed files of made-up messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changefold.plans.batch import process_batch
from changefold.sources.tables import create_table, read_table, table_detail
from changefold.sources.topic import FEED_SCHEMA, read_messages
from changefold.streaming.monitor import WINDOW_SCHEMA, intake_windows, start_intake_monitor

from messages import message


def t(n):
    return f"05Jan2026 10:{n:02d}:00.000"


def land(spark, folder, batches):
    """One file per batch of payloads, written oldest first."""
    offset = 0
    for i, payloads in enumerate(batches):
        rows = []
        for p in payloads:
            rows.append((offset, offset % 2, "customer-profile-updates", None, p, dt.datetime(2026, 1, 5, 6, i, offset % 60)))
            offset += 1
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")


BATCHES = [
    [message(customer="1", changed=t(10), name="a", uuid="m1"), message(customer="2", changed=t(10), uuid="m2")],
    [message(customer="1", changed=t(30), name=None, uuid="m3", created="2019-01-01 00:00:00"), None],
    [message(customer="1", changed=t(20), name="b", uuid="m4"), message(customer="3", changed=t(5), uuid="m5")],
    [message(customer="2", changed=t(40), name="z", uuid="m6", created="2018-05-05 00:00:00")],
]


def snapshot(spark, table):
    cols = ["customer_number", "message_name", "last_updated", "created_year"]
    return sorted(tuple(r) for r in read_table(spark, table).select(*cols).collect())


def sequential(spark, tmp_path, batches):
    table = str(tmp_path / "seq")
    create_table(spark, table)
    for i, payloads in enumerate(batches):
        rows = [(j, 0, "t", None, p, dt.datetime(2026, 1, 5)) for j, p in enumerate(payloads)]
        process_batch(spark, spark.createDataFrame(rows, FEED_SCHEMA), table, str(tmp_path / f"seq-st{i}"), i)
    return snapshot(spark, table)


class Crash(RuntimeError):
    pass


def test_intake_windows_emit_final_counts(spark, tmp_path):
    landing, work, sink = str(tmp_path / "in"), str(tmp_path / "work"), str(tmp_path / "out")
    land(spark, landing, BATCHES)
    # A made-up record an hour later closes every earlier window.
    late = [(99, 5, "t", None, None, dt.datetime(2026, 1, 5, 8, 0, 0))]
    spark.createDataFrame(late, FEED_SCHEMA).write.mode("overwrite").parquet(f"{landing}/part=999")
    q = start_intake_monitor(read_messages(spark, landing, max_files_per_trigger=2), sink, work, {"availableNow": True})
    q.awaitTermination()
    got = spark.read.schema(WINDOW_SCHEMA).parquet(sink).filter(F.col("topic_partition") != 5)
    static = intake_windows(spark.read.schema(FEED_SCHEMA).parquet(landing)).filter(F.col("topic_partition") != 5)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in static.collect())
