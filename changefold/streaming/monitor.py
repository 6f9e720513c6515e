"""Streaming intake monitor: per topic partition and two-minute broker-time
window, records, valid records and distinct valid customers.

Windows are tumbling and aligned to the epoch.  A watermark on broker time
bounds the state: a window is emitted once, with its final counts, when the
watermark passes its end, and its state is then dropped.  Distinct customers
are kept per open window as a set, which is bounded by the customers active
in two minutes on one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefold.operators.envelope import REASON_COL, validate_messages

WINDOW = "2 minutes"
DEFAULT_WATERMARK = "10 minutes"
WINDOW_SCHEMA = "topic_partition int, window_start timestamp, records bigint, valid bigint, customers bigint"


def intake_windows(records: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Windowed intake counts of a (streaming or static) DataFrame of topic records."""
    checked = validate_messages(records).select("topic_partition", "broker_time", "customer_number", REASON_COL)
    valid = F.col(REASON_COL).isNull()
    agg = (
        checked.withWatermark("broker_time", watermark)
        .groupBy("topic_partition", F.window("broker_time", WINDOW).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(valid, F.lit(1))).alias("valid"),
            F.collect_set(F.when(valid, F.col("customer_number"))).alias("_customers"),
        )
    )
    return agg.select(
        "topic_partition",
        F.col("w.start").alias("window_start"),
        "records",
        "valid",
        F.size("_customers").cast("bigint").alias("customers"),
    )


def start_intake_monitor(
    records: DataFrame, sink: str, work: str, trigger: dict | None = None, watermark: str = DEFAULT_WATERMARK
) -> StreamingQuery:
    """Write each window's final counts once, as Parquet files under ``sink``."""
    return (
        intake_windows(records, watermark)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", f"{work}/monitor-checkpoint")
        .trigger(**(trigger or {"processingTime": "120 seconds"}))
        .start()
    )
