"""Physical plan shapes: native expressions only, pruning and pushdown reach the scan."""

import re

from pyspark.sql import functions as F

from changefold.operators.merge import touched_partitions, upsert
from changefold.plans import changes, inputs as I, merging, monitoring
from changefold.plans.batch import seed_table
from changefold.sources import topic
from changefold.sources.tables import partition_filter, partitions_of, read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, small_dir):
    for job in (changes.derive_changes, changes.collapse_batch, merging.change_feed, monitoring.household_edges,
                changes.source_history, merging.merge_keyed_maps):
        text = plan(job(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_one_json_parse_per_record(spark, small_dir):
    text = plan(changes.derive_changes(spark, small_dir))
    # The envelope parse plus the schema-free check that only runs on flagged records.
    assert text.count("from_json") == 2


def test_pruned_merge_reads_only_touched_partitions(spark, small_dir, tmp_path):
    table = str(tmp_path / "t")
    seed_table(spark, I.store(spark, small_dir), table)
    stored = read_table(spark, table)
    inc = I.feed_batch(spark, small_dir).filter(F.col("customer_number") == "3000000000")
    touched = partitions_of(touched_partitions(stored, inc))
    inc.write.parquet(str(tmp_path / "batch"))
    merged = upsert(stored.filter(partition_filter(touched)), spark.read.parquet(str(tmp_path / "batch")))
    text = plan(merged)
    assert re.search(r"PartitionFilters: \[[^\]]*created_year", text)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_collapse_has_partial_aggregation(spark, small_dir):
    text = plan(changes.collapse_batch(spark, small_dir))
    assert text.count("partial_max_by") >= 1


def test_collapse_sorts_child_entries_without_scalars(spark, small_dir):
    text = changes.collapse_batch(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    entries = [line for line in text.splitlines() if "Aggregate [customer_number" in line and "child_key" in line.split("],")[0]]
    assert entries and not any("message_name" in line for line in entries)


def test_rows_of_a_key_are_dealt_to_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topic, "RECORDS_PER_TASK", 100)
    path = str(tmp_path / "rows")
    spark.range(4000).select((F.col("id") % 50).cast("string").alias("k")).write.parquet(path)
    tasks = topic.spread_by_key(spark.read.parquet(path), "k").groupBy("k", F.spark_partition_id()).count()
    assert [r["count"] for r in tasks.collect()] == [80] * 50
